"""Gathers the rows of a key that arrive together into one row.

A join of two streams keeps each row that it receives as an entry of its own
state, and reads one entry for each pair that it makes. With a key's rows
gathered first, it keeps and reads far fewer entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

#: Keys are dealt into so many groups for each shuffle partition, so that a group's rows are mostly looked at together.
GROUPS_PER_PARTITION = 64

#: A task looks at rows of about so many bytes at once; a key with more gets several gathered rows.
PIECE_BYTES = 32 << 20

#: Rows in one gathered row at most.
MOST_GATHERED = 1024


def gathered(piece: list[pa.RecordBatch], keys: Sequence[str], name: str) -> pa.RecordBatch:
    """One row per key (null is a key) and at most ``MOST_GATHERED`` rows, which become structs in the list ``name``."""
    rows = pa.Table.from_batches(piece)
    numbered = rows.select(keys).append_column("_place", pa.array(np.arange(len(rows))))
    by_key = numbered.group_by(list(keys), use_threads=False).aggregate([("_place", "list")]).combine_chunks().to_batches()[0]
    places = by_key["_place_list"]
    starts = places.offsets.to_numpy()
    cuts = np.union1d(starts, np.arange(0, len(rows), MOST_GATHERED))
    key_rows = pa.array(np.searchsorted(starts, cuts[:-1], side="right") - 1)
    structs = rows.drop_columns(list(keys)).take(places.flatten()).combine_chunks().to_batches()[0].to_struct_array()
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), structs)
    return pa.RecordBatch.from_arrays([*(by_key[k].take(key_rows) for k in keys), lists], [*keys, name])


def gather_arrivals(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """The key columns and the array ``name`` of the other columns' values.

    On a stream, each batch is gathered by itself, so nothing waits for later
    rows. A key may have several rows, whose arrays together hold each of its
    rows once; ``F.inline(name)`` gives them back.
    """
    others = StructType([StructField(f.name, f.dataType) for f in df.schema if f.name not in keys])
    schema = StructType([*(df.schema[k] for k in keys), StructField(name, ArrayType(others))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, size = [], 0
        for batch in batches:
            piece.append(batch)
            size += batch.nbytes
            if size >= PIECE_BYTES:
                yield gathered(piece, keys, name)
                piece, size = [], 0
        if piece:
            yield gathered(piece, keys, name)

    groups = GROUPS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(groups))).applyInArrow(run, schema)
