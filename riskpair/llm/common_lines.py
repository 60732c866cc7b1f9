"""Removes lines that many documents share, such as menus, notices and footers.

Lines are counted by their hashes. Those found in enough documents go into a
sharded index: a minimal perfect hash gives each line hash a place in two
compact arrays, its fingerprint and its number of documents. Documents look
their lines up there, so neither lines nor texts are joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import brief_shuffles, shared_storage
from riskpair.llm.textbytes import BYTE_CODES, LOWER_CODES, WHITE, Texts, mix, prefix_hash, span_hash, text_slices
from riskpair.session import fresh_dir

MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 1 << 20

#: Bytes of shards that a Python worker keeps between slices of text; others are read again.
CACHE_BYTES = 64 << 20

#: Bytes of text whose lines are looked up together, so that a large index is read once for all of them.
LOOKUP_BYTES = 32 << 20

#: The lower 48 bits of a line's hash tell lines apart; the bits above choose the shard.
FINGERPRINT_BITS = 48

SHARD = "shard int, sizes array<int>, bits binary, low binary, high binary, documents binary"


class Lines(NamedTuple):
    """All lines of a slice in reading order; `key` hashes a line without outer white space and case of A-Z."""

    row: np.ndarray
    key: np.ndarray
    chars: np.ndarray


def lines(texts: Texts) -> Lines:
    """The lines of a slice; every text has at least one."""
    data = texts.data
    breaks, ends = np.flatnonzero(data == 10), texts.offsets[1:]
    end = np.concatenate([ends, breaks])
    order = np.argsort(end, kind="stable")  # the end of a text comes before a break that opens the next one
    end, is_break = end[order], order >= len(ends)
    start = np.r_[0, end[:-1] + is_break[:-1]][: len(end)]
    row = np.cumsum(~is_break) - ~is_break
    solid = np.flatnonzero(~WHITE[data])
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    full = last > first
    begin, stop = np.zeros_like(start), np.zeros_like(start)
    begin[full], stop[full] = solid[first[full]], solid[last[full] - 1] + 1
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return Lines(row, span_hash(prefix_hash(data, LOWER_CODES), begin, stop), chars[stop] - chars[begin])


def level_places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ BYTE_CODES[level % 256]) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of the levels of a minimal perfect hash of distinct keys.

    On each level a key takes a place that no other key wants; the rest go to
    the next level. A key's number is the count of places taken before its own.
    """
    sizes, levels = [], []
    while len(keys):
        size = max(64, -(-2 * len(keys) // 8) * 8)
        place = level_places(keys, len(sizes), size)
        wanted = np.bincount(place, minlength=size)
        levels.append(np.packbits(wanted == 1, bitorder="little"))
        sizes.append(size)
        keys = keys[wanted[place] > 1]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint8)


def numbers(keys: np.ndarray, sizes: list[int], bits: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Each key's number in the perfect hash; -1 or any number for keys that it doesn't have."""
    out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = level_places(keys[left], level, size) + base
        byte, bit = place >> 3, (place & 7).astype(np.uint8)
        hit = (bits[byte] >> bit) & 1 == 1
        before = np.bitwise_count(bits[byte] & ((np.uint8(1) << bit) - np.uint8(1)))
        out[left[hit]] = (taken[byte] + before)[hit]
        left, base = left[~hit], base + size
    return out


def build_shard(table: pa.Table) -> pa.Table:
    """The index of one shard's line hashes (columns shard, key, documents)."""
    keys = table.column("key").to_numpy().view(np.uint64)
    sizes, bits = perfect_hash(keys)
    place = numbers(keys, sizes, bits, taken_before(bits))
    low, high, documents = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint16), np.empty(len(keys), np.uint32)
    low[place], high[place] = keys & np.uint64(0xFFFFFFFF), (keys >> np.uint64(32)) & np.uint64(0xFFFF)
    documents[place] = np.minimum(table.column("documents").to_numpy(), 0xFFFFFFFF)
    row = {"shard": table.column("shard")[0].as_py(), "sizes": sizes, "bits": bits.tobytes(), "low": low.tobytes(), "high": high.tobytes(), "documents": documents.tobytes()}
    kinds = [("shard", pa.int32()), ("sizes", pa.list_(pa.int32())), *((x, pa.binary()) for x in ("bits", "low", "high", "documents"))]
    return pa.Table.from_pylist([row], schema=pa.schema(kinds))


def taken_before(bits: np.ndarray) -> np.ndarray:
    """For each byte, the set bits in all bytes before it."""
    return np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)][:-1]


class Shard:
    """One shard of the index, ready for lookups."""

    def __init__(self, row: dict):
        self.number, self.sizes = row["shard"], row["sizes"]
        self.bits, self.low, self.high, self.documents = (
            np.frombuffer(row[name], kind) for name, kind in (("bits", np.uint8), ("low", np.uint32), ("high", np.uint16), ("documents", np.uint32))
        )
        self.taken = taken_before(self.bits)
        self.nbytes = sum(x.nbytes for x in (self.bits, self.low, self.high, self.documents, self.taken))

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each line hash is; 0 for those not in the index."""
        place = numbers(keys, self.sizes, self.bits, self.taken)
        own = (place >= 0) & (self.low[place] == keys & np.uint64(0xFFFFFFFF)) & (self.high[place] == (keys >> np.uint64(32)) & np.uint64(0xFFFF))
        return np.where(own, self.documents[place], 0)


_kept: dict[str, list[Shard]] = {}


def shards(path: str) -> Iterator[Shard]:
    """All shards of an index in shared storage, one at a time; a small index stays with the worker."""
    if path in _kept:
        yield from _kept[path]
        return
    kept, size = [], 0
    system, folder = shared_storage(path)
    for batch in pyarrow.dataset.dataset(folder, filesystem=system, format="parquet").to_batches(batch_size=1, batch_readahead=0, fragment_readahead=0):
        for row in batch.to_pylist():
            shard = Shard(row)
            size += shard.nbytes
            if size <= CACHE_BYTES:
                kept.append(shard)
            yield shard
    if size <= CACHE_BYTES:
        _kept.clear()
        _kept[path] = kept


def shard_of(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    return keys >> np.uint64(64 - shard_bits) if shard_bits else np.zeros(len(keys), np.uint64)


def line_index(docs: DataFrame, min_documents: int, min_chars: int, keys_per_shard: int) -> tuple[str, int]:
    """Write the index of lines that enough documents have; its folder and the number of hash bits that choose a shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            found = lines(texts)
            order = np.lexsort((found.row, found.key))
            order = order[found.chars[order] >= min_chars]
            row, key = found.row[order], found.key[order]
            key = key[np.r_[True, (np.diff(row) != 0) | (key[1:] != key[:-1])]] if len(key) else key
            key, n = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "documents"])

    spark = docs.sparkSession
    counts, index = fresh_dir(spark, "line-counts"), fresh_dir(spark, "line-index")
    with brief_shuffles(spark):
        found = docs.select("text").mapInArrow(count, "key long, documents long").groupBy("key").agg(F.sum("documents").alias("documents"))
        found.where(F.col("documents") >= min_documents).write.parquet(counts)
        common = spark.read.schema("key long, documents long").parquet(counts)
        shard_bits = min(64 - FINGERPRINT_BITS, (max(0, common.count() - 1) // keys_per_shard).bit_length())
        shard = F.shiftrightunsigned("key", 64 - shard_bits).cast("int") if shard_bits else F.lit(0)
        common.withColumn("shard", shard).groupBy("shard").applyInArrow(build_shard, SHARD).write.parquet(index)
    return index, shard_bits


class Remaining(NamedTuple):
    """What is left of the documents of a batch, and how many documents have the most common line that each lost."""

    rows: pa.RecordBatch
    text: pa.Array
    n_lines: np.ndarray
    n_dropped: np.ndarray
    most_documents: np.ndarray


def remaining(batches: Iterator[pa.RecordBatch], path: str, shard_bits: int, min_chars: int) -> Iterator[Remaining]:
    """Look the lines of documents up in the index, some megabytes of text at a time."""

    def looked_up(held: list[tuple[Texts, Lines]]) -> Iterator[Remaining]:
        keys, place = np.unique(np.concatenate([found.key for _, found in held]), return_inverse=True)
        documents, own = np.zeros(len(keys), np.int64), shard_of(keys, shard_bits)
        for shard in shards(path):
            a, b = np.searchsorted(own, np.array([shard.number, shard.number + 1], np.uint64))
            documents[a:b] = shard.lookup(keys[a:b])
        documents, at = documents[place], 0
        for texts, found in held:
            common = np.where(found.chars >= min_chars, documents[at : at + len(found.key)], 0)
            at += len(common)
            first = np.searchsorted(found.row, np.arange(texts.rows.num_rows))
            most = np.maximum.reduceat(common, first)
            column = texts.rows.column("text").to_pylist()
            for i in np.flatnonzero(most).tolist():
                n = common[first[i] :][: column[i].count("\n") + 1].tolist()
                column[i] = "\n".join(line for line, many in zip(column[i].split("\n"), n) if not many)
            yield Remaining(texts.rows, pa.array(column, pa.string()), np.diff(np.r_[first, len(common)]), np.add.reduceat(common > 0, first, dtype=np.int64), most)

    held, size = [], 0
    for texts in text_slices(batches):
        held.append((texts, lines(texts)))
        size += len(texts.data)
        if size >= LOOKUP_BYTES:
            yield from looked_up(held)
            held, size = [], 0
    if held:
        yield from looked_up(held)


def line_drops(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keys_per_shard: int = KEYS_PER_SHARD) -> DataFrame:
    """Each document without the lines that at least `min_documents` documents have.

    Lines are equal if they differ only in outer ASCII white space and the case
    of A-Z; a document counts once for a line that it repeats. Lines of fewer
    than `min_chars` characters, outer white space aside, always stay. Returns
    a row per input row: doc_id, text (the lines that stay; null stays null),
    n_lines (before dropping), n_dropped and most_documents (how many documents
    have the most common of the dropped lines, else 0). Null and empty texts
    are one empty line. Rows that repeat a doc_id are documents of their own;
    other columns are ignored; an empty table gives an empty result.
    """
    path, shard_bits = line_index(docs, min_documents, min_chars, keys_per_shard)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in remaining(batches, path, shard_bits, min_chars):
            columns = [x.rows.column("doc_id"), x.text, *map(pa.array, x[2:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped", "most_documents"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string, n_lines long, n_dropped long, most_documents long")


def without_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1) -> DataFrame:
    """The documents, all rows and columns kept, less the lines that line_drops() drops."""
    path, shard_bits = line_index(docs, min_documents, min_chars, KEYS_PER_SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in remaining(batches, path, shard_bits, min_chars):
            i = x.rows.schema.get_field_index("text")
            yield x.rows.set_column(i, x.rows.schema.field(i), x.text.cast(x.rows.schema.field(i).type))

    return docs.mapInArrow(run, docs.schema)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines from the documents table; what remains of each text is given by its hash."""
    drops = line_drops(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return drops.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "most_documents")
