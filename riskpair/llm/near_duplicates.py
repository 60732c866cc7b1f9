"""Group documents whose sets of word shingles are nearly equal.

An LSH forest finds the candidates. Each document has a MinHash signature;
each tree sorts all documents by its own order of the signature's values.
Documents that begin with the same values lie side by side there, the more
similar the closer, so a document's neighbours with a long enough common prefix
are its candidates. In crowded regions neighbours share a longer prefix and in
sparse ones a shorter one, and no region has to fit into one task, as tasks
take equal stretches of the sorted rows. Links are confirmed on the full sets.
Where more documents begin alike than are looked at as neighbours, a search by
rare shingles then finds every link between groups that is still missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import connected_components, stored
from riskpair.llm.textbytes import GOLDEN, Texts, in_turn, mix, text_slices, word_hashes, words

SHINGLE_WORDS = 5
#: Least similarity of linked documents, as intersection per 100 of the union.
SIMILAR_PERCENT = 80
TREES = 16
#: Equal values that candidates begin with. Documents with a similarity of 0.8
#: have them in a tree with a chance of 0.51, and in none of 16 with one of 1 in 100,000.
LEAST_PREFIX = 3
#: Values that a tree sorts by.
DEPTH = 8
#: Following documents in a tree's order that are looked at.
NEIGHBOURS = 8

#: Bits of the table (16 MB) that tells which texts have candidates, so that the others aren't read again; a full table only saves less.
ID_BITS = 27

VALUES = TREES * LEAST_PREFIX
#: Each tree begins with values of its own and goes on with those of others.
ORDERS = np.array([[(t * LEAST_PREFIX + i + (i >= LEAST_PREFIX) * i * (t + 1) * LEAST_PREFIX) % VALUES for i in range(DEPTH)] for t in range(TREES)])


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and each row's first place in them.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    found = words(texts)
    hashes, count = word_hashes(texts, found), np.diff(found.first)
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    row, at = np.repeat(np.arange(len(n)), n), in_turn(found.first[:-1], n)
    total = np.zeros(len(at), np.uint64)
    left = count[row] - (at - found.first[:-1][row])
    padded = np.r_[hashes, np.zeros(size, np.uint64)]
    for i in range(size):
        total = total * GOLDEN + np.where(i < left, padded[at + i], np.uint64(0))
    total = mix(total)
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return total[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16-bit MinHash values, a row for each set that isn't empty."""
    own = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = first[:-1][np.diff(first) > 0]
    out = np.zeros((len(starts), VALUES), ">u2")
    if len(starts):
        for i, seed in enumerate(mix(np.arange(1, VALUES + 1, dtype=np.uint64) * GOLDEN).astype(np.uint32)):
            x = (own ^ seed) * np.uint32(0x85EBCA6B)
            x ^= x >> np.uint32(15)
            x *= seed | np.uint32(1)
            out[:, i] = mix(np.minimum.reduceat(x, starts).astype(np.uint64)) & np.uint64(0xFFFF)
    return out


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and signature (null for empty sets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            hashes, first = shingle_sets(texts, size)
            n = np.diff(first)
            sums = [np.diff(np.r_[np.uint64(0), np.cumsum(mix(hashes ^ salt))][first]) for salt in (np.uint64(0), GOLDEN)]
            keys = np.stack([*sums, n.astype(np.uint64)], 1)
            own = iter(signatures(hashes, first))
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("doc_id"),
                    pa.array(n),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array([next(own).tobytes() if x else None for x in n.tolist()], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary")


TREE_ROW = "tree int, values binary, node long, n_shingles long"


def tree_rows(sets: DataFrame) -> DataFrame:
    """A row for each set and tree, with the signature in the tree's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
            for tree, order in enumerate(ORDERS):
                values = np.ascontiguousarray(own[:, order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), tree, np.int32)), pa.array([x.tobytes() for x in values], pa.binary()), batch.column("node"), batch.column("n_shingles")],
                    ["tree", "values", "node", "n_shingles"],
                )

    return sets.select("node", "n_shingles", "signature").mapInArrow(run, TREE_ROW)


def neighbours(rows: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a < b) of sorted tree rows, and the outermost rows of each task.

    Rows are looked at in stretches; the last ones of a stretch are carried to
    the next. Sets too different in size to be similar are no candidates. Rows
    with a = b name sets that have farther rows with the same prefix, whatever
    their size, as a similar set may lie behind others that aren't.
    """
    names = ["a", "b", "tree", "values", "node", "n_shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if carried is None:
                outer = batch.slice(0, NEIGHBOURS + 1)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(outer), pa.int64())] * 2 + outer.columns, names)
            table = pa.concat_batches([carried, batch]) if carried else batch
            before = len(carried) if carried else 0
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint16).reshape(-1, DEPTH)
            tree, node, n = (table.column(x).to_numpy() for x in ("tree", "node", "n_shingles"))
            prefix = np.column_stack([tree, values[:, :LEAST_PREFIX]])
            for step in range(1, min(NEIGHBOURS + 1, len(table) - 1) + 1):
                x = np.arange(max(0, before - step), len(table) - step)
                y = x + step
                like = (prefix[x] == prefix[y]).all(1) & (node[x] != node[y])
                if step <= NEIGHBOURS:
                    like &= 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
                if like.any():
                    a, b = node[x[like]], node[y[like]]
                    if step > NEIGHBOURS:
                        a = b = np.unique(np.concatenate([a, b]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), *(pa.nulls(len(a), t) for t in (pa.int32(), pa.binary(), pa.int64(), pa.int64()))], names
                    )
            carried = table.slice(max(0, len(table) - NEIGHBOURS - 1))
        if carried is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(len(carried), pa.int64())] * 2 + carried.columns, names)

    return rows.mapInArrow(run, f"a long, b long, {TREE_ROW}")


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that are neighbours in a tree, and in how many: a, b, n_trees.

    A pair of a set with itself marks one whose neighbours weren't all looked at.
    """
    order = ["tree", "values", "node"]
    found = stored(neighbours(tree_rows(sets).repartitionByRange(*order).sortWithinPartitions(*order), percent), "neighbours")
    # The outermost rows of each task, a few for each, join the ends of the stretches.
    outer = found.where("a IS NULL").select("tree", "values", "node", "n_shingles").distinct()
    across = neighbours(outer.repartition(1).sortWithinPartitions(*order), percent)
    return found.unionAll(across).where("a IS NOT NULL").groupBy("a", "b").agg(F.count("*").alias("n_trees"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets (node, hashes) are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("hashes_a"), batch.column("hashes_b")):
                x, y = (v.values.to_numpy() for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("hashes").alias(f"hashes_{end}")), end)
    return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(run, "a long, b long")


def rare_shingle_pairs(full: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every pair between different groups (node, root) of the sets that may be similar enough: a, b.

    With shingles sorted from rare to frequent, similar sets share one of their
    first few. A shingle that one group alone has needs no look; for the others,
    sets outside the shingle's largest group are paired with those of other groups.
    At the first shingle that two sets share, what is left of both must suffice.
    """
    hashes = full.select("node", F.explode("hashes").alias("hash"))
    counts = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    ordered = hashes.join(counts, "hash", "left").groupBy("node").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "hash"))).alias("own"))
    first = ordered.select("node", F.size("own").alias("size"), F.posexplode(F.expr(f"slice(own, 1, size(own) - cast(ceil(size(own) * {percent} / 100) as int) + 1)")).alias("place", "x"))
    first = first.withColumn("left", F.col("size") - F.col("place"))
    rare = first.where("x.n > 1").select("node", "size", "left", "x.hash").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rare = stored(rare, "rare-shingles")
    largest = rare.groupBy("hash", "root").agg(F.count("*").alias("n")).groupBy("hash").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("n_groups"))
    outside = rare.join(largest.where("n_groups > 1"), "hash").where("root != largest")
    outside = outside.select("hash", F.col("node").alias("x"), F.col("root").alias("x_root"), F.col("size").alias("x_size"), F.col("left").alias("x_left"))
    # The intersection of similar sets is at least percent / (100 + percent) of both sizes together.
    near = (F.col("root") != F.col("x_root")) & ((100 + percent) * F.least("left", "x_left") >= percent * (F.col("size") + F.col("x_size")))
    return outside.join(rare, "hash").where(near).select(F.least("node", "x").alias("a"), F.greatest("node", "x").alias("b")).distinct()


def id_places(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and bit of each id in a table of 2^ID_BITS bits."""
    place = mix(ids.view(np.uint64)) >> np.uint64(64 - ID_BITS)
    return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)


def id_bits(pairs: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for each id in columns a and b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bit = id_places(np.concatenate([batch.column(x).to_numpy() for x in ("a", "b")]))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array((np.uint64(1) << bit).view(np.int64))], ["word", "bits"])

    found = pairs.select("a", "b").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (ID_BITS - 6), np.uint64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def has_bit(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False for ids that the table surely hasn't."""
    word, bit = id_places(ids)
    return (table[word] >> bit) & np.uint64(1) == 1


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets, directly or through others.

    Returns a row per document: doc_id, n_shingles, component_id (the smallest
    doc_id of its group) and kept (whether it is that one). Words are split at
    ASCII white space, without regard to the case of A-Z. Documents without
    words, null texts included, and those without a doc_id are linked with
    nothing and kept. Rows that repeat a doc_id are kept or dropped together.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    every = stored(document_sets(docs, shingle_words), "sets")
    sets = stored(
        every.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "distinct-sets",
    )
    found = stored(candidates(sets.select("node", "n_shingles", "signature"), percent), "candidates")
    pairs, crowded = found.where("a != b"), found.where("a = b").select(F.col("a").alias("node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batch.filter(pa.array(has_bit(wanted.value, batch.column("node").to_numpy()))) for batch in batches):
            hashes, first = shingle_sets(texts, shingle_words)
            own = pa.LargeListArray.from_arrays(first, hashes.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([texts.rows.column("node"), own], ["node", "hashes"])

    wanted = spark.sparkContext.broadcast(id_bits(found))
    full = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("node IS NOT NULL").mapInArrow(run, "node long, hashes array<long>"), "full-sets")

    # First each document's likeliest link to a smaller id, which joins most groups;
    # then every candidate pair that still lies between two groups.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("n_trees", -F.col("a"))).alias("a")).select("a", "b")
    links = stored(confirmed(best, full, percent), "links")
    groups = stored(connected_components(links), "groups")
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("root").alias(f"group_{end}")), end, "left")
    apart = pairs.where("coalesce(group_a, a) != coalesce(group_b, b)").select("a", "b").join(best, ["a", "b"], "left_anti")
    links = stored(links.unionAll(confirmed(apart, full, percent)), "links")
    groups = stored(connected_components(links), "groups")
    if not crowded.isEmpty():
        rest = rare_shingle_pairs(full.join(crowded, "node", "left_semi"), groups, percent)
        rest = stored(confirmed(rest, full, percent), "links")
        if not rest.isEmpty():
            groups = stored(connected_components(links.unionAll(rest)), "groups")

    rooted = sets.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("root", "node").alias("root"))
    linked = every.withColumn("set_key", F.expr("CASE WHEN n_shingles > 0 AND doc_id IS NOT NULL THEN set_key END")).select("doc_id", "n_shingles", "set_key")
    return linked.join(rooted, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"), F.coalesce(F.col("root") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents, all columns kept, less those that near_duplicates doesn't keep."""
    dropped = near_duplicates(docs, shingle_words, percent).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates of the documents table by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
