"""Remove passages that already occur in an earlier document, byte for byte.

Of every stretch of 50 bytes one 29-byte string is the anchor, chosen by the
stretch's content alone, so that equal stretches have equal anchors at the same
place. Anchors that occur in one document only can't belong to a repeat and are
left out first. An anchor with the bytes of all stretches around it is a
context. Most repeats are whole contexts, which meet by their hash. Only where
an anchor has several contexts, at the edges of repeats, are bytes compared, a
copy of each: there each stretch learns the first document that has it. Where an
anchor has too many contexts for one task, its stretches meet by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import brief_shuffles, brief_tables, stored
from riskpair.llm.textbytes import Texts, in_turn, mix, powers, prefix_hash, span_hash, text_slices

REPEAT_BYTES = 50
#: Strings of so many bytes are compared to choose an anchor. They are long enough to be rarely repeated within a stretch.
MARK_BYTES = 7
#: Places of anchors in a stretch: half as many as marks have.
PLACES = (REPEAT_BYTES - MARK_BYTES + 1) // 2
ANCHOR_BYTES = REPEAT_BYTES - PLACES + 1
#: The bits of a place in a slice of text, which has at most 2 GB.
PLACE = np.uint64((1 << 31) - 1)
#: Bits of the table of repeated anchors for each of them, and the most it has (64 MB), as every task gets it.
#: Anchors that share a bit with a repeated one are looked at in vain, so a full table costs time, not results.
BITS_PER_ANCHOR = 16
MOST_BITS = 1 << 29
CONTEXTS_PER_GROUP = 100_000
#: Anchors that occur more often are compared stretch by stretch, as their contexts may not fit into one task.
FREQUENT_ANCHOR = 10_000
LAST_ID = np.iinfo(np.int64).max
#: A context's place is its first byte times this, plus its length.
LENGTHS = 128


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values from a place on."""
    done, out = 1, values
    while 2 * done <= width:
        out, done = np.minimum(out[:-done], out[done:]), 2 * done
    return np.minimum(out[: len(out) - (width - done)], out[width - done :]) if width > done else out


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of each anchor.

    A stretch's anchor begins at the place of its least mark, modulo PLACES.
    Neighbouring stretches share their anchors more often in this way than if
    the least of all strings as long as an anchor were taken.
    """
    n = len(texts.data)
    if n < REPEAT_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    running = prefix_hash(texts.data)
    marks = (running[MARK_BYTES:] - running[:-MARK_BYTES]) * powers(n)[1][: n - MARK_BYTES + 1]
    # Of equal marks the first counts, so a mark's place stands below its hash.
    marks &= ~PLACE
    marks |= np.arange(len(marks), dtype=np.uint64)
    first = (least(marks, REPEAT_BYTES - MARK_BYTES + 1) & PLACE).view(np.int64)
    starts, ends = texts.offsets[:-1], texts.offsets[1:]
    late = np.maximum(ends - REPEAT_BYTES + 1, starts)
    within = np.ones(n, bool)
    within[in_turn(late, ends - late)] = False  # no stretch goes on into the next text
    within = within[: len(first)]
    # A mark has two anchors: at its own place for stretches that begin near it, else PLACES before.
    near = first - np.arange(len(first)) < PLACES
    found = np.zeros(n, bool)
    found[first[within & near]] = True
    found[first[within & ~near] - PLACES] = True
    found = np.flatnonzero(found)
    return np.searchsorted(texts.offsets, found, "right") - 1, found, span_hash(running, found, found + ANCHOR_BYTES)


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bit for each anchor hash, set where it occurs in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            row, _, hashes = anchors(texts)
            ids = texts.rows.column("id").to_numpy()[row]
            order = np.lexsort((ids, hashes))
            hashes, ids = hashes[order], ids[order]
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
            last = np.r_[first[1:], len(hashes)][: len(first)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(ids[first]), pa.array(ids[last])], ["anchor", "low", "high"])

    found = docs.select("id", "text").mapInArrow(run, "anchor long, low long, high long").groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    with brief_tables(docs.sparkSession) as held, brief_shuffles(docs.sparkSession):
        found = held(found.where("low < high").select("anchor"), "repeated-anchors")
        size = min(MOST_BITS, 1 << max(20, (BITS_PER_ANCHOR * found.count()).bit_length()))
        # Anchors are small numbers among hashes, so only their last bits are evenly spread.
        word, value = F.expr(f"shiftright(anchor & {size - 1}L, 6)"), F.expr("shiftleft(1L, cast(anchor & 63 as int))")
        words = found.groupBy(word.alias("word")).agg(F.bit_or(value).alias("bits")).toArrow()
    out = np.zeros(size >> 6, np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def anchor_contexts(docs: DataFrame, repeated: np.ndarray) -> DataFrame:
    """A row for each anchor that may repeat: id, text_hash, place, anchor and key (of its context)."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            row, at, hashes = anchors(texts)
            bit = hashes & np.uint64(64 * len(shared.value) - 1)
            keep = shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
            row, at, hashes = row[keep], at[keep], hashes[keep]
            start = np.maximum(at - PLACES + 1, texts.offsets[row])
            end = np.minimum(at + REPEAT_BYTES, texts.offsets[row + 1])
            # Two anchors of a short text can have the same bytes around them.
            keys = mix(span_hash(prefix_hash(texts.data), start, end) ^ hashes).view(np.int64)
            places = (start - texts.offsets[row]) * LENGTHS + end - start
            columns = *(texts.rows.column(x).to_numpy()[row] for x in ("id", "text_hash")), places, hashes.view(np.int64), keys
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "text_hash", "place", "anchor", "key"])

    return docs.select("id", "text_hash", "text").mapInArrow(run, "id long, text_hash long, place long, anchor long, key long")


def stretches(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many stretches each context has, and the hashes of all."""
    data, lengths = np.frombuffer(b"".join(contexts), np.uint8), np.array([len(x) for x in contexts], np.int64)
    n = lengths - REPEAT_BYTES + 1
    at = in_turn(np.cumsum(lengths) - lengths, n)
    return n, span_hash(prefix_hash(data), at, at + REPEAT_BYTES)


def distinct_contexts(found: DataFrame) -> DataFrame:
    """Each context once, with the first and last document that has it, and its place in the first."""
    first = [F.min_by(x, "id").alias(x) for x in ("text_hash", "place")]
    return found.groupBy("key").agg(F.first("anchor").alias("anchor"), F.min("id").alias("id"), F.max("id").alias("last"), *first)


def with_bytes(contexts: DataFrame, docs: DataFrame) -> DataFrame:
    """The contexts' bytes, cut from the first document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            wanted = texts.rows.column("wanted")
            row, wanted = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()), wanted.flatten()
            place = wanted.field("place").to_numpy()
            start, raw = texts.offsets[row] + place // LENGTHS, texts.data.tobytes()
            cut = [raw[a:b] for a, b in zip(start.tolist(), (start + place % LENGTHS).tolist())]
            columns = *(wanted.field(x) for x in ("key", "anchor", "last")), pa.array(texts.rows.column("id").to_numpy()[row]), pa.array(cut, pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns), ["key", "anchor", "last", "id", "context"])

    wanted = contexts.groupBy("id", "text_hash").agg(F.collect_list(F.struct("key", "anchor", "last", "place")).alias("wanted"))
    rows = docs.select("id", "text_hash", "text").join(wanted, ["id", "text_hash"]).select("id", "text", "wanted")
    return rows.mapInArrow(run, "key long, anchor long, last long, id long, context binary")


def first_documents(contexts: DataFrame, groups: int) -> DataFrame:
    """For each distinct context, the first document of each stretch in it, unless no later one has any."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        n, hashes = stretches(rows["context"].tolist())
        own = np.repeat(np.arange(len(rows)), n)
        _, same = np.unique(hashes, return_inverse=True)
        first = np.full(same.max() + 1, LAST_ID)
        np.minimum.at(first, same, rows["id"].to_numpy()[own])
        out = rows[["key"]].assign(firsts=np.split(first[same], np.cumsum(n)[:-1]))
        return out[np.minimum.reduceat(first[same], np.cumsum(n) - n) < rows["last"].to_numpy()]

    dealt = contexts.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(run, "key long, firsts array<long>")


def first_documents_by_stretch(contexts: DataFrame, frequent: int) -> DataFrame:
    """The same for anchors with any number of contexts, which needn't meet in one task.

    Stretches in more than `frequent` contexts are few and go to every task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, hashes = stretches(batch.column("context").to_pylist())
                key, first, last = (np.repeat(batch.column(x).to_numpy(), n) for x in ("key", "id", "last"))
                columns = key, in_turn(np.zeros(len(n), np.int64), n), hashes.view(np.int64), first, last
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "place", "stretch", "id", "last"])

    rows = stored(contexts.mapInArrow(run, "key long, place long, stretch long, id long, last long"), "stretches")
    firsts = rows.groupBy("stretch").agg(F.min("id").alias("first"), F.max("last").alias("latest"), F.count("*").alias("n")).where("first < latest")
    firsts = stored(firsts.select("stretch", "first", "n"), "first-by-stretch")
    often = F.broadcast(firsts.where(F.col("n") > frequent))
    seldom = rows.join(often, "stretch", "left_anti").join(firsts.where(F.col("n") <= frequent), "stretch")
    known = rows.join(often, "stretch").unionByName(seldom).where("first < last")
    known = known.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("place", "first"))).alias("known"))
    return known.select("key", F.expr(f"transform(sequence(0L, {PLACES - 1}L), i -> coalesce(known[i], {LAST_ID}L))").alias("firsts"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """For each row (id, text_hash) with repeats, where they begin: a context's first byte, then a bit for each stretch."""
    with brief_tables(docs.sparkSession) as held:
        found = held(anchor_contexts(docs, repeated_anchors(docs)), "anchor-contexts")
        contexts = held(distinct_contexts(found), "distinct-contexts")
        several = contexts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("last").alias("latest"))
        several = held(several.where("n > 1 AND first < latest").select("anchor", "n"), "anchors-with-several")
        repeated = held(contexts.join(several, "anchor", "left").where("n IS NOT NULL OR id < last"), "repeated-contexts")
        edges = held(with_bytes(repeated.where("n IS NOT NULL"), docs), "contexts-at-edges")
        frequent = several.where(F.col("n") > FREQUENT_ANCHOR).select("anchor")
        groups = 1 + edges.count() // CONTEXTS_PER_GROUP
        if frequent.isEmpty():
            firsts = first_documents(edges, groups)
        else:
            seldom, often = (edges.join(F.broadcast(frequent), "anchor", how) for how in ("left_anti", "left_semi"))
            firsts = first_documents(seldom, groups).unionAll(first_documents_by_stretch(often, FREQUENT_ANCHOR))
        firsts = held(firsts, "first-documents")
        # The stretches of an anchor's only context all have the same first document.
        whole = repeated.where("n IS NULL").select("key", F.col("id").alias("first"))
        known = whole.unionByName(firsts, allowMissingColumns=True)
        # A context has at most PLACES stretches: one bit each.
        some = F.expr("aggregate(transform(firsts, (x, i) -> if(x < id, shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b)")
        every = F.expr(f"if(first < id, shiftleft(1L, cast(place % {LENGTHS} as int) - {REPEAT_BYTES - 1}) - 1, 0L)")
        repeats = found.select("id", "text_hash", "place", "key").join(known, "key")
        repeats = repeats.select("id", "text_hash", "place", F.when(F.col("firsts").isNull(), every).otherwise(some).alias("bits")).where("bits != 0")
        packed = F.expr(f"shiftleft(place div {LENGTHS}, {PLACES}) | bits")
        return stored(repeats.groupBy("id", "text_hash").agg(F.collect_list(packed).alias("repeats")), "repeats")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that an earlier one has.

    A byte is removed if it lies in 50 bytes that also occur in a document with
    a smaller doc_id. Returns a row per input row: doc_id, n_bytes, n_removed,
    n_spans (removed runs), kept_sha256 and kept (the remaining bytes, which
    may begin or end within a character). Null texts are empty; rows without a
    doc_id come last; rows that repeat a doc_id don't count as earlier for each
    other; other columns are ignored; an empty table gives an empty result.
    """
    # Rows are told apart by id and text, not by numbers, which change when files are split in another way.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumns({"id": F.coalesce("doc_id", F.lit(LAST_ID)), "text_hash": F.xxhash64("text")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            out = []
            for i, repeats in enumerate(texts.rows.column("repeats")):
                own = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                edges = np.zeros(len(own) + 1, np.int64)
                if repeats.is_valid:
                    packed = repeats.values.to_numpy()[:, None]
                    begins = np.unique(((packed >> PLACES) + np.arange(PLACES))[packed >> np.arange(PLACES) & 1 == 1])
                    edges[begins] += 1
                    edges[begins + REPEAT_BYTES] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                kept = own[~removed].tobytes()
                spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
                out.append((len(own), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(),) * 3 + (pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*out), kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = rows.join(repeated_places(rows), ["id", "text_hash"], "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing earlier passages leaves of the documents table."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
