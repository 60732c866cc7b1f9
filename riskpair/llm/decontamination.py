"""Find documents that hold passages of a benchmark, tolerating changed words.

Spaced-seed hashing: a seed is a fixed mask over consecutive words that leaves
some positions out, so a changed word there doesn't hide the passage. Seeds of
the benchmark's items are joined with those of every document; around each hit
the two texts are laid side by side and their longest agreeing stretch is
measured. Words are compared without regard to the case of A-Z and to
punctuation at their ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.textbytes import LOWER_CODES, Texts, Words, in_turn, mix, prefix_hash, span_hash, text_slices, words

#: 1: the word counts, 0: it may differ. Each catches changes that the others miss.
MASKS = ("1110111", "11011011", "1010110101")
#: Equal words that a stretch needs; items shorter than this need all of theirs.
MIN_MATCHED = 10
#: What a differing word takes from a stretch; an equal one adds 1.
DIFFERENCE_COST = 1.5
BLOCK_CHARS = 20_000_000

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b".,!?;:#$%&*|'\"()[]<>")] = True
FILTER_BITS = 20


class Seeds(NamedTuple):
    """Sorted seed hashes of benchmark items, with the hash one word before, and each one's item and position."""

    items: pa.Array
    words: np.ndarray
    first: np.ndarray
    known: list[np.ndarray]
    hashes: list[np.ndarray]
    before: list[np.ndarray]
    item: list[np.ndarray]
    at: list[np.ndarray]


def plain_words(texts: Texts) -> tuple[np.ndarray, Words]:
    """Hashes of lower-cased words without punctuation around them."""
    found = words(texts)
    start, end = found.start.copy(), found.end.copy()
    for edge, step, byte in ((end, -1, -1), (start, 1, 0)):
        active = np.arange(len(start))
        while len(active := active[(end[active] - start[active] > 1)]) and len(
            active := active[PUNCTUATION[texts.data[edge[active] + byte]]]
        ):
            edge[active] += step
    return span_hash(prefix_hash(texts.data, LOWER_CODES), start, end), found


def seed_hashes(hashes: np.ndarray, row: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """A mask's hash at each word where it fits into the text, and those words."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            total += hashes[i : i + n] * np.uint64(2 * i + 1) ^ np.uint64(i)
    at = np.flatnonzero(row[:n] == row[len(mask) - 1 :])
    return mix(total[at]), at


def seeds_before(seeds: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each seed, the one that begins a word earlier in the same text, or 0."""
    out = np.zeros(len(seeds), np.uint64)
    follows = (np.diff(at) == 1) & (np.diff(row[at]) == 0)
    out[1:][follows] = seeds[:-1][follows]
    return out


def narrowed(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """Where each wanted value would go, left or right of equal ones, between low and high of the values, which are sorted there."""
    low, high = low.copy(), high.copy()
    while len(left := np.flatnonzero(low < high)):
        middle = (low[left] + high[left]) // 2
        after = values[middle] <= wanted[left] if right else values[middle] < wanted[left]
        low[left[after]], high[left[~after]] = middle[after] + 1, middle[~after]
    return low


def index_items(items: pa.Table) -> Seeds:
    """Seeds of a bounded block of items (item_id, text)."""
    batch = items.combine_chunks().to_batches()
    texts = next(text_slices(iter(batch), size=1 << 62), None)
    if texts is None:
        return Seeds(items.column("item_id").combine_chunks(), np.zeros(0, np.uint64), np.zeros(1, np.int64), [], [], [], [], [])
    hashes, found = plain_words(texts)
    row, known, keys, before, item, at = found.row(), [], [], [], [], []
    for mask in MASKS:
        seeds, where = seed_hashes(hashes, row, mask)
        earlier = seeds_before(seeds, where, row)
        order = np.lexsort((earlier, seeds))
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[seeds >> np.uint64(64 - FILTER_BITS)] = True
        known.append(bits)
        keys.append(seeds[order])
        before.append(earlier[order])
        item.append(row[where[order]])
        at.append(where[order])
    return Seeds(texts.rows.column("item_id"), hashes, found.first, known, keys, before, item, at)


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the stretch with the highest score."""
    total = np.r_[0, np.cumsum(np.where(equal, 1, -DIFFERENCE_COST))]
    least = np.minimum.accumulate(total)
    end = int(np.argmax(total - least))
    start = int(np.argmin(total[: end + 1]))
    return start, end, int(equal[start:end].sum())


def overlaps(texts: Texts, seeds: Seeds) -> list[tuple[int, int, int, int, int, int]]:
    """(row, item, matched, aligned, word of the text, word of the item), the best for each row and item."""
    hashes, found = plain_words(texts)
    row, pairs = found.row(), []
    for mask, known, keys, before, item, at in zip(MASKS, seeds.known, seeds.hashes, seeds.before, seeds.item, seeds.at):
        own, where = seed_hashes(hashes, row, mask)
        earlier = seeds_before(own, where, row)
        hit = np.flatnonzero(known[own >> np.uint64(64 - FILTER_BITS)])
        own, where, earlier = own[hit], where[hit], earlier[hit]
        low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
        # Where the seeds one word before are equal too, the texts lie side by side in the same way,
        # so only the first of such hits counts. Repeated words thus don't meet in all pairs.
        same, end = (np.where(earlier > 0, narrowed(before, low, high, earlier, right), high) for right in (False, True))
        match = np.concatenate([in_turn(low, same - low), in_turn(end, high - end)])
        where = np.concatenate([np.repeat(where, same - low), np.repeat(where, high - end)])
        pairs.append(np.stack([row[where], item[match], where - at[match]], 1))
    best: dict[tuple[int, int], tuple] = {}
    for r, i, shift in np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else []:
        a, b = seeds.first[i], seeds.first[i + 1]
        low, high = max(a, found.first[r] - shift), min(b, found.first[r + 1] - shift)
        start, end, matched = best_stretch(hashes[low + shift : high + shift] == seeds.words[low:high])
        if matched >= min(MIN_MATCHED, b - a):
            best[r, i] = max(best.get((r, i), ()), (matched, start - end, int(low + shift - found.first[r] + start), int(low - a + start)))
    return [(r, i, m, -n, x, y) for (r, i), (m, n, x, y) in best.items()]


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Callable[[], Seeds]]:
    """Share the benchmark with the executors in blocks of a bounded size."""
    spark = benchmark.sparkSession
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    for block in range(blocks):
        own = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(index_items(own.toArrow()))
        yield lambda shared=shared: shared.value


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns a row per document row and item found in it: doc_id, item_id,
    n_matched (equal words of the best stretch), n_aligned (its length),
    doc_word and item_word (where it begins). Documents without a leak don't
    appear. A benchmark beyond `block_chars` characters is searched for block
    by block. Null and empty texts match nothing; items shorter than the
    shortest mask aren't searched for; repeated rows count each; other columns
    are ignored; an empty table on either side gives an empty result.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, n_matched long, n_aligned long, doc_word long, item_word long"
    names = [x.split()[0] for x in schema.split(", ")]
    found = None
    for seeds in item_blocks(benchmark, block_chars):

        def run(batches: Iterator[pa.RecordBatch], seeds: Callable[[], Seeds] = seeds) -> Iterator[pa.RecordBatch]:
            for texts in text_slices(batches):
                if hits := overlaps(texts, seeds()):
                    row, item, *rest = (pa.array(x, pa.int64()) for x in zip(*hits))
                    yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id").take(row), seeds().items.take(item), *rest], names)

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        found = part if found is None else found.unionAll(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item (see benchmark_overlaps)."""
    for seeds in item_blocks(benchmark, block_chars):

        def run(batches: Iterator[pa.RecordBatch], seeds: Callable[[], Seeds] = seeds) -> Iterator[pa.RecordBatch]:
            for texts in text_slices(batches):
                clean = np.ones(len(texts.rows), bool)
                clean[[x[0] for x in overlaps(texts, seeds())]] = False
                yield texts.rows.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the documents table that hold passages of the benchmark table."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_overlaps(read("documents"), read("benchmark"))
