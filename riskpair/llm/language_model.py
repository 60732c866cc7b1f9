"""Score documents by an n-gram language model of the corpus itself.

The model is a trie of words and the words before them, in parts of bounded
size that lie as files in shared storage. In each part the sorted words are
Elias-Fano coded, monotone pointers (coded likewise) lead from a word to the
stretch of its predecessors, and each of these has a quantised value. Tasks map
the files and search them in coded form, so a part takes memory only where it is
read, and documents are scored where they are: no token is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import brief_shuffles, shared_storage, stored
from riskpair.llm.textbytes import GOLDEN, Texts, mix, text_slices, word_hashes, words
from riskpair.session import fresh_dir

#: Share of the probability that a word's predecessor decides; the word's own frequency has the rest.
CONTEXT_SHARE = 0.1
PAIRS_PER_PART = 1_000_000
#: Bytes of text whose tokens are counted or looked up together.
SLICE_BYTES = 2 << 20
#: Steps of a decimal logarithm that are told apart.
STEP = 1 / 1024
#: Searches in coded bits that are unpacked together.
UNPACKED = 1 << 15

#: The end of a text, which also stands before its first word.
END = GOLDEN


class EliasFano(NamedTuple):
    """Sorted numbers: the high bits in unary, the low ones in whole bytes, and the ones before each 64 bits."""

    high: np.ndarray
    low: np.ndarray
    ones: np.ndarray

    @classmethod
    def encode(cls, keys: np.ndarray, bits: int) -> EliasFano:
        """Code sorted numbers of at most `bits` bits."""
        low_bytes = min(7, max(0, (bits - max(len(keys), 1).bit_length() + 3) // 8))
        unary = np.zeros(-(-(len(keys) + (1 << (bits - 8 * low_bytes)) + 1) // 64) * 64, bool)
        unary[(keys >> np.uint64(8 * low_bytes)).astype(np.int64) + np.arange(len(keys))] = True
        ones = np.cumsum(unary.reshape(-1, 64).sum(1, dtype=np.uint32), dtype=np.uint32)
        low = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes])
        return cls(np.packbits(unary, bitorder="little").reshape(-1, 8), low, np.r_[np.uint32(0), ones[:-1]])

    def select(self, k: np.ndarray, zeros: bool = False) -> np.ndarray:
        """Places of the k-th ones (or zeros) of the high bits, counted from 0."""
        before = 64 * np.arange(len(self.ones)) - self.ones if zeros else self.ones
        word, out = np.searchsorted(before, k, "right") - 1, np.empty(len(k), np.int64)
        for a in range(0, len(k), UNPACKED):
            own = word[a : a + UNPACKED]
            bits = np.unpackbits(self.high[own], axis=1, bitorder="little") ^ np.uint8(zeros)
            rank = (k[a : a + UNPACKED] - before[own] + 1).astype(np.uint8)
            out[a : a + UNPACKED] = 64 * own + (np.cumsum(bits, axis=1, dtype=np.uint8) == rank[:, None]).argmax(1)
        return out

    def low_values(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros((len(i), 8), np.uint8)
        out[:, : self.low.shape[1]] = self.low[i]
        return out.view("<u8").ravel()

    def get(self, i: np.ndarray) -> np.ndarray:
        """The i-th numbers."""
        return (self.select(i) - i).astype(np.uint64) << np.uint64(8 * self.low.shape[1]) | self.low_values(i)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1. Of the few numbers with the same high bits, the low ones are compared."""
        shift = np.uint64(8 * self.low.shape[1])
        high = (keys >> shift).astype(np.int64)
        end = self.select(high, zeros=True) - high
        at = np.where(high > 0, self.select(np.maximum(high - 1, 0), zeros=True) - high + 1, 0)
        low, out, open_ = keys & ((np.uint64(1) << shift) - np.uint64(1)), np.full(len(keys), -1), np.flatnonzero(at < end)
        while len(open_):
            same = self.low_values(at[open_]) == low[open_]
            out[open_[same]] = at[open_[same]]
            at[open_] += 1
            open_ = open_[~same & (at[open_] < end[open_])]
        return out


class Part(NamedTuple):
    """A part of the trie: coded words with their counts, coded pointers, predecessors, and quantised logarithms of the pairs' counts."""

    words: EliasFano
    count: np.ndarray
    pointers: EliasFano
    before: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, word: np.ndarray, before: np.ndarray, n: np.ndarray) -> Part:
        order = np.lexsort((before, word))
        word, before, n = word[order], before[order], n[order]
        first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (before[1:] != before[:-1])][: len(word)])
        word, before, n = word[first], before[first], np.add.reduceat(n, first) if len(first) else n
        start = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
        count = np.add.reduceat(n, start) if len(start) else n
        pointers = np.r_[start, len(word)].astype(np.uint64)
        return cls(EliasFano.encode(word[start], 64), count, EliasFano.encode(pointers, len(word).bit_length()), before, np.round(np.log10(n) / STEP).astype(np.uint16))

    def pairs(self, at: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often the words at these places follow the given ones: a successor search within each word's stretch."""
        low, end = (self.pointers.get(at + i).astype(np.int64) for i in (0, 1))
        high = end.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) // 2
            less = self.before[middle] < before[left]
            low[left[less]], high[left[~less]] = middle[less] + 1, middle[~less]
            left = left[low[left] < high[left]]
        hit = low < end
        hit[hit] = self.before[low[hit]] == before[hit]
        return np.where(hit, 10.0 ** (STEP * self.value[np.where(hit, low, 0)]), 0.0) if len(self.value) else np.zeros(len(at))


#: The arrays of a part in the order of its file, with their types and widths.
LAYOUT = [("high", np.uint8, 8), ("low", np.uint8, 0), ("ones", np.uint32, 1), ("count", np.int64, 1), ("high", np.uint8, 8), ("low", np.uint8, 0), ("ones", np.uint32, 1), ("before", np.uint32, 1), ("value", np.uint16, 1)]


def write_part(part: Part, folder: str) -> tuple[str, list[int]]:
    """Write a part to a file of its own; its name, and each array's rows and bytes a row."""
    arrays = [*part.words, part.count, *part.pointers, part.before, part.value]
    system, inside = shared_storage(folder)
    system.create_dir(inside, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{inside}/{name}") as file:
        for x in arrays:
            file.write(np.ascontiguousarray(x).tobytes() + bytes(-x.nbytes % 8))
    return name, [n for x in arrays for n in (len(x), x.nbytes // max(len(x), 1))]


def open_part(folder: str, name: str, sizes: list[int]) -> Part:
    """Map a part's file, or read it where the storage can't be mapped."""
    system, inside = shared_storage(folder)
    if system.type_name == "local":
        data = np.memmap(f"{inside}/{name}", np.uint8, "r")
    else:
        with system.open_input_file(f"{inside}/{name}") as file:
            data = np.frombuffer(file.read(), np.uint8)
    arrays, at = [], 0
    for (_, kind, width), rows, size in zip(LAYOUT, sizes[::2], sizes[1::2]):
        own = data[at : at + rows * size].view(kind)
        arrays.append(own.reshape(rows, size) if width != 1 else own)
        at += -(-rows * size // 8) * 8
    return Part(EliasFano(*arrays[:3]), arrays[3], EliasFano(*arrays[4:7]), *arrays[7:])


def tokens_in_turn(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and predecessor of each token, ends of texts included."""
    found = words(texts)
    word = np.insert(word_hashes(texts, found), found.first[1:], END)
    n = np.diff(found.first) + 1
    before = np.r_[END, word[:-1]]
    before[np.cumsum(n) - n] = END
    return np.repeat(np.arange(len(n)), n), word, before


def word_pairs(docs: DataFrame) -> DataFrame:
    """How often each word follows another: word, before (32 bits of its hash) and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, size=SLICE_BYTES):
            _, word, before = tokens_in_turn(texts)
            before = before & np.uint64(0xFFFFFFFF)
            _, first, n = np.unique(mix(word ^ (before * GOLDEN)), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (word[first], before[first], n)], ["word", "before", "n"])

    return docs.select("text").mapInArrow(run, "word long, before long, n long").groupBy("word", "before").agg(F.sum("n").alias("n"))


def part_of(word: np.ndarray, before: np.ndarray, often: np.ndarray, parts: int) -> np.ndarray:
    """The part that has a pair: by the word, or for words in `often` by both."""
    key = np.where(np.isin(word, often), word ^ (before * GOLDEN), word)
    return (mix(key) % np.uint64(parts)).astype(np.int64)


class Model(NamedTuple):
    """What tasks need to score texts: tokens and distinct words trained on, words of many predecessors with their counts, and the parts' files."""

    tokens: int
    distinct: int
    often: np.ndarray
    often_counts: np.ndarray
    folder: str
    files: dict[int, tuple[str, list[int]]]
    parts: int


def train(docs: DataFrame) -> Model:
    """Build the trie of all texts."""
    spark = docs.sparkSession
    pairs = stored(word_pairs(docs), "word-pairs")
    with brief_shuffles(spark):
        counts = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("pairs"))
        counts = stored(counts, "word-counts")
        tokens, distinct, n_pairs = counts.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count("*"), F.sum("pairs")))).first()
        parts = 1 + n_pairs // PAIRS_PER_PART
        many = counts.where(F.col("pairs") > n_pairs / (8 * parts)).toPandas()  # fewer than 8 * parts
        often, folder = np.sort(many["word"].to_numpy(np.int64).view(np.uint64)), fresh_dir(spark, "language-model")
        often_counts = many["n"].to_numpy(np.int64)[np.argsort(many["word"].to_numpy(np.int64).view(np.uint64))]

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = part_of(*(batch.column(x).to_numpy().view(np.uint64) for x in ("word", "before")), often, parts)
                yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns], ["part", *batch.schema.names])

        def build(table: pa.Table) -> pa.Table:
            word, before, n = (table.column(x).to_numpy() for x in ("word", "before", "n"))
            name, sizes = write_part(Part.build(word.view(np.uint64), before.astype(np.uint32), n), folder)
            return pa.table({"part": [table.column("part")[0].as_py()], "name": [name], "sizes": [sizes]})

        dealt = pairs.mapInArrow(deal, "part long, word long, before long, n long")
        files = dealt.groupBy("part").applyInArrow(build, "part long, name string, sizes array<long>").collect()  # a row for each part
    return Model(tokens, distinct, often, often_counts, folder, {r.part: (r.name, r.sizes) for r in files}, parts)


def token_scores(model: Model, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count in training and log10 probability of each token, which follow each other as in their texts."""
    before = before & np.uint64(0xFFFFFFFF)
    _, first, same = np.unique(mix(word ^ (before * GOLDEN)), return_index=True, return_inverse=True)
    word_, before_ = word[first], before[first]
    count, together = np.zeros(len(first), np.int64), np.zeros(len(first))
    part = part_of(word_, before_, model.often, model.parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(model.parts + 1))
    for p, (name, sizes) in model.files.items():
        own = order[cuts[p] : cuts[p + 1]]
        if not len(own):
            continue
        trie = open_part(model.folder, name, sizes)
        distinct, place = np.unique(word_[own], return_inverse=True)
        at = trie.words.find(distinct)[place]
        own, at = own[at >= 0], at[at >= 0]
        count[own], together[own] = trie.count[at], trie.pairs(at, before_[own].astype(np.uint32))
    if len(model.often):
        at = np.minimum(np.searchsorted(model.often, word_), len(model.often) - 1)
        count = np.where(model.often[at] == word_, model.often_counts[at], count)
    return count[same], together[same]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each document by a model of those that aren't held out.

    Returns a row per input row: doc_id, held_out, n_tokens (words and one
    end), n_known (those that occur in training), train_tokens (all tokens
    trained on), base_score (by single words with one added to each count) and
    score (by the trie), both as decimal logarithms of the text's probability.
    Case of A-Z doesn't matter. Null and empty texts are an end alone; rows
    that repeat a doc_id are scored each; other columns are ignored; an empty
    table gives an empty result. Without training documents every word is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = train(rows.where("NOT held_out"))
    total = model.tokens + model.distinct + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, size=SLICE_BYTES):
            row, word, before = tokens_in_turn(texts)
            count, together = token_scores(model, word, before)
            # A token's predecessor is the token before it, or the end of a text.
            first = np.searchsorted(row, np.arange(texts.rows.num_rows))
            context = np.r_[0, count[:-1]]
            context[first] = count[first[1] - 1] if len(first) > 1 else count[-1]
            alone = (count + 1) / total
            p = np.where(context > 0, (1 - CONTEXT_SHARE) * alone + CONTEXT_SHARE * together / np.maximum(context, 1), alone)
            sums = [np.add.reduceat(x, first) for x in (np.ones(len(row), np.int64), (count > 0).astype(np.int64), np.log10(alone), np.log10(p))]
            train_tokens = np.full(len(first), model.tokens)
            columns = [texts.rows.column("doc_id"), texts.rows.column("held_out"), *map(pa.array, (*sums[:2], train_tokens, *sums[2:]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table; a seventh is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
