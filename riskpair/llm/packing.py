"""Pack tokenised documents into as few fixed-length training sequences as can be.

Each document becomes its token ids and an end id; only documents longer than
a sequence are cut. Every task tokenises its own documents and keeps only the
pieces' lengths and checksums. Pieces are then dealt at random into groups
large enough that a group's last, partly filled sequence doesn't matter, and
each group is packed by best-two-fit: fill greedily, then swap a sequence's
smallest piece for two waiting ones that fit its gap more tightly.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.textbytes import LOWER_CODES, in_turn, prefix_hash, span_hash, text_slices, words
from riskpair.session import fresh_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_GROUP = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Punctuation that the tokenizer always splits from a letter or digit before it.
TRAILING = np.zeros(256, bool)
TRAILING[list(b".,!?;:#$%&*|")] = True

ALPHANUMERIC = np.array([chr(i).isalnum() and i < 128 for i in range(256)])


def letters_end(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where words can be cut before their trailing punctuation, else their ends.

    Cut words are far fewer than whole ones. The character before the cut must
    be sure to be a letter or digit, and the word free of characters with
    which the tokenizer joins letters and punctuation.
    """
    core = end.copy()
    active = np.arange(len(end))
    while len(active := active[TRAILING[data[core[active] - 1]] & (core[active] - 1 > start[active])]):
        core[active] -= 1
    last, before = data[core - 1], data[core - 2]
    letter = ALPHANUMERIC[last] | (before == 0xC3) & (last != 0x97) & (last != 0xB7)
    joining = np.r_[0, np.cumsum(np.isin(data, list(b"<>'")))]
    return np.where(letter & (joining[end] == joining[start]), core, end)


class WordEncoder:
    """Token ids of words, each distinct word encoded once.

    The vocabulary drops white space and starts afresh at it, so a text's ids
    are those of its words. At most `most` words are kept between slices, in
    arrays sorted by the words' hashes: about 40 bytes a word, so that even the
    many rare words of a large corpus are mostly known when they come again.
    """

    def __init__(self, vocabulary: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(vocabulary), most
        self.clear()

    def clear(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where sorted hashes are or belong among the known ones, and which are new."""
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        return at, new

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each word has."""
        hashes, where, back = np.unique(span_hash(prefix_hash(data, LOWER_CODES), start, end), return_index=True, return_inverse=True)
        at, new = self.look_up(hashes)
        if len(self.known) and len(self.known) + new.sum() > self.most:
            self.clear()
            at, new = self.look_up(hashes)
        if new.any():
            raw = data.tobytes()
            spans = zip(start[where[new]].tolist(), end[where[new]].tolist())
            found = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)
            found = [x.ids for x in found]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.known = np.insert(self.known, at[new], hashes[new])
            self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())]
            at += np.cumsum(new) - new
        at = at[back]
        return self.ids[in_turn(self.starts[at], self.lengths[at])], self.lengths[at]


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, vocabulary_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    `vocabulary_path` is a tokenizers JSON file on the driver, of a kind that
    starts afresh at white space. A null or empty text is its end id alone.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(vocabulary.value.encode())
        encoder = _encoders.setdefault(key, None) or WordEncoder(vocabulary.value)
        _encoders[key] = encoder
        for texts in text_slices(batches):
            found = words(texts)
            core = letters_end(texts.data, found.start, found.end)
            start, end = np.stack([found.start, core], 1).ravel(), np.stack([core, found.end], 1).ravel()
            ids, lengths = encoder.encode(texts.data, start, end)
            ends = np.r_[0, np.cumsum(lengths)][2 * found.first]
            rows = []
            for doc, a, b in zip(texts.rows.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(whole), sequence_tokens)):
                    part = whole[at : at + sequence_tokens]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it for each length.

    A bin takes the longest waiting piece that fits, again and again. If a gap
    is left, its smallest piece gives way to the two waiting ones that fill
    the widened gap best, when they fill more of it than the piece did.
    """
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    sizes = [n for n in range(room + 1) if waiting[n]]

    def take(n: int) -> int:
        i = waiting[n].pop()
        if not waiting[n]:
            del sizes[bisect_right(sizes, n) - 1]
        return i

    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while sizes:
        own, gap = [], room
        while k := bisect_right(sizes, gap):
            n = sizes[k - 1]
            own.append((n, take(n)))
            gap -= n
        if gap and sizes:
            least, piece = own[-1]
            low, high, best = 0, bisect_right(sizes, gap + least) - 1, (least, 0, 0)
            while low <= high and best[0] < gap + least:
                both = sizes[low] + sizes[high]
                if both > gap + least or low == high and len(waiting[sizes[low]]) < 2:
                    high -= 1
                    continue
                best = max(best, (both, sizes[low], sizes[high]))
                low += 1
            if best[0] > least:
                own[-1:] = [(n, take(n)) for n in best[1:]]
                if not waiting[least]:
                    insort(sizes, least)
                waiting[least].append(piece)
        place = 0
        for n, i in own:
            bins[i], places[i] = number, place
            place += n
        number += 1
    return bins, places


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add sequence_id and offset to stored pieces; each has 1 to sequence_tokens tokens."""
    groups = max(1, round(pieces.count() / pieces_per_group))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start"], kind="stable", ignore_index=True)
        bins, places = best_two_fit(rows["length"].to_numpy(), sequence_tokens)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 40) + bins, offset=places)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack whole documents into sequences of at most `sequence_tokens` tokens.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there, without gaps). Repeated doc_ids
    are packed as they come; null and empty texts are one end id; an empty
    table gives an empty result. Columns other than doc_id and text are ignored.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "pieces")
    token_pieces(docs, vocabulary_path, sequence_tokens, end_id).write.parquet(path)
    return pack_pieces(spark.read.schema(PIECES).parquet(path), sequence_tokens, pieces_per_group)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into 2048-token sequences with the vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
