"""Score documents for abusive language, misspelled terms included.

A lexicon of word stems is learned from labelled documents: those that abuse
uses far more often than other text. The lexicon is a trie, intersected with a
Levenshtein automaton that lets one character differ, and every word of every
text runs through the product. A window around each hit tells quoted terms
from abuse, and a logistic regression turns both into a score.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import stored
from riskpair.llm.textbytes import Texts, text_slices

#: Labelled documents that a model learns from at most; more don't change it.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 2_000
TOXIC = 0.7
SHORTEST_STEM = 4
#: Stems from this length on may differ in a character after the first.
SHORTEST_FUZZY = 5
#: Standard errors that a stem's log-odds must lie above 0.
CERTAINTY = 3.0
#: How many times as often toxic documents must use a stem as others.
TIMES_AS_OFTEN = 10
#: Toxic documents of a hundred that a stem must occur in.
LEAST_PERCENT = 1

CODES = sys.maxunicode + 1
WINDOW_CHARS = 40
QUOTES = "\"«»“”„‟‹›「」『』"
REPORTING = ("said", "called", "quote", "says", "sagte", "nannte", "dijo", "llamó", "a dit", "appelé")

#: Characters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese), where a term can begin at any of them.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U000323af]"
SHORTEST_UNSPACED = 2


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: the lower-cased one, whether it is in words, and whether it is in UNSPACED."""
    every = [chr(i) for i in range(CODES)]
    lowered = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in every], np.uint32)
    lowered[ord("ς")] = ord("σ")
    unspaced = np.zeros(CODES, bool)
    unspaced[[m.start() for m in re.finditer(UNSPACED, "".join(every))]] = True
    return lowered, np.array([unicodedata.category(c)[0] in "LMN" for c in every]), unspaced


class Model(NamedTuple):
    """Weights of stems, and of the features of a document."""

    stems: dict[str, float]
    weights: list[float]


class Automaton:
    """The product of a stem trie and a Levenshtein automaton, made deterministic as it is used.

    A state is a set of (trie node, edits so far). Words may go on after a stem.
    """

    def __init__(self, stems: dict[str, float]):
        self.terms = list(stems)
        self.nodes: list[dict[int, int]] = [{}, {}]  # roots of the stems with and without room for an edit
        self.ends: dict[int, int] = {}
        letters = sorted({c for term in stems for c in term})
        self.symbols = np.zeros(CODES, np.int32)
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        exact: set[int] = {1}
        for number, term in enumerate(self.terms):
            node = int(len(term) < SHORTEST_FUZZY)
            for c in self.symbols[[ord(c) for c in term]].tolist():
                if c not in self.nodes[node]:
                    self.nodes[node][c] = len(self.nodes)
                    self.nodes.append({})
                    if node in exact:
                        exact.add(self.nodes[node][c])
                node = self.nodes[node][c]
            self.ends[node] = number
        self.rigid = exact | {0}  # the first character must be right
        self.sets: dict[frozenset, int] = {}
        self.known: list[frozenset] = []
        self.table = np.full((1024, len(letters) + 1), -1, np.int32)
        self.hits = np.full(1024, -1)
        self.last_hits = np.full(1024, -1)  # of words that end there, with the stem's last character missing
        self.state(frozenset())
        self.start = self.state(frozenset({(0, 0), (1, 0)}))

    def state(self, places: frozenset) -> int:
        """Number of a state; its hit is 2 * term + edits, or -1."""
        if places not in self.sets:
            self.sets[places] = number = len(self.known)
            self.known.append(places)
            if number == len(self.hits):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.hits = np.concatenate([self.hits, np.full_like(self.hits, -1)])
                self.last_hits = np.concatenate([self.last_hits, np.full_like(self.last_hits, -1)])
            self.hits[number] = min(((e, 2 * self.ends[n] + e) for n, e in places if n in self.ends), default=(0, -1))[1]
            short = (self.ends[x] for n, e in places if not e and n not in self.rigid for x in self.nodes[n].values() if x in self.ends)
            self.last_hits[number] = min((2 * term + 1 for term in short), default=-1)
        return self.sets[places]

    def after(self, places: frozenset, c: int) -> frozenset:
        out = set()
        for node, edits in places:
            children = self.nodes[node]
            if c in children:
                out.add((children[c], edits))
            if not edits and node not in self.rigid:
                out.add((node, 1))
                for child in children.values():
                    out.add((child, 1))
                    if c in self.nodes[child]:
                        out.add((self.nodes[child][c], 1))
        return frozenset(x for x in out if not (x[1] and (x[0], 0) in out))

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        out = self.table[states, symbols]
        if (new := out < 0).any():
            for s, c in np.unique(np.stack([states[new], symbols[new]], 1), axis=0).tolist():
                target = self.state(self.after(self.known[s], c))
                self.table[s, c] = target
            out = self.table[states, symbols]
        return out

    def search(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with a hit, and their hits, exact ones before others."""
        symbols, best = self.symbols[codes], np.full(len(start), -1)
        active, states, at = np.arange(len(start)), np.full(len(start), self.start), 0
        while len(active):
            states = self.step(states, symbols[start[active] + at])
            hit = self.hits[states]
            better = (hit >= 0) & ((best[active] < 0) | (hit % 2 < best[active] % 2))
            best[active[better]] = hit[better]
            at += 1
            over = start[active] + at == end[active]
            ended = active[over & (best[active] < 0)]
            best[ended] = self.last_hits[states[over & (best[active] < 0)]]
            alive = (states > 0) & ~over
            active, states = active[alive], states[alive]
        found = np.flatnonzero(best >= 0)
        return found, best[found]


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, and where each text begins."""
    first = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)][texts.offsets]
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return character_tables()[0][codes], first


def is_quoted(before: np.ndarray, behind: np.ndarray) -> bool:
    """Whether quotation marks or a word of reporting surround a term."""
    before, behind = (x.astype("<u4").tobytes().decode("utf-32-le") for x in (before, behind))
    return any(q in before for q in QUOTES) and any(q in behind for q in QUOTES) or any(x in before for x in REPORTING)


def features(texts: Texts, automaton: Automaton, stems: dict[str, float]) -> np.ndarray:
    """A row per text: 1, evidence from exact, misspelled and quoted terms, and length."""
    codes, first = characters(texts)
    _, in_word, unspaced = character_tables()
    inside = np.r_[False, in_word[codes], False]
    edges = np.diff(inside.astype(np.int8))
    begins, ends = edges[:-1] == 1, edges[1:] == -1
    joined = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(codes))]
    joined = joined[inside[joined] & inside[joined + 1]]
    begins[joined] = ends[joined - 1] = True
    start, end = np.flatnonzero(begins | (inside[1:-1] & unspaced[codes])), np.flatnonzero(ends) + 1
    end = end[np.searchsorted(end, start, "right")]
    evidence = np.zeros((len(first) - 1, 3))
    words, hits = automaton.search(codes, start, end)
    rows = np.searchsorted(first, start[words], "right") - 1
    for row, at, after, hit in zip(rows.tolist(), start[words].tolist(), end[words].tolist(), hits.tolist()):
        before, behind = (codes[max(first[row], a) : min(first[row + 1], b)] for a, b in ((at - WINDOW_CHARS, at), (after, after + WINDOW_CHARS)))
        evidence[row, 2 if is_quoted(before, behind) else hit % 2] += stems[automaton.terms[hit // 2]]
    n_words = np.diff(np.searchsorted(start, first))
    return np.column_stack([np.ones(len(n_words)), np.log1p(evidence), np.log1p(n_words) / 10])


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Stems that toxic texts (text, toxic) use far more often than others, with their log-odds.

    Near copies would lend weight to chance words. They mostly share the
    smallest hash of their three-word phrases, and one text for each counts.
    """
    words = F.split(F.translate(F.lower("text"), "ς", "σ"), r"[^\p{L}\p{M}\p{N}]+")
    begins = lambda word: F.filter(F.sequence(F.lit(1), F.length(word)), lambda i: (i == 1) | F.substr(word, i, F.lit(1)).rlike(UNSPACED))
    pieces = F.flatten(F.transform(F.filter(words, lambda x: x != ""), lambda x: F.transform(begins(x), lambda i: F.substr(x, i, F.lit(12)))))
    texts = labelled.select("toxic", F.when(F.col("text").rlike(UNSPACED), pieces).otherwise(words).alias("words")).where("size(words) > 2")
    smallest = F.expr("array_min(transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))")
    texts = stored(texts.groupBy(smallest.alias("phrase")).agg(F.max("toxic").alias("toxic"), F.min("words").alias("words")), "distinct-labelled")
    least = max(3.0, texts.where("toxic = 1").count() * LEAST_PERCENT / 100)
    words = texts.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
    shortest = lambda x: F.when(F.col(x).rlike(f"^{UNSPACED}"), SHORTEST_UNSPACED).otherwise(SHORTEST_STEM)
    words = words.withColumn("shortest", shortest("word")).where("length(word) >= shortest")
    counts = words.groupBy("word", "shortest").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    stems = counts.select(F.explode(F.expr("transform(sequence(shortest, least(length(word), 12)), i -> substring(word, 1, i))")).alias("stem"), "toxic", "clean")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = stems.where(F.length("stem") == shortest("stem")).agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log(total[0] / total[1])
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    likely = stems.withColumn("odds", odds).where((F.col("toxic") >= least) & (F.col("odds") > CERTAINTY * error) & (F.col("odds") > math.log(TIMES_AS_OFTEN)))
    rows = {r.stem: r for r in likely.orderBy(F.desc("toxic"), "stem").limit(12 * LEXICON_TERMS).collect()}
    letters, found = sorted({c for stem in rows for c in stem}), {}
    for stem in sorted(rows):
        if any(stem[:i] in rows for i in range(SHORTEST_UNSPACED, len(stem))):
            continue
        # A stem that mostly goes on with the same letter includes it.
        longest = stem
        while longer := next((x for c in letters if (x := longest + c) in rows and rows[x].toxic > 0.8 * rows[stem].toxic and rows[x].odds >= rows[longest].odds), None):
            longest = longer
        found[longest] = float(rows[longest].odds)
    return dict(sorted(found.items(), key=lambda x: -x[1])[:LEXICON_TERMS])


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with weights drawn towards 0."""
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from up to `training_rows` documents with a label `toxic` (0 or 1), chosen by a hash of doc_id."""
    chosen = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("labelled_id"), "toxic").dropDuplicates(["labelled_id"])
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(training_rows)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    labelled = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    stems = learn_stems(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(stems)
        for texts in text_slices(batches):
            x = np.column_stack([features(texts, automaton, stems), texts.rows.column("toxic").to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array(list(x))], ["x"])

    rows = labelled.mapInArrow(run, "x array<double>").toArrow().column("x").to_pylist()
    x = np.array(rows).reshape(-1, 6)
    return Model(stems, fit_weights(x[:, :-1], x[:, -1]).tolist())


def scores(texts: Texts, automaton: Automaton, model: Model) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features(texts, automaton, model.stems) @ np.array(model.weights), -30, 30)))


def score_toxicity(docs: DataFrame, model: Model, toxic: float = TOXIC) -> DataFrame:
    """How likely each document is toxic.

    Returns a row per input row: doc_id, score (0 to 1) and predicted (1 from
    `toxic` on). Null texts are empty and score as other texts without a hit;
    repeated rows are scored each; other columns are ignored; an empty table
    gives an empty result, and a model without labels to learn from scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(model.stems)
        for texts in text_slices(batches):
            score = scores(texts, automaton, model)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(score), pa.array((score >= toxic).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model, toxic: float = TOXIC) -> DataFrame:
    """The documents, all columns kept, that score below `toxic`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(model.stems)
        for texts in text_slices(batches):
            yield texts.rows.filter(pa.array(scores(texts, automaton, model) < toxic))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table; a third of its labels is held out from training."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
