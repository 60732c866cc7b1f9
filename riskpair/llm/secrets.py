"""Find passwords, keys and tokens in documents.

Three patterns name what is surely a secret. Other long strings are judged by a
battery of randomness tests: chi-squared uniformity over the inferred
encoding's alphabet, runs above and below its middle, and serial correlation.
Their combined result is held against that of ordinary words, joined up to the
string's length, and only strings that stand out at a bounded false-discovery
rate are reported, so that short strings need better evidence.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.textbytes import LOWER, Texts, in_turn, runs, text_slices

ASSIGN = re.compile(
    rb"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    rb"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
LEAST = {"assign": 6, "access": 20, "hex": 24}
KINDS = ("assign", "access", "hex", "random")

#: Alphabets of common encodings, the smallest first, each in the order of its values.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "alphanumeric": string.ascii_uppercase + string.ascii_lowercase + string.digits,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
VALUES = {name: np.array([symbols.find(chr(i)) for i in range(256)]) for name, symbols in ENCODINGS.items()}

LEAST_LENGTH = 20
#: Strings are compared with joined words of the greatest of these lengths that they have.
LENGTH_CLASSES = (20, 24, 28, 32, 40, 48, 64)
SCORE_STEPS = 100
FALSE_DISCOVERIES = 0.05
#: Ordinary words that count besides those of the documents, which may have few.
ORDINARY = """
The old harbour lies quiet in the early morning, when the first boats come back with their catch and the gulls
follow them over the water. People from the village wait on the stones with baskets, talk about the weather and
ask what the night has brought. Later the market opens, and by noon most of the fish is sold. In summer visitors
arrive by train, walk along the beach and eat in one of the small houses behind the church. Nobody here can say
how long this has been so, but a picture in the town hall shows the same boats, the same baskets and a very
similar crowd. When winter comes the nets are mended, letters are written, and children learn from their
grandparents which clouds mean wind and which of them only look dangerous.
"""


def table(symbols: str) -> np.ndarray:
    return np.isin(np.arange(256), list(symbols.encode()))


LONG_STRING = table(string.ascii_letters + string.digits + "+/_-")
HEX_DIGIT = table(string.digits + "abcdef")
LETTER = table(string.ascii_letters)


erfc = np.vectorize(math.erfc, otypes=[float])


def tail(z: np.ndarray) -> np.ndarray:
    """Chance that a normal value is as far from 0 as z."""
    return erfc(np.abs(z) / math.sqrt(2))


def battery(own: np.ndarray, size: int) -> np.ndarray:
    """Combined p-value of each row, a string of values below `size`."""
    rows, n = own.shape
    counts = np.bincount((own + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    uneven = (counts**2).sum(1) * size / n - n
    # With few symbols for each letter the statistic's own variance is used.
    p1 = erfc((uneven - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n) / math.sqrt(2)) / 2
    high = own >= size / 2
    a = high.sum(1)
    expected = 1 + 2 * a * (n - a) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    changes = (high[:, 1:] != high[:, :-1]).sum(1)
    p2 = np.where(spread > 0, tail((1 + changes - expected) / np.sqrt(np.where(spread > 0, spread, 1))), 0.0)
    off = own - own.mean(1, keepdims=True)
    p3 = tail(((off[:, 1:] * off[:, :-1]).sum(1) / np.maximum((off**2).sum(1), 1e-9) + 1 / n) * math.sqrt(n))
    half = -sum(np.log(np.maximum(p, 1e-300)) for p in (p1, p2, p3))
    return np.exp(-half) * (1 + half + half * half / 2)


def randomness(value: bytes) -> float:
    """Combined p-value of the battery: near 0 for ordinary text, even between 0 and 1 for random strings."""
    codes = np.frombuffer(value, np.uint8)
    own, size = next(((x, len(ENCODINGS[k])) for k, v in VALUES.items() if (x := v[codes]).min() >= 0), (None, 0))
    return 0.0 if own is None else float(battery(own[None], size)[0])


def steps(p: np.ndarray) -> np.ndarray:
    """Scores of p-values."""
    return np.minimum(SCORE_STEPS - 1, (p * SCORE_STEPS).astype(int))


def certain_spans(texts: Texts) -> dict[int, list[tuple[int, int, str]]]:
    """By row: start, end and kind of what the patterns find, in bytes from the slice's start."""
    found: dict[int, list[tuple[int, int, str]]] = {}
    data, offsets = texts.data, texts.offsets
    rows_with = lambda at: np.unique(np.searchsorted(offsets, at, "right") - 1).tolist()
    for row in rows_with(np.flatnonzero((data == ord("=")) | (data == ord(":")))):
        for m in ASSIGN.finditer(data[offsets[row] : offsets[row + 1]].tobytes()):
            if len(m[2]) >= LEAST["assign"]:
                found.setdefault(row, []).append((int(offsets[row]) + m.start(), int(offsets[row]) + m.end(), "assign"))
    capital = np.flatnonzero(data[:-1] == ord("K")) if len(data) else np.zeros(0, int)
    for row in rows_with(capital[(data[capital - 1] == ord("A")) & (data[capital + 1] == ord("I"))]):
        for m in ACCESS.finditer(data[offsets[row] : offsets[row + 1]].tobytes()):
            if m.end() - m.start() >= LEAST["access"]:
                found.setdefault(row, []).append((int(offsets[row]) + m.start(), int(offsets[row]) + m.end(), "access"))
    digits = runs(texts, HEX_DIGIT)
    for i in np.flatnonzero(digits.end - digits.start >= LEAST["hex"]).tolist():
        row = int(np.searchsorted(offsets, digits.start[i], "right") - 1)
        found.setdefault(row, []).append((int(digits.start[i]), int(digits.end[i]), "hex"))
    return {row: sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]))) for row, spans in found.items()}


def long_strings(texts: Texts, certain: dict[int, list[tuple[int, int, str]]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, start, end, length class and score of long strings with a digit outside the certain spans."""
    found = runs(texts, LONG_STRING)
    for i in np.flatnonzero(found.end - found.start >= LEAST_LENGTH).tolist():
        start, end = int(found.start[i]), int(found.end[i])
        row = int(np.searchsorted(texts.offsets, start, "right") - 1)
        if any(a < end and start < b for a, b, _ in certain.get(row, ())):
            continue
        value = texts.data[start:end].tobytes()
        if any(48 <= x < 58 for x in value):
            yield row, start, end, sum(end - start >= x for x in LENGTH_CLASSES) - 1, int(steps(randomness(value) * np.ones(1))[0])


def joined_words(texts: Texts) -> Iterator[np.ndarray]:
    """For each length class, the scores of strings of that length made of each text's ordinary words.

    The words are joined without regard to case and cut into strings of each
    length in turn.
    """
    found = runs(texts, LONG_STRING)
    others = np.r_[0, np.cumsum(~LETTER[texts.data])]
    ordinary = others[found.end] == others[found.start]
    start, end = found.start[ordinary], found.end[ordinary]
    letters = LOWER[texts.data[in_turn(start, end - start)]].astype(int) - ord("a")
    first = np.r_[0, np.cumsum(end - start)][np.searchsorted(start, texts.offsets)]
    turn, before = sum(LENGTH_CLASSES), 0
    for length in LENGTH_CLASSES:
        n = np.maximum(np.diff(first) - before - length + turn, 0) // turn
        at = np.repeat(first[:-1] + before, n) + turn * in_turn(np.zeros(len(n), int), n)
        yield steps(battery(letters[at[:, None] + np.arange(length)], 26))
        before += length


def ordinary_scores() -> np.ndarray:
    """How often the words of ORDINARY, joined from each letter on, have each score: a row for each length class."""
    letters = np.array([ord(c) - ord("a") for c in ORDINARY.lower() if c.isalpha()])
    at = np.arange(len(letters))[:, None]
    return np.stack([np.bincount(steps(battery(letters[(at + np.arange(n)) % len(letters)], 26)), minlength=SCORE_STEPS) for n in LENGTH_CLASSES])


def score_limits(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> list[int]:
    """For each length class, the least score at which a string with digits is reported.

    Counts scores over all documents. A score's p-value is the share of joined
    ordinary words of the class that reach it; the step-up rule over all
    strings then bounds the expected share of false reports.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(LENGTH_CLASSES), SCORE_STEPS), np.int64)
        for texts in text_slices(batches):
            for group, found in enumerate(joined_words(texts)):
                counts[0, group] += np.bincount(found, minlength=SCORE_STEPS)
            for *_, group, score in long_strings(texts, certain_spans(texts)):
                counts[1, group, score] += 1
        has_digit, group, score = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(has_digit == 1), pa.array(group), pa.array(score), pa.array(counts[has_digit, group, score])], ["has_digit", "length_class", "score", "n"]
        )

    scores = docs.select("text").mapInArrow(run, "has_digit boolean, length_class long, score long, n long")
    counts = np.zeros((2, len(LENGTH_CLASSES), SCORE_STEPS))
    for x in scores.groupBy("has_digit", "length_class", "score").agg(F.sum("n").alias("n")).collect():
        counts[int(x.has_digit), x.length_class, x.score] = x.n
    words = counts[0] + ordinary_scores()
    p = (1 + words[:, ::-1].cumsum(1)[:, ::-1]) / (1 + words.sum(1, keepdims=True))
    strings = counts[1].sum()
    best = 0.0
    for limit in np.unique(p):
        if limit * strings <= false_discoveries * counts[1][p <= limit].sum():
            best = limit
    return [int(np.argmax(own <= best)) if (own <= best).any() else SCORE_STEPS for own in p]


def secret_spans(texts: Texts, limits: list[int]) -> dict[int, list[tuple[int, int, str]]]:
    """By row: all spans found, by start, then kind."""
    found = certain_spans(texts)
    more: dict[int, list[tuple[int, int, str]]] = {}
    for row, start, end, group, score in long_strings(texts, found):
        if score >= limits[group]:
            more.setdefault(row, []).append((start, end, "random"))
    return found | {row: sorted(found.get(row, []) + spans, key=lambda x: (x[0], KINDS.index(x[2]))) for row, spans in more.items()}


def scan_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """The secrets of each document.

    Returns a row per input row: doc_id, n_assign, n_access, n_hex (matches of
    the patterns), base_sha256 (of those spans) and spans (all, with those of
    kind `random` that the tests add), written kind:start:end by start, then
    kind, and joined by commas, in characters from the text's start. Null and
    empty texts have no spans; repeated rows are reported each; other columns
    are ignored; an empty table gives an empty result.
    """
    limits = score_limits(docs, false_discoveries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            out = [(0, 0, 0, hashlib.sha256(b"").hexdigest(), "")] * len(texts.rows)
            for row, spans in secret_spans(texts, limits).items():
                own = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
                chars = np.r_[0, np.cumsum((own & 0xC0) != 0x80)]
                place = [f"{kind}:{chars[a - texts.offsets[row]]}:{chars[b - texts.offsets[row]]}" for a, b, kind in spans]
                base = ",".join(x for x in place if not x.startswith("random"))
                count = Counter(kind for *_, kind in spans)
                out[row] = *(count[k] for k in KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), ",".join(place)
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(),) * 3 + (pa.string(),) * 2)]
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """The documents, all rows and columns kept, with each secret in `text` replaced by `mask`.

    Overlapping spans are replaced as one. Texts without secrets, null ones
    included, stay as they are.
    """
    limits = score_limits(docs, false_discoveries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            found = secret_spans(texts, limits)
            column = texts.rows.column("text").to_pylist() if found else []
            for row, spans in found.items():
                parts, at = [], int(texts.offsets[row])
                for a, b, _ in spans:
                    if a >= at:
                        parts += [texts.data[at:a].tobytes(), mask.encode()]
                    at = max(at, b)
                column[row] = b"".join([*parts, texts.data[at : texts.offsets[row + 1]].tobytes()]).decode()
            i = texts.rows.schema.get_field_index("text")
            yield texts.rows.set_column(i, texts.rows.schema.field(i), pa.array(column, texts.rows.schema.field(i).type)) if found else texts.rows

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole documents table for secrets."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
