"""Tell documents worth training on from junk by a cascade of cheap rules.

Each rule rejects by one statistic of the text. A document that one rule
rejects needs no other, so the rules run in the order that saves most: on a
sample, each one's share of rejected documents and its time are measured, and
those with the most rejections per second come first. The order changes the
speed alone, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import stored

SAMPLE_ROWS = 2_000

#: Shorter times on the sample count as this long.
LEAST_SECONDS = 0.002

WHITE = r"[\x20\x09-\x0D]+"

#: What is measured, as SQL over `text` and the array `words` of its words.
STATISTICS = {
    "n_words": "cast(size(words) as long)",
    "word_chars": rf"cast(length(regexp_replace(text, r'{WHITE}', '')) as long)",
    "n_symbols": "cast(length(regexp_replace(text, '[^#*$%&|<>]+', '')) as long)",
    "n_exclamations": "cast(length(text) - length(replace(text, '!', '')) as long)",
    "n_lines": r"cast(size(filter(split(text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]')) as long)",
    "n_dup_lines": r"""transform(array(filter(split(text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]')),
        x -> cast(size(x) - size(array_distinct(x)) as long))[0]""",
    # Windows of three words are hashed; equal ones lie side by side once sorted.
    # Then the places of repeated windows, in order, tell how many words they cover.
    # The array of words is bound first, so that it is made once for a text even where Spark moves this into a filter.
    "n_repeat_words": """transform(array(words), w -> transform(array(if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))),
        windows -> if(size(array_distinct(windows)) = size(windows), 0L,
            transform(array(sort_array(transform(windows, (x, i) -> struct(x, i)))), s ->
                transform(array(sort_array(transform(filter(s, (y, k) -> (k > 0 and s[greatest(k - 1, 0)].x = y.x) or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].x = y.x)), y -> y.i))), p ->
                    aggregate(transform(p, (i, k) -> if(k = size(p) - 1, 3, least(3, p[least(k + 1, size(p) - 1)] - i))), 0L, (a, b) -> a + b))[0])[0]))[0])[0]""",
}

#: Statistics that measure_quality() returns.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Statistics = Mapping[str, Column]

#: Rules by name; true rejects.
RULES: dict[str, Callable[[Statistics], Column]] = {
    "too_short": lambda s: s["n_words"] < 50,
    "repeated_phrases": lambda s: 100 * s["n_repeat_words"] > 50 * s["n_words"],
    "repeated_lines": lambda s: 100 * s["n_dup_lines"] > 50 * s["n_lines"],
    "symbols": lambda s: 100 * s["n_symbols"] > 10 * s["n_words"],
    "exclamations": lambda s: 100 * s["n_exclamations"] > 10 * s["n_words"],
    "word_length": lambda s: ~s["word_chars"].between(2 * s["n_words"], 15 * s["n_words"]),
}
#: Rules that hold whatever else a caller asks for.
BASE_RULES = ("too_short", "repeated_phrases")


def with_words(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns, `text` (null is empty) and its `words`."""
    texts = docs.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("words", F.expr(f"array_remove(split(text, r'{WHITE}'), '')"))


def rule_order(docs: DataFrame, rules: Mapping[str, Callable[[Statistics], Column]] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, those with the most rejected documents per second first.

    Measured on about `sample_rows` documents drawn from all of them.
    """
    sample = stored(docs.select("doc_id", "text").sample(min(1.0, sample_rows / max(1, docs.count())), seed=1), "sample")
    statistics = {name: F.expr(sql) for name, sql in STATISTICS.items()}

    def run(rejects: Column) -> tuple[int, float]:
        rejected = with_words(sample).agg(F.count_if(rejects).alias("n"))
        rejected.first()  # compiles the rule
        began = time.perf_counter()
        return rejected.first().n, time.perf_counter() - began

    _, idle = run(F.size("words") < 0)  # what any rule's job takes besides the rule
    found = {name: run(rule(statistics)) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][0] / max(found[name][1] - idle, LEAST_SECONDS))


def passes(statistics: Statistics, order: list[str], rules: Mapping[str, Callable[[Statistics], Column]] = RULES) -> Column:
    """Whether no rule rejects; later rules are evaluated only where the earlier ones don't reject."""
    verdict = F.when(rules[order[0]](statistics), False)
    for name in order[1:]:
        verdict = verdict.when(rules[name](statistics), False)
    return verdict.otherwise(True)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, that no rule rejects. Null and empty texts are too short."""
    statistics = {name: F.expr(sql) for name, sql in STATISTICS.items()}
    return with_words(docs, F.struct("*").alias("document")).where(passes(statistics, rule_order(docs))).select("document.*")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each document.

    Returns a row per input row: doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in phrases of three that occur again), base_failed
    (too short or mostly repeated) and kept (no rule rejects it). Null texts
    are empty and fail; repeated rows are judged each; other columns are
    ignored; an empty table gives an empty result.
    """
    order = rule_order(docs)
    measured = with_words(docs, F.col("doc_id").cast("long").alias("doc_id")).withColumns({name: F.expr(STATISTICS[name]) for name in REPORTED})
    # Statistics that aren't reported are only evaluated for documents that the rules before them pass.
    statistics = {name: F.col(name) if name in REPORTED else F.expr(sql) for name, sql in STATISTICS.items()}
    base_failed = F.lit(False)
    for name in BASE_RULES:
        base_failed = base_failed | RULES[name](statistics)
    return measured.select("doc_id", *REPORTED, base_failed.alias("base_failed"), passes(statistics, order).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole documents table."""
    return measure_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
