import re
import time
from collections import Counter

from riskpair.llm.quality import RULES, good_documents, measure_quality, rule_order
from tests.llm.helpers import documents, with_clashing_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    phrases = list(zip(words, words[1:], words[2:]))
    often = Counter(phrases)
    covered = {i + k for i, x in enumerate(phrases) if often[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>") if text else 0, len(lines) - len(set(lines)), len(covered), failed


GOOD = " ".join(f"word{i}" for i in range(60))
TEXTS = {
    0: None, 1: "", 2: " \t\n\x0b ", 3: "a b", 4: "a b a b a b", 5: "x x x x x x", 6: "é ü a b 😀 #<|>", 7: "one\n one\none\n\n\none \r\n",
    8: GOOD, 9: GOOD + "\n" + GOOD, 10: GOOD + "\n" + " ".join(GOOD.split()[:20]), 11: GOOD.replace(" ", "### "), 12: GOOD.replace(" ", "!! "),
    13: GOOD + "\nsame\nsame\nsame\nsame", 14: "a b c " * 3000, 15: "x" * 50_000, 16: GOOD,
}


def test_statistics_match_a_plain_count(spark):
    rows = measure_quality(with_clashing_columns(documents(spark, TEXTS))).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(TEXTS[r.doc_id]), r.doc_id
    assert {r.doc_id for r in rows if r.kept} == {8, 10, 16}


def test_filter_agrees_and_keeps_columns(spark):
    docs = with_clashing_columns(documents(spark, TEXTS))
    out = good_documents(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [8, 10, 16]
    assert good_documents(docs.limit(0)).count() == 0 == measure_quality(docs.limit(0)).count()


def test_filtering_takes_time_in_proportion_to_the_text(spark):
    def seconds(n):
        docs = documents(spark, [" ".join(f"w{i}" for i in range(n))] * 8).coalesce(1)
        out = measure_quality(docs).where("NOT base_failed")
        out.collect()
        began = time.perf_counter()
        assert len(out.collect()) == 8
        return time.perf_counter() - began

    assert seconds(40_000) < 1 + 12 * seconds(10_000)


def test_rules_that_reject_nothing_come_last(spark):
    docs = documents(spark, [GOOD.replace(" ", "### ")] * 300)
    order = rule_order(docs)
    assert sorted(order) == sorted(RULES) and order[0] == "symbols"


def test_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = measure_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.99 * len(rows)
