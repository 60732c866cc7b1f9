import random
import time

from riskpair.llm.decontamination import DIFFERENCE_COST, benchmark_overlaps, without_benchmark
from tests.llm.helpers import documents, with_clashing_columns

draw = random.Random(3)
WORDS = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
prose = lambda n: [draw.choice(WORDS) for _ in range(n)]


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")


def test_changed_words_and_punctuation_are_tolerated(spark):
    passage = prose(30)
    changed = [w if i % 6 else "other" for i, w in enumerate(passage)]
    texts = [
        " ".join(prose(50) + passage + prose(50)),
        " ".join(prose(9) + changed),
        ", ".join(w.upper() for w in passage) + ".",
        " ".join(prose(200)),
        " ".join(passage[:5] + prose(40)),
        None,
        "",
        " ".join(prose(20_000) + passage),
    ]
    docs = with_clashing_columns(documents(spark, texts + texts))
    bench = items(spark, [" ".join(prose(25)), " ".join(passage), None, "", "two words"])
    found = benchmark_overlaps(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in (0, 1, 2, 7, 8, 9, 10, 15)]
    whole = next(r for r in found if r.doc_id == 0)
    assert (whole.n_matched, whole.n_aligned, whole.doc_word, whole.item_word) == (30, 30, 50, 0)
    kept = without_benchmark(docs, bench)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 11, 12, 13, 14]
    # The same benchmark searched for in several blocks.
    assert sorted(map(tuple, benchmark_overlaps(docs, bench, block_chars=100).collect())) == sorted(map(tuple, found))
    assert without_benchmark(docs, bench, block_chars=100).count() == 8


def plain_overlaps(text, item):
    """The best stretch of two texts laid side by side in every way."""
    best = 0
    for shift in range(-len(item), len(text)):
        total = matched = 0
        for i, word in enumerate(item):
            equal = 0 <= i + shift < len(text) and text[i + shift] == word
            total, matched = (total + 1, matched + 1) if equal else (total - DIFFERENCE_COST, matched)
            if total < 0:
                total = matched = 0
            best = max(best, matched if equal else 0)
    return best


def test_agrees_with_laying_texts_side_by_side_in_every_way(spark):
    few = lambda n: [draw.choice("ab") for _ in range(n)]
    texts = [["a"] * 40, ["a", "b"] * 30, few(60), few(90) + prose(10), prose(60), prose(20) + ["a"] * 15]
    bench = [["a"] * 25, ["b", "a"] * 12, few(20), prose(20)]
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(spark, [" ".join(x) for x in texts]), items(spark, [" ".join(x) for x in bench])).collect()}
    want = {(i, k): plain_overlaps(x, y) for i, x in enumerate(texts) for k, y in enumerate(bench)}
    assert found <= {x for x, n in want.items() if n >= 10}
    # Every stretch without a difference has a seed.
    exact = lambda x, y: any(x[i : i + 10] == y[k : k + 10] for i in range(len(x) - 9) for k in range(len(y) - 9))
    assert {(i, k) for i, k in want if exact(texts[i], bench[k])} <= found


def test_a_page_of_equal_words_takes_seconds(spark):
    docs, bench = documents(spark, ["same " * 100_000, "other words"]), items(spark, ["same " * 400])
    began = time.perf_counter()
    assert [r.n_matched for r in benchmark_overlaps(docs, bench).collect()] == [400]
    assert time.perf_counter() - began < 30


def test_empty_tables(spark):
    docs, bench = documents(spark, ["a b c"]), items(spark, ["a b c"])
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert benchmark_overlaps(docs, bench.limit(0)).count() == 0
    assert without_benchmark(docs, bench.limit(0)).count() == 1
