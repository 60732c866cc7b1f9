import math
import re
import tempfile
import zlib
from collections import Counter

import numpy as np

from riskpair.llm import language_model
from riskpair.llm.language_model import EliasFano, document_scores, score_texts
from tests.llm.helpers import documents, with_clashing_columns


def tokens(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check(rows, texts, held_out):
    counts = Counter(t for i, x in texts.items() if not held_out(i) for t in tokens(x))
    n, v = counts.total(), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(own), sum(t in counts for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)


def test_elias_fano_round_trip():
    draw = np.random.default_rng(1)
    for bits in (1, 13, 64):
        for n in (0, 1, 5, 3000, 100_000):
            keys = np.sort(draw.integers(0, 2**bits - 1, n, np.uint64, endpoint=True))
            coded = EliasFano.encode(keys, bits)
            assert (coded.get(np.arange(n)) == keys).all()
            others = np.r_[keys, draw.integers(0, 2**bits - 1, 500, np.uint64, endpoint=True)]
            found = coded.find(others)
            assert ((found >= 0) == np.isin(others, keys)).all() and (keys[found[found >= 0]] == others[found >= 0]).all()


def test_scores_of_odd_texts_in_one_or_many_parts(spark, monkeypatch):
    texts = dict(enumerate([None, "", " \n", "a A a é É", "a b c", "a b c", "b c a", "x" * 3000, "a " * 3000, "unseen words only"]))
    docs = with_clashing_columns(documents(spark, texts))
    rule = docs.doc_id % 5 == 4
    one = sorted(score_texts(docs, rule).collect())
    check(one, texts, lambda i: i % 5 == 4)
    monkeypatch.setattr(language_model, "PAIRS_PER_PART", 5)
    many = sorted(score_texts(docs, rule).collect())
    check(many, texts, lambda i: i % 5 == 4)
    assert all(abs(a.score - b.score) <= 0.002 * a.n_tokens for a, b in zip(one, many))
    assert score_texts(docs.limit(0), rule).count() == 0


def test_scores_use_the_exact_counts_of_pairs_and_predecessors(spark, monkeypatch):
    texts = ["a b a c", "a b", "b c a b d", "a a", None, "d a b"] * 3 + ["a b c d e"]
    trained = [tokens(x) for x in texts[:-1]]
    alone = Counter(t for own in trained for t in own)
    pairs = Counter(p for own in trained for p in zip([None, *own], own))
    total = alone.total() + len(alone) + 1

    def score(own):
        return sum(math.log10(0.9 * (alone[t] + 1) / total + 0.1 * pairs[b, t] / alone[b] if alone[b] else (alone[t] + 1) / total) for b, t in zip([None, *own], own))

    docs = documents(spark, texts)
    for pairs_per_part in (language_model.PAIRS_PER_PART, 2):
        monkeypatch.setattr(language_model, "PAIRS_PER_PART", pairs_per_part)
        for r in score_texts(docs, docs.doc_id == len(texts) - 1).collect():
            own = tokens(texts[r.doc_id])
            assert abs(r.score - score(own)) <= language_model.STEP * len(own) / 2 + 1e-9


def test_words_with_many_predecessors_are_split_over_parts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PAIRS_PER_PART", 100)
    docs = documents(spark, [" ".join(f"w{i} the" for i in range(1000))])
    model = language_model.train(docs)
    assert len(model.often) == 1 and model.often_counts.tolist() == [1000]
    sizes = [len(language_model.open_part(model.folder, *file).before) for file in model.files.values()]
    assert sum(sizes) == 2001 and max(sizes) < 1000


def test_another_number_of_input_splits_changes_nothing(spark):
    """Executors that come or go between the passes change how files are split."""
    folder = f"{tempfile.mkdtemp(prefix='riskpair-test-')}/documents"
    documents(spark, [f"a b {i % 7} c{i}" for i in range(500)]).repartition(6).write.parquet(folder)
    docs, found, key = spark.read.parquet(folder), [], "spark.sql.leafNodeDefaultParallelism"
    for splits in ("1", "11"):
        scores = score_texts(docs, docs.doc_id % 3 == 0)
        spark.conf.set(key, splits)
        found.append(sorted(scores.collect()))
    spark.conf.unset(key)
    assert found[0] == found[1] and len(found[0]) == 500


def test_frequent_successors_are_likelier_than_rare_and_unknown_ones(spark):
    docs = documents(spark, ["a b", "a b", "a c", "b a", "a b", "a c", "a z"])
    scores = [r.score for r in sorted(score_texts(docs, docs.doc_id >= 4).collect())]
    assert 0 > scores[4] > scores[5] > scores[6]


def test_held_out_documents_are_likelier_than_by_single_words(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_scores(spark, folder).collect()
    check(rows, texts, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)
