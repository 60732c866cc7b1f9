import random

import numpy as np
from pyspark.sql import functions as F

from riskpair.llm.toxicity import Automaton, Model, document_toxicity, score_toxicity, train, without_toxic
from tests.llm.helpers import documents, with_clashing_columns


def distance(a, b):
    """Edits between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        out = [i]
        for j, y in enumerate(b, 1):
            out.append(min(out[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = out
    return row[-1]


def test_automaton_finds_stems_within_one_edit():
    draw = random.Random(5)
    stems = {"banana": 1.0, "bandit": 1.0, "abba": 1.0, "cabbage": 1.0}
    automaton = Automaton(stems)
    for _ in range(3000):
        stem = draw.choice(list(stems))
        word = list(stem + draw.choice(["", "x", "ab"]))
        for _ in range(draw.randrange(3)):
            word[draw.randrange(1, len(word))] = draw.choice(["", "a", "b", "xy", "n"])
        word = "".join(word)
        near = {min((distance(word[:i], s), s) for i in range(len(word) + 1)) for s in stems if s[0] == word[0]}
        least = min((d for d, s in near if d == 0 or d == 1 and len(s) >= 5), default=None)
        codes = np.array([ord(c) for c in word])
        _, hits = automaton.search(codes, np.array([0]), np.array([len(word)]))
        assert (None if not len(hits) else hits[0] % 2) == least, word


# The terms of abuse here are made up for the test.
def abusive(draw, term):
    words = [f"w{draw.randrange(500)}" for _ in range(30)]
    words[10] = term
    return " ".join(words)


def test_misspelled_terms_count_and_clean_texts_stay(spark):
    draw = random.Random(6)
    texts = [abusive(draw, draw.choice(["grunfus", "blorkhead"])) if i % 4 == 0 else abusive(draw, "fine") for i in range(400)]
    docs = with_clashing_columns(documents(spark, texts + [None, "", "grunfos you w1", "w1 w2 blorkhed", "w3 w4"]))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    model = train(docs, labels)
    assert set(model.stems) == {"grunfus", "blorkhead"}
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(rows[i].predicted == (i % 4 == 0) for i in range(400))
    assert rows[400].predicted == rows[401].predicted == rows[404].predicted == 0
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id < 400").count() == 300
    empty = train(docs, labels.limit(0))
    assert isinstance(empty, Model) and {r.score for r in score_toxicity(docs, empty).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_terms_of_any_script_are_learned(spark):
    draw = random.Random(7)
    # Made-up terms and words in Cyrillic, Greek, Hebrew, Devanagari and Chinese characters.
    scripts = [("бвгдеж", "жгубрак", " "), ("αβγδελ", "ψωγβεδος", " "), ("אבגדהו", "הדגבאו", " "), ("कखगिुे", "गिकेखुक", " "), ("天地人山水火木金土日月星", "龘靐", "")]
    texts = []
    for letters, term, space in scripts:
        for i in range(120):
            words = ["".join(draw.choices(letters, k=5)) for _ in range(20)]
            texts.append(space.join(words[:10] + [term.upper()] * (i % 4 == 0) + words[10:]))
    docs = documents(spark, texts)
    labels = spark.range(len(texts)).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    rows = score_toxicity(docs, train(docs, labels)).collect()
    assert [r.doc_id for r in rows if r.predicted != (r.doc_id % 4 == 0)] == []


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == y] for y in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.005 * len(clean)
