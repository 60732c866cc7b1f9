import random

from pyspark.sql import functions as F

from riskpair.llm.near_duplicates import DEPTH, TREE_ROW, near_duplicates, neighbours, rare_shingle_pairs, without_near_duplicates
from tests.llm.helpers import documents, with_clashing_columns


def shingles(text, size):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size, percent=80):
    """Smallest linked id of each text, by comparing all pairs."""
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    return root, [len(x) for x in sets]


def changed(draw, words, n):
    words = list(words)
    for i in draw.sample(range(len(words)), n):
        words[i] = f"new{draw.random()}"
    return " ".join(words)


def check(docs, texts, size):
    rows = {r.doc_id: r for r in near_duplicates(docs, size).collect()}
    root, count = expected(texts, size)
    assert [rows[i].component_id for i in range(len(texts))] == root
    assert [rows[i].n_shingles for i in range(len(texts))] == count
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_groups_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    base = [[f"w{draw.randrange(3000)}" for _ in range(draw.choice([3, 5, 30, 150]))] for _ in range(40)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "é é é é é", "É é é é é"]
    for words in base:
        texts += [" ".join(words), " ".join(words).upper(), changed(draw, words, len(words) // 40), changed(draw, words, len(words) // 25)]
    draw.shuffle(texts)
    check(with_clashing_columns(documents(spark, texts)), texts, 4)


def test_documents_linked_only_through_one_of_many_are_found(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [changed(draw, words, 14) for _ in range(150)] + [" ".join(words)]
    check(documents(spark, texts), texts, 5)


def test_sets_behind_many_of_other_sizes_are_marked_as_crowded(spark):
    rows = [(0, bytes(2 * DEPTH), i, 100 if i in (0, 30) else 60) for i in range(31)]
    found = neighbours(spark.createDataFrame(rows, TREE_ROW).coalesce(1), 80).where("a = b").collect()
    assert {0, 30} <= {r.a for r in found}


def test_rare_shingles_find_every_similar_pair(spark):
    draw = random.Random(5)
    base = draw.sample(range(10**6), 60)
    sets = [sorted({*draw.sample(base, draw.randrange(45, 61)), *draw.sample(range(30), draw.randrange(8))}) for _ in range(120)]
    full = spark.createDataFrame(list(enumerate(sets)), "node long, hashes array<long>")
    groups = full.where("node < 40").select("node", (F.col("node") % 3).alias("root"))
    found = {(r.a, r.b) for r in rare_shingle_pairs(full, groups, 80).collect()}
    root = [i % 3 if i < 40 else i for i in range(120)]
    similar = {(a, b) for b in range(120) for a in range(b) if root[a] != root[b] and 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})}
    assert similar and similar <= found


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e f", "a b c d e f", None, "", "x y z"]
    docs = with_clashing_columns(documents(spark, texts))
    out = without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 2, 3, 4]
    assert without_near_duplicates(docs.limit(0)).count() == 0
