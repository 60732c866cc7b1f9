import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from riskpair.llm import common_lines
from riskpair.llm.common_lines import line_drops, numbers, perfect_hash, taken_before, without_common_lines
from tests.llm.helpers import documents, with_clashing_columns

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(SPACE))


def expected(texts, least, min_chars=1):
    """What stays of each text, by counting lines in one dictionary."""
    found = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            found.setdefault(key(line), set()).add(i)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(found[key(x)]) < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def odd_texts(draw):
    pieces = ["menu", "Menu ", "\tMENU\r", "é", "É", "", " ", "a\x0bb", "\x85", "one two", "语言", "x" * 5000]
    texts = ["\n".join(draw.choice([*pieces, f"own {draw.random()}"]) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    return [None, "", "\n", "\n\n", "menu", "menu\n", "\nmenu", *texts, texts[0], texts[0]]


def test_drops_what_a_plain_count_drops(spark):
    texts = odd_texts(random.Random(1))
    for least, min_chars, keys_per_shard in ((2, 1, 3), (5, 2, 1 << 20), (1000, 1, 1 << 20)):
        rows = {r.doc_id: r for r in line_drops(with_clashing_columns(documents(spark, texts)), least, min_chars, keys_per_shard).collect()}
        assert [(rows[i].text or "", rows[i].n_lines, rows[i].n_dropped) for i in range(len(texts))] == expected(texts, least, min_chars)
        assert all((r.most_documents >= least) == (r.n_dropped > 0) for r in rows.values())


def test_a_large_index_is_read_again_for_each_stretch_of_text(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "CACHE_BYTES", 0)
    monkeypatch.setattr(common_lines, "LOOKUP_BYTES", 1)
    index, bits = common_lines.line_index(documents(spark, odd_texts(random.Random(2))), 2, 1, 2)
    first, again = ([s.number for s in common_lines.shards(index)] for _ in range(2))
    assert sorted(first) == sorted(again) and len(first) > 1 and not common_lines._kept


def test_rows_and_columns_stay(spark):
    docs = with_clashing_columns(documents(spark, ["a\nb", "a\nc", None, ""]))
    out = without_common_lines(docs, min_documents=2)
    assert out.schema == docs.schema
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(0, "b"), (1, "c"), (2, None), (3, "")]
    assert without_common_lines(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 20_000).astype(np.uint64))
    sizes, bits = perfect_hash(keys)
    assert sorted(numbers(keys, sizes, bits, taken_before(bits))) == list(range(len(keys)))
    assert 8 * len(bits) < 5 * len(keys)


def test_documents_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    want = {i: (hashlib.sha256(t.encode()).hexdigest(), n, d) for i, (t, n, d) in zip(texts, expected(list(texts.values()), 10))}
    rows = common_lines.document_lines(spark, f"{data_root}/sf0.001").where(F.col("doc_id").isNotNull()).collect()
    assert {r.doc_id: (r.kept_sha256, r.n_lines, r.n_dropped) for r in rows} == want
