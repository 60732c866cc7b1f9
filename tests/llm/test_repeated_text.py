import hashlib
import random
import tempfile

import numpy as np
import pyarrow as pa

from riskpair.llm import repeated_text
from riskpair.llm.repeated_text import document_repeats, remove_repeats
from riskpair.llm.textbytes import text_slices
from tests.llm.helpers import documents, with_clashing_columns


def check(rows, texts):
    """Compare with a plain search; texts by doc_id."""
    seen: set[bytes] = set()
    expected = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        removed = bytearray(len(data))
        for k, x in enumerate(windows):
            if x in seen:
                removed[k : k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(x for x, r in zip(data, removed) if not r)
        expected[i] = len(data), sum(removed), len(bytes(removed).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert len(rows) == len(texts)


def test_odd_and_copied_texts(spark):
    draw = random.Random(7)
    letters = lambda n: "".join(draw.choices("ab é", k=n))
    shared = [letters(n) for n in (49, 50, 51, 80, 400)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 200, "ab" * 100, shared[1], shared[0]]
    texts += ["".join(draw.choice([*shared, letters(30), shared[4][draw.randrange(200) :]]) for _ in range(4)) for _ in range(60)]
    docs = with_clashing_columns(documents(spark, texts))
    rows = remove_repeats(docs).collect()
    check(rows, dict(enumerate(texts)))
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_equal_stretches_have_equal_anchors_and_share_them_with_their_neighbours():
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefghij ", k=n))
    shared = letters(300)
    texts = pa.RecordBatch.from_pydict({"text": [letters(20_000), letters(31) + shared, letters(7) + shared + letters(40), shared[:49]]})
    (found,) = text_slices([texts])
    rows, places, _ = repeated_text.anchors(found)
    places = [places[rows == i] - found.offsets[i] for i in range(4)]
    assert np.diff(places[0]).max() <= repeated_text.PLACES and len(places[0]) < 0.075 * 20_000
    within = lambda at, start: set((at - start)[(at >= start + 50) & (at < start + 200)].tolist())
    assert within(places[1], 31) == within(places[2], 7) != set() and not len(places[3])


def test_contexts_of_a_frequent_anchor_do_not_meet_in_one_group(spark, monkeypatch):
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    shared, grouped, first_documents = letters(90), [], repeated_text.first_documents
    texts = [letters(40) + shared + letters(40) for _ in range(60)] + [shared[i : i + 65] for i in range(20)] + [letters(70) for _ in range(5)] * 2 + [None, ""]

    def watched(contexts, groups):
        grouped.append(contexts.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0)
        return first_documents(contexts, groups)

    monkeypatch.setattr(repeated_text, "first_documents", watched)
    monkeypatch.setattr(repeated_text, "FREQUENT_ANCHOR", 10, raising=False)
    check(remove_repeats(documents(spark, texts)).collect(), dict(enumerate(texts)))
    assert max(grouped) <= 10


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    check(document_repeats(spark, folder).collect(), {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()})


def test_another_number_of_input_splits_changes_nothing(spark):
    """Executors that come or go between the passes change how files are split."""
    folder = f"{tempfile.mkdtemp(prefix='riskpair-test-')}/documents"
    shared = "a passage of more than fifty bytes that every one of these documents has "
    documents(spark, [f"{i} {shared}{i * 7919} own" for i in range(200)]).repartition(6).write.parquet(folder)
    docs, found, key = spark.read.parquet(folder), [], "spark.sql.leafNodeDefaultParallelism"
    for splits in ("1", "11"):
        out = remove_repeats(docs)
        spark.conf.set(key, splits)
        found.append(sorted((r.doc_id, r.kept) for r in out.collect()))
    spark.conf.unset(key)
    assert found[0] == found[1] and len(found[0]) == 200 and shared.encode() in found[0][0][1] and shared.encode() not in found[0][1][1]
