"""All stages on a small folder of tables with odd rows. The abusive and secret texts are made up for the test."""

import random
import tempfile

import pytest

import corpus_pipeline
from riskpair.llm.components import stored
from tests.llm.helpers import documents, with_clashing_columns

draw = random.Random(7)
WORDS = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]
prose = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="riskpair-test-")
    page, passage = prose(200), prose(40)
    texts = {0: page, 1: page + " more", 2: prose(50) + " " + passage, 3: f"{prose(30)} password = s3cretvalue99 {prose(5)}", 4: None, 5: "", 6: prose(3000)}
    texts |= {i: f"{prose(20)} you stupid worthless idiot {prose(5)}" for i in range(100, 160)} | {i: prose(30) for i in range(200, 260)}
    docs = with_clashing_columns(documents(spark, texts))
    docs.unionAll(docs.where("doc_id = 6")).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i < 200)) for i in texts if i >= 100] + [(None, None, None), (6, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (None, "")], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stages(spark, docs, folder):
    """The documents that each stage but the last keeps, and the last one's pieces."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = out[name] = stored(stage(spark, docs, folder), name)
    return out


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stages(spark, docs, folder)
    assert all(out[name].columns == docs.columns for name in list(out)[:-1])
    ids = {name: {r.doc_id for r in x.select("doc_id").collect()} for name, x in out.items()}
    clean = {0, 2, 3, 4, 5, 6, *range(200, 260)}
    assert ids["toxicity"] == clean | {1} and ids["near_duplicates"] == clean
    assert ids["decontamination"] == ids["secrets"] == clean - {2} == ids["packing"]
    assert "s3cretvalue99" not in out["secrets"].where("doc_id = 3").first().text


def test_empty_tables(spark, folder):
    empty = tempfile.mkdtemp(prefix="riskpair-test-")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
