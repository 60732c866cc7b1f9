from pyspark.sql import functions as F

from riskpair.llm.licenses import TEXTS, document_licenses, find_licenses
from tests.llm.helpers import documents, with_clashing_columns

FILES = {
    "LICENSE": "Released under the MIT License.", "a/readme": "words " * 50, "b/LICENSE": "Licensed under the Apache License, Version 2.0.",
    "b/c/d/code": "many words here", "b/c/own": "licensed under CC BY-NC 4.0!\n" + "more words " * 40, "b/x": None, "bc/y": "", "z": "a driving licence is needed to drive this car",
}


def test_own_notice_or_nearest_ancestor(spark):
    paths = list(FILES)
    docs = with_clashing_columns(documents(spark, list(FILES.values()))).withColumn("path", F.element_at(F.array(*map(F.lit, paths)), (F.col("doc_id") + 1).cast("int")))
    rows = {r.path: (r.license, r.license_dir) for r in find_licenses(docs).collect()}
    assert rows == {
        "LICENSE": ("mit", None), "a/readme": ("mit", ""), "b/LICENSE": ("apache-2.0", None), "b/c/d/code": ("apache-2.0", "b"),
        "b/c/own": ("cc-by-nc-4.0", None), "b/x": ("apache-2.0", "b"), "bc/y": ("mit", ""), "z": ("mit", ""),
    }
    assert find_licenses(docs.unionAll(docs).withColumn("path", F.lit(None).cast("string"))).where("license IS NOT NULL").count() == 3 * 2
    assert find_licenses(docs.limit(0)).count() == 0


def test_versions_and_negated_notices(spark):
    notices = {
        "GNU General Public License, version 2": "gpl-2.0", "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "GNU General Public License v2.0": "gpl-2.0", "GNU Lesser General Public License, version 2.1": "lgpl-2.1", "GNU General Public License, version 1": None,
        "This is not released under the MIT License": None, "This isn't licensed under the MIT License": None, "Released under the MIT License": "mit",
        "Licensed under the Apache License, Version 1.1": None, "you may not use this file except in compliance with the Apache License, Version 2.0": "apache-2.0",
    }
    docs = spark.createDataFrame([(i, f"{i}/file", text) for i, text in enumerate(notices)], "doc_id long, path string, text string")
    assert [r.license for r in sorted(find_licenses(docs).collect())] == list(notices.values())


def test_whole_licences_cover_their_directories(spark):
    texts = {x.stem: x.read_text() for x in TEXTS.glob("*.txt")}
    texts["mit"] = texts["mit"].replace("<year> <copyright holders>", "2031 Some Person and Others")
    texts["cc-by-sa-4.0"] = texts.pop("creative-commons")
    texts["cc-by-nc-4.0"] = texts["cc-by-sa-4.0"].replace("ShareAlike", "NonCommercial")
    files = {f"{name}/{file}": text for name, own in texts.items() for file, text in (("LICENSE", own), ("src/code", "many words here"))}
    files["notes/about"] = "Released under the MIT License. " + "other words of a long text " * 40
    files["notes/more"] = "many words here"
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(files.items())], "doc_id long, path string, text string")
    rows = {r.path: r.license for r in find_licenses(docs).collect()}
    assert rows == {path: None if path == "notes/more" else "mit" if path == "notes/about" else path.split("/")[0] for path in files}


def test_notices_of_the_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    notices = {"gpl-3.0": "GNU General Public License, version 3.", "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.", "mit": "Released under the MIT License.", "apache-2.0": "Apache License, Version 2.0."}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_licenses(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in (r for r in rows if r.license_dir is None):
        named = [k for k, v in notices.items() if v in texts[r.doc_id]]
        assert r.license in named if named else r.license is None
