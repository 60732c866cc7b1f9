"""Find the licence of each document, its own or its directory's.

Sentences that speak of a licence are compared with templates by the cosine of
their TF-IDF vectors, and whole documents with whole licences. A document that is
little else than such a sentence, or a whole licence, is a licence file: it covers every document in its directory and below that names
no licence itself and has no nearer licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import stored

#: Usual notices of common licences.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the Apache License Version 2.0"),
    "mit": ("Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "gpl-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "This work is licensed under the GNU General Public License, version 3", "free software: you can redistribute it under the terms of the GNU General Public License version 3"),
    "gpl-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "This work is licensed under the GNU General Public License, version 2", "free software: you can redistribute it under the terms of the GNU General Public License version 2"),
    "lgpl-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "Licensed under the GNU Lesser General Public License, version 3", "redistribute it under the terms of the GNU Lesser General Public License version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "Licensed under the GNU Lesser General Public License, version 2.1", "redistribute it under the terms of the GNU Lesser General Public License version 2.1"),
    "agpl-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "Licensed under the GNU Affero General Public License, version 3", "redistribute it under the terms of the GNU Affero General Public License version 3"),
    "bsd": ("Licensed under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "cc-by-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
#: Whole licences, by the file's name. Those of Creative Commons differ in little but their title, which names them.
TEXTS = Path(__file__).with_name("license_texts")
TITLED = "creative-commons"
CUES = "licen[sc]e|permission is hereby|redistribut|creative commons"
SIMILAR = 0.7
#: A version as notices write it; one that ends in .0 may leave that out.
VERSION = r"(?i)(?:version|v\.?|by(?:-[a-z]+)*|gpl-?v?|license,?)\s*([0-9]+(?:\.[0-9]+)?)"
#: Sentences that say which licence does not apply.
NEGATED = r"(?i)(?:\bnot|\bnever|\bno longer|n't)\s+(?:\w+\s+){0,2}(?:licen[sc]ed|released|distributed|published|provided|available|covered)\b"
#: Characters of a hundred in licence sentences that make a document a licence file.
FILE_PERCENT = 50

TERMS = r"filter(split(lower(sentence), r'[^a-z0-9.-]+|[.-]+(?![a-z0-9])'), x -> x != '')"


def term_weights(sentences: DataFrame, frequency: DataFrame, total: int, key: str) -> DataFrame:
    """Unit TF-IDF vectors of sentences (key, sentence): key, term, weight."""
    terms = sentences.select(key, F.explode(F.expr(TERMS)).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    weighted = terms.join(frequency, "term", "left").select(key, "term", (F.col("n") * F.log((1 + F.lit(total)) / F.coalesce("in_sentences", F.lit(1)))).alias("weight"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def recognised(sentences: DataFrame) -> DataFrame:
    """The most similar template of each distinct sentence: sentence, license, similarity."""
    templates = sentences.sparkSession.createDataFrame([(name, x) for name, all_ in TEMPLATES.items() for x in all_], "license string, sentence string")
    templates = templates.withColumn("template", F.col("sentence"))
    distinct = stored(sentences.select("sentence").where(~F.col("sentence").rlike(NEGATED)).distinct(), "license-sentences")
    corpus = distinct.unionAll(templates.select("sentence"))
    frequency = corpus.select(F.explode(F.array_distinct(F.expr(TERMS))).alias("term")).groupBy("term").agg(F.count("*").alias("in_sentences"))
    total = corpus.count()
    own = term_weights(distinct.withColumn("text", F.col("sentence")), frequency, total, "sentence")
    known = term_weights(templates, frequency, total, "template").select("term", "template", F.col("weight").alias("known"))
    cosine = own.join(known, "term").groupBy("sentence", "template").agg(F.sum(F.col("weight") * F.col("known")).alias("similarity"))
    version = lambda x: F.nullif(F.regexp_replace(x, r"\.0$", ""), F.lit(""))
    named = cosine.join(templates.select("template", "license", version(F.regexp_extract("license", r"-([0-9.]+)$", 1)).alias("version")), "template")
    # A notice that names a version is only like templates of that version.
    own_version = version(F.regexp_extract("sentence", VERSION, 1))
    named = named.where((F.col("similarity") >= SIMILAR) & F.coalesce(own_version == F.col("version"), F.lit(True)))
    return named.groupBy("sentence").agg(F.max_by("license", F.struct("similarity", "license")).alias("license"), F.max("similarity").alias("similarity"))


def whole_licenses(texts: DataFrame) -> DataFrame:
    """The most similar whole licence of each text (text_key, text): text_key, whole, whole_similarity.

    Terms weigh by how few licences have them, however many copies of one there are.
    """
    licenses = {x.stem: x.read_text() for x in sorted(TEXTS.glob("*.txt"))}
    templates = texts.sparkSession.createDataFrame(list(licenses.items()), "whole string, sentence string")
    frequency = F.broadcast(templates.select(F.explode(F.array_distinct(F.expr(TERMS))).alias("term")).groupBy("term").agg(F.count("*").alias("in_sentences")))
    own = term_weights(texts.dropDuplicates(["text_key"]).withColumnRenamed("text", "sentence"), frequency, len(licenses), "text_key")
    known = term_weights(templates, frequency, len(licenses), "whole").withColumnRenamed("weight", "known")
    cosine = own.join(F.broadcast(known), "term").groupBy("text_key", "whole").agg(F.sum(F.col("weight") * F.col("known")).alias("similarity"))
    return cosine.where(F.col("similarity") >= SIMILAR).groupBy("text_key").agg(F.max_by("whole", F.struct("similarity", "whole")).alias("whole"), F.max("similarity").alias("whole_similarity"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licence of each document (doc_id, path, text).

    Returns a row per input row: doc_id, path, license (null: none found),
    similarity of the notice or the whole text to its template, and license_dir (the directory
    whose licence file applies; null if the document has its own notice). A
    path is written with `/`; null paths inherit nothing. Null and empty texts
    have no notice; repeated rows are judged each; of several licence files in
    a directory the most similar to its template applies; other columns are
    ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    notices = F.when(text.rlike(f"(?i){CUES}"), F.filter(F.split(text, r"\n|(?<=[.!?])\s+"), lambda x: x.rlike(f"(?i){CUES}"))).otherwise(F.array().cast("array<string>"))
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "path", F.length(text).alias("chars"), F.xxhash64(text).alias("text_key"), notices.alias("notices")), "notices")
    found = found.withColumn("row", F.struct("doc_id", "path", "chars", "text_key", "notices"))
    sentences = found.where("size(notices) > 0").select("row", F.explode(F.array_distinct("notices")).alias("sentence"))
    licensed = sentences.join(recognised(sentences), "sentence").groupBy("row").agg(
        F.max_by("license", F.struct("similarity", "license")).alias("license"), F.max("similarity").alias("similarity"), F.sum(F.length("sentence")).alias("notice_chars")
    )
    whole = whole_licenses(docs.where(text.rlike(f"(?i){CUES}")).select(F.xxhash64(text).alias("text_key"), "text"))
    whole = found.join(whole, "text_key").select("row", "whole", "whole_similarity").distinct()
    named = F.when(F.col("whole") != TITLED, F.col("whole"))
    licensed = licensed.join(whole, "row", "full").select(
        "row", F.coalesce(named, "license").alias("license"), F.when(named.isNotNull(), F.col("whole_similarity")).otherwise(F.col("similarity")).alias("similarity"),
        (F.col("whole").isNotNull() | (100 * F.col("notice_chars") >= FILE_PERCENT * F.col("row.chars"))).alias("is_file"),
    )
    licensed = stored(licensed.where("license IS NOT NULL"), "licensed")

    directory = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    files = licensed.where("is_file AND row.path IS NOT NULL")
    files = files.groupBy(directory(F.col("row.path")).alias("license_dir")).agg(
        F.max_by("license", F.struct("similarity", "license")).alias("dir_license"), F.max("similarity").alias("dir_similarity")
    )
    # Ancestors are looked up once for each directory, however many documents it has.
    directories = found.where("path IS NOT NULL").select(directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/")))
    inherited = directories.select("directory", F.explode(F.array_distinct(ancestors)).alias("license_dir")).join(files, "license_dir")
    nearest = inherited.groupBy("directory").agg(F.max_by(F.struct("license_dir", "dir_license", "dir_similarity"), F.length("license_dir")).alias("near"))

    own = found.join(licensed.select(F.col("row").alias("licensed_row"), "license", "similarity"), F.col("row") == F.col("licensed_row"), "left")
    # Documents with a licence of their own look for no directory; names that none has keep them from meeting in one task.
    no_directory = F.concat(F.lit("\0"), F.xxhash64("doc_id", "text_key").cast("string"))
    own = own.withColumn("directory", F.coalesce(F.when(F.col("license").isNull(), directory(F.col("path"))), no_directory)).join(nearest, "directory", "left")
    return own.select(
        "doc_id", "path", F.coalesce("license", "near.dir_license").alias("license"), F.coalesce("similarity", "near.dir_similarity").alias("similarity"), F.col("near.license_dir").alias("license_dir")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences of the documents table, whose documents lie in a folder for each source and language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_licenses(docs.select("doc_id", "text", F.concat_ws("/", "source", "lang", "doc_id").alias("path")))
