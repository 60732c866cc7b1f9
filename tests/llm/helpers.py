"""Small documents tables with the odd rows that every operator must take."""

import datetime

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """A documents table; texts may be a list, or a dict from doc_id to text."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts, first)
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t)) for i, t in rows], DOCS)


def with_clashing_columns(docs):
    """Extra columns whose names an operator might use itself."""
    from pyspark.sql import functions as F

    names = ("row", "n", "score", "hash", "group", "pos", "piece", "words", "length", "component_id", "kept")
    return docs.withColumns({name: F.lit(datetime.date(2020, 1, 1)) for name in names})
