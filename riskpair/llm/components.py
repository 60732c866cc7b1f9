"""Stored intermediate tables, and connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.session import fresh_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run within delete their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which cuts its lineage."""
    return written(frame, fresh_dir(frame.sparkSession, name))


def written(frame: DataFrame, path: str) -> DataFrame:
    with brief_shuffles(frame.sparkSession):
        frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def brief_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like stored() whose tables are deleted at the end, when what was made from them is stored."""
    paths = []

    def held(frame: DataFrame, name: str) -> DataFrame:
        paths.append(fresh_dir(spark, name))
        return written(frame, paths[-1])

    try:
        yield held
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def shared_storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder in shared storage, as tasks open it, and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: node, root.

    `links` has two long columns, a and b, in either order. In each round every
    node points to its smallest neighbour if that is smaller; following the
    pointers to their ends merges nodes, and the links between what remains are
    taken to the next round, until none is left. Ids without a link don't appear.
    """
    spark = links.sparkSession
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    roots = None
    while True:
        links = stored(links, "links")
        if links.isEmpty():
            break
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        points = stored(points.select("node", F.least("node", "root").alias("root")), "pointers")
        while True:
            further = points.select(F.col("node").alias("root"), F.col("root").alias("next"))
            points = stored(points.join(further, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "pointers")
            if points.where("moved").isEmpty():
                points = points.select("node", "root")
                break
            points = points.select("node", "root")
        if roots is None:
            roots = points
        else:
            later = points.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        to = lambda end: points.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        links = (
            links.join(to("a"), "a").join(to("b"), "b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .where("a < b").distinct()
        )
    return spark.createDataFrame([], "node long, root long") if roots is None else roots
