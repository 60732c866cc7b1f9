"""Incremental scoring with Structured Streaming.

Both inputs are followed as append-only streams and joined stream to stream
on the user, null matching null.  There is deliberately no watermark: a row
pairs with every earlier and later row of the other side whatever its load
time, so the join state holds all rows received (kept in the RocksDB state
store, on disk), those of a user that arrive together as one entry.  The file sink commits each micro-batch exactly once, so
after any number of stops and restarts from the checkpoint the sink holds
exactly the full scoring of everything received.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskpair.config import DEFAULT_RULES, DEFAULT_SKEW, SCORED_COLUMNS, SCORED_SCHEMA_DDL, RiskRules
from riskpair.operators.cleaning import flag_messages, flag_transactions
from riskpair.operators.hot_keys import HOT_KEY_SCHEMA
from riskpair.operators.scoring import score_pairs
from riskpair.sources.sinks import write_version

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_COUNT_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_JOIN_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set.

    RocksDB needn't count its rows, which costs a lookup for each write, unless the session says so.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(_COUNT_ROWS_KEY, None) is None:
        spark.conf.set(_COUNT_ROWS_KEY, "false")


@contextmanager
def one_store_joins(spark: SparkSession) -> Iterator[None]:
    """Joins of streams first started within keep one RocksDB store per partition instead of four.

    A stream with a checkpoint goes on in the format that it began with.
    """
    before = spark.conf.get(_JOIN_FORMAT_KEY)
    if spark.conf.get(_PROVIDER_KEY) == ROCKSDB_PROVIDER:
        spark.conf.set(_JOIN_FORMAT_KEY, "3")
    try:
        yield
    finally:
        spark.conf.set(_JOIN_FORMAT_KEY, before)


def scored_pair_stream(transaction_stream: DataFrame, message_stream: DataFrame,
                       rules: RiskRules = DEFAULT_RULES, hot: DataFrame | None = None) -> DataFrame:
    """Streaming scored pairs: flags per arriving row, then an unbounded stream-stream join.

    ``hot`` (optional, static, bounded) lists hot keys to salt, for example
    computed from history with ``operators.hot_keys.hot_keys``.
    """
    ft = flag_transactions(transaction_stream, rules)
    fm = flag_messages(message_stream, rules)
    return score_pairs(ft, fm, DEFAULT_SKEW, hot=hot).select(*SCORED_COLUMNS)


def frozen_hot_keys(spark: SparkSession, checkpoint: str, hot: DataFrame | None) -> DataFrame:
    """The hot-key table fixed for the life of ``checkpoint``.

    Rows already held in join state were salted with the table in force when
    they arrived, so the table is written beside the checkpoint on the first
    start and read back on every restart; a different table passed later is
    ignored.
    """
    path = checkpoint.rstrip("/") + "-hot-keys"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc).lower():
            raise
    if hot is None:  # recorded as well, so that a later start can't bring in a table
        hot = spark.createDataFrame([], HOT_KEY_SCHEMA)
    write_version(hot, path)
    return spark.read.parquet(path)


def start_incremental_scoring(transaction_stream: DataFrame, message_stream: DataFrame,
                              sink_path: str, checkpoint: str, rules: RiskRules = DEFAULT_RULES,
                              hot: DataFrame | None = None, available_now: bool = True,
                              interval: str = "1 hour", query_name: str | None = None) -> StreamingQuery:
    """Start appending scored pairs to a Parquet file sink at ``sink_path``.

    ``hot`` optionally lists hot keys to salt (from ``operators.hot_keys.hot_keys``
    over history); it is frozen with the checkpoint.  ``available_now``
    processes everything present and stops (a scheduled run); otherwise the
    query keeps running with one micro-batch per ``interval``.
    """
    spark = transaction_stream.sparkSession
    use_rocksdb_state(spark)
    pairs = scored_pair_stream(transaction_stream, message_stream, rules,
                               frozen_hot_keys(spark, checkpoint, hot))
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink_path)


def read_scored_stream(spark: SparkSession, sink_path: str) -> DataFrame:
    """The pairs committed to an incremental-scoring sink, followed as a stream."""
    return spark.readStream.schema(SCORED_SCHEMA_DDL).parquet(sink_path)
