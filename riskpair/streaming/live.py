"""Live monitoring aggregates over the stream of scored pairs.

Each query keeps running totals in checkpointed streaming state (complete
output mode) and, after every micro-batch, writes the whole current result to
a new folder and points a catalog table at it, so the result is always
queryable by name and a restart neither loses nor double-counts pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskpair.config import DEFAULT_RULES, HIGH, LOW, MEDIUM, RiskRules
from riskpair.operators.cleaning import flag_messages, flag_transactions
from riskpair.operators.reports import summary_from_metrics, threshold_alerts
from riskpair.session import run_id
from riskpair.sources.sinks import point_table, write_version
from riskpair.streaming.incremental import one_store_joins, use_rocksdb_state


def running_distribution(scored: DataFrame) -> DataFrame:
    return scored.groupBy("overall_risk_score").agg(F.count(F.lit(1)).alias("record_count"))


def running_high_risk_users(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("overall_risk_score") == HIGH).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("high_risk_records"),
        F.sum(F.col("amount").cast("double")).alias("total_high_risk_amount"),
    )


def running_metrics(scored: DataFrame) -> DataFrame:
    """Global running totals of the monitoring metrics (one row)."""
    level = F.col("overall_risk_score")
    return scored.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum(F.when(level == HIGH, 1).otherwise(0)).alias("high_risk_count"),
        F.sum(F.when(level == MEDIUM, 1).otherwise(0)).alias("medium_risk_count"),
        F.sum(F.when(level == LOW, 1).otherwise(0)).alias("low_risk_count"),
        F.sum(F.when(level == HIGH, F.col("amount"))).alias("total_high_risk_amount"),
    )


def _publish_each_batch(table: str, root: str, finish: Callable[[DataFrame], DataFrame]):
    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        target = f"{root.rstrip('/')}/epoch={epoch}-{run_id()}"
        write_version(finish(batch), target)
        point_table(spark, table, target)
    return publish


def start_live_aggregate(scored_stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                         table: str, root: str, checkpoint: str,
                         finish: Callable[[DataFrame], DataFrame] = lambda df: df,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Maintain ``aggregate(scored_stream)`` and publish it as ``table`` after each batch."""
    use_rocksdb_state(scored_stream.sparkSession)
    writer = (aggregate(scored_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_each_batch(table, root, finish)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def live_risk_distribution(scored_stream: DataFrame, table: str, root: str, checkpoint: str,
                           **kw) -> StreamingQuery:
    """Pairs per level so far, as table ``table``."""
    return start_live_aggregate(scored_stream, running_distribution, table, root, checkpoint, **kw)


def live_high_risk_users(scored_stream: DataFrame, table: str, root: str, checkpoint: str,
                         **kw) -> StreamingQuery:
    """HIGH pairs and their amount per user so far, as table ``table``."""
    return start_live_aggregate(scored_stream, running_high_risk_users, table, root, checkpoint, **kw)


def live_monitoring_summary(scored_stream: DataFrame, table: str, root: str, checkpoint: str,
                            **kw) -> StreamingQuery:
    """The one-row monitoring summary so far, stamped with the update time."""
    return start_live_aggregate(
        scored_stream, running_metrics, table, root, checkpoint,
        finish=lambda m: summary_from_metrics(m, F.current_timestamp()), **kw)


def live_threshold_alerts(scored_stream: DataFrame, thresholds: DataFrame, table: str, root: str,
                          checkpoint: str, **kw) -> StreamingQuery:
    """The current alert set: thresholds exceeded by the metrics so far."""
    return start_live_aggregate(
        scored_stream, running_metrics, table, root, checkpoint,
        finish=lambda m: threshold_alerts(m, thresholds), **kw)


def read_live(spark: SparkSession, table: str) -> DataFrame:
    """The current result of a live query.

    Batches publish from the streaming query's own session, so the caller's
    cached view of the table is refreshed first.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def first_high_risk_alerts(transaction_stream: DataFrame, message_stream: DataFrame,
                           rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """One alert per user, once a HIGH transaction and a HIGH message of theirs have arrived.

    Each side lets only a user's first HIGH row through, ever, so their join
    can't give a second alert, and state holds two short rows per user.
    """
    t = flag_transactions(transaction_stream, rules).where(F.col("transaction_risk_flag") == HIGH)
    m = flag_messages(message_stream, rules).where(F.col("message_risk_flag") == HIGH)
    t = t.select("user_id", "transaction_id", "amount").dropDuplicates(["user_id"])
    m = m.select(F.col("user_id").alias("m_user"), "message_id").dropDuplicates(["m_user"])
    return t.join(m, F.col("user_id").eqNullSafe(F.col("m_user"))).drop("m_user")


def start_first_high_risk_alerts(transaction_stream: DataFrame, message_stream: DataFrame, sink_path: str,
                                 checkpoint: str, rules: RiskRules = DEFAULT_RULES, available_now: bool = True,
                                 interval: str = "1 minute") -> StreamingQuery:
    """Append each user's first alert, exactly once, to a Parquet sink at ``sink_path``."""
    use_rocksdb_state(transaction_stream.sparkSession)
    writer = first_high_risk_alerts(transaction_stream, message_stream, rules).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with one_store_joins(transaction_stream.sparkSession):
        return writer.start(sink_path)
