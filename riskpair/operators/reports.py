"""Monitoring reports over a scored pair table (a stored table or a lazy plan).

Counts and sums are over pairs: a transaction counts once per matching message.
Every report is one aggregation with partial (map-side) aggregation, so a hot
user is combined before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpair.config import HIGH, LOW, MEDIUM
from riskpair.functions.rules import severity_rank
from riskpair.operators.scoring import FRAUD_RISK_DATASET_SQL

METRIC_NAMES = (
    "total_records",
    "high_risk_count",
    "medium_risk_count",
    "low_risk_count",
    "high_risk_pct",
    "total_high_risk_amount",
)


def high_risk_records(scored: DataFrame) -> DataFrame:
    """Pairs scored HIGH, all columns unchanged: the analysts' review feed."""
    return scored.where(F.col("overall_risk_score") == F.lit(HIGH))


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Pairs per overall level, HIGH first, then MEDIUM, then any other level."""
    counts = scored.groupBy("overall_risk_score").agg(F.count(F.lit(1)).alias("record_count"))
    return order_by_severity(counts)


def order_by_severity(levels: DataFrame, col: str = "overall_risk_score") -> DataFrame:
    return levels.orderBy(severity_rank(col), F.col(col).asc_nulls_first())


def rank_high_risk_users(per_user: DataFrame) -> DataFrame:
    """Most HIGH pairs first, then largest amount, then user id (code points, null first)."""
    return per_user.orderBy(
        F.col("high_risk_records").desc(),
        F.col("total_high_risk_amount").desc_nulls_last(),
        F.col("user_id").asc_nulls_first(),
    )


def high_risk_users(scored: DataFrame) -> DataFrame:
    """Per user: number of HIGH pairs and the sum of their amounts, ranked."""
    per_user = (
        high_risk_records(scored)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("high_risk_records"),
            F.sum(F.col("amount").cast("double")).alias("total_high_risk_amount"),
        )
    )
    return rank_high_risk_users(per_user)


def pair_metrics(scored: DataFrame) -> DataFrame:
    """One row: total_records, per-level counts and the HIGH amount (0.0 when none)."""
    is_high = F.col("overall_risk_score") == F.lit(HIGH)
    return scored.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_high).alias("high_risk_count"),
        F.count_if(F.col("overall_risk_score") == F.lit(MEDIUM)).alias("medium_risk_count"),
        F.count_if(F.col("overall_risk_score") == F.lit(LOW)).alias("low_risk_count"),
        F.coalesce(F.sum(F.when(is_high, F.col("amount"))), F.lit(0.0)).alias("total_high_risk_amount"),
    )


def kpis_from_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.coalesce(F.col("total_records"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.col("high_risk_count"), F.lit(0)).cast("long").alias("high_risk_count"),
        F.coalesce(F.col("total_high_risk_amount"), F.lit(0.0)).cast("double").alias("total_high_risk_amount"),
    )


def dashboard_kpis(scored: DataFrame) -> DataFrame:
    """Headline figures: total pairs, HIGH pairs and the HIGH amount; 0, 0, 0.0 when empty."""
    return kpis_from_metrics(pair_metrics(scored))


def high_risk_pct(total: Column, high: Column) -> Column:
    """HIGH share on a 0 to 100 scale; null when there are no pairs."""
    return F.try_divide(high.cast("double") * F.lit(100.0), F.nullif(total, F.lit(0)).cast("double"))


def summary_from_metrics(metrics: DataFrame, run_ts: datetime | Column) -> DataFrame:
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts)
    total = F.coalesce(F.col("total_records"), F.lit(0)).cast("long")
    high = F.coalesce(F.col("high_risk_count"), F.lit(0)).cast("long")
    return metrics.select(
        total.alias("total_records"),
        high.alias("high_risk_count"),
        F.coalesce(F.col("medium_risk_count"), F.lit(0)).cast("long").alias("medium_risk_count"),
        F.coalesce(F.col("low_risk_count"), F.lit(0)).cast("long").alias("low_risk_count"),
        high_risk_pct(total, high).alias("high_risk_pct"),
        ts.cast("timestamp").alias("latest_run_ts"),
    )


def monitoring_summary(scored: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """One-row operational summary of a scoring run; ``run_ts`` is returned unchanged."""
    return summary_from_metrics(pair_metrics(scored), run_ts)


def metric_values(metrics: DataFrame) -> DataFrame:
    """The six monitoring metrics as (metric, value) rows."""
    total = F.coalesce(F.col("total_records"), F.lit(0)).cast("long")
    high = F.coalesce(F.col("high_risk_count"), F.lit(0)).cast("long")
    wide = metrics.select(
        total.cast("double").alias("total_records"),
        high.cast("double").alias("high_risk_count"),
        F.coalesce(F.col("medium_risk_count"), F.lit(0)).cast("double").alias("medium_risk_count"),
        F.coalesce(F.col("low_risk_count"), F.lit(0)).cast("double").alias("low_risk_count"),
        high_risk_pct(total, high).alias("high_risk_pct"),
        F.coalesce(F.col("total_high_risk_amount"), F.lit(0.0)).cast("double").alias("total_high_risk_amount"),
    )
    return wide.unpivot([], list(METRIC_NAMES), "metric", "value")


def threshold_alerts(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One alert per threshold row whose metric value is strictly above its threshold.

    Metric names match exactly; unknown names, null thresholds and null
    values never alert.  The metric side has six rows, so it is the side
    broadcast to the caller's threshold table.
    """
    values = metric_values(metrics)
    joined = thresholds.join(F.broadcast(values), thresholds["metric"] == values["metric"], "inner")
    return joined.where(values["value"] > thresholds["threshold"]).select(
        thresholds["metric"].alias("metric"),
        thresholds["severity"].alias("severity"),
        values["value"].cast("double").alias("value"),
        thresholds["threshold"].cast("double").alias("threshold"),
    )


def amount_trend(scored: DataFrame) -> DataFrame:
    """Every pair's transaction id, amount (null shown as 0.0) and level, in id order.

    Ids sort by code point (``t10`` before ``t2``), null first; the message id
    comes next, so that a transaction with very many messages is spread over
    the tasks of the sort.
    """
    return scored.orderBy(F.col("transaction_id").asc_nulls_first(), "message_id").select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"),
        F.col("overall_risk_score"),
    )


def watchlisted_high_risk_users(ranked_users: DataFrame, watchlist: DataFrame) -> DataFrame:
    """High-risk users also on the watchlist, with list rows and first listing, same order."""
    listed = watchlist.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_wl_user")).agg(
        F.count(F.lit(1)).alias("list_rows"), F.min("listed_at").alias("listed_since")
    )
    joined = ranked_users.join(listed, ranked_users["user_id"] == listed["_wl_user"], "inner")
    return rank_high_risk_users(
        joined.select("user_id", "high_risk_records", "total_high_risk_amount", "list_rows", "listed_since")
    )


# Reference statements in DuckDB SQL over the raw tables (tests only).
_PAIRS = f"({FRAUD_RISK_DATASET_SQL}) p"

HIGH_RISK_RECORDS_SQL = f"SELECT * FROM {_PAIRS} WHERE overall_risk_score = 'HIGH'"

RISK_DISTRIBUTION_SQL = f"""
SELECT overall_risk_score, count(*) AS record_count FROM {_PAIRS}
GROUP BY overall_risk_score
ORDER BY CASE overall_risk_score WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, overall_risk_score
"""

HIGH_RISK_USERS_SQL = f"""
SELECT user_id, count(*) AS high_risk_records, sum(amount) AS total_high_risk_amount FROM {_PAIRS}
WHERE overall_risk_score = 'HIGH'
GROUP BY user_id
ORDER BY high_risk_records DESC, total_high_risk_amount DESC, user_id NULLS FIRST
"""

DASHBOARD_KPIS_SQL = f"""
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE overall_risk_score = 'HIGH') AS high_risk_count,
       coalesce(sum(amount) FILTER (WHERE overall_risk_score = 'HIGH'), 0.0) AS total_high_risk_amount
FROM {_PAIRS}
"""

AMOUNT_TREND_SQL = f"""
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, coalesce(amount, 0.0) AS amount, overall_risk_score
FROM {_PAIRS} ORDER BY transaction_id NULLS FIRST, amount, overall_risk_score
"""

PAIR_METRICS_SQL = f"""
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE overall_risk_score = 'HIGH') AS high_risk_count,
       count(*) FILTER (WHERE overall_risk_score = 'MEDIUM') AS medium_risk_count,
       count(*) FILTER (WHERE overall_risk_score = 'LOW') AS low_risk_count,
       CAST(count(*) FILTER (WHERE overall_risk_score = 'HIGH') AS DOUBLE) * 100.0
           / nullif(count(*), 0) AS high_risk_pct,
       coalesce(sum(amount) FILTER (WHERE overall_risk_score = 'HIGH'), 0.0) AS total_high_risk_amount
FROM {_PAIRS}
"""

LATEST_LOAD_SQL = """
(SELECT max(loaded_at) FROM (SELECT loaded_at FROM transactions UNION ALL SELECT loaded_at FROM messages))
"""

MONITORING_SUMMARY_SQL = f"""
SELECT total_records, high_risk_count, medium_risk_count, low_risk_count, high_risk_pct,
       {LATEST_LOAD_SQL} AS latest_run_ts
FROM ({PAIR_METRICS_SQL})
"""

THRESHOLD_ALERTS_SQL = f"""
WITH m AS ({PAIR_METRICS_SQL}),
v AS (
    SELECT 'total_records' AS metric, CAST(total_records AS DOUBLE) AS value FROM m
    UNION ALL SELECT 'high_risk_count', CAST(high_risk_count AS DOUBLE) FROM m
    UNION ALL SELECT 'medium_risk_count', CAST(medium_risk_count AS DOUBLE) FROM m
    UNION ALL SELECT 'low_risk_count', CAST(low_risk_count AS DOUBLE) FROM m
    UNION ALL SELECT 'high_risk_pct', high_risk_pct FROM m
    UNION ALL SELECT 'total_high_risk_amount', total_high_risk_amount FROM m
)
SELECT a.metric, a.severity, v.value, CAST(a.threshold AS DOUBLE) AS threshold
FROM alert_thresholds a JOIN v ON a.metric = v.metric
WHERE v.value > a.threshold
"""

WATCHLISTED_HIGH_RISK_USERS_SQL = f"""
SELECT u.user_id, u.high_risk_records, u.total_high_risk_amount, w.list_rows, w.listed_since
FROM ({HIGH_RISK_USERS_SQL}) u
JOIN (SELECT user_id, count(*) AS list_rows, min(listed_at) AS listed_since FROM watchlist
      WHERE user_id IS NOT NULL GROUP BY user_id) w ON u.user_id = w.user_id
ORDER BY u.high_risk_records DESC, u.total_high_risk_amount DESC, u.user_id NULLS FIRST
"""
