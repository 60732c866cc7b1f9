"""Scored pairs stored by transaction load date, and rescoring of a load window.

The stored table is partitioned by the UTC date of the transaction's load.
Rescoring a window writes new folders only for the dates the window touches
(rows of those dates outside the window are copied over unchanged) and then
repoints just those partitions, so partitions outside the window are never
rewritten, readers never see a half-written date, and a rerun of the same
window yields the same rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, DEFAULT_SKEW, SCORED_COLUMNS, RiskRules, SkewSettings
from riskpair.functions.rules import utc_date
from riskpair.operators.cleaning import flag_messages, flag_transactions
from riskpair.operators.scoring import SCORED_PAIRS_WITH_LOAD_TIMES_SQL, score_pairs
from riskpair.session import fresh_dir
from riskpair.sources.sinks import point_table, write_version

WINDOW_COLUMNS = (*SCORED_COLUMNS, "transaction_loaded_at")


def _utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def scored_with_load_time(transactions: DataFrame, messages: DataFrame,
                          rules: RiskRules = DEFAULT_RULES, skew: SkewSettings = DEFAULT_SKEW,
                          by_date: bool = True) -> DataFrame:
    """Scored pairs plus the transaction row's loaded_at as transaction_loaded_at.

    With ``by_date`` each task has its pairs in order of their load date, as
    ``store_by_load_date`` needs them, which else would sort whole scored rows.
    """
    ft = flag_transactions(transactions, rules, keep=["loaded_at"]).withColumnRenamed(
        "loaded_at", "transaction_loaded_at")
    fm = flag_messages(messages, rules)
    return score_pairs(ft, fm, skew, transaction_extra=["transaction_loaded_at"],
                       sort_by=utc_date("transaction_loaded_at") if by_date else None)


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", utc_date("transaction_loaded_at"))


def store_by_load_date(scored: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Store scored pairs (with transaction_loaded_at) as ``table`` partitioned by load_date."""
    spark = scored.sparkSession
    target = location or fresh_dir(spark, "tables", table)
    write_version(_with_load_date(scored.select(*WINDOW_COLUMNS)), target, partition_by=["load_date"])
    point_table(spark, table, target, partition_by=["load_date"])
    return spark.table(table).select(*WINDOW_COLUMNS)


def rescore_load_window(spark: SparkSession, transactions: DataFrame, messages: DataFrame,
                        start: datetime, end: datetime, table: str,
                        rules: RiskRules = DEFAULT_RULES, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Rescore pairs whose transaction was loaded in [start, end) and replace them in ``table``.

    Messages of any load time take part.  Returns the window's rows as now
    stored.
    """
    a, b = _utc(start), _utc(end)
    if not a < b:
        raise ValueError("the window start must be before its end")
    ts = F.col("transaction_loaded_at")
    in_window = (ts >= F.lit(a)) & (ts < F.lit(b))
    first_day = a.date()
    last_day = (b - timedelta(microseconds=1)).date()
    days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]

    t_win = transactions.where((F.col("loaded_at") >= F.lit(a)) & (F.col("loaded_at") < F.lit(b)))
    fresh = scored_with_load_time(t_win, messages, rules, skew, by_date=False)  # sorted with the rows kept
    stored = spark.table(table)
    kept = stored.where(F.col("load_date").isin(days) & ~in_window).select(*WINDOW_COLUMNS)
    new_rows = _with_load_date(fresh.select(*WINDOW_COLUMNS).unionByName(kept))
    target = fresh_dir(spark, "tables", table, "window")
    write_version(new_rows, target, partition_by=["load_date"])
    written = {r[0] for r in spark.read.schema(new_rows.schema).parquet(target).select("load_date").distinct().collect()}
    for day in days:
        spec = f"PARTITION (load_date='{day.isoformat()}')"
        if day in written:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{target}/load_date={day.isoformat()}'")
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{target}/load_date={day.isoformat()}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(table)
    return spark.table(table).where(in_window).select(*WINDOW_COLUMNS)


def rescore_window_sql(start: str, end: str) -> str:
    """Reference statement in DuckDB SQL of a window's pairs (tests only)."""
    return f"""
SELECT user_id, transaction_id, message_id, amount, message_text, transaction_risk_flag,
       message_risk_flag, overall_risk_score, requires_immediate_review, risk_reason,
       transaction_loaded_at
FROM ({SCORED_PAIRS_WITH_LOAD_TIMES_SQL})
WHERE transaction_loaded_at >= TIMESTAMPTZ '{start}' AND transaction_loaded_at < TIMESTAMPTZ '{end}'
"""

