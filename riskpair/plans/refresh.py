"""Checked full refresh and dashboard load.

The refresh writes the scored pairs once to a new folder, checks that copy,
and only then points the catalog table at it (write, audit, publish): the
join runs once, checks read the written files, and a failed check leaves the
previous table in place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, DEFAULT_SKEW, RiskRules, SkewSettings
from riskpair.operators import reports
from riskpair.operators.quality import REQUIRED_NOT_NULL, run_checks
from riskpair.operators.reports import summary_from_metrics
from riskpair.operators.scoring import fraud_risk_dataset
from riskpair.session import fresh_dir
from riskpair.sources.sinks import materialize_table, point_table, write_version


class CheckFailedError(RuntimeError):
    """A data check failed; the stored table was left unchanged."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        super().__init__("data checks failed: " + "; ".join(
            f"{r['check_name']}({r['column_name'] or ''}) observed {r['observed']}" for r in failed
        ))


@dataclass
class RefreshResult:
    checks: DataFrame
    published: bool
    location: str


def hourly_risk_refresh(spark: SparkSession, transactions: DataFrame, messages: DataFrame,
                        table: str = "fraud_risk_dataset", location: str | None = None,
                        rules: RiskRules = DEFAULT_RULES, skew: SkewSettings = DEFAULT_SKEW,
                        min_rows: int = 0, raise_on_failure: bool = True) -> RefreshResult:
    """Score all pairs, run the seven checks, and publish ``table`` only if all pass.

    Returns the check rows (six not-null checks and the row-count check).  On
    a failed check the table keeps its previous version; with
    ``raise_on_failure`` (the default) the run then ends with
    ``CheckFailedError`` after the checks were computed.
    """
    target = location or fresh_dir(spark, "tables", table)
    scored = fraud_risk_dataset(transactions, messages, rules, skew)
    write_version(scored, target)
    staged = spark.read.parquet(target)
    checks = run_checks(staged, REQUIRED_NOT_NULL, min_rows)
    rows = [r.asDict() for r in checks.collect()]
    failed = [r for r in rows if not r["passed"]]
    if not failed:
        point_table(spark, table, target)
    elif raise_on_failure:
        raise CheckFailedError(failed)
    return RefreshResult(checks=spark.createDataFrame(rows, checks.schema), published=not failed,
                         location=target)


@dataclass
class DashboardData:
    distribution: DataFrame
    high_risk_users: DataFrame
    trend: DataFrame
    headline: DataFrame


def dashboard_refresh(spark: SparkSession, table: str = "fraud_risk_dataset") -> DashboardData:
    """The dashboard's three reports on the stored table, and its headline figures.

    The headline is derived from the first two results the way the dashboard
    does it: total and HIGH pairs from the distribution, the HIGH amount from
    the per-user totals.  All results are DataFrames; nothing is collected.
    """
    scored = spark.table(table)
    distribution, users, trend = reports.risk_distribution(scored), reports.high_risk_users(scored), reports.amount_trend(scored)
    dist_totals = distribution.agg(
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col("overall_risk_score") == "HIGH", F.col("record_count"))), F.lit(0))
        .cast("long").alias("high_risk_count"),
    )
    amount = users.agg(F.coalesce(F.sum("total_high_risk_amount"), F.lit(0.0)).alias("a")).select("a").scalar()
    headline = dist_totals.select("total_records", "high_risk_count",
                                  amount.cast("double").alias("total_high_risk_amount"))
    return DashboardData(distribution, users, trend, headline)


def store_monitoring_summary(metrics: DataFrame, run_ts: datetime | Column,
                             table: str = "fraud_monitoring_summary", location: str | None = None) -> DataFrame:
    """Store the one-row summary of pair metrics as ``table``, replacing the previous row."""
    return materialize_table(summary_from_metrics(metrics, run_ts), table, location)
