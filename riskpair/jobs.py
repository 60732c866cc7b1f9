"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the raw inputs as Parquet tables named
``transactions.parquet``, ``messages.parquet`` and, for the jobs that use
them, ``watchlist.parquet`` and ``alert_thresholds.parquet``.  Jobs that write
(tables, publish targets, streams) use new folders under the shared folder
named by ``spark.checkpoint.dir``.  Job parameters (time windows, cut times,
capacities) are the module constants below.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, HIGH, LOW, MEDIUM, SCORED_COLUMNS, RiskRules
from riskpair.operators import investigations, profiling, quality, raw_reports, reports
from riskpair.operators.cleaning import clean_transactions as _clean
from riskpair.operators.cleaning import flag_messages as _flag_messages
from riskpair.operators.cleaning import flag_transactions as _flag_transactions
from riskpair.operators.hot_keys import hot_keys
from riskpair.operators.scoring import fraud_risk_dataset as _score
from riskpair.operators.scoring import join_user_signals as _join_user_signals
from riskpair.operators.scoring import column_signal_pairs, score_pairs, watchlist_scored_pairs
from riskpair.plans import merge, refresh, windows
from riskpair.session import fresh_dir
from riskpair.sources.readers import load_messages, load_transactions, read_table, stream_path
from riskpair.sources.readers import stream_messages, stream_transactions
from riskpair.sources.readers import read_lake as _read_lake
from riskpair.sources.sinks import materialize_table as _materialize
from riskpair.sources.sinks import publish_table as _publish
from riskpair.sources.sinks import query_table as _query
from riskpair.streaming import incremental as inc
from riskpair.streaming import live

UTC = timezone.utc

SCORED_TABLE = "fraud_risk_dataset"
SUMMARY_TABLE = "fraud_monitoring_summary"

# Rescore window used by the window job: [start, end), UTC.
RESCORE_WINDOW = (datetime(2026, 2, 1, 0, 0, tzinfo=UTC), datetime(2026, 2, 15, 12, 0, tzinfo=UTC))
# Cut times splitting the inputs into an initial load and later merge batches.
UPSERT_CUTS = (
    datetime(2026, 2, 4, tzinfo=UTC),
    datetime(2026, 3, 6, tzinfo=UTC),
    datetime(2026, 4, 5, tzinfo=UTC),
)
# The change report compares the tables loaded before this time with everything.
CHANGE_REPORT_CUT = datetime(2026, 4, 20, tzinfo=UTC)
# Analyst capacity (HIGH pairs) for the review-capacity job.
REVIEW_CAPACITY = 1000
# Candidate high-value limits for the sweep.
SWEEP_LIMITS = (500.0, 1000.0, 2000.0, 5000.0)
# Tuned rule of the tuning job: fewer keywords, wider band, higher limit.
TUNED_RULES = RiskRules(
    high_keywords=("payment", "immediately"),
    medium_keywords=("verify",),
    band_low=500.0,
    band_high=2000.0,
    high_amount=2000.0,
)


def _inputs(spark: SparkSession, data_dir: str, loaded_at: bool = False) -> tuple[DataFrame, DataFrame]:
    return (load_transactions(spark, data_dir, loaded_at), load_messages(spark, data_dir, loaded_at))


def _scored(spark: SparkSession, data_dir: str, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    t, m = _inputs(spark, data_dir)
    return _score(t, m, rules)


def _high_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH pairs with the filter applied to both flags before the join, hot users by the rows that remain."""
    t, m = _inputs(spark, data_dir)
    ft = _flag_transactions(t).where(F.col("transaction_risk_flag") == HIGH)
    fm = _flag_messages(m).where(F.col("message_risk_flag") == HIGH)
    return score_pairs(ft, fm)


def latest_load_time(spark: SparkSession, data_dir: str):
    """The latest loaded_at over both inputs, as a scalar column (the data's as-of time)."""
    t = read_table(spark, data_dir, "transactions").select("loaded_at")
    m = read_table(spark, data_dir, "messages").select("loaded_at")
    return t.unionByName(m).agg(F.max("loaded_at")).scalar()


# --- scoring -----------------------------------------------------------------

def fraud_risk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (transaction, message) pair of a user, scored and explained."""
    return _scored(spark, data_dir)


def tuned_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring with the tuned keywords and amount limits of ``TUNED_RULES``."""
    return _scored(spark, data_dir, TUNED_RULES)


def join_user_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions paired with raw messages of the same user, all fields as delivered."""
    t, m = _inputs(spark, data_dir, loaded_at=True)
    return _join_user_signals(t, m)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(load_transactions(spark, data_dir))


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag_transactions(load_transactions(spark, data_dir))


def flag_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag_messages(load_messages(spark, data_dir))


def custom_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs with the outside watchlist as a third, explained signal."""
    t, m = _inputs(spark, data_dir)
    return watchlist_scored_pairs(t, m, read_table(spark, data_dir, "watchlist"))


def combined_signal_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs, one level worse where the transaction was loaded between midnight and 6:00 UTC."""
    t, m = _inputs(spark, data_dir, loaded_at=True)
    night = F.pmod(F.unix_seconds("loaded_at"), F.lit(24 * 3600)) < 6 * 3600
    worse = lambda score, flag: F.when(flag != HIGH, score).when(score == LOW, F.lit(MEDIUM)).otherwise(F.lit(HIGH))
    return column_signal_pairs(t, m, "night_load", night, "loaded at night", worse)


def deduplicated_risk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    t, m = _inputs(spark, data_dir, loaded_at=True)
    return merge.deduplicated_risk_dataset(t, m)


# --- sources and sinks -------------------------------------------------------

def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions table read as a lake folder, in the raw text schema."""
    return _read_lake(spark, data_dir, "transactions.parquet")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored pairs as catalog table fraud_risk_dataset and read it back by name."""
    return _materialize(_scored(spark, data_dir), SCORED_TABLE)


def query_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored pairs, then read them back through SQL over the table name."""
    _materialize(_scored(spark, data_dir), SCORED_TABLE)
    return _query(spark, f"SELECT * FROM {SCORED_TABLE}")


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scored pairs as a Parquet folder and return what it holds."""
    target = fresh_dir(spark, "published", SCORED_TABLE)
    return _publish(_scored(spark, data_dir), "parquet", {"path": target})


# --- reports -----------------------------------------------------------------

def high_risk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _high_pairs(spark, data_dir)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.risk_distribution_from_raw(*_inputs(spark, data_dir))


def high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.high_risk_users_from_raw(*_inputs(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.dashboard_kpis_from_raw(*_inputs(spark, data_dir))


def amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.amount_trend_from_raw(*_inputs(spark, data_dir))


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary stamped with the inputs' latest load time, stored as fraud_monitoring_summary."""
    return refresh.store_monitoring_summary(raw_reports.pair_metrics_from_raw(*_inputs(spark, data_dir)),
                                            latest_load_time(spark, data_dir), SUMMARY_TABLE)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, m = _inputs(spark, data_dir)
    metrics = raw_reports.pair_metrics_from_raw(t, m)
    return reports.threshold_alerts(metrics, read_table(spark, data_dir, "alert_thresholds"))


def watchlisted_high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t, m = _inputs(spark, data_dir)
    ranked = raw_reports.high_risk_users_from_raw(t, m)
    return reports.watchlisted_high_risk_users(ranked, read_table(spark, data_dir, "watchlist"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored pairs, run the dashboard's three queries on the table, return its headline."""
    _materialize(_scored(spark, data_dir), SCORED_TABLE)
    return refresh.dashboard_refresh(spark, SCORED_TABLE).headline


# --- reports straight from the raw inputs ------------------------------------

def risk_distribution_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.risk_distribution_from_raw(*_inputs(spark, data_dir))


def high_risk_users_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.high_risk_users_from_raw(*_inputs(spark, data_dir))


def dashboard_kpis_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.dashboard_kpis_from_raw(*_inputs(spark, data_dir))


def flag_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.flag_combination_counts(*_inputs(spark, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.user_risk_profile(*_inputs(spark, data_dir))


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.daily_risk_trend(*_inputs(spark, data_dir, loaded_at=True))


def hourly_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.hourly_new_pairs(*_inputs(spark, data_dir, loaded_at=True))


def high_risk_pair_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.high_risk_pair_review_queue(*_inputs(spark, data_dir, loaded_at=True))


def user_pair_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.user_pair_fanout(*_inputs(spark, data_dir))


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.high_risk_transactions(*_inputs(spark, data_dir))


def amount_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.amount_limit_sweep(*_inputs(spark, data_dir), limits=SWEEP_LIMITS)


def review_capacity_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.review_capacity_limit(*_inputs(spark, data_dir), capacity=REVIEW_CAPACITY)


def approx_high_risk_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.approx_high_risk_user_count(*_inputs(spark, data_dir))


# --- investigations ----------------------------------------------------------

def payments_after_suspicious_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigations.payments_after_suspicious_messages(*_inputs(spark, data_dir, loaded_at=True))


def suspicious_message_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigations.suspicious_message_campaigns(*_inputs(spark, data_dir, loaded_at=True))


def user_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigations.user_risk_history(*_inputs(spark, data_dir, loaded_at=True))


def split_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigations.split_payment_bursts(load_transactions(spark, data_dir, keep_loaded_at=True))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigations.keyword_candidates(*_inputs(spark, data_dir))


def watchlist_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigations.watchlist_rule_backtest(*_inputs(spark, data_dir), read_table(spark, data_dir, "watchlist"))


# --- checks and input profiles -----------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.checks_from_raw(*_inputs(spark, data_dir)).where("check_name = 'not_null'")


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reports.checks_from_raw(*_inputs(spark, data_dir)).where("check_name = 'count_greater_than'")


def hourly_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh with checks; publishes fraud_risk_dataset only when all seven pass.

    Returns the check rows either way; a failed check leaves the previous
    table in place (see ``plans.refresh.hourly_risk_refresh`` for the
    raising form used by schedulers).
    """
    t, m = _inputs(spark, data_dir)
    return refresh.hourly_risk_refresh(spark, t, m, SCORED_TABLE, raise_on_failure=False).checks


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.input_quality_report(*_inputs(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_transaction_ids(load_transactions(spark, data_dir, keep_loaded_at=True))


def key_variant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_variant_users(*_inputs(spark, data_dir))


def normalized_key_risk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalized_key_risk_dataset(*_inputs(spark, data_dir))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_transactions(*_inputs(spark, data_dir))


def unmatched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_messages(*_inputs(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both inputs into clean tables and a quarantine; returns the quarantine.

    Writes ``quarantine``, ``clean_transactions`` and ``clean_messages`` under
    a new folder and checks that valid plus quarantined rows equal the input
    rows of each table. The counts are stored beside them as ``counts``.
    """
    t, m = _inputs(spark, data_dir, loaded_at=True)
    root = fresh_dir(spark, "quarantine")
    q_path = f"{root}/quarantine"
    quality.quarantine_invalid_rows(t, m).write.parquet(q_path)
    valid_t, valid_m = quality.usable_rows(t, m)
    valid_t.write.parquet(f"{root}/clean_transactions")
    valid_m.write.parquet(f"{root}/clean_messages")
    stored = spark.read.parquet(q_path)
    counts = {
        r["source_table"]: r["n"] for r in stored.groupBy("source_table").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    report = []
    for name, inp, valid in (("transactions", t, f"{root}/clean_transactions"),
                             ("messages", m, f"{root}/clean_messages")):
        total, good = inp.count(), spark.read.parquet(valid).count()
        if good + counts.get(name, 0) != total:
            raise RuntimeError(f"{name}: {good} valid + {counts.get(name, 0)} quarantined != {total} rows")
        report.append((name, good, counts.get(name, 0)))
    spark.createDataFrame(report, "source_table string, valid_rows long, quarantined_rows long").write.parquet(f"{root}/counts")
    return stored


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.keyword_hits(load_messages(spark, data_dir))


def amount_quantiles_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_quantiles_by_level(load_transactions(spark, data_dir))


# --- stored-table maintenance ------------------------------------------------

def rescore_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pairs by load date, then rescore and replace the ``RESCORE_WINDOW`` rows."""
    t, m = _inputs(spark, data_dir, loaded_at=True)
    table = "fraud_risk_by_load_date"
    windows.store_by_load_date(windows.scored_with_load_time(t, m), table)
    start, end = RESCORE_WINDOW
    return windows.rescore_load_window(spark, t, m, start, end, table)


def upsert_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load before the first ``UPSERT_CUTS`` time, then one merge per later batch."""
    t, m = _inputs(spark, data_dir, loaded_at=True)
    return merge.upsert_scored_pairs(spark, t, m, UPSERT_CUTS, fresh_dir(spark, "upsert"))


def scoring_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t, m = _inputs(spark, data_dir, loaded_at=True)
    return merge.scoring_change_report(t, m, CHANGE_REPORT_CUT)


# --- streaming ---------------------------------------------------------------

def _run_incremental(spark: SparkSession, data_dir: str) -> str:
    """Score both inputs as streams; hot keys come from the tables as they stand at the first start."""
    work = fresh_dir(spark, "incremental")
    tx = stream_transactions(spark, stream_path(data_dir, "transactions"))
    ms = stream_messages(spark, stream_path(data_dir, "messages"))
    t, m = _inputs(spark, data_dir)
    hot = hot_keys(t.select("user_id"), m.select("user_id"))
    q = inc.start_incremental_scoring(tx, ms, f"{work}/pairs", f"{work}/checkpoint", hot=hot)
    q.awaitTermination()
    return f"{work}/pairs"


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both inputs as streams (everything available now) and return the sink's pairs."""
    sink = _run_incremental(spark, data_dir)
    return spark.read.parquet(sink).select(*SCORED_COLUMNS)


def _run_live(spark: SparkSession, data_dir: str, name: str, start) -> DataFrame:
    sink = _run_incremental(spark, data_dir)
    work = fresh_dir(spark, "live", name)
    q = start(inc.read_scored_stream(spark, sink), name, f"{work}/results", f"{work}/checkpoint")
    q.awaitTermination()
    return live.read_live(spark, name)


def live_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_live(spark, data_dir, "live_risk_distribution", live.live_risk_distribution)


def live_high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_live(spark, data_dir, "live_high_risk_users", live.live_high_risk_users)


def live_monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_live(spark, data_dir, "live_monitoring_summary", live.live_monitoring_summary)


def live_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    thresholds = read_table(spark, data_dir, "alert_thresholds")
    return _run_live(
        spark, data_dir, "live_threshold_alerts",
        lambda s, name, root, ck: live.live_threshold_alerts(s, thresholds, name, root, ck))


def live_first_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow both inputs as streams and return the alerts sent: one per high-risk user."""
    work = fresh_dir(spark, "live", "first_high_risk_alerts")
    live.start_first_high_risk_alerts(
        stream_transactions(spark, stream_path(data_dir, "transactions")),
        stream_messages(spark, stream_path(data_dir, "messages")), f"{work}/alerts", f"{work}/checkpoint",
    ).awaitTermination()
    return spark.read.parquet(f"{work}/alerts")
