"""Physical plans: rules stay in generated JVM code, joins are equi-joins, filters sit low."""

import contextlib
import io

from riskpair.operators import raw_reports
from riskpair.operators.scoring import fraud_risk_dataset
from riskpair.plans import windows
from riskpair.sources.readers import load_messages, load_transactions


def _plan(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_scoring_plan_has_no_python_or_cartesian(spark, sf0001):
    t, m = load_transactions(spark, sf0001), load_messages(spark, sf0001)
    plan = _plan(fraud_risk_dataset(t, m))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "ReadSchema: struct<user_id:string,transaction_id:string,amount:string,is_new_recipient:string>" in plan
    assert "BroadcastExchange" in plan


def test_raw_reports_join_aggregates(spark, sf0001):
    t, m = load_transactions(spark, sf0001), load_messages(spark, sf0001)
    plan = _plan(raw_reports.risk_distribution_from_raw(t, m), "simple")
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]
    assert "partial_count" in plan


def test_scan_prunes_columns(spark, sf0001):
    t = load_transactions(spark, sf0001)
    plan = _plan(t.select("user_id").distinct())
    assert "ReadSchema: struct<user_id:string>" in plan


def test_scoring_reads_each_input_once(spark, sf0001):
    # The hot-key table is computed before the join and shared by both sides,
    # so the scoring plan itself scans each input exactly once.
    t, m = load_transactions(spark, sf0001), load_messages(spark, sf0001)
    plan = _plan(fraud_risk_dataset(t, m), "simple")
    assert plan.count("FileScan parquet") == 2
    assert plan.count("transactions.parquet") == 1 and plan.count("messages.parquet") == 1


def test_trend_joins_counts_and_repeats_rows_after_the_sort(spark, sf0001):
    t, m = load_transactions(spark, sf0001), load_messages(spark, sf0001)
    lines = _plan(raw_reports.amount_trend_from_raw(t, m), "simple").splitlines()
    at = lambda text: next(i for i, line in enumerate(lines) if text in line)
    # The plan lists the last step first: repeat, sort, join, count messages.
    assert at("Generate explode(array_repeat") < at("Sort [transaction_id") < at("Join") and any("HashAggregate" in x for x in lines[at("Join"):])


def test_pairs_are_sorted_by_load_date_before_they_are_scored(spark, sf0001):
    t, m = load_transactions(spark, sf0001, True), load_messages(spark, sf0001, True)
    stored = windows._with_load_date(windows.scored_with_load_time(t, m))
    lines = _plan(stored, "simple").splitlines()
    sort = next(i for i, line in enumerate(lines) if "Sort [" in line)
    assert "AS risk_reason" in lines[sort - 1] and "AS risk_reason" not in "".join(lines[sort:])
    # The order is known to a write partitioned by load_date, which then doesn't sort again.
    assert "load_date" in stored._jdf.queryExecution().optimizedPlan().outputOrdering().mkString()
