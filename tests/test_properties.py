"""Laws that hold between jobs, and checks of the approximate jobs against exact answers."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskpair.config import SkewSettings
from riskpair.operators import hot_keys as hot_keys_module
from riskpair.operators import profiling, quality, raw_reports, reports
from riskpair.operators.cleaning import clean_transactions
from riskpair.operators.hot_keys import hot_keys
from riskpair.operators.scoring import fraud_risk_dataset, join_user_signals
from riskpair.sources.readers import load_messages, load_transactions
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = f"{data_root}/odd"
    import os
    if not os.path.exists(f"{d}/transactions.parquet"):
        d = f"{data_root}/sf0.01"
    return load_transactions(spark, d, True), load_messages(spark, d, True)


def test_pair_count_law(odd):
    t, m = odd
    fan = raw_reports.user_pair_fanout(t, m)
    total = fan.agg(F.sum("pair_count")).first()[0]
    assert fraud_risk_dataset(t, m).count() == total
    assert join_user_signals(t, m).count() == total
    dist = reports.risk_distribution(fraud_risk_dataset(t, m)).agg(F.sum("record_count")).first()[0]
    assert dist == total


def test_salted_join_equals_plain_join(odd):
    t, m = odd
    plain = fraud_risk_dataset(t, m, skew=SkewSettings(enabled=False))
    salted_cfg = SkewSettings(tasks=1000)
    hot = hot_keys(t, m, "user_id", salted_cfg).collect()
    assert len(hot) > 1 and any(r["_hot_key"] is None for r in hot)
    salted = fraud_risk_dataset(t, m, skew=salted_cfg)
    assert rows_of(salted) == rows_of(plain)


def test_any_number_of_hot_keys_is_salted(spark):
    # Made-up keys: 12,000 users of one size, each of them hot for this many tasks.
    n = 12_000
    t = spark.range(2 * n).select(F.concat(F.lit("u"), F.col("id") % n).alias("user_id"), F.col("id").cast("string").alias("transaction_id"),
                                  F.lit("10").alias("amount"), F.lit("false").alias("is_new_recipient"))
    m = spark.range(n).select(F.concat(F.lit("u"), F.col("id")).alias("user_id"), F.col("id").cast("string").alias("message_id"), F.lit("urgent").alias("message_text"))
    cfg = SkewSettings(tasks=n)
    assert hot_keys(t, m, "user_id", cfg).where("_buckets = 2").count() == n
    assert fraud_risk_dataset(t, m, skew=cfg).distinct().count() == 2 * n
    assert hot_keys(t, m, "user_id", SkewSettings(tasks=10)).count() == 0


def test_keys_are_hot_by_their_share_of_rows_or_pairs(spark, odd):
    t, m = odd
    cfg = SkewSettings(tasks=100)
    hot = {r["_hot_key"]: r["_buckets"] for r in hot_keys(t, m, "user_id", cfg).collect()}
    rows = {s: {r.user_id: r["count"] for r in x.groupBy("user_id").count().collect()} for s, x in (("t", t), ("m", m))}
    total_t, total_m = (sum(x.values()) for x in rows.values())
    pairs = {k: n * rows["m"].get(k, 0) for k, n in rows["t"].items()}
    for k in {*rows["t"], *rows["m"]}:
        a, b = rows["t"].get(k, 0), rows["m"].get(k, 0)
        quarters = 400 * max(a / total_t, b / total_m, pairs.get(k, 0) / sum(pairs.values()))
        assert hot.get(k, 0) == (min(max(a, b), -(-quarters // 1)) if quarters > 1 else 0)
    plain = fraud_risk_dataset(t, m, skew=SkewSettings(enabled=False))
    assert rows_of(fraud_risk_dataset(t, m, skew=cfg)) == rows_of(plain)


def test_a_small_sketch_finds_the_same_hot_keys(spark):
    # Made-up keys: 20,000 users of one or two rows each among a null key and three busy users.
    few = lambda name: spark.range(20_000).select(F.concat(F.lit(name), F.col("id")).alias("user_id"))
    busy = lambda sizes: spark.createDataFrame([(k, n) for k, n in sizes.items()], "user_id string, n int").selectExpr("user_id", "explode(sequence(1, n))").select("user_id")
    t = few("u").unionAll(few("u")).unionAll(busy({None: 4000, "a": 9000, "b": 3000})).repartition(9)
    m = few("u").unionAll(busy({None: 10, "b": 6000, "c": 5000})).repartition(5)
    as_set = lambda tracked: {tuple(r) for r in hot_keys(t, m, "user_id", SkewSettings(tasks=10, tracked=tracked)).collect()}
    whole, small = as_set(None), as_set(1000)
    assert {k for k, _, _ in whole} == {None, "a", "b", "c"} and small == whole


def test_only_candidates_and_a_sample_are_counted(spark, monkeypatch):
    monkeypatch.setattr(hot_keys_module, "SAMPLED_ROWS", 2_000)
    keys = spark.range(200_000).select((F.col("id") % 20_000).cast("string").alias("user_id"))
    sides = hot_keys_module.both_sides(keys, keys, "user_id")
    counts, others = hot_keys_module.counted_candidates(sides, "user_id", pd.DataFrame({"item": ["7", "8", None]}), 400_000)
    assert sorted(zip(counts["key"], counts["left_rows"], counts["right_rows"])) == [("7", 10, 10), ("8", 10, 10)]
    assert others == pytest.approx(19_998 * 100, rel=0.5)


def test_trend_from_counts_equals_the_trend_of_all_pairs(odd):
    t, m = odd
    want = [tuple(r) for r in reports.amount_trend(fraud_risk_dataset(t, m)).collect()]
    for copies in (3, 10_000):
        got = [tuple(r) for r in raw_reports.amount_trend_from_raw(t, m, copies_per_row=copies).collect()]
        assert [r[0] for r in got] == [r[0] for r in want]
        assert sorted(map(str, got)) == sorted(map(str, want))


def test_input_order_changes_nothing(odd):
    t, m = odd
    a = fraud_risk_dataset(t, m)
    b = fraud_risk_dataset(t.repartition(7), m.repartition(3).orderBy(F.rand(1)))
    assert rows_of(a) == rows_of(b)


def test_raw_reports_equal_table_reports(odd):
    t, m = odd
    scored = fraud_risk_dataset(t, m)
    assert raw_reports.risk_distribution_from_raw(t, m).collect() == reports.risk_distribution(scored).collect()
    a = raw_reports.dashboard_kpis_from_raw(t, m).first()
    b = reports.dashboard_kpis(scored).first()
    assert a[:2] == b[:2] and math.isclose(a[2], b[2], rel_tol=1e-12) or (math.isinf(a[2]) and math.isinf(b[2]))
    ua = {r.user_id: r for r in raw_reports.high_risk_users_from_raw(t, m).collect()}
    ub = {r.user_id: r for r in reports.high_risk_users(scored).collect()}
    assert ua.keys() == ub.keys()
    for k in ua:
        assert ua[k].high_risk_records == ub[k].high_risk_records


def test_high_risk_transactions_law(odd):
    t, m = odd
    ht = raw_reports.high_risk_transactions(t, m)
    k = reports.dashboard_kpis(fraud_risk_dataset(t, m)).first()
    assert ht.agg(F.sum("high_message_count")).first()[0] == k.high_risk_count


def test_user_profile_and_daily_trend_laws(odd):
    t, m = odd
    kpis = reports.dashboard_kpis(fraud_risk_dataset(t, m)).first()
    prof = raw_reports.user_risk_profile(t, m)
    sums = prof.agg(F.sum("pair_count"), F.sum("high_pairs"), F.sum("medium_pairs"), F.sum("low_pairs")).first()
    assert sums[0] == kpis.total_records == sums[1] + sums[2] + sums[3]
    assert sums[1] == kpis.high_risk_count
    daily = raw_reports.daily_risk_trend(t, m)
    d = daily.agg(F.sum("total_pairs"), F.sum("high_pairs")).first()
    assert (d[0], d[1]) == (kpis.total_records, kpis.high_risk_count)
    rows = {r.day: r for r in daily.collect()}
    for day, r in rows.items():
        window = sum(x.high_pairs for dd, x in rows.items() if 0 <= (day - dd).days <= 6)
        assert r.high_pairs_7d == window


def test_amount_limit_sweep_laws(odd):
    t, m = odd
    sweep = raw_reports.amount_limit_sweep(t, m, limits=[5000, 500, 1000, 2000, 1000]).collect()
    assert [r.amount_limit for r in sweep] == [500.0, 1000.0, 2000.0, 5000.0]
    pairs = [r.high_pairs for r in sweep]
    assert pairs == sorted(pairs, reverse=True)
    k = reports.dashboard_kpis(fraud_risk_dataset(t, m)).first()
    at_1000 = sweep[1]
    assert at_1000.high_pairs == k.high_risk_count
    assert math.isclose(at_1000.high_risk_amount, k.total_high_risk_amount, rel_tol=1e-12) or (
        math.isinf(at_1000.high_risk_amount) and math.isinf(k.total_high_risk_amount))


@pytest.mark.parametrize("capacity", [0, 3, 50, 1000, 10**9])
def test_review_capacity_limit_law(spark, sf001, capacity):
    t, m = load_transactions(spark, sf001), load_messages(spark, sf001)
    row = raw_reports.review_capacity_limit(t, m, capacity=capacity).first()
    assert row.capacity == capacity
    amounts = sorted({r[0] for r in clean_transactions(t).where(
        (F.col("amount") > 1000) & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    ).select("amount").distinct().collect()})
    candidates = [1000.0] + amounts
    sweep = {r.amount_limit: r.high_pairs
             for r in raw_reports.amount_limit_sweep(t, m, limits=candidates).collect()}
    fitting = [c for c in candidates if sweep[c] <= capacity]
    if fitting:
        assert row.amount_limit == fitting[0]
        assert row.high_pairs == sweep[fitting[0]]
    else:
        assert row.amount_limit == float("inf") and row.high_pairs == 0


def test_approx_high_risk_user_count(odd):
    t, m = odd
    est = raw_reports.approx_high_risk_user_count(t, m).first().estimated_users
    exact = (reports.high_risk_users(fraud_risk_dataset(t, m))
             .where(F.col("user_id").isNotNull()).count())
    assert abs(est - exact) <= 0.05 * exact


def test_amount_quantiles_within_one_percent(odd):
    t, _ = odd
    q = {r.transaction_risk_flag: r for r in profiling.amount_quantiles_by_level(t).collect()}
    from riskpair.operators.cleaning import flag_transactions
    ft = flag_transactions(t).where(F.col("amount").isNotNull())
    for flag, r in q.items():
        values = sorted(x[0] for x in ft.where(F.col("transaction_risk_flag") == flag).select("amount").collect())
        n = len(values)
        assert r.row_count == n
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_input_quality_report_counts(odd):
    t, m = odd
    rep = {(r.table_name, r.measure): r.value for r in quality.input_quality_report(t, m).collect()}
    assert len(rep) == 18
    assert rep[("transactions", "rows")] == t.count()
    assert rep[("messages", "rows")] == m.count()
    assert rep[("transactions", "repeated_rows")] == t.count() - t.drop("loaded_at").distinct().count()


def test_quarantine_partitions_the_input(odd):
    t, m = odd
    q = quality.quarantine_invalid_rows(t, m)
    valid_t, valid_m = quality.usable_rows(t, m)
    per = {r.source_table: r[1] for r in q.groupBy("source_table").count().collect()}
    assert per.get("transactions", 0) + valid_t.count() == t.count()
    assert per.get("messages", 0) + valid_m.count() == m.count()
