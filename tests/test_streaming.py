"""Incremental scoring equals batch scoring, however inputs arrive and across restarts."""

from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from riskpair.config import SkewSettings
from riskpair.operators import reports
from riskpair.operators.arrivals import MOST_GATHERED, gather_arrivals
from riskpair.operators.hot_keys import hot_keys
from riskpair.operators.scoring import fraud_risk_dataset
from riskpair.sources.readers import load_messages, load_transactions, stream_messages, stream_transactions
from riskpair.streaming import incremental as inc
from riskpair.streaming import live
from tests.helpers import rows_of


def _split(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` separate files, by row id, into ``folder``."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(start, parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival={p}")


def test_incremental_equals_batch_across_restart(spark, sf0001, scratch):
    t = load_transactions(spark, sf0001, True)
    m = load_messages(spark, sf0001, True)
    tin, min_ = f"{scratch}/in/t", f"{scratch}/in/m"
    sink, ck = f"{scratch}/pairs", f"{scratch}/ck"
    keyed_t = t.withColumn("_part", F.pmod(F.xxhash64(*t.columns), F.lit(4)))
    keyed_m = m.withColumn("_part", F.pmod(F.xxhash64(*m.columns), F.lit(3)))
    # First arrivals: half of the transaction files, one message file.
    for p in (0, 1):
        keyed_t.where(F.col("_part") == p).drop("_part").write.parquet(f"{tin}/a{p}")
    keyed_m.where(F.col("_part") == 0).drop("_part").write.parquet(f"{min_}/a0")

    cfg = SkewSettings(tasks=20)
    hot = hot_keys(t.select("user_id"), m.select("user_id"), "user_id", cfg)
    assert hot.count() > 0

    def run():
        q = inc.start_incremental_scoring(
            stream_transactions(spark, f"{tin}/*", max_files_per_trigger=1),
            stream_messages(spark, f"{min_}/*", max_files_per_trigger=1), sink, ck, hot=hot)
        q.awaitTermination()

    run()
    partial = spark.read.parquet(sink).count()
    # Later arrivals, then a restart from the same checkpoint.
    for p in (2, 3):
        keyed_t.where(F.col("_part") == p).drop("_part").write.parquet(f"{tin}/a{p}")
    for p in (1, 2):
        keyed_m.where(F.col("_part") == p).drop("_part").write.parquet(f"{min_}/a{p}")
    run()
    run()
    expected = fraud_risk_dataset(load_transactions(spark, sf0001), load_messages(spark, sf0001))
    got = spark.read.parquet(sink)
    assert 0 < partial < got.count()
    assert rows_of(got) == rows_of(expected)

    dist_table = "test_live_distribution"
    q = live.live_risk_distribution(inc.read_scored_stream(spark, sink), dist_table,
                                    f"{scratch}/live/out", f"{scratch}/live/ck")
    q.awaitTermination()
    assert rows_of(live.read_live(spark, dist_table)) == rows_of(reports.risk_distribution(expected))


def test_each_high_risk_user_is_alerted_once_across_restarts(spark, sf0001, scratch):
    t, m = load_transactions(spark, sf0001, True), load_messages(spark, sf0001, True)
    for part in range(2):
        # All messages come again with the second part, so that every user could be alerted twice.
        t.where(F.pmod(F.xxhash64(*t.columns), F.lit(2)) == part).write.parquet(f"{scratch}/t/a{part}")
        m.where(F.lit(part == 1) | (F.length("message_id") % 2 == 0)).write.parquet(f"{scratch}/m/a{part}")
        live.start_first_high_risk_alerts(
            stream_transactions(spark, f"{scratch}/t/*"), stream_messages(spark, f"{scratch}/m/*"),
            f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    high = fraud_risk_dataset(t, m).where("requires_immediate_review")
    assert rows_of(alerts.select("user_id")) == rows_of(high.select("user_id").distinct())
    assert alerts.count() == alerts.intersect(high.select(*alerts.columns)).count() > 0


def _few_users(spark):
    """Made up for the test: one user and the missing id, each with many rows."""
    who, at = "if(id % 3 = 0, NULL, 'u') AS user_id", "timestamp'2026-01-01' AS loaded_at"
    t = spark.range(60).selectExpr(who, "concat('t', id) AS transaction_id", "if(id % 2 = 0, '1500', '20') AS amount", "'true' AS is_new_recipient", at)
    return t, spark.range(20).selectExpr(who, "concat('m', id) AS message_id", "if(id < 5, 'wire it', 'hi') AS message_text", at)


def test_rows_of_a_user_that_arrive_together_are_one_entry_of_state(spark, scratch):
    t, m = _few_users(spark)
    for part in range(2):
        t.where(f"substr(transaction_id, 2) % 5 < 2 = ({part} = 0)").write.parquet(f"{scratch}/t/a{part}")
        m.where(f"substr(message_id, 2) % 5 < 2 = ({part} = 0)").write.parquet(f"{scratch}/m/a{part}")
        q = inc.start_incremental_scoring(stream_transactions(spark, f"{scratch}/t/*"), stream_messages(spark, f"{scratch}/m/*"), f"{scratch}/pairs", f"{scratch}/ck")
        q.awaitTermination()
        stored = sum(s["numRowsUpdated"] for p in q.recentProgress for s in p["stateOperators"])
        assert stored == 4  # two ids on each side
    assert rows_of(spark.read.parquet(f"{scratch}/pairs")) == rows_of(fraud_risk_dataset(t, m))


@pytest.mark.parametrize("began_with", ["2", "3"])
def test_alerts_keep_the_state_format_that_they_began_with(spark, scratch, monkeypatch, began_with):
    t, m = _few_users(spark)
    t.write.parquet(f"{scratch}/t/a")
    for part in range(2):  # the first messages are harmless, so the alerts need the transactions kept in state
        m.where(f"(message_text = 'hi') = ({part} = 0)").write.parquet(f"{scratch}/m/a{part}")
        with monkeypatch.context() as earlier:
            if began_with == "2" and part == 0:
                earlier.setattr(live, "one_store_joins", lambda spark: nullcontext())
            live.start_first_high_risk_alerts(
                stream_transactions(spark, f"{scratch}/t/*"), stream_messages(spark, f"{scratch}/m/*"),
                f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    key = "spark.sql.streaming.join.stateFormatVersion"
    assert f'"{key}":"{began_with}"' in "".join(r.value for r in spark.read.text(f"{scratch}/ck/offsets/*").collect())
    assert spark.conf.get(key) == "2"
    assert sorted(r.user_id or "" for r in spark.read.parquet(f"{scratch}/alerts").collect()) == ["", "u"]


def test_gathered_rows_are_each_there_once(spark):
    rows = spark.range(0, 5000, 1, 3).selectExpr("if(id % 4 = 0, NULL, cast(id % 4 AS string)) AS k", "int(id % 2) AS salt", "if(id % 7 = 0, NULL, id) AS x", "id / 3 AS y")
    rows = rows.unionAll(rows.limit(10))
    found = gather_arrivals(rows, ["k", "salt"], "all").cache()
    assert found.selectExpr("max(size(all)) AS n").first()["n"] <= MOST_GATHERED
    assert found.count() < 40
    assert rows_of(found.select("k", "salt", F.inline("all"))) == rows_of(rows)
