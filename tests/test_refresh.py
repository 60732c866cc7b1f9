"""Checked refresh: publish only when every check passes; keep the old table otherwise."""

import pytest

from riskpair.plans.refresh import CheckFailedError, dashboard_refresh, hourly_risk_refresh

T_SCHEMA = "user_id string, transaction_id string, amount string, is_new_recipient string"
M_SCHEMA = "user_id string, message_id string, message_text string"


def test_refresh_publishes_then_keeps_old_table_on_failure(spark):
    t = spark.createDataFrame([("u1", "t1", "1500", "true"), ("u2", "t2", "50", "false")], T_SCHEMA)
    m = spark.createDataFrame([("u1", "m1", "urgent"), ("u2", "m2", "hi")], M_SCHEMA)
    res = hourly_risk_refresh(spark, t, m, table="test_refresh")
    assert res.published and res.checks.count() == 7
    assert spark.table("test_refresh").count() == 2
    bad_t = t.unionByName(spark.createDataFrame([(None, "t3", "5", "true")], T_SCHEMA))
    bad_m = m.unionByName(spark.createDataFrame([(None, "m3", "x")], M_SCHEMA))
    with pytest.raises(CheckFailedError) as err:
        hourly_risk_refresh(spark, bad_t, bad_m, table="test_refresh")
    assert [f["column_name"] for f in err.value.failed] == ["user_id"]
    assert spark.table("test_refresh").count() == 2
    res = hourly_risk_refresh(spark, bad_t, bad_m, table="test_refresh", raise_on_failure=False)
    assert not res.published and spark.table("test_refresh").count() == 2
