"""End to end on a small hand-written set: every report, including row order."""

import os
from datetime import datetime, timezone

import pytest

from riskpair.operators import quality, raw_reports, reports
from riskpair.operators.scoring import fraud_risk_dataset
from riskpair.sources.readers import read_messages, read_transactions

# Made-up payments and messages for the test.
TRANSACTIONS_CSV = """user_id,transaction_id,amount,is_new_recipient
u1,t1,1500,true
u1,t2,300,false
u1,t10,5000,false
u2,t3,1000.01,TRUE
u3,t4,9000,true
u5,t5,1500,True
u6,t6,abc,true
u7,t7,2000,true
"""

MESSAGES_CSV = '''user_id,message_id,message_text
u1,m1,URGENT call me
u1,m2,Please verify
u1,m3,Lunch?
u2,m4,New wireless plan
u2,m5,Verify the payment
u4,m6,wire it
u5,m7,Reply immediately
u6,m8,
u7,m9,"Say ""yes"", then
wire it"
'''

RUN_TS = datetime(2026, 5, 1, 12, 0, tzinfo=timezone.utc)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


@pytest.fixture()
def golden(spark, scratch):
    def load(extra_t="", extra_m="", header_only=False):
        t_text = TRANSACTIONS_CSV.splitlines()[0] + "\n" if header_only else TRANSACTIONS_CSV + extra_t
        m_text = MESSAGES_CSV.splitlines()[0] + "\n" if header_only else MESSAGES_CSV + extra_m
        tag = str(abs(hash((extra_t, extra_m, header_only))))
        t = read_transactions(spark, _write(f"{scratch}/t{tag}", "t.csv", t_text))
        m = read_messages(spark, _write(f"{scratch}/m{tag}", "m.csv", m_text))
        return t, m
    return load


def test_scored_pairs(golden):
    t, m = golden()
    rows = fraud_risk_dataset(t, m).collect()
    assert len(rows) == 14
    assert {r.user_id for r in rows} == {"u1", "u2", "u5", "u6", "u7"}
    u1 = {(r.transaction_risk_flag, r.message_risk_flag): (r.overall_risk_score, r.risk_reason)
          for r in rows if r.user_id == "u1"}
    assert len(u1) == 9
    assert u1[("MEDIUM", "MEDIUM")] == ("MEDIUM", "Normal activity")
    assert u1[("MEDIUM", "LOW")] == ("LOW", "Normal activity")
    m9 = [r for r in rows if r.message_id == "m9"][0]
    assert m9.message_text == 'Say "yes", then\nwire it'
    assert m9.overall_risk_score == "HIGH"
    m8 = [r for r in rows if r.message_id == "m8"][0]
    assert m8.message_text is None and m8.amount is None


def test_reports_in_order(golden):
    t, m = golden()
    scored = fraud_risk_dataset(t, m)
    assert [tuple(r) for r in reports.risk_distribution(scored).collect()] == [
        ("HIGH", 5), ("MEDIUM", 5), ("LOW", 4)]
    users = [tuple(r) for r in reports.high_risk_users(scored).collect()]
    assert [(u, n) for u, n, _ in users] == [("u2", 2), ("u7", 1), ("u1", 1), ("u5", 1)]
    assert [round(a, 2) for _, _, a in users] == [2000.02, 2000.0, 1500.0, 1500.0]
    assert [tuple(r) for r in raw_reports.high_risk_users_from_raw(t, m).collect()] == users
    k = reports.dashboard_kpis(scored).first()
    assert (k.total_records, k.high_risk_count, round(k.total_high_risk_amount, 2)) == (14, 5, 7000.02)
    s = reports.monitoring_summary(scored, RUN_TS).first()
    assert (s.total_records, s.high_risk_count, s.medium_risk_count, s.low_risk_count) == (14, 5, 5, 4)
    assert round(s.high_risk_pct, 4) == 35.7143
    assert s.latest_run_ts.replace(tzinfo=timezone.utc) == RUN_TS
    trend = [(r.transaction_id, r.amount) for r in reports.amount_trend(scored).collect()]
    assert [i for i, _ in trend] == ["t1"] * 3 + ["t10"] * 3 + ["t2"] * 3 + ["t3"] * 2 + ["t5", "t6", "t7"]
    assert dict(trend)["t6"] == 0.0
    assert all(r.passed for r in quality.run_checks(scored).collect())


def test_from_raw_reports_match(golden):
    t, m = golden()
    scored = fraud_risk_dataset(t, m)
    assert reports.risk_distribution(scored).collect() == raw_reports.risk_distribution_from_raw(t, m).collect()
    assert reports.dashboard_kpis(scored).collect() == raw_reports.dashboard_kpis_from_raw(t, m).collect()


def test_headers_only(golden):
    t, m = golden(header_only=True)
    scored = fraud_risk_dataset(t, m)
    assert scored.count() == 0
    checks = {(r.check_name, r.column_name): (r.observed, r.passed) for r in quality.run_checks(scored).collect()}
    assert all(v == (0, True) for k, v in checks.items() if k[0] == "not_null")
    assert checks[("count_greater_than", None)] == (0, False)
    assert tuple(reports.dashboard_kpis(scored).first()) == (0, 0, 0.0)
    assert tuple(raw_reports.dashboard_kpis_from_raw(t, m).first()) == (0, 0, 0.0)
    s = reports.monitoring_summary(scored, RUN_TS).first()
    assert (s.total_records, s.high_risk_pct) == (0, None)
    assert reports.risk_distribution(scored).count() == 0


def test_null_keys(golden):
    t, m = golden(extra_t=",t8,2000,true\n")
    assert fraud_risk_dataset(t, m).count() == 14
    t, m = golden(extra_t=",t8,2000,true\n", extra_m=",m10,urgent\n")
    scored = fraud_risk_dataset(t, m)
    assert scored.count() == 15
    failed = [r.column_name for r in quality.check_not_null(scored).collect() if not r.passed]
    assert failed == ["user_id"]


def test_repeated_row(golden):
    t, m = golden(extra_t="u1,t1,1500,true\n")
    scored = fraud_risk_dataset(t, m)
    assert scored.count() == 17
    assert all(r.passed for r in quality.run_checks(scored).collect())
