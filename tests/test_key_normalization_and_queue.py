"""Key-normalized scoring and the daily review queue, against brute-force answers.

The small frames below are made up for the tests; they hold padded and
differently cased ids, blank and null ids, repeats, unparseable amounts and
infinities, and rows loaded on different days.
"""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskpair.config import SkewSettings
from riskpair.operators import quality, raw_reports
from riskpair.operators.scoring import fraud_risk_dataset

UTC = timezone.utc
D1 = datetime(2026, 3, 1, 9, 0, tzinfo=UTC)
D2 = datetime(2026, 3, 2, 23, 30, tzinfo=UTC)
D3 = datetime(2026, 3, 4, 0, 15, tzinfo=UTC)

TX = [
    ("u1", "t1", "1500", "true", D1),
    (" U1", "t2", "2500", "TRUE", D2),
    ("u1\t", "t3", "400", "false", D1),
    ("u1", "t1", "1500", "true", D1),
    ("u2", "t4", "inf", "true", D3),
    ("u2", "t5", "abc", "true", D1),
    ("", "t6", "5000", "true", D1),
    (None, "t7", "9000", "true", D2),
    ("  ", "t8", "1200", "true", D3),
    ("u3", "t9", "50", "false", D1),
]
MSG = [
    ("U1", "m1", "URGENT wire please", D2),
    ("u1", "m2", "please verify", D1),
    ("u1 ", "m3", "payment due immediately", D3),
    ("u2", "m4", "wireless headphones", D1),
    (None, "m5", "urgent", D1),
    ("", "m6", None, D2),
    ("u4", "m7", "urgent payment", D1),
    ("u1", "m2", "please verify", D1),
]

# Same normal form as the library: trim space, tab, CR and LF, lowercase; blank is no key.
def _key(u):
    if u is None:
        return None
    k = u.strip(" \t\r\n").lower()
    return k or None


def _amount(a):
    try:
        return float(a)
    except ValueError:
        return None


def _t_flag(a, new):
    amt = _amount(a)
    if amt is not None and amt > 1000 and new.lower() == "true":
        return "HIGH"
    if amt is not None and 300 <= amt <= 1000:
        return "MEDIUM"
    return "LOW"


def _m_flag(text):
    t = (text or "").lower()
    if any(w in t for w in ("urgent", "wire", "immediately", "payment")):
        return "HIGH"
    if any(w in t for w in ("verify", "action required")):
        return "MEDIUM"
    return "LOW"


@pytest.fixture(scope="module")
def frames(spark):
    t = spark.createDataFrame(TX, "user_id string, transaction_id string, amount string, "
                                  "is_new_recipient string, loaded_at timestamp")
    m = spark.createDataFrame(MSG, "user_id string, message_id string, message_text string, loaded_at timestamp")
    return t, m


def _brute_pairs(key):
    return [(tr, ms) for tr in TX for ms in MSG if key(tr[0]) == key(ms[0])]


def test_normalized_pairs_equal_brute_force(frames):
    t, m = frames
    got = Counter(
        (r.user_id, r.transaction_id, r.message_id, r.transaction_user_id, r.message_user_id)
        for r in quality.normalized_key_risk_dataset(t, m).collect()
    )
    want = Counter((_key(tr[0]), tr[1], ms[1], tr[0], ms[0]) for tr, ms in _brute_pairs(_key))
    assert got == want


def test_normalized_gain_is_lost_pairs_plus_blank_merges(frames):
    t, m = frames
    exact = fraud_risk_dataset(t, m).count()
    normalized = quality.normalized_key_risk_dataset(t, m).count()
    lost = quality.key_variant_users(t, m).agg(F.sum("lost_pairs")).first()[0] or 0
    blank_t = Counter(r[0] for r in TX if _key(r[0]) is None)
    blank_m = Counter(r[0] for r in MSG if _key(r[0]) is None)
    merged = sum(blank_t.values()) * sum(blank_m.values()) - sum(n * blank_m[s] for s, n in blank_t.items())
    assert normalized - exact == lost + merged
    assert normalized == len(_brute_pairs(_key))


def test_normalized_scoring_with_salted_keys(frames):
    t, m = frames
    plain = quality.normalized_key_risk_dataset(t, m, skew=SkewSettings(enabled=False))
    salted = quality.normalized_key_risk_dataset(
        t, m, skew=SkewSettings(tasks=50))
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr)


def _brute_queue(key):
    cases = {}
    for tr, ms in _brute_pairs(key):
        if _t_flag(tr[2], tr[3]) == "HIGH" and _m_flag(ms[2]) == "HIGH":
            day = max(tr[4], ms[3]).date().isoformat()
            n, amt = cases.get((key(tr[0]), day), (0, 0.0))
            cases[(key(tr[0]), day)] = (n + 1, amt + _amount(tr[2]))
    running, want = {}, {}
    for (user, day), (n, amt) in sorted(cases.items(), key=lambda kv: (repr(kv[0][0]), kv[0][1])):
        running[user] = running.get(user, 0) + n
        want[(user, day)] = (n, amt, running[user])
    return want


def _queue_rows(queue):
    return {(r.user_id, r.review_day.isoformat()): (r.high_risk_pairs, r.high_risk_amount,
                                                    r.cumulative_high_risk_pairs)
            for r in queue.collect()}


def test_review_queue_equals_brute_force(frames):
    t, m = frames
    got = _queue_rows(raw_reports.high_risk_pair_review_queue(t, m))
    assert got == _brute_queue(lambda u: u)
    # "wireless" carries "wire"; the infinite amount stays HIGH; null keys pair with each other;
    # u1's urgent messages arrive as "U1" and "u1 ", so exact keys give u1 no case.
    assert got == {(None, "2026-03-02"): (1, 9000.0, 1), ("u2", "2026-03-04"): (1, float("inf"), 1)}


def test_review_queue_on_normalized_keys(frames):
    t, m = frames
    got = _queue_rows(raw_reports.high_risk_pair_review_queue(t, m, normalize_keys=True))
    assert got == _brute_queue(_key)
    # u1's six HIGH pairs: three HIGH transaction rows (t1 twice at 1500, t2 at 2500), each with
    # "U1" (available on day 2) and with "u1 " (available on day 4).
    assert got[("u1", "2026-03-02")] == (3, 5500.0, 3)
    assert got[("u1", "2026-03-04")] == (3, 5500.0, 6)


def test_review_queue_totals_and_order(frames):
    t, m = frames
    queue = raw_reports.high_risk_pair_review_queue(t, m)
    high = fraud_risk_dataset(t, m).where("overall_risk_score = 'HIGH'").count()
    assert queue.agg(F.sum("high_risk_pairs")).first()[0] == high
    rows = queue.collect()
    keys = [(r.review_day, -r.high_risk_pairs, -r.high_risk_amount) for r in rows]
    assert keys == sorted(keys)
