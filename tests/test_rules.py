"""The scoring rules, row by row: parsing, flags, levels and reasons."""

import pytest
from pyspark.sql import functions as F

from riskpair.config import RiskRules
from riskpair.functions import rules as R
from riskpair.operators.cleaning import flag_messages, flag_transactions

TRUTH_TABLE = [
    ("HIGH", "HIGH", "HIGH", True, "High-risk transaction + suspicious messaging"),
    ("HIGH", "MEDIUM", "MEDIUM", False, "High-value transaction with new recipient"),
    ("HIGH", "LOW", "MEDIUM", False, "High-value transaction with new recipient"),
    ("MEDIUM", "HIGH", "MEDIUM", False, "Suspicious or urgent language detected"),
    ("MEDIUM", "MEDIUM", "MEDIUM", False, "Normal activity"),
    ("MEDIUM", "LOW", "LOW", False, "Normal activity"),
    ("LOW", "HIGH", "MEDIUM", False, "Suspicious or urgent language detected"),
    ("LOW", "MEDIUM", "LOW", False, "Normal activity"),
    ("LOW", "LOW", "LOW", False, "Normal activity"),
]

TRANSACTION_CASES = [
    ("299.99", "true", "LOW"),
    ("300", "false", "MEDIUM"),
    ("1000", "true", "MEDIUM"),
    ("1e3", "true", "MEDIUM"),
    ("1000.01", "TRUE", "HIGH"),
    ("5000", "false", "LOW"),
    ("5000", "1", "LOW"),
    ("5000", " true", "LOW"),
    ("5000", None, "LOW"),
    ("-500", "true", "LOW"),
    ("inf", "true", "HIGH"),
    ("NaN", "true", "LOW"),
    ("1500d", "true", "LOW"),
    ("1,200", "true", "LOW"),
    (None, "true", "LOW"),
    ("0x1p11", "true", "LOW"),
    ("1_500", "true", "LOW"),
    (" 1500.00\t", "True", "HIGH"),
    ("+1200", "true", "HIGH"),
    ("$1200", "true", "LOW"),
    ("١٢٠٠", "true", "LOW"),
    ("", "true", "LOW"),
]

MESSAGE_CASES = [
    ("URGENT", "HIGH"),
    ("not urgent", "HIGH"),
    ("wireless plan", "HIGH"),
    ("reply immediately", "HIGH"),
    ("verify the payment", "HIGH"),
    ("prepayment due", "HIGH"),
    ("please verify", "MEDIUM"),
    ("Action Required", "MEDIUM"),
    ("transaction required", "MEDIUM"),
    ("interaction required", "MEDIUM"),
    ("verifying now", "MEDIUM"),
    ("action  required", "LOW"),
    ("action\nrequired", "LOW"),
    ("verified", "LOW"),
    ("Ürgent", "LOW"),
    ("WİRE", "LOW"),
    ("ｗｉｒｅ", "LOW"),
    ("", "LOW"),
    ("   ", "LOW"),
    (None, "LOW"),
]


def test_truth_table(spark):
    df = spark.createDataFrame([(t, m) for t, m, *_ in TRUTH_TABLE], "t string, m string")
    out = df.select(
        "t", "m",
        R.overall_risk_score("t", "m").alias("score"),
        R.requires_immediate_review(R.overall_risk_score("t", "m")).alias("review"),
        R.risk_reason("t", "m").alias("reason"),
    ).collect()
    assert sorted(tuple(r) for r in out) == sorted(TRUTH_TABLE)


def test_transaction_boundaries(spark):
    df = spark.createDataFrame([(str(i), "u", a, n) for i, (a, n, _) in enumerate(TRANSACTION_CASES)],
                               "transaction_id string, user_id string, amount string, is_new_recipient string")
    got = {r.transaction_id: r.transaction_risk_flag for r in flag_transactions(df).collect()}
    assert got == {str(i): f for i, (_, _, f) in enumerate(TRANSACTION_CASES)}


@pytest.mark.parametrize("text,expected", [
    (" 12.5", 12.5), ("+1200", 1200.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("-inf", float("-inf")), ("Infinity", float("inf")), ("1" + "0" * 400, float("inf")),
    ("1e-400", 0.0), ("12.5\n", 12.5), ("NaN", None), ("n/a", None), ("€40", None), ("∞", None),
    ("12 ", None), ("1 2", None),
])
def test_amount_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "a string").select(R.parse_amount("a")).first()[0]
    assert got == expected


def test_new_recipient_parsing(spark):
    cases = [("true", True), ("TRUE", True), ("True", True), (" true", False), ("1", False),
             ("yes", False), ("", False), (None, False), ("false", False)]
    df = spark.createDataFrame(cases, "v string, e boolean")
    assert all(r[0] == r[1] for r in df.select(R.parse_new_recipient("v"), "e").collect())


def test_typed_transactions_are_accepted(spark):
    df = spark.createDataFrame([("u", "t1", 1500.0, True), ("u", "t2", float("nan"), True),
                                ("u", "t3", 500.0, False)],
                               "user_id string, transaction_id string, amount double, is_new_recipient boolean")
    got = {r.transaction_id: (r.amount, r.transaction_risk_flag) for r in flag_transactions(df).collect()}
    assert got == {"t1": (1500.0, "HIGH"), "t2": (None, "LOW"), "t3": (500.0, "MEDIUM")}


def test_message_flags(spark):
    df = spark.createDataFrame([(str(i), "u", t) for i, (t, _) in enumerate(MESSAGE_CASES)],
                               "message_id string, user_id string, message_text string")
    out = flag_messages(df).collect()
    assert {r.message_id: r.message_risk_flag for r in out} == {str(i): f for i, (_, f) in enumerate(MESSAGE_CASES)}
    assert {r.message_id: r.message_text for r in out} == {str(i): t for i, (t, _) in enumerate(MESSAGE_CASES)}


def test_flag_ignores_case(spark):
    texts = ["Wire me", "URGENT", "Verify", "ACTION REQUIRED", "hello"]
    df = spark.createDataFrame([(t,) for t in texts], "message_text string")
    lower = df.select(R.message_risk_flag(F.lower("message_text"))).collect()
    upper = df.select(R.message_risk_flag(F.upper("message_text"))).collect()
    assert lower == upper


def test_tuned_rules(spark):
    rules = RiskRules(("payment", "immediately"), ("verify",), 500.0, 2000.0, 2000.0)
    m = spark.createDataFrame([("u", "m1", "wire it"), ("u", "m2", "Payment now"), ("u", "m3", "verify")],
                              "user_id string, message_id string, message_text string")
    t = spark.createDataFrame([("u", "t1", "1500", "false"), ("u", "t2", "2500", "true")],
                              "user_id string, transaction_id string, amount string, is_new_recipient string")
    assert {r.message_id: r.message_risk_flag for r in flag_messages(m, rules).collect()} == {
        "m1": "LOW", "m2": "HIGH", "m3": "MEDIUM"}
    assert {r.transaction_id: r.transaction_risk_flag for r in flag_transactions(t, rules).collect()} == {
        "t1": "MEDIUM", "t2": "HIGH"}


def test_fast_amount_parse_equals_pattern(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = "0123456789.+-eEinftyINFTYaxd _,\t\n\r\x0b\x0c"
    seen = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(text):
        seen.append(text)

    collect()
    seen += ["inf", "-Infinity", " +inf\n", "in f", "1e", "e1", ".", "+.5e-3", "5.", ".5", "1.e5", ".e5",
             "1-2", "--5", "1e3e4", "nan", "0x1p11", "1500d", "1" + "0" * 400, "1e99999", "1e-400"]
    df = spark.createDataFrame([(t,) for t in seen], "a string")
    bad = df.where(~R.parse_amount("a").eqNullSafe(R.parse_amount_by_pattern("a")))
    assert bad.count() == 0, bad.limit(5).collect()
