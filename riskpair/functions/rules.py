"""Column expressions for the scoring rules.

Everything here is a plain ``pyspark.sql.functions`` expression, so rules run
inside whole-stage generated code on the executors and batch and streaming
jobs share them unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskpair.config import (
    DEFAULT_RULES,
    HIGH,
    LOW,
    MEDIUM,
    REASON_BOTH_HIGH,
    REASON_MESSAGE_HIGH,
    REASON_NORMAL,
    REASON_TRANSACTION_HIGH,
    RiskRules,
)

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"

# Amount text accepted as a number (applied to the lowercased text): optional
# sign, then decimal digits with an optional point and exponent, or inf/infinity.
# Group 1 is the number without the surrounding white space.
AMOUNT_PATTERN = (
    r"^" + _WS + r"*([+-]?(?:(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?))"
    + _WS + r"*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a plain decimal or scientific amount may contain, and the
# spellings of infinity that count as numbers (both after lowercasing).
_NUMBER_CHARS = "0123456789.+-e"
_INFINITIES = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
_ASCII_WS = " \t\n\x0b\f\r"


def parse_amount(raw: Column | str) -> Column:
    """Amount text -> double, or null when it is not a plain decimal number.

    The accepted text is exactly ``AMOUNT_PATTERN``.  Spark's own string cast
    would also take ``NaN``, ``1500d`` and hex floats, so the cast only sees
    text made of digits, point, signs and ``e`` (for which Spark's number
    grammar is exactly the pattern's) or an infinity spelling; NaN never
    reaches the comparisons, where Spark ranks it above 1000.  Checking the
    characters costs far less per row than running the pattern.  Overflow
    gives +-infinity and underflow zero.
    """
    core = F.btrim(F.lower(_col(raw).cast("string")), F.lit(_ASCII_WS))
    plain = (F.translate(core, _NUMBER_CHARS, "") == F.lit("")) | core.isin(*_INFINITIES)
    return F.when(plain, core.try_cast("double"))


def parse_amount_by_pattern(raw: Column | str) -> Column:
    """The same parse written directly with ``AMOUNT_PATTERN`` (slower; the specification)."""
    text = F.lower(_col(raw).cast("string"))
    return F.regexp_extract(text, AMOUNT_PATTERN, 1).try_cast("double")


def parse_new_recipient(raw: Column | str) -> Column:
    """True only when the lowercased text is exactly ``true``; null is false."""
    return F.coalesce(F.lower(_col(raw).cast("string")) == F.lit("true"), F.lit(False))


def normalize_text(raw: Column | str) -> Column:
    """Text used for keyword matching: null as empty, Unicode lowercase."""
    return F.lower(F.coalesce(_col(raw), F.lit("")))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """True when ``text`` contains any keyword as a literal substring."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | text.contains(F.lit(kw.lower()))
    return cond


def message_risk_flag(message_text: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    """HIGH on a high keyword, else MEDIUM on a medium keyword, else LOW."""
    text = normalize_text(message_text)
    return (
        F.when(contains_any(text, rules.high_keywords), F.lit(HIGH))
        .when(contains_any(text, rules.medium_keywords), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def medium_amount_band(amount: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    return F.coalesce(_col(amount).between(rules.band_low, rules.band_high), F.lit(False))


def high_value_new_recipient(
    amount: Column | str, is_new_recipient: Column | str, rules: RiskRules = DEFAULT_RULES
) -> Column:
    return F.coalesce((_col(amount) > F.lit(rules.high_amount)) & _col(is_new_recipient), F.lit(False))


def transaction_risk_flag(
    amount: Column | str, is_new_recipient: Column | str, rules: RiskRules = DEFAULT_RULES
) -> Column:
    """HIGH above the high-value limit to a new recipient, else MEDIUM in the band, else LOW."""
    return (
        F.when(high_value_new_recipient(amount, is_new_recipient, rules), F.lit(HIGH))
        .when(medium_amount_band(amount, rules), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def overall_risk_score(tflag: Column | str, mflag: Column | str) -> Column:
    """HIGH when both flags are HIGH; MEDIUM when one is HIGH or both MEDIUM; else LOW."""
    t, m = _col(tflag), _col(mflag)
    return (
        F.when((t == HIGH) & (m == HIGH), F.lit(HIGH))
        .when((t == HIGH) | (m == HIGH) | ((t == MEDIUM) & (m == MEDIUM)), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def requires_immediate_review(score: Column | str) -> Column:
    return F.coalesce(_col(score) == F.lit(HIGH), F.lit(False))


def risk_reason(tflag: Column | str, mflag: Column | str) -> Column:
    """Explanation chosen by which flags are HIGH (two MEDIUM flags read as normal)."""
    t, m = _col(tflag), _col(mflag)
    return (
        F.when((t == HIGH) & (m == HIGH), F.lit(REASON_BOTH_HIGH))
        .when(t == HIGH, F.lit(REASON_TRANSACTION_HIGH))
        .when(m == HIGH, F.lit(REASON_MESSAGE_HIGH))
        .otherwise(F.lit(REASON_NORMAL))
    )


def severity_rank(level: Column | str) -> Column:
    """1 for HIGH, 2 for MEDIUM, 3 for anything else (report ordering)."""
    lv = _col(level)
    return F.when(lv == HIGH, F.lit(1)).when(lv == MEDIUM, F.lit(2)).otherwise(F.lit(3))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


# Reference statement of the rules in DuckDB SQL, used by tests to check the
# Spark jobs.  DuckDB lowercases 'İ' to a plain 'i' while the rule keeps the
# combining dot, so the text is mapped first; everything else agrees.
def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def flagged_transactions_sql(rules: RiskRules = DEFAULT_RULES) -> str:
    """Transactions with parsed amount, new-recipient mark and flag (plus loaded_at, raw_amount)."""
    return f"""
SELECT user_id, transaction_id, amount, is_new_recipient,
       CASE WHEN coalesce(amount > {rules.high_amount!r} AND is_new_recipient, false) THEN 'HIGH'
            WHEN coalesce(amount BETWEEN {rules.band_low!r} AND {rules.band_high!r}, false) THEN 'MEDIUM'
            ELSE 'LOW' END AS transaction_risk_flag,
       loaded_at, raw_amount
FROM (SELECT user_id, transaction_id,
             TRY_CAST(regexp_extract(lower(amount), '{AMOUNT_PATTERN}', 1) AS DOUBLE) AS amount,
             coalesce(lower(is_new_recipient) = 'true', false) AS is_new_recipient,
             loaded_at, amount AS raw_amount
      FROM transactions)
"""


def flagged_messages_sql(rules: RiskRules = DEFAULT_RULES) -> str:
    """Messages with their flag (plus loaded_at)."""
    def any_of(words):
        return " OR ".join(f"contains(t, {_sql_text(w.lower())})" for w in words) or "false"
    return f"""
SELECT user_id, message_id, message_text,
       CASE WHEN {any_of(rules.high_keywords)} THEN 'HIGH'
            WHEN {any_of(rules.medium_keywords)} THEN 'MEDIUM'
            ELSE 'LOW' END AS message_risk_flag,
       loaded_at
FROM (SELECT *, lower(replace(coalesce(message_text, ''), 'İ', 'i' || chr(775))) AS t FROM messages)
"""


FLAGGED_TRANSACTIONS_SQL = flagged_transactions_sql()
FLAGGED_MESSAGES_SQL = flagged_messages_sql()
