"""Pair scoring: flag each side, pair by user, then score and explain each pair."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, DEFAULT_SKEW, HIGH, LOW, SCORED_COLUMNS, RiskRules, SkewSettings
from riskpair.functions.rules import (
    FLAGGED_MESSAGES_SQL,
    FLAGGED_TRANSACTIONS_SQL,
    flagged_messages_sql,
    flagged_transactions_sql,
    overall_risk_score,
    requires_immediate_review,
    risk_reason,
)
from riskpair.operators.cleaning import flag_messages, flag_transactions
from riskpair.operators.joins import pair_by_key


def join_user_signals(transactions: DataFrame, messages: DataFrame,
                      skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Every raw transaction paired with every raw message of the same user, unparsed.

    Columns present on both sides other than user_id (such as loaded_at) get
    the suffixes ``_transaction`` and ``_message``.
    """
    return pair_by_key(transactions, messages, "user_id", ("_transaction", "_message"), skew)


def score_flagged_pairs(pairs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add score, review flag and reason to flagged pairs; the ten columns plus ``extra``."""
    score = overall_risk_score("transaction_risk_flag", "message_risk_flag")
    return pairs.select(
        "user_id", "transaction_id", "message_id", "amount", "message_text",
        "transaction_risk_flag", "message_risk_flag",
        score.alias("overall_risk_score"),
        requires_immediate_review(score).alias("requires_immediate_review"),
        risk_reason("transaction_risk_flag", "message_risk_flag").alias("risk_reason"),
        *extra,
    )


def score_pairs(flagged_transactions: DataFrame, flagged_messages: DataFrame,
                skew: SkewSettings = DEFAULT_SKEW,
                transaction_extra: Sequence[str] = (), message_extra: Sequence[str] = (),
                hot: DataFrame | None = None, sort_by: Column | None = None) -> DataFrame:
    """Pair flagged transactions with flagged messages of the same user and score them.

    If ``sort_by`` is given, each task sorts its pairs by it while they don't
    have the columns of the score yet, so that it holds less.
    """
    t = flagged_transactions.select("user_id", "transaction_id", "amount", "transaction_risk_flag",
                                    *transaction_extra)
    m = flagged_messages.select("user_id", "message_id", "message_text", "message_risk_flag", *message_extra)
    pairs = pair_by_key(t, m, "user_id", ("_transaction", "_message"), skew, hot)
    if sort_by is not None:
        pairs = pairs.sortWithinPartitions(sort_by)
    return score_flagged_pairs(pairs, [*transaction_extra, *message_extra])


def fraud_risk_dataset(transactions: DataFrame, messages: DataFrame,
                       rules: RiskRules = DEFAULT_RULES, skew: SkewSettings = DEFAULT_SKEW,
                       hot: DataFrame | None = None) -> DataFrame:
    """The scored pair table: one row per (transaction row, message row) of a user.

    Keys match exactly, null with null; repeats are kept, so a user with t
    transactions and m messages gets t x m rows, and users on one side only
    get none.  Columns as in ``SCORED_COLUMNS``.  ``rules`` tunes keywords and
    amount limits; the defaults are the production rule.  ``hot`` is an
    optional table of hot users, as from ``hot_keys``.
    """
    return score_pairs(flag_transactions(transactions, rules), flag_messages(messages, rules), skew, hot=hot)


def custom_signal(frame: DataFrame, signal: DataFrame, name: str, flag_value: str, reason: str,
                  since_col: str | None = None, key: str = "user_id") -> DataFrame:
    """Attach a caller-defined per-user signal without changing the score.

    ``signal`` lists users (any number of rows each).  Adds
    ``<name>_risk_flag`` (``flag_value`` for listed users, else LOW),
    ``<name>_reason`` (``reason`` or null) and, when ``since_col`` is given,
    ``listed_since`` (earliest value among the user's rows).  The signal is
    reduced to one row per user first, so the join adds no rows; a null key is
    never listed.  Applying it to the message side before pairing gives the
    same pairs as applying it to the pairs, at a fraction of the join size.
    """
    aggs = [F.lit(True).alias("_listed")]
    if since_col:
        aggs.append(F.min(since_col).alias("listed_since"))
    per_user = signal.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_sig_key")).agg(*aggs)
    joined = frame.join(per_user, frame[key] == per_user["_sig_key"], "left")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    cols = [F.col(c) for c in frame.columns]
    cols += [
        F.when(listed, F.lit(flag_value)).otherwise(F.lit("LOW")).alias(f"{name}_risk_flag"),
        F.when(listed, F.lit(reason)).alias(f"{name}_reason"),
    ]
    if since_col:
        cols.append(F.col("listed_since"))
    return joined.select(*cols)


def watchlist_scored_pairs(transactions: DataFrame, messages: DataFrame, watchlist: DataFrame,
                           rules: RiskRules = DEFAULT_RULES, skew: SkewSettings = DEFAULT_SKEW,
                           name: str = "watchlist", flag_value: str = "HIGH",
                           reason: str = "User on external watchlist") -> DataFrame:
    """Scored pairs plus a watchlist signal, attached on the message side before pairing."""
    flagged_m = custom_signal(flag_messages(messages, rules), watchlist, name, flag_value, reason,
                              since_col="listed_at")
    extra = [f"{name}_risk_flag", f"{name}_reason", "listed_since"]
    return score_pairs(flag_transactions(transactions, rules), flagged_m, skew, message_extra=extra)


def column_signal_pairs(transactions: DataFrame, messages: DataFrame, name: str, condition: Column, reason: str,
                        combine: Callable[[Column, Column], Column] | None = None, on_messages: bool = False,
                        rules: RiskRules = DEFAULT_RULES, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Scored pairs plus a caller's signal, read from any column of one input.

    Adds ``<name>_risk_flag``: HIGH where ``condition`` holds on the transaction
    (or, with ``on_messages``, the message), else LOW. Without a rule the score
    and its explanation stay as they are. ``combine`` takes the score and the new
    flag and returns the score to use; the review flag then follows that, and
    ``reason`` is added to the explanation where the flag is HIGH.
    """
    flag = f"{name}_risk_flag"
    signal = {flag: F.when(condition, F.lit(HIGH)).otherwise(F.lit(LOW))}
    t_extra, m_extra = ([], [flag]) if on_messages else ([flag], [])
    ft = flag_transactions(transactions if on_messages else transactions.withColumns(signal), rules, keep=t_extra)
    fm = flag_messages(messages.withColumns(signal) if on_messages else messages, rules, keep=m_extra)
    pairs = score_pairs(ft, fm, skew, transaction_extra=t_extra, message_extra=m_extra)
    if combine is None:
        return pairs
    score = combine(F.col("overall_risk_score"), F.col(flag))
    return pairs.withColumns({
        "overall_risk_score": score,
        "requires_immediate_review": requires_immediate_review(score),
        "risk_reason": F.when(F.col(flag) == HIGH, F.concat("risk_reason", F.lit(f" + {reason}"))).otherwise(F.col("risk_reason")),
    })


__all__ = [
    "SCORED_COLUMNS",
    "column_signal_pairs",
    "custom_signal",
    "fraud_risk_dataset",
    "join_user_signals",
    "score_flagged_pairs",
    "score_pairs",
    "watchlist_scored_pairs",
]


# Reference statement of the scored pair table in DuckDB SQL (tests only).
def scored_pairs_sql(ft: str, fm: str, t_key: str = "t.user_id", m_key: str = "m.user_id",
                     extra: str = "") -> str:
    """Scored pairs of flagged inputs ``ft`` and ``fm`` joined on the two key expressions."""
    return f"""
SELECT {t_key} AS user_id, t.transaction_id, m.message_id, t.amount, m.message_text,
       t.transaction_risk_flag, m.message_risk_flag,
       CASE WHEN t.transaction_risk_flag = 'HIGH' AND m.message_risk_flag = 'HIGH' THEN 'HIGH'
            WHEN t.transaction_risk_flag = 'HIGH' OR m.message_risk_flag = 'HIGH'
                 OR (t.transaction_risk_flag = 'MEDIUM' AND m.message_risk_flag = 'MEDIUM') THEN 'MEDIUM'
            ELSE 'LOW' END AS overall_risk_score,
       (t.transaction_risk_flag = 'HIGH' AND m.message_risk_flag = 'HIGH') AS requires_immediate_review,
       CASE WHEN t.transaction_risk_flag = 'HIGH' AND m.message_risk_flag = 'HIGH'
                 THEN 'High-risk transaction + suspicious messaging'
            WHEN t.transaction_risk_flag = 'HIGH' THEN 'High-value transaction with new recipient'
            WHEN m.message_risk_flag = 'HIGH' THEN 'Suspicious or urgent language detected'
            ELSE 'Normal activity' END AS risk_reason,
       t.loaded_at AS transaction_loaded_at, m.loaded_at AS message_loaded_at{extra}
FROM ({ft}) t JOIN ({fm}) m ON {t_key} IS NOT DISTINCT FROM {m_key}
"""


SCORED_PAIRS_WITH_LOAD_TIMES_SQL = scored_pairs_sql(FLAGGED_TRANSACTIONS_SQL, FLAGGED_MESSAGES_SQL)

FRAUD_RISK_DATASET_SQL = f"""
SELECT user_id, transaction_id, message_id, amount, message_text, transaction_risk_flag,
       message_risk_flag, overall_risk_score, requires_immediate_review, risk_reason
FROM ({SCORED_PAIRS_WITH_LOAD_TIMES_SQL})
"""


def fraud_risk_dataset_sql(rules: RiskRules = DEFAULT_RULES) -> str:
    """Reference statement of the scored pairs under ``rules`` (tests only)."""
    return f"""
SELECT user_id, transaction_id, message_id, amount, message_text, transaction_risk_flag,
       message_risk_flag, overall_risk_score, requires_immediate_review, risk_reason
FROM ({scored_pairs_sql(flagged_transactions_sql(rules), flagged_messages_sql(rules))})
"""


JOIN_USER_SIGNALS_SQL = """
SELECT t.user_id, t.transaction_id, t.amount, t.is_new_recipient, t.loaded_at AS loaded_at_transaction,
       m.message_id, m.message_text, m.loaded_at AS loaded_at_message
FROM transactions t JOIN messages m ON t.user_id IS NOT DISTINCT FROM m.user_id
"""

CUSTOM_SIGNAL_SQL = f"""
SELECT p.*, CASE WHEN w.user_id IS NOT NULL THEN 'HIGH' ELSE 'LOW' END AS watchlist_risk_flag,
       CASE WHEN w.user_id IS NOT NULL THEN 'User on external watchlist' END AS watchlist_reason,
       w.listed_since
FROM ({FRAUD_RISK_DATASET_SQL}) p
LEFT JOIN (SELECT user_id, min(listed_at) AS listed_since FROM watchlist WHERE user_id IS NOT NULL
           GROUP BY user_id) w ON p.user_id = w.user_id
"""

_NIGHT = "hour(timezone('UTC', transaction_loaded_at)) < 6"
NIGHT_LOAD_SCORING_SQL = f"""
SELECT user_id, transaction_id, message_id, amount, message_text, transaction_risk_flag, message_risk_flag,
       CASE WHEN NOT {_NIGHT} THEN overall_risk_score WHEN overall_risk_score = 'LOW' THEN 'MEDIUM' ELSE 'HIGH' END AS overall_risk_score,
       overall_risk_score = 'HIGH' OR ({_NIGHT} AND overall_risk_score = 'MEDIUM') AS requires_immediate_review,
       risk_reason || CASE WHEN {_NIGHT} THEN ' + loaded at night' ELSE '' END AS risk_reason,
       CASE WHEN {_NIGHT} THEN 'HIGH' ELSE 'LOW' END AS night_load_risk_flag
FROM ({SCORED_PAIRS_WITH_LOAD_TIMES_SQL})
"""
