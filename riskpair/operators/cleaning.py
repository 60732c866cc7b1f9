"""Per-row cleaning and flagging of each input, before any pairing.

Flags are computed once per input row, so the keyword scan runs once per
message and the amount parsing once per transaction, never once per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, RiskRules
from riskpair.functions.rules import (
    message_risk_flag,
    parse_amount,
    parse_new_recipient,
    transaction_risk_flag,
)


def clean_transactions(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """user_id, transaction_id, amount (double or null), is_new_recipient (boolean).

    Accepts raw text or already-typed columns; no row is dropped.
    """
    return transactions.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        parse_amount("amount").alias("amount"),
        parse_new_recipient("is_new_recipient").alias("is_new_recipient"),
        *[F.col(k) for k in keep],
    )


def flag_transactions(transactions: DataFrame, rules: RiskRules = DEFAULT_RULES,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned transactions plus transaction_risk_flag, one row per input row."""
    amount = parse_amount("amount")
    is_new = parse_new_recipient("is_new_recipient")
    return transactions.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        amount.alias("amount"),
        is_new.alias("is_new_recipient"),
        transaction_risk_flag(amount, is_new, rules).alias("transaction_risk_flag"),
        *[F.col(k) for k in keep],
    )


def flag_messages(messages: DataFrame, rules: RiskRules = DEFAULT_RULES,
                  keep: Sequence[str] = ()) -> DataFrame:
    """user_id, message_id, message_text (unchanged) plus message_risk_flag."""
    return messages.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("message_id").cast("string").alias("message_id"),
        F.col("message_text").cast("string").alias("message_text"),
        message_risk_flag("message_text", rules).alias("message_risk_flag"),
        *[F.col(k) for k in keep],
    )


def _latest_per_id(df: DataFrame, id_col: str, tie_cols: Sequence[str], other: Sequence[str]) -> DataFrame:
    """One row per non-null id: greatest loaded_at, then smallest ``tie_cols``.

    Rows with a null id are kept, with exact copies collapsed.  Written as one
    aggregation (the winning row is the minimum of a struct ordered by
    descending load time, then the tie-break columns, nulls lowest), so copies
    of a hot id are combined map-side before the shuffle rather than gathered
    into a single task.
    """
    cols = [id_col, *tie_cols, *other, "loaded_at"]
    null_row = F.when(F.col(id_col).isNull(), F.struct(*[F.col(c) for c in cols if c != id_col]))
    order = F.struct(
        (-F.unix_micros("loaded_at")).alias("neg_loaded"),
        *[F.col(c) for c in tie_cols],
        *[F.col(c) for c in other],
        F.col("loaded_at"),
    )
    best = (
        df.groupBy(F.col(id_col), null_row.alias("_null_row"))
        .agg(F.min(order).alias("_best"))
    )
    return best.select(F.col(id_col), *[F.col("_best")[c].alias(c) for c in [*tie_cols, *other, "loaded_at"]])


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """Raw transactions reduced to the latest version per transaction_id.

    Ties on loaded_at go to the smallest (user_id, amount, is_new_recipient) as
    text in code-point order, nulls lowest.  Input needs loaded_at.
    """
    out = _latest_per_id(transactions, "transaction_id", ["user_id", "amount", "is_new_recipient"], [])
    return out.select("user_id", "transaction_id", "amount", "is_new_recipient", "loaded_at")


def latest_messages(messages: DataFrame) -> DataFrame:
    """Raw messages reduced to the latest version per message_id (ties on user_id, message_text)."""
    out = _latest_per_id(messages, "message_id", ["user_id", "message_text"], [])
    return out.select("user_id", "message_id", "message_text", "loaded_at")


def merged_versions(stored: DataFrame, arrived: DataFrame, id_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """The latest versions of ``stored`` and ``arrived`` rows together, marked by what the merge did.

    Versions are chosen as by ``latest_transactions`` and ``latest_messages``.
    ``changed`` marks those that weren't stored, ``replaced`` those of them
    whose id was stored with another version.
    """
    cols = [id_col, *tie_cols, "loaded_at"]
    rows = stored.select(*cols, F.lit(True).alias("_stored")).unionAll(arrived.select(*cols, F.lit(False)))
    version = F.struct((-F.unix_micros("loaded_at")).alias("_age"), *tie_cols, "loaded_at")
    nameless = F.when(F.col(id_col).isNull(), F.struct(*tie_cols, "loaded_at"))
    both = rows.groupBy(id_col, nameless.alias("_nameless")).agg(
        F.min(F.when(F.col("_stored"), version)).alias("_old"), F.min(F.when(~F.col("_stored"), version)).alias("_new"))
    both = both.withColumn("_best", F.least("_old", "_new"))
    changed = ~F.col("_best").eqNullSafe(F.col("_old"))
    return both.select(id_col, *[F.col(f"_best.{c}").alias(c) for c in cols[1:]],
                       changed.alias("changed"), (changed & F.col("_old").isNotNull()).alias("replaced"))


def latest_before_and_now(rows: DataFrame, cut: datetime, id_col: str, tie_cols: Sequence[str],
                          shown: Sequence[str]) -> DataFrame:
    """The latest versions of the rows loaded before ``cut`` and of all rows, by one aggregation.

    Versions are chosen as by ``latest_transactions`` and ``latest_messages``.
    Returns ``id_col``, the columns ``shown`` and how often each such row is
    among the versions ``before`` the cut and ``now``. A row loaded since the cut
    always outranks earlier ones, so that both choices need each row only once.
    """
    early = F.coalesce(F.col("loaded_at") < F.lit(cut), F.lit(False))
    row = F.struct((-F.unix_micros("loaded_at")).alias("_age"), *tie_cols, *[c for c in shown if c not in tie_cols])
    best = rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min(F.when(early, row)).alias("_early"), F.min(F.when(~early, row)).alias("_late"))
    held = lambda version, before, now: F.struct(
        *[F.col(f"{version}.{c}").alias(c) for c in shown], F.lit(before).cast("long").alias("before"), F.lit(now).cast("long").alias("now"))
    same = F.struct(*[F.col(f"_early.{c}") for c in shown]).eqNullSafe(F.struct(*[F.col(f"_late.{c}") for c in shown]))
    versions = (F.when(F.col("_late").isNull() | (F.col("_early").isNotNull() & same), F.array(held("_early", 1, 1)))
                .when(F.col("_early").isNull(), F.array(held("_late", 0, 1)))
                .otherwise(F.array(held("_early", 1, 0), held("_late", 0, 1))))
    # Without an id, every distinct row is a version of its own, and several may show the same.
    nameless = rows.where(F.col(id_col).isNull()).select(id_col, *dict.fromkeys([*tie_cols, *shown]), "loaded_at").distinct()
    nameless = nameless.groupBy(id_col, *shown).agg(F.count_if(early).alias("before"), F.count("*").alias("now"))
    return best.select(id_col, F.inline(versions)).unionByName(nameless)
