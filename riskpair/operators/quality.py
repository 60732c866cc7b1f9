"""Data checks on scored pairs and profiles of the raw inputs.

Checks are computed in one aggregation pass each and return one row per
check (check_name, column_name, observed, passed), so only those few rows
ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, DEFAULT_SKEW, SCORED_COLUMNS, RiskRules, SkewSettings
from riskpair.functions.rules import FLAGGED_MESSAGES_SQL, FLAGGED_TRANSACTIONS_SQL, parse_amount
from riskpair.operators.cleaning import flag_messages, flag_transactions
from riskpair.operators.scoring import FRAUD_RISK_DATASET_SQL, scored_pairs_sql, score_pairs

REQUIRED_NOT_NULL = (
    "user_id",
    "transaction_id",
    "message_id",
    "overall_risk_score",
    "requires_immediate_review",
    "risk_reason",
)

CHECK_SCHEMA = "check_name STRING, column_name STRING, observed BIGINT, passed BOOLEAN"

# Characters trimmed when deciding whether a key is blank: space, tab, CR, LF.
KEY_BLANKS = " \t\r\n"


def _check_rows(wide: DataFrame, checks: Sequence[tuple[str, str | None, str, Column]]) -> DataFrame:
    """Turn one wide row of observed counts into one row per check."""
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(col).cast("string").alias("column_name"),
            F.col(obs).cast("long").alias("observed"),
            passed.alias("passed"),
        )
        for name, col, obs, passed in checks
    ]
    return wide.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def check_not_null(df: DataFrame, columns: Sequence[str] = REQUIRED_NOT_NULL) -> DataFrame:
    """One row per column: rows where it is null, passing when there are none."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)])
    return _check_rows(wide, [
        ("not_null", c, f"_null_{i}", F.col(f"_null_{i}") == 0) for i, c in enumerate(columns)
    ])


def check_row_count(df: DataFrame, n: int = 0) -> DataFrame:
    """One row: the row count, passing when strictly greater than ``n``."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"))
    return _check_rows(wide, [("count_greater_than", None, "_rows", F.col("_rows") > F.lit(n))])


def run_checks(df: DataFrame, columns: Sequence[str] = REQUIRED_NOT_NULL, n: int = 0) -> DataFrame:
    """The not-null checks and the row-count check in a single pass."""
    wide = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
        F.count(F.lit(1)).alias("_rows"),
    )
    return checks_of_counts(wide, columns, n)


def checks_of_counts(wide: DataFrame, columns: Sequence[str] = REQUIRED_NOT_NULL, n: int = 0) -> DataFrame:
    """The same checks of one row of counts: nulls of each column (_null_0, _null_1, ...) and _rows."""
    checks = [("not_null", c, f"_null_{i}", F.col(f"_null_{i}") == 0) for i, c in enumerate(columns)]
    checks.append(("count_greater_than", None, "_rows", F.col("_rows") > F.lit(n)))
    return _check_rows(wide, checks)


def is_blank_key(col: Column) -> Column:
    """Null, or empty once spaces, tabs, CR and LF are removed from both ends."""
    return col.isNull() | (F.btrim(col, F.lit(KEY_BLANKS)) == F.lit(""))


def _is_padded(col: Column) -> Column:
    return col.isNotNull() & col.rlike(r"^[ \t\n\r]|[ \t\n\r]\z")


def input_quality_report(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per input and measure, the rows affected by faults that change scoring.

    Repeats are counted from one aggregation over whole rows (loaded_at
    excluded), whose output is then grouped by id, so copies are combined
    map-side before either shuffle.
    """
    t = _profile(
        transactions, "transactions", "transaction_id", ["user_id", "transaction_id", "amount", "is_new_recipient"],
        extra=[
            ("null_amount", F.count_if(F.col("amount").isNull())),
            ("unparseable_amount", F.count_if(F.col("amount").isNotNull() & parse_amount("amount").isNull())),
        ],
    )
    blank = F.col("message_text").isNotNull() & F.col("message_text").rlike(r"^[ \t\n\r]*\z")
    m = _profile(
        messages, "messages", "message_id", ["user_id", "message_id", "message_text"],
        extra=[
            ("null_text", F.count_if(F.col("message_text").isNull())),
            ("blank_text", F.count_if(blank)),
        ],
    )
    return t.unionByName(m)


def _profile(df: DataFrame, table: str, id_col: str, cols: Sequence[str],
             extra: Sequence[tuple[str, Column]]) -> DataFrame:
    uid = F.col("user_id")
    basic = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(uid.isNull()).alias("null_user_id"),
        F.count_if(uid == F.lit("")).alias("empty_user_id"),
        F.count_if(_is_padded(uid)).alias("padded_user_id"),
        F.count_if(F.col(id_col).isNull()).alias("null_id"),
        *[c.alias(n) for n, c in extra],
    )
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sum("_n").alias("_n"))
    repeats = distinct_rows.agg((F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"))
    id_repeats = per_id.agg((F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_ids"))
    measures = ["rows", "null_user_id", "empty_user_id", "padded_user_id", "null_id", "repeated_rows",
                "repeated_ids", *[n for n, _ in extra]]
    wide = basic.select(
        "*",
        repeats.select("repeated_rows").scalar().alias("repeated_rows"),
        id_repeats.select("repeated_ids").scalar().alias("repeated_ids"),
    )
    long = wide.select(*[F.col(n).cast("long").alias(n) for n in measures]).unpivot(
        [], measures, "measure", "value"
    )
    return long.select(F.lit(table).alias("table_name"), "measure", F.coalesce("value", F.lit(0)).alias("value"))


def quarantine_reasons(transactions: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both inputs with a ``reason`` column: the first failed rule, null when usable."""
    amount = parse_amount("amount")
    t_reason = (
        F.when(is_blank_key(F.col("user_id")), F.lit("missing_user_id"))
        .when(F.col("transaction_id").isNull(), F.lit("missing_transaction_id"))
        .when(amount.isNull(), F.lit("unparseable_amount"))
        .when(F.abs(amount) == F.lit(float("inf")), F.lit("non_finite_amount"))
    )
    m_reason = (
        F.when(is_blank_key(F.col("user_id")), F.lit("missing_user_id"))
        .when(F.col("message_id").isNull(), F.lit("missing_message_id"))
    )
    return transactions.withColumn("reason", t_reason), messages.withColumn("reason", m_reason)


def quarantine_invalid_rows(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows that cannot be keyed or priced, one per input row, with the first failed rule."""
    t, m = quarantine_reasons(transactions, messages)
    tq = t.where(F.col("reason").isNotNull()).select(
        F.lit("transactions").alias("source_table"), "user_id",
        F.col("transaction_id").alias("record_id"), "loaded_at", "reason")
    mq = m.where(F.col("reason").isNotNull()).select(
        F.lit("messages").alias("source_table"), "user_id",
        F.col("message_id").alias("record_id"), "loaded_at", "reason")
    return tq.unionByName(mq)


def usable_rows(transactions: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that pass validation, with parsed types (transactions) or as read (messages)."""
    t, m = quarantine_reasons(transactions, messages)
    tv = flag_transactions(t.where(F.col("reason").isNull()), keep=["loaded_at"])
    mv = m.where(F.col("reason").isNull()).drop("reason")
    return tv, mv


def duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Transaction ids on more than one row, with distinct amounts, users and load span."""
    return (
        transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("occurrences") > 1)
    )


def normalize_user_id(col: Column) -> Column:
    """Key spelling normal form: trim spaces, tabs, CR and LF, then Unicode lowercase."""
    return F.lower(F.btrim(col, F.lit(KEY_BLANKS)))


def key_variant_users(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Normalized user ids arriving in several spellings, and the pairs exact matching loses."""
    sides = transactions.select("user_id", F.lit(1).alias("_t"), F.lit(0).alias("_m")).unionByName(
        messages.select("user_id", F.lit(0).alias("_t"), F.lit(1).alias("_m"))
    ).where(F.col("user_id").isNotNull())
    per_spelling = sides.groupBy("user_id").agg(F.sum("_t").alias("t"), F.sum("_m").alias("m"))
    norm = normalize_user_id(F.col("user_id"))
    grouped = per_spelling.where(norm != F.lit("")).groupBy(norm.alias("normalized_user_id")).agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("t").alias("transaction_rows"),
        F.sum("m").alias("message_rows"),
        F.sum(F.col("t") * F.col("m")).alias("_exact"),
    )
    return grouped.where(F.col("variant_count") >= 2).select(
        "normalized_user_id",
        F.col("variant_count").cast("long"),
        F.col("transaction_rows").cast("long"),
        F.col("message_rows").cast("long"),
        (F.col("transaction_rows") * F.col("message_rows") - F.col("_exact")).cast("long").alias("lost_pairs"),
    )


def user_key(col: Column) -> Column:
    """Join key under key normalization: the normal form, or null when the id is blank."""
    return F.nullif(normalize_user_id(col), F.lit(""))


def normalized_key_risk_dataset(transactions: DataFrame, messages: DataFrame,
                                rules: RiskRules = DEFAULT_RULES,
                                skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Scored pairs with users matched on the normal form of their id.

    Exact matching loses the pairs of a user whose id arrives padded or in
    another case on one side (``key_variant_users`` counts them).  Here both
    sides are keyed by ``user_key`` before pairing, so those pairs are scored
    too; blank and null ids form one unknown key, as null does in exact
    matching.  Output: the scored columns with ``user_id`` the normal form,
    then ``transaction_user_id`` and ``message_user_id``, the ids as they
    arrived.  Hot normalized keys are salted like any other key.
    """
    ft = flag_transactions(transactions, rules).select(
        user_key(F.col("user_id")).alias("user_id"), "transaction_id", "amount", "transaction_risk_flag",
        F.col("user_id").alias("transaction_user_id"),
    )
    fm = flag_messages(messages, rules).select(
        user_key(F.col("user_id")).alias("user_id"), "message_id", "message_text", "message_risk_flag",
        F.col("user_id").alias("message_user_id"),
    )
    scored = score_pairs(ft, fm, skew, transaction_extra=["transaction_user_id"],
                         message_extra=["message_user_id"])
    return scored.select(*SCORED_COLUMNS, "transaction_user_id", "message_user_id")


def unmatched_transactions(transactions: DataFrame, messages: DataFrame,
                           rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Flagged transactions whose user has no message (null matches null), repeats kept."""
    users = messages.select(F.col("user_id").alias("_m_user")).distinct()
    ft = flag_transactions(transactions, rules)
    return ft.join(users, ft["user_id"].eqNullSafe(users["_m_user"]), "left_anti")


def unmatched_messages(transactions: DataFrame, messages: DataFrame,
                       rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Flagged messages whose user has no transaction (null matches null), repeats kept."""
    users = transactions.select(F.col("user_id").alias("_t_user")).distinct()
    fm = flag_messages(messages, rules)
    return fm.join(users, fm["user_id"].eqNullSafe(users["_t_user"]), "left_anti")


# Reference statements in DuckDB SQL over the raw tables (tests only).
UNMATCHED_TRANSACTIONS_SQL = f"""
SELECT user_id, transaction_id, amount, is_new_recipient, transaction_risk_flag
FROM ({FLAGGED_TRANSACTIONS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.user_id IS NOT DISTINCT FROM t.user_id)
"""

UNMATCHED_MESSAGES_SQL = f"""
SELECT user_id, message_id, message_text, message_risk_flag
FROM ({FLAGGED_MESSAGES_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.user_id IS NOT DISTINCT FROM m.user_id)
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT user_id, transaction_id, amount, is_new_recipient FROM ({FLAGGED_TRANSACTIONS_SQL})
"""

FLAG_TRANSACTIONS_SQL = f"""
SELECT user_id, transaction_id, amount, is_new_recipient, transaction_risk_flag FROM ({FLAGGED_TRANSACTIONS_SQL})
"""

FLAG_MESSAGES_SQL = f"""
SELECT user_id, message_id, message_text, message_risk_flag FROM ({FLAGGED_MESSAGES_SQL})
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT amount) AS distinct_amounts,
       count(DISTINCT user_id) AS distinct_users, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

KEY_VARIANT_USERS_SQL = """
WITH s AS (SELECT user_id, sum(t) AS t, sum(m) AS m FROM (
             SELECT user_id, 1 AS t, 0 AS m FROM transactions UNION ALL
             SELECT user_id, 0, 1 FROM messages) WHERE user_id IS NOT NULL GROUP BY user_id),
     n AS (SELECT lower(trim(user_id, ' ' || chr(9) || chr(13) || chr(10))) AS normalized_user_id, t, m FROM s)
SELECT normalized_user_id, count(*) AS variant_count, sum(t) AS transaction_rows, sum(m) AS message_rows,
       CAST(sum(t) * sum(m) - sum(t * m) AS BIGINT) AS lost_pairs
FROM n WHERE normalized_user_id <> '' GROUP BY normalized_user_id HAVING count(*) >= 2
"""


def _user_key_sql(col: str) -> str:
    return f"nullif(lower(trim({col}, ' ' || chr(9) || chr(13) || chr(10))), '')"


NORMALIZED_KEY_RISK_DATASET_SQL = f"""
SELECT user_id, transaction_id, message_id, amount, message_text, transaction_risk_flag,
       message_risk_flag, overall_risk_score, requires_immediate_review, risk_reason,
       transaction_user_id, message_user_id
FROM ({scored_pairs_sql(FLAGGED_TRANSACTIONS_SQL, FLAGGED_MESSAGES_SQL, _user_key_sql("t.user_id"),
                         _user_key_sql("m.user_id"),
                         ", t.user_id AS transaction_user_id, m.user_id AS message_user_id")})
"""

_BLANK_KEY = "(user_id IS NULL OR trim(user_id, ' ' || chr(9) || chr(13) || chr(10)) = '')"

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT 'transactions' AS source_table, user_id, transaction_id AS record_id, loaded_at,
       CASE WHEN {_BLANK_KEY} THEN 'missing_user_id'
            WHEN transaction_id IS NULL THEN 'missing_transaction_id'
            WHEN amount IS NULL THEN 'unparseable_amount'
            ELSE 'non_finite_amount' END AS reason
FROM ({FLAGGED_TRANSACTIONS_SQL})
WHERE {_BLANK_KEY} OR transaction_id IS NULL OR amount IS NULL OR NOT isfinite(amount)
UNION ALL
SELECT 'messages', user_id, message_id, loaded_at,
       CASE WHEN {_BLANK_KEY} THEN 'missing_user_id' ELSE 'missing_message_id' END
FROM messages
WHERE {_BLANK_KEY} OR message_id IS NULL
"""

INPUT_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT * FROM transactions), m AS (SELECT * FROM messages),
tp AS (SELECT count(*) AS rows,
              count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
              count(*) FILTER (WHERE user_id = '') AS empty_user_id,
              count(*) FILTER (WHERE regexp_matches(user_id, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')) AS padded_user_id,
              count(*) FILTER (WHERE transaction_id IS NULL) AS null_id,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, transaction_id, amount, is_new_recipient FROM t))
                  AS repeated_rows,
              count(transaction_id) - count(DISTINCT transaction_id) AS repeated_ids,
              count(*) FILTER (WHERE amount IS NULL) AS null_amount,
              (SELECT count(*) FROM ({FLAGGED_TRANSACTIONS_SQL}) x
               WHERE x.amount IS NULL AND x.raw_amount IS NOT NULL) AS unparseable_amount
       FROM t),
mp AS (SELECT count(*) AS rows,
              count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
              count(*) FILTER (WHERE user_id = '') AS empty_user_id,
              count(*) FILTER (WHERE regexp_matches(user_id, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')) AS padded_user_id,
              count(*) FILTER (WHERE message_id IS NULL) AS null_id,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, message_id, message_text FROM m))
                  AS repeated_rows,
              count(message_id) - count(DISTINCT message_id) AS repeated_ids,
              count(*) FILTER (WHERE message_text IS NULL) AS null_text,
              count(*) FILTER (WHERE message_text IS NOT NULL
                               AND regexp_matches(message_text, '^[ \\t\\n\\r]*$')) AS blank_text
       FROM m)
SELECT 'transactions' AS table_name, measure, CAST(value AS BIGINT) AS value FROM tp
    UNPIVOT (value FOR measure IN (rows, null_user_id, empty_user_id, padded_user_id, null_id,
                                   repeated_rows, repeated_ids, null_amount, unparseable_amount))
UNION ALL
SELECT 'messages', measure, CAST(value AS BIGINT) FROM mp
    UNPIVOT (value FOR measure IN (rows, null_user_id, empty_user_id, padded_user_id, null_id,
                                   repeated_rows, repeated_ids, null_text, blank_text))
"""


def _not_null_sql(pairs: str) -> str:
    parts = [
        f"SELECT 'not_null' AS check_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS observed, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {pairs}"
        for c in REQUIRED_NOT_NULL
    ]
    return "\nUNION ALL\n".join(parts)


def _row_count_sql(pairs: str, n: int = 0) -> str:
    return (f"SELECT 'count_greater_than' AS check_name, CAST(NULL AS VARCHAR) AS column_name, "
            f"count(*) AS observed, count(*) > {n} AS passed FROM {pairs}")


_SCORED = f"({FRAUD_RISK_DATASET_SQL}) p"

CHECK_NOT_NULL_SQL = _not_null_sql(_SCORED)
CHECK_ROW_COUNT_SQL = _row_count_sql(_SCORED)
HOURLY_REFRESH_CHECKS_SQL = CHECK_NOT_NULL_SQL + "\nUNION ALL\n" + CHECK_ROW_COUNT_SQL
