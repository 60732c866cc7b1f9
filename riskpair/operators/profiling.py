"""Signal tuning profiles: keyword hit counts and amount quantiles per flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, HIGH, MEDIUM, RiskRules
from riskpair.functions.rules import FLAGGED_TRANSACTIONS_SQL, normalize_text
from riskpair.operators.cleaning import flag_transactions


def keyword_hits(messages: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per keyword of the message rule: message rows containing it and distinct users.

    Each message is expanded only to the keywords it contains, so the work is
    proportional to hits; every keyword gets a row, zeros when unused.
    """
    spark = messages.sparkSession
    keywords = [(kw.lower(), HIGH) for kw in rules.high_keywords] + [
        (kw.lower(), MEDIUM) for kw in rules.medium_keywords
    ]
    text = normalize_text("message_text")
    hits = messages.select(
        "user_id",
        F.explode(F.filter(F.array(*[F.lit(k) for k, _ in keywords]), lambda k: text.contains(k))).alias("_kw"),
    )
    counts = hits.groupBy("_kw").agg(
        F.count(F.lit(1)).alias("message_rows"), F.count_distinct("user_id").alias("distinct_users")
    )
    names = spark.createDataFrame(keywords, "keyword STRING, level STRING")
    return names.join(F.broadcast(counts), names["keyword"] == counts["_kw"], "left").select(
        "keyword", "level",
        F.coalesce("message_rows", F.lit(0)).cast("long").alias("message_rows"),
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
    )


def amount_quantiles_by_level(transactions: DataFrame, rules: RiskRules = DEFAULT_RULES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of parsed amounts per transaction flag, with exact counts.

    ``percentile_approx`` merges per-partition sketches, so each flag group is
    summarised without gathering its rows; with the default accuracy the rank
    error is at most 1/10,000 of the group, and every returned value is an
    amount present in the group.
    """
    ft = flag_transactions(transactions, rules).where(F.col("amount").isNotNull())
    return ft.groupBy("transaction_risk_flag").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "transaction_risk_flag", "row_count",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# Reference statement in DuckDB SQL (tests only).  DuckDB lowercases 'İ' to a
# plain 'i' while the rule keeps the combining dot, so the text is mapped first.
KEYWORD_HITS_SQL = """
WITH k AS (SELECT * FROM (VALUES ('urgent', 'HIGH'), ('wire', 'HIGH'), ('immediately', 'HIGH'),
                                 ('payment', 'HIGH'), ('verify', 'MEDIUM'), ('action required', 'MEDIUM'))
           v(keyword, level)),
     m AS (SELECT user_id, lower(replace(coalesce(message_text, ''), 'İ', 'i' || chr(775))) AS t FROM messages)
SELECT k.keyword, k.level, count(m.t) AS message_rows, count(DISTINCT m.user_id) AS distinct_users
FROM k LEFT JOIN m ON contains(m.t, k.keyword) GROUP BY k.keyword, k.level
"""

# Exact quantile positions, for checking the approximate ones in tests.
AMOUNT_ROWS_BY_LEVEL_SQL = f"""
SELECT transaction_risk_flag, amount FROM ({FLAGGED_TRANSACTIONS_SQL}) WHERE amount IS NOT NULL
"""
