"""Questions that analysts ask beyond the score of a pair.

What came first, which texts and words go with risky payments, which payments
were split to stay under the limit, since when a user has been risky, and how
well the rules find users that others have listed. None of them builds pairs:
each side is reduced per user first, and where a user's rows have to be looked
at in order, they are dealt out by user and period, so that one busy user's
history never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, HIGH, LOW, MEDIUM, RiskRules
from riskpair.functions.rules import (
    FLAGGED_MESSAGES_SQL,
    FLAGGED_TRANSACTIONS_SQL,
    contains_any,
    normalize_text,
    overall_risk_score,
    utc_hour,
)
from riskpair.operators.cleaning import clean_transactions, flag_messages, flag_transactions, latest_transactions
from riskpair.operators.scoring import SCORED_PAIRS_WITH_LOAD_TIMES_SQL

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def payments_after_suspicious_messages(transactions: DataFrame, messages: DataFrame,
                                       rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Each HIGH payment with the HIGH messages its user had received by then: how many, and the latest.

    Payments without one are kept, with a count of 0 and nulls. Of messages
    loaded at the same moment the one with the smallest id is named. Totals of
    the hours before are added up per user; within an hour, rows are in order.
    """
    m = flag_messages(messages, rules, keep=["loaded_at"]).where((F.col("message_risk_flag") == HIGH) & F.col("loaded_at").isNotNull())
    m = m.groupBy("user_id", F.col("loaded_at").alias("at")).agg(F.min("message_id").alias("message_id"), F.count("*").alias("n"))
    t = flag_transactions(transactions, rules, keep=["loaded_at"]).where(F.col("transaction_risk_flag") == HIGH)
    events = t.select("user_id", "transaction_id", "amount", F.col("loaded_at").alias("at"), F.lit(True).alias("paid")).unionByName(
        m.select("user_id", "at", F.struct("at", "message_id").alias("latest"), "n"), allowMissingColumns=True
    ).withColumn("hour", utc_hour("at"))

    hours = events.groupBy(F.col("user_id").alias("h_user"), F.col("hour").alias("h_hour")).agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    before = Window.partitionBy("h_user").orderBy("h_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("h_user", "h_hour", F.sum("n").over(before).alias("n_before"), F.max("latest").over(before).alias("latest_before"))

    so_far = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumns({"n": F.sum("n").over(so_far), "latest": F.max("latest").over(so_far)}).where("paid")
    joined = within.join(hours, F.col("user_id").eqNullSafe(F.col("h_user")) & F.col("hour").eqNullSafe(F.col("h_hour")), "left")
    latest = F.coalesce("latest", "latest_before")
    return joined.select(
        "user_id", "transaction_id", "amount", F.col("at").alias("transaction_loaded_at"),
        latest["message_id"].alias("message_id"), latest["at"].alias("message_loaded_at"),
        F.floor((F.unix_micros("at") - F.unix_micros(latest["at"])) / 1_000_000).cast("long").alias("seconds_after"),
        (F.coalesce("n", F.lit(0)) + F.coalesce("n_before", F.lit(0))).cast("long").alias("earlier_messages"),
    )


def split_payment_bursts(transactions: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Payments to new recipients within the limit that exceed it together with those of the 24 hours before.

    Only the latest version of a transaction counts. Each row goes to its own
    day and, as history, to the next, so a task holds two days of a user.
    """
    paid = clean_transactions(latest_transactions(transactions), keep=["loaded_at"]).where(
        F.col("user_id").isNotNull() & F.col("is_new_recipient") & (F.col("amount") > 0) & (F.col("amount") <= rules.high_amount))
    at = F.unix_micros("loaded_at")
    rows = paid.select("*", at.alias("at"), F.round(F.col("amount") * 100).cast("long").alias("cents"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY_MICROS) + F.col("later"))
    window = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(-DAY_MICROS, Window.currentRow)
    return rows.select(
        "user_id", "transaction_id", "amount", "loaded_at", "later",
        F.count("*").over(window).alias("window_payments"), F.sum("cents").over(window).alias("window_cents"),
    ).where((F.col("later") == 0) & (F.col("window_cents") > round(rules.high_amount * 100))).drop("later")


def message_template(text: Column | str) -> Column:
    """Lowercased text with numbers as ``#`` and white space as single spaces, none at the ends."""
    numbers = F.regexp_replace(normalize_text(text), "[0-9]+", "#")
    return F.btrim(F.regexp_replace(numbers, "[ \t\r\n]+", " "), F.lit(" "))


def suspicious_message_campaigns(transactions: DataFrame, messages: DataFrame,
                                 rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """HIGH texts that several users received, and how many of those users made HIGH payments."""
    sent = flag_messages(messages, rules, keep=["loaded_at"]).where(F.col("message_risk_flag") == HIGH)
    per_user = sent.groupBy(message_template("message_text").alias("template"), "user_id").agg(
        F.count("*").alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    exposed = flag_transactions(transactions, rules).where(F.col("transaction_risk_flag") == HIGH).select(F.col("user_id").alias("exposed")).distinct()
    return per_user.join(exposed, F.col("user_id") == F.col("exposed"), "left").groupBy("template").agg(
        F.count("user_id").alias("user_count"), F.sum("n").alias("message_rows"), F.count("exposed").alias("exposed_users"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"),
    ).where("user_count >= 2")


def keyword_candidates(transactions: DataFrame, messages: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Words with the users who received them, and how much more often those made HIGH payments than all did.

    Users count once per word, and only those with both payments and messages.
    Words are lowercased runs of ASCII letters, digits and all non-ASCII characters.
    """
    payers = flag_transactions(transactions, rules).where("user_id IS NOT NULL").groupBy(F.col("user_id").alias("payer")).agg(
        F.max(F.col("transaction_risk_flag") == HIGH).cast("long").alias("risky"))
    users = payers.join(messages.select("user_id"), F.col("payer") == F.col("user_id"), "left_semi")
    share = users.agg(F.sum("risky") / F.count("*")).scalar()
    pieces = F.split(normalize_text("message_text"), r"[\x00-\x7F&&[^a-zA-Z0-9]]+")
    words = messages.select("user_id", F.explode(F.array_distinct(pieces)).alias("word")).where("word != ''").distinct()
    counts = words.join(payers, F.col("payer") == F.col("user_id")).groupBy("word").agg(
        F.count("*").alias("user_count"), F.sum("risky").alias("risky_users"))
    return counts.select(
        "word", "user_count", "risky_users", F.try_divide(F.col("risky_users") / F.col("user_count"), share).alias("lift"),
        contains_any(F.col("word"), (*rules.high_keywords, *rules.medium_keywords)).alias("already_matched"),
    )


def user_risk_history(transactions: DataFrame, messages: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """When each user first reached a risk level and when a worse one took over (null while it holds).

    A pair exists once both of its rows are loaded, so the first pair of two
    flags follows from the first row of each: at most nine rows a user.
    """
    t = flag_transactions(transactions, rules, keep=["loaded_at"]).groupBy("user_id", "transaction_risk_flag").agg(F.min("loaded_at").alias("t_at"))
    m = flag_messages(messages, rules, keep=["loaded_at"]).groupBy(F.col("user_id").alias("m_user"), "message_risk_flag").agg(F.min("loaded_at").alias("m_at"))
    level = overall_risk_score("transaction_risk_flag", "message_risk_flag")
    pairs = t.join(m, F.col("user_id").eqNullSafe(F.col("m_user"))).select("user_id", level.alias("level"), F.greatest("t_at", "m_at").alias("at"))
    since = pairs.groupBy("user_id").agg(*(F.min(F.when(F.col("level") == x, F.col("at"))).alias(x) for x in (HIGH, MEDIUM, LOW)))
    steps = [(HIGH, F.lit(None).cast("timestamp")), (MEDIUM, F.col(HIGH)), (LOW, F.least(HIGH, MEDIUM))]
    rows = F.array(*(F.struct(F.lit(x).alias("risk_level"), F.col(x).alias("valid_from"), until.alias("valid_to")) for x, until in steps))
    return since.select("user_id", F.inline(rows)).where("valid_from < coalesce(valid_to, valid_from + INTERVAL 1 DAY)")


def watchlist_rule_backtest(transactions: DataFrame, messages: DataFrame, watchlist: DataFrame,
                            rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """How well each rule finds the listed users: precision, recall and lift over all users with any row.

    A user's worst pair is that of the worst payment and the worst message.
    """
    levels = F.array(F.lit(LOW), F.lit(MEDIUM), F.lit(HIGH))
    t = flag_transactions(transactions, rules).select("user_id", F.array_position(levels, F.col("transaction_risk_flag")).alias("t"))
    m = flag_messages(messages, rules).select("user_id", F.array_position(levels, F.col("message_risk_flag")).alias("m"))
    users = t.unionByName(m, allowMissingColumns=True).where("user_id IS NOT NULL").groupBy("user_id").agg(
        *(F.get(levels, F.max(side).cast("int") - 1).alias(side) for side in ("t", "m")))
    listed = watchlist.select(F.col("user_id").alias("listed")).distinct()
    users = users.join(listed, F.col("user_id") == F.col("listed"), "left")
    score = F.when(F.col("t").isNotNull() & F.col("m").isNotNull(), overall_risk_score("t", "m"))
    flagged = {
        "transaction_high": F.col("t") == HIGH,
        "message_high": F.col("m") == HIGH,
        "score_high": score == HIGH,
        "score_medium_or_high": score.isin(MEDIUM, HIGH),
    }
    counts = users.agg(
        F.count("*").alias("users"), F.count("listed").alias("all_listed"),
        F.array(*(F.struct(F.lit(name).alias("rule_name"), F.count_if(rule).alias("flagged_users"),
                           F.count_if(rule & F.col("listed").isNotNull()).alias("listed_flagged_users")) for name, rule in flagged.items())).alias("rules"),
    ).select("users", "all_listed", F.inline("rules"))
    precision = F.try_divide("listed_flagged_users", "flagged_users")
    return counts.select(
        "rule_name", "flagged_users", "listed_flagged_users", precision.alias("flag_precision"),
        F.try_divide("listed_flagged_users", "all_listed").alias("flag_recall"),
        F.try_divide(precision, F.try_divide("all_listed", "users")).alias("lift"),
    )


# Reference statements in DuckDB SQL over the raw tables (tests only).
_LOWER = "lower(replace(message_text, 'İ', 'i' || chr(775)))"
_HIGH_PAYERS = f"(SELECT DISTINCT user_id FROM ({FLAGGED_TRANSACTIONS_SQL}) WHERE transaction_risk_flag = 'HIGH')"

USER_RISK_HISTORY_SQL = f"""
WITH p AS (SELECT user_id, greatest(transaction_loaded_at, message_loaded_at) AS seen,
                  CASE overall_risk_score WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END AS level
           FROM ({SCORED_PAIRS_WITH_LOAD_TIMES_SQL})),
     moments AS (SELECT user_id, seen, max(level) AS level FROM p GROUP BY ALL),
     held AS (SELECT user_id, seen, max(level) OVER (PARTITION BY user_id ORDER BY seen) AS level FROM moments),
     steps AS (SELECT user_id, level, min(seen) AS valid_from FROM held GROUP BY ALL)
SELECT user_id, ['LOW', 'MEDIUM', 'HIGH'][level] AS risk_level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY level) AS valid_to FROM steps
"""

KEYWORD_CANDIDATES_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, user_id IN (FROM {_HIGH_PAYERS} WHERE user_id IS NOT NULL) AS risky
           FROM transactions SEMI JOIN messages USING (user_id)),
     w AS (SELECT DISTINCT user_id, unnest(regexp_split_to_array({_LOWER}, '[^a-zA-Z0-9\\x{{80}}-\\x{{10FFFF}}]+')) AS word
           FROM messages)
SELECT word, count(*) AS user_count, count(*) FILTER (WHERE risky) AS risky_users,
       (count(*) FILTER (WHERE risky) / count(*)) / nullif((SELECT avg(risky::INT) FROM u), 0) AS lift,
       regexp_matches(word, 'urgent|wire|immediately|payment|verify') AS already_matched
FROM w JOIN u USING (user_id) WHERE word != '' GROUP BY word
"""

SUSPICIOUS_MESSAGE_CAMPAIGNS_SQL = f"""
WITH s AS (SELECT trim(regexp_replace(regexp_replace({_LOWER}, '[0-9]+', '#', 'g'), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS template,
                  user_id, loaded_at
           FROM messages WHERE regexp_matches({_LOWER}, 'urgent|wire|immediately|payment'))
SELECT template, count(DISTINCT user_id) AS user_count, count(*) AS message_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (FROM {_HIGH_PAYERS} WHERE user_id IS NOT NULL)) AS exposed_users,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM s GROUP BY template HAVING count(DISTINCT user_id) >= 2
"""

WATCHLIST_RULE_BACKTEST_SQL = f"""
WITH t AS (SELECT user_id, max(CASE transaction_risk_flag WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END) AS t
           FROM ({FLAGGED_TRANSACTIONS_SQL}) GROUP BY user_id),
     m AS (SELECT user_id, max(CASE message_risk_flag WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END) AS m
           FROM ({FLAGGED_MESSAGES_SQL}) GROUP BY user_id),
     u AS (SELECT user_id, t, m, user_id IN (SELECT user_id FROM watchlist WHERE user_id IS NOT NULL) AS listed
           FROM t FULL JOIN m USING (user_id) WHERE user_id IS NOT NULL),
     f AS (SELECT 'transaction_high' AS rule_name, listed, t = 2 AS hit FROM u
           UNION ALL SELECT 'message_high', listed, m = 2 FROM u
           UNION ALL SELECT 'score_high', listed, t = 2 AND m = 2 FROM u
           UNION ALL SELECT 'score_medium_or_high', listed, t + m >= 2 FROM u),
     c AS (SELECT rule_name, count(*) AS users, count(*) FILTER (WHERE listed) AS all_listed,
                  count(*) FILTER (WHERE hit) AS flagged_users, count(*) FILTER (WHERE hit AND listed) AS listed_flagged_users
           FROM f GROUP BY rule_name)
SELECT rule_name, flagged_users, listed_flagged_users,
       listed_flagged_users / nullif(flagged_users, 0) AS flag_precision,
       listed_flagged_users / nullif(all_listed, 0) AS flag_recall,
       listed_flagged_users / nullif(flagged_users, 0) / nullif(all_listed / nullif(users, 0), 0) AS lift
FROM c
"""

PAYMENTS_AFTER_SUSPICIOUS_MESSAGES_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS i FROM ({FLAGGED_TRANSACTIONS_SQL}) WHERE transaction_risk_flag = 'HIGH'),
     m AS (SELECT * FROM ({FLAGGED_MESSAGES_SQL}) WHERE message_risk_flag = 'HIGH'),
     p AS (SELECT t.i, t.user_id, t.transaction_id, t.amount, t.loaded_at AS t_at, m.message_id, m.loaded_at AS m_at,
                  row_number() OVER (PARTITION BY i ORDER BY m.loaded_at DESC, m.message_id NULLS LAST) AS nth,
                  count(m.loaded_at) OVER (PARTITION BY i) AS n
           FROM t LEFT JOIN m ON t.user_id IS NOT DISTINCT FROM m.user_id AND m.loaded_at <= t.loaded_at)
SELECT user_id, transaction_id, amount, t_at AS transaction_loaded_at, message_id, m_at AS message_loaded_at,
       CAST(floor((epoch_us(t_at) - epoch_us(m_at)) / 1000000) AS BIGINT) AS seconds_after, n AS earlier_messages
FROM p WHERE nth = 1
"""

SPLIT_PAYMENT_BURSTS_SQL = f"""
WITH latest AS (SELECT * FROM transactions WHERE transaction_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, user_id NULLS FIRST,
                                           amount NULLS FIRST, is_new_recipient NULLS FIRST) = 1
                UNION ALL SELECT DISTINCT * FROM transactions WHERE transaction_id IS NULL),
     t AS ({FLAGGED_TRANSACTIONS_SQL.replace("FROM transactions", "FROM latest")}),
     p AS (SELECT *, CAST(round(amount * 100) AS BIGINT) AS cents FROM t
           WHERE user_id IS NOT NULL AND is_new_recipient AND amount > 0 AND amount <= 1000)
SELECT user_id, transaction_id, amount, loaded_at, count(*) OVER w AS window_payments,
       CAST(sum(cents) OVER w AS BIGINT) AS window_cents
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
QUALIFY window_cents > 100000
"""
