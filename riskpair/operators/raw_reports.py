"""Pair reports computed straight from the raw inputs, without enumerating pairs.

A user with t transactions and m messages has t x m pairs, so counting pairs
row by row costs as much as the join.  Here each side is first reduced to
counts and sums per (user, flag[, time bucket]) with map-side partial
aggregation; those small tables are joined on the user, and a pair count is
n_t x n_m, a pair amount sum is (sum of transaction amounts) x n_m.  A hot
user collapses to at most three rows per side, so neither skew nor fan-out
reaches a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_RULES, HIGH, LOW, MEDIUM, REASON_BOTH_HIGH, RiskRules
from riskpair.functions.rules import (
    FLAGGED_MESSAGES_SQL,
    FLAGGED_TRANSACTIONS_SQL,
    overall_risk_score,
    risk_reason,
    utc_date,
    utc_hour,
)
from riskpair.operators.cleaning import clean_transactions, flag_messages, flag_transactions
from riskpair.operators.hot_keys import key_counts
from riskpair.operators.quality import REQUIRED_NOT_NULL, checks_of_counts, user_key
from riskpair.operators.reports import (
    kpis_from_metrics,
    order_by_severity,
    rank_high_risk_users,
)
from riskpair.operators.scoring import FRAUD_RISK_DATASET_SQL, SCORED_PAIRS_WITH_LOAD_TIMES_SQL
from riskpair.session import fresh_dir

#: Pairs of one transaction that one row stands for while the trend is sorted.
TREND_COPIES = 10_000


def transaction_flag_counts(flagged_t: DataFrame, dims: Sequence = ()) -> DataFrame:
    """Per (user, dims, transaction flag): rows, amount sum and non-null amount rows."""
    return flagged_t.groupBy(F.col("user_id"), *dims, F.col("transaction_risk_flag")).agg(
        F.count(F.lit(1)).alias("n_t"),
        F.sum("amount").alias("amount_t"),
    )


def message_flag_counts(flagged_m: DataFrame) -> DataFrame:
    """Per (user, message flag): rows."""
    return flagged_m.groupBy(F.col("user_id").alias("_m_user"), F.col("message_risk_flag")).agg(
        F.count(F.lit(1)).alias("n_m")
    )


def flag_combinations(t_counts: DataFrame, m_counts: DataFrame) -> DataFrame:
    """Join per-user counts of both sides: one row per user and flag pair.

    Adds ``pairs`` (n_t x n_m), ``pair_amount`` (amount_t x n_m, the amount
    summed over those pairs), ``overall_risk_score`` and ``risk_reason``.
    """
    joined = t_counts.join(m_counts, t_counts["user_id"].eqNullSafe(m_counts["_m_user"]), "inner")
    return joined.drop("_m_user").select(
        "*",
        (F.col("n_t") * F.col("n_m")).alias("pairs"),
        (F.col("amount_t") * F.col("n_m")).alias("pair_amount"),
        overall_risk_score("transaction_risk_flag", "message_risk_flag").alias("overall_risk_score"),
        risk_reason("transaction_risk_flag", "message_risk_flag").alias("risk_reason"),
    )


def _combos(transactions: DataFrame, messages: DataFrame, rules: RiskRules,
            t_dims: Sequence = (), keep_t: Sequence[str] = ()) -> DataFrame:
    ft = flag_transactions(transactions, rules, keep=keep_t)
    return flag_combinations(transaction_flag_counts(ft, t_dims), message_flag_counts(flag_messages(messages, rules)))


def pair_metrics_from_raw(transactions: DataFrame, messages: DataFrame,
                          rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Same one-row metrics as ``reports.pair_metrics`` over the pairs the inputs would make."""
    c = _combos(transactions, messages, rules)
    level = F.col("overall_risk_score")
    return c.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(level == HIGH, F.col("pairs"))), F.lit(0)).cast("long").alias("high_risk_count"),
        F.coalesce(F.sum(F.when(level == MEDIUM, F.col("pairs"))), F.lit(0)).cast("long").alias("medium_risk_count"),
        F.coalesce(F.sum(F.when(level == LOW, F.col("pairs"))), F.lit(0)).cast("long").alias("low_risk_count"),
        F.coalesce(F.sum(F.when(level == HIGH, F.col("pair_amount"))), F.lit(0.0)).alias("total_high_risk_amount"),
    )


def amount_trend_from_raw(transactions: DataFrame, messages: DataFrame, rules: RiskRules = DEFAULT_RULES,
                          copies_per_row: int = TREND_COPIES) -> DataFrame:
    """Same rows and order as ``reports.amount_trend`` over the pairs the inputs would make.

    A pair's line depends on its message only by the flag, so each transaction
    meets its user's three message counts, transactions are sorted, and each is
    then repeated as often as it has pairs. A transaction with very many pairs
    is first cut into pieces, which the sort can deal to several tasks.
    """
    per_user = flag_messages(messages, rules).groupBy(F.col("user_id").alias("_m_user")).agg(
        *(F.count_if(F.col("message_risk_flag") == level).alias(level) for level in (HIGH, MEDIUM, LOW)))
    flagged = flag_transactions(transactions, rules).select("user_id", "transaction_id", "amount", "transaction_risk_flag")
    counts = F.array(*(
        F.struct(overall_risk_score(F.col("transaction_risk_flag"), F.lit(level)).alias("level"), F.col(level).alias("n"))
        for level in (HIGH, MEDIUM, LOW)))
    with_counts = flagged.join(per_user, flagged["user_id"].eqNullSafe(per_user["_m_user"])).select(
        "transaction_id", "amount", F.explode(F.filter(counts, lambda x: x["n"] > 0)).alias("_c"))
    pieces = with_counts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_c.n") - 1, F.lit(copies_per_row).cast("long"))).alias("_from"))
    ordered = pieces.orderBy(F.col("transaction_id").asc_nulls_first(), "_c.level", "_from")
    copies = F.least(F.col("_c.n") - F.col("_from"), F.lit(copies_per_row)).cast("int")
    return ordered.select(
        F.col("transaction_id").cast("string").alias("transaction_id"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.col("_c.level").alias("overall_risk_score"), F.explode(F.array_repeat(F.lit(True), copies)).alias("_copy"),
    ).drop("_copy")


def checks_from_raw(transactions: DataFrame, messages: DataFrame, n: int = 0) -> DataFrame:
    """The not-null and row-count checks of the pairs the inputs would make, from counts per user.

    Only ids can be null in a pair; scores and reasons always have a value.
    """
    t = transactions.groupBy("user_id").agg(F.count("*").alias("n_t"), F.count_if(F.col("transaction_id").isNull()).alias("transaction_id"))
    m = messages.groupBy(F.col("user_id").alias("_m_user")).agg(F.count("*").alias("n_m"), F.count_if(F.col("message_id").isNull()).alias("message_id"))
    pairs = F.col("n_t") * F.col("n_m")
    nulls = {
        "user_id": F.when(F.col("user_id").isNull(), pairs),
        "transaction_id": F.col("transaction_id") * F.col("n_m"),
        "message_id": F.col("message_id") * F.col("n_t"),
    }
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    wide = t.join(m, F.col("user_id").eqNullSafe(F.col("_m_user"))).agg(
        *(total(nulls.get(c, F.lit(0))).alias(f"_null_{i}") for i, c in enumerate(REQUIRED_NOT_NULL)), total(pairs).alias("_rows"))
    return checks_of_counts(wide, n=n)


def risk_distribution_from_raw(transactions: DataFrame, messages: DataFrame,
                               rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Pairs per overall level, most severe first, without building the pairs."""
    c = _combos(transactions, messages, rules)
    counts = c.groupBy("overall_risk_score").agg(F.sum("pairs").cast("long").alias("record_count"))
    return order_by_severity(counts)


def dashboard_kpis_from_raw(transactions: DataFrame, messages: DataFrame,
                            rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Total pairs, HIGH pairs and HIGH amount, without building the pairs."""
    return kpis_from_metrics(pair_metrics_from_raw(transactions, messages, rules))


def high_risk_users_from_raw(transactions: DataFrame, messages: DataFrame,
                             rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Ranked users by HIGH pairs (h x k) and amount (k x sum of the h amounts)."""
    ft = flag_transactions(transactions, rules).where(F.col("transaction_risk_flag") == HIGH)
    fm = flag_messages(messages, rules).where(F.col("message_risk_flag") == HIGH)
    c = flag_combinations(transaction_flag_counts(ft), message_flag_counts(fm))
    per_user = c.select(
        "user_id",
        F.col("pairs").cast("long").alias("high_risk_records"),
        F.col("pair_amount").cast("double").alias("total_high_risk_amount"),
    )
    return rank_high_risk_users(per_user)


def flag_combination_counts(transactions: DataFrame, messages: DataFrame,
                            rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Pairs and amount per (transaction flag, message flag), with the level and reason they give.

    The amount is infinite if any pair's is, whatever its sign.
    """
    c = _combos(transactions, messages, rules)
    # No amount is NaN by itself; a sum is when infinities of both signs meet.
    amount = F.sum("pair_amount").cast("double")
    unbounded = F.isnan(amount) | (F.abs(amount) == float("inf"))
    return c.groupBy("transaction_risk_flag", "message_risk_flag", "overall_risk_score", "risk_reason").agg(
        F.sum("pairs").cast("long").alias("pair_count"),
        F.when(unbounded, F.lit(float("inf"))).otherwise(amount).alias("total_amount"),
    ).select("transaction_risk_flag", "message_risk_flag", "overall_risk_score", "risk_reason",
             "pair_count", "total_amount")


def user_risk_profile(transactions: DataFrame, messages: DataFrame,
                      rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """One line per user with pairs: counts per level, worst level, review flag, HIGH amount."""
    c = _combos(transactions, messages, rules)
    level = F.col("overall_risk_score")
    per_user = c.groupBy("user_id").agg(
        F.sum("pairs").cast("long").alias("pair_count"),
        F.coalesce(F.sum(F.when(level == HIGH, F.col("pairs"))), F.lit(0)).cast("long").alias("high_pairs"),
        F.coalesce(F.sum(F.when(level == MEDIUM, F.col("pairs"))), F.lit(0)).cast("long").alias("medium_pairs"),
        F.coalesce(F.sum(F.when(level == LOW, F.col("pairs"))), F.lit(0)).cast("long").alias("low_pairs"),
        F.coalesce(F.sum(F.when(level == HIGH, F.col("pair_amount"))), F.lit(0.0)).alias("high_risk_amount"),
    )
    worst = (F.when(F.col("high_pairs") > 0, F.lit(HIGH))
             .when(F.col("medium_pairs") > 0, F.lit(MEDIUM)).otherwise(F.lit(LOW)))
    return per_user.select(
        "user_id", "pair_count", "high_pairs", "medium_pairs", "low_pairs",
        worst.alias("user_risk_score"), (worst == HIGH).alias("requires_immediate_review"),
        F.col("high_risk_amount").cast("double").alias("high_risk_amount"),
    )


def daily_risk_trend(transactions: DataFrame, messages: DataFrame,
                     rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Pairs per UTC day of the transaction's load, with a rolling 7-day HIGH count.

    The rolling sum spreads each day's HIGH count to the six following days
    and adds them up with an aggregation, so no single task holds the whole
    calendar.
    """
    day = utc_date("loaded_at").alias("day")
    c = _combos(transactions, messages, rules, t_dims=[day], keep_t=["loaded_at"])
    level = F.col("overall_risk_score")
    daily = c.groupBy("day").agg(
        F.sum("pairs").cast("long").alias("total_pairs"),
        F.coalesce(F.sum(F.when(level == HIGH, F.col("pairs"))), F.lit(0)).cast("long").alias("high_pairs"),
        F.coalesce(F.sum(F.when(level == HIGH, F.col("pair_amount"))), F.lit(0.0)).alias("high_risk_amount"),
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), F.col("day").alias("_from"), "high_pairs"
    ).select(F.date_add("_from", F.col("_k")).alias("_to"), "high_pairs")
    rolled = spread.groupBy("_to").agg(F.sum("high_pairs").cast("long").alias("high_pairs_7d"))
    return daily.join(rolled, daily["day"] == rolled["_to"], "left").select(
        "day", "total_pairs", "high_pairs", F.col("high_risk_amount").cast("double").alias("high_risk_amount"),
        F.coalesce(F.col("high_pairs_7d"), F.col("high_pairs")).alias("high_pairs_7d"),
    )


def pairs_by_arrival(flagged_t: DataFrame, flagged_m: DataFrame, period: Column,
                     levels: Sequence[str] = (LOW, MEDIUM, HIGH)) -> DataFrame:
    """Pairs per user, flags and the period (of loaded_at) in which the later of their rows was loaded.

    New pairs of a period are its transactions times all messages so far, plus
    earlier transactions times its messages, so a user has one row per period
    and flags. Returns user_id, arrival, both flags, pairs and pair_amount.
    """
    t = flagged_t.groupBy("user_id", period.alias("arrival")).agg(
        *(F.count_if(F.col("transaction_risk_flag") == x).alias(f"t_{x}") for x in levels),
        *(F.sum(F.when(F.col("transaction_risk_flag") == x, F.col("amount"))).alias(f"a_{x}") for x in levels))
    m = flagged_m.groupBy("user_id", period.alias("arrival")).agg(*(F.count_if(F.col("message_risk_flag") == x).alias(f"m_{x}") for x in levels))
    sums = [f"{side}_{x}" for side in "tam" for x in levels]
    own = t.unionByName(m, allowMissingColumns=True).groupBy("user_id", "arrival").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    before = Window.partitionBy("user_id").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    own = own.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in sums})

    def new(side: str, x: str, y: str) -> Column:
        so_far = F.col(f"m_{y}") + F.col(f"m_{y}_before")
        # An infinite amount times no message would not be a number.
        part = lambda amount, n: F.when(n > 0, amount * n).otherwise(F.lit(0))
        return part(F.col(f"{side}_{x}"), so_far) + part(F.col(f"{side}_{x}_before"), F.col(f"m_{y}"))

    rows = [F.struct(F.lit(x).alias("transaction_risk_flag"), F.lit(y).alias("message_risk_flag"),
                     new("t", x, y).alias("pairs"), new("a", x, y).alias("pair_amount")) for x in levels for y in levels]
    return own.select("user_id", "arrival", F.inline(F.array(*rows))).where("pairs > 0")


def hourly_new_pairs(transactions: DataFrame, messages: DataFrame,
                     rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Pairs per (UTC load hour of the later input row, level), and how many need review."""
    new = pairs_by_arrival(flag_transactions(transactions, rules, keep=["loaded_at"]),
                           flag_messages(messages, rules, keep=["loaded_at"]), utc_hour("loaded_at"))
    level = overall_risk_score("transaction_risk_flag", "message_risk_flag")
    return new.groupBy(F.col("arrival").alias("arrival_hour"), level.alias("overall_risk_score")).agg(
        F.sum("pairs").cast("long").alias("pair_count"),
    ).withColumn("review_count", F.when(F.col("overall_risk_score") == HIGH, F.col("pair_count")).otherwise(F.lit(0)).cast("long"))


def high_risk_pair_review_queue(transactions: DataFrame, messages: DataFrame,
                                rules: RiskRules = DEFAULT_RULES, normalize_keys: bool = False) -> DataFrame:
    """One review case per user and UTC day on which HIGH pairs became available.

    A pair becomes available on the load day of the later of its two rows.
    With ``normalize_keys`` users are matched, and cases kept, on the normal
    form of the id (as in ``normalized_key_risk_dataset``), so one person
    whose id arrives in several spellings gets one case a day.
    Each side is reduced to HIGH rows per (user, load day), and a day's new
    pairs follow from running totals, so the work grows with a user's days.
    Cases are ordered by day, then most pairs and amount first, with a
    distributed sort.
    """
    if normalize_keys:
        transactions = transactions.withColumn("user_id", user_key(F.col("user_id")))
        messages = messages.withColumn("user_id", user_key(F.col("user_id")))
    ft = flag_transactions(transactions, rules, keep=["loaded_at"]).where(F.col("transaction_risk_flag") == HIGH)
    fm = flag_messages(messages, rules, keep=["loaded_at"]).where(F.col("message_risk_flag") == HIGH)
    cases = pairs_by_arrival(ft, fm, utc_date("loaded_at"), [HIGH]).select(
        "user_id", F.col("arrival").alias("review_day"), F.col("pairs").cast("long").alias("high_risk_pairs"),
        F.col("pair_amount").cast("double").alias("high_risk_amount"))
    to_date = Window.partitionBy("user_id").orderBy("review_day")
    return cases.select(
        "user_id", "review_day", "high_risk_pairs", "high_risk_amount",
        F.sum("high_risk_pairs").over(to_date).cast("long").alias("cumulative_high_risk_pairs"),
        F.sum("high_risk_amount").over(to_date).cast("double").alias("cumulative_high_risk_amount"),
        F.lit(REASON_BOTH_HIGH).alias("risk_reason"),
    ).orderBy("review_day", F.desc("high_risk_pairs"), F.desc("high_risk_amount"), F.asc_nulls_last("user_id"))


def user_pair_fanout(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user key (null included): rows on each side and the pairs scoring will create."""
    counts = key_counts(transactions, messages, "user_id")
    return counts.select(
        "user_id",
        F.col("left_rows").alias("transaction_rows"),
        F.col("right_rows").alias("message_rows"),
        (F.col("left_rows") * F.col("right_rows")).alias("pair_count"),
    )


def high_message_counts(messages: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """HIGH message rows per user key (null included), one row per user."""
    fm = flag_messages(messages, rules).where(F.col("message_risk_flag") == HIGH)
    return fm.groupBy(F.col("user_id").alias("_m_user")).agg(F.count(F.lit(1)).alias("high_message_count"))


def high_risk_transactions(transactions: DataFrame, messages: DataFrame,
                           rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Each HIGH transaction row whose user has HIGH messages, once, with that message count."""
    ft = flag_transactions(transactions, rules).where(F.col("transaction_risk_flag") == HIGH)
    k = high_message_counts(messages, rules)
    return ft.join(k, ft["user_id"].eqNullSafe(k["_m_user"]), "inner").select(
        "user_id", "transaction_id", "amount", F.col("high_message_count").cast("long")
    )


def amount_limit_sweep(transactions: DataFrame, messages: DataFrame,
                       limits: Sequence[float] = (500.0, 1000.0, 2000.0, 5000.0),
                       rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """HIGH pairs, users and amount if the high-value limit were each of ``limits``.

    Each new-recipient transaction is expanded only to the limits it exceeds,
    counted per (user, limit), and multiplied by the user's HIGH messages.
    """
    spark = transactions.sparkSession
    lims = sorted({float(x) for x in limits})
    tx = clean_transactions(transactions).where(F.col("is_new_recipient") & F.col("amount").isNotNull())
    above = tx.select(
        "user_id", "amount",
        F.explode(F.filter(F.array(*[F.lit(x) for x in lims]), lambda lim: F.col("amount") > lim)).alias("_limit"),
    )
    per_user = above.groupBy("user_id", "_limit").agg(F.count(F.lit(1)).alias("h"), F.sum("amount").alias("s"))
    k = high_message_counts(messages, rules)
    joined = per_user.join(k, per_user["user_id"].eqNullSafe(k["_m_user"]), "inner")
    per_limit = joined.groupBy("_limit").agg(
        F.sum(F.col("h") * F.col("high_message_count")).cast("long").alias("high_pairs"),
        F.count(F.lit(1)).cast("long").alias("high_users"),
        F.sum(F.col("s") * F.col("high_message_count")).alias("high_risk_amount"),
    )
    limit_rows = spark.createDataFrame([(x,) for x in lims], "amount_limit double")
    out = limit_rows.join(F.broadcast(per_limit), limit_rows["amount_limit"] == per_limit["_limit"], "left")
    return out.select(
        "amount_limit",
        F.coalesce("high_pairs", F.lit(0)).cast("long").alias("high_pairs"),
        F.coalesce("high_users", F.lit(0)).cast("long").alias("high_users"),
        F.coalesce("high_risk_amount", F.lit(0.0)).cast("double").alias("high_risk_amount"),
    ).orderBy("amount_limit")


def running_total_desc(df: DataFrame, order_col: str, weight_col: str, partitions: int) -> DataFrame:
    """Add ``running``: the sum of ``weight_col`` over rows with ``order_col`` >= this row's.

    ``order_col`` must be unique.  Rows are range-partitioned by descending
    ``order_col``; each range is summed on its own, and the totals of the
    ranges before it (one small row per range) are added, so no task ever
    holds more than one range.
    """
    # Range bounds are sampled, so a second evaluation could draw others: both uses below read one stored copy.
    ranged = df.repartitionByRange(partitions, F.col(order_col).desc()).withColumn("_range", F.spark_partition_id())
    path = fresh_dir(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    within = Window.partitionBy("_range").orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_range")
    local = ranged.select("*", F.sum(weight_col).over(within).alias("_run"),
                          F.sum(weight_col).over(whole).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.select("_range", "_range_total").distinct()
               .select("_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset")))
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_run")).alias("running"))


def review_capacity_limit(transactions: DataFrame, messages: DataFrame, capacity: int = 1000,
                          rules: RiskRules = DEFAULT_RULES, floor: float | None = None,
                          partitions: int | None = None) -> DataFrame:
    """Lowest high-value limit whose HIGH pairs fit ``capacity``.

    Candidates are ``floor`` (default: the rule's limit) and every distinct
    finite amount above it.  With W(a) the HIGH pairs that transactions of
    amount a make (new recipient, times the user's HIGH messages), HIGH pairs
    at limit L are the sum of W(a) over a > L, which falls as L rises.  The
    answer is the largest contributing amount whose running total from the
    top exceeds the capacity (at that limit it no longer counts), or the floor
    when no running total does.  If infinite amounts alone exceed the
    capacity no finite limit fits: the limit is then +infinity with no HIGH
    pairs.
    """
    lo = float(rules.high_amount if floor is None else floor)
    cap = int(capacity)
    spark = transactions.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tx = clean_transactions(transactions).where(F.col("is_new_recipient") & (F.col("amount") > F.lit(lo)))
    per_amount_user = tx.groupBy("user_id", "amount").agg(F.count(F.lit(1)).alias("n"))
    k = high_message_counts(messages, rules)
    weights = (
        per_amount_user.join(k, per_amount_user["user_id"].eqNullSafe(k["_m_user"]), "inner")
        .groupBy("amount").agg(F.sum(F.col("n") * F.col("high_message_count")).alias("w"))
    )
    is_inf = F.col("amount") == F.lit(float("inf"))
    totals = weights.agg(
        F.coalesce(F.sum(F.when(is_inf, F.col("w"))), F.lit(0)).cast("long").alias("w_inf"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("w_all"),
    )
    w_inf = totals.select("w_inf").scalar()
    cum = running_total_desc(weights.where(~is_inf), "amount", "w", parts).select(
        "amount", "w", (F.col("running") + w_inf).alias("c"))
    over = cum.where(F.col("c") > F.lit(cap))
    pick_limit = over.agg(F.max("amount")).scalar()
    pick_pairs = over.where(F.col("amount") == pick_limit).select(F.col("c") - F.col("w")).scalar()
    inf_over = F.col("w_inf") > F.lit(cap)
    return totals.select(
        F.when(inf_over, F.lit(float("inf")))
        .when(pick_limit.isNotNull(), pick_limit)
        .otherwise(F.lit(lo)).cast("double").alias("amount_limit"),
        F.when(inf_over, F.lit(0))
        .when(pick_limit.isNotNull(), pick_pairs)
        .otherwise(F.col("w_all")).cast("long").alias("high_pairs"),
        F.lit(cap).cast("long").alias("capacity"),
    )


def approx_high_risk_user_count(transactions: DataFrame, messages: DataFrame,
                                rules: RiskRules = DEFAULT_RULES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null users with a HIGH pair (HyperLogLog++, ~1% error)."""
    t_users = (flag_transactions(transactions, rules)
               .where((F.col("transaction_risk_flag") == HIGH) & F.col("user_id").isNotNull())
               .select("user_id").distinct())
    m_users = (flag_messages(messages, rules)
               .where((F.col("message_risk_flag") == HIGH) & F.col("user_id").isNotNull())
               .select(F.col("user_id").alias("_m_user")).distinct())
    both = t_users.join(m_users, t_users["user_id"] == m_users["_m_user"], "left_semi")
    return both.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("estimated_users"))


# Reference statements in DuckDB SQL over the raw tables (tests only).
_PAIRS = f"({FRAUD_RISK_DATASET_SQL}) p"
_PAIRS_T = f"({SCORED_PAIRS_WITH_LOAD_TIMES_SQL}) p"

FLAG_COMBINATION_COUNTS_SQL = f"""
SELECT transaction_risk_flag, message_risk_flag, any_value(overall_risk_score) AS overall_risk_score,
       any_value(risk_reason) AS risk_reason, count(*) AS pair_count,
       CASE WHEN bool_or(isinf(amount)) THEN 'Infinity'::DOUBLE ELSE sum(amount) END AS total_amount
FROM {_PAIRS} GROUP BY transaction_risk_flag, message_risk_flag
"""

USER_RISK_PROFILE_SQL = f"""
SELECT user_id, count(*) AS pair_count,
       count(*) FILTER (WHERE overall_risk_score = 'HIGH') AS high_pairs,
       count(*) FILTER (WHERE overall_risk_score = 'MEDIUM') AS medium_pairs,
       count(*) FILTER (WHERE overall_risk_score = 'LOW') AS low_pairs,
       CASE WHEN count(*) FILTER (WHERE overall_risk_score = 'HIGH') > 0 THEN 'HIGH'
            WHEN count(*) FILTER (WHERE overall_risk_score = 'MEDIUM') > 0 THEN 'MEDIUM'
            ELSE 'LOW' END AS user_risk_score,
       count(*) FILTER (WHERE overall_risk_score = 'HIGH') > 0 AS requires_immediate_review,
       coalesce(sum(amount) FILTER (WHERE overall_risk_score = 'HIGH'), 0.0) AS high_risk_amount
FROM {_PAIRS} GROUP BY user_id
"""

DAILY_RISK_TREND_SQL = f"""
WITH d AS (
    SELECT CAST(timezone('UTC', transaction_loaded_at) AS DATE) AS day, count(*) AS total_pairs,
           count(*) FILTER (WHERE overall_risk_score = 'HIGH') AS high_pairs,
           coalesce(sum(amount) FILTER (WHERE overall_risk_score = 'HIGH'), 0.0) AS high_risk_amount
    FROM {_PAIRS_T} GROUP BY 1)
SELECT a.day, a.total_pairs, a.high_pairs, a.high_risk_amount,
       (SELECT sum(b.high_pairs) FROM d b WHERE b.day BETWEEN a.day - 6 AND a.day) AS high_pairs_7d
FROM d a
"""

HOURLY_NEW_PAIRS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', greatest(transaction_loaded_at, message_loaded_at))) AS arrival_hour,
       overall_risk_score, count(*) AS pair_count,
       count(*) FILTER (WHERE requires_immediate_review) AS review_count
FROM {_PAIRS_T} GROUP BY 1, 2
"""

HIGH_RISK_PAIR_REVIEW_QUEUE_SQL = f"""
WITH c AS (
    SELECT user_id, CAST(timezone('UTC', greatest(transaction_loaded_at, message_loaded_at)) AS DATE) AS review_day,
           count(*) AS high_risk_pairs, sum(amount) AS high_risk_amount
    FROM {_PAIRS_T} WHERE overall_risk_score = 'HIGH' GROUP BY 1, 2)
SELECT user_id, review_day, high_risk_pairs, high_risk_amount,
       sum(high_risk_pairs) OVER (PARTITION BY user_id ORDER BY review_day) AS cumulative_high_risk_pairs,
       sum(high_risk_amount) OVER (PARTITION BY user_id ORDER BY review_day) AS cumulative_high_risk_amount,
       'High-risk transaction + suspicious messaging' AS risk_reason
FROM c
"""

USER_PAIR_FANOUT_SQL = """
WITH t AS (SELECT user_id, count(*) AS n FROM transactions GROUP BY user_id),
     m AS (SELECT user_id, count(*) AS n FROM messages GROUP BY user_id)
SELECT coalesce(t.user_id, m.user_id) AS user_id, coalesce(t.n, 0) AS transaction_rows,
       coalesce(m.n, 0) AS message_rows, coalesce(t.n, 0) * coalesce(m.n, 0) AS pair_count
FROM t FULL OUTER JOIN m ON t.user_id IS NOT DISTINCT FROM m.user_id
"""

HIGH_RISK_TRANSACTIONS_SQL = f"""
SELECT t.user_id, t.transaction_id, t.amount, m.high_message_count
FROM ({FLAGGED_TRANSACTIONS_SQL}) t
JOIN (SELECT user_id, count(*) AS high_message_count FROM ({FLAGGED_MESSAGES_SQL})
      WHERE message_risk_flag = 'HIGH' GROUP BY user_id) m ON t.user_id IS NOT DISTINCT FROM m.user_id
WHERE t.transaction_risk_flag = 'HIGH'
"""

AMOUNT_LIMIT_SWEEP_SQL = f"""
WITH l AS (SELECT * FROM (VALUES (500.0), (1000.0), (2000.0), (5000.0)) v(amount_limit)),
     t AS (SELECT * FROM ({FLAGGED_TRANSACTIONS_SQL}) WHERE is_new_recipient AND amount IS NOT NULL),
     m AS (SELECT user_id FROM ({FLAGGED_MESSAGES_SQL}) WHERE message_risk_flag = 'HIGH'),
     p AS (SELECT l.amount_limit, t.user_id, t.amount FROM l JOIN t ON t.amount > l.amount_limit
           JOIN m ON t.user_id IS NOT DISTINCT FROM m.user_id)
SELECT CAST(l.amount_limit AS DOUBLE) AS amount_limit, count(p.amount) AS high_pairs,
       count(DISTINCT coalesce(p.user_id, chr(0) || 'null')) FILTER (WHERE p.amount IS NOT NULL) AS high_users,
       coalesce(sum(p.amount), 0.0) AS high_risk_amount
FROM l LEFT JOIN p ON l.amount_limit = p.amount_limit GROUP BY l.amount_limit ORDER BY 1
"""

REVIEW_CAPACITY_LIMIT_SQL = f"""
WITH t AS (SELECT * FROM ({FLAGGED_TRANSACTIONS_SQL})),
     m AS (SELECT user_id, count(*) AS k FROM ({FLAGGED_MESSAGES_SQL}) WHERE message_risk_flag = 'HIGH'
           GROUP BY user_id),
     c AS (SELECT 1000.0 AS amount_limit UNION
           SELECT DISTINCT amount FROM t WHERE amount > 1000 AND isfinite(amount)),
     h AS (SELECT c.amount_limit,
                  (SELECT coalesce(sum(m.k), 0) FROM t JOIN m ON t.user_id IS NOT DISTINCT FROM m.user_id
                   WHERE t.is_new_recipient AND t.amount > c.amount_limit) AS high_pairs
           FROM c)
SELECT CAST(min(amount_limit) AS DOUBLE) AS amount_limit,
       CAST(arg_min(high_pairs, amount_limit) AS BIGINT) AS high_pairs, CAST(1000 AS BIGINT) AS capacity
FROM h WHERE high_pairs <= 1000
"""
