"""Finds the join keys that hold so many rows or pairs that their rows must be spread.

A frequent-items sketch of each side is built where the rows are and merged, so
no shuffle carries the keys. If the sketches hold every row, they are the exact
counts. Otherwise they name the candidates, and one more pass counts only those.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_SKEW, SkewSettings

HOT_KEY = "_hot_key"
BUCKETS = "_buckets"
SALT_LEFT = "_salt_left"
HOT_KEY_SCHEMA = f"{HOT_KEY} string, {BUCKETS} int, {SALT_LEFT} boolean"

#: Keys that a sketch follows at least; each key with more than 1/37,000 of a side's rows is then found for certain.
LEAST_TRACKED, MOST_TRACKED = 1 << 17, 1_000_000

#: Sketches of one side are merged in so many groups first.
MERGE_GROUPS = 64

#: About as many rows, and so at most as many keys, are sampled by key to estimate the pairs of all other keys.
SAMPLED_ROWS = 1 << 20


def both_sides(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The keys of all rows, marked by side."""
    side = lambda df, is_left: df.select(F.col(key).alias(key), F.lit(is_left).alias("_left"))
    return side(left, True).unionAll(side(right, False))


def key_counts(left: DataFrame, right: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows per key on each side (null is a key of its own); 0 where absent."""
    return count_sides(both_sides(left, right, key), F.col(key).alias(key))


def count_sides(sides: DataFrame, *by: Column) -> DataFrame:
    return sides.groupBy(*by).agg(F.count_if("_left").alias("left_rows"), F.count_if(~F.col("_left")).alias("right_rows"))


def frequent_keys(sides: DataFrame, key: str, tracked: int) -> tuple[pd.DataFrame, dict[bool, int]]:
    """The keys that the sketches of both sides hold, with their counts, and the rows of each side."""
    sketches = sides.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy("_left", "_group").agg(
        F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})").alias("sketch"), F.count("*").alias("rows")
    )
    merged = sketches.groupBy("_left").agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked})").alias("items"), F.sum("rows").alias("rows")
    )
    found = merged.select("_left", "rows", F.explode_outer("items").alias("item")).select("_left", "rows", "item.*").toPandas()
    return found, found.groupby("_left")["rows"].first().to_dict()


def counted_candidates(sides: DataFrame, key: str, candidates: pd.DataFrame, rows: int) -> tuple[pd.DataFrame, float]:
    """Exact rows per side of each candidate key, and an estimate of the pairs of all other keys.

    The others are sampled by key, so that a key in the sample has all its rows there.
    """
    share = min(1.0, SAMPLED_ROWS / rows)
    known = sides.sparkSession.createDataFrame(candidates, f"_candidate {sides.schema[key].dataType.simpleString()}")
    marked = sides.join(F.broadcast(known.withColumn("_known", F.lit(True))), F.col(key).eqNullSafe(F.col("_candidate")), "left")
    sampled = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30))
    counts = count_sides(marked.where(F.col("_known") | sampled), F.col(key).alias(key), F.col("_known").isNotNull().alias("_known"))
    pairs = F.col("left_rows").cast("double") * F.col("right_rows")
    # The sampled keys become one row before anything reaches the driver.
    name = F.when(F.col("_known"), F.struct(key)).alias("_name")
    found = counts.groupBy("_known", name).agg(F.sum("left_rows").alias("left_rows"), F.sum("right_rows").alias("right_rows"), F.sum(pairs).alias("pairs"))
    found = found.select("_known", F.col(f"_name.{key}").alias("key"), "left_rows", "right_rows", "pairs").toPandas()
    return found[found["_known"]], float(found.loc[~found["_known"], "pairs"].sum()) / share


def hot_keys(left: DataFrame, right: DataFrame, key: str = "user_id", settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Keys heavy enough to salt, with their bucket count and which side to split.

    At most 12 rows for each task that an even input would be dealt over, held
    as a small local relation. A key that is hot only by its pairs is found if
    either side's sketch follows it; one that neither does has less than
    1/37,000 of each side's rows.
    """
    spark = left.sparkSession
    tasks = settings.tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracked = settings.tracked or min(MOST_TRACKED, max(LEAST_TRACKED, 28 * tasks))
    sides = both_sides(left, right, key)
    found, rows = frequent_keys(sides, key, tracked)
    found = found[found["count"].notna()]
    other_pairs = 0.0
    if found["count"].sum() == sum(rows.values()):
        # Null is a key like any other, which pandas groups by only when told to.
        split = found.assign(left_rows=found["count"].where(found["_left"], 0), right_rows=found["count"].where(~found["_left"].astype(bool), 0))
        counts = split.groupby("item", dropna=False)[["left_rows", "right_rows"]].sum().reset_index(names="key")
    else:
        counts, other_pairs = counted_candidates(sides, key, found[["item"]].drop_duplicates(), sum(rows.values()))
    a, b = counts["left_rows"].to_numpy(float), counts["right_rows"].to_numpy(float)
    share = lambda x, total: x / total if total else np.zeros(len(x))
    quarters = 4 * tasks * np.maximum.reduce([share(a, rows.get(True, 0)), share(b, rows.get(False, 0)), share(a * b, (a * b).sum() + other_pairs)])
    hot = quarters > 1
    buckets = np.minimum(np.maximum(a, b), np.ceil(quarters))[hot].astype(int)
    names = [None if pd.isna(x) else x for x in counts["key"][hot]]
    return spark.createDataFrame(list(zip(names, buckets.tolist(), (a >= b)[hot].tolist())), HOT_KEY_SCHEMA)
