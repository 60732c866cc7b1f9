"""The user join: every transaction row with every message row of the same user.

Keys match exactly, null with null.  The join is many-to-many, so a user with
t transactions and m messages yields t x m rows, and one user may hold a large
share of a side.  Such hot keys are found by a sketch of the keys, and their rows are spread over salt buckets: the heavier side's rows are
split across the buckets, the lighter side's rows are copied to each bucket.
A key is hot by its share of all rows or pairs, so their number is bounded
whatever the data size; the table of them is computed once, held as a local
relation and broadcast. Every other key takes the plain shuffle path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpair.config import DEFAULT_SKEW, SkewSettings
from riskpair.operators.arrivals import gather_arrivals
from riskpair.operators.hot_keys import BUCKETS, HOT_KEY, SALT_LEFT, hot_keys

_SALT = "_salt"
_LEFT_ROWS, _RIGHT_ROWS = "_left_rows", "_right_rows"


def add_salt(df: DataFrame, hot: DataFrame, key: str, is_left: bool, spread_cols: Sequence[str]) -> DataFrame:
    """Attach a ``_salt`` column: split rows of hot keys on their heavy side,
    copy them to all buckets on their light side, 0 for every other key.

    The split uses a hash of the input partition and the row, which is stable
    when a task is retried, and also spreads exact copies that sit in
    different input partitions.
    """
    joined = df.join(F.broadcast(hot), df[key].eqNullSafe(hot[HOT_KEY]), "left")
    buckets = F.col(BUCKETS)
    split_here = F.col(SALT_LEFT) if is_left else ~F.col(SALT_LEFT)
    one = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in spread_cols]), buckets).cast("int")
    salts = (
        F.when(buckets.isNull(), F.array(F.lit(0)))
        .when(split_here, F.array(one))
        .otherwise(F.sequence(F.lit(0), buckets - F.lit(1)))
    )
    return joined.select(*[F.col(c) for c in df.columns], F.explode(salts).alias(_SALT))


def pair_by_key(left: DataFrame, right: DataFrame, key: str = "user_id",
                suffixes: tuple[str, str] = ("_transaction", "_message"),
                settings: SkewSettings = DEFAULT_SKEW, hot: DataFrame | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``, null matching null.

    Output: the key once, then left's other columns, then right's.  A column
    other than the key present on both sides gets the suffixes.  ``hot`` is
    an optional precomputed hot-key table (as from ``hot_keys``); for batch
    inputs it is derived from the data when not given, for streams only a
    given table is used.  Of two streams, rows of a key that arrive together
    are joined as one and taken apart afterwards.
    """
    clash = (set(left.columns) & set(right.columns)) - {key}
    l_names = {c: (c + suffixes[0] if c in clash else c) for c in left.columns if c != key}
    r_names = {c: (c + suffixes[1] if c in clash else c) for c in right.columns if c != key}
    lk, rk = "_lkey", "_rkey"
    lsel = left.select(F.col(key).alias(lk), *[F.col(c).alias(n) for c, n in l_names.items()])
    rsel = right.select(F.col(key).alias(rk), *[F.col(c).alias(n) for c, n in r_names.items()])
    out_cols = [F.col(lk).alias(key), *[F.col(n) for n in l_names.values()], *[F.col(n) for n in r_names.values()]]
    streaming = left.isStreaming or right.isStreaming
    if not settings.enabled or (hot is None and streaming):
        ls, rs, salt = lsel, rsel, []
    else:
        if hot is None:
            hot = hot_keys(left, right, key, settings)
        else:  # computed once, so that both sides are salted by the very same rows
            hot = hot.sparkSession.createDataFrame(hot.toArrow(), hot.schema)
        ls = add_salt(lsel, hot, lk, True, list(l_names.values()))
        rs = add_salt(rsel, hot, rk, False, list(r_names.values()))
        salt = [_SALT]
    gather = left.isStreaming and right.isStreaming and l_names and r_names
    if gather:
        ls, rs = gather_arrivals(ls, [lk, *salt], _LEFT_ROWS), gather_arrivals(rs, [rk, *salt], _RIGHT_ROWS)
    cond = ls[lk].eqNullSafe(rs[rk])
    for c in salt:
        cond &= ls[c] == rs[c]
    joined = ls.join(rs, cond, "inner")
    if gather:
        joined = joined.select(lk, _RIGHT_ROWS, F.inline(_LEFT_ROWS)).select(lk, *l_names.values(), F.inline(_RIGHT_ROWS))
    return joined.select(*out_cols)
