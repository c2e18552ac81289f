"""Ordered per-key scans that stay balanced when one key holds much of the data.

A window partitioned by a row key sends every event of that key to one task.
A key with a third of all changes would make that task hold a third of the
data. These operators find the hot keys first (a partial-aggregated count),
split each hot key into ranges of its ordering column, run the window per
(key, range), and stitch the ranges together with a per-range summary whose
size is bounded by (rows / ``hot_rows``). Keys below the threshold take the
plain single-window path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

#: Keys with more rows than this are split into ranges of about this many rows.
DEFAULT_HOT_ROWS = 2_000_000
#: Most hot keys we ever broadcast; rows / hot_rows bounds the count anyway.
MAX_BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join with a side that is expected to be small, broadcasting it only if it is.

    ``small`` is checkpointed to the shared checkpoint folder (so it is
    computed once and its lineage is cut) and counted; it is broadcast when
    it has at most ``max_rows`` rows and shuffled like any join otherwise.
    """
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)


def _hot_ranges(df: DataFrame, keys: list[str], order: str, hot_rows: int) -> DataFrame:
    """Hot keys with the origin and width of the ranges their rows are split into."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"),
                                  F.max(order).alias("_hi"))
    hot = stats.where(F.col("_n") > hot_rows)
    width = F.greatest(F.lit(1).cast("long"),
                       F.ceil((F.col("_hi") - F.col("_lo") + 1) / (F.col("_n") / F.lit(hot_rows))).cast("long"))
    return hot.select(*keys, "_lo", width.alias("_width"))


def _with_ranges(df: DataFrame, keys: list[str], order: str, hot_rows: int) -> DataFrame | None:
    """Rows with the range of their key that they fall into; None if no key is hot."""
    checkpoint_root(df.sparkSession)
    hot = _hot_ranges(df, keys, order, hot_rows).checkpoint()
    if hot.isEmpty():
        return None
    side = F.broadcast(hot) if hot.count() <= MAX_BROADCAST_ROWS else hot
    bucket = F.when(F.col("_width").isNotNull(),
                    F.floor((F.col(order) - F.col("_lo")) / F.col("_width"))).otherwise(F.lit(0))
    return df.join(side, keys, "left").withColumn("_range", bucket.cast("long"))


def next_in_key(df: DataFrame, keys: list[str], order: str, out: str,
                hot_rows: int = DEFAULT_HOT_ROWS, also: str | None = None) -> DataFrame:
    """Add ``out``: the next larger ``order`` value among rows of the same key (NULL for the last).

    ``order`` must be a non-null integer column, unique within a key. With
    ``also``, another column, ``out`` holds both values of the next row.
    """
    value = F.struct(order, also) if also else F.col(order)
    tagged = _with_ranges(df, keys, order, hot_rows)
    if tagged is None:
        return df.withColumn(out, F.lead(value).over(Window.partitionBy(*keys).orderBy(order)))
    w = Window.partitionBy(*keys, "_range").orderBy(order)
    scanned = tagged.withColumn("_lead", F.lead(value).over(w))
    hot_rows_only = tagged.where(F.col("_width").isNotNull())
    mins = hot_rows_only.groupBy(*keys, "_range").agg(F.min(value).alias("_rmin"))
    w2 = Window.partitionBy(*keys).orderBy("_range")
    carry = mins.select(*keys, "_range", F.lead("_rmin").over(w2).alias("_carry"))
    joined = join_small(scanned, carry, keys + ["_range"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_lead"), F.col("_carry")))
            .drop("_lead", "_carry", "_range", "_lo", "_width"))


def max_before_in_key(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key with strictly smaller ``order``.

    ``order`` must be a non-null integer column (ties are allowed and excluded).
    """
    tagged = _with_ranges(df, keys, order, hot_rows)
    if tagged is None:
        before = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value).over(before))
    w = (Window.partitionBy(*keys, "_range").orderBy(order)
         .rangeBetween(Window.unboundedPreceding, -1))
    scanned = tagged.withColumn("_local", F.max(value).over(w))
    hot_rows_only = tagged.where(F.col("_width").isNotNull())
    maxes = hot_rows_only.groupBy(*keys, "_range").agg(F.max(value).alias("_rmax"))
    w2 = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxes.select(*keys, "_range", F.max("_rmax").over(w2).alias("_carry"))
    joined = join_small(scanned, carry, keys + ["_range"], "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, best).drop("_local", "_carry", "_range", "_lo", "_width")


def sum_upto_in_key(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                    hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to and including this one.

    ``order`` must be a non-null integer column, unique within a key.
    """
    tagged = _with_ranges(df, keys, order, hot_rows)
    if tagged is None:
        return df.withColumn(out, F.sum(value).over(Window.partitionBy(*keys).orderBy(order)))
    scanned = tagged.withColumn("_local", F.sum(value).over(Window.partitionBy(*keys, "_range").orderBy(order)))
    sums = tagged.where(F.col("_width").isNotNull()).groupBy(*keys, "_range").agg(F.sum(value).alias("_rsum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*keys, "_range", F.sum("_rsum").over(earlier).alias("_carry"))
    joined = join_small(scanned, carry, keys + ["_range"], "left")
    return (joined.withColumn(out, F.col("_local") + F.coalesce("_carry", F.lit(0)))
            .drop("_local", "_carry", "_range", "_lo", "_width"))
