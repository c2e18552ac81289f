"""Periods in which several holders had the same value, found by a sweep over the ends of their ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import DEFAULT_HOT_ROWS, sum_upto_in_key
from tidemark.session import checkpoint_root


def shared_periods(held: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Longest ranges of positions throughout which at least two holders have a value.

    ``held`` has value, holder, since and until (not included; NULL if it never
    ends); ranges of one holder do not overlap. Output: value, since, until and
    holders, the ascending list of all who had the value at some time in the period.
    No pairs of ranges are compared: a running count of holders gives the
    periods, and a running count of periods tells which of them a range touches.
    """
    several = held.groupBy("value").agg((F.min("holder") < F.max("holder")).alias("several")).where("several")
    checkpoint_root(held.sparkSession)
    held = held.join(several, "value", "left_semi").select("value", "holder", "since", "until").checkpoint()
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
    steps = (held.select("value", F.inline(ends)).where(F.col("at").isNotNull())
             .groupBy("value", "at").agg(F.sum("step").alias("step")))
    counted = sum_upto_in_key(steps, ["value"], "at", "step", "count", hot_rows)
    shared, was_shared = F.col("count") >= 2, F.col("count") - F.col("step") >= 2
    marked = counted.select("value", "at", shared.alias("shared"), (shared & ~was_shared).cast("int").alias("begins"),
                            (~shared & was_shared).alias("ends"))
    places = sum_upto_in_key(marked, ["value"], "at", "begins", "period", hot_rows).checkpoint()

    periods = places.where("begins = 1 or ends").groupBy("value", "period").agg(
        F.max(F.when(F.col("begins") == 1, F.col("at"))).alias("since"), F.max(F.when(F.col("ends"), F.col("at"))).alias("until"))
    first = places.select("value", F.col("at").alias("since"),
                          (F.col("period") + F.when(F.col("shared"), 0).otherwise(1)).alias("first"))
    last = places.select("value", F.col("at").alias("until"), (F.col("period") - F.col("begins")).alias("last"))
    total = places.groupBy("value").agg(F.max("period").alias("total"))
    touched = (held.join(first, ["value", "since"]).join(last, ["value", "until"], "left").join(total, "value")
               .withColumn("last", F.coalesce("last", "total")).where("first <= last")
               .select("value", "holder", F.explode(F.sequence("first", "last")).alias("period")).distinct())
    holders = touched.groupBy("value", "period").agg(F.array_sort(F.collect_list("holder")).alias("holders"))
    return periods.join(holders, ["value", "period"]).select("value", "since", "until", "holders")
