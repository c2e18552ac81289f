"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """(doc, component) for every end of the links (a, b); the component is its smallest member.

    In each round every member takes the smallest label among its neighbours
    and then the label of that label, so chains halve. Labels are written to the
    shared folder after each round.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("doc")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("doc", "b"), "b")
                .groupBy(F.col("a").alias("doc")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "doc").select("doc", "component", F.least("component", "near").alias("lower"))
        onward = labels.select(F.col("doc").alias("lower"), F.col("component").alias("next"))
        moved = stage(lower.join(onward, "lower").select("doc", F.least("lower", "next").alias("new"), "component"),
                      "labels")
        labels = moved.select("doc", F.col("new").alias("component"))
        if not moved.where(F.col("new") != F.col("component")).head(1):
            return labels
