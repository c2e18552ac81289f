"""Nested JSON documents taken apart into their leaves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def members(value: Column) -> Column:
    """Names and values inside an object or array; NULL for other values.

    Names are escaped as in a JSON Pointer; those of array elements are their numbers.
    """
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    named = F.transform(fields, lambda e: F.struct(
        F.replace(F.replace(e["key"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")).alias("name"),
        e["value"].alias("value")))
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e, i: F.struct(
        i.cast("string").alias("name"), e.alias("value")))
    return F.coalesce(named, elements)


def leaves(documents: DataFrame, document: str) -> DataFrame:
    """One row for each leaf of the VARIANT column ``document``, which gives way to path and leaf.

    Leaves are all values inside the document, at any depth, except objects and
    arrays that hold something. ``path`` is the leaf's JSON Pointer. One round
    opens one level of nesting, of all documents that are as deep.
    """
    checkpoint_root(documents.sparkSession)
    others = [c for c in documents.columns if c != document]
    level = documents.select(*others, F.lit("").alias("path"), members(F.col(document)).alias("inside"))
    found = []
    while True:
        opened = level.select(*others, "path", F.inline("inside"))
        level = opened.select(*others, F.concat("path", F.lit("/"), "name").alias("path"), F.col("value").alias("leaf"),
                              members(F.col("value")).alias("inside")).checkpoint()
        filled = F.coalesce(F.size("inside") > 0, F.lit(False))
        found.append(level.where(~filled).drop("inside"))
        level = level.where(filled).drop("leaf")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)
