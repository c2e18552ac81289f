"""Rule checks on tables: required fields and unique keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def check_required(df: DataFrame, not_blank: list[str], not_null: list[str],
                   out: str = "missing") -> DataFrame:
    """Add ``out``: names of violated fields, not-blank ones first, each list in the given order."""
    checks = [F.when(is_blank(F.col(c)), F.lit(c)) for c in not_blank]
    checks += [F.when(F.col(c).isNull(), F.lit(c)) for c in not_null]
    return df.withColumn(out, F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"))


def key_conflicts(df: DataFrame, id_col: str, unique_keys: dict[str, list[str]],
                  out: str = "clashes") -> DataFrame:
    """Add ``out``: names of unique keys on which another row has equal values.

    Values compare exactly; a key with a NULL part never clashes. One
    partial-aggregated count per key, joined back on the key columns.
    """
    result = df
    flags = []
    for i, (name, cols) in enumerate(unique_keys.items()):
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        counts = (df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias(f"_n{i}")))
        result = result.join(counts, on=cols, how="left")
        flags.append(F.when(F.col(f"_n{i}") > 1, F.lit(name)))
    result = result.withColumn(out, F.array_compact(F.array(*flags)))
    return result.drop(*[f"_n{i}" for i in range(len(unique_keys))])
