"""Snapshots: a table's current rows emitted as snapshot (``r``) change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                          partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a relational table over ``partitions`` parallel range reads of a numeric column.

    Each task reads one slice of ``[lower, upper]`` on ``column``; rows
    outside the bounds go to the first and last slices, so none is lost.
    Filters and projections applied afterwards are pushed into the queries.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def snapshot_table(source: DataFrame, db: str, tbl: str, seq, ts_ms=None,
                   key_columns: list[str] | None = None) -> DataFrame:
    """Each current row as an ``r`` change: db, tbl, op, seq, ts_ms, before (NULL), after (the row).

    ``seq`` is the feed position noted *before* the snapshot started (a
    literal or column), so every change after it can be replayed on top;
    ``after`` is the row as a struct of its own columns, NULLs kept.
    """
    seq_col = seq if not isinstance(seq, (int, str)) or isinstance(seq, bool) else F.lit(seq)
    if isinstance(seq, str):
        seq_col = F.col(seq)
    ts_col = F.lit(None).cast("bigint") if ts_ms is None else (F.lit(ts_ms) if isinstance(ts_ms, int) else ts_ms)
    cols = [c for c in source.columns if c not in ([seq] if isinstance(seq, str) else [])]
    out = source.select(F.lit(db).alias("db"), F.lit(tbl).alias("tbl"), F.lit("r").alias("op"),
                        seq_col.cast("bigint").alias("seq"), ts_col.cast("bigint").alias("ts_ms"),
                        F.lit(None).cast("string").alias("before"),
                        F.struct(*[F.col(c) for c in cols]).alias("after"))
    if key_columns:
        out = out.withColumn("row_key", F.to_json(F.struct(*[F.col("after")[k].alias(k) for k in key_columns])))
    return out
