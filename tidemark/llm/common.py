"""Reading and staging tables, and running column functions on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import fresh_dir

#: Most groups of rows that are sent to every task.
MOST_SENT = 50_000
#: Rows of about so many bytes are mapped at once; a column of results must stay below 2 GB.
BYTES_AT_ONCE = 32 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on over all rows in this order.

    Rows are dealt by ranges and written once with their place in the range, so
    that no task holds more than a range. Only the sizes of the ranges are collected.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(dealt.withColumn("place", F.monotonically_increasing_id()), "in-order")
    sizes = sorted(placed.groupBy(F.shiftright("place", 33).alias("range")).count().collect())
    before = list(accumulate((size for _, size in sizes), initial=1))
    begins = df.sparkSession.createDataFrame([(r, n) for (r, _), n in zip(sizes, before)], "range long, begin long")
    return (placed.withColumn("range", F.shiftright("place", 33)).join(F.broadcast(begins), "range")
            .select(*df.columns, (F.col("begin") + F.col("place").bitwiseAND(F.lit(2**33 - 1))).alias(name)))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join rows with the group of their key, however many rows one group has.

    ``size`` is the column of ``groups`` with the number of their rows. A group
    with more than a MOST_SENT-th of all rows is sent to every task, which are at
    most so many groups; only the rows of smaller ones are shuffled by key.
    """
    limit = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > limit / MOST_SENT
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later filters and expressions read instead of computing them again.

    A generator of one row stands between them, through which Spark moves no
    expression; without it, an array could be computed anew for each element.
    """
    made = F.explode(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))).alias("made")
    return df.select("*", made).select(*df.columns, "made.*")


def document_key() -> Column:
    """The document's id as a number that is never null.

    A document without an id gets a number made from its text, so that only
    copies share it; it is smaller than any id.
    """
    own = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(-(2**63))
    return F.coalesce(F.col("doc_id").cast("long"), own)


def text_key() -> Column:
    """A number made from the text; with :func:`document_key` it tells different texts under one id apart."""
    return F.xxhash64("text")


def map_columns(df: DataFrame, start: Callable[[], Callable[[dict], dict]], schema: str) -> DataFrame:
    """Map Arrow batches with a function from column lists to column lists.

    ``start`` runs once in each task and returns that function, so a task can
    keep state such as a word cache. Columns may change their length. Batches of
    long texts are mapped a few rows at a time.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        compute = start()
        for batch in batches:
            step = max(1, batch.num_rows * BYTES_AT_ONCE // max(1, batch.nbytes))
            for begin in range(0, batch.num_rows, step):
                columns = compute(batch.slice(begin, step).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type) for field in fields], schema=fields)

    return df.mapInArrow(run, schema)
