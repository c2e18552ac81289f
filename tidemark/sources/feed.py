"""Reading the landed change feed and the small capture tables.

A capture connector lands one row per message: the topic, partition and
offset it came from, the message key and value (a JSON envelope) and the time
it reached storage. The schema is declared rather than inferred, so a stream
over a folder of such files starts without sampling and a batch read never
pays for inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schema of landed change records.
RAW_FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("msg_value", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), False),
])

SUBSCRIPTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("datasource_type", T.StringType(), False),
    T.StructField("hostname", T.StringType(), True),
    T.StructField("port", T.StringType(), True),
    T.StructField("db", T.StringType(), True),
    T.StructField("tbl", T.StringType(), True),
    T.StructField("running_status", T.StringType(), True),
    T.StructField("msg", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
    T.StructField("deleted_at", T.TimestampNTZType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet",
              options: dict | None = None) -> DataFrame:
    """Landed change records as a batch DataFrame with the declared schema.

    ``fmt`` is any file source (``parquet``, ``json``, ``orc``); the Kafka
    source is read with :func:`read_kafka` instead. Nullability in the data is
    not trusted: Spark reads every column as nullable.
    """
    df = spark.read.format(fmt).schema(RAW_FEED_SCHEMA).options(**(options or {})).load(path)
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Give parsing one task per core when the scan yields fewer input splits than cores.

    JSON parsing dominates the cost of every job; a feed landed as a few large
    files would otherwise be parsed by a few tasks. With many input splits
    (the normal case for a large feed) this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None,
                options: dict | None = None) -> DataFrame:
    """Landed change records as a streaming DataFrame over a folder of files.

    ``max_files_per_trigger`` bounds each micro-batch (back-pressure).
    """
    reader = spark.readStream.format(fmt).schema(RAW_FEED_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka(spark: SparkSession, options: dict, streaming: bool = True) -> DataFrame:
    """Change records straight from Kafka, shaped like the landed feed.

    Needs the Kafka connector on the classpath; ``options`` pass through
    (``kafka.bootstrap.servers``, ``subscribePattern``, ``maxOffsetsPerTrigger``...).
    """
    from pyspark.sql import functions as F

    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("landed_at"),
    )
