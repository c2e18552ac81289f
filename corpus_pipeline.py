"""From raw documents to training shards: quality, near-duplicates, benchmarks, source mix, shards.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on,
with their own columns; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read_table, stage
from tidemark.llm.decontamination import without_contaminated
from tidemark.llm.mixing import mixed
from tidemark.llm.near_duplicates import without_near_duplicates
from tidemark.llm.quality_rules import accepted
from tidemark.llm.sharding import with_shards


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return accepted(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources have their target weights."""
    return mixed(docs)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard, of eight even ones, that each document belongs to."""
    return with_shards(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
