"""The operators applied to the text tables of a folder.

Each function takes (spark, tables_dir). All but the chat samples return one row
for each row of the table they work on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chat import rotate_perspectives
from tidemark.llm.common import read_table
from tidemark.llm.decontamination import find_contamination, is_contaminated
from tidemark.llm.divergence import audit_sources
from tidemark.llm.language_model import score_texts
from tidemark.llm.licences import scan_licences
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.quality_rules import apply_policy, policy_mask, rule_ledger
from tidemark.llm.resampling import resample
from tidemark.llm.sharding import assign_shards
from tidemark.llm.warc import archive_pages, page_of, read_archives
from tidemark.session import fresh_dir


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when lines shared by three documents stay in one of them only."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    return assign_shards(read_table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("record.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and rule outcomes of each document, and the verdict of the current policy."""
    ledger = apply_policy(rule_ledger(read_table(spark, tables_dir, "documents")))
    base = F.col("failures").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return ledger.select("record.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failures")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of each document under a model of nine tenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements in each document."""
    return scan_licences(read_table(spark, tables_dir, "documents")).drop("doc")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation as training samples from every participant's point of view."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source of a language, how far the others are from it and which terms it overuses."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of each page, once all pages have been written to them."""
    folder = fresh_dir(spark, "archives")
    archive_pages(read_table(spark, tables_dir, "pages"), folder)
    found = read_archives(spark, folder, "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long")
    return found.select(page_of("record_id").alias("page_id"), "payload_bytes",
                        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                        page_of("refers_to").alias("refers_to"))


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn to resemble the benchmark, ranked."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
