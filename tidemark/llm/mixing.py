"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words. A document has a fixed hash; a source takes
every document a whole number of times and those below a hash threshold once
more. The threshold comes from histograms of words by source and hash bucket:
the bucket in which the budget runs out is split again, until it is one
document. Nothing is sorted and nothing random is drawn, so reruns agree, and
a larger budget only adds documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import document_key, stage
from tidemark.operators.skew import join_small

#: Document hashes have 60 bits; a histogram splits a bucket by 10 of them.
HASH_BITS, STEP_BITS = 60, 10


def origin() -> Column:
    """The source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), document_key()), 64 - HASH_BITS)


def word_count() -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(origin, weight): the weights in turn, over the sources by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("origin", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
                          .cast("double").alias("weight"))


def share_out(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares by weight, at most ``most`` times the size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, 0
    while True:
        full = limit <= F.col("weight") * rate
        row = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                          F.count_if(full)).first()
        if not row[1] or (rate and row[2] == capped):
            break
        rate, capped = (total - row[0]) / row[1], row[2]
    return sources.withColumn("target", F.least(limit, F.col("weight") * rate).cast("double"))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(origin, below, rest): documents with a smaller hash fit into a source's budget and leave ``rest`` of it.

    ``budgets`` has origin and budget. The bucket in which a source's budget
    runs out is refined until it is one document, which is left out. Sources
    whose documents all fit have no row.
    """
    open_ = budgets
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        inside = sized
        if bits > STEP_BITS:
            parent = F.shiftright("hash", HASH_BITS - bits + STEP_BITS)
            inside = sized.withColumn("prefix", parent).join(open_.select("origin", "prefix"), ["origin", "prefix"])
        histogram = (inside.groupBy("origin", F.shiftright("hash", HASH_BITS - bits).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.count("*").alias("n_docs")))
        upto = F.sum("words").over(Window.partitionBy("origin").orderBy("bucket"))
        reached = (histogram.withColumn("upto", upto).join(open_.select("origin", "budget"), "origin")
                   .where(F.col("upto") > F.col("budget"))
                   .groupBy("origin").agg(F.min(F.struct("bucket", "upto", "words", "n_docs", "budget")).alias("at")))
        open_ = stage(reached.select(
            "origin", F.col("at.bucket").alias("prefix"), "at.n_docs",
            (F.col("at.budget") - F.col("at.upto") + F.col("at.words")).alias("budget")), "mix-thresholds")
        if not open_.where("n_docs > 1").head(1):
            break
    return open_.select("origin", F.shiftleft("prefix", HASH_BITS - bits).alias("below"), F.col("budget").alias("rest"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """One row per source: origin, source_size, target and the thresholds that meet the target.

    The document at the first threshold would overrun the budget. What it
    leaves free is filled by a second threshold among the smaller documents
    behind it.
    """
    sized = stage(docs.select("source", origin().alias("origin"), document_hash().alias("hash"),
                              word_count().alias("size")), "word-sizes")
    sources = stage(sized.groupBy("origin", "source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stage(share_out(sources.join(repeating_weights(sources, weights), "origin"), most), "source-targets")
    times = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    first = thresholds(sized.where("size > 0"), targets.where("source_size > 0").select(
        "origin", (F.col("target") - times * F.col("source_size")).alias("budget")).where("budget > 0"))
    behind = join_small(sized.where("size > 0"), first, ["origin"], "inner").where("hash >= below and size <= rest")
    second = thresholds(behind.select("origin", "hash", "size"), first.select("origin", F.col("rest").alias("budget")))
    return (targets.join(first, "origin", "left").join(second.select("origin", F.col("below").alias("upto")), "origin", "left")
            .select("origin", "source_size", "target", times.alias("times"), F.coalesce("below", F.lit(0)).alias("below"),
                    F.coalesce("rest", F.lit(0.0)).alias("rest"),
                    F.coalesce("upto", F.lit(1 << HASH_BITS)).alias("upto")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """How often each document is taken so that every source meets its target of words.

    The sources, in code point order with null last, have the weights in turn
    and share the words of all documents; no target is above ``most`` times the
    source's own size. Returns record (all columns of ``docs``), size,
    source_size, target and copies. Documents without words are never taken;
    rows that repeat an id are taken equally often.
    """
    sized = docs.select(F.struct("*").alias("record"), origin().alias("origin"), document_hash().alias("hash"),
                        word_count().alias("size"))
    more = F.expr("hash < below or (size <= rest and hash < upto)").cast("long")
    copies = F.when(F.col("size") > 0, F.col("times") + more).otherwise(0).cast("long")
    return join_small(sized, mix_plan(docs, weights, most), ["origin"], "inner").select(
        "record", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The documents that the mix takes, repeated as often as it takes them."""
    return (mix_sources(docs, weights, most).where("copies > 0")
            .select("record", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select("record.*"))
