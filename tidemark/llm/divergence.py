"""How far the word use of sources differs: between any two of one language, and from the whole language.

Terms are counted once over all texts. A language keeps the terms that enough
of its documents hold. Every source gives each kept term a smoothed share in
billionths, also the terms it never uses, and two sources are compared by the
sum of the differences of their shares.

For that sum a source is a column over the vocabulary. The vocabulary is
reordered so that terms with equal counts are neighbours, each column is
stored as runs of equal shares, and two columns are compared run by run: where
neither changes, one difference times the length stands for all terms. Blocks of
the vocabulary are compared in different tasks and their sums are added up.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stage

TERM = re.compile(rb"[a-z\x80-\xff]+")
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms counted in a task before it passes the counts on.
HELD_TERMS = 500_000
#: Most shares (terms times sources) that are compared in one task.
BLOCK_CELLS = 250_000


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents with it; one row with a null term for each group."""

    def run(batches):
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on():
            for (lang, source), (n, documents) in held.items():
                terms = [*n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                     pa.array([None, *(term.decode() for term in terms)], pa.string()),
                     pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, terms)], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
                n, documents = held.setdefault((lang, source), (Counter(), Counter()))
                found = Counter(TERM.findall(text.encode().lower()))
                n.update(found)
                documents.update(found.keys())
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    return (texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``n`` in billionths, rounded down; exact, as no product leaves 38 digits."""
    whole = (total + SMOOTHING * terms).cast("decimal(19,0)")
    part = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", part, whole)


class Shares:
    """Counts and shares of the kept terms.

    ``sources``: lang, source, terms (kept in the language), base (the share of
    a term that the source never uses). ``used``: lang, source, term, share,
    overall (the term's share in the language), one row for each term a source uses.
    """

    def __init__(self, docs: DataFrame, least_docs: int):
        counted = stage(count_terms(docs), "term-counts")
        kept = stage(counted.where("term is not null").groupBy("lang", "term")
                     .agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
                     .drop("docs"), "kept-terms")
        langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("all_total"))
        found = stage(counted.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all_n"), "kept-counts")
        totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        zero = F.lit(0).cast("long")
        known = (counted.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
                 .join(langs, "lang", "left").select("lang", "source", *[
                     F.coalesce(name, zero).alias(name) for name in ("total", "terms", "all_total")]))
        base = F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms")))
        self.sources = stage(known.withColumn("base", F.coalesce(base, zero)), "sources")
        self.used = found.join(self.sources, ["lang", "source"]).select(
            "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            share(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("overall"))


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the runs of equal values, and their values."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column))
    return ends, column[ends - 1]


def difference(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum of the differences of two columns that are given as runs."""
    ends = np.union1d(one[0], other[0])
    apart = np.abs(one[1][np.searchsorted(one[0], ends)] - other[1][np.searchsorted(other[0], ends)])
    return int((apart * np.diff(ends, prepend=0)).sum())


def compare_block(block: pa.Table) -> pa.Table:
    """(lang, source, item, value) for every two sources of one block of a language's vocabulary."""
    named = block.filter(pa.compute.is_null(block["term"])).sort_by("source")
    names, bases = named["source"].to_pylist(), named["share"].to_numpy()
    cells = block.filter(pa.compute.is_valid(block["term"]))
    terms = cells["term"].combine_chunks().dictionary_encode()
    columns = np.repeat(bases[:, None], len(terms.dictionary), axis=1)
    places = pa.compute.index_in(cells["source"], value_set=named["source"].combine_chunks()).to_numpy()
    columns[places, terms.indices.to_numpy()] = cells["share"].to_numpy()
    # Sorting by the fullest column last to first puts terms that most sources use alike side by side.
    fullness = np.bincount(places, minlength=len(names))
    order = np.lexsort(columns[np.argsort(fullness, kind="stable")]) if len(terms.dictionary) else np.empty(0, np.int64)
    packed = [runs(column[order]) for column in columns] if len(order) else []
    out: tuple[list, list, list] = ([], [], [])
    for a in range(len(names)):
        for b in range(a):
            out[0].append(names[a])
            out[1].append(names[b])
            out[2].append(difference(packed[a], packed[b]) if packed else 0)
    return pa.table([pa.array([block["lang"][0].as_py()] * len(out[0]), pa.string()), pa.array(out[0], pa.string()),
                     pa.array(out[1], pa.string()), pa.array(out[2], pa.int64())], ["lang", "source", "item", "value"])


def between_sources(shares: Shares) -> DataFrame:
    """(lang, source, item, value): each source with each other one of its language."""
    blocks = shares.sources.groupBy("lang").agg(
        F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count("*") / BLOCK_CELLS)).cast("int").alias("blocks"))
    everywhere = (shares.sources.join(blocks, "lang")
                  .select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), F.col("base").alias("share")))
    own = (shares.used.join(blocks, "lang")
           .select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "share"))
    partial = (everywhere.union(own).groupBy("lang", "block")
               .applyInArrow(compare_block, "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return partial.select("lang", "value", both).select("lang", "source", "item", "value")


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Rank, for each source of each language, the other sources by distance and the terms it overuses.

    Returns lang, source, part, item, value and rank. In part ``pair``, item is
    another source of the language and value the sum of the differences of
    both shares (in billionths) over the terms that at least ``least_docs``
    documents of the language hold. In part ``term``, item is one of the
    ``top_terms`` terms whose share is most above that in the whole language.
    Larger values come first, equal ones in the order of item. A null text, lang
    or source counts as empty, and every pair of them that occurs is a source.
    Without documents the result is empty.
    """
    shares = Shares(docs, least_docs)
    over = (shares.used.where(F.col("share") > F.col("overall"))
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    (F.col("share") - F.col("overall")).alias("value")))
    pairs = between_sources(shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    return (pairs.select("*", rank).unionByName(over.select("*", rank).where(F.col("rank") <= top_terms)))
