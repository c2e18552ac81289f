"""Drawing documents that resemble a target collection, by importance weights over hashed words.

Texts are lower-cased (ASCII only) and split by an untrained regular-expression
pre-tokeniser, which returns every word with its offsets. A feature is a run of
consecutive words, cut out from the offset of its first word to that of its
last; its checksum is its bucket. The share of a bucket in the target over its
share in the documents is the gain of the features that fall into it, and a
document's weight is the sum of its gains. Gumbel noise, made from the id alone,
turns the highest sums of weight and noise into a sample without replacement.

Texts are split once. Every task adds up one histogram, so what is shuffled and
sent to the driver depends on the number of buckets, not on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidemark.llm.common import map_columns, numbered, stage

#: Letters a to z (after lower-casing), digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Buckets(dict):
    """The bucket of each feature, remembered by the passage it was cut from."""

    LIMIT, LONGEST = 400_000, 200

    def __init__(self, split: Callable, count: int):
        super().__init__()
        self.split, self.count = split, count

    def __missing__(self, passage: str) -> int:
        bucket = crc32(" ".join(word for word, _ in self.split(passage)).encode()) % self.count
        if len(passage) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[passage] = bucket
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, list[int]]:
        """The number of words, and the buckets of all runs of 1 to ``longest`` words."""
        lowered = text.encode().lower().decode() if text else ""
        offsets = [span for _, span in self.split(lowered)]
        found = []
        for size in range(1, longest + 1):
            found += [self[lowered[first[0]:last[1]]] for first, last in zip(offsets, offsets[size - 1:])]
        return len(offsets), found


def hashed_features(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Replace the column ``text`` by n_words and features, the bucket of every feature."""
    others = [name for name in texts.columns if name != "text"]

    def start():
        known = Buckets(Split(Regex(WORD), "removed", invert=True).pre_tokenize_str, buckets)

        def compute(batch):
            found = [known.of(text, longest) for text in batch["text"]]
            return {**{name: batch[name] for name in others},
                    "n_words": [n for n, _ in found], "features": [f for _, f in found]}
        return compute

    kept = "".join(f"`{name}` {texts.schema[name].dataType.simpleString()}, " for name in others)
    return map_columns(texts, start, f"{kept}n_words long, features array<int>")


def histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = hashed.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, total = counted.toArrow(), np.zeros(buckets, np.int64)  # at most one row for each bucket
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def gains(target: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_target, all_given = float(target.sum() + len(target)), float(given.sum() + len(given))
    return np.array([floor(1000 * log((t + 1.0) * all_given / ((s + 1.0) * all_target)))
                     for t, s in zip(target.tolist(), given.tolist())], np.int64)


def weigh(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the sum of the gains of each document's features."""

    def run(batches):
        for batch in batches:
            features = batch.column("features")
            sizes = np.diff(features.offsets.to_numpy())
            until = np.concatenate([[0], np.cumsum(gain[features.flatten().to_numpy(zero_copy_only=False)])])
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes, pa.int64()),
                 pa.array(until[ends] - until[ends - sizes], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Rank the documents drawn to resemble the texts of ``target``.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    (rounded down) are drawn: those with the highest scores, of equal ones that
    with the smaller id. Returns doc_id, n_features, weight, score and rank for
    every row; rank is null for documents that are not drawn. Null and empty
    texts have no features and weigh 0. Rows that repeat an id share their noise;
    those without an id share one noise and come last among equal scores. An
    empty target is as good as one that is spread evenly over the buckets.
    """
    hashed = stage(hashed_features(docs.select(F.col("doc_id").cast("long"), "text"), buckets, longest), "hashed-features")
    wanted = histogram(hashed_features(target.select("text"), buckets, longest), buckets)
    weighed = weigh(hashed, gains(wanted, histogram(hashed, buckets)))
    noise = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                          F.lit(8)), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    scored = weighed.withColumn("score", F.col("weight") + gumbel).withColumn("eligible", F.col("n_words") >= least_words)
    placed = numbered(scored, [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    drawn = percent * placed.where("eligible").count() // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
