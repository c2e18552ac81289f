"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document is its set of word shingles. Documents with equal sets form one
class, and only one of each class is compared further. Bands of MinHash samples
say which classes may be similar. A second family of samples, the smallest
shingle hashes of the set, is folded into an odd sketch: a bitmap that keeps
the parity of the samples on each bit. The population count of the XOR of two
sketches estimates how many samples differ, most precisely for very similar
sets, and rules out most candidates. What remains is confirmed on the full sets.

Within a band every class is first compared with the most central one only, the
one that shares bands with most others. That joins nearly all of a large group
of copies. Then only classes that are still in different components are
compared, and not if their similarities to a common centre are too far apart.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import document_key, map_columns, stage, text_key
from tidemark.llm.components import components
from tidemark.llm.words import WordHashes, lower_words, mixed, shingles

#: At a similarity of 0.85, 24 bands of 6 samples miss 1 pair in 90,000; at 0.9, 1 in 10 million.
BANDS, BAND_SAMPLES = 24, 6
SAMPLES = BANDS * BAND_SAMPLES
#: Smallest shingle hashes in a sketch, which are all of them for most texts, and 64-bit words of the bitmap.
SKETCHED, SKETCH_WORDS = 1024, 16

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def shingle_set(text: str | None, size: int, cache: WordHashes) -> np.ndarray:
    """Sorted hashes of the different shingles; a text with fewer words is one shingle."""
    words = lower_words(text)
    return np.unique(shingles(cache.of(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def min_hashes(members: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, which must not be empty."""
    lowest = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for begin in range(0, len(members), 2048):
        block = members[begin:begin + 2048, None] * _FACTORS + _SHIFTS
        lowest = np.minimum(lowest, block.min(axis=0))
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band of samples, different between bands."""
    total = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, BAND_SAMPLES).T:
        total = mixed(total + column)
    return total.view(np.int64)


def odd_sketch(members: np.ndarray) -> np.ndarray:
    """Bits on which an odd number of samples fall; the samples are the smallest of the sorted members."""
    place = (mixed(members[:SKETCHED]) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    odd = np.bincount(place, minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def most_odd_bits(similarity: float) -> tuple[float, float]:
    """(base, slope): sketches of large sets differ on at most base + slope * ratio of sizes bits.

    Sets of at least this similarity share a known part of their samples on
    average, and some samples that differ meet on a bit. The line lies above
    that mean by five deviations.
    """
    bits, ratio = 64 * SKETCH_WORDS, np.linspace(similarity, 1, 64)
    shared = similarity / (1 + similarity) * (1 + ratio)
    differing = 2 * SKETCHED * (1 - shared)
    even = np.exp(-2 * differing / bits)
    spread = bits * (1 - even**2) / 4 - differing * even**2 + 4 * even**2 * SKETCHED * shared * (1 - shared)
    most = bits * (1 - even) / 2 + 5 * np.sqrt(spread)
    slope = (most[-1] - most[0]) / (1 - similarity) if similarity < 1 else 0.0
    return float((most - slope * ratio).max()), float(slope)


def may_be_similar(similarity: float) -> Column:
    """Whether two sketches, with n and sketch of ends a and b, can be of similar sets.

    No more bits differ than samples do. If both sets are sampled whole, the
    similarity says how many those can be, and nothing similar is ruled out.
    """
    n_a, n_b = F.col("n_a"), F.col("n_b")
    base, slope = most_odd_bits(similarity)
    larger = F.greatest(n_a, n_b)
    most = (F.when(larger <= SKETCHED, (1 - similarity) / (1 + similarity) * (n_a + n_b) + 0.01)
            .otherwise(base + slope * F.least(n_a, n_b) / larger))
    counted = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_WORDS)),
                  F.lit(0))
    return (n_a >= similarity * n_b) & (n_b >= similarity * n_a) & (counted <= most)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc, own, text_key, doc_id, n_shingles, set_key, bands, sketch) for every row.

    ``doc`` is a number of the row, to be kept by writing the result; ``own``
    and ``text_key`` find the row's text again.
    """

    def start():
        cache = WordHashes()

        def compute(batch):
            out = {"n_shingles": [], "set_key": [], "bands": [], "sketch": []}
            for text in batch["text"]:
                members = shingle_set(text, size, cache)
                samples = min_hashes(members) if len(members) else None
                out["n_shingles"].append(len(members))
                out["set_key"].append(None if samples is None else blake2b(members.tobytes(), digest_size=16).digest())
                out["bands"].append(None if samples is None else band_keys(samples))
                out["sketch"].append(None if samples is None else odd_sketch(members))
            return {**batch, **out}
        return compute

    return map_columns(docs.select(*_identity(), F.col("doc_id").cast("long"), "text"), start,
                       "own long, text_key long, doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"
                       ).withColumn("doc", F.monotonically_increasing_id())


def _identity() -> list[Column]:
    return [document_key().alias("own"), text_key().alias("text_key")]


def confirm(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Add to pairs (a, b) the similarity of their full shingle sets, and whether it links them."""
    texts = docs.select(*_identity(), "text")

    def start():
        cache, last = WordHashes(), [None, None]

        def shingle_set_of(text):
            if last[0] != text:  # pairs of one group follow each other
                last[:] = text, shingle_set(text, size, cache)
            return last[1]

        def compute(batch):
            likeness, linked = [], []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                ours, theirs = shingle_set(text_a, size, cache), shingle_set_of(text_b)
                shared = len(np.intersect1d(ours, theirs, assume_unique=True))
                union = len(ours) + len(theirs) - shared
                likeness.append(shared / union)
                linked.append(100 * shared >= percent * union)
            return {"a": batch["a"], "b": batch["b"], "likeness": likeness, "linked": linked}
        return compute

    for end in ("a", "b"):
        placed = pairs.join(firsts.select(F.col("doc").alias(end), "own", "text_key"), end)
        pairs = placed.join(texts.withColumnRenamed("text", f"text_{end}"), ["own", "text_key"]).drop("own", "text_key")
    return map_columns(pairs.select("a", "b", "text_a", "text_b"), start,
                       "a long, b long, likeness double, linked boolean")


def _ends(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add n and sketch of both ends of the pairs (a, b)."""
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc").alias(end), *[
            F.col(c).alias(f"{c}_{end}") for c in ("n", "sketch")]), end)
    return pairs


def centre_pairs(shared: DataFrame) -> DataFrame:
    """(a, b): each class with the most central class of every band it is in."""
    central = shared.groupBy("doc").agg(F.sum("n_band").alias("weight"))
    centres = (shared.join(central, "doc").groupBy("band")
               .agg(F.max(F.struct("weight", "doc")).alias("centre")).select("band", F.col("centre.doc").alias("b")))
    return shared.join(centres, "band").where("doc != b").select(F.col("doc").alias("a"), "b").distinct()


def open_pairs(shared: DataFrame, compared: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(a, b): classes of one band that may be similar and are not yet in one component.

    In each band the classes outside the most frequent component are compared
    with all others. Jaccard distance is a metric: two classes whose
    similarities to a common centre differ by more than a link allows are no link.
    A pair that shares several bands comes from the first of them.
    """
    labelled = (shared.join(components(compared.where("linked")), "doc", "left")
                .withColumn("component", F.coalesce("component", "doc")))
    counts = labelled.groupBy("band", "component").agg(F.count("*").alias("n_members"))
    main = (counts.groupBy("band").agg(F.max(F.struct("n_members", "component")).alias("main"), F.count("*").alias("k"))
            .where("k > 1").select("band", F.col("main.component").alias("main")))
    nearest = (compared.select(F.col("a").alias("doc"), "likeness", F.col("b").alias("centre"))
               .union(compared.select("b", F.lit(1.0), "b").distinct())
               .groupBy("doc").agg(F.max(F.struct("likeness", "centre")).alias("near")))
    opened = stage(labelled.join(main, "band"), "open-bands")
    own = opened.groupBy("doc").agg(F.collect_set("band").alias("bands"))
    members = stage(opened.join(own, "doc").join(sketches, "doc").join(nearest, "doc", "left").select(
        "band", "bands", "doc", "component", "main", "n", "sketch", "near.centre", "near.likeness"), "band-members")

    def side(end: str) -> DataFrame:
        return members.select("band", *[F.col(c).alias(f"{c}_{end}") for c in members.columns if c != "band"])

    too_far = ((F.col("centre_a") == F.col("centre_b"))
               & (F.abs(F.col("likeness_a") - F.col("likeness_b")) > 1 - similarity + 1e-9))
    return (side("a").where("component_a != main_a").join(side("b"), "band")
            .where((F.col("component_a") != F.col("component_b"))
                   & ((F.col("component_b") == F.col("main_b")) | (F.col("doc_a") > F.col("doc_b")))
                   & ~F.coalesce(too_far, F.lit(False)) & may_be_similar(similarity)
                   & (F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band")))
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))


def find_near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Group the documents that are linked by a shingle similarity of at least ``percent``.

    Returns doc_id, n_shingles, component_id (the smallest id that can be
    reached over links) and kept (whether the document has that id) for every
    row. A text with fewer than ``size`` words is one shingle; documents without
    words are linked with nothing. Different texts under one id are compared
    like others. Documents without an id are kept only if no document of their
    group has one, and then one of them; the group's id is null.
    """
    return _grouped(docs, percent, size).select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("least.doc_id"), F.col("doc") == F.col("least.doc")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows that repeat both id and text are one document; documents without words stay.
    """
    keys = ["own", "text_key"]
    kept = _grouped(docs, percent, size).where("least.doc = doc").select(*keys)
    return (docs.select(*_identity(), F.struct("*").alias("record"))
            .join(kept, keys, "left_semi").dropDuplicates(keys).select("record.*"))


def _grouped(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Every row of the signatures with ``least``, the row (no_id, doc_id, doc) that comes first in its group."""
    read = stage(signatures(docs, size), "signatures")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc")
    classes = stage(read.where("n_shingles > 0").groupBy("set_key").agg(F.min(place).alias("least")), "classes")
    firsts = read.join(classes.select("set_key", F.col("least.doc").alias("doc")), ["set_key", "doc"], "left_semi")
    sketches = firsts.select("doc", F.col("n_shingles").alias("n"), "sketch")
    banded = firsts.select("doc", F.explode("bands").alias("band"))
    shared = stage(banded.join(banded.groupBy("band").agg(F.count("*").alias("n_band")).where("n_band > 1"), "band"),
                   "shared-bands")

    pairs = stage(_ends(centre_pairs(shared), sketches).where(may_be_similar(percent / 100)).select("a", "b"), "centre-pairs")
    compared = stage(confirm(pairs, firsts, docs, size, percent), "compared")
    further = stage(open_pairs(shared, compared, sketches, percent / 100).join(pairs, ["a", "b"], "left_anti"), "open-pairs")
    links = compared.where("linked").select("a", "b")
    if further.head(1):
        links = links.union(confirm(further, firsts, docs, size, percent).where("linked").select("a", "b"))
    numbered = classes.withColumn("doc", F.col("least.doc"))
    labelled = numbered.join(components(links), "doc")
    leaders = labelled.groupBy("component").agg(F.min("least").alias("leader"))
    grouped = (numbered.join(labelled.join(leaders, "component").select("doc", "leader"), "doc", "left")
               .select("set_key", F.coalesce("leader", "least").alias("least")))
    return read.join(grouped, "set_key", "left").withColumn("least", F.coalesce("least", place))
