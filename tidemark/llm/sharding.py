"""Even shards of documents that keep equal texts together.

Equal texts form one atomic group. Groups stand in the order of their hash and
are cut into contiguous shards so that the largest shard is as small as it can
be. The capacity is found by binary search: a greedy walk checks whether the
groups fit. The walk needs only totals of hash ranges; ranges in which a cut
could fall are split further until the cuts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import document_key, stage

#: Group hashes have 60 bits; each refinement splits a range by 10 of them.
HASH_BITS, STEP_BITS = 60, 10
#: Documents numbered together by one sort.
BLOCK_DOCS = 100_000


@dataclass(frozen=True)
class Range:
    """Groups whose hash starts with ``prefix``, which has ``bits`` bits."""

    prefix: int
    bits: int
    size: int
    n_groups: int

    @property
    def first(self) -> int:
        return self.prefix << (HASH_BITS - self.bits)

    @property
    def whole(self) -> bool:
        """Whether the range is one atomic group."""
        return self.n_groups == 1 or self.bits == HASH_BITS


def walk(ranges: list[Range], capacity: int, divisible: bool) -> list[int]:
    """Greedy cuts: for each shard, the index of the range at which the next one begins.

    With ``divisible``, ranges of several groups may be cut anywhere, which is
    never worse than the real cut; without it they stay whole, which is never
    better.
    """
    cuts, room, place = [], capacity, 0
    rest = ranges[0].size if ranges else 0
    while place < len(ranges):
        if rest <= room:
            room -= rest
            place += 1
            rest = ranges[place].size if place < len(ranges) else 0
            continue
        if divisible and not ranges[place].whole:
            rest -= room
        cuts.append(place)
        room = capacity
    return cuts


def least_capacity(ranges: list[Range], shards: int, divisible: bool) -> int:
    """The smallest capacity with which the greedy walk needs at most ``shards`` shards."""
    total = sum(r.size for r in ranges)
    low = max([-(-total // shards), *(r.size for r in ranges if r.whole or not divisible)])
    high = max(low, total)
    while low < high:
        middle = (low + high) // 2
        if len(walk(ranges, middle, divisible)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def undecided(ranges: list[Range], shards: int) -> list[Range]:
    """Ranges of several groups in which one of the best cuts could fall."""
    best, sure = least_capacity(ranges, shards, True), least_capacity(ranges, shards, False)
    if large := [r for r in ranges if r.size > best and not r.whole]:
        return large
    early, late = walk(ranges, best, False)[:shards - 1], walk(ranges, sure, True)
    found = {place for k, begin in enumerate(early)
             for place in range(begin, (late[k] if k < len(late) else len(ranges) - 1) + 1)}
    return [ranges[place] for place in sorted(found) if not ranges[place].whole]


def totals(groups: DataFrame, within: list[Range]) -> list[Range]:
    """Totals of the next finer ranges inside the given ones, by Spark; at most 1,024 for each."""
    bits = within[0].bits + STEP_BITS if within else STEP_BITS
    if within:
        groups = groups.where(F.shiftright("text_hash", HASH_BITS - within[0].bits).isin([r.prefix for r in within]))
    rows = (groups.groupBy(F.shiftright("text_hash", HASH_BITS - bits).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n_groups")).collect())
    return [Range(row["prefix"], bits, row["size"], row["n_groups"]) for row in rows]


def balanced_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The hashes at which shards 1, 2, ... begin; ``groups`` has text_hash and size.

    Once a shard is cut off, the capacity is searched anew for what remains, so
    that no shard is left with the crumbs.
    """
    cuts: list[int] = []
    rest = sorted(totals(groups, []), key=lambda r: r.first)
    for left in range(shards, 1, -1):
        while split := undecided(rest, left):
            split = [r for r in split if r.bits == min(x.bits for x in split)]
            rest = sorted([*(r for r in rest if r not in split), *totals(groups, split)], key=lambda r: r.first)
        places = walk(rest, least_capacity(rest, left, False), False)
        if not places:
            break
        rest = rest[places[0]:]
        cuts.append(rest[0].first)
    return cuts


def _number(rows: DataFrame) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each shard, in blocks of bounded size."""
    blocks = rows.count() // BLOCK_DOCS + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc", "text_hash"))
    return (rows.withColumn("place", place).join(starts, ["shard", "block"])
            .withColumn("slot", F.col("start") + F.col("place") - 1))


def text_hash() -> Column:
    """The hash that a document's group of equal texts is ordered by."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - HASH_BITS)


def text_size() -> Column:
    """UTF-8 bytes of the text, plus 1."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")


def shard_column(rows: DataFrame, shards: int) -> Column:
    """The shard of a text_hash, such that ``rows`` (text_hash, size) fill the shards evenly.

    A group that is larger than an even share gets a shard of its own, and the
    others are cut evenly over what remains.
    """
    groups = stage(rows.groupBy("text_hash").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for group in groups.orderBy(F.desc("size"), "text_hash").limit(shards - 1).collect():
        if group["size"] * (shards - len(alone)) <= total:
            break
        alone.append(group["text_hash"])
        total -= group["size"]
    cuts = balanced_cuts(groups.where(~F.col("text_hash").isin(alone)) if alone else groups, shards - len(alone))
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("text_hash") >= cut).cast("int")
    for number, own in enumerate(alone):
        shard = F.when(F.col("text_hash") == own, number).otherwise(shard)
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text plus 1. Equal texts share
    a shard; a null text equals an empty one. Returns doc_id, size, text_crc32,
    shard and slot, a gapless number within the shard; repeated rows each get a
    slot.
    """
    rows = stage(docs.select(
        F.col("doc_id").cast("long"), document_key().alias("doc"), text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_hash().alias("text_hash")), "document-sizes")
    return _number(rows.withColumn("shard", shard_column(rows, shards))).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with their shard; a column of that name is replaced."""
    shard = shard_column(docs.select(text_hash().alias("text_hash"), text_size().alias("size")), shards)
    return (docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("record"),
                        text_hash().alias("text_hash"))
            .select("record.*", shard.alias("shard")))
