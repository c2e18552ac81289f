"""Finding benchmark passages inside documents.

An item's windows of consecutive words are searched in all documents as a set
join with prefix filtering. A document that holds a window holds all of its
word shingles, so joining on one shingle is enough, and the rarest one gives
the fewest candidates. The shingle's place in the window and the length of the
passage rule out most of them; the words of the window decide.

Documents are read once: a bitmap of fixed size tells which of their shingles
may belong to an item, and only the passages made of such shingles go on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import document_key, map_columns, stage, text_key
from tidemark.llm.words import WordHashes, mixed, shingles

#: Words of a shingle; windows of fewer words are one shingle.
SHINGLE = 5
#: The bitmap has 2**24 bits (2 MB) whatever the size of the benchmark. A fuller
#: bitmap lets more passages through to the exact comparison.
BITMAP_BITS = 24

#: Upper-case ASCII letters become lower case; every other ASCII character but digits and letters separates words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                  for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_TO_WORDS).split() if text else []


def _keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Signed shingle hashes that differ between shingle sizes."""
    return mixed(shingles(hashes, size) + np.uint64(size)).view(np.int64)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words, length, offset, size, key): every shingle of every window of the items."""

    def start():
        cache = WordHashes()

        def compute(batch):
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                hashes, length = cache.of(words), min(window, len(words))
                size = min(SHINGLE, length)
                keys = _keys(hashes, size).tolist() if length else []
                for begin in range(len(words) - length + 1 if length else 0):
                    passage = b" ".join(words[begin:begin + length]).decode()
                    rows += [(item, passage, length, offset, size, keys[begin + offset])
                             for offset in range(length - size + 1)]
            return dict(zip(("item_id", "words", "length", "offset", "size", "key"),
                            zip(*rows) if rows else [[]] * 6))
        return compute

    return map_columns(items.select("item_id", "text"), start,
                       "item_id long, words string, length int, offset int, size int, key long")


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each key, as 64-bit words; at most 262,144 numbers come to the driver."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    rows = (keys.groupBy(F.shiftright(bit, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITMAP_BITS}) & 63 as int))"))
                 .alias("bits")).collect())
    words = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for row in rows:
        words[row["word"]] = row["bits"]
    return words.view(np.uint64)


def find_passages(docs: DataFrame, known: np.ndarray, sizes: list[int], shortest: int) -> DataFrame:
    """(doc, text_key, doc_id, n_words, passages): stretches of at least ``shortest`` words made of known shingles."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def start():
        cache, known = WordHashes(), sent.value

        def compute(batch):
            counts, passages = [], []
            for text in batch["text"]:
                words = words_of(text)
                hashes, covered = cache.of(words), np.zeros(len(words) + 1, np.int64)
                for size in sizes:
                    bit = _keys(hashes, size).view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
                    hit = np.flatnonzero(known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    covered[hit] += 1
                    covered[hit + size] -= 1
                edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
                stretches = zip(edges[::2].tolist(), edges[1::2].tolist())
                counts.append(len(words))
                passages.append([b" ".join(words[begin:end]).decode()
                                 for begin, end in stretches if end - begin >= shortest])
            return {**batch, "n_words": counts, "passages": passages}
        return compute

    return map_columns(docs.select(document_key().alias("doc"), text_key().alias("text_key"), F.col("doc_id").cast("long"), "text"),
                       start, "doc long, text_key long, doc_id long, n_words long, passages array<string>")


def passage_shingles(passages: DataFrame, sizes: list[int]) -> DataFrame:
    """(passage_id, n, place, key): every shingle of the given sizes with its place.

    Rows name the passage by its number: a text repeated for each of its words
    would grow with the square of its length.
    """

    def start():
        cache = WordHashes()

        def compute(batch):
            found = [(number, n, _keys(hashes, size))
                     for number, passage, n in zip(batch["passage_id"], batch["passage"], batch["n"])
                     for hashes in [cache.of(passage.encode().split(b" "))] for size in sizes]
            counts = np.array([len(keys) for _, _, keys in found], np.int64)
            return {"passage_id": np.repeat(np.array([number for number, _, _ in found], np.int64), counts),
                    "n": np.repeat(np.array([n for _, n, _ in found], np.int64), counts),
                    "place": np.concatenate([np.empty(0, np.int32), *[np.arange(count, dtype=np.int32) for count in counts]]),
                    "key": np.concatenate([np.empty(0, np.int64), *[keys for _, _, keys in found]])}
        return compute

    return map_columns(passages, start, "passage_id long, n long, place int, key long")


def rarest_shingles(windows: DataFrame, seen: DataFrame) -> DataFrame:
    """For each window of which every shingle occurs: its rarest shingle, by number of occurrences."""
    counts = seen.groupBy("key").agg(F.sum("n").alias("n"))
    return (windows.join(counts, "key", "left")
            .groupBy("words", "length")
            .agg(F.min(F.struct("n", "offset", "key")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("absent"),
                 F.collect_set("item_id").alias("items"))
            .where("absent = 0").select("words", "length", "items", "rarest.offset", "rarest.key"))


def match_passages(passages: DataFrame, seen: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(passage, n_hit, items): words inside an occurrence of a window, and the items it is from.

    The places where windows may begin are gathered first, so each passage is
    read and split into words once.
    """
    begin = F.col("place") - F.col("offset")
    places = (seen.join(prefixes, "key").where(begin >= 0).groupBy("passage_id", "words", "length", "items")
              .agg(F.collect_set(begin).alias("begins"))
              .groupBy("passage_id").agg(F.collect_list(F.struct("words", "length", "items", "begins")).alias("windows")))

    def start():
        def compute(batch):
            out = {"passage": [], "n_hit": [], "items": []}
            for passage, windows in zip(batch["passage"], batch["windows"]):
                words, items = passage.split(" "), set()
                edges = np.zeros(len(words) + 1, np.int64)
                for window in windows:
                    looked_for, length = window["words"].split(" "), window["length"]
                    begins = np.array([b for b in window["begins"] if words[b:b + length] == looked_for], np.int64)
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, begins + length, -1)
                    items.update(window["items"] if len(begins) else [])
                n_hit = int(np.count_nonzero(np.cumsum(edges)))
                if n_hit:
                    for name, value in zip(out, (passage, n_hit, sorted(items))):
                        out[name].append(value)
            return out
        return compute

    return map_columns(passages.join(places, "passage_id").select("passage", "windows"), start,
                       "passage string, n_hit long, items array<long>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Per document: its keys doc and text_key, doc_id, n_words, n_hit (words inside a passage of an item) and the items' ids.

    A passage is ``window`` consecutive words of an item, or a whole item that
    has fewer. Items without words match nothing; ids that repeat count once,
    and passages of an item without an id count as hit but name no item. A null
    text has no words. One row is returned for every row of ``docs``.
    """
    windows = stage(item_windows(items.select(F.col("item_id").cast("long"), "text"), window), "item-windows")
    lengths = windows.select("size", "length").distinct().collect()  # at most one row for each length
    sizes = sorted({row["size"] for row in lengths})
    shortest = min((row["length"] for row in lengths), default=1)
    read = stage(find_passages(docs, bitmap(windows), sizes, shortest)
                 .withColumn("row", F.monotonically_increasing_id()), "passages")
    passages = read.select("row", F.explode("passages").alias("passage"))
    distinct = stage(passages.groupBy("passage").agg(F.count("*").alias("n"))
                     .withColumn("passage_id", F.monotonically_increasing_id()), "distinct-passages")
    seen = stage(passage_shingles(distinct, sizes), "passage-shingles")
    matches = match_passages(distinct, seen, rarest_shingles(windows, seen))
    hits = (passages.join(matches, "passage").groupBy("row")
            .agg(F.sum("n_hit").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return read.join(hits, "row", "left").select(
        "doc", "text_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def is_contaminated(least_percent: int = 5):
    """Whether at least so many percent of a document's words are from items."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated, with all their columns; different texts under one id are judged apart."""
    keys = ["doc", "text_key"]
    found = find_contamination(docs, items, window).where(is_contaminated()).select(*keys).distinct()
    return (docs.select(document_key().alias("doc"), text_key().alias("text_key"), F.struct("*").alias("record"))
            .join(found, keys, "left_anti").select("record.*"))
