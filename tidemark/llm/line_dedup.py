"""Removal of lines that recur across documents.

Lines are known by a 128-bit hash of their trimmed, lower-cased text. Hashes
that occur in enough documents go into an index cut into shards: a minimal
perfect hash gives each of them a slot in plain arrays of fingerprints,
document counts and last holders. The documents' line hashes stream past the
shard they belong to and are looked up there; no table of lines is joined.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import perfect_hash
from tidemark.llm.common import document_key, map_columns, stage

SPACE = " \t\n\x0b\x0c\r"
#: Lines in one shard of the index, about 3 MB of arrays.
SHARD_LINES = 100_000
#: Each shard is given to so many tasks, so that a line found in a large part of
#: all documents is looked up by all of them together.
COPIES = 32

INDEX = "widths binary, bits binary, prints binary, counts binary, holders binary"


def _key(line: str, min_length: int) -> bytes | None:
    """Hash of a line's trimmed, lower-cased text; None for a line shorter than ``min_length``."""
    line = line.strip(SPACE)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_length else None


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc, line, print): both halves of the hash of each different line of a document."""

    def start():
        def compute(batch):
            owners, hashes = [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                own = {_key(line, min_length) for line in (text or "").split("\n")} - {None}
                owners += [doc] * len(own)
                hashes += own
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            return {"doc": owners, "line": halves[:, 0], "print": halves[:, 1]}
        return compute

    return map_columns(docs.select(document_key().alias("doc"), "text"), start, "doc long, line long, print long")


def build_index(frequent: DataFrame, shards: int) -> DataFrame:
    """One row of arrays for each shard of (line, print, n_docs, last_doc)."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        # Two lines that share the first half of their hash: the fingerprint
        # tells only one of them, so the rarer one would stay in its documents.
        rows = rows.sort_values(["n_docs", "print"], ascending=False).drop_duplicates("line")
        keys = rows["line"].to_numpy().view(np.uint64)
        widths, bits = perfect_hash.build(keys)
        order = np.argsort(perfect_hash.slots(widths, bits, keys))
        arrays = [widths, bits, *(rows[name].to_numpy()[order] for name in ("print", "n_docs", "last_doc"))]
        return pd.DataFrame([[int(rows["shard"].iloc[0]), *(array.tobytes() for array in arrays)]],
                            columns=["shard", "widths", "bits", "prints", "counts", "holders"])

    sharded = frequent.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(pack, f"shard int, {INDEX}")


def probe(hashes: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """(doc, line) for each line hash that the index holds with another document as last holder."""
    names = ["widths", "bits", "prints", "counts", "holders"]
    arrays = (index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
              .select("shard", "copy", *names, *[F.lit(None).cast("long").alias(n) for n in ("doc", "line", "print")]))
    asked = hashes.select(F.pmod("line", F.lit(shards)).cast("int").alias("shard"),
                          F.pmod(F.xxhash64("doc"), F.lit(COPIES)).cast("int").alias("copy"),
                          *[F.lit(None).cast("binary").alias(n) for n in names], "doc", "line", "print")
    # In each partition a shard's arrays come first, then the hashes to look up.
    together = (arrays.unionByName(asked).repartition("shard", "copy")
                .sortWithinPartitions("shard", "copy", F.col("widths").isNull()))

    def run(batches):
        shard, held = None, None
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            is_index = batch.column("widths").is_valid().to_numpy(zero_copy_only=False)
            edges = np.unique(np.concatenate([[0, len(numbers)], np.flatnonzero(np.diff(numbers)) + 1,
                                              np.flatnonzero(is_index), np.flatnonzero(is_index) + 1]))
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if is_index[begin]:
                    shard = numbers[begin]
                    held = [np.frombuffer(batch.column(n)[begin].as_py(), np.uint64 if n == "bits" else np.int64)
                            for n in names]
                    continue
                if shard != numbers[begin]:
                    continue  # no frequent line in this shard
                doc, line, fingerprint = (batch.column(n).slice(begin, end - begin).to_numpy()
                                          for n in ("doc", "line", "print"))
                widths, bits, prints, _, holders = held
                slot = perfect_hash.slots(widths, bits, line.view(np.uint64))
                drop = (slot >= 0) & (prints[slot] == fingerprint) & (holders[slot] != doc)
                yield pa.RecordBatch.from_pydict({"doc": doc[drop], "line": line[drop]})

    return together.mapInArrow(run, "doc long, line long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_length: int = 20) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    A line is compared without white space at its ends and with ASCII letters
    lower-cased; lines of fewer than ``min_length`` characters always stay. The
    document with the largest id that holds a shared line keeps it. Returns
    doc_id, text, n_lines (before) and n_dropped for every row; a null or empty
    text is one empty line. Rows that repeat an id count as further documents
    and keep or lose a line together; a missing id ranks below all others.
    """
    hashes = stage(line_hashes(docs, min_length), "line-hashes")
    frequent = stage(
        hashes.groupBy("line", "print").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs), "frequent-lines")
    shards = frequent.count() // SHARD_LINES + 1
    hits = probe(hashes, build_index(frequent, shards), shards)
    dropped = hits.groupBy("doc").agg(F.collect_set("line").alias("dropped"))

    def start():
        def compute(batch):
            texts, before, gone = [], [], []
            for text, dropped in zip(batch["text"], batch["dropped"]):
                lines = (text or "").split("\n")
                before.append(len(lines))
                if dropped:
                    dropped = set(dropped)
                    keys = [_key(line, min_length) for line in lines]
                    lines = [line for line, key in zip(lines, keys)
                             if key is None or int.from_bytes(key[:8], "little", signed=True) not in dropped]
                gone.append(before[-1] - len(lines))
                texts.append("\n".join(lines))
            return {"doc_id": batch["doc_id"], "text": texts, "n_lines": before, "n_dropped": gone}
        return compute

    whole = docs.select(document_key().alias("doc"), F.col("doc_id").cast("long"), "text")
    return map_columns(whole.join(dropped.hint("shuffle_hash"), "doc", "left").select("doc_id", "text", "dropped"),
                       start, "doc_id long, text string, n_lines long, n_dropped long")
