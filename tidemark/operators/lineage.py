"""Rows followed through changes of their key.

A row *stays* at a key from the change that brings it there until it is
deleted, moves away, its table is truncated or another row takes the key.
The position of that first change identifies the stay. An update that changes
the key links the stay that it ends to the one that it begins, so a row is a
chain of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import DEFAULT_HOT_ROWS, max_before_in_key, next_in_key
from tidemark.operators.state import key_json, keyed_entries
from tidemark.session import checkpoint_root

KEY = ["db", "tbl", "row_key"]
STEP_COLUMNS = [*KEY, "seq", "op", "moved"]


def key_steps(changes: DataFrame, keys) -> DataFrame:
    """What each change does to a key, without images: db, tbl, row_key, seq, op, moved.

    An update that changes the key gives a ``d`` at the old and a ``u`` at the new
    key, both ``moved``. Truncates have no row key. Landed copies count once.
    ``keys`` is as in :func:`~tidemark.operators.state.keyed_entries`.
    """
    key_of = keys if callable(keys) else (lambda image: key_json(image, keys))
    moved = F.coalesce((F.col("op") == "u") & (key_of(F.col("before")) != key_of(F.col("after"))), F.lit(False))
    entries = keyed_entries(changes.withColumn("moved", moved), keys, carry=["moved"], with_truncates=True)
    return (entries.withColumn("row_key", F.when(F.col("op") != "t", F.col("row_key"))).select(*STEP_COLUMNS)
            .dropDuplicates([*KEY, "seq"]))


def follow_rows(steps: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """All stays: db, tbl, row_key, stay, first, moves, live.

    ``first`` is the first stay of the same row, ``moves`` the number of key
    changes since then, and ``live`` says that the row is there now. Inserts and
    arriving rows begin a stay, and so does an ``r`` or ``u`` that finds no row.
    """
    checkpoint_root(steps.sparkSession)
    steps = steps.select(*STEP_COLUMNS).checkpoint()
    truncates = steps.where("op = 't'").groupBy("db", "tbl").agg(F.collect_set("seq").alias("cuts"))
    keyed = steps.where(F.col("row_key").isNotNull()).withColumn("down", -F.col("seq"))
    keyed = next_in_key(keyed, KEY, "down", "previous", hot_rows, also="op").join(truncates, ["db", "tbl"], "left")

    def truncated(since, until=None):
        between = F.exists("cuts", lambda cut: (cut > since) & (F.lit(True) if until is None else cut < until))
        return F.coalesce(between, F.lit(False))

    occupied = F.coalesce(F.col("previous.op") != "d", F.lit(False)) & ~truncated(-F.col("previous.down"), F.col("seq"))
    begins = (F.col("op") != "d") & ((F.col("op") == "c") | F.col("moved") | ~F.col("occupied"))
    keyed = (keyed.withColumn("occupied", occupied).withColumn("begun", F.when(begins, F.col("seq")))
             .withColumn("emptied", truncated(F.col("seq"))).drop("previous", "down", "cuts"))
    keyed = max_before_in_key(keyed, KEY, "seq", "begun", "earlier", hot_rows).checkpoint()

    left = keyed.where("op = 'd' and moved and occupied")
    chains = _first_stays(left.select(F.col("seq").alias("stay"), F.col("earlier").alias("came_from")))
    last = keyed.groupBy(*KEY).agg(F.max(F.struct("seq", "op", "emptied", F.coalesce("begun", "earlier").alias("stay"))).alias("last"))
    there = last.where("last.op != 'd' and not last.emptied").select("last.stay", F.lit(True).alias("live"))
    stays = keyed.where(F.col("begun").isNotNull()).select(*KEY, F.col("begun").alias("stay"))
    return (stays.join(chains, "stay", "left").join(there, "stay", "left")
            .select(*KEY, "stay", F.coalesce("first", "stay").alias("first"),
                    F.coalesce("moves", F.lit(0).cast("long")).alias("moves"), F.coalesce("live", F.lit(False)).alias("live")))


def _first_stays(links: DataFrame) -> DataFrame:
    """stay, first, moves for each link (stay, came_from).

    Every round doubles the distance looked back, so a row that moved n times
    takes log2(n) rounds. Stays whose first one is known are not joined again.
    """
    linked = links.select(F.col("stay").alias("came_from"), F.lit(False).alias("done"))
    paths = links.join(linked, "came_from", "left").select(
        "stay", F.col("came_from").alias("first"), F.lit(1).cast("long").alias("moves"),
        F.coalesce("done", F.lit(True)).alias("done")).checkpoint()
    while not paths.where("not done").isEmpty():
        earlier = paths.select(F.col("stay").alias("first"), F.col("first").alias("before"), F.col("moves").alias("more"),
                               F.col("done").alias("ended"))
        further = paths.where("not done").join(earlier, "first").select(
            "stay", F.col("before").alias("first"), (F.col("moves") + F.col("more")).alias("moves"), F.col("ended").alias("done"))
        paths = paths.where("done").unionByName(further).checkpoint()
    return paths.drop("done")
