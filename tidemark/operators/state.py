"""Tables built from changes: current state, merges, histories, net changes.

Rules shared by every state operator:

* A row is identified by its key fields, read from ``after`` (``before`` for
  ``d``). Keys are compared as JSON values and rendered as JSON text,
  ``{"id":5}`` or ``{"sku":"A","warehouse":"B"}``.
* Per key, the change with the highest position wins; a row is live unless
  its winning change is a delete. Deletes therefore stay as markers until
  they are purged below a position every consumer has passed.
* An update whose ``before`` key differs from its ``after`` key moves the
  row: it is also a delete of the ``before`` key at the same position.
* A truncate (``t``, no images) removes every row of its table with a lower
  position; later changes count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.variant import field
from tidemark.session import checkpoint_root

TIE_BREAK = ["landed_at", "topic", "kafka_partition", "log_offset"]


def key_json(image: Column, keys: list[str]) -> Column:
    """JSON text of the key fields of an image; NULL if any is absent or JSON null."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & field(image, k, type_="string").isNotNull()  # as text, a JSON null is NULL
    return F.when(complete, F.to_json(F.struct(*[field(image, k).alias(k) for k in keys])))


def keyed_entries(changes: DataFrame, keys, carry: list[str] | None = None,
                  with_truncates: bool = False) -> DataFrame:
    """One entry per (row key, position): the change itself plus implied deletes.

    ``keys`` is a list of key field names, or a function from an image column
    to its row-key JSON (to key several tables in one pass).

    Output: db, tbl, row_key, seq, op, image (the after image, NULL for
    deletes), implied (true for the delete half of a key-moving update) and
    the ``carry`` columns. Changes without a complete key give no entry;
    truncates give none either, unless ``with_truncates``, which keeps them
    as entries with a NULL row key and op ``t``.
    """
    carry = [c for c in (carry or []) if c in changes.columns]
    key_of = keys if callable(keys) else (lambda img: key_json(img, keys))
    # Made once by a generator of one row, and not again in each place that uses them.
    changes = changes.select("*", F.inline(F.array(F.struct(
        key_of(F.col("before")).alias("_before_key"), key_of(F.col("after")).alias("_after_key")))))
    before_key, after_key = F.col("_before_key"), F.col("_after_key")
    main_key = F.when(F.col("op") == "d", before_key).otherwise(after_key)
    moved = (F.col("op") == "u") & before_key.isNotNull() & ~before_key.eqNullSafe(after_key)
    entry = "struct<row_key:string,op:string,image:variant,implied:boolean>"
    main = F.struct(main_key.alias("row_key"), F.col("op").alias("op"),
                    F.when(F.col("op") != "d", F.col("after")).alias("image"),
                    F.lit(False).alias("implied"))
    implied = F.when(moved, F.struct(before_key.alias("row_key"), F.lit("d").alias("op"),
                                     F.lit(None).cast("variant").alias("image"),
                                     F.lit(True).alias("implied")))
    source = changes if with_truncates else changes.where(F.col("op") != "t")
    exploded = source.select("db", "tbl", "seq", *carry,
                             F.explode(F.array(main.cast(entry), implied.cast(entry))).alias("_e"))
    keep = F.col("_e.row_key").isNotNull()
    if with_truncates:
        keep = keep | (F.col("_e.op") == "t")
    return (exploded.where(F.col("_e").isNotNull() & keep)
            .select("db", "tbl", F.col("_e.row_key").alias("row_key"), "seq",
                    F.col("_e.op").alias("op"), F.col("_e.image").alias("image"),
                    F.col("_e.implied").alias("implied"), *carry))


def truncations(changes: DataFrame) -> DataFrame:
    """Per table, the highest truncate position (db, tbl, trunc_seq)."""
    return (changes.where(F.col("op") == "t").groupBy("db", "tbl")
            .agg(F.max("seq").alias("trunc_seq")))


def latest_per_key(entries: DataFrame, key_cols: list[str], order: str = "seq") -> DataFrame:
    """Top-1 entry per key by highest position.

    Written as ``row_number() = 1`` so Spark inserts a partial
    WindowGroupLimit before the shuffle: each map task keeps one entry per key,
    which also tames a hot key (at most one row per map task crosses the shuffle).
    """
    tie = [F.col(c).asc() for c in TIE_BREAK if c in entries.columns]
    w = Window.partitionBy(*key_cols).orderBy(F.col(order).desc(), *tie)
    return entries.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def apply_truncations(state: DataFrame, truncs: DataFrame) -> DataFrame:
    """Drop rows whose position is below their table's last truncate.

    ``truncs`` has one row per table that was ever truncated, so it is tiny;
    adaptive execution broadcasts it at run time when it is small.
    """
    joined = state.join(truncs, on=["db", "tbl"], how="left")
    keep = F.col("trunc_seq").isNull() | (F.col("seq") > F.col("trunc_seq"))
    return joined.where(keep).drop("trunc_seq")


def latest_state(changes: DataFrame, keys: list[str], as_of: int | Column | None = None,
                 keep_deletes: bool = False, carry: list[str] | None = None) -> DataFrame:
    """The table's contents now, or at an inclusive position ``as_of``.

    Picks the last entry per (db, tbl, row key) and only then drops deletes
    (unless ``keep_deletes``, which keeps them as markers). Truncates travel
    in the same pass as entries with a NULL row key, so the input is read
    once; the per-table truncate positions (one row per table) are then
    joined back. Output columns: db, tbl, row_key, seq, op, image, implied
    and ``carry``.
    """
    if as_of is not None:
        changes = changes.where(F.col("seq") <= as_of)
    carry = list(carry or []) + [c for c in TIE_BREAK if c in changes.columns]
    entries = keyed_entries(changes, keys, carry=carry, with_truncates=True)
    # The state (one row per key, far smaller than the log) is written to the
    # shared checkpoint folder, so that both uses below read it instead of
    # parsing the log twice, and every call sees the input as it is then.
    checkpoint_root(changes.sparkSession)
    top = latest_per_key(entries, ["db", "tbl", "row_key"]).checkpoint()
    truncs = top.groupBy("db", "tbl").agg(
        F.max(F.when(F.col("row_key").isNull(), F.col("seq"))).alias("trunc_seq"))
    joined = top.join(truncs, on=["db", "tbl"], how="left")
    keep = (F.when(F.col("row_key").isNull(), F.lit(False))
            .otherwise(F.col("trunc_seq").isNull() | (F.col("seq") > F.col("trunc_seq"))))
    state = joined.where(keep).drop("trunc_seq")
    if not keep_deletes:
        state = state.where(F.col("op") != "d")
    return state


def live_keys(changes: DataFrame, keys: list[str]) -> DataFrame:
    """(db, tbl, row_key) of the rows that exist now; no image is kept or written on the way."""
    entries = keyed_entries(changes, keys, with_truncates=True)
    checkpoint_root(changes.sparkSession)
    last = (entries.groupBy("db", "tbl", "row_key").agg(F.max(F.struct("seq", "op")).alias("last"))
            .select("db", "tbl", "row_key", "last.*").checkpoint())
    truncs = last.where("op = 't'").groupBy("db", "tbl").agg(F.max("seq").alias("trunc_seq"))
    return apply_truncations(last.where("row_key is not null and op != 'd'"), truncs).select("db", "tbl", "row_key")


def row_history(changes: DataFrame, keys: list[str], hot_rows: int | None = None) -> DataFrame:
    """Type-2 history: each r, c or u opens a version valid until the key's next change.

    Deletes (including the delete half of a key-moving update) and truncates of
    the table close a version; they and any other operation open none. ``changes`` must hold one row per position
    (:func:`~tidemark.operators.records.distinct_positions`). Output: db, tbl,
    row_key, valid_from, valid_to, is_current, op, image. Hot keys are split
    into position ranges (see ``skew``).
    """
    from tidemark.operators.skew import DEFAULT_HOT_ROWS, next_in_key

    entries = keyed_entries(changes, keys)
    nexted = next_in_key(entries, ["db", "tbl", "row_key"], "seq", "valid_to",
                         hot_rows=hot_rows or DEFAULT_HOT_ROWS)
    truncates = (changes.where(F.col("op") == "t").groupBy("db", "tbl")
                 .agg(F.collect_set("seq").alias("_truncates")))
    cut = F.array_min(F.filter("_truncates", lambda t: t > F.col("seq")))
    return (nexted.where(F.col("op").isin("r", "c", "u")).join(truncates, ["db", "tbl"], "left")
            .withColumn("valid_to", F.least("valid_to", cut))
            .select("db", "tbl", "row_key", F.col("seq").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "op", "image"))


def net_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse changes to at most one net change per key.

    first/last are the lowest/highest-position changes of the key. A key
    that did not exist before the range (first op c or r) and is gone after it
    vanishes; a leading ``r`` stays ``r`` (or becomes ``d`` if the key ends
    deleted). An update that moves a row creates its new key. Keys last changed
    before a truncate of their table end deleted. Output: db, tbl, row_key, net_op, first_seq, last_seq,
    before (first's before image), after (last's after image, NULL when deleted).
    """
    moved = ((F.col("op") == "u") & key_json(F.col("before"), keys).isNotNull()
             & ~key_json(F.col("before"), keys).eqNullSafe(key_json(F.col("after"), keys)))
    entries = keyed_entries(changes.withColumn("_before", F.col("before")).withColumn("_moved", moved), keys,
                            carry=["_before", "_moved"])
    created = F.col("_moved") & ~F.col("implied")
    entries = (entries.withColumn("op", F.when(created, F.lit("c")).otherwise(F.col("op")))
               .withColumn("_before", F.when(~created, F.col("_before"))))
    # The delete half of a key-moving update carries the update's before image.
    agg = entries.groupBy("db", "tbl", "row_key").agg(
        F.min_by(F.struct("op", "_before"), "seq").alias("_first"),
        F.max_by(F.struct("op", "image"), "seq").alias("_last"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    agg = agg.join(truncations(changes), ["db", "tbl"], "left")
    first_op, last_op = F.col("_first.op"), F.col("_last.op")
    existed = first_op.isin("u", "d")
    exists = (last_op != "d") & F.coalesce(F.col("last_seq") > F.col("trunc_seq"), F.lit(True))
    net = (F.when(first_op == "r", F.when(exists, F.lit("r")).otherwise(F.lit("d")))
           .when(~existed & exists, F.lit("c"))
           .when(existed & exists, F.lit("u"))
           .when(existed & ~exists, F.lit("d")))
    return (agg.withColumn("net_op", net).where(F.col("net_op").isNotNull())
            .select("db", "tbl", "row_key", "net_op", "first_seq", "last_seq",
                    F.col("_first._before").alias("before"),
                    F.when(exists, F.col("_last.image")).alias("after")))
