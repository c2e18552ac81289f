"""Raw records: classification, decoding to the change frame, positions.

The change frame is the shape every later operator consumes::

    seq BIGINT   position of the event in its source (orders events, never ts_ms)
    db, tbl      source database and table (may be NULL)
    op           c, u, d, r, t or anything else the source emits
    ts_ms        source commit time in epoch milliseconds (may be NULL)
    before/after VARIANT images, NULL when absent or JSON null

plus the landing metadata of the record that carried it (topic, partition,
offset, msg_key, landed_at). The same event can land several times (a landing
loaded twice, or a re-send under a new offset); all copies share ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import envelope_columns, parse_value, record_class, unwrap_payload
from tidemark.functions.variant import null_if_json_null

RECORD_ID = ["topic", "kafka_partition", "log_offset"]
LANDING = ["topic", "kafka_partition", "log_offset", "msg_key", "landed_at"]


def parse_records(raw: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed value), ``_env`` (envelope) and ``record_class`` to raw records.

    The JSON is parsed exactly once per record; everything later reads the
    VARIANT, which keeps the exact digits of numbers. The parse (and the
    payload unwrap) are produced by a one-element generator: predicate
    pushdown cannot move a filter below a generator's output, whereas through
    a plain projection it would substitute the parse into every pushed-down
    filter term and parse each message dozens of times.
    """
    parsed = raw.select("*", F.inline(F.array(F.struct(parse_value(F.col("msg_value")).alias("_v")))))
    enveloped = parsed.select("*", F.inline(F.array(F.struct(unwrap_payload(F.col("_v")).alias("_env")))))
    return enveloped.withColumn(
        "record_class", record_class(F.col("msg_value"), F.col("_v"), F.col("_env")))


def classify_records(raw: DataFrame) -> DataFrame:
    """One row per distinct record id with its class (tombstone ... change).

    Exact repeats of a landed row share (topic, partition, offset) and count once.
    """
    distinct = raw.select(*RECORD_ID, "msg_value").dropDuplicates(RECORD_ID)
    return parse_records(distinct).select(*RECORD_ID, F.col("record_class").alias("class"))


def may_name(raw: DataFrame, tbl: str) -> DataFrame:
    """Records whose text can name the table; the others are no changes of it and need not be parsed.

    JSON holds a name as it is, unless one of its characters is escaped.
    """
    escape = "\\" if set(tbl) & set('"\\/\b\f\n\r\t') else "\\u"  # most characters have no escape but their number
    return raw.where(F.col("msg_value").contains(tbl) | F.col("msg_value").contains(escape))


def decode_envelope(raw: DataFrame, with_class: bool = False) -> DataFrame:
    """Change records as the change frame, one row per landed copy.

    Keeps records whose value is an object (after unwrapping ``payload``)
    with non-null ``op`` and ``source`` and an integer ``source.seq``.
    """
    records = parse_records(raw)
    cols = envelope_columns(F.col("_env"))
    images = {name: cols.pop(name) for name in ("before", "after")}
    # Made once by a generator of one row, and not again in each filter on them; images are copied only for rows that stay.
    out = records.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
    # An integer position lies in a source object, and an op in an object: only changes have both.
    out = out.where(F.col("op").isNotNull() & F.col("seq").isNotNull()).withColumns(images)
    return out.select(*LANDING, *(["record_class"] if with_class else []), *cols,
                      *[null_if_json_null(F.col(name)).alias(name) for name in images])


def distinct_positions(changes: DataFrame) -> DataFrame:
    """One row per position: the earliest-landed copy, with ``first_landed_at``.

    Copies of an event are identical apart from their landing metadata, so
    keeping the earliest-landed one loses nothing. ``row_number() = 1``
    lets Spark cut each map partition to one copy per position before the
    shuffle on ``seq`` (which spreads evenly: positions are unique per event).
    """
    order = [F.col("landed_at").asc(), F.col("topic").asc(), F.col("kafka_partition").asc(),
             F.col("log_offset").asc()]
    w = Window.partitionBy("seq").orderBy(*order)
    return (changes.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn")
            .withColumnRenamed("landed_at", "first_landed_at"))


def changes(raw: DataFrame) -> DataFrame:
    """Decoded changes, one row per position (the usual starting point)."""
    return distinct_positions(decode_envelope(raw))
