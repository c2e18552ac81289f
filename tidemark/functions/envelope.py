"""Parsing landed messages into change envelopes and classifying them.

A message value is JSON. Some connectors wrap the envelope as
``{"schema": ..., "payload": ENVELOPE}``; a top-level ``payload`` object
replaces the value. The envelope carries ``op``, ``source`` (with ``db``,
``table``, ``ts_ms`` and ``seq``, the position), ``before`` and ``after``.
Schema-change records carry ``ddl`` and ``tableChanges`` and no ``op``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.variant import field, is_integer, is_object, present

#: Record classes, in the order they are tested; the first that matches wins.
RECORD_CLASSES = ("tombstone", "malformed", "non_struct", "schema_change", "incomplete", "change")


def parse_value(msg_value: Column) -> Column:
    """The message value as VARIANT; NULL for SQL NULL and for text that is not JSON."""
    return F.try_parse_json(msg_value)


def unwrap_payload(v: Column) -> Column:
    """The envelope: a top-level ``payload`` object if there is one, else the value."""
    payload = field(v, "payload")
    return F.when(is_object(payload), payload).otherwise(v)


def record_class(msg_value: Column, v: Column, env: Column) -> Column:
    """Class of one record (see RECORD_CLASSES) from its text, parsed value and envelope."""
    op = field(env, "op")
    source = field(env, "source")
    return (
        F.when(msg_value.isNull(), F.lit("tombstone"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~is_object(v), F.lit("non_struct"))
        .when(field(env, "ddl").isNotNull() & op.isNull(), F.lit("schema_change"))
        .when(~present(op) | ~present(source), F.lit("incomplete"))
        .otherwise(F.lit("change"))
    )


def position(env: Column) -> Column:
    """``source.seq`` when it is a JSON integer, else NULL."""
    seq = field(env, "source", "seq")
    return F.when(is_integer(seq), field(env, "source", "seq", type_="bigint"))


def envelope_columns(env: Column) -> dict[str, Column]:
    """The change-frame columns of an envelope, as named expressions; an image may still be a JSON null."""
    ts_ms = field(env, "source", "ts_ms")
    return {
        "seq": position(env),
        "db": field(env, "source", "db", type_="string"),
        "tbl": field(env, "source", "table", type_="string"),
        "op": field(env, "op", type_="string"),
        "ts_ms": F.when(is_integer(ts_ms), field(env, "source", "ts_ms", type_="bigint")),
        "before": field(env, "before"),
        "after": field(env, "after"),
    }
