"""Helpers over Spark's VARIANT type for dynamic JSON images.

Change images have no declared schema, so they are parsed once into VARIANT,
which keeps every digit of a JSON number and the JSON type of each value.
A VARIANT cannot be compared with ``=``; compare ``to_json`` text or typed
values instead. JSON ``null`` is a VARIANT null, not SQL NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPLE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def path_of(*names: str) -> str:
    """A VARIANT path to a nested field, quoting names that need it."""
    parts = ["$"]
    for name in names:
        if _SIMPLE.match(name):
            parts.append("." + name)
        else:
            parts.append("['" + name.replace("'", "\\'") + "']")
    return "".join(parts)


def field(v: Column, *names: str, type_: str | None = None) -> Column:
    """A nested value of ``v``: SQL NULL when absent; cast to ``type_`` if given."""
    path = path_of(*names)
    if type_ is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_)


def is_object(v: Column) -> Column:
    """True when ``v`` is a JSON object (cheap: casts to an empty-ish struct)."""
    return F.try_variant_get(v, "$", "struct<`__tidemark_probe`: variant>").isNotNull()


def present(v: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def json_type(v: Column) -> Column:
    """The JSON type name Spark assigns: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID."""
    return F.schema_of_variant(v)


def is_integer(v: Column) -> Column:
    """True for a JSON integer that fits in 64 bits (not 1.0, 1.7 or "1")."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("BIGINT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("BOOLEAN"), F.lit(False))


def null_if_json_null(v: Column) -> Column:
    """Map JSON null to SQL NULL, keep any other value."""
    return F.when(present(v), v)


def as_json(v: Column) -> Column:
    """Canonical JSON text of a value (object keys sorted), NULL for absent."""
    return F.to_json(v)
