"""Typed decoding of image fields from their wire forms, as staged projections.

Each decoder turns a column holding one field's VARIANT value into a typed
value and an ``ok`` flag (whether a present value converted). A value that
does not convert is never guessed at: ``1.7`` is not the integer 1 and
``"abc"`` is not NULL-without-error.

Decoders are written as *stages*: a list of ``{column: expression}`` steps
whose expressions refer to earlier steps by column name, then the final
value and ok expressions. Computing each step in its own projection keeps
expressions small; nesting them would copy shared sub-expressions (the
base64 decode, the JSON type lookup) into every use.

Wire forms (the ``wire_encoding`` of a declared column):

=============== ===========================================================
number          JSON integer (integer types) or JSON number (decimals)
text            JSON string, kept unchanged
json_text       JSON string holding JSON, kept unchanged
boolean         JSON true or false
epoch_days      JSON integer, days since 1970-01-01
epoch_millis    JSON integer, epoch milliseconds read as a zoneless wall clock
epoch_micros    JSON integer, epoch microseconds read as a zoneless wall clock
time_micros     JSON integer, microseconds of a time, which may be negative or over a day
iso_zoned       ISO-8601 string with its zone
base64_unscaled base64 of big-endian two's-complement unscaled decimal bytes
decimal_string  decimal text with at most ``scale`` places
base64          base64 text decoded to bytes
=============== ===========================================================
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = re.compile(r"^DECIMAL\((\d+),\s*(\d+)\)$", re.IGNORECASE)
_EPOCH_NTZ = _dt.datetime(1970, 1, 1)
# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the range of Spark timestamps.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999
# Days since the epoch of 0001-01-01 and 9999-12-31.
_MIN_DAY = -719162
_MAX_DAY = 2932896
_NEGATIVE_HEX = ("8", "9", "A", "B", "C", "D", "E", "F")


@dataclass
class Decoder:
    """Staged decoding of one field: ``steps`` then ``value`` and ``ok``."""

    steps: list[dict[str, Column]] = dc_field(default_factory=list)
    value: Column | None = None
    ok: Column | None = None


def decimal_parts(spark_type: str) -> tuple[int, int] | None:
    m = _DECIMAL.match(spark_type.strip())
    return (int(m.group(1)), int(m.group(2))) if m else None


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds read as a zoneless wall clock (independent of the session zone)."""
    return F.timestamp_add("MILLISECOND", ms, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def _type_is(t: Column, name: str) -> Column:
    return F.coalesce(t == F.lit(name), F.lit(False))


def _number(raw: str, t: str, spark_type: str) -> Decoder:
    st = spark_type.strip().upper()
    dec = decimal_parts(st)
    tc = F.col(t)
    if dec is not None:
        p, s = dec
        scale = (F.when(tc == "BIGINT", F.lit(0))
                 .when(tc.startswith("DECIMAL("), F.regexp_extract(tc, r"^DECIMAL\(\d+,(\d+)\)$", 1).cast("int")))
        value = F.try_variant_get(F.col(raw), "$", f"decimal({p},{s})")
        return Decoder(value=value, ok=F.coalesce(scale <= F.lit(s), F.lit(False)))
    if st in ("BIGINT", "INT", "INTEGER", "SMALLINT", "TINYINT"):
        target = {"INTEGER": "int"}.get(st, st.lower())
        return Decoder(value=F.try_variant_get(F.col(raw), "$", target), ok=_type_is(tc, "BIGINT"))
    if st in ("DOUBLE", "FLOAT"):
        num = tc.isin("BIGINT", "DOUBLE") | tc.startswith("DECIMAL(")
        return Decoder(value=F.try_variant_get(F.col(raw), "$", st.lower()), ok=F.coalesce(num, F.lit(False)))
    raise ValueError(f"number wire form cannot give {spark_type}")


def _simple(raw: str, t: str, json_name: str, target: str) -> Decoder:
    return Decoder(value=F.try_variant_get(F.col(raw), "$", target), ok=_type_is(F.col(t), json_name))


def _epoch_days(raw: str, t: str, tmp: str) -> Decoder:
    days = f"{tmp}_days"
    steps = [{days: F.try_variant_get(F.col(raw), "$", "int")}]
    ok = _type_is(F.col(t), "BIGINT") & F.coalesce(F.col(days).between(_MIN_DAY, _MAX_DAY), F.lit(False))
    return Decoder(steps, F.when(ok, F.date_from_unix_date(F.col(days))), ok)


def _epoch_millis(raw: str, t: str, tmp: str) -> Decoder:
    ms = f"{tmp}_ms"
    steps = [{ms: F.try_variant_get(F.col(raw), "$", "bigint")}]
    ok = _type_is(F.col(t), "BIGINT") & F.coalesce(F.col(ms).between(_MIN_MS, _MAX_MS), F.lit(False))
    return Decoder(steps, F.when(ok, epoch_millis_to_ntz(F.col(ms))), ok)


def _epoch_micros(raw: str, t: str, tmp: str) -> Decoder:
    us = f"{tmp}_us"
    steps = [{us: F.try_variant_get(F.col(raw), "$", "bigint")}]
    ok = _type_is(F.col(t), "BIGINT") & F.coalesce(
        F.col(us).between(1000 * _MIN_MS, 1000 * _MAX_MS + 999), F.lit(False))
    local = F.timestamp_add("MICROSECOND", F.col(us), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    return Decoder(steps, F.when(ok, local), ok)


def _time_micros(raw: str, t: str, tmp: str) -> Decoder:
    seconds = f"{tmp}_seconds"
    micros = F.try_variant_get(F.col(raw), "$", "bigint").cast("decimal(19,0)")
    steps = [{seconds: (micros * F.lit("0.000001").cast("decimal(6,6)")).try_cast("decimal(18,6)")}]
    zero = F.lit(0)
    return Decoder(steps, F.make_dt_interval(zero, zero, zero, F.col(seconds)), _type_is(F.col(t), "BIGINT"))


def _iso_zoned(raw: str, t: str) -> Decoder:
    text = F.try_variant_get(F.col(raw), "$", "string")
    zoned = F.coalesce(text.rlike(r":[0-9]{2}(\.[0-9]+)? ?([Zz]|[+-][0-9]{2}:?[0-9]{2})\z"), F.lit(False))
    return Decoder(value=F.try_to_timestamp(text), ok=_type_is(F.col(t), "STRING") & zoned)


def signed_hex_steps(hex_col: str, tmp: str) -> tuple[list[dict[str, Column]], str]:
    """Steps turning big-endian two's-complement hex digits into signed decimal text.

    Up to 8 bytes convert directly: the digits are sign-extended to 16 and read
    as a signed 64-bit value (``conv`` to base -10). Longer inputs, up to 16
    bytes beside pure sign extension, are put together from 32-bit parts in
    decimal arithmetic. Returns the steps and the name of the column holding the
    text (NULL when invalid or above 38 digits).
    """
    h = F.col(hex_col)
    n, fill, tail, text = f"{tmp}_n", f"{tmp}_fill", f"{tmp}_tail", f"{tmp}_text"
    step1 = {n: F.length(h),
             fill: F.when(F.substring(h, 1, 1).isin(*_NEGATIVE_HEX), F.lit("F")).otherwise(F.lit("0"))}
    head = F.when(F.col(n) > 32, F.substring(h, 1, F.col(n) - 32)).otherwise(F.lit(""))
    step2 = {tail: F.when(F.col(n) > 32, F.substring(h, F.col(n) - 31, 32)).otherwise(h),
             f"{tmp}_head_ok": head == F.repeat(F.col(fill), F.greatest(F.col(n) - 32, F.lit(0)))}
    padded = F.lpad(F.col(tail), 32, F.col(fill))
    tail_fill = F.when(F.substring(padded, 1, 1).isin(*_NEGATIVE_HEX), F.lit("F")).otherwise(F.lit("0"))
    valid = (F.col(n) > 0) & F.col(f"{tmp}_head_ok") & (tail_fill == F.col(fill))
    # A negative number is -(its inverted digits) - 1, which never leaves the range.
    negative, digits, size = F.col(fill) == "F", f"{tmp}_digits", f"{tmp}_size"
    step3 = {digits: F.when(valid & (F.col(n) > 16), F.when(
        negative, F.translate(padded, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(padded)),
        f"{tmp}_short": F.when(valid & (F.col(n) <= 16), F.conv(F.lpad(F.col(tail), 16, F.col(fill)), 16, -10))}
    total = F.lit(0).cast("decimal(38,0)")
    for place in range(4):
        part = F.conv(F.substring(F.col(digits), 8 * place + 1, 8), 16, 10).cast("decimal(10,0)")
        total = F.try_add(F.try_multiply(total, F.lit(2**32).cast("decimal(10,0)")), part).cast("decimal(38,0)")
    step4 = {size: F.when(F.col(digits).isNotNull(), F.try_add(total, F.when(negative, 1).otherwise(0).cast("decimal(1,0)")))}
    long = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), F.col(size).cast("string"))
    step5 = {text: F.coalesce(F.col(f"{tmp}_short"), long)}
    return [step1, step2, step3, step4, step5], text


def scaled_decimal_steps(digits_col: str, precision: int, scale: int, tmp: str) -> tuple[list[dict[str, Column]], Column]:
    """Steps giving an exact DECIMAL(precision, scale) from signed integer text (no floating point)."""
    d = F.col(digits_col)
    if scale == 0:
        return [], d.try_cast(f"decimal({precision},0)")
    unsigned, body = f"{tmp}_unsigned", f"{tmp}_body"
    step1 = {unsigned: F.regexp_replace(d, "^-", ""), f"{tmp}_sign": F.when(d.startswith("-"), "-").otherwise("")}
    # lpad also truncates, so pad only strings that are too short.
    step2 = {body: F.when(F.length(F.col(unsigned)) <= scale, F.lpad(F.col(unsigned), scale + 1, "0"))
             .otherwise(F.col(unsigned))}
    b = F.col(body)
    nb = F.length(b)
    text = F.concat(F.col(f"{tmp}_sign"), F.substring(b, 1, nb - scale), F.lit("."),
                    F.substring(b, nb - scale + 1, scale))
    return [step1, step2], text.try_cast(f"decimal({precision},{scale})")


def _base64_unscaled(raw: str, t: str, tmp: str, spark_type: str, scale: int | None) -> Decoder:
    dec = decimal_parts(spark_type)
    if dec is None:
        raise ValueError(f"base64_unscaled needs a DECIMAL type, not {spark_type}")
    p, s = dec
    if scale is not None and scale != s:
        raise ValueError(f"scale {scale} disagrees with {spark_type}")
    hexed = f"{tmp}_hex"
    steps = [{hexed: F.hex(F.try_to_binary(F.try_variant_get(F.col(raw), "$", "string"), F.lit("base64")))}]
    hex_steps, text = signed_hex_steps(hexed, tmp)
    dec_steps, value = scaled_decimal_steps(text, p, s, tmp)
    return Decoder(steps + hex_steps + dec_steps, value, _type_is(F.col(t), "STRING"))


def _decimal_string(raw: str, t: str, tmp: str, spark_type: str) -> Decoder:
    dec = decimal_parts(spark_type)
    if dec is None:
        raise ValueError(f"decimal_string needs a DECIMAL type, not {spark_type}")
    p, s = dec
    text = f"{tmp}_text"
    steps = [{text: F.try_variant_get(F.col(raw), "$", "string")}]
    places = "" if s == 0 else rf"(\.[0-9]{{1,{s}}})?"
    shaped = F.coalesce(F.col(text).rlike(rf"^-?[0-9]+{places}$"), F.lit(False))
    return Decoder(steps, F.col(text).try_cast(f"decimal({p},{s})"), _type_is(F.col(t), "STRING") & shaped)


def _base64(raw: str, t: str) -> Decoder:
    return Decoder(value=F.try_to_binary(F.try_variant_get(F.col(raw), "$", "string"), F.lit("base64")),
                   ok=_type_is(F.col(t), "STRING"))


def decoder(raw: str, t: str, tmp: str, spark_type: str, wire_encoding: str,
            scale: int | None = None) -> Decoder:
    """Staged decoder of the VARIANT in column ``raw`` whose JSON type name is in column ``t``.

    ``tmp`` prefixes the names of intermediate columns.
    """
    enc = wire_encoding.strip().lower()
    if enc == "number":
        return _number(raw, t, spark_type)
    if enc in ("text", "json_text"):
        return _simple(raw, t, "STRING", "string")
    if enc == "boolean":
        return _simple(raw, t, "BOOLEAN", "boolean")
    if enc == "epoch_days":
        return _epoch_days(raw, t, tmp)
    if enc == "epoch_millis":
        return _epoch_millis(raw, t, tmp)
    if enc == "epoch_micros":
        return _epoch_micros(raw, t, tmp)
    if enc == "time_micros":
        return _time_micros(raw, t, tmp)
    if enc == "iso_zoned":
        return _iso_zoned(raw, t)
    if enc == "base64_unscaled":
        return _base64_unscaled(raw, t, tmp, spark_type, scale)
    if enc == "decimal_string":
        return _decimal_string(raw, t, tmp, spark_type)
    if enc == "base64":
        return _base64(raw, t)
    raise ValueError(f"unknown wire encoding {wire_encoding!r}")
