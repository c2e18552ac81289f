"""Declared image schemas and typed decoding of change images.

A declared schema is a small table, one row per captured column::

    db, tbl, column_name, spark_type, ordinal, key_ordinal, wire_encoding,
    decimal_scale, source_tz

It is configuration (tens of rows), so it is read once on the driver to
generate column expressions; the decoding itself runs on the executors as
plain Spark expressions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.decode import decoder
from tidemark.functions.variant import field, present

#: A declared schema with more columns than this is not configuration.
MAX_DECLARED_COLUMNS = 100_000


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    spark_type: str
    ordinal: int
    key_ordinal: int | None
    wire_encoding: str
    decimal_scale: int | None
    source_tz: str | None


@dataclass(frozen=True)
class TableSpec:
    db: str
    tbl: str
    columns: tuple[ColumnSpec, ...]

    @property
    def keys(self) -> list[str]:
        keyed = sorted((c for c in self.columns if c.key_ordinal is not None), key=lambda c: c.key_ordinal)
        return [c.name for c in keyed]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def load_specs(image_columns: DataFrame) -> dict[tuple[str, str], TableSpec]:
    """Read the declared schemas (deduplicated by table and column) into TableSpecs."""
    rows = (image_columns.dropDuplicates(["db", "tbl", "column_name"])
            .limit(MAX_DECLARED_COLUMNS + 1).collect())
    if len(rows) > MAX_DECLARED_COLUMNS:
        raise ValueError("image_columns is too large to be a declared schema")
    tables: dict[tuple[str, str], list[ColumnSpec]] = {}
    for r in rows:
        tables.setdefault((r["db"], r["tbl"]), []).append(ColumnSpec(
            r["column_name"], r["spark_type"], int(r["ordinal"]),
            None if r["key_ordinal"] is None else int(r["key_ordinal"]),
            r["wire_encoding"],
            None if r["decimal_scale"] is None else int(r["decimal_scale"]),
            r["source_tz"]))
    return {k: TableSpec(k[0], k[1], tuple(sorted(v, key=lambda c: c.ordinal))) for k, v in tables.items()}


def spark_type_ddl(spark_type: str) -> str:
    return spark_type.strip()


def image_of(op: Column | None = None) -> Column:
    """The image that describes the row: ``before`` for deletes, ``after`` otherwise."""
    op = F.col("op") if op is None else op
    return F.when(op == "d", F.col("before")).otherwise(F.col("after"))


def _decode_stages(df: DataFrame, plan: list[tuple[ColumnSpec, Column]]) -> tuple[DataFrame, list[Column], list[Column]]:
    """Run staged decoders for (column spec, field of an image) pairs; the typed values, and whether each present one failed."""
    df = df.select("*", *[raw.alias(f"_r{i}") for i, (_, raw) in enumerate(plan)])
    df = df.select("*", *[F.schema_of_variant(F.col(f"_r{i}")).alias(f"_t{i}") for i in range(len(plan))],
                   *[present(F.col(f"_r{i}")).alias(f"_p{i}") for i in range(len(plan))])
    decs = [decoder(f"_r{i}", f"_t{i}", f"_x{i}", c.spark_type, c.wire_encoding, c.decimal_scale)
            for i, (c, _) in enumerate(plan)]
    depth = max((len(d.steps) for d in decs), default=0)
    for k in range(depth):
        stage = {n: e for d in decs if k < len(d.steps) for n, e in d.steps[k].items()}
        df = df.select("*", *[e.alias(n) for n, e in stage.items()])
    typed = [F.when(F.col(f"_p{i}") & d.ok, d.value).cast(spark_type_ddl(c.spark_type)).alias(f"_v{i}_typed")
             for i, ((c, _), d) in enumerate(zip(plan, decs))]
    # A present value without a typed one has failed, at whatever step.
    return (df.select("*", *typed), [F.col(f"_v{i}_typed") for i in range(len(plan))],
            [F.col(f"_p{i}") & F.col(f"_v{i}_typed").isNull() for i in range(len(plan))])


def _failed_names(failed: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in failed])).cast("array<string>")


def _made_once(df: DataFrame, given: list[str], made: list[Column]) -> DataFrame:
    """The given columns and the made ones, from a generator of one row: no filter on these moves below it and repeats the decoding."""
    kept = [F.col(f"`{name}`") for name in given]
    return df.select(*kept, F.inline(F.array(F.struct(*made)))) if made else df.select(*kept)


def decode_images(changes: DataFrame, spec: TableSpec, image: Column | None = None,
                  with_errors: bool = True, names: list[str] | None = None) -> DataFrame:
    """Add one typed column per declared column (and ``decode_errors``) decoded from an image.

    An absent field or JSON null gives NULL and no failure; a present value
    that does not convert gives NULL and its name in ``decode_errors``
    (declared order). ``names`` limits the columns decoded.
    """
    img = image_of() if image is None else image
    cols = [c for c in spec.columns if names is None or c.name in names]
    staged, typed, failed = _decode_stages(changes.withColumn("_img", img), [(c, field(F.col("_img"), c.name)) for c in cols])
    made = [value.alias(c.name) for c, value in zip(cols, typed)]
    if with_errors:
        made.append(_failed_names([(c.name, fails) for c, fails in zip(cols, failed)]).alias("decode_errors"))
    return _made_once(staged, [name for name in changes.columns if name != "_img"], made)


def with_errors_by_table(changes: DataFrame, specs: dict[tuple[str, str], TableSpec],
                         image: Column | None = None, out: str = "decode_errors") -> DataFrame:
    """Add ``out`` for a mixed feed: names of failed fields of each row's declared table.

    One pass over all tables. A row belongs to one table, so columns of
    different tables that are decoded alike share a decoder. Rows of undeclared
    tables get an empty array.
    """
    img = image_of() if image is None else image
    tables, shared = sorted(specs.items()), {}
    for number, (_, spec) in enumerate(tables):
        alike = Counter()
        for c in spec.columns:
            kind = (c.spark_type, c.wire_encoding, c.decimal_scale)
            shared.setdefault((kind, alike[kind]), {})[number] = c
            alike[kind] += 1
    table, plan = F.lit(None).cast("int"), []
    for number, ((db, tbl), _) in enumerate(tables):
        table = F.when((F.col("db") == db) & (F.col("tbl") == tbl), F.lit(number)).otherwise(table)
    for columns in shared.values():
        raw = F.lit(None).cast("variant")
        for number, c in columns.items():
            raw = F.when(F.col("_table") == number, field(F.col("_img"), c.name)).otherwise(raw)
        plan.append((next(iter(columns.values())), raw))
    staged, _, failed = _decode_stages(changes.withColumn("_img", img).withColumn("_table", table), plan)
    names = F.array().cast("array<string>")
    for number, (_, spec) in enumerate(tables):
        own = {columns[number]: fails for columns, fails in zip(shared.values(), failed) if number in columns}
        names = F.when(F.col("_table") == number, _failed_names([(c.name, own[c]) for c in spec.columns])).otherwise(names)
    return _made_once(staged, changes.columns, [names.alias(out)])


def null_key_by_table(specs: dict[tuple[str, str], TableSpec], image: Column | None = None) -> Column:
    """True when any key field of a declared table's image is absent or JSON null."""
    img = image_of() if image is None else image
    expr = None
    for (db, tbl), spec in sorted(specs.items()):
        cond = (F.col("db") == db) & (F.col("tbl") == tbl)
        missing = F.lit(False)
        for k in spec.keys:
            missing = missing | ~present(field(img, k))
        expr = F.when(cond, missing) if expr is None else expr.when(cond, missing)
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)
