"""Schema-change records, numbered schema versions and as-of version lookup.

DDL text is never parsed: versions come from the structured column lists a
connector attaches to each schema-change record
(``tableChanges[].table.columns[]`` with ``name``, ``typeName``, ``position``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.variant import field
from tidemark.operators.records import parse_records
from tidemark.operators.skew import join_small

_COLUMNS = "array<struct<name:string,typeName:string,position:int>>"
_TABLE_CHANGES = "array<variant>"


def _sorted_columns(cols):
    ordered = F.array_sort(cols, lambda a, b: F.when(a["position"] < b["position"], -1)
                           .when(a["position"] > b["position"], 1).otherwise(0))
    return F.transform(ordered, lambda c: F.struct(c["name"].alias("name"), c["typeName"].alias("type")))


def _names(cols):
    return F.transform(F.coalesce(cols, F.array()), lambda x: x["name"])


def schema_records(raw: DataFrame) -> DataFrame:
    """Schema-change records (a ``ddl`` field and no ``op``), one row per landed copy.

    Output: seq, database_name, db (the same, else ``source.db``), tbl (``source.table``),
    ddl, table_changes (VARIANT array, NULL if absent or not an array), landed_at.
    """
    recs = parse_records(raw).where(F.col("record_class") == "schema_change")
    env = F.col("_env")
    seq = field(env, "source", "seq")
    return recs.select(
        F.when(F.schema_of_variant(seq) == "BIGINT", F.try_variant_get(seq, "$", "bigint")).alias("seq"),
        field(env, "databaseName", type_="string").alias("database_name"),
        F.coalesce(field(env, "databaseName", type_="string"), field(env, "source", "db", type_="string")).alias("db"),
        field(env, "source", "table", type_="string").alias("tbl"),
        field(env, "ddl", type_="string").alias("ddl"),
        F.try_variant_get(env, "$.tableChanges", _TABLE_CHANGES).alias("table_changes"),
        "landed_at", "topic", "kafka_partition", "log_offset")


def schema_changes(raw: DataFrame) -> DataFrame:
    """One row per schema-change position: db, tbl, seq, ddl, columns, usable.

    ``columns`` is the first table change's column list in position order, as
    (name, type); NULL with ``usable`` false when there is no such list.
    """
    recs = schema_records(raw).where(F.col("seq").isNotNull())
    w = Window.partitionBy("seq").orderBy("landed_at", "topic", "kafka_partition", "log_offset")
    first = recs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    cols = F.try_variant_get(F.try_element_at(F.col("table_changes"), F.lit(1)), "$.table.columns", _COLUMNS)
    usable = cols.isNotNull() & (F.size(cols) > 0)
    return first.select("seq", F.col("database_name").alias("db"), "tbl", "ddl",
                        F.when(usable, _sorted_columns(cols)).alias("columns"),
                        F.coalesce(usable, F.lit(False)).alias("usable"))


def schema_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered schema versions per table, and the schema records that were skipped.

    Each usable record gives one version per table change. Versions are
    numbered by position; ``valid_to`` is the next version's position. Column
    differences against the previous version: added, dropped, retyped (sorted).
    """
    recs = schema_records(raw).where(F.col("seq").isNotNull())
    w1 = Window.partitionBy("seq").orderBy("landed_at", "topic", "kafka_partition", "log_offset")
    first = recs.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") == 1).drop("_rn")
    usable = F.col("table_changes").isNotNull() & (F.size("table_changes") > 0)
    skipped = first.where(~F.coalesce(usable, F.lit(False))).select("seq", "db", "tbl", "ddl")
    per_change = (first.where(usable)
                  .select("seq", "db", "tbl", "ddl", F.explode("table_changes").alias("_tc"))
                  .select("seq", "db", "tbl", "ddl",
                          _sorted_columns(F.try_variant_get(F.col("_tc"), "$.table.columns", _COLUMNS))
                          .alias("columns")))
    w = Window.partitionBy("db", "tbl").orderBy("seq")
    prev = F.lag("columns").over(w)
    numbered = per_change.select(
        "db", "tbl", F.row_number().over(w).cast("int").alias("version"),
        F.col("seq").alias("valid_from"), F.lead("seq").over(w).alias("valid_to"), "ddl",
        "columns", prev.alias("_prev"))
    cur_names, prev_names = _names(F.col("columns")), _names(F.col("_prev"))
    retyped = F.transform(
        F.filter(F.coalesce(F.col("columns"), F.array()), lambda c: F.exists(
            F.coalesce(F.col("_prev"), F.array()),
            lambda p: (p["name"] == c["name"]) & ~p["type"].eqNullSafe(c["type"]))),
        lambda c: c["name"])
    first_version = F.col("version") == 1
    empty = F.array().cast("array<string>")
    history = numbered.select(
        "db", "tbl", "version", "valid_from", "valid_to", "ddl", "columns",
        F.when(first_version, empty).otherwise(F.array_sort(F.array_except(cur_names, prev_names))).alias("added"),
        F.when(first_version, empty).otherwise(F.array_sort(F.array_except(prev_names, cur_names))).alias("dropped"),
        F.when(first_version, empty).otherwise(F.array_sort(F.array_distinct(retyped))).alias("retyped"))
    return history, skipped


def _join_versions(changes: DataFrame, versions: DataFrame, value: Column, name: str) -> DataFrame:
    """Give each change its table's versions as one array ``name`` of (from, to, value), in order.

    Tables have few versions, so the changes are not moved or sorted: the arrays
    are sent to them, if they are as few as expected.
    """
    per_table = versions.groupBy("db", "tbl").agg(F.sort_array(F.collect_list(F.struct(
        F.col("valid_from").alias("from"), F.col("valid_to").alias("to"), value.alias("value")))).alias(name))
    return join_small(changes, per_table, ["db", "tbl"], "left")


def attach_schema_version(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Tag each change with its table's schema version in force at its position.

    Adds ``version``: NULL before the first version and for tables without any.
    """
    joined = _join_versions(changes, history, F.col("version"), "_versions")
    in_force = F.filter("_versions", lambda v: (v["from"] <= F.col("seq")) & (v["to"].isNull() | (F.col("seq") < v["to"])))
    return joined.withColumn("version", F.try_element_at(in_force, F.lit(-1))["value"]).drop("_versions")


def column_lineage(history: DataFrame) -> DataFrame:
    """For each version of a table, what the columns of its last version were called then.

    Output: db, tbl, version, valid_from, valid_to, current (names in the last
    version) and names (the same columns in this version, NULL where there was
    none). A name that stays is the same column, whatever its type. A column
    that goes and one that comes in the same version, at the same place in the
    list and with the same type, are one renamed column.
    """
    w = Window.partitionBy("db", "tbl").orderBy("version")
    # What each column of a version was called in the version before.
    earlier = F.expr("""map_from_entries(transform(array_distinct(columns.name), name -> struct(name, case
        when array_contains(before.name, name) then name
        else try_element_at(filter(transform(columns, (c, i) -> case
            when c.name = name and get(before, i).type <=> c.type and not array_contains(columns.name, get(before, i).name)
            then get(before, i).name end), old -> old is not null), 1) end)))""")
    steps = (history.where("columns is not null").withColumn("before", F.lag("columns").over(w))
             .withColumn("before", F.coalesce("before", F.slice("columns", 1, 0)))
             .select("db", "tbl", F.struct("version", "valid_from", "valid_to", earlier.alias("earlier")).alias("step"),
                     F.col("columns.name").alias("own")))
    per_table = steps.groupBy("db", "tbl").agg(
        F.max_by(F.array_distinct("own"), "step.version").alias("current"), F.collect_list("step").alias("steps"))
    newest_first = "array_sort(steps, (a, b) -> b.version - a.version)"
    walked = F.expr(f"""aggregate({newest_first}, struct(current as names, cast(array() as
            array<struct<version: int, valid_from: bigint, valid_to: bigint, names: array<string>>>) as done),
        (a, s) -> struct(
            transform(a.names, name -> case when name is not null then try_element_at(s.earlier, name) end) as names,
            array_append(a.done, struct(s.version, s.valid_from, s.valid_to, a.names as names)) as done),
        a -> a.done)""")
    return per_table.select("db", "tbl", "current", F.inline(walked))


def under_current_schema(changes: DataFrame, history: DataFrame, image: Column) -> DataFrame:
    """Read the images of all versions under their table's last one.

    Adds ``row_json``, an object with exactly the columns of the last version:
    renamed columns are joined up, dropped ones left out and later ones null.
    Images from before the first version are read under that one. Changes of
    tables without a version are left out.
    """
    joined = _join_versions(changes, column_lineage(history), F.struct("current", "names"), "_versions").where("_versions is not null")
    begun = F.filter("_versions", lambda v: v["from"] <= F.col("seq"))
    read = joined.withColumn("_version", F.coalesce(F.try_element_at(begun, F.lit(-1)), F.col("_versions")[0])["value"])
    fields = F.try_variant_get(image, "$", "map<string,variant>")
    made = read.select("*", F.inline(F.array(F.struct(fields.alias("_fields")))))
    values = F.transform("_version.names", lambda name: F.when(name.isNotNull(), F.try_element_at(F.col("_fields"), name)))
    return (made.withColumn("row_json", F.to_json(F.map_from_arrays("_version.current", values), {"ignoreNullFields": "false"}))
            .drop("_versions", "_version", "_fields"))


def image_field_names(image: Column) -> Column:
    """Sorted field names of an object image (NULL for a missing image)."""
    return F.map_keys(F.try_variant_get(image, "$", "map<string,variant>"))
