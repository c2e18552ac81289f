"""Columns of different tables that are decoded alike share a decoder."""

from pyspark.sql import functions as F

from tidemark.operators.images import ColumnSpec, TableSpec, with_errors_by_table


def table(name: str, *columns: tuple[str, str, str]) -> TableSpec:
    return TableSpec("shop", name, tuple(ColumnSpec(c, kind, i, None, wire, None, None) for i, (c, kind, wire) in enumerate(columns)))


SPECS = {("shop", t.tbl): t for t in (
    table("a", ("note", "STRING", "text"), ("n", "BIGINT", "number"), ("m", "BIGINT", "number"), ("day", "DATE", "epoch_days")),
    table("b", ("k", "BIGINT", "number"), ("label", "STRING", "text")))}


def test_errors_keep_the_declared_names_and_order_of_each_table(spark, capsys):
    rows = [(1, "a", '{"note": 1, "n": "x", "m": 2, "day": "y"}'), (2, "a", '{"note": "t", "n": 1, "m": 1.5}'),
            (3, "b", '{"k": "x", "label": 2, "n": "x"}'), (4, "b", '{"k": null}'), (5, "c", '{"k": "x"}'), (6, None, '{"k": "x"}'), (7, "a", None)]
    changes = spark.createDataFrame(rows, "seq long, tbl string, text string").select(
        "seq", F.lit("shop").alias("db"), "tbl", F.lit("c").alias("op"), F.lit(None).cast("variant").alias("before"),
        F.try_parse_json("text").alias("after"))
    checked = with_errors_by_table(changes, SPECS)
    assert checked.columns == [*changes.columns, "decode_errors"]
    checked = checked.select("seq", "decode_errors")
    assert {r["seq"]: r["decode_errors"] for r in checked.collect()} == {
        1: ["note", "n", "day"], 2: ["m"], 3: ["k", "label"], 4: [], 5: [], 6: [], 7: []}
    checked.explain(True)
    analyzed = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    assert analyzed.count("schema_of_variant(") == 4  # six columns, of which two are decoded like others
