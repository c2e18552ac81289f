"""Chunked exports met by a stream of changes, and images under the last schema (all records are made up)."""

import json

from pyspark.sql import functions as F

from tests.test_operators import env, raw
from tidemark.plans.schema import under_last_version
from tidemark.streaming.handover import ChunkedTable, merge_changes, progress, seed_next_chunk, seeded_rows


def test_changes_count_only_above_the_mark_of_their_chunk(spark, tmp_path):
    root, exports = str(tmp_path / "replica"), []
    at_marks = {0: (20, {2: "b20", 4: "d20"}), 1: (40, {1: "a40"})}

    def export(chunk):
        exports.append(chunk)
        mark, rows = at_marks[chunk]
        return mark, spark.createDataFrame([(json.dumps({"id": i}, separators=(",", ":")), json.dumps({"id": i, "v": v}))
                                            for i, v in rows.items()], "row_key string, row_json string")

    table = ChunkedTable("shop", "orders", ["id"], 2, lambda key: F.get_json_object(key, "$.id").cast("int") % 2, export)

    def merge(number, *records):
        merge_changes(raw(spark, [*records, "42", env("c", 99, tbl="others", after={"id": 2, "v": "no"})]), number, table, root)

    def rows():
        return {json.loads(r["row_key"])["id"]: (r["seq"], json.loads(r["row_json"])["v"]) for r in seeded_rows(spark, root).collect()}

    # Row 6 was deleted at 15, which arrives late; row 3 is gone by the mark of its chunk.
    merge(0, env("c", 10, after={"id": 6, "v": "old"}), env("u", 30, after={"id": 2, "v": "b30"}), env("c", 12, after={"id": 3, "v": "old"}))
    assert seed_next_chunk(spark, table, root)
    assert rows() == {2: (30, "b30"), 4: (20, "d20")}
    merge(1, env("u", 19, after={"id": 4, "v": "late"}), env("c", 9, after={"id": 8, "v": "late"}),
          env("u", 35, before={"id": 4}, after={"id": 5, "v": "moved"}), env("u", 45, before={"id": 2}, after={"id": 7, "v": "moved"}))
    assert seed_next_chunk(spark, table, root) and not seed_next_chunk(spark, table, root)
    # The move to 5 is below the mark of its new chunk, whose export no longer has it; that from 4 counts.
    assert rows() == {1: (40, "a40"), 7: (45, "moved")}
    merge(1, env("d", 50, before={"id": 1}))  # the same batch again
    assert exports == [0, 1] and progress(spark, root).batch == 1 and 1 in rows()
    merge(2, env("t", 60), env("c", 61, after={"id": 2, "v": "new"}))
    assert rows() == {2: (61, "new")}


def ddl(seq, columns):
    listed = [{"name": name, "typeName": type_, "position": i + 1} for i, (name, type_) in enumerate(columns)]
    return json.dumps({"source": {"db": "shop", "table": "orders", "seq": seq}, "databaseName": "shop", "ddl": "ALTER TABLE orders",
                       "tableChanges": [{"type": "ALTER", "id": "orders", "table": {"columns": listed}}]})


def test_old_images_get_the_columns_of_today(spark):
    records = [
        env("c", 5, after={"id": 0, "code": "early", "size": 1}),
        ddl(10, [("id", "INT"), ("code", "TEXT"), ("size", "INT")]),
        env("c", 11, after={"id": 1, "code": {"deep": [1.50]}, "size": None}),
        ddl(20, [("id", "BIGINT"), ("voucher", "TEXT"), ("weight", "REAL")]),  # code is renamed; size is dropped, weight is new
        env("u", 21, before={"id": 1}, after={"id": 1, "voucher": "x", "code": "stray", "weight": 2}),
        ddl(30, [("id", "BIGINT"), ("ticket", "TEXT"), ("weight", "REAL"), ("code", "TEXT")]),  # a new column with an old name
        env("d", 31, before={"id": 1, "ticket": "y", "code": "z"}), env("t", 32), env("c", 33, tbl="unversioned", after={"id": 1})]
    got = {r["seq"]: json.loads(r["row_json"]) for r in under_last_version(raw(spark, records + records[:3])).collect()}
    assert got == {
        5: {"id": 0, "ticket": "early", "weight": None, "code": None},
        11: {"id": 1, "ticket": {"deep": [1.5]}, "weight": None, "code": None},
        21: {"id": 1, "ticket": "x", "weight": 2, "code": None},
        31: {"id": 1, "ticket": "y", "weight": None, "code": "z"}}
