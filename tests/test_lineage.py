"""Rows followed through key changes, shared values, nested documents and repairs, compared with a plain replay."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import replay
from tests.support import data_dir
from tests.test_operators import env, raw
from tidemark.operators.lineage import follow_rows, key_steps
from tidemark.operators.overlap import shared_periods
from tidemark.operators.records import decode_envelope, distinct_positions
from tidemark.plans import customers, lineage, repair

BOTH = ("change_feed", "next_day_feed")


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


class Row:
    """A row with the keys it has had, each with the position at which it came there."""

    def __init__(self, key, seq):
        self.stays, self.live = [(key, seq)], True


def follow(changes, rows):
    """Replay changes of one table on {key: Row}; returns every row that ever was."""
    ever = list(rows.values())
    for change in changes:
        table, op = change["table"], change["op"]
        old, new = replay.key(table, change["before"]), replay.key(table, change["after"])
        if op == "t":
            ended = list(rows)
        elif op == "d":
            ended = [old]
        else:
            ended = []
        for key in ended:
            if key in rows:
                rows.pop(key).live = False
        if op in ("t", "d"):
            continue
        row = rows.pop(old, None) if replay.moved(change) else None if op == "c" else rows.get(new)
        if new is None:
            if row:
                row.live = False
            continue
        if rows.get(new) is not row and new in rows:
            rows.pop(new).live = False
        if row is None:
            row = Row(new, change["seq"])
            ever.append(row)
        elif row.stays[-1][0] != new:
            row.stays.append((new, change["seq"]))
        rows[new] = row
    return ever


def test_patch_equals_a_replay_and_turns_one_day_into_the_next(spark, tables):
    start, end, want = {}, {}, set()
    for change in replay.changes(tables, "change_feed"):
        if change["table"] in replay.KEYS:
            replay.apply(start, change, change["after"])
            replay.apply(end, change, change["after"])
    today = [c for c in replay.changes(tables, "next_day_feed") if c["table"] in replay.KEYS]
    for change in today:
        replay.apply(end, change, change["after"])
    for table in replay.KEYS:
        old, new = start.get(table, {}), end.get(table, {})
        for row in follow([c for c in today if c["table"] == table], {k: Row(k, -1) for k in old}):
            first, last = row.stays[0][0] if row.stays[0][1] == -1 else None, row.stays[-1][0] if row.live else None
            if (first or last) and (first != last or old[first] != new[last]):
                want.add((*table, first, last))
    rows = lineage.daily_row_patch(spark, tables).collect()
    assert {(r["db"], r["tbl"], r["old_key"], r["new_key"]) for r in rows} == want and len(rows) == len(want) > 0
    for r in rows:
        assert r["action"] == ("insert" if r["old_key"] is None else "delete" if r["new_key"] is None else "update")
        if r["old_key"]:
            del start[r["db"], r["tbl"]][r["old_key"]]
    for r in rows:
        if r["new_key"]:
            start.setdefault((r["db"], r["tbl"]), {})[r["new_key"]] = json.loads(r["row_json"])
    assert {t: rows for t, rows in start.items() if rows} == {t: rows for t, rows in end.items() if rows}


def test_invoices_find_their_orders(spark, tables):
    changes = replay.changes(tables, *BOTH)
    orders = follow([c for c in changes if c["table"] == ("shop", "orders")], {})
    live, since = {}, {}
    for change in changes:
        if change["table"] != ("billing", "invoices"):
            continue
        before = {k: v["order_id"] for k, v in live.get(change["table"], {}).items()}
        replay.apply(live, change, change["after"])
        for key, image in live[change["table"]].items():
            if key not in before or before[key] != image["order_id"]:
                since[key] = change["seq"]
    want = set()
    for key, image in live[("billing", "invoices")].items():
        name = json.dumps({"id": image["order_id"]}, separators=(",", ":"))
        held = [(seq, i, row) for row in orders for i, (k, seq) in enumerate(row.stays) if k == name and seq <= since[key]]
        if image["order_id"] is None or not held:
            want.add((image["id"], image["order_id"], None, 0, "unknown"))
            continue
        _, i, row = max(held, key=lambda h: h[0])
        now = json.loads(row.stays[-1][0])["id"] if row.live else None
        want.add((image["id"], image["order_id"], now, len(row.stays) - 1 - i, "live" if row.live else "gone"))
    got = [tuple(r) for r in lineage.invoice_order_relink(spark, tables).collect()]
    assert set(got) == want and len(got) == len(want)


def test_preferences_equal_a_replay(spark, tables):
    def leaves(image):
        try:
            document = json.loads((image or {}).get("prefs") or "null")
        except ValueError:
            return {}
        found, todo = {}, [("", document)]
        while todo:
            path, value = todo.pop()
            inside = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
            if inside or not path:
                todo += [(f"{path}/{str(k).replace('~', '~0').replace('/', '~1')}", v) for k, v in inside]
            else:
                found[path] = json.dumps(value)
        return found

    want = set()
    for change in replay.changes(tables, *BOTH):
        if change["table"] == ("shop", "customers"):
            old, new = leaves(change["before"]), leaves(change["after"])
            image = change["before"] if change["op"] == "d" else change["after"]
            want |= {(change["seq"], p, image["id"], old.get(p), new.get(p)) for p in old.keys() | new.keys() if old.get(p) != new.get(p)}
    got = [tuple(r) for r in customers.preference_change_log(spark, tables).collect()]
    as_value = {(*r[:3], *[v and json.dumps(json.loads(v)) for v in r[3:]]) for r in got}
    assert as_value == want and len(got) == len(want) > 0


def test_shared_emails_equal_a_replay(spark, tables):
    state, together, want = {}, {}, []
    for change in replay.changes(tables, *BOTH):
        if change["table"] != ("shop", "customers"):
            continue
        replay.apply(state, change, change["after"])
        held = {}
        for image in state[change["table"]].values():
            if isinstance(image.get("email"), str):
                held.setdefault(image["email"].lower(), set()).add(image["id"])
        for email in [e for e in together if len(held.get(e, ())) < 2]:
            since, ids = together.pop(email)
            want.append((email, since[0], change["seq"], since[1], change["ts"], tuple(sorted(ids))))
        for email, ids in held.items():
            if len(ids) > 1:
                together.setdefault(email, ((change["seq"], change["ts"]), set()))[1].update(ids)
    want += [(email, since[0], None, since[1], None, tuple(sorted(ids))) for email, (since, ids) in together.items()]
    got = [(*r[:5], tuple(r[5])) for r in customers.shared_email_periods(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_repair_equals_a_replay(spark, tables):
    begin, end = (t.timestamp() * 1000 for t in (repair.FAULTY_FROM, repair.FAULTY_UNTIL))
    state, spans = {}, {}
    for change in replay.changes(tables, *BOTH):
        if change["table"] != ("shop", "orders"):
            continue
        replay.apply(state, change, change["after"])
        if change["ts"] is not None and begin <= change["ts"] < end:
            old, new = (replay.key(change["table"], change[side]) for side in ("before", "after"))
            parts = [(old, change["before"], None), (new, None, change["after"])] if replay.moved(change) else [
                (old if change["op"] == "d" else new, change["before"], change["after"])]
            for key, before, after in parts:
                spans[key] = (spans[key][0] if key in spans else before, after)
    want = set()
    for key, (base, bad) in spans.items():
        now = state[("shop", "orders")].get(key)
        names = {n for image in (base, bad, now) for n in image or ()} - {"updated_at"}
        value = {n: [(image or {}).get(n) for image in (base, bad, now)] for n in names}
        whole = None in (base, bad, now)
        same = all(v[1] == v[2] for v in value.values())
        for n, (b, x, t) in value.items():
            if b != x and b != t:
                outcome = "restore" if (same if whole else x == t) else "conflict"
                want.add((json.loads(key)["id"], n, outcome, json.dumps(b), json.dumps(t)))
    got = [tuple(r) for r in repair.undo_faulty_release(spark, tables).collect()]
    assert {(*r[:3], *[json.dumps(json.loads(v)) for v in r[3:]]) for r in got} == want and len(got) == len(want)


def test_rows_are_followed_through_many_moves(spark):
    # Made-up changes: a row goes from 0 to 40 and back to 7, where it meets another row; then the table is emptied.
    moves = [env("u", 10 + i, before={"id": i}, after={"id": i + 1}) for i in range(40)]
    records = [env("c", 1, after={"id": 0}), env("c", 2, after={"id": 7}), *moves,
               env("c", 60, after={"id": 7}), env("u", 61, before={"id": 40}, after={"id": 7}), env("u", 61, before={"id": 40}, after={"id": 7})]
    for hot_rows in (2, 1000):
        stays = follow_rows(key_steps(decode_envelope(raw(spark, records)), ["id"]), hot_rows=hot_rows)
        assert [(r["row_key"], r["stay"], r["first"], r["moves"]) for r in stays.where("live").collect()] == [('{"id":7}', 61, 1, 41)]
    emptied = follow_rows(key_steps(decode_envelope(raw(spark, [*records, env("t", 70), env("u", 71, after={"id": 7})])), ["id"]))
    assert [(r["stay"], r["first"]) for r in emptied.where("live").collect()] == [(71, 71)]


def test_periods_of_a_hot_value(spark):
    # Made-up ranges: one value is held by 0 throughout and by each other holder for a while.
    held = spark.range(1, 200).select(F.lit("v").alias("value"), F.col("id").alias("holder"), (F.col("id") * 10).alias("since"),
                                      (F.col("id") * 10 + F.when(F.col("id") % 5 == 0, 10).otherwise(3)).alias("until"))
    held = held.union(spark.sql("select 'v', 0L, 0L, cast(null as long) union all select 'w', 0L, 0L, 5L"))
    want = [(10 * i, 10 * i + (13 if i % 5 == 0 and i < 199 else 3), [0, i, i + 1] if i % 5 == 0 else [0, i])
            for i in range(1, 200) if (i - 1) % 5 or i == 1]
    for hot_rows in (20, 10_000):
        assert [tuple(r)[1:] for r in shared_periods(held, hot_rows).orderBy("since").collect()] == want


def test_nested_documents_and_pointers(spark):
    # Made-up preferences with nesting, empty containers, JSON nulls and names that need escaping.
    old = {"id": 1, "prefs": '{"a/b": {"c~d": [1, {"e": []}]}, "n": null, "same": {"x": 1.50, "y": 2}}'}
    new = {"id": 1, "prefs": '{"same": {"y": 2, "x": 1.5}, "a/b": {"c~d": [2, {}]}, "n": 0}'}
    records = [env("u", 1, tbl="customers", before=old, after=new), env("c", 2, tbl="customers", after={"id": 2, "prefs": "{oops"}),
               env("d", 3, tbl="customers", before={"id": 3, "prefs": "[null]"})]
    got = customers.document_changes(distinct_positions(decode_envelope(raw(spark, records))), "prefs")
    assert {tuple(r) for r in got.collect()} == {
        (1, "/a~1b/c~0d/0", 1, "1", "2"), (1, "/a~1b/c~0d/1/e", 1, "[]", None), (1, "/a~1b/c~0d/1", 1, None, "{}"),
        (1, "/n", 1, "null", "0"), (3, "/0", 3, "null", None)}


def test_repair_restores_fields_and_whole_rows(spark):
    # Made-up orders: 1 was edited later, 2 was inserted and 3 deleted by the release, 4 was inserted by it and edited later.
    def order(number, **fields):
        return {"id": number, "status": "NEW", "total": 1} | fields

    hour = 3_600_000
    records = [
        env("c", 1, after=order(1), ts=0), env("c", 2, after=order(3), ts=0),
        env("u", 3, before=order(1), after=order(1, status="BAD", total=0), ts=hour),
        env("c", 4, after=order(2), ts=hour), env("d", 5, before=order(3), ts=hour), env("c", 6, after=order(4), ts=hour),
        env("u", 7, before=order(1, status="BAD", total=0), after=order(1, status="PAID", total=0), ts=2 * hour),
        env("u", 8, before=order(4), after=order(4, total=9), ts=2 * hour)]
    changes = distinct_positions(decode_envelope(raw(spark, records)))
    since, until = (dt.datetime.fromtimestamp(h * 3600, dt.timezone.utc) for h in (1, 2))
    faults = repair.faulty_fields(changes, ["id"], since, until).checkpoint()
    outcomes = {(r["row_key"], r["column_name"]): r["outcome"] for r in faults.select("row_key", F.inline("fields")).collect()}
    assert outcomes == {('{"id":1}', "status"): "conflict", ('{"id":1}', "total"): "restore",
                        **{(f'{{"id":{n}}}', c): "restore" for n in (2, 3) for c in ("id", "status", "total")},
                        **{('{"id":4}', c): "conflict" for c in ("id", "status", "total")}}
    rows = repair.repaired_rows(repair.latest_state(changes, ["id"]), faults).collect()
    assert {r["row_key"]: json.loads(r["row_json"]) for r in rows} == {
        '{"id":1}': order(1, status="PAID"), '{"id":3}': order(3), '{"id":4}': order(4, total=9)}
