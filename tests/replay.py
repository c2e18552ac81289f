"""Landed records replayed one by one in plain Python, to compare jobs with."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

KEYS = {("shop", "orders"): ["id"], ("shop", "customers"): ["id"], ("shop", "cart_tmp"): ["id"],
        ("billing", "invoices"): ["id"], ("erp", "stock"): ["sku", "warehouse"]}


def changes(tables_dir: str, *names: str) -> list[dict]:
    """Changes in the order of their positions, one for each."""
    found = {}
    for name in names:
        for value in pq.read_table(f"{tables_dir}/{name}.parquet", columns=["msg_value"]).column(0).to_pylist():
            try:
                record = json.loads(value or "null")
            except ValueError:
                continue
            if isinstance(record, dict) and isinstance(record.get("payload"), dict):
                record = record["payload"]
            if not isinstance(record, dict) or record.get("op") is None or not isinstance(record.get("source"), dict):
                continue
            source = record["source"]
            if type(source.get("seq")) is int:
                found.setdefault(source["seq"], {
                    "seq": source["seq"], "table": (source.get("db"), source.get("table")), "op": record["op"],
                    "ts": source.get("ts_ms"), "before": record.get("before"), "after": record.get("after")})
    return [found[seq] for seq in sorted(found)]


def key(table, image):
    if image is None or any(image.get(k) is None for k in KEYS[table]):
        return None
    return json.dumps({k: image[k] for k in KEYS[table]}, separators=(",", ":"), ensure_ascii=False)


def moved(change) -> bool:
    old = key(change["table"], change["before"])
    return change["op"] == "u" and old is not None and old != key(change["table"], change["after"])


def apply(state: dict, change: dict, value) -> None:
    """Put ``value`` at the change's key in state[table], and take away what the change removes."""
    rows = state.setdefault(change["table"], {})
    if change["op"] == "t":
        rows.clear()
    elif change["op"] == "d":
        rows.pop(key(change["table"], change["before"]), None)
    else:
        if moved(change):
            rows.pop(key(change["table"], change["before"]), None)
        if key(change["table"], change["after"]) is not None:
            rows[key(change["table"], change["after"])] = value
