"""CDC jobs against a plain-Python reading of the same landed events."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of, spark_rows
from tidemark.plans import cdc as jobs

OPS = {"c", "r", "u", "d"}


def _events(root: str, topic: str):
    t = pq.read_table(os.path.join(root, "cdc_raw.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        if r["topic"] != topic or r["payload"] is None:
            continue
        try:
            e = json.loads(r["payload"], parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(e, dict) or e.get("op") not in OPS:
            continue
        op = e["op"]
        if op in ("u", "d") and not e.get("before"):
            continue
        if op in ("c", "r", "u") and not e.get("after"):
            continue
        s = e["source"]
        ident = (s["file"], s["pos"], s["row"])
        if ident in seen:
            continue
        seen.add(ident)
        out.append((ident, e))
    out.sort(key=lambda x: x[0])
    return out


def _mirror(root, topic, cols):
    state = {}
    for _, e in _events(root, topic):
        op, b, a = e["op"], e.get("before"), e.get("after")
        if op in ("c", "r"):
            state[a["id"]] = a
        elif op == "d":
            state.pop(b["id"], None)
        else:
            state.pop(b["id"], None)
            state[a["id"]] = a
    return [tuple(r.get(c) for c in cols) for r in state.values()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_products_mirror_matches_replay(spark, request, which):
    root = request.getfixturevalue(which)
    cols = ["id", "name", "description", "weight"]
    got = spark_rows(jobs.cdc_products_mirror(spark, root))
    assert got[0] == cols
    assert got[1] == rows_of(_mirror(root, jobs.PRODUCTS_TOPIC, cols))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stock_mirror_matches_replay(spark, request, which):
    root = request.getfixturevalue(which)
    cols = ["id", "product_id", "warehouse", "qty"]
    got = spark_rows(jobs.cdc_stock_mirror(spark, root))
    assert got[1] == rows_of(_mirror(root, jobs.STOCK_TOPIC, cols))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stock_weight_by_warehouse(spark, request, which):
    root = request.getfixturevalue(which)
    weights = dict(_mirror(root, jobs.PRODUCTS_TOPIC, ["id", "weight"]))
    held = {}
    for product, warehouse, qty in _mirror(root, jobs.STOCK_TOPIC, ["product_id", "warehouse", "qty"]):
        held.setdefault(warehouse, []).append((product, qty))
    want = []
    for warehouse, rows in held.items():
        pieces = [q for _, q in rows if q is not None]
        heavy = [q * weights[p] for p, q in rows if q is not None and weights.get(p) is not None]
        unknown = sum(p not in weights for p, _ in rows)
        want.append((warehouse, len(rows), sum(pieces) if pieces else None, sum(heavy) if heavy else None, unknown))
    cols, got = spark_rows(jobs.stock_weight_by_warehouse(spark, root))
    assert cols == ["warehouse", "stock_rows", "pieces", "total_weight", "unknown_products"]
    assert got == rows_of(want)


def test_products_changelog_rows(spark, odd):
    want = []
    for (f, p, rw), e in _events(odd, jobs.PRODUCTS_TOPIC):
        op, b, a = e["op"], e.get("before"), e.get("after")
        img = lambda name, kind, r: (f, p, rw, name, kind, r["id"], r.get("name"), r.get("description"), r.get("weight"), e.get("ts_ms"))
        if op in ("c", "r"):
            want.append(img("after", "+I", a))
        elif op == "d":
            want.append(img("before", "-D", b))
        else:
            changed = b["id"] != a["id"]
            want.append(img("before", "-D" if changed else "-U", b))
            want.append(img("after", "+I" if changed else "+U", a))
    cols, got = spark_rows(jobs.cdc_products_changelog(spark, odd))
    assert cols == ["file", "pos", "row", "image", "rowkind", "id", "name", "description", "weight", "ts_ms"]
    assert got == rows_of(want)


def test_route_keeps_redeliveries_and_skips_tombstones(spark, odd):
    t = pq.read_table(os.path.join(odd, "cdc_raw.parquet")).to_pylist()
    want = []
    for r in t:
        if r["payload"] is None:
            continue
        try:
            e = json.loads(r["payload"])
        except ValueError:
            continue
        s = e.get("source") if isinstance(e, dict) else None
        if not s or s.get("db") is None or s.get("table") is None:
            continue
        if s["db"] == "storedb":
            want.append((s["table"], r["log_offset"], e.get("op"), r["payload"]))
    cols, got = spark_rows(jobs.cdc_route_by_table(spark, odd))
    assert cols == ["source_table", "log_offset", "op", "payload"]
    assert got == rows_of(want)
