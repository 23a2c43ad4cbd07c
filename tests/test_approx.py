"""Approximate queries stay within their stated error bounds of the exact answers."""

import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from helpers import data_dir
from wicketline.plans import analytics

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1c, 0x20))


def _pairs(root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT file_name, line FROM '{root}/snapshot_lines.parquet'").fetchall()
    out = []
    for name, line in rows:
        if not re.search(r"(^|/)snap_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.json$", name):
            continue
        try:
            doc = json.loads(line)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("match_details"), dict):
            continue
        m = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", str(doc["match_details"].get("match_id")))
        if m and doc["match_details"].get("match_id") is not None:
            out.append(doc)
    return out


def _whole(v):
    m = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", str(v)) if v is not None else None
    return int(m.group(1)) if m else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_batters_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = defaultdict(set)
    for doc in _pairs(root):
        series = _whole(doc["match_details"].get("series_id"))
        players = doc.get("player_details") or {}
        for key in ("0", "8"):
            name = (players.get(key) or "").strip(_WS) if isinstance(players, dict) else ""
            if series is not None and name:
                exact[series].add(name)
    got = {r["series_id"]: r["distinct_batters"] for r in analytics.approx_distinct_batters(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - len(exact[s])) <= 0.05 * len(exact[s]) for s in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strike_rate_quantiles_within_rank_bounds(spark, scale):
    root = data_dir(scale)
    values = defaultdict(list)
    for doc in _pairs(root):
        fmt = doc["match_details"].get("match_type")
        raw = (doc.get("player_details") or {}).get("5") if isinstance(doc.get("player_details"), dict) else None
        if fmt is None or raw is None:
            continue
        text = str(raw).strip()
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            continue
        try:
            values[str(fmt)].append(float(Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
        except InvalidOperation:
            continue
    rows = {r["match_type"]: r for r in analytics.approx_strike_rate_quantiles(spark, root).collect()}
    assert set(rows) == set(values)
    for fmt, vals in values.items():
        vals.sort()
        n = len(vals)
        assert rows[fmt]["n"] == n
        for q, col in ((0.5, "median"), (0.9, "p90")):
            lo = vals[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= rows[fmt][col] <= hi, (fmt, col)


def _kind(value):
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "number"
