"""Capture: HTML selection on untidy pages, API checks and the reasons polls fail."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wicketline.functions.html import select_texts, select_texts_py
from wicketline.operators import capture as C

# Made-up score page: unclosed cells, markup inside a script, a comment, entities,
# tabs and no-break spaces around cell text, and a look-alike class in another order.
PAGE = (
    "<html><head><script>var t='<td class=\"sc-cell\">ghost</td>';</script><style>.sc-cell{}</style></head>"
    "<body><table><tr><td class=\"sc-cell name\"> A Bat\t</td><td class='sc-cell'>4<b>5</b></td>"
    "<td class=\"sc-cell\">30<td class=\"sc-cell\">R&amp;D<!-- hidden --></td></tr>"
    "<tr><td class=\"other sc-cell\"> x </td></tr></table>"
    "<div class=\"strip sc-rr\">wrong order</div>"
    "<div class=\"sc-rr strip\"><span>Current RR: 8.00• Required RR: 11.73</span></div>"
    "<div class=\"sc-comm item\"><b>1.2 Bowl to Bat</b>, FOUR </div><div class=\"sc-comm item\">second</div>"
    "</body></html>"
)

SELECTORS = {"cells": ("td", "sc-cell", "token"), "rates": ("div", "sc-rr strip", "whole"),
             "comments": ("div", "sc-comm item", "whole")}


def test_python_selector_rules():
    cells, rates, comments = select_texts_py(PAGE, tuple(SELECTORS.values()))
    assert cells == [" A Bat\t", "45", "30", "R&D", " x "]
    assert rates == ["Current RR: 8.00• Required RR: 11.73"]
    assert comments == ["1.2 Bowl to Bat, FOUR ", "second"]


def test_udf_matches_python_and_handles_null(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>no cells</p>")], "id int, body string")
    rows = {r["id"]: r["t"] for r in df.select("id", select_texts("body", SELECTORS).alias("t")).collect()}
    assert rows[1]["cells"] == [" A Bat\t", "45", "30", "R&D", " x "]
    assert rows[2]["cells"] is None
    assert rows[3]["cells"] == [] and rows[3]["rates"] == []


def _responses(spark, rows):
    t0 = dt.datetime(2025, 10, 1, 12, 0, 0)
    out = []
    for poll_id, api_status, api_body, page_status, page_body in rows:
        if api_body is not None or api_status is not None:
            out.append((poll_id, t0, "api", "https://feed.example.org/home", api_status, api_body))
        if page_body is not None or page_status is not None:
            out.append((poll_id, t0 + dt.timedelta(seconds=2), "page",
                        f"https://scores.example.com/live/a-vs-b-42/score", page_status, page_body))
    return spark.createDataFrame(
        out, "poll_id bigint, captured_at timestamp, source string, url string, http_status int, body string")


def test_kept_cell_positions(spark):
    cells = [str(i) for i in range(40)]
    df = spark.createDataFrame([(cells,)], "cells array<string>")
    details = df.select(C.player_details(F.col("cells"), F.lit("r"), F.lit("c")).alias("d")).first()["d"]
    kept = sorted(int(k) for k in details if k.isdigit())
    assert kept == [*range(0, 6), *range(8, 14), *range(16, 22), *range(26, 32)]
    short = spark.createDataFrame([([str(i) for i in range(10)],)], "cells array<string>")
    details = short.select(C.player_details(F.col("cells"), F.lit("r"), F.lit("c")).alias("d")).first()["d"]
    assert sorted(int(k) for k in details if k.isdigit()) == [0, 1, 2, 3, 4, 5, 8, 9]


@pytest.mark.parametrize("status,ok", [(200, True), (304, True), (399, True), (400, False), (599, False),
                                       (600, True), (None, False)])
def test_http_ok(spark, status, ok):
    got = spark.createDataFrame([(status,)], "s int").select(C.http_ok("s")).first()[0]
    assert got is ok


def test_pages_of_a_batch_keep_their_order_across_portions(spark):
    pages = spark.range(0, 1201, 1, 1).selectExpr("id", "IF(id % 7 = 0, NULL, concat('<td class=\"a\">', id, '</td>')) AS body")
    rows = pages.select("id", select_texts("body", {"cells": ("td", "a", "token")})["cells"].alias("cells")).collect()
    assert {r.id: r.cells for r in rows} == {i: [str(i)] if i % 7 else None for i in range(1201)}
