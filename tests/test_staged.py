"""Staged CSV dialects and warehouse loads, checked against a plain-Python loader."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from wicketline.operators import loads as L
from wicketline.sources import staged as ST
from wicketline.sources.feed import staged_files

# Made-up staged file covering the dialect edge cases, with a byte-order mark and CR-LF.
EDGE = ('\ufeffa,b,c\r\n1,ok,2\n2,short\n3,long,4,5\n4,"a, b",6\n5,NULL,null\n6,"",\n7,,8\nx,bad,9\n'
        '9,"multi\nline \\"q\\"",1\n10 , "sp" ,  z  \n')


def _records(spark, dialect):
    df = spark.createDataFrame([("stage/x_data/f.csv", dt.datetime(2025, 1, 1), EDGE)],
                               "path string, modified_at timestamp, content string")
    return [r["fields"] for r in ST.records(df, dialect).orderBy("record_no").collect()]


def test_plain_dialect(spark):
    assert _records(spark, ST.PLAIN) == [
        ["1", "ok", "2"], ["2", "short"], ["3", "long", "4", "5"], ["4", '"a', ' b"', "6"], ["5", None, None],
        ["6", '""', None], ["7", None, "8"], ["x", "bad", "9"], ["9", '"multi'], ['line \\"q\\""', "1"],
        ["10 ", ' "sp" ', "  z  "],
    ]


def test_quoted_dialect(spark):
    assert _records(spark, ST.QUOTED) == [
        ["1", "ok", "2"], ["2", "short"], ["3", "long", "4", "5"], ["4", "a, b", "6"], ["5", None, None],
        ["6", "", None], ["7", None, "8"], ["x", "bad", "9"], ["9", 'multi\nline "q"', "1"], ["10", "sp", "z"],
    ]


def test_header_only_and_empty_files(spark):
    df = spark.createDataFrame([("stage/team_a_data/a.csv", dt.datetime(2025, 1, 1), "Timestamp,Team_A_Id\n"),
                                ("stage/team_a_data/b.csv", dt.datetime(2025, 1, 1), "")],
                               "path string, modified_at timestamp, content string")
    report = {r["path"]: r for r in L.report(L.parse_staged(df)).collect()}
    assert [(r["rows_parsed"], r["rows_loaded"], r["rows_rejected"]) for r in report.values()] == [(0, 0, 0)] * 2


# ---- a plain-Python loader following the same rules, used as the reference ----

def test_quotes_open_only_at_the_start_of_a_field(spark):
    content = 'h1,h2\n5" tall,a\n"x\\\ny","b"\n "q, r" ,"open\nc,"d\\"e"\n'
    frame = spark.createDataFrame([("p", content)], "path string, content string")
    rows = ST.records(frame, ST.QUOTED, keep=["path"]).orderBy("record_no").collect()
    assert [r.fields for r in rows] == _py_quoted(content)
    assert [r.fields for r in rows][:2] == [['5" tall', "a"], ["x\ny", "b"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quoted_dialect_equals_a_reader_in_python(spark, scale):
    files = staged_files(spark, data_dir(scale))
    expected = {(r.path, r.modified_at): _py_quoted(r.content) for r in files.collect()}
    found = {key: [] for key in expected}
    for r in ST.records(files, ST.QUOTED).orderBy("path", "modified_at", "record_no").collect():
        found[r.path, r.modified_at].append(r.fields)
    assert found == expected


def _py_plain(content):
    text = content.removeprefix("\ufeff").replace("\r\n", "\n")
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [[None if f in ("", "NULL", "null") else f for f in line.split(",")] for line in lines[1:]]


def _py_quoted(content):
    text = content.removeprefix("\ufeff").replace("\r\n", "\n")
    if not text.endswith("\n"):
        text += "\n"
    records, fields, cur, quoted, i = [], [], [], False, 0
    in_quotes = False
    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == "\\" and i + 1 < len(text):
                cur.append(text[i + 1])
                i += 2
                continue
            if ch == '"':
                in_quotes = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == '"' and "".join(cur).strip(" \t") == "" and not quoted and _closes(text, i):
            in_quotes, quoted, cur = True, True, []
        elif ch in ",\n":
            value = "".join(cur)
            if not quoted:
                value = value.strip(" \t")
                value = None if value in ("", "NULL", "null") else value
            fields.append(value)
            cur, quoted = [], False
            if ch == "\n":
                records.append(fields)
                fields = []
        elif not quoted:
            cur.append(ch)
        i += 1
    return records[1:]


def _closes(text, start):
    i = start + 1
    while i < len(text):
        if text[i] == "\\":
            i += 2
            continue
        if text[i] == '"':
            rest = text[i + 1:]
            return re.match(r"[ \t]*(,|\n|$)", rest) is not None
        i += 1
    return False


_NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _convert(value, ctype):
    if value is None or ctype == "string":
        return True
    if ctype == "bigint":
        return re.fullmatch(r"[+-]?\d+", value) is not None and -2**63 <= int(value) < 2**63
    if ctype.startswith("decimal"):
        scale = int(ctype.rstrip(")").split(",")[1])
        if not _NUMBER.match(value):
            return False
        try:
            d = Decimal(value.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return False
        return len(d.as_tuple().digits) <= 10 and d.adjusted() < 10 - scale
    if ctype == "timestamp":
        try:
            return re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value) is not None and bool(
                dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False
    if ctype == "date":
        try:
            return re.fullmatch(r"\d{4}-\d{2}-\d{2}", value) is not None and bool(
                dt.datetime.strptime(value, "%Y-%m-%d"))
        except ValueError:
            return False
    raise ValueError(ctype)


def _py_load(root):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT path, arg_max(content, modified_at) FROM '{root}/staged_files.parquet' GROUP BY path").fetchall()
    report, rejects = {}, {}
    for path, content in rows:
        m = re.match(r"^stage/([a-z_]+)_data/", path)
        if not m or m.group(1) not in L.T.TABLE_NAMES:
            continue
        table = m.group(1)
        cols = L.warehouse_columns(table)
        quoted = table in L.BULK_QUOTED
        records = _py_quoted(content) if quoted else _py_plain(content)
        loaded = 0
        for no, fields in enumerate(records, start=1):
            reason = None
            if quoted and len(fields) != len(cols):
                reason = "width"
            else:
                for i, (name, _, ctype) in enumerate(cols):
                    value = fields[i] if i < len(fields) else None
                    if not _convert(value, ctype):
                        reason = f"type:{name}"
                        break
            if reason:
                rejects[(path, no)] = reason
            else:
                loaded += 1
        report[path] = (table.upper(), len(records), loaded, len(records) - loaded)
    return report, rejects
