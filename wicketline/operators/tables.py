"""The seven flat tables derived from each landed snapshot.

One declarative spec (``TABLES``) lists, per table, each output column with its type,
how it is computed from the decoded snapshot and its name in the warehouse. The
projections, the warehouse DDL and the positional CSV load all read this one spec.

Every projection is a single ``select`` over the decoded lines: no shuffle, one row out
per line in, so the seven tables of a batch can share one scan of the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.snapshot import m, p, with_snapshot
from ..functions.values import TIME_FORMAT, lenient_long, parse_utc, scoreboard_part, to_decimal, utc_date


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    expr: Callable[[], Column]
    warehouse: str | None = None

    @property
    def stored_name(self) -> str:
        return self.warehouse or self.name


def _text(field):
    return lambda: m(field)


def _long(field):
    return lambda: lenient_long(m(field))


def _over(field):
    return lambda: to_decimal(m(field), 1)


def _match_timestamp():
    return parse_utc(m("date_time"))


def _team(side: str) -> list[Col]:
    up = side.upper()
    scores = f"team_{side}_scores"
    return [
        Col(f"Team_{up}_Id", "bigint", _long(f"team_{side}_id"), "Id"),
        Col(f"Team_{up}_Image", "string", _text(f"team_{side}_img"), "Image"),
        Col(f"Team_{up}_Name", "string", _text(f"team_{side}"), "Name"),
        Col(f"Team_{up}_Shortform", "string", _text(f"team_{side}_short"), "Shortform"),
        Col(f"Team_{up}_Scoreboard", "string", _text(scores), "Scoreboard"),
        Col(f"Team_{up}_Over", "decimal(10,1)", _over(f"team_{side}_over"), "Over"),
        Col(f"Team_{up}_Score", "bigint", lambda: scoreboard_part(m(scores), 0), "Score"),
        Col(f"Team_{up}_Wicket", "bigint", lambda: scoreboard_part(m(scores), 1), "Wicket"),
    ]


_OVERS = [
    Col("Team_A_Over", "decimal(10,1)", _over("team_a_over")),
    Col("Team_B_Over", "decimal(10,1)", _over("team_b_over")),
]

# Columns after the leading Timestamp, per table, in output order.
TABLES: dict[str, list[Col]] = {
    "summary": [
        Col("Series", "string", _text("series")),
        Col("Series_Id", "bigint", _long("series_id")),
        Col("Series_Type", "string", _text("series_type")),
        Col("Venue", "string", _text("venue")),
        Col("Venue_Id", "bigint", _long("venue_id")),
        Col("Match", "string", _text("matchs")),
        Col("Match_Id", "bigint", _long("match_id")),
        Col("Match_Timestamp", "timestamp", _match_timestamp),
        Col("Match_Date", "date", lambda: utc_date(_match_timestamp())),
        Col("Match_Time", "string", _text("match_time")),
        Col("Match_Type", "string", _text("match_type")),
        Col("Toss", "string", _text("toss")),
        Col("Balling_Team_Id", "bigint", _long("balling_team")),
        Col("Batting_Team_Id", "bigint", _long("batting_team")),
    ],
    "team_a": _team("a"),
    "team_b": _team("b"),
    "status": [
        Col("Match_Status", "string", _text("match_status"), "Status"),
        Col("Team_A_Id", "bigint", _long("team_a_id")),
        Col("Team_A_Name", "string", _text("team_a")),
        _OVERS[0],
        Col("Team_B_Id", "bigint", _long("team_b_id")),
        Col("Team_B_Name", "string", _text("team_b")),
        _OVERS[1],
        Col("Trail_Lead", "string", _text("trail_lead")),
        Col("Session", "string", _text("session"), "Match_Session"),
        Col("Needed", "string", _text("need_run_ball"), "Match_Status"),
        Col("Result", "string", _text("result"), "Match_Result"),
    ],
    "commentary": [
        *_OVERS,
        Col("Commentary", "string", lambda: p("commentary")),
    ],
    "batsmen": [
        *_OVERS,
        Col("Batsmen_Name", "string", lambda: p("0"), "Name"),
        Col("Runs", "bigint", lambda: lenient_long(p("1"))),
        Col("Balls", "bigint", lambda: lenient_long(p("2"))),
        Col("Four", "bigint", lambda: lenient_long(p("3"))),
        Col("Six", "bigint", lambda: lenient_long(p("4"))),
        Col("Strike_Rate", "decimal(10,2)", lambda: to_decimal(p("5"), 2)),
    ],
    "bowler": [
        *_OVERS,
        Col("Bowler_Name", "string", lambda: p("16"), "Name"),
        Col("Bowler_Overs", "decimal(10,1)", lambda: to_decimal(p("17"), 1)),
        Col("Maiden", "bigint", lambda: lenient_long(p("18"))),
        Col("Bowler_Runs", "bigint", lambda: lenient_long(p("19"))),
        Col("Wickets", "bigint", lambda: lenient_long(p("20"))),
        Col("Economy", "decimal(10,2)", lambda: to_decimal(p("21"), 2)),
    ],
}

TABLE_NAMES = list(TABLES)
STAMP = Col("Timestamp", "string", lambda: F.lit(None))


def columns(table: str) -> list[Col]:
    """All columns of a table, the leading ``Timestamp`` included."""
    return [STAMP, *TABLES[table]]


def processing_stamp(as_of: str | datetime | None = None) -> str:
    """One ``yyyy-MM-dd HH:mm:ss`` processing stamp for a whole run.

    ``as_of`` pins it (a string is checked against the format); by default it is the
    current UTC time, read once on the driver so that all seven tables share it.
    """
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S")
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def decoded(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds the decoded snapshot (``snap``) and ``is_object`` to a DataFrame of lines."""
    return with_snapshot(lines, line)


def project(decoded_lines: DataFrame, table: str, stamp: str | Column, keep: list[str] = ()) -> DataFrame:
    """Projects decoded lines onto one table: one row per line, nulls for non-objects.

    ``stamp`` is the run's processing stamp (see ``processing_stamp``) or a Column, as in
    a stream where each micro-batch has its own. ``keep`` carries extra input columns
    (such as ``file_name``) ahead of the table's own.
    """
    stamp_col = stamp if isinstance(stamp, Column) else F.lit(stamp)
    obj = F.col("is_object")
    out = [F.col(k) for k in keep]
    out.append(stamp_col.cast("string").alias("Timestamp"))
    for c in TABLES[table]:
        out.append(F.when(obj, c.expr()).cast(c.type).alias(c.name))
    return decoded_lines.select(*out)


def table(lines: DataFrame, table_name: str, as_of: str | None = None, line: str = "line") -> DataFrame:
    """One of the seven tables for a DataFrame of snapshot lines."""
    return project(decoded(lines, line), table_name, processing_stamp(as_of))


def all_tables(lines: DataFrame, as_of: str | None = None, line: str = "line") -> dict[str, DataFrame]:
    """The seven tables over the same lines, sharing one processing stamp."""
    stamp = processing_stamp(as_of)
    base = decoded(lines, line)
    return {name: project(base, name, stamp) for name in TABLE_NAMES}


#: Rows in a CSV file at most.
FILE_ROWS = 50_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a table as headered CSV the warehouse loaders read back.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` in UTC and dates as ``yyyy-MM-dd``; fields
    with commas, quotes or newlines are quoted with backslash escapes, and outer spaces are
    kept (the writer would trim them by default). No file holds more than ``FILE_ROWS`` rows, since the
    loaders take a file as one value.
    """
    (df.write.mode(mode).option("header", True).option("maxRecordsPerFile", FILE_ROWS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIME_FORMAT).option("dateFormat", "yyyy-MM-dd").option("timeZone", "UTC")
     .csv(path))


def ddl_columns(table_name: str, warehouse: bool = False) -> str:
    """``name type, …`` for a table, with transform or warehouse column names."""
    cols = columns(table_name)
    parts = []
    for c in cols:
        name = c.stored_name if warehouse else c.name
        ctype = "string" if (warehouse and c.name.endswith("_Score")) else c.type
        parts.append(f"`{name}` {ctype}")
    return ", ".join(parts)


__all__ = [
    "TABLES", "TABLE_NAMES", "TIME_FORMAT", "Col", "columns", "processing_stamp", "decoded",
    "project", "table", "all_tables", "ddl_columns", "write_csv",
]
