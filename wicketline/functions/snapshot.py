"""Decoding of landed snapshot lines.

A snapshot line is one JSON object ``{"match_details": {...}, "player_details": {...}}``.
It is decoded once with ``from_json`` against a fixed schema whose leaves are all
strings: a JSON string gives its content, a number its literal and an object or array
its compact JSON text. Nothing is inferred, so an empty folder or a field absent from
every line cannot change the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from .values import lenient_long, parse_utc

# The 35 match fields the feed's API carries for a match, in the order the
# snapshot's match_details object lists them.
MATCH_FIELDS = [
    "match_id", "matchs", "match_type", "match_status", "match_date", "match_time", "date_time",
    "series_id", "series", "series_type", "venue_id", "venue",
    "toss", "batting_team", "balling_team",
    "team_a_id", "team_a", "team_a_short", "team_a_img",
    "team_a_scores", "team_a_over", "team_a_score", "team_a_scores_over",
    "team_b_id", "team_b", "team_b_short", "team_b_img",
    "team_b_scores", "team_b_over", "team_b_score", "team_b_scores_over",
    "session", "trail_lead", "need_run_ball", "result",
]

CORRUPT = "_corrupt_record"

MATCH_SCHEMA = StructType([StructField(name, StringType()) for name in MATCH_FIELDS])

SNAPSHOT_SCHEMA = StructType([
    StructField("match_details", MATCH_SCHEMA),
    StructField("player_details", MapType(StringType(), StringType())),
    StructField(CORRUPT, StringType()),
])

# Loose schema used only to tell a JSON object with oddly typed members from text
# that is not a JSON object at all.
_LOOSE_SCHEMA = StructType([
    StructField("match_details", StringType()),
    StructField("player_details", StringType()),
    StructField(CORRUPT, StringType()),
])

_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

# snap_YYYY-MM-DD_HH-MM-SS.json at the end of a landed file's name.
CAPTURE_NAME = r"(?:^|/)snap_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.json$"
PENDING_PREFIX = "landing/pending/"
DONE_PREFIX = "landing/done/"


def decode(line, primary: Column) -> Column:
    """Snapshot text as ``struct<match_details, player_details, _corrupt_record>``, from its one-pass decode ``primary``.

    A JSON object whose members do not have the expected shape (say ``match_details`` is
    a string) fails the one-pass decode; only for such lines, each member is decoded on its
    own, so a usable ``player_details`` is not lost with a broken ``match_details``.
    """
    line = F.col(line) if isinstance(line, str) else line
    loose = F.from_json(line, _LOOSE_SCHEMA, _JSON_OPTIONS)
    members = F.struct(
        F.from_json(loose["match_details"], MATCH_SCHEMA).alias("match_details"),
        F.from_json(loose["player_details"], MapType(StringType(), StringType())).alias("player_details"),
        primary[CORRUPT].alias(CORRUPT),
    )
    # The member-wise decode appears only inside the branch for failed lines, so lines that
    # decode in one pass (nearly all) never pay for a second parse.
    not_object = loose.isNull() | loose[CORRUPT].isNotNull()
    return F.when(primary.isNull() | primary[CORRUPT].isNull(), primary).otherwise(
        F.when(not_object, primary).otherwise(members))


def is_json_object(line, decoded) -> Column:
    """True when the text is a JSON object, even one whose members have unexpected types."""
    line = F.col(line) if isinstance(line, str) else line
    loose = F.from_json(line, _LOOSE_SCHEMA, _JSON_OPTIONS)
    return (
        F.when(decoded.isNull(), F.lit(False))
        .when(decoded[CORRUPT].isNull(), F.lit(True))
        .otherwise(loose.isNotNull() & loose[CORRUPT].isNull())
    )


def with_snapshot(df, line: str = "line", out: str = "snap"):
    """Adds the decoded snapshot struct and an ``is_object`` flag."""
    # As the output of a generator, the parse is not repeated wherever a filter or a column refers to it.
    parsed = df.select("*", F.explode(F.array(F.from_json(line, SNAPSHOT_SCHEMA, _JSON_OPTIONS))).alias("_parsed"))
    return parsed.withColumn(out, decode(line, F.col("_parsed"))).drop("_parsed").withColumn("is_object", is_json_object(line, F.col(out)))


def m(name: str, snap: str = "snap") -> Column:
    """``match_details.<name>`` as text."""
    return F.col(snap)["match_details"][name]


def p(key: str, snap: str = "snap") -> Column:
    """``player_details[<key>]`` as text; a missing key or a null map gives null."""
    return F.col(snap)["player_details"][key]


def match_id(snap: str = "snap") -> Column:
    """The match id as an integer, quoted digits allowed."""
    return lenient_long(m("match_id", snap))


def capture_time(file_name) -> Column:
    """UTC capture time carried in a landed file's name, to the second; null if absent."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(file_name, CAPTURE_NAME, 1)
    return F.when(file_name.rlike(CAPTURE_NAME), parse_utc(stamp, "yyyy-MM-dd_HH-mm-ss"))


def landing_folder(file_name) -> Column:
    """``pending`` or ``done`` from a landed file's path; null for any other place."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        F.when(file_name.startswith(PENDING_PREFIX), F.lit("pending"))
        .when(file_name.startswith(DONE_PREFIX), F.lit("done"))
    )
