"""The landed feed as a set of distinct snapshots, the base of the match analytics.

A snapshot file can land more than once, and two captures in one second can share a
file name, so the analytics count distinct ``(file_name, line)`` pairs. A pair's landing
time is its first landing, so a repeat landing changes nothing. A pair qualifies when
its line is a JSON object with an integer match id and its name carries a capture time.

Snapshots are cumulative scoreboard states: the state of a group (a match, an innings)
is its *last* snapshot, the one with the greatest capture time, then landing time,
then line. ``last_of`` finds it with one ``max_by`` aggregate, which Spark combines
map-side, so a match holding a third of the feed still spreads across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.snapshot import capture_time, m, match_id, p, with_snapshot
from ..functions.values import lenient_long, overs_to_balls, scoreboard_part, strip_unicode


def distinct_pairs(lines: DataFrame) -> DataFrame:
    """One row per distinct ``(file_name, line)``: first landing time and number of copies."""
    return lines.groupBy("file_name", "line").agg(
        F.min("landed_at").alias("first_landed_at"), F.count("*").alias("copies")
    )


def snapshots(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Qualifying snapshots with ``captured_at``, ``landed_at``, ``match_id`` and ``snap``.

    With ``distinct`` (the default) repeats collapse into pairs first and ``landed_at`` is a
    pair's first landing; without it every landed row is kept.
    """
    if distinct:
        base = distinct_pairs(lines).withColumnRenamed("first_landed_at", "landed_at")
    else:
        base = lines
    decoded = with_snapshot(base.select("file_name", "landed_at", "line"))
    return (
        decoded.withColumn("captured_at", capture_time("file_name"))
        .withColumn("match_id", match_id())
        .filter(F.col("is_object") & F.col("captured_at").isNotNull() & F.col("match_id").isNotNull())
    )


def recency() -> Column:
    """Ordering of snapshots within a group: capture time, then landing time, then line."""
    return F.struct("captured_at", "landed_at", "line")


def last_of(value: Column) -> Column:
    """Aggregate: ``value`` taken from the group's last snapshot."""
    return F.max_by(value, recency())


def team_state(side: str) -> list[Column]:
    """Name, runs, wickets and balls of team ``side`` (a or b) in a snapshot."""
    scores = m(f"team_{side}_scores")
    return [
        m(f"team_{side}").alias(f"team_{side}"),
        scoreboard_part(scores, 0).alias(f"team_{side}_runs"),
        scoreboard_part(scores, 1).alias(f"team_{side}_wickets"),
        overs_to_balls(m(f"team_{side}_over")).alias(f"team_{side}_balls"),
    ]


def leader(a_name: Column, a_runs: Column, b_name: Column, b_runs: Column) -> Column:
    """Name of the team with more runs; null on equal or unknown runs."""
    return F.when(a_runs > b_runs, a_name).when(b_runs > a_runs, b_name)


def player(key: str) -> Column:
    """A player name cell stripped of outer whitespace; null when empty."""
    name = strip_unicode(p(key))
    return F.when(name != "", name)


def long_cell(key: str) -> Column:
    return lenient_long(p(key))
