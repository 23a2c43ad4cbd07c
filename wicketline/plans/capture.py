"""Capture queries: responses to snapshots, reject reasons and what the pages hold."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.html import select_texts
from ..functions.values import lenient_long, strip_unicode, utc_date, utc_floor
from ..operators import capture as C
from ..operators import feed as FD
from ..operators.capture import http_ok
from ..functions.snapshot import MATCH_FIELDS, match_id, with_snapshot
from ..session import run_dir
from ..sources.feed import poll_responses
from ..streaming.files import folder_exists, write_named

PENDING = "landing/pending/"


def land_snapshots(responses: DataFrame, out: str, landed_at: datetime | None = None, index: int = 1,
                   known_polls: DataFrame | None = None) -> None:
    """Captures snapshots from responses and writes them, with the rejected polls, in one pass.

    ``out/outcome=snapshot`` holds one row per landed snapshot, shaped like the landing
    store: ``file_name`` (``landing/pending/snap_<capture second>.json``), ``landed_at``,
    ``line`` (the JSON snapshot) plus ``poll_id``, ``captured_at`` and ``cell_count``.
    ``out/outcome=rejected`` holds ``poll_id``, ``captured_at`` and ``reason``.
    Overwrites ``out``, so a rerun replaces its own output. Polls in ``known_polls(poll_id)``
    are left out.
    """
    polls = C.combine_polls(responses, index)
    if known_polls is not None:
        polls = polls.join(known_polls, "poll_id", "left_anti")
    _write_polls(polls, out, landed_at)


def recover_snapshots(responses: DataFrame, out: str, landed_at: datetime | None = None, index: int = 1,
                      layouts=(C.CURRENT_LAYOUT, C.OLDER_LAYOUT)) -> None:
    """Captures the polls whose pages do not have the first of ``layouts`` but a later one.

    Writes them as ``land_snapshots`` does, with the polls that stay rejected. Polls that yield a snapshot
    in the first layout are left out.
    """
    polls = C.combine_polls(responses, index, layouts)
    _write_polls(polls.filter(F.col("reason").isNotNull() | (F.col("layout") > 0)), out, landed_at)


def _landing_columns(snapshot: DataFrame, landed_at: datetime | None) -> dict[str, Column]:
    """Name, landing time and text under which a snapshot lands."""
    return {
        "file_name": F.concat(F.lit(PENDING), C.snapshot_file_name("captured_at")),
        "landed_at": F.lit(landed_at or datetime.now(timezone.utc)).cast("timestamp"),
        "line": C.snapshot_json(snapshot),
    }


def _write_polls(polls: DataFrame, out: str, landed_at: datetime | None) -> None:
    good = F.col("reason").isNull()
    rows = polls.select(
        F.when(good, "snapshot").otherwise("rejected").alias("outcome"),
        "poll_id", "captured_at", "reason",
        *[F.when(good, value).alias(name) for name, value in _landing_columns(polls, landed_at).items()],
        F.when(good, F.col("cells")).alias("cell_count"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(out)


# Given, since a capture without any poll leaves no file to infer it from.
_POLLS = ("poll_id bigint, captured_at timestamp, reason string, file_name string, landed_at timestamp, line string, "
          "cell_count int, outcome string")


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_POLLS).parquet(out).filter(F.col("outcome") == "snapshot").drop("outcome", "reason")


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    rejected = spark.read.schema(_POLLS).parquet(out).filter(F.col("outcome") == "rejected")
    return rejected.select("poll_id", "captured_at", "reason")


def write_snapshot_files(landed: DataFrame, folder: str) -> None:
    """Writes landed snapshots as JSON files under ``folder``, one for each ``file_name``.

    Snapshots that share a name, as those of one second do, share its file, in order of capture time and poll.
    """
    named = landed.withColumn("file_name", F.regexp_extract("file_name", "[^/]*$", 0))
    write_named(named, folder, "captured_at", "poll_id")


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, place, line`` of all snapshots in files under ``folder``, with their place in the file."""
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], "file_name string, place int, line string")
    texts = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
    return texts.select(F.col("_metadata.file_name").alias("file_name"), F.posexplode(F.split("value", "\n")).alias("place", "line")).filter(
        F.col("line") != "")


def responses_to_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Each match's latest score after a capture, from nothing but the snapshot files that it landed."""
    work = run_dir(spark, "responses_to_scoreboard")
    polls, folder = os.path.join(work, "polls"), os.path.join(work, PENDING)
    land_snapshots(poll_responses(spark, root), polls)
    write_snapshot_files(read_landed(spark, polls), folder)
    found = with_snapshot(read_snapshot_files(spark, folder)).withColumn("match_id", match_id()).filter("match_id is not null")
    # Names sort by capture time, and lines of one file by time and poll.
    last = F.max_by(F.struct("file_name", *FD.team_state("a"), *FD.team_state("b")), F.struct("file_name", "place"))
    return found.groupBy("match_id").agg(F.count(F.lit(1)).alias("snapshots"), last.alias("last")).select("match_id", "snapshots", "last.*").select(
        "match_id", "snapshots", F.col("file_name").alias("last_file"), "team_a", "team_a_runs", "team_a_wickets", "team_b", "team_b_runs",
        "team_b_wickets", FD.leader(F.col("team_a"), F.col("team_a_runs"), F.col("team_b"), F.col("team_b_runs")).alias("leader"))


def capture_reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine a capture writes: each poll without a snapshot, its last capture time and reason."""
    out = os.path.join(run_dir(spark, "capture"), "polls")
    land_snapshots(poll_responses(spark, root), out)
    return read_rejected(spark, out)


def capture_to_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lands one snapshot per poll where both sources pass and sets the other polls aside.

    Returns one row per landed snapshot, read back from the landing output: ``poll_id``,
    ``captured_at``, ``match_id``, ``run_rates``, ``commentary`` and ``cells``.
    """
    out = out or os.path.join(run_dir(spark, "capture"), "polls")
    land_snapshots(poll_responses(spark, root), out)
    return _landed_snapshots(spark, out)


def _landed_snapshots(spark: SparkSession, out: str) -> DataFrame:
    snap = F.from_json("line", "match_details map<string,string>, player_details map<string,string>")
    return read_landed(spark, out).select(
        "poll_id", "captured_at",
        lenient_long(snap["match_details"]["match_id"]).alias("match_id"),
        snap["player_details"]["run_rates"].alias("run_rates"),
        snap["player_details"]["commentary"].alias("commentary"),
        F.col("cell_count").cast("int").alias("cells"),
    )


def recover_rejected_polls(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of the polls that a capture rejects because their page has the older layout.

    They land like those of ``capture_to_snapshots``; returns one row per recovered poll, of the same form.
    """
    out = os.path.join(run_dir(spark, "recover"), "polls")
    recover_snapshots(poll_responses(spark, root), out)
    return _landed_snapshots(spark, out)


def capture_all_matches(spark: SparkSession, root: str, within_seconds: int = 600) -> DataFrame:
    """Lands a snapshot of every match in the score feed, each with the page about it nearest in time.

    Returns one row per landed snapshot: the match's ``poll_id, position`` in the feed and ``match_id``, and
    its page's ``page_poll_id, page_captured_at, run_rates, commentary``.
    """
    out = os.path.join(run_dir(spark, "capture_all"), "matches")
    pairs = C.pair_all_matches(poll_responses(spark, root), within_seconds)
    pairs.select(
        "poll_id", F.col("position").cast("int").alias("position"), "match_id", "page_poll_id", "page_captured_at", "run_rates", "commentary",
        *[value.alias(name) for name, value in _landing_columns(pairs, None).items()],
    ).write.parquet(out)
    return spark.read.parquet(out).drop("file_name", "landed_at", "line")


def reject_failed_records(spark: SparkSession, root: str) -> DataFrame:
    """One reason for every poll that yields no snapshot."""
    polls = C.combine_polls(poll_responses(spark, root))
    return polls.filter(F.col("reason").isNotNull()).select("poll_id", "reason")


def reject_reason_daily(spark: SparkSession, root: str) -> DataFrame:
    """Failed polls per UTC day (of the poll's first capture) and reason."""
    responses = poll_responses(spark, root)
    first_seen = responses.groupBy("poll_id").agg(F.min("captured_at").alias("first_at"))
    failed = C.combine_polls(responses).filter(F.col("reason").isNotNull()).select("poll_id", "reason")
    return (
        failed.join(first_seen, "poll_id")
        .groupBy(utc_date("first_at").alias("day"), "reason")
        .agg(F.countDistinct("poll_id").alias("polls"))
    )


def _passing_api(spark: SparkSession, root: str) -> DataFrame:
    api = poll_responses(spark, root).filter(F.col("source") == "api")
    return C.parse_api(api).filter(F.col("api_http_ok") & F.col("api_object") & F.col("api_status"))


def pick_match(spark: SparkSession, root: str) -> DataFrame:
    """Every match carried in each valid API response, with its position; position 1 is picked."""
    api = _passing_api(spark, root).select(
        "poll_id", F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>").alias("data")
    )
    elems = api.select("poll_id", F.posexplode("data").alias("position", "elem"))
    is_object = F.coalesce(F.schema_of_variant("elem").startswith("OBJECT"), F.lit(False))
    return elems.select(
        "poll_id",
        F.col("position").cast("int").alias("position"),
        is_object.alias("is_object"),
        F.when(is_object, lenient_long(F.try_variant_get("elem", "$.match_id", "string"))).alias("match_id"),
        (F.col("position") == 1).alias("picked"),
    ).dropDuplicates(["poll_id", "position"])


def project_match_fields(spark: SparkSession, root: str) -> DataFrame:
    """The 35 named fields of each picked match as text (nested values as compact JSON)."""
    api = _passing_api(spark, root).filter(F.col("api_has_match"))
    elem_text = F.get(F.from_json("body", "data array<string>")["data"], 1)
    fields = F.from_json(elem_text, "map<string,string>")
    names = F.lit(MATCH_FIELDS)
    return api.select(
        "poll_id",
        F.map_from_arrays(names, F.array(*[fields[k] for k in MATCH_FIELDS])).alias("fields"),
        F.size(F.filter(F.map_keys(fields), lambda k: ~F.array_contains(names, k))).cast("int").alias("dropped"),
    ).dropDuplicates(["poll_id"])


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return poll_responses(spark, root).filter((F.col("source") == "page") & F.col("body").isNotNull())


def html_select_all(spark: SparkSession, root: str, tag: str = "td", cls: str = "sc-cell") -> DataFrame:
    """Stripped text of every element with ``tag`` and class token ``cls``, per page."""
    found = select_texts("body", {"cells": (tag, cls, "token")})
    return (
        _pages(spark, root)
        .select("poll_id", F.transform(found["cells"], strip_unicode).alias("cells"))
        .dropDuplicates(["poll_id"])
    )


def html_select_first(
    spark: SparkSession, root: str,
    run_rate_class: str = "sc-rr strip", commentary_class: str = "sc-comm item",
) -> DataFrame:
    """Unstripped text of the first run-rate and commentary div of each page."""
    found = select_texts("body", {"rates": ("div", run_rate_class, "whole"),
                                  "comments": ("div", commentary_class, "whole")})
    return (
        _pages(spark, root)
        .select(
            "poll_id",
            F.get(found["rates"], 0).alias("run_rates_raw"),
            F.get(found["comments"], 0).alias("commentary"),
            F.size(found["comments"]).cast("int").alias("comment_divs"),
        )
        .dropDuplicates(["poll_id"])
    )


def extract_player_details(spark: SparkSession, root: str) -> DataFrame:
    """The positional player record of each usable page."""
    pages = C.parse_page(_pages(spark, root)).filter(C.page_passes())
    return pages.select(
        "poll_id", C.player_details(F.col("cells"), F.col("run_rates_raw"), F.col("commentary")).alias("details")
    ).dropDuplicates(["poll_id"])


def api_page_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose picked API match and scraped page name different matches."""
    responses = poll_responses(spark, root)
    snapshots = C.combine_polls(responses).filter(F.col("reason").isNull()).select(
        "poll_id", F.col("match_id").alias("api_match_id"))
    page_ids = (
        responses.filter(F.col("source") == "page")
        .select("poll_id", C.page_match_id("url").alias("page_match_id"))
        .groupBy("poll_id").agg(F.max("page_match_id").alias("page_match_id"))
    )
    joined = snapshots.join(page_ids, "poll_id", "left")
    differ = (F.col("api_match_id") != F.col("page_match_id")) | F.col("api_match_id").isNull() \
        | F.col("page_match_id").isNull()
    return joined.filter(differ).select("poll_id", "api_match_id", "page_match_id")


def selector_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, fetched pages that fit the current layout, the old layout or neither."""
    pages = poll_responses(spark, root).filter((F.col("source") == "page") & (F.col("http_status") == 200))
    found = select_texts("body", {
        "cells": ("td", "sc-cell", "token"),
        "old_cells": ("td", "score-td", "token"),
        "rates": ("div", "sc-rr strip", "whole"),
        "comments": ("div", "sc-comm item", "whole"),
    })

    def has(name):
        return F.coalesce(F.size(found[name]) > 0, F.lit(False))

    layout = (
        F.when(has("cells") & has("rates") & has("comments"), "current")
        .when(has("old_cells"), "old")
        .otherwise("other")
    )
    per_page = pages.select("poll_id", "captured_at", layout.alias("layout")).dropDuplicates(["poll_id"])
    return per_page.groupBy(utc_date("captured_at").alias("day")).agg(
        F.count("*").alias("pages"),
        F.count(F.when(F.col("layout") == "current", 1)).alias("current"),
        F.count(F.when(F.col("layout") == "old", 1)).alias("old"),
        F.count(F.when(F.col("layout") == "other", 1)).alias("other"),
    )


def poll_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests and failures per UTC hour and source, identical repeats counted once."""
    # Rows equal in poll and source are copies, so deduplicating the projection is exact
    # and shuffles no bodies.
    rows = poll_responses(spark, root).select("poll_id", "source", "captured_at", "http_status").dropDuplicates()
    status = F.col("http_status")
    return rows.groupBy(utc_floor("captured_at", 3600).alias("hour"), "source").agg(
        F.count("*").alias("requests"),
        F.count(F.when(status.between(200, 399), 1)).alias("ok"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_error"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_error"),
        F.count(F.when(status.isNull(), 1)).alias("no_response"),
    )


__all__ = [
    "land_snapshots", "capture_to_snapshots", "reject_failed_records", "reject_reason_daily", "pick_match",
    "project_match_fields", "html_select_all", "html_select_first", "extract_player_details",
    "api_page_mismatch", "selector_drift_daily", "poll_health_hourly", "http_ok",
]


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    """The pairing of each poll's two responses: which arrived, which passed, and the outcome.

    One row per poll: ``captured_at`` (latest of its rows), ``has_api`` / ``has_page``,
    ``api_ok`` / ``page_ok`` (the source passed its checks), the picked ``match_id`` and
    ``reason`` (null when the poll yields a snapshot).
    """
    polls = C.combine_polls(poll_responses(spark, root))
    return polls.select(
        "poll_id", "captured_at",
        F.col("reason").isNull().alias("snapshot"),
        F.col("reason"), F.col("match_id"),
    )
