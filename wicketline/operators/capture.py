"""From captured HTTP responses to landed snapshots.

Each poll captures two responses: the JSON score feed (``api``) and the HTML score page
(``page``). The API body is checked (status code, JSON object, truthy ``status``, a
``data`` array whose element 1 is an object) and its picked match keeps the 35 feed
fields. The page yields the positional player record: kept score cells, cleaned run
rates and raw commentary. A poll becomes a snapshot only when both sources pass;
otherwise it gets exactly one reject reason.

Everything but the HTML text extraction is built-in Spark. Responses are parsed where
they are read, so the one shuffle (grouping the two rows of a poll) moves small parsed
rows rather than page bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.html import select_texts
from ..functions.snapshot import MATCH_FIELDS
from ..functions.values import clean_run_rates, lenient_long, strip_unicode
from ..session import run_dir

# Selectors of the current page layout: score cells by class token, run rates and
# commentary by whole class.
CELL_SELECTOR = ("td", "sc-cell", "token")
RUN_RATE_SELECTOR = ("div", "sc-rr strip", "whole")
COMMENTARY_SELECTOR = ("div", "sc-comm item", "whole")
# Selectors for cells, run rates and commentary of each known page layout, the current one first.
CURRENT_LAYOUT = (CELL_SELECTOR, RUN_RATE_SELECTOR, COMMENTARY_SELECTOR)
OLDER_LAYOUT = (("td", "score-td", "token"), ("div", "rr-bar top", "whole"), ("div", "comm-line", "whole"))

# Cell positions the player record keeps: first batter 0-5, second batter 8-13,
# first bowler 16-21, second bowler 26-31.
KEPT_CELLS = [*range(0, 6), *range(8, 14), *range(16, 22), *range(26, 32)]

# Reject reasons, in the order they are tested.
REASONS = [
    "missing_source", "api_http_error", "bad_json", "status_false", "no_match",
    "page_http_error", "no_run_rates", "no_commentary",
]

_NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def http_ok(status) -> Column:
    """A response passes unless it failed outright or has a 4xx or 5xx status."""
    status = F.col(status) if isinstance(status, str) else status
    return status.isNotNull() & ~status.between(400, 599)


def _truthy(value: Column) -> Column:
    """Truth of a JSON value: missing, null, false, 0, "", [] and {} are false."""
    text = F.to_json(value)
    kind = F.schema_of_variant(value)
    zero = kind.rlike(_NUMERIC_KIND) & (F.try_variant_get(value, "$", "double") == 0)
    return value.isNotNull() & ~text.isin("null", "false", '""', "[]", "{}") & ~F.coalesce(zero, F.lit(False))


def parse_api(df: DataFrame, index: int = 1) -> DataFrame:
    """Adds the checks and the picked match of API responses.

    New columns: ``api_http_ok``, ``api_object`` (body is a JSON object), ``api_status``
    (truthy status), ``api_has_match`` (``data`` is an array whose element ``index`` is
    an object), ``api_match`` (that element as a variant) and ``api_match_id``.
    """
    v = F.try_parse_json("body")
    return (
        df.withColumn("_v", v)
        .withColumn("api_http_ok", http_ok("http_status"))
        .withColumn("api_object", F.col("_v").isNotNull() & F.col("body").rlike(r"^[ \t\r\n]*\{"))
        .withColumn("api_status", F.col("api_object") & _truthy(F.try_variant_get(F.col("_v"), "$.status", "variant")))
        .withColumn("_elem", F.try_variant_get(F.col("_v"), f"$.data[{index}]", "variant"))
        .withColumn(
            "api_has_match",
            F.coalesce(F.startswith(F.to_json(F.col("_elem")), F.lit("{")), F.lit(False)),
        )
        .withColumn("api_match", F.when(F.col("api_has_match"), F.col("_elem")))
        .withColumn("api_match_id", lenient_long(F.try_variant_get(F.col("api_match"), "$.match_id", "string")))
        .drop("_v", "_elem")
    )


def api_passes() -> Column:
    return F.col("api_http_ok") & F.col("api_object") & F.col("api_status") & F.col("api_has_match")


def match_details(match: Column) -> Column:
    """The 35 feed fields of a picked match, each a variant keeping its JSON type."""
    return F.struct(*[F.try_variant_get(match, f"$.{name}", "variant").alias(name) for name in MATCH_FIELDS])


def parse_page(df: DataFrame, layouts=(CURRENT_LAYOUT,)) -> DataFrame:
    """Adds the texts the page selectors find and the page checks.

    A page is parsed once for all ``layouts`` and read in the first one whose run rates and commentary it
    has, else in the first. New columns: ``page_http_ok``, ``layout`` (number of the one it is read in), ``cells``
    (stripped cell texts in document order), ``run_rates_raw`` and ``commentary`` (first match, unstripped),
    ``comment_divs`` and ``run_rate_divs`` (match counts).
    """
    names = ("cells", "rates", "comments")
    found = select_texts("body", {f"{name}{i}": selector for i, layout in enumerate(layouts)
                                  for name, selector in zip(names, layout, strict=True)})
    layout = F.coalesce(*[
        F.when((F.size(F.col(f"_found.rates{i}")) > 0) & (F.size(F.col(f"_found.comments{i}")) > 0), F.lit(i)) for i in range(len(layouts))
    ], F.lit(0))

    def texts(name: str) -> Column:
        return F.get(F.array(*[F.col(f"_found.{name}{i}") for i in range(len(layouts))]), F.col("layout"))

    return (
        df.withColumn("_found", found)
        .withColumn("page_http_ok", http_ok("http_status"))
        .withColumn("layout", layout)
        .withColumn("cells", F.transform(texts("cells"), strip_unicode))
        .withColumn("run_rates_raw", F.get(texts("rates"), 0))
        .withColumn("commentary", F.get(texts("comments"), 0))
        .withColumn("run_rate_divs", F.size(texts("rates")).cast("int"))
        .withColumn("comment_divs", F.size(texts("comments")).cast("int"))
        .drop("_found")
    )


def player_details(cells: Column, run_rates_raw: Column, commentary: Column) -> Column:
    """The positional player record: kept cells by decimal position, run rates, commentary."""
    kept = F.lit(KEPT_CELLS)
    entries = F.filter(
        F.transform(cells, lambda x, i: F.struct(i.cast("string").alias("key"), x.alias("value"))),
        lambda e: F.array_contains(kept, e["key"].cast("int")),
    )
    extras = F.array(
        F.struct(F.lit("run_rates").alias("key"), clean_run_rates(run_rates_raw).alias("value")),
        F.struct(F.lit("commentary").alias("key"), commentary.alias("value")),
    )
    return F.map_from_entries(F.concat(entries, extras))


def page_passes() -> Column:
    return F.col("page_http_ok") & F.col("run_rates_raw").isNotNull() & F.col("commentary").isNotNull()


def combine_polls(responses: DataFrame, index: int = 1, layouts=(CURRENT_LAYOUT,)) -> DataFrame:
    """One row per poll with both sources parsed, a snapshot where both pass, else a reason.

    Output: ``poll_id``, ``captured_at`` (latest of the poll's rows), ``reason`` (null for a
    snapshot), ``match_id``, ``match_details`` (struct of variants), ``player_details``
    (map), ``run_rates``, ``commentary``, ``cells`` (count of score cells) and the page's ``layout``.
    """
    api = parse_api(responses.filter(F.col("source") == "api"), index).select(
        "poll_id", "captured_at",
        F.lit(True).alias("has_api"), F.lit(False).alias("has_page"),
        "api_http_ok", "api_object", "api_status", "api_has_match", "api_match_id",
        F.to_json(match_details(F.col("api_match")), {"ignoreNullFields": "false"}).alias("match_json"),
        F.lit(None).cast("boolean").alias("page_http_ok"),
        F.lit(None).cast("string").alias("run_rates_raw"),
        F.lit(None).cast("string").alias("commentary"),
        F.lit(None).cast("array<string>").alias("cells"),
        F.lit(None).cast("int").alias("layout"),
    )
    page = parse_page(responses.filter(F.col("source") == "page"), layouts).select(
        "poll_id", "captured_at",
        F.lit(False).alias("has_api"), F.lit(True).alias("has_page"),
        *[F.lit(None).cast("boolean").alias(c) for c in ("api_http_ok", "api_object", "api_status", "api_has_match")],
        F.lit(None).cast("bigint").alias("api_match_id"),
        F.lit(None).cast("string").alias("match_json"),
        "page_http_ok", "run_rates_raw", "commentary", "cells", "layout",
    )

    def pick(c):
        # Repeated rows of a poll and source are copies, so any one stands for them all.
        return F.first(c, ignorenulls=True).alias(c)

    polls = api.unionByName(page).groupBy("poll_id").agg(
        F.max("captured_at").alias("captured_at"),
        F.max("has_api").alias("has_api"),
        F.max("has_page").alias("has_page"),
        *[pick(c) for c in ("api_http_ok", "api_object", "api_status", "api_has_match", "api_match_id",
                            "match_json", "page_http_ok", "run_rates_raw", "commentary", "cells", "layout")],
    )
    reason = (
        F.when(~(F.col("has_api") & F.col("has_page")), "missing_source")
        .when(~F.col("api_http_ok"), "api_http_error")
        .when(~F.col("api_object"), "bad_json")
        .when(~F.col("api_status"), "status_false")
        .when(~F.col("api_has_match"), "no_match")
        .when(~F.col("page_http_ok"), "page_http_error")
        .when(F.col("run_rates_raw").isNull(), "no_run_rates")
        .when(F.col("commentary").isNull(), "no_commentary")
    )
    return polls.select(
        "poll_id", "captured_at",
        reason.alias("reason"),
        F.col("api_match_id").alias("match_id"),
        F.col("match_json"),
        player_details(F.col("cells"), F.col("run_rates_raw"), F.col("commentary")).alias("player_details"),
        clean_run_rates(F.col("run_rates_raw")).alias("run_rates"),
        F.col("commentary"),
        F.size("cells").cast("int").alias("cells"),
        "layout",
    )


def page_match_id(url) -> Column:
    """The match a score page is about, from its address."""
    digits = F.regexp_extract(url, r".*-(\d+)/score", 1)
    return F.when(digits != "", digits.try_cast("long"))


def feed_matches(responses: DataFrame) -> DataFrame:
    """Every match with an id in a passing API response: ``poll_id, position, match_id, match_json, captured_at``."""
    api = parse_api(responses.filter(F.col("source") == "api")).filter(F.col("api_http_ok") & F.col("api_object") & F.col("api_status"))
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    found = api.select("poll_id", "captured_at", F.posexplode(data).alias("position", "match")).filter(
        F.coalesce(F.schema_of_variant("match").startswith("OBJECT"), F.lit(False)))
    return found.select(
        "poll_id", "captured_at", "position", lenient_long(F.try_variant_get("match", "$.match_id", "string")).alias("match_id"),
        F.to_json(match_details(F.col("match")), {"ignoreNullFields": "false"}).alias("match_json"),
    ).filter(F.col("match_id").isNotNull()).dropDuplicates(["poll_id", "position"])


def pair_all_matches(responses: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Every match of the feed with the page about it that was captured nearest in time.

    Pages of any poll serve, at most ``within_seconds`` before or after; ties go to the smaller poll id. Times are
    cut into spans of that length, so a match meets only the pages of its own span and the two beside it. Pages are
    parsed and written first: a match is compared by the times of pages, and only the nearest one's texts join it.
    Output: ``poll_id, position, match_id, match_json, captured_at`` of the match and
    ``page_poll_id, page_captured_at, player_details, run_rates, commentary`` of its page.
    """
    span = F.floor(F.unix_seconds("captured_at") / within_seconds)
    pages = parse_page(responses.filter(F.col("source") == "page")).filter(page_passes()).select(
        F.col("poll_id").alias("page_poll_id"), F.col("captured_at").alias("page_captured_at"), page_match_id("url").alias("match_id"),
        span.alias("span"), player_details(F.col("cells"), F.col("run_rates_raw"), F.col("commentary")).alias("player_details"),
        clean_run_rates(F.col("run_rates_raw")).alias("run_rates"), "commentary",
    ).dropDuplicates(["page_poll_id"])
    written = run_dir(responses.sparkSession, "parsed_pages")
    pages.write.parquet(written)
    pages = responses.sparkSession.read.schema(pages.schema).parquet(written)
    matches = feed_matches(responses)
    apart = F.abs(F.unix_micros("captured_at") - F.unix_micros("page_captured_at"))
    near = matches.select("poll_id", "position", "match_id", "captured_at", F.explode(F.array(span - 1, span, span + 1)).alias("span")).join(
        pages.select("match_id", "span", "page_poll_id", "page_captured_at"), ["match_id", "span"]).filter(apart <= within_seconds * 1_000_000)
    nearest = near.groupBy("poll_id", "position").agg(F.min(F.struct(apart, "page_poll_id"))["page_poll_id"].alias("nearest"))
    return matches.join(nearest, ["poll_id", "position"]).join(pages.drop("match_id", "span"), F.col("nearest").eqNullSafe(F.col("page_poll_id"))).select(
        *matches.columns, "page_poll_id", "page_captured_at", "player_details", "run_rates", "commentary")


def snapshot_json(polls: DataFrame) -> Column:
    """The landed snapshot line: ``{"match_details": {...}, "player_details": {...}}``."""
    return F.concat(
        F.lit('{"match_details": '), F.col("match_json"),
        F.lit(', "player_details": '), F.to_json(F.col("player_details")), F.lit("}"),
    )


def snapshot_file_name(captured_at) -> Column:
    """``snap_yyyy-MM-dd_HH-mm-ss.json`` from a capture time (UTC)."""
    captured_at = F.col(captured_at) if isinstance(captured_at, str) else captured_at
    stamp = F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd_HH-mm-ss")
    return F.concat(F.lit("snap_"), stamp, F.lit(".json"))
