"""Match, player and trend analytics over the landed feed.

All queries start from the distinct qualifying snapshots (``operators.feed``) and use
aggregates that combine map-side (``max_by``, ``min_by``, sums, counts); windows run only
over already aggregated rows (overs of an innings, matches of a team), never over raw
snapshots, so a hot match does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.snapshot import m, p
from ..functions.values import lenient_long, overs_to_balls, parse_utc, ratio, scoreboard_part, strip_unicode, to_decimal
from ..operators import feed as FD
from ..sources.feed import snapshot_lines

# Result text: "<team> won by <n> runs|wickets" (the phrase "won by" in any case).
RESULT_PATTERN = r"^(.*?)\s+(?i:won by)\s+(\d+)\s+(runs|wickets)$"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return FD.snapshots(snapshot_lines(spark, root))


def match_state(snaps: DataFrame) -> DataFrame:
    """Per match: snapshot count, last capture time and both teams' state at the last snapshot."""
    state = F.struct(*FD.team_state("a"), *FD.team_state("b"))
    per_match = snaps.groupBy("match_id").agg(
        F.count("*").alias("snapshots"),
        F.max("captured_at").alias("last_captured_at"),
        FD.last_of(state).alias("s"),
    )

    def s(c):
        return F.col("s")[c]

    return per_match.select(
        "match_id", "snapshots", "last_captured_at",
        s("team_a").alias("team_a"), s("team_a_runs").alias("team_a_runs"),
        s("team_a_wickets").alias("team_a_wickets"),
        ratio(s("team_a_runs"), s("team_a_balls"), 6.0).alias("team_a_run_rate"),
        s("team_b").alias("team_b"), s("team_b_runs").alias("team_b_runs"),
        s("team_b_wickets").alias("team_b_wickets"),
        ratio(s("team_b_runs"), s("team_b_balls"), 6.0).alias("team_b_run_rate"),
        FD.leader(s("team_a"), s("team_a_runs"), s("team_b"), s("team_b_runs")).alias("leader"),
    )


def match_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Latest score, run rates and leader of each match, from its most recent snapshot."""
    return match_state(_snapshots(spark, root))


def match_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive fields of each match, each from the last snapshot that has it."""
    def text(name: str) -> Column:
        found = strip_unicode(m(name))
        return F.when(found != "", found)

    ids = {name: lenient_long(m(name)) for name in ("series_id", "venue_id", "team_a_id", "team_b_id")}
    texts = {name: text(name) for name in ("series", "venue", "match_type", "team_a", "team_b", "toss")}
    fields = ids | texts | {"match_name": text("matchs"), "start_time": parse_utc(m("date_time"))}
    order = ("match_name", "match_type", "start_time", "series_id", "series", "venue_id", "venue", "team_a_id", "team_a",
             "team_b_id", "team_b", "toss")
    rows = _snapshots(spark, root).select(
        "match_id", "captured_at", "landed_at", "line", *[fields[name].alias(name) for name in order])
    # Rows whose ordering is null take no part in max_by.
    return rows.groupBy("match_id").agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), FD.recency())).alias(name) for name in order])


def match_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Last figures of every batter and bowler seen in an innings, from all listed positions."""
    bat = lenient_long(m("batting_team"))
    scores = F.when(bat == lenient_long(m("team_a_id")), m("team_a_scores")).when(
        bat == lenient_long(m("team_b_id")), m("team_b_scores"))

    def listed(role: str, place: int, name: str, runs: str, balls: Column, wickets: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.lit(-place).alias("place"), FD.player(name).alias("player"),
                        FD.long_cell(runs).alias("runs"), balls.alias("balls"), wickets.alias("wickets"))

    none = F.lit(None).cast("long")
    places = [
        listed("bat", 0, "0", "1", FD.long_cell("2"), none),
        listed("bat", 1, "8", "9", FD.long_cell("10"), none),
        listed("bowl", 0, "16", "19", overs_to_balls(p("17")), FD.long_cell("20")),
        listed("bowl", 1, "26", "29", overs_to_balls(p("27")), FD.long_cell("30")),
    ]
    snaps = _snapshots(spark, root).filter(scores != "").select(
        "match_id", "captured_at", "landed_at", "line", bat.alias("batting_team_id"),
        F.size(F.split(scores, " & ")).alias("innings"), F.array(*places).alias("listed"),
    )
    # The last snapshot that lists the same players in the same places has the last figures of them all, so only
    # that one is divided into a row for each player.
    together = [F.col("listed")[i]["player"].alias(f"player_{i}") for i in range(len(places))]
    last = F.max(F.struct("captured_at", "landed_at", "line", "listed")).alias("last")
    rows = snaps.groupBy("match_id", "batting_team_id", "innings", *together).agg(last).select(
        "match_id", "batting_team_id", "innings", "last.captured_at", "last.landed_at", "last.line", F.inline("last.listed"),
    ).filter(F.col("player").isNotNull())
    figures = F.max_by(F.struct("runs", "balls", "wickets"), F.struct("captured_at", "landed_at", "line", "place"))
    keys = ["match_id", "batting_team_id", "innings", "role", "player"]
    return rows.groupBy(*keys).agg(figures.alias("figures")).select(*keys, "figures.*")


def _total(c: str) -> Column:
    """Sum of one figure over innings, ignoring nulls (0 when all are null)."""
    return F.coalesce(F.sum(F.col("fig")[c]), F.lit(0)).cast("long").alias(c)


def batting_stats(snaps: DataFrame) -> DataFrame:
    """Per player: innings and summed last figures of the first-listed batter."""
    rows = snaps.select(
        "match_id", "captured_at", "landed_at", "line",
        lenient_long(m("batting_team")).alias("team"),
        FD.player("0").alias("player"),
        F.struct(*[FD.long_cell(k).alias(n) for k, n in
                   (("1", "runs"), ("2", "balls"), ("3", "fours"), ("4", "sixes"))]).alias("fig"),
    ).filter(F.col("player").isNotNull())
    innings = rows.groupBy("match_id", "team", "player").agg(FD.last_of(F.col("fig")).alias("fig"))
    total = _total
    per_player = innings.groupBy("player").agg(
        F.count("*").alias("innings"), total("runs"), total("balls"), total("fours"), total("sixes"))
    return per_player.withColumn("strike_rate", ratio("runs", "balls", 100.0))


def player_batting_stats(spark: SparkSession, root: str) -> DataFrame:
    """Batting totals per player from each innings' last observed figures."""
    return batting_stats(_snapshots(spark, root))


def bowling_stats(snaps: DataFrame) -> DataFrame:
    """Per player: innings and summed last figures of the first-listed bowler."""
    rows = snaps.select(
        "match_id", "captured_at", "landed_at", "line",
        lenient_long(m("balling_team")).alias("team"),
        FD.player("16").alias("player"),
        F.struct(
            overs_to_balls(p("17")).alias("balls"),
            FD.long_cell("18").alias("maidens"),
            FD.long_cell("19").alias("runs"),
            FD.long_cell("20").alias("wickets"),
        ).alias("fig"),
    ).filter(F.col("player").isNotNull())
    innings = rows.groupBy("match_id", "team", "player").agg(FD.last_of(F.col("fig")).alias("fig"))
    total = _total
    per_player = innings.groupBy("player").agg(
        F.count("*").alias("innings"), total("balls"), total("maidens"), total("runs"), total("wickets"))
    return per_player.withColumn("economy", ratio("runs", "balls", 6.0))


def player_bowling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bowling totals per player from each innings' last observed figures."""
    return bowling_stats(_snapshots(spark, root))


def performance_trends(spark: SparkSession, root: str) -> DataFrame:
    """Runs per over and the three-over moving average of the gain, per match and batting side."""
    snaps = _snapshots(spark, root)
    bat = lenient_long(m("batting_team"))
    a_id, b_id = lenient_long(m("team_a_id")), lenient_long(m("team_b_id"))
    side = F.when(bat == a_id, "a").when(bat == b_id, "b")
    runs = F.when(side == "a", scoreboard_part(m("team_a_scores"), 0)).when(
        side == "b", scoreboard_part(m("team_b_scores"), 0))
    balls = F.when(side == "a", overs_to_balls(m("team_a_over"))).when(
        side == "b", overs_to_balls(m("team_b_over")))
    rows = snaps.select(
        "match_id", "captured_at", "landed_at", "line",
        bat.alias("batting_team_id"), runs.alias("runs"), balls.alias("balls"),
    ).filter(F.col("batting_team_id").isNotNull() & side.isNotNull()
             & F.col("runs").isNotNull() & F.col("balls").isNotNull())
    per_over = rows.groupBy("match_id", "batting_team_id", F.ceil(F.col("balls") / 6).cast("long").alias("over")) \
        .agg(FD.last_of(F.col("runs")).alias("score"))
    w = Window.partitionBy("match_id", "batting_team_id").orderBy("over")
    gained = per_over.withColumn(
        "gain", F.col("score") - F.coalesce(F.lag("score").over(w), F.lit(0)))
    return gained.withColumn("avg_gain_3", F.avg("gain").over(w.rowsBetween(-2, 0))).select(
        "match_id", "batting_team_id", "over", "score", F.col("gain").cast("long").alias("gain"), "avg_gain_3")


def last_snapshots(snaps: DataFrame, *cols: Column) -> DataFrame:
    """Per match: capture time of its last snapshot and ``cols`` evaluated on it."""
    state = F.struct(F.col("captured_at").alias("_at"), *cols)
    return snaps.groupBy("match_id").agg(FD.last_of(state).alias("s")).select("match_id", "s.*")


def innings_of(snaps: DataFrame) -> DataFrame:
    """Innings-by-innings runs and wickets of both teams from each match's last snapshot."""
    last = last_snapshots(
        snaps,
        *[c for side in "ab" for c in (
            lenient_long(m(f"team_{side}_id")).alias(f"{side}_id"),
            m(f"team_{side}").alias(f"{side}_name"),
            m(f"team_{side}_scores").alias(f"{side}_scores"),
        )],
    )
    sides = [
        last.select("match_id", F.col(f"{side}_id").alias("team_id"), F.col(f"{side}_name").alias("team_name"),
                    F.col(f"{side}_scores").alias("scores"))
        for side in "ab"
    ]
    both = sides[0].unionByName(sides[1]).filter(F.col("scores").isNotNull() & (F.col("scores") != ""))
    parts = both.select("match_id", "team_id", "team_name",
                        F.posexplode(F.split("scores", " & ")).alias("pos", "part"))
    return parts.select(
        "match_id", "team_id", (F.col("pos") + 1).cast("int").alias("innings"), "team_name",
        scoreboard_part(F.col("part"), 0).alias("runs"), scoreboard_part(F.col("part"), 1).alias("wickets"),
    )


def innings_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each team's innings-by-innings runs and wickets in every match."""
    return innings_of(_snapshots(spark, root))


def results_of(snaps: DataFrame) -> DataFrame:
    """Final result per match with one: trimmed text, winner, margin, unit and tie flag."""
    text = F.trim(m("result"))
    with_result = snaps.filter(F.coalesce(text != "", F.lit(False)))
    per_match = with_result.groupBy("match_id").agg(FD.last_of(text).alias("result"))
    parsed = F.regexp_extract("result", RESULT_PATTERN, 1)
    won = F.col("result").rlike(RESULT_PATTERN)
    return per_match.select(
        "match_id", "result",
        F.when(won, parsed).alias("winner"),
        F.when(won, F.regexp_extract("result", RESULT_PATTERN, 2).try_cast("long")).alias("margin"),
        F.when(won, F.regexp_extract("result", RESULT_PATTERN, 3)).alias("unit"),
        F.lower("result").contains("tied").alias("tied"),
    )


def match_results(spark: SparkSession, root: str) -> DataFrame:
    """Winner, margin and tie flag of each match that has a result."""
    return results_of(_snapshots(spark, root))


def _team_results(snaps: DataFrame) -> DataFrame:
    """One row per (match with a result, team): series, team id and name, outcome, recency."""
    results = results_of(snaps)
    last = last_snapshots(
        snaps,
        lenient_long(m("series_id")).alias("series_id"),
        lenient_long(m("team_a_id")).alias("a_id"), m("team_a").alias("a_name"),
        lenient_long(m("team_b_id")).alias("b_id"), m("team_b").alias("b_name"),
    )
    joined = results.join(last, "match_id")
    teams = [joined.select("match_id", "series_id", "_at", "winner", "tied",
                           F.col(f"{s}_id").alias("team_id"), F.col(f"{s}_name").alias("team_name"))
             for s in "ab"]
    both = teams[0].unionByName(teams[1])
    outcome = (
        F.when(F.col("winner") == F.col("team_name"), "W")
        .when(F.col("winner").isNotNull(), "L")
        .when(F.col("tied"), "T")
    )
    return both.withColumn("outcome", outcome)


def series_standings(spark: SparkSession, root: str) -> DataFrame:
    """Played, won, lost, tied and no-result counts per team and series."""
    rows = _team_results(_snapshots(spark, root)).filter(F.col("series_id").isNotNull())
    o = F.col("outcome")
    return rows.groupBy("series_id", "team_id").agg(
        F.max_by("team_name", F.struct("_at", "match_id")).alias("team_name"),
        F.count("*").alias("played"),
        F.count(F.when(o == "W", 1)).alias("won"),
        F.count(F.when(o == "L", 1)).alias("lost"),
        F.count(F.when(o == "T", 1)).alias("tied"),
        F.count(F.when(o.isNull(), 1)).alias("no_result"),
    )


def team_recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Each team's last five decided results, most recent first."""
    rows = _team_results(_snapshots(spark, root)).filter(F.col("outcome").isNotNull())
    w = Window.partitionBy("team_id").orderBy(F.col("_at").desc(), F.col("match_id").desc())
    ranked = rows.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= 5).select(
        "team_id", F.col("position").cast("int").alias("position"), "match_id", "outcome")


def toss_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often the toss winner won, by the choice to bat or field."""
    snaps = _snapshots(spark, root)
    results = results_of(snaps).filter(F.col("winner").isNotNull())
    toss = F.trim(m("toss"))
    tosses = snaps.filter(F.coalesce(toss != "", F.lit(False))).groupBy("match_id").agg(
        FD.last_of(m("toss")).alias("toss"))
    sep = r"^(.*?) (?:elected to|chose to) (.*)$"
    rest = F.lower(F.regexp_extract("toss", sep, 2))
    decision = (
        F.when(~F.col("toss").rlike(sep), None)
        .when(rest.contains("bat"), "bat")
        .when(rest.contains("field") | rest.contains("bowl"), "field")
    )
    joined = results.join(tosses, "match_id").select(
        decision.alias("decision"), (F.regexp_extract("toss", sep, 1) == F.col("winner")).alias("won"))
    per = joined.filter(F.col("decision").isNotNull()).groupBy("decision").agg(
        F.count("*").alias("matches"), F.count(F.when(F.col("won"), 1)).alias("toss_winner_won"))
    return per.withColumn("share", ratio("toss_winner_won", "matches"))


def top_run_scorers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` batters with most runs (ties by name in binary order)."""
    top = batting_stats(_snapshots(spark, root)).orderBy(F.col("runs").desc(), F.col("player").asc()).limit(n)
    w = Window.orderBy(F.col("runs").desc(), F.col("player").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "player", "runs", "innings", "strike_rate")


def best_bowling_economy(spark: SparkSession, root: str, min_balls: int = 120, n: int = 10) -> DataFrame:
    """The ``n`` most economical bowlers among those with at least ``min_balls`` balls."""
    order = [F.col("economy").asc(), F.col("wickets").desc(), F.col("player").asc()]
    top = bowling_stats(_snapshots(spark, root)).filter(F.col("balls") >= min_balls).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "player", "balls", "runs", "wickets", "economy")


def venue_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Typical first-innings scores at each venue, over matches with a result."""
    snaps = _snapshots(spark, root)
    results = results_of(snaps).select("match_id")
    venues = last_snapshots(snaps, lenient_long(m("venue_id")).alias("venue_id"),
                            strip_unicode(m("venue")).alias("venue")).filter(F.col("venue_id").isNotNull())
    firsts = innings_of(snaps).filter((F.col("innings") == 1) & F.col("runs").isNotNull()) \
        .groupBy("match_id").agg(F.count("*").alias("n"), F.sum("runs").alias("total"))
    per_match = venues.join(results, "match_id").join(firsts, "match_id", "left")
    return per_match.groupBy("venue_id").agg(
        F.max_by("venue", F.struct("_at", "match_id")).alias("venue"),
        F.count("*").alias("matches"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("innings"),
        ratio(F.sum("total"), F.sum("n")).alias("avg_runs"),
    )


def batter_milestones(spark: SparkSession, root: str) -> DataFrame:
    """When each batter first reached fifty and a hundred in each match."""
    snaps = _snapshots(spark, root)
    rows = snaps.select(
        "match_id", "captured_at", "landed_at", "line", FD.player("0").alias("batter"),
        FD.long_cell("1").alias("runs"), FD.long_cell("2").alias("balls"),
    ).filter(F.col("batter").isNotNull() & (F.col("runs") >= 50))
    marks = rows.select("*", F.explode(F.array(F.lit(50), F.lit(100))).alias("milestone")) \
        .filter(F.col("runs") >= F.col("milestone"))
    first = F.struct("captured_at", "landed_at", "line")
    return marks.groupBy("match_id", "batter", F.col("milestone").cast("int").alias("milestone")).agg(
        F.min("captured_at").alias("reached_at"), F.min_by("balls", first).alias("balls"))


def run_rate_parse(spark: SparkSession, root: str) -> DataFrame:
    """Current and required run rates parsed from each snapshot's run-rate text."""
    snaps = _snapshots(spark, root).filter(p("run_rates").isNotNull())
    number = r"\s*:\s*([+-]?(?:\d+\.?\d*|\.\d+))"

    def rate(label):
        pat = rf"(?i){label}{number}"
        return F.when(p("run_rates").rlike(pat), F.regexp_extract(p("run_rates"), pat, 1).try_cast("double"))

    return snaps.select("match_id", "captured_at", rate(r"current\s*rr").alias("current_rr"),
                        rate(r"required\s*rr").alias("required_rr"))


def chase_equation(spark: SparkSession, root: str) -> DataFrame:
    """Runs needed, balls left and required rate from the chase text 'Need N from M'."""
    text = F.trim(m("need_run_ball"))
    snaps = _snapshots(spark, root).filter(F.coalesce(text != "", F.lit(False)))
    pat = r"(?i)^need\s+(\d+)(?:\s+runs?)?\s+from\s+(\d+)(?:\s+balls?)?$"
    ok = text.rlike(pat)
    rows = snaps.select(
        "match_id", "captured_at", text.alias("text"),
        F.when(ok, F.regexp_extract(text, pat, 1).try_cast("long")).alias("runs_needed"),
        F.when(ok, F.regexp_extract(text, pat, 2).try_cast("long")).alias("balls_left"),
    )
    return rows.withColumn("required_rate", ratio("runs_needed", "balls_left", 6.0))


def approx_distinct_batters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct batters per series (HyperLogLog++, relative error ``rsd``)."""
    snaps = _snapshots(spark, root)
    rows = snaps.select(lenient_long(m("series_id")).alias("series_id"),
                        F.explode(F.array(FD.player("0"), FD.player("8"))).alias("batter"))
    return rows.filter(F.col("series_id").isNotNull() & F.col("batter").isNotNull()).groupBy("series_id").agg(
        F.approx_count_distinct("batter", rsd).alias("distinct_batters"))


def approx_strike_rate_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the listed batter's strike rate per match format."""
    snaps = _snapshots(spark, root)
    rows = snaps.select(m("match_type").alias("match_type"), to_decimal(p("5"), 2).cast("double").alias("sr")) \
        .filter(F.col("match_type").isNotNull() & F.col("sr").isNotNull())
    return rows.groupBy("match_type").agg(
        F.count("*").alias("n"),
        F.percentile_approx("sr", 0.5, accuracy).alias("median"),
        F.percentile_approx("sr", 0.9, accuracy).alias("p90"),
    )


def approx_heavy_matches(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Matches holding at least ``share`` of all distinct snapshots.

    Per-match counts combine map-side into one small row per match, so they are exact at
    the cost of an approximation; the threshold is applied against the exact total.
    """
    per_match = _snapshots(spark, root).groupBy("match_id").agg(F.count("*").alias("snapshots"))
    total = per_match.agg(F.sum("snapshots").alias("total"))
    shares = per_match.join(F.broadcast(total)).withColumn("share", F.col("snapshots") / F.col("total"))
    return shares.filter(F.col("share") >= share).drop("total")


def player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Batting and bowling totals per player in one table, one row per role and player.

    ``rate`` is the strike rate for batting and the economy for bowling; figures a role
    does not have are null.
    """
    snaps = _snapshots(spark, root)
    batting = batting_stats(snaps).select(
        F.lit("batting").alias("role"), "player", "innings", "runs", "balls", "fours", "sixes",
        F.col("strike_rate").alias("rate"))
    bowling = bowling_stats(snaps).select(
        F.lit("bowling").alias("role"), "player", "innings", "runs", "balls", "maidens", "wickets",
        F.col("economy").alias("rate"))
    return batting.unionByName(bowling, allowMissingColumns=True).select(
        "role", "player", "innings", "runs", "balls", "fours", "sixes", "maidens", "wickets", "rate")
