"""Forecast of the final first-innings total from each live score of a limited-overs match.

The runs still to come are fitted as ``balls left * (a + b * runs + c * wickets)``, by least squares over other matches of
the same format. Every match adds the rounded averages of its own snapshots to whole-number sums, so taking a match out
of the sums leaves exactly what the others say: neither its outcome nor its other snapshots touch its forecasts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import by_value
from ..functions.snapshot import m
from ..functions.values import overs_to_balls, scoreboard_part
from ..operators import feed as FD
from ..sources.feed import snapshot_lines
from .analytics import last_snapshots

FULL_BALLS = {"T20": 120, "ODI": 300}
# With fewer other matches, the run rate so far is projected instead.
MIN_MATCHES = 10
TERMS = ("x0", "x1", "x2")
SUMS = [f"{a}_{b}" for i, a in enumerate(TERMS) for b in (*TERMS[i:], "y")] + ["total", "matches"]
FITTED = "match_id bigint, match_type string, mean_total double, c0 double, c1 double, c2 double"


def first_innings(snaps: DataFrame) -> DataFrame:
    """Live scores of limited-overs matches while only one side has batted, with that side's total in the end."""
    def scores(side: str):
        return F.when(m(f"team_{side}_scores") != "", m(f"team_{side}_scores"))

    a, b = scores("a"), scores("b")
    one = F.when(a.isNotNull() & b.isNull(), "a").when(b.isNotNull() & a.isNull(), "b")
    score = F.coalesce(a, b)
    full = F.coalesce(*[F.when(m("match_type") == name, balls) for name, balls in FULL_BALLS.items()])
    live = snaps.filter(m("match_type").isin(*FULL_BALLS) & one.isNotNull()).select(
        "match_id", "captured_at", m("match_type").alias("match_type"), one.alias("side"),
        scoreboard_part(score, 0).alias("runs"), scoreboard_part(score, 1).alias("wickets"), full.cast("long").alias("full"),
        overs_to_balls(F.when(one == "a", m("team_a_over")).otherwise(m("team_b_over"))).alias("balls"),
    ).filter("runs is not null and wickets is not null")
    last = last_snapshots(snaps, a.alias("a"), b.alias("b")).select("match_id", "a", "b")
    final = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.when(F.col("side") == "a", F.col("a")).otherwise(F.col("b")))
    return live.join(last, "match_id").withColumn("actual_total", scoreboard_part(final, 0)).drop("a", "b", "side")


def fit_others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coefficients for each match, from the sums over the other matches of its format."""
    for batch in batches:
        def term(a: str, b: str) -> np.ndarray:
            return batch[f"{min(a, b)}_{max(a, b)}"].to_numpy(float)

        products = np.stack([np.stack([term(a, b) for b in TERMS], -1) for a in TERMS], -2)
        targets = np.stack([term(a, "y") for a in TERMS], -1)
        # Terms of equal size, and a slight pull to zero, keep the equations solvable for any scores.
        size = np.sqrt(np.maximum(np.diagonal(products, axis1=1, axis2=2), 1))
        scaled = products / size[:, :, None] / size[:, None, :] + 1e-4 * np.eye(len(TERMS))
        found = np.linalg.solve(scaled, (targets / size)[..., None])[..., 0] / size
        yield batch[["match_id", "match_type"]].assign(
            mean_total=batch["total"] / batch["matches"], c0=found[:, 0], c1=found[:, 1], c2=found[:, 2])


def forecast(live: DataFrame) -> DataFrame:
    """Adds ``predicted_total`` to the rows of ``first_innings``."""
    by_value(__name__)
    left = F.greatest(F.col("full") - F.col("balls"), F.lit(0))
    rows = live.withColumns({"x0": left, "x1": left * F.col("runs"), "x2": left * F.col("wickets")})
    known = rows.filter("actual_total is not null and balls > 0").withColumn("y", F.col("actual_total") - F.col("runs"))
    own = known.groupBy("match_id", "match_type").agg(
        *[F.round(F.avg(F.col(name[:2]) * F.col(name[3:]))).cast("long").alias(name) for name in SUMS[:-2]],
        F.round(F.avg("actual_total")).cast("long").alias("total"), F.lit(1).cast("long").alias("matches"))
    # One row per format, of which there are two.
    totals = own.groupBy("match_type").agg(*[F.sum(name).alias(f"all_{name}") for name in SUMS])
    others = rows.select("match_id", "match_type").distinct().join(own, ["match_id", "match_type"], "left").join(
        F.broadcast(totals), "match_type").select(
        "match_id", "match_type", *[(F.col(f"all_{name}") - F.coalesce(name, F.lit(0))).alias(name) for name in SUMS])
    fitted = others.filter(F.col("matches") >= MIN_MATCHES).mapInPandas(fit_others, FITTED)
    to_come = F.col("c0") * F.col("x0") + F.col("c1") * F.col("x1") + F.col("c2") * F.col("x2")
    projected = F.when(F.col("balls") > 0, F.col("runs") * F.col("full") / F.col("balls"))
    # Without a usable number of overs, the usual total of other matches stands in.
    predicted = F.coalesce(F.col("runs") + to_come, F.col("mean_total"), projected, F.col("runs").cast("double"))
    return rows.join(fitted, ["match_id", "match_type"], "left").withColumn(
        "predicted_total", F.greatest(predicted, F.col("runs").cast("double")))


def forecast_first_innings(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and, once the other side has batted, actual total for every live first-innings score."""
    live = first_innings(FD.snapshots(snapshot_lines(spark, root)))
    return forecast(live).select("match_id", "captured_at", "runs", "wickets", "predicted_total", "actual_total")
