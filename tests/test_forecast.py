"""Forecasts beat the projected run rate and learn nothing from their own match."""

from pyspark.sql import functions as F

from helpers import data_dir
from wicketline.operators import feed
from wicketline.plans import forecast
from wicketline.sources.feed import snapshot_lines


def test_forecast_beats_the_run_rate_and_ignores_its_own_match(spark, scratch_dir):
    forecast.first_innings(feed.snapshots(snapshot_lines(spark, data_dir("sf0.1")))).write.parquet(f"{scratch_dir}/live")
    live = spark.read.parquet(f"{scratch_dir}/live")
    found = forecast.forecast(live)
    assert found.filter("predicted_total is null or predicted_total < runs").isEmpty() and found.count() == live.count()
    known = found.filter("actual_total is not null and balls > 0")
    assert known.select("match_id").distinct().count() >= 50
    errors = known.agg(F.avg(F.abs(F.expr("predicted_total - actual_total"))), F.avg(F.abs(F.expr("runs * full / balls - actual_total")))).first()
    assert errors[0] < 0.7 * errors[1]

    chosen = known.select("match_id").first()[0]
    own = F.col("match_id") == chosen
    changed = live.withColumn("actual_total", F.when(own, F.lit(999)).otherwise(F.col("actual_total"))).filter(~own | (F.col("balls") % 2 == 0))

    def forecasts(frame):
        rows = frame.filter(own & (F.col("balls") % 2 == 0)).select("captured_at", "runs", "predicted_total").collect()
        return sorted(map(tuple, rows))

    assert forecasts(found) == forecasts(forecast.forecast(changed)) != []


def test_few_matches_project_the_run_rate(spark):
    live = spark.createDataFrame(
        [(1, "T20", 60, 2, 120, 60, 150), (1, "T20", 5, 0, 120, 0, 150), (1, "T20", 7, 0, 120, None, None), (2, "ODI", 3, 0, 300, 30, None)],
        "match_id bigint, match_type string, runs bigint, wickets bigint, full bigint, balls bigint, actual_total bigint")
    assert sorted((r.runs, r.predicted_total) for r in forecast.forecast(live).collect()) == [(3, 30), (5, 5), (7, 7), (60, 120)]
