"""Match descriptions and scorecards over small made-up feeds."""

import json
import os
from datetime import datetime, timezone

from wicketline.plans import analytics


def feed(spark, folder, snapshots):
    rows = [
        (f"landing/pending/snap_2025-12-01_10-00-{second:02d}.json", datetime(2025, 12, 1, 11, tzinfo=timezone.utc),
         json.dumps({"match_details": {"match_id": 5, **match}, "player_details": players}))
        for second, (match, players) in enumerate(snapshots)
    ]
    frame = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line string")
    frame.write.parquet(os.path.join(folder, "snapshot_lines.parquet"))


def test_description_takes_each_field_from_the_last_snapshot_that_has_it(spark, scratch_dir):
    feed(spark, scratch_dir, [
        ({"venue": " Oval ", "venue_id": "7", "toss": "A", "date_time": "2025-12-01 09:00:00"}, {}),
        ({"venue": " ", "venue_id": "x", "toss": "B", "date_time": "soon"}, {}),
    ])
    row = analytics.match_dimension(spark, scratch_dir).first()
    assert (row["venue"], row["venue_id"], row["toss"], row["series"]) == ("Oval", 7, "B", None)
    assert row["start_time"] is not None


def test_scorecard_keeps_last_figures_per_innings(spark, scratch_dir):
    side = {"batting_team": 1, "team_a_id": "1", "team_b_id": 2}
    feed(spark, scratch_dir, [
        ({**side, "team_a_scores": "10-0"}, {"0": "Ann", "1": "4", "2": "6", "8": "Bea", "9": "5", "10": "8"}),
        ({**side, "team_a_scores": "12-1"}, {"0": " Bea", "1": "7", "2": "9", "8": "Bea", "9": "1", "10": "1",
                                             "26": "Cy", "27": "1.2", "29": "3", "30": "1"}),
        ({**side, "team_a_scores": "12-1 & 3-0"}, {"0": "Ann", "1": "3", "2": "2"}),
        ({**side, "team_a_scores": ""}, {"0": "Ann", "1": "99", "2": "99"}),
        ({**side, "batting_team": 3, "team_a_scores": "1-0"}, {"0": "Ann", "1": "98", "2": "98"}),
    ])
    found = {tuple(row) for row in analytics.match_scorecard(spark, scratch_dir).collect()}
    assert found == {
        (5, 1, 1, "bat", "Ann", 4, 6, None), (5, 1, 1, "bat", "Bea", 7, 9, None),
        (5, 1, 1, "bowl", "Cy", 3, 8, 1), (5, 1, 2, "bat", "Ann", 3, 2, None),
    }


def test_scorecard_sorts_snapshots_before_it_divides_them_by_player(spark, scratch_dir):
    feed(spark, scratch_dir, [({"batting_team": 1}, {"0": "Ann"})])
    plan = analytics.match_scorecard(spark, scratch_dir)._jdf.queryExecution().optimizedPlan().toString()
    _, below = plan.split("Generate inline")
    # One removes repeated lines, the other keeps the last snapshot of each line-up.
    assert below.count("Aggregate") == 2
