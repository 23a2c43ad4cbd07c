"""Wicket alerts across a restart, with late, repeated and simultaneous snapshots."""

import json
import os

import pytest

from wicketline.streaming import wicket_alerts


def landed(minute, scores, team=7, second=0, match=1):
    details = {"match_id": match, "team_a_id": team, "team_a_scores": scores, "team_b_id": "8", "team_b_scores": ""}
    return (f"landing/pending/snap_2025-10-01_00-{minute:02}-{second:02}.json", f"2025-10-01 01:{minute:02}:00", json.dumps({"match_details": details}))


# Snapshots made up for the test, in the batches they arrive in.
BATCHES = [
    [landed(1, "10-0"), landed(2, "20-1"), landed(3, "22-3"), landed(3, "25-3", second=1), landed(3, "30-2", second=2)],
    [landed(4, "20-1"), landed(5, "22-3"), ("x.json", "2025-10-01 01:05:00", "{"), landed(5, "9-9", team=None), landed(5, "40")],
    [landed(6, "99-10 & 5-1"), landed(7, "99-10 & x-2"), landed(7, "50-4", match=2)],
]
ALERTS = {(1, 1, 1, 1, 20, 2), (1, 1, 3, 2, 25, 3), (1, 1, 10, 7, 99, 6), (1, 2, 1, 1, 5, 6), (1, 2, 2, 1, None, 7), (2, 1, 4, 4, 50, 7)}


@pytest.mark.parametrize("restart", [False, True])
def test_each_wicket_is_told_once(spark, scratch_dir, restart):
    source, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "out", "checkpoint"))
    for number, rows in enumerate(BATCHES):
        frame = spark.createDataFrame(rows, "file_name string, landed_at string, line string")
        frame.selectExpr("file_name", "timestamp(landed_at) landed_at", "line").coalesce(1).write.mode("append").parquet(source)
        if restart or number == len(BATCHES) - 1:
            wicket_alerts.alerts_stream(spark, source, out, checkpoint, max_files=1).awaitTermination()
    found = [(r.match_id, r.innings, r.wickets, r.fallen, r.runs, r.alerted_at.minute) for r in wicket_alerts.read_alerts(spark, out).collect()]
    assert len(found) == len(ALERTS) and set(found) == ALERTS
