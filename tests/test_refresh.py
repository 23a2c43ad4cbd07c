"""The refresh cycle from captured responses to warehouse rows."""

import json
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F
from wicketline.operators import tables as T
from wicketline.plans import refresh
from wicketline.streaming.files import for_small_files

PAGE = ('<td class="sc-cell">{name}</td><td class="sc-cell">7</td>'
        '<div class="sc-rr strip">CRR: 5.1</div><div class="sc-comm item">{comment}</div>')
# Made up for the test: texts that a CSV dialect may garble.
TEXTS = ["", "plain", "a, b", 'a "quoted" one', 'tall 5"', "two\nlines", "back\\slash", 'ends in \\', '\\"both\\"', "Zoë 板球", "a\\\nb, c"]


def test_snapshots_of_an_hour_land_in_one_file(spark, scratch_dir):
    captures, pending = f"{scratch_dir}/captures", f"{scratch_dir}/pending"
    rows = [(n, datetime(2025, 12, 1, 10 + n // 3, n, n, tzinfo=timezone.utc), f"landing/pending/{n}.json", str(n)) for n in range(5)]
    spark.createDataFrame(rows, "poll_id bigint, captured_at timestamp, file_name string, line string").write.parquet(captures)
    refresh._land(spark, captures, pending, f"{scratch_dir}/checkpoint")
    found = {path.name: path.read_text().split() for path in Path(pending).rglob("snap_*.json")}
    assert found == {"snap_2025-12-01_10-00-00.json": ["0", "1", "2"], "snap_2025-12-01_11-00-00.json": ["3", "4"]}


def test_small_files_are_listed_in_few_tasks(spark, scratch_dir):
    paths = [f"{scratch_dir}/{n}.txt" for n in range(60)]
    for path in paths:
        Path(path).write_text("line\n")
    context = spark.sparkContext
    context.setJobGroup("small_files", "lists small files")
    try:
        lines = for_small_files(spark).read.text(paths)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("small_files") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(stage.numTasks for stage in stages) <= 2 * context.defaultParallelism
    assert lines.count() == 60
