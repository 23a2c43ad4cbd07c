"""Streams and merges: restarts and replays neither lose nor repeat rows, and the final
results equal the batch queries."""

import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from wicketline.plans import transform as TR
from wicketline.sources.feed import snapshot_lines
from wicketline.streaming import snapshot_tables as STT


def _write_landed(lines, root, names=None):
    """Lays landed rows out as real files (test input), lines of one name in landing order."""
    for row in lines.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("landed_at", "line"))).alias("r"))\
            .collect():
        if names is not None and row["file_name"] not in names:
            continue
        path = os.path.join(root, row["file_name"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(item["line"] + "\n" for item in row["r"]))
        t = row["r"][0]["landed_at"].timestamp()
        os.utime(path, (t, t))


def _events(df, time_col, out, files):
    df.repartitionByRange(files, time_col).sortWithinPartitions(time_col).write.parquet(out)
    for i, name in enumerate(sorted(f for f in os.listdir(out) if f.startswith("part-"))):
        os.utime(os.path.join(out, name), (1_600_000_000 + i,) * 2)
    return out


def _counts(df):
    return {r["table_name"]: r["rows"] for r in df.collect()}


def test_dated_append_second_run_appends_nothing(spark, scratch_dir):
    lines = snapshot_lines(spark, data_dir("sf0.001"))
    store = os.path.join(scratch_dir, "store")
    _write_landed(lines, store)
    pending_dir = os.path.join(store, "landing", "pending")
    done_dir = os.path.join(store, "landing", "done")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    first = _counts(STT.append_dated(spark, pending_dir, out, ckpt, done_dir, "2026-01-05"))
    assert set(first.values()) == {TR.pending(lines).count()}
    second = _counts(STT.append_dated(spark, pending_dir, out, ckpt, done_dir, "2026-01-06"))
    assert set(second.values()) == {0}
    assert os.path.isdir(os.path.join(out, "summary_2026-01-05"))


def test_name_that_lands_twice_is_read_and_archived_twice(spark, scratch_dir):
    pending, done = os.path.join(scratch_dir, "pending"), os.path.join(scratch_dir, "done")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    os.makedirs(pending)
    landings = ['{"match_details": {"match_id": %d}}' % n for n in (1, 2, 3)]

    def land(line):
        with open(os.path.join(pending, "snap_2025-10-01_00-00-00.json"), "w") as file:
            file.write(line + "\n")

    land(landings[0])
    STT.stream_tables(spark, pending, out, ckpt).awaitTermination()
    # The second file lands after the first was read and before it could be archived.
    land(landings[1])
    later = os.stat(pending).st_mtime + 5
    os.utime(os.path.join(pending, "snap_2025-10-01_00-00-00.json"), (later, later))
    STT.archive_consumed(spark, out, pending, done).collect()
    STT.run_to_tables(spark, pending, out, ckpt, done)
    land(landings[2])
    rows = _counts(STT.run_to_tables(spark, pending, out, ckpt, done))
    assert rows == {name: 3 for name in rows}
    assert not any(files for _, _, files in os.walk(pending))
    kept = [open(os.path.join(d, f)).read().strip() for d, _, fs in os.walk(done) for f in fs if f.endswith(".json")]
    assert sorted(kept) == landings[1:]


def test_dated_append_in_parquet_with_pinned_stamp(spark, scratch_dir):
    lines = snapshot_lines(spark, data_dir("sf0.001"))
    store = os.path.join(scratch_dir, "store")
    _write_landed(lines, store)
    out = os.path.join(scratch_dir, "out")
    counts = _counts(STT.append_dated(spark, os.path.join(store, "landing", "pending"), out,
                                      os.path.join(scratch_dir, "ckpt"), os.path.join(store, "landing", "done"),
                                      "2026-01-05", as_of="2026-01-05 06:00:00", fmt="parquet"))
    assert set(counts.values()) == {TR.pending(lines).count()}
    stamps = spark.read.parquet(os.path.join(out, "bowler_2026-01-05")).select("Timestamp").distinct().collect()
    assert [r[0] for r in stamps] == ["2026-01-05 06:00:00"]


def test_catalog_run_replaces_its_own_rows(spark, scratch_dir):
    lines = snapshot_lines(spark, data_dir("sf0.001"))
    expected = TR.pending(lines).count()
    TR.create_catalog_tables(spark, "catalog_test", os.path.join(scratch_dir, "cat"))
    TR.transform_catalog(spark, lines, "catalog_test", os.path.join(scratch_dir, "w1"), "2026-01-05 06:00:00")
    TR.transform_catalog(spark, lines, "catalog_test", os.path.join(scratch_dir, "w2"), "2026-01-05 06:00:00")
    spark.catalog.refreshTable("catalog_test.bowler")
    assert spark.table("catalog_test.bowler").count() == expected
    TR.transform_catalog(spark, lines, "catalog_test", os.path.join(scratch_dir, "w3"), "2026-01-06 06:00:00")
    spark.catalog.refreshTable("catalog_test.bowler")
    assert spark.table("catalog_test.bowler").count() == 2 * expected
    assert dict(spark.table("catalog_test.summary").dtypes)["Match_Timestamp"] == "timestamp"


def _with_times(spark, paths):
    times = [os.stat(p).st_mtime_ns // 1_000_000 if os.path.exists(p) else 0 for p in paths]
    return spark.createDataFrame(list(zip(paths, times)), "path string, ms bigint").selectExpr(
        "path", "timestamp_millis(ms) modified_at")


def test_failed_move_does_not_stop_the_others(spark, scratch_dir):
    from wicketline.streaming.files import move_files

    src, dst = os.path.join(scratch_dir, "pending"), os.path.join(scratch_dir, "done")
    os.makedirs(src)
    for name in ("a.json", "b.json"):
        with open(os.path.join(src, name), "w") as fh:
            fh.write("{}\n")
    paths = [os.path.join(src, "a.json"), "/elsewhere/c.json", os.path.join(src, "missing.json"),
             os.path.join(src, "b.json")]
    result = {r["path"]: r for r in move_files(_with_times(spark, paths),
                                               src, dst).collect()}
    assert result[paths[0]]["moved"] and result[paths[3]]["moved"]
    assert not result[paths[1]]["moved"] and result[paths[1]]["error"]
    assert result[paths[2]]["error"] == "missing"
    assert sorted(os.listdir(dst)) == ["a.json", "b.json"] and os.listdir(src) == []
