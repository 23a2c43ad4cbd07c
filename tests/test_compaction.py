"""Compaction keeps every line, finishes stopped runs and changes nothing when run again."""

import os
from datetime import date

from wicketline.streaming import compaction
from wicketline.streaming.files import for_small_files

# Snapshot files made up for the test, some of them damaged or repeated.
FILES = {
    "snap_2025-10-01_23-59-59.json": '{"é": 1}', "again-1/snap_2025-10-01_23-59-59.json": '{"é": 1}',
    "again-2/snap_2025-10-01_23-59-59.json": '{"cut', "snap_2025-10-02_00-00-00.json": " x \n", "other.json": "\n", "odd.json": "a\r",
}


def put(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as out:
            out.write(text)


def left(folder):
    return sum(len(files) for _, _, files in os.walk(folder))


def test_lines_survive_and_reruns_change_nothing(spark, scratch_dir, monkeypatch):
    archive, compacted, aside = (os.path.join(scratch_dir, name) for name in ("archive", "compacted", "aside"))
    put(archive, FILES)

    def stopped(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "move_files", stopped)
        try:
            compaction.compact(spark, archive, compacted, aside)
        except InterruptedError:
            pass
    assert left(archive) == len(FILES)
    expected = {(date(2025, 10, 1), 3, 2, 9 + 9 + 5, 1), (date(2025, 10, 2), 1, 1, 3, 1), (None, 2, 2, 2, 1)}
    for _ in range(2):
        compaction.compact(spark, archive, compacted, aside)
        assert (left(archive), left(aside)) == (0, len(FILES))
        assert {tuple(row) for row in compaction.daily_report(spark, compacted).collect()} == expected
    lines = sorted(r.line for r in compaction.merged(spark, compacted).collect())
    assert lines == sorted(text.removesuffix("\n") for text in FILES.values())

    put(archive, {"snap_2025-10-02_00-00-00.json": "later"})
    compaction.compact(spark, archive, compacted, aside, target=2)
    assert (date(2025, 10, 2), 2, 2, 8, 2) in {tuple(row) for row in compaction.daily_report(spark, compacted).collect()}


def test_a_task_reads_many_small_files(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.json").write_text("x\n")
    files = compaction.small_files(for_small_files(spark), str(tmp_path))
    assert files.rdd.getNumPartitions() <= 5
    assert files.count() == 400
