"""Rebuilding days from archived snapshots and reading real stage folders."""

import datetime as dt
import os

from wicketline.plans import transform
from wicketline.sources.stage_folder import scan_stage


def _lines(spark, *rows):
    return spark.createDataFrame([(name, f'{{"match_details": {{"match_id": {match}}}}}') for name, match in rows],
                                 "file_name string, line string")


def test_stage_folder_is_read_in_each_tables_dialect(spark, scratch_dir):
    texts = {"stage/commentary_data/a.csv": 'h\n"x,\ny",2\n', "stage/status_data/sub/b.csv": 'h\r\n"x,2\r\nNULL',
             "stage/status_data/empty.csv": "h\n"}
    for path, text in texts.items():
        target = os.path.join(scratch_dir, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as file:
            file.write(text)
    found = sorted((r.path, r.record_no, r.fields) for r in scan_stage(spark, scratch_dir).collect())
    assert found == [("stage/commentary_data/a.csv", 1, ["x,\ny", "2"]), ("stage/status_data/sub/b.csv", 1, ['"x', "2"]),
                     ("stage/status_data/sub/b.csv", 2, [None])]
    assert scan_stage(spark, scratch_dir, "stage/status_data/").count() == 2
    assert scan_stage(spark, scratch_dir, "stage/none/").count() == 0
