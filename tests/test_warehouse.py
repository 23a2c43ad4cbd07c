"""Warehouse jobs that survive a stop: incremental loads, rebuilds and the removal of replaced versions."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest

from wicketline.operators import loads as L
from wicketline.plans import warehouse

DAY = datetime(2025, 10, 1)
HEADER = "Timestamp,Team_A_Over,Team_B_Over,Batsmen_Name,Runs,Balls,Four,Six,Strike_Rate\n"


def batsmen(*runs):
    return HEADER + "".join(f"2025-10-01,1.0,0.0,Ann,{run},6,0,0,50.0\n" for run in runs)


# Staged files made up for the test: one uploaded again, one with equal and with bad records, one of another table.
FILES = [
    ("stage/batsmen_data/a.csv", DAY, batsmen(1, 2, 2)),
    ("stage/batsmen_data/a.csv", DAY + timedelta(days=1), batsmen(1, 2)),
    ("stage/batsmen_data/b.csv", DAY, batsmen(3, 3, "x")),
    ("stage/batsmen_data/c.csv", DAY, batsmen("x")),
    ("stage/commentary_data/d.csv", DAY, 'Timestamp,A,B,Commentary\n2025-10-01,1.0,0.0,"six, and\nout"\n'),
]
LOADED = {"stage/batsmen_data/a.csv": 2, "stage/batsmen_data/b.csv": 2, "stage/batsmen_data/c.csv": 0, "stage/commentary_data/d.csv": 1}


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(FILES, "path string, modified_at timestamp, content string")


def rows_by_path(spark, database):
    found = Counter()
    for table in L.T.TABLE_NAMES:
        found.update(row["staged_path"] for row in L.read_marked(spark, database, table).collect())
    return found


class Stop(Exception):
    pass


def run_until(step):
    def progress(name):
        if name == step:
            raise Stop
    return progress


def test_rows_of_replaced_versions_go(spark, files, scratch_dir, monkeypatch):
    database, work = "replaced", os.path.join(scratch_dir, "work")
    L.create_tables(spark, database, os.path.join(scratch_dir, "warehouse"))
    for number, (path, at, _) in enumerate(FILES):
        L.insert(L.parse_staged(files.filter((files.path == path) & (files.modified_at == at))), database, f"load{number % 2}-{number // 2}")
    assert rows_by_path(spark, database)["stage/batsmen_data/a.csv"] == 5
    put = warehouse._put_in_place

    def lost(spark, database, folder):
        # The table has lost a partition when the run stops.
        spark.sql(f"ALTER TABLE {database}.batsmen DROP PARTITION (load_id = 'load0-0')")
        raise Stop

    monkeypatch.setattr(warehouse, "_put_in_place", lost)
    with pytest.raises(Stop):
        warehouse.replace_reuploaded(spark, files, database, work)
    monkeypatch.setattr(warehouse, "_put_in_place", put)
    for _ in range(2):
        found = {row["path"]: tuple(row)[1:] for row in warehouse.replace_reuploaded(spark, files, database, work).collect()}
        assert rows_by_path(spark, database) == Counter(LOADED)
        assert found["stage/batsmen_data/a.csv"] == ("BATSMEN", 2, 0, 2)
        assert {path: row[3] for path, row in found.items()} == LOADED
