"""Landed files are read once each, whatever their names, and end up in the archive."""

import os

import pytest
from pyspark.sql import functions as F

from wicketline.streaming import files

NAME = "snap_2025-10-01_00-00-00.json"


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f".{name}"), "w") as file:
        file.write(text)
    os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


@pytest.fixture()
def places(scratch_dir):
    return {name: os.path.join(scratch_dir, name) for name in ("pending", "archive", "checkpoint", "state")}


def writer(out):
    def handle(batch, batch_id):
        batch.filter("line is not null").select("line").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return handle


def test_named_files_hold_all_lines_of_their_name_in_order(spark, scratch_dir):
    rows = [(f"{number % 3}.txt", number, f"line {number}") for number in range(50)]
    lines = spark.createDataFrame(rows, "file_name string, number int, line string").repartition(7)
    for _ in range(2):
        files.write_named(lines, os.path.join(scratch_dir, "named"), "number")
        assert sorted(os.listdir(os.path.join(scratch_dir, "named"))) == ["0.txt", "1.txt", "2.txt"]
        for name in range(3):
            with open(os.path.join(scratch_dir, "named", f"{name}.txt")) as file:
                assert file.read().splitlines() == [line for own, _, line in rows if own == f"{name}.txt"]
