"""The seven tables: golden snapshot, edge values and agreement with reference SQL."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from helpers import data_dir, diff
from wicketline.functions import values as V
from wicketline.operators import tables as T

AS_OF = "2024-03-09 17:05:00"


def _lines(spark, *texts):
    rows = [(f"landing/pending/snap_2024-03-09_17-05-0{i}.json", dt.datetime(2024, 3, 9, 17, 5, i), t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line string")


def test_non_objects_give_rows_of_nulls(spark):
    # Made-up damaged lines: truncated JSON, an array, an empty line.
    lines = _lines(spark, '{"match_details": {"match_id": 5', "[1, 2]", "")
    for name, df in T.all_tables(lines, AS_OF).items():
        rows = df.collect()
        assert len(rows) == 3, name
        assert all(r[0] == AS_OF and all(v is None for v in r[1:]) for r in rows), name


@pytest.mark.parametrize("text,whole,dec1", [
    ("12", 12, Decimal("12.0")), (" 12 ", 12, Decimal("12.0")), ("12.7", 12, Decimal("12.7")),
    ("12.35", 12, Decimal("12.4")), (".5", None, Decimal("0.5")), ("1e2", None, Decimal("100.0")),
    ("1_000", None, None), ("1234567890.1", 1234567890, None), ("", None, None), ("-", None, None),
    ("45*", None, None), ("1,234", None, None), (None, None, None),
])
def test_casts(spark, text, whole, dec1):
    df = spark.createDataFrame([(text,)], "x string")
    row = df.select(V.lenient_long("x").alias("l"), V.to_decimal("x", 1).alias("d")).first()
    assert (row["l"], row["d"]) == (whole, dec1)


@pytest.mark.parametrize("text,runs,wickets", [
    ("187-4", 187, 4), ("187", 187, None), ("", None, None), (None, None, None), ("187/4", None, None),
    ("250-10 & 31-1", 250, None),
])
def test_scoreboard(spark, text, runs, wickets):
    row = spark.createDataFrame([(text,)], "s string").select(
        V.scoreboard_part("s", 0).alias("r"), V.scoreboard_part("s", 1).alias("w")).first()
    assert (row["r"], row["w"]) == (runs, wickets)


@pytest.mark.parametrize("text", ["2024-03-09 14:30", "2024-3-9 14:30:00", "2024-02-30 14:30:00", "", "TBC"])
def test_bad_start_times(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(V.parse_utc("t")).first()[0] is None


@pytest.mark.parametrize("text,balls", [("12.3", 75), ("20", 120), ("0.5", 5), ("12.7", None), (".5", None),
                                        ("-", None), ("", None)])
def test_base_six_overs(spark, text, balls):
    assert spark.createDataFrame([(text,)], "o string").select(V.overs_to_balls("o")).first()[0] == balls


def test_run_rate_clean_up(spark):
    raw = "Current RR:\u00a08.00\u2022\u00a0Required RR:\u00a011.73"
    got = spark.createDataFrame([(raw,)], "r string").select(V.clean_run_rates("r")).first()[0]
    assert got == "Current RR:8.00 Required RR:11.73"


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    from collections import Counter

    from wicketline.plans import transform as TR
    from wicketline.sources.feed import snapshot_lines

    lines = snapshot_lines(spark, data_dir("odd"))
    folders = TR.transform_csv(lines, scratch_dir, AS_OF)
    # A rerun replaces the folders' contents instead of adding to them.
    folders = TR.transform_csv(lines, scratch_dir, AS_OF)
    expected = T.all_tables(TR.pending(lines), AS_OF)
    def rows(df):
        # Spark's CSV reader returns the quoted empty strings as nulls.
        return Counter(tuple(None if v == "" else v for v in r) for r in df.collect())

    for name, folder in folders.items():
        assert rows(TR.read_csv_table(spark, folder, name)) == rows(expected[name]), name
