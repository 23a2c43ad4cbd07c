"""Large files cut in ranges give the records that reading them whole gives."""

import os
import random

import pandas as pd
import pytest

from wicketline.sources import large_files, staged
from wicketline.sources.stage_folder import scan_stage

# Made-up parts of files: quotes that open, close or stand astray, escapes, line ends and long texts.
PARTS = ['"', '"', "\\", ",", ",", "\n", "\n", "\r\n", "a", " ", "é", "NULL", '"x,\ny"', ',"long\n\n text",', '\\"', '"\n', "\r"]


def test_cut_ranges_join_to_the_records_of_the_whole_text(tmp_path):
    """Every range size, over random texts, against the record pattern applied to the whole text."""
    dice = random.Random(5)
    path = str(tmp_path / "file.csv")
    for _ in range(1500):
        text = "".join(dice.choices(PARTS, k=dice.randint(1, 40)))
        with open(path, "w", newline="", encoding="utf-8") as out:
            out.write(text)
        size, length = dice.randint(1, 30), os.path.getsize(path)
        notes = []
        for start in range(0, length, size):
            closes, records, runs_on = large_files.note(large_files.read_range(path, start, size), staged.QUOTED)
            notes.append((path, start, closes, records, runs_on))
        found = {}
        for row in large_files.settle(pd.DataFrame(notes, columns=["path", "start", "closes", "records", "runs_on"])).itertuples():
            pieces, _ = large_files.cut(large_files.read_range(path, row.start, size), staged.QUOTED, row.inside, row.closed_later)
            for number, piece in enumerate(pieces, row.first - row.inside):
                found[number] = found.get(number, "") + piece
        expected, _ = large_files.cut(large_files.read_range(path, 0, length), staged.QUOTED)
        assert [found[number] for number in sorted(found)] == expected, (text, size)
