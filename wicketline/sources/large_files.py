"""Records of large CSV files, each cut by many tasks.

A file is divided into byte ranges. A range holds the lines that start in it, but in the quoted dialect a line may lie
inside a field that an earlier range opened. So the ranges are read twice. The first pass notes, for each range, what it
does from either starting point: outside or inside an open field. A short pass over these notes, a few numbers per range,
then settles where each range really starts and which number its first record has, and the second pass cuts the records.
Only records that cross the end of a range are put together from their pieces afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import by_value
from ..streaming.files import as_uri
from .staged import PLAIN, plain_fields, quoted_fields

RANGE_BYTES = 32 << 20

_INSIDE = r'(?:[^"\\]++|\\[\s\S])*+'
_CLOSED = rf'[ \t]*+"{_INSIDE}"[ \t]*+(?=[,\n])'
_RUNNING = rf'[ \t]*+"{_INSIDE}\Z'


def _record(*fields: str) -> re.Pattern:
    field = f"(?:{'|'.join(fields)})"
    return re.compile(rf"({field}(?:,{field})*+)(\n|\Z)")


# A quote without an end in its range opens a field only if a later range closes that field.
RECORD = {True: _record(_CLOSED, _RUNNING, r"[^,\n]*+"), False: _record(_CLOSED, r"[^,\n]*+")}
FIRST_CLOSE = re.compile(rf'{_INSIDE}(?:(?P<closed>"[ \t]*+[,\n])|(?P<stray>"))')

NOTES = "path string, start bigint, closes int, records array<int>, runs_on array<boolean>"
PLACES = "path string, start bigint, inside boolean, closed_later boolean, runs_on boolean, first bigint"
PIECES = "path string, record_no bigint, start bigint, whole boolean, record string"


def read_range(path: str, start: int, size: int) -> str:
    """The lines that start within ``size`` bytes from ``start``, each with its line feed."""
    import pyarrow.fs as pafs

    store, place = pafs.FileSystem.from_uri(as_uri(path))
    with store.open_input_file(place) as file:
        before = min(start, 1)
        file.seek(start - before)
        data = file.read(size + before)
        if before:
            data = data[data.find(b"\n") + 1:] if b"\n" in data else b""
        if not data:
            return ""
        parts = [data]
        while not parts[-1].endswith(b"\n") and (more := file.read(1 << 20)):
            parts.append(more[:more.find(b"\n") + 1] or more)
    text = b"".join(parts).decode("utf-8", "replace")
    if not start:
        text = text.removeprefix("\ufeff")
    text = text.replace("\r\n", "\n")
    return text if text.endswith("\n") else text + "\n"


def cut(text: str, dialect: str, inside: bool = False, closed_later: bool = False) -> tuple[list[str], bool]:
    """Records of a range, and whether the last one runs on into the next range.

    With ``inside``, the range starts within an open field, so the first piece ends an earlier record.
    """
    if dialect == PLAIN:
        return text.split("\n")[:-1], False
    text = '"' * inside + text
    pieces, place, runs_on = [], 0, False
    while place < len(text):
        found = RECORD[closed_later].match(text, place)
        pieces.append(found[1])
        place, runs_on = found.end(), not found[2]
    if inside:
        pieces[0] = pieces[0][1:]
    return pieces, runs_on


def note(text: str, dialect: str) -> tuple[int, list[int], list[bool]]:
    """How the first quote met inside a field ends it (1: closes it, -1: is a stray quote, 0: there is none), then the
    records started and whether the last runs on, for the four cases of ``2 * inside + closed_later``.
    """
    if dialect == PLAIN:
        return 0, [text.count("\n")] * 4, [False] * 4
    first = FIRST_CLOSE.match(text)
    closes = 0 if first is None else 1 if first["closed"] else -1
    records, runs_on = [0] * 4, [False] * 4
    for inside in (False, True):
        # A range is entered inside a field only if that field is closed somewhere, here or later.
        if inside and closes < 0:
            continue
        for later in (True, False):
            case = 2 * inside + later
            if later or runs_on[case + 1]:
                pieces, runs_on[case] = cut(text, dialect, inside, later)
                records[case] = len(pieces) - inside
            else:
                records[case] = records[case + 1]
    return closes, records, runs_on


def settle(notes: pd.DataFrame) -> pd.DataFrame:
    """Start and first record number of each range of one file, from the notes on all its ranges."""
    notes = notes.sort_values("start", ignore_index=True)
    closed_later, seen = [], 0
    for closes in reversed(notes["closes"].tolist()):
        closed_later.append(seen > 0)
        seen = closes or seen
    closed_later.reverse()
    places, inside, first = [], False, 0
    for path, start, later, records, runs_on in zip(notes["path"], notes["start"], closed_later, notes["records"], notes["runs_on"]):
        case = 2 * inside + later
        places.append((path, start, inside, later, bool(runs_on[case]), first))
        first += int(records[case])
        inside = bool(runs_on[case])
    return pd.DataFrame(places, columns=["path", "start", "inside", "closed_later", "runs_on", "first"])


def records(files: DataFrame, dialect: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path, record_no, fields`` of every record after the header in ``files(path, length)``.

    Gives what ``staged.records`` gives for the whole text of a file, but no task reads more than one range at a time,
    and a record that crosses ranges. Text that is not UTF-8 has its broken bytes replaced. Empty files give no rows.
    """
    by_value(__name__)
    by_value(as_uri.__module__)
    quoted = dialect != PLAIN

    def take_notes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [note(read_range(path, start, range_bytes), dialect) for path, start in zip(batch["path"], batch["start"])]
            yield batch.assign(closes=[f[0] for f in found], records=[f[1] for f in found], runs_on=[f[2] for f in found])

    def cut_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pieces, runs_on = cut(read_range(row.path, row.start, range_bytes), dialect, row.inside, row.closed_later)
                for at in range(0, len(pieces), 10_000):
                    part = pd.DataFrame({"record": pieces[at:at + 10_000]})
                    number = part.index + at
                    part["whole"] = ~(((number == 0) & row.inside) | ((number == len(pieces) - 1) & runs_on))
                    yield part.assign(path=row.path, record_no=number + row.first - row.inside, start=row.start)[
                        ["path", "record_no", "start", "whole", "record"]]

    ranges = files.filter("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    notes = ranges.repartition("path", "start").mapInPandas(take_notes, NOTES)
    places = notes.groupBy("path").applyInPandas(settle, PLACES).repartition("path", "start")
    found = places.mapInPandas(cut_ranges, PIECES).filter("whole and record_no > 0").select("path", "record_no", "record")
    if quoted:
        # Only ranges that a record crosses are read once more for its pieces.
        crossed = places.filter("inside or runs_on").mapInPandas(cut_ranges, PIECES).filter("not whole and record_no > 0")
        pieces = F.array_sort(F.collect_list(F.struct("start", "record")))
        found = found.unionByName(crossed.groupBy("path", "record_no").agg(
            F.array_join(F.transform(pieces, lambda piece: piece["record"]), "").alias("record")))
    fields = quoted_fields if quoted else plain_fields
    return found.select("path", F.col("record_no").cast("int").alias("record_no"), fields("record").alias("fields"))
