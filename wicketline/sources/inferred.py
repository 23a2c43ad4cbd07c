"""Infers the nested schema of JSON lines, and reads them with it.

One pass walks every line and sums up each path: the kinds of values found there, as bits that merge with "or",
and the lines that have it. Tasks send one row per path, so the sum is cheap however large the feed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from ..functions.shipping import by_value

by_value(__name__)

SUMMARY = "path string, parents array<string>, kinds int, lines bigint"
#: Bits of the kinds of values; null has none.
WHOLE, FRACTION, BOOLEAN, OBJECT, ARRAY, TEXT = 1, 2, 4, 8, 16, 32
KINDS = {int: WHOLE, float: FRACTION, bool: BOOLEAN, dict: OBJECT, list: ARRAY, str: TEXT, type(None): 0}
TYPES = {WHOLE: "bigint", FRACTION: "double", WHOLE | FRACTION: "double", BOOLEAN: "boolean", OBJECT: "struct", ARRAY: "array"}


def _constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decoder() -> json.JSONDecoder:
    """Numbers are told apart by how they are written; their values do not matter."""
    return json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_constant)


def paths(line: str, decoder: json.JSONDecoder) -> dict[tuple[str, ...], int]:
    """The kinds of values at each path of a JSON object; nothing for any other text."""
    try:
        value = decoder.decode(line)
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, ...], int] = defaultdict(int)
    open_values = [((), value)] if isinstance(value, dict) else []
    while open_values:
        path, value = open_values.pop()
        if path:
            found[path] |= KINDS[type(value)]
        if isinstance(value, dict):
            open_values += [((*path, key), inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [((*path, "[]"), inner) for inner in value]
    return found


def joined(path: tuple[str, ...]) -> str:
    """The keys from the top with dots between them, and ``[]`` after an array for its elements."""
    return ".".join(path).replace(".[]", "[]")


def schema_paths(lines: DataFrame) -> DataFrame:
    """``path, type, lines`` of every path in the JSON objects of ``lines(line)``.

    ``type`` holds all values of the path: ``bigint``, ``double``, ``boolean``, ``struct``, ``array`` or, for texts and
    mixed kinds, ``string``. Paths below one of type ``string`` are left out. Nulls fit any type.
    """
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: dict[tuple[str, ...], int] = defaultdict(int)
        counts: dict[tuple[str, ...], int] = defaultdict(int)
        decoder = _decoder()
        for batch in batches:
            for line in batch["line"]:
                for path, kind in paths(line.as_py() or "", decoder).items():
                    kinds[path] |= kind
                    counts[path] += 1
        columns = [[joined(p) for p in kinds], [[joined(p[:i]) for i in range(1, len(p))] for p in kinds], list(kinds.values()), list(counts.values())]
        types = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["path", "parents", "kinds", "lines"])

    found = lines.select("line").mapInArrow(sum_up, SUMMARY).groupBy("path").agg(
        F.first("parents").alias("parents"), F.bit_or("kinds").alias("kinds"), F.sum("lines").alias("lines"))
    kind = F.lit("string")
    for bits, name in TYPES.items():
        kind = F.when(F.col("kinds") == bits, name).otherwise(kind)
    typed = found.select("path", kind.alias("type"), "lines", "parents")
    texts = typed.filter("type = 'string'").select(F.col("path").alias("parent"))
    below = typed.select("path", F.explode("parents").alias("parent")).join(texts, "parent", "left_semi").select("path")
    return typed.drop("parents").join(below, "path", "left_anti")


def inferred_type(types: dict[str, str], path: str = "") -> DataType:
    """The Spark type of a path, from the types of all paths."""
    kind = types.get(path, "string") if path else "struct"
    if kind == "array":
        return ArrayType(inferred_type(types, f"{path}[]"))
    if kind == "struct":
        start = f"{path}." if path else ""
        keys = sorted(p[len(start):] for p in types if p.startswith(start) and not any(c in p[len(start):] for c in (".", "[]")))
        return StructType([StructField(key, inferred_type(types, start + key)) for key in keys])
    return {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}.get(kind, StringType())


def read_inferred(lines: DataFrame, line: Column | str = "line") -> DataFrame:
    """Adds ``snap``, each line decoded with the schema inferred from all of them; null where it is no JSON object."""
    types = {row["path"]: row["type"] for row in schema_paths(lines).collect()}
    return lines.withColumn("snap", F.from_json(line, inferred_type(types)))
