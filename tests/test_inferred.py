"""The inferred snapshot schema against a plain walk over all lines."""

import json

import pytest
from wicketline.sources import inferred


def lines_of(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line string").repartition(3)


def test_types_hold_all_values(spark):
    lines = lines_of(
        spark,
        '{"a": 1, "b": 1, "c": true, "d": [1, 2.0], "e": {"x": 1, "y": null}, "f": {"x": 1}, "g": [{"s": "1"}, {"s": null, "t": 7}], "h": null}',
        '{"a": -2, "b": 1e2, "c": null, "d": [], "e": {"x": "1"}, "f": "text", "A": "1", "i": [[1], [true]]}',
        '{"a": 1', '[{"z": 1}]', "7", "", None, '{"a": NaN}',
    )
    assert sorted(map(tuple, inferred.schema_paths(lines).collect())) == sorted([
        ("a", "bigint", 2), ("b", "double", 2), ("c", "boolean", 2), ("d", "array", 2), ("d[]", "double", 1), ("e", "struct", 2),
        ("e.x", "string", 2), ("e.y", "string", 1), ("f", "string", 2), ("g", "array", 1), ("g[]", "struct", 1), ("g[].s", "string", 1),
        ("g[].t", "bigint", 1), ("h", "string", 1), ("A", "string", 1), ("i", "array", 1), ("i[]", "array", 1), ("i[][]", "string", 1)])


def test_lines_are_read_with_the_schema_found(spark):
    lines = lines_of(spark, '{"a": 1, "g": [{"t": 7}], "e": {"x": 1.5}}', '{"a": 2}', "{")
    rows = sorted((row["snap"] for row in inferred.read_inferred(lines).collect() if row["snap"] and row["snap"]["a"]), key=lambda snap: snap["a"])
    assert rows[0].asDict(recursive=True) == {"a": 1, "e": {"x": 1.5}, "g": [{"t": 7}]} and rows[1]["e"] is None


def walk(value, path, found):
    kind = {dict: "struct", list: "array", bool: "boolean", int: "bigint", float: "double", str: "string"}.get(type(value))
    if path:
        found[path].add(kind)
    for key, inner in value.items() if isinstance(value, dict) else []:
        walk(inner, f"{path}.{key}" if path else key, found)
    for inner in value if isinstance(value, list) else []:
        walk(inner, f"{path}[]", found)
