"""Readers for the raw inputs of the feed, each with a fixed schema.

The four inputs are:

* ``poll_responses``: captured HTTP responses, one ``api`` and one ``page`` row per poll;
* ``snapshot_lines``: landed snapshot files, one JSON line each;
* ``staged_files``: CSV files staged for the warehouse, one row per uploaded version;
* ``load_log``: earlier warehouse loads of staged files.

Reading with a declared schema keeps the plan independent of the data and lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "poll_responses": "poll_id bigint, captured_at timestamp, source string, url string, "
                      "http_status int, body string",
    "snapshot_lines": "file_name string, landed_at timestamp, line string",
    "staged_files": "path string, modified_at timestamp, content string",
    "load_log": "path string, target string, loaded_at timestamp, status string, rows_loaded bigint",
}


def table_path(root: str, name: str) -> str:
    """Location of input ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one of the four feed inputs from Parquet with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def poll_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "poll_responses")


def snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "snapshot_lines")


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "staged_files")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "load_log")
