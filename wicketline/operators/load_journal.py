"""A journal of warehouse loads, by which the next run finishes a load that was stopped.

A load inserts rows into up to seven tables and logs its files, each a write of its own, so a stop can leave
rows without log entries. Before the first insert, the load therefore writes an intent: the log rows it
will add, and where its converted records lie. ``finish`` carries an intent out and closes it. Each of its steps gives
the same result when repeated: inserts replace the partition of the load's id, and only log rows that
are missing are added. A load that stopped before its intent was complete has changed nothing.

One run at a time may use a journal.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.files import child_names, create_marker
from . import loads as L

LOG = ["path", "target", "loaded_at", "status", "rows_loaded"]
INTENT = "path string, target string, loaded_at timestamp, status string, rows_loaded bigint, records string"


def journal_of(log_path: str) -> str:
    """The journal's folder, beside the load log."""
    return f"{log_path.rstrip('/')}_journal"


def begin(entries: DataFrame, log_path: str, load_id: str, records: str) -> None:
    """Writes the intent to load the converted records in the folder ``records`` and to log ``entries``."""
    entries.select(*LOG, F.lit(records).alias("records")).write.parquet(os.path.join(journal_of(log_path), "begun", load_id))


def unfinished(spark: SparkSession, log_path: str) -> list[str]:
    """Ids of the loads whose intent is complete and not yet closed."""
    journal = journal_of(log_path)
    begun = child_names(spark, os.path.join(journal, "begun"), complete=True)
    return sorted(set(begun) - set(child_names(spark, os.path.join(journal, "closed"))))


def finish(spark: SparkSession, log_path: str, load_id: str, database: str,
           progress: Callable[[str], None] = lambda step: None) -> None:
    """Inserts and logs what the intent says, as far as it is not done, and closes it."""
    journal = journal_of(log_path)
    intent = spark.read.schema(INTENT).parquet(os.path.join(journal, "begun", load_id))
    first = intent.first()
    if first is not None:
        progress("insert")
        L.insert(L.read_converted(spark, first["records"]), database, load_id)
        progress("log")
        logged = spark.read.parquet(log_path).select("path", "loaded_at")
        intent.select(*LOG).join(logged, ["path", "loaded_at"], "left_anti").select(*LOG).write.mode("append").parquet(log_path)
    progress("close")
    create_marker(spark, os.path.join(journal, "closed", load_id))
