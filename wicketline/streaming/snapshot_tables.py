"""Landed snapshot files to the seven tables as a checkpointed Structured Stream.

New files under the pending folder are picked up in modification-time (landing) order.
Each micro-batch decodes its lines once and writes the seven tables into folders named
by the batch id, replacing what a replay of the same batch wrote before, so a stop at
any point (even between two of the seven writes) neither loses nor repeats a line. The
files a batch consumed are recorded with it, with their modification times, and moved to
the archive folder only after the batch has committed: at the start of the next batch and
when the run ends. A file that has landed again under a consumed name is not archived: it is
moved to a folder of its own, where the stream finds it as a new file.

The same machinery serves the periodic notebook run (``append_dated``), which appends to
folders dated by run day and drains everything pending in one ``availableNow`` run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import tables as T
from ..plans.concurrent import run_all
from ..plans.transform import _bind, read_csv_table, read_typed, table_counts, write_typed
from .files import MOVE_SCHEMA, folder_exists, move_files

CONSUMED = "_consumed"
# Files per micro-batch unless the caller says otherwise, so that one run over a large
# backlog proceeds in bounded batches.
DEFAULT_MAX_FILES = 10_000


def pending_stream(spark: SparkSession, pending_dir: str, max_files: int | None = None) -> DataFrame:
    """Lines of newly landed snapshot files, oldest file first, with each line's file path."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(pending_dir).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"))


def archive_consumed(spark: SparkSession, out: str, pending_dir: str, archive_dir: str,
                     below_batch: int | None = None) -> DataFrame:
    """Moves the files of the last committed batch (below ``below_batch``, if given) to the archive.

    Earlier batches' files were moved when the next one began, so the work of a batch does not
    grow with the age of the stream.
    """
    consumed_dir = os.path.join(out, CONSUMED)
    if below_batch == 0 or not folder_exists(spark, consumed_dir):
        return spark.createDataFrame([], MOVE_SCHEMA)
    consumed = spark.read.schema("path string, modified_at timestamp, batch_id bigint").parquet(consumed_dir)
    if below_batch is None:
        below_batch = (consumed.agg(F.max("batch_id")).first()[0] or 0) + 1
    return move_files(consumed.filter(F.col("batch_id") == below_batch - 1), pending_dir, archive_dir)


def set_relanded_apart(spark: SparkSession, out: str, pending_dir: str) -> None:
    """Gives files that landed under an already consumed name a new path.

    A file stream never reads a path twice, so without this they would wait forever. Only
    files still pending are listed; their contents are not read.
    """
    consumed_dir = os.path.join(out, CONSUMED)
    if not folder_exists(spark, consumed_dir) or not folder_exists(spark, pending_dir):
        return
    plain = F.regexp_replace("path", "^file:/+", "file:///").alias("path")
    consumed = spark.read.schema("path string, modified_at timestamp").parquet(consumed_dir).select(plain, "modified_at")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(pending_dir)
             .select(plain, F.col("modificationTime").alias("modified_at")))
    again = found.join(consumed, ["path", "modified_at"], "left_anti").join(consumed, "path", "left_semi")
    move_files(again.select("path", F.timestamp_millis(F.lit(0)).alias("modified_at")), pending_dir, pending_dir).collect()


def _write_table(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        T.write_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def _writer(spark: SparkSession, out: str, folder_of: Callable[[str, int], str],
            pending_dir: str, archive_dir: str | None, batches: list[int],
            as_of: str | None = None, fmt: str = "csv"):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if archive_dir:
            # Batches below this one have committed, so their files may leave the folder.
            archive_consumed(spark, out, pending_dir, archive_dir, batch_id).write.mode("overwrite").parquet(
                os.path.join(out, "_archive_log", f"batch_id={batch_id}"))
        stamp = T.processing_stamp(as_of or datetime.now(timezone.utc))
        typed = os.path.join(out, "_typed", f"batch_id={batch_id}")
        # One pass over the batch: the seven tables and each line's file go to one typed
        # Parquet table, and the seven CSV writes read their own columns from it.
        write_typed(batch, typed, stamp, keep=["path", "modified_at"])
        run_all(_bind(_write_table, read_typed(spark, typed, name), folder_of(name, batch_id), fmt)
                for name in T.TABLE_NAMES)
        (spark.read.parquet(typed).select("path", "modified_at").distinct().write.mode("overwrite")
         .parquet(os.path.join(out, CONSUMED, f"batch_id={batch_id}")))
        batches.append(batch_id)

    return write_batch


def stream_tables(spark: SparkSession, pending_dir: str, out: str, checkpoint: str,
                  archive_dir: str | None = None, max_files: int | None = None,
                  folder_of: Callable[[str, int], str] | None = None,
                  processing_time: str | None = None, batches: list[int] | None = None,
                  as_of: str | None = None, fmt: str = "csv") -> StreamingQuery:
    """Starts the stream from ``pending_dir`` into ``out/<table>/batch_id=<n>`` folders.

    Tables are written as headered CSV, or in another file format named by ``fmt``
    (``parquet``, ``json``, ...). Each micro-batch is stamped with its start time unless
    ``as_of`` pins one stamp for the whole run.

    With ``processing_time`` (e.g. ``"1 minute"``) it runs continuously; otherwise it
    drains what is pending (``availableNow``, in batches of at most ``max_files`` files)
    and stops. ``batches`` collects the ids of
    the batches this run wrote.
    """
    folder_of = folder_of or (lambda name, batch_id: os.path.join(out, name, f"batch_id={batch_id}"))
    max_files = max_files or DEFAULT_MAX_FILES
    batches = batches if batches is not None else []
    set_relanded_apart(spark, out, pending_dir)
    writer = (
        pending_stream(spark, pending_dir, max_files).writeStream
        .foreachBatch(_writer(spark, out, folder_of, pending_dir, archive_dir, batches, as_of, fmt))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_to_tables(spark: SparkSession, pending_dir: str, out: str, checkpoint: str,
                  archive_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drains the pending folder into the seven tables, archives consumed files, counts rows.

    Returns ``table_name, rows`` over all batch folders written so far.
    """
    query = stream_tables(spark, pending_dir, out, checkpoint, archive_dir, max_files)
    query.awaitTermination()
    if archive_dir:
        archive_consumed(spark, out, pending_dir, archive_dir).write.mode("overwrite").parquet(
            os.path.join(out, "_archive_log", "final"))
    return table_counts({name: read_csv_table(spark, os.path.join(out, name), name) for name in T.TABLE_NAMES})


def append_dated(spark: SparkSession, pending_dir: str, out: str, checkpoint: str, archive_dir: str,
                 run_date: str | None = None, max_files: int | None = None,
                 as_of: str | None = None, fmt: str = "csv") -> DataFrame:
    """Appends pending snapshots to ``out/<table>_<run date>/`` and archives consumed files.

    ``fmt`` chooses the file format (headered CSV by default) and ``as_of`` pins the
    processing stamp of the run.

    Files already in the dated folders are kept. Each batch writes its own sub-folder, so a
    rerun after a stop replaces rather than repeats its rows. Returns ``table_name, rows``
    appended by this run (0 when nothing was pending).
    """
    run_date = run_date or datetime.now(timezone.utc).strftime("%Y-%m-%d")
    datetime.strptime(run_date, "%Y-%m-%d")
    batches: list[int] = []

    def folder_of(name: str, batch_id: int) -> str:
        return os.path.join(out, f"{name}_{run_date}", f"batch_id={batch_id}")

    query = stream_tables(spark, pending_dir, out, checkpoint, archive_dir, max_files, folder_of, batches=batches,
                          as_of=as_of, fmt=fmt)
    query.awaitTermination()
    archive_consumed(spark, out, pending_dir, archive_dir).write.mode("overwrite").parquet(
        os.path.join(out, "_archive_log", f"run_{run_date}"))
    frames = {}
    for name in T.TABLE_NAMES:
        folders = [folder_of(name, b) for b in sorted(set(batches))]
        if folders:
            def read(folder, name=name):
                if fmt == "csv":
                    return read_csv_table(spark, folder, name)
                return spark.read.format(fmt).load(folder)

            frames[name] = read(folders[0])
            for extra in folders[1:]:
                frames[name] = frames[name].unionByName(read(extra))
        else:
            frames[name] = spark.createDataFrame([], ", ".join(f"`{c.name}` {c.type}" for c in T.columns(name)))
    return table_counts(frames)
