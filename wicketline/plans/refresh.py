"""One cycle of the scheduled refresh: capture, land, transform, stage and load.

A scheduler (or a ``processingTime`` trigger) runs ``refresh_cycle`` every few minutes.
Each step hands the next one files in a folder, as the deployed pipeline does:

1. capture: responses become snapshots (rejected polls are kept with a reason); polls that
   an earlier cycle captured are left out, so running again over the same responses adds nothing;
2. land: a checkpointed stream writes captured snapshots under ``landing/pending``, as files of JSON lines, one for
   each hour of capture and named by it. So the number of files follows the time covered, not the number of polls.
   The ``captures`` folder keeps each snapshot's own second;
3. transform: a checkpointed stream turns pending snapshots into the seven tables, as
   CSV files in the stage folders, and archives what it consumed to ``landing/done``;
4. load: seven checkpointed streams, one per table's stage folder, load newly staged
   files into the warehouse tables.

All state lives in checkpoints under ``root``, so a cycle that stops part-way is resumed
by the next one without losing or repeating rows.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import strip_unicode, utc_floor
from ..operators import capture as C
from ..operators import loads as L
from ..operators import tables as T
from ..session import run_dir
from ..sources.feed import poll_responses
from ..streaming import feed_streams as FS
from ..streaming import snapshot_tables as ST
from ..streaming.files import folder_exists, for_small_files
from . import capture as CP


def _captured_polls(spark: SparkSession, captures: str) -> DataFrame | None:
    """``poll_id`` of every snapshot that earlier cycles captured."""
    if not folder_exists(spark, captures):
        return None
    rows = spark.read.schema("poll_id bigint, line string").option("recursiveFileLookup", True).parquet(captures)
    return rows.filter(F.col("line").isNotNull()).select("poll_id")


def _land(spark: SparkSession, captures: str, pending: str, checkpoint: str) -> None:
    """Writes snapshots not yet landed under ``pending``, in files named by capture hour; an interrupted batch is written anew."""
    def write(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.withColumn("file_name", C.snapshot_file_name(utc_floor("captured_at", 3600)))
        CP.write_snapshot_files(hourly, os.path.join(pending, f"batch_{batch_id}"))

    rows = spark.readStream.schema("poll_id bigint, captured_at timestamp, file_name string, line string").option("recursiveFileLookup", True).parquet(captures)
    (rows.filter(F.col("line").isNotNull()).writeStream.foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def refresh_cycle(spark: SparkSession, responses: DataFrame, root: str, database: str,
                  run_time: datetime | None = None) -> DataFrame:
    """Runs one refresh cycle over ``responses`` and reports rows per step."""
    run_time = run_time or datetime.now(timezone.utc)
    cycle = run_time.strftime("%Y%m%dT%H%M%S%f")
    run_date = run_time.strftime("%Y-%m-%d")
    polls = os.path.join(root, "captures", cycle)
    CP.land_snapshots(responses, polls, run_time, known_polls=_captured_polls(spark, os.path.join(root, "captures")))
    landed = CP.read_landed(spark, polls)
    pending = os.path.join(root, "landing", "pending")
    _land(spark, os.path.join(root, "captures"), pending, os.path.join(root, "_checkpoints", "land"))

    stage_parent = root
    stage = os.path.join(root, "stage")

    def folder_of(name: str, batch_id: int) -> str:
        return os.path.join(stage, f"{name}_data", f"{name}_{run_date}", f"batch_id={batch_id}")

    batches: list[int] = []
    query = ST.stream_tables(for_small_files(spark), pending, os.path.join(root, "transform"),
                             os.path.join(root, "_checkpoints", "transform"),
                             archive_dir=os.path.join(root, "landing", "done"),
                             folder_of=folder_of, batches=batches)
    query.awaitTermination()
    ST.archive_consumed(spark, os.path.join(root, "transform"), pending,
                        os.path.join(root, "landing", "done")).write.mode("overwrite").parquet(
        os.path.join(root, "transform", "_archive_log", cycle))

    L.create_tables(spark, database, os.path.join(root, "warehouse"))
    loads = os.path.join(root, "loads")
    FS.await_all(FS.ingest_folder_streams(spark, stage, stage_parent, database, loads,
                                          os.path.join(root, "_checkpoints", "load"),
                                          # The transform encloses fields in quotes for every table.
                                          quoted_tables=T.TABLE_NAMES))

    rejected = CP.read_rejected(spark, polls)
    steps = [
        landed.agg(F.count("*").alias("rows")).select(F.lit("snapshots_landed").alias("step"), "rows"),
        rejected.agg(F.count("*").alias("rows")).select(F.lit("polls_rejected").alias("step"), "rows"),
    ]
    report = FS.read_ingest_report(spark, loads)
    steps.append(report.agg(F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows"))
                 .select(F.lit("rows_loaded").alias("step"), "rows"))
    steps.append(report.agg(F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("long").alias("rows"))
                 .select(F.lit("rows_rejected").alias("step"), "rows"))
    for name in T.TABLE_NAMES:
        table = L.read_table(spark, database, name)
        steps.append(table.agg(F.count("*").alias("rows")).select(F.lit(f"warehouse_{name}").alias("step"), "rows"))
    out = steps[0]
    for extra in steps[1:]:
        out = out.unionByName(extra)
    return out


def _as_text(name: str, ctype: str) -> Column:
    """A warehouse column as text: times in UTC, texts without outer white space."""
    if ctype == "timestamp":
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return (epoch + F.make_dt_interval(secs=F.unix_seconds(name))).cast("string")
    return strip_unicode(F.col(name)) if ctype == "string" else F.col(name).cast("string")


def warehouse_rows(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, values`` of every warehouse row, without its processing stamp."""
    return reduce(DataFrame.unionByName, [
        L.read_table(spark, database, table).select(
            F.lit(table.upper()).alias("table_name"),
            F.array(*[_as_text(stored, ctype) for _, stored, ctype in L.warehouse_columns(table)[1:]]).alias("values"))
        for table in T.TABLE_NAMES
    ])


def responses_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row after one refresh cycle from captured responses to an empty warehouse."""
    work = run_dir(spark, "responses_to_warehouse")
    database = "wicketline_" + os.path.basename(work)
    refresh_cycle(spark, poll_responses(spark, root), work, database)
    return warehouse_rows(spark, database)


def refresh_cycle_rerun(spark: SparkSession, root: str) -> DataFrame:
    """What each of two refresh cycles over the same responses added, and what was there after it."""
    work = run_dir(spark, "refresh_cycle_rerun")
    database = "wicketline_" + os.path.basename(work)
    totals = os.path.join(work, "totals")
    for cycle in (1, 2):
        refresh_cycle(spark, poll_responses(spark, root), work, database)
        landed = spark.read.option("recursiveFileLookup", True).text(os.path.join(work, "landing"))
        counted = {"snapshots": landed} | {t.upper(): L.read_table(spark, database, t) for t in T.TABLE_NAMES}
        reduce(DataFrame.unionByName, [
            df.agg(F.count(F.lit(1)).alias("total")).select(F.lit(cycle).alias("cycle"), F.lit(name).alias("target"), "total")
            for name, df in counted.items()
        ]).write.mode("append").parquet(totals)
    before = F.lag("total", 1, 0).over(Window.partitionBy("target").orderBy("cycle"))
    return spark.read.parquet(totals).select("cycle", "target", (F.col("total") - before).alias("added"), "total")
