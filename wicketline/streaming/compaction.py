"""Merges the many small snapshot files of an archive into a few Parquet files per capture day.

Each run adds one batch folder with the lines of all files that are not merged yet, together with the path and time of the
file they came from. Only finished batches count. The small files leave the archive after that: they are moved to a folder
of their own, where a retention rule of the store can drop them. A run that was stopped before or during the moves is
completed by the next one, and a run without new files changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snapshot import DONE_PREFIX, capture_time
from ..functions.values import utc_date
from .files import child_names, folder_exists, for_small_files, move_files

TARGET_BYTES = 128 << 20
MERGED = "source string, file_name string, landed_at timestamp, line string, day date"


def small_files(spark: SparkSession, archive: str) -> DataFrame:
    """``source, file_name, landed_at, line, length`` of every file in the archive; a closing line feed is no part of the line.

    Spark skips files of no bytes at all. They hold no line, and stay in the archive.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(archive)
    # Cut as bytes, so that damaged text stays as it is.
    ended = F.substring("content", -1, 1) == F.lit(b"\n")
    line = F.when(ended, F.substr("content", F.lit(1), F.octet_length("content") - 1)).otherwise(F.col("content"))
    return files.select(
        F.col("_metadata.file_path").alias("source"), F.concat(F.lit(DONE_PREFIX), "_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("landed_at"), line.cast("string").alias("line"), "length")


def merged(spark: SparkSession, compacted: str) -> DataFrame:
    """All lines of the finished batches, with the file that holds them as ``path``."""
    batches = [os.path.join(compacted, name) for name in child_names(spark, compacted, complete=True)]
    if not batches:
        return spark.createDataFrame([], MERGED + ", path string")
    # Each batch is read from its own root, so that the day is the only partition column.
    return spark.read.schema(MERGED).option("basePath", compacted).parquet(*batches).select(
        "source", "file_name", "landed_at", "line", "day", F.col("_metadata.file_path").alias("path"))


def compact(spark: SparkSession, archive: str, compacted: str, aside: str, target: int = TARGET_BYTES) -> None:
    """Merges the files under ``archive`` into ``compacted``, about ``target`` bytes of text to a file.

    Files without a capture time in their name form a group with a null day. A day that gets more files later gets
    another merged file then.
    """
    if not folder_exists(spark, archive):
        return
    spark = for_small_files(spark)
    known = merged(spark, compacted).select("source", "landed_at")
    new = small_files(spark, archive).join(known, ["source", "landed_at"], "left_anti").withColumn("day", utc_date(capture_time("file_name")))
    # One row per capture day, from the sizes of files, so that each file is read only once.
    sizes = new.groupBy("day").agg(F.ceil(F.sum("length") / target).alias("parts"))
    if not sizes.isEmpty():
        part = F.pmod(F.xxhash64("source"), F.greatest("parts", F.lit(1)))
        placed = new.alias("new").join(F.broadcast(sizes.withColumnRenamed("day", "of_day")), F.col("day").eqNullSafe(F.col("of_day")))
        placed.withColumn("part", part).repartition("day", "part").select("source", "file_name", "landed_at", "line", "day").write.partitionBy(
            "day").parquet(os.path.join(compacted, f"batch={uuid.uuid4().hex}"))
    there = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(archive).select(
        F.col("_metadata.file_path").alias("source"), F.col("modificationTime").alias("landed_at"))
    done = there.join(merged(spark, compacted).select("source", "landed_at"), ["source", "landed_at"], "left_semi")
    moves = move_files(done.select(F.col("source").alias("path"), F.col("landed_at").alias("modified_at")), archive, aside, set_apart=False)
    moves.write.format("noop").mode("overwrite").save()


def daily_report(spark: SparkSession, compacted: str) -> DataFrame:
    """Lines, distinct lines, bytes and files of each capture day in the compacted archive."""
    lines = merged(spark, compacted)
    pairs = lines.groupBy("day", "file_name", F.sha2("line", 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line")).alias("bytes"))
    days = pairs.groupBy("day").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"), F.sum("bytes").alias("bytes"))
    files = lines.groupBy(F.col("day").alias("of_day")).agg(F.count_distinct("path").alias("files"))
    return days.join(files, F.col("day").eqNullSafe(F.col("of_day"))).select("day", "lines", "distinct_lines", "bytes", "files")
