"""Staged files read from a folder, shaped like the staged-files table.

A stage is a folder whose files the warehouse loads. ``read_stage`` lists and reads
every file under it (recursively) into ``path`` (relative to the stage's parent, e.g.
``stage/summary_data/…``), ``modified_at`` and ``content``, so that the loaders work
the same on a real folder and on a table of staged files; ``list_stage_folder`` lists
without reading contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.files import as_uri, folder_exists
from . import large_files, staged

QUOTED_PREFIXES = ("stage/summary_data/", "stage/commentary_data/")
# Files up to this size are read whole, as one value in one task; larger ones are cut by many tasks.
WHOLE_FILE_BYTES = 64 << 20


def _relative(path_col, parent: str):
    prefix = as_uri(parent).rstrip("/") + "/"
    uri = F.regexp_replace(path_col, r"^file:/+", "file:///")
    return F.when(uri.startswith(prefix), F.substring(uri, len(prefix) + 1, 1 << 30)).otherwise(path_col)


def list_stage_folder(spark: SparkSession, stage_dir: str, parent: str) -> DataFrame:
    """``path, length, modified_at`` of every file under ``stage_dir`` (contents not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(stage_dir)
    return files.select(_relative(F.col("path"), parent).alias("path"), "length",
                        F.col("modificationTime").alias("modified_at"))


def read_stage(spark: SparkSession, stage_dir: str, parent: str, glob: str = "*.csv") -> DataFrame:
    """``path, modified_at, content`` of every file under ``stage_dir`` matching ``glob``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(stage_dir))
    return files.select(_relative(F.col("path"), parent).alias("path"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("content").cast("string").alias("content"))


def scan_stage(spark: SparkSession, parent: str, prefix: str = "stage/",
               quoted_prefixes: tuple[str, ...] = QUOTED_PREFIXES, whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """``path, record_no, fields`` of every record in the CSV files under ``parent/prefix``.

    Files under ``quoted_prefixes`` are read in the quoted dialect, all others in the plain one.
    A prefix without files gives no rows. Files of more than ``whole_bytes`` are read in parts of half that size.
    """
    folder = f"{parent.rstrip('/')}/{prefix}"
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], "path string, record_no int, fields array<string>")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
             .withColumn("own", _relative(F.col("path"), parent)))
    quoted = F.lit(False)
    for own in quoted_prefixes:
        quoted |= F.col("own").startswith(own)
    large = files.filter(F.col("length") > whole_bytes).select("path", "own", "length")
    any_large = not large.isEmpty()
    parts = []
    for fits, dialect in ((quoted, staged.QUOTED), (~quoted, staged.PLAIN)):
        whole = files.filter(fits & (F.col("length") <= whole_bytes))
        parts.append(staged.records(whole.select(F.col("own").alias("path"), F.col("content").cast("string").alias("content")),
                                    dialect, keep=["path"]))
        if any_large:
            found = large_files.records(large.filter(fits), dialect, max(whole_bytes // 2, 1))
            parts.append(found.withColumn("path", _relative(F.col("path"), parent)))
    return reduce(DataFrame.unionByName, parts)
