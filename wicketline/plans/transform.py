"""Batch jobs that turn pending landed snapshots into the seven tables.

* ``transform_csv``: overwrites seven headered CSV folders (a rerun never doubles rows);
* ``transform_catalog``: appends to seven typed Parquet catalog tables, one partition per
  run, so that rerunning the same run replaces its own rows;
* ``rebuild_days``: rebuilds the tables of archived snapshots by capture day.

All decode the input once. The seven tables are first written together as one typed
Parquet table (``_typed`` under the output folder), which also cuts the lineage; each of
the seven outputs then reads only its own columns from it. That costs one pass over the
raw lines however large the input, where persisting the decoded lines would hold all of
them on executor disks, and rescanning would parse them seven times. All seven tables
share one processing stamp.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snapshot import DONE_PREFIX, PENDING_PREFIX, capture_time
from ..functions.values import utc_date
from ..operators import tables as T
from ..operators.loads import overwrite_partition
from .concurrent import run_all
from ..session import run_dir
from ..sources.feed import snapshot_lines

RUN_ID = "run_id"


def pending(lines: DataFrame) -> DataFrame:
    """Lines of files still waiting in ``landing/pending/``."""
    return lines.filter(F.col("file_name").startswith(PENDING_PREFIX))


def read_csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reads a CSV folder written by these jobs back with the table's schema.

    Spark's CSV reader turns the quoted empty strings the writer produces back into nulls;
    the warehouse loaders' quoted dialect keeps them apart.
    """
    schema = ", ".join(f"`{c.name}` {c.type}" for c in T.columns(table))
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("timestampFormat", T.TIME_FORMAT).option("timeZone", "UTC")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", True).csv(folder))


def table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for a dict of DataFrames, as one lazy DataFrame."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


_SEP = "__"


def write_typed(lines: DataFrame, path: str, stamp: str, keep: list[str] = ()) -> None:
    """Writes all seven tables of ``lines`` as one wide typed Parquet table, in one pass.

    Columns are named ``<table>__<column>`` (after the ``keep`` columns of the input);
    ``read_typed`` gives one table back.
    """
    obj = F.col("is_object")
    exprs = [F.col(k) for k in keep]
    for name in T.TABLE_NAMES:
        exprs.append(F.lit(stamp).alias(f"{name}{_SEP}Timestamp"))
        exprs.extend(F.when(obj, c.expr()).cast(c.type).alias(f"{name}{_SEP}{c.name}") for c in T.TABLES[name])
    T.decoded(lines).select(*exprs).write.mode("overwrite").parquet(path)


def read_typed(spark: SparkSession, path: str, table: str, keep: list[str] = ()) -> DataFrame:
    """One of the seven tables from a wide typed table written by ``write_typed``, with its ``keep`` columns."""
    names = [c.name for c in T.columns(table)]
    return spark.read.parquet(path).select(*[F.col(f"`{table}{_SEP}{n}`").alias(n) for n in names], *keep)


def transform_csv(lines: DataFrame, out: str, as_of: str | None = None) -> dict[str, str]:
    """Writes the seven tables of the pending lines as headered CSV, replacing earlier output.

    Returns the folder of each table (``out/<table>``); the typed Parquet form of all
    seven stays in ``out/_typed``.
    """
    stamp = T.processing_stamp(as_of)
    typed = os.path.join(out, "_typed")
    write_typed(pending(lines), typed, stamp)
    spark = lines.sparkSession
    folders = {name: os.path.join(out, name) for name in T.TABLE_NAMES}
    run_all(_bind(T.write_csv, read_typed(spark, typed, name), folders[name]) for name in T.TABLE_NAMES)
    return folders


def _bind(fn, *args):
    return lambda: fn(*args)


def transform_snapshots_csv(spark: SparkSession, root: str, as_of: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Runs the CSV transform over the pending feed and reports the rows in each folder."""
    out = out or run_dir(spark, "transform_csv")
    folders = transform_csv(snapshot_lines(spark, root), out, as_of)
    return table_counts({name: read_csv_table(spark, folder, name) for name, folder in folders.items()})


def create_catalog_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the seven typed Parquet tables (partitioned by run) if missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name in T.TABLE_NAMES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({T.ddl_columns(name)}, `{RUN_ID}` string) "
            f"USING parquet PARTITIONED BY (`{RUN_ID}`)"
        )


def transform_catalog(spark: SparkSession, lines: DataFrame, database: str, work: str,
                      as_of: str | None = None) -> str:
    """Writes the seven tables of the pending lines into the catalog tables.

    The lines are decoded once into a typed Parquet table under ``work``; the run's stamp
    names its partition in each catalog table, so a rerun with the same ``as_of`` replaces
    that run's rows and other runs are kept. Returns the run id.
    """
    stamp = T.processing_stamp(as_of)
    typed = os.path.join(work, "_typed")
    write_typed(pending(lines), typed, stamp)
    run_all(_bind(overwrite_partition, read_typed(spark, typed, name), f"`{database}`.`{name}`", RUN_ID, stamp)
            for name in T.TABLE_NAMES)
    return stamp


def transform_to_catalog_tables(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Writes one run of the pending feed into fresh catalog tables and reports their rows."""
    work = run_dir(spark, "transform_catalog")
    database = "wicketline_" + os.path.basename(work)
    create_catalog_tables(spark, database, os.path.join(work, "catalog"))
    transform_catalog(spark, snapshot_lines(spark, root), database, work, as_of)
    for name in T.TABLE_NAMES:
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return table_counts({name: spark.table(f"`{database}`.`{name}`") for name in T.TABLE_NAMES})


DAY = "day"


def rebuild_days(lines: DataFrame, out: str, work: str, first_day: str | None = None, last_day: str | None = None,
                 as_of: str | None = None) -> DataFrame:
    """Rebuilds the seven tables under ``out`` from archived snapshots, by capture day.

    ``out/<table>`` is partitioned by day. Only days from ``first_day`` to ``last_day`` (both
    included; open if not given) that have archived lines are replaced, so a fixed transform can be
    applied to any part of the archive, and again. Names without a capture time are skipped.
    The decoded lines go to ``work``. Returns the days rebuilt.
    """
    archived = lines.filter(F.col("file_name").startswith(DONE_PREFIX)).withColumn(DAY, utc_date(capture_time("file_name")))
    wanted = archived.filter(F.col(DAY).isNotNull())
    if first_day:
        wanted = wanted.filter(F.col(DAY) >= F.lit(first_day).cast("date"))
    if last_day:
        wanted = wanted.filter(F.col(DAY) <= F.lit(last_day).cast("date"))
    typed = os.path.join(work, "_typed")
    write_typed(wanted, typed, T.processing_stamp(as_of), keep=[DAY])
    spark = lines.sparkSession

    def replace(name: str) -> None:
        (read_typed(spark, typed, name, keep=[DAY]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(os.path.join(out, name)))

    run_all(_bind(replace, name) for name in T.TABLE_NAMES)
    return spark.read.parquet(typed).select(DAY).distinct()


def read_days(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One table rebuilt by ``rebuild_days``, with its ``day``."""
    return spark.read.schema(f"{T.ddl_columns(table)}, {DAY} date").parquet(os.path.join(out, table))


def reprocess_archive(spark: SparkSession, root: str, first_day: str | None = None,
                      last_day: str | None = None, out: str | None = None) -> DataFrame:
    """Rebuilds the tables of the archived feed and reports the rows of each rebuilt day."""
    work = run_dir(spark, "reprocess_archive")
    out = out or os.path.join(work, "tables")
    days = rebuild_days(snapshot_lines(spark, root), out, work, first_day, last_day)
    counts = [read_days(spark, out, name).groupBy(DAY).agg(F.count("*").alias("rows"))
              .select(DAY, F.lit(name).alias("table_name"), "rows") for name in T.TABLE_NAMES]
    return reduce(DataFrame.unionByName, counts).join(days, DAY, "left_semi")
