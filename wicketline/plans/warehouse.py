"""Jobs that put a whole warehouse right: rebuild its tables, or take out the rows of replaced files."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import loads as L
from ..operators.tables import TABLE_NAMES
from ..streaming.files import child_names, create_marker
from .concurrent import run_all
from .staging import bulk_load


def rebuild(spark: SparkSession, files: DataFrame, database: str, location: str, work: str) -> str:
    """Replaces the seven warehouse tables by new ones that hold every staged file, loaded once.

    The new tables are created and filled beside the old ones, in a folder of their own under ``location``, and
    then change names with them, which moves no data. So readers see a table as it was or complete,
    and a rebuild that stops before has changed nothing. Returns the rebuild's id: the replaced tables stay as
    ``<table>__before_<id>``, for queries still reading them, until someone drops them.
    """
    build = uuid.uuid4().hex[:12]
    L.create_tables(spark, database, os.path.join(location, build), suffix=f"__{build}")
    bulk_load(spark, files, database, work, suffix=f"__{build}")
    for table in TABLE_NAMES:
        if spark.catalog.tableExists(f"`{database}`.`{table}`"):
            spark.sql(f"ALTER TABLE `{database}`.`{table}` RENAME TO `{database}`.`{table}__before_{build}`")
        spark.sql(f"ALTER TABLE `{database}`.`{table}__{build}` RENAME TO `{database}`.`{table}`")
    return build


def column_fill(spark: SparkSession, database: str) -> DataFrame:
    """Type and number of values of every warehouse column: ``table_name, position, data_type, filled``."""
    def columns(table: str) -> DataFrame:
        rows = L.read_table(spark, database, table)
        found = [F.struct(F.lit(i).alias("position"), F.lit(kind).alias("data_type"), F.count(F.col(f"`{name}`")).alias("filled"))
                 for i, (name, kind) in enumerate(rows.dtypes, 1)]
        return rows.agg(F.array(*found).alias("found")).select(F.lit(table.upper()).alias("table_name"), F.inline("found"))

    return reduce(DataFrame.unionByName, map(columns, TABLE_NAMES))


def _put_in_place(spark: SparkSession, database: str, folder: str) -> None:
    """Replaces load partitions by the rows kept of them in ``folder``; doing it again changes nothing."""
    def job(table: str, load_ids: list[str]):
        rows = spark.read.schema(spark.table(f"`{database}`.`{table}`").schema).parquet(os.path.join(folder, "kept", table))

        def replace() -> None:
            # Writes into one table share its folder for unfinished files, so they must not overlap.
            for load_id in load_ids:
                L.overwrite_partition(rows.filter(F.col(L.LOAD_ID) == load_id).drop(L.LOAD_ID), f"`{database}`.`{table}`", L.LOAD_ID, load_id)

        return replace

    changed = spark.read.schema("table string, load_id string").parquet(os.path.join(folder, "changed"))
    by_table = changed.groupBy("table").agg(F.sort_array(F.collect_set("load_id")).alias("load_ids"))
    run_all(job(row["table"], row["load_ids"]) for row in by_table.toLocalIterator())
    create_marker(spark, os.path.join(folder, "closed"))


def replace_reuploaded(spark: SparkSession, files: DataFrame, database: str, work: str) -> DataFrame:
    """Takes the rows of earlier versions of staged files out of the warehouse.

    Only load partitions that hold such rows are written again. What stays of them is first saved under
    ``work``, which must be the same folder in each run: a run that stops while it replaces partitions is finished by
    the next one. Returns per path of ``files`` its ``target``, its number of ``versions`` and the rows
    ``removed`` and ``kept``.
    """
    for run in child_names(spark, work):
        parts = child_names(spark, os.path.join(work, run))
        if "begun" in parts and "closed" not in parts:
            _put_in_place(spark, database, os.path.join(work, run))
    folder = os.path.join(work, uuid.uuid4().hex)
    versions = files.groupBy("path").agg(F.max("modified_at").alias("latest"), F.count(F.lit(1)).alias("versions"))
    latest = versions.select(F.col("path").alias("staged_path"), "latest")
    outdated = F.coalesce(F.col("staged_at") < F.col("latest"), F.lit(False))
    marks = reduce(DataFrame.unionByName, [
        L.read_marked(spark, database, table).select(F.lit(table).alias("table"), L.LOAD_ID, *L.ORIGIN) for table in TABLE_NAMES])
    marks.groupBy("table", L.LOAD_ID, *L.ORIGIN).count().join(latest, "staged_path").select(
        "*", outdated.alias("outdated")).write.parquet(os.path.join(folder, "counts"))
    counts = spark.read.parquet(os.path.join(folder, "counts"))
    changed = counts.filter("outdated").select("table", L.LOAD_ID).distinct()
    changed.write.parquet(os.path.join(folder, "changed"))

    def keep(table: str):
        own = changed.filter(F.col("table") == table).select(L.LOAD_ID)
        rows = L.read_marked(spark, database, table)
        kept = rows.join(own, L.LOAD_ID, "left_semi").join(latest, "staged_path", "left").filter(~outdated).select(rows.columns)
        return lambda: kept.write.parquet(os.path.join(folder, "kept", table))

    run_all(keep(table) for table in TABLE_NAMES)
    create_marker(spark, os.path.join(folder, "begun"))
    _put_in_place(spark, database, folder)
    totals = counts.groupBy(F.col("staged_path").alias("path")).agg(
        F.sum(F.when(F.col("outdated"), F.col("count"))).alias("removed"), F.sum(F.when(~F.col("outdated"), F.col("count"))).alias("kept"))
    return versions.join(totals, "path", "left").select(
        "path", F.upper(L.target_table("path")).alias("target"), "versions",
        F.coalesce("removed", F.lit(0)).alias("removed"), F.coalesce("kept", F.lit(0)).alias("kept"))
