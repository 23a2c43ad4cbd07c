"""Loading staged CSV records into the seven typed warehouse tables.

Records map to a table's columns by position (header names are not trusted). A record
is rejected when the quoted dialect finds the wrong field count, or when a non-null
field fails to convert to its column's type; the reason names the first failing column.
Loaded plus rejected always equals parsed.

A load runs in two steps: one pass over the staged texts parses and converts every
record of every target into a staging table (partitioned by target), and then each
target's rows are inserted from its partition. The staged texts are read once however
many tables they feed, and the staging table cuts the lineage before the inserts.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.values import parse_utc, strict_long, to_decimal
from ..sources import staged as ST
from . import tables as T

# Folder of a staged file: stage/<table>_data/…
TARGET_PATTERN = r"^stage/([a-z_]+)_data/"
LOAD_ID = "load_id"
# Columns that tell from which version of which staged file a warehouse row stems.
ORIGIN = {"staged_path": "path", "staged_at": "modified_at"}
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Tables whose staged files the standing loads read in the quoted dialect; bulk loads
# read only commentary that way.
BULK_QUOTED = ("commentary",)
STREAM_QUOTED = ("summary", "commentary")


def warehouse_type(table: str, col: T.Col) -> str:
    """Column type in the warehouse: as transformed, except team scores kept as text."""
    return "string" if (table in ("team_a", "team_b") and col.name.endswith("_Score")) else col.type


def warehouse_columns(table: str) -> list[tuple[str, str, str]]:
    """``(transform name, warehouse name, type)`` for each column of a warehouse table."""
    return [(c.name, c.stored_name, warehouse_type(table, c)) for c in T.columns(table)]


def target_table(path) -> Column:
    """The table a staged path feeds (``summary`` … ``bowler``), or null."""
    path = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(path, TARGET_PATTERN, 1)
    return F.when(name.isin(*T.TABLE_NAMES), name)


def convert(field: Column, ctype: str) -> Column:
    """Strict conversion of one staged field to a warehouse type; null when it fails."""
    if ctype == "string":
        return field
    if ctype == "bigint":
        return strict_long(field)
    if ctype.startswith("decimal"):
        scale = int(ctype.rstrip(")").split(",")[1])
        return F.when(field.rlike(_NUMBER), to_decimal(field, scale))
    if ctype == "timestamp":
        return F.when(field.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), parse_utc(field))
    if ctype == "date":
        return F.when(field.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(field, "yyyy-MM-dd"))
    raise ValueError(ctype)


def _row_and_reason(table: str, fields: Column, quoted: Column) -> tuple[Column, Column]:
    cols = warehouse_columns(table)
    values, reason = [], F.when(quoted & (F.size(fields) != len(cols)), F.lit("width"))
    for i, (name, stored, ctype) in enumerate(cols):
        raw = F.get(fields, i)
        value = convert(raw, ctype)
        values.append(value.cast(ctype).alias(stored))
        reason = reason.when(raw.isNotNull() & value.isNull(), F.lit(f"type:{name}"))
    return F.struct(*values), reason


def convert_records(recs: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when the record loads) and one typed row struct per table.

    ``recs`` needs ``table``, ``quoted`` and ``fields``; the struct of the record's own
    table is filled, the others are null.
    """
    reason = F.lit(None).cast("string")
    structs = {}
    for table in T.TABLE_NAMES:
        row, why = _row_and_reason(table, F.col("fields"), F.col("quoted"))
        mine = F.col("table") == table
        structs[table] = F.when(mine & why.isNull(), row).alias(f"{table}_row")
        reason = F.when(mine, why).otherwise(reason)
    return recs.select("*", reason.alias("reason"), *structs.values())


def parse_staged(files: DataFrame, quoted_tables=BULK_QUOTED, keep=("path", "modified_at")) -> DataFrame:
    """Every record of staged files (``path``, ``modified_at``, ``content``), converted.

    Files outside the seven table folders are ignored. A file with no records still
    gives one row, with a null ``record_no``, so that it is reported.
    """
    tagged = files.withColumn("table", target_table("path")).filter(F.col("table").isNotNull())
    quoted = F.col("table").isin(*quoted_tables)
    recs = F.when(quoted, ST.quoted_records("content")).otherwise(ST.plain_records("content"))
    exploded = tagged.select(
        *keep, "table", quoted.alias("quoted"), F.posexplode_outer(recs).alias("pos", "record"),
    )
    fields = F.when(F.col("quoted"), ST.quoted_fields(F.col("record"))).otherwise(ST.plain_fields(F.col("record")))
    parsed = exploded.select(
        *keep, "table", "quoted",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.when(F.col("record").isNotNull(), fields).alias("fields"),
    )
    converted = convert_records(parsed)
    is_record = F.col("record_no").isNotNull()
    return converted.withColumn("reason", F.when(is_record, F.col("reason"))).withColumn(
        "loaded", is_record & F.col("reason").isNull()
    )


def write_converted(parsed: DataFrame, folder: str) -> None:
    """Writes parsed records to a staging folder partitioned by target table."""
    parsed.write.mode("overwrite").partitionBy("table").parquet(folder)


@cache
def _converted_schema() -> StructType:
    empty = SparkSession.active().createDataFrame([], "path string, modified_at timestamp, content string")
    return StructType(sorted(parse_staged(empty).schema.fields, key=lambda field: field.name == "table"))


def read_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Records that ``write_converted`` wrote, also where it had none to write."""
    return spark.read.schema(_converted_schema()).parquet(folder)


def report(converted: DataFrame, keys=("path",)) -> DataFrame:
    """Per staged file: target (upper case), records parsed, loaded and rejected."""
    is_record = F.col("record_no").isNotNull()
    return converted.groupBy(*keys).agg(
        F.upper(F.first("table")).alias("target"),
        F.count(F.when(is_record, 1)).alias("rows_parsed"),
        F.count(F.when(F.col("loaded"), 1)).alias("rows_loaded"),
        F.count(F.when(is_record & ~F.col("loaded"), 1)).alias("rows_rejected"),
    )


def rejects(converted: DataFrame) -> DataFrame:
    """One row per rejected record: path, record number and reason."""
    return converted.filter(F.col("record_no").isNotNull() & ~F.col("loaded")).select("path", "record_no", "reason")


def create_tables(spark: SparkSession, database: str, location: str | None = None, suffix: str = "") -> None:
    """Creates the database and the seven warehouse tables (Parquet) if missing.

    Each table ends in the staged file and version a row stems from and a ``load_id`` partition column
    that tells loads apart, so that a load can replace its own rows without touching other loads.
    ``suffix`` is added to the tables' names. With ``location``, each table has a folder there.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for table in T.TABLE_NAMES:
        cols = ", ".join(f"`{stored}` {ctype}" for _, stored, ctype in warehouse_columns(table))
        own = f" LOCATION '{location}/{table}{suffix}'" if location else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}{suffix}` "
            f"({cols}, staged_path string, staged_at timestamp, `{LOAD_ID}` string) "
            f"USING parquet PARTITIONED BY (`{LOAD_ID}`){own}"
        )


def overwrite_partition(rows: DataFrame, table: str, column: str, value: str) -> None:
    """Replaces one partition (``column = value``) of a catalog table with ``rows``.

    Other partitions are untouched, so loads with different ids never remove each other's
    rows, and repeating a load with the same id replaces its rows instead of adding them.
    """
    spark = rows.sparkSession
    view = f"wicketline_rows_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    quoted = value.replace("\\", "\\\\").replace("'", "\\'")
    cols = ", ".join(f"`{c}`" for c in rows.columns)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{quoted}') SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert(converted: DataFrame, database: str, load_id: str, tables: list[str] | None = None, suffix: str = "") -> None:
    """Inserts the loaded records into their tables, replacing rows of the same load id.

    ``tables`` limits the inserts to the tables a load feeds (all seven by default); ``suffix`` as in ``create_tables``.
    """
    from ..plans.concurrent import run_all

    def job(table):
        rows = converted.filter((F.col("table") == table) & F.col("loaded")).select(
            f"{table}_row.*", *[F.col(name).alias(stored) for stored, name in ORIGIN.items()])
        return lambda: overwrite_partition(rows, f"`{database}`.`{table}{suffix}`", LOAD_ID, load_id)

    run_all(job(table) for table in tables or T.TABLE_NAMES)


def read_marked(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a warehouse table, with the file and load each stems from."""
    spark.catalog.refreshTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a warehouse table, without the load markers."""
    return read_marked(spark, database, table).drop(*ORIGIN, LOAD_ID)
