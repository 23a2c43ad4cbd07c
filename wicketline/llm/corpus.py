"""Reading corpus tables and running Python over texts, shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wicketline import session


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def text_or_empty() -> Column:
    """The document text, with a missing one read as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to shared storage and reads it back.

    This cuts the lineage: later steps and retries after a lost executor start from the
    written rows instead of computing them again.
    """
    path = session.run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short(df: DataFrame, most: int = 500_000) -> DataFrame:
    """A written table of few narrow rows, marked for broadcast if it has at most ``most``.

    A larger one is left to a sort-merge join.
    """
    return F.broadcast(df) if df.count() <= most else df


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema given as in SQL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Applies ``convert`` to each Arrow batch; it returns the output columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(convert(batch), schema=arrow)

    arrow = arrow_schema(schema)
    return df.mapInArrow(run, schema)


def portions(texts: pa.Array, most: int) -> Iterator[list[str]]:
    """The texts in order, in lists that end once they hold ``most`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held
