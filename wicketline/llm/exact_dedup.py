"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical after deleting all ASCII white space. The index
holds one row per distinct text: its SHA-256 and the document that stands for it. It is a
Parquet table bucketed and sorted by digest, so a new delivery of documents is compared with
everything seen before by a sort-merge anti-join that shuffles only the new digests.

Of equal texts in one delivery the longest original text stays, then the smallest ``doc_id``.
A text that is already in the index keeps its earlier document, so running a delivery again
gives the same result and appends nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline import session
from wicketline.llm import corpus

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized(text: Column) -> Column:
    """The text without any ASCII white space."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


class DigestIndex:
    """The digests seen so far, stored at ``path`` on shared storage.

    Opening an existing path goes on with what it holds. ``buckets`` must stay the same for
    the life of an index; choose it so that one bucket of digests fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 string, keep_id bigint) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, texts: DataFrame) -> None:
        """Appends the rows of ``texts(text_sha256, keep_id)`` whose digest is new."""
        new = texts.join(self.rows().hint("merge"), "text_sha256", "left_anti")
        new.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``group_size`` counts the equal texts in this delivery. A null text counts as empty.
    Repeated rows of the document that stays are all marked kept, since ``doc_id`` names it.
    Columns other than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    text = corpus.text_or_empty()
    rows = corpus.saved(
        docs.select("doc_id", F.char_length(text).alias("n_chars"), F.sha2(normalized(text), 256).alias("text_sha256")),
        "exact_dedup",
    )
    groups = rows.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("rank"))).alias("best"),
    )
    index.add(groups.select("text_sha256", (-F.col("best.rank")).alias("keep_id")))
    # Written out so that the join below shuffles both sides and can split a text with very many copies.
    groups = corpus.saved(
        groups.select("text_sha256", "group_size").join(index.rows().hint("merge"), "text_sha256"), "exact_dedup"
    )
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, judged with a new index of the whole table."""
    index = DigestIndex(spark, session.run_dir(spark, "digest_index"))
    return deduplicate(corpus.table(spark, root, "documents"), index)
