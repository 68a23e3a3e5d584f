"""Exact deduplication against a persistent index of text digests.

The index is a catalog table of SHA-256 digests, bucketed and sorted by digest.
A batch of documents is reduced to digests, grouped, sort-merge anti-joined
with the index, and what the index lacks is appended.  The index side of the
join is never shuffled or sorted again; only digests of the batch move, the
texts stay in their scan.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, fold_ascii, prepare, read_table

# Buckets of an index: digests are uniform, so a bucket holds an equal share.
# 64 suits up to about a billion digests; larger corpora pass their own number.
BUCKETS = 64


def deduplicate(
    docs: DataFrame,
    index: str,
    location: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Judge every row of ``docs`` and add its new texts to the table ``index``.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts new
    to the index, the row with the largest id stays; a text already indexed
    keeps its earlier document.  ``location`` names the folder of a new index
    (default: the warehouse).  Running a batch again changes nothing.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``
    (equal rows in this batch), ``kept``, ``text_sha256``.  A null text counts
    as empty.  A row without an id is never the one that stays.  Rows repeated
    with the same id are judged alike.  Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "exact-dedup")
    digests = scratch.keep(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(fold_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256).alias("text_sha256"),
        ),
        "digests",
    )
    groups = scratch.keep(
        digests.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "groups",
    )
    fresh = groups.select("text_sha256", "keep_id")
    if spark.catalog.tableExists(index):
        known = spark.table(index).select("text_sha256").hint("merge")
        fresh = fresh.join(known, "text_sha256", "left_anti")
    writer = (
        fresh.repartition(buckets, "text_sha256")
        .write.format("parquet")
        .mode("append")
        .bucketBy(buckets, "text_sha256")
        .sortBy("text_sha256")
    )
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(index)

    # One small row per distinct text; written, so that the join below has two
    # plain shuffles whose hot digests adaptive execution can split.
    verdicts = scratch.keep(
        spark.table(index).hint("merge").join(groups.drop("keep_id"), "text_sha256"), "verdicts"
    )
    return digests.join(verdicts, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table, judged against a new index."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    name = f"text_digests_{uuid.uuid4().hex}"
    return deduplicate(docs, name, location=Scratch(spark, "digest-index").path("table"))


# The same result in one SQL statement, for comparison on small tables.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY folded) AS keep_id,
       count(*) OVER (PARTITION BY folded) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY folded) AS kept,
       sha256(folded) AS text_sha256
FROM folded
"""
