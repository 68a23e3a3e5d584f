"""From raw documents to packed training sequences, in five stages.

A stage is a function of ``(spark, docs, data_dir)``; its result is written
and read back as the ``docs`` of the next.  ``docs`` has the columns of the
``documents`` table.  Of these only ``doc_id`` and ``text`` decide; the others
are carried along and may be null.

Documents without an id, without a letter or in a language that no document is
labelled with leave at the first stage, and documents that a later stage leaves without text leave there.  Rows that repeat
an id are treated alike, until near-duplicate removal leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, language_id, line_dedup, near_dedup, packing, substring_dedup
from tidemark.llm.common import Scratch, prepare, read_table


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with new texts by ``doc_id``, without those left empty."""
    rest = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    left = texts.select("doc_id", "text").where("text rlike '[^\\\\s]'")
    return rest.join(left, "doc_id").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with an id and a text in one of the labelled languages.

    Texts without a letter go, and those that even the nearest language explains
    worse than no language at all.
    """
    model = language_id.train(docs)
    if model.languages:
        found = language_id.identify(docs, model)
        rejected = found.where((F.col("lang_pred") == language_id.UNKNOWN) | F.col("foreign"))
    else:  # without labels every text is of unknown language, which says nothing against it
        rejected = docs.where(~F.arrow_udf(language_id.has_letter, "boolean")("text"))
    rejected = rejected.select("doc_id").distinct()
    return docs.where("doc_id is not null").join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    runs = line_dedup.LineRuns(spark, Scratch(spark, "pipeline-lines").root)
    return _with_texts(docs, line_dedup.deduplicate_lines(docs, runs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return _with_texts(docs, substring_dedup.remove_repeats(docs, layout=True))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_boilerplate),
    ("near_dedup", one_of_each_group),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    prepare(spark)
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents", "*")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir), name)
    return docs
