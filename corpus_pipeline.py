"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import exact_groups
from quarry.llm.jaccard_join import Join, jaccard_components
from quarry.llm.packing import pack_documents
from quarry.llm.quality import keep_good
from quarry.llm.queries import tokenizer_definition
from quarry.llm.secret_scan import redact_documents
from quarry.llm.tables import keep_last, numbered, stored
from quarry.sources import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules, as null and short texts do, or that the classifier finds bad.

    Repeated rows are judged each.
    """
    return keep_good(docs, load_table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest, then the one with the smallest id.

    A null text counts as empty; of repeated rows one stays.
    """
    rows, number = numbered(docs)
    groups = exact_groups(rows, row=number).where("kept")
    return rows.join(groups.select(F.col("row").alias(number)), number, "left_semi").drop(number)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is linked by four fifths of its five-word shingles.

    Texts without words, null ones included, link to nothing and stay; of repeated rows one stays.
    """
    rows, number = numbered(docs)
    same = rows.select(F.col(number).alias("doc_id"), "text")
    groups = jaccard_components(same, Join(words=5, top=80, bottom=100), row="doc_id")
    firsts = groups.where("component_id = doc_id").select(F.col("doc_id").alias(number))
    return rows.join(firsts, number, "left_semi").drop(number)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, repeated rows included, with a mark in place of each credential; null texts stay null."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 4,096, one row for each piece of a document.

    A null or empty text is its end mark alone; repeated rows are packed each.
    """
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), 2)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one reads what the one before it stored.

    Of all that is stored on the way, only the result stays.
    """
    docs = load_table(spark, folder, "documents")
    with keep_last(spark):
        for name, stage in STAGES:
            with keep_last(spark):
                docs = stored(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
