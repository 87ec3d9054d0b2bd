"""From raw documents to a training mix: the stages of ``tallyfin.llm`` in order.

Each stage takes the documents that the one before it kept, written as Parquet, and returns
those it keeps, in the same columns. The last one returns the mix, in which a document stands
as often as its source's weight asks for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfin.llm import decontamination, language_id, line_chunks, mixing, near_duplicates
from tallyfin.llm.common import read_table
from tallyfin.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letter or fits none of the languages that others are labelled with.

    Without labels there is nothing to compare with, and every text with a letter stays.
    """
    filters = language_id.learn(docs.filter(~language_id.held_out(F.col("doc_id"))))
    if not filters.languages:
        return docs.filter(F.trim(language_id.letters(F.col("text"))) != "")
    found = language_id.identify(docs, filters, least_known=language_id.LEAST_KNOWN)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut chunks of lines that an earlier document has; drop documents that had nothing else."""
    return line_chunks.without_repeated_chunks(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly such passages."""
    return decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to meet its target weight."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; return the mix."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
