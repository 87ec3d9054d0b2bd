"""The text operators applied to whole tables, one function per named query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyfin.llm.common import read_table
from tallyfin.llm.decontamination import contamination_report
from tallyfin.llm.fill_in_middle import fill_in_middle_report
from tallyfin.llm.language_id import language_report
from tallyfin.llm.line_chunks import repeated_chunks
from tallyfin.llm.mixing import mix_report
from tallyfin.llm.near_duplicates import near_duplicates
from tallyfin.llm.page_text import main_texts
from tallyfin.llm.passage_dedup import repeated_passages
from tallyfin.llm.source_divergence import source_divergence
from tallyfin.llm.token_counts import length_histogram, token_lengths
from tallyfin.llm.url_filters import judge_urls
from tallyfin.llm.vector_search import nearest

# (verdict, host, path) of the urls whose verdict is settled.
URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))


def passages_to_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line or sentence of the documents that an earlier place has."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by target weights takes from each document."""
    return mix_report(read_table(spark, data_dir, "documents"))


def line_chunks_to_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk of lines of the documents that an earlier place has."""
    return repeated_chunks(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten or more words of a benchmark item."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_report(read_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with the totals under every context limit.

    The rank file ``byte_bpe_50k.tiktoken`` is read from the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(token_lengths(read_table(spark, data_dir, "documents"), ranks))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of each language apart: other sources and their own terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of each page is allowed, by URL_RULES or by what its site's pages are like."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut in three with its middle moved to the end, as digests."""
    return fill_in_middle_report(read_table(spark, data_dir, "documents"))
