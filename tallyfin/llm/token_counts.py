"""Token counts: an exact histogram of encoded document lengths, with running totals."""

from __future__ import annotations

import base64
import functools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.llm.common import map_batches
from tallyfin.session import cut_lineage

# How the tokenizers with rank files cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths summed together before they are put in order.
STRETCH = 4096


@functools.lru_cache(maxsize=2)
def encoding(path: str):
    """The byte-level tokenizer of a rank file, loaded once in each process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (n_tokens) for every row of ``docs``; a null or empty text has 0 tokens.

    ``tokenizer_file`` is read on the executors.
    """

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        encode = encoding(tokenizer_file).encode_to_numpy
        return {"n_tokens": [len(encode(text)) if text else 0 for text in batch.column("text").to_pylist()]}

    return map_batches(docs.select("text"), count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length in ``lengths`` (n_tokens), with what a context of that length holds.

    n_docs and tokens are those of the length itself. docs_longer counts the documents that a
    limit of n_tokens cuts, truncated_tokens what is left of the corpus under that limit, and
    share_within the share of documents that fit, so quantiles are read off directly. Lengths
    are first summed per stretch of neighbouring lengths; only the stretches are put in one
    order, so no task holds the whole histogram. An empty table gives no rows.
    """
    lengths = cut_lineage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))).withColumn(
        "stretch", F.floor(F.col("n_tokens") / STRETCH)
    ).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    sums = lengths.groupBy("stretch").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("held"))
    order = Window.orderBy("stretch")
    sums = sums.select(
        "stretch",
        F.sum("docs").over(order).alias("docs_so_far"), F.sum("held").over(order).alias("held_so_far"),
        F.sum("docs").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_docs"),
    )
    after = Window.partitionBy("stretch").orderBy(F.desc("n_tokens"))
    longer = F.sum("n_docs").over(after) - F.col("n_docs")
    held = F.sum("tokens").over(after) - F.col("tokens")
    joined = lengths.withColumns({"longer": longer, "held": held}).join(sums, "stretch")
    docs_longer = F.col("all_docs") - F.col("docs_so_far") + F.col("longer")
    return joined.select(
        "n_tokens", "n_docs", "tokens", docs_longer.alias("docs_longer"),
        (F.col("held_so_far") - F.col("held") + F.col("n_tokens") * docs_longer).alias("truncated_tokens"),
        (1 - docs_longer / F.col("all_docs")).alias("share_within"),
    )


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For any context ``limits``: (context, tokens, docs_cut) computed from the histogram."""
    each = F.explode(F.array(*[F.lit(x).cast("long") for x in limits]))
    return histogram.select("n_tokens", "n_docs", each.alias("context")).groupBy("context").agg(
        F.sum(F.least("n_tokens", "context") * F.col("n_docs")).alias("tokens"),
        F.sum(F.when(F.col("n_tokens") > F.col("context"), F.col("n_docs")).otherwise(0)).alias("docs_cut"),
    )
