"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.session import cut_lineage

# Weights dealt to the sources in order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
# A source is repeated this many times at most.
MOST_REPEATS = 3
# Seeds tried for each source; the one whose draw comes nearest its target is used.
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def ranked_sources(sources: DataFrame) -> DataFrame:
    """Add ``place``, the number of sources before each one by code point, null last.

    The table is range-partitioned, so only the partitions' sizes are put in one order.
    """
    sources = sources.repartitionByRange(F.col("source").isNull(), F.col("source")).withColumn(
        "part", F.spark_partition_id()
    )
    sources = cut_lineage(sources)
    within = Window.partitionBy("part").orderBy(F.col("source").isNull(), F.col("source"))
    parts = sources.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "before")
    return sources.withColumn("own", F.row_number().over(within)).join(before, "part").withColumn(
        "place", F.col("before") + F.col("own") - 1
    ).drop("part", "own", "before")


def targets(sources: DataFrame, weight: Column, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size): its share of all sizes by ``weight``.

    No target exceeds ``most`` times its source's size; the excess is shared by weight among
    the others. The common level rises until the targets use up the total.
    """
    sources = cut_lineage(sources.withColumn("weight", weight))
    size, share = F.col("source_size"), F.col("weight")
    level = 0.0
    while True:
        free = most * size > level * share
        row = sources.agg(
            F.sum(size).alias("total"), F.sum(F.least(most * size, level * share)).alias("used"),
            F.sum(F.when(free, share)).alias("free"),
        ).first()
        if not row.total or not row.free or row.total - row.used <= 1e-12 * row.total:
            break
        level += (row.total - row.used) / row.free
    return sources.withColumn("target", F.least((most * size).cast("double"), level * share)).drop("weight")


def _drawn(seed: Column) -> Column:
    """Whether the hash-seeded draw of a document adds the copy that its rate's fraction stands for."""
    draw = F.pmod(F.xxhash64(seed, F.col("doc_id").cast("long")), F.lit(1 << 40)) / float(1 << 40)
    return draw < F.col("rate") - F.floor("rate")


def _copies() -> Column:
    return (F.floor("rate") + _drawn(F.col("seed")).cast("long")).alias("copies")


def source_rates(sizes: DataFrame) -> DataFrame:
    """Return (source, source_size, target, rate, seed) from ``sizes`` (doc_id, source, size).

    A source's rate is its target over its size. Each document is taken floor(rate) times, and
    once more with the fraction as probability: the draw hashes the doc_id with a seed. The
    seed of a source is the one of a fixed list whose draw comes nearest the target, so small
    sources meet it as well.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    dealt = F.array(*[F.lit(x) for x in WEIGHTS])[F.pmod("place", F.lit(len(WEIGHTS))).cast("int")]
    rates = cut_lineage(targets(ranked_sources(sources), dealt).drop("place").withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ))
    extra = [F.sum(F.when(_drawn(F.lit(k)), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)]
    tried = _with_source(sizes, rates).groupBy("source", "target", "source_size", "rate").agg(*extra)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{k}") - wanted), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return cut_lineage(tried.select("source", "source_size", "target", "rate", best["seed"].alias("seed")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return (doc_id, source, size); ``size`` counts the words of the text, 0 for a null one."""
    return cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "of_source")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken from it.

    Reruns agree. Rows that repeat a doc_id share its draw. The null source is a source.
    """
    sizes = document_sizes(docs)
    return _with_source(sizes, source_rates(sizes)).select("*", _copies()).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it is taken, numbered by ``copy``."""
    docs = docs.drop("copy")
    rates = source_rates(document_sizes(docs)).select(F.col("source").alias("_source"), "rate", "seed")
    clash = {x: f"_{x}" for x in ("rate", "seed") if x in docs.columns}
    held = docs.withColumnsRenamed(clash).join(rates, F.col("source").cast("string").eqNullSafe(F.col("_source")))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), _copies())).alias("copy")
    return held.filter(_copies() > 0).select(*[F.col(clash.get(x, x)).alias(x) for x in docs.columns], copy)
