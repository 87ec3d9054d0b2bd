"""Reading tables and mapping Arrow batches, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Size of the bitmap that picks the rows worth joining; a full one picks all.
FILTER_BITS = 1 << 24
# Data that a Python worker turns into objects at a time.
PIECE_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of about PIECE_BYTES, at least a row each.

    Workers are kept for later stages together with the memory they once needed.
    """
    for batch in batches:
        rows = max(1, PIECE_BYTES * batch.num_rows // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def map_batches(
    frame: DataFrame, work: Callable[[pa.RecordBatch], dict[str, list]], schema: str
) -> DataFrame:
    """Run ``work`` on every Arrow batch of ``frame``; it returns the columns of ``schema``."""
    types = frame.sparkSession.createDataFrame([], schema).schema
    names = types.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(types)
        for batch in pieces(batches):
            columns = work(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[name], arrow.field(name).type) for name in names], schema=arrow
            )

    return frame.mapInArrow(run, schema)


def text_key(text: Column) -> Column:
    """A hash that tells apart documents that share a doc_id."""
    return F.xxhash64(text)


def likely_in(frame: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Add ``_likely`` to ``frame``: false only where ``wanted`` has no row with the same keys.

    A bitmap of the wanted keys' hashes is broadcast, FILTER_BITS bits whatever the size of
    ``wanted``. It spares most other rows the shuffle of an exact join that follows.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    words = wanted.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(_slot % 64 AS INT)))").alias("_bits")
    )
    marked = frame.withColumn("_slot", slot).join(F.broadcast(words), F.expr("_slot div 64 = _at"), "left")
    hit = F.expr("coalesce(shiftright(_bits, CAST(_slot % 64 AS INT)) & 1 = 1, false)")
    return marked.withColumn("_likely", hit).drop("_slot", "_at", "_bits")


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the ``spans`` (doc_id, text_key, start, length) cut out of their texts.

    Start and length count code points. Other documents pass unchanged; columns stay the same.
    """
    spans = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_spans")
    )
    keyed = docs.withColumns({"_id": F.col("doc_id").cast("long"), "_key": text_key(F.col("text"))})
    marked = likely_in(keyed, spans, "_id", "_key").withColumnsRenamed({"_id": "_doc", "_key": "_text"})
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    columns = [*docs.columns, "_spans"]
    joined = marked.filter("_likely").join(spans, same, "left").select(columns)
    untouched = marked.filter("NOT _likely").select(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").to_pylist()
            for at, found in enumerate(batch.column("_spans").to_pylist()):
                if found:
                    kept, end = [], 0
                    for span in found:
                        kept.append(texts[at][end : span["start"]])
                        end = max(end, span["start"] + span["length"])
                    texts[at] = "".join([*kept, texts[at][end:]])
            rest = batch.drop_columns(["_spans"])
            place = rest.schema.get_field_index("text")
            yield rest.set_column(place, rest.schema.field("text"), pa.array(texts, rest.schema.field("text").type))

    return joined.mapInArrow(cut, docs.schema).union(untouched)
