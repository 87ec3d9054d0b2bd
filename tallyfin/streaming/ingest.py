"""Structured Streaming jobs: submission files as they arrive, and mortality rows as they land.

Both queries keep their progress and state in a checkpoint folder, so a restart neither
loses nor repeats input, and both write results that a restart reproduces exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tallyfin.functions.columns import row_mortality
from tallyfin.plans.imports import Imports
from tallyfin.schemas import TABLES
from tallyfin.sources import submissions as subs
from tallyfin.sources.tables import ModelTables

# Most files that one micro-batch takes.
FILES_PER_TRIGGER = 1000
SUBMISSION_RESULT_COLUMNS = ["run_id", "owner", "file_name", "stamp", "files"]


def _table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int) -> DataFrame:
    """Stream the Parquet files of one stored table, a file or a folder of parts, as they land."""
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", files_per_trigger)
    # A pattern may match a single file; a plain path must be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _latest_per_owner(parsed: DataFrame) -> DataFrame:
    """Per (run_id, owner): the file with the greatest (stamp, file_name) and the file count."""
    return parsed.groupBy("run_id", "owner").agg(
        F.max(F.struct("stamp", "file_name")).alias("_best"),
        F.count(F.lit(1)).alias("files"),
    ).select("run_id", "owner", F.col("_best.file_name").alias("file_name"), F.col("_best.stamp").alias("stamp"), "files")


def accepted_headers(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Headers of files whose header parses and whose header run id is a known run."""
    h = subs.submission_headers(subs.file_layout(files))
    ok = h.filter(
        (F.coalesce(F.col("parse_error"), F.lit("")) != "missing header") & F.col("run_id").isNotNull()
    )
    return ok.join(runs.select("run_id"), "run_id", "left_semi").select("file_name", "received_at", "run_id", "owner", "stamp")


def submission_stream_ingest(
    spark: SparkSession, t: ModelTables, state_folder: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Ingest submission files as a stream and keep, per (run, owner), the latest version.

    Each micro-batch is parsed in ``foreachBatch``: its accepted files are appended to a raw table
    with their headers
    and merged into the per-(run, owner) result of the previous batch. Every attempt of a
    batch writes to its own folder (``batch=<id>/attempt=<uuid>``) and nothing is
    overwritten; a replayed batch produces the same rows, and readers take one attempt of
    the latest batch. A late file with an older stamp never replaces a newer one because
    the winner is the max (stamp, file_name).
    """
    source = _table_stream(spark, t.folder, "submissions", files_per_trigger)
    runs = t.runs
    raw_path = f"{state_folder}/raw"
    result_path = f"{state_folder}/result"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        raw = f"{raw_path}/batch={batch_id}/attempt={attempt}"
        parsed = accepted_headers(batch, runs).join(batch.select("file_name", "content"), "file_name")
        parsed.write.mode("errorifexists").parquet(raw)
        previous = _previous_result(spark, result_path, batch_id)
        fresh = _latest_per_owner(spark.read.parquet(raw))
        combined = fresh if previous is None else _combine(previous, fresh)
        combined.write.mode("errorifexists").parquet(f"{result_path}/batch={batch_id}/attempt={attempt}")

    query = (
        source.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _previous_result(spark, result_path, None)
    if latest is None:
        return spark.createDataFrame([], "run_id bigint, owner string, file_name string, stamp timestamp, files bigint")
    return latest.select(*SUBMISSION_RESULT_COLUMNS)


def continuous_import(
    spark: SparkSession, t: ModelTables, state_folder: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Import submission files as they arrive; return what they changed in the model's tables so far.

    Each micro-batch is one import: its findings, rejected files and the stored tables of the runs
    that it changes are published together. A batch replayed after a stop finds its files imported,
    or goes on with what was complete. Files may come in any order, as the winning line of each key
    is kept with its stamp.
    """
    imports = Imports(t, f"{state_folder}/imports")
    query = (
        _table_stream(spark, t.folder, "submissions", files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: imports.add(batch))
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return imports.changes()


def _previous_result(spark: SparkSession, path: str, before: int | None) -> DataFrame | None:
    """The cumulative result of the last completed batch (before ``before`` when given)."""
    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        written = written.filter(F.col("batch") < before)
    last = written.agg(F.max(F.struct("batch", F.col("attempt").cast("string")))).first()[0]
    if last is None:
        return None
    chosen = (F.col("batch") == last[0]) & (F.col("attempt").cast("string") == last[1])
    return written.filter(chosen).drop("batch", "attempt")


def _combine(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    both = previous.select(*SUBMISSION_RESULT_COLUMNS).unionByName(fresh.select(*SUBMISSION_RESULT_COLUMNS))
    return both.groupBy("run_id", "owner").agg(
        F.max(F.struct("stamp", "file_name")).alias("_best"), F.sum("files").alias("files")
    ).select("run_id", "owner", F.col("_best.file_name").alias("file_name"), F.col("_best.stamp").alias("stamp"), "files")


def mortality_stream_rollup(
    spark: SparkSession, t: ModelTables, state_folder: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Group x unit mortality per run, maintained while mortality rows arrive as a stream.

    A stateful streaming aggregation (no watermark, so late rows are never dropped) sums
    row mortality per (run, group, unit). Each trigger emits the totals of the keys that
    changed and appends them under its batch number; nothing is replaced, and the latest
    batch of a key holds its total. A replayed trigger appends the same totals again, so a
    stop at any point loses nothing. State lives in the checkpoint, so a restart resumes.
    """
    rows = _table_stream(spark, t.folder, "mortality", files_per_trigger)
    known = rows.join(t.run_years.select("run_id"), "run_id", "left_semi")
    mapped = known.join(t.fishery_groups, "fishery_id").join(t.stock_units, "stock_id")
    keys = ["run_id", "group_id", "unit_id"]
    agg = mapped.groupBy(*keys).agg(
        F.sum(F.coalesce(row_mortality(), F.lit(0.0))).alias("mortality"),
        F.count(F.lit(1)).alias("rows"),
    )
    result_path = f"{state_folder}/result"
    schema = "run_id bigint, group_id bigint, unit_id bigint, mortality double, rows bigint, batch bigint"

    def append_totals(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select(*keys, "mortality", "rows", F.lit(batch_id).cast("bigint").alias("batch"))
        totals.write.mode("append").parquet(result_path)

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(append_totals)
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = spark.read.schema(schema).parquet(result_path).groupBy(*keys).agg(
        F.max(F.struct("batch", "mortality", "rows")).alias("_last")
    )
    return latest.select(*keys, "_last.mortality", "_last.rows")
