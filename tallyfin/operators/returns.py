"""Which inputs of outcome runs their owners have not sent back yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.operators import checks, lookups
from tallyfin.sources import submissions
from tallyfin.sources.tables import ModelTables

# Files sent under this name count for every owner.
EVERYONE = "ALL"
_KEY = ["run_id", "kind", "entity_id", "time_step"]


def due_keys(t: ModelTables) -> DataFrame:
    """(run_id, owner, kind, entity_id, time_step) that owners owe; stocks have time step 0."""
    outcome = t.species_runs.filter("run_type = 'outcome'").select("run_id")
    steps = lookups.legal_fisheries(t).select(
        "run_id", F.lit("fishery").alias("kind"), F.col("fishery_id").alias("entity_id"), "time_step"
    )
    stocks = lookups.legal_stocks(t).select(
        "run_id", F.lit("stock").alias("kind"), F.col("stock_id").alias("entity_id"), F.lit(0).alias("time_step")
    )
    owners = lookups.owner_assignments(t).filter("owner IS NOT NULL").withColumnRenamed("id", "entity_id")
    legal = steps.union(stocks).distinct().join(outcome, "run_id", "left_semi")
    return legal.join(owners, ["kind", "entity_id"]).select("run_id", "owner", "kind", "entity_id", "time_step")


def missing_keys(due: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``due`` that no readable file of their owner, or of everyone, holds.

    ``files``: (file_name, run_id, owner) of readable files; ``rows``: their cleaned lines.
    """
    returned = rows.select("file_name", "kind", "entity_id", F.coalesce("time_step", F.lit(0)).alias("time_step")).join(
        files.select("file_name", "run_id", "owner"), "file_name"
    )
    shared = returned.filter(F.col("owner") == EVERYONE)
    return due.join(shared, _KEY, "left_anti").join(returned, [*_KEY, "owner"], "left_anti")


def outstanding_returns(due: DataFrame, missing: DataFrame, files: DataFrame) -> DataFrame:
    """Per run and owner: keys due and missing, files received and when the last one came."""

    def counted(keys: DataFrame, prefix: str) -> DataFrame:
        return keys.groupBy("run_id", "owner").agg(
            F.count_if(F.col("kind") == "fishery").alias(f"{prefix}_steps"),
            F.count_if(F.col("kind") == "stock").alias(f"{prefix}_stocks"),
        )

    received = files.groupBy("run_id", "owner").agg(F.count("*").alias("own"), F.max("received_at").alias("own_last"))
    shared = received.filter(F.col("owner") == EVERYONE).select(
        "run_id", F.col("own").alias("shared"), F.col("own_last").alias("shared_last")
    )
    none = F.lit(0).cast("long")
    return (
        counted(due, "due")
        .join(counted(missing, "missing"), ["run_id", "owner"], "left")
        .join(received.filter(F.col("owner") != EVERYONE), ["run_id", "owner"], "left")
        .join(shared, "run_id", "left")
        .select(
            "run_id", "owner", "due_steps", F.coalesce("missing_steps", none).alias("missing_steps"),
            "due_stocks", F.coalesce("missing_stocks", none).alias("missing_stocks"),
            (F.coalesce("own", none) + F.coalesce("shared", none)).alias("files"),
            F.greatest("own_last", "shared_last").alias("last_received"),
        )
    )


def readable_returns(t: ModelTables) -> tuple[DataFrame, DataFrame]:
    """Readable files (file_name, received_at, run_id, owner) and the cleaned lines of all files."""
    layout = submissions.file_layout(t.submissions)
    files = submissions.submission_headers(layout).filter("parse_error IS NULL")
    rows = checks.clean_submission_rows(submissions.fishery_rows(layout), submissions.stock_rows(layout))
    return files.select("file_name", "received_at", "run_id", "owner"), rows
