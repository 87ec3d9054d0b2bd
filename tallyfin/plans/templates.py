"""Generate data-entry templates: one document per run and owner plus an ALL document."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyfin.operators import templates
from tallyfin.sources import sinks
from tallyfin.sources.submissions import read_submission_files
from tallyfin.sources.tables import ModelTables


def generate_templates(t: ModelTables, out_folder: str, db_name: str | None = None) -> DataFrame:
    """Write every (run, owner) document as text, partitioned by run; return row counts.

    Documents go to a new stamped folder, so an earlier version is never overwritten.
    """
    fish = templates.fishery_template_rows(t)
    stock = templates.escapement_template_rows(t)
    docs = templates.template_documents(
        templates.fan_out(fish), templates.fan_out(stock), t.species_runs, db_name or t.folder
    )
    docs.select("run_id", "document", "content").write.mode("errorifexists").partitionBy(
        "run_id", "document"
    ).text(f"{out_folder}/documents")
    counts = templates.owner_fanout(fish, stock)
    path = sinks.write_parquet(counts, f"{out_folder}/counts")
    return sinks.read_back(t.spark, path, counts)


def read_documents(spark, folder: str) -> DataFrame:
    """Read written documents back as (file_name, received_at, content) submissions."""
    return read_submission_files(spark, f"{folder}/documents", keep_folders=True)
