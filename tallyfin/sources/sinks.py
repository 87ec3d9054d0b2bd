"""Write-once sinks: stamped Parquet/CSV outputs and export bundles.

Every output goes to a fresh folder named ``<name>/<yyyyMMdd_HHmmss>_<id>`` and is written
with ``errorifexists``, so no earlier version is ever overwritten and readers of a
previous version are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfin.session import new_version_path, output_dir


def version_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new stamped folder for one output bundle."""
    return new_version_path(base or output_dir(spark), name)


def dealt(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` with the rows of each output folder together, in several tasks only where they are many.

    Otherwise every task would write a file of its own into every folder.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    w = dealt(df, partition_by).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """CSV with a header, NULL written as an empty field and '"' as quote and escape."""
    w = dealt(df, partition_by).write.mode("errorifexists").option("header", True).option("escape", '"').option("quote", '"')
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written output with the schema and column order of the frame that produced it."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def year_range_label(df: DataFrame, year_col: str = "run_year") -> DataFrame:
    """One row with the covered year range, e.g. '2000-2024' (a single year stays single)."""
    return df.agg(F.min(year_col).alias("first_year"), F.max(year_col).alias("last_year")).select(
        "first_year",
        "last_year",
        F.when(F.col("first_year") == F.col("last_year"), F.col("first_year").cast("string"))
        .otherwise(F.concat_ws("-", F.col("first_year").cast("string"), F.col("last_year").cast("string")))
        .alias("year_range"),
    )
