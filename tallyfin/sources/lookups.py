"""Keyed lookup files and column-name normalisation for tables from other stores.

Reporting lookups (groups, units and their maps) are often kept as headed CSV files with a
declared key. ``read_keyed_csv`` reads one with an explicit schema and reports the keys
that occur more than once, so a caller can refuse a lookup that is not keyed before any
roll-up joins it. ``normalise_column_names`` turns names such as ``FisheryID`` or
``fram.stock.id`` into snake_case, because dots mean field access in Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_keyed_csv(
    spark: SparkSession, path: str, schema: StructType | str, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Read a headed CSV lookup; return (rows, duplicate keys with their row counts).

    A key column missing from the schema is an error; an empty second frame means the
    lookup is keyed.
    """
    rows = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    missing = [k for k in key if k not in rows.columns]
    if missing:
        raise ValueError(f"key columns missing from {path}: {missing}")
    dupes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    return rows, dupes


def snake_case(name: str) -> str:
    """``FisheryID`` -> ``fishery_id``; ``fram.stock.id`` -> ``fram_stock_id``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case (a single projection, no data movement)."""
    return df.withColumnsRenamed({c: snake_case(c) for c in df.columns if snake_case(c) != c})
