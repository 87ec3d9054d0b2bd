"""Headed CSV lookup files, one file per row, checked against the key columns they declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.functions.columns import blank_to_null, strip
from tallyfin.sources.submissions import csv_fields

LOOKUP_FILE_COLUMNS = ["file_id", "file_name", "rows", "missing_columns", "repeated_keys", "status"]


def split_files(files: DataFrame) -> DataFrame:
    """Add ``header`` (column names), ``lines`` (data lines) and ``missing_columns`` to each file.

    Blank lines are skipped; the first other line is the header. An empty file has no columns.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda x: strip(x) != "")
    split = files.withColumn("_all", lines)
    header = F.when(F.size("_all") > 0, csv_fields(F.try_element_at("_all", F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )
    split = split.withColumns({"header": header, "lines": F.slice("_all", 2, F.greatest(F.size("_all"), F.lit(1)))})
    absent = F.filter("key_columns", lambda k: ~F.array_contains("header", k))
    return split.withColumn("missing_columns", blank_to_null(F.array_join(absent, ","))).drop("_all", "content")


def repeated_keys(split: DataFrame) -> DataFrame:
    """(file_id, key, lines) of key values on several data lines, in files with all key columns."""
    keyed = split.filter("size(key_columns) > 0 AND missing_columns IS NULL")
    places = F.transform("key_columns", lambda k: F.array_position("header", k).cast("int"))
    rows = keyed.select("file_id", places.alias("_places"), F.explode("lines").alias("_line"))
    rows = rows.select("file_id", "_places", csv_fields(F.col("_line")).alias("_fields"))
    key = F.transform("_places", lambda i: F.coalesce(F.try_element_at("_fields", i), F.lit("")))
    return rows.groupBy("file_id", key.alias("key")).agg(F.count("*").alias("lines")).filter("lines > 1")


def lookup_file_status(split: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per file: data lines, missing key columns, repeated keys and whether it is usable."""
    counts = repeated.groupBy("file_id").agg(F.count("*").alias("_repeated"))
    declared = (F.size("key_columns") > 0) & F.col("missing_columns").isNull()
    status = (
        F.when(F.col("missing_columns").isNotNull(), "missing_column")
        .when(F.col("repeated_keys") > 0, "repeated_key").otherwise("loaded")
    )
    return (
        split.join(counts, "file_id", "left")
        .withColumn("rows", F.size("lines").cast("long"))
        .withColumn("repeated_keys", F.when(declared, F.coalesce("_repeated", F.lit(0).cast("long"))))
        .withColumn("status", status)
        .select(*LOOKUP_FILE_COLUMNS)
    )


def _csv_line(fields: Column) -> Column:
    quoted = F.transform(fields, lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")


def table_texts(split: DataFrame) -> DataFrame:
    """(file_id, value): each file as clean CSV text, all fields trimmed and quoted."""
    lines = F.transform("lines", lambda x: _csv_line(csv_fields(x)))
    return split.select("file_id", F.array_join(F.concat(F.array(_csv_line(F.col("header"))), lines), "\n").alias("value"))
