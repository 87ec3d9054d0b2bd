"""Scan side-workbook sheets, saved as headerless CSV text, into a long table of cells.

Input: one row per sheet (workbook, sheet, content). Output: one row per non-empty cell
(workbook, sheet, cell_row, cell_col, value), 1-based; values keep their blanks. With ``trim_leading`` the first
non-empty row and column of each sheet become row 1 and column 1, as spreadsheet readers
that skip leading blank rows and columns report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.sources.submissions import csv_fields


def scan_sheets(sheets: DataFrame, trim_leading: bool = False) -> DataFrame:
    lines = sheets.select(
        "workbook",
        "sheet",
        F.posexplode(F.split(F.regexp_replace(F.col("content"), "\r", ""), "\n")).alias("_r", "_line"),
    )
    cells = lines.select(
        "workbook",
        "sheet",
        (F.col("_r") + 1).cast("int").alias("cell_row"),
        F.posexplode(csv_fields(F.col("_line"), trim=False)).alias("_c", "value"),
    ).select("workbook", "sheet", "cell_row", (F.col("_c") + 1).cast("int").alias("cell_col"), "value")
    cells = cells.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    if not trim_leading:
        return cells
    first = cells.groupBy("workbook", "sheet").agg(
        F.min("cell_row").alias("_r0"), F.min("cell_col").alias("_c0")
    )
    return cells.join(first, ["workbook", "sheet"]).select(
        "workbook",
        "sheet",
        (F.col("cell_row") - F.col("_r0") + 1).cast("int").alias("cell_row"),
        (F.col("cell_col") - F.col("_c0") + 1).cast("int").alias("cell_col"),
        "value",
    )


def read_sheet_folder(spark, folder: str) -> DataFrame:
    """Read ``<folder>/<workbook>/<sheet>.csv`` files as (workbook, sheet, content) rows."""
    return spark.read.text(f"{folder.rstrip('/')}/*/*.csv", wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+\.csv$", 1).alias("workbook"),
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.csv$", 1).alias("sheet"),
        F.col("value").alias("content"),
    )
