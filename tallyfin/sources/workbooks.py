"""Override values read from raw side workbooks.

A workbook is one row: its sheets as headerless CSV text, and references that say which cell
replaces which model value. Only the lines that a reference names are split into cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.functions.columns import OVERRIDE_NUMBER_PATTERN
from tallyfin.sources.submissions import csv_fields

WORKBOOK_OVERRIDE_COLUMNS = [
    "workbook_id", "kind", "stock_id", "fishery_id", "cell_text", "value", "workbook_valid",
]


def referenced_cells(workbooks: DataFrame) -> DataFrame:
    """One row per cell reference: its address, text, number and whether its workbook is usable.

    A reference without an address (sheet '', row 0, column 0) means zero. Of sheets with the
    same name the first counts. A cell that is absent, empty or no plain decimal has no value,
    and makes its whole workbook unusable.
    """
    refs = workbooks.select("workbook_id", F.explode("refs").alias("_ref")).select("workbook_id", "_ref.*")
    names = F.transform("sheets", lambda s: s["sheet"])
    firsts = F.filter("sheets", lambda s, i: F.array_position(names, s["sheet"]) == i + 1)
    lines = (
        workbooks.select("workbook_id", F.explode(firsts).alias("_sheet"))
        .select("workbook_id", F.col("_sheet.sheet").alias("sheet"), F.posexplode(F.split("_sheet.content", "\r?\n")))
        .select("workbook_id", "sheet", (F.col("pos") + 1).alias("cell_row"), F.col("col").alias("_line"))
    )
    cell = F.when(F.col("cell_col") > 0, F.try_element_at(csv_fields(F.col("_line"), trim=False), F.col("cell_col")))
    unaddressed = (F.col("sheet") == "") & (F.col("cell_row") == 0) & (F.col("cell_col") == 0)
    number = F.when(F.col("cell_text").rlike(OVERRIDE_NUMBER_PATTERN), F.col("cell_text").try_cast("double"))
    found = (
        refs.join(lines, ["workbook_id", "sheet", "cell_row"], "left")
        .withColumn("cell_text", F.when(~unaddressed & (cell != ""), cell))
        .withColumn("value", F.when(unaddressed, F.lit(0.0)).otherwise(number))
        .withColumn("kind", F.when(F.col("fishery_id").isNull(), "escapement").otherwise("mortality"))
    )
    readable = F.min(F.col("value").isNotNull()).over(Window.partitionBy("workbook_id"))
    return found.select(
        "workbook_id", "kind", "stock_id", "fishery_id", "sheet", "cell_row", "cell_col", "cell_text", "value",
        readable.alias("workbook_valid"),
    )
