"""What an import would silently drop, blank or misread in returned data-entry files.

Parsing is lenient: a number that can't be read becomes NULL, and text without a column is left
out. The findings here name each such place, so that its owner can be asked about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.operators.checks import FISHERY_LINE_KEYS, STOCK_LINE_KEYS
from tallyfin.sources.submissions import FISHERY_COLUMNS, STOCK_COLUMNS, csv_fields, file_layout

LOSS_COLUMNS = ["file_name", "line_no", "problem", "column_name", "text"]
KINDS = {"fishery": ("_fish", FISHERY_COLUMNS, FISHERY_LINE_KEYS), "stock": ("_stock", STOCK_COLUMNS, STOCK_LINE_KEYS)}


def _whole_line(i: Column) -> Column:
    return F.element_at("_whole_lines", i + 1)


def _data_lines(layout: DataFrame) -> DataFrame:
    """(file_name, kind, kept, header, line_no, text) per data line of every section, replaced ones too."""
    def lines_of(s: Column) -> Column:
        last = F.when(s["kind"] == "fishery", F.col("_fish.sec")).otherwise(F.col("_stock.sec"))
        places = F.when(s["hdr"] < s["end"], F.sequence(s["hdr"] + 1, s["end"]))
        return F.transform(
            F.filter(places, lambda i: _whole_line(i).rlike(r"[^\s,]")),
            lambda i: F.struct(
                s["kind"].alias("kind"), (s["sec"] == last).alias("kept"), _whole_line(s["hdr"]).alias("header"),
                (i + 1).cast("int").alias("line_no"), _whole_line(i).alias("text"),
            ),
        )

    lines = F.flatten(F.array_compact(F.transform("_sections", lines_of)))
    return layout.select("file_name", F.explode(lines).alias("_l")).select("file_name", "_l.*")


def _finding(problem: str, column_name: Column, text: Column) -> Column:
    return F.struct(F.lit(problem).alias("problem"), column_name.cast("string").alias("column_name"), text.alias("text"))


def _field_losses(lines: DataFrame, columns: list[tuple[str, str, str]], keys: list[str]) -> DataFrame:
    """Unread values, dropped rows and surplus fields of one kind's data lines."""
    rows = lines.select("file_name", "line_no", "text", csv_fields(F.col("header")).alias("_names"), csv_fields(F.col("text")).alias("_fields"))
    rows = rows.withColumn("_known", F.transform("_names", F.lower))
    findings, missing_key = [], F.lit(False)
    for source, name, dtype in columns:
        if dtype == "string":
            continue
        place = F.array_position("_known", source).cast("int")
        field = F.when(place > 0, F.try_element_at("_fields", place))
        unread = field.try_cast(dtype).isNull()
        findings.append(F.when((field != "") & unread, _finding("unread_value", F.try_element_at("_names", place), field)))
        if name in keys:
            missing_key = missing_key | unread
    named = F.array_max(F.transform("_names", lambda n, i: F.when(n != "", i + 1).otherwise(0)))
    surplus = F.exists(F.transform("_fields", lambda f, i: (i >= named) & (f != "")), lambda x: x)
    findings.append(F.when(missing_key, _finding("dropped_row", F.lit(None), F.col("text"))))
    findings.append(F.when(surplus, _finding("surplus_field", F.lit(None), F.col("text"))))
    return rows.select("file_name", "line_no", F.explode(F.array_compact(F.array(*findings))).alias("_f")).select(
        "file_name", "line_no", "_f.*"
    )


def _unknown_columns(layout: DataFrame, section: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Column names that nothing reads, per kept section."""
    place = F.col(f"{section}.hdr")
    unknown = F.filter(csv_fields(F.col("text")), lambda n: (n != "") & ~F.lower(n).isin([c[0] for c in columns]))
    headers = layout.filter(place.isNotNull()).select(
        "file_name", (place + 1).cast("int").alias("line_no"), _whole_line(place).alias("text")
    )
    return headers.select(
        "file_name", "line_no", F.lit("unknown_column").alias("problem"),
        F.explode(F.array_distinct(unknown)).alias("column_name"), "text",
    )


def submission_text_losses(submissions: DataFrame) -> DataFrame:
    """One row per problem in the readable files, with its line and text.

    A line in a section that a later one replaces, or with an odd number of double quotes, is
    reported once as a whole, as its fields can't be told apart or don't matter. Other lines are
    searched for numbers that can't be read, missing key fields and text beyond the last named
    column. Column names that nothing reads are reported for each section.
    """
    layout = file_layout(submissions, whole=True).filter("parse_error IS NULL")
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    lines = _data_lines(layout).withColumn(
        "problem", F.when(~F.col("kept"), "replaced_section").when(quotes % 2 == 1, "unbalanced_quote")
    )
    found = lines.filter("problem IS NOT NULL").withColumn("column_name", F.lit(None).cast("string")).select(*LOSS_COLUMNS)
    for kind, (section, columns, keys) in KINDS.items():
        sound = lines.filter((F.col("kind") == kind) & F.col("problem").isNull())
        found = found.unionByName(_field_losses(sound, columns, keys)).unionByName(_unknown_columns(layout, section, columns))
    return found
