"""Bulk ingest of returned data-entry files (sectioned CSV text) into typed DataFrames.

A submission is one text file: ``key=value`` header lines (``:`` and ``::`` also separate,
keys ignore case), then sections, each opened by a divider line of four or more dashes.
After blank or comma-only lines, the first line of a section names its columns; its first
column decides the kind (fishery or stock). A later section of a kind replaces an earlier
one. Lines end with LF (a trailing CR is dropped) and may carry runs of trailing commas.

Each file is one row, so its layout (dividers, section headers, header keys) is resolved
with array functions inside that row: no shuffle and no Python. Only the data lines of the
winning sections are exploded into rows; fields are split at commas outside double quotes
and bound to their columns by header name, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.functions.columns import file_stamp, owner_key, strip
from tallyfin.session import cut_lineage

HEADER_KEYS = {
    "person name": "person_name",
    "fram run name": "run_name",
    "fram run id": "run_id",
    "fram db name": "db_name",
}

FISHERY_FIRST_COLUMNS = ("fram.fishery.id", "fram.fishery.name")
STOCK_FIRST_COLUMNS = ("fram.stock.id", "fram.stock.name")

# Submitted column name -> (output column, type) of the fishery section.
FISHERY_COLUMNS = [
    ("fram.fishery.name", "fishery_name", "string"),
    ("fram.fishery.id", "fishery_id", "bigint"),
    ("fram.time.step", "time_step", "int"),
    ("fishery.flag", "fishery_flag", "int"),
    ("nonselective.catch", "nonselective_catch", "double"),
    ("msf.catch", "msf_catch", "double"),
    ("cnr.mortalities", "cnr_mortalities", "double"),
    ("mark.release.rate", "mark_release_rate", "double"),
    ("mark.missid.rate", "mark_misid_rate", "double"),
    ("unmark.missid.rate", "unmark_misid_rate", "double"),
    ("mark.incidental.rate", "mark_incidental_rate", "double"),
    ("comment.cnr", "comment_cnr", "string"),
    ("comment.catch", "comment_catch", "string"),
]

# Submitted column name -> (output column, type) of the stock section.
STOCK_COLUMNS = [
    ("fram.stock.name", "stock_name", "string"),
    ("fram.stock.id", "stock_id", "bigint"),
    ("escapement.flag", "escapement_flag", "int"),
    ("target.escapement", "target_escapement", "double"),
    ("recruit.scalar", "recruit_scalar", "double"),
    ("comment", "comment", "string"),
]

# One field after its comma: quoted text, in which two quotes stand for one, or anything up
# to the next comma. The quantifiers never give back, so a line is read once, left to right.
_CSV_FIELD = r',(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+(?=,|$)|[^,]*+)'
_QUOTED = r'^\s*"(.*)"\s*$'

_DIVIDER = r"^-{4,}$"
_BLANK = r"^[\s,]*$"


def _line(i: Column) -> Column:
    return F.element_at(F.col("_lines"), i + 1)


def csv_fields(line: Column, trim: bool = True) -> Column:
    """Fields of one CSV line, without their quotes; ``trim`` strips blanks around each field."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))
    plain = F.transform(fields, lambda f: F.when(
        f.rlike(_QUOTED), F.replace(F.regexp_replace(f, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    return F.transform(plain, strip) if trim else plain


def _clean_field(v: Column) -> Column:
    t = strip(v)
    return F.when(t == "", F.lit(None)).otherwise(t)


def file_layout(submissions: DataFrame, whole: bool = False) -> DataFrame:
    """One row per file with its lines, header values, sections and the parse error.

    ``whole`` adds the lines as received (``_whole_lines``) and all sections, replaced ones too.
    """
    raw_lines = F.split(F.col("content"), "\n")
    lines = F.transform(raw_lines, lambda l: F.regexp_replace(F.regexp_replace(l, "\r$", ""), ",{4,}$", ""))
    # The split lines are saved once: every later step indexes into this array from
    # inside higher-order functions, and must not re-split the text for each access.
    whole_lines = [F.transform(raw_lines, lambda l: F.regexp_replace(l, "\r$", "")).alias("_whole_lines")] if whole else []
    df = cut_lineage(submissions.select("file_name", "received_at", lines.alias("_lines"), *whole_lines))
    n = F.size("_lines")
    df = df.withColumn("_n", n)
    idx = F.sequence(F.lit(0), F.col("_n") - 1)
    df = df.withColumn("_div", F.filter(idx, lambda i: _line(i).rlike(_DIVIDER)))

    def section(d: Column, k: Column) -> Column:
        end = F.coalesce(F.try_element_at(F.col("_div"), k + 2) - 1, F.col("_n") - 1)
        candidates = F.when(d + 1 <= end, F.sequence(d + 1, end))
        hdr = F.try_element_at(F.filter(candidates, lambda i: ~_line(i).rlike(_BLANK)), F.lit(1))
        first = F.lower(strip(F.regexp_extract(_line(hdr), r'^\s*"?([^,"]*)', 1)))
        kind = (
            F.when(hdr.isNull(), F.lit("empty"))
            .when(first.isin(*FISHERY_FIRST_COLUMNS), F.lit("fishery"))
            .when(first.isin(*STOCK_FIRST_COLUMNS), F.lit("stock"))
            .otherwise(F.lit("unknown"))
        )
        return F.struct((k + 1).alias("sec"), hdr.alias("hdr"), kind.alias("kind"), end.alias("end"))

    df = df.withColumn("_sections", F.transform("_div", section))

    def last_of(kind: str) -> Column:
        return F.try_element_at(
            F.reverse(F.filter("_sections", lambda s: s.getField("kind") == kind)), F.lit(1)
        )

    df = df.withColumn("_fish", last_of("fishery")).withColumn("_stock", last_of("stock"))

    first_div = F.try_element_at(F.col("_div"), F.lit(1))
    header_lines = F.slice("_lines", 1, F.coalesce(first_div, F.col("_n")))
    entries = F.transform(
        F.filter(header_lines, lambda l: l.rlike(r"^[^=:]*(=|:)")),
        lambda l: F.struct(
            F.lower(strip(F.regexp_extract(l, r"^([^=:]*)", 1))).alias("k"),
            strip(F.regexp_extract(l, r"^[^=:]*(?:=|::?)(.*)$", 1)).alias("v"),
        ),
    )
    df = df.withColumn("_entries", entries)
    for key, col in HEADER_KEYS.items():
        hit = F.try_element_at(F.filter("_entries", lambda e: e.getField("k") == key), F.lit(1))
        df = df.withColumn(f"_h_{col}", hit.getField("v")).withColumn(f"_has_{col}", hit.isNotNull())

    has_all = F.lit(True)
    for col in HEADER_KEYS.values():
        has_all = has_all & F.col(f"_has_{col}")
    unknown = F.exists("_sections", lambda s: s.getField("kind") == "unknown")
    none = F.col("_fish").isNull() & F.col("_stock").isNull()
    error = F.when(~has_all, "missing header").when(unknown, "unknown section").when(none, "no section")

    run_id_text = F.col("_h_run_id")
    run_id = F.when(run_id_text.rlike(r"^[+-]?[0-9]+$"), run_id_text.try_cast("bigint"))

    def data_count(sec: str) -> Column:
        s = F.col(sec)
        rng = F.when(s.getField("hdr") < s.getField("end"), F.sequence(s.getField("hdr") + 1, s.getField("end")))
        return F.coalesce(
            F.size(F.filter(rng, lambda i: ~_line(i).rlike(_BLANK))).cast("bigint"), F.lit(0).cast("bigint")
        )

    return df.select(
        "file_name",
        "received_at",
        "_lines",
        "_fish",
        "_stock",
        F.col("_h_person_name").alias("person_name"),
        F.col("_h_run_name").alias("run_name"),
        run_id.alias("run_id"),
        F.col("_h_db_name").alias("db_name"),
        data_count("_fish").alias("fishery_rows"),
        data_count("_stock").alias("stock_rows"),
        error.alias("parse_error"),
        *(["_whole_lines", "_sections"] if whole else []),
    )


PARSED_COLUMNS = ["file_name", "person_name", "run_name", "run_id", "db_name", "fishery_rows", "stock_rows", "parse_error"]


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """One row per file: header values, data-row counts of the kept sections, parse error."""
    return file_layout(submissions).select(*PARSED_COLUMNS)


def _section_rows(layout: DataFrame, sec: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    s = F.col(sec)
    rng = F.when(s.getField("hdr") < s.getField("end"), F.sequence(s.getField("hdr") + 1, s.getField("end")))
    data_idx = F.filter(rng, lambda i: ~_line(i).rlike(_BLANK))
    header = _line(s.getField("hdr"))
    d = layout.filter(s.isNotNull()).select(
        "file_name",
        F.transform(csv_fields(header), lambda c: F.lower(strip(c))).alias("_names"),
        F.transform(data_idx, lambda i: F.struct((i + 1).alias("line_no"), _line(i).alias("line"))).alias("_rows"),
    )
    d = d.select("file_name", "_names", F.explode("_rows").alias("_r"))
    d = d.select("file_name", "_names", F.col("_r.line_no").cast("int").alias("line_no"), csv_fields(F.col("_r.line")).alias("_f"))
    out = [F.col("file_name"), F.col("line_no")]
    for source, name, dtype in columns:
        pos = F.array_position(F.col("_names"), source).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("_f"), pos))
        value = _clean_field(raw)
        out.append((value if dtype == "string" else value.try_cast(dtype)).alias(name))
    return d.select(*out)


def fishery_rows(layout: DataFrame) -> DataFrame:
    """Data rows of each file's last fishery section, typed and bound by column name."""
    return _section_rows(layout, "_fish", FISHERY_COLUMNS)


def stock_rows(layout: DataFrame) -> DataFrame:
    """Data rows of each file's last stock section, typed and bound by column name."""
    return _section_rows(layout, "_stock", STOCK_COLUMNS)


def read_submission_files(spark, path: str, keep_folders: bool = False) -> DataFrame:
    """Read a folder (or glob) of returned files as (file_name, received_at, content) rows.

    Each file is one row (whole text); ``file_name`` is the base name, or the full path
    with ``keep_folders``; ``received_at`` is the file's modification time.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    full = F.col("_metadata.file_path")
    return files.select(
        (full if keep_folders else F.regexp_extract(full, r"([^/]+)$", 1)).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("content"),
    )


def submission_headers(layout: DataFrame) -> DataFrame:
    """Per file: header run id, normalised owner, stamp and parse error, for joins to rows."""
    return layout.select(
        "file_name",
        "received_at",
        "run_id",
        "run_name",
        owner_key(F.col("person_name")).alias("owner"),
        file_stamp(F.col("file_name")).alias("stamp"),
        "parse_error",
    )
