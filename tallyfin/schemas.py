"""Declared schemas of the stored tables and of shared result shapes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S, B = LongType(), IntegerType(), DoubleType(), StringType(), BooleanType()

MORTALITY_PARTS = (
    "landed",
    "non_retention",
    "shaker",
    "drop_off",
    "msf_landed",
    "msf_non_retention",
    "msf_shaker",
    "msf_drop_off",
)

TABLES: dict[str, StructType] = {
    "runs": _schema(
        ("run_id", L), ("species", S), ("run_year", I), ("run_name", S), ("run_title", S),
        ("run_time", TimestampType()), ("base_period_id", L), ("run_type", S),
    ),
    "stocks": _schema(("stock_id", L), ("species", S), ("stock_name", S), ("unit_id", L), ("owner", S)),
    "fisheries": _schema(
        ("fishery_id", L), ("species", S), ("fishery_name", S), ("fishery_title", S),
        ("group_id", L), ("group_name", S), ("group_order", I), ("region", S), ("owner", S),
    ),
    "report_units": _schema(
        ("unit_id", L), ("unit_name", S), ("unit_order", I), ("cap_method", S),
        ("lower_cohort", D), ("upper_cohort", D), ("low_cap", D), ("moderate_cap", D),
        ("abundant_cap", D), ("lower_goal", D), ("upper_goal", D),
    ),
    "base_rates": _schema(
        ("base_period_id", L), ("stock_id", L), ("fishery_id", L), ("time_step", I), ("age", I),
        ("exploitation_rate", D),
    ),
    "mortality": _schema(
        ("run_id", L), ("fishery_id", L), ("stock_id", L), ("time_step", I), ("age", I),
        *[(p, D) for p in MORTALITY_PARTS],
    ),
    "escapement": _schema(("run_id", L), ("stock_id", L), ("age", I), ("time_step", I), ("escapement", D)),
    "fishery_scalers": _schema(
        ("run_id", L), ("fishery_id", L), ("time_step", I), ("fishery_flag", I), ("quota", D),
        ("msf_quota", D), ("msf_scale_factor", D), ("mark_release_rate", D), ("mark_misid_rate", D),
        ("unmark_misid_rate", D), ("mark_incidental_rate", D), ("comment", S),
    ),
    "non_retention": _schema(
        ("run_id", L), ("fishery_id", L), ("time_step", I), ("cnr_flag", I), ("cnr_input_1", D),
        ("cnr_input_2", D), ("cnr_input_3", D), ("cnr_input_4", D), ("comment", S),
    ),
    "stock_inputs": _schema(
        ("run_id", L), ("stock_id", L), ("recruit_scalar", D), ("target_flag", I),
        ("target_age_3", D), ("target_age_4", D), ("target_age_5", D), ("comment", S),
    ),
    "override_values": _schema(
        ("run_id", L), ("stock_id", L), ("fishery_id", L), ("sheet", S), ("cell_row", I),
        ("cell_col", I), ("value", S), ("comment", S),
    ),
    "submissions": _schema(("file_name", S), ("received_at", TimestampType()), ("content", S)),
    # Results of a second model database; rows without fishery_id are escapement.
    "second_results": _schema(
        ("run_id", L), ("species", S), ("run_year", I), ("run_name", S), ("fishery_id", L), ("stock_id", L),
        ("time_step", I), ("age", I), *[(p, D) for p in MORTALITY_PARTS], ("escapement", D),
    ),
    "requests": _schema(
        ("request_id", L), ("kind", S), ("requested_year", I), ("pre_source", S), ("pre_run_name", S),
        ("pre_workbook_id", L), ("post_source", S), ("post_run_name", S), ("post_workbook_id", L),
        ("merge_units", B), ("source", S), ("run_names", ArrayType(S)), ("file_name", S), ("check_catch", B),
        ("check_mark_info", B), ("check_flags", B), ("check_fisheries", B), ("check_stocks", B),
        ("run_id", L), ("stock_id", L),
    ),
    "workbooks": _schema(
        ("workbook_id", L), ("file_name", S), ("sheets", ArrayType(_schema(("sheet", S), ("content", S)))),
        ("refs", ArrayType(_schema(
            ("stock_id", L), ("fishery_id", L), ("sheet", S), ("cell_row", I), ("cell_col", I), ("comment", S),
        ))),
    ),
    "lookup_files": _schema(("file_id", L), ("file_name", S), ("key_columns", ArrayType(S)), ("content", S)),
}

# Findings of every data-quality check share this shape.
FINDINGS = _schema(
    ("file_name", S), ("run_id", L), ("rule", S), ("severity", S), ("entity_id", L),
    ("time_step", I), ("name", S), ("line_no", I),
)

FINDING_COLUMNS = [f.name for f in FINDINGS.fields]
