"""Small operators and exports against results worked out by hand; every row is made up for the test."""

from __future__ import annotations

import glob

import pytest

from tallyfin.operators import accounting, checks, reports
from tallyfin.sources import sinks

from .builders import run

GROUP_INFO = "group_id long, group_name string, group_order int, region string"


@pytest.fixture(scope="module")
def rates(spark):
    """Run 1: unit 7 with a cohort of 100, unit 8 without one; group 4 killed nothing."""
    summary = spark.createDataFrame(
        [(1, 7, 55.0, 100.0), (1, 8, None, None)], "run_id long, unit_id long, escapement double, cohort double"
    )
    deaths = spark.createDataFrame(
        [(1, 1, 7, 10.0), (1, 2, 7, 30.0), (1, 3, 7, 5.0), (1, 4, 7, 0.0), (1, 1, 8, 2.0)],
        "run_id long, group_id long, unit_id long, mortality double",
    )
    info = spark.createDataFrame([(1, "a", 4, "BC"), (2, "b", 1, "BC"), (3, "c", 2, None), (4, "d", 3, "")], GROUP_INFO)
    return accounting.group_rates(deaths, summary), summary, info


def test_er_matrix_sums_groups_regions_and_units(rates):
    groups, summary, info = rates
    rows = reports.er_matrix(groups, summary, info).collect()
    own = [(x["row_label"], x["value"]) for x in sorted(rows, key=lambda x: x["row_order"]) if x["unit_id"] == 7]
    assert own == [("b", 0.3), ("a", 0.1), ("BC", 0.4), ("c", 0.05), ("d", 0.0), ("TOTAL", 0.45), ("escapement", 55.0), ("cohort", 100.0)]
    assert [x["value"] for x in rows if x["unit_id"] == 8] == [None] * 8


def test_grid_fills_absent_cells_with_zero(rates):
    got = {(x["group_id"], x["unit_id"]): x["value"] for x in reports.group_unit_matrix(rates[0]).collect()}
    assert got == {(1, 7): 10.0, (2, 7): 30.0, (3, 7): 5.0, (4, 7): 0.0, (1, 8): 2.0, (2, 8): 0.0, (3, 8): 0.0, (4, 8): 0.0}


def test_totals_count_groups_once(rates):
    got = {x["unit_id"]: tuple(x)[2:] for x in reports.run_totals(rates[0]).collect()}
    assert got == {7: ("TOTAL", 45.0, 0.45), 8: ("TOTAL", 2.0, None)}


def test_files_must_name_one_run_with_its_id_and_year(spark):
    headers = spark.createDataFrame(
        [("good", 1, "one", None), ("none", 9, "nine", None), ("both", 2, "twice", None), ("id", 5, "one", None),
         ("blank", None, "one", None), ("year", 4, "old", None), ("head", None, None, "missing header")],
        "file_name string, run_id long, run_name string, parse_error string",
    )
    runs = spark.createDataFrame(
        [(1, "one", 2001), (2, "twice", 2001), (3, "twice", 2002), (4, "old", None)], "run_id long, run_name string, run_year int"
    )
    got = {(x["file_name"], x["rule"], x["severity"], x["run_id"]) for x in checks.run_identity_check(headers, runs).collect()}
    assert got == {
        ("none", "unknown_run", "error", None), ("both", "ambiguous_run", "error", None), ("id", "run_id_mismatch", "error", 1),
        ("blank", "run_id_mismatch", "error", 1), ("year", "run_year_missing", "warning", 4),
    }


def test_split_flag_is_asked_for_where_a_twin_has_a_target(spark):
    pairs = spark.createDataFrame(
        [("f", 1, 5, 7, "w", 1, 0, 2.0), ("f", 2, 5, 8, "h", 1, 1, 2.0), ("f", 3, 5, 9, "x", 1, 0, 0.0), ("f", 4, 5, 11, "y", 2, 0, 2.0)],
        "file_name string, line_no int, run_id long, stock_id long, stock_name string, pair_flag int, escapement_flag int, "
        "recruit_scalar double",
    )
    got = [(x["line_no"], x["rule"], x["severity"], x["entity_id"]) for x in checks.split_flag_check(pairs).collect()]
    assert got == [(1, "split_flag_needed", "error", 7)]


def test_number_of_files_follows_the_output_folders_not_the_tasks(spark):
    path = f"{sinks.version_folder(spark, 'many_tasks')}/rows"
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "id % 3 AS run_id")
    sinks.write_parquet(rows, path, ["run_id"])
    assert len(glob.glob(f"{path}/run_id=*/*.parquet")) == 3 and spark.read.parquet(path).count() == 4000
