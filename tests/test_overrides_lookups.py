"""Override spreading, run-year checks and sheet scans on rows built here."""

from __future__ import annotations

import pytest

from tallyfin.operators import lookups, overrides
from tallyfin.sources.sheets import scan_sheets


def test_step_override_repeat_and_prorate(spark):
    steps = spark.createDataFrame(
        [(1, 1, 10, 1, 3.0), (1, 1, 10, 2, 1.0), (1, 1, 11, 1, 0.0), (1, 1, 11, 2, 0.0), (1, 2, 10, 1, 5.0)],
        "run_id bigint, stock_id bigint, fishery_id bigint, time_step int, mortality double",
    )
    ov = spark.createDataFrame(
        [(1, 1, 10, 8.0), (1, 1, 11, 4.0), (1, 9, 10, 1.0)],
        "run_id bigint, stock_id bigint, fishery_id bigint, override double",
    )
    rep = {(r["stock_id"], r["fishery_id"], r["time_step"]): r for r in overrides.overlay_step_mortality(steps, ov).collect()}
    assert rep[(1, 10, 1)]["mortality"] == 8.0 and rep[(1, 10, 2)]["mortality"] == 8.0
    assert rep[(2, 10, 1)]["mortality"] == 5.0 and rep[(2, 10, 1)]["overridden"] is False
    assert len(rep) == 5
    pro = {(r["stock_id"], r["fishery_id"], r["time_step"]): r["mortality"]
           for r in overrides.overlay_step_mortality(steps, ov, "prorate").collect()}
    assert pro[(1, 10, 1)] == pytest.approx(6.0) and pro[(1, 10, 2)] == pytest.approx(2.0)
    assert pro[(1, 11, 1)] == pytest.approx(2.0) and pro[(1, 11, 2)] == pytest.approx(2.0)
    with pytest.raises(ValueError):
        overrides.overlay_step_mortality(steps, ov, "spread")


def test_invalid_or_conflicting_cells_disable_a_run(spark):
    # Made-up override cells: run 1 has a padded number, run 2 two values for one key.
    cells = spark.createDataFrame(
        [
            (1, 1, 10, "s", 1, 1, " 12.5 "),
            (1, 1, 11, None, None, None, None),
            (2, 1, 10, "s", 1, 1, "12.5"),
            (2, 1, 10, "s", 2, 1, "1e1"),
            (3, 1, None, "s", 3, 3, "0"),
            (3, 2, None, None, None, None, None),
        ],
        "run_id bigint, stock_id bigint, fishery_id bigint, sheet string, cell_row int, cell_col int, value string",
    )
    resolved = overrides.resolve_overrides(cells)
    status = {r["run_id"]: r["usable"] for r in overrides.run_override_status(resolved).collect()}
    assert status == {1: False, 2: False, 3: True}
    usable = {(r["run_id"], r["stock_id"]): r["override"] for r in overrides.usable_overrides(resolved).collect()}
    assert usable == {(3, 1): 0.0, (3, 2): 0.0}


def test_run_year_check(spark):
    runs = spark.createDataFrame(
        [(1, "a", 2020), (2, "b", None), (3, "c", 2019), (4, "c", 2020)], "run_id bigint, run_name string, run_year int"
    )
    req = spark.createDataFrame([("a", 2020), ("b", 2021), ("c", 2020), ("zz", 2020)], "run_name string, requested_year int")
    got = {(r["run_name"], r["run_id"]): (r["year"], r["result"]) for r in lookups.run_year_check(runs, req).collect()}
    assert got == {
        ("a", 1): (2020, "ok"),
        ("b", 2): (2021, "filled"),
        ("c", 3): (2019, "mismatch"),
        ("c", 4): (2020, "ok"),
        ("zz", None): (None, "unknown_run"),
    }


def test_sheet_scan_trims_leading_blank_rows_and_columns(spark):
    sheets = spark.createDataFrame([("w", "2", '\n,,\n,"1,234",x\n,,5\r\n')], "workbook string, sheet string, content string")
    raw = {(r["cell_row"], r["cell_col"]): r["value"] for r in scan_sheets(sheets).collect()}
    assert raw == {(3, 2): "1,234", (3, 3): "x", (4, 3): "5"}
    trimmed = {(r["cell_row"], r["cell_col"]): r["value"] for r in scan_sheets(sheets, trim_leading=True).collect()}
    assert trimmed == {(1, 1): "1,234", (1, 2): "x", (2, 2): "5"}


def test_sheet_folder_scan(spark):
    import os
    import tempfile

    from tallyfin.sources.sheets import read_sheet_folder

    folder = tempfile.mkdtemp(prefix="tallyfin-sheets-")
    os.makedirs(os.path.join(folder, "book1"))
    with open(os.path.join(folder, "book1", "2.csv"), "w") as f:
        f.write("a,b\n,3.5\n")
    cells = {tuple(r) for r in scan_sheets(read_sheet_folder(spark, folder)).collect()}
    assert cells == {("book1", "2", 1, 1, "a"), ("book1", "2", 1, 2, "b"), ("book1", "2", 2, 2, "3.5")}


def test_run_pairs_take_latest_run_and_larger_id_on_ties(spark):
    import datetime as dt

    from tallyfin.operators.reports import report_run_pairs

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1)
    runs = spark.createDataFrame(
        [
            (1, "COHO", 2020, "forecast", t1), (2, "Coho", 2020, "forecast", t2), (3, "COHO", 2020, "outcome", t2),
            (4, "COHO", 2020, "outcome", t2), (5, "COHO", 2021, "forecast", t1), (6, "COHO", None, "outcome", t1),
            (7, "COHO", 2022, "Forecast", t1), (8, "COHO", 2022, "outcome", t1),
        ],
        "run_id bigint, species string, run_year int, run_type string, run_time timestamp",
    )
    assert [tuple(r) for r in report_run_pairs(runs).collect()] == [(2020, 2, 4)]
