"""Plan checks: no Python UDFs, no single-partition exchanges, no cartesian or nested-loop joins."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from tallyfin import jobs

from .builders import mortality_row, run, write_tables
from .conftest import data_root

BANNED = ("SinglePartition", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
QUERIES = sorted(
    name for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and f.__module__ == jobs.__name__
)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_banned_operators(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    assert not [b for b in BANNED if b in plan], plan


def test_copies_of_rows_are_counted_without_grouping_whole_rows(spark):
    row = mortality_row(1, 1, 1, 1, 5.0)
    folder = write_tables(
        spark, runs=[run(1, 2020, "outcome")], report_units=[dict(unit_id=1, unit_name="u", unit_order=1)],
        fisheries=[dict(fishery_id=1, species="COHO", fishery_name="f", group_id=1)],
        stocks=[dict(stock_id=s, species="COHO", stock_name="s", unit_id=s) for s in (1, 2)],
        mortality=[row, row, row, {**row, "landed": 0.0}, {**row, "landed": -0.0}, {**row, "shaker": None}, {**row, "shaker": None},
                   {**row, "time_step": None}, {**row, "fishery_id": 9}, {**row, "stock_id": 9}, {**row, "run_id": 7, "stock_id": 2}],
    )
    df = jobs.mortality_quality_profile(spark, folder)
    assert {tuple(r) for r in df.collect()} == {(1, True, 10, 4, 2, 1, 1, 1, 2), (7, False, 1, 0, 0, 0, 0, 0, 1)}
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert not re.search(r"Aggregate\(keys=\[[^\]]*landed", buf.getvalue())
