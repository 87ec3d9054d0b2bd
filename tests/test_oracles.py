"""Queries against independently written SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tallyfin import jobs
from tallyfin.operators import accounting as A
from tallyfin.operators import lookups as L
from tallyfin.operators import overrides as O
from tallyfin.operators import reports as R
from tallyfin.operators import stored_catch as C

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    ("mortality_by_step", A.MORTALITY_BY_STEP_SQL),
    ("annual_mortality", A.ANNUAL_MORTALITY_SQL),
    ("total_escapement", A.TOTAL_ESCAPEMENT_SQL),
    ("group_unit_mortality", A.GROUP_UNIT_MORTALITY_SQL),
    ("unit_escapement", A.UNIT_ESCAPEMENT_SQL),
    ("unit_summary", A.UNIT_SUMMARY_SQL),
    ("detail_er", A.DETAIL_ER_SQL),
    ("group_er", A.GROUP_ER_SQL),
    ("reporting_crosswalk", L.REPORTING_CROSSWALK_SQL),
    ("run_catalog", L.RUN_CATALOG_SQL),
    ("species_dimensions", L.SPECIES_DIMENSIONS_SQL),
    ("owner_assignments", L.OWNER_ASSIGNMENTS_SQL),
    ("lookup_key_check", L.LOOKUP_KEY_CHECK_SQL),
    ("value_domain_check", L.VALUE_DOMAIN_CHECK_SQL),
    ("legal_fisheries", L.LEGAL_FISHERIES_SQL),
    ("legal_stocks", L.LEGAL_STOCKS_SQL),
    ("fishery_parameter_view", L.FISHERY_PARAMETER_VIEW_SQL),
    ("run_stock_inputs", L.RUN_STOCK_INPUTS_SQL),
    ("stored_msf_audit", L.STORED_MSF_AUDIT_SQL),
    ("resolve_overrides", O.RESOLVE_OVERRIDES_SQL),
    ("overlay_overrides", O.OVERLAY_OVERRIDES_SQL),
    ("report_run_pairs", R.REPORT_RUN_PAIRS_SQL),
    ("quota_landings", C.QUOTA_LANDINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_same_rows(actual, expected)


def test_annual_is_sum_of_steps(spark, data_dir):
    steps = jobs.mortality_by_step(spark, data_dir)
    annual = jobs.annual_mortality(spark, data_dir)
    resummed = steps.groupBy("run_id", "fishery_id", "stock_id").sum("mortality")
    joined = annual.join(resummed, ["run_id", "fishery_id", "stock_id"], "full")
    bad = joined.filter(
        "abs(coalesce(mortality, 0) - coalesce(`sum(mortality)`, 0)) > 1e-6 * (1 + abs(coalesce(mortality, 0)))"
    )
    assert bad.count() == 0


def test_group_ers_sum_to_unit_er(spark, data_dir):
    groups = jobs.group_er(spark, data_dir).groupBy("run_id", "unit_id").agg({"er": "sum"})
    units = jobs.unit_summary(spark, data_dir).select("run_id", "unit_id", "er")
    j = units.join(groups, ["run_id", "unit_id"])
    assert j.filter("abs(er - `sum(er)`) > 1e-9").count() == 0


def test_dense_roll_up_keeps_sparse_values(spark, data_dir):
    from tallyfin.sources.tables import load

    t = load(spark, data_dir)
    sparse = A.group_unit_mortality(t)
    dense = A.group_unit_mortality(t, dense=True)
    runs = sparse.select("run_id").distinct().count()
    groups = t.fishery_groups.select("group_id").distinct().count()
    units = t.stock_units.select("unit_id").distinct().count()
    assert dense.count() == runs * groups * units
    diff = sparse.join(dense.withColumnRenamed("mortality", "d"), ["run_id", "group_id", "unit_id"])
    assert diff.filter("abs(mortality - d) > 1e-9").count() == 0
