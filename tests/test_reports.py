"""Paired reports, unit merge, ER matrix and template round trip on tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyfin import jobs
from tallyfin.plans import templates as template_plan
from tallyfin.plans.imports import SubmissionBatch
from tallyfin.sources.tables import load

from .builders import mortality_row, run, write_tables

UNITS = [
    dict(unit_id=1, unit_name="north coast", unit_order=2, cap_method="imu", lower_cohort=100.0, upper_cohort=200.0,
         low_cap=0.2, moderate_cap=0.35, abundant_cap=0.6),
    dict(unit_id=11, unit_name="US river", unit_order=1, cap_method="fixed", low_cap=0.2),
    dict(unit_id=12, unit_name="south a", unit_order=3, cap_method=None),
    dict(unit_id=13, unit_name="south b", unit_order=4, cap_method=""),
]
GROUPS = [(1, "bc net", 2, "BC"), (2, "us troll", 1, "Southern U.S."), (3, "alaska", 3, ""), (4, "us sport", 4, "Southern U.S.")]


@pytest.fixture(scope="module")
def folder(spark):
    fisheries = [
        dict(fishery_id=g, species="COHO", fishery_name=f"f{g}", fishery_title=f"Fishery {g}", group_id=g,
             group_name=n, group_order=o, region=r, owner="ab" if g < 3 else None)
        for g, n, o, r in GROUPS
    ]
    stocks = [
        dict(stock_id=s, species="COHO", stock_name=f"stock {s}", unit_id=u, owner="ab")
        for s, u in [(1, 1), (2, 1), (3, 11), (4, 11), (5, 12), (6, 12), (7, 13), (8, 13)]
    ]
    mort, esc = [], []
    for r, scale in [(100, 1.0), (101, 2.0)]:
        for s in range(1, 9):
            for f in (1, 2, 3):
                mort.append(mortality_row(r, f, s, 1, 4.0 * scale * f))
                mort.append(mortality_row(r, f, s, 2, 2.0 * scale))
            esc.append(dict(run_id=r, stock_id=s, age=3, time_step=4, escapement=64.0 * s))
    mort.append(mortality_row(100, 4, 3, 1, 8.0))
    return write_tables(
        spark,
        runs=[run(100, 2020, "forecast"), run(101, 2020, "outcome")],
        report_units=UNITS,
        fisheries=fisheries,
        stocks=stocks,
        mortality=mort,
        escapement=esc,
        base_rates=[
            dict(base_period_id=1, stock_id=s, fishery_id=f, time_step=st, age=3, exploitation_rate=0.1)
            for s in range(1, 9) for f in (1, 2, 3, 4) for st in (1, 2)
        ],
        stock_inputs=[dict(run_id=r, stock_id=s, recruit_scalar=1.0, target_flag=1, target_age_3=10.0 * s,
                           target_age_4=0.0, target_age_5=0.0, comment="a, b") for r in (100, 101) for s in range(1, 9)],
        override_values=[dict(run_id=101, stock_id=1, fishery_id=1, sheet=None, cell_row=None, cell_col=None, value=None),
                         dict(run_id=101, stock_id=2, fishery_id=None, sheet="2", cell_row=4, cell_col=5, value="1e2")],
    )


def test_annual_report_has_merged_unit(spark, folder):
    t1 = {r["unit_id"]: r for r in jobs.annual_report(spark, folder).collect()}
    assert set(t1) == {1, 11, 12}
    assert t1[12]["pre_status"] is None and t1[12]["pre_cohort"] is None
    assert t1[1]["pre_status"] is not None and t1[1]["post_cohort"] is not None
    summary = {r["unit_id"]: r for r in jobs.compile_run_summaries(spark, folder).filter("run_id = 101").collect()}
    assert t1[1]["post_cohort"] == pytest.approx(summary[1]["cohort"])


def test_override_applies(spark, folder):
    plain = {r["unit_id"]: r for r in jobs.unit_summary(spark, folder).filter("run_id = 101").collect()}
    comp = {r["unit_id"]: r for r in jobs.compile_run_summaries(spark, folder).filter("run_id = 101").collect()}
    # fishery 1 on stock 1 (8 + 4 fish over two steps) is overridden to 0 by an unaddressed cell
    assert plain[1]["mortality"] - comp[1]["mortality"] == pytest.approx(12.0)
    # stock 2 escapement replaced by 100
    assert comp[1]["escapement"] == pytest.approx(64.0 + 100.0)


def test_country_table_and_merge_conservation(spark, folder):
    t2 = jobs.forecast_outcome_country(spark, folder).collect()
    assert {r["unit_id"] for r in t2} == {1, 11}
    merged = jobs.merged_unit_summary(spark, folder)
    plain = jobs.unit_summary(spark, folder)
    for col in ("mortality", "escapement", "cohort"):
        assert merged.agg({col: "sum"}).first()[0] == pytest.approx(plain.agg({col: "sum"}).first()[0])
    both = jobs.units_with_merged(spark, folder)
    assert both.filter("is_merged").count() == 2


def test_er_matrix_layout(spark, folder):
    m = jobs.multi_run_er_matrix(spark, folder).filter("run_id = 100 and unit_id = 1").orderBy("row_order").collect()
    labels = [r["row_label"] for r in m]
    assert labels == ["us troll", "us sport", "Southern U.S.", "bc net", "BC", "alaska", "TOTAL", "escapement", "cohort"]
    v = {r["row_label"]: r["value"] for r in m}
    assert v["Southern U.S."] == pytest.approx(v["us troll"] + v["us sport"])
    assert v["TOTAL"] == pytest.approx(v["us troll"] + v["us sport"] + v["bc net"] + v["alaska"])
    merged = jobs.er_matrix(spark, folder).select("unit_id").distinct().collect()
    assert {r["unit_id"] for r in merged} == {1, 11, 12}


def test_quantiles_are_list_values(spark, folder):
    q = {r["stock_id"]: r for r in jobs.detail_er_quantiles(spark, folder).collect()}
    detail = jobs.detail_er(spark, folder).filter("er is not null").toPandas()
    for stock, grp in detail.groupby("stock_id"):
        values = sorted(grp["er"])
        n = len(values)
        assert q[stock]["n"] == n
        for p, qq in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            import math

            exact = max(1, math.ceil(qq * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == q[stock][p]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_templates_round_trip(spark, folder):
    out = spark.conf.get("tallyfin.output.dir") + f"/templates-{dt.datetime.now().timestamp()}"
    t = load(spark, folder)
    counts = {(r["run_id"], r["document"]): r for r in template_plan.generate_templates(t, out).collect()}
    assert counts[(100, "ALL")]["fishery_rows"] == 8 and counts[(100, "AB")]["fishery_rows"] == 4
    docs = template_plan.read_documents(spark, out)
    parsed = SubmissionBatch(t, docs)
    assert parsed.parsed.filter("parse_error is not null").count() == 0
    back = parsed.stock_raw.select("stock_id", "escapement_flag", "target_escapement", "recruit_scalar", "comment")
    assert back.filter("comment != 'a, b'").count() == 0
    assert back.count() == 8 * 2 * 2
    fish = parsed.fishery_raw.select("fishery_id", "time_step").distinct().count()
    assert fish == 8


def test_streams_match_batch_and_restart(spark, folder):
    batch = {(r["run_id"], r["group_id"], r["unit_id"]): r["mortality"] for r in jobs.group_unit_mortality(spark, folder).collect()}
    first = jobs.mortality_stream_rollup(spark, folder).collect()
    again = jobs.mortality_stream_rollup(spark, folder).collect()
    assert {(r["run_id"], r["group_id"], r["unit_id"]): r["mortality"] for r in first} == pytest.approx(batch)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_stream_over_many_triggers_matches_batch(spark):
    import os
    import tempfile

    from tallyfin.streaming import ingest

    from .conftest import data_root

    src = os.path.join(data_root(), "sf0.01")
    folder = tempfile.mkdtemp(prefix="tallyfin-stream-")
    for name in ("runs", "stocks", "fisheries", "report_units", "base_rates"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{src}/mortality.parquet").repartition(4).write.parquet(f"{folder}/mortality.parquet")
    t = load(spark, folder)
    streamed = ingest.mortality_stream_rollup(spark, t, folder + "/state", files_per_trigger=1)
    got = {(r["run_id"], r["group_id"], r["unit_id"]): r["mortality"] for r in streamed.collect()}
    want = {(r["run_id"], r["group_id"], r["unit_id"]): r["mortality"] for r in jobs.group_unit_mortality(spark, src).collect()}
    assert got == pytest.approx(want)


def test_er_matrix_display_text(spark, folder):
    from tallyfin.operators import reports as R

    t = load(spark, folder)
    matrix = jobs.multi_run_er_matrix(spark, folder).filter("run_id = 100")
    wide = R.er_matrix_display(matrix, t.table("report_units")).collect()
    assert [r["row_label"] for r in wide][-3:] == ["TOTAL", "escapement", "cohort"]
    assert wide[0]["1"].endswith("%")
    assert wide[-1]["1"].replace(",", "").isdigit()


def test_merged_group_detail_uses_the_summed_cohort(spark, folder):
    summary = {r["unit_id"]: r for r in jobs.unit_summary(spark, folder).filter("run_id = 100").collect()}
    merged = jobs.merged_group_detail(spark, folder).filter("run_id = 100 and unit_id in (12, 13)").collect()
    assert merged and {r["unit_id"] for r in merged} == {12}
    for r in merged:
        assert r["cohort"] == pytest.approx(summary[12]["cohort"] + summary[13]["cohort"])
        assert r["er"] == pytest.approx(r["mortality"] / r["cohort"])
    plain = jobs.group_er(spark, folder).filter("run_id = 100 and unit_id in (12, 13)")
    assert sum(r["mortality"] for r in merged) == pytest.approx(plain.agg({"mortality": "sum"}).first()[0])


def test_region_views_and_top_groups(spark, folder):
    rb = {r["unit_id"]: r for r in jobs.region_breakdown(spark, folder).filter("run_id = 100").collect()}
    # unit 1 stocks are hit by groups 1 (BC), 2 (Southern U.S.) and 3 (blank region)
    assert rb[1]["mortality_bc"] > 0 and rb[1]["mortality_susa"] > 0 and rb[1]["mortality_seak"] > 0
    total = rb[1]["mortality_bc"] + rb[1]["mortality_susa"] + rb[1]["mortality_seak"]
    assert total == pytest.approx(rb[1]["mortality_total"])
    # only unit 11 (stock 3) is hit by group 4 (Southern U.S.); no unit lacks all regions here
    subs = {(r["unit_id"], r["region"]) for r in jobs.region_subtotals(spark, folder).filter("run_id = 100").collect()}
    assert (1, "BC") in subs and (1, "") not in subs
    top = jobs.top_groups_per_unit(spark, folder).filter("run_id = 100 and unit_id = 11").orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 4
    assert [r["mortality"] for r in top] == sorted((r["mortality"] for r in top), reverse=True)
    assert sum(r["share"] for r in top) == pytest.approx(1.0)
