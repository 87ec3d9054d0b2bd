"""Requests, side workbooks, lookup files and outstanding returns; every row is made up for the test."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tallyfin import jobs
from tallyfin.operators import reports
from tallyfin.plans import requests
from tallyfin.plans.templates import read_documents
from tallyfin.schemas import TABLES
from tallyfin.sources import submissions
from tallyfin.sources.tables import load

from .builders import mortality_row, run, write_tables


def test_er_changes_add_up_to_the_units_change(spark):
    pairs = spark.createDataFrame([(2001, 1, 2)], "run_year int, pre_run_id long, post_run_id long")
    summary = spark.createDataFrame(
        [(1, 2001, 7, 100.0), (2, 2001, 7, 50.0), (1, 2001, 8, 10.0), (2, 2001, 8, 0.0)],
        "run_id long, run_year int, unit_id long, cohort double",
    )
    groups = spark.createDataFrame(
        [(1, 3, 7, 20.0), (2, 3, 7, 5.0), (2, 4, 7, 10.0), (1, 3, 8, 1.0)],
        "run_id long, group_id long, unit_id long, mortality double",
    )
    got = {r["group_id"]: r for r in reports.er_change_causes(groups, summary, pairs).collect()}
    assert set(got) == {3, 4}
    assert (got[3]["pre_er"], got[3]["post_er"], got[4]["pre_er"]) == (0.2, 0.1, 0.0)
    assert got[3]["catch_effect"] == pytest.approx(-0.15) and got[3]["abundance_effect"] == pytest.approx(0.05)
    assert sum(r["er_change"] for r in got.values()) == pytest.approx(15 / 50 - 20 / 100)


def test_workbook_cells_are_found_and_checked(spark):
    def ref(stock, fishery, sheet, row, col):
        return (stock, fishery, sheet, row, col, None)

    sheets = [("a", 'x,"1,5","say ""hi"""\r\n\r\n, 7 ,2.5e1'), ("a", "9,9,9")]
    good = [ref(1, 5, "a", 3, 3), ref(2, None, "", 0, 0)]
    bad = [ref(1, 5, "a", 1, 2), ref(2, 5, "a", 3, 2), ref(3, 5, "a", 9, 1), ref(4, 5, "b", 1, 1), ref(5, 5, "a", 1, 3)]
    folder = write_tables(spark, workbooks=[
        dict(workbook_id=1, file_name="1", sheets=sheets, refs=good), dict(workbook_id=2, file_name="2", sheets=sheets, refs=bad),
        dict(workbook_id=3, file_name="3", sheets=sheets, refs=[]),
    ])
    rows = jobs.workbook_overrides(spark, folder).collect()
    got = {(r["workbook_id"], r["stock_id"]): (r["kind"], r["cell_text"], r["value"], r["workbook_valid"]) for r in rows}
    assert got == {
        (1, 1): ("mortality", "2.5e1", 25.0, True), (1, 2): ("escapement", None, 0.0, True),
        (2, 1): ("mortality", "1,5", None, False), (2, 2): ("mortality", " 7 ", None, False),
        (2, 3): ("mortality", None, None, False), (2, 4): ("mortality", None, None, False),
        (2, 5): ("mortality", 'say "hi"', None, False),
    }


def test_lookup_files_need_keys_that_identify_lines(spark):
    texts = {
        1: (["id"], 'name , "id"\r\n"a, b",1\r\n\r\nc, 2 \r\n'), 2: (["id", "name"], "id,name\n1,a\n1,a\n1,A\n2,\n2\n"),
        3: (["id", "key", "no"], "id\n1\n"), 4: (None, "id\n1\n1\n"), 5: (["id"], ""),
    }
    folder = write_tables(spark, lookup_files=[
        dict(file_id=k, file_name=str(k), key_columns=keys, content=text) for k, (keys, text) in texts.items()
    ])
    before = set(glob.glob(f"{spark.conf.get('tallyfin.output.dir')}/load_lookup_files/*"))
    got = {r["file_id"]: tuple(r)[2:] for r in jobs.load_lookup_files(spark, folder).collect()}
    assert got == {
        1: (2, None, 0, "loaded"), 2: (5, None, 2, "repeated_key"), 3: (1, "key,no", None, "missing_column"),
        4: (2, None, None, "loaded"), 5: (0, "id", None, "missing_column"),
    }
    (made,) = set(glob.glob(f"{spark.conf.get('tallyfin.output.dir')}/load_lookup_files/*")) - before
    table = spark.read.option("header", True).option("escape", '"').csv(f"{made}/tables/file_id=1")
    assert table.columns == ["name", "id"] and sorted(map(tuple, table.collect())) == [("a, b", "1"), ("c", "2")]


def test_owners_are_reminded_of_what_no_file_holds(spark):
    head = "person name={}\nfram run name=r\nfram run id=2\nfram db name=d\n----\n"
    lines = "fram.fishery.id,fram.time.step,fishery.flag\n"
    came = dt.datetime(2020, 1, 2)
    folder = write_tables(
        spark, runs=[run(1, 2020, "forecast"), run(2, 2020, "outcome"), run(3, 2021, "outcome")],
        base_rates=[dict(base_period_id=1, stock_id=4, fishery_id=f, time_step=s, age=3, exploitation_rate=0.1)
                    for f in (1, 2) for s in (1, 2)],
        fisheries=[dict(fishery_id=f, species="COHO", fishery_name="f", owner=o) for f, o in ((1, " ab "), (2, "CD"))],
        stocks=[dict(stock_id=4, species="COHO", stock_name="s", owner="CD")],
        submissions=[
            dict(file_name="a", received_at=came, content=head.format("Ab") + lines + "1,1,1\n2,1,1\n"),
            dict(file_name="b", received_at=came, content=head.format("all") + lines + "2,2,1\n"),
            dict(file_name="c", received_at=came, content="unreadable"),
        ],
    )
    got = {(r["run_id"], r["owner"]): tuple(r)[2:] for r in jobs.outstanding_returns(spark, folder).collect()}
    assert got == {
        (2, "AB"): (2, 1, 0, 0, 2, came), (2, "CD"): (2, 1, 1, 1, 1, came),
        (3, "AB"): (2, 2, 0, 0, 0, None), (3, "CD"): (2, 2, 1, 1, 0, None),
    }


ASKED = dict(kind="report", requested_year=2001, pre_source="main", pre_run_name="same", post_source="second", post_run_name="same")


@pytest.fixture(scope="module")
def two_databases(spark):
    """Run 1 of one database kills 10 of 100 fish of each unit, run 1 of the other 30."""
    caps = dict(cap_method="fixed", lower_cohort=10.0, upper_cohort=50.0, low_cap=0.2, moderate_cap=0.4, abundant_cap=0.6)
    second = dict(run_id=1, species="Coho", run_year=2001, run_name="same")
    cell = [(1, 1, "s", 1, 1, None)]
    return write_tables(
        spark, runs=[run(1, 2001, "forecast", "same"), run(2, 2001, "outcome", "twice"), run(3, 2001, "outcome", "twice")],
        fisheries=[dict(fishery_id=1, species="COHO", fishery_name="f", group_id=1, group_name="g", group_order=1, region="BC")],
        stocks=[dict(stock_id=u, species="COHO", stock_name="s", unit_id=u) for u in (1, 12, 13)],
        report_units=[dict(unit_id=u, unit_name=f"u{u}", unit_order=u, **caps) for u in (1, 12, 13)],
        mortality=[mortality_row(1, 1, u, 1, 10.0) for u in (1, 12, 13)],
        escapement=[dict(run_id=1, stock_id=u, age=3, time_step=1, escapement=90.0) for u in (1, 12, 13)],
        second_results=[{**second, **mortality_row(1, 1, u, 1, 30.0)} for u in (1, 12, 13)]
        + [dict(**second, stock_id=u, age=3, time_step=1, escapement=70.0) for u in (1, 12, 13)],
        workbooks=[dict(workbook_id=1, file_name="w", sheets=[("s", "90")], refs=cell),
                   dict(workbook_id=2, file_name="w", sheets=[("s", "x")], refs=cell),
                   dict(workbook_id=3, file_name="w", sheets=[("s", "1,2")], refs=cell + [(1, 1, "s", 1, 2, None)])],
        requests=[
            dict(request_id=1, kind="export", source="main", run_names=["same", "same"]),
            dict(request_id=2, kind="export", source="second", run_names=["same"], merge_units=False),
            dict(request_id=3, kind="export", source="main", run_names=["same", "twice"]),
            dict(request_id=4, kind="export", source="main", run_names=[]),
            dict(request_id=5, **ASKED), dict(request_id=6, **ASKED, pre_workbook_id=1, post_workbook_id=1, merge_units=True),
            dict(request_id=7, **ASKED, pre_workbook_id=1), dict(request_id=8, **ASKED, pre_workbook_id=1, post_workbook_id=2),
            dict(request_id=9, **{**ASKED, "requested_year": 2002}), dict(request_id=10, **{**ASKED, "pre_run_name": "twice"}),
        ],
    )


def test_exports_keep_databases_and_merges_apart(spark, two_databases):
    rows = jobs.requested_matrix_exports(spark, two_databases).filter("row_label = 'TOTAL'").collect()
    got = {(r["request_id"], r["run_id"], r["unit_id"]): r["value"] for r in rows}
    assert got == {(1, 1, 1): 0.1, (1, 1, 12): 0.1, (2, 1, 1): 0.3, (2, 1, 12): 0.3, (2, 1, 13): 0.3}


def test_forecasts_are_exported_each_with_its_own_workbook(spark, two_databases, tmp_path):
    more = [
        dict(request_id=11, **ASKED, pre_workbook_id=2), dict(request_id=12, **ASKED, pre_workbook_id=3),
        dict(request_id=13, **{**ASKED, "pre_source": "second", "requested_year": 2002}),
    ]
    t = load(spark, two_databases)
    t = t.with_tables({"requests": t.requests.unionByName(spark.createDataFrame(more, TABLES["requests"]))})
    rows = requests.requested_forecast_exports(t, f"{tmp_path}/export").collect()
    plain, replaced = {1: 0.1, 12: 0.1, 13: 0.1}, {1: 0.5, 12: 0.1, 13: 0.1}
    want = {5: plain, 6: {1: 0.5, 12: 0.1}, 7: replaced, 8: replaced, 9: plain, 13: {1: 0.3, 12: 0.3, 13: 0.3}}
    assert {(r["request_id"], r["unit_id"]): r["er_total"] for r in rows} == {(q, u): e for q, x in want.items() for u, e in x.items()}
    merged = next(r for r in rows if (r["request_id"], r["unit_id"]) == (6, 12))
    assert tuple(merged)[1:] == (1, 12, 180.0, 200.0, 20.0, 20.0, None, None, 0.1, 0.1, None, None)

    def written(name):
        return spark.read.parquet(f"{tmp_path}/export/{name}")

    assert {tuple(r) for r in written("rejected").collect()} == {
        (10, "no single run of that name"), (11, "unusable workbook"), (12, "contradictory overrides"),
    }
    detail = written("detail_er").filter("request_id = 7 AND stock_id = 1").collect()
    assert [(r["run_id"], r["run_year"], r["mortality"], r["er"]) for r in detail] == [(1, 2001, 90.0, 0.5)]
    assert {r["request_id"] for r in written("run_info").collect()} == set(want)


def test_requested_documents_hold_the_returned_lines(spark, tmp_path):
    scaler = dict(run_id=1, time_step=1, fishery_flag=2, quota=5.5, msf_quota=0.0)
    folder = write_tables(
        spark, runs=[run(1, 2020, "outcome", "a"), run(2, 2020, "outcome", "b"), run(3, 2020, "outcome", "b")],
        base_rates=[dict(base_period_id=1, stock_id=4, fishery_id=f, time_step=1, age=3, exploitation_rate=0.1) for f in (1, 2)],
        fisheries=[dict(fishery_id=f, species="COHO", fishery_name="f", fishery_title=n, owner=o)
                   for f, n, o in ((1, 'Net, "small"', " ab "), (1, 'Net, "small"', "CD"), (2, "Troll", None))],
        stocks=[dict(stock_id=4, species="COHO", stock_name="s", owner="CD")],
        fishery_scalers=[dict(**scaler, fishery_id=1, comment='two\nlines, "quoted"')],
        stock_inputs=[dict(run_id=1, stock_id=4, target_flag=1, target_age_3=7.0, recruit_scalar=1e-5)],
        requests=[
            dict(request_id=1, kind="export", source="main", run_names=["a", "a"]),
            dict(request_id=2, kind="export", source="main", run_names=["a", "b"]),
            dict(request_id=3, kind="export", source="main", run_names=["a "]), dict(request_id=4, kind="export", source="main"),
            dict(request_id=5, kind="export", source="second", run_names=["a"]),
            dict(request_id=6, kind="export", source="main", run_names=["a"]),
        ],
    )
    rows = requests.requested_templates(load(spark, folder), f"{tmp_path}/made").collect()
    lines = {tuple(r)[2:] for r in rows if r["request_id"] == 1}
    net = ("fishery", 1, 1, 'Net, "small"', 2, 5.5, 0.0, 0.0, None, None)
    stock = ("stock", 4, None, "s", 1, None, None, None, 7.0, 1e-5)
    troll = next(x for x in lines if x[1:3] == ("fishery", 2))
    assert lines == {("ALL", *net), ("AB", *net), ("CD", *net), ("ALL", *stock), ("CD", *stock), troll} and troll[0] == "ALL"
    assert len(rows) == 12 and {r["request_id"] for r in rows} == {1, 6}
    assert {r["request_id"] for r in spark.read.parquet(f"{tmp_path}/made/rejected").collect()} == {2, 3, 4}

    layout = submissions.file_layout(read_documents(spark, f"{tmp_path}/made"))
    place = [F.regexp_extract("file_name", f"{x}=([^/]+)", 1).alias(x) for x in ("request_id", "document")]
    fishery = submissions.fishery_rows(layout).select(
        *place, F.lit("fishery"), "fishery_id", "time_step", "fishery_name", "fishery_flag", "nonselective_catch", "msf_catch",
        "cnr_mortalities", F.lit(None), F.lit(None),
    ).collect()
    stocks = submissions.stock_rows(layout).select(
        *place, F.lit("stock"), "stock_id", F.lit(None), "stock_name", "escapement_flag", F.lit(None), F.lit(None), F.lit(None),
        "target_escapement", "recruit_scalar",
    ).collect()
    assert len(fishery) + len(stocks) == 12
    assert {tuple(r) for r in fishery + stocks} == {(q, *x) for q in ("1", "6") for x in lines}


def test_documents_are_made_without_reading_the_second_database(spark, tmp_path):
    folder = write_tables(
        spark, runs=[run(1, 2020, "outcome", "a")], stocks=[dict(stock_id=4, species="COHO", stock_name="s")],
        requests=[
            dict(request_id=1, kind="export", source="main", run_names=["a"]),
            dict(request_id=2, kind="export", source="second", run_names=["a"]),
        ],
    )
    # Made up for the test: a file that fails when it is read.
    for part in glob.glob(f"{folder}/second_results.parquet/*.parquet"):
        with open(part, "w") as f:
            f.write("unreadable")
    rows = requests.requested_templates(load(spark, folder), f"{tmp_path}/made").collect()
    assert [(r["request_id"], r["run_id"], r["document"], r["entity_id"]) for r in rows] == [(1, 1, "ALL", 4)]


def test_a_request_id_used_for_both_databases_is_judged_as_a_whole(spark, tmp_path):
    second = dict(run_id=1, species="COHO", run_year=2020, stock_id=4, age=3, escapement=1.0)
    folder = write_tables(
        spark, runs=[run(1, 2020, "outcome", "a")], stocks=[dict(stock_id=4, species="COHO", stock_name="s")],
        second_results=[dict(**second, run_name="b"), dict(**second, run_name="b")],
        requests=[
            dict(request_id=i, kind="export", source=source, run_names=names)
            for i, source, names in (
                (1, "main", ["a"]), (1, "second", ["b"]), (2, "main", ["a"]), (2, "second", ["absent"]),
                (3, "main", ["a"]), (3, "main", ["a"]), (None, "main", ["a"]), (4, None, ["a"]), (5, "main", [None]),
            )
        ],
    )
    rows = requests.requested_templates(load(spark, folder), f"{tmp_path}/made").collect()
    assert sorted(r["request_id"] or 0 for r in rows) == [0, 1, 3, 3]
    assert {r["request_id"] for r in spark.read.parquet(f"{tmp_path}/made/rejected").collect()} == {2, 5}


def test_reports_pair_runs_of_two_databases(spark, two_databases):
    rows = jobs.requested_annual_reports(spark, two_databases).filter("country = 'CA'").collect()
    got = {(r["request_id"], r["unit_id"]): (r["pre_er"], r["post_er"]) for r in rows}
    assert got == {(5, 1): (0.1, 0.3), (5, 12): (0.1, 0.3), (5, 13): (0.1, 0.3), (6, 1): (0.5, pytest.approx(90 / 160))}


def test_bad_report_requests_are_rejected_with_a_reason(spark, two_databases):
    t = load(spark, two_databases)
    asked = requests.report_requests(t, requests.referenced_cells(t.workbooks)).filter(F.col("reason").isNotNull())
    assert {r["request_id"]: r["reason"] for r in asked.collect()} == {
        7: "only one workbook", 8: "unusable workbook", 9: "other year", 10: "no single run of that name",
    }


def test_requests_choose_their_checks_and_the_last_one_wins(spark):
    head = "person name=ALL\nfram run name=r\nfram run id=2\nfram db name=d\n----\n"
    lines = "fram.fishery.id,fram.time.step,fishery.flag,nonselective.catch\n"
    folder = write_tables(
        spark, runs=[run(2, 2020, "outcome", "r")],
        base_rates=[dict(base_period_id=1, stock_id=4, fishery_id=1, time_step=s, age=3, exploitation_rate=0.1) for s in (1, 2)],
        fisheries=[dict(fishery_id=1, species="COHO", fishery_name="f", owner="CD")],
        fishery_scalers=[dict(run_id=2, fishery_id=1, time_step=s, fishery_flag=2, quota=0.0) for s in (1, 2)],
        submissions=[
            dict(file_name="whole", received_at=dt.datetime(2020, 1, 2), content=head + lines + "1,1,2,5\n1,2,2,6\n"),
            dict(file_name="part", received_at=dt.datetime(2020, 1, 1), content=head + lines + "1,1,2,7\n"),
            dict(file_name="bad", received_at=dt.datetime(2020, 1, 1), content="unreadable"),
        ],
        requests=[
            dict(request_id=1, kind="import", file_name="whole"), dict(request_id=2, kind="import", file_name="part"),
            dict(request_id=3, kind="import", file_name="part", check_fisheries=False),
            dict(request_id=4, kind="import", file_name="bad"), dict(request_id=5, kind="import", file_name="absent"),
        ],
    )
    before = set(glob.glob(f"{spark.conf.get('tallyfin.output.dir')}/import_requested_files/*"))
    got = {r["request_id"]: tuple(r)[2:] for r in jobs.import_requested_files(spark, folder).collect()}
    assert got == {
        1: ("accepted", None, 1), 2: ("rejected", "fishery_coverage", 0), 3: ("accepted", None, 1),
        4: ("rejected", "parse_submissions", 0), 5: ("unknown_file", None, 0),
    }
    (made,) = set(glob.glob(f"{spark.conf.get('tallyfin.output.dir')}/import_requested_files/*")) - before
    stored = spark.read.parquet(f"{made}/fishery_scalers").collect()
    assert {r["time_step"]: r["quota"] for r in stored} == {1: 7.0, 2: 6.0}
