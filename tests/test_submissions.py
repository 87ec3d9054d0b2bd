"""Parsing, checks and updates on submission files built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyfin.operators import checks, updates
from tallyfin.plans import imports
from tallyfin.plans.imports import SubmissionBatch
from tallyfin.sources import submissions as subs
from tallyfin.sources.tables import load
from tallyfin.sources.versions import RunVersions
from tallyfin.streaming import ingest

from .builders import run, write_tables

FISH_HEADER = (
    "fram.fishery.name,fram.fishery.id,fram.time.step,fishery.flag,nonselective.catch,msf.catch,"
    "cnr.mortalities,mark.release.rate,mark.missid.rate,unmark.missid.rate,mark.incidental.rate,"
    "comment.cnr,comment.catch"
)
STOCK_HEADER = "fram.stock.name,fram.stock.id,escapement.flag,target.escapement,recruit.scalar,comment"

# Made-up submission: ',' separators with trailing comma runs, a quoted name with a comma,
# a catch under the wrong flag, an MSF row without mark rates, and a stock pair.
GOOD = "\n".join([
    "Person Name=AB,,,,,,",
    "FRAM Run Name=run 101",
    "FRAM Run ID=101",
    "FRAM DB Name=C:\\db\\model.mdb",
    "------,,,,,",
    "",
    FISH_HEADER,
    '"Net, north",1,1,2,10.5,0,,0,0,0,0,,catch; note!',
    "Net south,2,1,1,4,0,3,0,0,0,0,cnr,",
    "Net south,2,2,18,0,1e-01,,0,0,0,0,,",
    "------",
    STOCK_HEADER,
    "Wild A,1,1,100,1.5,ok",
    "Hatchery A,2,1,0,1,",
    "Wild B,3,0,5,2,",
    "",
])

# Made-up submission with ':' separators, CRLF line ends, name column last, and a repeated
# fishery section (the later one counts).
SECOND = "\r\n".join([
    "person name: ab",
    "FRAM Run Name:: run 101",
    "FRAM Run ID:101",
    "FRAM DB Name:C:\\db\\model.mdb",
    "-----",
    "fram.fishery.id,fram.time.step,fishery.flag,nonselective.catch,msf.catch,cnr.mortalities,"
    "mark.release.rate,mark.missid.rate,unmark.missid.rate,mark.incidental.rate,comment.cnr,comment.catch,fram.fishery.name",
    "9,1,2,1,0,,0,0,0,0,,,Old",
    "-----",
    "fram.fishery.id,fram.time.step,fishery.flag,nonselective.catch,msf.catch,cnr.mortalities,"
    "mark.release.rate,mark.missid.rate,unmark.missid.rate,mark.incidental.rate,comment.cnr,comment.catch,fram.fishery.name",
    "1,1,2,7,0,,0,0,0,0,,,Net north",
    "",
])

NO_HEADER = "FRAM Run Name=run 101\n-----\n" + STOCK_HEADER + "\nWild A,1,1,100,1.5,\n"
UNKNOWN = "Person Name=AB\nFRAM Run Name=run 101\nFRAM Run ID=101\nFRAM DB Name=x\n-----\nsomething,else\n1,2\n"
EMPTY = "Person Name=AB\nFRAM Run Name=run 101\nFRAM Run ID=101\nFRAM DB Name=x\n-----\n"


@pytest.fixture(scope="module")
def folder(spark):
    when = dt.datetime(2021, 3, 1)
    files = [
        ("AB_run 101_20210301_100000.csv", GOOD),
        ("AB_run 101_20210302_100000.csv", SECOND),
        ("XX_run 101_20210301_110000.csv", NO_HEADER),
        ("YY_run 101_20210301_120000.csv", UNKNOWN),
        ("ZZ_run 101_20210301_130000.csv", EMPTY),
    ]
    return write_tables(
        spark,
        runs=[run(101, 2020, "outcome")],
        submissions=[dict(file_name=f, received_at=when, content=c) for f, c in files],
        fisheries=[
            dict(fishery_id=1, species="COHO", fishery_name="Net north", fishery_title="Net north", group_id=1,
                 group_name="g", group_order=1, region="BC", owner="ab"),
            dict(fishery_id=2, species="COHO", fishery_name="Net south", fishery_title="Net south", group_id=1,
                 group_name="g", group_order=1, region="BC", owner=" AB "),
        ],
        stocks=[
            dict(stock_id=1, species="COHO", stock_name="Wild A", unit_id=None, owner="AB"),
            dict(stock_id=2, species="COHO", stock_name="Hatchery A", unit_id=None, owner="AB"),
            dict(stock_id=3, species="COHO", stock_name="Wild B", unit_id=None, owner="AB"),
            dict(stock_id=4, species="COHO", stock_name="Hatchery B", unit_id=None, owner="CD"),
        ],
        base_rates=[
            dict(base_period_id=1, stock_id=s, fishery_id=f, time_step=st, age=3, exploitation_rate=0.1)
            for s in (1, 2, 3) for f in (1, 2) for st in (1, 2)
        ],
        fishery_scalers=[
            dict(run_id=101, fishery_id=1, time_step=1, fishery_flag=1, quota=0.0, msf_quota=0.0,
                 msf_scale_factor=0.5, mark_release_rate=0.1, mark_misid_rate=0.1, unmark_misid_rate=0.1,
                 mark_incidental_rate=0.1, comment=None),
        ],
        non_retention=[
            dict(run_id=101, fishery_id=2, time_step=1, cnr_flag=2, cnr_input_1=3.0, cnr_input_2=1.0,
                 cnr_input_3=1.0, cnr_input_4=1.0, comment="x"),
            dict(run_id=101, fishery_id=2, time_step=2, cnr_flag=1, cnr_input_1=5.0, cnr_input_2=0.0,
                 cnr_input_3=0.0, cnr_input_4=0.0, comment=None),
        ],
        stock_inputs=[
            dict(run_id=101, stock_id=1, recruit_scalar=1.5, target_flag=1, target_age_3=50.0,
                 target_age_4=7.0, target_age_5=8.0, comment=None),
            dict(run_id=101, stock_id=2, recruit_scalar=None, target_flag=None),
        ],
    )


@pytest.fixture(scope="module")
def batch(spark, folder):
    return SubmissionBatch(load(spark, folder))


def test_parse_layout(batch):
    p = {r["file_name"][:2]: r for r in batch.parsed.collect()}
    assert p["AB"]["person_name"] in ("AB", "ab")
    assert p["XX"]["parse_error"] == "missing header"
    assert p["YY"]["parse_error"] == "unknown section"
    assert p["ZZ"]["parse_error"] == "no section"
    first = [r for r in batch.parsed.collect() if r["file_name"].endswith("100000.csv") and "0301" in r["file_name"]][0]
    assert (first["run_id"], first["fishery_rows"], first["stock_rows"], first["parse_error"]) == (101, 3, 3, None)
    second = [r for r in batch.parsed.collect() if "0302" in r["file_name"]][0]
    assert second["run_name"] == "run 101" and second["fishery_rows"] == 1 and second["stock_rows"] == 0


def test_rows_bound_by_name(batch):
    rows = {(r["file_name"][11:19], r["line_no"]): r for r in batch.fishery_raw.collect()}
    quoted = rows[("20210301", 8)]
    assert quoted["fishery_name"] == "Net, north" and quoted["nonselective_catch"] == 10.5
    assert quoted["comment_catch"] == "catch; note!"
    assert rows[("20210301", 10)]["msf_catch"] == pytest.approx(0.1)
    later = rows[("20210302", 10)]
    assert later["fishery_name"] == "Net north" and later["fishery_id"] == 1 and later["nonselective_catch"] == 7
    assert ("20210302", 7) not in rows


def test_clean_rows(batch):
    f = {r["line_no"]: r for r in batch.fishery.collect() if "0301_1000" in r["file_name"]}
    assert f[8]["comment_catch"] == "catch note"
    assert f[8]["msf_catch"] == 0.0


def test_checks_fire(batch):
    catch = batch.catch_flag().collect()
    assert {(r["rule"], r["entity_id"]) for r in catch} == {("nonselective_catch_flag", 2)}
    mark = batch.mark_rate().collect()
    assert {(r["entity_id"], r["time_step"]) for r in mark} == {(2, 2)}
    pairs = {r["stock_id"]: r for r in batch.pairs.filter("file_name like 'AB%0301%'").collect()}
    assert pairs[1]["pair_flag"] == 1 and pairs[3]["twin_present"] is False
    integrity = {(r["rule"], r["entity_id"]) for r in batch.pair_integrity().filter("file_name like 'AB%0301%'").collect()}
    assert integrity == {("missing_twin", 3)}
    split = {(r["rule"], r["entity_id"]) for r in batch.split_flag().filter("file_name like 'AB%0301%'").collect()}
    assert split == set()
    target = {(r["rule"], r["entity_id"]) for r in batch.target_flag().filter("file_name like 'AB%0301%'").collect()}
    assert target == {("unused_flag_with_target", 3), ("zero_target", 2)}
    recruit = {(r["rule"], r["entity_id"]) for r in batch.recruit_overwrite().filter("file_name like 'AB%0301%'").collect()}
    assert recruit == set()


def test_coverage(batch):
    fc = {(r["file_name"][11:19], r["rule"], r["fishery_id"], r["time_step"]) for r in batch.fishery_coverage().collect()}
    assert ("20210301", "missing_fishery", 1, 2) in fc
    assert ("20210302", "missing_fishery", 2, 1) in fc
    sc = {(r["file_name"][:2], r["rule"], r["stock_id"]) for r in batch.stock_coverage().collect()}
    assert ("AB", "unexpected_stock", 3) not in sc


def test_status_and_changes(batch):
    status = {r["file_name"][:2] + r["file_name"][11:19]: r for r in batch.status.collect()}
    assert status["XX20210301"]["status"] == "rejected"
    assert status["AB20210301"]["status"] == "rejected"
    assert status["AB20210301"]["warnings"] >= 1


def test_updates_idempotent_and_actions(spark):
    stored = spark.createDataFrame(
        [(1, 1, 1, 1, 5.0, 0.0, 0.0, 0.0, "a"), (1, 1, 2, 1, 6.0, 0.0, 0.0, 0.0, None)],
        "run_id bigint, fishery_id bigint, time_step int, cnr_flag int, cnr_input_1 double, cnr_input_2 double, "
        "cnr_input_3 double, cnr_input_4 double, comment string",
    )
    changes = spark.createDataFrame(
        [(1, 1, 1, None, None), (1, 1, 2, 6.0, "new"), (1, 1, 3, 0.0, None), (1, 1, 4, None, None)],
        "run_id bigint, fishery_id bigint, time_step int, cnr_mortalities double, comment_cnr string",
    )
    out = {r["time_step"]: r for r in updates.merge_non_retention(stored, changes).collect()}
    assert out[1]["action"] == "delete"
    assert out[2]["action"] == "none" and out[2]["comment"] is None
    assert out[3]["action"] == "insert" and out[3]["cnr_flag"] == 1 and out[3]["cnr_input_2"] == 0.0
    assert 4 not in out
    nxt = updates.merge_non_retention(stored, changes).filter("action != 'delete'").drop("action")
    again = updates.merge_non_retention(nxt, changes).filter("action != 'delete'").drop("action")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, nxt.collect()))


def test_target_upsert_and_delete(spark):
    stored = spark.createDataFrame(
        [(1, 1, 1.0, 1, 10.0, 2.0, 3.0, "c"), (1, 2, 1.0, None, None, None, None, None)],
        "run_id bigint, stock_id bigint, recruit_scalar double, target_flag int, target_age_3 double, "
        "target_age_4 double, target_age_5 double, comment string",
    )
    changes = spark.createDataFrame(
        [(1, 1, 9, None, 2.0, None), (1, 2, 1, 5.0, 1.0, "x"), (1, 3, 0, 0.0, 0.0, None)],
        "run_id bigint, stock_id bigint, escapement_flag int, target_escapement double, recruit_scalar double, comment string",
    )
    up = {r["stock_id"]: r for r in updates.upsert_escapement_targets(stored, changes).collect()}
    assert (up[1]["action"], up[1]["target_flag"], up[1]["target_age_3"], up[1]["target_age_4"]) == ("update", 0, 0.0, 2.0)
    assert (up[2]["action"], up[2]["target_age_4"], up[2]["comment"]) == ("insert", 0.0, "x")
    assert up[3]["action"] == "insert"
    rs = {r["stock_id"]: r for r in updates.update_recruit_scalars(stored, changes).collect()}
    assert rs[1]["action"] == "update" and rs[1]["recruit_scalar"] == 2.0
    assert rs[2]["action"] == "none"
    keys = spark.createDataFrame([(1, 1), (1, 2), (1, 9)], "run_id bigint, stock_id bigint")
    de = {r["stock_id"]: r for r in updates.delete_escapement_targets(stored, keys).collect()}
    assert de[1]["action"] == "delete" and de[1]["target_flag"] is None and de[1]["recruit_scalar"] == 1.0
    assert de[2]["action"] == "none" and 9 not in de


def test_digest(spark):
    rows = [("f", 1, "r", "error", i, None, f"n{i}", i) for i in range(7)]
    df = spark.createDataFrame(rows, "file_name string, run_id bigint, rule string, severity string, entity_id bigint, "
                                     "time_step int, name string, line_no int")
    d = checks.findings_digest(df).first()
    assert d["findings"] == 7
    assert d["digest"] == "n0 (0), n1 (1), n2 (2), n3 (3), n4 (4), ... +2 more ..."


def test_import_resumes_without_redoing_finished_tables(spark, folder, monkeypatch):
    state = spark.conf.get("tallyfin.output.dir") + "/import-state"
    t = load(spark, folder)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stop:
        stop.setattr(RunVersions, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            imports.import_submissions(t, state)
    written = lambda: {x for x in glob.glob(f"{state}/*/version=*") if "/steps/" not in x}
    before = written()
    assert len(before) == 8 and imports.Imports(t, state).checked().isEmpty()
    assert imports.Imports(t, state).stored("fishery_scalers").count() == t.fishery_scalers.count()
    first = sorted(map(tuple, imports.import_submissions(t, state).collect()))
    again = sorted(map(tuple, imports.import_submissions(t, state).collect()))
    assert written() == before and again == first and len(first) == t.submissions.count()
    batch = imports.SubmissionBatch(t)
    assert first == sorted(map(tuple, batch.status.drop("stamp").collect()))
    expected = batch.updated_fishery_scalers().drop("action")
    stored = imports.Imports(t, state).stored("fishery_scalers").select(expected.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_second_import_builds_on_the_published_snapshot(spark):
    when = dt.datetime(2021, 3, 1)
    # Made-up files: the first sets a fishery quota, the second only touches stocks.
    fish_file = "\n".join([
        "Person Name=AB", "FRAM Run Name=run 101", "FRAM Run ID=101", "FRAM DB Name=x", "-----",
        FISH_HEADER, "Net,1,1,2,5,0,,0,0,0,0,,",
    ])
    stock_file = "\n".join([
        "Person Name=AB", "FRAM Run Name=run 101", "FRAM Run ID=101", "FRAM DB Name=x", "-----",
        STOCK_HEADER, "Wild,1,1,10,1,", "Hatchery,2,1,10,1,",
    ])
    folder = write_tables(
        spark,
        runs=[run(101, 2020, "outcome")],
        fisheries=[dict(fishery_id=1, species="COHO", fishery_name="Net", fishery_title="Net", group_id=1,
                        group_name="g", group_order=1, region="BC", owner="AB")],
        stocks=[dict(stock_id=s, species="COHO", stock_name=f"s{s}", unit_id=None, owner="AB") for s in (1, 2)],
        base_rates=[dict(base_period_id=1, stock_id=s, fishery_id=1, time_step=1, age=3, exploitation_rate=0.1)
                    for s in (1, 2)],
        fishery_scalers=[dict(run_id=101, fishery_id=1, time_step=1, fishery_flag=1, quota=0.0, msf_quota=0.0)],
        stock_inputs=[dict(run_id=101, stock_id=s, recruit_scalar=1.0, target_flag=1, target_age_3=10.0,
                           target_age_4=0.0, target_age_5=0.0) for s in (1, 2)],
        submissions=[dict(file_name="AB_run 101_20210301_100000.csv", received_at=when, content=fish_file)],
    )
    second = tempfile.mkdtemp(prefix="tallyfin-subs-") + "/submissions.parquet"
    spark.createDataFrame(
        [("AB_run 101_20210302_100000.csv", when, stock_file)], "file_name string, received_at timestamp, content string"
    ).write.parquet(second)
    state = tempfile.mkdtemp(prefix="tallyfin-import-")
    t = load(spark, folder)
    quota = lambda t, run_id=101: imports.Imports(t, state).stored("fishery_scalers").filter(f"run_id = {run_id}").first()["quota"]
    first = imports.import_submissions(t, state).collect()
    assert [r["status"] for r in first] == ["accepted"] and quota(t) == 5.0
    again = imports.import_submissions(t.with_tables({"submissions": second}), state).collect()
    assert [r["status"] for r in again] == ["accepted"] and quota(t) == 5.0

    # Made-up late files: one is older than what was applied, one names a run not yet known.
    def late(name: str, content: str) -> str:
        path = tempfile.mkdtemp(prefix="tallyfin-subs-") + "/submissions.parquet"
        spark.createDataFrame([(name, when, content)], "file_name string, received_at timestamp, content string").write.parquet(path)
        return path

    steps = lambda: imports.Imports(t, state).versions.published().select("step").distinct().count()
    older = late("AB_run 101_20210228_100000.csv", fish_file.replace(",2,5,0,", ",2,99,0,"))
    imports.import_submissions(t.with_tables({"submissions": older}), state)
    assert quota(t) == 5.0 and steps() == 3
    unknown = late("AB_run 102_20210305_100000.csv", fish_file.replace("101", "102").replace(",2,5,0,", ",2,7,0,"))
    t = t.with_tables({"submissions": unknown})
    assert imports.import_submissions(t, state).first()["status"] == "rejected"

    # The run is added to the model after earlier imports; its file is checked again and applied.
    def added(name: str, **other) -> str:
        path = tempfile.mkdtemp(prefix="tallyfin-more-") + f"/{name}.parquet"
        rows = t.table(name)
        rows.unionByName(rows.withColumns({"run_id": F.lit(102).cast("bigint")} | other)).write.parquet(path)
        return path

    t = t.with_tables({"runs": added("runs", run_name=F.lit("run 102")), "fishery_scalers": added("fishery_scalers")})
    assert quota(t, 102) == 0.0
    assert imports.import_submissions(t, state).first()["status"] == "accepted"
    assert quota(t, 102) == 7.0 and quota(t) == 5.0


@pytest.fixture(scope="module")
def three_runs(spark):
    """Three runs of a fishery, and made-up files: two for run 1, one each for the others, one unreadable."""
    head = "Person Name=AB\nFRAM Run Name=run {0}\nFRAM Run ID={0}\nFRAM DB Name=x\n-----\n" + FISH_HEADER
    files = [
        dict(file_name=f"AB_{k}_2021030{day}_100000.csv", received_at=dt.datetime(2021, 3, 9 - day),
             content=head.format(k) + f"\nNet,1,1,2,{day},0,{cnr},0,0,0,0,,")
        for k, day, cnr in ((1, 1, 4), (1, 3, ""), (2, 2, 6), (3, 4, ""))
    ] + [dict(file_name="AB_9_20210301_100000.csv", received_at=dt.datetime(2021, 3, 1), content="unreadable")]
    keys = [dict(run_id=k, fishery_id=1, time_step=1) for k in (1, 2, 3)]
    return write_tables(
        spark, runs=[run(k, 2020, "outcome") for k in (1, 2, 3)], submissions=files,
        fisheries=[dict(fishery_id=1, species="COHO", fishery_name="Net", owner="AB"),
                   dict(fishery_id=2, species="CHINOOK", fishery_name="Troll", owner="AB")],
        base_rates=[dict(base_period_id=1, stock_id=1, fishery_id=f, time_step=1, age=3, exploitation_rate=0.1) for f in (1, 2)],
        fishery_scalers=[dict(**key, fishery_flag=1, quota=0.0, msf_quota=0.0) for key in keys],
        non_retention=[dict(**keys[2], cnr_flag=1, cnr_input_1=9.0)],
    )


def test_an_import_reads_new_files_and_writes_changed_runs_only(spark, three_runs, monkeypatch):
    t = load(spark, three_runs)
    state = tempfile.mkdtemp(prefix="tallyfin-import-")
    seen = []
    layout = subs.file_layout
    monkeypatch.setattr(subs, "file_layout", lambda files: seen.append({r["file_name"] for r in files.collect()}) or layout(files))
    part = t.submissions.filter("file_name NOT LIKE 'AB_2%'")
    imports.import_submissions(t.with_tables({"submissions": part}), state)
    runs = lambda: {x.rsplit("version=", 1)[1] for x in glob.glob(f"{state}/fishery_scalers/version=*/run_id=*")}
    before = runs()
    assert {x[-8:] for x in before} == {"run_id=1", "run_id=3"}
    whole = imports.import_submissions(t, state).collect()
    assert seen[-1] == {"AB_2_20210302_100000.csv"} and len(seen) == 2
    assert {x[-8:] for x in runs() - before} == {"run_id=2"} and len(whole) == 5
    assert {r["run_id"]: r["quota"] for r in imports.Imports(t, state).stored("fishery_scalers").collect()} == {1: 3.0, 2: 2.0, 3: 4.0}
    assert {r["run_id"]: r["cnr_input_1"] for r in imports.Imports(t, state).stored("non_retention").collect()} == {2: 6.0}


def test_files_that_arrive_in_any_order_change_the_same_as_all_at_once(spark, three_runs):
    t = load(spark, three_runs)
    folder = tempfile.mkdtemp(prefix="tallyfin-arriving-")
    shutil.copytree(three_runs, folder, dirs_exist_ok=True, ignore=shutil.ignore_patterns("submissions.parquet"))
    state = tempfile.mkdtemp(prefix="tallyfin-stream-")
    # The newer file of run 1 comes first.
    for some in ("AB_1_20210303", "0301", "AB_[23]"):
        t.submissions.filter(F.col("file_name").rlike(some)).coalesce(1).write.mode("append").parquet(f"{folder}/submissions.parquet")
        got = ingest.continuous_import(spark, load(spark, folder), state).collect()
    assert {tuple(r) for r in got} == {
        ("fishery_scalers", 1, 1, 1, "update", 3.0, "AB_1_20210303_100000.csv", 7),
        ("fishery_scalers", 2, 1, 1, "update", 2.0, "AB_2_20210302_100000.csv", 7),
        ("fishery_scalers", 3, 1, 1, "update", 4.0, "AB_3_20210304_100000.csv", 7),
        ("non_retention", 2, 1, 1, "insert", 6.0, "AB_2_20210302_100000.csv", 7),
        ("non_retention", 3, 1, 1, "delete", None, "AB_3_20210304_100000.csv", 7),
    }


def test_blank_scalar_keeps_the_stored_one(spark):
    stored = spark.createDataFrame([(1, 1, 2.0), (1, 2, 2.0)], "run_id bigint, stock_id bigint, recruit_scalar double")
    changes = spark.createDataFrame(
        [(1, 1, 9, None), (1, 2, 9, 3.0)], "run_id bigint, stock_id bigint, escapement_flag int, recruit_scalar double"
    )
    got = {r["stock_id"]: (r["recruit_scalar"], r["action"]) for r in updates.update_recruit_scalars(stored, changes).collect()}
    assert got == {1: (2.0, "none"), 2: (3.0, "update")}


def test_csv_fields_of_odd_and_very_long_lines(spark):
    lines = [',"a, b", x ,"say ""no""",', ",".join(['"1,5"'] * 10_000), 'a "b', '"open, c', ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string")
    got = {r["n"]: r["f"] for r in rows.select("n", subs.csv_fields(F.col("line")).alias("f")).collect()}
    assert got[0] == ["", "a, b", "x", 'say "no"', ""] and got[1] == ["1,5"] * 10_000
    assert got[2] == ['a "b'] and got[3] == ['"open', "c"] and got[4] == [""]
    kept = rows.filter("n = 0").select(subs.csv_fields(F.col("line"), trim=False).alias("f")).first()["f"]
    assert kept[2] == " x "


def test_pairing_uses_the_later_line_of_a_repeated_stock(spark):
    rows = spark.createDataFrame(
        [
            ("f", 1, 7, "w", 0, 1.0, 5), ("f", 2, 8, "h", 1, 1.0, 5), ("f", 3, 8, "h", 2, 1.0, 5),
            ("f", 4, 9, "x", 2, 1.0, 5), ("g", 1, 8, "h", 1, 1.0, 5),
        ],
        "file_name string, line_no int, stock_id bigint, stock_name string, escapement_flag int, "
        "recruit_scalar double, run_id bigint",
    )
    p = {(r["file_name"], r["line_no"]): r for r in checks.pair_stock_flags(rows).collect()}
    assert p[("f", 1)]["pair_flag"] == 2 and p[("f", 1)]["twin_present"] is True
    assert p[("f", 2)]["pair_flag"] == 2 and p[("f", 2)]["is_marked"] is True
    assert p[("f", 4)]["twin_present"] is False and p[("f", 4)]["pair_flag"] == 2
    assert p[("g", 1)]["twin_present"] is False
    errors = {(r["file_name"], r["line_no"], r["rule"]) for r in checks.pair_integrity_check(checks.pair_stock_flags(rows)).collect()}
    assert errors == {("f", 4, "missing_twin"), ("f", 4, "unmarked_split_flag"), ("g", 1, "missing_twin")}


def test_recruit_overwrite_rules(spark):
    pairs = spark.createDataFrame(
        [
            ("f", 1, 1, "a", 9, 0.0, 0.0, 9, 5),
            ("f", 2, 3, "b", 9, 2.0, 5.0, 9, 5),
            ("f", 3, 5, "c", 9, 1.5, 0.0, 9, 5),
            ("f", 4, 7, "d", 0, 1.0, 0.0, 1, 5),
            ("f", 5, 9, "e", 0, 1.0, 0.0, 2, 5),
        ],
        "file_name string, line_no int, stock_id bigint, stock_name string, escapement_flag int, "
        "recruit_scalar double, target_escapement double, pair_flag int, run_id bigint",
    )
    stored = spark.createDataFrame(
        [(5, 1, 1.0), (5, 5, 1.5), (5, 7, 2.0), (5, 9, 2.0)], "run_id bigint, stock_id bigint, recruit_scalar double"
    )
    got = {(r["line_no"], r["rule"], r["severity"]) for r in checks.recruit_overwrite_check(pairs, stored).collect()}
    assert got == {
        (1, "overwrite_zero_scalar", "error"),
        (2, "overwrite_no_stored", "error"),
        (2, "overwrite_with_target", "error"),
        (3, "overwrite_unchanged", "warning"),
        (4, "unflagged_stored_scalar", "warning"),
    }


def test_digest_orders_null_lines_last_then_ids(spark):
    rows = [
        ("f", 1, "missing_stock", "error", 30, None, None, None),
        ("f", 1, "missing_stock", "error", 10, None, "ten", None),
        ("f", 1, "missing_stock", "error", 20, None, "twenty", 4),
    ]
    df = spark.createDataFrame(
        rows, "file_name string, run_id bigint, rule string, severity string, entity_id bigint, time_step int, "
        "name string, line_no int"
    )
    d = checks.findings_digest(df).first()
    assert (d["findings"], d["digest"]) == (3, "twenty (20), ten (10),  (30)")
