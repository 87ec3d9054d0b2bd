"""Paired histories, extracts and streams on tables built here (all made up for the test)."""

from __future__ import annotations

import csv
import io
import os
import tempfile

from pyspark.sql import functions as F

from tallyfin import jobs
from tallyfin.operators import accounting, reports
from tallyfin.sources.tables import load
from tallyfin.streaming import ingest

from .builders import run, write_tables


def test_country_table_keeps_years_with_one_usable_run(spark):
    pairs = spark.createDataFrame([(2001, 1, 2), (2002, 3, 4)], "run_year int, pre_run_id bigint, post_run_id bigint")
    fields = ["status", "cap_method", *reports.COUNTRY_FIELDS]
    rows = spark.range(2).select(
        F.when(F.col("id") == 0, 1).otherwise(4).cast("bigint").alias("run_id"), F.lit(7).cast("bigint").alias("unit_id"),
        *[F.lit("L" if x in ("status", "cap_method") else "0.5").alias(x) for x in fields],
    )
    got = {r["run_year"]: r for r in reports.forecast_outcome_country(rows, pairs).collect()}
    assert (got[2001]["pre_status"], got[2001]["post_status"]) == ("L", None)
    assert (got[2002]["pre_status"], got[2002]["post_status"]) == (None, "L")


def test_detail_er_scans_mortality_once(spark):
    steps = spark.createDataFrame(
        [(1, 1, 1, 5, 2.0), (1, 1, 2, 5, 3.0), (1, 1, 1, 6, 4.0)],
        "run_id bigint, fishery_id bigint, time_step int, stock_id bigint, mortality double",
    )
    escapement = spark.createDataFrame([(1, 5, 5.0)], "run_id bigint, stock_id bigint, escapement double")
    got = {(r["stock_id"], r["time_step"]): (r["stock_cohort"], r["er"]) for r in
           accounting.stock_detail_er(steps, escapement).collect()}
    assert got == {(5, 1): (10.0, 0.2), (5, 2): (10.0, 0.3), (6, 1): (None, None)}


def test_mortality_stream_resumes_with_rows_that_arrive_later(spark):
    death = dict(run_id=101, fishery_id=1, stock_id=1, time_step=1, age=3, landed=2.0, non_retention=0.0, shaker=0.0,
                 drop_off=0.0, msf_landed=0.0, msf_non_retention=0.0, msf_shaker=0.0, msf_drop_off=0.0)
    folder = write_tables(
        spark, runs=[run(101, 2020, "outcome")], mortality=[death],
        fisheries=[dict(fishery_id=1, species="COHO", group_id=1, group_name="g", group_order=1, region="BC")],
        stocks=[dict(stock_id=1, species="COHO", stock_name="s", unit_id=1)],
        report_units=[dict(unit_id=1, unit_name="u", unit_order=1)],
    )
    state = tempfile.mkdtemp(prefix="tallyfin-stream-")
    t = load(spark, folder)
    assert ingest.mortality_stream_rollup(spark, t, state).first()["mortality"] == 2.0
    t.mortality.write.mode("append").parquet(f"{folder}/mortality.parquet")
    again = ingest.mortality_stream_rollup(spark, t, state).collect()
    assert [(r["mortality"], r["rows"]) for r in again] == [(4.0, 2)]


def test_workbook_sheets_read_as_a_csv_reader_does(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    expected = set()
    for book in spark.read.parquet(f"{folder}/workbooks.parquet").collect():
        for sheet in book["sheets"]:
            for row, cells in enumerate(csv.reader(io.StringIO(sheet["content"])), 1):
                expected |= {(book["workbook_id"], sheet["sheet"], row, col, x) for col, x in enumerate(cells, 1) if x}
    assert {tuple(r) for r in jobs.sheet_grid_scan(spark, folder).collect()} == expected
