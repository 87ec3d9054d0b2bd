"""Column functions on values built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyfin.functions.columns import count_text, file_stamp, msf_flag, ns_flag, percent_text, title_case


def test_flag_decoding(spark):
    rows = spark.createDataFrame([(2,), (8,), (27,), (18,)], "f int").select(
        "f", ns_flag(F.col("f")).alias("ns"), msf_flag(F.col("f")).alias("msf")
    )
    assert {tuple(r) for r in rows.collect()} == {(2, 2, 2), (8, 8, 8), (27, 2, 7), (18, 1, 8)}


def test_title_case(spark):
    labels = ["us troll", "US Sport", "x net", "north_coast 2b", "élan rivière", "  ab  cd", None]
    df = spark.createDataFrame([(v,) for v in labels], "label string").select("label", title_case(F.col("label")).alias("t"))
    got = {r["label"]: r["t"] for r in df.collect()}
    assert got["us troll"] == "Us Troll"
    assert got["US Sport"] == "US Sport"
    assert got["x net"] == "x Net"
    assert got["north_coast 2b"] == "North_coast 2b"
    assert got["élan rivière"] == "élan Rivière"
    assert got["  ab  cd"] == "  Ab  Cd"
    assert got[None] is None


def test_display_values(spark):
    df = spark.createDataFrame([(1234.5, 0.12345), (1235.5, None), (-2500.4, 0.5), (None, 0.0)], "c double, r double")
    out = [tuple(r) for r in df.select(count_text(F.col("c")), percent_text(F.col("r"))).collect()]
    assert out == [("1,234", "12.3%"), ("1,236", ""), ("-2,500", "50.0%"), ("", "0.0%")]


def test_file_stamp(spark):
    df = spark.createDataFrame([("AB_run 1_20210301_101500.csv",), ("bad.csv",)], "f string")
    got = [r[0] for r in df.select(file_stamp(F.col("f"))).collect()]
    assert str(got[0]) == "2021-03-01 10:15:00" and got[1] is None
