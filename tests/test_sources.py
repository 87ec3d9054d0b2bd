"""Keyed CSV lookups, column-name normalisation and the CSV sink (files built here)."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyfin.sources import sinks
from tallyfin.sources.lookups import normalise_column_names, read_keyed_csv, snake_case


def test_keyed_csv_reports_duplicate_keys(spark):
    folder = tempfile.mkdtemp(prefix="tallyfin-csv-")
    path = os.path.join(folder, "groups.csv")
    with open(path, "w") as f:
        f.write('group_id,group_name,region\n1,"Net, north",BC\n2,Troll,Southern U.S.\n2,Troll,Southern U.S.\n3,,\n')
    rows, dupes = read_keyed_csv(spark, path, "group_id bigint, group_name string, region string", ["group_id"])
    assert rows.count() == 4
    assert {r["group_name"] for r in rows.collect()} == {"Net, north", "Troll", None}
    assert [tuple(r) for r in dupes.collect()] == [(2, 2)]
    with pytest.raises(ValueError):
        read_keyed_csv(spark, path, "group_id bigint, group_name string, region string", ["unit_id"])


def test_snake_case_names(spark):
    assert snake_case("FisheryID") == "fishery_id"
    assert snake_case("fram.stock.id") == "fram_stock_id"
    assert snake_case("PSCStockOrder") == "psc_stock_order"
    df = spark.createDataFrame([(1, 2)], "`RunID` int, `fram.time.step` int")
    assert normalise_column_names(df).columns == ["run_id", "fram_time_step"]


def test_csv_sink_is_write_once(spark):
    folder = tempfile.mkdtemp(prefix="tallyfin-sink-")
    df = spark.createDataFrame([(1, None, 'a "q", b')], "id int, v double, s string")
    path = sinks.write_csv(df, folder + "/out")
    back = spark.read.option("header", True).option("escape", '"').schema("id int, v double, s string").csv(path)
    assert [tuple(r) for r in back.collect()] == [(1, None, 'a "q", b')]
    with pytest.raises(Exception):
        sinks.write_csv(df, folder + "/out")
