"""Build small model-table folders for tests (every row here is made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tallyfin.schemas import TABLES


def write_tables(spark, **tables: list[dict]) -> str:
    """Write the given rows as ``<folder>/<name>.parquet``; unnamed tables are empty."""
    folder = tempfile.mkdtemp(prefix="tallyfin-tables-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def mortality_row(run_id, fishery_id, stock_id, step, landed, age=3, **parts):
    row = dict(run_id=run_id, fishery_id=fishery_id, stock_id=stock_id, time_step=step, age=age, landed=landed)
    for p in ("non_retention", "shaker", "drop_off", "msf_landed", "msf_non_retention", "msf_shaker", "msf_drop_off"):
        row[p] = parts.get(p, 0.0)
    return row


def run(run_id, year, run_type, name=None, base=1, when=None):
    return dict(
        run_id=run_id, species="COHO", run_year=year, run_name=name or f"run {run_id}", run_title=None,
        run_time=when or dt.datetime(year or 2000, 6, 1), base_period_id=base, run_type=run_type,
    )
