"""Submitted and landed catches against stored ones; every row is made up for the test."""

from __future__ import annotations

import random
import statistics

from tallyfin import jobs
from tallyfin.operators import stored_catch

from .builders import mortality_row, run, write_tables


def test_outliers_equal_a_comparison_with_every_other_run(spark):
    draw = random.Random(5)
    sizes = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 7, 7: 8}
    values = [None, 0.0, 1.0, 2.0, 2.0, 30.0, 500.0]
    stored = [(r, f, 1, draw.choice(values), draw.choice(values)) for f, n in sizes.items() for r in range(n)]
    lines = [
        ("f", i, draw.choice([None, 0, 1, 2, 3, 9]), f, 1, draw.choice(values), draw.choice([0.0, 1.0, 40.0, 0.1]))
        for i, f in enumerate(list(sizes) * 25)
    ]
    want = set()
    for name, line, own, fishery, step, *caught in lines:
        for number, measure in enumerate(("nonselective", "msf")):
            others = [s[3 + number] for s in stored if s[1] == fishery and s[0] != own and (s[3 + number] or 0) > 0]
            sent = caught[number] or 0
            if others and sent > 0:
                usual = statistics.median(others)
                if sent > 10 * usual or sent < usual / 10:
                    want.add((name, line, measure, own, fishery, step, sent, usual, len(others)))
    got = stored_catch.catch_outliers(
        spark.createDataFrame(lines, "file_name string, line_no int, run_id long, fishery_id long, time_step int, "
                                     "nonselective_catch double, msf_catch double"),
        spark.createDataFrame(stored, "run_id long, fishery_id long, time_step int, quota double, msf_quota double"),
    ).collect()
    assert len(want) > 20 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_landings_stand_beside_the_quotas_of_their_flags(spark):
    flags = {1: 28, 2: 18, 3: 7, 4: 2, 5: None}
    folder = write_tables(
        spark, runs=[run(1, 2020, "outcome")],
        fisheries=[dict(fishery_id=f, species="COHO", fishery_name="f", owner=o) for f in flags for o in "ab"],
        fishery_scalers=[dict(run_id=1, fishery_id=f, time_step=1, fishery_flag=x, quota=None if f == 4 else 10.0, msf_quota=5.0)
                         for f, x in flags.items()],
        mortality=[mortality_row(1, 1, s, 1, 4.0, msf_landed=1.0) for s in (1, 1, 2)]
        + [mortality_row(1, 1, 1, None, 99.0), mortality_row(1, 4, 1, 1, None)],
    )
    assert {tuple(r) for r in jobs.quota_landings(spark, folder).collect()} == {
        (1, 1, 1, "nonselective", 10.0, 12.0, 2.0), (1, 1, 1, "msf", 5.0, 3.0, -2.0), (1, 2, 1, "msf", 5.0, 0.0, -5.0),
        (1, 4, 1, "nonselective", None, 0.0, None),
    }
