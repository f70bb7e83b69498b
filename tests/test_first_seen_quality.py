"""First-seen and data-quality jobs against their check SQL, plus hand-built cases."""

import datetime as dt

import pytest
from playpulse.plans import quality as q


def test_double_load_levels(spark):
    t = dt.datetime(2025, 1, 1, 10)
    rows = [("g", t, "a", 1.0)] * 2 + [("g", t, "b", None)] * 2 + [("h", t, "a", 1.0)] * 2 + [("k", t, "a", 1.0), ("k", t, "b", 1.0)]
    df = spark.createDataFrame(rows, "game_code string, log_date timestamp_ntz, id string, net_amt double")
    got = {(r.game_code, r.level) for r in q.double_loads(df).collect()}
    assert got == {("g", "error"), ("h", "warning")}
