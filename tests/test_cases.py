"""Small hand-computed cases for windows, first-charge revenue, concurrency and retention."""

import datetime as dt
import json

from playpulse.functions.periods import lag_day, window_bounds
from playpulse.plans import dimensions as dm
from playpulse.plans import retention as rt
from playpulse.plans import volume as v

D = dt.date(2024, 3, 31)


def test_window_bounds_and_lag_days():
    assert window_bounds(D, "a7") == (dt.date(2024, 3, 25), D)
    assert lag_day(D, "a7") == dt.date(2024, 3, 24)
    assert lag_day(D, "ac30") == dt.date(2024, 2, 29)
    assert window_bounds(D, "ac60") == (dt.date(2024, 2, 1), D)
    assert window_bounds(dt.date(2025, 12, 14), "ac7") == (dt.date(2025, 12, 8), dt.date(2025, 12, 14))
    assert lag_day(dt.date(2025, 3, 31), "ac60") == dt.date(2025, 1, 31)


def _pays(spark, rows):
    return spark.createDataFrame(
        [("g", dt.datetime(*t), i, "s1", net, net) for t, i, net in rows],
        "game_code string, log_date timestamp_ntz, id string, sid string, net_amt double, gross_amt double",
    )


def test_first_charge_revenue_counts_all_window_payments(spark):
    pays = _pays(spark, [((2024, 3, 1, 9), "old", 3.0), ((2024, 3, 31, 9), "a", 10.0), ((2024, 3, 31, 10), "a", 5.0),
                         ((2024, 3, 31, 11), "old", 7.0)])
    row = v.count_first_charge_revenue(pays, D, ["a1"]).collect()[0]
    assert (row.first_payers, float(row.net_revenue)) == (1, 15.0)


def test_concurrency_sums_servers_per_bucket(spark):
    t = dt.datetime(2024, 3, 31, 10, 1)
    ccu = spark.createDataFrame(
        [("g", t, "s1", None, 10), ("g", t, "s2", None, 20),
         ("g", t + dt.timedelta(minutes=5), "s1", None, 30), ("g", t + dt.timedelta(minutes=5), "s2", None, 40),
         ("g", t, "all", None, 999), ("g", t + dt.timedelta(minutes=2), "s1", None, 5)],
        "game_code string, log_date timestamp_ntz, sid string, os string, ccu bigint",
    )
    row = v.count_concurrency(ccu, D, ["a1"]).collect()[0]
    assert (row.acu, row.pcu) == (50.0, 70)


def _acts(spark, rows):
    return spark.createDataFrame(
        [("g", dt.datetime(*t), i, sid, "login") for t, i, sid in rows],
        "game_code string, log_date timestamp_ntz, id string, sid string, action string",
    )


def test_point_retention(spark):
    lag = (2024, 3, 30, 12)
    today = (2024, 3, 31, 12)
    acts = _acts(spark, [(lag, x, "s1") for x in "abcd"] + [(today, "a", "s1"), (today, "e", "s1")])
    days = rt._entity_days(acts, "id")
    row = rt.point_retention(days.withColumnRenamed("day", "cday"), days, D, ["a1"]).collect()[0]
    assert (row.cohort, row.retained) == (4, 1)


def test_retention_within_a_server(spark):
    acts = _acts(spark, [((2024, 3, 30, 12), "a", "s1"), ((2024, 3, 31, 12), "a", "s2")])
    pays = _pays(spark, [])
    rates = {r.kpi_id: json.loads(r.kpi_value) for r in dm.group_kpis(acts, pays, D, ["a1"]).collect()}
    assert rates[29001] == {"s1": 0}
    days = rt._entity_days(acts, "id")
    row = rt.point_retention(days.withColumnRenamed("day", "cday"), days, D, ["a1"]).collect()[0]
    assert row.retained == row.cohort == 1
