"""Hand-made cases: nothing is lost to repeated runs, rounding of times or rounding of rates."""

from __future__ import annotations

import datetime as dt

from playpulse.operators.dedup import distinct_rows
from playpulse.operators.sessions import role_day_minutes
from playpulse.plans.dimensions import group_kpis
from playpulse.plans.normalize import convert_currency
from playpulse.sources.text import parse_json_lines

PAYMENT = "game_code string, trans_id string, log_date timestamp_ntz, ds date, net_amt double"


def test_rows_microseconds_apart_are_two(spark):
    times = [dt.datetime(2025, 11, 1, 12, 0, 0, us) for us in (100, 900, 900)]
    rows = spark.createDataFrame([("g", t, 5.0) for t in times], "game_code string, log_date timestamp_ntz, net_amt double")
    assert distinct_rows(rows, ["net_amt"]).count() == 2


def test_session_order_is_finer_than_seconds(spark):
    at = lambda us: dt.datetime(2025, 11, 15, 10, 0, 0, us)
    rows = [("g", "i", "s", "r", at(100_000), "logout"), ("g", "i", "s", "r", at(900_000), "login")]
    found = role_day_minutes(spark.createDataFrame(rows, "game_code string, id string, sid string, rid string, log_date timestamp_ntz, action string"))
    assert abs(found.first().minutes - (24 * 60 - 0.8 / 60)) < 1e-6


def test_small_rates_are_not_rounded_away(spark):
    rows = spark.createDataFrame([("g", "t", dt.datetime(2025, 11, 1), 25000.0, 25000.0)], "game_code string, trans_id string, log_date timestamp_ntz, gross_amt double, net_amt double")
    assert float(convert_currency(rows, {"g": 0.00004}).first().gross_local) == 1.0


def test_text_after_a_json_object_makes_the_line_invalid(spark):
    lines = ['{"userID": "a"}', '{"userID": "b"} junk', '{"userID": "c"} {"userID": "d"}', '{"userID": "e"}, {"userID": "f"}', '{"userID": "g"', "", "[]", "5", None, ' {"userID": 7} ']
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.userID for r in parse_json_lines(frame, ["userID"], keep=()).collect()] == ["a", "7"]


def test_large_sums_by_group_keep_their_decimals(spark):
    at = dt.datetime(2025, 11, 15, 9)
    activity = spark.createDataFrame([("g", "a", "s1", at, "login")], "game_code string, id string, sid string, log_date timestamp_ntz, action string")
    schema = "game_code string, id string, sid string, log_date timestamp_ntz, trans_id string, net_amt double, gross_amt double"
    payment = spark.createDataFrame([("g", "a", "s1", at, "t", 4_500_000_000_000.0, 1.0), ("g", "a", "s1", at, "u", 0.0005, 1.0)], schema)
    packed = {r.kpi_value for r in group_kpis(activity, payment, "2025-11-15", ("a1",)).collect()}
    assert '{"s1":4500000000000.0005}' in packed
