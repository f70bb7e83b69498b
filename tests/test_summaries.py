"""Daily summaries, prices and attributes that change over time. Hand-made rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from playpulse.plans import lookups, pricing, summaries
from playpulse.plans.concurrency import os_concurrency
from playpulse.sources import tables
from tests.compare import assert_same


def at(day, hour=0, second=0):
    return dt.datetime(2025, 12, day, hour, 0, second)


@pytest.mark.parametrize("job,sql", [(pricing.package_pricing, pricing.PACKAGE_PRICING_SQL), (lookups.account_lookup_report, lookups.ACCOUNT_LOOKUP_REPORT_SQL)])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_overlap_of_weeks_from_stored_summaries(spark, root, tmp_path, duck):
    store, activity = str(tmp_path / "s"), tables.activity(spark, root)
    summaries.store_summaries(spark, activity, store)
    summaries.store_summaries(spark, activity, store, ["2025-11-15", "2025-11-16"])  # a day again changes nothing
    found = summaries.overlap_by_week(summaries.stored_summaries(spark, store))
    assert_same(found, duck.execute("""
        WITH w AS (SELECT DISTINCT game_code, id, CAST(date_trunc('week', log_date) AS DATE) AS week FROM activity_log WHERE id <> ''),
        n AS (SELECT game_code, week, count(*) AS n FROM w GROUP BY ALL),
        b AS (SELECT a.game_code, a.week, l.week AS later_week, count(*) AS n_both FROM w a JOIN w l USING (game_code, id) WHERE a.week < l.week GROUP BY ALL)
        SELECT a.game_code, a.week, l.week AS later_week, CAST(a.n AS DOUBLE) AS active_estimate, CAST(coalesce(n_both, 0) AS DOUBLE) AS both_estimate,
               100.0 * coalesce(n_both, 0) / a.n AS retention
        FROM n a JOIN n l ON a.game_code = l.game_code AND a.week < l.week LEFT JOIN b ON b.game_code = a.game_code AND b.week = a.week AND b.later_week = l.week"""))


def test_estimates_of_large_audiences_stay_within_five_percent(spark):
    rows = spark.range(120_000).selectExpr("'t' AS game_code", "CAST(id % 60000 + IF(id < 60000, 0, 30000) AS string) AS id",
                                           "IF(id < 60000, timestamp_ntz'2025-12-01', timestamp_ntz'2025-12-08') AS log_date", "'login' AS action", "0L AS online_time")
    r = summaries.overlap_by_week(summaries.summarize(rows)).first()
    assert abs(r.active_estimate - 60_000) < 4500 and abs(r.both_estimate - 30_000) < 4500


def test_percentiles_are_right_within_a_point_of_rank(spark):
    rng = random.Random(1)
    rows = [("t", str(i), at(d), "logout", int(rng.lognormvariate(7, 2))) for d in range(1, 15) for i in range(1500)]
    frame = spark.createDataFrame([*rows, *rows[:99], ("t", "", at(1), "logout", 9), ("t", "x", at(1), "login", 0)],
                                  "game_code string, id string, log_date timestamp_ntz, action string, online_time long")
    found = summaries.playing_time_quantiles(summaries.summarize(frame), "2025-12-14", ["a1", "a7", "a30"]).collect()
    assert len(found) == 3
    for r in found:
        values = [v for *_, day, _, v in rows if day > at(14) - dt.timedelta(days=int(r.timing[1:]))]
        assert r.account_days == len(values)
        for value, q in ((r.p50, 0.5), (r.p95, 0.95)):
            assert sum(v < value for v in values) <= (q + 0.01) * len(values) and sum(v <= value for v in values) >= (q - 0.01) * len(values)


def test_prices_by_package_level_and_coin(spark):
    prices = spark.createDataFrame([("t", None, None, 2.0), ("t", None, 5, 1.5), ("t", 100, None, 150.0), ("t", 100, None, 140.0), ("t", 100, 30, 90.0),
                                    ("t", 100, 10, 50.0)], "game_code string, coins long, below_level int, price double")
    cases = {"a": ("t", 7, 50), "b": ("t", 7, 4), "c": ("t", 100, 30), "d": ("t", 100, 29), "e": ("t", 100, 9), "f": ("t", 100, None), "g": ("u", 100, 1), "h": ("t", 0, 1)}
    bought = spark.createDataFrame([(g, k, at(1), k, coins, level, 1.0) for k, (g, coins, level) in cases.items()],
                                   "game_code string, trans_id string, log_date timestamp_ntz, id string, xu_topup long, level int, gross_amt double")
    found = {r.trans_id: (r.price and float(r.price), r.price_source) for r in pricing.price_coins(bought, prices).collect()}
    assert found == {"a": (14, "coin"), "b": (10.5, "level"), "c": (140, "package"), "d": (90, "level"), "e": (50, "level"), "f": (140, "package"), "g": (None, None)}


def test_facts_get_the_value_valid_just_before_them(spark):
    facts = spark.createDataFrame([("t", "a", t) for t in (at(1), at(1, 5), at(1, 5, 1), at(1, 9), at(3), at(3))] + [("t", "b", at(2))],
                                  "game_code string, id string, log_date timestamp_ntz")
    lookup = spark.createDataFrame([("t", "a", at(1, 5), "x"), ("t", "a", at(1, 5), "y"), ("t", "a", at(2), "z"), ("t", "b", at(2), "x")],
                                   "game_code string, id string, valid_from timestamp_ntz, value string")
    found = sorted(((r.id, r.log_date, r.value) for r in lookups.value_at(facts, lookup).collect()), key=str)
    assert found == [("a", at(1), None), ("a", at(1, 5), None), ("a", at(1, 5, 1), "y"), ("a", at(1, 9), "y"), ("a", at(3), "z"), ("a", at(3), "z"), ("b", at(2), None)]


def test_concurrency_by_system_adds_up_to_the_titles_peak(spark, tmp_path):
    rows = [("t", at(1, 1), "s1", 5, 1), ("t", at(1, 1, 9), "s1", 7, None), ("t", at(1, 1), "s2", 1, 1), ("t", at(1, 2), "s1", None, 10), ("t", at(1, 2), " ALL", 90, 90)]
    wide = spark.createDataFrame(rows, "game_code string, log_date timestamp_ntz, sid string, a long, i long")
    found = {r.os: (r.acu, r.pcu, r.at_title_peak) for r in os_concurrency(wide, {"android": "a", "ios": "i"}, str(tmp_path)).collect()}
    assert found == {"android": (8, 8, 8), "ios": (6, 10, 2)}
