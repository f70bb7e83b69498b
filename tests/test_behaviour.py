"""Behaviour reports against their check SQL and hand-built session cases."""

import datetime as dt

import pytest

from playpulse.operators.sessions import role_day_minutes
from playpulse.plans import behaviour as b
from tests.compare import assert_same

CASES = [
    (b.role_playing_time, b.ROLE_PLAYING_TIME_SQL),
    (b.audience_segment, b.AUDIENCE_SEGMENT_SQL),
    (b.money_flow_extract, b.MONEY_FLOW_EXTRACT_SQL),
    (b.money_flow_report, b.MONEY_FLOW_REPORT_SQL),
    (b.spend_segments, b.SPEND_SEGMENTS_SQL),
    (b.promotion_report, b.PROMOTION_REPORT_SQL),
    (b.vip_user_report, b.VIP_USER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def _events(spark, items):
    t = dt.datetime
    rows = [("g", "a", "1", "r", t(2025, 11, 15, h, m), act) for h, m, act in items]
    return spark.createDataFrame(rows, "game_code string, id string, sid string, rid string, log_date timestamp_ntz, action string")


@pytest.mark.parametrize("policy,items,minutes", [
    (1, [(10, 0, "login"), (10, 10, "login"), (10, 30, "logout"), (10, 50, "logout")], 20.0),
    (2, [(10, 0, "login"), (10, 10, "login"), (10, 30, "logout"), (10, 50, "logout")], 50.0),
    (1, [(0, 30, "logout"), (23, 0, "login")], 90.0),
    (1, [(9, 0, "login"), (9, 0, "logout")], 0.0),
])
def test_session_pairing(spark, policy, items, minutes):
    got = role_day_minutes(_events(spark, items), policy).collect()
    assert len(got) == 1 and abs(got[0].minutes - minutes) < 1e-9


def test_histogram_bands_cover_accounts(spark, root):
    hist = b.duration_histogram(spark, root).collect()
    acc = b.account_bands(b.tables.activity(spark, root), "2025-11-15").count()
    assert sum(r.accounts for r in hist) == acc
    assert {r.band for r in hist} <= {"0x10", "10x30", "30x60", "60x120", "120x100000"}


def test_exports_read_back(spark, root):
    freq = b.play_frequency_export(spark, root).collect()
    logins = {}
    for r in freq:
        logins.setdefault((r.game_code, r.measure), 0)
        logins[(r.game_code, r.measure)] += r.accounts
    for (game, measure), n in logins.items():
        assert n == logins[(game, "logins")]
    assert b.user_summary_export(spark, root).count() > 0
    assert b.paying_summary_export(spark, root).count() > 0
    dur = b.play_duration_export(spark, root).collect()
    assert sum(r.accounts for r in dur) == sum(r.accounts for r in b.duration_histogram(spark, root).collect())


def test_trend_rules(spark):
    t = dt.datetime
    rows = [
        ("g", "up", "1", "r", t(2025, 11, 14, 10), "login"), ("g", "up", "1", "r", t(2025, 11, 14, 10, 5), "logout"),
        ("g", "up", "1", "r", t(2025, 11, 15, 10), "login"), ("g", "up", "1", "r", t(2025, 11, 15, 12), "logout"),
        ("g", "gone", "1", "r", t(2025, 11, 14, 10), "login"), ("g", "gone", "1", "r", t(2025, 11, 14, 11), "logout"),
        ("g", "new", "1", "r", t(2025, 11, 15, 10), "login"), ("g", "new", "1", "r", t(2025, 11, 15, 10, 1), "logout"),
    ]
    df = spark.createDataFrame(rows, "game_code string, id string, sid string, rid string, log_date timestamp_ntz, action string")
    got = {r.id: (r.prev_rank, r.cur_rank, r.trend) for r in b.engagement_trend(df, "2025-11-15").collect()}
    assert got == {"up": ("D", "B", "INCR"), "gone": ("C", None, "DECR"), "new": (None, "D", "INCR")}


EXPORT_CASES = [
    (b.paying_summary_export, b.PAYING_SUMMARY_EXPORT_SQL),
    (b.play_frequency_export, b.PLAY_FREQUENCY_EXPORT_SQL),
    (b.user_summary_export, b.USER_SUMMARY_EXPORT_SQL),
    (b.duration_histogram, b.DURATION_HISTOGRAM_SQL),
    (b.play_duration_export, b.PLAY_DURATION_EXPORT_SQL),
    (b.playing_time_trend, b.PLAYING_TIME_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", EXPORT_CASES, ids=[c[0].__name__ for c in EXPORT_CASES])
def test_exports_match_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))
