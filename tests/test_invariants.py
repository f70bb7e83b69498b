"""Invariants: hourly running users end at the day's actives; input order and partitioning do not matter."""
from playpulse.plans import intraday, volume
from playpulse.sources import tables

DAY = "2025-11-15"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_hour_23_equals_daily_actives(spark, root):
    act, pay = tables.activity(spark, root), tables.payments(spark, root)
    last_hour = {r.game_code: r.users for r in intraday.cumulative_users(act, pay, DAY).where(
        "kind = 'active' AND hour = 23").collect()}
    daily = {r.game_code: r.active for r in volume.count_active(act, DAY, ["a1"]).collect()}
    assert last_hour == daily
