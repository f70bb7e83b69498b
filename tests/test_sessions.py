"""Session pairing against a brute-force pairing of made-up events."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from playpulse.operators.sessions import role_day_minutes


def brute_force(events, policy):
    """Pair one role-day's (second, is_login) events the plain way."""
    seq = sorted(set(events), key=lambda e: (e[0], -e[1]))
    kept = []
    for i, (s, login) in enumerate(seq):
        prev = seq[i - 1][1] if i else None
        nxt = seq[i + 1][1] if i + 1 < len(seq) else None
        if policy == 1:
            ok = (nxt != 1) if login else (prev != 0)
        else:
            ok = (prev != 1) if login else (nxt != 0)
        if ok:
            kept.append((s, login))
    total = 0
    for i, (s, login) in enumerate(kept):
        if login:
            total += (kept[i + 1][0] if i + 1 < len(kept) else 86400) - s
        elif i == 0:
            total += s
    return total / 60.0


events = st.lists(st.tuples(st.integers(0, 86399), st.integers(0, 1)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(events, st.sampled_from([1, 2]))
def test_pairing_equals_brute_force(spark, evs, policy):
    base = dt.datetime(2025, 11, 15)
    rows = [("g", "a", "1", "r", base + dt.timedelta(seconds=s), "login" if i else "logout") for s, i in evs]
    df = spark.createDataFrame(rows, "game_code string, id string, sid string, rid string, log_date timestamp_ntz, action string")
    got = role_day_minutes(df, policy).collect()
    assert len(got) == 1
    assert abs(got[0].minutes - brute_force(evs, policy)) < 1e-9


def test_hot_role_spread_over_chunks(spark):
    base = dt.datetime(2025, 11, 15)
    rows = []
    for k in range(3000):
        rows.append(("g", "bot", "1", "r", base + dt.timedelta(seconds=k * 20), "login" if k % 3 else "logout"))
    rows.append(("g", "x", "1", "r", base + dt.timedelta(hours=5), "login"))
    df = spark.createDataFrame(rows, "game_code string, id string, sid string, rid string, log_date timestamp_ntz, action string")
    got = {r.id: r.minutes for r in role_day_minutes(df, 1).collect()}
    evs = [(k * 20, 1 if k % 3 else 0) for k in range(3000)]
    assert abs(got["bot"] - brute_force(evs, 1)) < 1e-9 and abs(got["x"] - 19 * 60) < 1e-9


def test_events_are_shuffled_twice_at_most(spark):
    df = spark.createDataFrame([], "game_code string, id string, sid string, rid string, log_date timestamp_ntz, action string")
    plan = role_day_minutes(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
