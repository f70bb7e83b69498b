"""Intraday jobs against their check SQL and hand-built cases."""

import datetime as dt

import pytest

from playpulse.plans import intraday as ia
from tests.compare import assert_same

CASES = [
    (ia.hourly_kpis, ia.HOURLY_KPIS_SQL),
    (ia.hourly_cumulative_users, ia.HOURLY_CUMULATIVE_USERS_SQL),
    (ia.day_to_date, ia.DAY_TO_DATE_SQL),
    (ia.revenue_curve, ia.REVENUE_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_running_users_example(spark):
    t = dt.datetime
    act = spark.createDataFrame(
        [("g", t(2025, 11, 15, 1, 10), "a"), ("g", t(2025, 11, 15, 3, 0), "a"), ("g", t(2025, 11, 15, 3, 30), "b")],
        "game_code string, log_date timestamp_ntz, id string",
    )
    pay = spark.createDataFrame([], "game_code string, log_date timestamp_ntz, id string")
    got = {r.hour: r.users for r in ia.cumulative_users(act, pay, "2025-11-15").collect()}
    assert min(got) == 1 and got[1] == 1 and got[2] == 1 and got[3] == 2 and got[23] == 2 and len(got) == 23
