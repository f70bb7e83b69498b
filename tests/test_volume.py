"""Windowed volume KPIs against their check SQL."""

import pytest

from playpulse.plans import volume as v
from tests.compare import assert_same

CASES = [
    (v.active_users, v.ACTIVE_USERS_SQL),
    (v.new_users, v.NEW_USERS_SQL),
    (v.new_role_count, v.NEW_ROLE_COUNT_SQL),
    (v.new_server_users, v.NEW_SERVER_USERS_SQL),
    (v.revenue, v.REVENUE_SQL),
    (v.first_charge_revenue, v.FIRST_CHARGE_REVENUE_SQL),
    (v.new_user_revenue, v.NEW_USER_REVENUE_SQL),
    (v.concurrency, v.CONCURRENCY_SQL),
    (v.total_playing_time, v.TOTAL_PLAYING_TIME_SQL),
    (v.monetization_ratios, v.MONETIZATION_RATIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_server_peaks_match_sql(spark, root, duck):
    assert_same(v.server_concurrency_peaks(spark, root), duck.execute(v.SERVER_CONCURRENCY_PEAKS_SQL))
