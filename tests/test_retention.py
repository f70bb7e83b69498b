"""Retention, churn and cohort jobs against their check SQL."""

import pytest

from playpulse.plans import retention as r
from tests.compare import assert_same

CASES = [
    (r.user_retention, r.USER_RETENTION_SQL),
    (r.new_user_retention, r.NEW_USER_RETENTION_SQL),
    (r.first_charge_retention, r.FIRST_CHARGE_RETENTION_SQL),
    (r.cohort_retention, r.COHORT_RETENTION_SQL),
    (r.period_churn, r.PERIOD_CHURN_SQL),
    (r.payer_churn, r.PAYER_CHURN_SQL),
    (r.new_user_period_retention, r.NEW_USER_PERIOD_RETENTION_SQL),
    (r.reactivation, r.REACTIVATION_SQL),
    (r.monthly_buyers, r.MONTHLY_BUYERS_SQL),
    (r.new_user_retention_curve, r.NEW_USER_RETENTION_CURVE_SQL),
    (r.cohort_revenue_curve, r.COHORT_REVENUE_CURVE_SQL),
    (r.days_to_first_charge, r.DAYS_TO_FIRST_CHARGE_SQL),
    (r.channel_payback, r.CHANNEL_PAYBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_retained_plus_churned_is_previous(spark, root):
    for row in r.period_churn(spark, root).collect():
        assert row.retained + row.churned == row.previous
