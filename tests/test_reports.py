"""Report assembly, range backfill and approximate actives."""

import pytest

from playpulse.plans import reports as rp
from playpulse.plans import volume
from playpulse.sources import tables
from tests.compare import assert_same

CASES = [
    (rp.game_kpi_daily_report, rp.GAME_KPI_DAILY_REPORT_SQL),
    (rp.kpi_rerun_range, rp.KPI_RERUN_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_approx_within_bounds(spark, root):
    timings = ("a30", "a60", "a90", "ac30", "ac60")
    est = {(r.game_code, r.timing): r.active_estimate for r in rp.approx_active_users(spark, root).collect()}
    exact = {(r.game_code, r.timing): r.active
             for r in volume.count_active(tables.activity(spark, root), "2025-12-31", timings).collect()}
    for k, v in exact.items():
        if v < 100:
            assert est[k] == v
        else:
            assert abs(est[k] - v) <= 0.05 * v


def test_rerun_range_matches_single_dates(spark, root):
    act, pay = tables.activity(spark, root), tables.payments(spark, root)
    ranged = {(r.game_code, r.timing, r.kpi_id): r.kpi_value
              for r in rp.rerun_kpis(act, pay, "2025-11-01", "2025-11-30", ("a7",)).where("report_date = '2025-11-20'").collect()}
    single = volume.count_active(act, "2025-11-20", ("a7",)).collect()
    for r in single:
        assert ranged[(r.game_code, "a7", 10007)] == r.active


def test_payer_backfill_matches_single_dates(spark, root):
    act, pay = tables.activity(spark, root), tables.payments(spark, root)
    timings = ("a1", "a7", "ac7", "ac30")
    ranged = {(r.game_code, r.report_date.isoformat(), r.kpi_id): r.kpi_value
              for r in rp.rerun_payer_kpis(act, pay, "2025-11-01", "2025-11-30", timings).collect()}
    for day, ts in (("2025-11-20", ("a1", "a7")), ("2025-11-23", ("ac7",)), ("2025-11-30", ("ac30", "a1"))):
        for r in volume.count_revenue(pay, day, ts).collect():
            off = {"a1": 1, "a7": 7, "ac7": 17, "ac30": 31}[r.timing]
            assert ranged.get((r.game_code, day, 15000 + off), 0) == r.payers
            assert abs(ranged.get((r.game_code, day, 52000 + off), 0) - float(r.gross_revenue)) < 1e-6
