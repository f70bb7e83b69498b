"""Reports by server, OS, country and device, role profiles, raw-text titles and the report backfill.

Hand-built rows are made up for the tests.
"""

import datetime as dt

import pytest

from playpulse.plans import backfill, restatement
from playpulse.sources import tables

T = dt.datetime
EVENT = ("game_code string, log_date timestamp_ntz, ds date, id string, did string, sid string, rid string, os string, channel string, "
         "action string, online_time long, level int, net_amt double, gross_amt double")


def events(spark, rows):
    """Rows of (account, time, server, OS, amount), used both as activity and as payments."""
    return spark.createDataFrame([("g", t, t.date(), who, who, sid, "r", os, "web", "login", 0, 1, amount, amount)
                                  for who, t, sid, os, amount in rows], EVENT)


def test_restatement_moves_a_first_day(spark):
    rows = events(spark, [("a", T(2025, 10, 2, 1), "s", "ios", 1.0), ("a", T(2025, 10, 1, 1), "s", "ios", 1.0)])
    late = rows.selectExpr(*[c if c != "ds" else "DATE '2025-10-02' AS ds" for c in rows.columns])
    got = {(r.report_date.day, r.kpi_id): (int(r.reported), int(r.restated)) for r in restatement.changed_kpis(late, late).collect()}
    # The row of the 1st arrived on the 2nd: by then the 1st was the first day, so the 2nd never looked new.
    assert got == {(1, k): (0, 1) for k in (10001, 11001, 15001, 16001, 19001)}


def test_a_backfill_reads_payments_once_for_all_their_facts(spark, root):
    found = backfill.report_range(tables.activity(spark, root), tables.payments(spark, root), tables.ccu(spark, root), "2025-11-01", "2025-11-30")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "net_amt" in line]) == 1
