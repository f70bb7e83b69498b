"""Payment line audit, moves between titles and the level funnel, against their check SQL and hand-built rows.

Hand-built rows are made up for the tests.
"""

import datetime as dt
import json

import pytest

from playpulse.plans import audit, crossover, levels
from playpulse.sinks.store import read_or_empty
from tests.compare import assert_same

JOBS = [(audit.raw_payment_audit, audit.RAW_PAYMENT_AUDIT_SQL), (crossover.title_crossover_report, crossover.TITLE_CROSSOVER_REPORT_SQL),
        (levels.level_funnel, levels.LEVEL_FUNNEL_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_equal_payment_lines_keep_one_and_the_rest_go_to_quarantine(spark, tmp_path):
    def line(result, transaction="t1"):
        return json.dumps({"updatetime": "2025-11-15 01:02:03", "userID": "u", "resultCode": result, "transactionID": transaction, "pmcGrossChargeAmt": "5"})

    day = dt.date(2025, 11, 15)
    rows = [("g", day, "payment", x) for x in [line(1)] * 3 + [line("1", "t2"), line(0), line(1, ""), "no object"]]
    spark.createDataFrame(rows, "game_code string, ds date, feed string, line string").write.parquet(f"{tmp_path}/sdk_lines.parquet")
    spark.createDataFrame([], "game_code string, ds date, feed string, line string").write.parquet(f"{tmp_path}/ingame_lines.parquet")
    got = {r.outcome: (r.lines, int(r.gross_amt)) for r in audit.raw_payment_audit(spark, str(tmp_path), f"{tmp_path}/store").collect()}
    assert got == {"kept": (2, 10), "repeated": (2, 10), "failed": (1, 5), "malformed": (2, 0)}
    lost = read_or_empty(spark, f"{tmp_path}/store/quarantine", spark.createDataFrame([], "outcome string, lines long").schema)
    assert {r.outcome: r.n for r in lost.groupBy("outcome").agg({"lines": "sum"}).toDF("outcome", "n").collect()} == {"repeated": 2, "failed": 1, "malformed": 2}


def test_a_jump_over_levels_reaches_those_in_between(spark):
    t = lambda d: dt.datetime(2025, 12, d)
    rows = [("g", t(1), "a", None), ("g", t(3), "a", 2), ("g", t(9), "a", 5), ("g", t(4), "b", 4), ("g", t(30), "b", None), ("g", t(5), "c", 0)]
    activity = spark.createDataFrame(rows, "game_code string, log_date timestamp_ntz, id string, level int")
    got = {r.level: (r.reached, r.stopped, r.avg_days) for r in levels.funnel(activity, "2025-12-31").collect()}
    assert got == {5: (1, 1, 8.0), 4: (2, 0, 4.0)}
