"""Stored results and streams: clean, repaired, late and repeated batches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from playpulse.plans.intraday import hourly_days
from playpulse.sinks.store import read_results, replace_days, upsert
from playpulse.sources import tables
from playpulse.streaming.common import arriving_files
from playpulse.streaming.intraday import run_intraday
from playpulse.streaming.jobs import first_time_changes, run_ccu_buckets, run_first_seen, run_payment_dedup, run_session_time

KPI = "report_date date, kpi int, value int"


def day(n):
    return dt.date(2025, 11, n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files(path):
    return {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_a_refresh_writes_only_its_days(spark, tmp_path):
    table = str(tmp_path / "kpi")
    frame = lambda *values: spark.createDataFrame(values, KPI)
    assert read_results(spark, table) is None and rows(read_results(spark, table, schema=frame().schema)) == []
    upsert(spark, frame(*[(day(d), k, 1) for d in (1, 2, 3) for k in (1, 2)]), table, ["report_date", "kpi"])
    before = files(tmp_path / "kpi" / "days")
    batch = frame((day(2), 1, 7), (day(2), 1, 8))
    for _ in range(5):
        assert rows(upsert(spark, batch, table, ["report_date", "kpi"])) == rows(batch)
    want = sorted([(day(d), k, 1) for d in (1, 3) for k in (1, 2)] + [(day(2), 1, 7), (day(2), 1, 8), (day(2), 2, 1)], key=str)
    assert rows(read_results(spark, table)) == want
    after = files(tmp_path / "kpi" / "days")
    assert {p for p in before if after.get(p) != before[p]} <= {p for p in before if "2025-11-02" in str(p)}
    assert len([p for p in after if "2025-11-02" in str(p)]) <= 2 * 8 and len({p.parent for p in after}) == 4  # two places for the day that changed
    assert upsert(spark, frame(), table, ["report_date", "kpi"]).count() == 0 and rows(read_results(spark, table)) == want
    replace_days(spark, frame(), table, [day(1), day(9)])
    assert rows(read_results(spark, table)) == [r for r in want if r[0] != day(1)]
    with pytest.raises(ValueError):
        upsert(spark, frame((None, 1, 1)), table, ["report_date", "kpi"])


def test_a_failed_refresh_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "kpi")
    good = spark.createDataFrame([(day(1), 1, 1)], KPI)
    upsert(spark, good, table, ["report_date", "kpi"])
    with pytest.raises(Exception):
        replace_days(spark, good.selectExpr("report_date", "kpi", "if(value = 1, int(raise_error('stopped')), 0) AS value"), table, [day(1)])
    assert rows(read_results(spark, table)) == rows(good)


def payments(spark, root, *values):
    """Payments of one title: day, hour, account, transaction, amount, arrival day."""
    schema = tables.payments(spark, root).schema
    named = [dict(game_code="starfall", log_date=dt.datetime(2025, 11, d, h), id=i, trans_id=t, net_amt=float(a), gross_amt=float(a), ds=day(s))
             for d, h, i, t, a, s in values]
    return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in named], schema)


def test_streams_equal_batches_in_any_order_and_after_a_restart(spark, root, tmp_path):
    rng = random.Random(1)
    act = tables.activity(spark, root).where("log_date < '2025-10-08' AND ds < '2025-10-10'")
    pay = tables.payments(spark, root).where("log_date < '2025-10-08' AND ds < '2025-10-10'")
    ccu = tables.ccu(spark, root).where("log_date < '2025-10-03'")
    parts = {"activity": act, "payment": pay, "ccu": ccu}
    seeds = {name: rng.random() for name in parts}

    def stream(name):
        return arriving_files(spark, str(tmp_path / "in" / name), parts[name].schema, 1)

    def run():
        at = lambda job: (str(tmp_path / job), str(tmp_path / f"{job}-checkpoint"))
        return {
            "hours": run_intraday(spark, stream("activity"), stream("payment"), *at("hours")),
            "first": run_first_seen(spark, stream("activity"), *at("first")),
            "ccu": run_ccu_buckets(spark, stream("ccu"), *at("ccu")),
            "payments": run_payment_dedup(spark, stream("payment"), *at("payments")),
            "minutes": run_session_time(spark, stream("activity"), *at("minutes")),
        }

    for name, df in parts.items():
        df.limit(0).write.parquet(str(tmp_path / "in" / name))
    assert all(df.count() == 0 for df in run().values())
    for half in (0, 1):  # late rows come before those they follow
        for name, df in parts.items():
            chosen = df.where(f"pmod(xxhash64(ds, {seeds[name]}), 2) = {half}" if "ds" in df.columns else f"pmod(hour(log_date), 2) = {half}")
            chosen.repartition(2).write.mode("append").parquet(str(tmp_path / "in" / name))
        found = run()
    days = [dt.date(2025, 10, d) for d in range(1, 8)]
    want = hourly_days(act, pay, days)
    assert rows(found["hours"].where("report_date >= '2025-10-01'").select(want.columns)) == rows(want)
    firsts = act.where("id <> ''").groupBy("game_code", "id").agg({"log_date": "min"})
    assert rows(found["first"].drop("first_day")) == rows(firsts)
    assert found["payments"].count() == pay.where("trans_id <> ''").select("game_code", "trans_id").distinct().count()
    assert found["ccu"].agg({"total_ccu": "sum"}).first()[0] > 0 and found["minutes"].count() > 0


def test_a_payment_repeated_after_weeks_counts_once_in_the_stream(spark, root, tmp_path):
    schema, none = tables.payments(spark, root).schema, tables.activity(spark, root).limit(0)
    none.write.parquet(str(tmp_path / "activity"))
    first = payments(spark, root, (1, 9, "a", "t1", 5, 1))
    later = first.withColumns({"log_date": F.col("log_date") + F.expr("INTERVAL 40 DAYS"), "trans_id": F.lit("t2")})
    for arrived in (first, later, first):
        arrived.coalesce(1).write.mode("append").parquet(str(tmp_path / "payment"))
        streams = [arriving_files(spark, str(tmp_path / name), s) for name, s in (("activity", none.schema), ("payment", schema))]
        found = run_intraday(spark, *streams, str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    total = {r.report_date: (int(r.net_revenue), r.first_payers, int(r.first_revenue)) for r in found.where("hour IS NULL").collect()}
    assert total == {day(1): (5, 1, 5), dt.date(2025, 12, 11): (5, 0, 0)}


def test_first_times_are_kept_by_an_aggregate_and_only_changes_are_stored(spark, tmp_path):
    schema = "game_code string, id string, log_date timestamp_ntz"
    for hour in (5, 5, 7, 3):
        spark.createDataFrame([("g", "a", dt.datetime(2025, 11, 1, hour))], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = arriving_files(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema)
        run_first_seen(spark, stream, str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    assert sorted(r.first_time.hour for r in spark.read.parquet(str(tmp_path / "store" / "changes")).collect()) == [3, 5]
    assert "Pandas" not in first_time_changes(stream)._jdf.queryExecution().analyzed().toString()
