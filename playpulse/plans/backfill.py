"""Backfill of the daily KPI report for a range of dates, by title and by server, in one pass.

A report date never gets a job of its own. Every fact (an account active on a day,
a registration, a day's payments) counts in a known run of report dates, so it
adds its value at the first of them and takes it away after the last; running
sums over the few dates of each title, server and KPI then give every report.
Which dates those are depends on the days of an account, not on who it is. So accounts
with the same days are counted first, in one pass over each table, and only
the counts are spread over report dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import blank_to, floor_minutes, nonempty
from playpulse.functions.periods import TIMING_OFFSETS, as_date, time_before_day_end
from playpulse.session import run_folder
from playpulse.sinks.store import upsert
from playpulse.sources import tables

TIMINGS = ("a1", "a7", "a30", "ac7", "ac30", "ac60")
#: KPI ids (of timing offset 0) that are sums of facts, and rates as (retained, cohort) of such sums.
SUMS = (10000, 11000, 13000, 15000, 16000, 52000, 19000, 20000, 53000, 25000, 26000, 54000, 27000)
#: Sums that only feed rates and averages.
ACTIVE_COHORT, NEW_COHORT, PAYER_COHORT, PAYERS_BACK, CCU_TOTAL, CCU_BUCKETS = 1, 2, 3, 4, 5, 6
RATES = {29000: (13000, ACTIVE_COHORT), 28000: (27000, NEW_COHORT), 32000: (PAYERS_BACK, PAYER_COHORT)}
AVERAGE_CCU, PEAK_CCU = 30000, 31000
KEYS = ["game_code", "server", "timing"]
VALUE = "decimal(28,4)"


def _rolling(timing: str) -> int | None:
    return int(timing[1:]) if timing[1:].isdigit() else None


def _period_ends(day: Column, timing: str) -> list[tuple[Column, Column]]:
    """(report date, first day of its window) of the calendar reports whose window holds the day."""
    if timing == "ac7":
        start = F.trunc(day, "week")
        return [(F.date_add(start, 6), start)]
    ends = [F.last_day(day)] + ([F.last_day(F.add_months(F.trunc(day, "month"), 1))] if timing == "ac60" else [])
    return [(end, F.add_months(F.trunc(end, "month"), -1 if timing == "ac60" else 0)) for end in ends]


def windows_with(day: Column, timings, until: Column | None = None, since: Column | None = None) -> Column:
    """Runs (timing, lo, hi) of report dates lo..hi-1 whose window holds ``day``.

    ``until`` is the entity's next day: from then on that day speaks for it, which
    makes counts distinct. ``since`` must lie in the window as well.
    """
    runs = []
    for t in timings:
        n = _rolling(t)
        if n is not None:
            lo = day if since is None else F.greatest(day, since)
            hi = [F.date_add(day, n)] + ([until] if until is not None else []) + ([F.date_add(since, n)] if since is not None else [])
            spans = [(lo, F.least(*hi) if len(hi) > 1 else hi[0], F.lit(True))]
        else:
            spans = [(end, F.date_add(end, 1), (F.lit(True) if until is None else until.isNull() | (until > end))
                      & (F.lit(True) if since is None else since.between(start, end))) for end, start in _period_ends(day, t)]
        for lo, hi, ok in spans:
            if since is not None:
                ok = ok & since.isNotNull()
            runs.append(F.when(ok & (lo < hi), F.struct(F.lit(t).alias("timing"), lo.alias("lo"), hi.alias("hi"))))
    return F.filter(F.array(*runs), lambda r: r.isNotNull())


def dates_comparing(day: Column, timings) -> Column:
    """Runs of the one report date per timing that compares itself with ``day``."""
    runs = []
    for t in timings:
        n, months = _rolling(t), {"ac30": 1, "ac60": 2}.get(t)
        if n is not None:
            date, ok = F.date_add(day, n), F.lit(True)
        elif t == "ac7":
            date, ok = F.date_add(day, 7), F.dayofweek(day) == 1
        else:
            date = F.last_day(F.add_months(F.trunc(day, "month"), months))
            ok = F.add_months(date, -months) == day
        runs.append(F.when(ok, F.struct(F.lit(t).alias("timing"), date.alias("lo"), F.date_add(date, 1).alias("hi"))))
    return F.filter(F.array(*runs), lambda r: r.isNotNull())


def facts(runs: Column, values: dict[int, Column | Callable[[Column], Column]], only: Column | None = None) -> Column:
    """Facts (timing, lo, hi, base, value) of each run, for rows where ``only`` holds; a value may depend on its run."""
    cells = F.flatten(F.transform(runs, lambda r: F.array(*[
        F.struct(r["timing"].alias("timing"), r["lo"].alias("lo"), r["hi"].alias("hi"), F.lit(b).alias("base"),
                 (v(r) if callable(v) else v).cast(VALUE).alias("value")) for b, v in values.items()])))
    return cells if only is None else F.when(only, cells)


def spread(df: DataFrame, *parts: Column) -> DataFrame:
    """(title, server, timing, lo, hi, base, value) of all facts of each row; null values are left out."""
    cells = F.flatten(F.filter(F.array(*parts), lambda part: part.isNotNull()))
    return df.select("game_code", "server", F.explode(cells).alias("c")).select("game_code", "server", "c.*").where(F.col("value").isNotNull())


def account_days(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Each account's days at each server (and, with a null server, in the title), its next day there and its first day.

    ``home`` marks the title and the one server where the account's first day
    counts: that of its row with the greatest OS, then the earliest, then the
    smallest server. ``days`` lists all its days there.
    """
    best = F.max(F.struct("os", (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("log_date"))).alias("back")))
    daily = rows.groupBy("game_code", "id", "server", "day").agg(best.alias("best"), *[v.alias(k) for k, v in sums.items()])
    account = Window.partitionBy("game_code", "id")
    ranked = account.orderBy("day", F.col("best").desc(), "server")
    named = daily.withColumn("first", F.min("day").over(account)).withColumn("home_server", F.first("server").over(ranked))
    both = named.withColumn("server", F.explode(F.array("server", F.lit(None).cast("string"))))
    merged = both.groupBy("game_code", "id", "server", "day").agg(
        F.first("first").alias("first"), F.first("home_server").alias("home_server"), *[F.sum(k).alias(k) for k in sums])
    here = Window.partitionBy("game_code", "id", "server")
    return merged.select(
        "*", F.lead("day").over(here.orderBy("day")).alias("next"), F.collect_set("day").over(here).alias("days"),
        (F.col("server").isNull() | (F.col("server") == F.col("home_server"))).alias("home"))


def days_back(timings) -> Column:
    """The report dates that look back at an account's day and find the account there again."""
    return F.filter(F.transform(dates_comparing(F.col("day"), timings), lambda r: r["lo"]), lambda date: F.array_contains("days", date))


def returning(timings, cohort: int, back: int, only: Column | None = None) -> Column:
    """Cohort members by the report date that looks back at their day, and those there on that date too."""
    again = lambda r: F.when(F.array_contains("back", r["lo"]), F.col("n"))
    return facts(dates_comparing(F.col("day"), timings), {cohort: F.col("n"), back: again}, only)


def running_values(rows: DataFrame) -> DataFrame:
    """Sum of the facts that hold at each report date; dates without any are absent."""
    steps = rows.select(*KEYS, "base", F.explode(F.array(
        F.struct(F.col("lo").alias("date"), F.col("value")), F.struct(F.col("hi").alias("date"), (-F.col("value")).alias("value")))).alias("s"))
    sums = steps.groupBy(*KEYS, "base", F.col("s.date").alias("date")).agg(F.sum("s.value").alias("step"))
    order = Window.partitionBy(*KEYS, "base").orderBy("date")
    held = sums.select(*KEYS, "base", "date", F.lead("date").over(order).alias("next"),
                       F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("value"))
    return held.where((F.col("value") != 0) & F.col("next").isNotNull()).select(
        *KEYS, "base", F.explode(F.sequence("date", F.date_sub("next", 1))).alias("report_date"), F.col("value").cast("double").alias("value"))


def concurrency(ccu: DataFrame, timings) -> tuple[DataFrame, DataFrame]:
    """Facts for the average, and (title, server, timing, base, date, value) of the peak, from daily totals of 5-minute buckets."""
    samples = ccu.where((F.col("sid") != "all") & F.col("ccu").isNotNull())
    each = samples.groupBy("game_code", "sid", "os", floor_minutes("log_date", 5).alias("bucket")).agg(F.max("ccu").alias("ccu"))
    both = each.withColumn("server", F.explode(F.array(blank_to("sid"), F.lit(None).cast("string"))))
    days = both.groupBy("game_code", "server", "bucket").agg(F.sum("ccu").alias("n")).groupBy(
        "game_code", "server", F.to_date("bucket").alias("day")).agg(F.sum("n").alias("total"), F.count("*").alias("buckets"), F.max("n").alias("peak"))
    runs = windows_with(F.col("day"), timings)
    peaks = days.select("game_code", "server", "peak", F.explode(runs).alias("r")).select(
        "game_code", "server", "r.timing", "peak", F.explode(F.sequence("r.lo", F.date_sub("r.hi", 1))).alias("report_date"))
    peaks = peaks.groupBy(*KEYS, "report_date").agg(F.max("peak").cast("double").alias("value")).withColumn("base", F.lit(PEAK_CCU))
    return spread(days, facts(runs, {CCU_TOTAL: F.col("total"), CCU_BUCKETS: F.col("buckets")})), peaks


def report_range(activity: DataFrame, payment: DataFrame, ccu: DataFrame, start, end, timings=TIMINGS) -> DataFrame:
    """KPI rows (game_code, report_date, timing, server, kpi_id, kpi_value) of every report date start..end.

    Titles (null server) get every KPI, zeros included; servers only values other than 0.
    """
    s, e = as_date(start), as_date(end)
    past = time_before_day_end("log_date", e)
    day = F.col("day")
    rows = activity.where(past & nonempty("id")).select(
        "game_code", "id", "os", "log_date", F.to_date("log_date").alias("day"), blank_to("sid").alias("server"))
    registered = rows.groupBy("game_code", "id").agg(F.min("day").alias("registered"))
    pays = tables.payment_rows(payment, "id", past, keep=["sid", "os"]).withColumn("server", blank_to("sid"))
    pays = account_days(pays, {"net": F.sum("net"), "gross": F.sum("gross")}).join(registered, ["game_code", "id"], "left")
    alike = ["game_code", "server", "day", "next", (F.col("home") & (day == F.col("first"))).alias("starts"), days_back(timings).alias("back")]
    acts = account_days(rows, {}).groupBy(*alike).agg(F.count("*").alias("n"))
    pays = pays.groupBy(*alike, "first", "registered").agg(F.count("*").alias("n"), F.sum("net").alias("net"), F.sum("gross").alias("gross"))
    n, net, gross, starts, until = F.col("n"), F.col("net"), F.col("gross"), F.col("starts"), F.col("next")
    first, registered = F.col("first"), F.col("registered")
    averages, peaks = concurrency(ccu.where(past), timings)
    parts = [
        spread(acts, facts(windows_with(day, timings, until=until), {10000: n}), facts(windows_with(day, timings), {11000: n}, starts),
               returning(timings, ACTIVE_COHORT, 13000), returning(timings, NEW_COHORT, 27000, starts)),
        spread(pays, facts(windows_with(day, timings, until=until), {15000: n}), facts(windows_with(day, timings), {16000: net, 52000: gross}),
               facts(windows_with(day, timings), {19000: n}, starts), facts(windows_with(day, timings, since=first), {20000: net, 53000: gross}),
               facts(windows_with(day, timings, until=until, since=registered), {25000: n}),
               facts(windows_with(day, timings, since=registered), {26000: net, 54000: gross}),
               returning(timings, PAYER_COHORT, PAYERS_BACK, starts)),
        averages,
    ]
    values = running_values(reduce(DataFrame.unionByName, parts)).unionByName(peaks)

    # Report dates of each title: from its first day on, calendar reports only at the end of their period.
    dates = [(s + dt.timedelta(days=i)) for i in range((e - s).days + 1)]
    due = {"ac7": lambda d: d.weekday() == 6, "ac30": lambda d: (d + dt.timedelta(days=1)).day == 1}
    due["ac60"] = due["ac30"]
    runs = F.explode(F.array(*[F.struct(F.lit(t).alias("timing"), F.array(*[F.lit(d) for d in dates if due.get(t, bool)(d)]).cast("array<date>")
                                        .alias("dates")) for t in timings]))
    launch = activity.where(past).groupBy("game_code").agg(F.to_date(F.min("log_date")).alias("launch"))
    grid = launch.select("*", runs.alias("r")).select("game_code", "launch", "r.timing", F.explode("r.dates").alias("report_date")).where(
        F.col("report_date") >= F.col("launch")).select("game_code", "timing", "report_date")
    values = values.join(grid, ["game_code", "timing", "report_date"], "left_semi")
    titles = grid.select("*", F.lit(None).cast("string").alias("server"), F.lit(0).alias("base"), F.lit(0.0).alias("value"))
    bases = [*SUMS, ACTIVE_COHORT, NEW_COHORT, PAYER_COHORT, PAYERS_BACK, CCU_TOTAL, CCU_BUCKETS, PEAK_CCU]
    wide = values.unionByName(titles).groupBy(*KEYS, "report_date").agg(
        *[F.coalesce(F.max(F.when(F.col("base") == b, F.col("value"))), F.lit(0.0)).alias(f"b{b}") for b in bases])
    share = lambda a, b: F.when(F.col(f"b{b}") != 0, F.col(f"b{a}") / F.col(f"b{b}")).otherwise(0.0)
    kpis = {**{b: F.col(f"b{b}") for b in (*SUMS, PEAK_CCU)}, **{b: share(*ab) * 100 for b, ab in RATES.items()},
            AVERAGE_CCU: share(CCU_TOTAL, CCU_BUCKETS)}
    offset = F.create_map(*[x for t in timings for x in (F.lit(t), F.lit(TIMING_OFFSETS[t]))])[F.col("timing")]
    cells = F.explode(F.array(*[F.struct((F.lit(b) + offset).cast("int").alias("kpi_id"), v.alias("kpi_value")) for b, v in kpis.items()]))
    return wide.select("game_code", "report_date", "timing", "server", cells.alias("k")).select(
        "game_code", "report_date", "timing", "server", "k.*").where(F.col("server").isNull() | (F.col("kpi_value") != 0))


def report_backfill(spark: SparkSession, root: str, start="2025-10-01", end="2025-12-31", timings=TIMINGS, store: str | None = None) -> DataFrame:
    """All daily report families rerun for a date range, by title and server, replacing the stored results."""
    rows = report_range(tables.activity(spark, root), tables.payments(spark, root), tables.ccu(spark, root), start, end, timings)
    return upsert(spark, rows.select(F.lit("ingame").alias("source"), "*"), store or run_folder(spark, "report_backfill"),
                  ["source", "game_code", "report_date", "kpi_id"])


# ---------------------------------------------------------------- DuckDB check statement

# Every report date is counted for itself; the empty server text stands for the title.
REPORT_BACKFILL_SQL = """
WITH r AS (SELECT timing, off, CAST(x AS DATE) AS r,
                  CAST(CASE timing WHEN 'ac7' THEN date_trunc('week', x) WHEN 'ac30' THEN date_trunc('month', x)
                       WHEN 'ac60' THEN date_trunc('month', x) - INTERVAL 1 MONTH ELSE x - INTERVAL 1 DAY * (off - 1) END AS DATE) AS ws,
                  CAST(CASE timing WHEN 'ac7' THEN x - INTERVAL 7 DAY WHEN 'ac30' THEN x - INTERVAL 1 MONTH
                       WHEN 'ac60' THEN x - INTERVAL 2 MONTH ELSE x - INTERVAL 1 DAY * off END AS DATE) AS lag
           FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) d(x),
                (VALUES ('a1', 1), ('a7', 7), ('a30', 30), ('ac7', 17), ('ac30', 31), ('ac60', 61)) t(timing, off)
           WHERE (timing <> 'ac7' OR dayofweek(x) = 0) AND (timing NOT IN ('ac30', 'ac60') OR CAST(x AS DATE) = last_day(x))),
a0 AS (SELECT game_code, id, log_date, os, CAST(log_date AS DATE) AS d, coalesce(nullif(sid, ''), 'other') AS s FROM activity_log WHERE id <> ''),
p0 AS (SELECT game_code, id, log_date, os, CAST(log_date AS DATE) AS d, coalesce(nullif(sid, ''), 'other') AS s,
              CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net, CAST(gross_amt AS DECIMAL(20,4)) AS gross
       FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
a AS (SELECT DISTINCT game_code, id, d, s FROM a0 UNION SELECT DISTINCT game_code, id, d, '' FROM a0),
p AS (SELECT game_code, id, d, s, net, gross FROM p0 UNION ALL SELECT game_code, id, d, '', net, gross FROM p0),
pd AS (SELECT DISTINCT game_code, id, d, s FROM p),
reg AS (SELECT game_code, id, d AS f, s FROM a0 QUALIFY row_number() OVER (PARTITION BY game_code, id ORDER BY d, os DESC NULLS LAST, log_date, s) = 1),
fc AS (SELECT game_code, id, d AS f, s FROM p0 QUALIFY row_number() OVER (PARTITION BY game_code, id ORDER BY d, os DESC NULLS LAST, log_date, s) = 1),
regs AS (FROM reg UNION ALL SELECT game_code, id, f, '' FROM reg), fcs AS (FROM fc UNION ALL SELECT game_code, id, f, '' FROM fc),
c0 AS (SELECT game_code, coalesce(nullif(sid, ''), 'other') AS s, os, date_trunc('hour', log_date) + INTERVAL 5 MINUTE * (minute(log_date) // 5) AS b,
              max(ccu) AS n FROM ccu_log WHERE sid <> 'all' AND ccu IS NOT NULL GROUP BY game_code, sid, os, b),
c AS (SELECT game_code, s, b, sum(n) AS n FROM (SELECT game_code, s, b, n FROM c0 UNION ALL SELECT game_code, '', b, n FROM c0) GROUP BY 1, 2, 3),
v AS (
  SELECT game_code, s, timing, off, r, 10000 AS k, CAST(count(DISTINCT id) AS DOUBLE) AS v FROM a JOIN r ON d BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT game_code, s, timing, off, r, 11000, count(*) FROM regs JOIN r ON f BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT game_code, s, timing, off, r, 19000, count(*) FROM fcs JOIN r ON f BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT game_code, s, timing, off, r, unnest([15000, 16000, 52000]), unnest([count(DISTINCT id), CAST(sum(net) AS DOUBLE), CAST(sum(gross) AS DOUBLE)])
            FROM p JOIN r ON d BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT p.game_code, p.s, timing, off, r, unnest([20000, 53000]), unnest([CAST(sum(net) AS DOUBLE), CAST(sum(gross) AS DOUBLE)])
            FROM p JOIN fc USING (game_code, id) JOIN r ON p.d BETWEEN ws AND r AND f BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT p.game_code, p.s, timing, off, r, unnest([25000, 26000, 54000]), unnest([count(DISTINCT id), CAST(sum(net) AS DOUBLE), CAST(sum(gross) AS DOUBLE)])
            FROM p JOIN reg USING (game_code, id) JOIN r ON p.d BETWEEN ws AND r AND f BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT a.game_code, a.s, timing, off, r, unnest([13000, 29000]), unnest([count(b.id), 100.0 * count(b.id) / count(*)])
            FROM a JOIN r ON a.d = lag LEFT JOIN a b ON b.game_code = a.game_code AND b.id = a.id AND b.s = a.s AND b.d = r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT x.game_code, x.s, timing, off, r, unnest([27000, 28000]), unnest([count(b.id), 100.0 * count(b.id) / count(*)])
            FROM regs x JOIN r ON f = lag LEFT JOIN a b ON b.game_code = x.game_code AND b.id = x.id AND b.s = x.s AND b.d = r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT x.game_code, x.s, timing, off, r, 32000, 100.0 * count(b.id) / count(*)
            FROM fcs x JOIN r ON f = lag LEFT JOIN pd b ON b.game_code = x.game_code AND b.id = x.id AND b.s = x.s AND b.d = r GROUP BY 1, 2, 3, 4, 5
  UNION ALL SELECT game_code, s, timing, off, r, unnest([30000, 31000]), unnest([avg(n), CAST(max(n) AS DOUBLE)])
            FROM c JOIN r ON CAST(b AS DATE) BETWEEN ws AND r GROUP BY 1, 2, 3, 4, 5),
l AS (SELECT game_code, min(CAST(log_date AS DATE)) AS launch FROM activity_log GROUP BY 1),
z AS (SELECT game_code, '' AS s, timing, off, r, unnest([10000, 11000, 13000, 15000, 16000, 52000, 19000, 20000, 53000, 25000, 26000, 54000, 27000,
                                                        28000, 29000, 30000, 31000, 32000]) AS k, 0.0 AS v FROM l, r),
u AS (SELECT game_code, s, timing, off, r, k, max(v) AS v FROM (FROM v UNION ALL FROM z) GROUP BY ALL)
SELECT 'ingame' AS source, game_code, r AS report_date, timing, nullif(s, '') AS server, CAST(k + off AS INTEGER) AS kpi_id, v AS kpi_value
FROM u JOIN l USING (game_code) WHERE r >= launch AND (s = '' OR v <> 0)
"""
