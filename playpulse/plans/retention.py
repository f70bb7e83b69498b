"""Retention, churn, cohorts and reactivation.

Every job here reduces facts to one row per entity first (a grouped aggregate
that combines map-side), derives per-entity flags such as "active on the lag
day" or "registered in the previous window" inside that row, and only then
counts per title. No self-join of raw rows is needed, and no group larger than
one entity's history is ever formed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import MONEY, money_sum, pct, ratio
from playpulse.functions.periods import (
    DEFAULT_TIMINGS,
    as_date,
    lag_day,
    time_before_day_end,
    time_between_days,
)
from playpulse.operators.windows import fill_grid, title_grid
from playpulse.sources import tables

DEFAULT_DATE = "2025-12-14"
DEFAULT_SPANS = (1, 7, 30)


def _lag_structs(report_date, timings):
    return F.array(*[F.struct(F.lit(t).alias("timing"), F.lit(lag_day(report_date, t)).alias("lag")) for t in timings])


def point_retention(
    cohort_days: DataFrame, return_days: DataFrame, report_date, timings=DEFAULT_TIMINGS
) -> DataFrame:
    """Cohort of each timing's lag day and how many of it return on the report date.

    ``cohort_days`` holds (game_code, entity, cday): the day an entity joins a
    cohort (any active day, a registration day, a first charge day);
    ``return_days`` holds (game_code, entity, day) of qualifying returns.
    """
    d = as_date(report_date)
    lags = sorted({lag_day(d, t) for t in timings})
    cohort = cohort_days.where(F.col("cday").isin(*lags)).select("game_code", "entity", "cday").distinct()
    back = return_days.where(F.col("day") == F.lit(d)).select("game_code", "entity").distinct().withColumn("back", F.lit(1))
    per_entity = cohort.join(back, ["game_code", "entity"], "left")
    tagged = per_entity.withColumn("_t", F.explode(_lag_structs(d, timings))).where(F.col("_t.lag") == F.col("cday"))
    return tagged.groupBy("game_code", F.col("_t.timing").alias("timing")).agg(
        F.count("*").alias("cohort"), F.coalesce(F.sum("back"), F.lit(0)).cast("long").alias("retained")
    )


def _entity_days(df: DataFrame, entity: str = "id", first=None, last=None) -> DataFrame:
    rows = df.where(nonempty(entity))
    if first is not None:
        rows = rows.where(time_between_days("log_date", first, last))
    elif last is not None:
        rows = rows.where(time_before_day_end("log_date", last))
    return rows.select("game_code", F.col(entity).alias("entity"), F.to_date("log_date").alias("day"))


def _first_day(df: DataFrame, entity: str, last) -> DataFrame:
    return _entity_days(df, entity, last=last).groupBy("game_code", "entity").agg(F.min("day").alias("cday"))


def _finish_point(grid_src: DataFrame, counts: DataFrame, report_date, timings) -> DataFrame:
    grid = title_grid(tables.titles(grid_src), report_date, timings)
    out = fill_grid(grid, counts, ["game_code", "timing"], {"cohort": 0, "retained": 0})
    return out.select(
        "game_code", "report_date", "timing", "cohort", "retained",
        pct(F.col("retained"), F.col("cohort")).alias("rate"),
    )


def _on_lag_days(report_date, timings):
    """Time filter for the report date and the lag days alone, not the days between them."""
    d = as_date(report_date)
    days = sorted({d, *(lag_day(d, t) for t in timings)})
    return reduce(or_, [time_between_days("log_date", day, day) for day in days])


def user_retention(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Accounts active on the lag day that are active again on the report date."""
    act = tables.activity(spark, root)
    days = _entity_days(act.where(_on_lag_days(report_date, timings)), "id")
    counts = point_retention(days.withColumnRenamed("day", "cday"), days, report_date, timings)
    return _finish_point(act, counts, report_date, timings)


def new_user_retention(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Accounts registered on the lag day that are active on the report date."""
    act = tables.activity(spark, root)
    d = as_date(report_date)
    reg = _first_day(act, "id", d)
    days = _entity_days(act, "id", d, d)
    return _finish_point(act, point_retention(reg, days, d, timings), d, timings)


def first_charge_retention(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Accounts whose first payment was on the lag day and who pay again on the report date."""
    pay = tables.payments(spark, root)
    d = as_date(report_date)
    firsts = _first_day(pay, "id", d)
    days = _entity_days(pay, "id", d, d)
    return _finish_point(pay, point_retention(firsts, days, d, timings), d, timings)


# ---------------------------------------------------------------- cohorts


def period_end(day, grain: str):
    if grain == "day":
        return day
    if grain == "week":
        return F.date_add(F.trunc(day, "week"), 6)
    if grain == "month":
        return F.last_day(day)
    raise ValueError(f"unknown grain {grain}")


def cohort_table(activity: DataFrame, grain: str = "week") -> DataFrame:
    """Active accounts per period split by registration period (periods named by their last day).

    One row per account carries the set of its active periods (bounded by the
    number of periods in the data span); registration period is the smallest.
    """
    days = _entity_days(activity, "id")
    periods = days.select("game_code", "entity", period_end(F.col("day"), grain).alias("p")).distinct()
    per_acc = periods.groupBy("game_code", "entity").agg(F.collect_set("p").alias("ps"))
    exploded = per_acc.select("game_code", F.array_min("ps").alias("reg_period_end"), F.explode("ps").alias("period_end"))
    return exploded.groupBy("game_code", "period_end", "reg_period_end").agg(F.count("*").alias("active")).select(
        "game_code", F.lit(grain).alias("grain"), "period_end", "reg_period_end", "active"
    )


def cohort_retention(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    """Active accounts of each day, week or month by the period they registered in."""
    return cohort_table(tables.activity(spark, root), grain)


# ---------------------------------------------------------------- window against previous window


def _span_flags(days: DataFrame, report_date, spans, cohort_days: DataFrame | None = None) -> DataFrame:
    """Per entity and span N: in current window, in previous window (or registered in it)."""
    d = as_date(report_date)
    aggs = []
    for n in spans:
        cur0 = d - dt.timedelta(days=n - 1)
        prev0 = d - dt.timedelta(days=2 * n - 1)
        prev1 = d - dt.timedelta(days=n)
        aggs.append(F.max(F.col("day").between(F.lit(cur0), F.lit(d)).cast("int")).alias(f"c{n}"))
        if cohort_days is None:
            aggs.append(F.max(F.col("day").between(F.lit(prev0), F.lit(prev1)).cast("int")).alias(f"p{n}"))
    per = days.groupBy("game_code", "entity").agg(*aggs)
    if cohort_days is not None:
        per = per.join(cohort_days, ["game_code", "entity"], "full")
        for n in spans:
            prev0 = d - dt.timedelta(days=2 * n - 1)
            prev1 = d - dt.timedelta(days=n)
            per = per.withColumn(f"p{n}", F.coalesce(F.col("cday").between(F.lit(prev0), F.lit(prev1)).cast("int"), F.lit(0)))
    arr = F.array(*[
        F.struct(F.lit(n).alias("n_days"), F.coalesce(F.col(f"c{n}"), F.lit(0)).alias("cur"), F.col(f"p{n}").alias("prev"))
        for n in spans
    ])
    return per.select("game_code", F.explode(arr).alias("s")).select(
        "game_code", F.col("s.n_days").alias("n_days"), F.col("s.cur").alias("cur"), F.col("s.prev").alias("prev")
    )


def _span_grid(src: DataFrame, report_date, spans) -> DataFrame:
    return tables.titles(src).select(
        "game_code", F.lit(as_date(report_date)).alias("report_date"),
        F.explode(F.array(*[F.lit(n) for n in spans])).alias("n_days"),
    )


def churn_counts(days: DataFrame, report_date, spans=DEFAULT_SPANS) -> DataFrame:
    flags = _span_flags(days, report_date, spans)
    return flags.groupBy("game_code", "n_days").agg(
        F.sum("cur").cast("long").alias("active"),
        F.sum("prev").cast("long").alias("previous"),
        F.sum(F.col("cur") * F.col("prev")).cast("long").alias("retained"),
    )


def _churn_window(src: DataFrame, report_date, spans) -> tuple:
    d = as_date(report_date)
    return d - dt.timedelta(days=2 * max(spans) - 1), d


def period_churn(spark: SparkSession, root: str, report_date=DEFAULT_DATE, spans=DEFAULT_SPANS) -> DataFrame:
    """Active, retained and churned accounts against the previous equal window."""
    act = tables.activity(spark, root)
    first, last = _churn_window(act, report_date, spans)
    counts = churn_counts(_entity_days(act, "id", first, last), report_date, spans)
    out = fill_grid(_span_grid(act, report_date, spans), counts, ["game_code", "n_days"],
                    {"active": 0, "previous": 0, "retained": 0})
    return out.select(
        "game_code", "report_date", F.col("n_days").cast("int").alias("n_days"), "active", "previous", "retained",
        (F.col("previous") - F.col("retained")).alias("churned"),
        pct(F.col("retained"), F.col("previous")).alias("retention_rate"),
        pct(F.col("previous") - F.col("retained"), F.col("previous")).alias("churn_rate"),
    )


def payer_churn(spark: SparkSession, root: str, report_date=DEFAULT_DATE, spans=DEFAULT_SPANS) -> DataFrame:
    """Paying accounts against the previous equal window: retained and churned payers."""
    pay = tables.payments(spark, root)
    first, last = _churn_window(pay, report_date, spans)
    counts = churn_counts(_entity_days(pay, "id", first, last), report_date, spans).withColumnRenamed("active", "payers")
    out = fill_grid(_span_grid(pay, report_date, spans), counts, ["game_code", "n_days"],
                    {"payers": 0, "previous": 0, "retained": 0})
    return out.select(
        "game_code", "report_date", F.col("n_days").cast("int").alias("n_days"), "payers", "previous", "retained",
        (F.col("previous") - F.col("retained")).alias("churned"),
        pct(F.col("retained"), F.col("previous")).alias("retention_rate"),
        pct(F.col("previous") - F.col("retained"), F.col("previous")).alias("churn_rate"),
    )


def new_user_period_retention(spark: SparkSession, root: str, report_date=DEFAULT_DATE, spans=DEFAULT_SPANS) -> DataFrame:
    """Accounts registered in the previous window that are active in the current one."""
    act = tables.activity(spark, root)
    d = as_date(report_date)
    first, last = _churn_window(act, d, spans)
    reg = _first_day(act, "id", d).where(F.col("cday") >= F.lit(first))
    flags = _span_flags(_entity_days(act, "id", first, last), d, spans, cohort_days=reg)
    counts = flags.groupBy("game_code", "n_days").agg(
        F.sum("prev").cast("long").alias("cohort"),
        F.sum(F.col("cur") * F.col("prev")).cast("long").alias("retained"),
    )
    out = fill_grid(_span_grid(act, d, spans), counts, ["game_code", "n_days"], {"cohort": 0, "retained": 0})
    return out.select(
        "game_code", "report_date", F.col("n_days").cast("int").alias("n_days"), "cohort", "retained",
        pct(F.col("retained"), F.col("cohort")).alias("rate"),
    )


# ---------------------------------------------------------------- reactivation and buyers


def _day_number(c):
    return F.unix_date(c)


def reactivation_table(activity: DataFrame, payment: DataFrame, gap: int = 30) -> DataFrame:
    """Per title and day: accounts new or back after ``gap`` idle days, and how they do next.

    Activity and payments become one timeline of (account, day) flags; range
    frames over each account's timeline answer "active in the previous 30
    days", "active the next day", "paying in the next three days" in a single
    sort per account.
    """
    act = _entity_days(activity, "id").distinct().select(
        "game_code", "entity", "day", F.lit(1).alias("act"), F.lit(0).alias("pay"), F.lit(None).cast(MONEY).alias("gross")
    )
    pays = tables.payment_rows(payment, keep=[]).groupBy("game_code", F.col("id").alias("entity"), "day").agg(
        F.sum("gross").alias("gross")
    ).select("game_code", "entity", "day", F.lit(0).alias("act"), F.lit(1).alias("pay"), "gross")
    timeline = act.unionByName(pays).groupBy("game_code", "entity", "day").agg(
        F.max("act").alias("act"), F.max("pay").alias("pay"), F.sum("gross").alias("gross")
    ).withColumn("dn", _day_number(F.col("day")))
    w = Window.partitionBy("game_code", "entity").orderBy("dn")
    flagged = timeline.select(
        "*",
        F.coalesce(F.sum("act").over(w.rangeBetween(-gap, -1)), F.lit(0)).alias("recent"),
        F.coalesce(F.sum("act").over(w.rangeBetween(1, 1)), F.lit(0)).alias("act2"),
        F.coalesce(F.sum("act").over(w.rangeBetween(6, 6)), F.lit(0)).alias("act7"),
        F.coalesce(F.sum("pay").over(w.rangeBetween(0, 2)), F.lit(0)).alias("pay3"),
    ).where(F.col("act") == 1)
    is_new = (F.col("recent") == 0).cast("int")
    per_day = flagged.groupBy("game_code", F.col("day").alias("cohort_day")).agg(
        F.sum(is_new).cast("long").alias("nru"),
        F.count("*").alias("dau"),
        money_sum(F.when(is_new == 1, F.col("gross"))).alias("gross"),
        F.sum(is_new * (F.col("act2") > 0).cast("int")).alias("r2"),
        F.sum(is_new * (F.col("act7") > 0).cast("int")).alias("r7"),
        F.sum(is_new * F.col("pay")).alias("c1"),
        F.sum(is_new * (F.col("pay3") > 0).cast("int")).alias("c3"),
    )
    nru = F.col("nru")
    return per_day.select(
        "game_code", "cohort_day", "nru",
        pct(nru, F.col("dau")).alias("share"),
        "gross",
        pct(F.col("r2"), nru).alias("rr2"),
        pct(F.col("r7"), nru).alias("rr7"),
        pct(F.col("c1"), nru).alias("cr1"),
        pct(F.col("c3"), nru).alias("cr3"),
    )


def reactivation(spark: SparkSession, root: str, gap: int = 30) -> DataFrame:
    """New or returning (after 30 idle days) accounts per day, with revenue and follow-up rates."""
    return reactivation_table(tables.activity(spark, root), tables.payments(spark, root), gap)


def monthly_buyers_table(payment: DataFrame) -> DataFrame:
    months = tables.payment_rows(payment, keep=[]).select("game_code", "id", F.trunc("log_date", "month").alias("month")).distinct()
    per_acc = months.groupBy("game_code", "id").agg(F.collect_set("month").alias("ms"))
    rows = per_acc.select("game_code", F.array_min("ms").alias("first"), F.explode("ms").alias("month"))
    return rows.groupBy("game_code", "month").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("month") == F.col("first")).alias("first_time")
    ).select("game_code", "month", "buyers", "first_time", (F.col("buyers") - F.col("first_time")).alias("returning"))


def monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Unique, first-time and returning buyers per calendar month."""
    return monthly_buyers_table(tables.payments(spark, root))


def _registrations(activity: DataFrame) -> DataFrame:
    return _entity_days(activity, "id").groupBy("game_code", "entity").agg(F.min("day").alias("reg_day"))


def retention_curve(activity: DataFrame, horizon: int = 30) -> DataFrame:
    """Share of each registration cohort active k days later, k = 1..horizon."""
    days = _entity_days(activity, "id").distinct()
    last = activity.select(F.max(F.to_date("log_date"))).scalar()
    reg = _registrations(activity)
    cohorts = reg.groupBy("game_code", "reg_day").agg(F.count("*").alias("cohort"))
    back = (
        days.join(reg, ["game_code", "entity"])
        .withColumn("k", F.date_diff("day", "reg_day"))
        .where(F.col("k").between(1, horizon))
        .groupBy("game_code", "reg_day", "k")
        .agg(F.count("*").alias("retained"))
    )
    spine = cohorts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).where(
        F.date_add("reg_day", F.col("k")) <= last
    )
    out = spine.join(back, ["game_code", "reg_day", "k"], "left").withColumn(
        "retained", F.coalesce(F.col("retained"), F.lit(0)).cast("long")
    )
    return out.select(
        "game_code", "reg_day", F.col("k").cast("int").alias("k"), "cohort", "retained",
        pct(F.col("retained"), F.col("cohort")).alias("rate"),
    )


def new_user_retention_curve(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Retention curve of every daily registration cohort over 30 days."""
    return retention_curve(tables.activity(spark, root), horizon)


def revenue_curve_by_cohort(activity: DataFrame, payment: DataFrame, horizon: int = 30) -> DataFrame:
    """Cumulative net revenue of each registration cohort over days 0..horizon."""
    reg = _registrations(activity)
    last = activity.select(F.max(F.to_date("log_date"))).scalar()
    cohorts = reg.groupBy("game_code", "reg_day").agg(F.count("*").alias("cohort"))
    pays = tables.payment_rows(payment, keep=[]).groupBy("game_code", F.col("id").alias("entity"), "day").agg(F.sum("net").alias("net"))
    per_k = (
        pays.join(reg, ["game_code", "entity"])
        .withColumn("k", F.date_diff("day", "reg_day"))
        .where(F.col("k").between(0, horizon))
        .groupBy("game_code", "reg_day", "k")
        .agg(F.sum("net").alias("net"))
    )
    spine = cohorts.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(horizon)))).where(
        F.date_add("reg_day", F.col("k")) <= last
    )
    w = Window.partitionBy("game_code", "reg_day").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.join(per_k, ["game_code", "reg_day", "k"], "left").withColumn(
        "revenue", F.coalesce(F.sum(F.coalesce(F.col("net"), F.lit(0).cast(MONEY))).over(w), F.lit(0)).cast(MONEY)
    )
    return out.select(
        "game_code", "reg_day", F.col("k").cast("int").alias("k"), "cohort", "revenue",
        ratio(F.col("revenue"), F.col("cohort")).alias("per_account"),
    )


def cohort_revenue_curve(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Cumulative revenue of every daily registration cohort over its first 30 days."""
    return revenue_curve_by_cohort(tables.activity(spark, root), tables.payments(spark, root), horizon)


def payback_by_channel(activity: DataFrame, payment: DataFrame) -> DataFrame:
    """Cumulative revenue and payers of each monthly registration cohort of a login channel, by days since registration.

    An account's channel is that of its first day: of the row with the greatest
    os, then the earliest, then the greatest channel.
    """
    time = F.hour("log_date") * 3600 + F.minute("log_date") * 60 + F.extract(F.lit("SECOND"), "log_date")
    events = activity.where(nonempty("id")).select("game_code", F.col("id").alias("entity"), F.to_date("log_date").alias("day"), F.struct("os", (-time).alias("early"), "channel").alias("row"))
    days = events.groupBy("game_code", "entity", "day").agg(F.max("row").alias("row"))
    reg = days.groupBy("game_code", "entity").agg(F.min(F.struct("day", "row")).alias("first")).select(
        "game_code", "entity", F.col("first.day").alias("reg_day"), F.trunc("first.day", "month").alias("reg_month"),
        F.when(nonempty("first.row.channel"), F.col("first.row.channel")).otherwise("other").alias("channel"),
    )
    last = activity.select(F.max(F.to_date("log_date"))).scalar()
    keys = ["game_code", "channel", "reg_month"]
    pays = tables.payment_rows(payment, keep=[]).groupBy("game_code", F.col("id").alias("entity"), "day").agg(F.sum("net").alias("net"))
    pays = pays.join(reg, ["game_code", "entity"]).withColumn("k", F.date_diff("day", "reg_day")).where("k >= 0")
    firsts = pays.groupBy("game_code", "entity", *keys[1:]).agg(F.min("k").alias("k"))
    by_day = (
        pays.select(*keys, "k", "net", F.lit(0).alias("payers"))
        .unionByName(firsts.select(*keys, "k", F.lit(0).cast(MONEY).alias("net"), F.lit(1).alias("payers")))
        .groupBy(*keys, "k").agg(F.sum("net").alias("net"), F.sum("payers").alias("new_payers"))
    )
    spine = reg.groupBy(*keys).agg(F.count("*").alias("cohort")).withColumn("days", F.date_diff(last, F.last_day("reg_month")))
    spine = spine.where("days >= 0").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("days"))))
    so_far = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    out = spine.join(by_day, [*keys, "k"], "left").select(
        *keys, F.col("k").cast("int").alias("k"), "cohort", total("new_payers").cast("long").alias("payers"), total("net").cast(MONEY).alias("revenue")
    )
    return out.withColumn("per_account", ratio(F.col("revenue"), F.col("cohort")))


def channel_payback(spark: SparkSession, root: str) -> DataFrame:
    """How fast each login channel's monthly cohorts bring in revenue against their size."""
    return payback_by_channel(tables.activity(spark, root), tables.payments(spark, root))


def days_to_first_charge_table(activity: DataFrame, payment: DataFrame) -> DataFrame:
    reg = _registrations(activity)
    firsts = _entity_days(payment, "id").groupBy("game_code", "entity").agg(F.min("day").alias("first_pay"))
    both = reg.join(firsts, ["game_code", "entity"])
    return both.groupBy("game_code", F.date_diff("first_pay", "reg_day").cast("int").alias("days")).agg(
        F.count("*").alias("accounts")
    )


def days_to_first_charge(spark: SparkSession, root: str) -> DataFrame:
    """How many days accounts take from registration to their first payment."""
    return days_to_first_charge_table(tables.activity(spark, root), tables.payments(spark, root))


# ---------------------------------------------------------------- DuckDB check statements
# DuckDB statements for the default report date 2025-12-14 and timings a1, a7, a30, ac7, ac30
# (lag days 12-13, 12-07, 11-14, 12-07, 11-14) and spans 1, 7, 30.

_LAGS_SQL = """
  SELECT * FROM (VALUES ('a1', DATE '2025-12-13'), ('a7', DATE '2025-12-07'), ('a30', DATE '2025-11-14'),
                        ('ac7', DATE '2025-12-07'), ('ac30', DATE '2025-11-14')) AS l(timing, lag)
"""


def _point_sql(table: str, cohort: str, back: str) -> str:
    return f"""
WITH g AS (SELECT t.game_code, l.timing, l.lag FROM (SELECT DISTINCT game_code FROM {table}) t, ({_LAGS_SQL}) l),
c AS ({cohort}),
b AS ({back}),
m AS (SELECT g.game_code, g.timing, count(c.id) AS cohort, count(b.id) AS retained
      FROM g LEFT JOIN c ON c.game_code = g.game_code AND c.d = g.lag
      LEFT JOIN b ON b.game_code = c.game_code AND b.id = c.id
      GROUP BY 1, 2)
SELECT game_code, DATE '2025-12-14' AS report_date, timing, cohort, retained,
       CASE WHEN cohort = 0 THEN 0.0 ELSE 100.0 * retained / cohort END AS rate
FROM m
"""


USER_RETENTION_SQL = _point_sql(
    "activity_log",
    "SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> ''",
    "SELECT DISTINCT game_code, id FROM activity_log WHERE id <> '' AND CAST(log_date AS DATE) = DATE '2025-12-14'",
)

NEW_USER_RETENTION_SQL = _point_sql(
    "activity_log",
    "SELECT game_code, id, min(CAST(log_date AS DATE)) AS d FROM activity_log WHERE id <> '' GROUP BY 1, 2",
    "SELECT DISTINCT game_code, id FROM activity_log WHERE id <> '' AND CAST(log_date AS DATE) = DATE '2025-12-14'",
)

FIRST_CHARGE_RETENTION_SQL = _point_sql(
    "payment_log",
    "SELECT game_code, id, min(CAST(log_date AS DATE)) AS d FROM payment_log WHERE id <> '' GROUP BY 1, 2",
    "SELECT DISTINCT game_code, id FROM payment_log WHERE id <> '' AND CAST(log_date AS DATE) = DATE '2025-12-14'",
)

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT game_code, id, CAST(date_trunc('week', log_date) AS DATE) + 6 AS p
           FROM activity_log WHERE id <> ''),
r AS (SELECT game_code, id, min(p) AS rp FROM a GROUP BY 1, 2)
SELECT a.game_code, 'week' AS grain, a.p AS period_end, r.rp AS reg_period_end, count(*) AS active
FROM a JOIN r USING (game_code, id)
GROUP BY 1, 2, 3, 4
"""

_SPANS_SQL = """
  SELECT n, DATE '2025-12-14' - (n - 1) AS c0, DATE '2025-12-14' AS c1,
         DATE '2025-12-14' - (2 * n - 1) AS p0, DATE '2025-12-14' - n AS p1
  FROM (VALUES (1), (7), (30)) AS s(n)
"""


def _churn_sql(table: str, first_col: str) -> str:
    return f"""
WITH s AS ({_SPANS_SQL}),
e AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM {table} WHERE id <> ''),
g AS (SELECT t.game_code, s.* FROM (SELECT DISTINCT game_code FROM {table}) t, s),
f AS (SELECT g.game_code, g.n, e.id,
             max(CASE WHEN e.d BETWEEN g.c0 AND g.c1 THEN 1 ELSE 0 END) AS cur,
             max(CASE WHEN e.d BETWEEN g.p0 AND g.p1 THEN 1 ELSE 0 END) AS prev
      FROM g LEFT JOIN e ON e.game_code = g.game_code AND e.d BETWEEN g.p0 AND g.c1
      GROUP BY 1, 2, 3),
m AS (SELECT game_code, n, CAST(coalesce(sum(cur), 0) AS BIGINT) AS a, CAST(coalesce(sum(prev), 0) AS BIGINT) AS p,
             CAST(coalesce(sum(cur * prev), 0) AS BIGINT) AS r
      FROM f GROUP BY 1, 2)
SELECT game_code, DATE '2025-12-14' AS report_date, CAST(n AS INTEGER) AS n_days, a AS {first_col}, p AS previous,
       r AS retained, p - r AS churned,
       CASE WHEN p = 0 THEN 0.0 ELSE 100.0 * r / p END AS retention_rate,
       CASE WHEN p = 0 THEN 0.0 ELSE 100.0 * (p - r) / p END AS churn_rate
FROM m
"""


PERIOD_CHURN_SQL = _churn_sql("activity_log", "active")
PAYER_CHURN_SQL = _churn_sql("payment_log", "payers")

NEW_USER_PERIOD_RETENTION_SQL = f"""
WITH s AS ({_SPANS_SQL}),
reg AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS rd FROM activity_log WHERE id <> '' GROUP BY 1, 2),
e AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> ''),
g AS (SELECT t.game_code, s.* FROM (SELECT DISTINCT game_code FROM activity_log) t, s),
c AS (SELECT g.game_code, g.n, reg.id,
             EXISTS (SELECT 1 FROM e WHERE e.game_code = reg.game_code AND e.id = reg.id
                     AND e.d BETWEEN g.c0 AND g.c1) AS back
      FROM g JOIN reg ON reg.game_code = g.game_code AND reg.rd BETWEEN g.p0 AND g.p1),
m AS (SELECT g.game_code, g.n, count(c.id) AS cohort, count(CASE WHEN c.back THEN 1 END) AS retained
      FROM g LEFT JOIN c ON c.game_code = g.game_code AND c.n = g.n GROUP BY 1, 2)
SELECT game_code, DATE '2025-12-14' AS report_date, CAST(n AS INTEGER) AS n_days, cohort, retained,
       CASE WHEN cohort = 0 THEN 0.0 ELSE 100.0 * retained / cohort END AS rate
FROM m
"""

REACTIVATION_SQL = """
WITH e AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> ''),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, sum(CAST(gross_amt AS DECIMAL(20,4))) AS gross
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '') GROUP BY 1, 2, 3),
c AS (SELECT e.* FROM e WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.game_code = e.game_code AND x.id = e.id
                                        AND x.d BETWEEN e.d - 30 AND e.d - 1)),
dau AS (SELECT game_code, d, count(*) AS n FROM e GROUP BY 1, 2),
m AS (SELECT c.game_code, c.d, count(*) AS nru,
             CAST(coalesce(sum((SELECT sum(gross) FROM p WHERE p.game_code = c.game_code AND p.id = c.id AND p.d = c.d)), 0) AS DECIMAL(20,4)) AS gross,
             count(CASE WHEN EXISTS (SELECT 1 FROM e x WHERE x.game_code = c.game_code AND x.id = c.id AND x.d = c.d + 1) THEN 1 END) AS r2,
             count(CASE WHEN EXISTS (SELECT 1 FROM e x WHERE x.game_code = c.game_code AND x.id = c.id AND x.d = c.d + 6) THEN 1 END) AS r7,
             count(CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.game_code = c.game_code AND p.id = c.id AND p.d = c.d) THEN 1 END) AS c1,
             count(CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.game_code = c.game_code AND p.id = c.id AND p.d BETWEEN c.d AND c.d + 2) THEN 1 END) AS c3
      FROM c GROUP BY 1, 2)
SELECT dau.game_code, dau.d AS cohort_day, coalesce(m.nru, 0) AS nru,
       100.0 * coalesce(m.nru, 0) / dau.n AS share,
       coalesce(m.gross, CAST(0 AS DECIMAL(20,4))) AS gross,
       CASE WHEN coalesce(m.nru, 0) = 0 THEN 0.0 ELSE 100.0 * m.r2 / m.nru END AS rr2,
       CASE WHEN coalesce(m.nru, 0) = 0 THEN 0.0 ELSE 100.0 * m.r7 / m.nru END AS rr7,
       CASE WHEN coalesce(m.nru, 0) = 0 THEN 0.0 ELSE 100.0 * m.c1 / m.nru END AS cr1,
       CASE WHEN coalesce(m.nru, 0) = 0 THEN 0.0 ELSE 100.0 * m.c3 / m.nru END AS cr3
FROM dau LEFT JOIN m ON m.game_code = dau.game_code AND m.d = dau.d
"""

MONTHLY_BUYERS_SQL = """
WITH p AS (SELECT DISTINCT game_code, id, CAST(date_trunc('month', log_date) AS DATE) AS month
           FROM payment_log WHERE id <> ''),
f AS (SELECT game_code, id, min(month) AS fm FROM p GROUP BY 1, 2)
SELECT p.game_code, p.month, count(*) AS buyers, count(CASE WHEN p.month = f.fm THEN 1 END) AS first_time,
       count(*) - count(CASE WHEN p.month = f.fm THEN 1 END) AS returning
FROM p JOIN f USING (game_code, id) GROUP BY 1, 2
"""

NEW_USER_RETENTION_CURVE_SQL = """
WITH e AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> ''),
r AS (SELECT game_code, id, min(d) AS rd FROM e GROUP BY 1, 2),
c AS (SELECT game_code, rd, count(*) AS cohort FROM r GROUP BY 1, 2),
last AS (SELECT max(CAST(log_date AS DATE)) AS ld FROM activity_log),
s AS (SELECT c.*, k FROM c, range(1, 31) t(k), last WHERE c.rd + CAST(k AS INTEGER) <= last.ld),
b AS (SELECT r.game_code, r.rd, CAST(e.d - r.rd AS BIGINT) AS k, count(*) AS retained
      FROM r JOIN e USING (game_code, id) WHERE e.d - r.rd BETWEEN 1 AND 30 GROUP BY 1, 2, 3)
SELECT s.game_code, s.rd AS reg_day, CAST(s.k AS INTEGER) AS k, s.cohort, coalesce(b.retained, 0) AS retained,
       100.0 * coalesce(b.retained, 0) / s.cohort AS rate
FROM s LEFT JOIN b ON b.game_code = s.game_code AND b.rd = s.rd AND b.k = s.k
"""

COHORT_REVENUE_CURVE_SQL = """
WITH r AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS rd FROM activity_log WHERE id <> '' GROUP BY 1, 2),
c AS (SELECT game_code, rd, count(*) AS cohort FROM r GROUP BY 1, 2),
last AS (SELECT max(CAST(log_date AS DATE)) AS ld FROM activity_log),
s AS (SELECT c.*, k FROM c, range(0, 31) t(k), last WHERE c.rd + CAST(k AS INTEGER) <= last.ld),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
v AS (SELECT s.game_code, s.rd, s.k, s.cohort,
             (SELECT coalesce(sum(p.net), 0) FROM p JOIN r USING (game_code, id)
               WHERE r.game_code = s.game_code AND r.rd = s.rd AND p.d BETWEEN s.rd AND s.rd + CAST(s.k AS INTEGER)) AS revenue
      FROM s)
SELECT game_code, rd AS reg_day, CAST(k AS INTEGER) AS k, cohort, CAST(revenue AS DECIMAL(20,4)) AS revenue,
       CAST(revenue AS DOUBLE) / cohort AS per_account
FROM v
"""

CHANNEL_PAYBACK_SQL = """
WITH a AS (SELECT game_code, id, CAST(log_date AS DATE) AS day, channel,
                  row_number() OVER (PARTITION BY game_code, id ORDER BY CAST(log_date AS DATE), os DESC NULLS LAST,
                                     log_date, channel DESC NULLS LAST) AS n FROM activity_log WHERE id <> ''),
r AS (SELECT game_code, id, day AS rd, CAST(date_trunc('month', day) AS DATE) AS reg_month, coalesce(nullif(channel, ''), 'other') AS channel FROM a WHERE n = 1),
c AS (SELECT game_code, channel, reg_month, count(*) AS cohort FROM r GROUP BY ALL),
l AS (SELECT max(CAST(log_date AS DATE)) AS ld FROM activity_log),
s AS (SELECT c.*, k FROM c, range(0, 100) t(k), l WHERE last_day(reg_month) + CAST(k AS INTEGER) <= ld),
p AS (SELECT r.*, date_diff('day', rd, CAST(log_date AS DATE)) AS pk, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '') JOIN r USING (game_code, id) WHERE CAST(log_date AS DATE) >= rd)
SELECT s.game_code, s.channel, s.reg_month, CAST(s.k AS INTEGER) AS k, s.cohort, count(DISTINCT p.id) AS payers,
       CAST(coalesce(sum(p.net), 0) AS DECIMAL(20,4)) AS revenue, CAST(coalesce(sum(p.net), 0) AS DOUBLE) / s.cohort AS per_account
FROM s LEFT JOIN p ON p.game_code = s.game_code AND p.channel = s.channel AND p.reg_month = s.reg_month AND p.pk <= s.k
GROUP BY s.game_code, s.channel, s.reg_month, s.k, s.cohort
"""

DAYS_TO_FIRST_CHARGE_SQL = """
WITH r AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS rd FROM activity_log WHERE id <> '' GROUP BY 1, 2),
f AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS fd FROM payment_log WHERE id <> '' GROUP BY 1, 2)
SELECT game_code, CAST(f.fd - r.rd AS INTEGER) AS days, count(*) AS accounts
FROM r JOIN f USING (game_code, id) GROUP BY 1, 2
"""
