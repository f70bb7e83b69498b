"""Intraday KPIs of one day: per hour, running totals, day-to-date values and revenue curves.

"New" and "first" are judged against the whole history before the day, taken
from one grouped ``min`` per account (the account ledger). Per-hour values and
the day total come out of one ``rollup`` so both read the same rows; running
distinct counts use each account's first hour and a running sum over a 24-row
hour spine, never 24 separate queries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import blank_to, floor_to_bucket, nonempty
from playpulse.functions.money import MONEY, money_sum
from playpulse.functions.periods import as_date, time_before_day_end, time_between_days, ts_literal
from playpulse.sources import tables

DEFAULT_DAY = "2025-11-15"


def _first_times(df: DataFrame, day) -> DataFrame:
    """Earliest time per account over the history up to the end of ``day``."""
    return (
        df.where(time_before_day_end("log_date", day) & nonempty("id"))
        .groupBy("game_code", "id")
        .agg(F.min("log_date").alias("first_time"))
    )


def hourly_days(activity: DataFrame | None, payment: DataFrame, days, first_activity: DataFrame | None = None,
                first_payment: DataFrame | None = None) -> DataFrame:
    """Per hour and per whole day, for each listed day: net revenue, new accounts, first payers and their revenue.

    First activity and payment times come from the histories, or from stored
    first-seen ledgers (game_code, id, first_time) when given; with both
    ledgers only the listed days of payments are read.
    """
    ds = sorted({as_date(x) for x in days})
    last = ds[-1]
    on_days = F.to_date("log_date").isin(*ds)
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", ds[0], last), keep=[]).where(on_days)
    first_pay = _first_times(payment, last) if first_payment is None else first_payment
    first_act = _first_times(activity, last) if first_activity is None else first_activity
    new_acc = first_act.where(F.to_date("first_time").isin(*ds))
    zero = F.lit(0).cast(MONEY)
    pay_events = pays.join(first_pay, ["game_code", "id"], "left").select(
        "game_code", F.col("day").alias("report_date"), F.hour("log_date").alias("hour"), F.col("net").alias("net_revenue"),
        F.lit(0).alias("new_accounts"), F.lit(0).alias("first_payers"),
        F.when(F.to_date("first_time") == F.col("day"), F.col("net")).otherwise(zero).alias("first_revenue"),
    )
    acc_events = new_acc.select(
        "game_code", F.to_date("first_time").alias("report_date"), F.hour("first_time").alias("hour"),
        zero.alias("net_revenue"), F.lit(1).alias("new_accounts"), F.lit(0).alias("first_payers"), zero.alias("first_revenue"),
    )
    fp_events = first_pay.where(F.to_date("first_time").isin(*ds)).select(
        "game_code", F.to_date("first_time").alias("report_date"), F.hour("first_time").alias("hour"),
        zero.alias("net_revenue"), F.lit(0).alias("new_accounts"), F.lit(1).alias("first_payers"), zero.alias("first_revenue"),
    )
    events = pay_events.unionByName(acc_events).unionByName(fp_events)
    rolled = events.rollup("game_code", "report_date", "hour").agg(
        money_sum("net_revenue").alias("net_revenue"),
        F.sum("new_accounts").cast("long").alias("new_accounts"),
        F.sum("first_payers").cast("long").alias("first_payers"),
        money_sum("first_revenue").alias("first_revenue"),
        F.grouping("report_date").alias("_d"), F.grouping("hour").alias("_h"),
    ).where(F.col("_d") == 0)
    nonzero = (F.col("net_revenue") != 0) | (F.col("new_accounts") != 0) | (F.col("first_payers") != 0) | (
        F.col("first_revenue") != 0
    )
    return rolled.where((F.col("_h") == 1) | nonzero).select(
        "game_code", "report_date", F.col("hour").cast("int").alias("hour"),
        "net_revenue", "new_accounts", "first_payers", "first_revenue",
    )


def hourly_table(activity: DataFrame, payment: DataFrame, day) -> DataFrame:
    """Per hour and for the whole day: net revenue, new accounts, first-time payers and their revenue."""
    return hourly_days(activity, payment, [day])


def hourly_kpis(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Per-hour and whole-day revenue, new accounts, first-time payers and their revenue."""
    return hourly_table(tables.activity(spark, root), tables.payments(spark, root), day)


def cumulative_users(activity: DataFrame, payment: DataFrame, day) -> DataFrame:
    """Distinct active and paying accounts from midnight to the end of each hour."""
    d = as_date(day)

    def first_hours(df, kind):
        rows = df.where(time_between_days("log_date", d, d) & nonempty("id"))
        return rows.groupBy("game_code", "id").agg(F.min(F.hour("log_date")).alias("h")).select(
            F.lit(kind).alias("kind"), "game_code", "h"
        )

    firsts = first_hours(activity, "active").unionByName(first_hours(payment, "paying"))
    per_hour = firsts.groupBy("kind", "game_code", "h").agg(F.count("*").alias("n"))
    spine = per_hour.groupBy("kind", "game_code").agg(F.min("h").alias("f")).select(
        "kind", "game_code", F.explode(F.sequence(F.col("f"), F.lit(23))).alias("h")
    )
    w = Window.partitionBy("kind", "game_code").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return spine.join(per_hour, ["kind", "game_code", "h"], "left").select(
        "kind", "game_code", F.lit(d).alias("report_date"), F.col("h").cast("int").alias("hour"),
        F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("users"),
    )


def hourly_cumulative_users(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Running distinct active and paying accounts through the hours of a day."""
    return cumulative_users(tables.activity(spark, root), tables.payments(spark, root), day)


def day_to_date_table(activity: DataFrame, payment: DataFrame, as_of) -> DataFrame:
    """Day-to-date values at a cut-off time; 'new' is judged against days before D."""
    cut = dt.datetime.fromisoformat(str(as_of))
    d = cut.date()
    in_range = (F.col("log_date") >= ts_literal(d)) & (F.col("log_date") < ts_literal(cut))
    act = activity.where(in_range & nonempty("id")).select("game_code", "id").distinct()
    before_act = activity.where((F.col("log_date") < ts_literal(d)) & nonempty("id")).select("game_code", "id").distinct()
    pays = tables.payment_rows(payment, "id", in_range, keep=[])
    before_pay = payment.where((F.col("log_date") < ts_literal(d)) & nonempty("id")).select("game_code", "id").distinct()
    act_m = act.join(before_act.withColumn("old", F.lit(1)), ["game_code", "id"], "left").groupBy("game_code").agg(
        F.count("*").alias("active"), F.count_if(F.col("old").isNull()).alias("new_accounts")
    )
    per_payer = pays.groupBy("game_code", "id").agg(F.sum("net").alias("net")).join(
        before_pay.withColumn("old", F.lit(1)), ["game_code", "id"], "left"
    )
    pay_m = per_payer.groupBy("game_code").agg(
        money_sum("net").alias("net_revenue"), F.count("*").alias("payers"),
        F.count_if(F.col("old").isNull()).alias("first_payers"),
        money_sum(F.when(F.col("old").isNull(), F.col("net"))).alias("first_revenue"),
    )
    both = act_m.join(pay_m, ["game_code"], "full")
    zero = F.lit(0).cast(MONEY)
    return both.select(
        "game_code", ts_literal(cut).alias("as_of"), F.coalesce("net_revenue", zero).alias("net_revenue"),
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("payers", F.lit(0)).alias("payers"),
        F.coalesce("new_accounts", F.lit(0)).alias("new_accounts"), F.coalesce("first_payers", F.lit(0)).alias("first_payers"),
        F.coalesce("first_revenue", zero).alias("first_revenue"),
    )


def day_to_date(spark: SparkSession, root: str, as_of="2025-11-15 18:30:00") -> DataFrame:
    """Latest intraday values at a cut-off time."""
    return day_to_date_table(tables.activity(spark, root), tables.payments(spark, root), as_of)


def revenue_buckets(payment: DataFrame, day, minutes: int = 60) -> DataFrame:
    """Gross revenue per fixed-width bucket of the day, zero-filled for every paying title."""
    if 1440 % minutes:
        raise ValueError("minutes must divide 1440")
    d = as_date(day)
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", d, d), keep=[])
    sums = pays.groupBy("game_code", floor_to_bucket("log_date", minutes).alias("bucket_start")).agg(
        F.sum("gross").alias("gross")
    )
    titles = payment.where(nonempty("id")).select("game_code").distinct()
    starts = [ts_literal(dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=m)) for m in range(0, 1440, minutes)]
    spine = titles.select("game_code", F.explode(F.array(*starts)).alias("bucket_start"))
    return spine.join(sums, ["game_code", "bucket_start"], "left").select(
        "game_code", "bucket_start", F.coalesce("gross", F.lit(0)).cast(MONEY).alias("gross")
    )


def revenue_curve(spark: SparkSession, root: str, day=DEFAULT_DAY, minutes: int = 60) -> DataFrame:
    """Gross revenue per bucket of the day, zero-filled."""
    return revenue_buckets(tables.payments(spark, root), day, minutes)


# ---------------------------------------------------------------- by server


def server_hours(activity: DataFrame, payment: DataFrame, day, as_of=None, known_accounts: DataFrame | None = None,
                 known_payers: DataFrame | None = None) -> DataFrame:
    """Hourly revenue, newcomers and first-time payers per server, with active and paying accounts so far.

    ``as_of`` leaves out rows at or after a time of the day, for a refresh within
    it. Accounts and payers known before the day come from the histories, or from
    ``known_accounts`` and ``known_payers`` (game_code, id), such as a first-seen
    ledger; then only the day itself is read.
    """
    d = as_date(day)
    on_day = time_between_days("log_date", d, d)
    if as_of is not None:
        on_day = on_day & (F.col("log_date") < ts_literal(str(as_of)))
    server = blank_to("sid").alias("server")
    account = ["game_code", "id"]

    def known(df: DataFrame, ledger: DataFrame | None) -> DataFrame:
        rows = df.where((F.col("log_date") < ts_literal(d)) & nonempty("id")) if ledger is None else ledger
        return rows.select(*account).distinct()

    def newcomers(df: DataFrame, before: DataFrame) -> DataFrame:
        """The earliest row of the day of each account not known before it."""
        first = df.where(on_day & nonempty("id")).groupBy(*account).agg(F.min(F.struct("log_date", server)).alias("f"))
        return first.join(before, account, "left_anti").select(*account, "f.server", F.hour("f.log_date").alias("hour"))

    def arrivals(cells: DataFrame, name: str) -> DataFrame:
        """Accounts by the hour in which a server first sees them that day."""
        return cells.groupBy(*account, "server").agg(F.min("hour").alias("hour")).select(
            "game_code", "server", "hour", F.lit(1).alias(name))

    acts = activity.where(on_day & nonempty("id")).select(*account, server, F.hour("log_date").alias("hour"))
    pays = tables.payment_rows(payment, "id", on_day, keep=["sid"]).groupBy(*account, server, F.hour("log_date").alias("hour")).agg(
        F.sum("net").alias("net_revenue"))
    first_payers = newcomers(payment, known(payment, known_payers))
    revenue = pays.join(first_payers.select(*account, F.lit(1).alias("first")), account, "left").select(
        "game_code", "server", "hour", "net_revenue", F.when(F.col("first") == 1, F.col("net_revenue")).alias("first_revenue"))
    parts = [
        revenue, arrivals(acts, "active"), arrivals(pays, "paying"),
        newcomers(activity, known(activity, known_accounts)).select("game_code", "server", "hour", F.lit(1).alias("new_accounts")),
        first_payers.select("game_code", "server", "hour", F.lit(1).alias("first_payers")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ["new_accounts", "first_payers", "active", "paying"]
    by_hour = rows.groupBy("game_code", "server", "hour").agg(
        money_sum("net_revenue").alias("net_revenue"), money_sum("first_revenue").alias("first_revenue"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    # Each hour with rows also stands for the quiet hours up to the next one.
    by_server = Window.partitionBy("game_code", "server").orderBy("hour")
    running = by_server.rowsBetween(Window.unboundedPreceding, 0)
    last_hour = F.coalesce(F.lead("hour").over(by_server) - 1, F.lit(23))
    filled = by_hour.select("*", F.sum("active").over(running).alias("active_so_far"), F.sum("paying").over(running).alias("paying_so_far"),
                            last_hour.alias("until")).withColumn("h", F.explode(F.sequence("hour", "until")))
    own = lambda c, zero: F.when(F.col("h") == F.col("hour"), F.col(c)).otherwise(zero).alias(c)
    none = F.lit(0).cast(MONEY)
    return filled.select(
        "game_code", F.lit(d).alias("report_date"), "server", F.col("h").cast("int").alias("hour"), own("net_revenue", none),
        own("new_accounts", F.lit(0)), own("first_payers", F.lit(0)), own("first_revenue", none), "active_so_far", "paying_so_far")


# ---------------------------------------------------------------- DuckDB check statements (day 2025-11-15)

HOURLY_KPIS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_log WHERE id <> ''),
fp AS (SELECT game_code, id, min(log_date) AS ft FROM payment_log WHERE id <> '' GROUP BY 1, 2),
fa AS (SELECT game_code, id, min(log_date) AS ft FROM activity_log WHERE id <> '' GROUP BY 1, 2),
e AS (
  SELECT p.game_code, hour(p.log_date) AS h, CAST(coalesce(p.net_amt, 0) AS DECIMAL(20,4)) AS net, 0 AS na, 0 AS fpn,
         CASE WHEN CAST(fp.ft AS DATE) = DATE '2025-11-15' THEN CAST(coalesce(p.net_amt, 0) AS DECIMAL(20,4)) ELSE 0 END AS fr
  FROM p JOIN fp USING (game_code, id) WHERE CAST(p.log_date AS DATE) = DATE '2025-11-15'
  UNION ALL SELECT game_code, hour(ft), 0, 1, 0, 0 FROM fa WHERE CAST(ft AS DATE) = DATE '2025-11-15'
  UNION ALL SELECT game_code, hour(ft), 0, 0, 1, 0 FROM fp WHERE CAST(ft AS DATE) = DATE '2025-11-15'),
r AS (SELECT game_code, h, CAST(sum(net) AS DECIMAL(20,4)) AS net_revenue, CAST(sum(na) AS BIGINT) AS new_accounts,
             CAST(sum(fpn) AS BIGINT) AS first_payers, CAST(sum(fr) AS DECIMAL(20,4)) AS first_revenue
      FROM e GROUP BY GROUPING SETS ((game_code, h), (game_code)))
SELECT game_code, DATE '2025-11-15' AS report_date, CAST(h AS INTEGER) AS hour, net_revenue, new_accounts, first_payers,
       first_revenue
FROM r WHERE h IS NULL OR net_revenue <> 0 OR new_accounts <> 0 OR first_payers <> 0 OR first_revenue <> 0
"""

HOURLY_CUMULATIVE_USERS_SQL = """
WITH r AS (SELECT 'active' AS kind, game_code, id, log_date FROM activity_log WHERE id <> ''
           UNION ALL SELECT 'paying', game_code, id, log_date FROM payment_log WHERE id <> ''),
d AS (SELECT * FROM r WHERE CAST(log_date AS DATE) = DATE '2025-11-15'),
f AS (SELECT kind, game_code, min(hour(log_date)) AS f FROM d GROUP BY 1, 2),
s AS (SELECT f.kind, f.game_code, h FROM f, range(0, 24) t(h) WHERE h >= f.f)
SELECT s.kind, s.game_code, DATE '2025-11-15' AS report_date, CAST(s.h AS INTEGER) AS hour,
       (SELECT count(DISTINCT id) FROM d WHERE d.kind = s.kind AND d.game_code = s.game_code AND hour(d.log_date) <= s.h) AS users
FROM s
"""

DAY_TO_DATE_SQL = """
WITH a AS (SELECT DISTINCT game_code, id FROM activity_log WHERE id <> ''
           AND log_date >= TIMESTAMP '2025-11-15 00:00:00' AND log_date < TIMESTAMP '2025-11-15 18:30:00'),
p AS (SELECT DISTINCT * FROM payment_log WHERE id <> ''
      AND log_date >= TIMESTAMP '2025-11-15 00:00:00' AND log_date < TIMESTAMP '2025-11-15 18:30:00'),
oa AS (SELECT DISTINCT game_code, id FROM activity_log WHERE id <> '' AND log_date < TIMESTAMP '2025-11-15 00:00:00'),
op AS (SELECT DISTINCT game_code, id FROM payment_log WHERE id <> '' AND log_date < TIMESTAMP '2025-11-15 00:00:00'),
am AS (SELECT a.game_code, count(*) AS active, count(*) FILTER (WHERE oa.id IS NULL) AS new_accounts
       FROM a LEFT JOIN oa USING (game_code, id) GROUP BY 1),
pp AS (SELECT game_code, id, sum(CAST(coalesce(net_amt, 0) AS DECIMAL(20,4))) AS net FROM p GROUP BY 1, 2),
pm AS (SELECT pp.game_code, sum(net) AS net_revenue, count(*) AS payers, count(*) FILTER (WHERE op.id IS NULL) AS first_payers,
              coalesce(sum(net) FILTER (WHERE op.id IS NULL), 0) AS first_revenue
       FROM pp LEFT JOIN op USING (game_code, id) GROUP BY 1)
SELECT coalesce(am.game_code, pm.game_code) AS game_code, TIMESTAMP '2025-11-15 18:30:00' AS as_of,
       CAST(coalesce(net_revenue, 0) AS DECIMAL(20,4)) AS net_revenue, coalesce(active, 0) AS active,
       coalesce(payers, 0) AS payers, coalesce(new_accounts, 0) AS new_accounts, coalesce(first_payers, 0) AS first_payers,
       CAST(coalesce(first_revenue, 0) AS DECIMAL(20,4)) AS first_revenue
FROM am FULL JOIN pm ON am.game_code = pm.game_code
"""

REVENUE_CURVE_SQL = """
WITH t AS (SELECT DISTINCT game_code FROM payment_log WHERE id <> ''),
b AS (SELECT TIMESTAMP '2025-11-15 00:00:00' + INTERVAL 1 HOUR * h AS bucket_start FROM range(0, 24) r(h)),
p AS (SELECT game_code, date_trunc('hour', log_date) AS bucket_start, sum(CAST(gross_amt AS DECIMAL(20,4))) AS g
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '') WHERE CAST(log_date AS DATE) = DATE '2025-11-15' GROUP BY 1, 2)
SELECT t.game_code, b.bucket_start, CAST(coalesce(p.g, 0) AS DECIMAL(20,4)) AS gross
FROM t CROSS JOIN b LEFT JOIN p ON p.game_code = t.game_code AND p.bucket_start = b.bucket_start
"""
