"""Windowed volume KPIs: actives, new users, roles, revenue, concurrency, playing time.

Each KPI has a DataFrame-level operator (``count_*``) that takes canonical
tables and a job (named after the KPI) that loads a dataset folder, runs the
operator for one report date and a list of timing codes and returns one row per
title and timing.

Plan shape: the union of all windows becomes a literal time range on the scan
(pushed into Parquet); rows are tagged with every window holding their day by
exploding a literal array (no join); distinct counts aggregate on
(title, timing, entity), which Spark splits into a map-side partial distinct and
a final count, so neither a busy title nor a long window concentrates rows in
one task. Registration and first-charge days are one grouped ``min`` per entity
over the history up to D.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import money_sum, pct, ratio
from playpulse.functions.periods import DEFAULT_TIMINGS, as_date, time_before_day_end, time_between_days, union_bounds
from playpulse.functions.clean import floor_minutes
from playpulse.operators.dedup import distinct_rows
from playpulse.operators.windows import fill_grid, tag_windows, title_grid
from playpulse.sources import tables

DEFAULT_DATE = "2025-12-14"


def first_days(df: DataFrame, keys: Sequence[str], until=None, name: str = "first_day") -> DataFrame:
    """Earliest event day per key (e.g. registration day per account).

    Rows with a null or empty key part never count. With ``until``, only the
    history up to that day is read: an entity whose first day is on or before
    it gets the same answer as from the whole table.
    """
    rows = df
    if until is not None:
        rows = rows.where(time_before_day_end("log_date", until))
    for k in keys:
        rows = rows.where(nonempty(k))
    return rows.groupBy("game_code", *keys).agg(F.min(F.to_date("log_date")).alias(name))


def window_rows(df: DataFrame, report_date, timings, entity: str = "id") -> DataFrame:
    """Rows of the union of the windows that name an entity, with their day."""
    first, last = union_bounds(report_date, timings)
    return df.where(time_between_days("log_date", first, last) & nonempty(entity)).withColumn(
        "day", F.to_date("log_date")
    )


# ---------------------------------------------------------------- operators


def count_active(activity: DataFrame, report_date, timings=DEFAULT_TIMINGS, entity: str = "id") -> DataFrame:
    rows = window_rows(activity, report_date, timings, entity).select("game_code", entity, "day")
    tagged = tag_windows(rows, "day", report_date, timings)
    return tagged.groupBy("game_code", "timing").agg(F.count_distinct(entity).alias("active"))


def ledger_or_history(events: DataFrame, keys: Sequence[str], until, ledger: DataFrame | None = None) -> DataFrame:
    """First day per key: from a stored first-seen ledger when one is given, else from the event history.

    A ledger (columns game_code, the keys and first_day, e.g. written by the
    daily first-seen update) turns a history scan into a read of one small
    table, so a daily run costs its windows only.
    """
    if ledger is None:
        return first_days(events, keys, until=until)
    return ledger.select("game_code", *keys, "first_day").where(F.col("first_day") <= F.lit(as_date(until)))


def count_new(activity: DataFrame, report_date, timings=DEFAULT_TIMINGS, entity: str = "id",
              registrations: DataFrame | None = None) -> DataFrame:
    first, last = union_bounds(report_date, timings)
    reg = ledger_or_history(activity, [entity], last, registrations).where(F.col("first_day") >= F.lit(first))
    tagged = tag_windows(reg, "first_day", report_date, timings)
    return tagged.groupBy("game_code", "timing").agg(F.count("*").alias("new_users"))


def count_new_roles(activity: DataFrame, report_date, timings=DEFAULT_TIMINGS) -> DataFrame:
    first, last = union_bounds(report_date, timings)
    roles = first_days(activity, ["id", "sid", "rid"], until=last).where(F.col("first_day") >= F.lit(first))
    tagged = tag_windows(roles, "first_day", report_date, timings)
    return tagged.groupBy("game_code", "timing").agg(
        F.count_distinct("id").alias("role_accounts"),
        F.count_distinct("sid", "rid").alias("new_roles"),
    )


def count_new_server_users(activity: DataFrame, report_date, timings=DEFAULT_TIMINGS) -> DataFrame:
    first, last = union_bounds(report_date, timings)
    firsts = first_days(activity, ["id", "sid"], until=last).where(F.col("first_day") >= F.lit(first))
    tagged = tag_windows(firsts, "first_day", report_date, timings)
    return tagged.groupBy("game_code", "sid", "timing").agg(F.count("*").alias("new_server_users"))


def count_revenue(payment: DataFrame, report_date, timings=DEFAULT_TIMINGS, entity: str = "id") -> DataFrame:
    first, last = union_bounds(report_date, timings)
    pays = tables.payment_rows(payment, entity, time_between_days("log_date", first, last), keep=[])
    tagged = tag_windows(pays.select("game_code", entity, "day", "net", "gross"), "day", report_date, timings)
    return tagged.groupBy("game_code", "timing").agg(
        F.count_distinct(entity).alias("payers"),
        money_sum("net").alias("net_revenue"),
        money_sum("gross").alias("gross_revenue"),
    )


def _window_spend(payment: DataFrame, report_date, timings, entity: str = "id") -> DataFrame:
    """Per (title, entity, timing): net and gross paid inside the window."""
    first, last = union_bounds(report_date, timings)
    pays = tables.payment_rows(payment, entity, time_between_days("log_date", first, last), keep=[])
    tagged = tag_windows(pays.select("game_code", entity, "day", "net", "gross"), "day", report_date, timings)
    return tagged.groupBy("game_code", entity, "timing", "w_start", "w_end").agg(
        F.sum("net").alias("net"), F.sum("gross").alias("gross")
    )


def count_first_charge_revenue(payment: DataFrame, report_date, timings=DEFAULT_TIMINGS,
                               first_payments: DataFrame | None = None) -> DataFrame:
    first, last = union_bounds(report_date, timings)
    firsts = ledger_or_history(payment, ["id"], last, first_payments).where(F.col("first_day") >= F.lit(first))
    spend = _window_spend(payment, report_date, timings)
    joined = spend.join(firsts, ["game_code", "id"]).where(F.col("first_day").between(F.col("w_start"), F.col("w_end")))
    return joined.groupBy("game_code", "timing").agg(
        F.count("*").alias("first_payers"),
        money_sum("net").alias("net_revenue"),
        money_sum("gross").alias("gross_revenue"),
    )


def count_new_user_revenue(activity: DataFrame, payment: DataFrame, report_date, timings=DEFAULT_TIMINGS,
                           registrations: DataFrame | None = None) -> DataFrame:
    first, last = union_bounds(report_date, timings)
    reg = ledger_or_history(activity, ["id"], last, registrations).where(F.col("first_day") >= F.lit(first))
    spend = _window_spend(payment, report_date, timings)
    joined = spend.join(reg, ["game_code", "id"]).where(F.col("first_day").between(F.col("w_start"), F.col("w_end")))
    return joined.groupBy("game_code", "timing").agg(
        F.count("*").alias("new_payers"),
        money_sum("net").alias("net_revenue"),
        money_sum("gross").alias("gross_revenue"),
    )


def ccu_buckets(ccu: DataFrame) -> DataFrame:
    """Title concurrency per 5-minute bucket.

    Subtotal rows (server 'all') and null counts drop; two samples of one
    server in one bucket keep the greater; the title total sums servers.
    """
    samples = ccu.where((F.col("sid") != F.lit("all")) & F.col("ccu").isNotNull()).withColumn(
        "bucket", floor_minutes("log_date", 5)
    )
    per_server = samples.groupBy("game_code", "sid", "os", "bucket").agg(F.max("ccu").alias("ccu"))
    return per_server.groupBy("game_code", "bucket").agg(F.sum("ccu").alias("total_ccu"))


def count_concurrency(ccu: DataFrame, report_date, timings=DEFAULT_TIMINGS) -> DataFrame:
    first, last = union_bounds(report_date, timings)
    scoped = ccu.where(time_between_days("log_date", first, last))
    buckets = ccu_buckets(scoped).withColumn("day", F.to_date("bucket"))
    tagged = tag_windows(buckets, "day", report_date, timings)
    return tagged.groupBy("game_code", "timing").agg(
        F.avg("total_ccu").cast("double").alias("acu"), F.max("total_ccu").cast("long").alias("pcu")
    )


def count_online_time(activity: DataFrame, report_date, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Seconds played per title and window: online_time of logout rows, exact repeats once."""
    rows = window_rows(activity, report_date, timings).drop("day")
    logouts = distinct_rows(rows.where(F.col("action") == F.lit("logout")), ["game_code", "log_date", "online_time"])
    tagged = tag_windows(logouts.withColumn("day", F.to_date("log_date")), "day", report_date, timings)
    return tagged.groupBy("game_code", "timing").agg(
        F.sum(F.coalesce(F.col("online_time"), F.lit(0))).cast("long").alias("total_online_time"))


def count_playing_time(activity: DataFrame, report_date, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Seconds played (logout rows, exact repeats once) and distinct actives per title and window.

    Only logout rows can inflate the sum, so only they are de-duplicated, and
    only their title, time and seconds travel with the row digest.
    """
    total = count_online_time(activity, report_date, timings)
    both = count_active(activity, report_date, timings).join(total, ["game_code", "timing"], "full")
    return both.select(
        "game_code", "timing", F.coalesce("total_online_time", F.lit(0)).cast("long").alias("total_online_time"),
        F.coalesce("active", F.lit(0)).alias("active"),
    )


# ---------------------------------------------------------------- jobs


def _grid(df: DataFrame, report_date, timings) -> DataFrame:
    return title_grid(tables.titles(df), report_date, timings)


_KEYS = ["game_code", "timing"]


def active_users(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Distinct active accounts per title and window (DAU, WAU, MAU)."""
    act = tables.activity(spark, root)
    out = fill_grid(_grid(act, report_date, timings), count_active(act, report_date, timings), _KEYS, {"active": 0})
    return out.select("game_code", "report_date", "timing", "active")


def new_users(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Accounts whose first activity day falls in the window."""
    act = tables.activity(spark, root)
    out = fill_grid(_grid(act, report_date, timings), count_new(act, report_date, timings), _KEYS, {"new_users": 0})
    return out.select("game_code", "report_date", "timing", "new_users")


def new_role_count(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Accounts that created a role, and distinct new (server, role) pairs, per window."""
    act = tables.activity(spark, root)
    out = fill_grid(
        _grid(act, report_date, timings),
        count_new_roles(act, report_date, timings),
        _KEYS,
        {"role_accounts": 0, "new_roles": 0},
    )
    return out.select("game_code", "report_date", "timing", "role_accounts", "new_roles")


def new_server_users(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Per server, accounts seen there for the first time inside the window."""
    act = tables.activity(spark, root)
    out = count_new_server_users(act, report_date, timings)
    return out.select(
        "game_code", "sid", F.lit(as_date(report_date)).alias("report_date"), "timing", "new_server_users"
    )


def revenue(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Paying accounts, net and gross revenue per window."""
    pay = tables.payments(spark, root)
    out = fill_grid(
        _grid(pay, report_date, timings),
        count_revenue(pay, report_date, timings),
        _KEYS,
        {"payers": 0, "net_revenue": 0, "gross_revenue": 0},
    )
    return out.select("game_code", "report_date", "timing", "payers", "net_revenue", "gross_revenue")


def first_charge_revenue(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """First-time payers of the window and all they paid inside it."""
    pay = tables.payments(spark, root)
    out = fill_grid(
        _grid(pay, report_date, timings),
        count_first_charge_revenue(pay, report_date, timings),
        _KEYS,
        {"first_payers": 0, "net_revenue": 0, "gross_revenue": 0},
    )
    return out.select("game_code", "report_date", "timing", "first_payers", "net_revenue", "gross_revenue")


def new_user_revenue(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Payers and revenue of the window among accounts registered in it."""
    act = tables.activity(spark, root)
    pay = tables.payments(spark, root)
    out = fill_grid(
        _grid(pay, report_date, timings),
        count_new_user_revenue(act, pay, report_date, timings),
        _KEYS,
        {"new_payers": 0, "net_revenue": 0, "gross_revenue": 0},
    )
    return out.select("game_code", "report_date", "timing", "new_payers", "net_revenue", "gross_revenue")


def concurrency(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Average (ACU) and peak (PCU) concurrent users per window."""
    out = count_concurrency(tables.ccu(spark, root), report_date, timings)
    return out.select("game_code", F.lit(as_date(report_date)).alias("report_date"), "timing", "acu", "pcu")


def total_playing_time(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Seconds played (from logout rows) and their average per active account."""
    act = tables.activity(spark, root)
    out = fill_grid(
        _grid(act, report_date, timings),
        count_playing_time(act, report_date, timings),
        _KEYS,
        {"total_online_time": 0, "active": 0},
    )
    return out.select(
        "game_code", "report_date", "timing", "total_online_time", "active",
        ratio(F.col("total_online_time"), F.col("active")).alias("avg_online_time"),
    )


def monetization(activity: DataFrame, payment: DataFrame, report_date, timings=DEFAULT_TIMINGS) -> DataFrame:
    grid = title_grid(tables.titles(activity).unionByName(tables.titles(payment)).distinct(), report_date, timings)
    out = fill_grid(grid, count_active(activity, report_date, timings), _KEYS, {"active": 0})
    out = fill_grid(
        out, count_revenue(payment, report_date, timings).drop("gross_revenue"), _KEYS, {"payers": 0, "net_revenue": 0}
    )
    return out.select(
        "game_code", "report_date", "timing", "active", "payers", "net_revenue",
        pct(F.col("payers"), F.col("active")).alias("conversion"),
        ratio(F.col("net_revenue"), F.col("active")).alias("arpu"),
        ratio(F.col("net_revenue"), F.col("payers")).alias("arppu"),
    )


def monetization_ratios(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Conversion (payers per active, %), ARPU and ARPPU per window."""
    return monetization(tables.activity(spark, root), tables.payments(spark, root), report_date, timings)


def server_peaks(ccu: DataFrame) -> DataFrame:
    """Per server and day: peak concurrent users, the first 5-minute bucket reaching it, and the average."""
    samples = ccu.where((F.col("sid") != F.lit("all")) & F.col("ccu").isNotNull()).withColumn(
        "bucket", floor_minutes("log_date", 5)
    )
    per_os = samples.groupBy("game_code", "sid", "os", "bucket").agg(F.max("ccu").alias("ccu"))
    per_server = per_os.groupBy("game_code", "sid", "bucket").agg(F.sum("ccu").alias("total"))
    daily = per_server.groupBy("game_code", "sid", F.to_date("bucket").alias("day")).agg(
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("bucket").alias("at"))).alias("p"),
        F.avg("total").alias("avg_ccu"),
    )
    return daily.select("game_code", "sid", "day", (-F.col("p.neg")).cast("long").alias("peak_ccu"),
                        F.col("p.at").alias("peak_at"), F.col("avg_ccu").cast("double").alias("avg_ccu"))


def server_concurrency_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak and average concurrency of every server, with the time of the peak."""
    return server_peaks(tables.ccu(spark, root))


# ---------------------------------------------------------------- DuckDB check statements
# DuckDB statements over the tables registered as views under their own names,
# for the default report date 2025-12-14 and timings a1, a7, a30, ac7, ac30.

WINDOWS_SQL = """
  SELECT * FROM (VALUES
    ('a1',  DATE '2025-12-14', DATE '2025-12-14'),
    ('a7',  DATE '2025-12-08', DATE '2025-12-14'),
    ('a30', DATE '2025-11-15', DATE '2025-12-14'),
    ('ac7', CAST(date_trunc('week', DATE '2025-12-14') AS DATE), DATE '2025-12-14'),
    ('ac30', DATE '2025-12-01', DATE '2025-12-14')
  ) AS w(timing, w_start, w_end)
"""

GRID_SQL = f"""
  SELECT t.game_code, DATE '2025-12-14' AS report_date, w.timing, w.w_start, w.w_end
  FROM (SELECT DISTINCT game_code FROM {{table}}) t, ({WINDOWS_SQL}) w
"""

ACTIVE_USERS_SQL = f"""
WITH g AS ({GRID_SQL.format(table='activity_log')})
SELECT g.game_code, g.report_date, g.timing,
       (SELECT count(DISTINCT a.id) FROM activity_log a
         WHERE a.game_code = g.game_code AND a.id <> ''
           AND CAST(a.log_date AS DATE) BETWEEN g.w_start AND g.w_end) AS active
FROM g
"""

NEW_USERS_SQL = f"""
WITH g AS ({GRID_SQL.format(table='activity_log')}),
reg AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS d FROM activity_log
        WHERE id <> '' GROUP BY 1, 2)
SELECT g.game_code, g.report_date, g.timing,
       (SELECT count(*) FROM reg r WHERE r.game_code = g.game_code
          AND r.d BETWEEN g.w_start AND g.w_end) AS new_users
FROM g
"""

NEW_ROLE_COUNT_SQL = f"""
WITH g AS ({GRID_SQL.format(table='activity_log')}),
roles AS (SELECT game_code, id, sid, rid, min(CAST(log_date AS DATE)) AS d FROM activity_log
          WHERE id <> '' AND sid <> '' AND rid <> '' GROUP BY 1, 2, 3, 4)
SELECT g.game_code, g.report_date, g.timing,
       (SELECT count(DISTINCT r.id) FROM roles r WHERE r.game_code = g.game_code
          AND r.d BETWEEN g.w_start AND g.w_end) AS role_accounts,
       (SELECT count(DISTINCT (r.sid, r.rid)) FROM roles r WHERE r.game_code = g.game_code
          AND r.d BETWEEN g.w_start AND g.w_end) AS new_roles
FROM g
"""

NEW_SERVER_USERS_SQL = f"""
WITH f AS (SELECT game_code, id, sid, min(CAST(log_date AS DATE)) AS d FROM activity_log
           WHERE id <> '' AND sid <> '' GROUP BY 1, 2, 3),
w AS ({WINDOWS_SQL})
SELECT f.game_code, f.sid, DATE '2025-12-14' AS report_date, w.timing, count(*) AS new_server_users
FROM f JOIN w ON f.d BETWEEN w.w_start AND w.w_end
GROUP BY 1, 2, 3, 4
"""

_PAYMENTS_SQL = """
  SELECT DISTINCT * FROM payment_log WHERE id <> ''
"""

REVENUE_SQL = f"""
WITH g AS ({GRID_SQL.format(table='payment_log')}),
p AS ({_PAYMENTS_SQL})
SELECT g.game_code, g.report_date, g.timing,
       count(DISTINCT p.id) AS payers,
       CAST(coalesce(sum(CAST(coalesce(p.net_amt, 0) AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS net_revenue,
       CAST(coalesce(sum(CAST(p.gross_amt AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS gross_revenue
FROM g LEFT JOIN p ON p.game_code = g.game_code AND CAST(p.log_date AS DATE) BETWEEN g.w_start AND g.w_end
GROUP BY 1, 2, 3
"""

FIRST_CHARGE_REVENUE_SQL = f"""
WITH g AS ({GRID_SQL.format(table='payment_log')}),
p AS ({_PAYMENTS_SQL}),
f AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS d FROM p GROUP BY 1, 2)
SELECT g.game_code, g.report_date, g.timing,
       count(DISTINCT f.id) AS first_payers,
       CAST(coalesce(sum(CAST(coalesce(p.net_amt, 0) AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS net_revenue,
       CAST(coalesce(sum(CAST(p.gross_amt AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS gross_revenue
FROM g
LEFT JOIN f ON f.game_code = g.game_code AND f.d BETWEEN g.w_start AND g.w_end
LEFT JOIN p ON p.game_code = f.game_code AND p.id = f.id AND CAST(p.log_date AS DATE) BETWEEN g.w_start AND g.w_end
GROUP BY 1, 2, 3
"""

NEW_USER_REVENUE_SQL = f"""
WITH g AS ({GRID_SQL.format(table='payment_log')}),
p AS ({_PAYMENTS_SQL}),
r AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS d FROM activity_log WHERE id <> '' GROUP BY 1, 2)
SELECT g.game_code, g.report_date, g.timing,
       count(DISTINCT p.id) AS new_payers,
       CAST(coalesce(sum(CAST(coalesce(p.net_amt, 0) AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS net_revenue,
       CAST(coalesce(sum(CAST(p.gross_amt AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS gross_revenue
FROM g
LEFT JOIN r ON r.game_code = g.game_code AND r.d BETWEEN g.w_start AND g.w_end
LEFT JOIN p ON p.game_code = r.game_code AND p.id = r.id AND CAST(p.log_date AS DATE) BETWEEN g.w_start AND g.w_end
GROUP BY 1, 2, 3
"""

CONCURRENCY_SQL = f"""
WITH s AS (
  SELECT game_code, sid, os,
         date_trunc('hour', log_date) + INTERVAL 1 MINUTE * (5 * (minute(log_date) // 5)) AS bucket,
         max(ccu) AS ccu
  FROM ccu_log WHERE sid <> 'all' AND ccu IS NOT NULL GROUP BY 1, 2, 3, 4),
b AS (SELECT game_code, bucket, sum(ccu) AS total FROM s GROUP BY 1, 2),
w AS ({WINDOWS_SQL})
SELECT b.game_code, DATE '2025-12-14' AS report_date, w.timing,
       CAST(avg(b.total) AS DOUBLE) AS acu, CAST(max(b.total) AS BIGINT) AS pcu
FROM b JOIN w ON CAST(b.bucket AS DATE) BETWEEN w.w_start AND w.w_end
GROUP BY 1, 2, 3
"""

TOTAL_PLAYING_TIME_SQL = f"""
WITH g AS ({GRID_SQL.format(table='activity_log')}),
a AS (SELECT DISTINCT * FROM activity_log WHERE id <> ''),
m AS (SELECT g.game_code, g.report_date, g.timing,
        CAST(coalesce(sum(CASE WHEN a.action = 'logout' THEN coalesce(a.online_time, 0) END), 0) AS BIGINT) AS total_online_time,
        count(DISTINCT a.id) AS active
      FROM g LEFT JOIN a ON a.game_code = g.game_code AND CAST(a.log_date AS DATE) BETWEEN g.w_start AND g.w_end
      GROUP BY 1, 2, 3)
SELECT *, CASE WHEN active = 0 THEN 0.0 ELSE total_online_time / active END AS avg_online_time FROM m
"""

MONETIZATION_RATIOS_SQL = f"""
WITH a AS ({ACTIVE_USERS_SQL}), r AS ({REVENUE_SQL})
SELECT coalesce(a.game_code, r.game_code) AS game_code, DATE '2025-12-14' AS report_date,
       coalesce(a.timing, r.timing) AS timing,
       coalesce(a.active, 0) AS active, coalesce(r.payers, 0) AS payers,
       coalesce(r.net_revenue, CAST(0 AS DECIMAL(20,4))) AS net_revenue,
       CASE WHEN coalesce(a.active, 0) = 0 THEN 0.0 ELSE 100.0 * coalesce(r.payers, 0) / a.active END AS conversion,
       CASE WHEN coalesce(a.active, 0) = 0 THEN 0.0 ELSE CAST(coalesce(r.net_revenue, 0) AS DOUBLE) / a.active END AS arpu,
       CASE WHEN coalesce(r.payers, 0) = 0 THEN 0.0 ELSE CAST(r.net_revenue AS DOUBLE) / r.payers END AS arppu
FROM a FULL JOIN r ON a.game_code = r.game_code AND a.timing = r.timing
"""

SERVER_CONCURRENCY_PEAKS_SQL = """
WITH s AS (SELECT game_code, sid, os, date_trunc('hour', log_date) + INTERVAL 1 MINUTE * (5 * (minute(log_date) // 5)) AS b,
                  max(ccu) AS ccu
           FROM ccu_log WHERE sid <> 'all' AND ccu IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT game_code, sid, b, sum(ccu) AS total FROM s GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY game_code, sid, CAST(b AS DATE) ORDER BY total DESC, b) AS rn,
             avg(total) OVER (PARTITION BY game_code, sid, CAST(b AS DATE)) AS avg_ccu FROM t)
SELECT game_code, sid, CAST(b AS DATE) AS day, CAST(total AS BIGINT) AS peak_ccu, b AS peak_at, CAST(avg_ccu AS DOUBLE) AS avg_ccu
FROM r WHERE rn = 1
"""
