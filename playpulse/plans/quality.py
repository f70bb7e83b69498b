"""Data-quality checks on loaded feeds.

Checks judge whole days (never a sample) and return monitor rows. A payment
tuple is (log_date, id, net_amt) with nulls equal to nulls, which a grouped
aggregate gives for free.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.money import MONEY, money_sum, pct
from playpulse.sources import tables

TUPLE = ["log_date", "id", "net_amt"]


def tuple_counts(payment: DataFrame) -> DataFrame:
    """Occurrences of each payment tuple, per title and day."""
    return payment.groupBy("game_code", F.to_date("log_date").alias("day"), *TUPLE).agg(F.count("*").alias("n"))


def double_loads(payment: DataFrame) -> DataFrame:
    per_day = tuple_counts(payment).groupBy("game_code", "day").agg(
        F.count("*").alias("tuples"), F.min("n").alias("min_count")
    )
    level = (
        F.when((F.col("min_count") >= 2) & (F.col("tuples") >= 2), F.lit("error"))
        .when((F.col("min_count") >= 2) & (F.col("tuples") == 1), F.lit("warning"))
    )
    return per_day.select("game_code", F.col("day").alias("log_date"), level.alias("level"), "tuples", "min_count").where(
        F.col("level").isNotNull()
    )


def double_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the payment feed was loaded twice (error) or holds one repeated tuple (warning)."""
    return double_loads(tables.payments(spark, root))


def revenue_inflation(payment: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Per title-day: revenue over all rows against revenue over distinct tuples."""
    per_tuple = tuple_counts(payment).withColumn("net", F.coalesce(F.col("net_amt").cast(MONEY), F.lit(0).cast(MONEY)))
    per_day = per_tuple.groupBy("game_code", "day").agg(
        money_sum(F.col("net") * F.col("n")).alias("total"), money_sum("net").alias("distinct_total")
    )
    inflation = pct(F.col("total") - F.col("distinct_total"), F.col("distinct_total"))
    return per_day.select(
        "game_code", F.col("day").alias("log_date"),
        F.col("total").cast("double").alias("total"), F.col("distinct_total").cast("double").alias("distinct_total"),
        inflation.alias("inflation"), (inflation >= F.lit(float(threshold))).alias("warn"),
    )


def duplicate_revenue_check(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Revenue inflation from repeated payment tuples per title and day."""
    return revenue_inflation(tables.payments(spark, root), threshold)


def load_monitor(payment: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Monitor rows of the payment load guard: double loads and inflated revenue."""
    infl = revenue_inflation(payment, threshold)
    dl = double_loads(payment).join(infl.select("game_code", "log_date", "inflation"), ["game_code", "log_date"])
    dl_rows = dl.select("game_code", "log_date", F.lit("double_load").alias("monitor_code"), "level", "inflation")
    dup_rows = infl.where("warn").select(
        "game_code", "log_date", F.lit("duplicate_revenue").alias("monitor_code"), F.lit("warning").alias("level"), "inflation"
    )
    return dl_rows.unionByName(dup_rows)


def missing_days(feeds: dict[str, DataFrame], titles: DataFrame, start, end) -> DataFrame:
    """(feed, game_code, day) in start..end on which a title's feed has no rows."""
    start_d = dt.date.fromisoformat(str(start)[:10])
    end_d = dt.date.fromisoformat(str(end)[:10])
    present = None
    for name, df in feeds.items():
        p = df.select(F.lit(name).alias("feed"), "game_code", F.to_date("log_date").alias("log_date")).where(
            F.col("log_date").between(F.lit(start_d), F.lit(end_d))
        ).distinct()
        present = p if present is None else present.unionByName(p)
    spine = titles.select(
        F.explode(F.array(*[F.lit(n) for n in feeds])).alias("feed"), "game_code",
        F.explode(F.sequence(F.lit(start_d), F.lit(end_d))).alias("log_date"),
    )
    return spine.join(present, ["feed", "game_code", "log_date"], "left_anti")


def missing_feed_days(spark: SparkSession, root: str, start="2025-10-01", end="2025-12-31") -> DataFrame:
    """Days in a range on which a title's activity, payment or CCU feed is empty."""
    act = tables.activity(spark, root)
    feeds = {"activity": act, "payment": tables.payments(spark, root), "ccu": tables.ccu(spark, root)}
    return missing_days(feeds, tables.titles(act), start, end)


def reconcile(payment: DataFrame) -> DataFrame:
    """Daily revenue and payers by event day against by arrival day."""
    pays = tables.payment_rows(payment, keep=["ds"])
    by_event = pays.groupBy("game_code", F.col("day")).agg(
        money_sum("gross").alias("revenue_event"), F.count_distinct("id").alias("payers_event")
    )
    by_arrival = pays.groupBy("game_code", F.col("ds").alias("day")).agg(
        money_sum("gross").alias("revenue_arrival"), F.count_distinct("id").alias("payers_arrival")
    )
    both = by_event.join(by_arrival, ["game_code", "day"], "full")
    zero = F.lit(0).cast(MONEY)
    return both.select(
        "game_code", "day",
        F.coalesce("revenue_event", zero).alias("revenue_event"),
        F.coalesce("revenue_arrival", zero).alias("revenue_arrival"),
        F.coalesce("payers_event", F.lit(0)).alias("payers_event"),
        F.coalesce("payers_arrival", F.lit(0)).alias("payers_arrival"),
        (F.coalesce("revenue_arrival", zero) - F.coalesce("revenue_event", zero)).cast(MONEY).alias("revenue_diff"),
    )


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payment feed by event day against by arrival day, exposing late and missing loads."""
    return reconcile(tables.payments(spark, root))


# ---------------------------------------------------------------- DuckDB check statements

DOUBLE_LOAD_CHECK_SQL = """
WITH t AS (SELECT game_code, CAST(log_date AS DATE) AS d, log_date, id, net_amt, count(*) AS n
           FROM payment_log GROUP BY ALL),
s AS (SELECT game_code, d, count(*) AS tuples, min(n) AS min_count FROM t GROUP BY 1, 2)
SELECT game_code, d AS log_date,
       CASE WHEN min_count >= 2 AND tuples >= 2 THEN 'error' ELSE 'warning' END AS level, tuples, min_count
FROM s WHERE min_count >= 2
"""

DUPLICATE_REVENUE_CHECK_SQL = """
WITH r AS (SELECT game_code, CAST(log_date AS DATE) AS d, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net FROM payment_log),
t AS (SELECT DISTINCT game_code, CAST(log_date AS DATE) AS d, log_date, id, net_amt FROM payment_log),
a AS (SELECT game_code, d, sum(net) AS total FROM r GROUP BY 1, 2),
b AS (SELECT game_code, d, sum(CAST(coalesce(net_amt, 0) AS DECIMAL(20,4))) AS dt FROM t GROUP BY 1, 2),
m AS (SELECT a.game_code, a.d, CAST(a.total AS DOUBLE) AS total, CAST(b.dt AS DOUBLE) AS distinct_total,
             CASE WHEN b.dt = 0 THEN 0.0 ELSE 100.0 * CAST(a.total - b.dt AS DOUBLE) / CAST(b.dt AS DOUBLE) END AS inflation
      FROM a JOIN b USING (game_code, d))
SELECT game_code, d AS log_date, total, distinct_total, inflation, inflation >= 40 AS warn FROM m
"""

MISSING_FEED_DAYS_SQL = """
WITH t AS (SELECT DISTINCT game_code FROM activity_log),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
f AS (SELECT * FROM (VALUES ('activity'), ('payment'), ('ccu')) v(feed)),
p AS (SELECT DISTINCT 'activity' AS feed, game_code, CAST(log_date AS DATE) AS d FROM activity_log
      UNION SELECT DISTINCT 'payment', game_code, CAST(log_date AS DATE) FROM payment_log
      UNION SELECT DISTINCT 'ccu', game_code, CAST(log_date AS DATE) FROM ccu_log)
SELECT f.feed, t.game_code, days.d AS log_date FROM f, t, days
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.feed = f.feed AND p.game_code = t.game_code AND p.d = days.d)
"""

FEED_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_log WHERE id <> ''),
e AS (SELECT game_code, CAST(log_date AS DATE) AS day, sum(CAST(gross_amt AS DECIMAL(20,4))) AS r, count(DISTINCT id) AS n
      FROM p GROUP BY 1, 2),
a AS (SELECT game_code, ds AS day, sum(CAST(gross_amt AS DECIMAL(20,4))) AS r, count(DISTINCT id) AS n FROM p GROUP BY 1, 2)
SELECT coalesce(e.game_code, a.game_code) AS game_code, coalesce(e.day, a.day) AS day,
       CAST(coalesce(e.r, 0) AS DECIMAL(20,4)) AS revenue_event, CAST(coalesce(a.r, 0) AS DECIMAL(20,4)) AS revenue_arrival,
       coalesce(e.n, 0) AS payers_event, coalesce(a.n, 0) AS payers_arrival,
       CAST(coalesce(a.r, 0) - coalesce(e.r, 0) AS DECIMAL(20,4)) AS revenue_diff
FROM e FULL JOIN a ON e.game_code = a.game_code AND e.day = a.day
"""
