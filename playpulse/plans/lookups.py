"""Reports by an account attribute that changes over time.

A lookup says from when on an account has a value; each fact counts under the value
valid just before it. Facts and changes are put in order together, hour by hour of
an account, and each hour passes its last value on to the next. So an account with very many
rows is as many tasks as it has hours, and no fact is multiplied by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import MONEY, money_sum
from playpulse.functions.periods import as_date, time_before_day_end, time_between_days, union_bounds
from playpulse.operators.dedup import distinct_rows
from playpulse.operators.windows import tag_windows
from playpulse.plans.normalize import title_rate
from playpulse.sources import tables

ACCOUNT = ["game_code", "id"]
#: Upper and lower edges of the spend tiers, in millions.
TIERS = (0, 1, 2, 5, 10, 20, 50, 100, 300, 30000)

ACCOUNT_LOOKUP_REPORT_SQL = """
WITH p AS (
  SELECT game_code, id, log_date, CAST(coalesce(CAST(net_amt AS DECIMAL(19,4)), 0) * CASE game_code WHEN 'ironmarch' THEN 25000 WHEN 'starfall' THEN 1
         WHEN 'koicrush' THEN 1 ELSE 6 END AS DECIMAL(20,4)) AS net
  FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '') WHERE log_date < DATE '2025-12-15'
), s AS (
  SELECT DISTINCT game_code, id, log_date AS valid_from, sum(net) OVER (PARTITION BY game_code, id ORDER BY log_date) / 1000000 AS spent FROM p
), e AS (SELECT unnest([0, 1, 2, 5, 10, 20, 50, 100, 300]) AS lo, unnest([1, 2, 5, 10, 20, 50, 100, 300, 30000]) AS hi
), t AS (SELECT s.*, coalesce(lo || '-' || hi, 'none') AS value FROM s LEFT JOIN e ON spent > lo AND spent <= hi
), f AS (
  SELECT game_code, id, log_date, 1 AS act, NULL AS net FROM activity_log WHERE id <> '' AND log_date >= DATE '2025-11-15' AND log_date < DATE '2025-12-15'
  UNION ALL SELECT game_code, id, log_date, 0, net FROM p WHERE log_date >= DATE '2025-11-15'
), v AS (
  SELECT f.*, coalesce((SELECT max_by(value, valid_from) FROM t WHERE t.game_code = f.game_code AND t.id = f.id AND valid_from < f.log_date), 'none') AS value FROM f
), w AS (SELECT unnest(['a1', 'a7', 'a30']) AS timing, unnest([DATE '2025-12-14', DATE '2025-12-08', DATE '2025-11-15']) AS since)
SELECT game_code, DATE '2025-12-14' AS report_date, timing, value, count(DISTINCT CASE WHEN act = 1 THEN id END) AS active,
       count(DISTINCT CASE WHEN act = 0 THEN id END) AS payers, CAST(coalesce(sum(net), 0) AS DECIMAL(20,4)) AS net_revenue
FROM v JOIN w ON log_date >= since GROUP BY 1, 3, 4
"""


def value_at(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """``facts`` (game_code, id, log_date ...) with the ``value`` of ``lookup`` (game_code, id, valid_from, value) valid before each, or null."""
    hour = F.date_trunc("hour", "log_date").alias("hour")
    changes = lookup.select(*ACCOUNT, F.col("valid_from").alias("log_date"), F.lit(True).alias("is_change"), F.col("value").cast("string").alias("value"))
    rows = facts.withColumn("is_change", F.lit(False)).unionByName(changes, allowMissingColumns=True).select("*", hour)
    last = F.max(F.when(F.col("is_change"), F.struct("log_date", "value"))).alias("last")
    hours = rows.groupBy(*ACCOUNT, "hour").agg(last)
    before = Window.partitionBy(*ACCOUNT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*ACCOUNT, "hour", F.last("last.value", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy(*ACCOUNT, "hour").orderBy("log_date", "is_change", "value").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("value", F.last("value", ignorenulls=True).over(within)).where(~F.col("is_change"))
    return rows.join(hours, [*ACCOUNT, "hour"]).select(*facts.columns, F.coalesce("value", "carried").alias("value"))


def local_payments(payment: DataFrame) -> DataFrame:
    """Payments of named accounts, repeats once: game_code, id, log_date and net in the reporting currency."""
    rows = distinct_rows(payment.where(nonempty("id")), [*ACCOUNT, "log_date", "net_amt"])
    net = F.coalesce(F.col("net_amt").cast("decimal(19,4)"), F.lit(0)) * title_rate().cast("decimal(18,8)")
    return rows.select(*ACCOUNT, "log_date", net.cast(MONEY).alias("net"))


def spend_tiers(payments: DataFrame) -> DataFrame:
    """Lookup of the band that holds what an account has spent so far, from each of its payments on."""
    moments = payments.groupBy(*ACCOUNT, F.col("log_date").alias("valid_from")).agg(F.sum("net").alias("net"))
    spent = F.sum("net").over(Window.partitionBy(*ACCOUNT).orderBy("valid_from"))
    label = F.lit("none")
    for low, high in zip(TIERS[:-1], TIERS[1:]):
        label = F.when((F.col("spent") > low * 1_000_000) & (F.col("spent") <= high * 1_000_000), f"{low}-{high}").otherwise(label)
    return moments.withColumn("spent", spent).select(*ACCOUNT, "valid_from", label.alias("value"))


def report_by_lookup(activity: DataFrame, payments: DataFrame, lookup: DataFrame, report_date, timings) -> DataFrame:
    """Active accounts, payers and revenue by the lookup's value at each fact's own time; 'none' before the first one."""
    span = time_between_days("log_date", *union_bounds(report_date, timings))
    facts = activity.where(span & nonempty("id")).select(*ACCOUNT, "log_date").distinct().withColumn("net", F.lit(None).cast(MONEY)).withColumn("paid", F.lit(False))
    facts = facts.unionByName(payments.where(span).select(*ACCOUNT, "log_date", "net", F.lit(True).alias("paid")))
    known = lookup.where(time_before_day_end("valid_from", report_date))
    found = tag_windows(value_at(facts, known).withColumn("value", F.coalesce("value", F.lit("none"))), F.to_date("log_date"), report_date, timings)
    accounts = found.groupBy(*ACCOUNT, "timing", "value").agg(F.count_if(~F.col("paid")).alias("seen"), F.count_if("paid").alias("paid"), F.sum("net").alias("net"))
    return accounts.groupBy("game_code", F.lit(as_date(report_date)).alias("report_date"), "timing", "value").agg(
        F.count_if(F.col("seen") > 0).alias("active"), F.count_if(F.col("paid") > 0).alias("payers"), money_sum("net").alias("net_revenue"))


def account_lookup_report(spark: SparkSession, root: str, report_date="2025-12-14", timings=("a1", "a7", "a30"), lookup: DataFrame | None = None) -> DataFrame:
    """Active accounts, payers and revenue by any attribute that changes over time; by default the spend tier."""
    payments = local_payments(tables.payments(spark, root).where(time_before_day_end("log_date", report_date)))
    return report_by_lookup(tables.activity(spark, root), payments, spend_tiers(payments) if lookup is None else lookup, report_date, timings)
