"""Daily KPIs that late rows changed after they were reported.

A row belongs to the day it happened (``log_date``) but is known only from the day
it arrived (``ds``). Both values of a KPI come from one pass: rows are reduced to
one per account and day with their earliest arrival, which tells whether the
account counted when the day was reported, and whether it does now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import MONEY
from playpulse.session import run_folder
from playpulse.sinks.store import upsert
from playpulse.sources import tables

ACTIVE, NEW, PAYERS, REVENUE, FIRST_PAYERS = 10001, 11001, 15001, 16001, 19001


def _account_counts(events: DataFrame, present: int, first: int) -> DataFrame:
    """Accounts present on each day and accounts whose first day it is, as reported and as of now."""
    days = events.where(nonempty("id")).groupBy("game_code", "id", F.to_date("log_date").alias("day")).agg(F.min("ds").alias("known"))
    earlier = Window.partitionBy("game_code", "id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marked = days.select("game_code", "day", "known", F.count("*").over(earlier).alias("before"), F.min("known").over(earlier).alias("before_known"))
    on_time = F.col("known") <= F.col("day")
    looked_new = on_time & (F.col("before_known").isNull() | (F.col("before_known") > F.col("day")))
    sums = marked.groupBy("game_code", "day").agg(
        F.count_if(on_time).alias("p0"), F.count("*").alias("p1"), F.count_if(looked_new).alias("f0"), F.count_if(F.col("before") == 0).alias("f1"))
    return _long(sums, {present: ("p0", "p1"), first: ("f0", "f1")})


def _long(sums: DataFrame, measures: dict[int, tuple[str, str]]) -> DataFrame:
    pairs = [F.struct(F.lit(k).alias("kpi_id"), F.col(a).cast(MONEY).alias("reported"), F.col(b).cast(MONEY).alias("restated"))
             for k, (a, b) in measures.items()]
    return sums.select("game_code", F.col("day").alias("report_date"), F.explode(F.array(*pairs)).alias("m")).select(
        "game_code", "report_date", "m.*")


def changed_kpis(activity: DataFrame, payment: DataFrame) -> DataFrame:
    """Daily KPIs whose value from rows known by the end of the day differs from that of all rows."""
    pays = tables.payment_rows(payment, "id", keep=["ds"])
    zero = F.lit(0).cast(MONEY)
    revenue = pays.groupBy("game_code", "day").agg(
        F.sum(F.when(F.col("ds") <= F.col("day"), F.col("net")).otherwise(zero)).alias("r0"), F.sum("net").alias("r1"))
    rows = _account_counts(activity, ACTIVE, NEW).unionByName(_account_counts(payment, PAYERS, FIRST_PAYERS)).unionByName(
        _long(revenue, {REVENUE: ("r0", "r1")}))
    return rows.where(F.col("reported") != F.col("restated"))


def kpi_restatement(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily KPIs changed by late arrivals; only those are replaced in the store."""
    batch = changed_kpis(tables.activity(spark, root), tables.payments(spark, root))
    return upsert(spark, batch, store or run_folder(spark, "kpi_restatement"), ["game_code", "report_date", "kpi_id"])


# The reported value of each day is counted afresh from the rows known by then.
KPI_RESTATEMENT_SQL = """
WITH a AS (SELECT game_code, id, ds, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> ''),
p AS (SELECT game_code, id, ds, CAST(log_date AS DATE) AS d, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
g AS (SELECT DISTINCT game_code, d FROM a UNION SELECT DISTINCT game_code, d FROM p),
fa AS (SELECT game_code, id, min(d) AS f FROM a GROUP BY 1, 2),
fp AS (SELECT game_code, id, min(d) AS f FROM p GROUP BY 1, 2),
ra AS (SELECT t.d AS day, a.game_code, a.id, min(a.d) AS f FROM (SELECT DISTINCT d FROM g) t JOIN a ON a.ds <= t.d GROUP BY 1, 2, 3),
rp AS (SELECT t.d AS day, p.game_code, p.id, min(p.d) AS f FROM (SELECT DISTINCT d FROM g) t JOIN p ON p.ds <= t.d GROUP BY 1, 2, 3),
v AS (
  SELECT game_code, d, 10001 AS k, (SELECT count(DISTINCT id) FROM a WHERE a.game_code = g.game_code AND a.d = g.d AND ds <= g.d) AS r0,
         (SELECT count(DISTINCT id) FROM a WHERE a.game_code = g.game_code AND a.d = g.d) AS r1 FROM g
  UNION ALL SELECT game_code, d, 11001, (SELECT count(*) FROM ra WHERE ra.game_code = g.game_code AND ra.day = g.d AND f = g.d),
         (SELECT count(*) FROM fa WHERE fa.game_code = g.game_code AND f = g.d) FROM g
  UNION ALL SELECT game_code, d, 15001, (SELECT count(DISTINCT id) FROM p WHERE p.game_code = g.game_code AND p.d = g.d AND ds <= g.d),
         (SELECT count(DISTINCT id) FROM p WHERE p.game_code = g.game_code AND p.d = g.d) FROM g
  UNION ALL SELECT game_code, d, 16001, (SELECT coalesce(sum(net), 0) FROM p WHERE p.game_code = g.game_code AND p.d = g.d AND ds <= g.d),
         (SELECT coalesce(sum(net), 0) FROM p WHERE p.game_code = g.game_code AND p.d = g.d) FROM g
  UNION ALL SELECT game_code, d, 19001, (SELECT count(*) FROM rp WHERE rp.game_code = g.game_code AND rp.day = g.d AND f = g.d),
         (SELECT count(*) FROM fp WHERE fp.game_code = g.game_code AND f = g.d) FROM g)
SELECT game_code, d AS report_date, k AS kpi_id, CAST(r0 AS DECIMAL(20,4)) AS reported, CAST(r1 AS DECIMAL(20,4)) AS restated
FROM v WHERE r0 <> r1
"""
