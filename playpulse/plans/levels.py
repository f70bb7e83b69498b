"""Where players stop and how fast they advance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.periods import as_date, time_before_day_end
from playpulse.functions.money import pct
from playpulse.sources import tables


def funnel(activity: DataFrame, report_date, idle: int = 14) -> DataFrame:
    """Per title and level that is some account's highest: accounts that reached it, those that quit there, days needed.

    An account becomes one row for each level at which it gets further than before, with
    the day. It reached every level up to that one, so per title the levels are summed
    from the top: no account is paired with all levels below its own.
    """
    d = as_date(report_date)
    account = ["game_code", "id"]
    rows = activity.where(nonempty("id") & time_before_day_end("log_date", d)).select(*account, "level", F.to_date("log_date").alias("day"))
    days = rows.groupBy(*account, "day").agg(F.max(F.when(F.col("level") >= 1, F.col("level"))).alias("level"))
    seen = Window.partitionBy(*account)
    before = seen.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    steps = days.select(*account, "day", "level", F.min("day").over(seen).alias("first"), F.max("day").over(seen).alias("last"),
                        F.max("level").over(seen).alias("top"), F.coalesce(F.max("level").over(before), F.lit(0)).alias("had"))
    steps = steps.where(F.col("level") > F.col("had")).withColumn("needed", F.date_diff("day", "first").cast("long"))
    # A step from level a to b needs the same days for each level in between: +needed at b, -needed at a.
    quit_ = (F.col("last") <= F.lit(d - dt.timedelta(days=idle))).cast("int")
    is_top = F.col("level") == F.col("top")
    marks = F.array(
        F.struct(F.col("level").alias("level"), F.col("needed").alias("days"), is_top.cast("int").alias("tops"), (is_top.cast("int") * quit_).alias("stopped")),
        F.struct(F.col("had").alias("level"), (-F.col("needed")).alias("days"), F.lit(0).alias("tops"), F.lit(0).alias("stopped")))
    levels = steps.select("game_code", F.explode(marks).alias("m")).groupBy("game_code", F.col("m.level").alias("level")).agg(
        *[F.sum(f"m.{c}").alias(c) for c in ("days", "tops", "stopped")])
    above = Window.partitionBy("game_code").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    summed = levels.withColumns({"reached": F.sum("tops").over(above), "needed": F.sum("days").over(above)})
    return summed.where(F.col("tops") > 0).select(
        "game_code", F.lit(d).alias("report_date"), F.col("level").cast("int").alias("level"), "reached", "stopped",
        pct(F.col("stopped"), F.col("reached")).alias("stop_rate"), (F.col("needed") / F.col("reached")).alias("avg_days"))


def level_funnel(spark: SparkSession, root: str, report_date="2025-12-31", idle: int = 14) -> DataFrame:
    """Accounts reaching each level, those that quit there, and days needed."""
    return funnel(tables.activity(spark, root), report_date, idle)


LEVEL_FUNNEL_SQL = """
WITH a AS (SELECT game_code, id, level, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> '' AND CAST(log_date AS DATE) <= '2025-12-31'),
t AS (SELECT game_code, id, max(level) FILTER (WHERE level >= 1) AS top, min(d) AS f, max(d) AS l FROM a GROUP BY 1, 2),
k AS (SELECT DISTINCT game_code, top AS level FROM t WHERE top IS NOT NULL),
r AS (SELECT k.game_code, k.level, a.id, min(a.d) AS d FROM k JOIN a ON a.game_code = k.game_code AND a.level >= k.level GROUP BY 1, 2, 3)
SELECT r.game_code, DATE '2025-12-31' AS report_date, CAST(r.level AS INTEGER) AS level, count(*) AS reached,
       count(*) FILTER (WHERE t.top = r.level AND t.l < DATE '2025-12-18') AS stopped,
       100.0 * count(*) FILTER (WHERE t.top = r.level AND t.l < DATE '2025-12-18') / count(*) AS stop_rate, avg(date_diff('day', t.f, r.d)) AS avg_days
FROM r JOIN t USING (game_code, id) GROUP BY 1, 2, 3
"""
