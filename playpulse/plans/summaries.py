"""Questions about long ranges, answered from small daily summaries instead of the events.

Each title and day has one row with two sketches: who was active (theta, which can be
united and intersected) and how long accounts played (KLL, which gives quantiles). A daily
run reads its own day only; any range is the union of its days' sketches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.periods import as_date, time_between_days
from playpulse.operators.dedup import distinct_rows
from playpulse.operators.windows import tag_windows
from playpulse.session import run_folder
from playpulse.sinks.store import read_results, replace_days
from playpulse.sources import tables

#: A theta sketch is exact up to 2 ** THETA_LG_K accounts, and off by about 0.8 % beyond.
THETA_LG_K = 14
#: With this size a KLL sketch's quantiles are off by about a third of a percentage point of rank.
KLL_K = 800

SUMMARY = "game_code string, day date, accounts binary, playing_time binary, account_days long"


def summarize(activity: DataFrame) -> DataFrame:
    """One row for each title and day of the given activity."""
    rows = activity.where(nonempty("id"))
    day = F.to_date("log_date").alias("day")
    active = rows.groupBy("game_code", day).agg(F.theta_sketch_agg("id", THETA_LG_K).alias("accounts"))
    seconds = distinct_rows(rows.where(F.col("action") == "logout"), ["game_code", "id", "log_date", "online_time"]).groupBy("game_code", "id", day).agg(
        F.sum(F.coalesce("online_time", F.lit(0))).cast("long").alias("seconds"))
    played = seconds.groupBy("game_code", "day").agg(
        F.kll_sketch_agg_bigint("seconds", KLL_K).alias("playing_time"), F.count("*").alias("account_days"))
    return active.join(played, ["game_code", "day"], "left").withColumn("account_days", F.coalesce("account_days", F.lit(0)))


def store_summaries(spark: SparkSession, activity: DataFrame, store: str, days: Iterable | None = None) -> None:
    """Summarize the given days, or all that the activity has, in place of what was stored of them."""
    if days is None:
        days = [r.day for r in activity.select(F.to_date("log_date").alias("day")).distinct().collect()]
    else:
        days = [as_date(d) for d in days]
        activity = activity.where(F.to_date("log_date").isin(days))
        if days:
            activity = activity.where(time_between_days("log_date", min(days), max(days)))
    replace_days(spark, summarize(activity), store, days, "day")


def stored_summaries(spark: SparkSession, store: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    return read_results(spark, store, days, spark.createDataFrame([], SUMMARY).schema)


def overlap_by_week(summaries: DataFrame) -> DataFrame:
    """For each two weeks of a title: accounts active in the first, in both, and their share."""
    weeks = summaries.groupBy("game_code", F.to_date(F.date_trunc("week", "day")).alias("week")).agg(F.theta_union_agg("accounts", THETA_LG_K).alias("accounts"))
    later = weeks.select("game_code", F.col("week").alias("later_week"), F.col("accounts").alias("later"))
    active = F.theta_sketch_estimate("accounts").cast("double")
    both = F.theta_sketch_estimate(F.theta_intersection("accounts", "later")).cast("double")
    pairs = weeks.join(later, "game_code").where("week < later_week")  # a row for each week of a title on either side
    return pairs.select("game_code", "week", "later_week", active.alias("active_estimate"), both.alias("both_estimate"), (both * 100 / active).alias("retention"))


def audience_overlap(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Audience overlap and retention between any two weeks, from stored daily summaries."""
    store = store or run_folder(spark, "audience_overlap")
    store_summaries(spark, tables.activity(spark, root), store)
    return overlap_by_week(stored_summaries(spark, store))


def playing_time_quantiles(summaries: DataFrame, report_date, timings) -> DataFrame:
    """Median and 95th percentile of daily playing time for each title and window."""
    tagged = tag_windows(summaries.where("account_days > 0"), "day", report_date, timings)
    merged = tagged.groupBy("game_code", "timing").agg(F.sum("account_days").alias("account_days"), F.kll_merge_agg_bigint("playing_time", KLL_K).alias("s"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("s", F.lit(q)).cast("double")
    return merged.select("game_code", F.lit(as_date(report_date)).alias("report_date"), "timing", "account_days", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))


def playing_time_percentiles(spark: SparkSession, root: str, report_date="2025-12-31", timings=("a1", "a7", "a30", "a90"), store: str | None = None) -> DataFrame:
    """Approximate percentiles of daily playing time, from stored daily summaries."""
    store = store or run_folder(spark, "playing_time_percentiles")
    store_summaries(spark, tables.activity(spark, root), store)
    return playing_time_quantiles(stored_summaries(spark, store), report_date, timings)
