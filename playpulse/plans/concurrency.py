"""Concurrent users by operating system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.clean import floor_to_bucket
from playpulse.plans.normalize import unpivot_os_counts
from playpulse.sinks.store import write_by_day


def os_concurrency(wide: DataFrame, os_columns: dict[str, str], store: str) -> DataFrame:
    """Average and peak concurrency by operating system and day, from records with one count per system.

    ``os_columns`` maps each system to its column. The records become canonical samples,
    one row per system, which are stored by day. ``at_title_peak`` is a system's count in the
    bucket in which the title's sum is greatest, the first one of equal ones.
    """
    servers = wide.where(F.lower(F.trim("sid")) != "all")
    samples = unpivot_os_counts(servers, os_columns).where(F.col("ccu").isNotNull()).withColumn("log_day", F.to_date("log_date"))
    stored = write_by_day(samples, f"{store}/ccu", "log_day")
    bucket = floor_to_bucket("log_date", 5).alias("bucket")
    counts = stored.groupBy("game_code", "log_day", bucket, "sid", "os").agg(F.max("ccu").alias("ccu")).groupBy("game_code", "log_day", "bucket", "os").agg(
        F.sum("ccu").alias("ccu"))
    totals = counts.groupBy("game_code", "log_day", "bucket").agg(F.sum("ccu").alias("total"))
    peaks = totals.groupBy("game_code", "log_day").agg(F.min(F.struct(-F.col("total"), "bucket")).alias("peak")).select("game_code", "log_day", F.col("peak.bucket").alias("peak"))
    at_peak = F.max(F.when(F.col("bucket") == F.col("peak"), F.col("ccu")))
    return counts.join(peaks, ["game_code", "log_day"]).groupBy("game_code", "log_day", "os").agg(
        F.avg("ccu").alias("acu"), F.max("ccu").alias("pcu"), F.coalesce(at_peak, F.lit(0)).alias("at_title_peak"))
