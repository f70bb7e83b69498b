"""Streaming jobs: first-seen accounts, CCU buckets, payment de-duplication and session time.

* First-seen accounts: Spark keeps each account's first time as state, and a batch
  emits only accounts whose first time is new or moved earlier.
* CCU buckets: the greatest sample per server and 5-minute bucket; a bucket's total is
  the sum over its servers.
* Payments: one row per transaction, its earliest, stored by event day and compared
  with the days around it, where retries land.
* Session time: login and logout events by day; a batch pairs its days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import floor_to_bucket, nonempty
from playpulse.operators.first_seen import keep_first
from playpulse.operators.sessions import ROLE, role_day_minutes
from playpulse.sinks.store import read_or_empty, read_results, replace_days
from playpulse.streaming.common import merge_days, run_to_end


def _schema(spark: SparkSession, columns: str):
    return spark.createDataFrame([], columns).schema


# ---------------------------------------------------------------- first-seen accounts

FIRST_TIMES = "game_code string, id string, first_time timestamp_ntz"


def first_time_changes(activity_stream: DataFrame) -> DataFrame:
    """Accounts whose first time is new or moved earlier, by batch."""
    # The time of a batch is the same wherever it is asked for; of equal first times the one that came first stays.
    rows = activity_stream.where(nonempty("id")).select("game_code", "id", "log_date", F.current_timestamp().alias("batch_time"))
    firsts = rows.groupBy("game_code", "id").agg(F.min(F.struct("log_date", "batch_time")).alias("first"))
    return firsts.where(F.col("first.batch_time") == F.current_timestamp()).select("game_code", "id", F.col("first.log_date").alias("first_time"))


def run_first_seen(spark: SparkSession, activity_stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Keep each account's first-seen time current; returns the ledger after all input.

    Every batch leaves a folder of its own with the accounts that changed, written
    anew if the batch is repeated.
    """
    table = f"{store}/changes"
    run_to_end(first_time_changes(activity_stream), lambda df, batch_id: df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}"), checkpoint,
               "first_seen_accounts", output_mode="update")
    changes = read_or_empty(spark, table, _schema(spark, FIRST_TIMES))
    return changes.groupBy("game_code", "id").agg(F.min("first_time").alias("first_time")).withColumn("first_day", F.to_date("first_time"))


# ---------------------------------------------------------------- CCU buckets

SERVER_BUCKETS = "game_code string, sid string, os string, bucket_start timestamp_ntz, ccu long, day date"


def run_ccu_buckets(spark: SparkSession, ccu_stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Per-title concurrent users in tumbling 5-minute buckets; returns the totals after all input."""
    rows = ccu_stream.where((F.col("sid") != "all") & F.col("ccu").isNotNull()).select(
        "game_code", "sid", "os", floor_to_bucket("log_date", 5).alias("bucket_start"), F.col("ccu").cast("long").alias("ccu"), F.to_date("log_date").alias("day"))
    table = f"{store}/server_buckets"

    def greatest(both: DataFrame) -> DataFrame:
        return both.groupBy("game_code", "sid", "os", "bucket_start", "day").agg(F.max("ccu").alias("ccu"))

    run_to_end(rows, lambda df, batch_id: merge_days(spark, df, batch_id, table, greatest), checkpoint, "ccu_buckets")
    stored = read_results(spark, table, schema=_schema(spark, SERVER_BUCKETS))
    return stored.groupBy("game_code", "bucket_start").agg(F.sum("ccu").alias("total_ccu"), F.count_distinct("sid").alias("servers"))


# ---------------------------------------------------------------- payment de-duplication

PAYMENT_KEEP = ["log_date", "id", "gross_amt", "net_amt"]
PAYMENTS = "game_code string, trans_id string, log_date timestamp_ntz, id string, gross_amt double, net_amt double, day date"


def run_payment_dedup(spark: SparkSession, payment_stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """De-duplicate a payment stream by transaction; returns the stored payments."""
    keys = ["game_code", "trans_id"]
    rows = payment_stream.where(nonempty("trans_id")).select(*keys, *PAYMENT_KEEP, F.to_date("log_date").alias("day"))
    table = f"{store}/payments"

    def earliest(both: DataFrame) -> DataFrame:
        return keep_first(both, keys, [("log_date", "asc"), ("id", "asc")], PAYMENT_KEEP).withColumn("day", F.to_date("log_date"))

    run_to_end(rows, lambda df, batch_id: merge_days(spark, df, batch_id, table, earliest, around=1), checkpoint, "payment_dedup")
    return read_results(spark, table, schema=_schema(spark, PAYMENTS)).select(*keys, *PAYMENT_KEEP)


# ---------------------------------------------------------------- session time

ROLE_MINUTES = "game_code string, id string, sid string, rid string, day date, minutes double"


def run_session_time(spark: SparkSession, activity_stream: DataFrame, store: str, checkpoint: str, policy: int = 1) -> DataFrame:
    """Minutes per role and day kept current as login and logout events arrive."""
    events = activity_stream.where(F.col("action").isin("login", "logout")).select(*ROLE, "log_date", "action", F.to_date("log_date").alias("day"))

    def pair(batch: DataFrame, batch_id: int) -> None:
        days = merge_days(spark, batch, batch_id, f"{store}/events", lambda both: both)  # pairing sees to repeated events
        minutes = role_day_minutes(read_results(spark, f"{store}/events", days, batch.schema).drop("day"), policy)
        replace_days(spark, minutes, f"{store}/role_minutes", days, "day")

    run_to_end(events, pair, checkpoint, "session_time")
    return read_results(spark, f"{store}/role_minutes", schema=_schema(spark, ROLE_MINUTES)).select(*ROLE, "day", "minutes")
