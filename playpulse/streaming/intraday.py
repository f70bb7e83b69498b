"""Intraday KPIs kept current from streams of activity and payments.

Both feeds are one stream of events. A batch is first reduced to one row per account
and one per distinct payment, and then merged into two tables:

* payments by event day, each once. Equal payments have the same time, so a repeat
  is found on its own day, however late it comes;
* accounts, with the hours of their first activity and first payment. The table is read
  and written once a batch and has two places: a batch reads what the one before it
  wrote, so a batch that is repeated after a failure gives the same.

From them come the hourly sums of the days that the batch touched: those of its payments, and
those on which an account is new, or no longer new because a late row moved it earlier.
No activity is read twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import MONEY
from playpulse.operators.dedup import row_digest
from playpulse.sinks.store import read_or_empty, read_results, replace_days
from playpulse.streaming.common import merge_days, run_to_end

#: Money is summed as whole numbers of this unit.
UNIT = Decimal("0.0001")

PAYMENTS = "game_code string, id string, digest string, hour_no long, net long, day date"
FIRSTS = ["active", "paid"]
ACCOUNTS = "game_code string, id string, active long, paid long, active_before long, paid_before long"
MEASURES = ["net", "payments", "new_accounts", "first_payers", "first_net"]
SUMS = "game_code string, day date, hour int, " + ", ".join(f"{m} long" for m in MEASURES)


def _day(hour_no: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(hour_no) / 24).cast("int"))


def as_events(activity: DataFrame, payment: DataFrame) -> DataFrame:
    """Activity and payment rows of named accounts as one stream: game_code, id, hour_no, net, digest.

    ``hour_no`` counts hours from 1970; ``digest`` tells payments apart and is null for activity.
    """
    hour_no = (F.unix_date(F.to_date("log_date")) * 24 + F.hour("log_date")).cast("long").alias("hour_no")
    net = (F.coalesce(F.col("net_amt").cast(MONEY), F.lit(0).cast(MONEY)) / F.lit(UNIT)).cast("long")
    return activity.where(nonempty("id")).select(
        "game_code", "id", hour_no, F.lit(None).cast("long").alias("net"), F.lit(None).cast("string").alias("digest")
    ).unionByName(payment.where(nonempty("id")).select("game_code", "id", hour_no, net.alias("net"), F.substring(row_digest(payment.columns), 1, 32).alias("digest")))


def merge_accounts(spark: SparkSession, events: DataFrame, batch_id: int, table: str) -> DataFrame:
    """All accounts with the hours of their first activity and payment, after this batch and before it."""
    schema = spark.createDataFrame([], ACCOUNTS).schema
    hour = {"active": F.when(F.col("digest").isNull(), F.col("hour_no")), "paid": F.when(F.col("digest").isNotNull(), F.col("hour_no"))}
    seen = events.select("game_code", "id", *[hour[c].alias(c) for c in FIRSTS], *[F.lit(None).cast("long").alias(f"{c}_before") for c in FIRSTS])
    known = read_or_empty(spark, f"{table}/side={(batch_id + 1) % 2}", schema).select("game_code", "id", *FIRSTS, *[F.col(c).alias(f"{c}_before") for c in FIRSTS])
    path = f"{table}/side={batch_id % 2}"
    known.unionByName(seen).groupBy("game_code", "id").agg(*[F.min(c).alias(c) for c in schema.names[2:]]).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def hourly_sums(accounts: DataFrame, payments: DataFrame, days: list) -> DataFrame:
    """Sums by title and hour of ``days``, from all accounts and the payments of those days."""
    def part(rows: DataFrame, hour_no: str, **values: Column) -> DataFrame:
        return rows.select("game_code", _day(hour_no).alias("day"), F.pmod(hour_no, F.lit(24)).cast("int").alias("hour"),
                           *[values.get(m, F.lit(0)).cast("long").alias(m) for m in MEASURES])

    new, payers = (accounts.where(_day(c).isin(days)) for c in FIRSTS)
    paid = payments.join(payers.select("game_code", "id", _day("paid").alias("first_day")), ["game_code", "id"], "left")
    first_net = F.when(F.col("day") == F.col("first_day"), F.col("net")).otherwise(0)
    rows = part(new, "active", new_accounts=F.lit(1)).unionByName(part(payers, "paid", first_payers=F.lit(1))).unionByName(
        part(paid, "hour_no", net=F.col("net"), payments=F.lit(1), first_net=first_net))
    return rows.groupBy("game_code", "day", "hour").agg(*[F.sum(m).alias(m) for m in MEASURES])


def add_events(spark: SparkSession, events: DataFrame, batch_id: int, store: str) -> None:
    """Merge a batch of events into the stored tables and renew the hourly sums of the days it touches."""
    events = events.groupBy("game_code", "id", "digest").agg(F.min("hour_no").alias("hour_no"), F.first("net").alias("net")).persist()
    payments = events.where(F.col("digest").isNotNull()).withColumn("day", _day("hour_no"))
    days = set(merge_days(spark, payments, batch_id, f"{store}/payments", DataFrame.distinct))
    accounts = merge_accounts(spark, events, batch_id, f"{store}/accounts")
    events.unpersist()
    for c in FIRSTS:
        moved = accounts.where(~F.col(c).eqNullSafe(F.col(f"{c}_before")))
        days |= {r[0] for r in moved.select(F.explode(F.array(_day(c), _day(f"{c}_before"))).alias("day")).where("day IS NOT NULL").distinct().collect()}
    stored = read_results(spark, f"{store}/payments", days, spark.createDataFrame([], PAYMENTS).schema)
    replace_days(spark, hourly_sums(accounts, stored, sorted(days)), f"{store}/hourly_sums", days, "day")


def hourly_rows(sums: DataFrame) -> DataFrame:
    """KPIs by hour, and by day with a null hour, from hourly sums."""
    rolled = sums.groupingSets([["game_code", "day", "hour"], ["game_code", "day"]], "game_code", "day", "hour").agg(
        F.grouping("hour").alias("whole"), *[F.sum(m).alias(m) for m in MEASURES])
    money = lambda c, name: (F.col(c) * F.lit(UNIT)).cast(MONEY).alias(name)
    some = lambda *cols: F.greatest(*[F.abs(c) for c in cols]) > 0
    shown = F.when(F.col("whole") == 1, some("payments", "new_accounts")).otherwise(some("net", "new_accounts", "first_payers", "first_net"))
    return rolled.where(shown).select("game_code", F.col("day").alias("report_date"), "hour", money("net", "net_revenue"), "new_accounts",
                                      "first_payers", money("first_net", "first_revenue"))


def run_intraday(spark: SparkSession, activity_stream: DataFrame, payment_stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Consume both streams to the end and return the per-hour KPIs of every day; none before the first row."""
    events = as_events(activity_stream, payment_stream)
    run_to_end(events, lambda df, batch_id: add_events(spark, df, batch_id, store), checkpoint, "intraday_stream")
    return hourly_rows(read_results(spark, f"{store}/hourly_sums", schema=spark.createDataFrame([], SUMS).schema))
