"""Titles that send only raw text lines: their payments and their daily KPIs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import clean_account, nonempty, strict_time
from playpulse.functions.money import MONEY, money_sum, pct
from playpulse.functions.periods import as_date
from playpulse.operators.fold import Source, fold
from playpulse.plans.normalize import CCU_NORMALIZE_SQL, TOPUP_FILTER_SQL, ccu_samples, topups
from playpulse.session import run_folder
from playpulse.sinks.store import upsert, write_by_day, write_day
from playpulse.sources import tables
from playpulse.sources.text import field, read_delimited

PAYMENT_COLUMNS = ["game_code", "log_day", "trans_id", "log_date", "id", "sid", "rid", "package", "gross_amt", "pay_channel", "os", "ip"]


def lines_of(lines: DataFrame, feed: str, arity: int, time: int, account: int) -> DataFrame:
    """Well-formed lines of a feed with their fields ``f``, time, day and cleaned account."""
    rows = read_delimited(lines.where(F.col("feed") == feed), "\t", arity)
    return rows.withColumn("log_date", strict_time(field("f", time))).where(F.col("log_date").isNotNull()).withColumn(
        "log_day", F.to_date("log_date")).withColumn("id", clean_account(field("f", account)))


def title_payments(lines: DataFrame, first, last) -> DataFrame:
    """Payments of each day first..last from recharge lines, with OS and address of a login and role of a session.

    A day uses only lines of that day that arrived on it or the day after. Login
    and session lines are reduced to one per account and day before they are
    joined, so payments never multiply.
    """
    def of_day(feed: str, arity: int, time: int, account: int) -> DataFrame:
        in_time = F.col("ds").isin(F.col("log_day"), F.date_add("log_day", 1))
        return lines_of(lines, feed, arity, time, account).where(in_time & F.col("log_day").between(F.lit(as_date(first)), F.lit(as_date(last))))

    recharge, account = of_day("recharge", 17, 1, 4), ["game_code", "log_day", "id"]
    amount = field("f", 10).try_cast("long")
    platform = field("f", 3)
    key = {"game_code": "game_code", "log_day": "log_day", "id": "id"}
    payments = Source(
        recharge, {**key, "trans_id": field("f", 6), "log_date": "log_date", "line": "line", "sid": F.trim(field("f", 0)), "package": field("f", 9),
                   "gross_amt": amount.cast(MONEY), "pay_channel": field("f", 15)},
        where=(amount > 0) & nonempty(field("f", 6)),
        keep_one=(["game_code", "log_day", "trans_id"], [("log_date", "asc"), ("line", "asc")]), hook=lambda df: df.drop("line"))
    logins = Source(
        of_day("login", 24, 1, 4), {**key, "log_date": "log_date", "line": "line", "ip": F.substring_index(field("f", 22), ":", 1),
                                    "os": F.when(platform == "1", "android").when(platform == "2", "ios")},
        hook=lambda df: smallest_line(df, account), combine="join", on=account)
    sessions = Source(
        of_day("session", 7, 4, 1), {**key, "log_date": "log_date", "rid": field("f", 2)},
        keep_one=(account, [("log_date", "desc"), ("rid", "desc")]), hook=lambda df: df.drop("log_date"), combine="join", on=account)
    return fold([payments, logins, sessions]).select(*PAYMENT_COLUMNS)


def smallest_line(logins: DataFrame, account: list[str]) -> DataFrame:
    """OS and address of one login line per account and day: greatest OS, then earliest, then smallest line.

    Two steps that both combine map-side: the smallest line of each OS, then the greatest OS.
    """
    per_os = logins.groupBy(*account, "os").agg(F.min(F.struct("log_date", "line", "ip")).alias("first"))
    return per_os.groupBy(*account).agg(F.max(F.struct("os", "first")).alias("best")).select(*account, "best.os", "best.first.ip")


def title_payment_normalize(spark: SparkSession, root: str, first="2025-10-01", last="2025-12-31", table: str | None = None,
                            store: str | None = None) -> DataFrame:
    """Canonical payments of the raw-text titles, replaced day by day in the store.

    The lines come from the catalog table ``table``; without one, the folder's
    lines are given a name in the session's catalog first.
    """
    a, b = as_date(first), as_date(last)
    if table is None:
        table = "raw_title_lines"
        tables.read_table(spark, root, tables.INGAME_LINES).createOrReplaceTempView(table)
    days = [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
    lines = tables.read_catalog(spark, table, days=[*days, b + dt.timedelta(days=1)], where=["feed IN ('recharge', 'login', 'session')"])
    target = store or run_folder(spark, "title_payment_normalize")
    staged = f"{target}/_staged/{uuid.uuid4().hex}"
    rows = title_payments(lines, a, b)
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    write_by_day(rows, f"{target}/payment", "log_day")
    filled = {r.log_day for r in rows.select("log_day").distinct().collect()}  # at most one row for each day asked for
    for day in days:
        if day not in filled:
            write_day(rows.drop("log_day").limit(0), f"{target}/payment", day, "log_day")
    return spark.read.parquet(f"{target}/payment").where(F.col("log_day").between(F.lit(a), F.lit(b))).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------- daily KPIs


def canonical_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Activity events, payments and concurrency samples of raw-text titles; repeated lines change nothing."""
    sessions = lines_of(lines, "session", 7, 4, 1)
    ends = read_delimited(lines.where(F.col("feed") == "session"), "\t", 7).select(
        "game_code", clean_account(field("f", 1)).alias("id"), strict_time(field("f", 5)).alias("log_date")).where(F.col("log_date").isNotNull())
    cols = ["game_code", "id", "log_date"]
    activity = lines_of(lines, "login", 24, 1, 4).select(*cols).unionByName(sessions.select(*cols)).unionByName(ends).where(nonempty("id"))
    found = {"activity": activity.distinct(), "payment": topups(lines.where(F.col("feed") == "recharge")).where(nonempty("id")),
             "ccu": ccu_samples(lines.where(F.col("feed") == "ccu"))}
    return {name: df.withColumn("log_day", F.to_date("log_date")) for name, df in found.items()}


def title_days(activity: DataFrame, payment: DataFrame, ccu: DataFrame) -> DataFrame:
    """Daily actives, newcomers, payers, revenue, next-day retention and peak concurrency per title."""
    by_account = Window.partitionBy("game_code", "id")
    days = activity.select("game_code", "id", "log_day").distinct().withColumn("first", F.min("log_day").over(by_account))
    acts = days.groupBy("game_code", "log_day").agg(
        F.count("*").alias("active"), F.count_if(F.col("log_day") == F.col("first")).alias("new_accounts"),
        F.count_if(F.col("log_day") == F.date_add("first", 1)).alias("back"))
    cohort = acts.select("game_code", F.date_add("log_day", 1).alias("log_day"), F.col("new_accounts").alias("cohort"))
    spent = payment.groupBy("game_code", "id", "log_day").agg(F.sum("gross_amt").alias("gross")).withColumn(
        "first", F.min("log_day").over(by_account))
    pays = spent.groupBy("game_code", "log_day").agg(
        F.count("*").alias("payers"), F.count_if(F.col("log_day") == F.col("first")).alias("first_payers"), F.sum("gross").alias("gross"))
    peaks = ccu.groupBy("game_code", "log_day", "log_date").agg(F.sum("ccu").alias("ccu")).groupBy("game_code", "log_day").agg(
        F.max("ccu").alias("peak_ccu"))
    rows = cohort
    for part in (acts, pays, peaks):
        rows = rows.unionByName(part.withColumn("own", F.lit(1)), allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return rows.groupBy("game_code", "log_day").agg(
        *[count(c).alias(c) for c in ("active", "new_accounts", "payers", "first_payers")], money_sum("gross").alias("gross_revenue"),
        pct(count("back"), count("cohort")).alias("next_day_rate"), F.max("peak_ccu").alias("peak_ccu"), F.max("own").alias("own"),
    ).where(F.col("own") == 1).drop("own")


def raw_title_daily_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """From raw lines to stored daily KPIs; the canonical tables are written on the way."""
    target = store or run_folder(spark, "raw_title_daily_report")
    stored = {}
    for name, df in canonical_tables(tables.read_table(spark, root, tables.INGAME_LINES)).items():
        write_by_day(df, f"{target}/{name}", "log_day")
        stored[name] = spark.read.schema(df.schema).parquet(f"{target}/{name}")
    return upsert(spark, title_days(**stored), f"{target}/kpi", ["game_code", "log_day"], "log_day")


# ---------------------------------------------------------------- DuckDB check statements

_TIME = "CASE WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"

TITLE_PAYMENT_NORMALIZE_SQL = f"""
WITH l AS (SELECT *, string_split(line, chr(9)) AS f FROM ingame_lines),
e AS (SELECT *, {_TIME.format("CASE feed WHEN 'session' THEN f[5] ELSE f[2] END")} AS t,
             lower(trim(CASE feed WHEN 'session' THEN f[2] ELSE f[5] END)) AS id FROM l
      WHERE len(f) = CASE feed WHEN 'recharge' THEN 17 WHEN 'login' THEN 24 WHEN 'session' THEN 7 END),
d AS (SELECT *, CAST(t AS DATE) AS d FROM e WHERE ds - CAST(t AS DATE) IN (0, 1) AND CAST(t AS DATE) BETWEEN '2025-10-01' AND '2025-12-31'),
r AS (SELECT * FROM d WHERE feed = 'recharge' AND TRY_CAST(f[11] AS BIGINT) > 0 AND f[7] <> ''
      QUALIFY row_number() OVER (PARTITION BY game_code, d, f[7] ORDER BY t, line) = 1),
g AS (SELECT *, CASE f[4] WHEN '1' THEN 'android' WHEN '2' THEN 'ios' END AS os FROM d WHERE feed = 'login'
      QUALIFY row_number() OVER (PARTITION BY game_code, d, id ORDER BY os DESC NULLS LAST, t, line) = 1),
s AS (SELECT * FROM d WHERE feed = 'session' QUALIFY row_number() OVER (PARTITION BY game_code, d, id ORDER BY t DESC, f[3] DESC) = 1)
SELECT r.game_code, r.d AS log_day, r.f[7] AS trans_id, r.t AS log_date, r.id, trim(r.f[1]) AS sid, s.f[3] AS rid, r.f[10] AS package,
       CAST(TRY_CAST(r.f[11] AS BIGINT) AS DECIMAL(20,4)) AS gross_amt, r.f[16] AS pay_channel, g.os, split_part(g.f[23], ':', 1) AS ip
FROM r LEFT JOIN g ON g.game_code = r.game_code AND g.d = r.d AND g.id = r.id LEFT JOIN s ON s.game_code = r.game_code AND s.d = r.d AND s.id = r.id
"""

RAW_TITLE_DAILY_REPORT_SQL = f"""
WITH l AS (SELECT game_code, feed, string_split(line, chr(9)) AS f FROM ingame_lines),
e AS (SELECT game_code, lower(trim(f[5])) AS id, {_TIME.format("f[2]")} AS t FROM l WHERE feed = 'login' AND len(f) = 24
      UNION ALL SELECT game_code, lower(trim(f[2])), {_TIME.format("f[5]")} FROM l WHERE feed = 'session' AND len(f) = 7
      UNION ALL SELECT game_code, lower(trim(f[2])), {_TIME.format("f[6]")} FROM l WHERE feed = 'session' AND len(f) = 7),
a AS (SELECT DISTINCT game_code, id, CAST(t AS DATE) AS d FROM e WHERE id <> '' AND t IS NOT NULL),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, gross_amt FROM ({TOPUP_FILTER_SQL}) WHERE id <> ''),
c AS (SELECT game_code, CAST(log_date AS DATE) AS d, sum(ccu) AS n FROM ({CCU_NORMALIZE_SQL}) GROUP BY game_code, log_date),
fa AS (SELECT game_code, id, min(d) AS d FROM a GROUP BY 1, 2), fp AS (SELECT game_code, id, min(d) AS d FROM p GROUP BY 1, 2),
g AS (SELECT game_code, d FROM a UNION SELECT game_code, d FROM p UNION SELECT game_code, d FROM c)
SELECT game_code, d AS log_day, (SELECT count(*) FROM a WHERE a.game_code = g.game_code AND a.d = g.d) AS active,
       (SELECT count(*) FROM fa WHERE fa.game_code = g.game_code AND fa.d = g.d) AS new_accounts,
       (SELECT count(DISTINCT id) FROM p WHERE p.game_code = g.game_code AND p.d = g.d) AS payers,
       (SELECT count(*) FROM fp WHERE fp.game_code = g.game_code AND fp.d = g.d) AS first_payers,
       (SELECT coalesce(sum(gross_amt), 0) FROM p WHERE p.game_code = g.game_code AND p.d = g.d) AS gross_revenue,
       coalesce((SELECT 100.0 * count(a.id) / nullif(count(*), 0) FROM fa LEFT JOIN a ON a.game_code = fa.game_code AND a.id = fa.id AND a.d = fa.d + 1
                 WHERE fa.game_code = g.game_code AND fa.d = g.d - 1), 0) AS next_day_rate,
       (SELECT max(n) FROM c WHERE c.game_code = g.game_code AND c.d = g.d) AS peak_ccu
FROM g
"""
