"""How payers move from one title to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import money_sum, pct
from playpulse.plans.normalize import WALLET_PAYMENT_NORMALIZE_SQL, wallet_payments
from playpulse.sources import tables


def title_crossover(payments: DataFrame) -> DataFrame:
    """Per ordered pair of titles, accounts that first paid in one and later in the other.

    ``payments`` holds game_code, id, log_date and gross_amt. They become one row per
    account with its start and spending in each title, a list as long as there are
    titles; pairs are made inside that row.
    """
    starts = payments.where(nonempty("id")).groupBy("game_code", "id").agg(F.min("log_date").alias("start"), money_sum("gross_amt").alias("gross"))
    titles = starts.groupBy("id").agg(F.collect_list(F.struct("game_code", "start", "gross")).alias("titles"))
    one = titles.select("titles", F.explode("titles").alias("a"))
    pairs = one.select("a", F.explode(F.filter("titles", lambda b: b["start"] > F.col("a.start"))).alias("b"))
    moved = pairs.groupBy(F.col("a.game_code").alias("from_title"), F.col("b.game_code").alias("to_title")).agg(
        F.count("*").alias("accounts"), F.avg(F.date_diff(F.col("b.start"), F.col("a.start"))).alias("avg_days"), money_sum(F.col("b.gross")).alias("to_revenue"))
    payers = starts.groupBy(F.col("game_code").alias("from_title")).agg(F.count("*").alias("payers"))
    return moved.join(payers, "from_title").select(
        "from_title", "to_title", "accounts", pct(F.col("accounts"), F.col("payers")).alias("share"), "avg_days", "to_revenue")


def title_crossover_report(spark: SparkSession, root: str) -> DataFrame:
    """How wallet payers move between titles, with delay and revenue."""
    lines, lookup = tables.read_table(spark, root, tables.WALLET_LINES), tables.read_table(spark, root, tables.WALLET_LOOKUP)
    return title_crossover(wallet_payments(lines, lookup).distinct())


_ALL_DAYS_SQL = WALLET_PAYMENT_NORMALIZE_SQL.replace("starts_with(h.f[8], '2025-11-15')", "TRY_CAST(h.f[8][1:10] AS DATE) IS NOT NULL").replace(
    "starts_with(f[1], '20251115')", "try_strptime(f[1][1:8], '%Y%m%d') IS NOT NULL")

TITLE_CROSSOVER_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({_ALL_DAYS_SQL}) WHERE id <> ''),
s AS (SELECT game_code, id, min(log_date) AS t, sum(gross_amt) AS gross FROM p GROUP BY 1, 2),
n AS (SELECT game_code, count(*) AS n FROM s GROUP BY 1)
SELECT a.game_code AS from_title, b.game_code AS to_title, count(*) AS accounts, 100.0 * count(*) / any_value(n.n) AS share,
       avg(date_diff('day', CAST(a.t AS DATE), CAST(b.t AS DATE))) AS avg_days, CAST(coalesce(sum(b.gross), 0) AS DECIMAL(20,4)) AS to_revenue
FROM s a JOIN s b ON a.id = b.id AND a.t < b.t JOIN n ON n.game_code = a.game_code GROUP BY 1, 2
"""
