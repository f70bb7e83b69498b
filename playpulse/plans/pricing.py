"""Prices of coin packages from each title's price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.money import MONEY
from playpulse.sources import tables

PACKAGE_PRICING_SQL = """
WITH priced AS (
  SELECT p.game_code, p.trans_id, p.log_date, p.id, p.xu_topup, p.level, p.gross_amt, l.coins IS NULL AS by_coin, l.below_level,
         CAST(l.price AS DECIMAL(20,4)) * CASE WHEN l.coins IS NULL THEN p.xu_topup ELSE 1 END AS price, p.n
  FROM (SELECT *, row_number() OVER () AS n FROM payment_log WHERE xu_topup > 0) p
  LEFT JOIN package_price l ON l.game_code = p.game_code AND coalesce(l.coins = p.xu_topup, TRUE) AND (l.below_level IS NULL OR p.level < l.below_level)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY n ORDER BY by_coin, below_level NULLS LAST, price) AS r FROM priced
)
SELECT game_code, trans_id, log_date, id, xu_topup AS coins, level, gross_amt, CAST(price AS DECIMAL(20,4)) AS price,
       CASE WHEN price IS NULL THEN NULL WHEN below_level IS NOT NULL THEN 'level' WHEN by_coin THEN 'coin' ELSE 'package' END AS price_source
FROM ranked WHERE r = 1
"""


def price_coins(payment: DataFrame, prices: DataFrame) -> DataFrame:
    """Each top-up of coins with its price: game_code, trans_id, log_date, id, coins, level, gross_amt, price, price_source.

    ``prices`` has game_code, coins, below_level and price. A price for the package's
    size goes before one for any size, which is a price per coin. Of those, the one
    for buyers below the lowest level that is above the buyer's counts, and of equal ones the
    lower price. ``price_source`` tells which it was: level, package or coin; both are
    null if the title has no price. All prices of a title travel as one row, so no
    top-up is multiplied.
    """
    lists = prices.groupBy("game_code").agg(F.collect_set(F.struct("coins", "below_level", F.col("price").cast(MONEY).alias("price"))).alias("prices"))
    bought = payment.where("xu_topup > 0").select("game_code", "trans_id", "log_date", "id", F.col("xu_topup").alias("coins"), "level", "gross_amt")

    def fits(p):
        size = p["coins"].isNull() | (p["coins"] == F.col("coins"))
        return size & (p["below_level"].isNull() | F.coalesce(F.col("level") < p["below_level"], F.lit(False)))

    def ranked(p):
        by_coin = p["coins"].isNull()
        return F.struct(by_coin.alias("by_coin"), p["below_level"].isNull().alias("any_level"), p["below_level"].alias("below_level"),
                        (p["price"] * F.when(by_coin, F.col("coins")).otherwise(1)).cast(MONEY).alias("price"))

    best = F.array_min(F.transform(F.filter("prices", fits), ranked))
    source = F.when(~F.col("best.any_level"), "level").when(F.col("best.by_coin"), "coin").when(F.col("best").isNotNull(), "package")
    return bought.join(lists, "game_code", "left").withColumn("best", best).select(*bought.columns, F.col("best.price").alias("price"), source.alias("price_source"))


def package_pricing(spark: SparkSession, root: str) -> DataFrame:
    """All coin top-ups priced from the titles' price lists."""
    return price_coins(tables.payments(spark, root), tables.read_table(spark, root, tables.PACKAGE_PRICE))
