"""Readers for the stored telemetry tables.

A dataset folder holds one Parquet dataset per table (``activity_log.parquet``,
``payment_log.parquet`` ...). Readers return lazy DataFrames; the operators add
their time filters and column choices, which Catalyst pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import money
from playpulse.operators.dedup import distinct_rows

ACTIVITY = "activity_log"
PAYMENT = "payment_log"
CCU = "ccu_log"
MONEY_FLOW = "money_flow_log"
SDK_LINES = "sdk_lines"
INGAME_LINES = "ingame_lines"
WALLET_LINES = "wallet_lines"
WALLET_LOOKUP = "wallet_lookup"
ACCOUNT_SNAPSHOT = "account_snapshot"
PROMOTION = "promotion"
PROMOTION_MEMBER = "promotion_member"
PACKAGE_PRICE = "package_price"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACTIVITY)


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAYMENT)


def ccu(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CCU)


def money_flow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MONEY_FLOW)


def payment_rows(payment_df: DataFrame, entity: str = "id", time_filter=None, keep=None) -> DataFrame:
    """Payments as counted by revenue KPIs.

    Rows must name an entity; exact repeated rows count once; ``net`` and
    ``gross`` are exact decimals with a null net amount counted as 0. The
    optional time filter is applied before the de-duplication so it reaches the
    scan and shrinks the shuffle. With ``keep`` (extra columns the caller
    needs), repeats are found by a whole-row digest and only the title, entity,
    time, amounts and those columns are shuffled.
    """
    df = payment_df
    if time_filter is not None:
        df = df.where(time_filter)
    df = df.where(nonempty(entity))
    if keep is None:
        df = df.dropDuplicates()
    else:
        df = distinct_rows(df, ["game_code", entity, "log_date", "net_amt", "gross_amt", *keep])
    return (
        df.withColumn("net", money("net_amt"))
        .withColumn("gross", money("gross_amt"))
        .withColumn("day", F.to_date("log_date"))
    )


TITLES_PATH_KEY = "playpulse.titles.path"


def titles(df: DataFrame) -> DataFrame:
    """Titles that get a row in reports built on ``df``.

    By default the distinct game_code values of the table itself (a scan of
    one column, combined map-side). When the session names a title dimension
    in ``playpulse.titles.path`` (Parquet with a game_code column), that small
    table is read instead, so a daily report never scans a whole history just
    to list its titles.
    """
    path = df.sparkSession.conf.get(TITLES_PATH_KEY, None)
    if path:
        return df.sparkSession.read.parquet(path).select("game_code").distinct()
    return df.select("game_code").distinct()


def read_catalog(spark: SparkSession, name: str, select: dict | None = None, where=None, days=None,
                 day_column: str = "ds") -> DataFrame:
    """A catalog table with aliased expressions, ANDed predicates and a ``ds IN (...)`` partition list.

    ``select`` maps output names to SQL expressions or columns; ``where`` is a
    list of SQL predicates or columns. All of it stays inside one plan, so the
    partition list prunes partitions and the predicates reach the scan.
    """
    df = spark.table(name)
    if days:
        df = df.where(F.col(day_column).isin(*[str(d) for d in days]))
    for cond in where or ():
        df = df.where(F.expr(cond) if isinstance(cond, str) else cond)
    if select:
        df = df.select(*[(F.expr(v) if isinstance(v, str) else v).alias(k) for k, v in select.items()])
    return df
