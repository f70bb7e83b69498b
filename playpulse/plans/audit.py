"""What became of every raw payment line, so that raw logs and reported revenue can be reconciled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty, strict_time
from playpulse.functions.money import MONEY, money_sum
from playpulse.plans.dimensions import successful
from playpulse.session import run_folder
from playpulse.sinks.store import write_by_day
from playpulse.sources import tables
from playpulse.sources.text import SDK_PAYMENT_FIELDS, field, json_object, split_fields

LINE = ["game_code", "ds", "line"]


def _judged(lines: DataFrame, source: str, time: Column, transaction: Column, well_formed: Column, paid: Column, amount: Column) -> DataFrame:
    good = F.coalesce(well_formed & time.isNotNull() & nonempty(transaction), F.lit(False))
    fate = F.when(~good, "malformed").when(~F.coalesce(paid, F.lit(False)), "failed")
    value = F.when(good, F.coalesce(amount.try_cast(MONEY), F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
    return lines.select(F.lit(source).alias("source"), *LINE, time.alias("time"), transaction.alias("trans_id"), fate.alias("outcome"), value.alias("gross_amt"))


def payment_line_fates(sdk_lines: DataFrame, ingame_lines: DataFrame) -> DataFrame:
    """Payment lines with their outcome: source, game_code, ds, line, outcome, lines, gross_amt.

    Of the good lines of a transaction the earliest is kept, then the one with the
    smallest text and arrival day. Equal lines are one row with their number in
    ``lines``, so a line that came very often never meets its repeats one by one.
    """
    sdk = sdk_lines.where(F.col("feed") == "payment").withColumn("j", json_object(SDK_PAYMENT_FIELDS))
    ingame = ingame_lines.where(F.col("feed") == "recharge").withColumn("f", split_fields("line", "\t"))
    value = field("f", 10).try_cast("long")
    rows = _judged(sdk, "sdk", strict_time(F.col("j.updatetime")), F.col("j.transactionID"), F.col("j").isNotNull(), successful("j.resultCode"),
                   F.col("j.pmcGrossChargeAmt")).unionByName(
        _judged(ingame, "ingame", strict_time(field("f", 1)), field("f", 6), (F.size("f") == 17) & value.isNotNull(), value > 0, value))
    lines = rows.groupBy("source", *LINE, "time", "trans_id", "outcome", "gross_amt").agg(F.count("*").alias("lines"))
    transaction = ["source", "game_code", "trans_id"]
    good = lines.where(F.col("outcome").isNull()).drop("outcome")
    kept = good.groupBy(*transaction).agg(F.min(F.struct("time", "line", "ds")).alias("kept"))
    is_kept = F.struct("time", "line", "ds") == F.col("kept")
    split = F.when(is_kept & (F.col("lines") > 1), F.array(F.struct(F.lit("kept").alias("outcome"), F.lit(1).cast("long").alias("lines")),
                                                          F.struct(F.lit("repeated").alias("outcome"), (F.col("lines") - 1).alias("lines"))))
    split = split.otherwise(F.array(F.struct(F.when(is_kept, "kept").otherwise("repeated").alias("outcome"), F.col("lines").alias("lines"))))
    columns = ["source", *LINE, "outcome", "lines", "gross_amt"]
    judged = good.join(kept, transaction).withColumn("s", F.explode(split)).select("source", *LINE, "s.outcome", "s.lines", "gross_amt")
    return lines.where(F.col("outcome").isNotNull()).select(*columns).unionByName(judged)


def raw_payment_audit(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Raw payment lines and their amount by source, title, arrival day and outcome.

    Lines that are not kept go to a quarantine table by arrival day, with their outcome.
    """
    target = store or run_folder(spark, "raw_payment_audit")
    fates = payment_line_fates(tables.read_table(spark, root, tables.SDK_LINES), tables.read_table(spark, root, tables.INGAME_LINES))
    write_by_day(fates.where(F.col("outcome") != "kept"), f"{target}/quarantine", "ds")
    return fates.groupBy("source", "game_code", "ds", "outcome").agg(
        F.sum("lines").alias("lines"), money_sum(F.col("gross_amt") * F.col("lines")).alias("gross_amt"))


RAW_PAYMENT_AUDIT_SQL = """
WITH s AS (SELECT game_code, ds, line, json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' AS ok,
                  CASE WHEN json_valid(line) THEN line END AS j FROM sdk_lines WHERE feed = 'payment'),
g AS (SELECT game_code, ds, line, string_split(line, chr(9)) AS f FROM ingame_lines WHERE feed = 'recharge'),
r AS (SELECT 'sdk' AS source, game_code, ds, line, ok, j->>'$.updatetime' AS t, j->>'$.transactionID' AS tx,
             coalesce(TRY_CAST(j->>'$.resultCode' AS DOUBLE) = 1, false) AS paid, coalesce(TRY_CAST(j->>'$.pmcGrossChargeAmt' AS DECIMAL(20,4)), 0) AS gross FROM s
      UNION ALL SELECT 'ingame', game_code, ds, line, len(f) = 17 AND regexp_matches(f[11], '^ *[-+]?[0-9]+ *$'), f[2], f[7],
             coalesce(TRY_CAST(f[11] AS BIGINT) > 0, false), coalesce(TRY_CAST(f[11] AS BIGINT), 0) FROM g),
m AS (SELECT *, coalesce(ok AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                         AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND tx <> '', false) AS good FROM r),
o AS (SELECT *, CASE WHEN NOT good THEN 'malformed' WHEN NOT paid THEN 'failed'
                     WHEN row_number() OVER (PARTITION BY source, game_code, tx, good, paid ORDER BY t, line, ds) > 1 THEN 'repeated' ELSE 'kept' END AS outcome FROM m)
SELECT source, game_code, ds, outcome, count(*) AS lines, CAST(sum(CASE WHEN good THEN gross ELSE 0 END) AS DECIMAL(20,4)) AS gross_amt
FROM o GROUP BY 1, 2, 3, 4
"""
