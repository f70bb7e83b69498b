"""Behaviour reports: playing time, engagement trends, frequency, top spenders,
virtual currency, spend segments, campaigns and audience lists, plus the
legacy tab-separated exports.

Top-k lists use ``row_number`` with a limit, which Spark turns into a partial
per-task top-k before the shuffle, so a title holding a third of all roles
never sorts whole in one task. Range lookups (level bands, campaign phases)
are expressions or joins on an equality key with a range condition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import MONEY, money_sum
from playpulse.functions.periods import (
    as_date,
    time_before_day_end,
    time_between_days,
    union_bounds,
)
from playpulse.operators.dedup import distinct_rows
from playpulse.operators.sessions import ROLE, band_of, role_day_minutes
from playpulse.operators.windows import tag_windows
from playpulse.plans.retention import churn_counts, _entity_days
from playpulse.session import run_folder
from playpulse.sinks.store import export_tsv, read_tsv
from playpulse.sources import tables

DEFAULT_DAY = "2025-11-15"
DEFAULT_DATE = "2025-12-14"
DEFAULT_EDGES = (10, 30, 60, 120)


# ---------------------------------------------------------------- playing time


def role_minutes(activity: DataFrame, day, policy: int = 1) -> DataFrame:
    d = as_date(day)
    rows = activity.where(time_between_days("log_date", d, d))
    return role_day_minutes(rows, policy).select(*ROLE, "minutes")


def role_playing_time(spark: SparkSession, root: str, day=DEFAULT_DAY, policy: int = 1) -> DataFrame:
    """Minutes played per role on a day, from paired login and logout events."""
    return role_minutes(tables.activity(spark, root), day, policy)


def account_bands(activity: DataFrame, day, edges=DEFAULT_EDGES, policy: int = 1) -> DataFrame:
    acc = role_minutes(activity, day, policy).groupBy("game_code", "id").agg(F.sum("minutes").alias("minutes"))
    return acc.withColumn("band", band_of(F.col("minutes"), edges)).where(F.col("band").isNotNull())


def duration_histogram(spark: SparkSession, root: str, day=DEFAULT_DAY, edges=DEFAULT_EDGES) -> DataFrame:
    """Accounts per playing-time band on a day."""
    acc = account_bands(tables.activity(spark, root), day, edges)
    return acc.groupBy("game_code", "band").agg(F.count("*").alias("accounts")).select(
        "game_code", F.lit(as_date(day)).alias("report_date"), "band", "accounts"
    )


PLAY_DURATION_SCHEMA = "game_code string, report_date date, band string, accounts bigint, minutes double"


def play_duration_export(
    spark: SparkSession, root: str, day=DEFAULT_DAY, edges=DEFAULT_EDGES, out: str | None = None
) -> DataFrame:
    """Daily playing-time job: writes the role-time table and a tab-separated band file."""
    d = as_date(day)
    act = tables.activity(spark, root)
    target = out or run_folder(spark, "play_duration_export")
    role_minutes(act, d).withColumn("report_date", F.lit(d)).write.mode("overwrite").parquet(f"{target}/role_time/ds={d}")
    rt = spark.read.parquet(f"{target}/role_time/ds={d}")
    acc = rt.groupBy("game_code", "id").agg(F.sum("minutes").alias("minutes"))
    banded = acc.withColumn("band", band_of(F.col("minutes"), edges)).where(F.col("band").isNotNull())
    summary = banded.groupBy("game_code", "band").agg(F.count("*").alias("accounts"), F.sum("minutes").alias("minutes"))
    summary = summary.select("game_code", F.lit(d).alias("report_date"), "band", "accounts", "minutes")
    path = export_tsv(summary, f"{target}/bands/ds={d}")
    return read_tsv(spark, path, PLAY_DURATION_SCHEMA)


def _rank(minutes):
    return (
        F.when(minutes.isNull(), F.lit(None))
        .when(minutes < 10, F.lit("D"))
        .when(minutes < 100, F.lit("C"))
        .when(minutes < 1000, F.lit("B"))
        .otherwise(F.lit("A"))
    )


def engagement_trend(activity: DataFrame, day, n_days: int = 1) -> DataFrame:
    """Each account's rank A-D in this and the previous period and whether play grew."""
    d = as_date(day)
    cur0 = d - dt.timedelta(days=n_days - 1)
    prev0 = d - dt.timedelta(days=2 * n_days - 1)
    rows = activity.where(time_between_days("log_date", prev0, d))
    per_day = role_day_minutes(rows, 1)
    in_cur = F.col("day") >= F.lit(cur0)
    acc = per_day.groupBy("game_code", "id").agg(
        F.sum(F.when(~in_cur, F.col("minutes"))).alias("prev_minutes"),
        F.sum(F.when(in_cur, F.col("minutes"))).alias("cur_minutes"),
    )
    level = {"D": 0, "C": 1, "B": 2, "A": 3}
    lv = F.create_map(*[x for k, v in level.items() for x in (F.lit(k), F.lit(v))])
    out = acc.withColumn("prev_rank", _rank(F.col("prev_minutes"))).withColumn("cur_rank", _rank(F.col("cur_minutes")))
    trend = (
        F.when(F.col("prev_rank").isNull(), F.lit("INCR"))
        .when(F.col("cur_rank").isNull(), F.lit("DECR"))
        .when(lv[F.col("cur_rank")] > lv[F.col("prev_rank")], F.lit("INCR"))
        .when(lv[F.col("cur_rank")] < lv[F.col("prev_rank")], F.lit("DECR"))
        .otherwise(F.lit("STABLE"))
    )
    return out.select("game_code", "id", "prev_minutes", "cur_minutes", "prev_rank", "cur_rank", trend.alias("trend"))


def playing_time_trend(spark: SparkSession, root: str, day=DEFAULT_DAY, n_days: int = 1) -> DataFrame:
    """Rank of each account's playing time against the previous period: more, less or stable."""
    return engagement_trend(tables.activity(spark, root), day, n_days)


# ---------------------------------------------------------------- exports of the legacy summaries

PLAY_FREQUENCY_SCHEMA = "game_code string, report_date date, timing string, measure string, value bigint, accounts bigint"


def frequency_histograms(activity: DataFrame, report_date, timing: str = "a7") -> DataFrame:
    d = as_date(report_date)
    first, last = union_bounds(d, [timing])
    logins = distinct_rows(activity.where(
        time_between_days("log_date", first, last) & (F.col("action") == "login") & nonempty("id")
    ), ["game_code", "id", "log_date"])
    per = logins.groupBy("game_code", "id").agg(
        F.count("*").alias("logins"), F.count_distinct(F.to_date("log_date")).alias("days")
    )
    hist = per.select(
        "game_code",
        F.explode(F.array(
            F.struct(F.lit("logins").alias("measure"), F.col("logins").cast("long").alias("value")),
            F.struct(F.lit("days").alias("measure"), F.col("days").cast("long").alias("value")),
        )).alias("m"),
    ).groupBy("game_code", "m.measure", "m.value").agg(F.count("*").alias("accounts"))
    return hist.select("game_code", F.lit(d).alias("report_date"), F.lit(timing).alias("timing"), "measure", "value", "accounts")


def play_frequency_export(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timing: str = "a7",
                          out: str | None = None) -> DataFrame:
    """Accounts by number of logins and by number of login days in a window, exported as TSV."""
    hist = frequency_histograms(tables.activity(spark, root), report_date, timing)
    path = export_tsv(hist, out or run_folder(spark, "play_frequency_export"))
    return read_tsv(spark, path, PLAY_FREQUENCY_SCHEMA)


USER_SUMMARY_SCHEMA = (
    "game_code string, report_date date, n_days int, active bigint, new_users bigint, new_roles bigint, "
    "retained bigint, churned bigint"
)


def user_summary(activity: DataFrame, report_date, spans=(1, 7, 30)) -> DataFrame:
    d = as_date(report_date)
    first = d - dt.timedelta(days=2 * max(spans) - 1)
    counts = churn_counts(_entity_days(activity, "id", first, d), d, spans)
    acc_first = _entity_days(activity, "id", last=d).groupBy("game_code", "entity").agg(F.min("day").alias("f"))
    pair_first = (
        activity.where(time_before_day_end("log_date", d) & nonempty("id") & nonempty("sid") & nonempty("rid"))
        .groupBy("game_code", "sid", "rid").agg(F.min(F.to_date("log_date")).alias("f"))
    )
    span_arr = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(d - dt.timedelta(days=n - 1)).alias("s")) for n in spans])

    def per_span(df, name):
        return df.where(F.col("f") >= F.lit(d - dt.timedelta(days=max(spans) - 1))).select(
            "game_code", "f", F.explode(span_arr).alias("x")
        ).where(F.col("f") >= F.col("x.s")).groupBy("game_code", F.col("x.n").alias("n_days")).agg(F.count("*").alias(name))

    grid = tables.titles(activity).select("game_code", F.explode(F.array(*[F.lit(n) for n in spans])).alias("n_days"))
    out = grid.join(counts, ["game_code", "n_days"], "left").join(per_span(acc_first, "new_users"), ["game_code", "n_days"], "left")
    out = out.join(per_span(pair_first, "new_roles"), ["game_code", "n_days"], "left").fillna(0)
    return out.select(
        "game_code", F.lit(d).alias("report_date"), F.col("n_days").cast("int").alias("n_days"), "active", "new_users",
        "new_roles", "retained", (F.col("previous") - F.col("retained")).alias("churned"),
    )


def user_summary_export(spark: SparkSession, root: str, report_date=DEFAULT_DATE, spans=(1, 7, 30),
                        out: str | None = None) -> DataFrame:
    """Legacy user summary per window (active, new, roles, retained, churned) exported as TSV with a header."""
    summary = user_summary(tables.activity(spark, root), report_date, spans)
    path = export_tsv(summary, out or run_folder(spark, "user_summary_export"))
    return read_tsv(spark, path, USER_SUMMARY_SCHEMA)


PAYING_SUMMARY_SCHEMA = (
    "game_code string, report_date date, timing string, paying_user bigint, gross_revenue decimal(20,4), "
    "first_user bigint, first_revenue decimal(20,4)"
)


def paying_summary(payment: DataFrame, report_date, timings=("a1", "a7", "a30")) -> DataFrame:
    d = as_date(report_date)
    first, last = union_bounds(d, timings)
    pays = distinct_rows(payment.where(time_between_days("log_date", first, last)),
                         ["game_code", "id", "log_date", "gross_amt", "first_pay"]).select(
        "game_code", "id", F.to_date("log_date").alias("day"), F.col("gross_amt").cast(MONEY).alias("gross"),
        (F.coalesce(F.col("first_pay"), F.lit(0)) > 0).alias("flag"),
    )
    good_id = nonempty("id")
    tagged = tag_windows(pays, "day", d, timings)
    return tagged.groupBy("game_code", "timing").agg(
        F.count_distinct(F.when(good_id, F.col("id"))).alias("paying_user"),
        money_sum("gross").alias("gross_revenue"),
        F.count_distinct(F.when(good_id & F.col("flag"), F.col("id"))).alias("first_user"),
        money_sum(F.when(F.col("flag"), F.col("gross"))).alias("first_revenue"),
    ).select("game_code", F.lit(d).alias("report_date"), "timing", "paying_user", "gross_revenue", "first_user",
             "first_revenue")


def paying_summary_export(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=("a1", "a7", "a30"),
                          out: str | None = None) -> DataFrame:
    """Payers and revenue beside those of source-flagged first payments, exported as TSV."""
    summary = paying_summary(tables.payments(spark, root), report_date, timings)
    path = export_tsv(summary, out or run_folder(spark, "paying_summary_export"))
    return read_tsv(spark, path, PAYING_SUMMARY_SCHEMA)


# ---------------------------------------------------------------- spenders and currency

HORIZONS = (("d0", 0), ("d3", 3), ("d7", 7), ("d30", 30), ("all", None))


def _horizon_array(d: dt.date):
    return F.array(*[
        F.struct(F.lit(name).alias("horizon"),
                 F.lit(d - dt.timedelta(days=n) if n is not None else dt.date(1900, 1, 1)).alias("h_start"))
        for name, n in HORIZONS
    ])


def top_spenders(activity: DataFrame, payment: DataFrame, report_date, k: int = 20) -> DataFrame:
    """Top roles by lifetime charge among roles registered within each horizon, with today's charge."""
    d = as_date(report_date)
    role_ok = nonempty("id") & nonempty("sid") & nonempty("rid")
    reg = activity.where(time_before_day_end("log_date", d) & role_ok).groupBy(*ROLE).agg(
        F.min(F.to_date("log_date")).alias("reg_day")
    )
    pays = distinct_rows(payment.where(time_before_day_end("log_date", d) & role_ok), [*ROLE, "log_date", "net_amt"])
    charge = pays.groupBy(*ROLE).agg(
        F.sum(F.coalesce(F.col("net_amt").cast(MONEY), F.lit(0).cast(MONEY))).cast(MONEY).alias("charge"),
        money_sum(F.when(F.to_date("log_date") == F.lit(d), F.coalesce(F.col("net_amt").cast(MONEY), F.lit(0).cast(MONEY))))
        .alias("today"),
    ).where(F.col("charge") > 0)
    cand = charge.join(reg, ROLE).select("*", F.explode(_horizon_array(d)).alias("h")).where(
        F.col("reg_day") >= F.col("h.h_start")
    ).select(*ROLE, "charge", "today", F.col("h.horizon").alias("horizon"))
    w = Window.partitionBy("game_code", "horizon").orderBy(F.col("charge").desc(), "id", "sid", "rid")
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("game_code", "horizon", F.col("rank").cast("int").alias("rank"), "id", "sid", "rid", "charge",
                         "today")


def vip_user_report(spark: SparkSession, root: str, report_date=DEFAULT_DATE, k: int = 20) -> DataFrame:
    """Top 20 roles by lifetime charge per registration horizon."""
    return top_spenders(tables.activity(spark, root), tables.payments(spark, root), report_date, k)


def level_band(level):
    """'1-10', then five-level bands to 40, then each level alone; null below 1."""
    five_lo = F.floor((level - 1) / 5) * 5 + 1
    return (
        F.when(level.isNull() | (level < 1), F.lit(None))
        .when(level <= 10, F.lit("1-10"))
        .when(level <= 40, F.concat(five_lo.cast("string"), F.lit("-"), (five_lo + 4).cast("string")))
        .otherwise(F.concat(level.cast("string"), F.lit("-"), level.cast("string")))
    )


def currency_flow(money_flow: DataFrame, report_date, money_type: str = "diamond") -> DataFrame:
    d = as_date(report_date)
    rows = distinct_rows(money_flow.where(
        time_before_day_end("log_date", d) & (F.col("money_type") == F.lit(money_type)) & (F.col("level") >= 1)
    ), ["game_code", "log_date", "level", "i_money", "add_or_reduce"])
    rows = rows.select("game_code", F.to_date("log_date").alias("day"), level_band(F.col("level")).alias("band"),
                       "i_money", "add_or_reduce")
    tagged = rows.select("*", F.explode(_horizon_array(d)).alias("h")).where(F.col("day") >= F.col("h.h_start"))
    amt = F.col("i_money").cast("decimal(30,6)")
    return tagged.groupBy("game_code", F.col("h.horizon").alias("horizon"), "band").agg(
        F.coalesce(F.sum(F.when(F.col("add_or_reduce") == 0, amt)), F.lit(0)).cast("double").alias("added"),
        F.coalesce(F.sum(F.when(F.col("add_or_reduce") == 1, amt)), F.lit(0)).cast("double").alias("spent"),
    )


def money_flow_report(spark: SparkSession, root: str, report_date=DEFAULT_DATE, money_type: str = "diamond") -> DataFrame:
    """Virtual currency added and spent per level band over five horizons."""
    return currency_flow(tables.money_flow(spark, root), report_date, money_type)


def currency_movements(money_flow: DataFrame, money_type: str = "diamond") -> DataFrame:
    rows = money_flow.where(F.col("money_type") == F.lit(money_type)).dropDuplicates()
    return rows.select(
        "game_code", "log_date", "id", "rid", "level", F.col("i_money").alias("amount"),
        F.col("money_after").alias("balance"), "reason",
        F.when(F.col("add_or_reduce") == 0, F.lit("add")).when(F.col("add_or_reduce") == 1, F.lit("reduce")).alias("direction"),
    )


def money_flow_extract(spark: SparkSession, root: str, money_type: str = "diamond") -> DataFrame:
    """One virtual currency's movements with amount, balance, reason, direction and level."""
    return currency_movements(tables.money_flow(spark, root), money_type)


# Lifetime-charge band edges, in millions of currency units.
SPEND_EDGES_MILLIONS = (0, 1, 2, 5, 10, 20, 50, 100, 300, 30000)


def spend_bands(payment: DataFrame) -> DataFrame:
    role_ok = nonempty("id") & nonempty("sid") & nonempty("rid")
    charge = distinct_rows(payment.where(role_ok), [*ROLE, "net_amt"]).groupBy(*ROLE).agg(
        F.sum(F.coalesce(F.col("net_amt").cast(MONEY), F.lit(0).cast(MONEY))).alias("charge")
    )
    label = None
    for lo, hi in zip(SPEND_EDGES_MILLIONS, SPEND_EDGES_MILLIONS[1:]):
        cond = (F.col("charge") > F.lit(lo * 1_000_000)) & (F.col("charge") <= F.lit(hi * 1_000_000))
        label = F.when(cond, F.lit(f"{lo}-{hi}")) if label is None else label.when(cond, F.lit(f"{lo}-{hi}"))
    banded = charge.withColumn("band", label).where(F.col("band").isNotNull())
    return banded.groupBy("game_code", "band").agg(F.count("*").alias("roles"), money_sum("charge").alias("spend"))


def spend_segments(spark: SparkSession, root: str) -> DataFrame:
    """Roles and their spend per lifetime-charge band."""
    return spend_bands(tables.payments(spark, root))


# ---------------------------------------------------------------- campaigns and audiences


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a lookup only after checking it is small; otherwise leave the join to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def campaign_phases(promotion: DataFrame, as_of) -> DataFrame:
    a = as_date(as_of)
    return promotion.select(
        "promotion_id", "game_code",
        F.explode(F.array(
            F.struct(F.lit(0).alias("phase"), F.date_add("start_date", 1).alias("p_start"), F.lit(a).alias("p_end")),
            F.struct(F.lit(1).alias("phase"), F.date_sub("start_date", F.col("duration") - 1).alias("p_start"),
                     F.col("start_date").alias("p_end")),
            F.struct(F.lit(2).alias("phase"), F.date_add("end_date", 1).alias("p_start"), F.lit(a).alias("p_end")),
        )).alias("ph"),
    ).select("promotion_id", "game_code", "ph.phase", "ph.p_start", "ph.p_end")


def campaign_impact(promotion: DataFrame, members: DataFrame, activity: DataFrame, payment: DataFrame, as_of) -> DataFrame:
    """Per campaign and phase: members, member and title logins, member payers, transactions and revenue."""
    a = as_date(as_of)
    phases = broadcast_if_small(campaign_phases(promotion, a))
    in_phase = F.col("day").between(F.col("p_start"), F.col("p_end"))
    logins = activity.where(
        time_before_day_end("log_date", a) & (F.col("action") == "login") & nonempty("id")
    ).select("game_code", "id", F.to_date("log_date").alias("day")).distinct()
    login_ph = logins.join(phases, "game_code").where(in_phase).select("promotion_id", "phase", "id").distinct()
    mem = members.select("promotion_id", F.trim("id").alias("id")).distinct()
    n_members = mem.groupBy("promotion_id").agg(F.count("*").alias("members"))
    flagged = login_ph.join(mem.withColumn("is_member", F.lit(1)), ["promotion_id", "id"], "left")
    logins_by_phase = flagged.groupBy("promotion_id", "phase").agg(
        F.count("*").alias("all_logins"), F.count("is_member").alias("member_logins")
    )
    pays = distinct_rows(payment.where(time_before_day_end("log_date", a)), ["game_code", "id", "log_date", "gross_amt"]).withColumn(
        "day", F.to_date("log_date"))
    pay_ph = pays.join(phases, "game_code").where(in_phase).join(mem, ["promotion_id", "id"], "left_semi")
    paid = pay_ph.groupBy("promotion_id", "phase").agg(
        F.count_distinct("id").alias("member_payers"), F.count("*").alias("transactions"),
        money_sum(F.col("gross_amt").cast(MONEY)).alias("gross"),
    )
    out = phases.select("promotion_id", "phase").join(n_members, "promotion_id", "left")
    for part in (logins_by_phase, paid):
        out = out.join(part, ["promotion_id", "phase"], "left")
    return out.select(
        "promotion_id", F.col("phase").cast("int").alias("phase"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("members", "member_logins", "all_logins",
                                                                  "member_payers", "transactions")],
        F.coalesce("gross", F.lit(0).cast(MONEY)).alias("gross"),
    )


def promotion_report(spark: SparkSession, root: str, as_of="2025-12-31") -> DataFrame:
    """Campaign impact per phase: before, during and after each promotion."""
    return campaign_impact(
        tables.read_table(spark, root, tables.PROMOTION), tables.read_table(spark, root, tables.PROMOTION_MEMBER),
        tables.activity(spark, root), tables.payments(spark, root), as_of,
    )


def audience(activity: DataFrame, first_day="2025-11-01", last_day="2025-11-30", weekdays=(7, 1),
             hours=(20, 22), text: str = "galaxo") -> DataFrame:
    """Accounts with rows matching a day range, weekdays (1 = Sunday .. 7 = Saturday), hour range and device text."""
    rows = activity.where(
        time_between_days("log_date", first_day, last_day)
        & nonempty("id")
        & F.dayofweek("log_date").isin(*weekdays)
        & F.hour("log_date").between(hours[0], hours[1])
        & F.col("device").isNotNull()
        & F.lower(F.col("device")).contains(text.lower())
    )
    return rows.groupBy("game_code", "id").agg(F.count("*").alias("rows"))


def audience_segment(spark: SparkSession, root: str) -> DataFrame:
    """Accounts seen on weekend evenings in November on a device matching a text."""
    return audience(tables.activity(spark, root))


# ---------------------------------------------------------------- DuckDB check statements

ROLE_PLAYING_TIME_SQL = """
WITH e AS (SELECT DISTINCT * FROM activity_log
           WHERE action IN ('login', 'logout') AND id <> '' AND sid <> '' AND rid <> ''
             AND CAST(log_date AS DATE) = DATE '2025-11-15'),
o AS (SELECT game_code, id, sid, rid, log_date, CASE WHEN action = 'login' THEN 1 ELSE 0 END AS i,
             hour(log_date) * 3600 + minute(log_date) * 60 + microsecond(log_date) / 1e6 AS s FROM e),
n AS (SELECT *, lag(i) OVER w AS pi, lead(i) OVER w AS ni FROM o
      WINDOW w AS (PARTITION BY game_code, id, sid, rid ORDER BY log_date, i DESC)),
k AS (SELECT * FROM n WHERE (i = 1 AND coalesce(ni, 0) <> 1) OR (i = 0 AND coalesce(pi, 1) <> 0)),
p AS (SELECT *, lead(s) OVER w AS ns, lag(i) OVER w AS pk FROM k
      WINDOW w AS (PARTITION BY game_code, id, sid, rid ORDER BY log_date, i DESC))
SELECT game_code, id, sid, rid,
       sum(CASE WHEN i = 1 THEN coalesce(ns, 86400) - s WHEN pk IS NULL THEN s ELSE 0 END) / 60.0 AS minutes
FROM p GROUP BY 1, 2, 3, 4
"""

AUDIENCE_SEGMENT_SQL = """
SELECT game_code, id, count(*) AS rows FROM activity_log
WHERE id <> '' AND CAST(log_date AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND dayofweek(log_date) IN (0, 6) AND hour(log_date) BETWEEN 20 AND 22
  AND device IS NOT NULL AND contains(lower(device), 'galaxo')
GROUP BY 1, 2
"""

MONEY_FLOW_EXTRACT_SQL = """
SELECT game_code, log_date, id, rid, level, i_money AS amount, money_after AS balance, reason,
       CASE add_or_reduce WHEN 0 THEN 'add' WHEN 1 THEN 'reduce' END AS direction
FROM (SELECT DISTINCT * FROM money_flow_log WHERE money_type = 'diamond')
"""

MONEY_FLOW_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM money_flow_log WHERE money_type = 'diamond' AND level >= 1
           AND CAST(log_date AS DATE) <= DATE '2025-12-14'),
b AS (SELECT game_code, CAST(log_date AS DATE) AS d, i_money, add_or_reduce,
             CASE WHEN level <= 10 THEN '1-10'
                  WHEN level <= 40 THEN CAST((level - 1) // 5 * 5 + 1 AS VARCHAR) || '-' || CAST((level - 1) // 5 * 5 + 5 AS VARCHAR)
                  ELSE CAST(level AS VARCHAR) || '-' || CAST(level AS VARCHAR) END AS band FROM r),
h AS (SELECT * FROM (VALUES ('d0', DATE '2025-12-14'), ('d3', DATE '2025-12-11'), ('d7', DATE '2025-12-07'),
                            ('d30', DATE '2025-11-14'), ('all', DATE '0001-01-01')) v(horizon, hs))
SELECT b.game_code, h.horizon, b.band,
       CAST(coalesce(sum(CASE WHEN add_or_reduce = 0 THEN CAST(i_money AS DECIMAL(30,6)) END), 0) AS DOUBLE) AS added,
       CAST(coalesce(sum(CASE WHEN add_or_reduce = 1 THEN CAST(i_money AS DECIMAL(30,6)) END), 0) AS DOUBLE) AS spent
FROM b JOIN h ON b.d >= h.hs GROUP BY 1, 2, 3
"""

SPEND_SEGMENTS_SQL = """
WITH c AS (SELECT game_code, id, sid, rid, sum(CAST(coalesce(net_amt, 0) AS DECIMAL(20,4))) AS charge
           FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '' AND sid <> '' AND rid <> '') GROUP BY 1, 2, 3, 4),
e AS (SELECT * FROM (VALUES (0, 1), (1, 2), (2, 5), (5, 10), (10, 20), (20, 50), (50, 100), (100, 300), (300, 30000)) v(lo, hi))
SELECT c.game_code, CAST(e.lo AS VARCHAR) || '-' || CAST(e.hi AS VARCHAR) AS band, count(*) AS roles,
       CAST(sum(c.charge) AS DECIMAL(20,4)) AS spend
FROM c JOIN e ON c.charge > CAST(e.lo AS BIGINT) * 1000000 AND c.charge <= CAST(e.hi AS BIGINT) * 1000000 GROUP BY 1, 2
"""

PROMOTION_REPORT_SQL = """
WITH ph AS (
  SELECT promotion_id, game_code, 0 AS phase, start_date + 1 AS ps, DATE '2025-12-31' AS pe FROM promotion
  UNION ALL SELECT promotion_id, game_code, 1, start_date - (duration - 1), start_date FROM promotion
  UNION ALL SELECT promotion_id, game_code, 2, end_date + 1, DATE '2025-12-31' FROM promotion),
m AS (SELECT DISTINCT promotion_id, trim(id) AS id FROM promotion_member),
l AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log
      WHERE action = 'login' AND id <> '' AND CAST(log_date AS DATE) <= DATE '2025-12-31'),
lp AS (SELECT DISTINCT ph.promotion_id, ph.phase, l.id FROM l JOIN ph ON l.game_code = ph.game_code AND l.d BETWEEN ph.ps AND ph.pe),
p AS (SELECT DISTINCT * FROM payment_log WHERE CAST(log_date AS DATE) <= DATE '2025-12-31'),
pp AS (SELECT ph.promotion_id, ph.phase, p.id, p.gross_amt FROM p JOIN ph ON p.game_code = ph.game_code
       AND CAST(p.log_date AS DATE) BETWEEN ph.ps AND ph.pe JOIN m ON m.promotion_id = ph.promotion_id AND m.id = p.id)
SELECT ph.promotion_id, CAST(ph.phase AS INTEGER) AS phase,
       (SELECT count(*) FROM m WHERE m.promotion_id = ph.promotion_id) AS members,
       (SELECT count(*) FROM lp JOIN m USING (promotion_id, id) WHERE lp.promotion_id = ph.promotion_id AND lp.phase = ph.phase) AS member_logins,
       (SELECT count(*) FROM lp WHERE lp.promotion_id = ph.promotion_id AND lp.phase = ph.phase) AS all_logins,
       (SELECT count(DISTINCT id) FROM pp WHERE pp.promotion_id = ph.promotion_id AND pp.phase = ph.phase) AS member_payers,
       (SELECT count(*) FROM pp WHERE pp.promotion_id = ph.promotion_id AND pp.phase = ph.phase) AS transactions,
       (SELECT CAST(coalesce(sum(CAST(gross_amt AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) FROM pp
         WHERE pp.promotion_id = ph.promotion_id AND pp.phase = ph.phase) AS gross
FROM ph
"""

VIP_USER_REPORT_SQL = """
WITH reg AS (SELECT game_code, id, sid, rid, min(CAST(log_date AS DATE)) AS rd FROM activity_log
             WHERE id <> '' AND sid <> '' AND rid <> '' AND CAST(log_date AS DATE) <= DATE '2025-12-14' GROUP BY 1, 2, 3, 4),
c AS (SELECT game_code, id, sid, rid, sum(CAST(coalesce(net_amt, 0) AS DECIMAL(20,4))) AS charge,
             sum(CASE WHEN CAST(log_date AS DATE) = DATE '2025-12-14' THEN CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) ELSE 0 END) AS today
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '' AND sid <> '' AND rid <> ''
            AND CAST(log_date AS DATE) <= DATE '2025-12-14') GROUP BY 1, 2, 3, 4),
h AS (SELECT * FROM (VALUES ('d0', DATE '2025-12-14'), ('d3', DATE '2025-12-11'), ('d7', DATE '2025-12-07'),
                            ('d30', DATE '2025-11-14'), ('all', DATE '0001-01-01')) v(horizon, hs)),
r AS (SELECT c.game_code, h.horizon, c.id, c.sid, c.rid, c.charge, c.today,
             row_number() OVER (PARTITION BY c.game_code, h.horizon ORDER BY c.charge DESC, c.id, c.sid, c.rid) AS rank
      FROM c JOIN reg USING (game_code, id, sid, rid) JOIN h ON reg.rd >= h.hs WHERE c.charge > 0)
SELECT game_code, horizon, CAST(rank AS INTEGER) AS rank, id, sid, rid, CAST(charge AS DECIMAL(20,4)) AS charge,
       CAST(today AS DECIMAL(20,4)) AS today
FROM r WHERE rank <= 20
"""

PAYING_SUMMARY_EXPORT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_log WHERE CAST(log_date AS DATE) BETWEEN DATE '2025-11-15' AND DATE '2025-12-14'),
w AS (SELECT * FROM (VALUES ('a1', DATE '2025-12-14'), ('a7', DATE '2025-12-08'), ('a30', DATE '2025-11-15')) v(timing, ws))
SELECT p.game_code, DATE '2025-12-14' AS report_date, w.timing,
       count(DISTINCT CASE WHEN p.id <> '' THEN p.id END) AS paying_user,
       CAST(coalesce(sum(CAST(p.gross_amt AS DECIMAL(20,4))), 0) AS DECIMAL(20,4)) AS gross_revenue,
       count(DISTINCT CASE WHEN p.id <> '' AND coalesce(p.first_pay, 0) > 0 THEN p.id END) AS first_user,
       CAST(coalesce(sum(CASE WHEN coalesce(p.first_pay, 0) > 0 THEN CAST(p.gross_amt AS DECIMAL(20,4)) END), 0) AS DECIMAL(20,4))
         AS first_revenue
FROM p JOIN w ON CAST(p.log_date AS DATE) BETWEEN w.ws AND DATE '2025-12-14'
GROUP BY 1, 2, 3
"""

PLAY_FREQUENCY_EXPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM activity_log WHERE action = 'login' AND id <> ''
           AND CAST(log_date AS DATE) BETWEEN DATE '2025-12-08' AND DATE '2025-12-14'),
a AS (SELECT game_code, id, count(*) AS logins, count(DISTINCT CAST(log_date AS DATE)) AS days FROM l GROUP BY 1, 2)
SELECT game_code, DATE '2025-12-14' AS report_date, 'a7' AS timing, 'logins' AS measure, CAST(logins AS BIGINT) AS value,
       count(*) AS accounts FROM a GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT game_code, DATE '2025-12-14', 'a7', 'days', CAST(days AS BIGINT), count(*) FROM a GROUP BY 1, 2, 3, 4, 5
"""

USER_SUMMARY_EXPORT_SQL = """
WITH s AS (SELECT n, DATE '2025-12-14' - (n - 1) AS c0, DATE '2025-12-14' - (2 * n - 1) AS p0, DATE '2025-12-14' - n AS p1
           FROM (VALUES (1), (7), (30)) v(n)),
e AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log
      WHERE id <> '' AND CAST(log_date AS DATE) <= DATE '2025-12-14'),
f AS (SELECT game_code, id, min(d) AS fd FROM e GROUP BY 1, 2),
r AS (SELECT game_code, sid, rid, min(CAST(log_date AS DATE)) AS fd FROM activity_log
      WHERE id <> '' AND sid <> '' AND rid <> '' AND CAST(log_date AS DATE) <= DATE '2025-12-14' GROUP BY 1, 2, 3),
g AS (SELECT t.game_code, s.* FROM (SELECT DISTINCT game_code FROM activity_log) t, s),
fl AS (SELECT g.game_code, g.n, e.id, max(CASE WHEN e.d >= g.c0 THEN 1 ELSE 0 END) AS cur,
              max(CASE WHEN e.d BETWEEN g.p0 AND g.p1 THEN 1 ELSE 0 END) AS prev
       FROM g JOIN e ON e.game_code = g.game_code AND e.d >= g.p0 GROUP BY 1, 2, 3)
SELECT g.game_code, DATE '2025-12-14' AS report_date, CAST(g.n AS INTEGER) AS n_days,
       (SELECT CAST(coalesce(sum(cur), 0) AS BIGINT) FROM fl WHERE fl.game_code = g.game_code AND fl.n = g.n) AS active,
       (SELECT count(*) FROM f WHERE f.game_code = g.game_code AND f.fd >= g.c0) AS new_users,
       (SELECT count(*) FROM r WHERE r.game_code = g.game_code AND r.fd >= g.c0) AS new_roles,
       (SELECT CAST(coalesce(sum(cur * prev), 0) AS BIGINT) FROM fl WHERE fl.game_code = g.game_code AND fl.n = g.n) AS retained,
       (SELECT CAST(coalesce(sum(prev) - sum(cur * prev), 0) AS BIGINT) FROM fl WHERE fl.game_code = g.game_code AND fl.n = g.n)
         AS churned
FROM g
"""

DURATION_HISTOGRAM_SQL = f"""
WITH rm AS ({ROLE_PLAYING_TIME_SQL}),
a AS (SELECT game_code, id, sum(minutes) AS m FROM rm GROUP BY 1, 2),
b AS (SELECT game_code, m, CASE WHEN m < 10 THEN '0x10' WHEN m < 30 THEN '10x30' WHEN m < 60 THEN '30x60'
                                WHEN m < 120 THEN '60x120' WHEN m < 100000 THEN '120x100000' END AS band FROM a)
SELECT game_code, DATE '2025-11-15' AS report_date, band, count(*) AS accounts FROM b WHERE band IS NOT NULL GROUP BY 1, 2, 3
"""

PLAY_DURATION_EXPORT_SQL = f"""
WITH rm AS ({ROLE_PLAYING_TIME_SQL}),
a AS (SELECT game_code, id, sum(minutes) AS m FROM rm GROUP BY 1, 2),
b AS (SELECT game_code, m, CASE WHEN m < 10 THEN '0x10' WHEN m < 30 THEN '10x30' WHEN m < 60 THEN '30x60'
                                WHEN m < 120 THEN '60x120' WHEN m < 100000 THEN '120x100000' END AS band FROM a)
SELECT game_code, DATE '2025-11-15' AS report_date, band, count(*) AS accounts, sum(m) AS minutes
FROM b WHERE band IS NOT NULL GROUP BY 1, 2, 3
"""

PLAYING_TIME_TREND_SQL = """
WITH e AS (SELECT DISTINCT * FROM activity_log
           WHERE action IN ('login', 'logout') AND id <> '' AND sid <> '' AND rid <> ''
             AND CAST(log_date AS DATE) BETWEEN DATE '2025-11-14' AND DATE '2025-11-15'),
o AS (SELECT game_code, id, sid, rid, CAST(log_date AS DATE) AS day, log_date, CASE WHEN action = 'login' THEN 1 ELSE 0 END AS i,
             hour(log_date) * 3600 + minute(log_date) * 60 + second(log_date) AS s FROM e),
n AS (SELECT *, lag(i) OVER w AS pi, lead(i) OVER w AS ni FROM o
      WINDOW w AS (PARTITION BY game_code, id, sid, rid, day ORDER BY log_date, i DESC)),
k AS (SELECT * FROM n WHERE (i = 1 AND coalesce(ni, 0) <> 1) OR (i = 0 AND coalesce(pi, 1) <> 0)),
p AS (SELECT *, lead(s) OVER w AS ns, lag(i) OVER w AS pk FROM k
      WINDOW w AS (PARTITION BY game_code, id, sid, rid, day ORDER BY log_date, i DESC)),
rm AS (SELECT game_code, id, day,
              sum(CASE WHEN i = 1 THEN coalesce(ns, 86400) - s WHEN pk IS NULL THEN s ELSE 0 END) / 60.0 AS minutes
       FROM p GROUP BY game_code, id, sid, rid, day),
a AS (SELECT game_code, id, sum(CASE WHEN day < DATE '2025-11-15' THEN minutes END) AS prev_minutes,
             sum(CASE WHEN day = DATE '2025-11-15' THEN minutes END) AS cur_minutes FROM rm GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN prev_minutes IS NULL THEN NULL WHEN prev_minutes < 10 THEN 'D' WHEN prev_minutes < 100 THEN 'C'
                     WHEN prev_minutes < 1000 THEN 'B' ELSE 'A' END AS prev_rank,
                CASE WHEN cur_minutes IS NULL THEN NULL WHEN cur_minutes < 10 THEN 'D' WHEN cur_minutes < 100 THEN 'C'
                     WHEN cur_minutes < 1000 THEN 'B' ELSE 'A' END AS cur_rank FROM a)
SELECT game_code, id, prev_minutes, cur_minutes, prev_rank, cur_rank,
       CASE WHEN prev_rank IS NULL THEN 'INCR' WHEN cur_rank IS NULL THEN 'DECR'
            WHEN cur_rank < prev_rank THEN 'INCR' WHEN cur_rank > prev_rank THEN 'DECR' ELSE 'STABLE' END AS trend
FROM r
"""
