"""KPIs by dimension: server, channel, package, operating system, device, brand and country.

A user counts in every group it has rows in (except where one OS per user is
asked for). Null or empty group values become ``other`` before grouping, so
unknowns are retained and counted like any group. Counts are aggregated per
(title, timing, group, entity) first, which combines map-side; a hot group (one
busy server) is spread across tasks by the entity part of the shuffle key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.clean import IOS_NAMES_STRICT, blank_to, device_brand, floor_minutes, fold_os, nonempty
from playpulse.functions.money import MONEY, money_sum, pct
from playpulse.functions.periods import (
    as_date,
    kpi_id,
    lag_day,
    time_between_days,
    union_bounds,
)
from playpulse.operators.packing import pack_json
from playpulse.operators.windows import fill_grid, tag_windows, title_grid
from playpulse.plans import volume
from playpulse.plans.volume import first_days, window_rows
from playpulse.sinks.store import upsert
from playpulse.session import run_folder
from playpulse.sources import tables
from playpulse.sources.text import SDK_LOGIN_FIELDS, SDK_PAYMENT_FIELDS, parse_json_lines

DEFAULT_DATE = "2025-12-14"
SHORT_TIMINGS = ("a1", "a7", "a30")

# KPI id bases used by the grouped report.
ACTIVE, PAYERS, NET, GROSS, RETENTION_RATE = 10000, 15000, 16000, 52000, 29000
# Further KPI id bases the grouped report can add on request.
NEW_USERS, FIRST_PAYERS, FIRST_NET, FIRST_GROSS = 11000, 19000, 20000, 53000
NEW_PAYERS, NEW_NET, NEW_GROSS = 25000, 26000, 54000
NEW_RETAINED, NEW_RETENTION_RATE, FIRST_CHARGE_RETENTION_RATE = 27000, 28000, 32000
ACU, PCU = 30000, 31000
EXTRA_GROUP_KPIS = (NEW_USERS, FIRST_PAYERS, FIRST_NET, FIRST_GROSS, NEW_PAYERS, NEW_NET, NEW_GROSS, NEW_RETAINED,
                    NEW_RETENTION_RATE, FIRST_CHARGE_RETENTION_RATE, ACU, PCU)
COUNT_KPIS = (ACTIVE, PAYERS, NEW_USERS, FIRST_PAYERS, NEW_PAYERS, NEW_RETAINED, PCU)
#: Counts, money and rates side by side, none of them rounded.
EXACT = "decimal(38,8)"


# ---------------------------------------------------------------- grouped KPIs


def _long_rows(df: DataFrame, measures: dict[int, str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(b).alias("base"), F.col(c).cast(EXACT).alias("value")) for b, c in measures.items()])
    return df.select("game_code", "timing", "grp", F.explode(pairs).alias("m")).select(
        "game_code", "timing", "grp", "m.base", "m.value")


def extra_grouped_measures(activity: DataFrame, payment: DataFrame, ccu: DataFrame | None, report_date, timings,
                           dimension: str, kpis) -> DataFrame | None:
    """Further per-group KPIs: new users, first-charge and new-user revenue, their retention, CCU by server.

    New users count in the groups of their rows in the window; first-time and
    new-user payments keep the group of their own payment row; cohorts of the
    lag day are grouped by that day's rows and retained only in the same group.
    ACU and PCU need the server dimension.
    """
    d = as_date(report_date)
    wanted = set(kpis)
    grp = blank_to(dimension).alias("grp")
    first, last = union_bounds(d, timings)
    lags = {t: lag_day(d, t) for t in timings}
    reach = min(first, min(lags.values()))
    reg = first_days(activity, ["id"], until=last).where(F.col("first_day") >= F.lit(reach))
    firsts = first_days(payment, ["id"], until=last).where(F.col("first_day") >= F.lit(reach))
    in_w = F.col("first_day").between(F.col("w_start"), F.col("w_end"))
    parts = []
    if NEW_USERS in wanted:
        acts = tag_windows(window_rows(activity, d, timings).select("game_code", "id", "day", grp), "day", d, timings)
        new = acts.join(reg, ["game_code", "id"]).where(in_w).groupBy("game_code", "timing", "grp").agg(
            F.count_distinct("id").alias("n"))
        parts.append(_long_rows(new, {NEW_USERS: "n"}))
    pay_bases = wanted & {FIRST_PAYERS, FIRST_NET, FIRST_GROSS, NEW_PAYERS, NEW_NET, NEW_GROSS}
    if pay_bases:
        pays = tables.payment_rows(payment, "id", time_between_days("log_date", first, last), keep=[dimension]).select(
            "game_code", "id", "day", "net", "gross", grp)
        tagged = tag_windows(pays, "day", d, timings)
        for ledger, bases in ((firsts, (FIRST_PAYERS, FIRST_NET, FIRST_GROSS)), (reg, (NEW_PAYERS, NEW_NET, NEW_GROSS))):
            if wanted & set(bases):
                agg = tagged.join(ledger, ["game_code", "id"]).where(in_w).groupBy("game_code", "timing", "grp").agg(
                    F.count_distinct("id").alias("n"), money_sum("net").alias("net"), money_sum("gross").alias("gross"))
                parts.append(_long_rows(agg, {b: c for b, c in zip(bases, ("n", "net", "gross")) if b in wanted}))

    def cohort_rates(events: DataFrame, ledger: DataFrame, retained_base, rate_base):
        rows = events.where(time_between_days("log_date", reach, d) & nonempty("id")).select(
            "game_code", "id", F.to_date("log_date").alias("day"), grp)
        per = rows.groupBy("game_code", "id", "grp").agg(
            F.max((F.col("day") == F.lit(d)).cast("int")).alias("back"),
            *[F.max((F.col("day") == F.lit(lag)).cast("int")).alias(f"c_{t}") for t, lag in lags.items()],
        ).join(ledger, ["game_code", "id"])
        arr = F.array(*[F.struct(F.lit(t).alias("timing"), F.lit(lags[t]).alias("lag"), F.col(f"c_{t}").alias("c"))
                        for t in timings])
        cohort = per.select("game_code", "grp", "back", "first_day", F.explode(arr).alias("x")).where(
            (F.col("x.c") == 1) & (F.col("first_day") == F.col("x.lag")))
        counted = cohort.groupBy("game_code", F.col("x.timing").alias("timing"), "grp").agg(
            F.sum("back").alias("r"), pct(F.sum("back"), F.count("*")).alias("rate"))
        measures = {b: c for b, c in ((retained_base, "r"), (rate_base, "rate")) if b is not None and b in wanted}
        return _long_rows(counted, measures)

    if wanted & {NEW_RETAINED, NEW_RETENTION_RATE}:
        parts.append(cohort_rates(activity, reg, NEW_RETAINED, NEW_RETENTION_RATE))
    if FIRST_CHARGE_RETENTION_RATE in wanted:
        parts.append(cohort_rates(payment, firsts, None, FIRST_CHARGE_RETENTION_RATE))
    if wanted & {ACU, PCU}:
        if dimension != "sid" or ccu is None:
            raise ValueError("ACU and PCU by group need the server dimension and the CCU table")
        samples = ccu.where(time_between_days("log_date", first, last) & (F.col("sid") != "all") & F.col("ccu").isNotNull())
        per_os = samples.groupBy("game_code", "sid", "os", floor_minutes("log_date", 5).alias("bucket")).agg(
            F.max("ccu").alias("ccu"))
        per_server = per_os.groupBy("game_code", blank_to("sid").alias("grp"), "bucket").agg(F.sum("ccu").alias("total"))
        tagged = tag_windows(per_server.withColumn("day", F.to_date("bucket")), "day", d, timings)
        conc = tagged.groupBy("game_code", "timing", "grp").agg(F.avg("total").alias("acu"), F.max("total").alias("pcu"))
        parts.append(_long_rows(conc, {b: c for b, c in ((ACU, "acu"), (PCU, "pcu")) if b in wanted}))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def grouped_measures(activity: DataFrame, payment: DataFrame, report_date, timings, dimension: str = "sid",
                     extra=(), ccu: DataFrame | None = None) -> DataFrame:
    """Long rows (game_code, kpi_id, grp, value) of actives, payers, revenue and retention per group.

    ``extra`` adds any of ``EXTRA_GROUP_KPIS``.
    """
    d = as_date(report_date)
    grp = blank_to(dimension).alias("grp")
    acts = window_rows(activity, d, timings).select("game_code", "id", "day", grp)
    active = tag_windows(acts, "day", d, timings).groupBy("game_code", "timing", "grp").agg(
        F.count_distinct("id").cast("double").alias("value")
    ).withColumn("base", F.lit(ACTIVE))
    first, last = union_bounds(d, timings)
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", first, last), keep=[dimension]).select(
        "game_code", "id", "day", "net", "gross", grp
    )
    paid = tag_windows(pays, "day", d, timings).groupBy("game_code", "timing", "grp").agg(
        F.count_distinct("id").alias("payers"), money_sum("net").alias("net"), money_sum("gross").alias("gross")
    )
    pay_rows = paid.select(
        "game_code", "timing", "grp",
        F.explode(F.array(
            F.struct(F.lit(PAYERS).alias("base"), F.col("payers").cast(EXACT).alias("value")),
            F.struct(F.lit(NET).alias("base"), F.col("net").cast(EXACT).alias("value")),
            F.struct(F.lit(GROSS).alias("base"), F.col("gross").cast(EXACT).alias("value")),
        )).alias("m"),
    ).select("game_code", "timing", "grp", "m.value", "m.base")
    # Retention within the same group: (account, group) active on the lag day and on D.
    lags = {t: lag_day(d, t) for t in timings}
    lag_first = min(lags.values())
    days = activity.where(time_between_days("log_date", lag_first, d) & nonempty("id")).select(
        "game_code", "id", F.to_date("log_date").alias("day"), grp
    )
    per = days.groupBy("game_code", "id", "grp").agg(
        F.max((F.col("day") == F.lit(d)).cast("int")).alias("back"),
        *[F.max((F.col("day") == F.lit(lag)).cast("int")).alias(f"c_{t}") for t, lag in lags.items()],
    )
    ret = per.select(
        "game_code", "grp", "back",
        F.explode(F.array(*[F.struct(F.lit(t).alias("timing"), F.col(f"c_{t}").alias("c")) for t in timings])).alias("x"),
    ).where(F.col("x.c") == 1)
    rate = ret.groupBy("game_code", F.col("x.timing").alias("timing"), "grp").agg(
        pct(F.sum("back"), F.count("*")).alias("value")
    ).withColumn("base", F.lit(RETENTION_RATE))
    cols = ["game_code", "timing", "grp", "base", "value"]
    exact = lambda rows: rows.withColumn("value", F.col("value").cast(EXACT)).select(*cols)
    allm = exact(active).unionByName(exact(pay_rows)).unionByName(exact(rate))
    more = extra_grouped_measures(activity, payment, ccu, d, timings, dimension, extra) if extra else None
    if more is not None:
        allm = allm.unionByName(exact(more))
    offsets = F.create_map(*[x for t in timings for x in (F.lit(t), F.lit(kpi_id(0, t)))])
    return allm.select("game_code", (F.col("base") + offsets[F.col("timing")]).cast("int").alias("kpi_id"), "grp", "value",
                       F.col("base"))


def _value_for_json(df: DataFrame) -> DataFrame:
    """Counts as whole numbers, money and rates as decimals."""
    is_count = F.col("base").isin(*COUNT_KPIS)
    return df.withColumn("n", F.when(is_count, F.col("value").cast("long"))).withColumn(
        "x", F.when(~is_count, F.col("value").cast("decimal(38,8)"))
    )


def pack_grouped(measures: DataFrame) -> DataFrame:
    v = _value_for_json(measures)
    counts = pack_json(v.where(F.col("n").isNotNull()), ["game_code", "kpi_id"], "grp", "n")
    others = pack_json(v.where(F.col("x").isNotNull()), ["game_code", "kpi_id"], "grp", "x")
    return counts.unionByName(others)


def group_kpis(activity: DataFrame, payment: DataFrame, report_date, timings=("a1", "a7"), dimension: str = "sid",
               extra=(), ccu: DataFrame | None = None) -> DataFrame:
    packed = pack_grouped(grouped_measures(activity, payment, report_date, timings, dimension, extra, ccu))
    return packed.select(
        F.lit("ingame").alias("source"), "game_code", F.lit(as_date(report_date)).alias("report_date"),
        F.lit(dimension).alias("dimension"), "kpi_id", "kpi_value",
    )


def group_kpi_daily_report(
    spark: SparkSession, root: str, report_date=DEFAULT_DATE, dimension: str = "sid", timings=("a1", "a7"),
    store: str | None = None, extra=(),
) -> DataFrame:
    """Daily KPIs per server, channel or package, one JSON object per KPI, upserted into a store.

    ``extra`` adds further KPIs by group (see ``EXTRA_GROUP_KPIS``).
    """
    ccu = tables.ccu(spark, root) if set(extra) & {ACU, PCU} else None
    batch = group_kpis(tables.activity(spark, root), tables.payments(spark, root), report_date, timings, dimension,
                       extra, ccu)
    target = store or run_folder(spark, "group_kpi_daily_report")
    return upsert(spark, batch, target, ["source", "game_code", "report_date", "dimension", "kpi_id"])


def kpi_group_pack(spark: SparkSession, root: str, report_date=DEFAULT_DATE) -> DataFrame:
    """Distinct accounts active on the day per server, packed as one JSON object per title."""
    act = tables.activity(spark, root)
    d = as_date(report_date)
    counts = window_rows(act, d, ["a1"]).groupBy("game_code", blank_to("sid").alias("grp")).agg(
        F.count_distinct("id").alias("value")
    )
    packed = pack_json(counts, ["game_code"], "grp", "value")
    return packed.select(
        "game_code", F.lit(d).alias("report_date"), F.lit(kpi_id(ACTIVE, "a1")).alias("kpi_id"), "kpi_value"
    )


# ---------------------------------------------------------------- operating system


def os_kpis(activity: DataFrame, payment: DataFrame, report_date, timings=SHORT_TIMINGS) -> DataFrame:
    """Active accounts with one OS each per window (ios over android over other), payers and revenue by OS."""
    d = as_date(report_date)
    os_f = fold_os("os")
    acts = window_rows(activity, d, timings).select("game_code", "id", "day", os_f.alias("os_f"))
    per = tag_windows(acts, "day", d, timings).groupBy("game_code", "timing", "id").agg(
        F.max((F.col("os_f") == "ios").cast("int")).alias("i"), F.max((F.col("os_f") == "android").cast("int")).alias("a")
    )
    one_os = F.when(F.col("i") == 1, "ios").when(F.col("a") == 1, "android").otherwise("other")
    active = per.groupBy("game_code", "timing", one_os.alias("os")).agg(F.count("*").alias("active"))
    first, last = union_bounds(d, timings)
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", first, last), keep=["os"]).select(
        "game_code", "id", "day", "net", os_f.alias("os")
    )
    paid = tag_windows(pays, "day", d, timings).groupBy("game_code", "timing", "os").agg(
        F.count_distinct("id").alias("payers"), money_sum("net").alias("net_revenue")
    )
    both = active.join(paid, ["game_code", "timing", "os"], "full")
    return both.select(
        "game_code", F.lit(d).alias("report_date"), "timing", "os",
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("payers", F.lit(0)).alias("payers"),
        F.coalesce("net_revenue", F.lit(0).cast(MONEY)).alias("net_revenue"),
    )


def os_kpi_report(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=SHORT_TIMINGS) -> DataFrame:
    """Actives, payers and revenue by folded OS name."""
    return os_kpis(tables.activity(spark, root), tables.payments(spark, root), report_date, timings)


def platform_kpis(activity: DataFrame, payment: DataFrame, report_date, timings=SHORT_TIMINGS) -> DataFrame:
    """Per OS (strict folding): actives, payers, revenue, new accounts, first-time payers and their revenue."""
    d = as_date(report_date)
    first, last = union_bounds(d, timings)
    os_f = fold_os("os", IOS_NAMES_STRICT).alias("os")
    reg = first_days(activity, ["id"], until=last).where(F.col("first_day") >= F.lit(first))
    acts = window_rows(activity, d, timings).select("game_code", "id", "day", os_f)
    act_ids = tag_windows(acts, "day", d, timings).select("game_code", "timing", "w_start", "w_end", "os", "id").distinct()
    act_ids = act_ids.join(reg, ["game_code", "id"], "left")
    is_new = F.col("first_day").between(F.col("w_start"), F.col("w_end"))
    active = act_ids.groupBy("game_code", "timing", "os").agg(
        F.count("*").alias("active"), F.count_if(F.coalesce(is_new, F.lit(False))).alias("new_accounts")
    )
    firsts = first_days(payment, ["id"], until=last).where(F.col("first_day") >= F.lit(first))
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", first, last), keep=["os"]).select(
        "game_code", "id", "day", "net", os_f
    )
    per_payer = tag_windows(pays, "day", d, timings).groupBy("game_code", "timing", "w_start", "w_end", "os", "id").agg(
        F.sum("net").alias("net")
    ).join(firsts, ["game_code", "id"], "left")
    first_pay = F.coalesce(is_new, F.lit(False))
    paid = per_payer.groupBy("game_code", "timing", "os").agg(
        F.count("*").alias("payers"), money_sum("net").alias("net_revenue"),
        F.count_if(first_pay).alias("first_payers"), money_sum(F.when(first_pay, F.col("net"))).alias("first_revenue"),
    )
    both = active.join(paid, ["game_code", "timing", "os"], "full")
    zero = F.lit(0).cast(MONEY)
    return both.select(
        "game_code", F.lit(d).alias("report_date"), "timing", "os",
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("payers", F.lit(0)).alias("payers"),
        F.coalesce("net_revenue", zero).alias("net_revenue"), F.coalesce("new_accounts", F.lit(0)).alias("new_accounts"),
        F.coalesce("first_payers", F.lit(0)).alias("first_payers"), F.coalesce("first_revenue", zero).alias("first_revenue"),
    )


def platform_device_report(
    spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=SHORT_TIMINGS, store: str | None = None
) -> DataFrame:
    """Daily platform report for all titles and timings in one run, stored as one table."""
    out = platform_kpis(tables.activity(spark, root), tables.payments(spark, root), report_date, timings)
    target = store or run_folder(spark, "platform_device_report")
    return upsert(spark, out, target, ["game_code", "report_date", "timing", "os"])


# ---------------------------------------------------------------- devices and brands


def device_kpis(activity: DataFrame, payment: DataFrame, report_date, timings=SHORT_TIMINGS) -> DataFrame:
    """The suite counted by device id: active, new, paying and first-time paying devices."""
    grid = title_grid(tables.titles(activity), report_date, timings)
    keys = ["game_code", "timing"]
    out = fill_grid(grid, volume.count_active(activity, report_date, timings, "did").withColumnRenamed("active", "active_devices"),
                    keys, {"active_devices": 0})
    out = fill_grid(out, volume.count_new(activity, report_date, timings, "did").withColumnRenamed("new_users", "new_devices"),
                    keys, {"new_devices": 0})
    first, last = union_bounds(report_date, timings)
    pays = payment.where(time_between_days("log_date", first, last) & nonempty("did")).select(
        "game_code", "did", F.to_date("log_date").alias("day")
    )
    paying = tag_windows(pays, "day", report_date, timings).groupBy(*keys).agg(F.count_distinct("did").alias("paying_devices"))
    out = fill_grid(out, paying, keys, {"paying_devices": 0})
    firsts = volume.count_new(payment, report_date, timings, "did").withColumnRenamed("new_users", "first_paying_devices")
    out = fill_grid(out, firsts, keys, {"first_paying_devices": 0})
    return out.select("game_code", "report_date", "timing", "active_devices", "new_devices", "paying_devices",
                      "first_paying_devices")


def device_kpi_report(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=SHORT_TIMINGS) -> DataFrame:
    """Active, new, paying and first-time paying devices per window."""
    return device_kpis(tables.activity(spark, root), tables.payments(spark, root), report_date, timings)


def brand_actives(activity: DataFrame, report_date, timing: str = "a30") -> DataFrame:
    d = as_date(report_date)
    rows = window_rows(activity, d, [timing]).select("game_code", "id", device_brand("device").alias("brand"))
    return rows.groupBy("game_code", "brand").agg(F.count_distinct("id").alias("active")).select(
        "game_code", F.lit(d).alias("report_date"), F.lit(timing).alias("timing"), "brand", "active"
    )


def device_breakdown(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timing: str = "a30") -> DataFrame:
    """Active accounts per device brand derived from model strings."""
    return brand_actives(tables.activity(spark, root), report_date, timing)


# ---------------------------------------------------------------- country (SDK feed)


def _local_time(updatetime: str = "updatetime", hours: int = 7):
    from playpulse.functions.clean import strict_time

    return strict_time(F.col(updatetime)) + F.make_dt_interval(F.lit(0), F.lit(hours))


def country_code(detect: str = "detect_country", country: str = "country"):
    """A login line's country: detect_country, else country; trimmed and upper-cased; empty is absent."""
    a = F.upper(F.trim(F.col(detect)))
    b = F.upper(F.trim(F.col(country)))
    return F.coalesce(F.when(a != "", a), F.when(b != "", b))


def successful(result_code: str = "resultCode"):
    return F.col(result_code).try_cast("double") == F.lit(1.0)


def country_kpis(sdk_lines: DataFrame, report_date, timings=SHORT_TIMINGS) -> DataFrame:
    """SDK actives, payers and gross revenue by each account's earliest country in the window."""
    d = as_date(report_date)
    first, last = union_bounds(d, timings)
    from playpulse.plans.normalize import arrivals_of

    # Payments are read whole: a transaction counts on the day of its first line, however long ago.
    logins = parse_json_lines(sdk_lines.where((F.col("feed") == "login") & arrivals_of(first, last)), SDK_LOGIN_FIELDS).select(
        "game_code", F.col("userID").alias("id"), _local_time().alias("t"), country_code().alias("code")
    ).where(F.col("t").isNotNull())
    logins = logins.withColumn("day", F.to_date("t")).where(F.col("day").between(F.lit(first), F.lit(last)))
    tagged = tag_windows(logins, "day", d, timings)
    per_acc = tagged.groupBy("game_code", "timing", "id").agg(
        F.min(F.when(F.col("code").isNotNull(), F.struct("t", "code"))).alias("c")
    ).select("game_code", "timing", "id", F.coalesce(F.col("c.code"), F.lit("other")).alias("country_code"))
    active = per_acc.groupBy("game_code", "timing", "country_code").agg(F.count("*").alias("active"))
    pays = parse_json_lines(sdk_lines.where(F.col("feed") == "payment"), SDK_PAYMENT_FIELDS).where(successful())
    pays = pays.select(
        "game_code", F.col("userID").alias("id"), F.col("transactionID").alias("trans_id"), _local_time().alias("t"),
        F.col("pmcGrossChargeAmt").try_cast(MONEY).alias("gross"),
    ).where(F.col("t").isNotNull())
    one = pays.groupBy("game_code", "trans_id").agg(F.min(F.struct("t", "id", "gross")).alias("p")).select(
        "game_code", "p.id", "p.t", "p.gross"
    )
    one = one.withColumn("day", F.to_date("t")).where(F.col("day").between(F.lit(first), F.lit(last)))
    ptag = tag_windows(one, "day", d, timings).join(per_acc, ["game_code", "timing", "id"], "left").withColumn(
        "country_code", F.coalesce("country_code", F.lit("other"))
    )
    paid = ptag.groupBy("game_code", "timing", "country_code").agg(
        F.count_distinct("id").alias("payers"), money_sum("gross").alias("gross")
    )
    both = active.join(paid, ["game_code", "timing", "country_code"], "full")
    return both.select(
        "game_code", F.lit(d).alias("report_date"), "timing", "country_code",
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("payers", F.lit(0)).alias("payers"),
        F.coalesce("gross", F.lit(0).cast(MONEY)).alias("gross"),
    )


def country_kpi_report(spark: SparkSession, root: str, report_date="2025-11-30", timings=SHORT_TIMINGS) -> DataFrame:
    """SDK actives, payers and revenue per country."""
    return country_kpis(tables.read_table(spark, root, tables.SDK_LINES), report_date, timings)


# ---------------------------------------------------------------- DuckDB check statements

_W3_SQL = """
  SELECT * FROM (VALUES ('a1', DATE '2025-12-14', DATE '2025-12-14'), ('a7', DATE '2025-12-08', DATE '2025-12-14'),
                        ('a30', DATE '2025-11-15', DATE '2025-12-14')) AS w(timing, w_start, w_end)
"""

KPI_GROUP_PACK_SQL = """
WITH c AS (SELECT game_code, CASE WHEN sid IS NULL OR sid = '' THEN 'other' ELSE sid END AS grp, count(DISTINCT id) AS n
           FROM activity_log WHERE id <> '' AND CAST(log_date AS DATE) = DATE '2025-12-14' GROUP BY 1, 2)
SELECT game_code, DATE '2025-12-14' AS report_date, 10001 AS kpi_id,
       '{' || string_agg(to_json(grp) || ':' || CAST(n AS VARCHAR), ',' ORDER BY grp) || '}' AS kpi_value
FROM c GROUP BY 1
"""

OS_KPI_REPORT_SQL = f"""
WITH w AS ({_W3_SQL}),
a AS (SELECT game_code, id, CAST(log_date AS DATE) AS d,
             CASE WHEN lower(trim(os)) IN ('ios', 'iphone os', 'iphone') THEN 'ios'
                  WHEN lower(trim(os)) = 'android' THEN 'android' ELSE 'other' END AS os
      FROM activity_log WHERE id <> ''),
u AS (SELECT a.game_code, w.timing, a.id,
             CASE WHEN bool_or(a.os = 'ios') THEN 'ios' WHEN bool_or(a.os = 'android') THEN 'android' ELSE 'other' END AS os
      FROM a JOIN w ON a.d BETWEEN w.w_start AND w.w_end GROUP BY 1, 2, 3),
act AS (SELECT game_code, timing, os, count(*) AS active FROM u GROUP BY 1, 2, 3),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net,
             CASE WHEN lower(trim(os)) IN ('ios', 'iphone os', 'iphone') THEN 'ios'
                  WHEN lower(trim(os)) = 'android' THEN 'android' ELSE 'other' END AS os
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
pay AS (SELECT p.game_code, w.timing, p.os, count(DISTINCT p.id) AS payers, CAST(sum(p.net) AS DECIMAL(20,4)) AS net_revenue
        FROM p JOIN w ON p.d BETWEEN w.w_start AND w.w_end GROUP BY 1, 2, 3)
SELECT coalesce(act.game_code, pay.game_code) AS game_code, DATE '2025-12-14' AS report_date,
       coalesce(act.timing, pay.timing) AS timing, coalesce(act.os, pay.os) AS os,
       coalesce(active, 0) AS active, coalesce(payers, 0) AS payers,
       coalesce(net_revenue, CAST(0 AS DECIMAL(20,4))) AS net_revenue
FROM act FULL JOIN pay ON act.game_code = pay.game_code AND act.timing = pay.timing AND act.os = pay.os
"""

PLATFORM_DEVICE_REPORT_SQL = f"""
WITH w AS ({_W3_SQL}),
reg AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS rd FROM activity_log WHERE id <> '' GROUP BY 1, 2),
fp AS (SELECT game_code, id, min(CAST(log_date AS DATE)) AS fd FROM payment_log WHERE id <> '' GROUP BY 1, 2),
a AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d,
             CASE WHEN lower(trim(os)) IN ('ios', 'iphone os') THEN 'ios'
                  WHEN lower(trim(os)) = 'android' THEN 'android' ELSE 'other' END AS os
      FROM activity_log WHERE id <> ''),
act AS (SELECT a.game_code, w.timing, a.os, count(DISTINCT a.id) AS active,
               count(DISTINCT CASE WHEN reg.rd BETWEEN w.w_start AND w.w_end THEN a.id END) AS new_accounts
        FROM a JOIN w ON a.d BETWEEN w.w_start AND w.w_end JOIN reg USING (game_code, id) GROUP BY 1, 2, 3),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net,
             CASE WHEN lower(trim(os)) IN ('ios', 'iphone os') THEN 'ios'
                  WHEN lower(trim(os)) = 'android' THEN 'android' ELSE 'other' END AS os
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
pay AS (SELECT p.game_code, w.timing, p.os, count(DISTINCT p.id) AS payers, CAST(sum(p.net) AS DECIMAL(20,4)) AS net_revenue,
               count(DISTINCT CASE WHEN fp.fd BETWEEN w.w_start AND w.w_end THEN p.id END) AS first_payers,
               CAST(coalesce(sum(CASE WHEN fp.fd BETWEEN w.w_start AND w.w_end THEN p.net END), 0) AS DECIMAL(20,4)) AS first_revenue
        FROM p JOIN w ON p.d BETWEEN w.w_start AND w.w_end JOIN fp USING (game_code, id) GROUP BY 1, 2, 3)
SELECT coalesce(act.game_code, pay.game_code) AS game_code, DATE '2025-12-14' AS report_date,
       coalesce(act.timing, pay.timing) AS timing, coalesce(act.os, pay.os) AS os,
       coalesce(active, 0) AS active, coalesce(payers, 0) AS payers,
       coalesce(net_revenue, CAST(0 AS DECIMAL(20,4))) AS net_revenue, coalesce(new_accounts, 0) AS new_accounts,
       coalesce(first_payers, 0) AS first_payers, coalesce(first_revenue, CAST(0 AS DECIMAL(20,4))) AS first_revenue
FROM act FULL JOIN pay ON act.game_code = pay.game_code AND act.timing = pay.timing AND act.os = pay.os
"""

DEVICE_KPI_REPORT_SQL = f"""
WITH w AS ({_W3_SQL}),
g AS (SELECT t.game_code, w.* FROM (SELECT DISTINCT game_code FROM activity_log) t, w),
a AS (SELECT game_code, did, CAST(log_date AS DATE) AS d FROM activity_log WHERE did <> ''),
p AS (SELECT game_code, did, CAST(log_date AS DATE) AS d FROM payment_log WHERE did <> ''),
ra AS (SELECT game_code, did, min(d) AS f FROM a GROUP BY 1, 2),
rp AS (SELECT game_code, did, min(d) AS f FROM p GROUP BY 1, 2)
SELECT g.game_code, DATE '2025-12-14' AS report_date, g.timing,
  (SELECT count(DISTINCT did) FROM a WHERE a.game_code = g.game_code AND a.d BETWEEN g.w_start AND g.w_end) AS active_devices,
  (SELECT count(*) FROM ra WHERE ra.game_code = g.game_code AND ra.f BETWEEN g.w_start AND g.w_end) AS new_devices,
  (SELECT count(DISTINCT did) FROM p WHERE p.game_code = g.game_code AND p.d BETWEEN g.w_start AND g.w_end) AS paying_devices,
  (SELECT count(*) FROM rp WHERE rp.game_code = g.game_code AND rp.f BETWEEN g.w_start AND g.w_end) AS first_paying_devices
FROM g
"""

DEVICE_BREAKDOWN_SQL = """
SELECT game_code, DATE '2025-12-14' AS report_date, 'a30' AS timing,
       CASE WHEN starts_with(device, 'iPhone') OR starts_with(device, 'iPad') THEN 'apple'
            WHEN regexp_matches(device, '^[A-Za-z]') THEN lower(regexp_extract(device, '^([A-Za-z]+)', 1))
            ELSE 'other' END AS brand,
       count(DISTINCT id) AS active
FROM activity_log
WHERE id <> '' AND CAST(log_date AS DATE) BETWEEN DATE '2025-11-15' AND DATE '2025-12-14'
GROUP BY 1, 2, 3, 4
"""


def _json_number(x: str) -> str:
    """DuckDB text of a number rounded to 4 decimals without trailing zeros."""
    fixed = f"CAST(CAST(ROUND(CAST({x} AS DECIMAL(38,8)), 4) AS DECIMAL(38,4)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({fixed}, '0+$', ''), '\\.$', '')"


GROUP_KPI_DAILY_REPORT_SQL = f"""
WITH w AS (SELECT * FROM (VALUES ('a1', DATE '2025-12-14', DATE '2025-12-13', 1),
                                 ('a7', DATE '2025-12-08', DATE '2025-12-07', 7)) v(timing, ws, lag, off)),
a AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CASE WHEN sid IS NULL OR sid = '' THEN 'other' ELSE sid END AS grp
      FROM activity_log WHERE id <> ''),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CASE WHEN sid IS NULL OR sid = '' THEN 'other' ELSE sid END AS grp,
             CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net, CAST(gross_amt AS DECIMAL(20,4)) AS gross
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
act AS (SELECT a.game_code, 10000 + w.off AS kpi_id, a.grp, CAST(count(DISTINCT a.id) AS VARCHAR) AS v
        FROM a JOIN w ON a.d BETWEEN w.ws AND DATE '2025-12-14' GROUP BY 1, 2, 3),
pg AS (SELECT p.game_code, w.off, p.grp, count(DISTINCT p.id) AS payers, sum(p.net) AS net, sum(p.gross) AS gross
       FROM p JOIN w ON p.d BETWEEN w.ws AND DATE '2025-12-14' GROUP BY 1, 2, 3),
pay AS (SELECT game_code, 15000 + off AS kpi_id, grp, CAST(payers AS VARCHAR) AS v FROM pg
        UNION ALL SELECT game_code, 16000 + off, grp, {_json_number('net')} FROM pg
        UNION ALL SELECT game_code, 52000 + off, grp, {_json_number('gross')} FROM pg),
rf AS (SELECT a.game_code, w.off, a.grp, a.id, bool_or(a.d = w.lag) AS c, bool_or(a.d = DATE '2025-12-14') AS b
       FROM a JOIN w ON a.d IN (w.lag, DATE '2025-12-14') GROUP BY 1, 2, 3, 4),
ret AS (SELECT game_code, 29000 + off AS kpi_id, grp,
               {_json_number('CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE c AND b) / count(*) FILTER (WHERE c)')} AS v
        FROM rf GROUP BY game_code, off, grp HAVING count(*) FILTER (WHERE c) > 0),
allv AS (SELECT * FROM act UNION ALL SELECT * FROM pay UNION ALL SELECT * FROM ret)
SELECT 'ingame' AS source, game_code, DATE '2025-12-14' AS report_date, 'sid' AS dimension, CAST(kpi_id AS INTEGER) AS kpi_id,
       '{{' || string_agg(to_json(grp) || ':' || v, ',' ORDER BY grp) || '}}' AS kpi_value
FROM allv GROUP BY game_code, kpi_id
"""

_COUNTRY_LOCAL = ("CASE WHEN regexp_matches(line->>'$.updatetime', '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
                  "THEN try_strptime(line->>'$.updatetime', '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR END")

COUNTRY_KPI_REPORT_SQL = f"""
WITH o AS (SELECT * FROM sdk_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
w AS (SELECT * FROM (VALUES ('a1', DATE '2025-11-30'), ('a7', DATE '2025-11-24'), ('a30', DATE '2025-11-01')) v(timing, ws)),
lg AS (SELECT game_code, line->>'$.userID' AS id, {_COUNTRY_LOCAL} AS t,
              coalesce(nullif(upper(trim(line->>'$.detect_country')), ''), nullif(upper(trim(line->>'$.country')), '')) AS code
       FROM o WHERE feed = 'login'),
acc AS (SELECT lg.game_code, w.timing, lg.id,
               coalesce(first(lg.code ORDER BY lg.t, lg.code) FILTER (WHERE lg.code IS NOT NULL), 'other') AS country_code
        FROM lg JOIN w ON CAST(lg.t AS DATE) BETWEEN w.ws AND DATE '2025-11-30' GROUP BY 1, 2, 3),
act AS (SELECT game_code, timing, country_code, count(*) AS active FROM acc GROUP BY 1, 2, 3),
p AS (SELECT game_code, line->>'$.transactionID' AS trans_id, line->>'$.userID' AS id, {_COUNTRY_LOCAL} AS t,
             TRY_CAST(line->>'$.pmcGrossChargeAmt' AS DECIMAL(20,4)) AS gross
      FROM o WHERE feed = 'payment' AND TRY_CAST(line->>'$.resultCode' AS DOUBLE) = 1),
one AS (SELECT game_code, trans_id, min({{'t': t, 'id': id, 'gross': gross}}) AS s FROM p WHERE t IS NOT NULL GROUP BY 1, 2),
pw AS (SELECT one.game_code, w.timing, one.s.id AS id, one.s.gross AS gross FROM one
       JOIN w ON CAST(one.s.t AS DATE) BETWEEN w.ws AND DATE '2025-11-30'),
pay AS (SELECT pw.game_code, pw.timing, coalesce(acc.country_code, 'other') AS country_code, count(DISTINCT pw.id) AS payers,
               CAST(coalesce(sum(pw.gross), 0) AS DECIMAL(20,4)) AS gross
        FROM pw LEFT JOIN acc ON acc.game_code = pw.game_code AND acc.timing = pw.timing AND acc.id = pw.id GROUP BY 1, 2, 3)
SELECT coalesce(act.game_code, pay.game_code) AS game_code, DATE '2025-11-30' AS report_date,
       coalesce(act.timing, pay.timing) AS timing, coalesce(act.country_code, pay.country_code) AS country_code,
       coalesce(active, 0) AS active, coalesce(payers, 0) AS payers, coalesce(gross, CAST(0 AS DECIMAL(20,4))) AS gross
FROM act FULL JOIN pay ON act.game_code = pay.game_code AND act.timing = pay.timing AND act.country_code = pay.country_code
"""


# ---------------------------------------------------------------- device attributes (added)

# Ordered rules per attribute: (regex, template); the first match wins and its
# groups fill the template ($1, $2); no match gives 'other'.
ATTRIBUTE_RULES = {
    "os_version": [(r"^\D*(\d+)", "$1")],
    "carrier": [(r"^\s*(\S.*?)\s*$", "$1")],
    "network": [(r"(?i)^(wifi)$", "wifi"), (r"(?i)^([2-5])g$", "$1g")],
    "screen": [(r"^(\d+)x(\d+)$", "$1x$2")],
    "brand": [(r"^(iPhone|iPad)", "apple"), (r"^([A-Za-z]+)", "$1")],
}
ATTRIBUTE_SOURCE = {"os_version": "os", "carrier": "carrier", "network": "network", "screen": "screen", "brand": "device"}


def apply_rules(value: Column, rules) -> Column:
    """Label a value by the first matching (regex, template) rule; 'other' when none matches or it is empty."""
    out = None
    for pattern, template in rules:
        filled = F.lit(template)
        for g in (1, 2, 3):
            if f"${g}" in template:
                filled = F.replace(filled, F.lit(f"${g}"), F.regexp_extract(value, pattern, g))
        cond = value.rlike(pattern)
        out = F.when(cond, filled) if out is None else out.when(cond, filled)
    labelled = out.otherwise(F.lit("other"))
    return F.when(value.isNull() | (labelled == ""), F.lit("other")).otherwise(F.lower(labelled))


def attribute_actives(sdk_lines: DataFrame, report_date, timing: str = "a30", attributes=tuple(ATTRIBUTE_RULES)) -> DataFrame:
    """Active SDK accounts per device attribute value in a window (an account may count under several values)."""
    d = as_date(report_date)
    first, last = union_bounds(d, [timing])
    logins = parse_json_lines(
        sdk_lines.where((F.col("feed") == "login") & (F.col("ds") >= F.lit(first - dt.timedelta(days=1)))),
        SDK_LOGIN_FIELDS,
    ).select("game_code", F.col("userID").alias("id"), _local_time().alias("t"),
             *[F.col(src).alias(f"_{a}") for a, src in ATTRIBUTE_SOURCE.items() if a in attributes])
    logins = logins.where(F.col("t").isNotNull() & nonempty("id") & F.to_date("t").between(F.lit(first), F.lit(last)))
    labelled = logins.select(
        "game_code", "id",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), apply_rules(F.col(f"_{a}"), ATTRIBUTE_RULES[a]).alias("value"))
            for a in attributes
        ])).alias("x"),
    )
    return labelled.groupBy("game_code", F.col("x.attribute").alias("attribute"), F.col("x.value").alias("value")).agg(
        F.count_distinct("id").alias("active")
    ).select("game_code", F.lit(d).alias("report_date"), F.lit(timing).alias("timing"), "attribute", "value", "active")


def device_attribute_breakdown(spark: SparkSession, root: str, report_date="2025-11-30", timing: str = "a30") -> DataFrame:
    """Active SDK accounts per OS version, carrier, network, screen size and brand."""
    return attribute_actives(tables.read_table(spark, root, tables.SDK_LINES), report_date, timing)


DEVICE_ATTRIBUTE_BREAKDOWN_SQL = """
WITH o AS (SELECT game_code, line FROM sdk_lines WHERE feed = 'login' AND json_valid(line) AND json_type(line) = 'OBJECT'),
l AS (SELECT game_code, line->>'$.userID' AS id,
             CASE WHEN regexp_matches(line->>'$.updatetime', '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime(line->>'$.updatetime', '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR END AS t,
             line->>'$.os' AS os, line->>'$.carrier' AS carrier, line->>'$.network' AS network,
             line->>'$.screen' AS screen, line->>'$.device' AS device FROM o),
w AS (SELECT * FROM l WHERE id <> '' AND CAST(t AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
v AS (
  SELECT game_code, id, 'os_version' AS attribute,
         CASE WHEN regexp_matches(os, '^\\D*(\\d+)') THEN regexp_extract(os, '^\\D*(\\d+)', 1) END AS value FROM w
  UNION ALL SELECT game_code, id, 'carrier',
         CASE WHEN regexp_matches(carrier, '^\\s*(\\S.*?)\\s*$') THEN regexp_extract(carrier, '^\\s*(\\S.*?)\\s*$', 1) END FROM w
  UNION ALL SELECT game_code, id, 'network',
         CASE WHEN regexp_matches(network, '(?i)^(wifi)$') THEN 'wifi'
              WHEN regexp_matches(network, '(?i)^([2-5])g$') THEN regexp_extract(network, '(?i)^([2-5])g$', 1) || 'g' END FROM w
  UNION ALL SELECT game_code, id, 'screen',
         CASE WHEN regexp_matches(screen, '^(\\d+)x(\\d+)$')
              THEN regexp_extract(screen, '^(\\d+)x(\\d+)$', 1) || 'x' || regexp_extract(screen, '^(\\d+)x(\\d+)$', 2) END FROM w
  UNION ALL SELECT game_code, id, 'brand',
         CASE WHEN regexp_matches(device, '^(iPhone|iPad)') THEN 'apple'
              WHEN regexp_matches(device, '^([A-Za-z]+)') THEN regexp_extract(device, '^([A-Za-z]+)', 1) END FROM w)
SELECT game_code, DATE '2025-11-30' AS report_date, 'a30' AS timing, attribute,
       CASE WHEN value IS NULL OR value = '' THEN 'other' ELSE lower(value) END AS value, count(DISTINCT id) AS active
FROM v GROUP BY 1, 2, 3, 4, 5
"""


# ---------------------------------------------------------------- any per-account lookup


def kpis_by_mapping(activity: DataFrame, payment: DataFrame, mapping: DataFrame, report_date, timings=SHORT_TIMINGS,
                    other: str = "other") -> DataFrame:
    """Actives, payers, revenue and point retention by a per-account lookup such as country.

    ``mapping`` holds (game_code, id, log_date, value) observations. In each
    window an account takes the value of its earliest observation there (ties
    to the smaller value), ``other`` if it has none; payments take their
    payer's value. Retention maps the lag-day cohort with the lag day's
    observations and the report day with its own, and counts an account as
    retained only when both name the same group.
    """
    d = as_date(report_date)
    first, last = union_bounds(d, timings)
    lags = {t: lag_day(d, t) for t in timings}
    obs = mapping.where(nonempty("id") & nonempty("value")).select(
        "game_code", "id", "log_date", F.to_date("log_date").alias("day"), "value")
    in_windows = tag_windows(obs.where(time_between_days("log_date", first, last)), "day", d, timings)
    group_in_w = in_windows.groupBy("game_code", "timing", "id").agg(
        F.min(F.struct("log_date", "value")).alias("m")).select("game_code", "timing", "id", F.col("m.value").alias("grp"))

    def with_group(df):
        return df.join(group_in_w, ["game_code", "timing", "id"], "left").withColumn("grp", F.coalesce("grp", F.lit(other)))

    acts = tag_windows(window_rows(activity, d, timings).select("game_code", "id", "day"), "day", d, timings)
    active = with_group(acts.select("game_code", "timing", "id").distinct()).groupBy("game_code", "timing", "grp").agg(
        F.count("*").alias("active"))
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", first, last), keep=[]).select(
        "game_code", "id", "day", "net", "gross")
    per_payer = tag_windows(pays, "day", d, timings).groupBy("game_code", "timing", "id").agg(
        F.sum("net").alias("net"), F.sum("gross").alias("gross"))
    paid = with_group(per_payer).groupBy("game_code", "timing", "grp").agg(
        F.count("*").alias("payers"), money_sum("net").alias("net_revenue"), money_sum("gross").alias("gross_revenue"))

    # Point retention: each side grouped by its own day's earliest observation.
    days_needed = sorted(set(lags.values()) | {d})
    day_group = obs.where(F.col("day").isin(*days_needed)).groupBy("game_code", "id", "day").agg(
        F.min(F.struct("log_date", "value")).alias("m")).select("game_code", "id", "day", F.col("m.value").alias("grp"))
    seen = activity.where(nonempty("id") & F.to_date("log_date").isin(*days_needed)).select(
        "game_code", "id", F.to_date("log_date").alias("day")).distinct()
    seen = seen.join(day_group, ["game_code", "id", "day"], "left").withColumn("grp", F.coalesce("grp", F.lit(other)))
    today = seen.where(F.col("day") == F.lit(d)).select("game_code", "id", "grp").withColumn("back", F.lit(1))
    arr = F.array(*[F.struct(F.lit(t).alias("timing"), F.lit(lag).alias("lag")) for t, lag in lags.items()])
    cohort = seen.select("*", F.explode(arr).alias("x")).where(F.col("day") == F.col("x.lag")).select(
        "game_code", F.col("x.timing").alias("timing"), "id", "grp")
    ret = cohort.join(today, ["game_code", "id", "grp"], "left").groupBy("game_code", "timing", "grp").agg(
        F.count("*").alias("cohort"), F.coalesce(F.sum("back"), F.lit(0)).cast("long").alias("retained"))

    keys = ["game_code", "timing", "grp"]
    out = active.join(paid, keys, "full").join(ret, keys, "full")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "game_code", F.lit(d).alias("report_date"), "timing", F.col("grp").alias("group_value"),
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("payers", F.lit(0)).alias("payers"),
        F.coalesce("net_revenue", zero).alias("net_revenue"), F.coalesce("gross_revenue", zero).alias("gross_revenue"),
        F.coalesce("cohort", F.lit(0)).alias("cohort"), F.coalesce("retained", F.lit(0)).alias("retained"),
        pct(F.coalesce("retained", F.lit(0)), F.coalesce("cohort", F.lit(0))).alias("retention_rate"),
    )
