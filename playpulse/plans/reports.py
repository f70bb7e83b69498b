"""Report assembly: the title-level daily KPI report, range backfills and approximate actives.

``daily_kpi_rows`` turns every windowed KPI of one report date into long rows
(title, kpi_id, value) with the ids ``base + timing offset``.

``rerun_kpis`` backfills a date range in one plan, without one job per date:
an entity-day contributes to the rolling windows ending on the days from its
own day to the day before its next activity (capped at the window length), so
each entity-day emits a +1 and a -1 event and a running sum over a date spine
yields exact rolling distinct counts. Calendar windows are plain per-period
distinct counts, reported on the period's last day.

``approx_actives`` keeps one HyperLogLog sketch per title and day and unions
the sketches of a window, so long windows never re-read or re-shuffle raw
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.clean import nonempty
from playpulse.functions.money import MONEY, money_sum, pct, ratio
from playpulse.functions.periods import (
    DEFAULT_TIMINGS,
    TIMING_OFFSETS,
    add_months,
    as_date,
    lag_day,
    time_before_day_end,
    time_between_days,
    union_bounds,
    window_bounds,
)
from playpulse.operators import ledger
from playpulse.operators.windows import fill_grid, tag_windows, title_grid
from playpulse.plans import retention as rt
from playpulse.plans import volume as vol
from playpulse.session import run_folder
from playpulse.sinks.store import upsert
from playpulse.sources import tables

DEFAULT_DATE = "2025-12-14"

# (KPI, id base) pairs of the title-level daily report; kpi_id = base + timing offset.
REPORT_KPIS = (
    ("active", 10000), ("new_users", 11000), ("new_roles", 12000), ("ur_retained", 13000), ("ur_rate", 29000),
    ("payers", 15000), ("net_revenue", 16000), ("gross_revenue", 52000),
    ("first_payers", 19000), ("fc_net", 20000), ("fc_gross", 53000),
    ("new_payers", 25000), ("nu_net", 26000), ("nu_gross", 54000),
    ("nur_retained", 27000), ("nur_rate", 28000), ("fcr_rate", 32000),
    ("acu", 30000), ("pcu", 31000), ("total_online_time", 34000), ("avg_online_time", 36000),
)


def _offsets():
    return F.create_map(*[x for t, o in TIMING_OFFSETS.items() for x in (F.lit(t), F.lit(o))])


def _long(df: DataFrame, measures: dict[str, int]) -> DataFrame:
    """(game_code, timing, base, value) rows of the named measure columns."""
    pairs = F.array(*[F.struct(F.lit(b).alias("base"), F.col(c).cast("double").alias("value")) for c, b in measures.items()])
    return df.select("game_code", "timing", F.explode(pairs).alias("m")).select("game_code", "timing", "m.base", "m.value")


def account_kpi_flags(activity: DataFrame, payment: DataFrame, report_date, timings=DEFAULT_TIMINGS,
                      registrations: DataFrame | None = None, first_payments: DataFrame | None = None) -> DataFrame:
    """One row per account and timing with everything the title-level report counts.

    Three per-account aggregates feed it: activity history up to D
    (registration day, activity in each window, on each lag day and on D),
    payment history up to D (first payment day, paid on D) and de-duplicated
    payments inside the windows (sums per window). All three are keyed and
    partitioned by (game_code, id), so joining them needs no further shuffle.

    With stored first-seen ledgers (``registrations``, ``first_payments``:
    game_code, id, first_day) only the days the windows and lag days cover are
    read instead of the whole history.
    """
    d = as_date(report_date)
    bounds = {t: window_bounds(d, t) for t in timings}
    lags = {t: lag_day(d, t) for t in timings}
    lag_days = sorted(set(lags.values()))
    day = F.col("day")
    first, last = union_bounds(d, timings)
    reach = min(first, lag_days[0])
    scope = time_before_day_end("log_date", d) if registrations is None else time_between_days("log_date", reach, d)
    hist = activity.where(scope & nonempty("id")).select("game_code", "id", F.to_date("log_date").alias("day"))
    acts = hist.groupBy("game_code", "id").agg(
        *([F.min("day").alias("reg")] if registrations is None else []),
        *[F.max(day.between(F.lit(a), F.lit(b)).cast("int")).alias(f"a_{t}") for t, (a, b) in bounds.items()],
        *[F.max((day == F.lit(x)).cast("int")).alias(f"on_{i}") for i, x in enumerate(lag_days)],
        F.max((day == F.lit(d)).cast("int")).alias("on_d"),
    )
    if registrations is not None:
        # Only registrations inside the reach can be new or form a cohort; they are active in scope.
        reg = registrations.where(F.col("first_day").between(F.lit(reach), F.lit(d))).select(
            "game_code", "id", F.col("first_day").alias("reg"))
        acts = acts.join(reg, ["game_code", "id"], "left")
    pay_scope = time_before_day_end("log_date", d) if first_payments is None else time_between_days("log_date", d, d)
    pay_hist = payment.where(pay_scope & nonempty("id")).select(
        "game_code", "id", F.to_date("log_date").alias("day")
    ).groupBy("game_code", "id").agg(
        *([F.min("day").alias("first_pay")] if first_payments is None else []),
        F.max((day == F.lit(d)).cast("int")).alias("pay_d"))
    if first_payments is not None:
        fp = first_payments.where(F.col("first_day").between(F.lit(reach), F.lit(d))).select(
            "game_code", "id", F.col("first_day").alias("first_pay"))
        pay_hist = pay_hist.join(fp, ["game_code", "id"], "full")
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", first, last), keep=[])
    pay_win = pays.groupBy("game_code", "id").agg(
        *[F.max(day.between(F.lit(a), F.lit(b)).cast("int")).alias(f"p_{t}") for t, (a, b) in bounds.items()],
        *[F.sum(F.when(day.between(F.lit(a), F.lit(b)), F.col("net"))).alias(f"n_{t}") for t, (a, b) in bounds.items()],
        *[F.sum(F.when(day.between(F.lit(a), F.lit(b)), F.col("gross"))).alias(f"g_{t}") for t, (a, b) in bounds.items()],
    )
    acct = acts.join(pay_hist, ["game_code", "id"], "full").join(pay_win, ["game_code", "id"], "full")

    def per_timing(t):
        a, b = bounds[t]
        on_lag = F.coalesce(F.col(f"on_{lag_days.index(lags[t])}"), F.lit(0))
        zero = F.lit(0)
        return F.struct(
            F.lit(t).alias("timing"),
            F.coalesce(F.col(f"a_{t}"), zero).alias("active"),
            F.coalesce(F.col("reg").between(F.lit(a), F.lit(b)).cast("int"), zero).alias("new"),
            on_lag.alias("ur_c"), (on_lag * F.coalesce(F.col("on_d"), zero)).alias("ur_r"),
            F.coalesce((F.col("reg") == F.lit(lags[t])).cast("int"), zero).alias("nur_c"),
            (F.coalesce((F.col("reg") == F.lit(lags[t])).cast("int"), zero) * F.coalesce(F.col("on_d"), zero)).alias("nur_r"),
            F.coalesce((F.col("first_pay") == F.lit(lags[t])).cast("int"), zero).alias("fcr_c"),
            (F.coalesce((F.col("first_pay") == F.lit(lags[t])).cast("int"), zero) * F.coalesce(F.col("pay_d"), zero))
            .alias("fcr_r"),
            F.coalesce(F.col(f"p_{t}"), zero).alias("paid"),
            F.coalesce(F.col("first_pay").between(F.lit(a), F.lit(b)).cast("int"), zero).alias("first"),
            F.col(f"n_{t}").alias("net"), F.col(f"g_{t}").alias("gross"),
        )

    return acct.select("game_code", F.explode(F.array(*[per_timing(t) for t in timings])).alias("x")).select(
        "game_code", "x.*")


def daily_kpi_rows(activity: DataFrame, payment: DataFrame, ccu: DataFrame, report_date, timings=DEFAULT_TIMINGS,
                   registrations: DataFrame | None = None, first_payments: DataFrame | None = None) -> DataFrame:
    """Long KPI rows (source, game_code, report_date, kpi_id, kpi_value) of one date.

    Account-level KPIs come from one aggregate per (title, timing) over
    ``account_kpi_flags``; roles, playing time and concurrency have their own
    inputs. The families are unpivoted and unioned, then joined once with the
    title grid; missing values are 0.
    """
    d = as_date(report_date)
    flags = account_kpi_flags(activity, payment, d, timings, registrations, first_payments)
    paid_new = F.col("paid") * F.col("new")
    counted = flags.groupBy("game_code", "timing").agg(
        F.sum("active").alias("active"), F.sum("new").alias("new_users"),
        F.sum("ur_r").alias("ur_retained"), pct(F.sum("ur_r"), F.sum("ur_c")).alias("ur_rate"),
        F.sum("paid").alias("payers"), money_sum("net").alias("net_revenue"), money_sum("gross").alias("gross_revenue"),
        F.sum("first").alias("first_payers"),
        money_sum(F.when(F.col("first") == 1, F.col("net"))).alias("fc_net"),
        money_sum(F.when(F.col("first") == 1, F.col("gross"))).alias("fc_gross"),
        F.sum(paid_new).alias("new_payers"),
        money_sum(F.when(paid_new == 1, F.col("net"))).alias("nu_net"),
        money_sum(F.when(paid_new == 1, F.col("gross"))).alias("nu_gross"),
        F.sum("nur_r").alias("nur_retained"), pct(F.sum("nur_r"), F.sum("nur_c")).alias("nur_rate"),
        pct(F.sum("fcr_r"), F.sum("fcr_c")).alias("fcr_rate"),
    )
    # Average playing time divides by the actives counted above, so the window is not scanned again.
    playing = counted.select("game_code", "timing", "active").join(
        vol.count_online_time(activity, d, timings), ["game_code", "timing"], "left"
    ).select("game_code", "timing", F.coalesce("total_online_time", F.lit(0)).alias("total_online_time"),
             ratio(F.coalesce("total_online_time", F.lit(0)), F.col("active")).alias("avg_online_time"))
    parts = [
        _long(counted, {
            "active": 10000, "new_users": 11000, "ur_retained": 13000, "ur_rate": 29000, "payers": 15000,
            "net_revenue": 16000, "gross_revenue": 52000, "first_payers": 19000, "fc_net": 20000, "fc_gross": 53000,
            "new_payers": 25000, "nu_net": 26000, "nu_gross": 54000, "nur_retained": 27000, "nur_rate": 28000,
            "fcr_rate": 32000,
        }),
        _long(vol.count_new_roles(activity, d, timings), {"new_roles": 12000}),
        _long(vol.count_concurrency(ccu, d, timings), {"acu": 30000, "pcu": 31000}),
        _long(playing, {"total_online_time": 34000, "avg_online_time": 36000}),
    ]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    bases = sorted({b for _, b in REPORT_KPIS})
    grid = title_grid(tables.titles(activity), d, timings).withColumn("base", F.explode(F.array(*[F.lit(b) for b in bases])))
    rows = grid.join(values, ["game_code", "timing", "base"], "left")
    return rows.select(
        F.lit("ingame").alias("source"), "game_code", "report_date",
        (F.col("base") + _offsets()[F.col("timing")]).cast("int").alias("kpi_id"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("kpi_value"),
    )


def ledger_first_days(spark: SparkSession, ledger_store: str, kind: str) -> DataFrame:
    """(game_code, id, first_day) of one ledger kind written by the daily first-seen update."""
    rows = spark.read.parquet(f"{ledger_store.rstrip('/')}/ledger")
    return ledger.first_times(rows.where(F.col("kind") == F.lit(kind))).select(
        "game_code", F.col("entity").alias("id"), F.to_date("first_time").alias("first_day"))


def game_kpi_daily_report(spark: SparkSession, root: str, report_date=DEFAULT_DATE, timings=DEFAULT_TIMINGS,
                          store: str | None = None, ledger_store: str | None = None) -> DataFrame:
    """Title-level KPI report for a date and timings, upserted as long KPI rows.

    With ``ledger_store`` (the store of the daily first-seen update, run for
    the report date), registration and first-payment days come from the
    ledgers and only the windows' days of activity and payments are read.
    """
    regs = firsts = None
    if ledger_store is not None:
        regs = ledger_first_days(spark, ledger_store, "acc_login")
        firsts = ledger_first_days(spark, ledger_store, "acc_paid")
    batch = daily_kpi_rows(tables.activity(spark, root), tables.payments(spark, root), tables.ccu(spark, root),
                           report_date, timings, registrations=regs, first_payments=firsts)
    target = store or run_folder(spark, "game_kpi_daily_report")
    return upsert(spark, batch, target, ["source", "game_code", "report_date", "kpi_id"])


# ---------------------------------------------------------------- range backfill


def _rolling_days(timing: str) -> int | None:
    return int(timing[1:]) if timing.startswith("a") and not timing.startswith("ac") else None


def _range_reach(start: dt.date, timings) -> dt.date:
    lo = start
    for t in timings:
        n = _rolling_days(t)
        if n is not None:
            lo = min(lo, start - dt.timedelta(days=n - 1))
        elif t == "ac7":
            lo = min(lo, start - dt.timedelta(days=start.weekday()))
        elif t == "ac30":
            lo = min(lo, start.replace(day=1))
        elif t == "ac60":
            lo = min(lo, add_months(start.replace(day=1), -1))
    return lo


def _period_end(day, timing):
    if timing == "ac1":
        return day
    if timing == "ac7":
        return F.date_add(F.trunc(day, "week"), 6)
    if timing == "ac30":
        return F.last_day(day)
    raise ValueError(f"{timing} has no single-period form in a backfill")


def rolling_distinct(entity_days: DataFrame, lengths) -> DataFrame:
    """Running-count deltas of exact rolling distinct entities for several window lengths at once.

    An entity active on ``day`` counts in the n-day windows ending on day ..
    min(next active day, day + n) - 1; one ``lead`` per entity gives the next
    day, and each entity-day emits a +1 and a -1 per length. Returns
    (game_code, n, d, delta); a running sum of delta over d gives the count.
    """
    w = Window.partitionBy("game_code", "entity").orderBy("day")
    ev = entity_days.select("game_code", "day", F.lead("day").over(w).alias("nxt"))
    events = []
    for n in lengths:
        stop = F.least(F.coalesce(F.col("nxt"), F.date_add("day", n)), F.date_add("day", n))
        events.append(F.struct(F.lit(n).alias("n"), F.col("day").alias("d"), F.lit(1).alias("x")))
        events.append(F.struct(F.lit(n).alias("n"), stop.alias("d"), F.lit(-1).alias("x")))
    exploded = ev.select("game_code", F.explode(F.array(*events)).alias("e"))
    return exploded.groupBy("game_code", F.col("e.n").alias("n"), F.col("e.d").alias("d")).agg(F.sum("e.x").alias("delta"))


def _kpi_rows(vals: DataFrame, start, end) -> DataFrame:
    vals = vals.where((F.col("d") >= F.greatest(F.lit(start), F.col("launch"))) & (F.col("d") <= F.lit(end)))
    offsets = _offsets()
    return vals.select(
        "game_code", F.col("d").alias("report_date"), "timing",
        F.explode(F.array(
            F.struct((F.lit(10000) + offsets[F.col("timing")]).alias("kpi_id"),
                     F.coalesce("active", F.lit(0)).cast("double").alias("v")),
            F.struct((F.lit(16000) + offsets[F.col("timing")]).alias("kpi_id"),
                     F.coalesce("net", F.lit(0)).cast("double").alias("v")),
        )).alias("k"),
    ).select("game_code", "report_date", "timing", F.col("k.kpi_id").cast("int").alias("kpi_id"),
             F.col("k.v").alias("kpi_value"))


def rerun_kpis(activity: DataFrame, payment: DataFrame, start, end, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Actives (10000) and net revenue (16000) for every title, date in start..end and timing.

    All rolling timings share one pass: one set of +1/-1 events, one running
    sum per (title, length) over the date spine, and one window operator that
    evaluates every rolling revenue frame over the same sort.
    """
    s, e = as_date(start), as_date(end)
    lo = _range_reach(s, timings)
    days = activity.where(time_between_days("log_date", lo, e) & nonempty("id")).select(
        "game_code", F.col("id").alias("entity"), F.to_date("log_date").alias("day")
    ).distinct()
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", lo, e), keep=[])
    daily_net = pays.groupBy("game_code", F.col("day").alias("d")).agg(F.sum("net").alias("net"))
    launch = activity.where(time_before_day_end("log_date", e)).groupBy("game_code").agg(
        F.min(F.to_date("log_date")).alias("launch")
    )
    # Date spine per title from the earliest day a window reaches to the end.
    spine = launch.select("game_code", "launch", F.explode(F.sequence(F.lit(lo), F.lit(e))).alias("d"))
    parts = []
    rolling = {t: _rolling_days(t) for t in timings if _rolling_days(t) is not None}
    if rolling:
        lengths = sorted(set(rolling.values()))
        deltas = rolling_distinct(days, lengths)
        spine_n = spine.withColumn("n", F.explode(F.array(*[F.lit(n) for n in lengths])))
        running = Window.partitionBy("game_code", "n").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
        act = spine_n.join(deltas, ["game_code", "n", "d"], "left").select(
            "game_code", "launch", "d", "n", F.sum(F.coalesce("delta", F.lit(0))).over(running).alias("active"))
        by_day = Window.partitionBy("game_code").orderBy("d")
        zero = F.lit(0).cast(MONEY)
        sums = spine.join(daily_net, ["game_code", "d"], "left").select(
            "game_code", "d",
            *[F.sum(F.coalesce("net", zero)).over(by_day.rowsBetween(-(n - 1), 0)).alias(f"net_{n}") for n in lengths])
        net = sums.select("game_code", "d", F.explode(F.array(*[
            F.struct(F.lit(n).alias("n"), F.col(f"net_{n}").alias("net")) for n in lengths])).alias("x")).select(
            "game_code", "d", "x.n", "x.net")
        # Each rolling code has its own length (a7 is 7 days), so the length names the timing back.
        names = F.create_map(*[x for t, n in rolling.items() for x in (F.lit(n), F.lit(t))])
        vals = act.join(net, ["game_code", "d", "n"])
        parts.append(_kpi_rows(vals.withColumn("timing", names[F.col("n")]), s, e))
    for t in timings:
        if t in rolling:
            continue
        pe = _period_end(F.col("day"), t)
        per_act = days.groupBy("game_code", pe.alias("d")).agg(F.count_distinct("entity").alias("active"))
        per_net = daily_net.groupBy("game_code", _period_end(F.col("d"), t).alias("d")).agg(F.sum("net").alias("net"))
        ends = spine.where(F.col("d") == _period_end(F.col("d"), t)).select("game_code", "launch", "d")
        vals = ends.join(per_act, ["game_code", "d"], "left").join(per_net, ["game_code", "d"], "left")
        parts.append(_kpi_rows(vals.withColumn("timing", F.lit(t)), s, e))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rerun_payer_kpis(activity: DataFrame, payment: DataFrame, start, end, timings=DEFAULT_TIMINGS) -> DataFrame:
    """Payers (15000) and gross revenue (52000) for every title, date in start..end and timing.

    The same one-pass method as ``rerun_kpis``, applied to paying entity-days
    and daily gross sums; titles and their first dates come from activity.
    """
    s, e = as_date(start), as_date(end)
    lo = _range_reach(s, timings)
    pays = tables.payment_rows(payment, "id", time_between_days("log_date", lo, e), keep=[])
    days = pays.select("game_code", F.col("id").alias("entity"), "day").distinct()
    daily = pays.groupBy("game_code", F.col("day").alias("d")).agg(F.sum("gross").alias("gross"))
    launch = activity.where(time_before_day_end("log_date", e)).groupBy("game_code").agg(
        F.min(F.to_date("log_date")).alias("launch"))
    spine = launch.select("game_code", "launch", F.explode(F.sequence(F.lit(lo), F.lit(e))).alias("d"))
    zero = F.lit(0).cast(MONEY)
    parts = []
    for t in timings:
        n = _rolling_days(t)
        if n is not None:
            deltas = rolling_distinct(days, [n]).drop("n")
            running = Window.partitionBy("game_code").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
            frame = Window.partitionBy("game_code").orderBy("d").rowsBetween(-(n - 1), 0)
            vals = spine.join(deltas, ["game_code", "d"], "left").join(daily, ["game_code", "d"], "left").select(
                "game_code", "launch", "d",
                F.sum(F.coalesce("delta", F.lit(0))).over(running).alias("payers"),
                F.sum(F.coalesce("gross", zero)).over(frame).alias("gross"))
        else:
            per = days.groupBy("game_code", _period_end(F.col("day"), t).alias("d")).agg(
                F.count_distinct("entity").alias("payers"))
            per_gross = daily.groupBy("game_code", _period_end(F.col("d"), t).alias("d")).agg(F.sum("gross").alias("gross"))
            ends = spine.where(F.col("d") == _period_end(F.col("d"), t)).select("game_code", "launch", "d")
            vals = ends.join(per, ["game_code", "d"], "left").join(per_gross, ["game_code", "d"], "left")
        vals = vals.where((F.col("d") >= F.greatest(F.lit(s), F.col("launch"))) & (F.col("d") <= F.lit(e)))
        parts.append(vals.select(
            "game_code", F.col("d").alias("report_date"), F.lit(t).alias("timing"),
            F.explode(F.array(
                F.struct(F.lit(15000 + TIMING_OFFSETS[t]).alias("kpi_id"), F.coalesce("payers", F.lit(0)).cast("double").alias("v")),
                F.struct(F.lit(52000 + TIMING_OFFSETS[t]).alias("kpi_id"), F.coalesce("gross", F.lit(0)).cast("double").alias("v")),
            )).alias("k"),
        ).select("game_code", "report_date", "timing", F.col("k.kpi_id").cast("int").alias("kpi_id"),
                 F.col("k.v").alias("kpi_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def kpi_rerun_range(spark: SparkSession, root: str, start="2025-10-01", end="2025-12-31", timings=DEFAULT_TIMINGS,
                    store: str | None = None, with_payers: bool = False) -> DataFrame:
    """Backfill of actives and net revenue (and, on request, payers and gross revenue)
    for a date range in one run, upserted by KPI key."""
    act, pay = tables.activity(spark, root), tables.payments(spark, root)
    rows = rerun_kpis(act, pay, start, end, timings)
    if with_payers:
        rows = rows.unionByName(rerun_payer_kpis(act, pay, start, end, timings))
    target = store or run_folder(spark, "kpi_rerun_range")
    stored = rows.select(F.lit("ingame").alias("source"), "*")
    return upsert(spark, stored, target, ["source", "game_code", "report_date", "kpi_id"]).drop("source")


# ---------------------------------------------------------------- approximate actives

SKETCH_LG_K = 14


def daily_sketches(activity: DataFrame, first, last, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of active accounts per title and day."""
    rows = activity.where(time_between_days("log_date", first, last) & nonempty("id"))
    return rows.groupBy("game_code", F.to_date("log_date").alias("day")).agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))


def approx_actives(activity: DataFrame, report_date, timings=("a30", "a60", "a90", "ac30", "ac60")) -> DataFrame:
    d = as_date(report_date)
    first, last = union_bounds(d, timings)
    sk = tag_windows(daily_sketches(activity, first, last), "day", d, timings)
    est = sk.groupBy("game_code", "timing").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("e"))
    grid = title_grid(tables.titles(activity), d, timings)
    out = fill_grid(grid, est, ["game_code", "timing"], {"e": 0.0})
    return out.select("game_code", "report_date", "timing", F.col("e").alias("active_estimate"))


def approx_active_users(spark: SparkSession, root: str, report_date="2025-12-31",
                        timings=("a30", "a60", "a90", "ac30", "ac60")) -> DataFrame:
    """Approximate distinct active accounts over long windows from per-day sketches."""
    return approx_actives(tables.activity(spark, root), report_date, timings)


# ---------------------------------------------------------------- DuckDB check statements

KPI_RERUN_RANGE_SQL = """
WITH a AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS d FROM activity_log WHERE id <> ''),
p AS (SELECT game_code, CAST(log_date AS DATE) AS d, CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '')),
l AS (SELECT game_code, min(CAST(log_date AS DATE)) AS launch FROM activity_log GROUP BY 1),
days AS (SELECT CAST(x AS DATE) AS r FROM range(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 DAY) t(x)),
t AS (SELECT * FROM (VALUES ('a1', 1, 10001, 16001), ('a7', 7, 10007, 16007), ('a30', 30, 10030, 16030),
                            ('ac7', 0, 10017, 16017), ('ac30', 0, 10031, 16031)) v(timing, n, ka, kn)),
g AS (SELECT l.game_code, days.r, t.timing, t.ka, t.kn,
             CASE WHEN t.timing = 'ac7' THEN CAST(date_trunc('week', days.r) AS DATE)
                  WHEN t.timing = 'ac30' THEN CAST(date_trunc('month', days.r) AS DATE)
                  ELSE days.r - (t.n - 1) END AS ws
      FROM l, days, t
      WHERE days.r >= l.launch
        AND (t.timing <> 'ac7' OR dayofweek(days.r) = 0)
        AND (t.timing <> 'ac30' OR days.r = last_day(days.r))),
v AS (SELECT g.*, (SELECT count(DISTINCT id) FROM a WHERE a.game_code = g.game_code AND a.d BETWEEN g.ws AND g.r) AS act,
             (SELECT coalesce(sum(net), 0) FROM p WHERE p.game_code = g.game_code AND p.d BETWEEN g.ws AND g.r) AS net
      FROM g)
SELECT game_code, r AS report_date, timing, ka AS kpi_id, CAST(act AS DOUBLE) AS kpi_value FROM v
UNION ALL
SELECT game_code, r, timing, kn, CAST(net AS DOUBLE) FROM v
"""


def _report_sql() -> str:
    parts = {
        "a": vol.ACTIVE_USERS_SQL, "n": vol.NEW_USERS_SQL, "r": vol.NEW_ROLE_COUNT_SQL, "ur": rt.USER_RETENTION_SQL,
        "rv": vol.REVENUE_SQL, "fc": vol.FIRST_CHARGE_REVENUE_SQL, "nu": vol.NEW_USER_REVENUE_SQL,
        "nur": rt.NEW_USER_RETENTION_SQL, "fcr": rt.FIRST_CHARGE_RETENTION_SQL, "cc": vol.CONCURRENCY_SQL,
        "pt": vol.TOTAL_PLAYING_TIME_SQL,
    }
    values = [
        ("a.active", 10000), ("n.new_users", 11000), ("r.new_roles", 12000), ("ur.retained", 13000), ("ur.rate", 29000),
        ("rv.payers", 15000), ("rv.net_revenue", 16000), ("rv.gross_revenue", 52000),
        ("fc.first_payers", 19000), ("fc.net_revenue", 20000), ("fc.gross_revenue", 53000),
        ("nu.new_payers", 25000), ("nu.net_revenue", 26000), ("nu.gross_revenue", 54000),
        ("nur.retained", 27000), ("nur.rate", 28000), ("fcr.rate", 32000),
        ("cc.acu", 30000), ("cc.pcu", 31000), ("pt.total_online_time", 34000), ("pt.avg_online_time", 36000),
    ]
    ctes = ",\n".join(f"{k} AS ({v})" for k, v in parts.items())
    joins = " ".join(f"LEFT JOIN {k} ON {k}.game_code = a.game_code AND {k}.timing = a.timing" for k in parts if k != "a")
    rows = "\nUNION ALL\n".join(
        f"SELECT a.game_code, a.timing, {base} AS base, CAST(coalesce({col}, 0) AS DOUBLE) AS v FROM a {joins}"
        for col, base in values
    )
    offsets = ", ".join(f"('{t}', {o})" for t, o in TIMING_OFFSETS.items())
    return f"""
WITH {ctes},
o AS (SELECT * FROM (VALUES {offsets}) v(timing, off)),
k AS ({rows})
SELECT 'ingame' AS source, k.game_code, DATE '2025-12-14' AS report_date, CAST(k.base + o.off AS INTEGER) AS kpi_id,
       k.v AS kpi_value
FROM k JOIN o USING (timing)
"""


# Title-level report for 2025-12-14 built from the check statement of each KPI.
GAME_KPI_DAILY_REPORT_SQL = _report_sql()
