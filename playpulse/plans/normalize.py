"""Normalization: raw text logs into canonical activity, payment and CCU rows.

Raw lines are parsed with ``split`` and ``from_json`` inside the JVM. Lookup
lines (channels, items, products, apps) form small tables whose size is
checked before they are broadcast; beyond the limit the planner's shuffle join
is used. Arrival days (``ds``) bound the scans of every job of one day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.clean import (
    IOS_NAMES,
    clean_account,
    clean_server,
    first_ipv4,
    fold_os,
    floor_minutes,
    nonempty,
    strict_time,
)
from playpulse.functions.money import MONEY
from playpulse.functions.periods import as_date, time_between_days
from playpulse.operators.first_seen import keep_first
from playpulse.plans.behaviour import broadcast_if_small
from playpulse.plans.dimensions import country_code, successful
from playpulse.sources import tables
from playpulse.sources.text import (
    SDK_LOGIN_FIELDS,
    SDK_PAYMENT_FIELDS,
    field,
    parse_json_lines,
    read_delimited,
)

DEFAULT_DAY = "2025-11-15"
LOCAL_OFFSET_HOURS = 7


def _ingame(spark: SparkSession, root: str, feed: str) -> DataFrame:
    df = tables.read_table(spark, root, tables.INGAME_LINES)
    return df.where(F.col("feed") == F.lit(feed))


#: Days after which a line of a raw feed is no longer expected; jobs of a day read arrivals up to then.
LATENESS_DAYS = 7


def _ds_between(first, last) -> Column:
    return F.col("ds").between(F.lit(as_date(first)), F.lit(as_date(last)))


def arrivals_of(first, last, lateness: int = LATENESS_DAYS) -> Column:
    """Arrival days that can hold events of days first..last: from the day before (feeds in another zone) to ``lateness`` days after."""
    return _ds_between(as_date(first) - dt.timedelta(days=1), as_date(last) + dt.timedelta(days=lateness))


# ---------------------------------------------------------------- delimited in-game logs

RECHARGE_FIELDS = {"server": 0, "time_text": 1, "account": 4, "trans_id": 6, "package": 9, "amount_text": 10,
                   "pay_channel": 15}


def delimited_fields(lines: DataFrame, arity: int = 17, mode: str = "exact", fields=RECHARGE_FIELDS) -> DataFrame:
    parsed = read_delimited(lines, "\t", arity, mode, fields)
    return parsed.select("game_code", "ds", *fields)


def delimited_log_parse(spark: SparkSession, root: str, feed: str = "recharge", arity: int = 17, mode: str = "exact") -> DataFrame:
    """Headerless tab-separated lines with the required field count, fields picked by position."""
    return delimited_fields(_ingame(spark, root, feed), arity, mode)


def login_identifiers(lines: DataFrame) -> DataFrame:
    """Account, channel (the account prefix), IPv4 address and server of raw login lines."""
    parsed = read_delimited(lines, "\t", 24, "exact", {"raw_account": 4, "_ip": 22, "_server": 0})
    idc = clean_account(F.col("raw_account"))
    return parsed.select(
        "game_code", "raw_account", idc.alias("id"),
        F.when(F.instr(idc, "_") > 0, F.substring_index(idc, "_", 1)).alias("channel"),
        first_ipv4(F.col("_ip")).alias("ip"),
        clean_server(F.col("_server")).alias("sid"),
    )


def identifier_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned identifiers of raw login lines: account, channel from its prefix, IPv4, server."""
    return login_identifiers(_ingame(spark, root, "login"))


def session_events(lines: DataFrame, trim_ids: bool = False) -> DataFrame:
    """Session lines (login and logout time on one line) as separate login and logout events."""
    parsed = read_delimited(
        lines.select("game_code", "line").distinct(), "\t", 7, "exact",
        {"_acc": 1, "rid": 2, "_in": 4, "_out": 5, "_srv": 6}, keep=("game_code",),
    )
    t_in = strict_time(F.col("_in"))
    t_out = F.when(F.col("_out") != "", strict_time(F.col("_out")))
    acc = clean_account(F.col("_acc")) if trim_ids else F.col("_acc")
    srv = F.trim(F.col("_srv")) if trim_ids else F.col("_srv")
    ev = parsed.select(
        "game_code", acc.alias("id"), "rid", srv.alias("sid"),
        F.explode(F.array(
            F.struct(t_in.alias("log_date"), F.lit("login").alias("action"), F.lit(0).cast("long").alias("online_time")),
            F.struct(t_out.alias("log_date"), F.lit("logout").alias("action"),
                     F.timestamp_diff("SECOND", t_in, t_out).cast("long").alias("online_time")),
        )).alias("e"),
    ).where(F.col("e.log_date").isNotNull())
    return ev.select("game_code", F.col("e.log_date").alias("log_date"), F.col("e.action").alias("action"), "id", "rid",
                     "sid", F.col("e.online_time").alias("online_time"))


def session_to_activity(spark: SparkSession, root: str) -> DataFrame:
    """Login and logout events from session lines that hold both times."""
    return session_events(_ingame(spark, root, "session"))


def topups(lines: DataFrame) -> DataFrame:
    """Real top-ups: well-formed recharge lines with a positive integer amount, one per transaction."""
    parsed = read_delimited(lines, "\t", 17, "exact", RECHARGE_FIELDS)
    amount = F.col("amount_text").try_cast("long")
    ok = parsed.select(
        "game_code", F.col("trans_id"), strict_time(F.col("time_text")).alias("log_date"),
        clean_account(F.col("account")).alias("id"), F.trim(F.col("server")).alias("sid"), "package",
        amount.cast(MONEY).alias("gross_amt"), "pay_channel", "line",
    ).where(F.col("log_date").isNotNull() & (amount > 0) & nonempty("trans_id"))
    first = keep_first(ok, ["game_code", "trans_id"], [("log_date", "asc"), ("line", "asc")],
                       ["log_date", "id", "sid", "package", "gross_amt", "pay_channel"])
    return first.select("game_code", "trans_id", "log_date", "id", "sid", "package", "gross_amt", "pay_channel")


def topup_filter(spark: SparkSession, root: str) -> DataFrame:
    """Real top-ups from raw recharge lines, one row per transaction."""
    return topups(_ingame(spark, root, "recharge"))


def ccu_samples(lines: DataFrame) -> DataFrame:
    """CCU lines floored to 5-minute buckets, subtotals dropped, one value per server and bucket."""
    parsed = read_delimited(lines, "\t", 3, "exact", {"_t": 0, "_s": 1, "_c": 2})
    rows = parsed.select(
        "game_code", strict_time(F.col("_t")).alias("t"), F.trim(F.col("_s")).alias("sid"),
        F.col("_c").try_cast("long").alias("ccu"),
    ).where(F.col("t").isNotNull() & F.col("ccu").isNotNull() & (F.lower(F.col("sid")) != "all"))
    return rows.groupBy("game_code", floor_minutes("t", 5).alias("log_date"), "sid").agg(F.max("ccu").alias("ccu"))


def ccu_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalized concurrency: 5-minute buckets per server without subtotal rows."""
    return ccu_samples(_ingame(spark, root, "ccu"))


def ingame_activity(lines: DataFrame, day) -> DataFrame:
    """Canonical activity rows of day D from login and session lines of arrival days D and D+1."""
    d = as_date(day)
    cand = lines.where(_ds_between(d, d + dt.timedelta(days=1))).select("game_code", "feed", "line").distinct()
    login = read_delimited(cand.where(F.col("feed") == "login"), "\t", 24, "exact", keep=("game_code",))
    platform = field("f", 3)
    logins = login.select(
        "game_code", strict_time(field("f", 1)).alias("log_date"), F.lit("login").alias("action"),
        clean_account(field("f", 4)).alias("id"), F.trim(field("f", 0)).alias("sid"), F.lit(None).cast("string").alias("rid"),
        F.when(platform == "1", F.lit("android")).when(platform == "2", F.lit("ios")).alias("os"),
        field("f", 5).try_cast("int").alias("level"),
        F.substring_index(field("f", 22), ":", 1).alias("ip"),
    )
    sessions = session_events(cand.where(F.col("feed") == "session"), trim_ids=True).select(
        "game_code", "log_date", "action", "id", "sid", "rid", F.lit(None).cast("string").alias("os"),
        F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("ip"),
    )
    out = logins.unionByName(sessions)
    return out.where(time_between_days("log_date", d, d))


def ingame_daily(lines: DataFrame, day) -> dict[str, DataFrame]:
    """The three canonical tables of one day from in-game lines."""
    d = as_date(day)
    cand = lines.where(_ds_between(d, d + dt.timedelta(days=1)))
    pay = topups(cand.where(F.col("feed") == "recharge").select("game_code", "ds", "line").distinct()).where(
        time_between_days("log_date", d, d)
    )
    ccu = ccu_samples(cand.where(F.col("feed") == "ccu")).where(time_between_days("log_date", d, d))
    return {"activity": ingame_activity(lines, d), "payment": pay, "ccu": ccu}


def ingame_daily_normalize(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """One day of raw in-game lines into canonical activity, payment and CCU tables."""
    from playpulse.session import run_folder
    from playpulse.sinks.store import write_day

    d = as_date(day)
    target = out or run_folder(spark, "ingame_daily_normalize")
    written = {}
    for name, df in ingame_daily(tables.read_table(spark, root, tables.INGAME_LINES), d).items():
        written[name] = write_day(df, f"{target}/{name}", d)
    return spark.read.parquet(written["activity"])


# ---------------------------------------------------------------- SDK JSON logs


def local_time(offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return strict_time(F.col("updatetime")) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def aligned_events(sdk_lines: DataFrame, day, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Lines of arrival days D-1..D+1 whose local time (UTC + offset) falls on D."""
    d = as_date(day)
    cand = sdk_lines.where(_ds_between(d - dt.timedelta(days=1), d + dt.timedelta(days=1)))
    parsed = parse_json_lines(cand, ("updatetime", "userID"))
    return parsed.select(
        "game_code", "feed", "ds", local_time(offset_hours).alias("local_time"), F.col("userID").alias("user_id")
    ).where(time_between_days("local_time", d, d))


def event_day_align(spark: SparkSession, root: str, day=DEFAULT_DAY, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """SDK lines shifted to the reporting zone and assigned to their local event day."""
    return aligned_events(tables.read_table(spark, root, tables.SDK_LINES), day, offset_hours)


def whole_number(c: Column) -> Column:
    """Text holding an integer (or an integral decimal such as '1.0') as int; else null."""
    dec = c.try_cast("decimal(38,10)")
    return F.coalesce(c.try_cast("int"), F.when(dec == F.floor(dec), dec.try_cast("int")))


def json_payments(sdk_lines: DataFrame) -> DataFrame:
    """SDK payment JSON lines with a declared schema; lines that are not one JSON object drop."""
    parsed = parse_json_lines(sdk_lines.where(F.col("feed") == "payment"), SDK_PAYMENT_FIELDS)
    return parsed.select(
        "game_code", "ds", "updatetime", F.col("userID").alias("user_id"),
        whole_number(F.col("resultCode")).alias("result_code"), F.col("pmcID").alias("pmc_id"),
        F.col("pmcNetChargeAmt").try_cast(MONEY).alias("net_amt"), F.col("pmcGrossChargeAmt").try_cast(MONEY).alias("gross_amt"),
        F.col("transactionID").alias("trans_id"),
    )


def json_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """JSON-lines payment logs read with a declared schema."""
    return json_payments(tables.read_table(spark, root, tables.SDK_LINES))


def sdk_logins(sdk_lines: DataFrame) -> DataFrame:
    parsed = parse_json_lines(sdk_lines.where(F.col("feed") == "login"), SDK_LOGIN_FIELDS)
    return parsed.withColumn("log_date", local_time())


def country_map(sdk_lines: DataFrame, day, days: int = 6) -> DataFrame:
    """One country per account from the last ``days`` days of login lines (greatest code, else 'not_field')."""
    d = as_date(day)
    first = d - dt.timedelta(days=days - 1)
    lines = sdk_lines.where(arrivals_of(first, d))
    logins = sdk_logins(lines).where(time_between_days("log_date", first, d))
    return logins.groupBy("game_code", F.col("userID").alias("id")).agg(
        F.coalesce(F.max(country_code()), F.lit("not_field")).alias("country_code")
    )


def account_country(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Each SDK account's country from the last six days of login logs."""
    return country_map(tables.read_table(spark, root, tables.SDK_LINES), day)


def sdk_payments(sdk_lines: DataFrame, day, rate: float = 1.0) -> DataFrame:
    """Successful SDK payments of local day D, one per transaction, with device and channel from logins."""
    d = as_date(day)
    lines = sdk_lines.where(arrivals_of(d - dt.timedelta(days=1), d))
    pays = parse_json_lines(lines.where(F.col("feed") == "payment"), SDK_PAYMENT_FIELDS).where(successful())
    exact = F.lit(str(rate)).cast("decimal(17,8)")
    pays = pays.select(
        "game_code", F.col("transactionID").alias("trans_id"), local_time().alias("log_date"), F.col("userID").alias("id"),
        (F.col("pmcGrossChargeAmt").try_cast("decimal(20,6)") * exact).cast(MONEY).alias("gross_amt"),
        (F.col("pmcNetChargeAmt").try_cast("decimal(20,6)") * exact).cast(MONEY).alias("net_amt"), "line",
    ).where(time_between_days("log_date", d, d))
    one = keep_first(pays, ["game_code", "trans_id"], [("log_date", "asc"), ("line", "asc")],
                     ["log_date", "id", "gross_amt", "net_amt"])
    logins = sdk_logins(lines).where(time_between_days("log_date", d - dt.timedelta(days=1), d) & F.col("userID").isNotNull())
    first_login = keep_first(logins.withColumnRenamed("userID", "id"), ["game_code", "id"],
                             [("log_date", "asc"), ("line", "asc")], ["device_id", "type"])
    keyed = one.where(F.col("id").isNotNull())
    enriched = keyed.join(first_login, ["game_code", "id"], "left").select(
        "game_code", "trans_id", "log_date", "id", "gross_amt", "net_amt", F.col("device_id").alias("did"),
        F.col("type").alias("channel"),
    )
    unkeyed = one.where(F.col("id").isNull()).select(
        "game_code", "trans_id", "log_date", "id", "gross_amt", "net_amt", F.lit(None).cast("string").alias("did"),
        F.lit(None).cast("string").alias("channel"),
    )
    return enriched.unionByName(unkeyed)


def sdk_payment_normalize(spark: SparkSession, root: str, day=DEFAULT_DAY, rate: float = 1.0) -> DataFrame:
    """Canonical SDK payments for one local day."""
    return sdk_payments(tables.read_table(spark, root, tables.SDK_LINES), day, rate)


def sdk_activity(sdk_lines: DataFrame, day) -> DataFrame:
    """Canonical activity of local day D from SDK login JSON (arrival days D-1..D+1)."""
    d = as_date(day)
    cand = sdk_lines.where(_ds_between(d - dt.timedelta(days=1), d + dt.timedelta(days=1)) & (F.col("feed") == "login"))
    cand = cand.select("game_code", "ds", "feed", "line").dropDuplicates(["game_code", "line"])
    logins = parse_json_lines(cand, SDK_LOGIN_FIELDS).where(
        F.col("updatetime").isNotNull() & F.col("userID").isNotNull() & F.col("device_id").isNotNull()
    )
    return logins.select(
        "game_code", local_time().alias("log_date"), F.col("userID").alias("id"), F.col("device_id").alias("did"),
        "package_name", F.col("type").alias("channel"), F.lit("login").alias("action"), "device",
        F.col("device_os").alias("os"), F.col("os").alias("os_version"),
    ).where(time_between_days("log_date", d, d))


def sdk_daily_normalize(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """One local day of SDK logs into activity, payments and the country mapping."""
    from playpulse.session import run_folder
    from playpulse.sinks.store import write_day

    d = as_date(day)
    lines = tables.read_table(spark, root, tables.SDK_LINES)
    target = out or run_folder(spark, "sdk_daily_normalize")
    act_path = write_day(sdk_activity(lines, d), f"{target}/activity", d)
    write_day(sdk_payments(lines, d), f"{target}/payment", d)
    write_day(country_map(lines, d), f"{target}/country_mapping", d)
    return spark.read.parquet(act_path)


# ---------------------------------------------------------------- wallet and gateway lines


def lookup(wallet_lookup: DataFrame, kind: str, key: int, value: int, lower: bool = False, exact_fields=None) -> DataFrame:
    """A (key, value) table from comma-separated lookup lines of one kind, size-checked for broadcast."""
    parts = wallet_lookup.where(F.col("kind") == F.lit(kind)).select(F.split("line", ",", -1).alias("f"))
    if exact_fields is not None:
        parts = parts.where(F.size("f") == exact_fields)
    v = field("f", value)
    out = parts.select(field("f", key).alias("k"), (F.lower(v) if lower else v).alias("v")).where(
        F.col("k").isNotNull() & F.col("v").isNotNull()
    ).distinct()
    return broadcast_if_small(out)


def _lines_of_day(wallet_lines: DataFrame, feed: str, day) -> DataFrame:
    """Lines of a feed that can tell of a day, or with None all of them."""
    lines = wallet_lines.where(F.col("feed") == feed)
    return lines if day is None else lines.where(arrivals_of(day, day))


def _begins_with_day(text: Column, day, pattern: str) -> Column:
    """Whether a text begins with a day, or with None with any day, written as ``pattern``."""
    begin = F.substring(text, 1, len(pattern))
    return F.try_to_date(begin, pattern).isNotNull() if day is None else begin == F.date_format(F.lit(as_date(day)), pattern)


def gateway_rows(wallet_lines: DataFrame, wallet_lookup: DataFrame, day=None) -> DataFrame:
    parsed = read_delimited(_lines_of_day(wallet_lines, "gateway", day), "\t", 35, "exact", keep=())
    ok = parsed.where(
        _begins_with_day(field("f", 0), day, "yyyyMMdd") & (field("f", 26) == "SUCCESSFUL") & (field("f", 13) != "7")
    )
    apps = lookup(wallet_lookup, "app", 0, 2, lower=True)
    joined = ok.join(apps, field("f", 1) == F.col("k"))
    return joined.select(
        F.col("v").alias("game_code"), field("f", 0).alias("trans_id"), field("f", 2).alias("id"),
        strict_time(field("f", 20)).alias("log_date"),
        field("f", 16).try_cast(MONEY).alias("gross_amt"), field("f", 33).try_cast(MONEY).alias("net_amt"),
    )


def gateway_payments(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Direct gateway payments of one day, attributed to titles through the app lookup."""
    return gateway_rows(tables.read_table(spark, root, tables.WALLET_LINES),
                        tables.read_table(spark, root, tables.WALLET_LOOKUP), day)


def wallet_rows(wallet_lines: DataFrame, wallet_lookup: DataFrame, day=None) -> DataFrame:
    header = read_delimited(_lines_of_day(wallet_lines, "header", day), "|", 10, "exact", keep=()).where(
        _begins_with_day(field("f", 7), day, "yyyy-MM-dd")
    ).select(field("f", 0).alias("trans_id"), field("f", 2).alias("id"), field("f", 3).alias("item"),
             strict_time(field("f", 7)).alias("log_date"))
    detail = read_delimited(_lines_of_day(wallet_lines, "detail", day), "|", 4, "exact", keep=()).select(
        field("f", 0).alias("trans_id"), field("f", 2).alias("coins"), field("f", 3).alias("channel_id")
    )
    items = lookup(wallet_lookup, "item", 3, 0).withColumnRenamed("k", "item").withColumnRenamed("v", "product")
    products = lookup(wallet_lookup, "product", 0, 2, lower=True).withColumnRenamed("k", "product").withColumnRenamed(
        "v", "game_code")
    channels = lookup(wallet_lookup, "channel", 0, 1, lower=True, exact_fields=2).withColumnRenamed(
        "k", "channel_id").withColumnRenamed("v", "channel")
    joined = header.join(detail, "trans_id").join(items, "item").join(products, "product").join(channels, "channel_id")
    amt = (F.col("coins").try_cast("decimal(30,4)") * F.lit(100)).cast(MONEY)
    return joined.select("game_code", "log_date", "trans_id", "id", amt.alias("gross_amt"), amt.alias("net_amt"), "channel")


def wallet_payments(wallet_lines: DataFrame, wallet_lookup: DataFrame, day=None) -> DataFrame:
    """Wallet and gateway payments of all titles on one day, or of all days."""
    gw = gateway_rows(wallet_lines, wallet_lookup, day).select(
        "game_code", "log_date", "trans_id", "id", "gross_amt", "net_amt", F.lit(None).cast("string").alias("channel")
    )
    return wallet_rows(wallet_lines, wallet_lookup, day).unionByName(gw)


def wallet_payment_normalize(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """One day's cross-title wallet and gateway payments, written as the day's payment table."""
    from playpulse.session import run_folder
    from playpulse.sinks.store import write_day

    d = as_date(day)
    lines = tables.read_table(spark, root, tables.WALLET_LINES)
    looks = tables.read_table(spark, root, tables.WALLET_LOOKUP)
    target = out or run_folder(spark, "wallet_payment_normalize")
    path = write_day(wallet_payments(lines, looks, d), f"{target}/payment", d)
    return spark.read.parquet(path)


def wallet_first_charges(wallet_lines: DataFrame, wallet_lookup: DataFrame, day) -> DataFrame:
    d = as_date(day)
    parsed = read_delimited(wallet_lines.where((F.col("feed") == "first_charge") & arrivals_of(d, d)), "|", 3, "at_least", keep=()).where(
        nonempty(field("f", 1)) & field("f", 2).startswith(d.isoformat())
    )
    products = lookup(wallet_lookup, "product", 0, 2, lower=True)
    joined = parsed.join(products, field("f", 0) == F.col("k"))
    return joined.select(F.col("v").alias("game_code"), field("f", 1).alias("id"),
                         strict_time(field("f", 2)).alias("log_date")).distinct()


def wallet_first_charge(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """A ready-made first-charge feed attributed to titles for one day."""
    return wallet_first_charges(tables.read_table(spark, root, tables.WALLET_LINES),
                                tables.read_table(spark, root, tables.WALLET_LOOKUP), day)


# ---------------------------------------------------------------- canonical tables

CCU_SCHEMA = T.StructType([
    T.StructField("game_code", T.StringType()), T.StructField("log_date", T.TimestampNTZType()),
    T.StructField("sid", T.StringType()), T.StructField("os", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("ccu", T.LongType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order and cast columns to a canonical schema, drop extras, fill absent columns with defaults.

    An absent text column becomes '' and an absent number 0; present values,
    nulls included, are kept.
    """
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.lit("").alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def canonical_conform(spark: SparkSession, root: str) -> DataFrame:
    """The CCU feed conformed to the canonical CCU schema."""
    return conform(tables.ccu(spark, root), CCU_SCHEMA)


def scan_window(df: DataFrame, report_date, timing: str, columns: Sequence[str]) -> DataFrame:
    """Rows of a window with the requested columns; a column the data lacks reads as null text."""
    from playpulse.functions.periods import window_bounds

    first, last = window_bounds(report_date, timing)
    present = set(df.columns)
    return df.where(time_between_days("log_date", first, last)).select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )


def read_days(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """Read day folders that exist, merging their schemas; None when none exists."""
    from pyspark.errors import AnalysisException

    found = []
    for p in paths:
        try:
            spark.read.parquet(p).schema
            found.append(p)
        except AnalysisException:
            continue
    if not found:
        return None
    return spark.read.option("mergeSchema", "true").parquet(*found)


def schema_merge_scan(spark: SparkSession, root: str, report_date="2025-12-14", timing: str = "a7",
                      columns=("game_code", "log_date", "id", "os", "country_code")) -> DataFrame:
    """A window of activity with requested columns, tolerating absent columns and days."""
    return scan_window(tables.activity(spark, root), report_date, timing, columns)


def standard_clients(activity: DataFrame) -> DataFrame:
    pairs = activity.groupBy("os", "os_version").agg(F.count("*").alias("rows"))
    version = F.regexp_extract(F.col("os_version"), r"([0-9.]+)", 1)
    return pairs.select("os", "os_version", fold_os("os", IOS_NAMES).alias("os_std"),
                        F.when(version != "", version).alias("version_std"), "rows")


def client_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Standard OS and OS version for each raw spelling pair in activity."""
    return standard_clients(tables.activity(spark, root))


# Reporting-currency rates per title; any other title uses DEFAULT_RATE.
TITLE_RATES = {"starfall": 1.0, "koicrush": 1.0, "ironmarch": 25000.0}
DEFAULT_RATE = 6.0


def title_rate(rates=None, default: float = DEFAULT_RATE) -> Column:
    """Factor from a title's currency to the reporting currency."""
    rates = TITLE_RATES if rates is None else rates
    table = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(table[F.col("game_code")], F.lit(float(default)))


def convert_currency(payment: DataFrame, rates=None, default: float = DEFAULT_RATE) -> DataFrame:
    rate = title_rate(rates, default)
    r = rate.cast("decimal(18,8)")
    return payment.select(
        "game_code", "trans_id", "log_date", rate.alias("rate"),
        (F.col("gross_amt").cast("decimal(19,4)") * r).cast(MONEY).alias("gross_local"),
        (F.col("net_amt").cast("decimal(19,4)") * r).cast(MONEY).alias("net_local"),
    )


def currency_convert(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts in the reporting currency with per-title rates."""
    return convert_currency(tables.payments(spark, root))


def enrich_from_login(payment: DataFrame, activity: DataFrame) -> DataFrame:
    """Device, OS and channel of each payment's account from its earliest login; row count unchanged.

    Payments without an account skip the join, so null ids never gather in one
    join partition.
    """
    logins = activity.where((F.col("action") == "login") & nonempty("id"))
    first = keep_first(logins, ["game_code", "id"], [("log_date", "asc")], ["device", "os", "channel"]).select(
        "game_code", "id", F.col("device").alias("login_device"), F.col("os").alias("login_os"),
        F.col("channel").alias("login_channel"),
    )
    pays = payment.select("game_code", "id", "trans_id", "log_date")
    keyed = pays.where(nonempty("id")).join(first, ["game_code", "id"], "left")
    rest = pays.where(~nonempty("id") | F.col("id").isNull()).select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("login_device", "login_os", "login_channel")]
    )
    return keyed.unionByName(rest)


def payment_enrich_from_login(spark: SparkSession, root: str) -> DataFrame:
    """Payments with device, OS and channel from one login row per account."""
    return enrich_from_login(tables.payments(spark, root), tables.activity(spark, root))


# ---------------------------------------------------------------- DuckDB check statements

DELIMITED_LOG_PARSE_SQL = """
WITH l AS (SELECT game_code, ds, string_split(line, chr(9)) AS f FROM ingame_lines WHERE feed = 'recharge')
SELECT game_code, ds, f[1] AS server, f[2] AS time_text, f[5] AS account, f[7] AS trans_id, f[10] AS package,
       f[11] AS amount_text, f[16] AS pay_channel
FROM l WHERE len(f) = 17
"""

CCU_NORMALIZE_SQL = """
WITH l AS (SELECT game_code, string_split(line, chr(9)) AS f FROM ingame_lines WHERE feed = 'ccu'),
r AS (SELECT game_code, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS t, trim(f[2]) AS sid, TRY_CAST(f[3] AS BIGINT) AS ccu
      FROM l WHERE len(f) = 3 AND regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
SELECT game_code, date_trunc('hour', t) + INTERVAL 1 MINUTE * (5 * (minute(t) // 5)) AS log_date, sid, max(ccu) AS ccu
FROM r WHERE t IS NOT NULL AND ccu IS NOT NULL AND lower(sid) <> 'all' GROUP BY 1, 2, 3
"""

CLIENT_STANDARDIZE_SQL = """
SELECT os, os_version,
       CASE WHEN lower(trim(os)) IN ('ios', 'iphone os', 'iphone') THEN 'ios'
            WHEN lower(trim(os)) = 'android' THEN 'android' ELSE 'other' END AS os_std,
       nullif(regexp_extract(os_version, '([0-9.]+)', 1), '') AS version_std,
       count(*) AS rows
FROM activity_log GROUP BY 1, 2
"""

CURRENCY_CONVERT_SQL = """
WITH r AS (SELECT *, CASE game_code WHEN 'starfall' THEN 1.0 WHEN 'koicrush' THEN 1.0 WHEN 'ironmarch' THEN 25000.0
                       ELSE 6.0 END AS rate FROM payment_log)
SELECT game_code, trans_id, log_date, CAST(rate AS DOUBLE) AS rate,
       CAST(CAST(gross_amt AS DECIMAL(20,4)) * CAST(rate AS DECIMAL(20,4)) AS DECIMAL(20,4)) AS gross_local,
       CAST(CAST(net_amt AS DECIMAL(20,4)) * CAST(rate AS DECIMAL(20,4)) AS DECIMAL(20,4)) AS net_local
FROM r
"""

CANONICAL_CONFORM_SQL = """
SELECT game_code, log_date, sid, os, '' AS channel, ccu FROM ccu_log
"""

SCHEMA_MERGE_SCAN_SQL = """
SELECT game_code, log_date, id, os, CAST(NULL AS VARCHAR) AS country_code FROM activity_log
WHERE CAST(log_date AS DATE) BETWEEN DATE '2025-12-08' AND DATE '2025-12-14'
"""

GATEWAY_PAYMENTS_SQL = """
WITH g AS (SELECT string_split(line, chr(9)) AS f FROM wallet_lines WHERE feed = 'gateway'),
a AS (SELECT DISTINCT string_split(line, ',')[1] AS k, lower(string_split(line, ',')[3]) AS v FROM wallet_lookup
      WHERE kind = 'app' AND len(string_split(line, ',')) >= 3)
SELECT a.v AS game_code, f[1] AS trans_id, f[3] AS id, try_strptime(f[21], '%Y-%m-%d %H:%M:%S') AS log_date,
       TRY_CAST(f[17] AS DECIMAL(20,4)) AS gross_amt, TRY_CAST(f[34] AS DECIMAL(20,4)) AS net_amt
FROM g JOIN a ON a.k = f[2]
WHERE len(f) = 35 AND starts_with(f[1], '20251115') AND f[27] = 'SUCCESSFUL' AND f[14] <> '7'
"""

WALLET_FIRST_CHARGE_SQL = """
WITH l AS (SELECT string_split(line, '|') AS f FROM wallet_lines WHERE feed = 'first_charge'),
p AS (SELECT DISTINCT string_split(line, ',')[1] AS k, lower(string_split(line, ',')[3]) AS v FROM wallet_lookup
      WHERE kind = 'product' AND len(string_split(line, ',')) >= 3)
SELECT DISTINCT p.v AS game_code, f[2] AS id, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS log_date
FROM l JOIN p ON p.k = f[1]
WHERE len(f) >= 3 AND f[2] <> '' AND starts_with(f[3], '2025-11-15')
"""

TOPUP_FILTER_SQL = """
WITH l AS (SELECT game_code, line, string_split(line, chr(9)) AS f FROM ingame_lines WHERE feed = 'recharge'),
r AS (SELECT game_code, f[7] AS trans_id, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS log_date, lower(trim(f[5])) AS id,
             trim(f[1]) AS sid, f[10] AS package, CAST(TRY_CAST(f[11] AS BIGINT) AS DECIMAL(20,4)) AS gross_amt,
             f[16] AS pay_channel, line
      FROM l WHERE len(f) = 17 AND regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND TRY_CAST(f[11] AS BIGINT) > 0 AND f[7] <> ''),
k AS (SELECT *, row_number() OVER (PARTITION BY game_code, trans_id ORDER BY log_date, line) AS rn FROM r)
SELECT game_code, trans_id, log_date, id, sid, package, gross_amt, pay_channel FROM k WHERE rn = 1
"""

IDENTIFIER_CLEANUP_SQL = r"""
WITH l AS (SELECT game_code, string_split(line, chr(9)) AS f FROM ingame_lines WHERE feed = 'login')
SELECT game_code, f[5] AS raw_account, lower(trim(f[5])) AS id,
       CASE WHEN strpos(lower(trim(f[5])), '_') > 0 THEN split_part(lower(trim(f[5])), '_', 1) END AS channel,
       nullif(regexp_extract(f[23], '((?:[0-9]{1,3}\.){3}[0-9]{1,3})', 1), '') AS ip,
       regexp_replace(regexp_replace(trim(f[1]), '^[Ss]', ''), '^0+(.)', '\1') AS sid
FROM l WHERE len(f) = 24
"""

SESSION_TO_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT game_code, line FROM ingame_lines WHERE feed = 'session'),
s AS (SELECT game_code, string_split(line, chr(9)) AS f FROM l),
p AS (SELECT game_code, f[2] AS id, f[3] AS rid, f[7] AS sid,
             CASE WHEN regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS t_in,
             CASE WHEN regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS t_out
      FROM s WHERE len(f) = 7)
SELECT game_code, t_in AS log_date, 'login' AS action, id, rid, sid, CAST(0 AS BIGINT) AS online_time FROM p WHERE t_in IS NOT NULL
UNION ALL
SELECT game_code, t_out, 'logout', id, rid, sid, CAST(date_diff('second', t_in, t_out) AS BIGINT) FROM p WHERE t_out IS NOT NULL
"""

PAYMENT_ENRICH_FROM_LOGIN_SQL = """
WITH l AS (SELECT game_code, id, device, os, channel,
                  row_number() OVER (PARTITION BY game_code, id ORDER BY log_date, device NULLS FIRST, os NULLS FIRST,
                                     channel NULLS FIRST) AS rn
           FROM activity_log WHERE action = 'login' AND id <> '')
SELECT p.game_code, p.id, p.trans_id, p.log_date, l.device AS login_device, l.os AS login_os, l.channel AS login_channel
FROM payment_log p LEFT JOIN l ON l.game_code = p.game_code AND l.id = p.id AND l.rn = 1
"""


# ---------------------------------------------------------------- package pricing


def price_packages(purchases: DataFrame, prices: DataFrame, overrides: DataFrame | None = None,
                   key: Sequence[str] = ("game_code", "trans_id")) -> DataFrame:
    """Price each purchase from a per-title list, with overrides by quantity and level.

    ``purchases`` carries game_code, package, quantity and level; ``prices``
    holds (game_code, package, price); ``overrides`` holds (game_code, package,
    min_quantity, min_level, price). The most specific override that applies
    (highest min_level, then highest min_quantity) wins; an unknown package gets
    a null price. Both lookups are size-checked before being broadcast.
    """
    keys = list(key)
    out = purchases.join(
        broadcast_if_small(prices.select("game_code", "package", F.col("price").alias("list_price"))),
        ["game_code", "package"], "left",
    )
    if overrides is None:
        return out.withColumn("price", F.col("list_price")).withColumn(
            "price_source", F.when(F.col("list_price").isNotNull(), F.lit("list")))
    ov = broadcast_if_small(overrides.select(
        F.col("game_code").alias("o_game"), F.col("package").alias("o_package"), "min_quantity", "min_level",
        F.col("price").alias("o_price"),
    ))
    cond = (
        (F.col("game_code") == F.col("o_game")) & (F.col("package") == F.col("o_package"))
        & (F.col("quantity") >= F.col("min_quantity")) & (F.col("level") >= F.col("min_level"))
    )
    best = purchases.select(*keys, "package", "quantity", "level").join(ov, cond).groupBy(*keys).agg(
        F.max(F.struct("min_level", "min_quantity", "o_price")).alias("o")
    ).select(*keys, F.col("o.o_price").alias("override_price"))
    out = out.join(best, keys, "left")
    return out.select(
        *[c for c in out.columns if c not in ("override_price",)],
        F.coalesce("override_price", "list_price").alias("price"),
        F.when(F.col("override_price").isNotNull(), F.lit("override"))
        .when(F.col("list_price").isNotNull(), F.lit("list")).alias("price_source"),
    )


# DuckDB check statements for the SDK JSON jobs (day 2025-11-15, local time = UTC + 7 hours).

_TIME_RX = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_LOCAL = (f"CASE WHEN regexp_matches(line->>'$.updatetime', {_TIME_RX}) "
          "THEN try_strptime(line->>'$.updatetime', '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR END")
_OBJECTS = "json_valid(line) AND json_type(line) = 'OBJECT'"

JSON_LOG_PARSE_SQL = f"""
SELECT game_code, ds, line->>'$.updatetime' AS updatetime, line->>'$.userID' AS user_id,
       TRY_CAST(line->>'$.resultCode' AS INTEGER) AS result_code, line->>'$.pmcID' AS pmc_id,
       TRY_CAST(line->>'$.pmcNetChargeAmt' AS DECIMAL(20,4)) AS net_amt,
       TRY_CAST(line->>'$.pmcGrossChargeAmt' AS DECIMAL(20,4)) AS gross_amt, line->>'$.transactionID' AS trans_id
FROM sdk_lines WHERE feed = 'payment' AND {_OBJECTS}
"""

EVENT_DAY_ALIGN_SQL = f"""
WITH l AS (SELECT game_code, feed, ds, {_LOCAL} AS local_time, line->>'$.userID' AS user_id FROM sdk_lines
           WHERE ds BETWEEN DATE '2025-11-14' AND DATE '2025-11-16' AND {_OBJECTS})
SELECT * FROM l WHERE CAST(local_time AS DATE) = DATE '2025-11-15'
"""

ACCOUNT_COUNTRY_SQL = f"""
WITH l AS (SELECT game_code, line->>'$.userID' AS id, {_LOCAL} AS t,
                  coalesce(nullif(upper(trim(line->>'$.detect_country')), ''), nullif(upper(trim(line->>'$.country')), '')) AS code
           FROM sdk_lines WHERE feed = 'login' AND {_OBJECTS})
SELECT game_code, id, coalesce(max(code), 'not_field') AS country_code FROM l
WHERE CAST(t AS DATE) BETWEEN DATE '2025-11-10' AND DATE '2025-11-15' GROUP BY 1, 2
"""

SDK_PAYMENT_NORMALIZE_SQL = f"""
WITH o AS (SELECT * FROM sdk_lines WHERE {_OBJECTS}),
p AS (SELECT game_code, line, line->>'$.transactionID' AS trans_id, line->>'$.userID' AS id, {_LOCAL} AS log_date,
             CAST(TRY_CAST(line->>'$.pmcGrossChargeAmt' AS DECIMAL(30,8)) AS DECIMAL(20,4)) AS gross_amt,
             CAST(TRY_CAST(line->>'$.pmcNetChargeAmt' AS DECIMAL(30,8)) AS DECIMAL(20,4)) AS net_amt
      FROM o WHERE feed = 'payment' AND TRY_CAST(line->>'$.resultCode' AS DOUBLE) = 1),
one AS (SELECT *, row_number() OVER (PARTITION BY game_code, trans_id ORDER BY log_date, line) AS rn
        FROM p WHERE CAST(log_date AS DATE) = DATE '2025-11-15'),
lg AS (SELECT game_code, line->>'$.userID' AS id, line->>'$.device_id' AS did, line->>'$.type' AS channel, {_LOCAL} AS t, line
       FROM o WHERE feed = 'login'),
fl AS (SELECT *, row_number() OVER (PARTITION BY game_code, id ORDER BY t, line) AS rn FROM lg
       WHERE id IS NOT NULL AND CAST(t AS DATE) BETWEEN DATE '2025-11-14' AND DATE '2025-11-15')
SELECT one.game_code, one.trans_id, one.log_date, one.id, one.gross_amt, one.net_amt, fl.did, fl.channel
FROM one LEFT JOIN fl ON fl.game_code = one.game_code AND fl.id = one.id AND fl.rn = 1
WHERE one.rn = 1
"""

SDK_DAILY_NORMALIZE_SQL = f"""
WITH c AS (SELECT DISTINCT game_code, line FROM sdk_lines
           WHERE feed = 'login' AND ds BETWEEN DATE '2025-11-14' AND DATE '2025-11-16' AND {_OBJECTS}),
l AS (SELECT game_code, {_LOCAL} AS log_date, line->>'$.userID' AS id, line->>'$.device_id' AS did,
             line->>'$.package_name' AS package_name, line->>'$.type' AS channel, 'login' AS action,
             line->>'$.device' AS device, line->>'$.device_os' AS os, line->>'$.os' AS os_version
      FROM c WHERE line->>'$.updatetime' IS NOT NULL AND line->>'$.userID' IS NOT NULL AND line->>'$.device_id' IS NOT NULL)
SELECT * FROM l WHERE CAST(log_date AS DATE) = DATE '2025-11-15'
"""

INGAME_DAILY_NORMALIZE_SQL = f"""
WITH c AS (SELECT DISTINCT game_code, feed, line FROM ingame_lines WHERE ds BETWEEN DATE '2025-11-15' AND DATE '2025-11-16'),
lg AS (SELECT game_code, string_split(line, chr(9)) AS f FROM c WHERE feed = 'login'),
ss AS (SELECT DISTINCT game_code, line FROM c WHERE feed = 'session'),
sf AS (SELECT game_code, string_split(line, chr(9)) AS f FROM ss),
logins AS (
  SELECT game_code, CASE WHEN regexp_matches(f[2], {_TIME_RX}) THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS log_date,
         'login' AS action, lower(trim(f[5])) AS id, trim(f[1]) AS sid, CAST(NULL AS VARCHAR) AS rid,
         CASE f[4] WHEN '1' THEN 'android' WHEN '2' THEN 'ios' END AS os, TRY_CAST(f[6] AS INTEGER) AS level,
         split_part(f[23], ':', 1) AS ip
  FROM lg WHERE len(f) = 24),
s AS (SELECT game_code, lower(trim(f[2])) AS id, f[3] AS rid, trim(f[7]) AS sid,
             CASE WHEN regexp_matches(f[5], {_TIME_RX}) THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS t_in,
             CASE WHEN regexp_matches(f[6], {_TIME_RX}) THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS t_out
      FROM sf WHERE len(f) = 7),
e AS (SELECT * FROM logins
      UNION ALL SELECT game_code, t_in, 'login', id, sid, rid, NULL, NULL, NULL FROM s WHERE t_in IS NOT NULL
      UNION ALL SELECT game_code, t_out, 'logout', id, sid, rid, NULL, NULL, NULL FROM s WHERE t_out IS NOT NULL)
SELECT game_code, log_date, action, id, sid, rid, os, level, ip FROM e WHERE CAST(log_date AS DATE) = DATE '2025-11-15'
"""

WALLET_PAYMENT_NORMALIZE_SQL = f"""
WITH h AS (SELECT string_split(line, '|') AS f FROM wallet_lines WHERE feed = 'header'),
d AS (SELECT string_split(line, '|') AS f FROM wallet_lines WHERE feed = 'detail'),
k AS (SELECT kind, string_split(line, ',') AS f FROM wallet_lookup),
items AS (SELECT DISTINCT f[4] AS item, f[1] AS product FROM k WHERE kind = 'item' AND f[4] IS NOT NULL AND f[1] IS NOT NULL),
products AS (SELECT DISTINCT f[1] AS product, lower(f[3]) AS game_code FROM k WHERE kind = 'product' AND f[3] IS NOT NULL),
channels AS (SELECT DISTINCT f[1] AS cid, lower(f[2]) AS channel FROM k WHERE kind = 'channel' AND len(f) = 2),
w AS (SELECT products.game_code,
             CASE WHEN regexp_matches(h.f[8], {_TIME_RX}) THEN try_strptime(h.f[8], '%Y-%m-%d %H:%M:%S') END AS log_date,
             h.f[1] AS trans_id, h.f[3] AS id, CAST(TRY_CAST(d.f[3] AS DECIMAL(30,4)) * 100 AS DECIMAL(20,4)) AS gross_amt,
             CAST(TRY_CAST(d.f[3] AS DECIMAL(30,4)) * 100 AS DECIMAL(20,4)) AS net_amt, channels.channel
      FROM h JOIN d ON d.f[1] = h.f[1] JOIN items ON items.item = h.f[4] JOIN products ON products.product = items.product
      JOIN channels ON channels.cid = d.f[4]
      WHERE len(h.f) = 10 AND starts_with(h.f[8], '2025-11-15') AND len(d.f) = 4)
SELECT * FROM w
UNION ALL
SELECT game_code, log_date, trans_id, id, gross_amt, net_amt, CAST(NULL AS VARCHAR) FROM ({GATEWAY_PAYMENTS_SQL})
"""


# ---------------------------------------------------------------- generic top-up rules and CCU layouts


def keep_topups(
    payments: DataFrame,
    amount: str = "gross_amt",
    result_code: str | None = None,
    success_codes: Sequence = (),
    allowed_channels: Sequence[str] = (),
    channel: str = "pay_channel",
    trans_prefix: str | None = None,
    excluded_servers: Sequence[str] = (),
    reasons: Sequence[str] = (),
    reason: str = "reason",
) -> DataFrame:
    """Keep real top-ups by rules: success code, positive amount, gateway allow-list,
    transaction prefix, excluded servers, or a recharge reason (currency logs)."""
    cond = F.col(amount).cast("double") > 0
    if result_code is not None and success_codes:
        cond = cond & F.col(result_code).cast("string").isin(*[str(c) for c in success_codes])
    if allowed_channels:
        cond = cond & F.col(channel).isin(*allowed_channels)
    if trans_prefix is not None:
        cond = cond & F.col("trans_id").startswith(trans_prefix)
    if excluded_servers:
        cond = cond & ~F.coalesce(F.col("sid").isin(*excluded_servers), F.lit(False))
    if reasons:
        cond = cond & F.trim(F.col(reason)).isin(*reasons)
    return payments.where(cond)


def unpivot_os_counts(wide: DataFrame, os_columns: dict[str, str], keys: Sequence[str] = ("game_code", "log_date", "sid")) -> DataFrame:
    """Rows of (keys, os, ccu) from a CCU log with one count column per OS."""
    return wide.unpivot(list(keys), list(os_columns.values()), "os_column", "ccu").select(
        *keys,
        F.create_map(*[x for os, c in os_columns.items() for x in (F.lit(c), F.lit(os))])[F.col("os_column")].alias("os"),
        F.col("ccu").try_cast("long").alias("ccu"),
    )
