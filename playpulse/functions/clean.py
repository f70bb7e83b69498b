"""Column expressions for cleaning raw telemetry values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folded OS names: these raw spellings (after trim and lower-case) count as iOS.
IOS_NAMES = ("ios", "iphone os", "iphone")
# The platform report keeps a stricter list: a bare "iphone" is not iOS there.
IOS_NAMES_STRICT = ("ios", "iphone os")

ZERO_DEVICE = "00000000-0000-0000-0000-000000000000"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonempty(c: str | Column) -> Column:
    """True when the value is neither null nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to(c: str | Column, other: str = "other") -> Column:
    """Null or empty values become ``other`` (the group name for unknowns)."""
    c = col(c)
    return F.when(nonempty(c), c).otherwise(F.lit(other))


def fold_os(c: str | Column, ios_names=IOS_NAMES) -> Column:
    """Raw OS spelling to ``ios``, ``android`` or ``other``."""
    norm = F.lower(F.trim(col(c)))
    return (
        F.when(norm.isin(*ios_names), F.lit("ios"))
        .when(norm == F.lit("android"), F.lit("android"))
        .otherwise(F.lit("other"))
    )


def first_ipv4(c: str | Column) -> Column:
    """First dotted IPv4 address inside a value (a ':port' suffix is dropped)."""
    v = F.regexp_extract(col(c), r"((?:[0-9]{1,3}\.){3}[0-9]{1,3})", 1)
    return F.when(v != F.lit(""), v)


def clean_server(c: str | Column) -> Column:
    """Server ids like 'S03 ' -> '3': trim, drop a leading S and leading zeros."""
    v = F.regexp_replace(F.trim(col(c)), r"^[Ss]", "")
    v = F.regexp_replace(v, r"^0+(?=.)", "")
    return v


def clean_account(c: str | Column) -> Column:
    """Account ids as keys: surrounding white space removed, lower-cased."""
    return F.lower(F.trim(col(c)))


def strict_time(c: str | Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' into a timestamp without zone; else null.

    Built from the digits with ``try_make_timestamp_ntz``, so impossible dates
    give null and no session time zone is involved.
    """
    c = col(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.substring(c, 18, 2).cast("decimal(8,6)")
    )
    return F.when(shaped & (part(18, 2) < 60), made)


def floor_minutes(c: str | Column, minutes: int = 5) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` within its hour (10:07:59 -> 10:05).

    Built field by field as a timestamp without zone, so no session time zone
    is involved.
    """
    c = col(c)
    step = (F.floor(F.minute(c) / F.lit(minutes)) * F.lit(minutes)).cast("int")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), step, F.lit(0))


def floor_to_bucket(c: str | Column, minutes: int) -> Column:
    """Floor a timestamp to a bucket of ``minutes`` counted from midnight (minutes divides 1440)."""
    c = col(c)
    mins = F.hour(c) * F.lit(60) + F.minute(c)
    start = (F.floor(mins / F.lit(minutes)) * F.lit(minutes)).cast("int")
    midnight = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0))
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), start, F.lit(0))


def device_brand(c: str | Column) -> Column:
    """Brand of a device model: 'apple' for iPhone/iPad, else its leading letters lower-cased."""
    c = col(c)
    letters = F.regexp_extract(c, r"^([A-Za-z]+)", 1)
    return (
        F.when(c.startswith("iPhone") | c.startswith("iPad"), F.lit("apple"))
        .when(letters != F.lit(""), F.lower(letters))
        .otherwise(F.lit("other"))
    )
