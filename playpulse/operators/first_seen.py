"""Deterministic row picking and first-seen detection.

``keep_first`` chooses one row per key by a total order, as an aggregate of a
struct (``min``/``max`` over (order keys, payload)). Unlike ``row_number`` over a
window, the aggregate combines map-side, so a key that holds a third of all rows
(the zeroed device id, one busy server) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _numeric_key(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        # Microseconds since 1970-01-01 counted without any time zone.
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, T.NumericType):
        return c
    return None


def pick_expr(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    cols: Sequence[str],
    where: Column | None = None,
) -> tuple[Column, list[str]]:
    """Aggregate expression that picks the first row by ``order`` (see keep_first).

    Returns the aggregate (aliased ``_pick``) and the payload column names. With
    ``where``, only rows meeting it compete.
    """
    text_dirs = {d for c, d in order if _numeric_key(df, c) is None}
    if len(text_dirs) > 1:
        raise ValueError("text order columns must share one direction")
    use_max = text_dirs == {"desc"}
    parts = []
    for i, (c, d) in enumerate(order):
        num = _numeric_key(df, c)
        if num is None:
            key = F.col(c)
        else:
            flip = (d == "asc") if use_max else (d == "desc")
            key = -num if flip else num
        parts.append(key.alias(f"_k{i}"))
    payload = [c for c in cols if c not in keys]
    packed = F.struct(*parts, *[F.col(c).alias(f"_p_{c}") for c in payload])
    if where is not None:
        packed = F.when(where, packed)
    return (F.max if use_max else F.min)(packed).alias("_pick"), payload


def unpack(payload: Sequence[str]) -> list[Column]:
    return [F.col(f"_pick._p_{c}").alias(c) for c in payload]


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    cols: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the first by ``order`` ((column, 'asc'|'desc') pairs).

    Nulls sort lowest. Remaining ties are broken by the payload columns, so the
    result never depends on input order. Text columns must all sort the same
    way; numeric and time columns may sort either way.
    """
    agg, payload = pick_expr(df, keys, order, cols)
    return df.groupBy(*keys).agg(agg).select(*keys, *unpack(payload))


def first_seen_on(
    events: DataFrame,
    keys: Sequence[str],
    day,
    order: Sequence[tuple[str, str]],
    cols: Sequence[str],
    time_col: str = "log_date",
) -> DataFrame:
    """Entities whose earliest event day is ``day``, with the first of their rows on it.

    The history up to ``day`` only feeds a ``min`` per key, and the rows of
    ``day`` are reduced to one per key before they meet it. Both combine
    map-side, so a key with very many rows sends one row from each task.
    """
    from playpulse.functions.periods import as_date, time_before_day_end

    d = as_date(day)
    hist = events.where(time_before_day_end(time_col, d))
    earliest = hist.groupBy(*keys).agg(F.min(F.to_date(time_col)).alias("_first")).where(F.col("_first") == F.lit(d))
    today = keep_first(hist.where(F.to_date(time_col) == F.lit(d)), keys, order, cols)
    return today.join(earliest.select(*keys), list(keys), "left_semi")
