"""Packing per-group KPI values into one JSON object per key.

Groups of one key (servers of a title, hours of a day) are gathered with
``collect_list``; the list is bounded by the dimension's cardinality, never by
the number of rows, because values are aggregated per group first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_text(c: Column, dtype: T.DataType) -> Column:
    """A number as JSON text: integers as is, others rounded to 4 decimals without trailing zeros."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("string")
    fixed = F.round(c.cast("decimal(38,8)"), 4).cast("decimal(38,4)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.when(trimmed == F.lit("-0"), F.lit("0")).otherwise(trimmed)


def json_key(c: Column) -> Column:
    """A string as an escaped JSON string literal (with its quotes)."""
    arr = F.to_json(F.array(c.cast("string")))
    return F.regexp_replace(F.regexp_replace(arr, r"^\[", ""), r"\]$", "")


def pack_json(
    df: DataFrame,
    keys: Sequence[str],
    group: str,
    value: str,
    sort_key: str | Column | None = None,
    out: str = "kpi_value",
) -> DataFrame:
    """One row per ``keys`` with a JSON object {group: value, ...} sorted by ``sort_key`` (default group)."""
    dtype = df.schema[value].dataType
    sk = F.col(group) if sort_key is None else (F.col(sort_key) if isinstance(sort_key, str) else sort_key)
    entry = F.struct(
        sk.alias("s"),
        F.concat(json_key(F.col(group)), F.lit(":"), number_text(F.col(value), dtype)).alias("t"),
    )
    packed = df.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    text = F.concat(F.lit("{"), F.array_join(F.transform("_e", lambda x: x["t"]), ","), F.lit("}"))
    return packed.select(*keys, text.alias(out))
