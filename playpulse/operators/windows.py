"""Assigning rows to report windows and filling the title x timing grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.periods import as_date, window_bounds


def window_structs(report_date, timings: Sequence[str]) -> Column:
    """Literal array of (timing, w_start, w_end) for the report date."""
    items = []
    for t in timings:
        first, last = window_bounds(report_date, t)
        items.append(
            F.struct(F.lit(t).alias("timing"), F.lit(first).alias("w_start"), F.lit(last).alias("w_end"))
        )
    return F.array(*items)


def tag_windows(df: DataFrame, day: str | Column, report_date, timings: Sequence[str]) -> DataFrame:
    """One output row per (input row, window holding its day), with timing/w_start/w_end.

    The windows are a literal array filtered per row and exploded, so no join or
    broadcast is involved and the expansion is bounded by the number of timings.
    """
    d = F.col(day) if isinstance(day, str) else day
    arr = F.filter(window_structs(report_date, timings), lambda w: (d >= w["w_start"]) & (d <= w["w_end"]))
    return df.withColumn("_w", F.explode(arr)).select(
        "*", F.col("_w.timing").alias("timing"), F.col("_w.w_start").alias("w_start"), F.col("_w.w_end").alias("w_end")
    ).drop("_w")


def title_grid(titles: DataFrame, report_date, timings: Sequence[str]) -> DataFrame:
    """(game_code, report_date, timing) for every title and timing."""
    return titles.select(
        "game_code",
        F.lit(as_date(report_date)).alias("report_date"),
        F.explode(F.array(*[F.lit(t) for t in timings])).alias("timing"),
    )


def fill_grid(grid: DataFrame, values: DataFrame, keys: Sequence[str], zero: dict) -> DataFrame:
    """Left-join measures onto the grid; missing measures take their zero."""
    out = grid.join(values, list(keys), "left")
    for name, z in zero.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(z).cast(values.schema[name].dataType)))
    return out
