"""Exact-repeat removal that moves only the columns a job needs.

``distinct_rows`` keeps one copy of rows that are equal in every column, like
``dropDuplicates()``, but the shuffle carries only the requested columns and a
SHA-256 digest of the whole row. A wide table therefore does not travel
through the shuffle just to be compared; repeats in one partition still
combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Times as JSON text keep their microseconds; by default they would be cut to milliseconds.
EXACT_TIMES = {k: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for k in ("timestampFormat", "timestampNTZFormat")}


def row_digest(columns: Sequence[str]) -> Column:
    """Digest of the whole row; equal rows, and only those, give equal digests."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), EXACT_TIMES), 256)


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One copy of each distinct row of ``df``, projected to ``keep``."""
    cols = list(dict.fromkeys(keep))
    return df.select(*cols, row_digest(df.columns).alias("_row")).dropDuplicates(["_row"]).drop("_row")
