"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_rel_or_df, rel_tol: float = 1e-6):
    """Same columns, same rows (as multisets), numbers equal within a tolerance."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()])
    if hasattr(duck_rel_or_df, "fetchall"):
        names = [d[0] for d in duck_rel_or_df.description]
        data = duck_rel_or_df.fetchall()
    else:
        names = list(duck_rel_or_df.columns)
        data = list(duck_rel_or_df.itertuples(index=False, name=None))
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(data)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-4), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
