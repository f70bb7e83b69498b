"""Declarative normalization: fold a list of sources into one canonical table.

A title's normalization is a list of ``Source`` steps. Each step filters its
DataFrame, projects it onto named columns (any ``Column``, including a
caller's ``pandas_udf``), optionally keeps one row per key and passes it
through a hook; then it is unioned with the running result or equi-joined onto
it. The fold builds one lazy plan, so Catalyst pushes each step's filter and
projection into that source's scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.operators.first_seen import keep_first


@dataclass
class Source:
    """One step of a fold.

    ``select`` maps output names to columns (or column names). ``keep_one``
    gives key columns and an order ((column, 'asc'|'desc') pairs) to keep one
    row per key. ``combine`` is 'union' (default) or 'join'; a join uses
    ``on`` and ``how``.
    """

    df: DataFrame
    select: dict[str, Column | str]
    where: Column | None = None
    keep_one: tuple[Sequence[str], Sequence[tuple[str, str]]] | None = None
    hook: Callable[[DataFrame], DataFrame] | None = None
    combine: str = "union"
    on: Sequence[str] = field(default_factory=tuple)
    how: str = "left"


def prepare(step: Source) -> DataFrame:
    df = step.df if step.where is None else step.df.where(step.where)
    df = df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in step.select.items()])
    if step.keep_one is not None:
        keys, order = step.keep_one
        df = keep_first(df, list(keys), list(order), [c for c in df.columns if c not in keys])
    if step.hook is not None:
        df = df.transform(step.hook)
    return df


def fold(steps: Sequence[Source]) -> DataFrame:
    """Fold the steps in order into one DataFrame."""
    if not steps:
        raise ValueError("nothing to fold")
    out = None
    for step in steps:
        part = prepare(step)
        if out is None:
            out = part
        elif step.combine == "union":
            out = out.unionByName(part, allowMissingColumns=True)
        elif step.combine == "join":
            out = out.join(part, list(step.on), step.how)
        else:
            raise ValueError(f"unknown combine {step.combine}")
    return out
