"""Raw text logs: delimited lines and JSON lines.

Lines arrive as a string column (``line``) next to their title, arrival day and
feed. Parsing is done with built-in expressions (``split``, ``from_json``), so a
terabyte of text is parsed inside whole-stage codegen on the executors; no
Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of SDK login and payment objects, read as text (a number keeps its digits).
SDK_LOGIN_FIELDS = (
    "updatetime", "userID", "device_id", "package_name", "type", "device", "device_os", "os",
    "carrier", "network", "screen", "detect_country", "country",
)
SDK_PAYMENT_FIELDS = (
    "updatetime", "userID", "resultCode", "pmcID", "pmcNetChargeAmt", "pmcGrossChargeAmt", "transactionID",
)


def split_fields(line: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing empty fields."""
    c = F.col(line) if isinstance(line, str) else line
    pattern = {"\t": "\\t", "|": "\\|", ",": ","}.get(sep, sep)
    return F.split(c, pattern, -1)


def field(arr: str | Column, i: int) -> Column:
    """Field i (from zero) of a split line; null when the line is shorter."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.get(a, F.lit(i))


def read_delimited(
    lines: DataFrame,
    sep: str,
    arity: int,
    mode: str = "exact",
    fields: dict[str, int] | None = None,
    keep: Sequence[str] = ("game_code", "ds"),
) -> DataFrame:
    """Lines whose field count equals (``exact``) or reaches (``at_least``) ``arity``.

    Returns the kept columns, the field array ``f`` and any named fields.
    """
    parts = lines.select(*keep, "line", split_fields("line", sep).alias("f"))
    n = F.size("f")
    parts = parts.where(n == F.lit(arity) if mode == "exact" else n >= F.lit(arity))
    if fields:
        parts = parts.select("*", *[field("f", i).alias(name) for name, i in fields.items()])
    return parts


def _one_object(names: Sequence[str]) -> Column:
    """A line read as the only element of a list: text after the object makes the list invalid."""
    schema = "array<struct<" + ", ".join(f"`{n}`: string" for n in names) + ">>"
    return F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), schema)


def json_object(names: Sequence[str]) -> Column:
    """The column ``line`` as a struct of text fields; null unless it is one JSON object."""
    return F.when(F.col("line").rlike(r"^\s*\{") & (F.size(_one_object(names)) == 1), F.get(_one_object(names), F.lit(0)))


def parse_json_lines(lines: DataFrame, names: Sequence[str], keep: Sequence[str] = ("game_code", "ds", "feed")) -> DataFrame:
    """Parse JSON-object lines into text columns; lines that are not one object drop.

    Every field is read as text so that numbers written as text and as numbers
    look the same; callers cast with ``try_cast``.
    """
    ok = lines.select(*keep, "line", _one_object(names).alias("j")).where((F.size("j") == 1) & F.col("line").rlike(r"^\s*\{") & F.col("j")[0].isNotNull())
    return ok.select(*keep, "line", *[F.col("j")[0][n].alias(n) for n in names])
