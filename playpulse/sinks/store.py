"""Writing results: day partitions, tab-separated exports and idempotent upserts.

A stored result table keeps each day's rows on their own, in one of two places
(``slot=0`` and ``slot=1``), and a small manifest names the place that counts. A
refresh reads only the days it touches, writes their new rows to the other place and
then the new manifest. So a reader sees a day before or after a refresh, never half of
it, a refresh that fails changes nothing, and old rows make way for the next ones.
The manifest has two places as well; the one with the higher number counts. One job at
a time may write a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playpulse.session import checkpoint_folder


def write_day(df: DataFrame, table_root: str, day, column: str = "ds") -> str:
    """Replace one day of a table (its own folder), writing a typed empty day when there are no rows."""
    path = f"{table_root.rstrip('/')}/{column}={day}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that may not exist yet, or hold no file."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return spark.createDataFrame([], schema)


def write_by_day(df: DataFrame, table_root: str, *columns: str) -> DataFrame:
    """Write partitions by a day column, or several columns, replacing only those present in ``df``; returns the whole table.

    Rows are rebalanced by day first, so a day is a few files of good size
    rather than one from every task; a very large day is split.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(table_root)
    )
    return read_or_empty(df.sparkSession, table_root, df.schema)  # of no rows no file is written to tell the columns


def export_tsv(df: DataFrame, path: str, header: bool = True) -> str:
    """Tab-separated export (one folder of part files)."""
    df.write.mode("overwrite").option("sep", "\t").option("header", str(header).lower()).csv(path)
    return path


def read_tsv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    return spark.read.schema(schema).option("sep", "\t").option("header", str(header).lower()).csv(path)


MANIFEST = "number long, batch long, day date, slot int"


def is_missing(error: AnalysisException) -> bool:
    """Whether a table could not be read because it does not exist yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _manifest(spark: SparkSession, root: str) -> tuple[int, int, dict[dt.date, int]]:
    """Number and batch of the manifest that counts, and the slot of each stored day; 0, -1 and none for a new table."""
    try:
        rows = spark.read.schema(MANIFEST).option("ignoreMissingFiles", True).parquet(f"{root}/manifest").collect()
    except AnalysisException as e:
        if not is_missing(e):
            raise
        rows = []
    number = max((r.number for r in rows), default=0)
    rows = [r for r in rows if r.number == number]
    return number, max((r.batch for r in rows), default=-1), {r.day: r.slot for r in rows if r.day is not None}


def _read(spark: SparkSession, root: str, slots: dict[dt.date, int], schema: StructType | None) -> DataFrame | None:
    if not slots:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{root}/days/stored_day={d}/slot={s}" for d, s in sorted(slots.items())])


def read_results(spark: SparkSession, table_root: str, days: Iterable[dt.date] | None = None,
                 schema: StructType | None = None) -> DataFrame | None:
    """Stored rows, of all days or those in ``days``; without any, None, or an empty frame of ``schema``."""
    root = table_root.rstrip("/")
    slots = _manifest(spark, root)[2]
    if days is not None:
        slots = {d: slots[d] for d in days if d in slots}
    return _read(spark, root, slots, schema)


def last_batch(spark: SparkSession, table_root: str) -> int:
    """The number of the last batch that a stream put into a stored table; -1 before the first one."""
    return _manifest(spark, table_root.rstrip("/"))[1]


def replace_days(spark: SparkSession, rows: DataFrame, table_root: str, days: Iterable[dt.date], column: str = "report_date",
                 batch: int | None = None) -> None:
    """Put ``rows`` in place of all stored rows of ``days``; ``rows`` may come from the stored ones, and lie on those days.

    A stream gives the number of its batch, which is stored in the same step.
    """
    root, days = table_root.rstrip("/"), set(days)
    if not days:
        return
    number, before, slots = _manifest(spark, root)
    second = [d for d in days if slots.get(d) == 0]
    placed = rows.withColumn("stored_day", F.col(column)).withColumn("slot", F.col(column).isin(second).cast("int")).persist()
    filled = [r[0] for r in placed.select("stored_day").distinct().collect()]
    write_by_day(placed, f"{root}/days", "stored_day", "slot")
    placed.unpersist()
    slots = {d: s for d, s in slots.items() if d not in days} | {d: int(d in second) for d in filled}
    batch = before if batch is None else batch
    manifest = [(number + 1, batch, None, None), *((number + 1, batch, d, s) for d, s in slots.items())]
    spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest/side={(number + 1) % 2}")


def upsert(spark: SparkSession, batch: DataFrame, table_root: str, keys: Sequence[str], column: str = "report_date") -> DataFrame:
    """Delete-then-insert: ``batch`` replaces every stored row under each of its ``keys``, among them the day ``column``.

    All groups of a key go together, and the same batch twice gives the same rows. The
    batch is computed once; what is returned reads that copy.
    """
    staged_path = checkpoint_folder(spark, "staged")
    batch.write.parquet(staged_path)
    staged = spark.read.schema(batch.schema).parquet(staged_path)
    days = [r[0] for r in staged.select(column).distinct().collect()]
    if None in days:
        raise ValueError(f"stored rows need a {column}")
    stored = read_results(spark, table_root, days)
    merged = staged
    if stored is not None:
        batch_keys = staged.select(*keys).distinct()
        same_key = [stored[k].eqNullSafe(batch_keys[k]) for k in keys]
        merged = stored.join(batch_keys, same_key, "left_anti").unionByName(staged.select(*stored.columns))
    replace_days(spark, merged, table_root, days, column)
    return staged
