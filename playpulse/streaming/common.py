"""Shared pieces of the streaming jobs.

Every stream reads files as they arrive and merges each micro-batch into a table
that is stored by day. A batch reads and writes only the days of its rows, so it
takes as long after a year as on the first day. The table remembers the last batch in
the same step that makes its rows count, and the checkpoint remembers which files
were read; so a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playpulse.sinks.store import last_batch, read_results, replace_days


def arriving_files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files as they land in ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def merge_days(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, merge: Callable[[DataFrame], DataFrame], column: str = "day",
               around: int = 0) -> list:
    """Merge a batch with the stored rows of its days, and of ``around`` days before and after; returns the days.

    ``merge`` gets the rows of both and returns those to store, with the same columns.
    """
    batch = batch.persist()  # read twice: for its days and for its rows
    days = {r[0] for r in batch.select(column).distinct().collect()}
    days = sorted({d + dt.timedelta(days=k) for d in days for k in range(-around, around + 1)})
    if batch_id > last_batch(spark, table):
        stored = read_results(spark, table, days)
        replace_days(spark, merge(batch if stored is None else stored.unionByName(batch)), table, days, column, batch_id)
    batch.unpersist()
    return days


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str,
               output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
