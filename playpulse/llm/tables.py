"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playpulse.session import checkpoint_folder

#: Whether Spark removes shuffle files as soon as a query ends, not when the driver next collects its garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame once, as Parquet below `spark.checkpoint.dir`, and read it back.

    What follows neither repeats the work nor depends on the executors that did
    it. The files stay, since the frame returned reads them later.
    """
    spark = frame.sparkSession
    path = checkpoint_folder(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class Scratch:
    """Intermediate frames that are written once, as by `keep`, and removed when nothing reads them any more.

    Whatever is left goes at the end of the `with` block, so no lazy result may need it.
    """

    def __init__(self) -> None:
        self._folders: dict[str, tuple[SparkSession, str]] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.drop(*self._folders)

    def keep(self, frame: DataFrame, job: str) -> DataFrame:
        """Write a frame below `spark.checkpoint.dir` and read it back; `job` names it."""
        if job in self._folders:
            raise ValueError(f"{job} is kept already")
        spark = frame.sparkSession
        path = checkpoint_folder(spark, job)
        self._folders[job] = spark, path
        before = spark.conf.get(CLEAN_UP, "false")
        spark.conf.set(CLEAN_UP, "true")
        try:
            frame.write.parquet(path)
        finally:
            spark.conf.set(CLEAN_UP, before)
        return spark.read.schema(frame.schema).parquet(path)

    def drop(self, *jobs: str) -> None:
        """Remove the files of frames that this object has written."""
        for job in jobs:
            spark, path = self._folders.pop(job)
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A frame of a few rows made on the driver; `rows` may be empty."""
    return spark.createDataFrame(list(rows), schema)


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores until no column of the frame is called so."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches that are sorted by the integer columns `keys`."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([np.asarray(batch[k], np.int64) for k in keys], 1)
        edges = np.concatenate(([0], np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1, [len(batch)]))
        if waiting and (values[0] != last).any():
            yield pa.concat_tables(waiting)
            waiting = []
        table = pa.Table.from_batches([batch])
        for first, end in zip(edges[:-1], edges[1:], strict=True):
            waiting.append(table.slice(first, end - first))
            if end < len(batch):
                yield pa.concat_tables(waiting)
                waiting = []
        last = values[-1]
    if waiting:
        yield pa.concat_tables(waiting)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of many keys at a time, none of them cut, from batches that are sorted by the integer columns `keys`."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([np.asarray(batch[k], np.int64) for k in keys], 1)
        edges = np.flatnonzero((values != np.concatenate((values[:1] if last is None else last, values[:-1]))).any(1))
        table, last = pa.Table.from_batches([batch]), values[-1:]
        if len(edges):
            yield pa.concat_tables([*waiting, table[: edges[-1]]])
            waiting, table = [], table[edges[-1] :]
        waiting.append(table)
    if waiting:
        yield pa.concat_tables(waiting)
