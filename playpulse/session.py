"""Session settings and shared storage locations.

Jobs that write (exports, ledgers, stored KPI rows, stream checkpoints) need a
folder every executor can reach. They read it from the session:

* ``playpulse.output.dir`` if set, else ``spark.sql.warehouse.dir``, for tables
  and exports;
* ``spark.checkpoint.dir`` for checkpoints and stream state.

Each run writes below a fresh sub-folder of those roots, so a job never touches
files it did not create itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "playpulse.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "playpulse") -> SparkSession:
    """A session with the settings the operators assume.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the session zone is UTC so that timestamps
    without a zone are never shifted.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables and exports written by jobs."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new folder for one run of ``job`` below ``root`` (default: output_root)."""
    base = root or output_root(spark)
    return _join(base, "playpulse", job, uuid.uuid4().hex)


def checkpoint_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's checkpoints or stream state."""
    return _join(checkpoint_root(spark), "playpulse", job, uuid.uuid4().hex)
