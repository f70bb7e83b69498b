"""Sharding on a consistent-hash ring whose shards have bounded loads.

Every shard stands at many points of a ring. A key belongs to the first point
clockwise of its hash; if that shard is full, the key goes on clockwise to the
next shard with room. Shards hold equally many rows, at most one apart, and only
the rows a full shard cannot take are moved.

The ring has a fixed number of cells. Spark counts the rows of each cell, the
walk around the ring is planned on those counts alone, and each row then finds
its shard and its slot there by its rank within its cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.tables import keep, small_frame, table

CELLS = 8192
#: A cell's rows are ranked in so many lots, so that one hot key is shared by many tasks.
LOTS = 64


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of all points, in ring order."""
    place = lambda shard, k: int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()) % CELLS
    return sorted((place(shard, k), shard) for shard in range(shards) for k in range(points))


def plan_ring(counts: dict[int, int], shards: int, points: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each cell to shards: (cell, first rank, end rank, shard, first slot).

    `counts` has the rows of each cell. Shards first take what is theirs; what
    they cannot hold then walks on, in ring order.
    """
    ring = ring_points(shards, points)
    homes: dict[int, int] = {}
    at = 0
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        homes[cell] = at % len(ring)
    load = [0] * shards
    for cell, home in homes.items():
        load[ring[home][1]] += counts[cell]
    least, more = divmod(sum(counts.values()), shards)
    fullest = sorted(range(shards), key=lambda s: (-load[s], s))[:more]
    free = [least + (s in fullest) for s in range(shards)]
    used = [0] * shards
    plan, moving = [], []

    def put(cell: int, first: int, rows: int, shard: int) -> int:
        taken = min(rows, free[shard])
        if taken:
            plan.append((cell, first, first + taken, shard, used[shard]))
            free[shard] -= taken
            used[shard] += taken
        return taken

    for cell, home in homes.items():
        taken = put(cell, 0, counts[cell], ring[home][1])
        if taken < counts[cell]:
            moving.append((cell, home, taken))
    onward = list(range(1, len(ring))) + [0]
    for cell, point, first in moving:
        while first < counts[cell]:
            passed = []
            while not free[ring[point][1]]:
                passed.append(point)
                point = onward[point]
            for p in passed:
                onward[p] = point
            first += put(cell, first, counts[cell] - first, ring[point][1])
    return plan


def assign_shards(frame: DataFrame, keys: Sequence[str | Column], shards: int, points: int = 64) -> DataFrame:
    """`frame` with `shard` (from 0) and `slot` (gapless from 0 within the shard).

    Rows with equal keys start at the same place of the ring. Null keys are a
    key like any other, and repeated rows are rows of their own. An empty frame
    stays empty. `frame` must not have columns `shard` and `slot`.
    """
    spark = frame.sparkSession
    point = F.xxhash64(*keys)
    rows = keep(
        frame.select(
            F.struct("*").alias("row"),
            F.shiftrightunsigned(point, 64 - CELLS.bit_length() + 1).cast("int").alias("cell"),
            F.pmod(F.spark_partition_id(), F.lit(LOTS)).alias("lot"),
            point.alias("point"),
        ),
        "ring",
    )
    lots = rows.groupBy("cell", "lot").agg(F.count("*").alias("rows"))
    counts = {r.cell: r.rows for r in lots.groupBy("cell").agg(F.sum("rows").alias("rows")).collect()}  # CELLS rows at most
    plan = small_frame(spark, plan_ring(counts, shards, points), "cell int, first long, end long, shard int, first_slot long")
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("cell").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = (
        lots.withColumn("before", before)
        .join(F.broadcast(plan), "cell")
        .where("first < before + rows and end > before")
        .select("cell", "lot", "shard", (F.col("first") - F.col("before")).alias("first"), (F.col("end") - F.col("before")).alias("end"), "first_slot")
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("cell", "lot").orderBy("point")) - 1)
    return (
        ranked.join(dealt, ["cell", "lot"])
        .where("rank >= first and rank < end")
        .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in shards of equally many rows.

    `size` is what a document takes on disk: its UTF-8 bytes and 16 more. A null
    text counts as an empty one. `law` names what the shards keep to: `rows`.
    """
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(documents, ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
