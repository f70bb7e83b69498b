"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt to shards of bounded size. Each shard becomes one row holding
its KD-tree: vectors in tree order and, for every node, the tight box around
them. Queries travel in blocks; a task takes one block past all trees, one tree
at a time, and the k-th best score found so far decides which boxes of the next
tree are opened at all. Memory is that of one block and one tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import keep, table

SHARD_VECTORS = 2048
BLOCK_QUERIES = 256
LEAF_VECTORS = 64

PACKED = "dims int, ids binary, vectors binary, boxes binary"
FOUND = "query_id long, rank int, vec_id long, score long"


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and vectors in tree order, and the boxes (low, high) of a complete binary tree.

    Node i has children 2i + 1 and 2i + 2. Each split is at the median of the
    widest dimension, so node i covers the rows that `node_rows` tells.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_VECTORS))))
    boxes = np.zeros((2 ** (depth + 1) - 1, 2, vectors.shape[1]))
    order = np.arange(len(ids))
    for node in range(len(boxes)):
        first, end = node_rows(node, len(ids))
        own = vectors[order[first:end]]
        boxes[node] = own.min(0), own.max(0)
        if 2 * node + 2 < len(boxes):
            widest = int(np.argmax(boxes[node, 1] - boxes[node, 0]))
            order[first:end] = order[first:end][np.argpartition(own[:, widest], (end - first) // 2)]
    return ids[order], vectors[order], boxes


def node_rows(node: int, rows: int) -> tuple[int, int]:
    """First and end row of a node: halves of halves, down from the root."""
    first, end = 0, rows
    for step in bin(node + 1)[3:]:
        middle = first + (end - first) // 2
        first, end = (middle, end) if step == "1" else (first, middle)
    return first, end


def search_tree(query: np.ndarray, own: int | None, tree: tuple, best: list[tuple[float, int]], k: int) -> None:
    """Improve `best`, a heap of (score, -id), by what the tree holds; `own` is left out.

    Boxes are opened in the order of the largest product they could hold. The
    search ends when none could reach the k-th best score.
    """
    ids, vectors, boxes = tree
    bounds = np.maximum(boxes[:, 0] * query, boxes[:, 1] * query).sum(1)
    leaves = len(boxes) // 2
    open_nodes = [(-bounds[0], 0)]
    while open_nodes:
        bound, node = heapq.heappop(open_nodes)
        if len(best) == k and -bound < best[0][0]:
            return
        if node < leaves:
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(open_nodes, (-bounds[child], child))
            continue
        first, end = node_rows(node, len(ids))
        scores = vectors[first:end] @ query
        near = np.flatnonzero(scores >= best[0][0]) if len(best) == k else range(end - first)
        for i in near:
            entry = (float(scores[i]), -int(ids[first + i]))
            if ids[first + i] == own:
                continue
            if len(best) < k:
                heapq.heappush(best, entry)
            elif entry > best[0]:
                heapq.heapreplace(best, entry)


def _pack(size: int, trees: bool):
    """Rows (id, vector) to packed rows of at most `size` vectors of one length."""

    def packed(ids: list, vectors: list) -> pa.RecordBatch:
        ids, vectors = np.array(ids, np.int64), np.array(vectors, np.float64)
        boxes = np.zeros(0)
        if trees:
            ids, vectors, boxes = build_tree(ids, vectors)
        row = {"dims": vectors.shape[1], "ids": ids.tobytes(), "vectors": vectors.tobytes(), "boxes": boxes.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("boxes", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for key, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                ids, vectors = waiting.setdefault(len(vector), ([], []))
                ids.append(key)
                vectors.append(vector)
                if len(ids) == size:
                    yield packed(*waiting.pop(len(vector)))
        for ids, vectors in waiting.values():
            yield packed(ids, vectors)

    return run


def _search(k: int):
    """A block of queries comes first, then all trees, one row at a time."""

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dims = row["dims"]
        return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, dims), np.frombuffer(row["boxes"]).reshape(-1, 2, dims)

    def results(ids: np.ndarray, best: list[list]) -> pa.RecordBatch:
        rows = [(int(q), r, -i, int(s)) for q, found in zip(ids, best, strict=True) for r, (s, i) in enumerate(sorted(found, reverse=True), 1)]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "rank", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, queries, best = None, None, None, []
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                if row["block"] != block:
                    if block is not None:
                        yield results(ids, best)
                    block, (ids, queries, _) = row["block"], unpack(row)
                    best = [[] for _ in ids]
                elif row["dims"] == queries.shape[1]:
                    tree = unpack(row)
                    for query, own, found in zip(queries, ids, best, strict=True):
                        search_tree(query, own, tree, found, k)
        if block is not None:
            yield results(ids, best)

    return run


def top_inner_products(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int) -> DataFrame:
    """For each query its `k` rows with the largest inner products: query_id, rank, vec_id, score.

    Components must be whole numbers whose products add up to less than 2**53,
    so that scores are exact. Rows with the query's own id are left out, equal
    scores go to the smaller id, and vectors are compared with those of their
    own length. A null vector, one with a null or non-finite component and a row
    without id take no part; an empty table gives no rows. Repeated rows each
    take a place.
    """
    clean = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    rows = keep(clean.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks")).first()
    parts = lambda n, most: max(1, -(-n // most))
    trees = keep(rows.select("id", "vector").repartition(parts(size.rows, SHARD_VECTORS)).mapInArrow(_pack(SHARD_VECTORS, True), PACKED), "trees")
    blocks = rows.where("asks").select("id", "vector").repartition(parts(size.asks, BLOCK_QUERIES)).mapInArrow(_pack(BLOCK_QUERIES, False), PACKED)
    blocks = keep(blocks.withColumn("block", F.monotonically_increasing_id()), "queries")
    names = [r.block for r in blocks.select("block").collect()]  # one for each BLOCK_QUERIES queries
    passing = trees.withColumn("block", F.explode(F.lit(names).cast("array<long>")))
    order = blocks.withColumn("turn", F.lit(0)).unionByName(passing.withColumn("turn", F.lit(1)))
    return order.repartition(max(1, len(names)), "block").sortWithinPartitions("block", "turn").mapInArrow(_search(k), FOUND)


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The `k` best partners of every `every`-th vector, among all others.

    Components are first turned into whole numbers, floor(256 * x).
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = table(spark, folder, "embeddings").select("vec_id", F.when(finite, whole).alias("embedding"))
    return top_inner_products(vectors, "vec_id", "embedding", F.col("vec_id") % every == 0, k)
