"""Best-fit-decreasing packing of documents into sequences of a fixed length.

Pieces are packed from the longest to the shortest, each into the tightest open
sequence that still has room. A segment tree over the remaining capacities finds
that sequence in logarithmic time.

Pieces of one length are interchangeable, and so are sequences with the same
room. The packing is therefore planned on the number of pieces of each length,
which is a table of at most `length` rows however many documents there are, and
whole runs of pieces are placed at once. Each piece then finds its place by its
rank among the pieces of its length. The result is the same as packing all
pieces one after another on a single machine.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.tables import keep, small_frame, table
from playpulse.llm.tokens import column, encoder, read_vocabulary
from playpulse.llm.words import slices

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, turn long"
PLAN = "length int, first long, end long, each long, first_sequence long, room int"


class Capacities:
    """Open sequences by remaining capacity: runs (first, count), and a segment tree of which capacities have any."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.tree = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.tree[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, need: int) -> int | None:
        """The least capacity of an open sequence that is `need` or more."""
        node = need + self.size
        while not self.tree[node]:
            while node % 2:  # a right child: all above it to the right is next
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.size


def plan_packing(counts: dict[int, int], length: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Where the pieces of each length go, and how many sequences there are.

    A row (length, first, end, each, first_sequence, room) places the pieces with
    ranks first to end, `each` to a sequence, from `first_sequence` on, in
    sequences that had `room` left.
    """
    opened, sequences, plan = Capacities(length), 0, []
    for size in sorted(counts, reverse=True):
        done = 0
        while done < counts[size]:
            room = opened.tightest(size)
            each = (room or length) // size
            wanted = -(-(counts[size] - done) // each)
            if room is None:
                room, first, count = length, sequences, wanted
                sequences += wanted
            else:
                first, count = opened.take(room)
            used = min(count, wanted)
            placed = min(used * each, counts[size] - done)
            plan.append((size, done, done + placed, each, first, room))
            full, rest = divmod(placed, each)
            opened.put(room - each * size, first, full)
            if rest:
                opened.put(room - rest * size, first + full, 1)
            opened.put(room, first + used, count - used)
            done += placed
    return plan, sequences


def _cut(vocabulary: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                ids, bounds = encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype(np.uint32)
                bounds = bounds + np.arange(len(bounds))
                pieces = -(-np.diff(bounds) // length)
                text = np.repeat(np.arange(len(texts)), pieces)
                number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = bounds[text] + number * length
                ends = np.minimum(starts + length, bounds[text + 1])
                sizes = ends - starts
                order = np.argsort(sizes, kind="stable")
                turn = np.empty(len(sizes), np.int64)
                groups = np.flatnonzero(np.diff(sizes[order], prepend=-1))
                turn[order] = np.arange(len(sizes)) - np.repeat(groups, np.diff(groups, append=len(sizes))) + seen[sizes[order]]
                seen += np.bincount(sizes, minlength=length + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(texts.first + text)),
                        pa.array(number, pa.int32()),
                        pa.array(number * length, pa.int64()),
                        pa.array(sizes, pa.int32()),
                        column(ids, np.append(starts, bounds[-1])),
                        pa.array(np.full(len(text), part), pa.int32()),
                        pa.array(turn, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids", "part", "turn"],
                )

    return run


def encode_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """Token ids of all documents, each closed by `end_id` and cut into pieces of at most `length`.

    `ids` holds little-endian unsigned 32-bit integers. A null text is an empty
    one, a piece of just the end. Rows with repeated or null doc_id are documents
    of their own. `part` and `turn` number the pieces of each length, for
    `place_pieces`. An empty table gives no pieces.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return keep(rows.mapInArrow(_cut(read_vocabulary(tokenizer_file), end_id, length), PIECES), "pieces")


def place_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """`pieces` with `sequence_id` (from 0) and `offset` within it, without `part` and `turn`."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    counts = keep(counts.withColumn("before", before), "lengths")
    totals = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()  # one row for each length
    plan, _ = plan_packing({r.length: r.pieces for r in totals}, length)
    rank = F.col("before") + F.col("turn")
    ahead = F.col("rank") - F.col("first")
    return (
        pieces.join(counts.select("length", "part", "before"), ["length", "part"])
        .withColumn("rank", rank)
        .join(F.broadcast(small_frame(spark, plan, PLAN)), "length")
        .where("rank >= first and rank < end")
        .withColumn("sequence_id", (F.col("first_sequence") + F.floor(ahead / F.col("each"))).cast("long"))
        .withColumn("offset", (length - F.col("room") + ahead % F.col("each") * F.col("length")).cast("long"))
        .select(*[c for c in pieces.columns if c not in ("part", "turn")], "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, length: int = 2048) -> DataFrame:
    """Where each piece of each document lies in packed sequences of `length` tokens, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = encode_pieces(table(spark, folder, "documents"), tokenizer, 0, length)
    placed = place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), length)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
