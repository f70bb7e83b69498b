"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each set if most of the document's word shingles have
it set in their hash. Fingerprints at most RADIUS = 3 bits apart are linked, and
links connect documents to groups.

Linked fingerprints are found by meeting in the middle: every fingerprint emits all
variants within half the way, and the shuffle brings equal variants together. Half of
three bits is not a whole number, so variants leave out one quarter of the bits at a
time. Up to three differing bits leave some quarter equal; going round from there, an
equal quarter is followed by one that differs. With that one left out at most two
differing bits remain, in the other two quarters, one flipped bit away from a common
variant. That is 132 variants of each fingerprint, where balls of two flipped bits
would be 2081.

The 33 variants that leave out the same quarter have the quarter before it in common. So a
fingerprint travels once for each quarter, and its variants are made where it arrives.

Documents with equal fingerprints are one from the start. What meets under a variant is
compared on all bits, and only as many links leave it as connect what is linked, so
large groups never lead to all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.components import components
from playpulse.llm.tables import keep, table, whole_groups

RADIUS = 3
SEED = 42
QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
#: Shingles counted at a time.
PART = 1 << 14


def fingerprint(text: str, width: int = 3) -> int:
    """The fingerprint of a text; zero if it has no words, and of all words at once if they are fewer than `width`."""
    words = text.encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(width, len(words)) - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), PART):
        hashes = b"".join([xxhash.xxh64_digest(data[a:b], SEED) for a, b in zip(starts[at : at + PART], ends[at : at + PART])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes())


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint, a long with the fingerprint's 64 bits, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py() or "", width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def places() -> Column:
    """An array of each quarter's number and bits, as one number: what fingerprints share that meet."""
    return F.array(*[(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF) + (k << 16)).cast("int").alias("place") for k in range(4)])


def signed(bits: int) -> int:
    """The long with these 64 bits."""
    return bits - 2**64 if bits >> 63 else bits


def with_variants(placed: DataFrame) -> DataFrame:
    """variant and fingerprint, for all variants of a fingerprint that keep the quarter of its `place` unturned."""
    found = []
    for k in range(4):
        left_out, *others = (QUARTERS[(k + n) % 4] for n in (1, 2, 3))
        turned = [0, *(1 << bit for bit in range(64) if sum(others) >> bit & 1)]
        found.append(F.array(*[F.struct(F.lit(signed(2**64 - 1 - left_out)).alias("kept"), F.lit(signed(x)).alias("turned")) for x in turned]))
    quarter = F.shiftright("place", 16) + 1
    rows = placed.select("fingerprint", F.explode(F.element_at(F.array(*found), quarter)).alias("v"))
    return rows.select(F.col("fingerprint").bitwiseAND(F.col("v.kept")).bitwiseXOR(F.col("v.turned")).alias("variant"), "fingerprint")


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(one ^ other)


def connect(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of `prints` which chains of linked ones connect, one fewer than each group has."""
    a, b, rest = [], [], prints
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            near = distance(rest, waiting[-1]) <= RADIUS
            one, found, rest = waiting.pop(), rest[near], rest[~near]
            a.append(np.full(len(found), one))
            b.append(found)
            waiting.extend(found)
    return np.concatenate([np.zeros(0, np.uint64), *a]), np.concatenate([np.zeros(0, np.uint64), *b])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, ["variant"]):
        keys, prints = group["variant"].to_numpy(), group["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[distance(prints[pairs], prints[pairs + 1]) <= RADIUS]
        a, b = [prints[pairs]], [prints[pairs + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            one, other = connect(prints[start : start + size])
            a.append(one)
            b.append(other)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """fingerprint and component, the same for all that links connect, of distinct `prints` with links.

    A place that would fill a good part of a task is spread by variant instead; there are
    at most four such places for each task.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = prints.select("fingerprint", F.explode(places()).alias("place"))
    crowded = F.broadcast(placed.groupBy("place").count().where(F.col("count") > prints.count() / tasks).select("place"))
    usual = with_variants(placed.join(crowded, "place", "left_anti").repartition(tasks, "place"))
    spread = with_variants(placed.join(crowded, "place", "left_semi").repartition(tasks)).repartition("variant")
    met = usual.unionByName(spread).sortWithinPartitions("variant").mapInArrow(_links, "a long, b long")
    return components(met).withColumnRenamed("node", "fingerprint")


def similar_fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, fingerprint in hex, and component_id, the least doc_id of the group, of every document.

    Shingles have `width` words. Null and empty texts, and those of white space only,
    have the fingerprint zero and are linked like any other. Null ids are
    allowed, but name no group unless it has no other; repeated rows give repeated
    rows; other columns are ignored.
    """
    found = keep(fingerprints(documents, width), "fingerprints")
    prints = keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = prints.join(near_fingerprints(prints), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = keep(groups, "groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = found.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
    return named.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and groups of all documents."""
    return similar_fingerprints(table(spark, folder, "documents"))
