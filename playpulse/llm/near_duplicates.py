"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full sets.

A document is the set of its distinct word shingles; two are linked if they share
at least `similarity` of all shingles they have between them. The steps:

1. Every document gets MinHash samples. Hashes of groups of samples are its
   bands; the parities of all samples, folded into a bitmap, are its odd sketch.
   Documents with equal sets are one node from here on.
2. Nodes that share a band meet in a bucket. Each is first compared with the
   bucket's least node only: by the sketches, whose differing bits tell the
   similarity closely where it is high, and then by the sets.
3. Links give components. Buckets that hold more than one component are then
   searched in full for links between them, in blocks of bounded size. Inside a
   component no further link could change anything, so large groups of copies
   never lead to all their pairs.

Two documents at the very threshold share no band in about 3 of a million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.components import components
from playpulse.llm.tables import free_name, keep, runs, table
from playpulse.llm.words import Texts, mix, shingles, slices, words

BANDS = 32
BAND_SAMPLES = 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Shingles of a block of a large bucket.
BLOCK_SHINGLES = 1 << 21

_FACTORS = mix(np.arange(SAMPLES, dtype=np.uint64), 1).astype(np.uint32) | np.uint32(1)

PRINTS = "doc_id long, row_key long, set_key long, n_shingles long, bands array<long>, sketch array<long>"


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts end to end, each text's sorted, and their bounds.

    A text of fewer words has one shingle of all of them; one without words none.
    """
    found = words(texts)
    hashes, first = shingles(found, width)
    bounds = np.searchsorted(first, found.bounds)
    sets = []
    for i in range(len(texts)):
        own = hashes[bounds[i] : bounds[i + 1]]
        if not len(own) and found.bounds[i] < found.bounds[i + 1]:
            own = np.zeros(1, np.uint64)
            for k in range(found.bounds[i], found.bounds[i + 1]):
                own = mix(own + found.hashes[k])
        sets.append(np.unique(own))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def samples(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets, a row for each."""
    short = (sets >> np.uint64(32)).astype(np.uint32)
    found = np.empty((SAMPLES, len(starts)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        x = short * factor
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x85EBCA6B)
        found[k] = np.minimum.reduceat(x, starts)
    return found.T


def band_keys(found: np.ndarray) -> np.ndarray:
    """Hashes of the groups of samples, different for each band."""
    keys = np.zeros((len(found), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        keys = mix(keys + found[:, k::BAND_SAMPLES])
    return keys


def odd_sketches(found: np.ndarray) -> np.ndarray:
    """Bitmaps, as 64-bit integers, with the parity of the samples that fall on each bit."""
    places = mix(found + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)), 2) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(found))[:, None] * SKETCH_BITS
    odd = np.bincount((rows + places.astype(np.int64)).ravel(), minlength=len(found) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.uint64)


def most_bits(similarity: float) -> int:
    """Differing sketch bits that documents of this similarity stay below, by five standard deviations."""
    differing = SAMPLES * (1 - similarity) + 5 * np.sqrt(SAMPLES * similarity * (1 - similarity))
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS)) + 12)


def _lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width), pa.int32()), pa.array(values.astype(np.int64).ravel()))


def _print(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets, bounds = shingle_sets(texts, width)
                full = np.flatnonzero(np.diff(bounds))
                found = samples(sets, bounds[full]) if len(full) else np.zeros((0, SAMPLES), np.uint32)
                bands, sketches = np.zeros((len(texts), BANDS), np.uint64), np.zeros((len(texts), SKETCH_BITS // 64), np.uint64)
                bands[full], sketches[full] = band_keys(found), odd_sketches(found)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets, 3))))
                keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
                part = slice(texts.first, texts.first + len(texts))
                columns = [batch["doc_id"][part], batch["row_key"][part], pa.array(keys.view(np.int64)), pa.array(np.diff(bounds), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, _lists(bands), _lists(sketches)], ["doc_id", "row_key", "set_key", "n_shingles", "bands", "sketch"])

    return run


def row_key(documents: DataFrame) -> Column:
    """A hash that equal documents have in common: of id and text."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"].cast("string"))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets, bounds = shingle_sets(texts, width)
                rows = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["node"].slice(texts.first, len(texts)), pa.array(rows, pa.binary())], ["node", "shingles"])

    return run


def are_similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the other sets whether it shares `percent` of the union with `one`; sets are sorted."""
    sizes = np.array([len(x) for x in others])
    everything = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, everything), len(one) - 1)
    shared = np.add.reduceat(one[at] == everything, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["one"], batch["other"], strict=True)
            same = [bool(are_similar(np.frombuffer(x.as_buffer(), np.uint64), [np.frombuffer(y.as_buffer(), np.uint64)], percent)[0]) for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return run


def _search_buckets(percent: int, bits: int):
    """Links between components in one block, or between two blocks, of a bucket."""

    def links(group: pa.Table) -> tuple[list[int], list[int]]:
        nodes, labels = group["node"].to_numpy(), group["component"].to_numpy().copy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        sizes, second = np.array([len(x) for x in sets]), np.asarray(group["block"])
        sketches = np.array(group["sketch"].to_pylist(), np.int64).view(np.uint64)
        a, b = [], []
        for i in range(len(nodes) - 1):
            rest = slice(i + 1, None)
            wanted = (labels[rest] != labels[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
            if second[0] != second[-1]:
                wanted &= second[rest] != second[i]
            near = np.flatnonzero(wanted) + i + 1
            near = near[np.bitwise_count(sketches[near] ^ sketches[i]).sum(1) <= bits]
            if len(near):
                for j in near[are_similar(sets[i], [sets[j] for j in near], percent)]:
                    if labels[i] != labels[j]:
                        a.append(int(nodes[i]))
                        b.append(int(nodes[j]))
                        labels[labels == labels[j]] = labels[i]
        return a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["band", "low", "high"]):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links(group)], ["a", "b"])

    return run


def similar_sets(documents: DataFrame, width: int, percent: int = 80) -> DataFrame:
    """Each document's set and component: doc_id, row_key, set_key, n_shingles, component.

    Shingles have `width` words; sets are linked if they share `percent` of their
    union. `component` is the same for all documents that links connect. It is
    null for a document without words, which is linked with nothing. Repeated
    rows are in one component, null ids are allowed, other columns are ignored.
    """
    limit = most_bits(percent / 100)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key(documents).alias("row_key"))
    prints = keep(texts.mapInArrow(_print(width), PRINTS), "prints")
    full = prints.where("n_shingles > 0")
    nodes = keep(
        full.groupBy(F.col("set_key").alias("node")).agg(
            F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("nodes")).where("nodes > 1").drop("nodes")
    buckets = keep(members.join(shared, "band"), "buckets")

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))

    pairs = buckets.where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    differing = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
    likely = keep(likely.where(differing <= limit).select("a", "b"), "pairs")

    wanted = nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "row_key")
    chosen = texts.join(wanted, "row_key").dropDuplicates(["row_key"]).select("node", "text")
    sets = keep(chosen.mapInArrow(_sets(width), "node long, shingles binary"), "sets")
    with_sets = likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    with_sets = with_sets.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    links = keep(with_sets.select("a", "b", "one", "other").mapInArrow(_confirm(percent), "a long, b long"), "links")

    labels = components(links)
    labelled = buckets.join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    labelled = labelled.join(nodes.select("node", "size", "sketch"), "node")
    mixed = labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = labelled.join(mixed.where("least != most").select("band", "blocks"), "band").withColumn("block", block)
    spread = spread.withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumns({"low": F.least("block", "other_block"), "high": F.greatest("block", "other_block")}).join(sets, "node")
    spread = spread.select("band", "low", "high", "block", "node", "component", "sketch", "shingles")
    order = ["band", "low", "high"]
    more = spread.repartition(*order).sortWithinPartitions(*order, "block", "node").mapInArrow(_search_buckets(percent, limit), "a long, b long")
    labels = components(links.unionByName(more))
    found = prints.drop("bands", "sketch").join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
    return found.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))


def near_duplicates(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """The component of every document, named by its least doc_id, and whether the document is that one."""
    found = keep(similar_sets(table(spark, folder, "documents"), width), "components")
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = found.join(least, "component", "left").withColumn("component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, width: int = 5) -> DataFrame:
    """`documents` with one of each component: the one with the least id.

    Documents without words stay; of rows with the same id and text one stays.
    """
    found = similar_sets(documents, width)
    group = F.coalesce("component", "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    key = free_name(documents, "row_key")
    kept = found.groupBy(group).agg(first).select(F.col("first.row_key").alias(key)).distinct()
    return documents.withColumn(key, row_key(documents)).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
