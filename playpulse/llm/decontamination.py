"""Finding passages of test sets in documents, a few changed words notwithstanding.

Texts are compared by spaced seeds: a mask lays some word positions open and
ignores those between, so a passage with a changed word still shares seeds with
the original. The test items' seeds are sent to every task in blocks of bounded
size. Where a document has the same seed, the words around the hit are compared
one by one.

A document holds a passage of an item if, of PASSAGE consecutive words of the
item (or all, if it has fewer), at most a sixth are other words there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import table
from playpulse.llm.words import Words, mix, slices, words

PASSAGE = 13
CHANGED = 6
#: Word positions that each mask compares. Of 13 words with any two changed, one mask at least fits somewhere.
MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7))
#: Items of fewer words have one seed for each half, so that one changed word leaves one of them; those of up to SHORT_WHOLE words have one for all.
SHORT = 10
SHORT_WHOLE = 5
#: Hits that are verified at a time.
PART = 1 << 16
#: Test items are sent out in blocks of so many bytes; each block takes a pass over the documents.
BLOCK_BYTES = 32 << 20
_SIEVE_BITS = 22


class Seeds(NamedTuple):
    """Seeds of a block of test items, sorted by hash, the masks they come from, and the items' words."""

    masks: list[tuple[int, ...]]
    hashes: np.ndarray
    words: np.ndarray
    sieve: np.ndarray
    item: np.ndarray
    ids: np.ndarray
    found: Words


def seed_hashes(found: Words, mask: tuple[int, ...], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that `mask` lays open from each word on, and those words; masks stay within a text."""
    n = max(0, len(owner) - mask[-1])
    first = np.flatnonzero(owner[:n] == owner[mask[-1] :])
    total = np.full(len(first), sum(2**k for k in mask), np.uint64)
    for k in mask:
        total = mix(total + found.hashes[first + k])
    return total, first


def make_seeds(ids: list[int], texts: list[str]) -> Seeds:
    """Seeds of test items; those of fewer than SHORT words have seeds of neighbouring words."""
    column = pa.array(texts, pa.string())
    found = words(next(slices(column, 1 << 62)))
    owner, sizes = found.text_of(), np.diff(found.bounds)
    half = np.where(sizes > SHORT_WHOLE, sizes // 2, sizes)
    parts = {}  # mask: the words where its seeds begin
    for begin, size in ((found.bounds[:-1], half), (found.bounds[:-1] + half, sizes - half)):
        for n in range(1, SHORT_WHOLE + 1):
            parts.setdefault(tuple(range(n)), []).append(begin[(sizes < SHORT) & (size == n)])
    wanted = {mask: np.concatenate(x) for mask, x in parts.items()} | dict.fromkeys(MASKS, np.flatnonzero(sizes[owner] >= SHORT))
    wanted = {mask: x for mask, x in wanted.items() if len(x)}
    seeds = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for mask, begin in wanted.items():
        hashes, first = seed_hashes(found, mask, owner)
        chosen = np.isin(first, begin)
        seeds.append((hashes[chosen], first[chosen]))
    hashes, first = (np.concatenate(x) for x in zip(*seeds, strict=True))
    order = np.argsort(hashes)
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[hashes >> np.uint64(64 - _SIEVE_BITS)] = True
    return Seeds(list(wanted), hashes[order], first[order], sieve, owner, np.array(ids, np.int64), found)


def find_passages(found: Words, seeds: Seeds) -> np.ndarray:
    """Rows (text, item, first word in the text, words compared, words equal), the best passage of each text and item."""
    owner = found.text_of()
    places = [np.zeros((3, 0), np.int64)]
    for mask in seeds.masks:
        hashes, first = seed_hashes(found, mask, owner)
        likely = np.flatnonzero(seeds.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
        low, high = (np.searchsorted(seeds.hashes, hashes[likely], side) for side in ("left", "right"))
        places.append(np.stack((first[likely], low, high - low))[:, high > low])
    first, low, times = np.concatenate(places, 1)
    order = np.argsort(first, kind="stable")
    first, low, times = first[order], low[order], times[order]
    ends = np.cumsum(times)
    best, whole, items = np.zeros((0, 5), np.int64), np.zeros(0, np.int64), len(seeds.ids)
    for at in range(0, int(ends[-1]) if len(ends) else 0, PART):  # hits by their place, so what follows a whole passage is no better
        hits = np.arange(at, min(at + PART, int(ends[-1])))
        row = np.searchsorted(ends, hits, "right")
        here, there = first[row], seeds.words[low[row] + hits - ends[row] + times[row]]
        fresh = ~np.isin(owner[here] * items + seeds.item[there], whole)
        if fresh.any():
            rows = np.concatenate((best, _verify(found, owner, seeds, here[fresh], there[fresh])))
            rows = rows[np.lexsort((rows[:, 2], -rows[:, 4], rows[:, 1], rows[:, 0]))]
            best = rows[np.flatnonzero(np.any(np.diff(rows[:, :2], axis=0, prepend=-1), axis=1))]
            whole = (best[:, 0] * items + best[:, 1])[best[:, 3] == best[:, 4]]
    return best


def _verify(found: Words, owner: np.ndarray, seeds: Seeds, here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Of hits (word of a text, word of an item) those around which a passage agrees."""
    item, text = seeds.item[there], owner[here]
    first, end = seeds.found.bounds[item], seeds.found.bounds[item + 1]
    width = np.minimum(PASSAGE, end - first)
    steps = np.arange(1 - PASSAGE, PASSAGE)
    a, b = there[:, None] + steps, here[:, None] + steps
    inside = (a >= first[:, None]) & (a < end[:, None])
    known = inside & (b >= found.bounds[text][:, None]) & (b < found.bounds[text + 1][:, None])
    equal = known & (seeds.found.hashes[np.clip(a, 0, len(seeds.item) - 1)] == found.hashes[np.clip(b, 0, len(owner) - 1)])
    sums = np.concatenate((np.zeros((len(here), 1), np.int64), np.cumsum(equal, 1)), 1)
    starts = np.arange(len(steps) + 1)
    ends = np.minimum(starts + width[:, None], len(steps))
    agreed = np.take_along_axis(sums, ends, 1) - sums
    whole = (a[:, :1] + starts >= first[:, None]) & (a[:, :1] + starts + width[:, None] <= end[:, None]) & (starts + width[:, None] <= len(steps))
    agreed = np.where(whole, agreed, -1)
    best = agreed.argmax(1)
    most = agreed[np.arange(len(here)), best]
    good = most >= width - width // CHANGED
    place = np.maximum(here + steps[0] + best, found.bounds[text])
    return np.stack((text, item, place - found.bounds[text], width, most), 1)[good]


def seed_blocks(items: DataFrame) -> Iterator[Seeds]:
    """Seeds of all test items, in blocks of bounded size."""
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield make_seeds([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows])


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of test items in documents: doc_id, item_id, first_word, n_words, n_equal.

    One row for each document and item that share a passage, the best one.
    `first_word` counts the document's words from 0. Null and empty texts hold
    and give no passages; an item without id is -1. Repeated rows give repeated
    rows.
    """
    schema = "doc_id long, item_id long, first_word long, n_words int, n_equal int"
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = spark.createDataFrame([], schema)
    for seeds in seed_blocks(items):
        sent = spark.sparkContext.broadcast(seeds)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in slices(batch["text"]):
                    text, item, first, width, equal = find_passages(words(texts), sent.value).T
                    columns = [batch["doc_id"].take(pa.array(texts.first + text)), pa.array(sent.value.ids[item]), pa.array(first)]
                    columns += [pa.array(width, pa.int32()), pa.array(equal, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        result = result.unionByName(rows.mapInArrow(run, schema))
    return result


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """`documents` without those that hold a passage of a test item."""
    for seeds in seed_blocks(items):
        sent = documents.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for texts in slices(batch["text"]):
                    clean[texts.first + find_passages(words(texts), sent.value)[:, 0]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
