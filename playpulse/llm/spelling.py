"""Spelling variants of words: which frequent word a rare one is most likely meant to be.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Their numbers of each letter then differ by two at most, counted as a squared
distance, and one matrix product gives these distances for a whole block of words.
Pairs that pass are compared letter by letter.

One change leaves the first or the last half of a word as it is. So only words
that share a half meet, each with those of its own length and of one letter more,
and a group too large for one block is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.tables import keep, whole_groups

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters are counted by their number modulo this; letters that fall together only let more pairs pass.
KINDS = 128
#: Words of a block that holds many small groups.
BLOCK = 128
#: Letters of the words of a large group that one block holds at most.
GROUP_LETTERS = 1 << 14

GROUP = ["size", "half", "low", "high"]


def count_words(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """word and n, its number of occurrences in all texts. Words are runs of `letters`; A-Z count as a-z."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return documents.select(F.explode(F.regexp_extract_all(text, F.lit(f"([{letters}]+)"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word; `codes` has a row of code points, zero behind the end."""
    rows = np.arange(len(codes))[:, None] * KINDS
    counts = np.bincount((rows + codes % KINDS)[codes > 0], minlength=len(codes) * KINDS).reshape(-1, KINDS)
    return counts.astype(np.float32 if codes.shape[1] < 4096 else np.float64)  # squares stay exact


def one_edit(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether one letter put in, or changed, makes the word in each row of `one` that of `other`; rows end in a zero."""
    differ = one != other
    first = differ.argmax(1)[:, None]
    changed = differ.sum(1) == 1
    longer = (other > 0).sum(1) > (one > 0).sum(1)
    moved = (one[:, :-1] == other[:, 1:]) | (np.arange(one.shape[1] - 1) < first)
    return np.where(longer, moved.all(1), changed)


def near_pairs(codes: np.ndarray, sizes: np.ndarray, groups: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words, of equal rows in `groups` and, where a group spans two blocks, from different ones."""
    counts = letter_counts(codes)
    squares = (counts * counts).sum(1)
    close = squares[:, None] + squares - 2 * (counts @ counts.T) <= 2
    a, b = np.nonzero(close & (sizes[:, None] <= sizes))
    base, tail, low, high = groups[a, 0], groups[a, 1], groups[a, -2], groups[a, -1]
    good = (groups[a] == groups[b]).all(1) & (sizes[a] == base) & ((sizes[b] > base) | (a < b)) & ((low == high) | (blocks[a] != blocks[b]))
    a, b, base, tail = a[good], b[good], base[good], tail[good]
    near = np.zeros(len(a), bool)
    step = max(1, (1 << 20) // codes.shape[1])
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        one, other = codes[a[part]], codes[b[part]]
        same_head = ((one == other) | (np.arange(codes.shape[1]) >= base[part, None] // 2)).all(1)
        near[part] = one_edit(one, other) & (same_head != tail[part])  # with both halves equal, the first one counts
    return a[near], b[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, GROUP):
        words = rows["word"].to_pylist()
        groups = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("size", "tail", "half", "low", "high")], 1)
        sizes, blocks = np.array([len(w) for w in words]), rows["block"].to_numpy()
        edges = np.append(np.flatnonzero((groups != np.roll(groups, 1, 0)).any(1)), len(words))
        found, at = [], 0
        while at < len(words):
            end = edges[max(np.searchsorted(edges, at, "right"), np.searchsorted(edges, at + BLOCK, "right") - 1)]
            width = int(sizes[at:end].max()) + 1
            codes = np.array(words[at:end], f"U{width}").view(np.uint32).reshape(-1, width).astype(np.int32)
            found.append(np.stack(near_pairs(codes, sizes[at:end], groups[at:end], blocks[at:end])) + at)
            at = end
        a, b = np.concatenate(found, 1)
        one, other = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
        result = [rows["word"].take(one), rows["word"].take(other), rows["n"].take(other)]
        yield from pa.table(result, ["word", "near", "near_n"]).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: every pair of near words, both ways. `words` has distinct words and their n."""
    length = F.char_length("word")
    sides = [(shorter, tail) for shorter in (0, 1) for tail in (0, 1)]
    rows = words.select("word", "n", F.explode(F.array(*[F.struct(F.lit(s).alias("shorter"), F.lit(t).alias("tail")) for s, t in sides])).alias("side"))
    rows = rows.select("word", "n", (length - F.col("side.shorter")).alias("size"), F.col("side.tail").alias("tail"))
    head = F.floor(F.col("size") / 2).cast("int")
    part = F.when(F.col("tail") == 0, F.substring("word", F.lit(1), head)).otherwise(F.substring("word", length - F.col("size") + head + 1, F.col("size")))
    rows = rows.withColumn("half", F.xxhash64("tail", part))

    bases = F.count_if(length == F.col("size"))
    letters = F.sum(F.greatest("size", F.lit(8)))
    groups = rows.groupBy("size", "half").agg(bases.alias("bases"), F.count("*").alias("all"), F.ceil(letters / GROUP_LETTERS).cast("int").alias("blocks"))
    rows = rows.join(groups.where("bases > 0 and all > 1").drop("bases", "all"), ["size", "half"])
    rows = rows.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("word", "n", "size", "tail", "half", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(_compare, "word string, near string, near_n long")


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word.

    `words` has words and their numbers of occurrences n; null and empty words are
    left out, and repeated ones count together. A word's form is its most frequent near word, the first in code-point
    order of several, if that is at least `times` as frequent. The root is where
    forms of forms end.
    """
    words = keep(words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * times
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")
    )
    found = keep(found, "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:  # each turn doubles the way, and each form is `times` as frequent as the last
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = keep(roots, "roots")
        if not roots.where("moved").take(1):
            break
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, letters: int = 5, occurrences: int = 3) -> DataFrame:
    """Spelling groups of the words in all texts that have at least `letters` letters and so many occurrences."""
    return group_spellings(count_words(documents).where((F.char_length("word") >= letters) & (F.col("n") >= occurrences)))
