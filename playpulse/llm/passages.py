"""Passages that repeat across documents, found through compact windows.

PASSAGE words are repeated if another document has at least `similarity` of their
five-word shingles side by side. That leaves room for one changed, added or missing word
inside them, or for a few at their ends, so one of the two equal parts beside it has at
least HALF words. A Cartesian tree over a text's shingle hashes groups these halves by their
least shingle: each node is the least hash between two lesser ones, and all halves inside
that span and around the node share it. Equal halves have equal least shingles, so all
documents that repeat a passage of each other meet, whatever the hash function.

Where few windows meet, each document is compared with all shorter ones. A frequent line is
the least shingle of too many for that. There, words are looked up instead of compared:
passages take part if enough of their shingles are known from another document, equal ones
count once, and the rest meet by all they have but one word. Whatever meets so is
similar, so the shortest document stands for all others.

The shortest document that holds a passage keeps it, all others repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.near_duplicates import row_key
from playpulse.llm.tables import Scratch, free_name, keep, table
from playpulse.llm.tokens import column
from playpulse.llm.words import Texts, mix, shingles, slices, span_hashes, words

PASSAGE = 50
SHINGLE = 5
RUN = PASSAGE - SHINGLE + 1
#: Of RUN shingles in either passage, so many must be equal for a similarity of 0.8.
EQUAL_SHINGLES = -(-2 * RUN * 4 // 9)
#: Words that are equal side by side in two similar passages: in one piece if only words at the ends differ, else in the longer piece beside the change.
EQUAL_WORDS = EQUAL_SHINGLES + SHINGLE - 1
HALF = -(-EQUAL_SHINGLES // 2) + SHINGLE - 1
#: With so many equal shingles a passage has at most one word more or less than the other; one more on either side is for two changes that cancel out.
SHIFTS = (0, -1, 1, -2, 2)
#: Windows with the same key that are compared with each other; passages of more are looked up.
FEW = 8
#: Words of the pairs of documents that are compared at a time.
PART_WORDS = 1 << 18

WINDOWS = "key long, row_key long, size int, window long, again boolean"
WORDS = "row_key long, words binary"
SHINGLES = "key long, row_key long, place int"
GAPS = "key long, row_key long, place int, middle int"
SPANS = "key long, row_key long, size int, first_word int, end_word int"
FOUND = "row_key long, first_word int, end_word int, source_key long"
_BYTES = mix(np.arange(256, dtype=np.uint64), 3) | np.uint64(1)


def compact_windows(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, run: int) -> tuple[np.ndarray, ...]:
    """Nodes of the Cartesian trees of all texts with room for `run` hashes: place, first and last passage.

    Text i has the hashes `low[i]:high[i]`. Trees grow from their roots, all at once.
    Which of equal hashes comes first is left to chance, so that repetitive texts have flat trees, too.
    """
    bits = max(len(hashes), 2).bit_length()
    factor = 0x9E3779B97F4A7C15 % 2**bits | 1
    low_bits = np.uint64(2**bits - 1)
    ranks = np.append((hashes & ~low_bits) | (np.arange(len(hashes), dtype=np.uint64) * np.uint64(factor) & low_bits), np.uint64(0))
    back = np.uint64(pow(factor, -1, 2**bits))
    nodes = [np.zeros((3, 0), np.int64)]
    while True:
        wide = high - low >= run
        low, high = low[wide], high[wide]
        if not len(low):
            return tuple(np.concatenate(nodes, 1))
        least = np.minimum.reduceat(ranks, np.stack((low, high), 1).ravel())[::2]
        place = ((least & low_bits) * back & low_bits).astype(np.int64)
        nodes.append(np.stack((place, np.maximum(low, place - run + 1), np.minimum(place, high - run))))
        low, high = np.stack((low, place + 1), 1).ravel(), np.stack((place, high), 1).ravel()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of all texts: a shingle and the passages around the halves that it is the least of."""
    for batch in batches:
        for texts in slices(batch["text"]):
            found = words(texts)
            sizes = np.diff(found.bounds)
            hashes, at = shingles(found, SHINGLE)
            bounds = np.searchsorted(at, found.bounds)
            long = np.flatnonzero(sizes >= PASSAGE)
            low, high = bounds[:-1][long], bounds[1:][long]
            hashes = mix(hashes)
            place, first, last = compact_windows(hashes, low, high, HALF - SHINGLE + 1)
            text = np.searchsorted(low, place, "right") - 1
            first, last = np.maximum(first - (PASSAGE - HALF), low[text]), np.minimum(last, high[text] - RUN)
            key = hashes[place]
            order = np.lexsort((place, key, text))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
            window = place - low[text] << 12 | place - first << 6 | last - first
            row_keys = batch["row_key"].take(pa.array(texts.first + long[text]))
            columns = [pa.array(key.view(np.int64)), row_keys, pa.array(sizes[long[text]], pa.int32()), pa.array(window), pa.array(again)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "row_key", "size", "window", "again"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short hashes of all words; a chance match of single words does not make a passage."""
    for batch in batches:
        for texts in slices(batch["text"]):
            found = words(texts)
            short = column((found.hashes >> np.uint64(48)).astype(np.uint16), found.bounds)
            part = slice(texts.first, texts.first + len(texts))
            yield pa.RecordBatch.from_arrays([batch["row_key"][part], short], ["row_key", "words"])


def _passages(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, first and last passage of windows."""
    place = windows >> 12
    first = place - (windows >> 6 & 63)
    return place, first, first + (windows & 63)


def _equal(one: np.ndarray, other: np.ndarray, at: np.ndarray, shift: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which shingles of `one` at places `at` stand in `other`, `shift` places before or next to that, within `low` to `high`."""
    known = np.zeros(at.shape, bool)
    for more in SHIFTS:
        there = at - shift[:, None] + more
        known |= (one[np.minimum(at, len(one) - 1)] == other[np.clip(there, 0, len(other) - 1)]) & (there >= low[:, None]) & (there < high[:, None])
    return known


def _shingles(texts: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of short word hashes, as many as words."""
    texts = np.append(texts.astype(np.uint64), np.zeros(SHINGLE, np.uint64))
    total = np.zeros(len(texts) - SHINGLE, np.uint64)
    for k in range(SHINGLE):
        total = total * _BYTES[0] + texts[k : k + len(total)]
    return total


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of each document, with their source."""
    for batch in batches:
        weights = np.asarray(pa.compute.binary_length(batch["words"])) + np.asarray(pa.compute.binary_length(batch["source_words"]))
        part = np.cumsum(weights, dtype=np.int64) // (2 * PART_WORDS)
        for edge in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
            if len(edge):
                yield _compare_pairs(batch.slice(edge[0], len(edge)))


def _compare_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
    sides = []
    for name in ("words", "source_words"):
        texts = next(slices(pairs[name], 1 << 62))
        sides.append((_shingles(texts.data.view(np.uint16)), texts.bounds // 2))
    (one, starts), (other, sources) = sides
    meetings = pairs["meetings"]
    pair = np.repeat(np.arange(len(pairs)), np.asarray(pa.compute.list_value_length(meetings)))
    window, source_window = (np.asarray(x) for x in meetings.flatten().flatten())
    place, first, last = _passages(window)
    spans = [np.zeros((3, 0), np.int64)]
    steps, passages = np.arange(RUN + PASSAGE - SHINGLE), np.arange(PASSAGE - SHINGLE + 1)
    for chosen in np.split(np.arange(len(pair)), range(4096, len(pair), 4096)):
        p, begin = pair[chosen], first[chosen]
        at = (starts[p] + begin)[:, None] + steps
        shift = starts[p] + place[chosen] - sources[p] - (source_window[chosen] >> 12)
        known = _equal(one, other, at, shift, sources[p], sources[p + 1] - SHINGLE + 1) & (at <= starts[p + 1][:, None] - SHINGLE)
        sums = np.concatenate((np.zeros((len(p), 1), np.int64), np.cumsum(known, 1)), 1)
        good = (sums[:, RUN:] - sums[:, :-RUN] >= EQUAL_SHINGLES) & (passages <= (last[chosen] - begin)[:, None])
        hit = good.any(1)
        good, known, begin = good[hit], known[hit], begin[hit]
        final = good.shape[1] - 1 - good[:, ::-1].argmax(1)
        known &= (steps >= good.argmax(1)[:, None]) & (steps < (final + RUN)[:, None])
        spans.append(np.stack((p[hit], begin + known.argmax(1), begin + len(steps) - 1 - known[:, ::-1].argmax(1) + SHINGLE)))
    text, first_word, end_word = _merge(np.concatenate(spans, 1))
    text = pa.array(text)
    columns = [pairs["row_key"].take(text), pa.array(first_word, pa.int32()), pa.array(end_word, pa.int32()), pairs["source_key"].take(text)]
    return pa.RecordBatch.from_arrays(columns, ["row_key", "first_word", "end_word", "source_key"])


def _merge(spans: np.ndarray) -> np.ndarray:
    """Spans (pair, first, end) without those that overlap, which become one."""
    pair, first, end = spans[:, np.lexsort(spans[1::-1])]
    if not len(pair):
        return spans
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(pair * far + end)
    opens = np.append(True, pair[1:] * far + first[1:] > reach[:-1])
    closes = np.append(opens[1:], True)
    return np.stack((pair[opens], first[opens], reach[closes] - pair[closes] * far))


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Places below `size` that lie in any of the spans."""
    steps = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.flatnonzero(np.cumsum(steps) > 0)


def _places(lists: pa.Array, texts: Texts, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Values of the lists of a slice of texts, and where the text of each starts."""
    part = lists.slice(texts.first, len(texts))
    return part.flatten(), np.repeat(starts[:-1], np.asarray(pa.compute.list_value_length(part)))


def _open_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of the passages in `windows` of each document."""
    for batch in batches:
        for texts in slices(batch["words"]):
            starts = texts.bounds // 2
            windows, start = _places(batch["windows"], texts, starts)
            _, first, last = _passages(np.asarray(windows))
            at = _covered(start + first, start + last + RUN, starts[-1])
            text = np.searchsorted(starts, at, "right") - 1
            key = span_hashes(texts.data, 2 * at, 2 * (at + SHINGLE), _BYTES)
            columns = [pa.array(key.view(np.int64)), batch["row_key"].take(pa.array(texts.first + text)), pa.array(at - starts[text], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "row_key", "place"])


def _known(batch: pa.RecordBatch, texts: Texts, starts: np.ndarray) -> np.ndarray:
    """How many shingles before each place are known from another document."""
    place, start = _places(batch["known"], texts, starts)
    return np.concatenate(([0], np.cumsum(np.bincount(start + np.asarray(place), minlength=starts[-1] + PASSAGE))))


def _spans(batch: pa.RecordBatch, texts: Texts, starts: np.ndarray, key: np.ndarray, first: np.ndarray, size: int) -> pa.RecordBatch:
    """Spans of `size` words with their keys; those of the same key one word apart, as in a text of one word, become one."""
    text = np.searchsorted(starts, first, "right") - 1
    opens = np.ones(len(first), bool)
    opens[1:] = (key[1:] != key[:-1]) | (first[1:] != first[:-1] + 1) | (text[1:] != text[:-1])
    end = first[np.append(opens[1:], True)[: len(first)]] + size
    key, first, text = key[opens], first[opens], text[opens]
    columns = [pa.array(key.view(np.int64)), batch["row_key"].take(pa.array(texts.first + text)), pa.array(np.diff(starts)[text], pa.int32())]
    columns += [pa.array(first - starts[text], pa.int32()), pa.array(end - starts[text], pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["key", "row_key", "size", "first_word", "end_word"])


def _chosen(batch: pa.RecordBatch, texts: Texts, starts: np.ndarray) -> np.ndarray:
    """First words of the `passages` of each document."""
    opened, start = _places(batch["passages"], texts, starts)
    first, end = (np.asarray(x) for x in opened.flatten())
    return _covered(start + first, start + end - PASSAGE + 1, starts[-1])


def _sides(data: np.ndarray, first: np.ndarray, middle: np.ndarray, gap: int, end: np.ndarray) -> np.ndarray:
    """Keys of the words before and after a gap."""
    return span_hashes(data, 2 * first, 2 * middle, _BYTES) + mix(span_hashes(data, 2 * (middle + gap), 2 * end, _BYTES))


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places in `passages` where a word may be another one or missing, by the shingles on both sides, and what stands there."""
    for batch in batches:
        for texts in slices(batch["words"]):
            starts = texts.bounds // 2
            known, at = _known(batch, texts, starts), _chosen(batch, texts, starts)
            inside = _covered(at + SHINGLE, at + RUN, starts[-1])
            for gap in (0, 1):
                place = inside[inside + gap + SHINGLE <= starts[np.searchsorted(starts, inside, "right")]]
                place = place[(known[place - SHINGLE + 1] > known[place - SHINGLE]) & (known[place + gap + 1] > known[place + gap])]
                key = _sides(texts.data, place - SHINGLE, place, gap, place + gap + SHINGLE)
                text = np.searchsorted(starts, place, "right") - 1
                middle = gap * (texts.data.view(np.uint16)[place].astype(np.int32) + 1)
                columns = [pa.array(key.view(np.int64)), batch["row_key"].take(pa.array(texts.first + text)), pa.array(2 * (place - starts[text]) + gap, pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(middle, pa.int32())], ["key", "row_key", "place", "middle"])


def _known_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of which enough shingles are known, by all their words."""
    for batch in batches:
        for texts in slices(batch["words"]):
            starts = texts.bounds // 2
            known = _known(batch, texts, starts)
            at = np.flatnonzero(known[RUN : RUN + starts[-1]] - known[: starts[-1]] >= EQUAL_SHINGLES)
            at = at[at + PASSAGE <= starts[np.searchsorted(starts, at, "right")]]
            yield _spans(batch, texts, starts, span_hashes(texts.data, 2 * at, 2 * (at + PASSAGE), _BYTES), at, PASSAGE)


def _changed_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The `passages` of each document, by the words that a similar passage shares with them.

    These are EQUAL_WORDS side by side, or all but one on both sides of a gap where a
    word is left out. The other passage may lack that word, so words that have nothing
    between them count, too.
    """
    for batch in batches:
        for texts in slices(batch["words"]):
            starts = texts.bounds // 2
            known, at = _known(batch, texts, starts), _chosen(batch, texts, starts)
            place, start = _places(batch["gaps"], texts, starts)
            place = np.asarray(place)
            gaps = np.zeros((2, starts[-1] + PASSAGE), bool)
            gaps[place & 1, start + (place >> 1)] = True
            # Equal words begin with a passage; only at the end of a text there is none left that begins with them.
            final = at[at + PASSAGE == starts[np.searchsorted(starts, at, "right")]]
            side = np.sort(np.concatenate([at, *(final + i for i in range(1, PASSAGE - EQUAL_WORDS + 1))]))
            side = side[known[side + EQUAL_SHINGLES] - known[side] == EQUAL_SHINGLES]
            yield _spans(batch, texts, starts, span_hashes(texts.data, 2 * side, 2 * (side + EQUAL_WORDS), _BYTES), side, EQUAL_WORDS)
            for gap, passages in enumerate((np.sort(np.append(at, final + 1)), at)):
                size = PASSAGE - 1 + gap
                for left in range(SHINGLE, PASSAGE - SHINGLE):
                    first = passages[gaps[gap, passages + left]]
                    middle, end = first + left, first + size
                    lost = end - SHINGLE + 1 - first - known[end - SHINGLE + 1] + known[first]
                    whole = lost == middle + gap - (middle - SHINGLE + 1) - known[middle + gap] + known[middle - SHINGLE + 1]
                    first, middle, end = first[whole], middle[whole], end[whole]
                    if len(first):
                        yield _spans(batch, texts, starts, mix(_sides(texts.data, first, middle, gap, end), left), first, size)


def _known_elsewhere(rows: DataFrame) -> DataFrame:
    """Rows whose key another document has, too."""
    shared = rows.groupBy("key").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high")).where("low < high").select("key")
    return rows.join(shared, "key", "left_semi")


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each document and source without those that overlap."""
    for batch in batches:
        first, end = (np.asarray(x) for x in batch["spans"].flatten().flatten())
        pair = np.repeat(np.arange(len(batch)), np.asarray(pa.compute.list_value_length(batch["spans"])))
        pair, first, end = _merge(np.stack((pair, first.astype(np.int64), end.astype(np.int64))))
        columns = [batch["row_key"].take(pa.array(pair)), pa.array(first, pa.int32()), pa.array(end, pa.int32()), batch["source_key"].take(pa.array(pair))]
        yield pa.RecordBatch.from_arrays(columns, ["row_key", "first_word", "end_word", "source_key"])


def _repeats(spans: DataFrame) -> DataFrame:
    """Spans that have their key in common with a shorter document."""
    one = F.struct("size", "row_key")
    heads = spans.groupBy("key").agg(F.min(one).alias("head"), F.max(one).alias("last")).where("head < last").select("key", F.col("head.row_key").alias("source_key"))
    return spans.join(heads, "key").where("row_key != source_key").select("row_key", "first_word", "end_word", "source_key")


def _compared(met: DataFrame, read: DataFrame) -> DataFrame:
    """Repeated spans where few windows meet: each document is compared with all shorter ones."""
    one = met.groupBy("key").agg(F.collect_list(F.struct("size", "row_key", "window")).alias("all")).select(F.explode("all").alias("one"), "all")
    both = one.select("one", F.explode("all").alias("other")).where("struct(other.size, other.row_key) < struct(one.size, one.row_key)")
    meeting = F.struct(F.col("one.window").alias("window"), F.col("other.window").alias("source_window"))
    pairs = both.groupBy(F.col("one.row_key").alias("row_key"), F.col("other.row_key").alias("source_key")).agg(F.collect_list(meeting).alias("meetings"))
    source = read.select(F.col("row_key").alias("source_key"), F.col("words").alias("source_words"))
    return pairs.join(source, "source_key").join(read.select("row_key", "words"), "row_key").mapInArrow(_compare, FOUND)


def _looked_up(met: DataFrame, read: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Where many windows meet: repeated spans that are equal in their source, and spans for `_repeats`."""
    windows = met.groupBy("row_key").agg(F.collect_set("window").alias("windows"))
    found = scratch.keep(windows.join(read, "row_key").select("row_key", "words", "windows").mapInArrow(_open_shingles, SHINGLES), "shingles")
    known = _known_elsewhere(found).groupBy("row_key").agg(F.collect_list("place").alias("known")).where(F.size("known") >= EQUAL_SHINGLES)
    known = scratch.keep(known.join(read, "row_key").select("row_key", "words", "known"), "known")
    scratch.drop("shingles")
    passages = scratch.keep(known.mapInArrow(_known_passages, SPANS), "passages")
    heads = passages.groupBy("key").agg(F.min(F.struct("size", "row_key")).alias("head")).select("key", F.col("head.row_key").alias("source_key"))
    passages = scratch.keep(passages.join(heads, "key").select("row_key", "first_word", "end_word", "source_key"), "equal")
    scratch.drop("passages")
    # Of equal passages, those of the shortest document stand for all.
    distinct = passages.where("row_key = source_key").groupBy("row_key").agg(F.collect_list(F.struct("first_word", "end_word")).alias("passages"))
    distinct = scratch.keep(known.join(distinct, "row_key").select("row_key", "words", "known", "passages"), "distinct")
    scratch.drop("known")
    gaps = scratch.keep(distinct.mapInArrow(_gaps, GAPS), "gaps")
    # Where all documents have the same word, or none, nothing was changed.
    differ = gaps.groupBy("key").agg(F.min("middle").alias("low"), F.max("middle").alias("high")).where("low < high").select("key")
    gaps = gaps.join(differ, "key", "left_semi").groupBy("row_key").agg(F.collect_list("place").alias("gaps"))
    changed = distinct.join(gaps, "row_key", "left").withColumn("gaps", F.coalesce("gaps", F.array().cast("array<int>")))
    changed = scratch.keep(changed.select("row_key", "words", "known", "passages", "gaps").mapInArrow(_changed_passages, SPANS), "changed")
    scratch.drop("distinct", "gaps")
    return passages.where("row_key != source_key"), changed


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Spans of documents that repeat a passage of another: doc_id, row_key, first_word, end_word, source_id.

    Spans of one document are apart from each other; `source_id` is a document
    that has the passage and, if several have parts of a span, the least of them.
    Texts shorter than a passage, empty and null ones have none. Rows with the
    same id and text count as one document, with one set of spans.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key(documents).alias("row_key"))
    # Words stay where their document's key puts them, so the joins move only what comes to them.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = texts.mapInArrow(_words, WORDS).where(F.octet_length("words") >= 2 * PASSAGE).repartition(tasks, "row_key").dropDuplicates(["row_key"])
    read = read.persist(StorageLevel.DISK_ONLY)
    windows = texts.select("row_key", "text").mapInArrow(_describe, WINDOWS)
    # Most keys are those of one text only, so they are told apart by a bare count before anything else is looked for.
    shared = windows.groupBy("key").agg(F.count_if(~F.col("again")).alias("texts"), F.count("*").alias("n")).where("texts > 1")
    with Scratch() as scratch:
        met = scratch.keep(windows.drop("again").join(shared.select("key", (F.col("n") <= FEW).alias("few")), "key"), "shared")
        compared = scratch.keep(_compared(met.where("few"), read), "compared")
        equal, changed = _looked_up(met.where("not few"), read, scratch)
        scratch.drop("shared")
        read.unpersist()
        spans = compared.unionByName(equal).unionByName(_repeats(changed))
        spans = spans.groupBy("row_key", "source_key").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
        spans = keep(spans.mapInArrow(_join_spans, FOUND), "spans")
    ids = texts.select("row_key", "doc_id").distinct()
    spans = spans.join(ids.withColumnsRenamed({"row_key": "source_key", "doc_id": "source_id"}), "source_key").join(ids, "row_key")
    before = Window.partitionBy("row_key").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("span", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("row_key", "span").agg(
        F.first("doc_id").alias("doc_id"), F.min("first_word").cast("int").alias("first_word"), F.max("end_word").cast("int").alias("end_word"), F.min("source_id").alias("source_id")
    ).select("doc_id", "row_key", "first_word", "end_word", "source_id")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(table(spark, folder, "documents")).drop("row_key")


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` without the words of the spans and the white space after them."""
    data = text.encode()
    found = words(next(slices(pa.array([text]))))
    starts = np.append(found.starts, len(data))
    edges = [0, *(int(starts[i]) for span in sorted(spans) for i in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """`documents` with each repeated passage left in one of them only.

    Documents of which nothing is left go; all others, and their other columns,
    stay.
    """
    names, key, cuts = documents.columns, free_name(documents, "row_key"), free_name(documents, "spans")
    span = F.struct("first_word", "end_word")
    spans = repeated_passages(documents).groupBy(F.col("row_key").alias(key)).agg(F.collect_list(span).alias(cuts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            stay = np.ones(len(texts), bool)
            for i in np.flatnonzero(np.asarray(batch[cuts].is_valid())).tolist():
                texts[i] = cut_spans(texts[i], [(s["first_word"], s["end_word"]) for s in batch[cuts][i].as_py()])
                stay[i] = bool(texts[i].strip())
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(stay))

    return documents.withColumn(key, row_key(documents)).join(spans, key, "left").mapInArrow(run, documents.schema)
