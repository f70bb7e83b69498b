"""Sharding, search, scores and duplicates against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from playpulse.llm.components import components
from playpulse.llm.decontamination import contaminated, drop_contaminated, find_passages, make_seeds
from playpulse.llm.language import fit_language, gradients, identify_language, start_weights
from playpulse.llm.near_duplicates import drop_near_duplicates, similar_sets
from playpulse.llm.passages import drop_repeated_passages, repeated_passages
from playpulse.llm.quality import fit_quality, score_quality
from playpulse.llm.search import top_inner_products
from playpulse.llm.sharding import assign_shards, plan_ring
from playpulse.llm.words import slices, words
from playpulse.session import checkpoint_root

DOCUMENTS = "doc_id long, text string, source string, row_key string"


def text(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def test_ring_fills_shards_evenly_and_moves_only_the_overflow(spark):
    rng = random.Random(1)
    counts = {c: rng.randint(1, 50) for c in range(0, 8192, 7)}
    plan = plan_ring(counts, 7, 16)
    load = Counter()
    for cell, first, end, shard, slot in plan:
        assert slot == load[shard]
        load[shard] += end - first
    assert max(load.values()) - min(load.values()) <= 1 and sum(load.values()) == sum(counts.values())
    rows = spark.range(500).select(F.when(F.col("id") > 150, F.col("id")).alias("key"), F.lit("x").alias("rank"))
    found = assign_shards(rows, ["key"], 9).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(9)}
    assert len(found) == 500 and all(v == list(range(len(v))) and len(v) in (55, 56) for v in slots.values())
    assert assign_shards(rows.limit(0), ["key"], 3).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 6), (701, None), (702, [float("nan")] * 6), (703, [1.0, None])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(frame, "vec_id", "v", F.col("vec_id") % 70 == 0, 5).collect()}
    for q in range(0, 700, 70):
        best = sorted(((-int(vectors[i] @ vectors[q]), i) for i in range(700) if i != q))[:5]
        assert [found.pop((q, r)) for r in range(1, 6)] == [(i, -s) for s, i in best]
    assert not found


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 1), (20, 21), (5, 5)] + [(100 + i, 101 + i) for i in range(30)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys((1, 2, 3, 7, 8, 9), 1), 20: 20, 21: 20, **dict.fromkeys(range(100, 131), 100)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    bases = [text(rng, 60).split() for _ in range(12)]
    rows = [(None, "", "", ""), (900, None, "", ""), (901, "one", "", ""), (902, "ONE ", "", "")]
    for i in range(240):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(60)] = text(rng, 1)
        rows.append((i, " ".join(words), "", ""))
    rows += rows[-3:]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    sets = [frozenset(zip(w, w[1:])) or frozenset(w) for w in ((t or "").lower().split() for _, t, _, _ in rows)]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    want = Counter(frozenset(Counter(rows[i][0] for i in range(len(rows)) if group[i] == g)) for g in set(group) if sets[g])
    found = {}
    for r in similar_sets(frame, 2).where("component is not null").collect():
        found.setdefault(r.component, set()).add(r.doc_id)
    assert Counter(map(frozenset, found.values())) == want
    kept = drop_near_duplicates(frame, 2)
    assert kept.columns == frame.columns and kept.count() == len(want) + 2


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage, alone = text(rng, 60), [text(rng, 80) for _ in range(6)]
    rows = [(i, f"{a} {passage} {text(rng, 30 + i)}", "s", "") for i, a in enumerate(alone[:4])] + [(8, alone[4], "s", ""), (9, None, "s", ""), (10, "", "s", ""), (8, alone[4], "s", "")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    assert {r.doc_id: (r.first_word, r.end_word, r.source_id) for r in repeated_passages(frame).collect()} == {i: (80, 140, 0) for i in (1, 2, 3)}
    left = {r.doc_id: r for r in drop_repeated_passages(frame).collect()}
    assert sum(passage in (r.text or "") for r in left.values()) == 1
    assert left[8].text == alone[4] and left[9].text is None and left[2].text.startswith(alone[2]) and left[2].source == "s"


def shared(spark, *texts):
    """Documents that repeat a passage, and where."""
    frame = spark.createDataFrame([(i, x, "", "") for i, x in enumerate(texts)], DOCUMENTS)
    return {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages(frame).collect()}


def test_passages_with_an_inserted_or_missing_word_are_repeated(spark):
    rng = random.Random(11)
    pairs = []
    for i in range(12):
        passage = text(rng, 60).split()
        other = [*passage[:30], "more", *passage[30:]] if i % 2 else [*passage[:30], *passage[31:]]
        pairs += [f"{text(rng, 50)} {' '.join(passage)} {text(rng, 40)}", f"{text(rng, 60)} {' '.join(other)} {text(rng, 50)}"]
    assert {i for i, *_ in shared(spark, *pairs)} == set(range(1, 24, 2))


def test_passages_below_a_recurring_line_are_repeated(spark):
    rng = random.Random(12)
    pairs = []
    for _ in range(20):
        line, passage = text(rng, 25), text(rng, 15)
        log = lambda n: " ".join(f"{line} {text(rng, 15)}" for _ in range(n))
        pairs += [f"{log(n)} {line} {passage} {line} {log(3)}" for n in (3, 5)]
    assert {i for i, *_ in shared(spark, *pairs)} == set(range(1, 40, 2))


def test_documents_meet_around_a_frequent_line(spark):
    rng = random.Random(13)
    line = text(rng, 40)
    ends = [(text(rng, 5), text(rng, 6)) for _ in range(20)]
    short = [f"{text(rng, 20)} {line} {text(rng, 20)}" for _ in range(12)]
    pairs = [f"{text(rng, 60 + k)} {a} {line} {b} {text(rng, 60)}" for a, b in ends for k in (0, 9)]
    assert {i for i, *_ in shared(spark, *short, *pairs)} == set(range(13, 52, 2))


def around_a_frequent_line():
    """12 short texts with a line, and 24 pairs of texts with a passage around it, changed in the second."""
    rng = random.Random(17)
    line = text(rng, 34)
    texts = [f"{text(rng, 20)} {line} {text(rng, 20)}" for _ in range(12)]
    for i in range(24):
        before, after = text(rng, 6).split(), text(rng, 10).split()
        # One word changed, added or left out, before or after the line; 49 others stay.
        part, at = (before, 5) if i % 2 else (after, 4)
        other = [*part[:at], *([], ["changed"], ["added", part[at]])[i % 3], *part[at + 1 :]]
        both = (before, after), ((other, after) if i % 2 else (before, other))
        texts += [f"{text(rng, 60 + 9 * k)} {' '.join(a)} {line} {' '.join(b)} {text(rng, 60)}" for k, (a, b) in enumerate(both)]
    return texts


def test_changed_passages_around_a_frequent_line_stay_once(spark):
    texts = around_a_frequent_line()
    left = drop_repeated_passages(spark.createDataFrame([(i, x, "", "") for i, x in enumerate(texts)], DOCUMENTS)).collect()
    assert len(left) == len(texts) and {r.doc_id for r in left if r.text != texts[r.doc_id]} == set(range(13, 60, 2))


def test_changed_passages_around_a_frequent_line_are_repeated(spark):
    texts = around_a_frequent_line()

    def passages(x):
        w = x.split()
        s = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        return [set(s[i : i + 46]) for i in range(len(s) - 45)]

    sets = [passages(x) for x in texts]
    size = [len(x.split()) for x in texts]
    want = {i for i in range(12, len(texts)) for j in range(len(texts)) if size[j] < size[i] and any(len(a & b) >= 41 for a in sets[i] for b in sets[j])}
    assert len(want) >= 16 and {i for i, *_ in shared(spark, *texts)} == want


def test_search_for_passages_leaves_no_intermediate_files(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    assert shared(spark, *around_a_frequent_line())
    assert {f.relative_to(root).parts[1] for f in set(root.rglob("*.parquet")) - before} == {"spans"}


def test_changed_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    item = text(rng, 20).split()
    changed = [w if i not in (4, 11) else "other" for i, w in enumerate(item)]
    rows = [(1, f"{text(rng, 40)} {' '.join(changed)} {text(rng, 9)}", "", ""), (2, text(rng, 90), "", ""), (3, None, "", ""), (4, " ".join(item[:9]), "", "")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(frame, items).collect()] == [(1, 7)]
    assert {r.doc_id for r in drop_contaminated(frame, items).collect()} == {2, 3, 4}
    assert contaminated(frame, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word_and_with_one_change(spark):
    rng = random.Random(15)
    items, rows = [], []
    for n in range(1, 25):
        words = [f"{text(rng, 1)}{n}x{i}" for i in range(n)]
        items.append((n, " ".join(words)))
        rows.append((100 * n + 99, f"{text(rng, 9)} {' '.join(words)} {text(rng, 9)}", "", ""))
        rows += [(100 * n + i, " ".join([text(rng, 5), *words[:i], "other", *words[i + 1 :], text(rng, 5)]), "", "") for i in range(n)]
    found = {(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, i // 100) for i, *_ in rows if i % 100 == 99 or i // 100 > 5}


def test_repetitive_texts_are_compared_with_little_memory():
    seeds = make_seeds([7, 8], ["same " * 2000, "other words " * 500])
    found = find_passages(words(next(slices(pa.array(["x " + "same " * 8000]), 1 << 62))), seeds)
    assert found.tolist() == [[0, 0, 1, 13, 13]]


def test_long_logs_of_recurring_lines(spark):
    rng = random.Random(16)
    lines, passage = [text(rng, 12) for _ in range(30)], text(rng, 60)
    log = lambda n: " ".join(rng.choice(lines) for _ in range(n))
    found = shared(spark, f"{log(4000)} {passage} {log(4000)}", f"{log(5000)} {passage} {log(5000)}", "same " * 50_000, "same " * 60_000)
    assert any(i == 1 and a <= 60_000 and b >= 60_060 for i, a, b in found) and (3, 0, 60_000) in found


def test_quality_follows_the_way_of_writing(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, 50) + "." if i % 3 else " ".join(w.upper() + "!!" for w in text(rng, 50).split()), "", "") for i in range(300)] + [(900, None, "", ""), (901, "", "", "")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    labels = frame.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in score_quality(frame, fit_quality(frame, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 != 0) for i in range(200, 300)) and 0 <= scores[900] == scores[901] <= 1
    assert score_quality(frame, fit_quality(frame, labels.limit(0))).where("score = 1").count() == len(rows)


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(7)
    weights = {k: v.astype(np.float64) for k, v in start_weights(3).items()}
    data, labels, length = rng.integers(97, 103, (64, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0]), np.array([64, 64, 30, 7, 1])
    _, slope = gradients(weights, data, labels, length)
    for name, place in (("input", (0, 98, 3)), ("input", (1, 99, 20)), ("state", (0, 2, 9)), ("state", (1, 5, 17)), ("out", (3, 1)), ("bias", (2,))):
        sides = []
        for step in (1e-3, -1e-3):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][place] += step
            sides.append(gradients(moved, data, labels, length)[0])
        assert abs((sides[0] - sides[1]) / 2e-3 - slope[name][place]) < 1e-3 * max(1, abs(slope[name][place]))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "ghiéü"}
    rows = [(i, text(rng, 40, kinds[lang]), lang) for i in range(300) for lang in [sorted(kinds)[i % 3]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1000, None, None), (1001, "12 !?", "aa"), (1002, "", "aa")], frame.schema)
    found = {r.doc_id: r.lang_pred for r in identify_language(frame.union(odd), *fit_language(frame.where("doc_id < 200"))).collect()}
    assert sum(found[i] == lang for i, _, lang in rows[200:]) >= 95
    assert {found[i] for i in (1000, 1001, 1002)} == {"und"}


def test_copies_do_not_crowd_languages_out_of_the_sample(spark):
    rng = random.Random(14)
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    frame = spark.createDataFrame([(text(rng, 20, kinds[lang]), lang) for _ in range(10) for lang in kinds], "text string, lang string")
    first = frame.orderBy(F.xxhash64("text")).first()
    copies = spark.createDataFrame([first] * 50, frame.schema)
    assert fit_language(frame.union(copies), sample=30)[0] == ["aa", "bb", "cc"]
