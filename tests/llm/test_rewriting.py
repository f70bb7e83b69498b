"""Fill-in-the-middle, fingerprints and spelling against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from playpulse.llm import simhash
from playpulse.llm.fill_in_middle import FILL_IN_MIDDLE_SQL, fill_in_middle, filled_documents, restore_texts
from playpulse.llm.simhash import document_fingerprints, near_fingerprints, places, similar_fingerprints, with_variants
from playpulse.llm.spelling import group_spellings, spelling_variants
from tests.compare import assert_same
from tests.conftest import data_dir

ODD = [None, "", " \n", "a", "é", "<P>", "mark <M> inside", "<", "<P <S <M", "ends with <", "> begins", "𝔘𝔫𝔦 ça" * 40, "x" * 100_000]


def text(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def test_filled_documents_equal_sql(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same(filled_documents(spark, folder), con.execute(FILL_IN_MIDDLE_SQL))


def test_odd_texts_are_restored_from_their_output(spark):
    rng = random.Random(1)
    rows = [(i, t, "s", 1) for i, t in enumerate(ODD * 8)] + [(None, "no id", None, None)] * 2 + [(1000 + i, text(rng, i % 7, "<PSM>é"), "s", 1) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, form string, output int")
    found = restore_texts(fill_in_middle(frame)).collect()
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((i, t or "") for i, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        marked = any(m in r.restored for m in ("<P>", "<S>", "<M>"))
        assert r.n == len(r.restored) and (r.form == "plain") >= (marked or not r.n)
        a, m = r.prefix_chars, r.middle_chars
        if r.form == "plain":
            assert (a, m, r.output) == (None, None, r.restored)
        else:
            prefix, middle, suffix = r.restored[:a], r.restored[a : a + m], r.restored[a + m :]
            assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert restore_texts(fill_in_middle(frame.limit(0))).count() == 0


def groups(n, linked):
    """The least index that each of n can reach."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(value):
    words = value.encode().lower().split()
    spans = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(2)
    bases = [text(rng, 150).split() for _ in range(9)]
    texts = [None, "", " \t", "one", "One", "one two", "x" * 50_000]
    for _ in range(300):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(150)] = text(rng, 1)
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t or "") for t in texts]
    want = groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[9], (None, texts[9], "x")], "doc_id long, text string, component string")
    found = Counter(tuple(r) for r in similar_fingerprints(frame).collect())
    expected = [(i, f"{prints[i]:016x}", want[i]) for i in range(len(texts))]
    assert found == Counter([*expected, expected[9], (None, *expected[9][1:])])
    assert len(set(want)) > 20 and max(Counter(want).values()) > 10
    assert similar_fingerprints(frame.limit(0)).count() == 0


def turned(rng, value, bits):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value - 2**64 if value >> 63 else value


def test_fingerprints_within_three_bits_share_a_variant(spark):
    rng = random.Random(5)
    pairs = []
    for bits in (1, 2, 3) * 60:
        one = rng.getrandbits(64)
        pairs.append((turned(rng, one, 0), turned(rng, one, bits)))
    frame = spark.createDataFrame([(x,) for pair in pairs for x in pair], "fingerprint long")
    found = {}
    for r in with_variants(frame.select("fingerprint", F.explode(places()).alias("place"))).collect():
        found.setdefault(r.fingerprint, []).append(r.variant)
    assert all(set(found[a]) & set(found[b]) for a, b in pairs)
    assert {len(x) for x in found.values()} == {132}


def test_fingerprints_travel_once_a_quarter_and_crowded_quarters_are_spread(spark, monkeypatch):
    rng = random.Random(6)
    crowd = rng.getrandbits(64)
    prints = {turned(rng, crowd, rng.randint(0, 7)) for _ in range(250)}
    for _ in range(150):
        one = rng.getrandbits(64)
        prints |= {turned(rng, one, 0), turned(rng, one, 3)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    want = groups(len(prints), lambda i, j: ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 3)
    linked = Counter(want)
    found = {r.fingerprint: r.component for r in near_fingerprints(frame).collect()}
    assert found == {x: prints[g] for x, g in zip(prints, want) if linked[g] > 1}
    assert max(linked.values()) > 50 and sum(n == 2 for n in linked.values()) > 100

    plans = []
    monkeypatch.setattr(simhash, "components", lambda met: plans.append(met._jdf.queryExecution().optimizedPlan().toString()) or met)
    near_fingerprints(frame)
    assert "RepartitionByExpression [place" in plans[0]


def test_registered_fingerprints_cover_every_document(spark):
    folder = data_dir("sf0.001")
    table = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    ids, prints = table["doc_id"].tolist(), [plain_fingerprint(t or "") for t in table["text"]]
    want = groups(len(ids), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    found = sorted(tuple(r) for r in document_fingerprints(spark, folder).collect())
    assert found == [(i, f"{p:016x}", ids[g]) for i, p, g in zip(ids, prints, want)]


def is_near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts, times=2):
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdé", "a𝔘ç"])
def test_spelling_groups_equal_brute_force(spark, letters):
    rng = random.Random(3)
    words = {"".join(rng.choices(letters, k=rng.randint(1, 8))): rng.choice([1, 2, 3, 6, 13, 40]) for _ in range(500)}
    rows = [*words.items(), (None, 4), ("", 9)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == plain_groups(words)


def test_large_groups_of_words_are_compared_whole(spark, monkeypatch):
    from playpulse.llm import spelling

    monkeypatch.setattr(spelling, "GROUP_LETTERS", 400)
    rng = random.Random(4)
    words = {"common" + "".join(rng.choices("abc", k=rng.randint(4, 6))): rng.randint(1, 50) for _ in range(600)}
    words |= {"y" * 5000: 5, "y" * 5001: 50, "y" * 4000 + "z" + "y" * 999: 1}
    found = group_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == plain_groups(words)


def test_words_of_texts_are_counted(spark):
    rows = [(1, "Straße, straße STRAßE! strase strase12strase"), (2, None), (3, ""), (4, "Ünder ünder Ünder the the the")]
    found = {r.word: (r.n, r.form) for r in spelling_variants(spark.createDataFrame(rows, "word long, text string")).collect()}
    assert found == {"straße": (3, None), "strase": (3, None)}
