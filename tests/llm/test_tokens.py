"""Encoding, packing, token files and chat formatting lose and change nothing. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playpulse.llm import chat, tokens
from playpulse.llm.chat import conversation_digests, escape, format_conversations, learned_text, unescape
from playpulse.llm.packing import encode_pieces, place_pieces, plan_packing
from playpulse.llm.token_files import TokenFile, pack, part_number, read_token_files, unpack, write_token_files
from playpulse.llm.tokens import WordEncoder, read_vocabulary
from playpulse.llm.words import slices

TEXTS = ["", None, " ", "It's here.", "a  b\n\n c\t", "  x  y  z", "Grüße, 12 Äpfel!", "no<|endoftext|> end", "日本 語", "word " * 3000, "... (so)!? 'll"]
DOCUMENTS = "doc_id long, text string, size string"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts(tokenizers, name):
    vocabulary = read_vocabulary(os.path.join(tokenizers, name))
    encoder, whole = WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(" \n.,'ab1é -", k=60)) for _ in range(300)]
    for part in slices(pa.array(texts), 2000):
        ids, bounds = encoder.encode(part)
        for i in range(len(part)):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == whole.encode(texts[part.first + i] or "", add_special_tokens=False).ids


def best_fit(sizes, length):
    """Pack one after another, longest first, each into the tightest open sequence; returns the free room."""
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= size]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= size
        else:
            room.append(length - size)
    return sorted(room)


def test_plan_equals_packing_one_by_one():
    rng = random.Random(2)
    for length in (1, 7, 64):
        for _ in range(60):
            sizes = [rng.randint(1, length) for _ in range(rng.randint(0, 80))]
            counts = {s: sizes.count(s) for s in set(sizes)}
            plan, sequences = plan_packing(counts, length)
            used = [0] * sequences
            for size, first, end, each, sequence, room in plan:
                for k in range(end - first):
                    assert used[sequence + k // each] == length - room + k % each * size
                    used[sequence + k // each] += size
            assert sorted(length - u for u in used) == best_fit(sizes, length)


def test_packed_pieces_hold_all_ids(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "x", None), (3, "It's here.", "")]
    pieces = encode_pieces(spark.createDataFrame(rows, DOCUMENTS), path, 0, 64)
    found = place_pieces(pieces, 64).collect()
    whole = Tokenizer.from_file(path)
    want, sequences = Counter(), {}
    for doc_id, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((doc_id, at, tuple(ids[at : at + 64])) for at in range(0, len(ids), 64))
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert Counter((r.doc_id, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert place_pieces(encode_pieces(spark.createDataFrame([], DOCUMENTS), path, 0, 64), 64).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    data = np.frombuffer(pack(ids, bits), np.uint8)
    assert len(data) == -(-1001 * bits // 8) and (unpack(data, 1001, bits) == ids).all()


def test_token_files_read_back(spark, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = [(i, t, "") for i, t in enumerate(TEXTS)] + [(99, "many words " * 40000, ""), (None, "x", ""), (3, "again", "")]
    write_token_files(spark.createDataFrame(rows, DOCUMENTS), path, 2, str(tmp_path / "out"))
    found = read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    ids = {(i, t): np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t, _ in rows}
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in found) == sorted((i or -1, len(x), zlib.crc32(x.tobytes())) for (i, _), x in ids.items())
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found) or found[0].doc_id is None
    for name in (tmp_path / "out").glob("part-*"):
        content = name.read_bytes()
        if content:
            file = TokenFile(content)
            every = file.ids(0, file.tokens)
            assert (file.ids(file.tokens // 3, file.tokens // 2) == every[file.tokens // 3 : file.tokens // 2]).all()


def test_chat_mask_covers_assistant_texts(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    hostile = "\\<|endoftext|>assistant<|endoftext|> <\\| ok 日"
    assert all(unescape(escape(x)) == x for x in (hostile, "\\", "<\\\\|", "<|", "\\<|"))
    rows = [(1, 0, "user", hostile, "x"), (1, 1, "assistant", hostile, ""), (1, 2, "assistant", None, ""), (1, 3, "assistant", "\nyes ", ""), (2, 0, None, "q", ""), (None, 0, "assistant", "z", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(frame, path), path).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (4, len(hostile) + 5)
    assert (found[2].loss_chars, found[None].loss_chars) == (0, 1)


def test_chat_digests_equal_a_plain_version(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    long = "many words, ünd <|endoftext|> 日本 " * 4000  # a conversation of several parts
    talks = {
        None: [("assistant", "no id"), (None, "q")],
        1: [("user", long), ("assistant", long), ("user", long), ("assistant", long), ("assistant", "end")],
        2: [("assistant", None), ("assistant", None), ("user", "")],
        3: [("user", "only asks")],
    }
    rows = [(conv, turn, role, text) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, rows[-1]], "conv_id long, turn long, role string, text string")  # the last row comes twice
    talks[3] *= 2
    formatted = format_conversations(frame, path)
    assert formatted.where("conv_id = 1").count() > 1
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(formatted, path).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in talks.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found.pop(conv) == (len(turns), digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)), len(learned), digest(learned))
    assert not found
    assert conversation_digests(format_conversations(frame.limit(0), path), path).count() == 0


def test_chat_digests_read_tokens_as_arrays_and_leave_in_batches(tokenizers, monkeypatch):
    vocabulary = read_vocabulary(os.path.join(tokenizers, "byte_bpe_50k.json"))
    turns = pa.table({"conv_id": [1, 1, 2, 3], "role": ["user", "assistant"] * 2, "text": ["q", " an answer", "q", "日本"]})
    formatted = pa.Table.from_batches(chat._format(vocabulary)(iter(turns.to_batches()))).combine_chunks()
    kinds = []
    monkeypatch.setattr(chat, "learned_text", lambda tokenizer, ids, loss: kinds.append({type(ids), type(loss)}) or learned_text(tokenizer, ids, loss))
    found = list(chat._digest(vocabulary)(iter(formatted.to_batches())))
    assert [b["loss_chars"].to_pylist() for b in found] == [[10, 0], [2]]
    assert kinds == [{np.ndarray}] * 3


def test_files_are_read_in_the_order_of_their_numbers(spark):
    paths = [f"file:/tokens/part-{n:05d}-c0de-c000.txt" for n in (99_999, 100_000, 7)]
    ranked = spark.createDataFrame([(p,) for p in paths], "path string").orderBy(part_number("path")).collect()
    assert [r.path for r in ranked] == [paths[2], paths[0], paths[1]]


def test_a_task_encodes_with_one_thread(tokenizers, monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.setattr(tokens, "_encoders", {})
    tokens.encoder(tokens.read_vocabulary(os.path.join(tokenizers, "word_bpe_49k.json")))
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
