"""Encoding whole batches of texts, a distinct word at a time.

The tokenizers used here split a text before a space that opens a word and before
a sign that follows a letter, and encode what lies between such places on its own.
Texts repeat their words, so a worker encodes every distinct piece once and puts
texts together from the ids.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playpulse.llm.words import SPACES, Texts, span_hashes

#: A worker forgets its pieces when it knows more than this many.
KNOWN_PIECES = 600_000
#: Pieces encoded at a time; the tokenizer's own results take far more memory than their ids.
BATCH_PIECES = 1 << 14

#: Bytes that may begin white space of any script; no cut is made before them.
_UNSAFE = SPACES.copy()
_UNSAFE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTERS, _SIGNS = np.zeros((2, 256), bool)
_LETTERS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_SIGNS[[*b".,;:!?*#&%$()"]] = True
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

_PROBES = ("a b", "It's  here,\n\nnot there \t x.", " ein Maß  für 12 34ab", " x  y   z !", "<|endoftext|> a<|endoftext|>")


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes slices of texts as `Tokenizer.encode` does, without special tokens around them."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.forget()
        for probe in _PROBES:
            data = np.frombuffer(probe.encode(), np.uint8)
            ids, _ = self.encode(Texts(0, data, np.array([0, len(data)])))
            if ids.tolist() != self.tokenizer.encode(probe, add_special_tokens=False).ids:
                raise ValueError("this tokenizer does not encode words on their own")

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Encode unknown pieces; `keys` are sorted."""
        sizes, ids = [], [self.ids]
        for first in range(0, len(pieces), BATCH_PIECES):
            texts = [p.decode("utf-8", "replace") for p in pieces[first : first + BATCH_PIECES]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(keys)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))))
        self.ids = np.concatenate(ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text's ids."""
        data = texts.data
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[:-2] = (data[:-1] == 32) & ~_UNSAFE[data[1:]]
            cut[1:-1] |= _LETTERS[data[:-1]] & _SIGNS[data[1:]]
        cut[texts.bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        keys, first, piece = np.unique(span_hashes(data, starts, ends, _BYTES), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_PIECES:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            whole = data.tobytes()
            self._learn(keys[new], [whole[starts[i] : ends[i]] for i in first[new]])
            at = np.searchsorted(self.keys, keys)
        place = self.places[at][piece]
        sizes = self.starts[place + 1] - self.starts[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        source = np.arange(total[-1]) + np.repeat(self.starts[place] - total[:-1], sizes)
        return self.ids[source], total[np.searchsorted(starts, texts.bounds)]


_encoders: dict[int, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary; it keeps what it has learned between tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        # A task has one core; each further thread of the tokenizer would keep memory of its own as long as the worker lives.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose i-th value holds the bytes of `values[bounds[i]:bounds[i + 1]]`."""
    size = values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
