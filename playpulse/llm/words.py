"""Words of many texts at once: spans, 64-bit hashes and shingles as numpy arrays.

A word is a run of bytes other than ASCII white space. Letters A-Z count as
a-z, all other bytes as they are, so results do not depend on a locale. Every
function takes the texts of one Arrow batch and does its work in a few passes
over their bytes; nothing loops over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text worked on at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: What a text counts for beside its bytes, so that a slice of tiny texts is not too many.
TEXT_BYTES = 512

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]


class Texts(NamedTuple):
    """Texts laid end to end: `data[bounds[i]:bounds[i + 1]]` are the UTF-8 bytes of text i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of a slice: byte spans, hashes, and `bounds[i]:bounds[i + 1]` as the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column of strings into slices of about `size` bytes, without copying them; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    weights = offsets + TEXT_BYTES * np.arange(len(offsets))
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(weights, weights[at] + size, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit integers; each seed gives another one."""
    x = x + np.uint64((seed * 2 + 1) * _BASE % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """Hash of each byte span, equal for equal bytes wherever they stand."""
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(texts: Texts) -> Words:
    """Spans and hashes of all words of a slice."""
    solid = ~SPACES[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.bounds] = True
    opens, closes = cut[:-1].copy(), cut[1:].copy()
    opens[1:] |= ~solid[:-1]
    closes[:-1] |= ~solid[1:]
    starts, ends = np.flatnonzero(solid & opens), np.flatnonzero(solid & closes) + 1
    return Words(starts, ends, span_hashes(texts.data, starts, ends), np.searchsorted(starts, texts.bounds))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words within a text, and the first word of each."""
    n = len(found.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = found.text_of()
    inside = np.flatnonzero(text[:n] == text[width - 1 :])
    total = np.zeros(len(inside), np.uint64)
    for k in range(width):
        total = mix(total + found.hashes[inside + k])
    return total, inside
