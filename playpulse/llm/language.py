"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of a fixed number of bytes, from the left
and from the right at once, and gives every byte a probability of each language.
A document's probabilities are the mean over all of its bytes. The network is
small and is trained here, in numpy, by backpropagation through time, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.quality import is_held_out
from playpulse.llm.tables import table
from playpulse.llm.words import Texts, slices

WINDOW = 64
HIDDEN = 8
#: Windows read side by side.
BLOCK = 4096
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all windows by step, how many of each are text, and the text each is from. Rests are filled with 0."""
    sizes = np.diff(texts.bounds)
    parts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), parts)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
    length = np.minimum(WINDOW, sizes[owner] - first)
    steps = np.arange(WINDOW)[:, None]
    places = np.minimum((texts.bounds[owner] + first) + steps, max(0, len(texts.data) - 1))
    return np.where(steps < length, texts.data[places], 0) if len(owner) else np.zeros((WINDOW, 0), np.uint8), length, owner


def start_weights(languages: int, seed: int = 3) -> Weights:
    """Weights before training. Axis 0 of all but `out` and `bias` is the direction of reading."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    return {
        "input": normal(2, 256, 3 * HIDDEN),
        "state": normal(2, HIDDEN, 3 * HIDDEN),
        "out": normal(2 * HIDDEN, languages),
        "bias": np.zeros(languages, np.float32),
    }


def _step(weights: Weights, seen: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of both directions: gates, candidate, its share of the state, and the new state."""
    pulled = before @ weights["state"]
    gates = np.tanh((seen[..., : 2 * HIDDEN] + pulled[..., : 2 * HIDDEN]) * np.float32(0.5))
    gates *= np.float32(0.5)
    gates += np.float32(0.5)
    reset, stay = gates[..., :HIDDEN], gates[..., HIDDEN:]
    inner = pulled[..., 2 * HIDDEN :]
    candidate = np.tanh(seen[..., 2 * HIDDEN :] + reset * inner)
    return reset, stay, inner, candidate, candidate + stay * (before - candidate)


def _read(weights: Weights, data: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """States of both directions at every byte, side by side, and what each step computed."""
    both = np.stack((data, data[::-1]), 1)
    state = np.zeros((2, data.shape[1], HIDDEN), np.float32)
    states = np.empty((len(data), data.shape[1], 2 * HIDDEN), np.float32)
    steps = []
    for t in range(len(data)):
        seen = np.stack((weights["input"][0][both[t, 0]], weights["input"][1][both[t, 1]]))
        done = _step(weights, seen, state)
        steps.append((state, *done[:-1]))
        state = done[-1]
        states[t, :, :HIDDEN], states[len(data) - 1 - t, :, HIDDEN:] = state
    return states, steps


def probabilities(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Probability of each language at each byte of each window.

    Computes what `_read` does, in place, since no step is needed again.
    """
    halves = np.ones(3 * HIDDEN, np.float32)
    halves[: 2 * HIDDEN] = 0.5
    inputs, pull = weights["input"] * halves, weights["state"] * halves
    n = data.shape[1]
    state, seen, pulled = np.zeros((2, n, HIDDEN), np.float32), *np.empty((2, 2, n, 3 * HIDDEN), np.float32)
    gates, inner = np.empty((2, n, 2 * HIDDEN), np.float32), np.empty((2, n, HIDDEN), np.float32)
    found = np.zeros((len(data), n, len(weights["bias"])), np.float32) + weights["bias"]
    for t in range(len(data)):
        for side, at in enumerate((t, len(data) - 1 - t)):
            np.take(inputs[side], data[at], 0, out=seen[side], mode="clip")
            np.matmul(state[side], pull[side], out=pulled[side])
        np.add(seen[..., : 2 * HIDDEN], pulled[..., : 2 * HIDDEN], out=gates)
        np.tanh(gates, out=gates)
        gates += np.float32(1)
        gates *= np.float32(0.5)
        np.multiply(gates[..., :HIDDEN], pulled[..., 2 * HIDDEN :], out=inner)
        inner += seen[..., 2 * HIDDEN :]
        np.tanh(inner, out=inner)
        state -= inner
        state *= gates[..., HIDDEN:]
        state += inner
        found[t] += state[0] @ weights["out"][:HIDDEN]
        found[len(data) - 1 - t] += state[1] @ weights["out"][HIDDEN:]
    np.exp(np.clip(found, -60, 60, out=found), out=found)
    found /= (found @ np.ones(found.shape[-1], np.float32))[..., None]
    return found


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    x /= x.sum(-1, keepdims=True)
    return x


def gradients(weights: Weights, data: np.ndarray, labels: np.ndarray, length: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all bytes of text, and its gradient by backpropagation through time."""
    states, steps = _read(weights, data)
    found = _softmax(states @ weights["out"] + weights["bias"])
    inside = (np.arange(len(data))[:, None] < length).astype(np.float32)
    inside /= inside.sum()
    rows = np.arange(len(labels))
    loss = -float((np.log(found[:, rows, labels] + 1e-9) * inside).sum())
    found[:, rows, labels] -= 1
    found *= inside[..., None]
    back = found @ weights["out"].T
    slope = {k: np.zeros_like(v) for k, v in weights.items()}
    slope["out"] = states.reshape(-1, 2 * HIDDEN).T @ found.reshape(-1, found.shape[-1])
    slope["bias"] = found.sum((0, 1))
    later = np.zeros((2, len(labels), HIDDEN), np.float32)
    for t in reversed(range(len(data))):
        before, reset, stay, inner, candidate = steps[t]
        later = later + np.stack((back[t, :, :HIDDEN], back[len(data) - 1 - t, :, HIDDEN:]))
        to_candidate = later * (1 - stay) * (1 - candidate**2)
        to_stay = later * (before - candidate) * stay * (1 - stay)
        to_reset = to_candidate * inner * reset * (1 - reset)
        to_state = np.concatenate((to_reset, to_stay, to_candidate * reset), -1)
        slope["state"] += before.transpose(0, 2, 1) @ to_state
        to_input = np.concatenate((to_reset, to_stay, to_candidate), -1)
        for side, seen in enumerate((data[t], data[len(data) - 1 - t])):
            np.add.at(slope["input"][side], seen, to_input[side])
        later = later * stay + to_state @ weights["state"].transpose(0, 2, 1)
    return loss, slope


def train(data: np.ndarray, labels: np.ndarray, length: np.ndarray, languages: int, steps: int = 300, batch: int = 256, rate: float = 0.02) -> Weights:
    """Weights after `steps` batches of windows, by Adam."""
    weights, rng = start_weights(languages), np.random.default_rng(5)
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1 if data.shape[1] else 1):
        rows = rng.integers(0, data.shape[1], batch)
        _, slope = gradients(weights, data[:, rows], labels[rows], length[rows])
        for k, g in slope.items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            pace = rate * min(1, 3 * (1 - step / (steps + 1)))
            weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def _sample_windows(most: int):
    """Up to `most` windows of each text, spread over all of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                data, length, owner = windows(texts)
                parts = np.bincount(owner, minlength=len(texts))
                number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                every = np.maximum(1, -(-parts[owner] // most))
                chosen = np.flatnonzero(number % every == 0)
                rows = [data[:, i].tobytes() for i in chosen]
                languages = batch["lang"].take(pa.array(texts.first + owner[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(length[chosen], pa.int32()), languages], ["bytes", "length", "lang"])

    return run


def fit_language(documents: DataFrame, sample: int = 2000, per_text: int = 8) -> tuple[list[str], Weights]:
    """Learn from windows of at most `sample` different labelled texts, chosen by their hash.

    `documents` has text and lang; rows without either are left out.
    """
    labelled = documents.select(F.col("text").cast("string").alias("text"), "lang").where("text != '' and lang is not null")
    chosen = labelled.select(F.xxhash64("text").alias("key")).distinct().orderBy("key").limit(sample)
    texts = labelled.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    rows = texts.select("text", "lang").mapInArrow(_sample_windows(per_text), "bytes binary, length int, lang string").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.bytes)))
    names = sorted({r.lang for r in rows})
    data = np.frombuffer(b"".join(bytes(r.bytes) for r in rows), np.uint8).reshape(-1, WINDOW).T
    labels = np.array([names.index(r.lang) for r in rows], np.int64)
    return names, train(data, labels, np.array([r.length for r in rows], np.int64), max(1, len(names)))


def pooled(weights: Weights, texts: Texts) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    data, length, owner = windows(texts)
    total = np.zeros((len(texts), len(weights["bias"])))
    steps = np.arange(WINDOW)[:, None]
    for at in range(0, len(owner), BLOCK):
        part = slice(at, at + BLOCK)
        found = probabilities(weights, data[:, part])
        found *= (steps < length[part])[..., None]
        np.add.at(total, owner[part], found.sum(0))
    return total / np.maximum(1, np.diff(texts.bounds))[:, None]


def identify_language(documents: DataFrame, names: list[str], weights: Weights) -> DataFrame:
    """doc_id, lang_pred and its probability `score`, for all documents.

    A text that is null or has no letter is `und`, with score 0, as is every
    text if no language was learned.
    """
    sent = documents.sparkSession.sparkContext.broadcast((names, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = sent.value
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(weights["bias"]))), *(pooled(weights, texts) for texts in slices(batch["text"]))])
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False), bool) & bool(names)
            best = np.array([*names, UNKNOWN], object)[np.where(letters, found.argmax(1), len(names))]
            scores = np.where(letters, np.clip(found.max(1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(best, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, by a network that has seen none of the held-out ones."""
    documents = table(spark, folder, "documents")
    names, weights = fit_language(documents.where(~is_held_out("doc_id", 5, 0)))
    found = identify_language(documents, names, weights)
    return found.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
