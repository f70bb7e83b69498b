"""Quality scores by voting among the nearest labelled texts.

A text is described by how it is written rather than by what it says: by its
runs of three characters, with all small letters alike, all capitals alike, all
digits alike and each sign as itself, and by how often a word comes again at
once. Weighted counts are reduced to a few latent dimensions. The labelled
vectors, a bounded sample, are sent to every task, which compares each of its
documents with all of them, block by block; the nearest vote with their
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import free_name, table
from playpulse.llm.words import Texts, slices, words

TERMS = 1024
NEIGHBOURS = 15
#: A vote weighs the similarity to this power.
SHARPNESS = 8
KEPT_SCORE = 0.7


def _signs() -> np.ndarray:
    signs = np.zeros(256, np.int64)
    signs[65:91], signs[48:58], signs[9:14], signs[32] = 1, 2, 3, 4
    others = [b for b in range(33, 127) if not chr(b).isalnum()]
    signs[others] = 5 + np.arange(len(others))
    return signs


_SIGNS = _signs()


def term_counts(texts: Texts) -> np.ndarray:
    """Row i has the counts of text i: hashed runs of three signs, then words said again at once or after one other."""
    n, signs = len(texts), _SIGNS[texts.data]
    kinds = int(_SIGNS.max()) + 1
    runs = (signs[:-2] * kinds + signs[1:-1]) * kinds + signs[2:]
    text = np.repeat(np.arange(n), np.diff(texts.bounds))
    inside = text[:-2] == text[2:]
    terms = text[:-2][inside] * TERMS + (runs[inside] * 2654435761 >> 7) % TERMS
    counts = [np.bincount(terms, minlength=n * TERMS).reshape(n, TERMS)]
    found = words(texts)
    owner = found.text_of()
    for lag in (1, 2):
        again = (found.hashes[lag:] == found.hashes[:-lag]) & (owner[lag:] == owner[:-lag])
        counts.append(np.bincount(owner[lag:][again], minlength=n)[:, None])
    return np.hstack(counts).astype(np.float32)


class QualityModel(NamedTuple):
    """Labelled latent vectors, and what turns counts into such vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        shares = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
        latent = shares @ self.projection
        return latent / np.maximum(1e-9, np.linalg.norm(latent, axis=1, keepdims=True))

    def scores(self, texts: Texts) -> np.ndarray:
        """How likely label 1 is, for each text; texts without neighbours get the share of label 1."""
        if not len(self.labels):
            return np.ones(len(texts))
        similar = self.latent(term_counts(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, 1)[:, :k]
        votes = np.maximum(0, np.take_along_axis(similar, nearest, 1)).astype(np.float64) ** SHARPNESS
        total = votes.sum(1)
        said = (votes * self.labels[nearest]).sum(1) / np.maximum(total, 1e-300)
        return np.clip(np.where(total > 0, said, self.labels.mean()), 0, 1)


def fit_counts(counts: np.ndarray, labels: np.ndarray, dims: int) -> QualityModel:
    """Latent dimensions of the labelled counts, by the largest singular values."""
    if not len(labels):
        return QualityModel(np.zeros((TERMS + 2, dims), np.float32), np.zeros((0, dims), np.float32), labels)
    rarity = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, 0))) + 1e-3).astype(np.float32)
    weighted = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))) * rarity
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * axes[:, ::-1][:, :dims]).astype(np.float32)
    model = QualityModel(projection, np.zeros((0, dims), np.float32), labels)
    return model._replace(vectors=model.latent(counts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            rows = [row.astype(np.float32).tobytes() for row in term_counts(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["label"].slice(texts.first, len(texts))], ["counts", "label"])


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 4000, dims: int = 32) -> QualityModel:
    """Learn from at most `sample` labelled documents, chosen by a hash of their id.

    `labels` has doc_id and `quality`, 0 or 1; null labels are left out and of
    several labels of one document the least counts.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.select("text", "label").mapInArrow(_count, "counts binary, label int").limit(2 * sample).collect()
    found.sort(key=lambda r: (r.label, r.counts))
    labels = np.array([r.label for r in found], np.float64)
    counts = np.empty((len(found), TERMS + 2), np.float32)
    while found:
        counts[len(found) - 1] = np.frombuffer(found.pop().counts, np.float32)
    return fit_counts(counts, labels, dims)


def score_quality(documents: DataFrame, model: QualityModel, score: str = "score", keep_text: bool = True) -> DataFrame:
    """`documents` with a quality score from 0 to 1, higher for better; `score` names a new column.

    Null and empty texts are scored like texts without neighbours.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if keep_text or c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.scores(texts) for texts in slices(batch["text"])]
            columns = [batch[c] for c in kept] + [pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, score])

    return documents.mapInArrow(run, documents.select(kept).withColumn(score, F.lit(0.0)).schema)


def is_held_out(doc_id: str | Column, modulus: int, remainder: int) -> Column:
    """Whether a document is kept for testing: by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that has seen no label of the held-out ones."""
    documents = table(spark, folder, "documents")
    model = fit_quality(documents, table(spark, folder, "labels").where(~is_held_out("doc_id", 4, 2)))
    scored = score_quality(documents.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """`documents` without those scored below KEPT_SCORE."""
    score = free_name(documents, "score")
    return score_quality(documents, fit_quality(documents, labels), score).where(F.col(score) >= KEPT_SCORE).drop(score)
