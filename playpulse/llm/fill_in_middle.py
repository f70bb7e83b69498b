"""Fill-in-the-middle texts: the middle of a document moved behind its end.

Two cuts split a document into prefix, middle and suffix. Its output has a mark
before each part and the middle last, so that a model which reads from left to
right learns to fill gaps:

* `psm`: <P> prefix <S> suffix <M> middle
* `spm`: <S> suffix <P> prefix <M> middle
* `plain`: the text as it is

Cuts and form follow from a hash of the document's id, so a run that is repeated
gives the same output. Texts that hold a mark themselves stay plain; the others can
be rebuilt from their output.

All texts of a slice move at once: the places where parts begin get the difference
between their shift and the one before, a running sum gives the shift of every
byte, and the bytes are scattered to their new places. Gathering them from there
restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import table
from playpulse.llm.words import Texts, slices

FORMS = ("plain", "psm", "spm")
PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<S>", b"<M>"))
MARK = 3
#: Marks of each form, in the order of the output.
ORDER = {1: (PREFIX, SUFFIX, MIDDLE), 2: (SUFFIX, PREFIX, MIDDLE)}

FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

FILL_IN_MIDDLE_SQL = """
WITH hashed AS (
  SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h FROM documents
), numbers AS (
  SELECT doc_id, text, n,
    ('0x' || h[1:8])::BIGINT % (n + 1) AS one, ('0x' || h[9:16])::BIGINT % (n + 1) AS other,
    ('0x' || h[17:24])::BIGINT % 100 AS kept, ('0x' || h[25:32])::BIGINT % 100 AS turned
  FROM hashed
), cut AS (
  SELECT doc_id, text, n, least(one, other) AS a, greatest(one, other) AS b,
    CASE WHEN n = 0 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR kept >= 90 THEN 'plain'
      WHEN turned < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM numbers
), parts AS (
  SELECT *, substring(text, 1, a) AS prefix, substring(text, a + 1, b - a) AS middle, substring(text, b + 1) AS suffix FROM cut
)
SELECT doc_id, n, form,
  CASE WHEN form != 'plain' THEN a END AS prefix_chars,
  CASE WHEN form != 'plain' THEN b - a END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN text
    WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
    ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
  sha256(text) AS restored_sha256
FROM parts
"""


def find_marks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Places of all marks, and the texts they stand in."""
    data = texts.data
    inner = np.isin(data[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])
    places = np.flatnonzero((data[:-2] == PREFIX[0]) & inner & (data[2:] == PREFIX[2])) if len(data) >= MARK else np.zeros(0, np.int64)
    text = np.searchsorted(texts.bounds, places, "right") - 1
    whole = places + MARK <= texts.bounds[text + 1]
    return places[whole], text[whole]


def displace(sizes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place in the outputs of every byte of the texts, and the bounds of the outputs.

    `sizes` has a row (prefix, middle, suffix) in bytes for each text.
    """
    prefix, middle, suffix = sizes.T
    bounds = np.concatenate(([0], np.cumsum(sizes.sum(1) + np.where(forms > 0, 3 * MARK, 0))))
    start, last = bounds[:-1], prefix + suffix + 3 * MARK
    plain = (start, start + prefix, start + prefix + middle)
    psm = (start + MARK, start + last, start + prefix + 2 * MARK)
    spm = (start + suffix + 2 * MARK, start + last, start + MARK)
    targets = np.stack([np.choose(forms, x) for x in zip(plain, psm, spm, strict=True)], 1).ravel()
    sources = np.cumsum(sizes.ravel()) - sizes.ravel()
    steps = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(steps, sources, np.diff(targets - sources, prepend=0))
    steps[1:] += 1
    return np.cumsum(steps)[:-1], bounds


def fill(texts: Texts, numbers: np.ndarray, filled: int, turned: int) -> tuple[np.ndarray, ...]:
    """Lengths, forms, first and second cut, in code points, and output bytes and bounds of all texts.

    `numbers` are four random integers for each text: two for the cuts, two for the form.
    """
    letters = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    first = np.searchsorted(letters, texts.bounds)
    n = np.diff(first)
    cuts = np.sort(numbers[:2] % (n + 1), axis=0)
    forms = np.where(numbers[3] % 100 < turned, 2, 1)
    forms[(n == 0) | (numbers[2] % 100 >= filled)] = 0
    forms[find_marks(texts)[1]] = 0
    edges = np.stack((texts.bounds[:-1], *letters[first[:-1] + cuts], texts.bounds[1:]), 1)
    places, bounds = displace(np.diff(edges, axis=1), forms)
    output = np.zeros(bounds[-1], np.uint8)
    output[places] = texts.data
    sizes = np.diff(edges, axis=1)
    for form, marks in ORDER.items():
        chosen = np.flatnonzero(forms == form)
        at = bounds[chosen]
        for mark, size in zip(marks, (sizes[chosen, 0 if form == 1 else 2], sizes[chosen, 2 if form == 1 else 0], 0), strict=True):
            output[at[:, None] + np.arange(MARK)] = mark
            at = at + MARK + size
    return n, forms, *cuts, output, bounds


def restore(outputs: Texts, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts that `fill` was given, from its outputs and forms alone."""
    places, text = find_marks(outputs)
    moved = np.flatnonzero(forms)
    marks = places[forms[text] > 0].reshape(-1, 3)
    one, other, middle = np.diff(np.column_stack((marks, outputs.bounds[moved + 1])), axis=1).T - MARK
    sizes = np.zeros((len(forms), 3), np.int64)
    sizes[:, 0] = np.diff(outputs.bounds)
    turned = forms[moved] == 2
    sizes[moved] = np.stack((np.where(turned, other, one), middle, np.where(turned, one, other)), 1)
    return outputs.data[displace(sizes, forms)[0]], np.concatenate(([0], np.cumsum(sizes.sum(1))))


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def fill_in_middle(documents: DataFrame, seed: int = 1, filled: int = 90, turned: int = 20) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every document; lengths count code points.

    `filled` percent of the texts are cut, `turned` percent of those have the suffix
    first. A null text is an empty one, and empty texts are plain; a null id counts
    as an empty string. Repeated rows give repeated rows; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"number{k}") for k in range(4)]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.stack([np.asarray(batch[f"number{k}"]) for k in range(4)])
            for texts in slices(batch["text"]):
                part = slice(texts.first, texts.first + len(texts))
                n, forms, one, other, output, bounds = fill(texts, numbers[:, part], filled, turned)
                plain = forms == 0
                lengths = [pa.array(x, pa.int64(), mask=plain) for x in (one, other - one)]
                columns = [batch["doc_id"][part], pa.array(n), pa.array(np.array(FORMS)[forms]), *lengths, _strings(output, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(run, FILLED)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """`outputs` with a column `restored`: the text that each row's `output` and `form` were made of."""
    outputs = outputs.drop("restored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array([FORMS.index(x) for x in batch["form"].to_pylist()], np.int64)
            for texts in slices(batch["output"]):
                part = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_arrays([*batch[part].columns, _strings(*restore(texts, forms[part]))], [*batch.schema.names, "restored"])

    return outputs.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in outputs.dtypes)}, restored string")


def filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and checksums of all documents' outputs, and of the texts restored from them."""
    found = restore_texts(fill_in_middle(table(spark, folder, "documents")))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")
    )
