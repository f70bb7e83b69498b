"""Token files: ids in as few bits as the vocabulary needs, with random access.

A file is a run of blocks followed by an index:

* a block holds BLOCK_IDS ids (the last one fewer), each in the same number of
  bits, highest bit first, padded to whole bytes and closed by a newline byte;
* the index holds, as little-endian 64-bit integers, the documents' ids, their
  numbers of tokens, and a flag for each null id; then the four numbers
  documents, tokens, bits and index bytes, and a newline byte.

Every block but the last has the same size, so the n-th id of a file lies in
block n // BLOCK_IDS at a known place, and a reader needs only the file's end and
that block. Blocks are unpacked with numpy, all ids at once.

Files are written by Spark's own text writer, so they go to any store that Spark
reaches, and a task that is run again leaves one file. Part numbers follow the
order of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playpulse.llm.tables import keep, table
from playpulse.llm.tokens import encoder, read_vocabulary
from playpulse.llm.words import slices
from playpulse.session import checkpoint_folder

BLOCK_IDS = 1 << 16
TAIL = 4 * 8 + 1


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in `bits` bits each, highest bit first."""
    every = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(every[:, 32 - bits :]).tobytes()


def unpack(data: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The `count` ids that `pack` was given."""
    every = np.zeros((count, 32), np.uint8)
    every[:, 32 - bits :] = np.unpackbits(data, count=count * bits).reshape(count, bits)
    return np.packbits(every, axis=1).view(">u4").ravel().astype(np.uint32)


class TokenFile:
    """Reads a token file held in memory or mapped to it."""

    def __init__(self, content: bytes):
        self.data = np.frombuffer(content, np.uint8)
        documents, self.tokens, self.bits, size = (int(x) for x in self.data[-TAIL:-1].view("<i8"))
        index = self.data[-TAIL - size : -TAIL].view("<i8").reshape(3, documents)
        self.doc_ids, self.counts, self.nulls = index[0], index[1], index[2].astype(bool)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids at places `first` to `end`, from the blocks that hold them."""
        stride = BLOCK_IDS * self.bits // 8 + 1
        found = [np.zeros(0, np.uint32)]
        for block in range(first // BLOCK_IDS, -(-end // BLOCK_IDS)):
            at = block * BLOCK_IDS
            count = min(BLOCK_IDS, self.tokens - at)
            data = self.data[block * stride : block * stride + -(-count * self.bits // 8)]
            found.append(unpack(data, count, self.bits)[max(0, first - at) : end - at])
        return np.concatenate(found)


def _write(vocabulary: str, end_id: int, bits: int):
    def row(content: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        waiting, held, tokens, index = [], 0, 0, [[], [], []]
        for batch in batches:
            for texts in slices(batch["text"]):
                ids, bounds = encode(texts)
                waiting.append(np.insert(ids, bounds[1:], end_id).astype(np.uint32))
                held += len(waiting[-1])
                keys = batch["doc_id"].slice(texts.first, len(texts))
                for column, values in zip(index, (keys.fill_null(0), np.diff(bounds) + 1, keys.is_null().cast(pa.int64())), strict=True):
                    column.append(np.asarray(values, np.int64))
                if held >= BLOCK_IDS:
                    ready = np.concatenate(waiting)
                    whole = held // BLOCK_IDS * BLOCK_IDS
                    for at in range(0, whole, BLOCK_IDS):
                        yield row(pack(ready[at : at + BLOCK_IDS], bits))
                    waiting, held, tokens = [ready[whole:]], held - whole, tokens + whole
        if index[0]:
            if held:
                yield row(pack(np.concatenate(waiting), bits))
            columns = np.stack([np.concatenate(c) for c in index]).astype("<i8")
            tail = np.array([columns.shape[1], tokens + held, bits, columns.nbytes], "<i8")
            yield row(columns.tobytes() + tail.tobytes())

    return run


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode all documents into token files below `path`, a new folder, in the order of doc_id.

    A null text is an empty one: just `end_id`. A null doc_id comes first; rows
    with the same doc_id are kept side by side, as documents of their own.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    bits = max(1, (max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1) - 1).bit_length())
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_write(vocabulary, end_id, bits), "value binary")
    blocks.select(F.col("value").cast("string").alias("value")).write.text(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            file = TokenFile(content.as_buffer())
            bounds = np.concatenate(([0], np.cumsum(file.counts)))
            checks = np.zeros(len(file.counts), np.int64)
            at = 0
            while at < len(checks):  # about a block's worth of documents at a time
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_IDS, "right")) - 1)
                ids = file.ids(int(bounds[at]), int(bounds[end])).astype("<u4")
                for i in range(at, end):
                    checks[i] = zlib.crc32(ids[bounds[i] - bounds[at] : bounds[i + 1] - bounds[at]])
                at = end
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(file.doc_ids, pa.int64(), mask=file.nulls),
                    pa.array([path] * len(checks), pa.string()),
                    pa.array(bounds[:-1], pa.int64()),
                    pa.array(file.counts, pa.int64()),
                    pa.array(checks, pa.int64()),
                ],
                ["doc_id", "path", "place", "n_tokens", "ids_crc32"],
            )


def part_number(path: str) -> Column:
    """The number in a part file's name, which has more digits from part 100,000 on."""
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).cast("long")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of all files below `path`: doc_id, start, n_tokens and a checksum of the ids.

    `start` counts the tokens of all documents before this one.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "content")
    found = keep(files.mapInArrow(_read, "doc_id long, path string, place long, n_tokens long, ids_crc32 long"), "token-index")
    totals = found.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))  # a row for each file
    before = F.sum("tokens").over(Window.orderBy(part_number("path"), "path")) - F.col("tokens")
    return found.join(totals.select("path", before.alias("before")), "path").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents of a dataset, written as token files and read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = checkpoint_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), tokenizer, end_id, path)
    return read_token_files(spark, path)
