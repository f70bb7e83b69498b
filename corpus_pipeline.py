"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function `(spark, docs, folder)` whose result is written as
Parquet and read again by the next. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.decontamination import drop_contaminated
from playpulse.llm.near_duplicates import drop_near_duplicates
from playpulse.llm.packing import encode_pieces, place_pieces
from playpulse.llm.passages import drop_repeated_passages
from playpulse.llm.quality import drop_low_quality
from playpulse.llm.tables import keep, table

SEQUENCE_TOKENS = 2048


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is high enough, learned from the folder's labels."""
    return drop_low_quality(docs, table(spark, folder, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each repeated passage left in one of them only."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a packed sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return place_pieces(encode_pieces(docs, tokenizer, 0, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", keep_clear_of_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
