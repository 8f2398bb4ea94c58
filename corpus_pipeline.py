"""Prepare the ``documents`` table for training: keep recognised languages, drop near
copies, mask secrets, and pack what is left into sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import table_path
from quarry.llm.language import keep_identified
from quarry.llm.near_copies import drop_near_copies
from quarry.llm.ordering import saved
from quarry.llm.packing import pack_documents, vocabulary_file
from quarry.llm.secrets import mask_secrets

#: Bytes of text that go to a Python worker at once. Texts differ widely in length, so a
#: number of rows alone would not bound a worker's memory.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; the rest go."""
    _limit_batches(spark)
    return keep_identified(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word shingles."""
    _limit_batches(spark)
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    _limit_batches(spark)
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    _limit_batches(spark)
    return pack_documents(docs, vocabulary_file())


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("near_copies", remove_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir``, one after the other."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
