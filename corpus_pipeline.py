"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Stage output is written to Parquet and read back, so losing an executor only recomputes part of one
stage. Null and empty texts, duplicate rows and empty inputs are handled as documented by each
operator. Every stage except the last preserves all input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlass.llm import plans
from windlass.llm.decontamination import benchmark_overlaps, drop_contaminated
from windlass.llm.frames import (
    limit_arrow_batch_size,
    trigger_executor_gc,
    release_memory,
)
from windlass.llm.near_duplicates import drop_near_duplicates
from windlass.llm.packing import pack_documents
from windlass.llm.secret_scans import redact_secrets
from windlass.llm.toxicity import drop_toxic
from windlass.llm.vocabulary import resolve_tokenizer_path
from windlass.storage import ScratchScope, scratch_path, scratch_scope, store

_BATCH_BYTES = 2 * 2**20


def _release_executor_memory(spark: SparkSession) -> None:
    """Free memory left over from earlier stages, since all stages share the same executors."""
    limit_arrow_batch_size(spark, _BATCH_BYTES)
    trigger_executor_gc(spark)
    release_memory()


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    _release_executor_memory(spark)
    return drop_toxic(docs, plans.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    _release_executor_memory(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    _release_executor_memory(spark)
    benchmark = plans.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_overlaps(docs, benchmark))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied example values. No documents are dropped."""
    _release_executor_memory(spark)
    return redact_secrets(docs, plans.source_ownership())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full sequences and return the pieces, each with its token ``ids``.

    Sources are interleaved in runs of 512 tokens to keep long spans of context in each sequence.
    """
    _release_executor_memory(spark)
    pieces = pack_documents(docs, resolve_tokenizer_path(plans.TOKENIZER))
    return plans.piece_checksums(pieces, "source", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and pack the documents in ``sf_dir``. Only the returned pieces remain in storage."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = plans.read_table(spark, sf_dir, "documents")
    with ScratchScope() as intermediate_scope:
        for name, stage in cleaning_stages:
            with scratch_scope():
                docs = intermediate_scope.store(stage(spark, docs, sf_dir), name)
        with scratch_scope():
            return store(
                last_stage(spark, docs, sf_dir), scratch_path(spark, last_name)
            )
