"""Tests that texts reach Python workers intact, in Arrow batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.frames import map_batches

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MEBIBYTE = 2**20


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a new session whose configuration is isolated from other tests."""
    return spark.newSession()


def batch_sizes(texts_df: DataFrame) -> list[int]:
    def sum_text_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    return [
        row.size for row in map_batches(texts_df, sum_text_bytes, "size long").collect()
    ]


def make_texts_df(session: SparkSession, num_rows: int, length: int) -> DataFrame:
    letter = F.char(F.col("id") % 26 + ord("a"))
    return session.range(num_rows, numPartitions=1).select(
        F.repeat(letter, length).alias("text")
    )


def test_large_partition_is_split_into_bounded_batches(session):
    sizes = batch_sizes(make_texts_df(session, 48, MEBIBYTE))
    assert sum(sizes) == 48 * MEBIBYTE and max(sizes) <= 17 * MEBIBYTE


def test_text_exceeding_batch_limit_is_not_split(session):
    assert batch_sizes(make_texts_df(session, 1, 20 * MEBIBYTE)) == [20 * MEBIBYTE]


def test_configured_batch_size_is_respected(session):
    session.conf.set(BATCH_BYTES_CONF, 32 * MEBIBYTE)
    assert batch_sizes(make_texts_df(session, 24, MEBIBYTE)) == [24 * MEBIBYTE]
