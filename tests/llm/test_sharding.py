"""Tests for document sharding, checked against a global sort with cumulative byte sizes."""

from __future__ import annotations

import itertools
import shutil
import zlib
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    collect_row_counts,
    list_data_files,
    get_physical_plan,
    collect_rows,
)
from tests.event_log import record_event_log
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from windlass.llm import plans
from windlass.llm.shard_files import find_corrupt_shards, read_shard, write_shards
from windlass.llm.sharding import document_bytes, shard_documents


def shard_bytes(sharded) -> Counter:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    sizes, next_slot = Counter(), Counter()
    for shard, slot, size in collect_rows(
        sharded.select("shard", "slot", document_bytes())
    ):
        assert slot == next_slot[shard]
        next_slot[shard] += 1
        sizes[shard] += size
    return sizes


@pytest.mark.parametrize("run_bytes", [500, 2**27])
def test_zero_tolerance_boundaries_match_global_sort(spark, run_bytes):
    ids = sorted([-(2**63), 2**63 - 1, *range(100), *[2**n for n in range(8, 62)]])
    rows = [(n, "é" * (n % 37)) for n in ids]
    offsets = [0, *itertools.accumulate(len(text.encode()) + 8 for _, text in rows)]
    boundary_errors = [
        [abs(7 * offset - i * offsets[-1]) for offset in offsets] for i in range(8)
    ]
    boundaries = [errors.index(min(errors)) for errors in boundary_errors]
    expected = [
        (n, shard, slot)
        for shard, (start, end) in enumerate(itertools.pairwise(boundaries))
        for slot, n in enumerate(ids[start:end])
    ]
    corpus = documents(spark, rows).repartition(5)
    sharded = shard_documents(corpus, 7, key="doc_id", tolerance=0, run_bytes=run_bytes)
    assert collect_rows(sharded, "doc_id", "shard", "slot") == expected


def test_splits_only_hot_keys_across_shards(spark, tmp_path):
    rows = [(n, make_text(8, "crowd" if n % 3 == 0 else n // 4)) for n in range(6000)]
    sharded = shard_documents(documents(spark, [*rows, (-1, make_text(40, 1))]), 12)
    with record_event_log(spark, tmp_path) as log:
        sizes = shard_bytes(sharded)
    assert all(
        size == pytest.approx(sizes.total() / 12, rel=0.01) for size in sizes.values()
    )
    shards_per_text = sharded.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert collect_rows(shards_per_text.filter("shards > 1"), "text") == [
        (make_text(8, "crowd"),)
    ]
    assert log.most_rows_shuffled_to_a_task() < 600


def test_large_shard_is_sorted_in_parallel_after_one_shuffle(spark, tmp_path):
    corpus = documents(spark, [(n, make_text(8, n)) for n in range(2000)])
    sharded = shard_documents(corpus, 2, run_bytes=5000)
    assert get_physical_plan(sharded).count(") Exchange") == 1
    write_shards(sharded, str(tmp_path / "shards"))
    files = tmp_path.glob("shards/shard=*/*.parquet")
    runs = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert sum(map(len, runs)) == 2000
    assert all(
        run == list(range(run[0], run[0] + len(run))) and len(run) < 150 for run in runs
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written.select(*corpus.columns)) == collect_row_counts(
        corpus
    )
    assert len(shard_bytes(written)) == 2


def test_read_shard_resumes_at_slot_without_scanning_earlier_runs(spark, tmp_path):
    corpus = documents(spark, [(n, make_text(8, n)) for n in range(2000)])
    path = str(tmp_path / "s")
    sharded = shard_documents(corpus, 2, run_bytes=5000)
    assert dict(
        collect_rows(write_shards(sharded, path), "shard", "bytes")
    ) == shard_bytes(sharded)
    with record_event_log(spark, tmp_path) as log:
        resumed = collect_rows(read_shard(spark, path, 1, 900), *sharded.columns)
    assert resumed == collect_rows(sharded.filter("shard = 1 AND slot >= 900"))
    assert 0 < len(resumed) <= log.rows_scanned() < len(resumed) + 150
    assert read_shard(spark, path, 2).isEmpty()


def test_detects_shards_with_missing_duplicated_or_modified_rows(spark, tmp_path):
    corpus = documents(spark, [(n, make_text(8, n)) for n in range(400)])
    path = tmp_path / "shards"
    write_shards(shard_documents(corpus, 4), str(path))
    assert find_corrupt_shards(spark, str(path)).isEmpty()

    def write_corrupt_copy(file, corrupt) -> None:
        target = tmp_path / "copy" / file.relative_to(path)
        pq.write_table(corrupt(pq.ParquetFile(file).read()), target)

    shutil.copytree(path, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc"))
    first, second, third = (min(list_data_files(path / f"shard={n}")) for n in range(3))
    write_corrupt_copy(first, lambda run: run[:0])
    write_corrupt_copy(second, lambda run: run.take([0, *range(len(run))]))
    write_corrupt_copy(
        third, lambda run: run.drop("text").append_column("text", pc.utf8_upper(run[1]))
    )
    corrupt_shards = find_corrupt_shards(spark, str(tmp_path / "copy"))
    row_delta_sign = F.sign(F.col("found.rows") - F.col("written.rows"))
    assert collect_rows(corrupt_shards.select("shard", row_delta_sign)) == [
        (0, -1),
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("empty", [False, True])
def test_edge_case_rows_and_empty_input_round_trip(spark, tmp_path, empty):
    corpus = documents(spark, [] if empty else make_edge_case_rows())
    path = str(tmp_path / "shards")
    corpus = corpus.withColumns(
        {name: F.lit("mine") for name in ("rows", "bytes", "checksum")}
    )
    with pytest.raises(FileNotFoundError):
        read_shard(spark, path, 0)
    write_shards(shard_documents(corpus, 1), path)
    assert collect_row_counts(
        read_shard(spark, path, 0).select(*corpus.columns)
    ) == collect_row_counts(corpus)
    assert find_corrupt_shards(spark, path).isEmpty()


def test_sharding_preserves_edge_case_rows(spark):
    corpus = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + [(None, None)] * 50)
    )
    corpus = corpus.withColumns(
        {name: F.lit("mine") for name in ("key", "tie", "run", "bytes")}
    )
    sharded = shard_documents(corpus.withColumn("slot", F.lit("old")), 24)
    assert collect_row_counts(sharded.drop("shard", "slot")) == collect_row_counts(
        corpus
    )
    assert set(shard_bytes(sharded)) <= set(range(24))
    assert shard_documents(corpus.limit(0), 24).collect() == []


def test_report_assigns_all_documents_to_balanced_shards(spark, large_dir):
    texts = collect_rows(
        plans.read_table(spark, large_dir, "documents"), "doc_id", "text"
    )
    report = collect_rows(plans.sharded_documents(spark, large_dir))
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert [row[:3] for row in report] == expected
    mean = sum(row[1] for row in report) / 24
    max_doc_bytes = max(row[1] for row in report)
    for shard in range(24):
        shard_rows = [row for row in report if row[4] == shard]
        assert sorted(row[5] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[1] for row in shard_rows) - mean) <= max(
            max_doc_bytes, mean / 100
        )
