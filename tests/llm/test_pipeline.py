"""End-to-end pipeline tests on a small corpus with one case per stage. The secret is synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import frame, get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from windlass.llm import plans
from windlass.storage import materialize

BENCHMARK_ITEM = make_text(25, "item")
CLEAN = [(n, make_text(60, n), f"site{n % 3}") for n in range(200)]
TOXIC = [
    (n, f"{make_text(30, n)} grobnik splurch {make_text(30, -n)}")
    for n in range(200, 240)
]
DUPLICATES = [(300, CLEAN[0][1]), (301, CLEAN[1][1] + " postscript")]
CONTAMINATED_DOC = (302, f"{make_text(60, 302)} {BENCHMARK_ITEM}")
SECRET = (303, f"{make_text(60, 303)} token=k9Vx2mQp7Lz4Tw")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN,
        *TOXIC,
        *DUPLICATES,
        CONTAMINATED_DOC,
        SECRET,
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n >= 200)) for n in range(240)]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": frame(spark, "doc_id long, toxic int", labels),
        "benchmark": frame(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packs_only_clean_tokens(spark, folder, encode):
    chunks = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    tokens_by_doc = {}
    for chunk in chunks:
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    masked = (SECRET[0], SECRET[1].replace("k9Vx2mQp7Lz4Tw", "<SECRET>"))
    assert tokens_by_doc == {
        row[0]: [*encode(row[1]), 0] for row in [*CLEAN, masked, *make_edge_case_rows()]
    }
    sequence_lengths = Counter()
    for chunk in chunks:
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert set(sorted(sequence_lengths.values())[1:]) == {1024}


def test_stages_accept_empty_input_and_preserve_schema(spark, folder):
    docs = materialize(plans.read_table(spark, folder, "documents").limit(0), "nothing")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.collect() == [] and (
            name == "packing" or result.dtypes == docs.dtypes
        )


def test_filtering_stages_do_not_shuffle_text(spark, folder):
    docs = plans.read_table(spark, folder, "documents").filter("doc_id != 9004")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert "hashpartitioning" not in get_physical_plan(stage(spark, docs, folder))
