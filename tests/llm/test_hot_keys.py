"""Tests that a hot key's rows are not shuffled to a single task, even without broadcast joins."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, frame, collect_rows
from tests.event_log import record_event_log
from windlass.llm import plans
from windlass.llm.components import connected_components
from windlass.llm.frames import join_lookup
from windlass.llm.minhash import MinHash
from windlass.llm.near_duplicates import near_duplicate_groups
from windlass.llm.secret_scans import scan_secrets
from windlass.llm.surrogates import replace_personal_data
from windlass.llm.web_archives import read_records, resolve_revisits, write_packages
from windlass.session import session_settings
from windlass.storage import ScratchScope, materialize

ROWS = 12_000
HOT_ROWS = 9_000


@pytest.fixture
def spread_out(spark, no_broadcasts, tmp_path_factory) -> Callable:
    """Return a runner that materializes a result and asserts no task gets ROWS / 2 shuffle rows."""

    def run(operator: Callable[[], DataFrame]) -> DataFrame:
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        log_dir = tmp_path_factory.mktemp("events")
        with session_settings(spark, no_coalesce_conf), record_event_log(
            spark, log_dir
        ) as log:
            result = materialize(operator(), "result")
        assert log.most_rows_shuffled_to_a_task() < ROWS / 2
        return result

    return run


def skewed_key() -> Column:
    return F.md5(
        F.when(F.col("id") < HOT_ROWS, 0).otherwise(F.col("id")).cast("string")
    )


def corpus(spark, text: Column) -> DataFrame:
    source = (F.col("id") % 50).cast("string").alias("source")
    columns = [
        F.col("id").alias("doc_id"),
        text.alias("text"),
        source,
        F.lit("en").alias("lang"),
    ]
    return materialize(spark.range(ROWS).select(*columns), "corpus")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_plain_join(spark, no_broadcasts, how):
    keys = [*[None] * 50, *[7] * 900, *range(3000)]
    df = frame(spark, "key long, place long", [(key, i) for i, key in enumerate(keys)])
    lookup_rows = [(None, 0), *[(key, -key) for key in range(1, 4000, 2)]]
    lookup = frame(spark, "key long, count long", lookup_rows)
    assert collect_row_counts(
        join_lookup(df, lookup, "key", how=how)
    ) == collect_row_counts(df.join(lookup, "key", how))
    assert join_lookup(df.limit(0), lookup, "key", how=how).isEmpty()


def test_secret_scan_avoids_skew_on_a_common_secret(spark, spread_out):
    # The passwords are synthetic test data.
    documents = corpus(spark, F.concat(F.lit("password = Zq"), F.upper(skewed_key())))
    findings = spread_out(lambda: scan_secrets(documents, plans.source_ownership()))
    assert findings.filter("findings[0].verdict = 'example'").count() == HOT_ROWS


def test_pseudonymization_avoids_skew_on_a_common_email(spark, spread_out):
    # The email addresses are synthetic test data.
    documents = corpus(spark, F.format_string("Write to m%s@mail.test", skewed_key()))
    replaced = spread_out(lambda: replace_personal_data(documents, "key"))
    assert replaced.select("text").distinct().count() == ROWS - HOT_ROWS + 1
    assert replaced.join(documents, "text", "left_semi").isEmpty()


def test_web_archive_revisits_avoid_skew_on_a_common_payload(
    spark, spread_out, tmp_path
):
    pages = corpus(spark, F.repeat(skewed_key(), 4)).toDF(
        "page_id", "html", "url", "lang"
    )
    package_dir = str(tmp_path / "packages")
    spread_out(lambda: write_packages(pages, package_dir))
    # Reads are partitioned by byte range regardless of row count, and each package here is one range.
    raw_records = materialize(read_records(spark, package_dir), "records")
    records = spread_out(lambda: resolve_revisits(raw_records))
    assert records.filter("refers_to = 0 AND error IS NULL").count() == HOT_ROWS - 1


def test_connected_components_avoids_skew_on_a_high_degree_node(spark, spread_out):
    parent = F.when(F.col("id") == 1, 0).otherwise(1).cast("long").alias("parent")
    edges = materialize(
        spark.range(1, ROWS).select(F.col("id").alias("node"), parent), "links"
    )
    with ScratchScope() as scratch:
        components = spread_out(lambda: connected_components(edges, scratch))
    assert collect_rows(components.groupBy("component").count()) == [(0, ROWS - 1)]


def test_deduplication_avoids_skew_on_exact_duplicates(spark, spread_out):
    text = F.when(F.col("id") < ROWS - 300, "a copy").otherwise(skewed_key())
    documents = corpus(spark, text)
    groups = spread_out(lambda: near_duplicate_groups(documents))
    assert groups.filter("kept").count() == 301


def test_deduplication_avoids_skew_on_a_hot_lsh_bucket(spark, spread_out):
    # Padding yields distinct texts with identical shingles, so one LSH band matches them all.
    padding = F.expr(
        "concat(repeat(' ', int(id % 100)), repeat('\\n', int(id div 100)))"
    )
    near_duplicate = F.concat(F.lit("six words that most texts share"), padding)
    text = F.when(F.col("id") < HOT_ROWS, near_duplicate).otherwise(skewed_key())
    documents = corpus(spark, text)
    groups = spread_out(lambda: near_duplicate_groups(documents, MinHash(bands=1)))
    assert groups.filter("component_id = 0").count() == HOT_ROWS
    assert groups.filter("kept").count() == ROWS - HOT_ROWS + 1
