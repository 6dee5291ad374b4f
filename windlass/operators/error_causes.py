"""Cluster failure messages by cause, across wordings and languages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import union_all
from windlass.functions.error_text import (
    extract_cause_terms,
    error_pattern,
    extract_word_terms,
)
from windlass.operators.skew import lookup_join
from windlass.operators.transitions import DONE_CALL, FAILED_CALL, KEY, is_done
from windlass.storage import materialize

# A known cause term is more informative than any other single word in a message.
_CAUSE_WEIGHT = 4.0


def failure_messages(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Return every recorded ``error``, with ``cured`` set if its window later succeeded."""
    call_type = F.col("call_type")
    call_id = F.col("call_id")
    last_done_id = F.col("done_by")
    successes = (
        calls.filter(call_type == DONE_CALL)
        .groupBy(*KEY)
        .agg(F.max(call_id).alias("done_by"))
    )
    ledger_errors = entries.select(
        *KEY, F.col("last_error").alias("error"), is_done().alias("was_done")
    )
    call_errors = calls.filter(call_type == FAILED_CALL).withColumnRenamed(
        "error_text", "error"
    )
    done_later = last_done_id.isNotNull() & (
        call_id.isNull() | (call_id < last_done_id)
    )
    errors = union_all(
        [ledger_errors, call_errors.select(*KEY, "error", call_id)]
    ).dropna(subset="error")
    is_resolved = F.col("was_done").eqNullSafe(True) | done_later
    return lookup_join(errors, successes, KEY, "left").select(
        "error", is_resolved.alias("cured")
    )


def cluster_errors(messages: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return one row per error pattern, with its ``cause`` and that cause's recovery rate.

    Patterns are represented as TF-IDF vectors of their words and known cause terms. Each term has a
    leader: the most frequent pattern that contains it. To avoid an all-pairs comparison, a pattern
    is compared only with the leaders of its own terms, and is assigned to the most frequent one
    with a cosine similarity of at least ``min_similarity``. A cause is named after its root leader.
    """
    patterns = materialize(
        messages.groupBy(error_pattern(F.col("error")).alias("pattern")).agg(
            F.count("*").alias("messages"), F.count_if("cured").alias("cured")
        ),
        "patterns",
    )
    causes = _resolve_root_leaders(_find_leaders(patterns, min_similarity))
    members = patterns.join(causes, "pattern", "left").withColumn(
        "cause", F.coalesce("leader", "pattern")
    )
    totals = members.groupBy("cause").agg(
        F.sum("messages").alias("cause_messages"),
        (F.sum("cured") / F.sum("messages")).alias("cured_share"),
    )
    return lookup_join(members, totals, ["cause"]).select(
        "cause", "pattern", "messages", "cause_messages", "cured_share"
    )


def _find_leaders(patterns: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``leader`` of each pattern that is similar to a more frequent pattern."""
    pattern = F.col("pattern")
    terms = patterns.select(
        F.struct("messages", "pattern").alias("own"),
        F.explode(
            F.concat(extract_cause_terms(pattern), extract_word_terms(pattern))
        ).alias("term"),
    )
    idf = F.log1p(F.lit(patterns.count()) / F.count("*"))
    boost = F.when(F.col("term").startswith("<"), _CAUSE_WEIGHT).otherwise(1.0)
    vocabulary = terms.groupBy("term").agg(
        (idf * boost).alias("weight"), F.max("own").alias("leader")
    )
    vectors = materialize(
        lookup_join(terms, vocabulary, ["term"])
        .groupBy("own")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias(
                "vector"
            ),
            F.collect_set("leader").alias("leaders"),
        ),
        "vectors",
    )
    leader_vectors = vectors.select(
        F.col("own").alias("leader"), F.col("vector").alias("leader_vector")
    )
    vector = F.col("vector")
    leader_vector = F.col("leader_vector")
    cosine = _dot(vector, leader_vector) / F.sqrt(
        _dot(vector, vector) * _dot(leader_vector, leader_vector)
    )
    candidate_pairs = vectors.withColumn("leader", F.explode("leaders")).filter(
        "leader > own"
    )
    return (
        lookup_join(candidate_pairs, leader_vectors, ["leader"])
        .filter(cosine >= min_similarity)
        .groupBy(F.col("own.pattern").alias("pattern"))
        .agg(F.max("leader")["pattern"].alias("leader"))
    )


def _dot(left: Column, right: Column) -> Column:
    def add_product(acc: Column, entry: Column) -> Column:
        right_value = F.coalesce(F.try_element_at(right, entry["key"]), F.lit(0.0))
        return acc + entry["value"] * right_value

    return F.aggregate(F.map_entries(left), F.lit(0.0), add_product)


def _resolve_root_leaders(leaders: DataFrame) -> DataFrame:
    """Resolve each leader to its root by pointer jumping; each pass halves the chain length."""
    while True:
        leaders = materialize(leaders, "leaders")
        next_leaders = leaders.select(
            F.col("pattern").alias("leader"), F.col("leader").alias("next")
        )
        if lookup_join(leaders, next_leaders, ["leader"], "left_semi").isEmpty():
            return leaders
        leaders = lookup_join(leaders, next_leaders, ["leader"], "left").select(
            "pattern", F.coalesce("next", "leader").alias("leader")
        )
