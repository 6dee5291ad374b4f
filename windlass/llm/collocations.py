"""Top-k collocation mining per language, using best-first branch and bound.

A phrase's score is the minimum of ``1000 * a * n // (l * r)`` over its split points, where ``a``,
``l`` and ``r`` are the counts of the phrase and its two parts, and ``n`` is the total word count.
Since ``a <= r``, no extension of a phrase can score above ``1000 * n // l``, where ``l`` is the
count of any prefix of that phrase.

The frontier starts with the frequent bigrams. Each round (wave) selects the prefixes with the
highest upper bounds and counts their extensions in one pass over the corpus. That also determines
whether a prefix is closed, i.e. does not always occur inside the same longer phrase. The search
ends when no bound reaches the k-th best score among a language's closed phrases. A prefix whose
bound equals that score is still expanded, so ties are resolved correctly.

The frontier, counts and top-k results are DataFrames. Only size-bounded filters built from them
are broadcast to the counting tasks.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.llm.frames import broadcast_if_small, join_lookup, sanitize_text
from windlass.llm.phrase_counts import (
    count_extensions,
    count_unigrams_and_bigrams,
    build_bigram_filter,
    build_phrase_filter,
)
from windlass.session import session_settings
from windlass.storage import ScratchScope, materialize

UNKNOWN_LANGUAGE = "und"

_SCORE_SCALE = 1000
_ROUND_GROWTH_FACTOR = 4
# Top candidates may still be dropped, so each round targets this many per requested result.
_CANDIDATES_PER_RESULT = 2
_PHRASE_KEY = ["lang", "phrase"]
_SCORED_COLUMNS = [
    *_PHRASE_KEY,
    "occurrences",
    "first_part",
    "rest",
    "all_words",
    "score",
]


def mine_collocations(
    documents: DataFrame,
    *,
    top: int = 2000,
    min_count: int = 100,
    most_words: int = 5,
    first_wave: int = 250_000,
) -> DataFrame:
    """Return the ``top`` phrases for each language in ``documents`` (``text``, ``lang``).

    Texts are lowercased (A to Z only), split into segments at ``.,;:!?`` and line breaks, and
    tokenized on spaces and tabs. Candidates have 2 to ``most_words`` words and occur at least
    ``min_count`` times within segments. A candidate that always occurs inside the same longer
    candidate is dropped.

    The result has ``lang``, ``rank``, ``phrase``, ``occurrences``, the counts of the ``first_part``
    and ``rest`` at the earliest lowest-scoring split, the language's word count ``all_words``, and
    the exact ``score``. Ties are broken by descending occurrences, then by phrase in byte order.

    A null language becomes ``und``. Null and empty texts contribute no words, long texts are not
    truncated, and duplicate rows are each counted. Other columns are ignored, and empty input
    gives an empty result.

    Args:
        first_wave: Approximate number of prefixes per language to expand in the first round. Each
            later round expands four times as many. Trades the number of corpus passes against
            pruning, and does not affect the result.
    """
    if min(top, min_count, first_wave) < 1 or most_words < 2:
        raise ValueError(
            "top, min_count and first_wave must be positive, and most_words above 1"
        )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        sanitize_text(language).alias("lang"), sanitize_text().alias("text")
    )
    with ScratchScope() as scratch:
        search = PhraseSearch(texts, top, min_count, most_words, scratch)
        for round_index in itertools.count():
            if not search.expand(
                min(first_wave * _ROUND_GROWTH_FACTOR**round_index, 2**62)
            ):
                ranked = search.leaders.select(
                    "lang", F.col("rank").cast("long"), *_SCORED_COLUMNS[1:]
                )
                return materialize(ranked, "collocations")


def split_score(
    occurrences: Column, total_words: Column, left_count: Column, right_count: Column
) -> Column:
    """Score one split of a phrase, using 38-digit decimals to allow 10^17 words per language."""
    numerator = (
        occurrences.cast("decimal(19,0)")
        * total_words.cast("decimal(18,0)")
        * _SCORE_SCALE
    )
    denominator = left_count.cast("decimal(19,0)") * right_count.cast("decimal(18,0)")
    return F.call_function("div", numerator, denominator)


@dataclass
class PhraseSearch:
    """Branch-and-bound search state carried between rounds.

    Attributes:
        known: All frequent phrases counted so far, with their ``occurrences``. Includes every
            prefix and suffix of each phrase.
        frontier: Known phrases that can still be extended, with their scores and upper ``bound``.
        leaders: The ``top`` phrases per language among those confirmed to be closed, with ``rank``.
    """

    texts: DataFrame
    top: int
    min_count: int
    most_words: int
    scratch: ScratchScope

    def __post_init__(self) -> None:
        sc = self.texts.sparkSession.sparkContext
        bigram_filter = sc.broadcast(build_bigram_filter(self.texts, self.min_count))
        counts = count_unigrams_and_bigrams(self.texts, bigram_filter, self.min_count)
        self.known = self.scratch.store(counts, "frequent-words")
        bigram_filter.unpersist()
        bigrams = self.known.filter(F.size(_words()) == 2)
        self.frontier = self.scratch.store(self._scored(bigrams), "scored-phrases")
        self.leaders = self.frontier.select(
            *_SCORED_COLUMNS, F.lit(0).alias("rank")
        ).limit(0)
        if self.most_words == 2:
            self._admit(self.frontier)
            self.frontier = self.frontier.limit(0)

    def expand(self, num_prefixes: int) -> bool:
        """Expand about ``num_prefixes`` prefixes per language. Return False if none qualify."""
        frontier = self.scratch.store(self._with_next_wave(num_prefixes), "frontier")
        selected = frontier.filter("chosen").drop("chosen")
        (max_prefix_words,) = selected.agg(F.max(F.size(_words()))).first()
        if max_prefix_words is None:
            return False
        extensions = self._count_extensions(selected, max_prefix_words + 1)
        right_extensions = extensions.filter(~F.col("leftward")).select(
            *_PHRASE_KEY, "occurrences"
        )
        self.known = self.known.unionByName(right_extensions)
        scored = self.scratch.store(self._scored(right_extensions), "scored-phrases")

        extension_counts = extensions.select(
            "lang", F.col("inner").alias("phrase"), "occurrences"
        )
        closed_phrases = selected.join(
            extension_counts, [*_PHRASE_KEY, "occurrences"], "left_anti"
        )
        can_extend = F.size(_words()) < self.most_words
        self._admit(closed_phrases.unionByName(scored.filter(~can_extend)))
        deferred = frontier.filter("chosen IS NULL").drop("chosen")
        self.frontier = deferred.unionByName(scored.filter(can_extend))
        return True

    def _with_next_wave(self, num_prefixes: int) -> DataFrame:
        """Flag as ``chosen`` the best unpruned prefixes and the suffixes needed for scoring."""
        bound_window = Window.partitionBy("lang").orderBy(F.desc("bound"))
        # Bounds derive from word counts, and n words have at most sqrt(2n) distinct counts.
        bound_counts = self.frontier.groupBy("lang", "bound").count()
        cutoffs = (
            bound_counts.withColumn(
                "ahead", F.sum("count").over(bound_window) - F.col("count")
            )
            .join(self._bars(), "lang", "left")
            .filter(
                (F.col("ahead") < num_prefixes)
                & (F.col("bound") >= F.coalesce("bar", F.lit(0)))
            )
            .groupBy("lang")
            .agg(F.min("bound").alias("cutoff"))
        )
        cutoffs = broadcast_if_small(self.scratch.store(cutoffs, "cutoffs"))
        top_prefixes = self.frontier.join(cutoffs, "lang").filter("bound >= cutoff")
        suffixes = F.transform(
            F.sequence(F.lit(1), F.size(_words())), lambda size: _slice_phrase(-size)
        )
        selected = top_prefixes.select(
            "lang", F.explode(suffixes).alias("phrase")
        ).distinct()
        return self.frontier.join(
            selected.withColumn("chosen", F.lit(True)), _PHRASE_KEY, "left"
        )

    def _bars(self) -> DataFrame:
        """Return the next round's pruning threshold (``bar``) for each language that has one.

        Frontier phrases can raise the threshold before they are confirmed to be closed. This only
        defers other prefixes: those phrases' own bounds meet the threshold, so the search cannot
        end until the confirmed top-k alone determines it.
        """
        num_candidates = _CANDIDATES_PER_RESULT * self.top
        provisional = self._best_with(self.frontier, num_candidates).filter(
            F.col("rank") == num_candidates
        )
        confirmed = self.leaders.filter(F.col("rank") == self.top)
        return (
            confirmed.union(provisional)
            .groupBy("lang")
            .agg(F.max("score").alias("bar"))
        )

    def _count_extensions(self, selected: DataFrame, most_words: int) -> DataFrame:
        """Count the frequent one-word extensions of each selected phrase (``inner``)."""
        sc = self.texts.sparkSession.sparkContext
        known = self.known.filter(F.size(_words()) > 1)
        prefix_filter, frequent_filter = (
            sc.broadcast(build_phrase_filter(df)) for df in (selected, known)
        )
        size = F.size(_words()) - 1
        extensions = (
            count_extensions(
                self.texts, prefix_filter, frequent_filter, most_words, self.min_count
            )
            .withColumn(
                "inner", _slice_phrase(F.when(F.col("leftward"), -size).otherwise(size))
            )
            .join(
                selected.select(*_PHRASE_KEY).toDF("lang", "inner"),
                ["lang", "inner"],
                "left_semi",
            )
        )
        materialized = self.scratch.store(extensions, "extensions")
        for broadcast in (prefix_filter, frequent_filter):
            broadcast.unpersist()
        return materialized

    def _scored(self, phrases: DataFrame) -> DataFrame:
        """Score each phrase at its lowest-scoring split, using its prefix and suffix counts."""
        size = F.size(_words())
        parts = F.array_distinct(
            F.transform(F.sequence(1 - size, size - 1), _slice_phrase)
        )
        counts = self.known.select(*_PHRASE_KEY, "occurrences").toDF(
            "lang", "part", "count"
        )
        with_parts = join_lookup(
            phrases.withColumn("part", F.explode(parts)), counts, "lang", "part"
        )
        with_counts = with_parts.groupBy(*_PHRASE_KEY, "occurrences").agg(
            F.map_from_entries(F.collect_list(F.struct("part", "count"))).alias(
                "counts"
            )
        )

        def get_part_count(words: Column | int) -> Column:
            return F.element_at("counts", _slice_phrase(F.lit(words)))

        def evaluate_split(position: Column) -> Column:
            left_count = get_part_count(position)
            right_count = get_part_count(position - size)
            score = split_score(
                F.col("occurrences"), F.col("all_words"), left_count, right_count
            )
            fields = {
                "score": score,
                "after": position,
                "first_part": left_count,
                "rest": right_count,
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        min_split = F.array_min(
            F.transform(F.sequence(F.lit(1), size - 1), evaluate_split)
        )
        return (
            with_counts.withColumn("all_words", get_part_count(0))
            .select("*", F.inline(F.array(min_split)))
            .select(*_SCORED_COLUMNS, _score_bound(get_part_count(1)))
        )

    def _admit(self, closed_phrases: DataFrame) -> None:
        self.leaders = self._best_with(closed_phrases, self.top)

    def _best_with(self, phrases: DataFrame, limit: int) -> DataFrame:
        """Rank ``phrases`` together with ``leaders`` and return the top ``limit`` per language."""
        window = Window.partitionBy("lang").orderBy(
            F.desc("score"), F.desc("occurrences"), "phrase"
        )
        candidates = self.leaders.select(*_SCORED_COLUMNS).union(
            phrases.select(*_SCORED_COLUMNS)
        )
        ranked = candidates.withColumn("rank", F.row_number().over(window))
        # Push down the rank limit so that each task keeps only its top rows before the shuffle.
        conf = {
            "spark.sql.optimizer.windowGroupLimitThreshold": str(min(limit, 2**31 - 1))
        }
        with session_settings(self.texts.sparkSession, conf):
            return self.scratch.store(
                ranked.filter(F.col("rank") <= limit), "best-phrases"
            )


def _words() -> Column:
    return F.split("phrase", " ")


def _slice_phrase(words: Column) -> Column:
    """Take ``words`` words from the start of ``phrase``, or from the end if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def _score_bound(first_word_count: Column) -> Column:
    """Return the score's upper bound. The first word, the most frequent prefix, is tightest."""
    return split_score(F.lit(1), F.col("all_words"), first_word_count, F.lit(1)).alias(
        "bound"
    )
