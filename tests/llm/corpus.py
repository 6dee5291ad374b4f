"""Synthetic texts and small corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi ñu é".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest node row kind value score label seed start end tile queue block ids names plan spans "
    "findings kept count candidates statistics owner _________kept"
).split()


def words(count: int, seed: object) -> list[str]:
    choices = random.Random(str(seed)).choices
    return ["".join(choices(_SYLLABLES, k=3)) for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""
    full_rows = [
        (*row, *("web", "en")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return frame(
        spark,
        "doc_id long, text string, source string, lang string, n_chars long",
        full_rows,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, very long and duplicate texts, and nulls in other columns."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t"),
        (first_id + 3, make_text(60_000, "long")),
        (first_id + 4, make_text(30, "repeated")),
        (first_id + 4, make_text(30, "repeated")),
        (first_id + 5, "😀 " + make_text(30, "nulls"), None, None),
        (None, make_text(30, "no id")),
    ]
