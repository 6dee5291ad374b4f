"""Per-window row counts, collected as observed metrics during the write action."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ROWS = "rows"

# Maps each window's start date to its total row count (``ROWS``) and its row count per flag.
Counts = Mapping[date, Counter]

_EPOCH = date(1970, 1, 1)


class WindowRowCounter:
    """Counts ``marked`` rows by the date in ``window_col``, and by their boolean ``flags``.

    An ``Observation`` does not support grouping, and one counter per window would cost hundreds of
    comparisons per row. Instead, the window and flags are bit-packed into one integer key that is
    counted with ``approx_top_k``. The sketch is sized for every possible key given the number of
    ``windows``, so the counts are exact.
    """

    def __init__(
        self, marked: DataFrame, window_col: str, flags: Sequence[str], windows: int
    ) -> None:
        self._marked = marked
        self._flags = flags
        self._observation = Observation()
        self._most_keys = windows << len(flags)
        self._key = F.unix_date(window_col)
        for flag in reversed(flags):
            self._key = self._key * 2 + F.col(flag).eqNullSafe(True).cast("int")

    def observing(self) -> DataFrame:
        """Attach the observation and drop the flag columns. The first action collects the counts."""
        top_k_args = [F.lit(self._most_keys), F.lit(8 * self._most_keys)]
        counts = F.call_function("approx_top_k", self._key, *top_k_args).alias("counts")
        return self._marked.observe(self._observation, counts).drop(*self._flags)

    def observed(self, written_counts: Mapping[date, int]) -> Counts:
        """Return the observed counts if they match ``written_counts``, otherwise recount.

        Tasks retried after an executor loss report their metrics twice, and a plan with no rows
        reports none, so the observation cannot be trusted on its own.
        """
        if written_counts:
            counts = self._decoded(self._observation.get["counts"])
            if {
                window: counter[ROWS] for window, counter in counts.items()
            } == written_counts:
                return counts
        return self.counted()

    def counted(self) -> Counts:
        """Compute the counts in a separate pass over the data."""
        return self._decoded(self._marked.groupBy(self._key).count().collect())

    def _decoded(self, key_counts: Iterable[tuple[int, int]]) -> Counts:
        counts: dict[date, Counter] = defaultdict(Counter)
        for key, row_count in key_counts:
            active_flags = [
                flag for bit, flag in enumerate(self._flags) if key >> bit & 1
            ]
            window = _EPOCH + timedelta(days=key >> len(self._flags))
            counts[window].update(dict.fromkeys([ROWS, *active_flags], row_count))
        return counts
