"""Share data passes between multiple fits on overlapping training sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count_if, lit


@dataclass(frozen=True)
class FitPlan:
    """A single fit on all rows or, if `folds` is set, one fit per fold with that fold held out.

    Aggregations keep one count per fit, so cross-validation needs no more data scans than a single fit.
    """

    folds: int | None = None

    @property
    def numbers(self) -> range:
        return range(self.folds or 1)

    def fold(self) -> Column:
        """Return the `fold` column: the index of the fit that holds out each row, or -1 without folds."""
        return col("fold") if self.folds else lit(-1).alias("fold")

    def counts(self, condition: Column | bool = True) -> Column:
        """Return an aggregate expression that counts each fit's training rows matching `condition`."""
        return array(
            *[
                count_if((col("fold") != fit_idx) & condition)
                for fit_idx in self.numbers
            ]
        )
