"""Deterministic, exact-size splits, folds and samples, independent of row order and cluster size.

All of them order rows by a hexadecimal hash digest and split that order at given ranks. Digests are uniformly
distributed, so the digest at a rank can be found from prefix counts. The rows themselves are never sorted or
shuffled: each row's digest is simply compared with constant cutoffs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring, when

from opinionflow.operators.ordering import with_running_aggregates

DIGEST_DIGITS = 64
DIGITS_PER_PASS = 3
BUCKETS_PER_PASS = 16**DIGITS_PER_PASS
DIGEST_UPPER_BOUND = "g"
MAX_STRATA = 32


class TooManyStrataError(ValueError):
    """Raised when there are too many strata to inline their cutoffs as literals."""


@dataclass(frozen=True)
class StratumCutoffs:
    """Each stratum's row count and its cutoff digests at the requested ranks."""

    sizes: dict[Any, int]
    digests: dict[Any, list[str]]

    def passed(self, stratum: Column, digest: Column) -> Column:
        """Count the cutoffs in a row's stratum that are less than or equal to its digest."""
        count = lit(0)
        for value, cutoffs in self.digests.items():
            stratum_count = sum(
                ((digest >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
            )
            count = when(stratum.eqNullSafe(value), stratum_count).otherwise(count)
        return count


@dataclass
class _TargetRank:
    """Search state for a target rank: index `rank` among the `size` digests that start with `prefix`."""

    stratum: Any
    rank: int
    size: int
    prefix: str = ""

    def narrow(self, buckets: Sequence[tuple[str, int]]) -> None:
        for prefix, size in buckets:
            if prefix.startswith(self.prefix):
                if self.rank < size:
                    self.prefix, self.size = prefix, size
                    return
                self.rank -= size


def _count_prefixes(
    digests_df: DataFrame, prefix_length: int, most: int
) -> dict[Any, list[tuple[str, int]]]:
    counts_df = digests_df.groupBy(
        "stratum", substring("digest", 1, prefix_length).alias("prefix")
    ).count()
    table = counts_df.orderBy("stratum", "prefix").limit(most + 1).toArrow()
    buckets = defaultdict(list)
    for stratum, prefix, size in zip(*table.to_pydict().values()):
        buckets[stratum].append((prefix, size))
    if len(buckets) > MAX_STRATA:
        raise TooManyStrataError(f"more than {MAX_STRATA} strata")
    return buckets


def find_cutoffs(
    df: DataFrame,
    stratum: Column,
    digest: Column,
    ranks: Callable[[int], Iterable[int]],
) -> StratumCutoffs:
    """Find the digests at the 0-based ranks `ranks(n)` in each stratum of n rows.

    Each pass narrows the search by a factor of 4,096: two passes cover 16 million rows, three cover 68 billion.
    """
    digests_df = df.select(stratum.alias("stratum"), digest.alias("digest"))
    prefix_length = DIGITS_PER_PASS
    buckets = _count_prefixes(digests_df, prefix_length, MAX_STRATA * BUCKETS_PER_PASS)
    sizes = {
        value: sum(size for _, size in prefix_counts)
        for value, prefix_counts in buckets.items()
    }
    targets_by_stratum = {
        value: [_TargetRank(value, rank, size) for rank in ranks(size)]
        for value, size in sizes.items()
    }
    targets = [
        target
        for stratum_targets in targets_by_stratum.values()
        for target in stratum_targets
        if target.rank < target.size
    ]
    while targets:
        for target in targets:
            target.narrow(buckets[target.stratum])
        if prefix_length == DIGEST_DIGITS:
            break
        fits_in_one_pass = all(target.size <= BUCKETS_PER_PASS for target in targets)
        prefix_length = (
            DIGEST_DIGITS
            if fits_in_one_pass
            else min(prefix_length + DIGITS_PER_PASS, DIGEST_DIGITS)
        )
        prefix_filters = [
            col("stratum").eqNullSafe(t.stratum) & col("digest").startswith(t.prefix)
            for t in targets
        ]
        buckets = _count_prefixes(
            digests_df.where(reduce(or_, prefix_filters)),
            prefix_length,
            len(targets) * BUCKETS_PER_PASS,
        )
    digests = {
        value: [t.prefix or DIGEST_UPPER_BOUND for t in stratum_targets]
        for value, stratum_targets in targets_by_stratum.items()
    }
    return StratumCutoffs(sizes, digests)


def fraction_to_count(share: float, size: int) -> int:
    """Return `share * size` rounded half up, without floating-point error."""
    return math.floor(Fraction(str(share)) * size + Fraction(1, 2))


def _with_stratum_rank(df: DataFrame, stratum: str, digest: Column) -> DataFrame:
    """Add each row's 1-based `_rank` in its stratum and the stratum's `_size`, as a fallback for too many strata."""
    return with_running_aggregates(
        df, [stratum], [digest], sums={"_rank": lit(1)}, totals={"_size": lit(1)}
    )


def stratified_split(
    df: DataFrame, stratum: str, digest: Column, test_fraction: float
) -> DataFrame:
    """Add `split`: 'test' for the first `test_fraction` of each stratum, rounded to the nearest row, else 'train'."""
    try:
        cutoffs = find_cutoffs(
            df,
            col(stratum),
            digest,
            lambda size: [fraction_to_count(test_fraction, size)],
        )
    except TooManyStrataError:
        test_size = F.round(
            col("_size") * lit(str(test_fraction)).cast("decimal(13,12)")
        )
        return _with_split(
            _with_stratum_rank(df, stratum, digest), col("_rank") <= test_size
        ).drop("_rank", "_size")
    return _with_split(df, cutoffs.passed(col(stratum), digest) == 0)


def random_split(df: DataFrame, digest: Column, test_fraction: float) -> DataFrame:
    """Add `split`: 'test' for the first `test_fraction` of all rows, rounded up, else 'train'."""
    cutoffs = find_cutoffs(
        df,
        lit(0),
        digest,
        lambda size: [math.ceil(Fraction(str(test_fraction)) * size)],
    )
    return _with_split(df, cutoffs.passed(lit(0), digest) == 0)


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, stratum: str, digest: Column, folds: int
) -> DataFrame:
    """Add `fold` as floor(folds * i / n), where i is the row's 0-based digest rank in a stratum of n rows."""
    try:
        cutoffs = find_cutoffs(
            df,
            col(stratum),
            digest,
            lambda n: [-(-fold * n // folds) for fold in range(1, folds)],
        )
    except TooManyStrataError:
        fold = expr(f"{folds} * (_rank - 1) div _size").cast("int")
        return (
            _with_stratum_rank(df, stratum, digest)
            .withColumn("fold", fold)
            .drop("_rank", "_size")
        )
    return df.withColumn("fold", cutoffs.passed(col(stratum), digest))


def sample_exactly(
    df: DataFrame, size: int, digest: Column, stratum: str | None = None
) -> DataFrame:
    """Return the first `size` rows in digest order (per `stratum`, if given), or all rows if there are fewer."""
    group_key = col(stratum) if stratum else lit(0)
    try:
        return df.where(
            find_cutoffs(df, group_key, digest, lambda _: [size]).passed(
                group_key, digest
            )
            == 0
        )
    except TooManyStrataError:
        return (
            _with_stratum_rank(df, stratum, digest)
            .where(col("_rank") <= size)
            .drop("_rank", "_size")
        )
