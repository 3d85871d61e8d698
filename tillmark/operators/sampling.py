"""Deterministic, exact-size random sampling, independent of row order and partitioning.

Each row's key is hashed with the seed, and the rows with the lowest hashes are selected.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import ceil, floor, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.order_statistics import OrderStatistics

SEED = 42
SAMPLE_SIZE = 50_000
HOLDOUT_SHARE = Fraction(1, 5)


def exact_sample(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer. `key` must be a unique column."""
    row_count = df.count()
    if row_count <= size:
        return df
    # Prefilter so that only slightly more rows than needed are sorted. A margin of twelve standard
    # deviations keeps the probability of selecting too few below 1e-30.
    fraction = min(1, Fraction(ceil(size + 12 * sqrt(size) + 144), row_count))
    key_hash = F.expr(_sampling_hash_sql(key, seed))
    return (
        df.filter(key_hash <= ceil(fraction * 2**64) - 2**63 - 1)
        .orderBy(key_hash, key)
        .limit(size)
    )


def with_holdout(
    df: DataFrame,
    key: str,
    stratum: str | None = None,
    fraction: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `is_test`, true for `fraction` of the rows, rounded up.

    `stratum` names a low-cardinality integer column to stratify by. Only the cutoff hash of each
    stratum has to be computed; flagging the rows then needs no shuffle.
    """
    hash_sql, stratum = _sampling_hash_sql(key, seed), stratum or "0"
    hash_stats = OrderStatistics(
        df.selectExpr(
            f"{stratum} AS series", f"{hash_sql} AS value", f"{key} AS tiebreak"
        )
    )
    quotas = allocate_stratum_counts(
        {label: extent.size for label, extent in hash_stats.series.items()}, fraction
    )
    cutoffs = hash_stats.at(
        {label: [quota - 1] for label, quota in quotas.items() if quota}
    )
    predicates = (
        f"{stratum} = {label} AND ({hash_sql} < {cutoff.value}L "
        f"OR {hash_sql} = {cutoff.value}L AND {key} <= {cutoff.tiebreak}L)"
        for label, sort_keys in cutoffs.items()
        for cutoff in sort_keys.values()
    )
    return df.withColumn("is_test", F.expr(" OR ".join(predicates) or "false"))


def allocate_stratum_counts(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, to strata by the largest remainder method."""
    quotas = {label: floor(size * fraction) for label, size in sizes.items()}
    remaining = ceil(sum(sizes.values()) * fraction) - sum(quotas.values())
    for label in sorted(
        sizes, key=lambda label: (-(sizes[label] * fraction % 1), label)
    )[:remaining]:
        quotas[label] += 1
    return quotas


def _sampling_hash_sql(key: str, seed: int) -> str:
    return f"xxhash64({int(seed)}L, {key})"
