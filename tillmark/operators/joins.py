"""Skew-tolerant joins between a large fact table and a dimension of unknown size."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.sources.scratch import stage

log = logging.getLogger(__name__)

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 50_000

# A key outside the 10,000 most frequent has less than 1/10,000 of the rows, so it is joined
# without salting.
_HOT_KEYS = 10_000
_SALTS = 2**20
_BYTES_PER_FIELD = 16


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter by a broadcast semi-join, or return all rows if `keys_df` is too large to broadcast.

    This removes irrelevant rows ahead of a downstream shuffle without adding a shuffle itself.
    """
    if not _fits_broadcast(keys_df, BROADCAST_BYTES):
        log.info(
            "too many values of %s to broadcast; all rows are shuffled", keys_df.columns
        )
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join facts to a dimension (`left` or `inner`), handling skewed join keys.

    The dimension is broadcast if its estimated size allows. Otherwise both sides are shuffled.
    Fact rows with a hot or null key are salted on their `spread_by` column into groups of about
    `rows_per_salt`, and the matching dimension rows are replicated once per salt.
    """
    if _fits_broadcast(dim_df, broadcast_bytes):
        return fact_df.join(F.broadcast(dim_df), key, how)

    counts_df = (
        fact_df.groupBy(key)
        .count()
        .filter(f"{key} IS NOT NULL AND count > {rows_per_salt}")
    )
    hot_keys_df = stage(
        counts_df.orderBy(F.desc("count"))
        .limit(_HOT_KEYS)
        .selectExpr(
            key, f"int(least(ceil(count / {rows_per_salt}), {_SALTS})) AS salts"
        )
    )

    def with_salt(df: DataFrame, salt_template: str) -> DataFrame:
        num_salts = f"coalesce(salts, if({key} IS NULL, {_SALTS}, 1))"
        joined_df = df.join(F.broadcast(hot_keys_df), key, "left")
        return joined_df.withColumn(
            "salt", F.expr(salt_template.format(salts=num_salts))
        ).drop("salts")

    salted_fact_df = with_salt(fact_df, f"pmod(hash({spread_by}), {{salts}})")
    replicated_dim_df = with_salt(
        dim_df.dropna(subset=key), "explode(sequence(0, {salts} - 1))"
    )
    return salted_fact_df.join(replicated_dim_df, [key, "salt"], how).drop("salt")


def _fits_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated size of `df` as a hash table is at most `max_bytes`."""
    string_sizes = [
        f"coalesce(octet_length({c}), 0)" for c, dtype in df.dtypes if dtype == "string"
    ]
    row_size_sql = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *string_sizes])
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0] <= max_bytes
