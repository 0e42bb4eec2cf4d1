"""Join helpers for skewed keys and very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frequent import find_frequent_values
from tillstream.session import fits_broadcast, shuffle_partitions
from tillstream.workspace import MeasuredFrame, materialize

_SALT_COLUMN = "_salt"

# Keys below this share of the rows are never treated as hot, which bounds the list of hot keys.
_MIN_HOT_KEY_SHARE = 1 / 2000

# Size of a row containing a single 64-bit hash.
_HASH_ROW_BYTES = 16


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, optionally null-safe, keeping one copy of the join keys."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with one row per key.

    A small lookup table is broadcast. Otherwise a sketch detects hot keys; their rows are salted
    across all shuffle partitions and their lookup rows are replicated once per salt. Spark's own
    skew join optimization is not enough, as it is skipped when an aggregate on the same key follows.

    ``df`` is computed only once. The sketch reads ``keys_from``, materialized data with roughly the
    same key distribution as ``df``. If it is omitted, ``df`` is materialized first.
    """
    if lookup.small:
        return equi_join(df, lookup.for_join(), keys, how, nulls_match)

    if keys_from is None:
        df = keys_from = materialize(df).frame
    num_partitions = shuffle_partitions(df.sparkSession)
    key_hash = _key_hash(df, keys)
    hot_hashes = _find_hot_key_hashes(
        keys_from, key_hash, share=max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    )
    if not hot_hashes:
        return equi_join(df, lookup.frame, keys, how, nulls_match)

    # Derive the salt from the input partition id so that it is stable across task retries.
    is_hot = key_hash.isin(hot_hashes)
    salted_df = df.withColumn(
        _SALT_COLUMN,
        F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0),
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    replicated_df = lookup.frame.withColumn(_SALT_COLUMN, F.explode(salts))
    return equi_join(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], how, nulls_match
    ).drop(_SALT_COLUMN)


def prefilter_by_keys(
    df: DataFrame, key_source: MeasuredFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large ``df`` before an exact join, keeping at least the rows whose ``keys`` are in ``key_source``.

    If the key hashes are small enough to broadcast, a semi join filters ``df`` without a shuffle, so
    only the matching rows are shuffled later. Otherwise ``df`` is returned unchanged.
    """
    if not fits_broadcast(df.sparkSession, key_source.rows * _HASH_ROW_BYTES):
        return df
    key_hash = _key_hash(df, keys)
    source_hashes = F.broadcast(key_source.frame.select(key_hash.alias("_wanted")))
    return df.join(source_hashes, key_hash == F.col("_wanted"), "left_semi")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``df``, so both sides of a join hash identically."""
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _find_hot_key_hashes(df: DataFrame, key_hash: Column, share: float) -> list[int]:
    """Collect hashes of keys with an estimated frequency of at least ``share`` (at most 1.5 / ``share`` values)."""
    hashes = df.select(key_hash.alias("key_hash"))
    return [
        row.key_hash
        for row in find_frequent_values(
            hashes, "key_hash", share, error=share / 3
        ).collect()
    ]
