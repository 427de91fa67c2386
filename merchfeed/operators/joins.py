"""Skew-aware joins for tables where one key holds a large share of the rows.

A single workbook, a placeholder choice such as `TBD`, or a repeatedly saved cell can make up a
third of a table. A plain shuffle join would send all of those rows to one task.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.operators.sizing import (
    can_broadcast,
    is_small,
    is_small_in_memory,
    may_fan_out,
    get_shuffle_partitions,
)
from merchfeed.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Count keys by hash bucket to bound both the aggregation and the result collected to the driver.
KEY_BUCKETS = 16_384
# Each salt covers a fraction of a partition, so a few can safely hash to the same partition.
SALTS_PER_PARTITION = 4


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_size_aware(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join without salting, using a shuffle unless one side passes `can_broadcast`.

    Spark's own estimate is the compressed file size after column pruning. Relying on it could
    send millions of rows through the driver and hold them in every task.
    """
    if is_small_in_memory(left) and is_small_in_memory(right):
        return left.join(right, on, how)
    if can_broadcast(right, to=left):
        right = F.broadcast(right)
    elif how == "inner" and can_broadcast(left, to=right):
        left = F.broadcast(left)
    else:
        right = right.hint("merge")
    return left.join(right, on, how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` with few rows per key.

    The lookup is broadcast if it passes `can_broadcast`. Otherwise, skewed keys are salted in
    proportion to their row counts, and only their lookup rows are replicated.
    `how` is inner, left, semi or anti. Skew is detected in one scan of the key columns of `rows`,
    or of `like`: their source table, containing all of the join keys or the most selective ones.
    Joins given the same `like` reuse that scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup, to=rows):
        return rows.join(F.broadcast(lookup), keys, how)
    if is_small(lookup):
        if is_small(rows):
            return join_size_aware(rows, lookup, keys, how)
        # Joining small tables can produce a result of any size. Materializing the lookup gives
        # its actual size, which may avoid an expensive shuffle of `rows`.
        if may_fan_out(lookup):
            return join_lookup(rows, materialize(lookup), keys, how, like)
    if how in ("semi", "anti"):
        lookup = lookup.select(*keys).distinct()
    skew_source = rows if like is None else like
    skew_keys = [key for key in keys if key in skew_source.columns]
    skewed_buckets = (
        {}
        if can_broadcast(rows, to=lookup)
        else find_skewed_buckets(skew_source, skew_keys)
    )
    if not skewed_buckets:
        return join_size_aware(rows, lookup, keys, how)
    logger.info(
        "salting %d hot buckets of %s up to %d ways",
        len(skewed_buckets),
        keys,
        max(skewed_buckets.values()),
    )
    num_salts = _salt_count(skewed_buckets, skew_keys)
    salted = rows.withColumn("_salt", F.pmod(_salt_hash(rows), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_size_aware(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def join_many(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    lookup_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left `join_lookup` that also handles skew on the lookup side.

    `lookup_like` is a cheap-to-scan table with the lookup's keys; without it, the lookup is
    assumed to have few rows per key. For keys that are skewed in the lookup, the join sides are
    swapped so that the lookup's rows are distributed across tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skip_skew_check = lookup_like is None or is_small_in_memory(lookup)
    skewed_buckets = (
        {}
        if skip_skew_check or (is_small(lookup) and is_small(rows))
        else find_skewed_buckets(lookup_like, keys)
    )
    if not skewed_buckets:
        return join_lookup(rows, lookup, keys, how, like)
    rows = materialize(rows)
    lookup = materialize(lookup)
    is_skewed = _in_buckets(skewed_buckets, keys)
    skewed_lookup = lookup.filter(is_skewed)
    skewed_matches = join_lookup(
        skewed_lookup, materialize(rows.filter(is_skewed)), keys
    )
    remaining_rows = join_lookup(
        rows, materialize(skewed_lookup.select(*keys).distinct()), keys, "anti"
    )
    return join_lookup(
        remaining_rows, lookup.filter(~is_skewed), keys, how, like=rows
    ).unionByName(skewed_matches)


def add_match_flag(
    rows: DataFrame, keys: DataFrame, flag_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether a row matches `keys` on all of its columns."""
    flagged_keys = keys.distinct().withColumn(flag_col, F.lit(True))
    joined = join_lookup(rows, flagged_keys, keys.columns, "left", like)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def filter_by_keys(df: DataFrame, key: Column, key_values: DataFrame) -> DataFrame:
    """Return the rows whose `key` appears in the single-column DataFrame `key_values`.

    `df` is not shuffled as long as the key set is small enough to broadcast.
    """
    keys = key_values.toDF("_key")
    keys = keys if can_broadcast(keys, to=df) else materialize(keys.distinct())
    return join_lookup(df.withColumn("_key", key), keys, "_key", "semi").drop("_key")


def materialize_subset(df: DataFrame, key: Column, key_values: DataFrame) -> DataFrame:
    """Materialize the result of `filter_by_keys`.

    A nightly run reads a small subset of each table many times. Materializing that subset once
    avoids repeated scans and shuffles downstream.
    """
    return materialize(filter_by_keys(df, key, key_values))


def find_skewed_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt count for each hash bucket of `keys` that exceeds the target rows per salt.

    The target is at least twice the average bucket size, so uniformly distributed keys are never
    salted and replication grows the lookup by a small factor at most. Adaptive query execution
    handles any remaining skew below the target.
    """
    counts = _bucket_counts(rows, tuple(keys))
    target_splits = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(rows), KEY_BUCKETS // 2
    )
    rows_per_salt = sum(counts.values()) / target_splits
    return {
        bucket: 2 ** ceil(log2(n / rows_per_salt))
        for bucket, n in counts.items()
        if n > rows_per_salt
    }


@lru_cache(maxsize=32)
def _bucket_counts(rows: DataFrame, keys: tuple[str, ...]) -> dict[int, int]:
    """Count rows per bucket. Cached per DataFrame object, as jobs check a table repeatedly."""
    return dict(rows.groupBy(F.expr(_bucket_expr(keys))).count().collect())


def _salt_hash(rows: DataFrame) -> Column:
    """Return a hash that varies across rows with the same key and is stable across task retries.

    Row content spreads a key held in one partition; the partition ID spreads identical rows.
    """
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.hash(F.spark_partition_id(), *hashable_cols)


def _bucket_expr(keys: Sequence[str]) -> str:
    return f"int(pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS}))"


def _in_buckets(buckets: Iterable[int], keys: Sequence[str]) -> Column:
    return F.expr(f"{_bucket_expr(keys)} IN ({', '.join(map(str, buckets))})")


def _salt_count(skewed_buckets: dict[int, int], keys: Sequence[str]) -> Column:
    """Return the salt count for a row's key. Counts are powers of two, so branches are few."""
    cases = (
        F.when(
            _in_buckets(
                (
                    bucket
                    for bucket in skewed_buckets
                    if skewed_buckets[bucket] == num_salts
                ),
                keys,
            ),
            num_salts,
        )
        for num_salts in sorted(set(skewed_buckets.values()))
    )
    return F.coalesce(*cases, F.lit(1))
