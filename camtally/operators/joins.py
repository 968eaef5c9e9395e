"""Joins between a large, possibly skewed table and a lookup table."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from camtally.arguments import as_list
from camtally.operators.skew import find_hot_keys
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.camtally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

STRATEGIES = ("auto", "merge", "shuffle_hash")
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_WORD_BYTES = 8
_MIN_HOT_KEY_FRACTION = 0.001
_SAMPLE_FRACTION = 0.02


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast limit.

    File sizes are unreliable here, since compressed data can expand by any factor.
    """
    row_bytes = sum(map(_value_bytes, df.schema), F.lit(_WORD_BYTES).cast("long"))
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits, otherwise a sort-merge join. Assumes no hot keys."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    no_larger_than: DataFrame | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per join key. Null keys never match.

    All strategies return the same rows:

    * ``auto`` broadcasts ``lookup_df`` if it fits and otherwise falls back to ``merge``. If given,
      ``no_larger_than`` (e.g. the lookup's source table) is measured instead as an upper bound.
    * ``merge`` and ``shuffle_hash`` shuffle both sides for a sort-merge or hash join. They detect
      hot keys in a sample of ``df`` and salt each across as many tasks as it needs. If ``df`` is
      expensive to compute, pass ``skewed_like`` (e.g. its input) to be sampled instead.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    join_keys = as_list(on)
    if strategy == "auto":
        if fits_broadcast(lookup_df if no_larger_than is None else no_larger_than):
            return df.join(F.broadcast(lookup_df), join_keys, how)
        strategy = "merge"
    salt_buckets = _salt_buckets_per_key(
        df if skewed_like is None else skewed_like, join_keys
    )
    return _salted_join(df, lookup_df, join_keys, how, strategy, salt_buckets)


def filter_by_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Keep the rows whose integer id is in the distinct ``ids``, without shuffling ``df``.

    The ids are broadcast, split into ranges if needed to stay within the limit. Each range filter
    is pushed down to the scan, so files sorted by id are read only once in total. Falls back to a
    shuffle join only if the session disables broadcasts.
    """
    ids, key = ids.select(id_col), F.col(id_col)
    max_ids_per_range = _broadcast_limit(ids) // (2 * _WORD_BYTES)
    if max_ids_per_range < 1:
        return df.join(ids, id_col, "left_semi")
    [(n_ids, min_id, max_id)] = ids.agg(F.count(key), F.min(key), F.max(key)).collect()
    if n_ids <= max_ids_per_range:
        in_range_df = df.filter(key.between(F.lit(min_id), F.lit(max_id)))
        return in_range_df.join(F.broadcast(ids), id_col, "left_semi")

    # Target half the limit per range to allow for error in the approximate quantiles.
    n_ranges = math.ceil(2 * n_ids / max_ids_per_range)
    quantiles = [step / n_ranges for step in range(1, n_ranges)]
    [(boundaries,)] = ids.agg(
        F.percentile_approx(key, quantiles, 4 * n_ranges)
    ).collect()
    matched_dfs = []
    for start, end in pairwise(sorted({min_id, *boundaries, max_id + 1})):
        in_range = key.between(start, end - 1)
        matches = df.filter(in_range).join(
            F.broadcast(ids.filter(in_range)), id_col, "left_semi"
        )
        matched_dfs.append(materialize(matches, "matches"))
    return reduce(DataFrame.union, matched_dfs)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _salt_buckets_per_key(df: DataFrame, join_keys: list[str]) -> Column:
    """Return each key's salt bucket count, sized so a bucket fills at most half a partition."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fingerprint = F.xxhash64(*join_keys)
    sample = df.select(fingerprint.alias("fingerprint")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hot_keys = find_hot_keys(
        sample, "fingerprint", max(_MIN_HOT_KEY_FRACTION, 0.5 / n_partitions)
    ).collect()
    if not hot_keys:
        return F.lit(1)
    hot_fingerprints = [row.fingerprint for row in hot_keys]
    bucket_counts = [math.ceil(2 * row.share * n_partitions) for row in hot_keys]
    buckets_by_key = F.map_from_arrays(
        F.lit(hot_fingerprints).cast("array<long>"), F.lit(bucket_counts)
    )
    return F.when(
        fingerprint.isin(hot_fingerprints), buckets_by_key[fingerprint]
    ).otherwise(1)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    strategy: str,
    salt_buckets: Column,
) -> DataFrame:
    """Join with hot keys salted, replicating the matching lookup rows to every salt bucket.

    The salt is derived from the input partition id, so it spreads even identical rows and stays
    the same when a failed task is retried.
    """
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*join_keys).distinct()
    salted_df = df.withColumn("_part", F.spark_partition_id() % salt_buckets)
    replicated_df = lookup_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_df.join(
        replicated_df.hint(strategy), [*join_keys, "_part"], how
    ).drop("_part")


def _value_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(_WORD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _WORD_BYTES
