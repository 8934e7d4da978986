"""Keep one row per key, and report keys that repeat.

Both "lowest id per key" and "latest drop per key" are aggregations with
``min_by`` / ``max_by``, so Spark combines map-side before the shuffle: a
key holding a third of all rows is reduced in every task instead of being
sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pick(df: DataFrame, keys: Sequence[str], order: Column | str, pick, columns: Sequence[str] | None) -> DataFrame:
    """Numbers and dates are picked one by one, which Spark aggregates by hash; rows with texts as a whole."""
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct().select(*columns)
    if all(isinstance(df.schema[c].dataType, (T.NumericType, T.DatetimeType, T.BooleanType)) for c in rest):
        return df.groupBy(*keys).agg(*[pick(c, order).alias(c) for c in rest]).select(*columns)
    rows = df.groupBy(*keys).agg(pick(F.struct(*rest), order).alias("_row"))
    return rows.select(*[F.col(c if c in keys else f"_row.{c}") for c in columns])


def lowest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (ties only among copies)."""
    return _pick(df, keys, order, F.min_by, None)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str = "file_date",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the largest ``order`` (by default the latest drop), in ``columns`` or all."""
    return _pick(df, keys, order, F.max_by, columns)


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Collapse identical repeats; with ``keys``, rows equal on them are known copies."""
    return df.dropDuplicates(list(keys)) if keys else df.distinct()
