"""Row-level changes applied to a stored, partitioned Parquet table.

Each change finds the partitions it affects, rewrites only those from the
staged result, and removes partitions it leaves empty. The partition
values are the only data brought to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import merge
from pitwall.operators.partitions import (
    finish_publish, partition_values, publish_partitions, read_table, small_reads, stage, table_exists, write_table, remove_staged,
)


def in_partitions(column: str, values: list) -> Column:
    """Whether a row lies in one of the partitions, the NULL partition included."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def rewrite_partitions(spark: SparkSession, path: str, partition_col: str, touched: list, new_content: DataFrame) -> None:
    """Let the ``touched`` partitions hold exactly ``new_content``, which may read the table; those left empty go."""
    with small_reads(spark):
        staged, staged_path = stage(spark, new_content, "rewrite", [partition_col], cluster=False)
    remaining = {v[partition_col] for v in partition_values(staged, [partition_col])}
    emptied = [{partition_col: v} for v in touched if v not in remaining]
    publish_partitions(spark, staged, path, [partition_col], emptied, staged_path=staged_path)


def upsert_into(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                partition_col: str, schema: T.StructType | str | None = None) -> None:
    """Upsert ``batch`` into the table at ``path``; the first call creates the table.

    Only partitions holding batch rows, or target rows the batch matches,
    are read and rewritten. Several batch rows matching one target row
    fail the job before anything is published.
    """
    schema = schema or batch.schema
    finish_publish(spark, path)
    if not table_exists(spark, path):
        write_table(batch, path, partition_col)
        return
    batch, batch_path = stage(spark, batch, "batch")
    touched = {v[partition_col] for v in partition_values(batch, [partition_col])}
    target_all = read_table(spark, path, schema)
    if partition_col not in keys:
        matched = target_all.select(*keys, partition_col).join(batch.select(*keys), list(keys), "left_semi")
        touched |= {v[partition_col] for v in partition_values(matched, [partition_col])}
    if touched:
        target = target_all.filter(in_partitions(partition_col, list(touched)))
        rewrite_partitions(spark, path, partition_col, list(touched),
                 merge.upsert(target, batch.select(*target.columns), keys))
    remove_staged(spark, batch_path)


def update_table(spark: SparkSession, path: str, schema, partition_col: str,
                 assignments: Mapping[str, Column | str], predicate: Column | str) -> None:
    """``UPDATE`` of a stored table: rewrite only partitions with rows where the predicate holds."""
    finish_publish(spark, path)
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    table = read_table(spark, path, schema)
    touched = [v[partition_col] for v in partition_values(table.filter(cond), [partition_col])]
    if touched:
        part = table.filter(in_partitions(partition_col, touched))
        rewrite_partitions(spark, path, partition_col, touched, merge.update_where(part, assignments, cond))


def delete_from(spark: SparkSession, path: str, schema, partition_col: str,
                predicate: Column | str) -> None:
    """``DELETE`` from a stored table; partitions left without rows disappear."""
    finish_publish(spark, path)
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    table = read_table(spark, path, schema)
    touched = [v[partition_col] for v in partition_values(table.filter(cond), [partition_col])]
    if touched:
        part = table.filter(in_partitions(partition_col, touched))
        rewrite_partitions(spark, path, partition_col, touched, merge.delete_where(part, cond))
