"""Versioned tables on plain Parquet: commits, history, time travel and purges.

A versioned table keeps every committed state as one partition of its data
folder (``data/version=N``) and an append-only commit log beside it
(``_commits``: version, committed_at, operation). Purges erase the data of
expired versions and record them in ``_purges``; the log itself keeps
every commit, so history still lists purged versions.

Each commit stores a full copy of the table, so history is meant for
tables of bounded size (reference and dimension tables), not for facts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.merge import row_changes
from pitwall.operators.partitions import drop_partitions, read_table, table_exists

_LOG_SCHEMA = "version BIGINT, committed_at TIMESTAMP, operation STRING"
_PURGE_SCHEMA = "version BIGINT, purged_at TIMESTAMP"


class VersionError(ValueError):
    """A version that never existed, was purged, or a time before the first version."""


class VersionedTable:
    """A table whose every committed state stays readable until purged."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema

    # --- layout -----------------------------------------------------------------------
    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def purge_path(self) -> str:
        return f"{self.root}/_purges"

    def _data_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("version", T.LongType())])

    @staticmethod
    def is_versioned(spark: SparkSession, root: str) -> bool:
        return table_exists(spark, f"{root.rstrip('/')}/_commits")

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema, rows: DataFrame | None = None,
               operation: str = "CREATE") -> "VersionedTable":
        """A new table whose version 0 holds ``rows`` (empty by default)."""
        table = cls(spark, root, schema)
        if cls.is_versioned(spark, root):
            raise VersionError(f"{root} is already a versioned table")
        table._write_version(0, rows if rows is not None else spark.createDataFrame([], table.schema),
                             operation)
        return table

    # --- commits ----------------------------------------------------------------------
    def log(self) -> DataFrame:
        return read_table(self.spark, self.log_path, _LOG_SCHEMA)

    def purged(self) -> DataFrame:
        if not table_exists(self.spark, self.purge_path):
            return self.spark.createDataFrame([], _PURGE_SCHEMA)
        return read_table(self.spark, self.purge_path, _PURGE_SCHEMA)

    def current_version(self) -> int:
        return self.log().agg(F.max("version").alias("v")).first().v

    def _write_version(self, version: int, rows: DataFrame, operation: str) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        data = rows.select(*cols).withColumn("version", F.lit(version).cast("bigint"))
        if not table_exists(self.spark, self.data_path):
            self.spark.createDataFrame([], self._data_schema()).write.partitionBy("version").parquet(
                self.data_path)
        (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(self.data_path))
        entry = self.spark.createDataFrame([(version, operation)], "version BIGINT, operation STRING")
        entry = entry.select("version", F.current_timestamp().alias("committed_at"), "operation")
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def commit(self, rows: DataFrame, operation: str) -> int:
        """Store ``rows`` as the next version; returns its number."""
        version = self.current_version() + 1
        staged = rows.checkpoint(eager=True)
        self._write_version(version, staged, operation)
        return version

    # --- reads ------------------------------------------------------------------------
    def _check_readable(self, version: int) -> None:
        known = self.log().filter(F.col("version") == F.lit(version)).count()
        if not known:
            raise VersionError(f"version {version} does not exist")
        if self.purged().filter(F.col("version") == F.lit(version)).count():
            raise VersionError(f"version {version} was purged")

    def version(self, version: int) -> DataFrame:
        """The rows as committed at ``version`` (partition-pruned read)."""
        self._check_readable(version)
        data = read_table(self.spark, self.data_path, self._data_schema())
        return data.filter(F.col("version") == F.lit(version)).drop("version")

    def current(self) -> DataFrame:
        return self.version(self.current_version())

    def as_of(self, moment: _dt.datetime | str) -> DataFrame:
        """The rows of the latest version committed at or before ``moment``."""
        row = (self.log().filter(F.col("committed_at") <= F.lit(moment).cast("timestamp"))
               .agg(F.max("version").alias("v")).first())
        if row.v is None:
            raise VersionError(f"no version was committed at or before {moment}")
        return self.version(row.v)

    def changes(self, older: int, newer: int, keys: Sequence[str]) -> DataFrame:
        """The row-level changes that lead from one version to another, which may be an earlier one."""
        return row_changes(self.version(older), self.version(newer), keys)

    def history(self) -> DataFrame:
        """Every recorded version: commit time, operation, and row count while readable."""
        data = read_table(self.spark, self.data_path, self._data_schema())
        counts = data.groupBy("version").agg(F.count(F.lit(1)).alias("n"))
        purged = self.purged().select("version", F.lit(True).alias("_purged"))
        return (self.log().join(counts, "version", "left").join(purged, "version", "left")
                .select("version", "committed_at", "operation",
                        F.when(F.col("_purged").isNull(), F.coalesce("n", F.lit(0)))
                        .cast("bigint").alias("rows")))

    def readable(self) -> DataFrame:
        """Each recorded version and whether reading it still returns its rows."""
        purged = self.purged().select("version", F.lit(True).alias("_purged"))
        return self.log().join(purged, "version", "left").select(
            "version", F.col("_purged").isNull().alias("readable"))

    # --- retention --------------------------------------------------------------------
    def purge(self, retain_hours: float = 168.0, now: _dt.datetime | None = None) -> list[int]:
        """Erase versions whose successor was committed more than ``retain_hours`` ago.

        The current version always stays. Returns the erased version numbers.
        """
        from pyspark.sql import Window
        now = now or _dt.datetime.now(_dt.timezone.utc)
        cutoff = now - _dt.timedelta(hours=retain_hours)
        nxt = F.lead("committed_at").over(Window.orderBy("version"))
        log = self.log().withColumn("successor_at", nxt)
        already = self.purged().select("version")
        expired = (log.filter(F.col("successor_at").isNotNull()
                              & (F.col("successor_at") <= F.lit(cutoff).cast("timestamp")))
                   .join(already, "version", "left_anti").select("version"))
        versions = sorted(r.version for r in expired.collect())
        if versions:
            drop_partitions(self.spark, self.data_path, self._data_schema(), ["version"],
                            [{"version": v} for v in versions])
            marks = self.spark.createDataFrame([(v,) for v in versions], "version BIGINT")
            marks.select("version", F.current_timestamp().alias("purged_at")).coalesce(1).write.mode(
                "append").parquet(self.purge_path)
        return versions


def adopt_parquet(spark: SparkSession, path: str, root: str | None = None) -> VersionedTable:
    """Make a plain Parquet table versioned, its rows becoming version 0.

    The rows are copied to ``root`` (default: ``<path>_versioned``). A path
    that is already a versioned table is returned unchanged, adding no version.
    """
    if VersionedTable.is_versioned(spark, path):
        probe = read_table(spark, f"{path.rstrip('/')}/data", spark.read.parquet(f"{path}/data").schema)
        schema = T.StructType([f for f in probe.schema.fields if f.name != "version"])
        return VersionedTable(spark, path, schema)
    root = root or path.rstrip("/") + "_versioned"
    if VersionedTable.is_versioned(spark, root):
        existing = spark.read.parquet(f"{root}/data")
        schema = T.StructType([f for f in existing.schema.fields if f.name != "version"])
        return VersionedTable(spark, root, schema)
    rows = spark.read.parquet(path)
    return VersionedTable.create(spark, root, rows.schema, rows, operation="CONVERT")
