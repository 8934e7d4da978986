"""Path-based Parquet tables: create, read with the declared schema, replace partitions.

A table is a Parquet folder, optionally laid out in Hive-style partitions.
Changed partitions are staged in a fresh folder under the work folder and then
published with a dynamic partition overwrite, which replaces only the
partitions that the staged content has. Spark removes an old partition before
it moves the new one into place, so a log beside the table names the staged
content until its publish is complete. ``finish_publish`` repeats a publish
that was stopped; every change calls it before it reads the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pitwall.session import fresh_path

#: A task that copies stored rows reads at most so many bytes. Stored laps take about 7 bytes each, and 130 when sorted.
COPIED_BYTES = "8m"

_MADE_HERE: set[str] = set()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except AnalysisException as error:
        condition = error.getCondition() or ""
        if condition.startswith("PATH_NOT_FOUND"):
            return False
        if condition.startswith("UNABLE_TO_INFER_SCHEMA"):
            return True
        raise


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table's rows under its declared schema (partition columns keep their types)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None,
                mode: str = "overwrite", cluster: bool = True) -> None:
    """Write a whole table, optionally laid out by partition columns.

    Overwriting replaces the table whatever the session's overwrite mode is.
    With ``cluster`` the rows are first gathered by the partition columns, so
    a partition gets few files; adaptive execution splits large partitions
    over several tasks.
    """
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        rows = df.hint("rebalance", *cols) if cluster else df
        rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def stage(spark: SparkSession, df: DataFrame, label: str = "stage",
          partition_by: Sequence[str] | None = None, cluster: bool = True) -> tuple[DataFrame, str]:
    """Materialise ``df`` in a fresh folder; return it read back (lineage cut) and the folder."""
    path = fresh_path(spark, label)
    write_table(df, path, partition_by, cluster=cluster)
    _MADE_HERE.add(path)
    return read_table(spark, path, df.schema), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staged folder, but only one that this process made with ``stage``."""
    if path not in _MADE_HERE:
        return
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
    _MADE_HERE.discard(path)


def _publish_log(path: str) -> str:
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_publishes/{name}"


_LOG_SCHEMA = "publish_id STRING, details STRING"  # details are NULL once the publish is complete


def _log_publish(spark: SparkSession, path: str, publish_id: str, details: str | None) -> None:
    row = spark.createDataFrame([(publish_id, details)], _LOG_SCHEMA)
    write_table(row.coalesce(1), _publish_log(path), mode="append")


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Let tasks that copy stored rows read few bytes each, as they sort the rows by partition and should do so in memory."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, COPIED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _replace_partitions(spark: SparkSession, path: str, details: dict) -> None:
    schema = T.StructType.fromJson(details["schema"])
    with small_reads(spark):
        (read_table(spark, details["staged"], schema).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*details["partition_by"]).parquet(path))
    if details["emptied"]:
        drop_partitions(spark, path, schema, details["partition_by"], details["emptied"])


def finish_publish(spark: SparkSession, path: str) -> None:
    """Complete the publish that a stopped job left half done, if there is one."""
    if not table_exists(spark, _publish_log(path)):
        return
    log = read_table(spark, _publish_log(path), _LOG_SCHEMA)
    stopped = log.groupBy("publish_id").agg(
        F.max("details").alias("details"), F.bool_or(F.col("details").isNull()).alias("done")).filter("not done")
    for row in stopped.collect():  # one at most, as each change finishes the one before
        _replace_partitions(spark, path, json.loads(row.details))
        _log_publish(spark, path, row.publish_id, None)


def publish_partitions(spark: SparkSession, content: DataFrame, path: str, partition_by: Sequence[str],
                       emptied: Iterable[dict] = (), staged_path: str | None = None) -> None:
    """Replace exactly the partitions present in ``content``, which may read the table itself.

    ``content`` is staged first unless it already is (``staged_path``).
    ``emptied`` lists partitions (as {column: value}) that the change left
    without rows; Spark overwrites each with nothing, which removes it.
    """
    if staged_path is None:
        content, staged_path = stage(spark, content, "publish", partition_by)
    details = {"staged": staged_path, "schema": content.schema.jsonValue(), "partition_by": list(partition_by),
               "emptied": list(emptied)}
    publish_id = uuid.uuid4().hex
    _log_publish(spark, path, publish_id, json.dumps(details, default=str))
    _replace_partitions(spark, path, details)
    _log_publish(spark, path, publish_id, None)
    remove_staged(spark, staged_path)


def drop_partitions(spark: SparkSession, path: str, schema: T.StructType | str,
                    partition_by: Sequence[str], specs: Iterable[dict]) -> None:
    """Remove whole partitions of a path-based table through Spark SQL.

    A temporary external table over the folder is given an empty static
    ``INSERT OVERWRITE`` per partition, which deletes that partition's files;
    dropping the external table afterwards leaves the data folder in place.
    """
    struct = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    data_cols = [f for f in struct.fields if f.name not in partition_by]
    part_cols = [struct[c] for c in partition_by]
    name = f"pitwall_drop_{uuid.uuid4().hex[:10]}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY "
              f"({', '.join('`%s`' % c for c in partition_by)}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for spec in specs:
            parts = ", ".join(f"`{c}` = :p{i}" for i, c in enumerate(partition_by))
            args = {f"p{i}": spec[c] for i, c in enumerate(partition_by)}
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({parts}) SELECT {empty_cols} WHERE FALSE",
                      args=args)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def partition_values(df: DataFrame, partition_by: Sequence[str]) -> list[dict]:
    """The distinct partition values of ``df`` (the only rows brought to the driver)."""
    return [r.asDict() for r in df.select(*partition_by).distinct().collect()]


def overwrite_partitions(spark: SparkSession, batch: DataFrame, path: str, partition_col: str) -> None:
    """Replace every partition the batch has rows for; create the table on first use.

    Other partitions keep their files untouched.
    """
    finish_publish(spark, path)
    if not table_exists(spark, path):
        write_table(batch, path, partition_col)
        return
    publish_partitions(spark, batch, path, [partition_col])


def overwrite_small_partitions(spark: SparkSession, batch: DataFrame, path: str, partition_col: str) -> None:
    """``overwrite_partitions`` for a column with very many values, which can't have a folder each.

    A write adds a folder of files and leaves all others alone. A partition's rows are those of the last
    write that has any, which ``read_overwritten`` returns. So small partitions share files, however many
    there are. A log beside the writes names the complete ones; one that was stopped is never read.
    """
    log = f"{path}/_writes"
    number = read_table(spark, log, _WRITES_SCHEMA).count() if table_exists(spark, log) else 0
    write = f"{number:09d}-{uuid.uuid4().hex[:12]}"
    write_table(batch.hint("rebalance", partition_col).sortWithinPartitions(partition_col), f"{path}/write={write}")
    write_table(spark.createDataFrame([(write,)], _WRITES_SCHEMA).coalesce(1), log, mode="append")


_WRITES_SCHEMA = "write STRING"


def read_overwritten(spark: SparkSession, path: str, schema: T.StructType | str, partition_col: str) -> DataFrame:
    """The rows of a table kept by ``overwrite_small_partitions``: each partition as its last write left it."""
    writes = sorted(r.write for r in read_table(spark, f"{path}/_writes", _WRITES_SCHEMA).collect())
    declared = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    stored = T.StructType([*declared.fields, T.StructField("write", T.StringType())])
    rows = read_table(spark, path, stored).filter(F.col("write").isin(writes))
    later = (rows.filter(F.col("write") > F.lit(writes[0])).groupBy(F.col(partition_col).alias("replaced"))
             .agg(F.max("write").alias("last_write")))
    superseded = F.col(partition_col).eqNullSafe(F.col("replaced")) & (F.col("write") < F.col("last_write"))
    return rows.join(later, superseded, "left_anti").select(*declared.names)


def partition_inventory(df: DataFrame, partition_col: str) -> DataFrame:
    """Partition values (as text, NULL for the NULL partition) with their row counts."""
    return (df.groupBy(F.col(partition_col).cast("string").alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("rows")))
