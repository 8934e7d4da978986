"""Reading delivered feed files, raw SQL tables over them, and catalog registration.

Deliveries come as CSV with a header (circuits, races), a folder of
headerless CSV parts (lap times), JSON lines (constructors, drivers,
results) and multi-line JSON documents (pit stops, a folder of qualifying
files). Reads always apply the feed's declared schema; the default
``PERMISSIVE`` mode turns a field that does not parse into NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import fresh_path
from pitwall.sources.feeds import FEEDS, FeedSpec, ddl_struct

# Reader options per delivery format.
DELIVERY_OPTIONS = {
    "csv": ("csv", {"header": "true"}),
    "csv_folder": ("csv", {"header": "false"}),
    "json": ("json", {}),
    "json_multiline": ("json", {"multiLine": "true"}),
    "json_folder": ("json", {"multiLine": "true"}),
}


def read_delivery(spark: SparkSession, spec: FeedSpec, path: str) -> DataFrame:
    """One delivered feed file or folder, read with the feed's declared schema."""
    fmt, options = DELIVERY_OPTIONS[spec.delivery]
    return spark.read.format(fmt).schema(spec.schema).options(**options).load(path)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """A CSV read with no schema or options: text columns ``_c0…``, the header kept as data."""
    return spark.read.csv(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines read with the schema inferred from the data (fields sorted by name)."""
    return spark.read.json(path)


def declare_raw_tables(spark: SparkSession, root: str, file_date: str, database: str) -> dict[str, str]:
    """Declare one SQL table per feed over the drop's delivered files; returns feed -> table name.

    The database is placed under the work folder; the tables only point at the files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{fresh_path(spark, 'catalog')}'")
    names = {}
    for feed, spec in FEEDS.items():
        fmt, options = DELIVERY_OPTIONS[spec.delivery]
        name = f"{database}.raw_{feed}"
        opts = {**options, "path": f"{root.rstrip('/')}/{file_date}/{spec.file_name}"}
        opt_text = ", ".join(f"{k} '{v}'" for k, v in opts.items())
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({spec.schema}) USING {fmt} OPTIONS ({opt_text})")
        names[feed] = name
    return names


def raw_table_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows read through each raw table, and rows whose first column is NULL."""
    out = None
    for feed, name in tables.items():
        first = FEEDS[feed].columns[0]
        part = spark.table(name).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(first).isNull()).cast("bigint").alias("null_ids")
        ).select(F.lit(feed).alias("feed"), "rows", "null_ids")
        out = part if out is None else out.unionByName(part)
    return out


def register_tables(spark: SparkSession, rows: DataFrame, where: str = "alt > 1000",
                    database: str | None = None, location: str | None = None) -> DataFrame:
    """Store ``rows`` as managed, external, over-existing-files and query tables; count each back.

    The managed tables live in a database placed under the work folder. The
    external table is dropped at the end to show its files remain, and is
    counted again through the table registered over the same files.
    """
    database = database or f"pitwall_{uuid.uuid4().hex[:10]}"
    location = location or fresh_path(spark, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}'")
    external_path = f"{location}/external_circuits"
    rows.write.mode("overwrite").saveAsTable(f"{database}.managed_circuits")
    rows.write.mode("overwrite").option("path", external_path).saveAsTable(f"{database}.external_circuits")
    counts = {"managed": spark.table(f"{database}.managed_circuits").count(),
              "external": spark.table(f"{database}.external_circuits").count()}
    spark.catalog.createTable(f"{database}.located_circuits", path=external_path, source="parquet")
    spark.sql(f"CREATE TABLE {database}.query_circuits USING parquet AS "
              f"SELECT * FROM {database}.managed_circuits WHERE {where}")
    spark.sql(f"DROP TABLE {database}.external_circuits")
    counts["location"] = spark.table(f"{database}.located_circuits").count()
    counts["query"] = spark.table(f"{database}.query_circuits").count()
    return spark.createDataFrame(sorted(counts.items()), "kind STRING, rows BIGINT")


def insert_select(spark: SparkSession, table: str, columns: str, rows: DataFrame, where: str | None = None,
                  append_id: str | None = None) -> DataFrame:
    """Create the typed table if it is missing, append all rows or those of the condition ``where``, and return it.

    Nothing is replaced or de-duplicated: a second insert of the same rows adds them again. Each insert is a
    partition of its own, named by ``append_id`` (a new name by default). A job that was stopped can so run again
    with the same id: its rows take the place of those that it had already written.

    ``table`` is a catalog name (its database decides where the files live) and ``columns`` its DDL column list.
    """
    schema = ddl_struct(columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, append_id STRING) USING parquet PARTITIONED BY (append_id)")
    chosen = (rows.filter(where) if where else rows).select(*[F.col(f.name).cast(f.dataType) for f in schema])
    # Overwriting a named partition replaces that partition only, also when no row is chosen.
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (append_id = :append_id) SELECT * FROM {{chosen}}",
              args={"append_id": append_id or uuid.uuid4().hex}, chosen=chosen)
    return spark.table(table).drop("append_id")
