"""An erased driver leaves the lakehouse as if the feeds had never held them."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from pitwall.jobs.common import landed
from pitwall.plans.erasure import FeedsWithout, erase_driver
from pitwall.plans.lakehouse import PRESENTATION_TABLES, PROCESSED_TABLES, Lakehouse
from tests.conftest import tables

STAMPS = ("ingestion_date", "created_date", "updated_date")


class Without(FeedsWithout):
    """The source as it would be without the driver, drop by drop."""

    def all_drops(self, feed):
        rows = self.source.all_drops(feed)
        return rows.filter(F.col("driverId") != self.driver_id) if "driverId" in rows.columns else rows

    def read_drop(self, feed, file_date):
        return self.all_drops(feed).filter(F.col("file_date") == file_date).drop("file_date")


def _content(lake):
    out = {}
    for table in PROCESSED_TABLES + PRESENTATION_TABLES:
        rows = lake.processed(table) if table in PROCESSED_TABLES else lake.presentation(table)
        out[table] = sorted(map(tuple, rows.drop(*STAMPS).collect()), key=repr)
    return out


def _files_with(root, driver_id):
    found = []
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            if name.endswith(".parquet"):
                columns = [c[0] for c in duckdb.sql(f"DESCRIBE SELECT * FROM read_parquet('{path}', hive_partitioning = false)").fetchall()]
                if "driver_id" in columns and duckdb.sql(f"SELECT count(*) FROM '{path}' WHERE driver_id = {driver_id}").fetchall()[0][0]:
                    found.append(path)
    return found


def _last_load(lake):
    return max(lake.processed(feed).agg(F.max("ingestion_date")).first()[0] for feed in ("lap_times", "pit_stops"))


def test_tables_equal_a_rebuild_without_the_driver(spark, data_root):
    source = landed(spark, tables(data_root, "sf0.001"))
    names = source.all_drops("drivers").select("driverId", F.col("name.surname").alias("s"), F.col("name.forename").alias("f")).distinct()
    # A namesake who raced: erasing them frees the place of the other.
    raced = source.all_drops("results").groupBy("driverId").count()
    namesakes = names.join(names.groupBy("s", "f").agg(F.count_distinct("driverId").alias("n")).filter("n > 1"), ["s", "f"])
    chosen = namesakes.join(raced, "driverId").orderBy(F.desc("count"), "driverId").first()
    driver_id = chosen.driverId if chosen else raced.orderBy(F.desc("count"), "driverId").first().driverId

    root = tempfile.mkdtemp(prefix="lake-")
    lake = Lakehouse(spark, root)
    lake.process_drop(source, source.file_dates()[0])  # replaced by the rebuild, and still on disk
    lake.rebuild_layers(source)
    assert _files_with(root, driver_id)
    loaded = _last_load(lake)
    report = {r.table_name: r for r in erase_driver(lake, source, driver_id).collect()}
    assert _last_load(lake) <= loaded  # the others' laps and stops stay as they are, and aren't computed from the feeds again
    expected = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"))
    expected.rebuild_layers(Without(source, driver_id, None))
    erased = _content(lake)
    for table, rows in _content(expected).items():
        assert erased[table] == rows, table
        assert report[table].row_count == len(rows)
    assert report["drivers"].removed_rows == 1 and report["results"].removed_rows > 0
    assert _files_with(root, driver_id) == []
    again = erase_driver(lake, source, driver_id)
    assert {r.removed_rows for r in again.collect()} == {0}
    assert _content(lake) == erased


def test_an_unknown_driver_changes_nothing(spark, data_root):
    source = landed(spark, tables(data_root, "sf0.001"))
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"))
    lake.process_drop(source, source.file_dates()[0])
    before = _content(lake)
    assert {r.removed_rows for r in erase_driver(lake, source, -1).collect()} == {0}
    assert _content(lake) == before
