"""Erase a driver from a lakehouse for good, as a privacy request demands.

A driver's rows do not only stand for themselves: they take places in standings, hide a namesake's result in the
same race, or replace an earlier row under the same result id. So the races that the driver entered, and the
standings of their seasons, are computed again from the feeds as if the driver had never been in them, and take
the place of the stored rows. Laps and pit stops are stored by driver, so the driver's are just deleted. Everything
else stays as it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import race_bucket
from pitwall.operators.partitions import finish_publish, partition_values, stage, remove_staged, table_exists, write_table
from pitwall.operators.tables import delete_from, in_partitions, rewrite_partitions
from pitwall.plans.lakehouse import PRESENTATION_TABLES, PROCESSED_TABLES, Lakehouse
from pitwall.plans.presentation import PresentationState, RACE_RESULTS_KEY, check_keys, race_results_state, split_by_key, standings_state
from pitwall.plans.processed import ProcessedState
from pitwall.sources.feeds import FACTS, FEEDS


@dataclass
class FeedsWithout:
    """The drops of a source without one driver's rows; of the facts, only those of the given races."""

    source: object
    driver_id: int
    races: DataFrame  # race_id

    def all_drops(self, feed: str) -> DataFrame:
        rows = self.source.all_drops(feed)
        if "driverId" in rows.columns:
            rows = rows.filter(~F.col("driverId").eqNullSafe(F.lit(self.driver_id)))
        if feed in FACTS:
            rows = rows.join(self.races.withColumnRenamed("race_id", "raceId"), "raceId", "left_semi").select(*rows.columns)
        return rows

    def file_dates(self) -> list[str]:
        return self.source.file_dates()


def _entered_races(source, driver_id: int) -> DataFrame:
    """Races in which any drop has a row of the driver."""
    rows = [source.all_drops(feed).filter(F.col("driverId") == F.lit(driver_id)).select(F.col("raceId").alias("race_id")) for feed in FACTS]
    return reduce(DataFrame.unionByName, rows).dropna().distinct()


def _replace(lake: Lakehouse, layer: str, table: str, partition: str, stored: DataFrame, fresh: DataFrame, gone: DataFrame, on: str) -> None:
    """Put ``fresh`` in place of the rows of ``stored`` whose ``on`` is in ``gone``, in the partitions that have either."""
    path = lake.path(layer, table)
    fresh, fresh_path = stage(lake.spark, fresh.select(*stored.columns), "fresh")
    touched = {v[partition] for rows in (stored.join(gone, on, "left_semi"), fresh) for v in partition_values(rows, [partition])}
    if touched:
        kept = stored.filter(in_partitions(partition, list(touched))).join(gone, on, "left_anti")
        rewrite_partitions(lake.spark, path, partition, list(touched), kept.select(*stored.columns).unionByName(fresh))
    remove_staged(lake.spark, fresh_path)


def _empty_superseded(lake: Lakehouse) -> None:
    """Leave earlier generations without rows: nothing reads them, but they would keep the driver."""
    for generation in lake.superseded_generations():
        old = Lakehouse(lake.spark, lake.root, lake.data_source, lake.clock, generation=generation)
        for layer, tables in (("processed", PROCESSED_TABLES), ("presentation", PRESENTATION_TABLES), ("rejects", PRESENTATION_TABLES)):
            for table in tables:
                if table_exists(lake.spark, old.path(layer, table)):
                    write_table(lake.spark.read.parquet(old.path(layer, table)).limit(0), old.path(layer, table))


def erase_driver(lake: Lakehouse, source, driver_id: int) -> DataFrame:
    """Erase a driver from every table of the lakehouse; one row per table with rows removed and rows left.

    Afterwards all tables are, but for their stamps, what loading the feeds without the driver's rows gives.
    Rejected rows of the driver's races and seasons are replaced too, and earlier generations emptied. A driver
    whom no table holds changes nothing. The feeds in ``source`` are read, not changed: a drop that still holds
    the driver brings them back when it is loaded again.
    """
    spark, tables = lake.spark, PROCESSED_TABLES + PRESENTATION_TABLES
    for table in tables:
        finish_publish(spark, lake.path("processed" if table in PROCESSED_TABLES else "presentation", table))
    before = {r.table_name: r.row_count for r in lake.table_counts(tables).collect()}

    drivers = lake.processed("drivers")
    if drivers.filter(F.col("driver_id") == F.lit(driver_id)).count():
        left, left_path = stage(spark, drivers.filter(~F.col("driver_id").eqNullSafe(F.lit(driver_id))), "drivers")
        write_table(left, lake.path("processed", "drivers"))
        remove_staged(spark, left_path)

    entered, entered_path = stage(spark, _entered_races(source, driver_id), "races")
    if entered.count():
        processed = ProcessedState(FeedsWithout(source, driver_id, entered), lake.data_source, clock=lake.clock)
        for feed in FACTS:
            if "driver_id" in FEEDS[feed].keys:  # no other driver's row can have stood behind one of this driver's
                delete_from(spark, lake.path("processed", feed), lake.processed_schema(feed), "race_bucket", F.col("driver_id") == F.lit(driver_id))
                continue
            fresh = processed.table(feed).withColumn("race_bucket", race_bucket(F.col("race_id")))
            _replace(lake, "processed", feed, "race_bucket", lake.processed(feed, keep_bucket=True), fresh, entered, "race_id")
        _correct_presentation(lake, source, driver_id, entered)
    remove_staged(spark, entered_path)
    _empty_superseded(lake)

    after = {r.table_name: r.row_count for r in lake.table_counts(tables).collect()}
    return spark.createDataFrame([(t, before[t] - after[t], after[t]) for t in tables], "table_name STRING, removed_rows BIGINT, row_count BIGINT")


def _correct_presentation(lake: Lakehouse, source, driver_id: int, entered: DataFrame) -> None:
    spark = lake.spark
    years = source.all_drops("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year")).distinct()
    seasons = years.join(entered, "race_id", "left_semi").select("race_year").dropna().distinct()
    races = years.join(seasons, "race_year", "left_semi").select("race_id").union(entered).distinct()
    state = PresentationState(ProcessedState(FeedsWithout(source, driver_id, races), lake.data_source, clock=lake.clock), lake.clock)

    checked, checked_path = stage(spark, check_keys(state.race_results_batches(), RACE_RESULTS_KEY), "checked")
    valid, rejected = split_by_key(checked)

    gone = entered.withColumnRenamed("race_id", "result_race_id")
    fresh = race_results_state(checked).join(gone, "result_race_id", "left_semi")
    _replace(lake, "presentation", "race_results", "race_year", lake.presentation("race_results"), fresh, gone, "result_race_id")
    for table, kind in (("driver_standings", "driver"), ("constructor_standings", "team")):
        fresh = standings_state(valid, kind).join(seasons, "race_year", "left_semi")
        _replace(lake, "presentation", table, "race_year", lake.presentation(table), fresh, seasons, "race_year")
    delete_from(spark, lake.path("presentation", "calculated_race_results"), lake.presentation("calculated_race_results", keep_bucket=True).schema,
                "race_bucket", F.col("driver_id") == F.lit(driver_id))

    lake.replace_rejects("race_results", rejected.join(gone, "result_race_id", "left_semi"), gone, "result_race_id")
    for table in ("driver_standings", "constructor_standings"):
        lake.replace_rejects(table, None, seasons, "race_year")
    remove_staged(spark, checked_path)
