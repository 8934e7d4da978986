"""Load jobs: ingest drops into the lakehouse and refresh its presentation tables.

Each job replays the landed drops in date order into a lakehouse in a fresh
folder under the session's work folder and returns the table it maintains,
read back from storage. ``up_to`` ends the replay with the drop of that date,
and ``data_source`` is the label that loaded rows carry. ``Lakehouse`` itself is the API for an existing
lakehouse root that receives one drop at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.common import DATA_SOURCE, landed, presentation
from pitwall.jobs.reference_sql import PRESENTATION as PRESENTATION_SQL
from pitwall.operators.partitions import partition_inventory as inventory
from pitwall.plans.erasure import erase_driver as erase
from pitwall.plans.lakehouse import Lakehouse
from pitwall.plans.processed import output_columns
from pitwall.session import fresh_path
from pitwall.sources.feeds import DIMENSIONS, FACTS, LandedTables


def _lakehouse(spark: SparkSession, data_source: str = DATA_SOURCE) -> Lakehouse:
    return Lakehouse(spark, fresh_path(spark, "lakehouse"), data_source)


def _drops(source: LandedTables, up_to: str | None) -> list[str]:
    return [d for d in source.file_dates() if up_to is None or d <= up_to]


def _replay_feed(spark: SparkSession, tables_dir: str, feed: str, up_to: str | None, data_source: str) -> DataFrame:
    source = landed(spark, tables_dir)
    lh = _lakehouse(spark, data_source)
    for file_date in _drops(source, up_to):
        lh.ingest_feed(source, feed, file_date)
    return lh.processed(feed).select(*output_columns(feed))


def ingest_circuits(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                    data_source: str = DATA_SOURCE) -> DataFrame:
    """Circuits table after loading every drop (each load replaces the table)."""
    return _replay_feed(spark, tables_dir, "circuits", up_to, data_source)


def ingest_races(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                 data_source: str = DATA_SOURCE) -> DataFrame:
    """Races table, with start timestamps and laid out by season, after every drop."""
    return _replay_feed(spark, tables_dir, "races", up_to, data_source)


def ingest_constructors(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                        data_source: str = DATA_SOURCE) -> DataFrame:
    """Constructors table after loading every drop."""
    return _replay_feed(spark, tables_dir, "constructors", up_to, data_source)


def ingest_drivers(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                   data_source: str = DATA_SOURCE) -> DataFrame:
    """Drivers table, names flattened to one text, after loading every drop."""
    return _replay_feed(spark, tables_dir, "drivers", up_to, data_source)


def ingest_results(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                   data_source: str = DATA_SOURCE) -> DataFrame:
    """Results table after de-duplicating and upserting every drop in order."""
    return _replay_feed(spark, tables_dir, "results", up_to, data_source)


def ingest_pit_stops(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                     data_source: str = DATA_SOURCE) -> DataFrame:
    """Pit stops table after upserting every drop on race, driver and stop."""
    return _replay_feed(spark, tables_dir, "pit_stops", up_to, data_source)


def ingest_lap_times(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                     data_source: str = DATA_SOURCE) -> DataFrame:
    """Lap times table after upserting every drop on race, driver and lap."""
    return _replay_feed(spark, tables_dir, "lap_times", up_to, data_source)


def ingest_qualifying(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                      data_source: str = DATA_SOURCE) -> DataFrame:
    """Qualifying table after upserting every drop on qualifying id and race."""
    return _replay_feed(spark, tables_dir, "qualifying", up_to, data_source)


def ingest_drop(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                data_source: str = DATA_SOURCE) -> DataFrame:
    """Load the last drop's eight feeds (earlier drops first) and report table row counts."""
    source = landed(spark, tables_dir)
    drops = _drops(source, up_to)
    lh = _lakehouse(spark, data_source)
    for file_date in drops[:-1]:
        for feed in DIMENSIONS + FACTS:
            lh.ingest_feed(source, feed, file_date)
    return lh.ingest_drop(source, drops[-1])


def process_drop(spark: SparkSession, tables_dir: str, up_to: str | None = None,
                 data_source: str = DATA_SOURCE) -> DataFrame:
    """Process the last drop end to end (earlier drops first): counts and changed rows per table."""
    source = landed(spark, tables_dir)
    drops = _drops(source, up_to)
    lh = _lakehouse(spark, data_source)
    for file_date in drops[:-1]:
        lh.process_drop(source, file_date)
    return lh.process_drop(source, drops[-1])


def rebuild_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both layers by replaying every drop; row counts of the twelve tables."""
    source = landed(spark, tables_dir)
    return _lakehouse(spark).rebuild_layers(source)


def erase_driver(spark: SparkSession, tables_dir: str, driver_id: int | None = None) -> DataFrame:
    """Rebuild both layers, then erase a driver (by default the lowest id) from all tables; rows removed and left per table."""
    source = landed(spark, tables_dir)
    lake = _lakehouse(spark)
    lake.rebuild_layers(source)
    if driver_id is None:
        driver_id = lake.processed("drivers").agg(F.min("driver_id")).first()[0]
    return erase(lake, source, driver_id)


def _presentation_replay(spark: SparkSession, tables_dir: str, steps: tuple[str, ...]) -> Lakehouse:
    source = landed(spark, tables_dir)
    lh = _lakehouse(spark)
    for file_date in source.file_dates():
        for feed in ("circuits", "races", "constructors", "drivers", "results"):
            lh.ingest_feed(source, feed, file_date)
        if "race_results" in steps:
            lh.refresh_race_results(file_date)
        if "driver" in steps:
            lh.refresh_standings(file_date, "driver")
        if "team" in steps:
            lh.refresh_standings(file_date, "team")
        if "calculated" in steps:
            lh.refresh_calculated(file_date)
    return lh


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race results table after upserting every drop's wide rows."""
    return _presentation_replay(spark, tables_dir, ("race_results",)).presentation("race_results")


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver standings table after refreshing the touched seasons of every drop."""
    lh = _presentation_replay(spark, tables_dir, ("race_results", "driver"))
    return lh.presentation("driver_standings")


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constructor standings table after refreshing the touched seasons of every drop."""
    lh = _presentation_replay(spark, tables_dir, ("race_results", "team"))
    return lh.presentation("constructor_standings")


def calculated_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calculated race results table after merging every drop's top-ten scores."""
    lh = _presentation_replay(spark, tables_dir, ("calculated",))
    return lh.presentation("calculated_race_results")


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the stored race results table (by season) with their row counts."""
    lh = _presentation_replay(spark, tables_dir, ("race_results",))
    return inventory(lh.presentation("race_results"), "race_year")


def driver_standings_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings after every drop, computed in one plan without writing tables."""
    return presentation(spark, tables_dir).driver_standings()


def refresh_affected_seasons(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """All race results of the seasons a drop touches (default: the last drop), any drop's rows."""
    source = landed(spark, tables_dir)
    drop = file_date or source.file_dates()[-1]
    rr = presentation(spark, tables_dir, up_to=drop).race_results()
    seasons = rr.filter((F.col("file_date") == F.lit(drop)) & F.col("race_year").isNotNull()).select(
        "race_year").distinct()
    return rr.join(seasons, "race_year", "left_semi").select(
        "race_year", "result_race_id", "driver_name", "team", "points", "position", "file_date")


DRIVER_STANDINGS_SQL = PRESENTATION_SQL + """
SELECT race_year, driver_name, driver_nationality, total_points, total_wins, rank FROM driver_standings"""

DRIVER_STANDINGS_STATE_SQL = DRIVER_STANDINGS_SQL

CONSTRUCTOR_STANDINGS_SQL = PRESENTATION_SQL + """
SELECT race_year, team, total_points, total_wins, rank FROM constructor_standings"""

PARTITION_INVENTORY_SQL = PRESENTATION_SQL + """
SELECT CAST(race_year AS VARCHAR) AS partition_value, count(*) AS rows FROM race_results GROUP BY race_year"""

REFRESH_AFFECTED_SEASONS_SQL = PRESENTATION_SQL + """
SELECT race_year, result_race_id, driver_name, team, points, position, file_date FROM race_results
WHERE race_year IN (SELECT race_year FROM race_results
                    WHERE file_date = (SELECT file_date FROM last_drop))"""

_PROCESSED_COUNTS = """
SELECT 'circuits' AS table_name, count(*) AS row_count FROM p_circuits
UNION ALL SELECT 'races', count(*) FROM p_races
UNION ALL SELECT 'constructors', count(*) FROM p_constructors
UNION ALL SELECT 'drivers', count(*) FROM p_drivers
UNION ALL SELECT 'results', count(*) FROM p_results
UNION ALL SELECT 'pit_stops', count(*) FROM p_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM p_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM p_qualifying"""

INGEST_DROP_SQL = PRESENTATION_SQL + _PROCESSED_COUNTS

REBUILD_LAYERS_SQL = PRESENTATION_SQL + _PROCESSED_COUNTS + """
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_race_results"""
