"""History jobs: which values of dimensions and race results held from which drop to which."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.common import landed, processed
from pitwall.jobs.reference_sql import PROCESSED
from pitwall.operators.partitions import read_table, write_table
from pitwall.plans import history
from pitwall.plans.summaries import SUMMARY_SCHEMA, add_drop, circuit_statistics
from pitwall.session import fresh_path
from pitwall.sources.feeds import DIMENSIONS, FEEDS


def write_dimension_histories(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write a history table per dimension feed under ``folder``: the feed's columns, version, valid_from and valid_to."""
    source, tables = landed(spark, tables_dir), {}
    for feed in DIMENSIONS:
        rows = history.dimension_history(feed, source.all_drops(feed))
        write_table(rows, f"{folder}/{feed}")
        tables[feed] = read_table(spark, f"{folder}/{feed}", rows.schema)
    return tables


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every circuit, race, constructor and driver, from the stored history tables."""
    tables = write_dimension_histories(spark, tables_dir, fresh_path(spark, "dimension-history"))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(feed).alias("feed"), F.col(FEEDS[feed].columns[0]).alias("id"), "version", "valid_from", "valid_to")
        for feed, rows in tables.items()])


def race_results_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the joined race results said after each drop, a row for each stretch without a change."""
    p = processed(spark, tables_dir)
    columns = ["result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "points"]
    return history.race_results_history(p.reduced("results", columns), {d: p.dimension_drops(d) for d in DIMENSIONS})


def running_circuit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps, drivers and median lap time of each circuit after every drop, from summaries added drop by drop."""
    source, path = landed(spark, tables_dir), fresh_path(spark, "circuit-summaries")
    dates = source.all_drops("lap_times").select("file_date").distinct().dropna().collect()
    for file_date in sorted(r.file_date for r in dates):
        add_drop(spark, path, file_date, source.read_drop("lap_times", file_date), source.read_drop("races", file_date))
    return circuit_statistics(read_table(spark, path, SUMMARY_SCHEMA))


def _versions_sql(feed: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, id, CAST(row_number() OVER (PARTITION BY id ORDER BY min(file_date)) AS INT) AS version,
       min(file_date) AS valid_from, arg_max_null(next_date, file_date) AS valid_to
FROM (SELECT *, sum(CASE WHEN same AND number = before + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY number) AS run
      FROM (SELECT r.id, r.file_date, d.number, d.next_date, lag(number) OVER w AS before,
                   row_text IS NOT DISTINCT FROM lag(row_text) OVER w AS same
            FROM (SELECT DISTINCT {key} AS id, file_date, CAST((SELECT x FROM (SELECT t.* EXCLUDE (file_date)) x) AS VARCHAR) AS row_text
                  FROM {feed} t) r
            JOIN (SELECT file_date, row_number() OVER (ORDER BY file_date) AS number, lead(file_date) OVER (ORDER BY file_date) AS next_date
                  FROM (SELECT DISTINCT file_date FROM {feed})) d USING (file_date)
            WINDOW w AS (PARTITION BY id ORDER BY number)))
GROUP BY id, run"""


DIMENSION_HISTORY_SQL = " UNION ALL ".join(_versions_sql(feed, f"{feed[:-1]}Id") for feed in DIMENSIONS)

#: Every drop's state in full, joined to the drop's dimensions, and then cut into runs.
RACE_RESULTS_HISTORY_SQL = PROCESSED + """,
days AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS number, lead(file_date) OVER (ORDER BY file_date) AS next_date
         FROM (SELECT file_date FROM results UNION SELECT file_date FROM races UNION SELECT file_date FROM circuits
               UNION SELECT file_date FROM drivers UNION SELECT file_date FROM constructors)),
states AS (SELECT d.file_date AS day, d.number, d.next_date, r.* FROM days d JOIN results_batches r ON r.file_date <= d.file_date
           QUALIFY row_number() OVER (PARTITION BY d.file_date, r.result_id, r.race_id ORDER BY r.file_date DESC) = 1),
joined AS (SELECT s.day, s.number, s.next_date, s.result_id, s.race_id, ra.race_year, ra.name AS race_name, c.location AS circuit_location,
                  d.name AS driver_name, co.name AS team, s.grid, s.position, s.points
           FROM states s JOIN races_all ra ON ra.race_id = s.race_id AND ra.file_date = s.day
           JOIN circuits_all c ON c.circuit_id = ra.circuit_id AND c.file_date = s.day
           JOIN drivers_all d ON d.driver_id = s.driver_id AND d.file_date = s.day
           JOIN constructors_all co ON co.constructor_id = s.constructor_id AND co.file_date = s.day),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY result_id, race_id, race_year, race_name, circuit_location, driver_name, team,
                                                            grid, position, points ORDER BY number) AS run FROM joined)
SELECT result_id, race_id, race_year, race_name, circuit_location, driver_name, team, grid, position, points,
       min(day) AS valid_from, arg_max_null(next_date, number) AS valid_to
FROM runs GROUP BY ALL_COLUMNS, run""".replace("ALL_COLUMNS", "result_id, race_id, race_year, race_name, circuit_location, driver_name, team, grid, position, points")
