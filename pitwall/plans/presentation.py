"""Presentation tables: race results, season standings and era-neutral scores.

Each table has a *batch* function, shared by the incremental job and the
full replay, and a *state* function giving the table after a series of
drops without writing anything:

* race results: one drop's processed results joined to that drop's races,
  circuits, drivers and constructors, upserted on (race, driver name);
* standings: the seasons a drop touches, recomputed from every race result
  of those seasons, ranked by points then wins, upserted on (season, name);
* calculated race results: top-ten finishes scored ``11 - position``,
  merged on (driver, race) with creation and update stamps.

Dimension rows are joined on (id, ``file_date``), so a batch of drop D meets
the dimensions as loaded with D, whether one drop or all drops are processed.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import clock_column, era_neutral_points, truncate_points
from pitwall.operators.dedupe import latest_per_key

RACE_RESULTS_KEY = ("result_race_id", "driver_name")
# Processed results columns that the presentation tables read.
BATCH_RESULT_COLUMNS = ["race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points",
                        "position"]
DRIVER_STANDINGS_KEY = ("race_year", "driver_name")
CONSTRUCTOR_STANDINGS_KEY = ("race_year", "team")
CALCULATED_KEY = ("driver_id", "race_id")

RACE_RESULTS_SCHEMA = (
    "result_race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, "
    "team STRING, grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, "
    "file_date STRING, created_date TIMESTAMP")
DRIVER_STANDINGS_SCHEMA = ("race_year INT, driver_name STRING, driver_nationality STRING, "
                           "total_points DOUBLE, total_wins BIGINT, rank INT")
CONSTRUCTOR_STANDINGS_SCHEMA = "race_year INT, team STRING, total_points DOUBLE, total_wins BIGINT, rank INT"
CALCULATED_SCHEMA = ("race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, "
                     "race_id BIGINT, position INT, points INT, calculated_points INT, "
                     "created_date TIMESTAMP, updated_date TIMESTAMP")


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def race_results_batch(results: DataFrame, races: DataFrame, circuits: DataFrame,
                       drivers: DataFrame, constructors: DataFrame,
                       clock: _dt.datetime | str | None = None) -> DataFrame:
    """Wide race result rows: processed results inner-joined to the dimensions of their drop.

    ``race_date`` is the race's start timestamp and ``race_time`` the
    finishing time text; results missing any link drop out.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_time").alias("race_date"), "circuit_id", "file_date")
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), "file_date")
    co = constructors.select("constructor_id", F.col("name").alias("team"), "file_date")
    # Races come last: if they are too many to be sent to every task, rows are then dealt by race, as checks of keys need them.
    joined = (r.join(co, ["constructor_id", "file_date"])
              .join(dr, ["driver_id", "file_date"])
              .join(ra.join(ci, ["circuit_id", "file_date"]), ["race_id", "file_date"]))
    return joined.select(
        F.col("race_id").alias("result_race_id"), "race_year", "race_name", "race_date",
        "circuit_location", "driver_name", "driver_number", "driver_nationality", "team", "grid",
        "fastest_lap", "race_time", "points", "position", "file_date",
        clock_column(clock).alias("created_date"))


def check_keys(rows: DataFrame, keys: tuple[str, ...], batch_col: str = "file_date") -> DataFrame:
    """The rows with ``reason``: 'null_key', 'repeated_key' if the key repeats within its batch, or NULL if it is sound."""
    w = Window.partitionBy(batch_col, *keys)
    counted = rows.withColumn("_key_rows", F.count(F.lit(1)).over(w))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    reason = F.when(null_key, F.lit("null_key")).when(F.col("_key_rows") > 1, F.lit("repeated_key"))
    return counted.withColumn("reason", reason).drop("_key_rows")


def split_by_key(rows: DataFrame, keys: tuple[str, ...] = (), batch_col: str = "file_date"):
    """(valid, rejected): rows whose key is NULL or repeats within their batch are rejected.

    Rejected rows carry ``reason``. Rows that have it already, from ``check_keys``, are not checked again.
    """
    tagged = rows if "reason" in rows.columns else check_keys(rows, keys, batch_col)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return valid, rejected


def race_results_state(batches: DataFrame) -> DataFrame:
    """Race results after upserting every batch in drop order."""
    valid, _ = split_by_key(batches, RACE_RESULTS_KEY)
    return latest_per_key(valid, list(RACE_RESULTS_KEY))


def season_standings(race_results: DataFrame, group_keys: tuple[str, ...],
                     batch_col: str | None = None) -> DataFrame:
    """Points, wins and rank per season and group.

    ``total_points`` is the sum of points (NULL if all NULL), ``total_wins``
    the rows with position 1, ``rank`` by points then wins within a season;
    NULL points rank last. With ``batch_col`` each batch is ranked apart.
    """
    part = [batch_col] if batch_col else []
    agg = (race_results.groupBy(*part, "race_year", *group_keys)
           .agg(F.sum("points").cast("double").alias("total_points"),
                F.count_if(F.col("position") == 1).cast("bigint").alias("total_wins")))
    w = Window.partitionBy(*part, "race_year").orderBy(F.desc_nulls_last("total_points"),
                                                         F.desc("total_wins"))
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def valid_standings(standings: DataFrame, kind: str, batch_col: str | None = None) -> DataFrame:
    key = DRIVER_STANDINGS_KEY if kind == "driver" else CONSTRUCTOR_STANDINGS_KEY
    part = [batch_col] if batch_col else []
    w = Window.partitionBy(*part, *key)
    null_key = F.col(key[0]).isNull() | F.col(key[1]).isNull()
    return (standings.withColumn("_n", F.count(F.lit(1)).over(w))
            .filter(~null_key & (F.col("_n") == 1)).drop("_n"))


def rejected_standings(standings: DataFrame, kind: str) -> DataFrame:
    """Standings groups left out because their key is NULL or repeats."""
    key = DRIVER_STANDINGS_KEY if kind == "driver" else CONSTRUCTOR_STANDINGS_KEY
    w = Window.partitionBy(*key)
    null_key = F.col(key[0]).isNull() | F.col(key[1]).isNull()
    return (standings.withColumn("_n", F.count(F.lit(1)).over(w))
            .filter(null_key | (F.col("_n") > 1)).drop("_n"))


def _standings_as_of(versions: DataFrame, moments: DataFrame, kind: str) -> DataFrame:
    """Standings of seasons as they stood after a drop, for each (race_year, as_of) of ``moments``."""
    current = (versions.join(moments, "race_year")
               .filter((F.col("file_date") <= F.col("as_of"))
                       & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("as_of")))))
    keys = ("driver_name", "driver_nationality") if kind == "driver" else ("team",)
    return valid_standings(season_standings(current, keys, "as_of"), kind, "as_of")


def standings_state(valid: DataFrame, kind: str) -> DataFrame:
    """Standings after processing every drop in order, from the valid rows of all race result batches.

    A season is recomputed by each drop that touches it, so its standings are those after the last such
    drop. A name that an earlier drop ranked and the last one doesn't keeps its old row. Only seasons with
    such names are computed for their earlier drops too. A batch's row holds from its drop until the next
    one that delivers its key again.
    """
    key = list(DRIVER_STANDINGS_KEY if kind == "driver" else CONSTRUCTOR_STANDINGS_KEY)
    versions = valid.withColumn(
        "valid_to", F.lead("file_date").over(Window.partitionBy(*RACE_RESULTS_KEY).orderBy("file_date")))
    touched = (valid.filter(F.col("race_year").isNotNull())
               .select("race_year", F.col("file_date").alias("as_of")).distinct())
    last = touched.groupBy("race_year").agg(F.max("as_of").alias("as_of"))
    final = _standings_as_of(versions, last, kind).checkpoint()
    vanished = valid.select(*key).dropna().distinct().join(final, key, "left_anti").checkpoint()
    earlier = _standings_as_of(versions, touched.join(vanished, "race_year", "left_semi"), kind)
    kept = latest_per_key(earlier.join(vanished, key, "left_semi"), key, "as_of")
    schema = DRIVER_STANDINGS_SCHEMA if kind == "driver" else CONSTRUCTOR_STANDINGS_SCHEMA
    return final.unionByName(kept).select(*_columns(schema))


def calculated_batch(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Top-ten finishes of a batch, scored ``11 - position``, joined to drivers, teams and races.

    ``points`` is the feed's points truncated toward zero. Circuits are not
    joined, so a race at an unknown circuit still scores. Two rows for one
    (driver, race) in a batch make the computation fail.
    """
    r = results.filter(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), "file_date")
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), "file_date")
    ra = races.select("race_id", "race_year", "file_date")
    joined = (r.join(dr, ["driver_id", "file_date"]).join(co, ["constructor_id", "file_date"])
              .join(ra, ["race_id", "file_date"]))
    w = Window.partitionBy("file_date", *CALCULATED_KEY)
    message = "calculated race results: two batch rows for one driver and race"
    checked = joined.withColumn("_n", F.count(F.lit(1)).over(w)).filter(
        F.when(F.col("_n") > 1, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
    return checked.select(
        F.col("race_year").cast("int"), "team_name", "driver_id", "driver_name", "race_id",
        F.col("position").cast("int"), truncate_points(F.col("points")).alias("points"),
        era_neutral_points(F.col("position")).alias("calculated_points"), "file_date")


def calculated_state(batches: DataFrame, clock: _dt.datetime | str | None = None) -> DataFrame:
    """Calculated race results after merging every batch in drop order.

    The first batch of a key gives season, team, name and creation stamp;
    the latest gives position and scores; the update stamp is set once a
    later batch matched the key. Rows are never deleted.
    """
    now = clock_column(clock)
    packed_first = F.struct("race_year", "team_name", "driver_name")
    packed_last = F.struct("position", "points", "calculated_points")
    agg = batches.groupBy(*CALCULATED_KEY).agg(
        F.min_by(packed_first, "file_date").alias("f"),
        F.max_by(packed_last, "file_date").alias("l"),
        F.count(F.lit(1)).alias("batches"))
    return agg.select(
        F.col("f.race_year").alias("race_year"), F.col("f.team_name").alias("team_name"),
        "driver_id", F.col("f.driver_name").alias("driver_name"), "race_id",
        F.col("l.position").alias("position"), F.col("l.points").alias("points"),
        F.col("l.calculated_points").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("batches") > 1, now).otherwise(F.lit(None).cast("timestamp")).alias("updated_date"))


class PresentationState:
    """Presentation tables after drops, computed from a ``ProcessedState`` without writes."""

    def __init__(self, processed, clock: _dt.datetime | str | None = None):
        self.p = processed
        self.clock = clock

    def results_batches(self) -> DataFrame:
        """Every drop's results batch: the rows that drop wrote to processed results."""
        return self.p.reduced("results", BATCH_RESULT_COLUMNS)

    def race_results_batches(self) -> DataFrame:
        return race_results_batch(self.results_batches(), self.p.dimension_drops("races"),
                                  self.p.dimension_drops("circuits"), self.p.dimension_drops("drivers"),
                                  self.p.dimension_drops("constructors"), self.clock)

    def race_results(self) -> DataFrame:
        return race_results_state(self.race_results_batches()).select(*_columns(RACE_RESULTS_SCHEMA))

    @cached_property
    def _valid_race_results(self) -> DataFrame:
        """Written once, for the standings of drivers and teams alike."""
        return split_by_key(self.race_results_batches(), RACE_RESULTS_KEY)[0].checkpoint()

    def driver_standings(self) -> DataFrame:
        return standings_state(self._valid_race_results, "driver")

    def constructor_standings(self) -> DataFrame:
        return standings_state(self._valid_race_results, "team")

    def calculated_batches(self) -> DataFrame:
        return calculated_batch(self.results_batches(), self.p.dimension_drops("races"),
                                self.p.dimension_drops("drivers"), self.p.dimension_drops("constructors"))

    def calculated_race_results(self) -> DataFrame:
        return calculated_state(self.calculated_batches(), self.clock)
