"""Dominance analyses over calculated race results after every drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.jobs.common import presentation
from pitwall.jobs.reference_sql import PRESENTATION
from pitwall.plans import analysis


def _calculated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presentation(spark, tables_dir).calculated_race_results()


def best_drivers(spark: SparkSession, tables_dir: str, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes after ``after_year``, best average score first."""
    return analysis.best_drivers(_calculated(spark, tables_dir), after_year, min_races)


def best_teams(spark: SparkSession, tables_dir: str, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Teams with at least ``min_races`` scoring rows after ``after_year``, best average score first."""
    return analysis.best_teams(_calculated(spark, tables_dir), after_year, min_races)


def dominant_drivers(spark: SparkSession, tables_dir: str, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Best drivers with their overall rank by average score."""
    return analysis.dominant_drivers(_calculated(spark, tables_dir), after_year, min_races)


def dominant_teams(spark: SparkSession, tables_dir: str, after_year: int = 2000, min_races: int = 100) -> DataFrame:
    """Best teams with their overall rank by average score."""
    return analysis.dominant_teams(_calculated(spark, tables_dir), after_year, min_races)


def dominant_driver_trend(spark: SparkSession, tables_dir: str, max_rank: int = 9, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Season-by-season figures, over all years, of the drivers ranked ``max_rank`` or better."""
    return analysis.dominant_driver_trend(_calculated(spark, tables_dir), max_rank, after_year, min_races)


def dominant_team_trend(spark: SparkSession, tables_dir: str, max_rank: int = 8, after_year: int = 2000, min_races: int = 100) -> DataFrame:
    """Season-by-season figures, over all years, of the teams ranked ``max_rank`` or better."""
    return analysis.dominant_team_trend(_calculated(spark, tables_dir), max_rank, after_year, min_races)


def scoring_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores overall, per season, driver and team, and per season and driver or team."""
    return analysis.scoring_totals(_calculated(spark, tables_dir))


_SCORES = """
SELECT {key}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points,
       CAST(sum(calculated_points) AS BIGINT) AS total_points
FROM calculated_race_results WHERE race_year > 2000
GROUP BY {key} HAVING count(*) >= {min_races}"""

BEST_DRIVERS_SQL = PRESENTATION + _SCORES.format(key="driver_name", min_races=50) + " ORDER BY avg_points DESC"
BEST_TEAMS_SQL = PRESENTATION + _SCORES.format(key="team_name", min_races=50) + " ORDER BY avg_points DESC"

_RANKED = """
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INT) AS total_rank FROM ({scores})"""

DOMINANT_DRIVERS_SQL = PRESENTATION + _RANKED.format(
    scores=_SCORES.format(key="driver_name", min_races=50))
DOMINANT_TEAMS_SQL = PRESENTATION + _RANKED.format(
    scores=_SCORES.format(key="team_name", min_races=100))

DOMINANT_DRIVER_TREND_SQL = PRESENTATION + """
SELECT race_year, driver_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points,
       CAST(sum(calculated_points) AS BIGINT) AS total_points
FROM calculated_race_results
WHERE driver_name IN (SELECT driver_name FROM (""" + _RANKED.format(
    scores=_SCORES.format(key="driver_name", min_races=50)) + """) WHERE total_rank <= 9)
GROUP BY race_year, driver_name ORDER BY avg_points DESC"""

DOMINANT_TEAM_TREND_SQL = PRESENTATION + """
SELECT race_year, team_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(avg(calculated_points) AS DOUBLE) AS avg_points
FROM calculated_race_results
WHERE team_name IN (SELECT team_name FROM (""" + _RANKED.format(
    scores=_SCORES.format(key="team_name", min_races=100)) + """) WHERE total_rank <= 8)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC"""


SCORING_TOTALS_SQL = PRESENTATION + """
SELECT CASE grouping_id(race_year, driver_name, team_name) WHEN 7 THEN 'overall' WHEN 3 THEN 'season' WHEN 5 THEN 'driver'
            WHEN 6 THEN 'team' WHEN 1 THEN 'season_driver' ELSE 'season_team' END AS level,
       race_year, driver_name, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points
FROM calculated_race_results
GROUP BY GROUPING SETS ((), (race_year), (driver_name), (team_name), (race_year, driver_name), (race_year, team_name))"""
