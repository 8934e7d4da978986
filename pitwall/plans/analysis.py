"""Dominance analyses over calculated race results (era-neutral scores).

Every figure is ``total_races`` (scoring rows, so each of a team's cars
counts), ``total_points`` (sum of ``calculated_points``) and
``avg_points`` (their ratio). Rankings are taken after the minimum-rows
filter, with ties sharing a rank; the trends then follow the ranked names
through every season, with no year filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank


def _scores(df: DataFrame, keys: list[str], mean: str = "ratio") -> DataFrame:
    total = F.sum("calculated_points").cast("bigint")
    races = F.count(F.lit(1)).cast("bigint")
    avg = (total / races) if mean == "ratio" else F.avg("calculated_points")
    return df.groupBy(*keys).agg(races.alias("total_races"), avg.cast("double").alias("avg_points"),
                                 total.alias("total_points"))


def _kept(calculated: DataFrame, key: str, after_year: int, min_races: int) -> DataFrame:
    recent = calculated.filter(F.col("race_year") > F.lit(after_year))
    return _scores(recent, [key]).filter(F.col("total_races") >= F.lit(min_races))


def best_by(calculated: DataFrame, key: str, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Groups by ``key`` over seasons after ``after_year`` with at least ``min_races`` rows."""
    return _kept(calculated, key, after_year, min_races).orderBy(F.desc("avg_points"))


def best_drivers(calculated: DataFrame, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Drivers (by name; namesakes merge) with many top-ten finishes, best average first."""
    return best_by(calculated, "driver_name", after_year, min_races)


def best_teams(calculated: DataFrame, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """Teams (by exact name) with many scoring rows, best average first."""
    return best_by(calculated, "team_name", after_year, min_races)


def dominant_by(calculated: DataFrame, key: str, after_year: int, min_races: int) -> DataFrame:
    kept = _kept(calculated, key, after_year, min_races)
    return global_rank(kept, "avg_points", "total_rank").orderBy(F.desc("avg_points"), key)


def dominant_drivers(calculated: DataFrame, after_year: int = 2000, min_races: int = 50) -> DataFrame:
    """``best_drivers`` plus ``total_rank`` by average."""
    return dominant_by(calculated, "driver_name", after_year, min_races)


def dominant_teams(calculated: DataFrame, after_year: int = 2000, min_races: int = 100) -> DataFrame:
    """``best_teams`` (at least 100 rows by default) plus ``total_rank`` by average."""
    return dominant_by(calculated, "team_name", after_year, min_races)


def dominant_driver_trend(calculated: DataFrame, max_rank: int = 9, after_year: int = 2000,
                          min_races: int = 50) -> DataFrame:
    """Per-season figures, over all years, for drivers ranked ``max_rank`` or better."""
    ranked = dominant_drivers(calculated, after_year, min_races)
    names = ranked.filter(F.col("total_rank") <= F.lit(max_rank)).select("driver_name")
    rows = calculated.join(names, "driver_name", "left_semi")
    return _scores(rows, ["race_year", "driver_name"]).orderBy(F.desc("avg_points"))


def dominant_team_trend(calculated: DataFrame, max_rank: int = 8, after_year: int = 2000,
                        min_races: int = 100) -> DataFrame:
    """Per-season figures, over all years, for teams ranked ``max_rank`` or better."""
    ranked = dominant_teams(calculated, after_year, min_races)
    names = ranked.filter(F.col("total_rank") <= F.lit(max_rank)).select("team_name")
    rows = calculated.join(names, "team_name", "left_semi")
    out = _scores(rows, ["race_year", "team_name"], mean="avg")
    return out.select("race_year", "team_name", "total_races", "total_points", "avg_points").orderBy(
        F.asc("race_year"), F.desc("avg_points"))


#: What each level of the report groups by.
SCORING_LEVELS = {"overall": [], "season": ["race_year"], "driver": ["driver_name"], "team": ["team_name"],
                  "season_driver": ["race_year", "driver_name"], "season_team": ["race_year", "team_name"]}


def scoring_totals(calculated: DataFrame) -> DataFrame:
    """Scores on every level of SCORING_LEVELS from one pass over the rows; columns that a level doesn't group by are NULL.

    ``level`` comes from the grouping id, so the group of a NULL name isn't taken for a total.
    """
    columns = ["race_year", "driver_name", "team_name"]
    totals = calculated.groupingSets(list(SCORING_LEVELS.values()), *columns).agg(
        F.grouping_id(*columns).alias("grouped"), F.count(F.lit(1)).alias("total_races"), F.sum("calculated_points").cast("bigint").alias("total_points"))
    level = F.lit(None)
    for name, keys in SCORING_LEVELS.items():  # a bit is set for each column left out, the last column's being the lowest
        level = F.when(F.col("grouped") == sum(1 << i for i, c in enumerate(reversed(columns)) if c not in keys), name).otherwise(level)
    return totals.select(level.alias("level"), *columns, "total_races", "total_points", (F.col("total_points") / F.col("total_races")).alias("avg_points"))
