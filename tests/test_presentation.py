"""A hand-worked season of two races: standings, era-neutral scores and ranks."""

import pytest
from pyspark.sql import functions as F
from pitwall.plans import analysis
from pitwall.plans.presentation import calculated_batch, calculated_state, season_standings, standings_state

# driver, team, (position, points) in race 1 and race 2
SEASON = [("C", "Y", (3, 4.5), (1, 10.0)), ("A", "X", (1, 10.0), (None, 0.0)),
          ("B", "X", (2, 5.0), (2, 5.0)), ("D", "Y", (11, 0.0), (None, 0.0)),
          ("E", "Z", (None, 0.0), (12, 0.0)), ("F", "Z", (None, None), (None, None))]


@pytest.fixture
def race_results(spark):
    rows = []
    for name, team, r1, r2 in SEASON:
        for race_id, (pos, pts) in ((1, r1), (2, r2)):
            rows.append((2020, race_id, name, "N", team, pos, pts))
    return spark.createDataFrame(rows, "race_year INT, result_race_id BIGINT, driver_name STRING, "
                                       "driver_nationality STRING, team STRING, position INT, points FLOAT")


def test_driver_standings_of_the_season(spark, race_results):
    got = {r.driver_name: (r.total_points, r.total_wins, r.rank)
           for r in season_standings(race_results, ("driver_name", "driver_nationality")).collect()}
    assert got == {"C": (14.5, 1, 1), "A": (10.0, 1, 2), "B": (10.0, 0, 3), "D": (0.0, 0, 4),
                   "E": (0.0, 0, 4), "F": (None, 0, 6)}


def test_constructor_standings_of_the_season(spark, race_results):
    got = {r.team: (r.total_points, r.total_wins, r.rank)
           for r in season_standings(race_results, ("team",)).collect()}
    assert got == {"X": (20.0, 1, 1), "Y": (14.5, 1, 2), "Z": (0.0, 0, 3)}


def test_calculated_points_and_dominance(spark):
    results, drivers, teams = [], [], []
    for i, (name, team, r1, r2) in enumerate(SEASON):
        drivers.append((i, name, "d"))
        teams.append((i, team, "d"))
        for race_id, (pos, pts) in ((1, r1), (2, r2)):
            results.append((race_id, i, i, pos, pts, "d"))
    res = spark.createDataFrame(results, "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                                         "position INT, points FLOAT, file_date STRING")
    dr = spark.createDataFrame(drivers, "driver_id BIGINT, name STRING, file_date STRING")
    co = spark.createDataFrame(teams, "constructor_id BIGINT, name STRING, file_date STRING")
    ra = spark.createDataFrame([(1, 2020, "d"), (2, 2020, "d")], "race_id BIGINT, race_year INT, file_date STRING")
    calc = calculated_state(calculated_batch(res, ra, dr, co), clock="2024-01-01 00:00:00")
    scores = sorted((r.driver_name, r.race_id, r.points, r.calculated_points) for r in calc.collect())
    assert scores == [("A", 1, 10, 10), ("B", 1, 5, 9), ("B", 2, 5, 9), ("C", 1, 4, 8), ("C", 2, 10, 10)]
    ranked = {r.driver_name: (r.avg_points, r.total_rank)
              for r in analysis.dominant_drivers(calc, after_year=2000, min_races=1).collect()}
    assert ranked == {"A": (10.0, 1), "B": (9.0, 2), "C": (9.0, 2)}


def test_a_name_that_left_a_season_keeps_its_last_standing(spark):
    # Made-up race results: the second drop moves race 2, the only one of driver B in 2020, to 2021.
    rows = [(1, 2020, "A", 10.0, 1, "2021-01-01"), (2, 2020, "B", 25.0, 1, "2021-01-01"),
            (1, 2020, "A", 12.0, 1, "2021-02-01"), (2, 2021, "B", 25.0, 1, "2021-02-01")]
    valid = spark.createDataFrame(rows, "result_race_id BIGINT, race_year INT, driver_name STRING, points DOUBLE, position INT, "
                                        "file_date STRING").selectExpr("*", "'x' AS driver_nationality")
    got = sorted((r.race_year, r.driver_name, r.total_points, r["rank"]) for r in standings_state(valid, "driver").collect())
    assert got == [(2020, "A", 12.0, 1), (2020, "B", 25.0, 1), (2021, "B", 25.0, 1)]


def test_checked_rows_are_split_without_checking_them_again(spark):
    from pitwall.plans.presentation import check_keys, split_by_key
    rows = spark.createDataFrame([("d1", 1, "a"), ("d1", 2, "b"), ("d1", 2, "b"), ("d1", None, "c"), ("d2", 2, "b")],
                                 "file_date STRING, id INT, name STRING")
    checked = check_keys(rows, ("id", "name"))
    valid, rejected = split_by_key(checked.filter("id IS NULL OR id = 2").distinct())
    assert [tuple(r) for r in valid.collect()] == [("d2", 2, "b")]
    assert {(r.id, r.reason) for r in rejected.collect()} == {(None, "null_key"), (2, "repeated_key")}
