from pyspark.sql import functions as F

from pitwall.plans.racing import (
    championship_leaders, driver_stints, lap_position_changes, longest_streaks, pit_stop_loss, race_gaps, teammate_comparison)

LAPS = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, milliseconds INT"


def test_lap_position_changes_law_and_gaps(spark):
    # Made-up laps: driver 1 has every lap, driver 2 misses lap 3 and has a NULL position.
    rows = [(1, 1, 1, 5, 90), (1, 1, 2, 3, 90), (1, 1, 3, 4, 90), (1, 1, 4, 1, 90),
            (1, 2, 1, 2, 90), (1, 2, 2, None, 90), (1, 2, 4, 6, 90), (1, 2, 5, 3, 90)]
    out = {r.driver_id: r for r in lap_position_changes(spark.createDataFrame(rows, LAPS)).collect()}
    d1 = out[1]
    assert (d1.first_position, d1.last_position, d1.places_gained, d1.places_lost) == (5, 1, 5, 1)
    assert d1.last_position - d1.first_position == d1.places_lost - d1.places_gained
    assert (out[2].places_gained, out[2].places_lost, out[2].laps) == (3, 0, 4)


def test_stints_split_at_pit_laps(spark):
    laps = spark.createDataFrame([(1, 1, lap, None, 100 + lap) for lap in range(1, 9)], LAPS)
    # Made-up stops: two on lap 3 make one cut, one on lap 6, one past the last timed lap.
    stops = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 1, 6), (1, 1, 12)],
                                  "race_id BIGINT, driver_id BIGINT, lap INT")
    got = sorted((r.stint, r.first_lap, r.last_lap, r.laps, r.avg_ms)
                 for r in driver_stints(laps, stops).collect())
    assert got == [(1, 1, 3, 3, 102.0), (2, 4, 6, 3, 105.0), (3, 7, 8, 2, 107.5)]


def test_teammates_counted_without_pairs(spark):
    results = spark.createDataFrame([(1, 5, 10, 1), (1, 5, 11, 3), (1, 5, 12, None), (1, 6, 13, 2)],
                                    "race_id BIGINT, constructor_id BIGINT, driver_id BIGINT, position_order INT")
    races = spark.createDataFrame([(1, 2020)], "race_id BIGINT, race_year INT")
    got = sorted((r.driver_id, r.starts, r.teammate_starts, r.teammates_beaten)
                 for r in teammate_comparison(results, races).collect())
    assert got == [(10, 1, 2, 1), (11, 1, 2, 0), (12, 1, 2, 0), (13, 1, 0, 0)]


def test_pit_stop_loss_of_a_hand_worked_race(spark):
    # Made-up race: stops on laps 3 (two) and 6, one without a lap; lap 5 is untimed.
    times = {1: 130, 2: 100, 3: 125, 4: 102, 5: None, 6: 120, 7: 99}
    laps = spark.createDataFrame([(1, 1, lap, None, ms) for lap, ms in times.items()], LAPS)
    stops = spark.createDataFrame([(1, 1, 1, 3, 20), (1, 1, 2, 3, 5), (1, 1, 3, 6, 21), (1, 1, 4, None, 22)],
                                  "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, milliseconds INT")
    got = sorted(tuple(r)[2:] for r in pit_stop_loss(laps, stops).collect())
    assert got == [(1, 3, 20, 125, 1, 100.0, 25.0), (2, 3, 5, 125, 1, 100.0, 25.0),
                   (3, 6, 21, 120, 1, 102.0, 18.0), (4, None, 22, None, 0, None, None)]


def test_gaps_need_every_lap_timed(spark):
    # Made-up laps: drivers 2 and 3 are level after lap 1; driver 3 has no time on lap 2.
    rows = [(1, 1, 1, None, 90), (1, 2, 1, None, 95), (1, 3, 1, None, 95), (1, 1, 2, None, 99), (1, 2, 2, None, 90), (1, 3, 2, None, None)]
    got = sorted(tuple(r)[1:] for r in race_gaps(spark.createDataFrame(rows, LAPS)).collect())
    assert got == [(1, 1, 90, 0, None), (1, 2, 189, 4, 4), (2, 1, 95, 5, 5), (2, 2, 185, 0, None),
                   (3, 1, 95, 5, 5), (3, 2, None, None, None)]


def test_leader_who_misses_a_race_keeps_the_lead(spark):
    # Made-up season: driver 1 wins the first race and misses the second.
    results = spark.createDataFrame([(10, 1, 1, 25.0), (10, 2, 2, 18.0), (11, 2, 9, 2.0), (12, 2, 1, 25.0)],
                                    "race_id BIGINT, driver_id BIGINT, position INT, points FLOAT")
    races = spark.createDataFrame([(10, 2020, 1), (11, 2020, 2), (12, 2020, 3)], "race_id BIGINT, race_year INT, round INT")
    got = sorted((r.race_id, r.driver_id, r.points, r.margin) for r in championship_leaders(results, races).collect())
    assert got == [(10, 1, 25.0, 7.0), (11, 1, 25.0, 5.0), (12, 2, 45.0, 20.0)]


def test_streaks_last_over_missed_races_and_seasons(spark):
    # Made-up careers: driver 1 wins twice around a missed race and a new season, retires, and wins again.
    races = spark.createDataFrame([(10, 2019, 1), (11, 2019, 2), (12, 2020, 1), (13, 2020, 2), (14, 2020, 3)], "race_id BIGINT, race_year INT, round INT")
    rows = [(10, 1, 1, 25.0), (12, 1, 1, 25.0), (12, 1, None, 0.0), (13, 1, None, None), (14, 1, 1, 25.0), (11, 2, 4, 0.0), (99, 2, 1, 25.0)]
    results = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, position INT, points FLOAT")
    got = sorted(tuple(r) for r in longest_streaks(results, races).collect())
    assert got == [(1, kind, 2, 10, 12, False) for kind in ("podium", "points", "win")]


def test_long_stretches_of_races_become_few_blocks(spark):
    from pitwall.plans.racing import _blocks
    ends = spark.range(1, 70).crossJoin(spark.range(1, 70).toDF("last")).filter("id <= last").selectExpr("int(id) AS first", "int(last) AS last")
    for r in ends.withColumn("blocks", _blocks(F.col("first"), F.col("last"))).collect():
        covered = [n for b in r.blocks for n in range(b.block << b["size"], (b.block + 1) << b["size"])]
        assert sorted(covered) == list(range(r.first, r.last + 1)) and len(r.blocks) <= 12
