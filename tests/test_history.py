"""Histories, version changes, running summaries, inserts that run again, and ranks inside groups."""

import uuid

import pytest
from pyspark.sql import functions as F

from pitwall.jobs import history as jobs
from pitwall.jobs.common import landed, presentation
from pitwall.operators.merge import row_changes
from pitwall.plans.history import dimension_history
from pitwall.plans.summaries import SUMMARY_SCHEMA, add_drop
from pitwall.operators.partitions import read_table
from pitwall.session import fresh_path
from pitwall.sources.feeds import DIMENSIONS, FEEDS
from pitwall.sources.files import insert_select
from tests.conftest import duck, rows_of, tables


def test_an_id_that_vanishes_and_returns_starts_a_new_version(spark):
    # Made-up teams: 1 is renamed and back, 2 leaves for a drop, 3 changes NULL for a text, 4 only in case.
    rows = [(1, "A", "d1"), (1, "B", "d2"), (1, "A", "d3"), (2, "C", "d1"), (2, "C", "d3"), (3, None, "d1"), (3, None, "d2"), (3, "D", "d3"),
            (4, "e", "d2"), (4, "e", "d2"), (4, "E", "d3")]
    table = spark.createDataFrame(rows, "constructorId BIGINT, name STRING, file_date STRING")
    found = rows_of(dimension_history("constructors", table).select("constructorId", "version", "name", "valid_from", "valid_to"))
    assert found == rows_of(spark.createDataFrame(
        [(1, 1, "A", "d1", "d2"), (1, 2, "B", "d2", "d3"), (1, 3, "A", "d3", None), (2, 1, "C", "d1", "d2"), (2, 2, "C", "d3", None),
         (3, 1, None, "d1", "d3"), (3, 2, "D", "d3", None), (4, 1, "e", "d2", "d3"), (4, 2, "E", "d3", None)],
        "id BIGINT, version INT, name STRING, valid_from STRING, valid_to STRING"))


def test_history_tables_give_back_every_drop(spark, data_root):
    d = tables(data_root, "odd")
    stored = jobs.write_dimension_histories(spark, d, fresh_path(spark, "histories"))
    source = landed(spark, d)
    for feed in DIMENSIONS:
        for drop in source.file_dates():
            held = stored[feed].filter((F.col("valid_from") <= drop) & (F.col("valid_to").isNull() | (F.col("valid_to") > drop)))
            assert rows_of(held.select(*FEEDS[feed].columns)) == rows_of(source.read_drop(feed, drop).distinct()), (feed, drop)


def test_changes_lead_from_one_state_to_the_other(spark):
    schema = "id BIGINT, name STRING, n INT"
    older = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "c", None), (4, "d", 4), (None, "x", 0)], schema)
    newer = spark.createDataFrame([(1, "A", 1), (2, None, 2), (3, "c", 3), (5, "e", 5), (None, "x", 0)], schema)
    for a, b in ((older, newer), (newer, older)):
        changes = row_changes(a, b, ["id"])
        part = lambda *kinds: changes.filter(F.col("change").isin(*kinds)).drop("change")
        assert rows_of(a.exceptAll(part("deleted", "before")).unionAll(part("inserted", "after"))) == rows_of(b)
        assert sorted(r.change for r in changes.collect()) == ["after", "after", "before", "before", "deleted", "inserted"]
    assert row_changes(older, older, ["id"]).count() == 0


def test_an_insert_that_runs_again_under_its_id_adds_nothing(spark):
    database = f"inserts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_path(spark, 'inserts')}'")
    rows = spark.createDataFrame([(i, f"n{i}") for i in range(1, 9)], "id BIGINT, name STRING")
    insert = lambda where, append_id=None: insert_select(spark, f"{database}.t", "id BIGINT, name STRING", rows, where, append_id)
    assert insert("id = 1", "first").count() == 1
    assert insert("id BETWEEN 1 AND 2 OR id BETWEEN 7 AND 8", "second").count() == 5
    assert insert("id BETWEEN 1 AND 2 OR id BETWEEN 7 AND 8", "second").count() == 5  # stopped and run again
    assert insert("id = 1").count() == 6  # meant as a second insert
    assert insert("id > 99").count() == 6
    assert sorted(r.id for r in insert("id > 99", "first").collect()) == [1, 1, 2, 7, 8]


def test_running_statistics_stay_close_to_exact_ones(spark, data_root):
    d = tables(data_root, "odd")
    laps = duck(d).sql("""
        WITH l AS (SELECT DISTINCT l.*, circuitId FROM lap_times l JOIN (SELECT DISTINCT raceId, circuitId, file_date FROM races) USING (raceId, file_date)
                   WHERE circuitId IS NOT NULL), days AS (SELECT DISTINCT file_date AS day FROM lap_times)
        SELECT day, circuitId, driverId, milliseconds FROM l JOIN days ON file_date <= day""").fetchall()
    groups = {}
    for day, circuit, driver, ms in laps:
        groups.setdefault((day, circuit), []).append((driver, ms))
    found = {(r.file_date, r.circuit_id): r for r in jobs.running_circuit_statistics(spark, d).collect()}
    assert set(found) == set(groups)
    for key, rows in groups.items():
        times, drivers = [ms for _, ms in rows if ms is not None], len({driver for driver, _ in rows})
        got = found[key]
        assert got.laps == len(rows) and abs(got.drivers - drivers) <= 0.05 * drivers
        if not times:
            assert got.median_ms is None
            continue
        assert got.median_ms in times
        assert sum(t < got.median_ms for t in times) <= 0.52 * len(times) and sum(t > got.median_ms for t in times) <= 0.52 * len(times)


def test_adding_a_drop_again_changes_no_summary(spark):
    # Made-up laps: the second drop has none at circuit 9.
    laps = {"d1": [(1, 5, 1, 90), (1, 5, 1, 90), (2, 6, 1, None)], "d2": [(1, 5, 2, 80), (3, 7, 1, 70)]}
    races = spark.createDataFrame([(1, 8), (2, 9), (3, None)], "raceId BIGINT, circuitId BIGINT")
    path = fresh_path(spark, "summaries")
    stored = lambda: [tuple(r) for r in read_table(spark, path, SUMMARY_SCHEMA).select("file_date", "circuit_id", "laps", "timed").orderBy("file_date", "circuit_id").collect()]
    for drop in ("d1", "d2", "d2"):
        add_drop(spark, path, drop, spark.createDataFrame(laps[drop], "raceId BIGINT, driverId BIGINT, lap INT, milliseconds INT"), races)
    assert stored() == [("d1", 8, 1, 1), ("d1", 9, 1, 0), ("d2", 8, 2, 2), ("d2", 9, 1, 0)]


def test_a_missing_name_is_no_total(spark, data_root):
    from pitwall.plans.analysis import SCORING_LEVELS, scoring_totals
    rows = presentation(spark, tables(data_root, "odd")).calculated_race_results()
    totals = scoring_totals(rows).groupBy("level").agg(F.sum("total_races").alias("n"), F.sum("total_points").alias("p")).collect()
    assert {r.level for r in totals} == set(SCORING_LEVELS) and len({(r.n, r.p) for r in totals}) == 1
