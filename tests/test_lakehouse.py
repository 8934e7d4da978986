"""Loading drops one by one equals the one-plan state; replays and partition layout are safe."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.jobs import loads
from pitwall.jobs.common import landed, presentation, processed
from pitwall.operators import partitions
from pitwall.plans.lakehouse import PROCESSED_TABLES, Lakehouse
from tests.conftest import tables

CLOCK = "2024-01-01 00:00:00"


def _same(a, b, drop=()):
    cols = [c for c in a.columns if c not in drop]
    key = repr
    return sorted(map(tuple, a.select(*cols).collect()), key=key) == sorted(
        map(tuple, b.select(*cols).collect()), key=key)


@pytest.fixture(scope="module")
def rebuilt(spark, data_root):
    d = tables(data_root, "odd")
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)
    lh.rebuild_layers(landed(spark, d))
    return d, lh


def test_drop_by_drop_equals_one_plan_state(spark, rebuilt):
    d, lh = rebuilt
    p = processed(spark, d)
    for t in PROCESSED_TABLES:
        assert _same(lh.processed(t), p.table(t).select(*lh.processed(t).columns), ("ingestion_date",)), t
    pres = presentation(spark, d)
    assert _same(lh.presentation("race_results"), pres.race_results(), ("created_date",))
    assert _same(lh.presentation("driver_standings"), pres.driver_standings())
    assert _same(lh.presentation("constructor_standings"), pres.constructor_standings())
    assert _same(lh.presentation("calculated_race_results"), pres.calculated_race_results(),
                 ("created_date", "updated_date"))


def test_no_duplicate_processed_keys_after_load(spark, rebuilt):
    _, lh = rebuilt
    dup = lh.processed("results").groupBy("result_id", "race_id").count().filter("count > 1")
    assert dup.count() == 0


def test_replaying_a_drop_changes_nothing_but_audit_times(spark, rebuilt):
    d, lh = rebuilt
    src = landed(spark, d)
    last = src.file_dates()[-1]
    before = {t: lh.processed(t).drop("ingestion_date") for t in ("results", "lap_times")}
    snap = {t: sorted(map(tuple, df.collect()), key=repr) for t, df in before.items()}
    lh.ingest_feed(src, "results", last)
    lh.ingest_feed(src, "lap_times", last)
    for t in snap:
        assert sorted(map(tuple, lh.processed(t).drop("ingestion_date").collect()), key=repr) == snap[t]


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_a_load_leaves_untouched_buckets_alone(spark):
    # Made-up lap rows in two race buckets; the second drop only touches bucket 0.
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)

    class Src:
        def read_drop(self, feed, file_date):
            rows = {"d1": [(5, 1, 1, 1, "1:30.000", 90000), (2005, 1, 1, 1, "1:31.000", 91000)],
                    "d2": [(5, 1, 2, 1, "1:29.000", 89000)]}[file_date]
            return spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, position INT, "
                                               "time STRING, milliseconds INT")

    lh.ingest_feed(Src(), "lap_times", "d1")
    path = lh.path("processed", "lap_times")
    untouched = {f: t for f, t in _files(path).items() if "race_bucket=2" in f}
    lh.ingest_feed(Src(), "lap_times", "d2")
    after = _files(path)
    assert untouched and all(after.get(f) == t for f, t in untouched.items())
    assert lh.processed("lap_times").count() == 3


def test_a_load_stopped_while_it_publishes_loses_no_rows(spark, monkeypatch):
    # Made-up laps; the second load stops after the old bucket is gone and before the new one is in place.
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)

    class Src:
        def read_drop(self, feed, file_date):
            rows = {"d1": [(5, 1, 1, 1, "1:30.000", 90000), (6, 1, 1, 1, "1:31.000", 91000)],
                    "d2": [(5, 1, 2, 1, "1:29.000", 89000)]}[file_date]
            return spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, position INT, "
                                               "time STRING, milliseconds INT")

    lh.ingest_feed(Src(), "lap_times", "d1")
    path = lh.path("processed", "lap_times")

    def stop(*_):
        os.rename(f"{path}/race_bucket=0", tempfile.mkdtemp(prefix="lost-") + "/bucket")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "_replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            lh.ingest_feed(Src(), "lap_times", "d2")
    assert lh.ingest_feed(Src(), "lap_times", "d2") == 1
    rows = lh.processed("lap_times").select("race_id", "lap").collect()
    assert sorted(map(tuple, rows)) == [(5, 1), (5, 2), (6, 1)]


def test_an_empty_fact_drop_changes_no_table(spark):
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)

    class Src:
        def read_drop(self, feed, file_date):
            rows = [(1, 1, 1, 1, 1, "1", 1)] if file_date == "d1" else []
            return spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, stop INT, lap INT, "
                                               "time STRING, duration STRING, milliseconds INT")

    lh.ingest_feed(Src(), "pit_stops", "d1")
    before = _files(lh.path("processed", "pit_stops"))
    assert lh.ingest_feed(Src(), "pit_stops", "d2") == 0
    assert _files(lh.path("processed", "pit_stops")) == before


def test_ambiguous_upsert_leaves_the_table_unchanged(spark):
    from pitwall.operators.tables import upsert_into
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    schema = "id BIGINT, v STRING, p INT"
    spark.createDataFrame([(1, "a", 0), (2, "b", 1)], schema).write.partitionBy("p").parquet(path)
    before = _files(path)
    batch = spark.createDataFrame([(1, "x", 0), (1, "y", 0)], schema)
    with pytest.raises(PySparkException):
        upsert_into(spark, path, batch, ["id"], "p")
    assert _files(path) == before


def test_delete_removes_emptied_partitions(spark):
    from pitwall.operators.tables import delete_from
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    schema = "id BIGINT, v INT, p INT"
    spark.createDataFrame([(1, 20, 0), (2, 20, 1), (3, 5, 1), (4, None, 2)], schema).write.partitionBy(
        "p").parquet(path)
    delete_from(spark, path, schema, "p", F.col("v") > 10)
    assert sorted(os.listdir(path)) == ["._SUCCESS.crc", "_SUCCESS", "p=1", "p=2"] or "p=0" not in os.listdir(path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [3, 4]


def test_load_up_to_a_drop_with_a_source_label(spark, data_root):
    d = tables(data_root, "sf0.001")
    second = landed(spark, d).file_dates()[1]
    loaded = loads.ingest_pit_stops(spark, d, up_to=second, data_source="timing")
    expected = processed(spark, d, up_to=second).table("pit_stops")
    assert {r.data_source for r in loaded.collect()} == {"timing"}
    assert _same(loaded, expected, ("ingestion_date", "data_source"))


@pytest.mark.parametrize("few", [0, 10])
def test_a_load_replaces_known_laps_however_many_there_are(spark, monkeypatch, few):
    from pitwall.plans import lakehouse
    monkeypatch.setattr(lakehouse, "FEW_KEYS", few)
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)

    class Src:  # made-up laps, some without a driver
        def read_drop(self, feed, file_date):
            rows = {"d1": [(5, 1, 1, 1, "a", 1), (5, None, 1, 1, "b", 2), (6, 1, 1, 1, "c", 3)],
                    "d2": [(5, 1, 1, 2, "d", 4), (5, None, 1, 1, "e", 5)]}[file_date]
            return spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, position INT, "
                                               "time STRING, milliseconds INT")

    for drop in ("d1", "d2"):
        lh.ingest_feed(Src(), "lap_times", drop)
    assert sorted(r.time for r in lh.processed("lap_times").collect()) == ["b", "c", "d", "e"]


@pytest.mark.parametrize("few", [3, 500_000])
def test_few_late_laps_leave_the_stored_files_of_their_bucket_alone(spark, monkeypatch, few):
    from pitwall.plans import lakehouse
    monkeypatch.setattr(lakehouse, "FEW_KEYS", few)
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)

    class Src:  # made-up laps in three buckets: d2 adds to all of them, d3 replaces a lap of the second
        def read_drop(self, feed, file_date):
            rows = {"d1": [(race, 1, lap, 1, "a", 1) for race in (5, 1005, 2005) for lap in range(50)],
                    "d2": [(race, 1, lap, 1, "b", 2) for race in (5, 1005, 2005) for lap in (50, 51)],
                    "d3": [(5, 1, 52, 1, "c", 3), (1005, 1, 50, 1, "c", 3)]}[file_date]
            return spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, position INT, "
                                               "time STRING, milliseconds INT")

    path = lh.path("processed", "lap_times")
    lh.ingest_feed(Src(), "lap_times", "d1")
    first = _files(path)
    assert lh.ingest_feed(Src(), "lap_times", "d2") == 6
    second = _files(path)
    assert first.items() <= second.items()
    for _ in range(2):  # the second time all rows of the drop are known
        assert lh.ingest_feed(Src(), "lap_times", "d3") == 2
        kept = {f for f, t in _files(path).items() if second.get(f) == t}
        assert {f for f in second if "race_bucket=2" in f} <= kept and not any("race_bucket=1" in f for f in kept)
        found = sorted((r.race_id, r.lap, r.time) for r in lh.processed("lap_times").collect())
        expected = {(race, lap): "a" if lap < 50 else "b" for race in (5, 1005, 2005) for lap in range(52)}
        expected |= {(5, 52): "c", (1005, 50): "c"}
        assert found == sorted((*key, time) for key, time in expected.items())


def test_a_large_load_is_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    from pitwall.plans import lakehouse
    monkeypatch.setattr(lakehouse, "ROWS_PER_TASK", 100)
    lh = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), clock=CLOCK)

    class Src:  # made-up laps of one bucket; they take a few kilobytes, so by bytes alone one task would get them all
        def read_drop(self, feed, file_date):
            laps = spark.range(2000).select((F.col("id") % 40).alias("raceId"), F.floor(F.col("id") / 200).alias("driverId"), F.col("id").cast("int").alias("lap"))
            return laps.withColumns({"position": F.lit(1), "time": F.lit("1:30.000"), "milliseconds": F.lit(90000)})

    assert lh.ingest_feed(Src(), "lap_times", "d1") == 2000
    by_task = lh.processed("lap_times").groupBy(F.input_file_name()).count().collect()
    assert len(by_task) >= 20 and max(r["count"] for r in by_task) <= 200
