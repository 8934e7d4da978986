import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.operators import merge
from pitwall.operators.versions import VersionError, VersionedTable, adopt_parquet

SCHEMA = "id BIGINT, name STRING"


@pytest.fixture
def table(spark):
    t = VersionedTable.create(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    t.commit(merge.upsert(t.current(), rows, ["id"]), "MERGE")
    t.commit(merge.upsert(t.current(), spark.createDataFrame([(2, "B"), (3, "c")], SCHEMA), ["id"]), "MERGE")
    return t


def test_every_version_reads_back(table):
    assert table.version(0).count() == 0
    assert sorted(map(tuple, table.version(1).collect())) == [(1, "a"), (2, "b")]
    assert sorted(map(tuple, table.version(2).collect())) == [(1, "a"), (2, "B"), (3, "c")]
    with pytest.raises(VersionError):
        table.version(7)


def test_history_lists_operations_and_rows(table):
    hist = sorted((r.version, r.operation, r.rows) for r in table.history().collect())
    assert hist == [(0, "CREATE", 0), (1, "MERGE", 2), (2, "MERGE", 3)]
    times = [r.committed_at for r in table.log().orderBy("version").collect()]
    assert times == sorted(times)


def test_as_of_time_picks_latest_version_at_or_before(table):
    t1 = table.log().filter(F.col("version") == 1).first().committed_at
    assert table.as_of(t1).count() == 2
    with pytest.raises(VersionError):
        table.as_of(dt.datetime(2000, 1, 1))


def test_purge_keeps_current_and_erases_expired(table):
    assert table.purge(retain_hours=168) == []
    assert table.purge(retain_hours=0) == [0, 1]
    with pytest.raises(VersionError):
        table.version(1)
    assert table.current().count() == 3
    readable = {r.version: r.readable for r in table.readable().collect()}
    assert readable == {0: False, 1: False, 2: True}
    assert {r.version: r.rows for r in table.history().collect()}[1] is None


def test_adopting_twice_adds_no_version(spark):
    plain = tempfile.mkdtemp(prefix="plain-") + "/p"
    spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA).write.parquet(plain)
    adopted = adopt_parquet(spark, plain)
    again = adopt_parquet(spark, adopted.root)
    assert again.current_version() == 0
    assert sorted(map(tuple, again.version(0).collect())) == [(1, "a"), (2, "b")]
