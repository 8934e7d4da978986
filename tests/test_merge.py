import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.operators import merge

SCHEMA = "id BIGINT, v STRING, n INT"


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "null-key", 3)], SCHEMA)
    source = spark.createDataFrame([(2, None, 20), (4, "d", 4), (4, "d2", 40), (None, "src-null", 5)], SCHEMA)
    out = sorted(map(tuple, merge.upsert(target, source, ["id"]).collect()), key=repr)
    # NULL in the source overwrites; unmatched repeats are all inserted; NULL keys never match.
    assert out == sorted([(1, "a", 1), (2, None, 20), (None, "null-key", 3), (4, "d", 4), (4, "d2", 40),
                          (None, "src-null", 5)], key=repr)


def test_upsert_fails_on_ambiguous_match(spark):
    target = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 2), (1, "y", 3)], SCHEMA)
    with pytest.raises(PySparkException):
        merge.upsert(target, source, ["id"]).collect()


def test_merge_columns_updates_listed_columns_and_stamps(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    source = spark.createDataFrame([(2, "B", 99), (3, "c", 3)], SCHEMA)
    out = merge.merge_columns(target, source, ["id"], update={"v": F.col("s.v")},
                              insert={"id": F.col("s.id"), "n": F.col("s.n")})
    assert sorted(map(tuple, out.collect()), key=repr) == [(1, "a", 1), (2, "B", 2), (3, None, 3)]


def test_merge_columns_accepts_sql_and_lambdas(spark):
    target = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "z", 5)], SCHEMA)
    out = merge.merge_columns(target, source, ["id"], update={"n": "t.n + s.n", "v": lambda t, s: s("v")},
                              insert={})
    assert out.collect()[0] == (1, "z", 6)


def test_update_where_uses_old_values_and_skips_null(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 12)], SCHEMA)
    out = merge.update_where(df, {"n": F.lit(11) - F.col("n"), "v": F.concat(F.col("v"), F.col("n"))},
                             F.col("n") <= 10)
    assert sorted(map(tuple, out.collect())) == [(1, "a5", 6), (2, "b", None), (3, "c", 12)]


def test_delete_where_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 12)], SCHEMA)
    out = merge.delete_where(df, F.col("n") > 10)
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_restore_missing_rows_only_inserts_absent_keys(spark):
    current = spark.createDataFrame([(1, "changed", 1)], SCHEMA)
    older = spark.createDataFrame([(1, "old", 1), (2, "deleted", 2)], SCHEMA)
    out = merge.restore_missing_rows(current, older, ["id"])
    assert sorted(map(tuple, out.collect())) == [(1, "changed", 1), (2, "deleted", 2)]
