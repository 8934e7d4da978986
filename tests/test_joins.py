"""Joins that deal frequent keys over several tasks give what plain joins give."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators.joins import frequent_keys, split_join
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def sides(spark):
    """Two thirds of the rows share key 1 and some have none; key 3 stands twice on the other side, key 0 nowhere."""
    i = F.col("id")
    rows = spark.range(3000).select(
        F.when(i % 3 != 0, 1).when(i % 5 != 0, i % 100).alias("a"), (i % 2).cast("string").alias("b"), (i % 7).alias("v"))
    others = spark.createDataFrame([(1, "0", "x"), (1, "1", "y"), (3, "1", "z"), (3, "1", "zz"), (None, "0", "n"), (500, "0", "w")], "a long, b string, w string")
    return rows, others


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_a_plain_join(sides, how):
    rows, others = sides
    assert frequent_keys(rows, F.xxhash64("a", "b"), 8)
    assert rows_of(split_join(rows, others, ["a", "b"], how)) == rows_of(rows.join(others, ["a", "b"], how))


def test_rows_of_a_frequent_key_lie_in_several_partitions(sides):
    rows, _ = sides
    names = rows.sparkSession.createDataFrame([(1, "x")], "a long, name string")
    joined = split_join(rows, names.hint("merge"), "a")
    assert joined.count() == rows.filter("a = 1").count()
    settings = {"spark.sql.adaptive.enabled": "false"}
    spark = rows.sparkSession
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert joined.select(F.spark_partition_id().alias("p"), "name").distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_even_keys_and_empty_tables(spark, sides):
    rows, others = sides
    assert frequent_keys(spark.range(1000), F.xxhash64("id"), 8) == {}
    assert split_join(rows.limit(0), others, "a").count() == 0
    assert split_join(rows, others.limit(0).select("a", "w"), "a", "left").filter("w is null").count() == 3000


def test_full_joins_are_refused(sides):
    with pytest.raises(ValueError):
        split_join(*sides, "a", "full_outer")
