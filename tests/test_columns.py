import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, race_start, truncate_points
from pitwall.operators.dedupe import latest_per_key, lowest_per_key


def test_race_start_parses_good_times_and_nulls_bad_ones(spark):
    rows = [(dt.date(2020, 7, 5), "13:10:00"), (dt.date(2020, 7, 5), "\\N"), (dt.date(2020, 7, 5), None),
            (dt.date(2020, 7, 5), "25:70:00"), (dt.date(2020, 7, 5), "14h10")]
    df = spark.createDataFrame(rows, "date DATE, time STRING").select(race_start(F.col("date"), F.col("time")))
    got = [r[0] for r in df.collect()]
    assert got[0] == dt.datetime(2020, 7, 5, 13, 10)
    assert got[1:] == [None, None, None, None]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Bo", None)], "f STRING, s STRING")
    assert [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()] == ["Ann Lee", None]


def test_truncate_points_toward_zero(spark):
    df = spark.createDataFrame([(4.5,), (None,), (0.5,), (25.0,)], "p FLOAT")
    assert [r[0] for r in df.select(truncate_points(F.col("p"))).collect()] == [4, None, 0, 25]


def test_lowest_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 10, "d1"), (1, 7, "d1"), (1, 7, "d1"), (2, 3, "d2"), (2, 9, "d3")],
                               "k INT, id INT, file_date STRING")
    assert sorted(map(tuple, lowest_per_key(df, ["k"], "id").collect())) == [(1, 7, "d1"), (2, 3, "d2")]
    assert sorted(map(tuple, latest_per_key(df, ["k"]).collect()))[1] == (2, 9, "d3")
