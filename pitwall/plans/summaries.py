"""Figures over all laps so far, kept up to date from stored summaries instead of old laps.

After each drop, a table keeps one summary per circuit: an exact count, a HyperLogLog sketch of the drivers and a
KLL sketch of the lap times. The next drop's summaries merge with those of the drop before, so adding a drop reads
its own laps only. Each drop's summaries are a partition of their own, which adding it again replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.partitions import overwrite_partitions, read_table, table_exists

SUMMARY_SCHEMA = "circuit_id BIGINT, laps BIGINT, timed BIGINT, drivers BINARY, times BINARY, file_date STRING"
#: Size of the sketches: standard errors of about 0.8 % in the number of drivers and 0.5 % in a lap's rank.
DRIVER_BITS, TIME_SIZE = 14, 800


def summarize(laps: DataFrame, races: DataFrame) -> DataFrame:
    """One drop's summary per circuit. Copies of a lap count once; laps whose race or circuit is unknown are left out."""
    venues = races.select("raceId", "circuitId").filter("circuitId IS NOT NULL").dropDuplicates(["raceId"])
    rows = laps.dropDuplicates(["raceId", "driverId", "lap"]).join(venues, "raceId")
    return rows.groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("laps"), F.count("milliseconds").alias("timed"),
        F.hll_sketch_agg("driverId", DRIVER_BITS).alias("drivers"),
        F.expr(f"kll_sketch_agg_bigint(milliseconds, {TIME_SIZE})").alias("times"))


def add_drop(spark: SparkSession, path: str, file_date: str, laps: DataFrame, races: DataFrame) -> None:
    """Store the summaries as they are after the drop of ``file_date``, from its rows and the summaries before it.

    Drops are added in order of date. After a change to an earlier drop, the later ones must be added again.
    """
    parts = summarize(laps, races)
    if table_exists(spark, path):
        stored = read_table(spark, path, SUMMARY_SCHEMA).filter(F.col("file_date") < F.lit(file_date))
        before = stored.agg(F.max("file_date")).first()[0]
        parts = parts.unionByName(stored.filter(F.col("file_date") == F.lit(before)).drop("file_date"))
    merged = parts.groupBy("circuit_id").agg(
        F.sum("laps").alias("laps"), F.sum("timed").alias("timed"), F.hll_union_agg("drivers").alias("drivers"),
        F.expr("kll_merge_agg_bigint(times)").alias("times"))
    overwrite_partitions(spark, merged.withColumn("file_date", F.lit(file_date)), path, "file_date")


def circuit_statistics(summaries: DataFrame) -> DataFrame:
    """Per drop and circuit: laps so far, about how many drivers drove them, and about their median time."""
    median = F.when(F.col("timed") > 0, F.expr("kll_sketch_get_quantile_bigint(times, 0.5D)"))
    return summaries.select("file_date", "circuit_id", "laps", F.hll_sketch_estimate("drivers").alias("drivers"), median.cast("int").alias("median_ms"))
