"""Approximate figures and samples for quick exploration of large tables.

Distinct drivers per season use HyperLogLog++ sketches, merged map-side;
seasons whose estimate is small are counted exactly. Lap-time quantiles use
Spark's Greenwald-Khanna summaries, which return values that occur in the
data. The sample keeps each row independently with a seeded hash, so it is
the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_drivers(results: DataFrame, races: DataFrame, rsd: float = 0.01,
                            exact_below: int = 1000) -> DataFrame:
    """Per season: exact result rows and an estimate of distinct drivers (exact when small)."""
    rows = results.select("race_id", "driver_id").join(races.select("race_id", "race_year"), "race_id")
    est = rows.groupBy("race_year").agg(F.count(F.lit(1)).alias("results"),
                                        F.approx_count_distinct("driver_id", rsd).alias("estimate"))
    margin = exact_below * (1 + 4 * rsd)
    small = est.filter(F.col("estimate") < F.lit(margin)).select("race_year")
    exact = (rows.join(small, "race_year", "left_semi").select("race_year", "driver_id").distinct()
             .groupBy("race_year").agg(F.count(F.lit(1)).alias("exact")))
    return est.join(exact, "race_year", "left").select(
        "race_year", "results", F.coalesce("exact", "estimate").cast("bigint").alias("drivers"))


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per race: exact lap count, approximate median and 90th percentile lap time.

    The rank error is at most laps / ``accuracy``.
    """
    ms = F.col("milliseconds")
    timed = lap_times.filter(ms.isNotNull())
    q = timed.groupBy("race_id").agg(F.count(F.lit(1)).alias("laps"),
                                     F.percentile_approx(ms, [0.5, 0.9], accuracy).alias("q"))
    return q.select("race_id", "laps", F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p90_ms"))


def bernoulli_keep(key, fraction: float, seed: int):
    """TRUE for a seeded pseudo-random ``fraction`` of keys, independent of partitioning."""
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(scale))
    return bucket < F.lit(int(fraction * scale))


def stratified_results_sample(results: DataFrame, races: DataFrame, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Results of known races, each kept with probability ``fraction`` in every season."""
    rows = results.join(races.select("race_id", "race_year"), "race_id")
    return rows.filter(bernoulli_keep(F.col("result_id"), fraction, seed)).select(
        "result_id", "race_id", "race_year", "driver_id", "position", "points")
