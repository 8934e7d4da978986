"""Pit-stop stream counted in tumbling ten-lap windows per race.

Repeated rows count once and distinct drivers are counted, so the windows of
the races that a micro-batch touches are computed from all their arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.columns import race_bucket
from pitwall.streaming.arrivals import recompute_sink

WINDOW_LAPS = 10


def window_start(lap, width: int = WINDOW_LAPS):
    """First lap of the lap's window: laps 1-10 start at 1, 11-20 at 11, …"""
    return (F.lit(width) * F.floor((lap - 1) / F.lit(width)) + 1).cast("int")


def pit_windows(stops: DataFrame) -> DataFrame:
    """Per (race, window): stops, distinct drivers and their total time.

    A stop delivered again counts once, as its latest drop has it. Stops
    without a lap form one window without a start. Stops without a time add nothing; the total is NULL if none has one.
    """
    latest = stops.groupBy("race_bucket", "raceId", "driverId", "stop").agg(
        F.max(F.struct("file_date", "lap", "milliseconds")).alias("last"))
    return latest.groupBy("race_bucket", F.col("raceId").alias("race_id"), window_start(F.col("last.lap")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("stops"), F.count_distinct("driverId").alias("drivers"),
        F.sum("last.milliseconds").cast("bigint").alias("total_ms"))


def start_pit_windows(stops: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep a (race, window) table current, laid out by race bucket."""
    return (stops.withColumn("race_bucket", race_bucket(F.col("raceId"))).writeStream
            .foreachBatch(recompute_sink(table, pit_windows)).option("checkpointLocation", checkpoint).start())
