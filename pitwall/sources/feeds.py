"""Declared feeds: schema, delivery format, keys and processed layout.

Every delivery ("drop") holds the eight feeds of one ``file_date``. The
schemas below are the columns and types the feeds declare; every id is a
BIGINT. A drop can be read from delivered text files (``DeliveryFolder``)
or from landed Parquet tables that hold all drops side by side with a
``file_date`` column (``LandedTables``); both return the declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=None)
def ddl_struct(ddl: str) -> T.StructType:
    """The struct type of a DDL column list, as Spark parses it."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return spark.createDataFrame([], ddl).schema


@dataclass(frozen=True)
class FeedSpec:
    """What one feed looks like on delivery and in the processed layer."""

    name: str
    schema: str
    delivery: str
    file_name: str
    renames: dict = field(default_factory=dict)
    dropped: tuple = ()
    feed_keys: tuple = ()
    keys: tuple = ()
    partition: str | None = None

    @property
    def struct(self) -> T.StructType:
        return ddl_struct(self.schema)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]

    @property
    def is_fact(self) -> bool:
        return bool(self.keys)


# Feed column -> processed column renames, per feed.
CIRCUITS = FeedSpec(
    name="circuits",
    schema=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING"),
    delivery="csv", file_name="circuits.csv",
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "country": "race_country",
             "lat": "latitude", "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
)
RACES = FeedSpec(
    name="races",
    schema=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING"),
    delivery="csv", file_name="races.csv",
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("date", "time", "url"),
    partition="race_year",
)
CONSTRUCTORS = FeedSpec(
    name="constructors",
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    delivery="json", file_name="constructors.json",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
)
DRIVERS = FeedSpec(
    name="drivers",
    schema=("driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"),
    delivery="json", file_name="drivers.json",
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
)
RESULTS = FeedSpec(
    name="results",
    schema=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
            "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed FLOAT, statusId INT"),
    delivery="json", file_name="results.json",
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    dropped=("statusId",),
    feed_keys=("resultId", "raceId"),
    keys=("result_id", "race_id"),
    partition="race_bucket",
)
PIT_STOPS = FeedSpec(
    name="pit_stops",
    schema=("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
            "milliseconds INT"),
    delivery="json_multiline", file_name="pit_stops.json",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    feed_keys=("raceId", "driverId", "stop"),
    keys=("race_id", "driver_id", "stop"),
    partition="race_bucket",
)
LAP_TIMES = FeedSpec(
    name="lap_times",
    schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    delivery="csv_folder", file_name="lap_times",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    feed_keys=("raceId", "driverId", "lap"),
    keys=("race_id", "driver_id", "lap"),
    partition="race_bucket",
)
QUALIFYING = FeedSpec(
    name="qualifying",
    schema=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING"),
    delivery="json_folder", file_name="qualifying",
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    feed_keys=("qualifyId", "raceId"),
    keys=("qualify_id", "race_id"),
    partition="race_bucket",
)

FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


class LandedTables:
    """All drops of every feed as Parquet tables, one per feed, with ``file_date``.

    ``root`` holds ``<feed>.parquet``. Reads project to the declared schema,
    so the ``file_date`` filter and column pruning reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._dates: list[str] | None = None

    def table(self, feed: str) -> DataFrame:
        spec = FEEDS[feed]
        df = self.spark.read.parquet(f"{self.root}/{feed}.parquet")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.struct.fields],
                         F.col("file_date").cast("string").alias("file_date"))

    def all_drops(self, feed: str) -> DataFrame:
        """Every row of every drop, declared columns plus ``file_date``."""
        return self.table(feed)

    def read_drop(self, feed: str, file_date: str) -> DataFrame:
        """One drop in the declared schema (without ``file_date``)."""
        spec = FEEDS[feed]
        return self.table(feed).filter(F.col("file_date") == F.lit(file_date)).select(*spec.columns)

    def file_dates(self) -> list[str]:
        """Every drop date present in any feed, ascending (read once per instance)."""
        if self._dates is None:
            dates = None
            for feed in FEEDS:
                part = self.spark.read.parquet(f"{self.root}/{feed}.parquet").select("file_date")
                dates = part if dates is None else dates.unionByName(part)
            self._dates = sorted(r.file_date for r in dates.distinct().collect() if r.file_date is not None)
        return list(self._dates)


class DeliveryFolder:
    """Delivered text files under ``root/<file_date>/<feed file>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{FEEDS[feed].file_name}"

    def read_drop(self, feed: str, file_date: str) -> DataFrame:
        from pitwall.sources.files import read_delivery
        return read_delivery(self.spark, FEEDS[feed], self.path(feed, file_date))

    def all_drops(self, feed: str) -> DataFrame:
        dates = self.file_dates()
        frames = [self.read_drop(feed, d).withColumn("file_date", F.lit(d)) for d in dates]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def file_dates(self) -> list[str]:
        listing = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(self.root).select("path"))
        found = listing.select(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1).alias("d"))
        return sorted(r.d for r in found.distinct().collect() if r.d)
