"""Shape delivered feed rows into processed rows, and the processed state after drops.

``shape`` renames, derives and stamps one feed's rows (one drop or many,
each row keeping its ``file_date``). ``reduce_drops`` applies the per-drop
load rules: results keep the lowest result id per race and driver, other
facts collapse identical repeats. The state of a fact table after a series
of upserts is the latest drop's row per load key; a dimension table holds
the last drop's rows. These pure functions give the same tables as loading
the drops one by one, in one shuffle.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import clock_column, full_name, race_bucket, race_start
from pitwall.operators.dedupe import distinct_rows, latest_per_key, lowest_per_key
from pitwall.sources.feeds import FEEDS

AUDIT = ("ingestion_date", "data_source", "file_date")

# Processed column order of every table (audit columns follow).
PROCESSED_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "race_country", "latitude",
                 "longitude", "altitude"],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "race_time"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"],
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
                "position_text", "position_order", "points", "laps", "time", "milliseconds",
                "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed"],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds"],
    "qualifying": ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
                   "q1", "q2", "q3"],
}


def output_columns(feed: str) -> list[str]:
    """Columns a user sees: processed columns and audit columns (no storage bucket)."""
    return PROCESSED_COLUMNS[feed] + list(AUDIT)


def shape(feed: str, rows: DataFrame, data_source: str,
          clock: _dt.datetime | str | None = None) -> DataFrame:
    """Processed rows of a feed from declared-schema rows carrying ``file_date``."""
    spec = FEEDS[feed]
    derived = {}
    if feed == "races":
        derived["race_time"] = race_start(F.col("date"), F.col("time"))
    if feed == "drivers":
        derived["name"] = full_name(F.col("name.forename"), F.col("name.surname"))
    exprs = []
    for target in PROCESSED_COLUMNS[feed]:
        if target in derived:
            exprs.append(derived[target].alias(target))
            continue
        source = next((k for k, v in spec.renames.items() if v == target), target)
        exprs.append(F.col(source).alias(target))
    exprs += [clock_column(clock).alias("ingestion_date"),
              F.lit(data_source).cast("string").alias("data_source"),
              F.col("file_date").cast("string").alias("file_date")]
    out = rows.select(*exprs)
    if spec.is_fact:
        out = out.withColumn("race_bucket", race_bucket(F.col("race_id")))
    return out


def reduce_drops(feed: str, shaped: DataFrame) -> DataFrame:
    """Apply the per-drop load rules to shaped rows of one or more drops."""
    spec = FEEDS[feed]
    if feed == "results":
        return lowest_per_key(shaped, ["file_date", "race_id", "driver_id"], "result_id")
    if spec.is_fact:
        return distinct_rows(shaped, ["file_date", *spec.keys])
    return shaped


def fact_state(feed: str, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A fact table after upserting the rows' drops in date order.

    Results must have been reduced per drop; copies within a drop of any other feed may stay.
    """
    return latest_per_key(rows, list(FEEDS[feed].keys), columns=columns)


def dimension_state(shaped: DataFrame, drop: str) -> DataFrame:
    """A dimension table after loading ``drop``: exactly that drop's rows."""
    return shaped.filter(F.col("file_date") == F.lit(drop))


class ProcessedState:
    """Processed tables after drops up to ``up_to`` (default: every drop), computed lazily.

    ``source`` is anything with ``all_drops(feed)`` and ``file_dates()``, such
    as ``LandedTables`` or ``DeliveryFolder``.
    """

    def __init__(self, source, data_source: str = "feeds", up_to: str | None = None,
                 clock: _dt.datetime | str | None = None):
        self.source = source
        self.data_source = data_source
        self.clock = clock
        self.up_to = up_to

    @cached_property
    def drops(self) -> list[str]:
        """Dates of the drops, read when a dimension is first needed."""
        return [d for d in self.source.file_dates() if self.up_to is None or d <= self.up_to]

    def shaped(self, feed: str) -> DataFrame:
        rows = self.source.all_drops(feed)
        if self.up_to is not None:
            rows = rows.filter(F.col("file_date") <= F.lit(self.up_to))
        return shape(feed, rows, self.data_source, self.clock)

    def _needed(self, feed: str, columns) -> list[str] | None:
        if columns is None:
            return None
        spec = FEEDS[feed]
        extra = ["file_date", "race_bucket"] if spec.is_fact else ["file_date"]
        if feed == "results":
            extra += ["result_id", "race_id", "driver_id"]
        return list(dict.fromkeys([*spec.keys, *columns, *extra]))

    def reduced(self, feed: str, columns=None) -> DataFrame:
        """Per-drop load batches of a fact feed, each row tagged with its drop.

        ``columns`` limits the rows to what the caller reads (keys and drop
        stay), so the scan reads only those columns.
        """
        shaped = self.shaped(feed)
        needed = self._needed(feed, columns)
        if needed is not None:
            shaped = shaped.select(*needed)
        return reduce_drops(feed, shaped)

    def table(self, feed: str, columns=None) -> DataFrame:
        """The processed table ``feed`` as the drop-by-drop loads leave it.

        Laps and pit stops come dealt by race and driver. A driver's laps in one race are few, and most
        work on them groups by race and driver, so this one shuffle serves it all.
        """
        if FEEDS[feed].is_fact:
            rows = self.reduced(feed, columns) if feed == "results" else self.shaped(feed)
            if feed in ("lap_times", "pit_stops"):
                rows = rows.repartition("race_id", "driver_id")
            return fact_state(feed, rows, columns or output_columns(feed))
        if not self.drops:
            return self.shaped(feed).limit(0)
        out = dimension_state(self.shaped(feed), self.drops[-1])
        return out if columns is None else out.select(*columns)

    def source_rows(self, feed: str) -> DataFrame:
        """The delivered rows of the last drop, in the feed's declared columns."""
        rows = self.source.all_drops(feed)
        return rows.filter(F.col("file_date") == F.lit(self.drops[-1] if self.drops else ""))

    def dimension_drops(self, feed: str) -> DataFrame:
        """Every drop's dimension rows; joining on (id, file_date) gives each batch its own drop."""
        return self.shaped(feed)
