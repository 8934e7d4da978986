"""What held from which drop to which: histories of dimensions, and facts joined to them point by point in time.

A history row holds from ``valid_from`` up to, but not including, ``valid_to``, which is NULL while it holds.
Facts meet a dimension's rows by id where their intervals overlap, and take the common part. So no interval is
spread over its drops, and a join costs no more for a long history than for a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.feeds import DIMENSIONS, FEEDS

INTERVAL = ("valid_from", "valid_to")


def drop_calendar(*feeds: DataFrame) -> DataFrame:
    """valid_from and valid_to of each drop in any of the feeds: its date and that of the next one."""
    dates = reduce(DataFrame.unionByName, [f.select("file_date") for f in feeds]).filter("file_date IS NOT NULL").distinct()
    return dates.select(F.col("file_date").alias("valid_from"), F.lead("file_date").over(Window.orderBy("file_date")).alias("valid_to"))


def merge_intervals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn successive intervals of a key with the same values into one; NULL equals NULL, and text counts exactly.

    A key's intervals must not overlap. After a gap, the same values start a new row.
    """
    values = [c for c in rows.columns if c not in (*keys, *INTERVAL)]
    row, in_order = F.struct(F.lit(0).alias("_"), *values), Window.partitionBy(*keys).orderBy("valid_from")
    same = F.lag("valid_to").over(in_order).eqNullSafe(F.col("valid_from")) & F.lag(row).over(in_order).eqNullSafe(row)
    runs = rows.withColumn("_start", (~same).cast("int")).withColumn("_run", F.sum("_start").over(in_order))
    merged = runs.groupBy(*keys, "_run").agg(F.min_by(row, "valid_from").alias("_row"), F.min("valid_from").alias("valid_from"),
                                             F.max_by("valid_to", "valid_from").alias("valid_to"))
    return merged.select(*[F.col(c if c in (*keys, *INTERVAL) else f"_row.{c}") for c in rows.columns])


def drop_history(rows: DataFrame, keys: Sequence[str], calendar: DataFrame) -> DataFrame:
    """The history of a feed delivered in full with each drop: its columns, with an interval in place of ``file_date``."""
    held = rows.dropDuplicates([*keys, "file_date"]).withColumnRenamed("file_date", "valid_from").join(calendar, "valid_from")
    return merge_intervals(held.select(*[c for c in rows.columns if c != "file_date"], *INTERVAL), keys)


def dimension_history(feed: str, rows: DataFrame) -> DataFrame:
    """Every version of a dimension feed's rows, numbered per id, from all its drops."""
    key = FEEDS[feed].columns[0]
    versions = Window.partitionBy(key).orderBy("valid_from")
    return drop_history(rows, [key], drop_calendar(rows)).withColumn("version", F.row_number().over(versions))


def join_in_time(facts: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Facts with the history's columns, for each stretch of time in which both hold; without a match there is no row."""
    other = history.select(*[F.col(c).alias(f"_{c}" if c in INTERVAL else c) for c in history.columns])
    overlap = F.coalesce(F.col("valid_from") < F.col("_valid_to"), F.lit(True)) & F.coalesce(F.col("_valid_from") < F.col("valid_to"), F.lit(True))
    # The least of an open and a closed end is the closed one.
    return (facts.join(other, key).filter(overlap)
            .withColumns({c: pick(c, f"_{c}") for c, pick in zip(INTERVAL, (F.greatest, F.least))})
            .drop(*[f"_{c}" for c in INTERVAL]))


def upsert_history(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history of a table that each drop's rows are upserted into: a row holds until its key comes again."""
    following = F.lead("file_date").over(Window.partitionBy(*keys).orderBy("file_date"))
    return batches.withColumn("valid_to", following).withColumnRenamed("file_date", "valid_from")


def race_results_history(results: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every result with its race, circuit, driver and team names, and the drops between which this held.

    ``results`` are the batches that drops wrote to the results table, ``dimensions`` every drop's rows of the
    four dimension tables. A result without one of these after some drop is left out of that drop.
    """
    calendar = drop_calendar(results, *(dimensions[d] for d in DIMENSIONS))
    columns = {
        "races": ["race_id", "race_year", F.col("name").alias("race_name"), "circuit_id"],
        "circuits": ["circuit_id", F.col("location").alias("circuit_location")],
        "drivers": ["driver_id", F.col("name").alias("driver_name")],
        "constructors": ["constructor_id", F.col("name").alias("team")]}
    rows = upsert_history(results.select("result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "points", "file_date"),
                          ["result_id", "race_id"])
    for feed in columns:
        key = f"{feed[:-1]}_id"
        rows = join_in_time(rows, drop_history(dimensions[feed].select(*columns[feed], "file_date"), [key], calendar), key)
    shown = rows.select("result_id", "race_id", "race_year", "race_name", "circuit_location", "driver_name", "team", "grid",
                        "position", "points", *INTERVAL)
    return merge_intervals(shown, ["result_id", "race_id"])
