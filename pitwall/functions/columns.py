"""Column expressions used across ingestion, presentation and analysis.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the race-id range that forms one storage bucket of a fact table.
RACE_BUCKET_WIDTH = 1000


def clock_column(clock: _dt.datetime | str | None = None) -> Column:
    """The load time: the query's start time, or a fixed clock for reproducible runs."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def full_name(forename: Column, surname: Column) -> Column:
    """``forename surname``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(forename, F.lit(" "), surname)


def race_start(date: Column, time: Column) -> Column:
    """A race's start as a UTC timestamp from its date and ``HH:mm:ss`` text.

    NULL when the time is NULL, the text ``\\N``, or not a valid time of day
    (``25:70:00``, ``14h10``); a bad value never fails the job.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def race_bucket(race_id: Column, width: int = RACE_BUCKET_WIDTH) -> Column:
    """The storage bucket of a race id: a range of ``width`` consecutive ids."""
    return F.floor(race_id / F.lit(width)).cast("bigint")


def era_neutral_points(position: Column, places: int = 10) -> Column:
    """``places + 1 - position``: 10 for a win down to 1 for tenth."""
    return (F.lit(places + 1) - position).cast("int")


def truncate_points(points: Column) -> Column:
    """Feed points truncated toward zero, as an INT (4.5 becomes 4)."""
    return F.when(points.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(points >= 0, F.floor(points)).otherwise(F.ceil(points)).cast("int"))


def null_safe_differs(left: Column, right: Column) -> Column:
    """TRUE when two values differ, treating two NULLs as equal."""
    return ~left.eqNullSafe(right)


#: Times as feeds write them: laps as m:ss.SSS, and spans of any length as [m:]s.SSS.
LAP_TIME = r"^(\d{1,2}):([0-5]\d)\.(\d{3})\z"
TIME_SPAN = r"^(?:(\d+):)?([0-5]?\d)\.(\d{3})\z"


def span_ms(text: Column, pattern: str = TIME_SPAN) -> Column:
    """Milliseconds of a time text as a DOUBLE, so that no number of minutes overflows; NULL if it isn't one."""
    minutes, seconds, thousandths = [F.regexp_extract(text, pattern, i).try_cast("double") for i in (1, 2, 3)]
    return F.when(text.rlike(pattern), F.coalesce(minutes, F.lit(0.0)) * 60_000 + seconds * 1000 + thousandths)
