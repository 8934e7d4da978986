"""Catalog job over the landed circuits feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.common import landed
from pitwall.jobs.reference_sql import PROCESSED
from pitwall.sources.files import register_tables as register


def register_tables(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Store one drop's circuits (default: the first) four ways and count each back."""
    src = landed(spark, tables_dir)
    drop = file_date or src.file_dates()[0]
    return register(spark, src.all_drops("circuits").filter(F.col("file_date") == F.lit(drop)))


REGISTER_TABLES_SQL = PROCESSED + """,
first AS (SELECT * FROM circuits WHERE file_date = (SELECT min(file_date) FROM all_drops))
SELECT 'external' AS kind, count(*) AS rows FROM first
UNION ALL SELECT 'location', count(*) FROM first
UNION ALL SELECT 'managed', count(*) FROM first
UNION ALL SELECT 'query', count(*) FROM first WHERE alt > 1000"""
