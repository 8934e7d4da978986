"""Shared set-up of the jobs: the landed tables and their processed state."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitwall.plans.presentation import PresentationState
from pitwall.plans.processed import ProcessedState
from pitwall.sources.feeds import LandedTables

DATA_SOURCE = "feeds"


def landed(spark: SparkSession, tables_dir: str) -> LandedTables:
    return LandedTables(spark, tables_dir)


def processed(spark: SparkSession, tables_dir: str, up_to: str | None = None) -> ProcessedState:
    """Processed tables after every drop (or drops up to ``up_to``)."""
    return ProcessedState(landed(spark, tables_dir), DATA_SOURCE, up_to=up_to)


def presentation(spark: SparkSession, tables_dir: str, up_to: str | None = None) -> PresentationState:
    """Presentation tables after every drop (or drops up to ``up_to``)."""
    return PresentationState(processed(spark, tables_dir, up_to))
