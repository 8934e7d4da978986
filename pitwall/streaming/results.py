"""The results feed as a stream of drops, upserted into the processed results table.

A drop may arrive split over several micro-batches, and a later split can
hold a lower result id for a race and driver than an earlier one. So each
micro-batch first appends its rows to an arrivals table laid out by race
bucket, then recomputes the touched buckets of the results table from all
their arrivals with the batch load rules (lowest result id per race and
driver within a drop, then the latest drop per result). A replayed
micro-batch only adds identical rows, which the rules collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.partitions import read_table
from pitwall.plans.processed import fact_state, reduce_drops, shape
from pitwall.streaming.arrivals import recompute_sink


def start_results_upsert(results: DataFrame, table_root: str, checkpoint: str,
                         data_source: str = "feeds") -> StreamingQuery:
    """Run the upsert stream; the processed table is ``<table_root>/results``."""
    sink = recompute_sink(f"{table_root}/results", lambda arrived: fact_state("results", reduce_drops("results", arrived)))
    return (results.writeStream.foreachBatch(lambda batch, batch_id: sink(shape("results", batch, data_source), batch_id))
            .option("checkpointLocation", checkpoint).start())


def results_table(spark, table_root: str, schema) -> DataFrame:
    return read_table(spark, f"{table_root}/results", schema)
