"""The incremental lakehouse: load one drop at a time and refresh the presentation layer.

Layout under ``root``::

    _generations/                 append-only log: generation, created_at
    <generation>/processed/<table> eight processed tables
    <generation>/presentation/<table>  four presentation tables
    <generation>/rejects/<table>  rows left out for NULL or repeated keys

Dimensions are replaced whole on every load. Facts are upserted on their
load keys into partitions that are range buckets of ``race_id``. A drop that
only adds a few rows to a bucket puts them in files of their own. Only buckets
in which it replaces rows, or that it makes much larger, are merged, staged and
published again. Presentation
tables are laid out by ``race_year`` (calculated results by race bucket).

Every step is safe to rerun: upserts of the same batch give the same rows,
and a step first completes a publish that a stopped run left half done. Rebuilding
the layers writes a new generation and switches to it only when complete,
so earlier data is never removed by the rebuild itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import clock_column, race_bucket
from pitwall.operators.merge import merge_columns, upsert
from pitwall.operators.partitions import (
    finish_publish, partition_values, publish_partitions, read_table, remove_staged, small_reads, stage, table_exists, write_table,
)
from pitwall.operators.tables import in_partitions
from pitwall.plans.presentation import (
    CALCULATED_KEY, CALCULATED_SCHEMA, CONSTRUCTOR_STANDINGS_KEY, CONSTRUCTOR_STANDINGS_SCHEMA,
    DRIVER_STANDINGS_KEY, DRIVER_STANDINGS_SCHEMA, RACE_RESULTS_KEY, RACE_RESULTS_SCHEMA,
    _columns, calculated_batch, check_keys, race_results_batch, rejected_standings, season_standings,
    split_by_key, valid_standings,
)
from pitwall.plans.processed import output_columns, reduce_drops, shape
from pitwall.session import work_dir
from pitwall.sources.feeds import DIMENSIONS, FACTS, FEEDS

#: Up to this many replaced rows of a load, their keys are sent to every task.
FEW_KEYS = 500_000

#: A bucket is written anew once a load adds more than one row to so many stored ones.
FEW_ADDED = 10

#: A task of a load gets about so many rows at most. It sorts them twice, to drop copies and to fill buckets.
ROWS_PER_TASK = 500_000

PROCESSED_TABLES = ("circuits", "races", "constructors", "drivers",
                    "results", "pit_stops", "lap_times", "qualifying")
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")

_PRESENTATION_LAYOUT = {
    "race_results": (RACE_RESULTS_SCHEMA, "race_year", RACE_RESULTS_KEY),
    "driver_standings": (DRIVER_STANDINGS_SCHEMA, "race_year", DRIVER_STANDINGS_KEY),
    "constructor_standings": (CONSTRUCTOR_STANDINGS_SCHEMA, "race_year", CONSTRUCTOR_STANDINGS_KEY),
    "calculated_race_results": (CALCULATED_SCHEMA + ", race_bucket BIGINT", "race_bucket", CALCULATED_KEY),
}


def _in_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal rows over tasks by ranges of the columns, in as many ranges as it takes to sort each in memory.

    Left to itself, Spark sizes the tasks by compressed bytes. Fact rows compress so well that it makes them too large.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    if tasks <= 1:
        return rows.repartitionByRange(*columns)
    return rows.repartitionByRange(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *columns)


def _bucket_rows(rows: DataFrame) -> dict:
    """Number of rows in each race bucket."""
    return {r.race_bucket: r.n for r in rows.groupBy("race_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}


def _known_keys(table: DataFrame, batch: DataFrame, rows: dict, keys: list[str]) -> Iterator[DataFrame]:
    """Keys of ``batch`` that the table holds, with their buckets, for one range of buckets after another.

    A range has at most ``FEW_KEYS`` rows of the batch. Their keys go to every task, so the table isn't shuffled.
    Only a bucket with more than that is a range of its own, and joined as Spark sees fit.
    """
    ranges: list[list] = []
    size = 0
    for bucket in sorted(b for b in rows if b is not None):
        size += rows[bucket]
        if not ranges or size > FEW_KEYS:
            ranges.append([])
            size = rows[bucket]
        ranges[-1].append(bucket)
    for buckets in ranges or [[]]:
        within = F.col("race_bucket").isin(buckets)
        new = batch.filter(within).select(*keys)
        few = sum(rows[b] for b in buckets) <= FEW_KEYS
        yield table.filter(within).select(*keys, "race_bucket").join(F.broadcast(new) if few else new, keys, "left_semi")


class Lakehouse:
    """Processed and presentation tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, data_source: str = "feeds",
                 clock: _dt.datetime | str | None = None, generation: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_source = data_source
        self.clock = clock
        self._schemas: dict = {}
        work_dir(spark)
        self.generation = generation or self._current_generation() or self._start_generation()

    # --- generations -------------------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/_generations"

    def superseded_generations(self) -> list[str]:
        """Generations that were replaced by a rebuild, and those of rebuilds that never finished."""
        logs = [f"{self.root}/{name}" for name in ("_generations", "_attempts")]
        named = {r.generation for log in logs if table_exists(self.spark, log)
                 for r in read_table(self.spark, log, "generation STRING").distinct().collect()}
        return sorted(named - {self.generation})

    def _current_generation(self) -> str | None:
        if not table_exists(self.spark, self._log_path()):
            return None
        log = read_table(self.spark, self._log_path(), "generation STRING, created_at TIMESTAMP")
        row = log.orderBy(F.desc("created_at"), F.desc("generation")).first()
        return row.generation if row else None

    def _commit_generation(self, generation: str, log: str = "_generations") -> None:
        row = self.spark.createDataFrame([(generation,)], "generation STRING").withColumn(
            "created_at", F.current_timestamp())
        write_table(row.coalesce(1), f"{self.root}/{log}", mode="append")

    def _start_generation(self) -> str:
        generation = "g" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S") + uuid.uuid4().hex[:6]
        self._commit_generation(generation)
        return generation

    # --- paths and schemas -------------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.generation}/{layer}/{table}"

    def processed_schema(self, feed: str):
        """The stored schema of a processed table (derived once per feed)."""
        if feed not in self._schemas:
            spec = FEEDS[feed]
            empty = self.spark.createDataFrame([], spec.schema + ", file_date STRING")
            self._schemas[feed] = reduce_drops(feed, shape(feed, empty, self.data_source, self.clock)).schema
        return self._schemas[feed]

    def processed(self, feed: str, keep_bucket: bool = False) -> DataFrame:
        """A processed table as stored (without its storage bucket unless asked)."""
        df = read_table(self.spark, self.path("processed", feed), self.processed_schema(feed))
        return df if keep_bucket else df.select(*output_columns(feed))

    def presentation(self, table: str, keep_bucket: bool = False) -> DataFrame:
        schema, _, _ = _PRESENTATION_LAYOUT[table]
        df = read_table(self.spark, self.path("presentation", table), schema)
        return df if keep_bucket else df.select(*_columns(schema.replace(", race_bucket BIGINT", "")))

    def rejects(self, table: str) -> DataFrame:
        """Rows left out of a presentation table, with the drop whose refresh left them out (``loaded_with``)."""
        return self.spark.read.option("recursiveFileLookup", "false").parquet(self.path("rejects", table)).withColumn(
            "loaded_with", F.col("loaded_with").cast("string"))

    def _keep_rejects(self, table: str, rejected: DataFrame, file_date: str) -> None:
        """Store what a drop's refresh left out, in place of what an earlier run of it did."""
        write_table(rejected, f"{self.path('rejects', table)}/loaded_with={file_date}")

    def replace_rejects(self, table: str, fresh: DataFrame | None, gone: DataFrame, on: str) -> None:
        """Drop the rejected rows whose ``on`` is in ``gone``, and put ``fresh`` ones (with ``file_date``) in their place."""
        if not self.exists("rejects", table):
            return
        stored = self.rejects(table)
        kept = stored.join(gone, on, "left_anti").select(*stored.columns)
        if fresh is not None:
            kept = kept.unionByName(fresh.withColumn("loaded_with", F.col("file_date")).select(*stored.columns))
        kept, path = stage(self.spark, kept, "rejects")
        for row in stored.select("loaded_with").distinct().collect():
            self._keep_rejects(table, kept.filter(F.col("loaded_with") == row.loaded_with).drop("loaded_with"), row.loaded_with)
        remove_staged(self.spark, path)

    def exists(self, layer: str, table: str) -> bool:
        return table_exists(self.spark, self.path(layer, table))

    # --- ingestion ---------------------------------------------------------------------
    def ingest_feed(self, source, feed: str, file_date: str) -> int:
        """Load one feed of one drop; returns the rows this load wrote."""
        spec = FEEDS[feed]
        rows = source.read_drop(feed, file_date)
        if spec.is_fact:  # ranges of races serve both the removal of copies and the layout in buckets
            rows = _in_ranges(rows, "raceId", "qualifyId" if feed == "qualifying" else "driverId")
        # Stamps are the same in all rows, so they are added after the shuffle.
        shaped = shape(feed, rows.withColumn("file_date", F.lit(file_date)), self.data_source, self.clock)
        batch = reduce_drops(feed, shaped)
        path = self.path("processed", feed)
        if not spec.is_fact:
            write_table(batch, path, spec.partition)
            return read_table(self.spark, path, batch.schema).count()
        finish_publish(self.spark, path)
        if not table_exists(self.spark, path):
            write_table(batch, path, "race_bucket", cluster=False)
            return read_table(self.spark, path, batch.schema).count()
        return self._upsert_buckets(batch, path, list(spec.keys), self.processed_schema(feed))

    def _upsert_buckets(self, batch: DataFrame, path: str, keys: list[str], schema) -> int:
        """Upsert ``batch`` into the race buckets it touches; returns the batch size.

        Buckets that only gain rows, few beside those they have, get new files and keep their old ones. If a load
        stops while it adds them, the next run of it finds their keys in the table and replaces them.
        """
        staged_batch, batch_path = stage(self.spark, batch, "batch")
        rows = _bucket_rows(staged_batch)
        if not rows:
            remove_staged(self.spark, batch_path)
            return 0
        table = read_table(self.spark, path, schema)
        found = [stage(self.spark, part, "known") for part in _known_keys(table, staged_batch, rows, keys)]
        known = reduce(DataFrame.unionByName, [part for part, _ in found])
        replaced, stored = _bucket_rows(known), _bucket_rows(table.filter(in_partitions("race_bucket", list(rows))))
        added = [b for b in rows if b is not None and b not in replaced and rows[b] * FEW_ADDED < stored.get(b, 0)]
        rewritten = [b for b in rows if b not in added]
        if added:
            new = staged_batch.filter(F.col("race_bucket").isin(added))
            write_table(new, path, "race_bucket", mode="append")
        if rewritten:
            self._rewrite_buckets(table.filter(F.col("race_bucket").isin(rewritten)), known.select(*keys),
                                  staged_batch.filter(in_partitions("race_bucket", rewritten)), path, keys,
                                  few=sum(replaced.values()) <= FEW_KEYS)
        for staged_path in [batch_path, *[p for _, p in found]]:
            remove_staged(self.spark, staged_path)
        return sum(rows.values())

    def _rewrite_buckets(self, target: DataFrame, known: DataFrame, batch: DataFrame, path: str, keys: list[str], few: bool) -> None:
        """Put the batch in place of the rows with ``known`` keys. If they are few, the others are copied without a shuffle."""
        known = F.broadcast(known) if few else known
        batch = upsert(target.join(known, keys, "left_semi"), batch, keys)
        merged = target.join(known, keys, "left_anti").unionByName(batch.hint("rebalance", "race_bucket"))
        with small_reads(self.spark):
            merged, merged_path = stage(self.spark, merged, "merged", ["race_bucket"], cluster=not few)
        # The bucket is part of every load key, so no bucket can be left empty.
        publish_partitions(self.spark, merged, path, ["race_bucket"], staged_path=merged_path)

    def ingest_drop(self, source, file_date: str) -> DataFrame:
        """Load all eight feeds of a drop; one row per processed table with its row count."""
        for feed in DIMENSIONS + FACTS:
            self.ingest_feed(source, feed, file_date)
        return self.table_counts(PROCESSED_TABLES)

    def table_counts(self, tables, changed: dict | None = None) -> DataFrame:
        rows = []
        for table in tables:
            layer = "processed" if table in PROCESSED_TABLES else "presentation"
            count = self.processed(table).count() if layer == "processed" else self.presentation(table).count()
            rows.append((table, count) if changed is None else (table, count, changed.get(table, 0)))
        schema = "table_name STRING, row_count BIGINT"
        if changed is not None:
            schema += ", changed_rows BIGINT"
        return self.spark.createDataFrame(rows, schema)

    # --- presentation ------------------------------------------------------------------
    def _drop_results(self, file_date: str) -> DataFrame:
        return self.processed("results").filter(F.col("file_date") == F.lit(file_date))

    def refresh_race_results(self, file_date: str) -> int:
        """Upsert the drop's wide race results on (race, driver name); returns rows written."""
        batch = race_results_batch(self._drop_results(file_date), self.processed("races"),
                                   self.processed("circuits"), self.processed("drivers"),
                                   self.processed("constructors"), self.clock)
        checked, checked_path = stage(self.spark, check_keys(batch, RACE_RESULTS_KEY), "checked")
        valid, rejected = split_by_key(checked)
        self._keep_rejects("race_results", rejected, file_date)
        written = self._upsert_presentation("race_results", valid)
        remove_staged(self.spark, checked_path)
        return written

    def _upsert_presentation(self, table: str, batch: DataFrame) -> int:
        """Upsert ``batch``, which is read several times and so should come from storage; returns its rows."""
        schema, part, keys = _PRESENTATION_LAYOUT[table]
        path = self.path("presentation", table)
        finish_publish(self.spark, path)
        if not table_exists(self.spark, path):
            write_table(batch, path, part)
            return batch.count()
        target_all = read_table(self.spark, path, schema)
        touched = {v[part] for v in partition_values(batch, [part])}
        if part not in keys:
            matched = target_all.select(*keys, part).join(batch.select(*keys), list(keys), "left_semi")
            touched |= {v[part] for v in partition_values(matched, [part])}
        if not touched:
            return 0
        values = [v for v in touched if v is not None]
        in_touched = F.col(part).isin(values) if values else F.lit(False)
        if None in touched:
            in_touched = in_touched | F.col(part).isNull()
        target = target_all.filter(in_touched)
        merged = upsert(target, batch.select(*target.columns), list(keys))
        if part in keys:
            # Rows never change partition, so none is left empty.
            publish_partitions(self.spark, merged, path, [part])
        else:
            merged, merged_path = stage(self.spark, merged, "merged", [part], cluster=False)
            remaining = {v[part] for v in partition_values(merged, [part])}
            emptied = [{part: v} for v in touched - remaining]
            publish_partitions(self.spark, merged, path, [part], emptied, staged_path=merged_path)
        return batch.count()

    def touched_seasons(self, file_date: str) -> DataFrame:
        """Distinct seasons of the race results rows this drop wrote (NULL never matches)."""
        rr = self.presentation("race_results")
        return (rr.filter((F.col("file_date") == F.lit(file_date)) & F.col("race_year").isNotNull())
                .select("race_year").distinct())

    def refresh_standings(self, file_date: str, kind: str) -> int:
        """Recompute the seasons the drop touches and upsert them; returns rows written."""
        table = "driver_standings" if kind == "driver" else "constructor_standings"
        seasons = [v["race_year"] for v in partition_values(self.touched_seasons(file_date), ["race_year"])]
        if not seasons:
            return 0
        # The touched seasons are partition values, so the read is pruned to their folders.
        rr = self.presentation("race_results").filter(F.col("race_year").isin(seasons))
        keys = ("driver_name", "driver_nationality") if kind == "driver" else ("team",)
        groups, groups_path = stage(self.spark, season_standings(rr, keys), "standings")
        self._keep_rejects(table, rejected_standings(groups, kind), file_date)
        valid, valid_path = stage(self.spark, valid_standings(groups, kind), "valid")
        written = self._upsert_presentation(table, valid)
        remove_staged(self.spark, valid_path)
        remove_staged(self.spark, groups_path)
        return written

    def refresh_calculated(self, file_date: str) -> int:
        """Merge the drop's top-ten scores on (driver, race) with creation and update stamps."""
        schema, part, keys = _PRESENTATION_LAYOUT["calculated_race_results"]
        path = self.path("presentation", "calculated_race_results")
        finish_publish(self.spark, path)
        if not table_exists(self.spark, path):
            write_table(self.spark.createDataFrame([], schema), path, part)
        batch = calculated_batch(self._drop_results(file_date), self.processed("races"),
                                 self.processed("drivers"), self.processed("constructors"))
        batch, batch_path = stage(self.spark, batch.withColumn("race_bucket", race_bucket(F.col("race_id"))), "batch")
        buckets = [v["race_bucket"] for v in partition_values(batch, ["race_bucket"])]
        if not buckets:
            remove_staged(self.spark, batch_path)
            return 0
        target = read_table(self.spark, path, schema).filter(F.col("race_bucket").isin(buckets))
        now = clock_column(self.clock)
        merged = merge_columns(
            target, batch, list(keys),
            update={"position": F.col("s.position"), "points": F.col("s.points"),
                    "calculated_points": F.col("s.calculated_points"), "updated_date": now},
            insert={"race_year": F.col("s.race_year"), "team_name": F.col("s.team_name"),
                    "driver_id": F.col("s.driver_id"), "driver_name": F.col("s.driver_name"),
                    "race_id": F.col("s.race_id"), "position": F.col("s.position"),
                    "points": F.col("s.points"), "calculated_points": F.col("s.calculated_points"),
                    "created_date": now, "race_bucket": F.col("s.race_bucket")})
        publish_partitions(self.spark, merged, path, [part])
        written = batch.count()
        remove_staged(self.spark, batch_path)
        return written

    def refresh_presentation(self, file_date: str) -> dict:
        """Refresh the four presentation tables in dependency order."""
        changed = {"race_results": self.refresh_race_results(file_date)}
        changed["driver_standings"] = self.refresh_standings(file_date, "driver")
        changed["constructor_standings"] = self.refresh_standings(file_date, "team")
        changed["calculated_race_results"] = self.refresh_calculated(file_date)
        return changed

    def process_drop(self, source, file_date: str) -> DataFrame:
        """Ingest every feed of the drop, then refresh the presentation layer.

        One row per table: ``row_count`` after the run and ``changed_rows``
        inserted or updated by it.
        """
        changed = {feed: self.ingest_feed(source, feed, file_date) for feed in DIMENSIONS + FACTS}
        changed.update(self.refresh_presentation(file_date))
        return self.table_counts(PROCESSED_TABLES + PRESENTATION_TABLES, changed)

    def rebuild_layers(self, source, drops: list[str] | None = None) -> DataFrame:
        """Rebuild both layers from empty by replaying the drops in date order.

        The new tables go to a fresh generation, which becomes current only
        once every drop has been processed.
        """
        drops = sorted(drops if drops is not None else source.file_dates())
        fresh = Lakehouse(self.spark, self.root, self.data_source, self.clock,
                          generation="g" + uuid.uuid4().hex[:16])
        fresh._schemas = self._schemas
        self._commit_generation(fresh.generation, "_attempts")
        for file_date in drops:
            for feed in DIMENSIONS + FACTS:
                fresh.ingest_feed(source, feed, file_date)
            fresh.refresh_presentation(file_date)
        self._commit_generation(fresh.generation)
        self.generation = fresh.generation
        return self.table_counts(PROCESSED_TABLES + PRESENTATION_TABLES)
