"""Partition handling on stored tables: a deleted NULL partition, overwrites, and settled labels."""

from pyspark.sql import functions as F

from pitwall.operators.partitions import overwrite_small_partitions, read_overwritten, read_table, write_table
from pitwall.operators.tables import delete_from
from pitwall.plans.network import connected_drivers


def test_deleting_all_rows_of_the_null_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5, "a"), (2, 20, None)], "id int, v int, part string")
    path = str(tmp_path / "t")
    write_table(rows, path, "part")
    delete_from(spark, path, rows.schema, "part", F.col("v") > 10)
    assert [tuple(r) for r in read_table(spark, path, rows.schema).collect()] == [(1, 5, "a")]


def test_overwriting_replaces_all_partitions_in_any_session(spark, tmp_path):
    path, before = str(tmp_path / "t"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for part in (1, 2):
            write_table(spark.createDataFrame([(part, part)], "id int, part int"), path, "part")
        assert [r.id for r in spark.read.parquet(path).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_labels_settle_on_a_long_chain(spark):
    links = [(d, d, 2000) for d in range(40)] + [(d + 1, d, 2000) for d in range(40)]
    found = connected_drivers(spark.createDataFrame(links, "driver_id long, constructor_id long, race_year int")).collect()
    assert {(r.component, r["size"]) for r in found} == {(0, 41)} and len(found) == 41


def test_many_small_partitions_share_files_and_are_replaced_whole(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "id long, part long"
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("part-*.parquet") if "_writes" not in str(f)}
    overwrite_small_partitions(spark, spark.range(3000).selectExpr("id", "nullif(id div 3, 7) AS part"), path, "part")
    first = files()
    assert len(first) < 100
    for rows in ([(9000, 1), (9001, None)], [(9002, 1), (9003, 5000)]):
        overwrite_small_partitions(spark, spark.createDataFrame(rows, schema), path, "part")
    spark.createDataFrame([(1, 2)], schema).write.parquet(f"{path}/write=999999999-stopped")  # a write that never finished
    found = {(r.id, r.part) for r in read_overwritten(spark, path, schema, "part").collect()}
    kept = {(i, i // 3) for i in range(3000) if i // 3 not in (1, 7)}
    assert found == kept | {(9001, None), (9002, 1), (9003, 5000)}
    assert first.items() <= files().items()
