"""Every library job with reference SQL returns what DuckDB computes over the same tables."""

import pytest

from pitwall.jobs import history, loads
from tests.conftest import duck, norm, tables

WRITES = {"ingest_drop": (loads.ingest_drop, loads.INGEST_DROP_SQL),
          "rebuild_layers": (loads.rebuild_layers, loads.REBUILD_LAYERS_SQL),
          "driver_standings": (loads.driver_standings, loads.DRIVER_STANDINGS_SQL),
          "constructor_standings": (loads.constructor_standings, loads.CONSTRUCTOR_STANDINGS_SQL),
          "partition_inventory": (loads.partition_inventory, loads.PARTITION_INVENTORY_SQL)}


def _check(spark, tables_dir, fn, sql):
    df = fn(spark, tables_dir)
    con = duck(tables_dir)
    ref = con.sql(sql)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in ref.description]
    assert norm(df.collect()) == norm(ref.fetchall())


@pytest.mark.parametrize("name", sorted(WRITES))
def test_load_jobs_match_reference_sql(spark, data_root, name):
    fn, sql = WRITES[name]
    _check(spark, tables(data_root, "sf0.001"), fn, sql)
