"""Plan checks: filters reach the scan, only needed columns are read, no Python or Cartesian steps."""

import contextlib
import io

from pitwall.jobs import analysis, loads, racing
from pitwall.jobs.common import landed, processed
from pitwall.plans.racing import results_per_race
from tests.conftest import tables


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_drop_filter_and_pruning_reach_the_results_scan(spark, data_root):
    d = tables(data_root, "sf0.001")
    state = processed(spark, d, up_to=landed(spark, d).file_dates()[-1])
    plan = _plan(results_per_race(state.table("results", columns=["race_id"])))
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date," in plan
    assert "ReadSchema: struct<resultId:bigint,raceId:bigint,driverId:bigint,file_date:string>" in plan


def test_no_python_udf_or_cartesian_product(spark, data_root):
    d = tables(data_root, "sf0.001")
    for df in (loads.driver_standings_state(spark, d), analysis.dominant_driver_trend(spark, d),
               racing.driver_stints(spark, d), racing.teammate_comparison(spark, d)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
