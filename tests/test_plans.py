"""Plan shape: no Python evaluation, no Cartesian product, filters and
column pruning reach the scan."""

import pytest

from smogline.plans import jobs

JOBS = [
    "raw_waqi", "risk_rows", "anomaly_rows", "provider_calibration", "leaderboard", "city_feed", "city_stations",
    "station_feed_join", "openaq_snapshot", "stations_in_bounds", "check_not_null",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_prunes_and_pushes(spark, sf_dir):
    plan = plan_text(jobs.recent_weather(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(station_id), Not(EqualTo(station_id,0))" in plan
    assert "dominant_pollutant" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_table_reads_each_provider_once_and_gathers_no_arrays(spark, sf_dir):
    plan = plan_text(jobs.daily_rows(spark, sf_dir))
    assert "collect_list" not in plan and "collect_set" not in plan
    assert plan.count("FileScan") == 2
