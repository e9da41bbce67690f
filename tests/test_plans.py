"""Plan shape of the fact-table jobs: built-in expressions only, partitioned windows,
and scans that read only the columns they need."""

import pytest

from fleetlake.plans import exploration as X
from fleetlake.plans import spatial_jobs as S
from fleetlake.plans import trajectory_jobs as J

JOBS = [
    X.count_by_line, X.count_by_hour, X.data_quality_by_day, X.hourly_profile_by_range, X.line_hour_profile,
    X.duplicate_reports, X.deduplicated_rows, X.approx_distinct_vehicles_by_line_day,
    S.density_map, S.grid_support, S.grid_outlier_filter, S.positions_outside_city,
    J.line_features, J.vehicle_day_summary, J.jump_outliers, J.vehicle_report_gaps, J.trip_segments,
    J.latest_vehicle_position, J.vehicle_line_changes,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition_window(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            # the operator lists its partition keys after the expressions; none may be empty
            assert "], [], [" not in line


def test_count_reads_one_column(spark, sf001):
    plan = plan_of(X.count_by_line(spark, sf001))
    assert "ReadSchema: struct<linha:string>" in plan


def test_line_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(J.line_features(spark, sf001))
    assert "PushedFilters: [IsNotNull(linha), EqualTo(linha,232)" in plan
