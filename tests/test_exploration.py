"""Exploration reports against their equivalent SQL on DuckDB, plus the laws between them."""

import pytest
from pyspark.sql import functions as F

import oracle
from fleetlake.plans import exploration as X

CASES = [
    (X.distinct_lines, X.DISTINCT_LINES_SQL),
    (X.count_by_line, X.COUNT_BY_LINE_SQL),
    (X.time_extent, X.TIME_EXTENT_SQL),
    (X.speed_stats, X.SPEED_STATS_SQL),
    (X.count_by_vehicle, X.COUNT_BY_VEHICLE_SQL),
    (X.speed_outliers, X.SPEED_OUTLIERS_SQL),
    (X.remove_speed_outliers, X.REMOVE_SPEED_OUTLIERS_SQL),
    (X.count_stopped, X.COUNT_STOPPED_SQL),
    (X.line_sample, X.LINE_SAMPLE_SQL),
    (X.extract_coordinates, X.EXTRACT_COORDINATES_SQL),
    (X.count_by_day, X.COUNT_BY_DAY_SQL),
    (X.count_by_hour, X.COUNT_BY_HOUR_SQL),
    (X.top_lines, X.TOP_LINES_SQL),
    (X.count_by_line_day, X.COUNT_BY_LINE_DAY_SQL),
    (X.keep_allowed_lines, X.KEEP_ALLOWED_LINES_SQL),
    (X.day_occupancy, X.DAY_OCCUPANCY_SQL),
    (X.hourly_profile_by_range, X.HOURLY_PROFILE_BY_RANGE_SQL),
    (X.speed_histogram, X.SPEED_HISTOGRAM_SQL),
    (X.line_hour_profile, X.LINE_HOUR_PROFILE_SQL),
    (X.data_quality_by_day, X.DATA_QUALITY_BY_DAY_SQL),
    (X.duplicate_reports, X.DUPLICATE_REPORTS_SQL),
    (X.deduplicated_rows, X.DEDUPLICATE_RELOADED_ROWS_SQL),
    (X.read_lake_day, X.READ_LAKE_DAY_SQL),
    (X.hourly_profile_for_day, X.HOURLY_PROFILE_FOR_DAY_SQL),
    (X.line_counts_for_day, X.LINE_COUNTS_FOR_DAY_SQL),
    (X.allowlist_filter_counts, X.ALLOWLIST_FILTER_COUNTS_SQL),
    (X.union_lake_days, X.UNION_LAKE_DAYS_SQL),
    (X.fleet_daily_activity, X.FLEET_DAILY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    oracle.assert_same(job(spark, tables_dir), oracle.duck(tables_dir), sql)


def test_outliers_split_the_table(spark, sf001):
    total = X.positions(spark, sf001).count()
    assert X.speed_outliers(spark, sf001).count() + X.remove_speed_outliers(spark, sf001).count() == total


def test_random_sample_is_repeatable_with_a_seed(spark, sf001):
    a = sorted(r.id for r in X.random_sample(spark, sf001, seed=7).collect())
    b = sorted(r.id for r in X.random_sample(spark, sf001, seed=7).collect())
    assert a == b and len(set(a)) == 10


def test_random_sample_returns_all_rows_of_a_small_table(spark):
    small = spark.createDataFrame([(i,) for i in range(4)], "id long")
    from fleetlake.operators.sampling import random_sample

    assert sorted(r.id for r in random_sample(small, 10, seed=1).collect()) == [0, 1, 2, 3]


def test_range_report_reads_only_its_partitions(spark, workdir, sf001):
    # a dia-partitioned copy shows the pruning in the plan
    X.positions(spark, sf001).write.partitionBy("dia").parquet(f"{workdir}/positions.parquet")
    plan = X.hourly_profile_by_range(spark, workdir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dia" in plan
    assert "2024-05-07" in plan


def test_approx_distinct_within_bounds(spark, sf001):
    exact = (
        X.positions(spark, sf001)
        .groupBy("linha", "dia")
        .agg(F.count_distinct("ordem").alias("n"))
        .withColumnsRenamed({"linha": "l2", "dia": "d2"})
    )
    approx = X.approx_distinct_vehicles_by_line_day(spark, sf001)
    cond = approx.linha.eqNullSafe(exact.l2) & (approx.dia == exact.d2)
    rows = approx.join(exact, cond, "full").collect()
    assert all(r.vehicles is not None and r.n is not None for r in rows)
    for r in rows:
        assert abs(r.vehicles - r.n) <= 0.15 * r.n
        assert (r.n == 0) == (r.vehicles == 0)


def test_approx_quantiles_rank_error(spark, sf001):
    from fleetlake.operators.filters import valid_speed

    pdf = X.positions(spark, sf001).filter(valid_speed()).select("linha", "velocidade").toPandas()
    got = {r.linha: r for r in X.approx_speed_quantiles_by_line(spark, sf001).collect()}
    for line, grp in pdf.groupby("linha", dropna=False):
        vals = sorted(grp.velocidade)
        n = len(vals)
        r = got[None if line != line else line]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (line, q)


def test_time_bounds_do_not_depend_on_the_session_zone(spark, sf001):
    want = sorted(tuple(r) for r in X.hourly_profile_by_range(spark, sf001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = sorted(tuple(r) for r in X.hourly_profile_by_range(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want
