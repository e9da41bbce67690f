"""Tables built from the stores of reports."""

import math
from collections import Counter

import oracle
import feed_rules
import pytest
from fleetlake.plans import history, history_jobs, maintenance
from fleetlake.plans.exploration import positions
from fleetlake.schema import REPORT_KEY
from fleetlake.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_table_equals_sql_and_reports_removals(spark, data_root, workdir, scale):
    d = f"{data_root}/{scale}"
    clean = history_jobs.build_clean_positions(spark, d, f"{workdir}/clean")
    oracle.assert_same(clean, oracle.duck(d), history_jobs.BUILD_CLEAN_POSITIONS_SQL)
    report = spark.read.parquet(f"{workdir}/clean-report").orderBy("step").collect()
    assert report[0].rows_before == positions(spark, d).count()
    assert [r.rows_before - r.removed for r in report] == [*(r.rows_before for r in report[1:]), clean.count()]
    assert all(r.removed > 0 for r in report)
    assert tables.partition_days(spark, f"{workdir}/clean")


def known(value):
    """Values that compare equal where the tables' values count as equal."""
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def reports(rows):
    return Counter(tuple(known(r[c]) for c in REPORT_KEY) for r in rows)


def test_merged_history_holds_every_report_of_every_store(spark, sf001):
    stores = [reports(tables.read_table(spark, sf001, name).collect()) for name in ("positions", "positions_target")]
    lake = [r.asDict() | {"velocidade": number(r.velocidade)} for r in tables.read_table(spark, sf001, "lake_positions").collect()]
    feed = [
        feed_rules.strict(record)
        for file in tables.read_table(spark, sf001, "feed_files").collect()
        if file.path.endswith(".json")
        for record in feed_rules.parse_array(file.content) or []
    ]
    stores += [reports(lake), reports(dict(zip(REPORT_KEY, row)) for reason, row in feed if reason is None)]
    merged = history_jobs.merge_position_stores(spark, sf001).collect()
    got = {tuple(known(r[c]) for c in REPORT_KEY): (r.in_positions, r.in_target, r.in_lake, r.in_feed) for r in merged}
    assert len(got) == len(merged) and all(r.dia == r.datahora.date() for r in merged)
    assert got == {key: tuple(s[key] for s in stores) for key in set().union(*stores)}


def number(text):
    """A speed of the lake under the strict rule for text."""
    value = feed_rules.integer(text)
    return None if value is None else float(value)


def test_completed_target_holds_the_source(spark, sf001, workdir):
    source, target = positions(spark, sf001), f"{workdir}/target"
    before = tables.read_table(spark, sf001, "positions_target").limit(2000)
    tables.append_positions(before, target)
    kept = before.collect()
    report = maintenance.complete_target(spark, source, target).collect()
    assert all(r.source_rows - r.target_rows == r.copied_rows - r.extra_rows for r in report)
    after = tables.read_positions(spark, target).collect()
    want = reports(source.collect())
    assert reports(after) == want | reports(kept)
    ids = [r.id for r in after]
    assert len(set(ids)) == len(ids) and {r.id for r in kept} <= set(ids)
    again = maintenance.complete_target(spark, source, target).collect()
    assert sum(r.copied_rows for r in again) == 0 and tables.read_positions(spark, target).count() == len(after)


def test_clean_table_of_no_rows(spark, workdir):
    none = spark.createDataFrame([], tables.POSITIONS_SCHEMA)
    assert [r.removed for r in history.build_clean_table(none, f"{workdir}/none").collect()] == [0, 0, 0, 0]
