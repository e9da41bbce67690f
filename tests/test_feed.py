"""The feed loaders against a plain-Python statement of the record rules."""

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import feed_rules
from fleetlake.plans import feed_jobs, ingest
from fleetlake.sources import tables


@pytest.fixture(scope="module")
def feed_pdf(sf001):
    return pd.read_parquet(f"{sf001}/feed_files.parquet")


def expected(feed_pdf):
    report, accepted, rejected = {}, [], []
    for path, content in zip(feed_pdf.path, feed_pdf.content):
        if not path.endswith(".json"):
            continue
        arr = feed_rules.parse_array(content)
        if arr is None:
            report[path] = ("failed", 0, 0)
            continue
        a = r = 0
        for pos, rec in enumerate(arr):
            reason, row = feed_rules.strict(rec)
            if reason is None:
                a += 1
                accepted.append((path, pos, *row))
            else:
                r += 1
                rejected.append((path, pos, reason))
        report[path] = ("empty" if not arr else "ok", a, r)
    return report, accepted, rejected


def test_file_report_and_rejects_match_the_rules(spark, sf001, feed_pdf):
    report, accepted, rejected = expected(feed_pdf)
    got = {r.path: (r.outcome, r.accepted, r.rejected) for r in feed_jobs.feed_file_report(spark, sf001).collect()}
    assert got == report
    got_rej = sorted((r.path, r.pos, r.reason) for r in feed_jobs.feed_rejects(spark, sf001).collect())
    assert got_rej == sorted(rejected)
    assert {o for o, _, _ in report.values()} >= {"ok", "failed"}


def _norm_row(row):
    return tuple((round(x, 9) if isinstance(x, float) and math.isfinite(x) else str(x)) for x in row)


def test_accepted_records_match_the_rules(spark, sf001, feed_pdf):
    _, accepted, _ = expected(feed_pdf)
    cols = ["path", "pos", "ordem", "linha", "velocidade", "datahora", "longitude", "latitude"]
    got = ingest.accepted_records(feed_jobs.feed(spark, sf001)).select(*cols).collect()
    assert sorted(_norm_row(tuple(r)) for r in got) == sorted(_norm_row(r) for r in accepted)


def test_lake_keeps_lenient_rows(spark, sf001, feed_pdf, workdir):
    want = []
    for path, content in zip(feed_pdf.path, feed_pdf.content):
        if not path.endswith(".json"):
            continue
        for rec in feed_rules.parse_array(content) or []:
            row = feed_rules.lenient(rec)
            if row is not None:
                want.append((path, *row))
    lake = feed_jobs.convert_feed_to_lake(spark, sf001, out=f"{workdir}/lake")
    got = lake.select("source_file", "latitude", "longitude", "datahora").collect()
    assert sorted(_norm_row(tuple(r)) for r in got) == sorted(_norm_row(r) for r in want)
    assert "dia=" in " ".join(str(p) for p in __import__("os").listdir(f"{workdir}/lake"))


# Records made up for the test: one base report and single-field changes of it.
BASE = {
    "ordem": "A00001",
    "linha": "232",
    "velocidade": "12",
    "latitude": "-22,9",
    "longitude": "-43,2",
    "datahoraservidor": "1715050800000",
}
CASES = [
    ({}, None),
    ({"datahoraservidor": "1715050799999"}, None),
    ({"datahoraservidor": 1715050800000}, None),
    ({"datahoraservidor": "abc"}, "datahoraservidor"),
    ({"datahoraservidor": "9223372036854775807"}, "datahoraservidor"),
    ({"latitude": "-22.9"}, None),
    ({"latitude": -22.9}, "latitude"),
    ({"latitude": ""}, "latitude"),
    ({"latitude": "1.234,5"}, "latitude"),
    ({"latitude": "1d"}, "latitude"),
    ({"latitude": "NaN"}, None),
    ({"latitude": "95,0"}, None),
    ({"velocidade": "12.5"}, "velocidade"),
    ({"velocidade": None}, "velocidade"),
    ({"velocidade": 12.7}, None),
    ({"velocidade": -12.7}, None),
    ({"velocidade": "-3"}, None),
    ({"velocidade": " 12 "}, None),
    ({"velocidade": True}, "velocidade"),
    ({"linha": None}, None),
    ({"linha": "__drop__"}, "linha"),
    ({"ordem": "__drop__"}, "ordem"),
    ({"note": "x"}, None),
]


def _record(change):
    rec = dict(BASE)
    for k, v in change.items():
        if v == "__drop__":
            rec.pop(k)
        else:
            rec[k] = v
    return rec


def test_single_field_cases(spark):
    elements = [_record(c) for c, _ in CASES] + [5]
    content = json.dumps(elements)
    feed = spark.createDataFrame(
        [("2024-05-07/a.json", content, dt.datetime(2024, 5, 7)),
         ("2024-05-07/b.json", "[]", dt.datetime(2024, 5, 7)),
         ("2024-05-07/c.json", "", dt.datetime(2024, 5, 7)),
         ("2024-05-07/d.json", content[:40], dt.datetime(2024, 5, 7)),
         ("2024-05-07/notes.txt", "[]", dt.datetime(2024, 5, 7)),
         ("2024-05-07/retry/e.json", json.dumps([BASE, BASE]), dt.datetime(2024, 5, 7))],
        "path string, content string, modified_at timestamp_ntz",
    )
    classified = {(r.path, r.pos): r for r in ingest.classify_records(feed).collect()}
    for i, (change, reason) in enumerate(CASES):
        r = classified[("2024-05-07/a.json", i)]
        assert r.reason == reason, (change, r.reason)
        assert feed_rules.strict(_record(change))[0] == reason
    assert classified[("2024-05-07/a.json", len(CASES))].reason == "not_object"
    base = classified[("2024-05-07/a.json", 0)]
    assert base.datahora == dt.datetime(2024, 5, 7, 0, 0) and base.dia == dt.date(2024, 5, 7)
    assert classified[("2024-05-07/a.json", 1)].datahora == dt.datetime(2024, 5, 6, 23, 59, 59, 999000)
    assert classified[("2024-05-07/a.json", 14)].velocidade == 12.0
    assert classified[("2024-05-07/a.json", 15)].velocidade == -12.0
    assert math.isnan(classified[("2024-05-07/a.json", 10)].latitude)
    report = {r.path: (r.outcome, r.accepted, r.rejected) for r in ingest.file_report(ingest.classify_records(feed)).collect()}
    assert report["2024-05-07/b.json"] == ("empty", 0, 0)
    assert report["2024-05-07/c.json"] == ("failed", 0, 0)
    assert report["2024-05-07/d.json"] == ("failed", 0, 0)
    assert report["2024-05-07/retry/e.json"] == ("ok", 2, 0)
    assert "2024-05-07/notes.txt" not in report
    a = report["2024-05-07/a.json"]
    assert a[1] + a[2] == len(elements)


def test_load_appends_with_fresh_ids(spark, sf001, workdir):
    table = f"{workdir}/positions"
    tables.append_positions(tables.read_positions(spark, f"{sf001}/positions.parquet"), table)
    before = tables.read_positions(spark, table)
    top = tables.max_id(before)
    n_before = before.count()
    feed = feed_jobs.feed(spark, sf001)
    res = ingest.load_feed_day(spark, feed, "2024-05-10", table, rejects=f"{workdir}/rejects", report=f"{workdir}/report")
    new = res.appended(spark)
    want = ingest.accepted_records(ingest.day_folder(feed, "2024-05-10")).count()
    assert new.count() == want > 0
    assert new.filter(F.col("id") <= top).count() == 0
    assert new.select("id").distinct().count() == want
    assert tables.read_positions(spark, table).count() == n_before + want
    # the id ledger answers the next load's base without a scan, and matches the table
    assert tables.table_max_id(spark, table) == tables.max_id(tables.read_positions(spark, table))
    again = ingest.load_feed_day(spark, feed, "2024-05-10", table)
    assert again.base_id == tables.max_id(new)
    assert again.appended(spark).count() == want
    # a record of a neighbouring day in the folder lands in its own day
    days = {r.dia for r in new.select("dia").distinct().collect()}
    assert dt.date(2024, 5, 10) in days


def test_folder_spill_counts_accepted_records_by_folder_and_day(spark, sf001, feed_pdf):
    _, accepted, _ = expected(feed_pdf)
    want = {}
    for row in accepted:
        key = (row[0].split("/")[0], row[5].date())
        want[key] = want.get(key, 0) + 1
    got = {(r.folder, r.dia): r.records for r in feed_jobs.feed_folder_spill(spark, sf001).collect()}
    assert got == want
    assert any(folder != str(dia) for folder, dia in got)


def test_new_ids_are_dense_and_above(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    out, last = ingest.with_new_ids(df, 41)
    assert last == 41 + df.count()
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(42, 1042))


def one_file(spark, content):
    rows = [("2024-05-07/a.json", content, dt.datetime(2024, 5, 7))]
    return spark.createDataFrame(rows, "path string, content string, modified_at timestamp_ntz")


RECORD = '{"ordem":"A1","linha":"232","velocidade":"%s","latitude":"-22,9","longitude":"-43,2","datahoraservidor":"1715094000000"%s}'  # made up for the test


def test_repeated_keys_and_long_numbers_load(spark):
    feed = one_file(spark, "[" + RECORD % ("1", ',"velocidade":"7"') + "," + RECORD % ("12345678901234567890", "") + "]")
    assert [r.velocidade for r in ingest.accepted_records(feed).orderBy("pos").collect()] == [7.0, 12345678901234567890.0]


def test_file_above_any_variant_is_split_whole():
    from fleetlake.sources.feed import array_elements

    record = RECORD % ("1", "")
    n = 140_000_000 // len(record)
    assert len(array_elements("[" + ",".join([record] * n) + "]")) == n


def test_incomplete_arrays_fail():
    from fleetlake.sources.feed import array_elements

    assert array_elements(' [1, "5", {"a": 12.70}] ') == ["1", '"5"', '{"a": 12.70}']
    assert array_elements("[]") == []
    for text in ("", "{}", "[1", "[1,]", "[1] 2", "[1 2]", "[NaN]", '[{"a"}]', "[,1]"):
        assert array_elements(text) is None


def test_lake_keeps_every_key(spark):
    row = ingest.lake_records(one_file(spark, "[" + RECORD % ("1", ',"wagon":12.0,"extra":"x"') + "]")).first()
    assert (row.wagon, row.extra) == ("12.0", "x")


def test_lake_keeps_keys_of_any_name(spark, workdir):
    """Keys made up for the test that clash with columns or hold quotes and dots."""
    keys = ["Linha", "source_file", "a.b", 'a"b', "a'b", "keep", "dia"]
    extra = "".join(f",{json.dumps(k)}:{json.dumps(f'value {i}')}" for i, k in enumerate(keys))
    feed = one_file(spark, "[" + RECORD % ("1", extra) + "," + RECORD % ("2", "") + "]")
    rows = ingest.convert_feed_to_lake(spark, feed, f"{workdir}/lake").collect()
    assert len(rows) == 2
    row = max(rows, key=lambda r: r["keep"] or "").asDict()
    names = ["Linha_", "source_file_", "a.b", 'a"b', "a'b", "keep", "dia_"]
    assert [row[n] for n in names] == [f"value {i}" for i in range(len(keys))]


def test_fields_are_parsed_before_records_are_chosen(spark, sf001):
    """Choosing the accepted records must not parse every field again."""
    chosen = ingest.accepted_records(spark.read.parquet(f"{sf001}/feed_files.parquet"))
    filters = [line for line in chosen._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("variant" in line.lower() for line in filters)


def test_lake_rows_are_chosen_without_parsing_them_again(spark, sf001):
    rows = ingest.lake_records(spark.read.parquet(f"{sf001}/feed_files.parquet"))
    filters = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("variant" in line.lower() for line in filters)


def test_lake_texts_are_as_received(spark):
    """Elements made up for the test: values of every JSON type, and records the lake leaves out."""
    point = '"latitude":"-22,9","longitude":"-43,2","datahoraservidor":'
    kept = [
        '{"ordem":1.50,"linha":null,"velocidade":true,"datahoraenvio":{"b": 1,"a":[2]},"note":"", %s1715094000000}' % point,
        '{"ordem":"null","linha":" 2 ","velocidade":"1.50","note":[], %s" 1715094000000 "}' % point,
    ]
    left_out = ['5', '"latitude"', 'null', '[]', '{}', '{%s"x"}' % point, '{%s253402300800000}' % point, '{"latitude":-22.9,"longitude":"1","datahoraservidor":1}', '{"latitude":"nan","longitude":"1","datahoraservidor":1}']
    rows = ingest.lake_records(one_file(spark, f"[{','.join(kept + left_out)}]"))
    columns = ["ordem", "linha", "velocidade", "datahoraenvio", "datahoraservidor", "note"]
    assert {tuple(r) for r in rows.select(columns).collect()} == {
        ("1.5", None, "true", '{"b":1,"a":[2]}', "1715094000000", ""),
        ("null", " 2 ", "1.50", None, " 1715094000000 ", "[]"),
    }


def test_elements_of_small_files_leave_together():
    import pyarrow as pa

    from fleetlake.sources.feed import _split_files

    # made-up files: two of one element, one cut off, one with more elements than leave at once
    contents = ["[1]", "[2]", "[3", "[" + ",".join(["4"] * 25_000) + "]"]
    names = [f"{i}.json" for i in range(4)]
    files = pa.RecordBatch.from_pydict({"path": names, "modified_at": [None] * 4, "content": contents})
    out = list(_split_files(iter([files])))
    assert len(out) == 3 and max(b.num_rows for b in out) < 20_000
    rows = pa.Table.from_batches(out).to_pylist()
    assert [(r["path"], r["outcome"], r["pos"], r["json"]) for r in rows[:4]] == [
        ("0.json", "ok", 0, "1"), ("1.json", "ok", 0, "2"), ("2.json", "failed", None, None), ("3.json", "ok", 0, "4")
    ]
    assert [r["pos"] for r in rows[3:]] == list(range(25_000))
