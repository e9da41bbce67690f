"""Prediction: the baseline against equivalent SQL, the model against the baseline on
the hold-out requests, and the rule that a prediction uses only earlier reports."""

import datetime as dt

import pytest

import oracle
from fleetlake.plans import prediction, prediction_jobs as P, traveltime
from fleetlake.plans.exploration import positions
from fleetlake.schema import POSITIONS_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_baseline_matches_equivalent_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    con = oracle.duck(d)
    oracle.assert_same(P.predict_positions_baseline(spark, d), con, P.PREDICT_POSITIONS_BASELINE_SQL)
    oracle.assert_same(P.evaluate_baseline_predictions(spark, d), con, P.EVALUATE_BASELINE_PREDICTIONS_SQL)


def test_model_beats_baseline_on_line_232(spark, sf001, workdir):
    pos, req = positions(spark, sf001), P.requests(spark, sf001)
    pred = P.predict_positions_model(spark, sf001, model_dir=f"{workdir}/model").cache()
    assert pred.count() == req.count()
    assert pred.filter("longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)").count() == 0
    r232 = req.filter("linha = '232'")
    model = prediction.evaluate(pred, pos, r232).first()
    base = prediction.evaluate(prediction.predict_baseline(pos, req), pos, r232).first()
    assert model.n == base.n > 0
    assert model.mean_error_m <= base.mean_error_m
    saved = spark.read.parquet(f"{workdir}/model/errors").first()
    every = prediction.evaluate(pred, pos, req).first()
    assert saved.n == every.n and saved.mean_error_m == pytest.approx(every.mean_error_m)
    assert saved.rms_error_m == pytest.approx(every.rms_error_m)


def test_long_silence_and_far_reports_still_count(spark, workdir):
    t = dt.datetime(2024, 5, 1, 8)
    # made-up reports: one vehicle far from the rest of its line, silent for days before the request
    rows = [(i, f"A{i % 5:05}", "232", 10.0, t + dt.timedelta(minutes=i), -43.2 + 0.001 * (i % 7), -22.9, t.date()) for i in range(50)]
    rows.append((90, "B00001", "232", 10.0, t, -44.5, -22.0, t.date()))
    pos = spark.createDataFrame(rows, POSITIONS_SCHEMA)
    fit = prediction.train_model(spark, pos, f"{workdir}/far-model").first()
    assert fit.train_rows == len(rows)
    req = spark.createDataFrame([(99, "B00001", "232", dt.datetime(2024, 5, 12, 8))], "id long, ordem string, linha string, datahora timestamp_ntz")
    assert prediction._last_report_before(pos, req).first().prev.longitude == -44.5
    assert prediction.predict_model(spark, pos, req, f"{workdir}/far-model").first().longitude is not None


def test_last_report_is_strictly_earlier(spark):
    t = dt.datetime(2024, 5, 12, 8)
    # made-up reports of two vehicles around one requested instant
    hist = spark.createDataFrame(
        [
            (1, "A00001", "232", 10.0, t - dt.timedelta(minutes=5), -43.20, -22.90, t.date()),
            (2, "A00001", "232", 10.0, t, -43.10, -22.80, t.date()),  # the requested report itself
            (3, "A00001", "232", 10.0, t + dt.timedelta(minutes=1), -43.00, -22.70, t.date()),
            (4, "A00002", "232", 10.0, t - dt.timedelta(minutes=1), float("nan"), -22.70, t.date()),
        ],
        POSITIONS_SCHEMA,
    )
    req = spark.createDataFrame([(2, "A00001", t), (9, "A00002", t)], "id long, ordem string, datahora timestamp_ntz")
    got = {r.id: r.prev for r in prediction._last_report_before(hist, req).collect()}
    assert got[2].longitude == -43.20 and got[9] is None


def test_travel_time_beats_the_median(spark, data_root, workdir):
    tables_dir = f"{data_root}/sf0.1"
    got = P.predict_travel_time(spark, tables_dir, f"{workdir}/travel")
    rides = traveltime.split(traveltime.rides(positions(spark, tables_dir)))[1]
    assert got.count() == rides.count() == got.select("id").distinct().count()
    assert got.filter("minutes IS NULL OR minutes < 0 OR minutes > 30").count() == 0
    errors = spark.read.parquet(f"{workdir}/travel/errors").first()
    assert errors.rides > 1000 and errors.model_error <= 0.5 * errors.median_error


def test_travel_time_without_training(spark):
    """Made-up reports that all lie in the hold-out period."""
    at = dt.datetime(2024, 5, 13, 8)
    rows = [(i, "A1", "232", 10.0, at + dt.timedelta(minutes=9 * i), -43.2 + i / 100, -22.9, at.date()) for i in range(3)]
    rows += [(9, "A1", "3", 10.0, at + dt.timedelta(minutes=20), -43.2, -22.9, at.date())]
    training, asked = traveltime.split(traveltime.rides(spark.createDataFrame(rows, POSITIONS_SCHEMA)))
    assert {r.id: r.predicted for r in traveltime.predict(asked, traveltime.train(training)).collect()} == {1: 15.0, 2: 15.0}
