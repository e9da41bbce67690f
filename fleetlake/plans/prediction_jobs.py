"""Prediction jobs over a folder of tables (``positions``, ``position_requests``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.plans import prediction, traveltime
from fleetlake.plans.exploration import positions
from fleetlake.session import materialize, new_work_path
from fleetlake.sources import tables


def requests(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "position_requests")


_TRAIN = """
train AS (SELECT * FROM positions WHERE datahora < TIMESTAMP '2024-05-12 00:00:00'
          AND isfinite(longitude) AND isfinite(latitude)),
lh AS (SELECT linha, hour(datahora) AS hora, AVG(longitude) AS lon, AVG(latitude) AS lat
       FROM train WHERE linha IS NOT NULL GROUP BY 1, 2),
l AS (SELECT linha, AVG(longitude) AS lon, AVG(latitude) AS lat FROM train WHERE linha IS NOT NULL GROUP BY 1),
pred AS (
  SELECT r.id, COALESCE(lh.lon, l.lon) AS longitude, COALESCE(lh.lat, l.lat) AS latitude
  FROM position_requests r
  LEFT JOIN lh ON lh.linha = r.linha AND lh.hora = hour(r.datahora)
  LEFT JOIN l ON l.linha = r.linha)"""

PREDICT_POSITIONS_BASELINE_SQL = f"WITH {_TRAIN} SELECT * FROM pred"


def predict_positions_baseline(spark, tables_dir):
    return prediction.predict_baseline(positions(spark, tables_dir), requests(spark, tables_dir))


EVALUATE_BASELINE_PREDICTIONS_SQL = f"""
WITH {_TRAIN},
e AS (
  SELECT 2 * 6371000.0 * asin(sqrt(least(1.0,
           pow(sin((radians(p.latitude) - radians(pred.latitude)) / 2), 2)
           + cos(radians(pred.latitude)) * cos(radians(p.latitude))
             * pow(sin((radians(p.longitude) - radians(pred.longitude)) / 2), 2)))) AS err
  FROM pred JOIN positions p ON p.id = pred.id
  WHERE pred.longitude IS NOT NULL AND pred.latitude IS NOT NULL
    AND isfinite(p.longitude) AND isfinite(p.latitude) AND abs(p.latitude) <= 90)
SELECT COUNT(*) AS n, AVG(err) AS mean_error_m, sqrt(AVG(err * err)) AS rms_error_m FROM e
"""


def evaluate_baseline_predictions(spark, tables_dir):
    pos, req = positions(spark, tables_dir), requests(spark, tables_dir)
    return prediction.evaluate(prediction.predict_baseline(pos, req), pos, req)


def train_position_model(spark, tables_dir, model_dir: str | None = None):
    """Fit and save the model (below a fresh work folder by default); one row per axis."""
    model_dir = model_dir or new_work_path(spark, "position-model")
    return prediction.train_model(spark, positions(spark, tables_dir), model_dir)


def predict_positions_model(spark, tables_dir, model_dir: str | None = None):
    """Train on reports before the hold-out, save the model and predict every request.

    The mean and RMS error of the predictions are written to ``errors`` in the model's folder.
    """
    pos, req = positions(spark, tables_dir), requests(spark, tables_dir)
    model_dir = model_dir or new_work_path(spark, "position-model")
    prediction.train_model(spark, pos, model_dir)
    predicted = materialize(prediction.predict_model(spark, pos, req, model_dir), "predictions")
    prediction.evaluate(predicted, pos, req).write.mode("overwrite").parquet(f"{model_dir}/errors")
    return predicted


def evaluate_model_predictions(spark, tables_dir, model_dir: str | None = None):
    """Mean and RMS error of the model's predictions of all requests."""
    model_dir = model_dir or new_work_path(spark, "position-model")
    predict_positions_model(spark, tables_dir, model_dir)
    return spark.read.parquet(f"{model_dir}/errors")


def predict_travel_time(spark, tables_dir, out: str | None = None):
    """Predicted minutes of every ride of the hold-out period. The model and its errors are written
    to ``<out>/model`` and ``<out>/errors``."""
    out = out or new_work_path(spark, "travel-time")
    training, asked = traveltime.split(materialize(traveltime.rides(positions(spark, tables_dir)), "rides"))
    traveltime.train(training).write.parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    predicted = traveltime.predict(asked, model)
    traveltime.errors(predicted, model).write.parquet(f"{out}/errors")
    return predicted.select("id", F.col("predicted").alias("minutes"))
