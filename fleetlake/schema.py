"""Table schemas and the fixed parameters of the fleet data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ordem", T.StringType()),
        T.StructField("linha", T.StringType()),
        T.StructField("velocidade", T.DoubleType()),
        T.StructField("datahora", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("dia", T.DateType()),
    ]
)
POSITION_COLUMNS = [f.name for f in POSITIONS_SCHEMA.fields]
# The payload columns that identify a report; two rows equal on all of them are copies
# of one report loaded twice.
REPORT_KEY = ["ordem", "linha", "velocidade", "datahora", "longitude", "latitude"]

# The bus lines the project keeps (exact text, as the feed reports them), 49 codes.
ALLOWED_LINES = (
    "3 100 108 138 232 292 298 309 315 324 328 343 355 371 388 397 399 415 422 457 483 497 "
    "550 553 554 557 565 606 624 629 634 638 639 665 756 759 774 779 803 838 852 864 867 "
    "878 905 917 918 2336 2803"
).split()

# The period the positions table is partitioned for, both ends included.
PERIOD_START = _dt.date(2024, 4, 25)
PERIOD_END = _dt.date(2024, 5, 11)
# Reports from this instant on are held out from training for the prediction jobs.
HOLDOUT_START = _dt.datetime(2024, 5, 12)

# Feed times are epoch milliseconds in UTC; the fleet's clock is this zone.
DEFAULT_TZ = "America/Sao_Paulo"

# Speeds outside [SPEED_MIN, SPEED_MAX] km/h are treated as sensor outliers.
SPEED_MIN = 0.0
SPEED_MAX = 120.0

# Keys of one feed record, in the order a feed file lists them.
FEED_KEYS = [
    "ordem",
    "latitude",
    "longitude",
    "datahora",
    "velocidade",
    "linha",
    "datahoraenvio",
    "datahoraservidor",
]

LAKE_COLUMNS = [
    "source_file",
    "ordem",
    "linha",
    "velocidade",
    "latitude",
    "longitude",
    "datahora",
    "datahoraenvio",
    "datahoraservidor",
    "note",
    "dia",
]
