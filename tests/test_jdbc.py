"""The database export's text encoding of doubles round-trips exactly (no database needed)."""

import math

from fleetlake.sources import jdbc


def test_doubles_survive_the_text_encoding(spark):
    values = [0.1, -43.20000000000001, 1e-300, 1.7976931348623157e308, float("nan"), float("inf"), float("-inf"), -0.0, None]
    df = spark.createDataFrame([(i, v, v, v) for i, v in enumerate(values)], "id long, velocidade double, longitude double, latitude double")
    encoded = jdbc.doubles_to_text(df)
    assert dict(encoded.dtypes)["longitude"] == "string" and dict(encoded.dtypes)["id"] == "bigint"
    back = {r.id: r for r in jdbc.text_to_doubles(encoded).collect()}
    for i, v in enumerate(values):
        got = back[i].longitude
        if v is None:
            assert got is None
        elif math.isnan(v):
            assert math.isnan(got)
        else:
            assert got == v and math.copysign(1, got) == math.copysign(1, v)
