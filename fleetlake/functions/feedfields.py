"""Typed views of one raw feed record.

A feed record arrives as a VARIANT (``try_parse_json`` of one array element). These
expressions implement the two record rules of the loaders:

* strict -- every field must parse, otherwise the record is rejected with the name of
  the first field that failed (``reason``);
* lenient -- coordinates and time are coerced, anything unparsable drops the record,
  and every other key is kept as the text that was received.

Everything is a built-in expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.time import epoch_ms_in_range, epoch_ms_to_local
from fleetlake.schema import FEED_KEYS

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Optional sign and ASCII digits with surrounding white space, as an integer literal.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number in plain or exponent notation, or NaN / Infinity, with surrounding
# white space; used after every comma is turned into a point. A sign before NaN is left out.
_DECIMAL_TEXT = r"(?i)^\s*(?:[+-](?=nan))?([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity))\s*$"

# Order in which the strict rules check a record; the first failing check names it.
STRICT_CHECK_ORDER = [
    "not_object",
    "ordem",
    "linha",
    "velocidade",
    "latitude",
    "longitude",
    "datahoraservidor",
]


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def value(element: str, key: str) -> Column:
    """The VARIANT under ``key``; SQL NULL when the key is missing, variant null for JSON null."""
    return F.expr(f"variant_get({element}, \"{_path(key)}\")")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(element: str) -> Column:
    return F.expr(f"schema_of_variant({element})").startswith("OBJECT")


def as_text(v: Column) -> Column:
    """Text of a scalar: strings as they are, numbers as their JSON text, null as NULL."""
    return F.try_variant_get(v, "$", "string")


def raw_text(element: str, json: str, key: str) -> Column:
    """The value as received: a string's own text, anything else as its JSON text; null as NULL."""
    t = json_type(value(element, key))  # NULL without the key
    text = F.try_variant_get(F.col(element), _path(key), "string")
    return F.when(t == "STRING", text).when(t != "VOID", F.get_json_object(json, _path(key)))


def integer_value(v: Column) -> Column:
    """A JSON number truncated toward zero, or integer text; NULL otherwise."""
    t = json_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == "STRING", F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast("bigint"))
        .when(t.rlike(_NUMERIC_TYPE), F.try_variant_get(v, "$", "bigint"))
    )


def speed_of_text(text: Column) -> Column:
    """Integer text of any length as a DOUBLE; NULL for any other text."""
    return F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast("double")


def speed_value(v: Column) -> Column:
    """Like ``integer_value`` but of any length: the digits are read as a DOUBLE."""
    text = speed_of_text(F.try_variant_get(v, "$", "string"))
    number = F.coalesce(F.try_variant_get(v, "$", "bigint").cast("double"), F.try_variant_get(v, "$", "double"))
    return F.when(json_type(v) == "STRING", text).when(json_type(v).rlike(_NUMERIC_TYPE), number)


def decimal_comma_value(v: Column) -> Column:
    """JSON text read as a number once every comma is a point; NULL for anything else.

    NaN and Infinity are accepted; JSON numbers are not (the feed sends coordinates as text).
    """
    t = json_type(v)
    text = F.replace(F.try_variant_get(v, "$", "string"), F.lit(","), F.lit("."))
    return F.when(t == "STRING", F.regexp_extract(text, _DECIMAL_TEXT, 1).try_cast("double"))


def epoch_ms_value(v: Column) -> Column:
    """Epoch milliseconds from a JSON number or integer text, if within years 1 to 9999."""
    ms = integer_value(v)
    return F.when(epoch_ms_in_range(ms), ms)


def strict_values(element: str) -> Column:
    """What the strict rules read from a record, as one struct: the typed columns, with the time in epoch
    milliseconds, and whether it is an object and has the two codes."""
    ordem, linha = value(element, "ordem"), value(element, "linha")
    return F.struct(
        (ordem.isNotNull() | is_object(element)).alias("is_object"),  # only an object has keys
        ordem.isNotNull().alias("has_ordem"),
        linha.isNotNull().alias("has_linha"),
        as_text(ordem).alias("ordem"),
        as_text(linha).alias("linha"),
        speed_value(value(element, "velocidade")).alias("velocidade"),
        integer_value(value(element, "datahoraservidor")).alias("ms"),
        decimal_comma_value(value(element, "longitude")).alias("longitude"),
        decimal_comma_value(value(element, "latitude")).alias("latitude"),
    )


def strict_record(values: str, tz: str) -> dict[str, Column]:
    """Typed columns of a record from its ``strict_values`` plus ``reason`` (NULL if accepted)."""
    v = lambda name: F.col(f"{values}.{name}")
    reason = (
        F.when(~v("is_object"), F.lit("not_object"))
        .when(~v("has_ordem"), F.lit("ordem"))
        .when(~v("has_linha"), F.lit("linha"))
        .when(v("velocidade").isNull(), F.lit("velocidade"))
        .when(v("latitude").isNull(), F.lit("latitude"))
        .when(v("longitude").isNull(), F.lit("longitude"))
        .when(v("ms").isNull() | ~epoch_ms_in_range(v("ms")), F.lit("datahoraservidor"))
    )
    codes = {name: v(name) for name in ("ordem", "linha", "velocidade")}
    point = {name: v(name) for name in ("longitude", "latitude")}
    return codes | {"datahora": epoch_ms_to_local(v("ms"), tz)} | point | {"reason": reason}


_USUAL_TEXTS = [k for k in (*FEED_KEYS, "note") if k not in ("latitude", "longitude", "datahora")]


def lenient_values(element: str, json: str, keys: list[str]) -> Column:
    """What the lenient rules read from a record, as one struct: the usual keys as text, the point, the
    time in epoch milliseconds, and a map of all values if ``keys`` has others, which may have any name."""
    others = [] if {*keys} <= {*FEED_KEYS, "note"} else [F.from_json(json, "map<string,string>").alias("others")]
    return F.struct(
        (value(element, "latitude").isNotNull() | is_object(element)).alias("is_object"),  # only an object has keys
        *(raw_text(element, json, k).alias(k) for k in _USUAL_TEXTS),
        decimal_comma_value(value(element, "latitude")).alias("latitude"),
        decimal_comma_value(value(element, "longitude")).alias("longitude"),
        epoch_ms_value(value(element, "datahoraservidor")).alias("ms"),
        *others,
    )


def lenient_record(values: str, tz: str, keys: list[str]) -> tuple[dict[str, Column], Column]:
    """Columns of a record from its ``lenient_values``, by key, and whether the record is kept.

    Coordinates must be text that reads as a number and is not NaN; the time comes from
    ``datahoraservidor`` and replaces any raw ``datahora``. Other keys stay text.
    """
    v = lambda name: F.col(f"{values}.{name}")
    texts = [k for k in keys if k not in ("latitude", "longitude", "datahora")]
    cols = {k: v(k) if k in _USUAL_TEXTS else F.element_at(v("others"), F.lit(k)) for k in texts}
    cols |= {"latitude": v("latitude"), "longitude": v("longitude"), "datahora": epoch_ms_to_local(v("ms"), tz)}
    is_number = lambda c: c.isNotNull() & ~F.isnan(c)
    return cols, v("is_object") & is_number(v("latitude")) & is_number(v("longitude")) & v("ms").isNotNull()
