"""Clean line codes: what each report's line text says, or what the same vehicle's neighbouring
reports say where it has none."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.sequence import millis_between, previous_values


def line_code(text: Column) -> Column:
    """The first word of a line text in capitals: '232 - VIA CENTRAL' is line '232'; NULL if it
    has none."""
    word = F.substring_index(F.ltrim(text), " ", 1)
    return F.nullif(F.translate(word, ascii_lowercase, ascii_uppercase), F.lit(""))


def repair_line_codes(df: DataFrame, minutes: float = 30.0) -> DataFrame:
    """``id, linha, code, source`` for every report.

    ``source`` is 'reported' where the report's own text gives the code. A report without one takes
    the code that the vehicle's nearest reports before and after it agree on, if both are at most
    ``minutes`` away ('inferred'). Else both are NULL."""
    rows = df.select("id", "ordem", "linha", "datahora").withColumn("own", line_code(F.col("linha")))
    known = F.when(F.col("own").isNotNull(), F.struct("own", "datahora"))
    for name, following in (("before", False), ("after", True)):
        rows = previous_values(rows, ["ordem"], ["datahora", "id"], {name: known}, following=following)
    near = lambda start, end: millis_between(start, end) <= int(minutes * 60000)
    agreed = (
        (F.col("before.own") == F.col("after.own"))
        & near(F.col("before.datahora"), F.col("datahora"))
        & near(F.col("datahora"), F.col("after.datahora"))
    )
    code = F.coalesce("own", F.when(agreed, F.col("before.own")))
    source = F.when(F.col("own").isNotNull(), "reported").when(agreed, "inferred")
    return rows.select("id", "linha", code.alias("code"), source.alias("source"))
