"""Column expressions for values: missing data, literals and unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between Kelvin and degrees Celsius.
KELVIN_OFFSET = 273.15


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN (and NULL) become NULL, so Spark's NULL-skipping aggregates skip missing data."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def ts(text: str) -> Column:
    """A zone-less timestamp literal, comparable with the tables' timestamp_ntz columns."""
    return F.lit(text).cast("timestamp_ntz")


def kelvin_to_celsius(c: Column | str) -> Column:
    return col(c) - F.lit(KELVIN_OFFSET)


def pascal_to_hectopascal(c: Column | str) -> Column:
    return col(c) / F.lit(100.0)


def metres_to_millimetres(c: Column | str) -> Column:
    return col(c) * F.lit(1000.0)


def clamp(c: Column | str, low: float, high: float) -> Column:
    """Clamp into [low, high]; NULL stays NULL."""
    return F.least(F.greatest(col(c), F.lit(float(low))), F.lit(float(high)))


def normalised_difference(a: Column | str, b: Column | str) -> Column:
    """(a - b) / (a + b) in double precision; NULL when an input is NULL or the sum is zero."""
    a, b = col(a).cast("double"), col(b).cast("double")
    return F.try_divide(a - b, a + b)


def sign_mask(c: Column | str) -> Column:
    """1 where the value is >= 0, 0 where < 0, NULL where NULL."""
    c = col(c)
    return F.when(c >= 0, F.lit(1)).when(c < 0, F.lit(0))


def positive_mask(c: Column | str) -> Column:
    """1 where the value is > 0, else 0 (a NULL value counts as 0)."""
    return F.coalesce(col(c) > 0, F.lit(False)).cast("int")


def classify(c: Column | str, edges: list[float]) -> Column:
    """Class number of a value among ascending edges, open at both ends.

    Class 0 is below edges[0]; class k is edges[k-1] <= v < edges[k]; the last class is
    edges[-1] and above.  NULL stays NULL.
    """
    c = col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for k, edge in enumerate(edges):
        expr = expr.when(c < F.lit(float(edge)), F.lit(k))
    return expr.otherwise(F.lit(len(edges)))
