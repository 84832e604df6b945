"""Column expressions for dates and times given as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(text: Column, formats: tuple[str, ...] = ("yyyyMMdd", "yyyy-MM-dd")) -> Column:
    """A date from text in the first format that fits exactly; NULL when none does."""
    out = None
    for fmt in formats:
        length = len(fmt.replace("'", ""))
        parsed = F.when(F.length(text) == length, F.to_date(F.try_to_timestamp(text, F.lit(fmt))))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out
