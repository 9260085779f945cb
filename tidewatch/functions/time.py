"""Time parsing helpers; the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_ts(c: Column) -> Column:
    """ISO-8601 text (with ``T``/``Z`` or an offset) to a timestamp; null when unparsable."""
    return c.try_cast("timestamp")


def epoch_second(c: Column) -> Column:
    """Epoch seconds (double) truncated to the whole second."""
    return F.timestamp_seconds(F.floor(c))


def to_ts(value) -> Column:
    """A timestamp literal from ISO text or a datetime."""
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)
