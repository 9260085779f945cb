"""Text helpers over built-in regular-expression functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def extract(c: Column, pattern: str, group: int = 1) -> Column:
    """Capture ``group`` of the first match, null when there is none (or it is empty)."""
    return nullif_empty(F.regexp_extract(c, pattern, group))


def first_capture(c: Column, patterns: list[str]) -> Column:
    """The first non-empty capture among ``patterns``, tried in order."""
    return F.coalesce(*[extract(c, p) for p in patterns])


def dash_as_null(c: Column) -> Column:
    return F.when(c != "-", c)
