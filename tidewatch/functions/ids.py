"""Content-derived identifiers (hex SHA-256)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(*parts: Column, sep: str = "") -> Column:
    return F.sha2(F.concat_ws(sep, *parts), 256)


def content_event_id(table: str, time: Column, hostname: Column, message: Column) -> Column:
    """Id of a host event: SHA-256 of table name, second-resolution UTC time,
    hostname and the first 256 characters of the message, without separators,
    a null part counting as ''.  Equal lines in the same second share an id."""
    return F.sha2(
        F.concat(
            F.lit(table),
            F.coalesce(F.date_format(time, "yyyy-MM-dd HH:mm:ss"), F.lit("")),
            F.coalesce(hostname, F.lit("")),
            F.coalesce(F.substring(message, 1, 256), F.lit("")),
        ),
        256,
    )
