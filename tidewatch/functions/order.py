"""Looking along the rows of a key in order, without sorting a busy key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: Column, day: Column, value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row before this one among rows with equal ``keys``.

    ``order`` sorts the rows of a key and ``day`` cuts them into days in the
    same order.  Only the rows of one key and day are sorted together; the last
    row of each day is copied to the key's next day, where it comes first.
    Pass a struct as ``value`` to tell a null value from a missing row.
    """
    rows = df.select("*", order.alias("_order"), value.alias("_value"), day.alias("_day"))
    last = rows.groupBy(*keys, "_day").agg(F.max_by(F.struct(*rows.drop("_day").columns), "_order").alias("_last"))
    next_day = F.lead(F.struct("_day")).over(Window.partitionBy(*keys).orderBy("_day"))
    carried = last.withColumn("_next", next_day).filter(F.col("_next").isNotNull()).select(
        "_last.*", "_next._day", F.lit(True).alias("_copy")
    )
    before = F.lag("_value").over(Window.partitionBy(*keys, "_day").orderBy("_order"))
    both = rows.withColumn("_copy", F.lit(False)).unionByName(carried).withColumn(out, before)
    return both.filter(~F.col("_copy")).select(*df.columns, out)


def as_of(events: DataFrame, states: DataFrame, keys: list[str], at: str, value: Column, out: str, *, tie: Column | None = None, later: bool = False) -> DataFrame:
    """Add ``out`` to ``events``: ``value`` of the last row of ``states`` with equal ``keys`` at or before the event.

    With ``later`` it is the first one at or after the event.  Both tables have the timestamp ``at``; of states
    at the same time, the one with the greatest ``tie`` counts.  ``out`` is null where there is none; events
    with a null key or time get none.  Rows are sorted by key and day; the last state of each day is carried
    over to the next day that has rows.
    """
    sign = -1 if later else 1
    columns = F.struct(*[F.col(c) for c in events.columns])
    micros = (F.unix_micros(at) * sign).alias("_at")
    day = F.floor(F.col("_at") / 86_400_000_000).alias("_day")
    tie = F.lit(0) if tie is None else tie
    known = states.where(F.col(at).isNotNull()).dropna(subset=keys).select(*keys, micros, tie.alias("_tie"), F.struct(value.alias("v")).alias("_state"))
    known = known.select("*", day)
    asked = events.select(*keys, micros, columns.alias("_event")).select("*", day)

    last = known.groupBy(*keys, "_day").agg(F.max_by("_state", F.struct("_at", "_tie")).alias("_state"))
    days = last.unionByName(asked.select(*keys, "_day").distinct(), allowMissingColumns=True).groupBy(*keys, "_day").agg(F.max("_state").alias("_state"))
    before = F.last("_state", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select(*keys, "_day", before.alias("_state")).where("_state is not null")

    rows = known.unionByName(asked, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # a day starts with what it was handed, and an event comes after all states of its time
    order = ["_at", F.col("_event").isNotNull(), "_tie"]
    found = F.last("_state", ignorenulls=True).over(Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = F.when(F.col("_at").isNotNull(), found)
    return rows.withColumn("_found", found).where("_event is not null").select("_event.*", F.col("_found.v").alias(out))


def running_max(df: DataFrame, keys: list[str], order: list[str], day: Column, value: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows with equal ``keys``, null for the first.

    ``order`` sorts the rows of a key and ``day`` cuts them into days in the same order.
    """
    rows = df.select("*", value.alias("_value"), day.alias("_day"))
    days = rows.groupBy(*keys, "_day").agg(F.max("_value").alias("_value"))
    until = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", F.max("_value").over(until).alias("_value"), F.lit(True).alias("_copy")).where("_value is not null")
    both = rows.withColumn("_copy", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    earlier = Window.partitionBy(*keys, "_day").orderBy(F.desc("_copy"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn(out, F.max("_value").over(earlier)).where("not _copy").select(*df.columns, out)
