"""Incremental network alerts: running counters per alert id over a flow stream.

Each micro-batch of newly ingested flows is matched against the indicators,
reduced to one delta row per alert id (a flow counts once per alert id even
when both of its sides match), and merged into the previous version of the
counter table.  Version ``n`` is derived from the newest earlier version and
written once under its batch id, so a replayed batch adds no counter twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as A
from ..plans.common import materialize
from .versions import batch_paths, write_batch_once

COUNTER_COLUMNS = [
    "alert_id", "observable_value", "observable_id", "feed_name", "flow_count", "total_bytes",
    "total_packets", "first_seen_at", "last_seen_at",
]
COUNTER_SCHEMA = (
    "alert_id string, observable_value string, observable_id string, feed_name string, "
    "flow_count bigint, total_bytes bigint, total_packets bigint, first_seen_at timestamp, "
    "last_seen_at timestamp"
)


def alert_deltas(flows: DataFrame, iocs: DataFrame, now) -> DataFrame:
    """Per alert id: flows (each counted once), byte and packet sums, first and last time."""
    matching = materialize(flows.sparkSession, A.matching_addresses(flows, iocs, now), "matching_addresses")
    contacts = materialize(flows.sparkSession, A.contacts_at(flows, matching), "alert_contacts")
    return A.alert_totals(contacts, matching).withColumnsRenamed(
        {"ioc_value": "observable_value", "ioc_id": "observable_id"}
    ).select(*COUNTER_COLUMNS)


def merge_counters(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` counters to known alerts and insert new ones (full outer join on alert id)."""
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in COUNTER_COLUMNS])
    d = delta.select(*[F.col(c).alias(f"d_{c}") for c in COUNTER_COLUMNS])
    j = s.join(d, s["s_alert_id"] == d["d_alert_id"], "full_outer")

    def add(c: str) -> F.Column:
        return (F.coalesce(F.col(f"s_{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))).cast("long")

    def pick(c: str) -> F.Column:
        return F.coalesce(F.col(f"s_{c}"), F.col(f"d_{c}"))

    return j.select(
        pick("alert_id").alias("alert_id"),
        pick("observable_value").alias("observable_value"),
        pick("observable_id").alias("observable_id"),
        pick("feed_name").alias("feed_name"),
        add("flow_count").alias("flow_count"),
        F.when(F.col("s_total_bytes").isNull() & F.col("d_total_bytes").isNull(), F.lit(None))
        .otherwise(add("total_bytes")).cast("long").alias("total_bytes"),
        F.when(F.col("s_total_packets").isNull() & F.col("d_total_packets").isNull(), F.lit(None))
        .otherwise(add("total_packets")).cast("long").alias("total_packets"),
        F.least(F.col("s_first_seen_at"), F.col("d_first_seen_at")).alias("first_seen_at"),
        F.greatest(F.col("s_last_seen_at"), F.col("d_last_seen_at")).alias("last_seen_at"),
    )


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed counter versions under ``root``: batch id -> folder."""
    return {int(p.split("/batch=")[1].split("/")[0]): p for p in batch_paths(spark, root)}


def counter_handler(spark: SparkSession, root: str, iocs: DataFrame, now):
    """foreachBatch handler that writes counter version ``batch_id`` from its predecessor.

    A batch whose version already committed (a replay) writes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = committed_batches(spark, root)
        if batch_id in versions:
            return
        earlier = [b for b in versions if b < batch_id]
        state = (
            spark.read.schema(COUNTER_SCHEMA).parquet(versions[max(earlier)])
            if earlier
            else spark.createDataFrame([], COUNTER_SCHEMA)
        )
        write_batch_once(merge_counters(state, alert_deltas(batch, iocs, now)), root, batch_id)

    return handle


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed counter version (empty before the first batch)."""
    versions = committed_batches(spark, root)
    if not versions:
        return spark.createDataFrame([], COUNTER_SCHEMA)
    return spark.read.schema(COUNTER_SCHEMA).parquet(versions[max(versions)])
