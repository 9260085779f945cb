"""Configuration history jobs: land Config deliveries, derive the change log,
current resource state and the EC2 inventory, and profile them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_run_dir, read_table
from ..operators import inventory as C
from ..streaming.runner import append_available, foreach_available, read_sink
from ..streaming.versions import read_latest, write_version
from .common import landed, landed_stream


def changes(spark: SparkSession, tables: str) -> DataFrame:
    """The configuration change log, computed in batch from landed deliveries."""
    return C.config_changes(C.land_raw(landed(spark, tables, "config_deliveries")))


def latest_state(spark: SparkSession, tables: str) -> DataFrame:
    return C.latest_resource_state(changes(spark, tables))


def inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Full-refresh inventory with the extra view columns."""
    return C.build_inventory(latest_state(spark, tables))


def land_config_raw(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Land Config deliveries unchanged with provenance, incrementally (exactly once per file)."""
    run = run_dir or new_run_dir(spark, "config_raw")
    stream = C.land_raw(landed_stream(spark, tables, "config_deliveries"))
    append_available(stream, f"{run}/raw", f"{run}/checkpoints/raw")
    raw = read_sink(spark, f"{run}/raw", stream.schema)
    return raw.select(
        "_source_file", "_ingested_at", "configSnapshotId",
        F.size("configurationItems").cast("int").alias("item_count"),
    )


def config_cdc(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Stream landed deliveries into the change table, one row per configuration item."""
    run = run_dir or new_run_dir(spark, "config_cdc")
    raw_stream = C.land_raw(landed_stream(spark, tables, "config_deliveries"))
    append_available(raw_stream, f"{run}/raw", f"{run}/checkpoints/raw")
    cdc_stream = C.config_changes(spark.readStream.schema(raw_stream.schema).parquet(f"{run}/raw"))
    append_available(cdc_stream, f"{run}/changes", f"{run}/checkpoints/changes")
    return read_sink(spark, f"{run}/changes", cdc_stream.schema).select(*C.CHANGE_COLUMNS)


def latest_resource_state(spark: SparkSession, tables: str) -> DataFrame:
    return latest_state(spark, tables).select(
        "aws_account_id", "resource_type", "resource_id", "capture_time", "change_type",
        "config_state_id", "configuration",
    )


def config_field_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Which configuration fields changed between successive states of each resource."""
    return C.config_field_changes(changes(spark, tables))


def instance_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return C.instance_attributes(latest_state(spark, tables))


def resource_relationships(spark: SparkSession, tables: str) -> DataFrame:
    return C.resource_relationships(latest_state(spark, tables))


def attached_resources(spark: SparkSession, tables: str) -> DataFrame:
    latest = latest_state(spark, tables)
    return C.attached_resources(C.resource_relationships(latest), latest)


def refresh_ec2_inventory(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Upsert the current instances into the inventory table and read it back.

    New deliveries bring the newest state of each resource under ``run_dir`` up
    to date; a later run reads only deliveries that landed since, and replaces
    an instance only on a strictly newer capture.  A new ``run_dir`` rebuilds
    everything.
    """
    run = run_dir or new_run_dir(spark, "ec2_inventory")
    new_changes = C.config_changes(C.land_raw(landed_stream(spark, tables, "config_deliveries")))

    def advance(batch: DataFrame, _: int) -> None:
        known = read_latest(batch.sparkSession, f"{run}/state", batch.schema)
        write_version(C.latest_resource_state(known.unionByName(batch)), f"{run}/state")

    foreach_available(new_changes, advance, f"{run}/checkpoints/state")
    latest = read_latest(spark, f"{run}/state", new_changes.schema)
    current = C.build_inventory(latest).select(*C.INVENTORY_COLUMNS)
    stored = read_latest(spark, f"{run}/inventory", current.schema)
    path = write_version(C.upsert_inventory(stored, current), f"{run}/inventory")
    return spark.read.schema(current.schema).parquet(path)


def describe_instances(spark: SparkSession, tables: str) -> DataFrame:
    return C.describe_instances(inventory(spark, tables))


def change_profile(spark: SparkSession, tables: str) -> DataFrame:
    return C.change_profile(changes(spark, tables))


def inventory_profile(spark: SparkSession, tables: str) -> DataFrame:
    return C.inventory_profile(inventory(spark, tables))


def ip_host_labels(spark: SparkSession, tables: str) -> DataFrame:
    return C.ip_host_labels(inventory(spark, tables))


_CHANGES_CTE = """
WITH items AS (SELECT unnest(configurationItems) AS ci FROM config_deliveries),
changes AS (
    SELECT ci.resourceType AS resource_type, ci.resourceId AS resource_id,
           ci.awsAccountId AS aws_account_id,
           timezone('UTC', TRY_CAST(ci.configurationItemCaptureTime AS TIMESTAMPTZ)) AS capture_time,
           CASE ci.configurationItemStatus WHEN 'ResourceDiscovered' THEN 'INSERT' WHEN 'OK' THEN 'UPDATE'
                WHEN 'ResourceDeleted' THEN 'DELETE' WHEN 'ResourceNotRecorded' THEN 'NOT_RECORDED'
                ELSE 'UNKNOWN' END AS change_type,
           ci.configurationStateId AS config_state_id, ci.configuration AS configuration
    FROM items
)
"""

# Expected-result SQL (DuckDB, landed tables as views) for change counts by dimension.
CHANGE_COUNTS_SQL = _CHANGES_CTE + """
SELECT 'change_type' AS dimension, change_type AS value, count(*) AS changes FROM changes GROUP BY change_type
UNION ALL
SELECT 'resource_type', resource_type, count(*) FROM changes GROUP BY resource_type
UNION ALL
SELECT 'account', aws_account_id, count(*) FROM changes GROUP BY aws_account_id
"""

# Expected-result SQL (DuckDB, landed tables as views) for the newest change per resource.
LATEST_RESOURCE_STATE_SQL = _CHANGES_CTE + """
SELECT aws_account_id, resource_type, resource_id, capture_time, change_type, config_state_id, configuration
FROM changes
QUALIFY row_number() OVER (
    PARTITION BY aws_account_id, resource_type, resource_id
    ORDER BY capture_time DESC NULLS LAST, TRY_CAST(config_state_id AS BIGINT) DESC NULLS LAST,
             config_state_id DESC NULLS LAST
) = 1
"""


def asset_at_alert_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each alerted instance as it was configured when the alert was first seen, not as it is now."""
    alerts = read_table(spark, tables, "stored_alerts").where("instance_uid is not null and first_seen_at is not null")
    found = C.assets_at(alerts.select("alert_id", "account_id", "instance_uid", "first_seen_at"), changes(spark, tables), "first_seen_at")
    return found.drop("account_id")
