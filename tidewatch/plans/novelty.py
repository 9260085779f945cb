"""Jobs that report what stands out against the past."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cloud as N
from ..operators import novelty as V
from .common import REPORT_TIME, landed, materialize
from .host import bronze_tables
from .network import union_flows


def traffic_baselines(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which an instance sent far more than in the week before, a sign of data theft."""
    return V.traffic_baselines(V.hourly_sent(union_flows(spark, tables)))


def first_time_actions(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Cloud API operations that an established account used for the first time in the last week."""
    calls = {
        "aws": N.normalize_cloudtrail(landed(spark, tables, "trail_records")),
        "azure": N.normalize_azure_activity(landed(spark, tables, "activity_records")).withColumn("api_operation", F.upper("api_operation")),
        "gcp": N.normalize_gcp_audit(landed(spark, tables, "gcp_log_entries")),
    }
    rows = [
        df.select(F.lit(name).alias("provider"), "event_uid", "time", F.col("actor_name").alias("actor"), F.col("api_operation").alias("operation"), "status_id")
        for name, df in calls.items()
    ]
    return V.first_time_actions(reduce(DataFrame.unionByName, rows), F.lit(now).cast("timestamp"))


def log_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Linux log lines reduced to message templates, so that rare messages on a host stand out."""
    host = bronze_tables(spark, tables)
    logs = [host[name].select("hostname", "time", "message") for name in ("host_syslog", "host_auth")]
    return V.log_templates(materialize(spark, V.message_lines(logs[0].unionByName(logs[1])), "message_lines"))
