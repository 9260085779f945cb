"""Hunting jobs over all log sources of a folder of landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cloud as N
from ..operators import hunting as U
from .common import landed, materialize
from .host import silver_tables
from .investigate import Investigation
from .network import union_flows


def suspect_footprint(spark: SparkSession, tables: str) -> DataFrame:
    """Everything each case's suspect address touched: flows, cloud API calls, host logins and findings."""
    contacts = [
        U.flow_contacts(union_flows(spark, tables)),
        U.api_contacts(N.normalize_cloudtrail(landed(spark, tables, "trail_records")), "account_uid"),
        U.api_contacts(N.normalize_azure_activity(landed(spark, tables, "activity_records")), "subscription_id"),
        U.login_contacts(silver_tables(spark, tables)["authentications"]),
        U.finding_contacts(landed(spark, tables, "guardduty_findings")),
    ]
    return U.suspect_footprint(reduce(DataFrame.unionByName, contacts), landed(spark, tables, "cases"))


def beacon_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Outside endpoints that instances contact, with how regular the contacts are."""
    return U.beacon_candidates(union_flows(spark, tables))


def access_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Account, role and policy changes of three clouds and the hosts, each reported once."""
    aws = N.normalize_cloudtrail(landed(spark, tables, "trail_records"))
    azure = N.normalize_azure_activity(landed(spark, tables, "activity_records"))
    gcp = N.normalize_gcp_audit(landed(spark, tables, "gcp_log_entries"))
    changes = [
        U.cloud_access_changes(aws, "aws", "account_uid"),
        U.cloud_access_changes(azure, "azure", "subscription_id").withColumn("operation", F.upper("operation")),
        U.cloud_access_changes(gcp, "gcp", "project_id"),
        U.host_access_changes(silver_tables(spark, tables)["account_changes"]),
    ]
    return reduce(DataFrame.unionByName, changes).distinct()


def spread_rows(inv: Investigation) -> DataFrame:
    """Hosts reachable from each case's trigger host, round by round until nothing changes.

    Every round is written, so plans stay short; the number of rounds is the
    length of the longest login chain.
    """
    spark = inv.spark
    starts = inv.triggers().filter(F.col("trigger_host").isNotNull()).join(
        inv.cases().select("case_id", "window_end"), "case_id"
    )
    edges = materialize(spark, U.login_edges(inv.silver("authentications"), inv.host_ips(), starts), "login_edges")
    reached = materialize(
        spark,
        starts.select(
            "case_id", F.col("trigger_host").alias("hostname"), F.col("trigger_time").alias("reached_at"),
            F.lit(None).cast("string").alias("from_host"), F.lit(0).alias("depth"),
        ),
        "reached_hosts",
    )
    while True:
        following = materialize(spark, U.spread_once(reached, edges, starts), "reached_hosts")
        if following.exceptAll(reached).isEmpty():
            return following
        reached = following


def lateral_spread(spark: SparkSession, tables: str) -> DataFrame:
    """How far an intruder may have got: per case, the hosts reached through successive logins."""
    return spread_rows(Investigation(spark, tables))
