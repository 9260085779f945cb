"""Hunting across log sources: what an address touched, regular contacts, access changes, spread by logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ip
from ..functions.order import with_previous
from ..functions.time import iso_ts
from .intel import overlaps_reserved

IAM_CLASS = 3001

REMOTE_ADDRESS = "$.action.networkConnectionAction.remoteIpDetails.ipAddressV4"

# ----------------------------------------------------------------- contacts


def flow_contacts(flows: DataFrame) -> DataFrame:
    """Each flow once for either side: the address, and the other side as its target."""
    sides = F.array_distinct(
        F.array(
            F.struct(F.col("src_ip").alias("ip"), F.col("dst_ip").alias("target")),
            F.struct(F.col("dst_ip").alias("ip"), F.col("src_ip").alias("target")),
        )
    )
    failed = ~F.coalesce(F.col("action") == "Allowed", F.lit(False))
    return flows.select(F.explode(sides).alias("_s"), "time", failed.alias("failed")).select(
        F.lit("flow").alias("source"), "_s.ip", "_s.target", "time", "failed"
    )


def _contacts(rows: DataFrame, source: str, address: Column, target: str, time: Column, failed: Column) -> DataFrame:
    return rows.select(
        F.lit(source).alias("source"), address.alias("ip"), F.col(target).alias("target"), time.alias("time"),
        F.coalesce(failed, F.lit(False)).alias("failed"),
    )


def api_contacts(calls: DataFrame, account: str) -> DataFrame:
    """API calls by source address; the target is the account in column ``account``."""
    return _contacts(calls, "api", F.col("src_ip"), account, F.col("time"), F.col("status_id") == 2)


def login_contacts(authentications: DataFrame) -> DataFrame:
    return _contacts(
        authentications, "login", F.col("source_ip"), "hostname", F.col("time"), F.col("status") == "failure"
    )


def finding_contacts(findings: DataFrame) -> DataFrame:
    """GuardDuty findings by the remote address of their network connection."""
    address = F.get_json_object("service", REMOTE_ADDRESS)
    return _contacts(findings, "finding", address, "type", iso_ts(F.col("updatedAt")), F.lit(False))


def suspect_footprint(contacts: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case, what its suspect address touched within the window, by source and target."""
    suspects = cases.filter(F.col("suspect_ip").isNotNull()).select(
        "case_id", F.col("suspect_ip").alias("ip"), "window_start", "window_end"
    )
    return (
        contacts.join(suspects, "ip")
        .filter(F.col("time").between(F.col("window_start"), F.col("window_end")))
        .groupBy("case_id", "source", "target")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("failed").alias("failures"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )


# ------------------------------------------------------------------ beacons


def beacon_candidates(flows: DataFrame, min_contacts: int = 3) -> DataFrame:
    """How regularly each instance contacts each outside endpoint.

    Flows at the same time are one contact.  ``variation`` is the standard
    deviation of the gaps between contacts over their mean: 0 for a clock.
    """
    endpoint = ["instance_uid", "dst_ip", "dst_port"]
    outbound = flows.filter(
        (F.col("direction_id") == 2) & F.col("instance_uid").isNotNull() & F.col("dst_port").isNotNull()
        & F.col("time").isNotNull()
    ).select(*endpoint, "time").distinct()
    parsed = ip.with_address(outbound, "dst_ip", "_to")
    version = F.col("_to_ver")
    outside = parsed.filter(
        version.isNotNull()
        & ~overlaps_reserved(version, F.col("_to_hi"), F.col("_to_lo"), F.when(version == 4, 32).otherwise(128))
    ).select(*endpoint, "time")
    contacts = with_previous(
        outside, endpoint, F.col("time"), F.date_trunc("day", F.col("time")), F.col("time"), "previous"
    )
    gap = (F.unix_micros("time") - F.unix_micros("previous")) / 1_000_000
    found = contacts.withColumn("gap", gap).groupBy(*endpoint).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.avg("gap").alias("mean_gap"),
        F.when(F.min("gap") == F.max("gap"), 0.0).otherwise(F.stddev_pop("gap") / F.avg("gap")).alias("variation"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
    return found.filter(F.col("contacts") >= min_contacts)


# ----------------------------------------------------------- access changes


def cloud_access_changes(events: DataFrame, provider: str, scope: str) -> DataFrame:
    """Account, role and policy changes among a cloud's API events."""
    outcome = F.when(F.col("status_id") == 1, "success").when(F.col("status_id") == 2, "failure").otherwise("unknown")
    return events.filter(F.col("class_uid") == IAM_CLASS).select(
        F.lit(provider).alias("provider"), "event_uid", "time", F.col(scope).alias("scope"),
        F.col("actor_name").alias("actor"), F.col("api_operation").alias("operation"),
        F.lit(None).cast("string").alias("target"), outcome.alias("outcome"),
    )


def host_access_changes(account_changes: DataFrame) -> DataFrame:
    return account_changes.select(
        F.lit("host").alias("provider"), F.col("event_id").alias("event_uid"), "time",
        F.col("hostname").alias("scope"), F.col("acting_user").alias("actor"), F.col("action").alias("operation"),
        F.col("target_user").alias("target"), F.lit("unknown").alias("outcome"),
    )


# ----------------------------------------------------------- lateral spread


def login_edges(authentications: DataFrame, host_ips: DataFrame, starts: DataFrame) -> DataFrame:
    """Per case, logins between hosts after the trigger: the host they came from, where to, and when."""
    logins = authentications.filter(F.col("action") == "login").select(
        F.col("source_ip").alias("ip"), F.col("hostname").alias("to_host"), "time"
    ).distinct()
    known = host_ips.select("ip", F.col("hostname").alias("from_host")).distinct()
    days = F.sequence(F.to_date("trigger_time"), F.to_date("window_end"))
    window = starts.select("case_id", "trigger_time", "window_end", F.explode(days).alias("day"))
    return (
        logins.join(known, "ip")
        .withColumn("day", F.to_date("time"))
        .join(window, "day")
        .filter((F.col("time") > F.col("trigger_time")) & (F.col("time") <= F.col("window_end")))
        .select("case_id", "from_host", "to_host", "time")
        .distinct()
    )


def spread_once(reached: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The earliest arrival at every host, given the arrivals known so far."""
    known = reached.select("case_id", F.col("hostname").alias("from_host"), "reached_at", "depth")
    arrivals = edges.join(known, ["case_id", "from_host"]).filter(F.col("time") > F.col("reached_at"))
    first = arrivals.groupBy("case_id", F.col("to_host").alias("hostname")).agg(
        F.min(F.struct("time", "from_host", "depth")).alias("_a")
    )
    start = starts.select("case_id", F.col("trigger_host").alias("hostname"))
    return reached.filter(F.col("depth") == 0).unionByName(
        first.join(start, ["case_id", "hostname"], "left_anti").select(
            "case_id", "hostname", F.col("_a.time").alias("reached_at"), F.col("_a.from_host").alias("from_host"),
            (F.col("_a.depth") + 1).alias("depth"),
        )
    )
