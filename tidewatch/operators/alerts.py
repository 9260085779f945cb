"""Flow-to-indicator matching and the network alert lifecycle.

Matching never compares every flow with every indicator.  Distinct flow
addresses are masked to every prefix length that occurs among the active
indicators (a single address is a full-length range; at most 33 IPv4 and 129
IPv6 lengths, a table bounded by construction) and equi-joined on (version,
length, masked address), so cost grows with addresses x lengths, not flows x
ranges, and nested ranges all match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ip
from ..functions.ids import sha256_hex
from .intel import active_iocs, with_network_key

ALERT_TYPE = "ti_network"

HIT_COLUMNS = [
    "cloud", "time", "instance_uid", "account_uid", "vpc_uid", "region", "src_ip", "dst_ip",
    "dst_port", "direction", "action", "bytes", "packets", "matched_direction", "ioc_id",
    "ioc_value", "feed_name", "match_type",
]

IOC_CONTEXT = ["confidence_score", "threat_category", "malware_family"]

ALERT_COLUMNS = [
    "alert_id", "alert_type", "severity", "confidence_score", "status", "title", "account_id",
    "region", "instance_uid", "first_seen_at", "last_seen_at", "observable_value", "observable_id",
    "threat_category", "src_ip", "dst_ip", "dst_port", "flow_direction", "action",
    "matched_direction", "match_type", "flow_count", "total_bytes", "total_packets",
]


FLAT_FLOW_COLUMNS = [
    "cloud", "time", "ingested_at", "account_uid", "region", "instance_uid", "vpc_uid",
    "src_ip", "dst_ip", "dst_port", "action", "direction", "bytes", "packets",
]


def flatten_flows(flows: DataFrame) -> DataFrame:
    """Flow rows with a direction label (ingress, egress or unknown)."""
    d = F.col("direction_id")
    label = F.when(d == 1, "ingress").when(d == 2, "egress").otherwise("unknown")
    return flows.withColumn("direction", label).select(*FLAT_FLOW_COLUMNS)


def recent_flows(flows: DataFrame, now, lookback_days: int = 30) -> DataFrame:
    """Flows ingested within ``lookback_days`` of ``now`` (ingest time, so late events count),
    with a direction label."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(lookback_days))
    return flatten_flows(flows.filter(F.col("ingested_at") >= cutoff))


def flow_endpoints(flows: DataFrame) -> DataFrame:
    """Each flow twice, once per side (``matched_direction``), with that side's address as ``_ip``."""
    sides = F.array(
        F.struct(F.lit("src").alias("matched_direction"), F.col("src_ip").alias("_ip")),
        F.struct(F.lit("dst").alias("matched_direction"), F.col("dst_ip").alias("_ip")),
    )
    return flows.select("*", F.inline(sides)).filter(F.col("_ip").isNotNull())


def _indicator_keys(iocs: DataFrame, now, kinds: tuple[str, ...]) -> DataFrame:
    """Active indicators keyed by (version, prefix length, network) with their match type.

    A single address is a range of full length (32 or 128), so one probe
    scheme serves both kinds.
    """
    kind = F.when(F.col("is_network_range"), F.lit("cidr")).otherwise(F.lit("exact"))
    act = active_iocs(iocs, now).withColumn("match_type", kind).filter(F.col("match_type").isin(list(kinds)))
    return with_network_key(act).select(
        "_ver", "prefix_length", F.col("_hi").alias("_net_hi"), F.col("_lo").alias("_net_lo"),
        "ioc_id", "ioc_value", "feed_name", "dest_port", "match_type", *IOC_CONTEXT,
    )


def prefix_lengths(keys: DataFrame) -> DataFrame:
    """Distinct (version, prefix length) pairs of the indicators: at most 33 + 129 rows."""
    return keys.select("_ver", "prefix_length").distinct()


def matching_addresses(
    flat_flows: DataFrame, iocs: DataFrame, now, kinds: tuple[str, ...] = ("exact", "cidr")
) -> DataFrame:
    """Addresses (``_ip``, as the flows write them) that an active indicator equals or contains, with the indicator.

    Each distinct address is parsed once, masked to each indicator prefix length
    and equi-joined to the indicators.  Null and unparsable addresses never match.
    """
    keys = _indicator_keys(iocs, now, kinds)
    addresses = ip.with_address(flow_endpoints(flat_flows).select("_ip").distinct(), "_ip", "_a")
    probes = addresses.withColumnRenamed("_a_ver", "_ver").join(F.broadcast(prefix_lengths(keys)), "_ver")
    ver, pre = F.col("_ver"), F.col("prefix_length")
    probes = probes.select(
        "_ip", "_ver", "prefix_length",
        ip.mask_hi(ver, F.col("_a_hi"), pre).alias("_net_hi"),
        ip.mask_lo(ver, F.col("_a_lo"), pre).alias("_net_lo"),
    )
    network = ["_ver", "prefix_length", "_net_hi", "_net_lo"]
    return probes.join(keys, network).drop(*network)


def _matched_sides(flows: DataFrame, matching: DataFrame) -> DataFrame:
    """Each side of ``flows`` with each indicator of ``matching`` that its address and the destination port fit."""
    port_ok = F.col("dest_port").isNull() | (F.col("dst_port") == F.col("dest_port"))
    return flow_endpoints(flows).join(matching, "_ip").filter(F.coalesce(port_ok, F.lit(False)))


def hits_at(flat_flows: DataFrame, matching: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per (flow, side, indicator) for flows with an address in ``matching`` (see :func:`matching_addresses`).

    The indicator's port, when set, must equal the flow's destination port on
    either side.  Few addresses match: when ``matching`` is a written table,
    Spark knows its size, and broadcasts it instead of shuffling the flows.
    """
    return _matched_sides(flat_flows, matching).select(*HIT_COLUMNS, *IOC_CONTEXT, *(carry or []))


def match_iocs(
    flat_flows: DataFrame,
    iocs: DataFrame,
    now,
    carry: list[str] | None = None,
    kinds: tuple[str, ...] = ("exact", "cidr"),
) -> DataFrame:
    """Flow sides equal to an active single-address indicator or inside an active range.

    One row per (flow, side, indicator); every containing range matches, not only the longest.
    """
    return hits_at(flat_flows, matching_addresses(flat_flows, iocs, now, kinds), carry)


def match_exact_iocs(flat_flows: DataFrame, iocs: DataFrame, now, carry: list[str] | None = None) -> DataFrame:
    """Flow sides equal to an active single-address indicator (see :func:`match_iocs`)."""
    return match_iocs(flat_flows, iocs, now, carry, ("exact",))


def match_cidr_iocs(flat_flows: DataFrame, iocs: DataFrame, now, carry: list[str] | None = None) -> DataFrame:
    """Flow sides inside an active indicator range; every containing range matches."""
    return match_iocs(flat_flows, iocs, now, carry, ("cidr",))


def _subject(other_ip: Column) -> Column:
    """Whom an alert is about: the instance, or for flows without one the account and the unmatched side's address."""
    return F.coalesce(F.col("instance_uid"), F.concat(F.col("account_uid"), F.lit(":"), other_ip), F.lit(""))


def _alert_id(subject: Column) -> Column:
    return sha256_hex(subject, F.col("ioc_value"), F.col("feed_name"), F.lit(ALERT_TYPE), sep="|")


def alert_key(hits: DataFrame) -> DataFrame:
    """Add ``alert_id``: SHA-256 of ``subject|ioc_value|feed_name|ti_network``.

    The subject is the instance, or for flows without one the account and
    the address on the unmatched side.
    """
    other_ip = F.when(F.col("matched_direction") == "src", F.col("dst_ip")).otherwise(F.col("src_ip"))
    return hits.withColumn("alert_id", _alert_id(_subject(other_ip)))


CONTACT_KEYS = [
    "src_ip", "dst_ip", "dst_port", "vpc_uid", "direction", "action", "account_uid", "region", "instance_uid",
]


def contacts_at(flat_flows: DataFrame, matching: DataFrame) -> DataFrame:
    """Flows with an address in ``matching``, rolled up per pair of addresses, port, instance and action.

    They are grouped before they meet the indicators, so that a flow inside
    many ranges is shuffled once.  Partial aggregation runs before the
    shuffle, so a busy instance does not make one task hold its flows.
    """
    known = matching.select("_ip").distinct()
    flows = flat_flows
    for side in ("src", "dst"):
        flows = flows.join(known.select(F.col("_ip").alias(f"{side}_ip"), F.lit(True).alias(f"_{side}")), f"{side}_ip", "left")
    return flows.filter(F.col("_src") | F.col("_dst")).groupBy(*CONTACT_KEYS).agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum("packets").alias("total_packets"),
        F.min("time").alias("first_seen_at"),
        F.max("time").alias("last_seen_at"),
    )


def alert_candidates(contacts: DataFrame, matching: DataFrame) -> DataFrame:
    """Alert candidates: each side of a contact (see :func:`contacts_at`) with each indicator that it fits."""
    return alert_key(_matched_sides(contacts, matching))


def alert_totals(contacts: DataFrame, matching: DataFrame) -> DataFrame:
    """Totals per alert id over contacts, each counted once also when both of its sides match.

    A contact's two sides are compared within its row, so that only totals are shuffled.
    """
    indicator = F.struct("ioc_id", "ioc_value", "feed_name", "dest_port")
    listed = matching.groupBy("_ip").agg(F.collect_set(indicator).alias("_iocs"))
    sides, joined = [], contacts
    for side, other in (("src", "dst"), ("dst", "src")):
        joined = joined.join(listed.select(F.col("_ip").alias(f"{side}_ip"), F.col("_iocs").alias(f"_{side}")), f"{side}_ip", "left")
        subject = _subject(F.col(f"{other}_ip")).alias("_subject")
        sides.append(F.coalesce(F.transform(f"_{side}", lambda i: F.struct(subject, i.alias("_ioc"))), F.array()))
    totals = ["flow_count", "total_bytes", "total_packets", "first_seen_at", "last_seen_at"]
    once = joined.select("dst_port", *totals, F.inline(F.array_distinct(F.concat(*sides)))).select("*", "_ioc.*").filter(
        F.col("dest_port").isNull() | (F.col("dst_port") == F.col("dest_port"))
    )
    return once.groupBy("_subject", "ioc_id", "ioc_value", "feed_name").agg(
        *[F.sum(c).alias(c) for c in totals[:3]],
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    ).withColumn("alert_id", _alert_id(F.col("_subject"))).drop("_subject")


def repeated_contacts(candidates: DataFrame) -> DataFrame:
    """The largest ``flow_count`` per alert id, of alerts that have a contact with more than one flow."""
    return candidates.filter(F.col("flow_count") > 1).groupBy("alert_id").agg(F.max("flow_count").alias("_top"))


def severity_of(confidence: Column) -> Column:
    return F.when(confidence == 3, "Critical").when(confidence == 2, "High").otherwise("Medium")


def alert_title(ioc_value: Column, malware: Column, feed: Column) -> Column:
    malware_part = F.when(malware.isNotNull(), F.concat(F.lit(" ("), malware, F.lit(")"))).otherwise(F.lit(""))
    return F.concat(F.lit("Threat Intel Network Hit: "), ioc_value, malware_part, F.lit(" ["), feed, F.lit("]"))


def build_alerts(candidates: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keep the busiest candidate(s) per alert id (ties all stay) as alert rows.

    An alert missing in ``repeated`` (see :func:`repeated_contacts`) has only
    contacts of one flow, which tie.  So when ``repeated`` is a small written
    table, no candidate is shuffled.
    """
    top = candidates.join(repeated, "alert_id", "left").filter(F.col("flow_count") == F.coalesce("_top", F.lit(1)))
    return top.select(
        "alert_id",
        F.lit(ALERT_TYPE).alias("alert_type"),
        severity_of(F.col("confidence_score")).alias("severity"),
        "confidence_score",
        F.lit("Active").alias("status"),
        alert_title(F.col("ioc_value"), F.col("malware_family"), F.col("feed_name")).alias("title"),
        F.col("account_uid").alias("account_id"),
        "region",
        "instance_uid",
        "first_seen_at",
        "last_seen_at",
        F.col("ioc_value").alias("observable_value"),
        F.col("ioc_id").alias("observable_id"),
        "threat_category",
        "src_ip",
        "dst_ip",
        "dst_port",
        F.col("direction").alias("flow_direction"),
        "action",
        "matched_direction",
        "match_type",
        "flow_count",
        "total_bytes",
        "total_packets",
    )


def network_alerts(flat_flows: DataFrame, iocs: DataFrame, now) -> DataFrame:
    """Recompute network alerts: match, aggregate and keep the busiest groups."""
    matching = matching_addresses(flat_flows, iocs, now)
    candidates = alert_candidates(contacts_at(flat_flows, matching), matching)
    return build_alerts(candidates, repeated_contacts(candidates))


# ------------------------------------------------------------- lifecycle


def pending_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Alerts not yet in the delivery ledger, one row per ``alert_id`` (its busiest row)."""
    ties = [F.asc_nulls_last(c) for c in ("src_ip", "dst_ip", "dst_port", "matched_direction") if c in alerts.columns]
    w = Window.partitionBy("alert_id").orderBy(F.desc("flow_count"), *ties)
    one = alerts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return one.join(ledger.select("alert_id"), "alert_id", "left_anti")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Notification messages: subject, attributes and a JSON body of the non-null fields."""
    sev = F.coalesce(F.col("severity"), F.lit("Unknown"))
    title = F.coalesce(F.col("title"), F.concat(F.lit("Alert: "), F.col("alert_id")))
    subject = F.substring(F.concat(sev, F.lit(": "), F.substring(title, 1, 90)), 1, 100)
    body = F.to_json(
        F.struct(*[F.col(c) for c in alerts.columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"},
    )
    return alerts.select(
        "alert_id",
        subject.alias("subject"),
        sev.alias("attr_severity"),
        F.col("alert_type").alias("attr_alert_type"),
        body.alias("body"),
    )


def expire_alerts(alerts: DataFrame, iocs: DataFrame) -> DataFrame:
    """Active network alerts whose indicator left the table become Expired.

    Adds ``would_expire``, the number of distinct alert ids that change (the
    dry-run count), on every row.
    """
    known = iocs.select(F.col("ioc_id").alias("observable_id"), F.lit(True).alias("_known")).distinct()
    j = alerts.join(known, "observable_id", "left")
    expiring = (
        (F.col("alert_type") == ALERT_TYPE) & (F.col("status") == "Active") & F.col("_known").isNull()
    )
    j = j.withColumn("_expiring", F.coalesce(expiring, F.lit(False)))
    would_expire = j.filter("_expiring").agg(F.countDistinct("alert_id")).scalar()
    out = j.withColumn("status", F.when(F.col("_expiring"), F.lit("Expired")).otherwise(F.col("status")))
    return out.drop("_known", "_expiring").withColumn("would_expire", would_expire.cast("long"))


def apply_dispositions(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Set analyst decisions (``alert_id, decision``) on alerts; idempotent.

    Decisions are kept apart from the recomputed table and re-applied after
    every recompute.
    """
    d = decisions.groupBy("alert_id").agg(F.max("decision").alias("_decision"))
    return alerts.join(d, "alert_id", "left").withColumn(
        "status", F.coalesce(F.col("_decision"), F.col("status"))
    ).drop("_decision")


def shared_between(alerts: DataFrame, key: str, other: str) -> DataFrame:
    """Values of ``key`` whose instance alerts name two or more values of ``other``.

    Compares the smallest and largest 64-bit hash of ``other``, so that only one row per key and task is shuffled.
    """
    on_instance = alerts.filter(F.col("instance_uid").isNotNull() & F.col(other).isNotNull())
    ends = on_instance.groupBy(key).agg(F.min(F.xxhash64(other)).alias("_low"), F.max(F.xxhash64(other)).alias("_high"))
    return ends.filter("_low < _high").select(key)


def triage_alerts(alerts: DataFrame, instances: DataFrame, indicators: DataFrame) -> DataFrame:
    """Flag alerts the response checklist escalates.

    Escalate on: Critical and Allowed; over 5 egress flows; over 100 KB
    matched on the destination; several indicators on the instance; several
    instances on the indicator; a named malware family and Allowed.  Never
    for a range match, or a confidence-1 single denied flow.

    ``instances`` have several indicators and ``indicators`` several instances
    (see :func:`shared_between`).  When they are small written tables, no alert
    is shuffled.
    """
    j = alerts.join(instances.withColumn("_several_iocs", F.lit(True)), "instance_uid", "left").join(
        indicators.withColumn("_several_instances", F.lit(True)), "observable_id", "left"
    )
    allowed = F.col("action") == "Allowed"
    escalate = (
        ((F.col("severity") == "Critical") & allowed)
        | ((F.col("flow_direction") == "egress") & (F.col("flow_count") > 5))
        | ((F.col("total_bytes") > 102400) & (F.col("matched_direction") == "dst"))
        | F.coalesce("_several_iocs", F.lit(False))
        | F.coalesce("_several_instances", F.lit(False))
        | (F.col("title").contains(" (") & allowed)
    )
    never = (F.col("match_type") == "cidr") | (
        (F.col("confidence_score") == 1) & (F.col("flow_count") == 1) & (F.col("action") == "Denied")
    )
    flag = F.coalesce(escalate, F.lit(False)) & ~F.coalesce(never, F.lit(False))
    return j.select("*", flag.alias("escalate")).drop("_several_iocs", "_several_instances")
