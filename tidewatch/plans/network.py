"""Network detection jobs: flows of three clouds, indicators, matches and alerts.

Each public function takes ``(spark, tables)`` -- the folder holding the
landed tables -- and returns a DataFrame; ``now`` defaults to the report time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import new_run_dir, path_exists, read_table
from ..operators import alerts as A
from ..operators import cloud as N
from ..operators import intel as T
from ..streaming import maintained_alerts as M
from ..streaming.runner import foreach_available
from ..streaming.versions import batch_paths, write_batch_once, write_version
from .common import REPORT_TIME, landed, landed_stream, materialize

INGEST_VPC_COLUMNS = [
    "line_id", "source_file", "ingested_at", "time", "start_time", "account_uid", "region",
    "interface_uid", "instance_uid", "vpc_uid", "subnet_uid", "src_ip", "dst_ip", "src_port",
    "dst_port", "protocol_num", "packets", "bytes", "action_id", "action", "status_id",
    "direction_id", "ip_version", "type_uid",
]
INGEST_AZURE_FLOW_COLUMNS = [
    "time", "target_resource_id", "mac", "acl_id", "rule", "src_ip", "dst_ip", "src_port",
    "dst_port", "protocol_num", "direction_id", "action_id", "action", "bytes", "packets", "region",
]
INGEST_GCP_FLOW_COLUMNS = [
    "event_uid", "time", "project_id", "region", "src_ip", "src_port", "dst_ip", "dst_port",
    "protocol_num", "direction_id", "action_id", "action", "bytes", "packets", "type_uid",
]
CANONICAL_COLUMNS = [
    "ioc_value", "is_network_range", "network_address", "prefix_length", "ip_version",
    "feed_name", "fetch_timestamp", "extra_fields",
]


# ------------------------------------------------------------------ flows


def aws_flow_rows(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_aws_flows(N.split_flow_lines(landed(spark, tables, "vpc_flow_lines")))


def azure_flow_rows(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_azure_flows(N.flatten_azure_flows(landed(spark, tables, "vnet_flow_records")))


def gcp_flow_rows(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_gcp_flows(landed(spark, tables, "gcp_log_entries"))


def union_flows(spark: SparkSession, tables: str) -> DataFrame:
    """One flow view over AWS, Azure and GCP flow logs."""
    return N.union_flows(
        aws_flow_rows(spark, tables), azure_flow_rows(spark, tables), gcp_flow_rows(spark, tables)
    )


def recent_flows(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Flows ingested in the last 30 days, with a direction label."""
    return A.recent_flows(union_flows(spark, tables), now)


# ------------------------------------------------------------- indicators


def raw_iocs(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Parsed feed rows of the last 14 days."""
    return T.retain_raw_iocs(T.parse_feed_lines(landed(spark, tables, "feed_lines")), now)


def append_fetches(spark: SparkSession, tables: str, run: str) -> DataFrame:
    """Append newly landed fetches to the raw indicator history under ``run`` and read all of it.

    A run stops with an error, and appends nothing, if a new fetch has no
    indicator in any feed; the next run tries it again.
    """

    def append(lines: DataFrame, batch_id: int) -> None:
        parsed = T.parse_feed_lines(lines)
        fetches = lines.select(F.col("fetched_at").alias("fetch_timestamp")).distinct()
        empty = fetches.join(parsed, "fetch_timestamp", "left_anti").first()
        if empty:
            raise ValueError(f"every feed of the fetch at {empty.fetch_timestamp} is empty")
        write_batch_once(parsed, f"{run}/raw", batch_id)

    foreach_available(landed_stream(spark, tables, "feed_lines"), append, f"{run}/checkpoint")
    schema = T.parse_feed_lines(landed(spark, tables, "feed_lines")).schema
    paths = batch_paths(spark, f"{run}/raw")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def ingest_threat_feeds(
    spark: SparkSession, tables: str, now=REPORT_TIME, run_dir: str | None = None
) -> DataFrame:
    """Keep the raw indicator history from new fetches; rows of the last 14 days."""
    run = run_dir or new_run_dir(spark, "threat_feeds")
    return T.retain_raw_iocs(append_fetches(spark, tables, run), now).select(*T.RAW_IOC_COLUMNS)


def latest_feed_batch(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Each feed's newest fetch."""
    return T.latest_feed_batch(raw_iocs(spark, tables, now)).select(*T.RAW_IOC_COLUMNS[:-1])


def canonicalize_iocs(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    return T.canonicalize_iocs(raw_iocs(spark, tables, now)).select(*CANONICAL_COLUMNS)


def drop_reserved_iocs(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    return T.drop_reserved_iocs(canonicalize_iocs(spark, tables, now)).select(*CANONICAL_COLUMNS[:-1])


def indicator_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every fetch's valid, public, enriched indicator rows."""
    parsed = T.parse_feed_lines(landed(spark, tables, "feed_lines"))
    return T.enrich_iocs(T.drop_reserved_iocs(T.canonicalize_iocs(parsed)))


def indicator_table(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """The indicator table after every fetch was upserted in order and expired at ``now``
    (written once per call and read back)."""
    table = T.replay_indicator_history(indicator_history(spark, tables), now).select(*T.IOC_COLUMNS)
    return materialize(spark, table, "indicator_table")


# ---------------------------------------------------------------- matches


def written_hits(spark: SparkSession, flows: DataFrame, iocs: DataFrame, now, kinds=("exact", "cidr")) -> DataFrame:
    """Hits among ``flows``; the matching addresses are written first, so that their true size is known."""
    matching = materialize(spark, A.matching_addresses(flows, iocs, now, kinds), "matching_addresses")
    return A.hits_at(flows, matching)


def match_exact_iocs(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    flows, iocs = recent_flows(spark, tables, now), indicator_table(spark, tables, now)
    return written_hits(spark, flows, iocs, now, ("exact",)).select(*A.HIT_COLUMNS)


def match_cidr_iocs(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    flows, iocs = recent_flows(spark, tables, now), indicator_table(spark, tables, now)
    return written_hits(spark, flows, iocs, now, ("cidr",)).select(*A.HIT_COLUMNS)


def hits(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Exact and range hits with indicator context."""
    return written_hits(spark, recent_flows(spark, tables, now), indicator_table(spark, tables, now), now)


def alerts_among(spark: SparkSession, flows: DataFrame, iocs: DataFrame, now) -> DataFrame:
    """Network alerts of ``flows``.

    Contacts with known-bad addresses are written once; readers derive the alerts, which are several times larger,
    from these.  Contacts of an instance lie together, and so do the rows of an alert.
    """
    matching = materialize(spark, A.matching_addresses(flows, iocs, now), "matching_addresses")
    near = ["instance_uid", "account_uid", "src_ip", "dst_ip"]
    contacts = A.contacts_at(flows, matching).repartitionByRange(*near).sortWithinPartitions(*near)
    contacts = materialize(spark, contacts, "alert_contacts")
    candidates = A.alert_candidates(contacts, matching)
    return A.build_alerts(candidates, materialize(spark, A.repeated_contacts(candidates), "repeated_contacts"))


def network_alerts(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Recomputed network alerts."""
    return alerts_among(spark, recent_flows(spark, tables, now), indicator_table(spark, tables, now), now)


def bad_contact_instances(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Which instances talked to known-bad addresses, with the indicators and flow totals."""
    h = hits(spark, tables, now).filter(F.col("instance_uid").isNotNull())
    return h.groupBy("instance_uid").agg(
        F.countDistinct("ioc_id").alias("iocs"),
        F.sort_array(F.collect_set("ioc_value")).alias("ioc_values"),
        F.count(F.lit(1)).alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count_if(F.col("action") == "Allowed").alias("allowed_flows"),
    )


# ------------------------------------------------------------ alert table

ALERTS_TABLE_PARTITION = "alert_type"


def generate_network_alerts(
    spark: SparkSession, tables: str, now=REPORT_TIME, alerts_table: str | None = None
) -> DataFrame:
    """Recompute network alerts and replace the ``ti_network`` part of the alerts table.

    Other alert types in the table are untouched; an empty result clears the
    part.  Returns the replaced part read back.
    """
    from ..sources.sinks import read_partition, replace_partition

    table = alerts_table or f"{new_run_dir(spark, 'alerts')}/alerts"
    alerts = network_alerts(spark, tables, now).withColumn("_computed_at", F.lit(now).cast("timestamp"))
    replace_partition(alerts, table, ALERTS_TABLE_PARTITION, A.ALERT_TYPE)
    part = read_partition(spark, table, ALERTS_TABLE_PARTITION, A.ALERT_TYPE, alerts.drop(ALERTS_TABLE_PARTITION).schema)
    return part.select(*A.ALERT_COLUMNS)


def maintained_alerts(
    spark: SparkSession, tables: str, now=REPORT_TIME, run_dir: str | None = None
) -> DataFrame:
    """Keep the alerts table current, with one run at each fetch of the feeds before ``now``.

    New flows meet the active indicators, new indicators the flows already seen, and alerts whose indicator is
    gone expire.  The last run also takes in the flows that arrived after it.  Runs that are done under
    ``run_dir`` are not repeated.
    """
    run = run_dir or new_run_dir(spark, "maintained_alerts")
    contacts = materialize(spark, M.contacts_of(A.flatten_flows(union_flows(spark, tables))), "contacts")
    history = materialize(spark, indicator_history(spark, tables), "indicator_history")
    fetches = landed(spark, tables, "feed_lines").where(F.col("fetched_at") < F.lit(now).cast("timestamp"))
    times = [r[0] for r in fetches.select(F.unix_micros("fetched_at").alias("at")).distinct().orderBy("at").collect()]
    newest = contacts.agg(F.unix_micros(F.max("ingested_at"))).first()[0] or 0
    M.maintain_alerts(spark, contacts, history, run, times, until=newest)
    return M.stored_alerts(spark, run)


def refresh_network_iocs(
    spark: SparkSession, tables: str, now=REPORT_TIME, run_dir: str | None = None
) -> DataFrame:
    """Maintain the indicator table by replaying every fetch in time order.

    Each run reads each feed's newest fetch as of that fetch time, upserts it
    on ``ioc_id``, deletes expired rows and writes the table (so every run
    starts from a written table, not a growing plan); a final expiry runs at
    ``now``.  The fetch times are a short list read from the feed table.  The
    history is laid out by fetch, so that a run reads only its own.
    """

    run = run_dir or new_run_dir(spark, "network_iocs")
    raw = T.parse_feed_lines(landed(spark, tables, "feed_lines"))
    enriched = T.enrich_iocs(T.drop_reserved_iocs(T.canonicalize_iocs(raw)))
    laid_out = enriched.repartitionByRange("fetch_timestamp", "ioc_id").sortWithinPartitions("fetch_timestamp")
    enriched = materialize(spark, laid_out, "indicator_history")
    times = [r[0] for r in enriched.select("fetch_timestamp").distinct().orderBy("fetch_timestamp").collect()]
    state = spark.createDataFrame([], T.batch_rows(enriched).schema)
    for i, t in enumerate(times):
        # no feed has a newer fetch at this time than the one read here
        fetch = T.retain_raw_iocs(enriched.filter(F.col("fetch_timestamp") == F.lit(t)), t)
        batch = T.batch_rows(T.latest_feed_batch(fetch))
        nxt = T.expire_iocs(T.upsert_iocs(state, batch), t)
        state = spark.read.schema(nxt.schema).parquet(write_version(nxt, f"{run}/iocs"))
    final = T.expire_iocs(state, now)
    return spark.read.schema(final.schema).parquet(write_version(final, f"{run}/final")).select(*T.IOC_COLUMNS)


def ioc_funnel(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Raw, valid, public and dropped indicator rows per feed for the newest fetch."""
    batch = T.latest_feed_batch(raw_iocs(spark, tables, now))
    valid = T.canonicalize_iocs(batch)
    public = T.drop_reserved_iocs(valid)
    counts = [
        d.groupBy("feed_name").agg(F.count(F.lit(1)).alias(name))
        for d, name in ((batch, "raw_rows"), (valid, "valid_rows"), (public, "public_rows"))
    ]
    j = counts[0].join(counts[1], "feed_name", "left").join(counts[2], "feed_name", "left")
    v = F.coalesce(F.col("valid_rows"), F.lit(0))
    p = F.coalesce(F.col("public_rows"), F.lit(0))
    return j.select(
        "feed_name", "raw_rows", v.alias("valid_rows"), p.alias("public_rows"),
        (F.col("raw_rows") - v).alias("invalid_dropped"), (v - p).alias("reserved_dropped"),
    )


def ioc_health(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Indicator counts by feed, category, confidence and range flag with expiry health."""
    iocs = indicator_table(spark, tables, now)
    n = F.lit(now).cast("timestamp")
    active = F.col("expires_at") > n
    return iocs.groupBy("feed_name", "threat_category", "confidence_score", "is_network_range").agg(
        F.count(F.lit(1)).alias("indicators"),
        F.count_if(F.col("dest_port").isNotNull()).alias("with_port"),
        F.count_if(active).alias("active"),
        F.count_if(active & (F.col("expires_at") <= n + F.expr("INTERVAL 24 HOURS"))).alias("expiring_24h"),
        F.count_if(active & (F.col("expires_at") <= n + F.expr("INTERVAL 48 HOURS"))).alias("expiring_48h"),
        F.count_if(F.col("expires_at") <= n).alias("expired"),
        F.min(F.when(active, F.col("expires_at"))).alias("soonest_expiry"),
        F.max("last_seen_at").alias("newest_seen"),
    )


def feed_freshness(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Per feed over the last two days: last fetch, rows, age in minutes, stale after 25 hours."""
    n = F.lit(now).cast("timestamp")
    raw = raw_iocs(spark, tables, now).filter(
        (F.col("fetch_timestamp") >= n - F.expr("INTERVAL 2 DAYS")) & (F.col("fetch_timestamp") <= n)
    )
    g = raw.groupBy("feed_name").agg(F.max("fetch_timestamp").alias("last_fetch"), F.count(F.lit(1)).alias("rows"))
    age = F.floor((F.unix_micros(n) - F.unix_micros(F.col("last_fetch"))) / F.lit(60_000_000)).cast("long")
    return g.select("feed_name", "last_fetch", "rows", age.alias("age_minutes"), (age > 25 * 60).alias("stale"))


# ----------------------------------------------------------- alert views


def alert_messages(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Notification messages for pending alerts (an empty ledger: all of them)."""
    from ..streaming.delivery import LEDGER_SCHEMA

    alerts = network_alerts(spark, tables, now)
    return A.alert_messages(A.pending_alerts(alerts, spark.createDataFrame([], LEDGER_SCHEMA)))


def forward_alerts(
    spark: SparkSession, tables: str, now=REPORT_TIME, run_dir: str | None = None, publisher=None
) -> DataFrame:
    """Deliver new alerts once each to the outbox and return the delivery ledger."""
    from ..streaming.delivery import forward_alerts as forward

    run = run_dir or new_run_dir(spark, "forward_alerts")
    return forward(network_alerts(spark, tables, now), f"{run}/ledger", f"{run}/outbox", now, publisher)


def expire_alerts(spark: SparkSession, tables: str, now=REPORT_TIME, later="2025-07-08 00:00:00") -> DataFrame:
    """Alerts whose indicator is gone from the table (as expired at ``later``) become Expired."""
    alerts = network_alerts(spark, tables, now)
    iocs = T.expire_iocs(indicator_table(spark, tables, now), later)
    return A.expire_alerts(alerts, iocs).select("alert_id", "observable_id", "status", "would_expire")


def case_dispositions(spark: SparkSession, tables: str, alerts: DataFrame) -> DataFrame:
    """Decisions taken from the cases table: alerts on an instance under a case are Resolved."""
    cases = landed(spark, tables, "cases").filter(F.col("instance_id").isNotNull())
    on_case = alerts.join(
        cases.select(F.col("instance_id").alias("instance_uid")).distinct(), "instance_uid", "left_semi"
    )
    return on_case.select("alert_id", F.lit("Resolved").alias("decision")).distinct()


def apply_dispositions(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    alerts = network_alerts(spark, tables, now)
    return A.apply_dispositions(alerts, case_dispositions(spark, tables, alerts)).select(
        "alert_id", "instance_uid", "status"
    )


def triage_alerts(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Alerts with a flag for those that the response checklist escalates."""
    alerts = network_alerts(spark, tables, now)
    instances = materialize(spark, A.shared_between(alerts, "instance_uid", "observable_id"), "busy_instances")
    indicators = materialize(spark, A.shared_between(alerts, "observable_id", "instance_uid"), "spread_indicators")
    return A.triage_alerts(alerts, instances, indicators).select("alert_id", "instance_uid", "observable_id", "escalate")


def alert_summary(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Alerts and flows by severity, match type and direction, with recent active alerts."""
    alerts = network_alerts(spark, tables, now)
    recent = (F.col("status") == "Active") & (
        F.col("last_seen_at") >= F.lit(now).cast("timestamp") - F.expr("INTERVAL 24 HOURS")
    )
    return alerts.groupBy("severity", "match_type", "flow_direction").agg(
        F.countDistinct("alert_id").alias("alerts"),
        F.sum("flow_count").cast("long").alias("flows"),
        F.countDistinct(F.when(recent, F.col("alert_id"))).alias("active_24h"),
    )


def top_iocs(spark: SparkSession, tables: str, now=REPORT_TIME, k: int = 10) -> DataFrame:
    """The ``k`` indicator values with the most alerts, with flow and byte totals."""
    alerts = network_alerts(spark, tables, now)
    g = alerts.groupBy("observable_value").agg(
        F.countDistinct("alert_id").alias("alerts"),
        F.sum("flow_count").cast("long").alias("flows"),
        F.sum("total_bytes").cast("long").alias("bytes"),
    )
    top = g.orderBy(F.desc("alerts"), F.desc("flows"), F.asc("observable_value")).limit(k)
    w = F.row_number().over(Window.orderBy(F.desc("alerts"), F.desc("flows"), F.asc("observable_value")))
    return top.select(w.cast("int").alias("rank"), "observable_value", "alerts", "flows", "bytes")


def alert_pivots(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Each alert with its indicator record and pivots to related alerts and feeds.

    Ids are SHA-256 in hex; as bytes they take half the room in shuffles.  The
    few instances are written first, so that Spark knows their size and leaves
    the alerts in place to join them.
    """
    alerts = network_alerts(spark, tables, now)
    iocs = indicator_table(spark, tables, now)
    one = alerts.select(
        F.unhex("alert_id").alias("alert_id"), "instance_uid", F.unhex("observable_id").alias("observable_id"), "observable_value"
    ).distinct()
    on_instance = one.filter(F.col("instance_uid").isNotNull()).groupBy("instance_uid").agg(
        F.countDistinct("observable_id").alias("_iocs")
    )
    on_instance = materialize(spark, on_instance, "alerted_instances")
    on_ioc = one.groupBy("observable_id").agg(F.countDistinct("instance_uid").alias("_instances"))
    feeds = iocs.groupBy(F.col("ioc_value").alias("observable_value")).agg(
        F.array_sort(F.collect_set("feed_name")).alias("listing_feeds")
    )
    record = iocs.select(
        F.unhex("ioc_id").alias("observable_id"), "feed_name", "threat_category", "confidence_score",
        "first_seen_at", "last_seen_at",
    )
    j = (
        one.join(on_instance, "instance_uid", "left")
        .join(on_ioc, "observable_id", "left")
        .join(feeds, "observable_value", "left")
        .join(record, "observable_id", "left")
    )
    own = F.when(F.col("instance_uid").isNotNull(), 1).otherwise(0)
    return j.select(
        F.lower(F.hex("alert_id")).alias("alert_id"),
        "feed_name", "threat_category", "confidence_score", "first_seen_at", "last_seen_at",
        F.when(F.col("instance_uid").isNotNull(), F.col("_iocs") - 1).otherwise(0).cast("long").alias("other_iocs"),
        (F.coalesce(F.col("_instances"), F.lit(0)) - own).cast("long").alias("other_instances"),
        F.coalesce(F.col("listing_feeds"), F.array().cast("array<string>")).alias("listing_feeds"),
    )


def flows_around_alert(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Every flow of an alerted instance from an hour before first sight to an hour after last."""
    alerts = network_alerts(spark, tables, now).filter(F.col("instance_uid").isNotNull())
    spans = alerts.groupBy("alert_id", "instance_uid").agg(
        F.min("first_seen_at").alias("_first"), F.max("last_seen_at").alias("_last")
    )
    flows = union_flows(spark, tables).filter(F.col("instance_uid").isNotNull())
    j = flows.join(spans, "instance_uid").filter(
        (F.col("time") >= F.col("_first") - F.expr("INTERVAL 1 HOUR"))
        & (F.col("time") <= F.col("_last") + F.expr("INTERVAL 1 HOUR"))
    )
    return j.select("alert_id", "instance_uid", "time", "src_ip", "dst_ip", "dst_port", "action", "bytes")


def hourly_contact_profile(spark: SparkSession, tables: str, now=REPORT_TIME, hours: int = 48) -> DataFrame:
    """Per instance and indicator value: hourly totals, ports and first action; latest ``hours`` hours."""
    h = hits(spark, tables, now).filter(F.col("instance_uid").isNotNull()).withColumn(
        "hour", F.date_trunc("hour", F.col("time"))
    )
    g = h.groupBy("instance_uid", "ioc_value", "hour").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"),
        F.array_sort(F.collect_set("dst_port")).alias("dst_ports"),
        F.min_by("action", F.struct("time", "action")).alias("first_action"),
    )
    w = Window.partitionBy("instance_uid", "ioc_value").orderBy(F.desc("hour"))
    return g.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= hours).drop("_rn")


def alert_asset_context(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Each instance alert with the instance's inventory context for triage."""
    from .inventory import inventory

    alerts = network_alerts(spark, tables, now).filter(F.col("instance_uid").isNotNull())
    one = alerts.select("alert_id", "instance_uid", F.col("account_id").alias("aws_account_id")).distinct()
    inv = inventory(spark, tables).select(
        F.col("instance_id").alias("instance_uid"), "aws_account_id", F.col("name_tag").alias("name"),
        "state", "private_ip", "public_ip", "security_group_names",
    )
    return one.join(inv, ["instance_uid", "aws_account_id"], "left").select(
        "alert_id", "instance_uid", "name", "state", "private_ip", "public_ip", "security_group_names"
    )


def denied_sources_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct sources of non-allowed flows per cloud and destination port.

    A theta sketch per group is exact up to 32,768 distinct sources and within
    a few percent beyond, and merges across partitions without a shuffle of
    the addresses themselves.
    """
    flows = union_flows(spark, tables).filter(~F.coalesce(F.col("action") == "Allowed", F.lit(False)))
    return flows.groupBy("cloud", "dst_port").agg(
        F.count(F.lit(1)).alias("flows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("src_ip", 15)).cast("double").alias("approx_sources"),
    )


# ------------------------------------------------------ incremental alerts


def flow_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The three clouds' landed flow records as one normalized, labelled stream."""
    aws = N.normalize_aws_flows(N.split_flow_lines(landed_stream(spark, tables, "vpc_flow_lines")))
    azure = N.normalize_azure_flows(N.flatten_azure_flows(landed_stream(spark, tables, "vnet_flow_records")))
    gcp = N.normalize_gcp_flows(landed_stream(spark, tables, "gcp_log_entries"))
    return A.flatten_flows(N.union_flows(aws, azure, gcp))


def stream_flow_alerts(
    spark: SparkSession, tables: str, now=REPORT_TIME, run_dir: str | None = None
) -> DataFrame:
    """Accumulate per-alert counters over the flow stream; a rerun adds only new flows."""
    from ..streaming.alert_stream import counter_handler, read_counters

    run = run_dir or new_run_dir(spark, "flow_alert_stream")
    iocs = indicator_table(spark, tables, now)
    foreach_available(flow_stream(spark, tables), counter_handler(spark, f"{run}/counters", iocs, now),
                      f"{run}/checkpoints/flows")
    return read_counters(spark, f"{run}/counters")


def flow_alert_cycle(
    spark: SparkSession, tables: str, now=REPORT_TIME, run_dir: str | None = None, publisher=None
) -> DataFrame:
    """The ten-minute job: ingest new flow files, recompute alerts, forward new ones.

    Each task starts only after the previous one succeeded.  Ingest resumes
    from its checkpoints, the alert task replaces its partition of the alerts
    table, and forwarding consults the ledger, so a second cycle with no new
    files delivers nothing.  Returns the alerts delivered by this cycle.
    """
    from ..sources.sinks import read_partition, replace_partition
    from ..streaming.delivery import forward_alerts as forward
    from .cloud import ingest_azure_flows, ingest_gcp_flows, ingest_vpc_flows

    run = run_dir or new_run_dir(spark, "flow_alert_cycle")
    ingest_vpc_flows(spark, tables, run_dir=f"{run}/aws")
    ingest_azure_flows(spark, tables, run_dir=f"{run}/azure")
    ingest_gcp_flows(spark, tables, run_dir=f"{run}/gcp")

    def stored(cloud: str) -> DataFrame:
        return spark.read.parquet(f"{run}/{cloud}/table")

    flows = N.union_flows(stored("aws"), stored("azure"), stored("gcp"))
    alerts = alerts_among(spark, A.recent_flows(flows, now), indicator_table(spark, tables, now), now)
    table = f"{run}/alerts"
    replace_partition(alerts, table, ALERTS_TABLE_PARTITION, A.ALERT_TYPE)
    current = read_partition(
        spark, table, ALERTS_TABLE_PARTITION, A.ALERT_TYPE, alerts.drop(ALERTS_TABLE_PARTITION).schema
    )
    ledger_path = f"{run}/ledger"
    before = spark.read.parquet(ledger_path).select("batch_id").distinct() if path_exists(spark, ledger_path) else None
    ledger = forward(current, ledger_path, f"{run}/outbox", now, publisher)
    if before is not None:
        ledger = ledger.join(before, "batch_id", "left_anti")
    best = current.groupBy("alert_id").agg(
        F.max_by(F.struct("observable_value", "severity"), "flow_count").alias("_a"),
        F.max("flow_count").alias("flow_count"),
    )
    return ledger.select("alert_id").join(best, "alert_id").select(
        "alert_id", F.col("_a.observable_value").alias("observable_value"),
        F.col("_a.severity").alias("severity"), "flow_count",
    )


def delivery_health(
    spark: SparkSession, tables: str, now=REPORT_TIME, ledger: DataFrame | None = None
) -> DataFrame:
    """Per alert type: latest delivery batch, last delivery, its age, totals, stalled after 60 minutes.

    Reads the given delivery ledger, else the landed one, up to ``now``; nothing is delivered.
    """
    n = F.lit(now).cast("timestamp")
    ledger = read_table(spark, tables, "alert_ledger") if ledger is None else ledger
    g = ledger.filter(F.col("forwarded_at") <= n).groupBy("alert_type").agg(
        F.max("batch_id").alias("latest_batch"),
        F.max("forwarded_at").alias("last_forwarded_at"),
        F.count(F.lit(1)).alias("delivered"),
    )
    age = F.floor((F.unix_micros(n) - F.unix_micros(F.col("last_forwarded_at"))) / F.lit(60_000_000)).cast("long")
    return g.select("alert_type", "latest_batch", "last_forwarded_at", age.alias("age_minutes"),
                    "delivered", (age > 60).alias("stalled"))


def recent_deliveries(
    spark: SparkSession, tables: str, now=REPORT_TIME, ledger: DataFrame | None = None, alerts: DataFrame | None = None
) -> DataFrame:
    """Alerts delivered in the hour before ``now``, newest first, with alert details where the alert still exists.

    Reads the given ledger and alerts, else the landed ones; nothing is delivered.
    """
    n = F.lit(now).cast("timestamp")
    ledger = read_table(spark, tables, "alert_ledger") if ledger is None else ledger
    alerts = read_table(spark, tables, "stored_alerts") if alerts is None else alerts
    recent = ledger.filter((F.col("forwarded_at") > n - F.expr("INTERVAL 1 HOUR")) & (F.col("forwarded_at") <= n))
    details = alerts.select("alert_id", "severity", "title", "instance_uid", "observable_value", "flow_count")
    return recent.join(details, "alert_id", "left").select(
        "alert_id", "forwarded_at", "batch_id", "message_id", "severity", "title", "instance_uid",
        "observable_value", "flow_count",
    ).orderBy(F.desc("forwarded_at"), "alert_id")


def source_freshness(spark: SparkSession, tables: str, now=REPORT_TIME) -> DataFrame:
    """Last arrival and age per log source, and flow lines landed in the last five minutes."""
    n = F.lit(now).cast("timestamp")
    age = F.floor((F.unix_micros(n) - F.unix_micros(F.col("last_write"))) / F.lit(60_000_000)).cast("long")

    def last(name: str, column: str, label: str, recent: bool) -> DataFrame:
        t = landed(spark, tables, name).select(F.col(column).alias("at")).filter(F.col("at") <= n)
        agg = [F.max("at").alias("last_write")]
        agg.append(
            F.count_if(F.col("at") > n - F.expr("INTERVAL 5 MINUTES")).alias("recent_rows")
            if recent else F.lit(None).cast("long").alias("recent_rows")
        )
        return t.agg(*agg).select(F.lit(label).alias("source"), "last_write", "recent_rows")

    parts = [
        last("vpc_flow_lines", "landed_at", "flows", True),
        last("trail_records", "landed_at", "api_calls", False),
        last("config_deliveries", "landed_at", "config", False),
        last("feed_lines", "fetched_at", "indicators", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "last_write", age.alias("age_minutes"), "recent_rows")


# Expected-result SQL (DuckDB, landed tables as views) for source_freshness at the report time.
SOURCE_FRESHNESS_SQL = """
SELECT source, last_write,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(last_write)) / 60000000.0) AS BIGINT)
           AS age_minutes,
       recent_rows
FROM (
    SELECT 'flows' AS source, timezone('UTC', max(landed_at)) AS last_write,
           count(*) FILTER (WHERE landed_at > TIMESTAMPTZ '2025-06-30 23:55:00+00') AS recent_rows
    FROM vpc_flow_lines WHERE landed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    UNION ALL
    SELECT 'api_calls', timezone('UTC', max(landed_at)), CAST(NULL AS BIGINT)
    FROM trail_records WHERE landed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    UNION ALL
    SELECT 'config', timezone('UTC', max(landed_at)), CAST(NULL AS BIGINT)
    FROM config_deliveries WHERE landed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    UNION ALL
    SELECT 'indicators', timezone('UTC', max(fetched_at)), CAST(NULL AS BIGINT)
    FROM feed_lines WHERE fetched_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
"""
