"""Cloud log normalization: AWS, Azure and GCP records to OCSF-shaped rows.

Every function is a stateless projection, so it runs unchanged on a batch
DataFrame or on a stream.  Variable payloads stay JSON text; only the fields
a job needs are extracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ocsf
from ..functions.text import dash_as_null, nullif_empty
from ..functions.time import iso_ts

# The 28 fields of an AWS VPC flow log line, in header order.
AWS_FLOW_FIELDS = [
    "version", "account_id", "interface_id", "srcaddr", "dstaddr", "srcport", "dstport",
    "protocol", "packets", "bytes", "start", "end", "action", "log_status", "vpc_id",
    "subnet_id", "instance_id", "tcp_flags", "type", "pkt_srcaddr", "pkt_dstaddr", "region",
    "az_id", "sublocation_type", "sublocation_id", "pkt_src_aws_service",
    "pkt_dst_aws_service", "flow_direction",
]

# Fields of an Azure VNet flow tuple, in order.
AZURE_TUPLE_FIELDS = [
    "epoch", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "direction", "state",
    "encryption", "packets_s2d", "bytes_s2d", "packets_d2s", "bytes_d2s",
]


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _long(c: Column) -> Column:
    return c.try_cast("long")


# ---------------------------------------------------------------- AWS flows


def split_flow_lines(lines: DataFrame) -> DataFrame:
    """Split space-delimited flow lines into the 28 named fields; header lines are dropped.

    Keeps ``line_id``, ``source_file`` and ``landed_at``.
    """
    parts = F.col("_parts")
    return (
        lines.select("line_id", "source_file", "landed_at", F.split(F.col("line"), " ").alias("_parts"))
        .filter(F.coalesce(F.get(parts, 0) != "version", F.lit(True)))
        .select(
            "line_id", "source_file", "landed_at",
            *[F.get(parts, i).alias(name) for i, name in enumerate(AWS_FLOW_FIELDS)],
        )
    )


def normalize_aws_flows(fields: DataFrame) -> DataFrame:
    """OCSF network activity (type 400106) from split AWS flow fields.

    ``-`` or a non-integer in a numeric field is null; ACCEPT is Allowed,
    REJECT Denied, anything else Unknown; log status OK is success.
    """
    action = F.col("action")
    direction = F.col("flow_direction")
    return fields.select(
        "line_id",
        "source_file",
        F.col("landed_at").alias("ingested_at"),
        F.timestamp_seconds(_long(F.col("end"))).alias("time"),
        F.timestamp_seconds(_long(F.col("start"))).alias("start_time"),
        dash_as_null(F.col("account_id")).alias("account_uid"),
        dash_as_null(F.col("region")).alias("region"),
        dash_as_null(F.col("interface_id")).alias("interface_uid"),
        dash_as_null(F.col("instance_id")).alias("instance_uid"),
        dash_as_null(F.col("vpc_id")).alias("vpc_uid"),
        dash_as_null(F.col("subnet_id")).alias("subnet_uid"),
        dash_as_null(F.col("srcaddr")).alias("src_ip"),
        dash_as_null(F.col("dstaddr")).alias("dst_ip"),
        _int(F.col("srcport")).alias("src_port"),
        _int(F.col("dstport")).alias("dst_port"),
        _int(F.col("protocol")).alias("protocol_num"),
        _long(F.col("packets")).alias("packets"),
        _long(F.col("bytes")).alias("bytes"),
        F.when(action == "ACCEPT", 1).when(action == "REJECT", 2).otherwise(0).alias("action_id"),
        F.when(action == "ACCEPT", "Allowed").when(action == "REJECT", "Denied")
        .otherwise("Unknown").alias("action"),
        F.when(F.col("log_status") == "OK", 1).otherwise(2).alias("status_id"),
        F.when(direction == "ingress", 1).when(direction == "egress", 2).otherwise(0)
        .alias("direction_id"),
        F.when(F.col("type") == "IPv4", "4").when(F.col("type") == "IPv6", "6").alias("ip_version"),
        _long(dash_as_null(F.col("tcp_flags"))).alias("tcp_flags"),
        F.lit(ocsf.NETWORK_TRAFFIC_TYPE_UID).cast("long").alias("type_uid"),
    )


# -------------------------------------------------------------- Azure flows


def flatten_azure_flows(records: DataFrame) -> DataFrame:
    """One row per flow tuple of each VNet flow record, split into its 13 fields.

    Keeps the ACL id, rule, MAC address, target resource, record time and
    landing provenance.  Chained ``explode`` keeps the work per record.
    """
    flows = records.select(
        "time", "targetResourceID", "macAddress", "landed_at", "source_file",
        F.explode("flowRecords.flows").alias("f"),
    )
    groups = flows.select(
        "time", "targetResourceID", "macAddress", "landed_at", "source_file",
        F.col("f.aclID").alias("acl_id"), F.explode("f.flowGroups").alias("g"),
    )
    tuples = groups.select(
        "time", "targetResourceID", "macAddress", "landed_at", "source_file", "acl_id",
        F.col("g.rule").alias("rule"), F.explode("g.flowTuples").alias("tuple"),
    )
    parts = F.split(F.col("tuple"), ",")
    return tuples.select(
        "*", *[F.get(parts, i).alias(f"t_{n}") for i, n in enumerate(AZURE_TUPLE_FIELDS)]
    )


def normalize_azure_flows(tuples: DataFrame) -> DataFrame:
    """OCSF network activity from flattened Azure flow tuples.

    Epochs of 10^11 or more are milliseconds, smaller ones seconds; an empty
    or non-integer epoch falls back to the record time.  State D is Denied,
    anything else Allowed.  Bytes and packets add both directions, a missing
    part counting 0.
    """
    epoch = _long(F.col("t_epoch"))
    from_epoch = F.when(epoch >= F.lit(100_000_000_000), F.timestamp_millis(epoch)).otherwise(
        F.timestamp_seconds(epoch)
    )
    denied = F.col("t_state") == "D"
    direction = F.col("t_direction")

    def zero(c: str) -> Column:
        return F.coalesce(_long(F.col(c)), F.lit(0).cast("long"))

    return tuples.select(
        F.coalesce(from_epoch, iso_ts(F.col("time"))).alias("time"),
        F.col("targetResourceID").alias("target_resource_id"),
        F.col("macAddress").alias("mac"),
        "acl_id",
        "rule",
        nullif_empty(F.col("t_src_ip")).alias("src_ip"),
        nullif_empty(F.col("t_dst_ip")).alias("dst_ip"),
        _int(F.col("t_src_port")).alias("src_port"),
        _int(F.col("t_dst_port")).alias("dst_port"),
        _int(F.col("t_protocol")).alias("protocol_num"),
        F.when(direction == "I", 1).when(direction == "O", 2).otherwise(0).alias("direction_id"),
        F.when(F.coalesce(denied, F.lit(False)), 2).otherwise(1).alias("action_id"),
        F.when(F.coalesce(denied, F.lit(False)), "Denied").otherwise("Allowed").alias("action"),
        (zero("t_bytes_s2d") + zero("t_bytes_d2s")).alias("bytes"),
        (zero("t_packets_s2d") + zero("t_packets_d2s")).alias("packets"),
        F.lit("unknown").alias("region"),
        F.get(F.split(F.col("targetResourceID"), "/"), 2).alias("account_uid"),
        F.col("landed_at").alias("ingested_at"),
        "source_file",
        F.lit(ocsf.NETWORK_TRAFFIC_TYPE_UID).cast("long").alias("type_uid"),
    )


# ---------------------------------------------------------------- GCP flows


def is_gcp_flow_entry(entries: DataFrame) -> Column:
    return F.col("logName").contains("vpc_flows")


def is_gcp_audit_entry(entries: DataFrame) -> Column:
    return F.col("logName").contains("cloudaudit.googleapis.com")


def normalize_gcp_flows(entries: DataFrame) -> DataFrame:
    """OCSF network activity from GCP VPC flow log entries (always Allowed).

    Reporter SRC is egress (2), DEST ingress (1).  Counters arrive as text;
    missing or non-integer counters are 0.
    """
    conn = F.col("jsonPayload.connection")
    reporter = F.col("jsonPayload.reporter")
    return entries.filter(is_gcp_flow_entry(entries)).select(
        F.col("insertId").alias("event_uid"),
        F.coalesce(iso_ts(F.col("timestamp")), iso_ts(F.col("receiveTimestamp"))).alias("time"),
        F.col("resource.labels.project_id").alias("project_id"),
        F.col("resource.labels.location").alias("region"),
        conn["src_ip"].alias("src_ip"),
        conn["src_port"].alias("src_port"),
        conn["dest_ip"].alias("dst_ip"),
        conn["dest_port"].alias("dst_port"),
        conn["protocol"].alias("protocol_num"),
        F.when(reporter == "SRC", 2).when(reporter == "DEST", 1).otherwise(0).alias("direction_id"),
        F.lit(1).alias("action_id"),
        F.lit("Allowed").alias("action"),
        F.coalesce(_long(F.col("jsonPayload.bytes_sent")), F.lit(0).cast("long")).alias("bytes"),
        F.coalesce(_long(F.col("jsonPayload.packets_sent")), F.lit(0).cast("long")).alias("packets"),
        F.lit(ocsf.NETWORK_TRAFFIC_TYPE_UID).cast("long").alias("type_uid"),
        F.col("landed_at").alias("ingested_at"),
        "source_file",
    )


# --------------------------------------------------------------- flow union

UNION_FLOW_COLUMNS = [
    "cloud", "time", "ingested_at", "account_uid", "region", "instance_uid", "vpc_uid",
    "src_ip", "dst_ip", "src_port", "dst_port", "protocol_num", "action", "direction_id",
    "bytes", "packets",
]


def union_flows(aws: DataFrame | None, azure: DataFrame | None, gcp: DataFrame | None) -> DataFrame:
    """One flow view over the three clouds' normalized flows; a missing cloud is skipped.

    Azure and GCP flows carry no instance, interface or VPC id; their account
    is the subscription or project.
    """
    parts = []
    if aws is not None:
        parts.append(aws.select(F.lit("aws").alias("cloud"), *UNION_FLOW_COLUMNS[1:]))
    if azure is not None:
        parts.append(
            azure.select(
                F.lit("azure").alias("cloud"), "time", "ingested_at", "account_uid", "region",
                F.lit(None).cast("string").alias("instance_uid"),
                F.lit(None).cast("string").alias("vpc_uid"),
                *UNION_FLOW_COLUMNS[7:],
            )
        )
    if gcp is not None:
        parts.append(
            gcp.select(
                F.lit("gcp").alias("cloud"), "time", "ingested_at",
                F.col("project_id").alias("account_uid"), "region",
                F.lit(None).cast("string").alias("instance_uid"),
                F.lit(None).cast("string").alias("vpc_uid"),
                *UNION_FLOW_COLUMNS[7:],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- API activity


def normalize_cloudtrail(records: DataFrame) -> DataFrame:
    """OCSF API activity, authentication (3002) and account change (3001) from CloudTrail.

    The class comes from the exact event name; ``readOnly`` gives the
    activity; a set ``errorCode`` is a failure.  A caller that is not a
    dotted quad is a service domain.  The original record is kept as JSON.
    """
    name = F.col("eventName")
    class_uid = (
        F.when(name.isin(ocsf.AWS_AUTH_EVENTS), F.lit(ocsf.CLASS_AUTHENTICATION))
        .when(name.isin(ocsf.AWS_ACCOUNT_CHANGE_EVENTS), F.lit(ocsf.CLASS_ACCOUNT_CHANGE))
        .otherwise(F.lit(ocsf.CLASS_API_ACTIVITY))
    )
    activity = (
        F.when(F.col("readOnly") == F.lit(True), 2)
        .when(F.col("readOnly") == F.lit(False), 1)
        .otherwise(0)
    )
    failed = F.col("errorCode").isNotNull()
    caller = F.col("sourceIPAddress")
    is_ip = F.coalesce(caller.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"), F.lit(False))
    raw = F.to_json(F.struct(*[F.col(c) for c in records.columns if c not in ("source_file", "landed_at")]))
    staged = records.withColumn("class_uid", class_uid).withColumn("activity_id", activity)
    return staged.select(
        F.col("eventID").alias("event_uid"),
        "source_file",
        iso_ts(F.col("eventTime")).alias("time"),
        "class_uid",
        ocsf.category_uid(F.col("class_uid")).alias("category_uid"),
        "activity_id",
        ocsf.type_uid(F.col("class_uid"), F.col("activity_id")).alias("type_uid"),
        F.when(failed, 2).otherwise(1).alias("status_id"),
        F.when(failed, "Failure").otherwise("Success").alias("status"),
        F.lit(1).alias("severity_id"),
        name.alias("api_operation"),
        F.col("eventSource").alias("api_service"),
        F.coalesce(F.col("userIdentity.userName"), F.col("userIdentity.principalId")).alias("actor_name"),
        F.col("userIdentity.type").alias("actor_type"),
        F.col("recipientAccountId").alias("account_uid"),
        F.col("awsRegion").alias("region"),
        F.when(is_ip, caller).alias("src_ip"),
        F.when(~is_ip, caller).alias("src_domain"),
        F.col("userAgent").alias("user_agent"),
        F.col("errorCode").alias("error_code"),
        raw.alias("raw_data"),
        F.col("landed_at").alias("ingested_at"),
    )


def normalize_azure_activity(records: DataFrame) -> DataFrame:
    """OCSF API, sign-in (3002) and role-change (3001) events from Azure activity logs.

    Role and elevation prefixes are tested before the sign-in test, since
    ``ROLEASSIGNMENTS`` contains ``SIGN``.
    """
    op = F.upper(F.col("operationName"))
    class_uid = (
        F.when(ocsf.any_startswith(op, ocsf.AZURE_ACCOUNT_CHANGE_PREFIXES), F.lit(ocsf.CLASS_ACCOUNT_CHANGE))
        .when(
            op.contains("SIGN") | F.col("category").isin(ocsf.AZURE_SIGNIN_CATEGORIES),
            F.lit(ocsf.CLASS_AUTHENTICATION),
        )
        .otherwise(F.lit(ocsf.CLASS_API_ACTIVITY))
    )
    verb = F.lower(F.substring_index(F.col("operationName"), "/", -1))
    activity = (
        F.when(verb == "write", 1).when(verb == "read", 2).when(verb == "action", 3)
        .when(verb == "delete", 4).otherwise(0)
    )
    level = F.lower(F.col("level"))
    severity = (
        F.when(level == "informational", 1).when(level == "warning", 3).when(level == "error", 4)
        .when(level == "critical", 5).otherwise(0)
    )
    result = F.lower(F.col("resultType"))
    status = F.when(result.isin("success", "start", "accept"), 1).when(result == "failure", 2).otherwise(0)
    name_claim = F.get(
        F.filter(F.map_entries(F.col("identity.claims")), lambda e: e["key"].endswith("/claims/name")), 0
    )["value"]
    rid = F.split(F.col("resourceId"), "/")
    staged = records.withColumn("class_uid", class_uid).withColumn("activity_id", activity).withColumn(
        "actor_name", F.coalesce(F.col("caller"), name_claim, F.col("callerIpAddress"))
    )
    return staged.select(
        F.col("eventDataId").alias("event_uid"),
        iso_ts(F.col("time")).alias("time"),
        "class_uid",
        "activity_id",
        ocsf.type_uid(F.col("class_uid"), F.col("activity_id")).alias("type_uid"),
        severity.alias("severity_id"),
        status.alias("status_id"),
        F.col("operationName").alias("api_operation"),
        "actor_name",
        F.coalesce(F.col("actor_name").contains("@"), F.lit(False)).alias("actor_is_user"),
        F.col("callerIpAddress").alias("src_ip"),
        F.get(rid, 2).alias("subscription_id"),
        F.get(rid, 4).alias("resource_group"),
        F.get(rid, 8).alias("resource_name"),
        F.coalesce(F.col("location"), F.lit("global")).alias("region"),
        F.col("landed_at").alias("ingested_at"),
        "source_file",
    )


def normalize_gcp_audit(entries: DataFrame) -> DataFrame:
    """OCSF API, authentication (3002) and IAM-change (3001) events from GCP audit logs.

    The class comes from case-sensitive substrings of the method name; the
    activity from the verb in its last dotted segment, tested in order.
    """
    m = F.col("protoPayload.methodName")
    class_uid = (
        F.when(ocsf.any_contains(m, ocsf.GCP_AUTH_PATTERNS), F.lit(ocsf.CLASS_AUTHENTICATION))
        .when(ocsf.any_contains(m, ocsf.GCP_ACCOUNT_CHANGE_PATTERNS), F.lit(ocsf.CLASS_ACCOUNT_CHANGE))
        .otherwise(F.lit(ocsf.CLASS_API_ACTIVITY))
    )
    v = F.lower(F.substring_index(m, ".", -1))

    def has(*words: str) -> Column:
        return ocsf.any_contains(v, list(words))

    activity = (
        F.when(has("insert", "create"), 1).when(has("get", "list"), 2)
        .when(has("update", "patch", "set"), 3).when(has("delete", "remove"), 4).otherwise(0)
    )
    status = F.col("protoPayload.status")
    sev = F.col("severity")
    severity = (
        F.when(sev.isin("DEBUG", "INFO", "NOTICE"), 1).when(sev == "WARNING", 3)
        .when(sev == "ERROR", 4).when(sev.isin("CRITICAL", "ALERT"), 5)
        .when(sev == "EMERGENCY", 6).otherwise(0)
    )
    email = F.col("protoPayload.authenticationInfo.principalEmail")
    labels = F.col("resource.labels")
    staged = entries.filter(is_gcp_audit_entry(entries)).withColumn("class_uid", class_uid).withColumn(
        "activity_id", activity
    )
    return staged.select(
        F.col("insertId").alias("event_uid"),
        F.coalesce(iso_ts(F.col("timestamp")), iso_ts(F.col("receiveTimestamp"))).alias("time"),
        "class_uid",
        "activity_id",
        ocsf.type_uid(F.col("class_uid"), F.col("activity_id")).alias("type_uid"),
        F.when(status.isNull() | (status["code"] == 0), 1).otherwise(2).alias("status_id"),
        severity.alias("severity_id"),
        m.alias("api_operation"),
        F.col("protoPayload.serviceName").alias("api_service"),
        email.alias("actor_name"),
        F.when(F.coalesce(email.contains("gserviceaccount.com"), F.lit(False)), "ServiceAccount")
        .otherwise("User").alias("actor_type"),
        F.coalesce(
            nullif_empty(F.regexp_extract(F.col("protoPayload.resourceName"), r"projects/([^/]+)", 1)),
            labels["project_id"],
        ).alias("project_id"),
        F.coalesce(labels["location"], labels["zone"], F.lit("global")).alias("region"),
        F.col("landed_at").alias("ingested_at"),
        "source_file",
    )


# ---------------------------------------------------------------- findings

FINDING_SEVERITY_NAMES = {0: "Unknown", 2: "Low", 3: "Medium", 4: "High", 5: "Critical"}


def normalize_guardduty(findings: DataFrame) -> DataFrame:
    """OCSF detection findings (type 200401) from GuardDuty exports.

    Score 0 or null is Unknown (0); below 4 Low; below 7 Medium; below 9
    High; else Critical.
    """
    s = F.col("severity")
    sev = (
        F.when(s.isNull() | (s == 0), 0).when(s < 4, 2).when(s < 7, 3).when(s < 9, 4).otherwise(5)
    )
    staged = findings.withColumn("severity_id", sev)
    name = F.when(F.col("severity_id") == 0, "Unknown")
    for k, v in FINDING_SEVERITY_NAMES.items():
        if k:
            name = name.when(F.col("severity_id") == k, v)
    return staged.select(
        F.col("id").alias("finding_uid"),
        iso_ts(F.col("updatedAt")).alias("time"),
        iso_ts(F.col("createdAt")).alias("created_time"),
        F.lit(ocsf.CLASS_DETECTION_FINDING).alias("class_uid"),
        F.lit(1).alias("activity_id"),
        F.lit(200401).cast("long").alias("type_uid"),
        "severity_id",
        name.alias("severity"),
        F.col("type").alias("finding_type"),
        F.col("title").alias("finding_title"),
        F.col("accountId").alias("account_uid"),
        "region",
        F.get_json_object(F.col("resource"), "$.resourceType").alias("resource_type"),
        F.get_json_object(F.col("service"), "$.count").try_cast("long").alias("service_count"),
        "source_file",
        F.col("landed_at").alias("ingested_at"),
    )


def normalize_gcp_findings(findings: DataFrame) -> DataFrame:
    """OCSF security findings (2001) from Security Command Center exports."""
    f = F.col("finding")
    state, sev = f["state"], f["severity"]
    staged = findings.withColumn("activity_id", F.when(state == "INACTIVE", 3).otherwise(1))
    return staged.select(
        f["name"].alias("finding_uid"),
        F.coalesce(iso_ts(f["eventTime"]), iso_ts(f["createTime"])).alias("time"),
        F.lit(ocsf.CLASS_SECURITY_FINDING).alias("class_uid"),
        "activity_id",
        ocsf.type_uid(F.lit(ocsf.CLASS_SECURITY_FINDING), F.col("activity_id")).alias("type_uid"),
        F.when(state == "ACTIVE", 1).otherwise(0).alias("status_id"),
        F.when(sev == "CRITICAL", 5).when(sev == "HIGH", 4).when(sev == "MEDIUM", 3)
        .when(sev == "LOW", 2).otherwise(0).alias("severity_id"),
        f["category"].alias("category"),
        f["resourceName"].alias("resource_name"),
        nullif_empty(F.regexp_extract(F.col("resource.project"), r"projects/([^/]+)", 1)).alias("account_uid"),
        F.col("landed_at").alias("ingested_at"),
        "source_file",
    )
