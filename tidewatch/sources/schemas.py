"""Declared schemas of the landed raw tables.

Variable subtrees (request and response payloads, finding resources,
configurations) are JSON text, so a new field in the source never breaks a
job; jobs extract what they need with ``get_json_object`` / ``from_json``.
"""

VPC_FLOW_LINES = "line_id bigint, source_file string, landed_at timestamp, line string"

VNET_FLOW_RECORDS = (
    "time string, targetResourceID string, macAddress string, "
    "flowRecords struct<flows: array<struct<aclID: string, flowGroups: array<struct<rule: string, "
    "flowTuples: array<string>>>>>>, source_file string, landed_at timestamp"
)

TRAIL_RECORDS = (
    "eventID string, eventTime string, eventName string, eventSource string, eventType string, "
    "eventCategory string, readOnly boolean, managementEvent boolean, errorCode string, "
    "errorMessage string, sourceIPAddress string, userAgent string, awsRegion string, "
    "recipientAccountId string, userIdentity struct<type: string, arn: string, userName: string, "
    "principalId: string, accountId: string, sessionContext: struct<sessionIssuer: struct<arn: string>>>, "
    "requestParameters string, responseElements string, source_file string, landed_at timestamp"
)

GUARDDUTY_FINDINGS = (
    "id string, type string, title string, description string, severity double, accountId string, "
    "region string, createdAt string, updatedAt string, resource string, service string, "
    "source_file string, landed_at timestamp"
)

ACTIVITY_RECORDS = (
    "time string, eventTimestamp string, operationName string, category string, level string, "
    "resultType string, resultSignature string, resourceId string, caller string, "
    "callerIpAddress string, location string, correlationId string, eventDataId string, "
    "properties string, identity struct<claims: map<string, string>>, source_file string, "
    "landed_at timestamp"
)

GCP_LOG_ENTRIES = (
    "insertId string, logName string, timestamp string, receiveTimestamp string, severity string, "
    "resource struct<type: string, labels: struct<project_id: string, location: string, zone: string, "
    "subnetwork_name: string>>, protoPayload struct<methodName: string, serviceName: string, "
    "resourceName: string, status: struct<code: int, message: string>, "
    "authenticationInfo: struct<principalEmail: string>, authorizationInfo: string, request: string, "
    "response: string>, jsonPayload struct<connection: struct<src_ip: string, src_port: int, "
    "dest_ip: string, dest_port: int, protocol: int>, reporter: string, bytes_sent: string, "
    "packets_sent: string, rtt_msec: string, src_instance: string, dest_instance: string, "
    "src_vpc: string, dest_vpc: string>, source_file string, landed_at timestamp"
)

SCC_FINDINGS = (
    "finding struct<name: string, parent: string, category: string, description: string, "
    "resourceName: string, state: string, severity: string, eventTime: string, createTime: string, "
    "findingClass: string, mute: string, muteUpdateTime: string, externalUri: string, "
    "sourceProperties: string>, resource struct<type: string, project: string, "
    "projectDisplayName: string, location: string>, source_file string, landed_at timestamp"
)

CONFIG_DELIVERIES = (
    "source_file string, landed_at timestamp, fileVersion string, configSnapshotId string, "
    "configurationItems array<struct<resourceType: string, resourceId: string, ARN: string, "
    "resourceName: string, awsAccountId: string, awsRegion: string, availabilityZone: string, "
    "configurationItemCaptureTime: string, configurationItemStatus: string, "
    "configurationItemVersion: string, configurationStateId: string, resourceCreationTime: string, "
    "configuration: string, supplementaryConfiguration: string, tags: string, "
    "relationships: array<struct<resourceType: string, resourceId: string, resourceName: string, "
    "name: string>>>>"
)

HOST_LOGS = (
    "_time double, host string, source string, sourcetype string, source_type string, "
    "audit_type string, win_event_type string, user string, cloud string, _raw string"
)

FEED_LINES = "feed_name string, fetched_at timestamp, line string"

CASES = (
    "case_id bigint, opened_at timestamp, suspect_ip string, hostname string, instance_id string, "
    "window_start timestamp, window_end timestamp, analyst string"
)

LANDED = {
    "vpc_flow_lines": VPC_FLOW_LINES,
    "vnet_flow_records": VNET_FLOW_RECORDS,
    "trail_records": TRAIL_RECORDS,
    "guardduty_findings": GUARDDUTY_FINDINGS,
    "activity_records": ACTIVITY_RECORDS,
    "gcp_log_entries": GCP_LOG_ENTRIES,
    "scc_findings": SCC_FINDINGS,
    "config_deliveries": CONFIG_DELIVERIES,
    "host_logs": HOST_LOGS,
    "feed_lines": FEED_LINES,
    "cases": CASES,
}
