"""Host agent events: tagging, cleaning and normalization to host events.

The edge collectors' rules (labels, secret masking, Windows noise filters
and trimming) run here as Spark expressions, so they apply to everything that
landed regardless of which agent sent it.  The normalizers share one output
shape: second-resolution ``time``, ``hostname`` as given, the raw line as
``message``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ocsf
from ..functions.text import extract, nullif_empty
from ..functions.time import epoch_second

SECURITY_CHANNEL = "WinEventLog:Security"

WINDOWS_AUTH_CODES = [4624, 4625, 4634, 4647, 4648]
WINDOWS_PROCESS_CODES = [4688]
WINDOWS_ACCOUNT_CODES = [4720, 4722, 4723, 4724, 4725, 4726]

# Privileges a SYSTEM token routinely adjusts (event 4703), in the order Windows lists them.
ROUTINE_SYSTEM_PRIVILEGES = [
    "SeAssignPrimaryTokenPrivilege", "SeIncreaseQuotaPrivilege", "SeSecurityPrivilege",
    "SeTakeOwnershipPrivilege", "SeLoadDriverPrivilege", "SeSystemtimePrivilege",
    "SeBackupPrivilege", "SeRestorePrivilege", "SeShutdownPrivilege",
    "SeSystemEnvironmentPrivilege", "SeUndockPrivilege", "SeManageVolumePrivilege",
]

# Secrets in shell history and what they become, applied in this order, each to every occurrence.
SECRET_MASKS = [
    (r"(--?p(?:ass(?:word)?)?[=\s]+)\S+", "$1***REDACTED***"),
    (r"(dapi|sk-|AKIA|ghp_|gho_|Bearer\s+)\S+", "$1***REDACTED***"),
    (r"(?i)(export\s+\w*(?:SECRET|KEY|TOKEN|PASS|CRED|AUTH)\w*\s*=\s*).*", "$1***REDACTED***"),
    (r"((?:mysql|postgres|mongodb|redis)://\w+:)\S+@", "$1***REDACTED***@"),
    (r"(echo\s+[\"']?)[A-Za-z0-9+/]{40,}={0,2}", "$1***REDACTED_BASE64***"),
]

HOST_EVENT_COLUMNS = [
    "time", "hostname", "class_uid", "category_uid", "activity_id", "status_id", "severity_id",
    "actor_name", "actor_uid", "message", "source",
]


def event_code(raw: Column) -> Column:
    return extract(raw, r"EventCode=(\d+)").try_cast("int")


def _unknown(c: Column) -> Column:
    return c.isNull() | (c == "unknown")


def tag_host_logs(raw: DataFrame) -> DataFrame:
    """Label raw host events with source type, auditd record kind and Windows event kind.

    An existing label other than ``unknown`` wins; otherwise the label comes
    from ``sourcetype`` (and the Windows channel in ``source``).  Labels that
    do not apply to a row are null.
    """
    st = F.col("sourcetype")
    channel = F.when(F.col("source").startswith("WinEventLog:"), F.substring_index(F.col("source"), ":", -1))
    derived = (
        F.when(st == "bash_history", "bash_history")
        .when(st == "linux_secure", "auth")
        .when(st == "syslog", "syslog")
        .when(st == "linux_audit", "auditd")
        .when(
            st == "WinEventLog",
            F.when(channel == "Security", "windows_security")
            .when(channel == "System", "windows_system")
            .when(channel == "Application", "windows_application")
            .otherwise("win_events"),
        )
        .otherwise("unknown")
    )
    tagged = raw.withColumn(
        "source_type", F.when(_unknown(F.col("source_type")), derived).otherwise(F.col("source_type"))
    )
    record = extract(F.col("_raw"), r"^type=(\w+)")
    audit = (
        F.when(record.isin("EXECVE", "SYSCALL"), "process")
        .when(record.isin("USER_AUTH", "USER_LOGIN", "CRED_ACQ"), "auth")
        .when(record.isin("ADD_USER", "DEL_USER", "USER_ACCT"), "account")
        .otherwise("system")
    )
    code = event_code(F.col("_raw"))
    win = (
        F.when(code.isin(WINDOWS_AUTH_CODES), "auth")
        .when(code.isin(WINDOWS_PROCESS_CODES), "process")
        .when(code.isin(WINDOWS_ACCOUNT_CODES), "account")
        .otherwise("system")
    )
    is_auditd = F.col("source_type") == "auditd"
    is_windows = F.col("source_type").startswith("win")
    return tagged.select(
        "_time", "host", "source", "sourcetype", "source_type",
        F.when(is_auditd, F.when(_unknown(F.col("audit_type")), audit).otherwise(F.col("audit_type")))
        .alias("audit_type"),
        F.when(is_windows, F.when(_unknown(F.col("win_event_type")), win).otherwise(F.col("win_event_type")))
        .alias("win_event_type"),
        "user", "cloud", "_raw",
    )


def redact_commands(commands: DataFrame) -> DataFrame:
    """Mask secrets in shell-history lines: password flags, token prefixes, exported
    secret variables, database URL passwords and echoed base64 blobs."""
    masked = F.col("_raw")
    for pattern, replacement in SECRET_MASKS:
        masked = F.regexp_replace(masked, pattern, replacement)
    return commands.withColumn("_raw", masked).withColumn("obfuscated", F.lit(True))


def is_security_channel() -> Column:
    return F.coalesce(
        (F.col("source") == SECURITY_CHANNEL) | (F.col("sourcetype") == SECURITY_CHANNEL), F.lit(False)
    )


def drop_windows_noise(raw: DataFrame) -> DataFrame:
    """Drop Security events of the log forwarder's own processes (4688/4689) and
    SYSTEM's routine privilege adjustments (4703); rows with null fields stay."""
    code = event_code(F.col("_raw"))
    forwarder = code.isin(4688, 4689) & F.col("_raw").contains("SplunkUniversalForwarder")
    privileges = r"\s*".join(ROUTINE_SYSTEM_PRIVILEGES)
    routine = (
        (code == 4703)
        & F.col("_raw").rlike(r"Security ID:\s+NT AUTHORITY.SYSTEM")
        & F.col("_raw").rlike(privileges)
    )
    noise = is_security_channel() & F.coalesce(forwarder | routine, F.lit(False))
    return raw.filter(~noise)


def trim_windows_events(raw: DataFrame) -> DataFrame:
    """Shorten Security events: drop the boilerplate paragraph and everything from
    ``Process Command Line:`` on for 4624/4688, and the timestamp line before ``LogName=``."""
    text = F.col("_raw")
    code = event_code(text)
    verbose = code.isin(4624, 4688)
    trimmed = F.regexp_replace(text, r"(?s)This event is generated.*?(?=\r?\n\r?\n|$)", "")
    trimmed = F.regexp_replace(trimmed, r"(?s)Process Command Line:.*$", "")
    body = F.when(F.coalesce(verbose, F.lit(False)), trimmed).otherwise(text)
    no_stamp = F.regexp_replace(body, r"^\d[^\r\n]*[\r\n]+(?=LogName=)", "")
    return raw.withColumn("_raw", F.when(is_security_channel(), no_stamp).otherwise(text))


def _host_event(df: DataFrame, class_uid: Column, status_id: Column, actor_name: Column,
                actor_uid: Column, *extra: Column) -> DataFrame:
    staged = df.withColumn("class_uid", class_uid)
    return staged.select(
        epoch_second(F.col("_time")).alias("time"),
        F.col("host").alias("hostname"),
        "class_uid",
        ocsf.category_uid(F.col("class_uid")).alias("category_uid"),
        F.lit(1).alias("activity_id"),
        status_id.alias("status_id"),
        F.lit(1).alias("severity_id"),
        actor_name.alias("actor_name"),
        actor_uid.alias("actor_uid"),
        F.col("_raw").alias("message"),
        "source",
        *extra,
    )


def normalize_commands(commands: DataFrame) -> DataFrame:
    """Host command events (6003, success) from redacted shell-history rows."""
    return _host_event(
        commands.filter(F.col("source_type") == "bash_history"),
        F.lit(ocsf.CLASS_API_ACTIVITY), F.lit(1), F.col("user"), F.lit(None).cast("string"),
        F.create_map(F.lit("obfuscated"), F.lit("true")).alias("labels"),
    )


def normalize_auth_log(raw: DataFrame) -> DataFrame:
    """Host authentication events (3002): accepted / session opened succeed;
    failed / authentication failure / invalid user fail."""
    m = F.lower(F.col("_raw"))
    status = (
        F.when(m.contains("accepted") | m.contains("session opened"), 1)
        .when(m.contains("failed") | m.contains("authentication failure") | m.contains("invalid user"), 2)
        .otherwise(0)
    )
    return _host_event(
        raw.filter(F.col("source_type") == "auth"),
        F.lit(ocsf.CLASS_AUTHENTICATION), status, F.col("user"), F.lit(None).cast("string"),
    )


def normalize_syslog(raw: DataFrame) -> DataFrame:
    """Host system events (6003) from syslog lines, malformed lines included."""
    return _host_event(
        raw.filter(F.col("source_type") == "syslog"),
        F.lit(ocsf.CLASS_API_ACTIVITY), F.lit(0), F.col("user"), F.lit(None).cast("string"),
    )


def _line_value(label: str) -> Column:
    return nullif_empty(F.trim(F.regexp_extract(F.col("_raw"), label + r"[ \t]*([^\r\n]*)", 1)))


def normalize_windows(raw: DataFrame) -> DataFrame:
    """Host events from Windows event logs.

    Security channel: account management codes are 3001, the rest 3002;
    other channels 6003.  Status from Audit Success / Audit Failure; actor
    from the first ``Account Name:`` and ``Security ID:`` lines.
    """
    code = event_code(F.col("_raw"))
    security = F.col("source_type") == "windows_security"
    class_uid = (
        F.when(security & code.isin(WINDOWS_ACCOUNT_CODES), F.lit(ocsf.CLASS_ACCOUNT_CHANGE))
        .when(security, F.lit(ocsf.CLASS_AUTHENTICATION))
        .otherwise(F.lit(ocsf.CLASS_API_ACTIVITY))
    )
    status = (
        F.when(F.col("_raw").contains("Audit Success"), 1)
        .when(F.col("_raw").contains("Audit Failure"), 2)
        .otherwise(0)
    )
    return _host_event(
        raw.filter(F.col("source_type").startswith("win")),
        F.coalesce(class_uid, F.lit(ocsf.CLASS_API_ACTIVITY)), status,
        _line_value("Account Name:"), _line_value("Security ID:"),
        code.alias("event_code"), F.col("source_type").alias("channel"),
        F.col("win_event_type"),
    )


def normalize_auditd(raw: DataFrame) -> DataFrame:
    """Host events (6003) from auditd records; actor name from ``uid=`` as a word
    (not inside ``auid=``), actor uid from ``auid=``."""
    status = (
        F.when(F.col("_raw").contains("success=yes"), 1)
        .when(F.col("_raw").contains("success=no"), 2)
        .otherwise(0)
    )
    return _host_event(
        raw.filter(F.col("source_type") == "auditd"),
        F.lit(ocsf.CLASS_API_ACTIVITY), status,
        extract(F.col("_raw"), r"\buid=(\S+)"), extract(F.col("_raw"), r"auid=(\S+)"),
        F.col("audit_type"),
    )
