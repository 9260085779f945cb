"""Host telemetry jobs: tag and clean agent events, normalize them, derive the
authentications, processes, account-change and system-event tables.

Bronze jobs stream landed host events through the edge rules into one table
per log kind; silver jobs stream each bronze table into the four tables by
meaning, one checkpoint per (table, source), each micro-batch sorted before
it is written so lookups by time and host skip files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_run_dir, stored_bytes
from ..operators import host as H
from ..operators import host_events as E
from ..sources.sinks import write_clustered
from ..streaming.runner import append_available, foreach_available, read_sink
from ..streaming.versions import batch_paths, write_batch_once
from .common import landed, landed_stream

HOST_EVENT_COLUMNS = H.HOST_EVENT_COLUMNS


def tagged_host_logs(raw: DataFrame) -> DataFrame:
    return H.tag_host_logs(raw)


def bronze_commands(tagged: DataFrame) -> DataFrame:
    return H.normalize_commands(H.redact_commands(tagged.filter(F.col("source_type") == "bash_history")))


def bronze_auth(tagged: DataFrame) -> DataFrame:
    return H.normalize_auth_log(tagged)


def bronze_syslog(tagged: DataFrame) -> DataFrame:
    return H.normalize_syslog(tagged)


def bronze_windows(tagged: DataFrame) -> DataFrame:
    win = tagged.filter(F.col("source_type").startswith("win"))
    return H.normalize_windows(H.trim_windows_events(H.drop_windows_noise(win)))


def bronze_auditd(tagged: DataFrame) -> DataFrame:
    return H.normalize_auditd(tagged)


BRONZE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "host_commands": bronze_commands,
    "host_auth": bronze_auth,
    "host_syslog": bronze_syslog,
    "host_windows_events": bronze_windows,
    "host_auditd": bronze_auditd,
}


def _ids(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return E.with_event_id(df, table).select(*columns)


# Silver tables: for each, its bronze sources and the per-source derivation.
SILVER: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "authentications": {
        "host_auth": lambda b: _ids(
            E.linux_logins(b).withColumn("source_table", F.lit("host_auth")), E.AUTHENTICATIONS,
            E.AUTH_STORED_COLUMNS,
        ),
        "host_windows_events": lambda b: _ids(
            E.windows_logins(b).withColumn("source_table", F.lit("host_windows_events")),
            E.AUTHENTICATIONS, E.AUTH_STORED_COLUMNS,
        ),
    },
    "processes": {
        "host_commands": lambda b: _ids(E.shell_processes(b), E.PROCESSES, E.PROCESS_COLUMNS),
        "host_auditd": lambda b: _ids(E.auditd_processes(b), E.PROCESSES, E.PROCESS_COLUMNS),
        "host_windows_events": lambda b: _ids(E.windows_processes(b), E.PROCESSES, E.PROCESS_COLUMNS),
    },
    "account_changes": {
        "host_windows_events": lambda b: _ids(E.windows_account_changes(b), E.ACCOUNT_CHANGES, E.ACCOUNT_COLUMNS),
        "host_auth": lambda b: _ids(E.linux_account_changes(b), E.ACCOUNT_CHANGES, E.ACCOUNT_COLUMNS),
    },
    "system_events": {
        "host_syslog": lambda b: _ids(E.syslog_system_events(b), E.SYSTEM_EVENTS, E.SYSTEM_COLUMNS),
        "host_windows_events": lambda b: _ids(E.windows_system_events(b), E.SYSTEM_EVENTS, E.SYSTEM_COLUMNS),
        "host_auditd": lambda b: _ids(E.auditd_system_events(b), E.SYSTEM_EVENTS, E.SYSTEM_COLUMNS),
    },
}

# Sort keys each silver table is stored by.
SILVER_SORT = {
    "authentications": ["time", "hostname", "source_ip"],
    "processes": ["time", "hostname"],
    "account_changes": ["time", "hostname"],
    "system_events": ["time", "hostname"],
}


# ------------------------------------------------------------- batch views


def bronze_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The five normalized host event tables, computed in batch."""
    t = tagged_host_logs(landed(spark, tables, "host_logs"))
    return {name: fn(t) for name, fn in BRONZE.items()}


def silver_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The four host tables by meaning, computed in batch."""
    bronze = bronze_tables(spark, tables)
    out = {}
    for table, sources in SILVER.items():
        parts = [fn(bronze[src]) for src, fn in sources.items()]
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        out[table] = df
    return out


# ------------------------------------------------------------- incremental


def run_bronze(spark: SparkSession, tables: str, name: str, run: str) -> DataFrame:
    """Stream landed host events into bronze table ``name`` under ``run``; read it back."""
    stream = BRONZE[name](tagged_host_logs(landed_stream(spark, tables, "host_logs")))
    path = f"{run}/bronze/{name}"
    append_available(stream, path, f"{run}/checkpoints/bronze_{name}")
    return read_sink(spark, path, stream.schema)


def batch_paths_of(spark: SparkSession, run: str, table: str) -> list[str]:
    """Folders of the committed micro-batches of silver ``table``."""
    return [p for src in SILVER[table] for p in batch_paths(spark, f"{run}/silver/{table}/{src}")]


def run_silver(spark: SparkSession, tables: str, table: str, run: str) -> DataFrame:
    """Stream each bronze source of silver ``table`` into it, then read the table back.

    Newly landed host events first go to the bronze tables, so a run with an
    earlier run's folder continues it.  Each source has its own checkpoint.  Micro-batches are written sorted,
    once, under a folder named by source and batch id, so a replayed batch
    that already committed is not written again.
    """
    path = f"{run}/silver/{table}"
    schema = None
    for src, derive in SILVER[table].items():
        bronze_path = f"{run}/bronze/{src}"
        bronze_schema = run_bronze(spark, tables, src, run).schema
        stream = derive(spark.readStream.schema(bronze_schema).parquet(bronze_path))
        schema = stream.schema

        def write(batch: DataFrame, batch_id: int, src: str = src) -> None:
            write_batch_once(batch.sortWithinPartitions(*SILVER_SORT[table]), f"{path}/{src}", batch_id)

        foreach_available(stream, write, f"{run}/checkpoints/silver_{table}_{src}")
    paths = batch_paths_of(spark, run, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


# ----------------------------------------------------------------- queries


def tag_host_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Host events with source type, auditd kind and Windows event kind labels."""
    return tagged_host_logs(landed(spark, tables, "host_logs"))


def route_host_logs(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Land tagged host events as gzip JSON lines under cloud/source_type/dt; read them back."""
    from ..sources.sinks import route_host_logs as route

    target = out_dir or f"{new_run_dir(spark, 'route_host_logs')}/landed"
    route(tag_host_logs(spark, tables), target)
    schema = "host string, _time double, _raw string, cloud string, source_type string, dt string"
    back = spark.read.schema(schema).json(target)
    return back.select("cloud", "source_type", "dt", "host", "_time", "_raw")


def redact_commands(spark: SparkSession, tables: str) -> DataFrame:
    t = tag_host_logs(spark, tables).filter(F.col("source_type") == "bash_history")
    return H.redact_commands(t).select("host", "_time", "_raw", "obfuscated")


def drop_windows_noise(spark: SparkSession, tables: str) -> DataFrame:
    return H.drop_windows_noise(landed(spark, tables, "host_logs")).select(
        "_time", "host", "source", "sourcetype", "_raw"
    )


def trim_windows_events(spark: SparkSession, tables: str) -> DataFrame:
    raw = landed(spark, tables, "host_logs").filter(F.col("source") == H.SECURITY_CHANNEL)
    return H.trim_windows_events(raw).select("_time", "host", "_raw")


def _bronze_query(name: str, columns: list[str]):
    def query(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
        run = run_dir or new_run_dir(spark, name)
        return run_bronze(spark, tables, name, run).select(*columns)

    return query


ingest_host_commands = _bronze_query("host_commands", HOST_EVENT_COLUMNS + ["labels"])
ingest_host_commands.__doc__ = "Stream redacted shell-history lines into host command events."
ingest_host_auth = _bronze_query("host_auth", HOST_EVENT_COLUMNS)
ingest_host_auth.__doc__ = "Stream Linux auth log lines into host authentication events."
ingest_host_syslog = _bronze_query("host_syslog", HOST_EVENT_COLUMNS)
ingest_host_syslog.__doc__ = "Stream syslog lines into host system events."
ingest_windows_events = _bronze_query("host_windows_events", HOST_EVENT_COLUMNS + ["event_code", "channel"])
ingest_windows_events.__doc__ = "Stream Windows events, noise dropped and trimmed, into host events."
ingest_auditd = _bronze_query("host_auditd", HOST_EVENT_COLUMNS + ["audit_type"])
ingest_auditd.__doc__ = "Stream auditd records into host events with record kind."


def linux_logins(spark: SparkSession, tables: str) -> DataFrame:
    return E.linux_logins(bronze_tables(spark, tables)["host_auth"]).drop("message")


def windows_logins(spark: SparkSession, tables: str) -> DataFrame:
    return E.windows_logins(bronze_tables(spark, tables)["host_windows_events"]).drop("message")


def shell_processes(spark: SparkSession, tables: str) -> DataFrame:
    return E.shell_processes(bronze_tables(spark, tables)["host_commands"]).drop("message")


def auditd_processes(spark: SparkSession, tables: str) -> DataFrame:
    return E.auditd_processes(bronze_tables(spark, tables)["host_auditd"]).drop("message")


def windows_processes(spark: SparkSession, tables: str) -> DataFrame:
    return E.windows_processes(bronze_tables(spark, tables)["host_windows_events"]).drop("message")


def windows_account_changes(spark: SparkSession, tables: str) -> DataFrame:
    return E.windows_account_changes(bronze_tables(spark, tables)["host_windows_events"]).drop("message")


def linux_account_changes(spark: SparkSession, tables: str) -> DataFrame:
    return E.linux_account_changes(bronze_tables(spark, tables)["host_auth"]).drop("message")


SILVER_COLUMNS = {
    "authentications": E.AUTH_COLUMNS,
    "processes": E.PROCESS_COLUMNS,
    "account_changes": E.ACCOUNT_COLUMNS,
    "system_events": E.SYSTEM_COLUMNS,
}


def _silver_query(table: str):
    def query(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
        run = run_dir or new_run_dir(spark, f"silver_{table}")
        return run_silver(spark, tables, table, run).select(*SILVER_COLUMNS[table])

    return query


silver_authentications = _silver_query("authentications")
silver_authentications.__doc__ = "Maintain the authentications table incrementally from Linux and Windows events."
silver_processes = _silver_query("processes")
silver_processes.__doc__ = "Maintain the process-executions table from shell history, auditd and Windows."
silver_account_changes = _silver_query("account_changes")
silver_account_changes.__doc__ = "Maintain the account-changes table from Windows and Linux management rows."
silver_system_events = _silver_query("system_events")
silver_system_events.__doc__ = "Maintain the system-events table from syslog, Windows channels and auditd."


CLUSTERED_FILE_BYTES = 128 << 20

# Stored names of the host tables by meaning.
CLUSTERED_NAMES = {
    "authentications": "host_authentications",
    "processes": "host_process_executions",
    "account_changes": "host_account_changes",
    "system_events": "host_system_events",
}

# What the tables are clustered by within each hour, where more than the host name helps.
CLUSTERED_BY = {
    "host_authentications": ["hostname", "source_ip"],
    "host_windows_events": ["hostname", "class_uid"],
}


def clustered_host_tables(
    spark: SparkSession, tables: str, run: str, *, by_meaning_only: bool = False, file_bytes: int = CLUSTERED_FILE_BYTES
) -> dict[str, DataFrame]:
    """Bring the nine host tables under ``run`` up to date and rewrite each by hour and host.

    Small files are merged into ones of about ``file_bytes``.  A rewrite is a
    new version beside the old one, so a failed run loses nothing.  With
    ``by_meaning_only`` the five tables by log source are left out.
    """
    current = {name: run_silver(spark, tables, table, run) for table, name in CLUSTERED_NAMES.items()}
    if not by_meaning_only:
        current |= {name: run_bronze(spark, tables, name, run) for name in BRONZE}
    stored = {name: batch_paths_of(spark, run, table) for table, name in CLUSTERED_NAMES.items()}
    stored |= {name: [f"{run}/bronze/{name}"] for name in BRONZE}
    out = {}
    for name, rows in current.items():
        files = 1 + stored_bytes(spark, stored[name]) // file_bytes
        hourly = rows.withColumn("hour", F.date_trunc("hour", F.col("time")))
        keys = ["hour", *CLUSTERED_BY.get(name, ["hostname"]), "time"]
        looked_up = tuple(c for c in ("hostname", "source_ip") if c in rows.columns)
        path = write_clustered(hourly, f"{run}/clustered/{name}", keys, files, looked_up)
        out[name] = spark.read.schema(hourly.schema).parquet(path).drop("hour")
    return out


def compact_host_tables(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Rewrite the host tables clustered by time and host; rows, time span and hosts of each."""
    run = run_dir or new_run_dir(spark, "compact_host_tables")
    summaries = [
        rows.agg(
            F.count(F.lit(1)).alias("row_count"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
            F.countDistinct("hostname").alias("hosts"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, rows in clustered_host_tables(spark, tables, run).items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def list_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted distinct hostnames of the four host tables."""
    return E.list_hosts(*silver_tables(spark, tables).values())
