"""Incident jobs: password guessing, intrusions on a host, and what belongs to one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..context import new_run_dir, read_table
from ..operators import incidents as G
from ..operators import investigate as I
from .common import landed
from .host import SILVER_COLUMNS, run_silver


def login_bursts(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Bursts of failed logins per source address and per account, and whether a login followed.

    New host events are streamed into the authentications table first; with the folder of an earlier run as
    ``run_dir`` only those are read, and late ones join the burst they belong to.
    """
    run = run_dir or new_run_dir(spark, "login_bursts")
    return G.login_bursts(run_silver(spark, tables, "authentications", run).select(*SILVER_COLUMNS["authentications"])).select(
        "kind", "subject", "started_at", "ended_at", "failures", "sources", "accounts", "success_at"
    )


def attack_sequences(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Intrusions: a login from outside, escalation by that user, then ssh onward or an account change, within an hour."""
    run = run_dir or new_run_dir(spark, "attack_sequences")
    silver = {name: run_silver(spark, tables, name, run).select(*SILVER_COLUMNS[name]) for name in ("authentications", "account_changes", "processes")}
    return G.attack_sequences(silver["authentications"], silver["account_changes"], I.ssh_hops(silver["processes"]))


def incident_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts, findings and cases that share an instance or address at the same time, grouped into incidents."""
    findings, cases = landed(spark, tables, "guardduty_findings"), landed(spark, tables, "cases")
    return G.incident_groups(spark, G.incident_items(read_table(spark, tables, "stored_alerts"), findings, cases))
