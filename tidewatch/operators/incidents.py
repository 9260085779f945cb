"""What belongs together in an incident: bursts of failed logins, steps of an intrusion, items with shared evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ip
from ..functions.components import connected_components
from ..functions.order import as_of, running_max
from .intel import overlaps_reserved

#: Sorts behind every item id, so that a group is never named by a piece of evidence.
LAST = "\U0010ffff"


def _stretches(df: DataFrame, keys: list[str], start: str, begins: Column, out: str) -> DataFrame:
    """Add ``out``: where the stretch that a row belongs to started, given which rows begin one."""
    rows = df.withColumn("_begins", begins)
    rows = running_max(rows, keys, [start, F.desc("_begins")], F.date_trunc("day", start), F.when(F.col("_begins"), F.col(start)), "_earlier")
    return rows.withColumn(out, F.when(F.col("_begins"), F.col(start)).otherwise(F.col("_earlier"))).drop("_begins", "_earlier")


# ------------------------------------------------------------- failed logins


def login_bursts(authentications: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Bursts of failed logins per source address and per account, and the first login that followed.

    ``quiet_minutes`` without a failure end a burst.  Equal rows count once, and rows may come in any order.
    A burst counts as successful if a login of its subject follows before that time is over.
    """
    given = lambda c: F.col(c).isNotNull() & ~F.col(c).isin("", "-")
    account = F.when(given("user") & given("hostname"), F.concat("user", F.lit("@"), "hostname"))
    kinds = F.array(
        F.struct(F.lit("source").alias("kind"), F.when(given("source_ip"), F.col("source_ip")).alias("subject")),
        F.struct(F.lit("account").alias("kind"), account.alias("subject")),
    )
    rows = authentications.distinct().select("*", F.inline(kinds)).where("subject is not null")
    quiet, subject = F.expr(f"INTERVAL {quiet_minutes} MINUTES"), ["kind", "subject"]
    failed = rows.where("action = 'failed_login'").select(*subject, "time", "user", "hostname", "source_ip")
    failed = running_max(failed, subject, ["time"], F.date_trunc("day", "time"), F.col("time"), "before")
    begins = F.coalesce(F.col("time") >= F.col("before") + quiet, F.lit(True))
    bursts = _stretches(failed, subject, "time", begins, "started_at").groupBy(*subject, "started_at").agg(
        F.max("time").alias("ended_at"),
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(F.when(given("source_ip"), F.col("source_ip"))).alias("sources"),
        F.count_distinct(F.when(F.col("user").isNotNull(), F.struct("user", "hostname"))).alias("accounts"),
    )
    logins = rows.where("action = 'login'").select(*subject, "time")
    followed = as_of(bursts.withColumn("time", F.col("started_at")), logins, subject, "time", F.col("time"), "login", later=True)
    return followed.withColumn("success_at", F.when(F.col("login") < F.col("ended_at") + quiet, F.col("login"))).drop("time", "login")


# ----------------------------------------------------------- intrusion steps


def attack_sequences(authentications: DataFrame, account_changes: DataFrame, ssh_hops: DataFrame, minutes: int = 60) -> DataFrame:
    """Logins from outside after which the user escalates and the host shows a next step, all within ``minutes``.

    The next step is an ssh command or an account change by anyone.  ``failures`` counts the user's failed
    logins on the host in as many minutes before the login.  Equal rows count once.
    """
    within = F.expr(f"INTERVAL {minutes} MINUTES")
    rows = authentications.distinct()
    outside = ip.with_address(rows.where("action = 'login' and hostname is not null and user is not null"), "source_ip", "_a")
    whole = F.when(F.col("_a_ver") == 4, 32).otherwise(128)
    outside = outside.where(F.col("_a_ver").isNotNull() & ~overlaps_reserved(F.col("_a_ver"), F.col("_a_hi"), F.col("_a_lo"), whole))
    logins = outside.select("event_id", F.col("time").alias("login_at"), "hostname", "user", "source_ip", "time")

    escalations = rows.where("action = 'escalation'").select("hostname", "user", "time")
    steps = as_of(logins, escalations, ["hostname", "user"], "time", F.col("time"), "escalated_at", later=True)
    steps = steps.where(F.col("escalated_at") <= F.col("login_at") + within).withColumn("time", F.col("escalated_at"))
    moves = ssh_hops.select("hostname", "time", F.lit("ssh").alias("step")).union(account_changes.select("hostname", "time", F.lit("account_change").alias("step")))
    steps = as_of(
        steps, moves, ["hostname"], "time", F.struct("time", "step"), "next", tie=(F.col("step") == "account_change").cast("int"), later=True
    ).where(F.col("next.time") <= F.col("login_at") + within)
    found = steps.select("event_id", "login_at", "hostname", "user", "source_ip", "escalated_at", F.col("next.time").alias("next_at"), F.col("next.step").alias("next_step"))

    # failures by the minute, each in reach of logins in its own and in the next stretch of that many minutes
    stretch = lambda c: F.floor(F.unix_micros(c) / (minutes * 60_000_000))
    failures = rows.where("action = 'failed_login'").groupBy("hostname", "user", "time").agg(F.count(F.lit(1)).alias("n"))
    failures = failures.withColumn("stretch", F.explode(F.array(stretch("time"), stretch("time") + 1)))
    near = found.withColumn("stretch", stretch("login_at")).join(failures, ["hostname", "user", "stretch"], "left")
    before = (F.col("time") < F.col("login_at")) & (F.col("time") >= F.col("login_at") - within)
    return near.groupBy(*found.columns).agg(F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("failures"))


# ----------------------------------------------------------- shared evidence


def incident_items(alerts: DataFrame, findings: DataFrame, cases: DataFrame) -> DataFrame:
    """``(source, item_id, instance, address, start, end)`` of alerts, findings and cases.

    Exports of one finding are one item from its first creation on; each may name other evidence.
    """
    hour, columns = F.expr("INTERVAL 1 HOUR"), ["source", "item_id", "instance", "address", "start", "end"]
    network = F.when(F.col("alert_type") == "ti_network", F.col("observable_value"))
    alert = alerts.select(F.lit("alert"), "alert_id", "instance_uid", network, "first_seen_at", F.col("first_seen_at") + hour)
    created = F.col("createdAt").try_cast("timestamp").alias("start")
    exports = findings.select(
        "id", created, F.get_json_object("resource", "$.instanceDetails.instanceId").alias("instance"),
        F.get_json_object("service", "$.action.networkConnectionAction.remoteIpDetails.ipAddressV4").alias("address"),
    )
    first = exports.groupBy("id").agg(F.min("start").alias("start"))
    finding = exports.drop("start").distinct().join(first, "id").select(F.lit("finding"), "id", "instance", "address", "start", F.col("start") + hour)
    case = cases.select(F.lit("case"), F.col("case_id").cast("string"), "instance_id", "suspect_ip", "window_start", "window_end")
    return alert.toDF(*columns).union(finding.toDF(*columns)).union(case.toDF(*columns))


def incident_groups(spark: SparkSession, items: DataFrame) -> DataFrame:
    """``(source, item_id, incident_id, items)``: items joined by shared evidence at overlapping times.

    ``items`` has the columns of :func:`incident_items`, with a row for each piece of evidence.  Items that name
    the same instance or address are linked if their spans have a moment in common.  Spans in order of their
    start form stretches without a gap, and each item is linked to its stretch instead of to every other item.
    """
    item = F.concat("source", F.lit(":"), "item_id").alias("item")
    evidence = F.explode(F.array(F.concat(F.lit("i "), F.nullif("instance", F.lit(""))), F.concat(F.lit("a "), F.nullif("address", F.lit(""))))).alias("evidence")
    spans = items.where(F.col("start") <= F.col("end")).select(item, "start", "end", evidence).where("evidence is not null").distinct()
    spans = running_max(spans, ["evidence"], ["start"], F.date_trunc("day", "start"), F.col("end"), "until")
    stretches = _stretches(spans, ["evidence"], "start", F.coalesce(F.col("start") > F.col("until"), F.lit(True)), "stretch")
    links = stretches.select(F.col("item").alias("a"), F.concat(F.lit(LAST), "evidence", F.lit(" "), F.unix_micros("stretch").cast("string")).alias("b"))
    groups = connected_components(spark, links).where(~F.col("node").startswith(LAST))
    named = items.select("source", "item_id", item).distinct().join(groups.withColumnRenamed("node", "item"), "item", "left")
    named = named.withColumn("incident_id", F.coalesce("component", "item"))
    sizes = named.groupBy("incident_id").agg(F.count(F.lit(1)).alias("items"))
    return named.join(sizes, "incident_id").select("source", "item_id", "incident_id", "items")
