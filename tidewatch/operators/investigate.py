"""Investigation: triggers, identity chains, timelines, scores, graphs and host views.

The operators answer every case of a ``cases`` table in one job, keyed by
``case_id``; windows are inclusive at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import iso_ts

_REQUEST_SHAPE = (
    "struct<instanceId: string, resourcesSet: struct<items: array<struct<resourceId: string>>>, "
    "instancesSet: struct<items: array<struct<instanceId: string>>>>"
)


def api_call_origin(agent: Column) -> Column:
    """Where a call came from, by case-sensitive user agent (first match wins)."""
    return (
        F.when(agent.contains("Terraform"), "iac")
        .when(agent.contains("console.amazonaws.com"), "console")
        .when(agent.contains("aws-cli"), "cli")
        .when(agent.contains("boto3") | agent.contains("aws-sdk"), "sdk")
        .when(agent.endswith(".amazonaws.com"), "service")
        .otherwise("unknown")
    )


def attribute_api_calls(records: DataFrame) -> DataFrame:
    """Label CloudTrail calls with origin, read-only flag and referenced instance ids.

    Instance ids come from the request's ``instanceId``,
    ``resourcesSet.items[].resourceId`` and the ``instancesSet`` of request
    and response; only values starting ``i-`` count.
    """
    req = F.from_json(F.col("requestParameters"), _REQUEST_SHAPE)
    resp = F.from_json(F.col("responseElements"), _REQUEST_SHAPE)
    staged = records.select(
        "*", req.alias("_req"), resp.alias("_resp")
    )
    empty = F.array().cast("array<string>")
    ids = F.concat(
        F.array(F.col("_req.instanceId")),
        F.coalesce(F.transform(F.col("_req.resourcesSet.items"), lambda x: x["resourceId"]), empty),
        F.coalesce(F.transform(F.col("_req.instancesSet.items"), lambda x: x["instanceId"]), empty),
        F.coalesce(F.transform(F.col("_resp.instancesSet.items"), lambda x: x["instanceId"]), empty),
    )
    name = F.col("eventName")
    return staged.select(
        F.col("eventID").alias("event_uid"),
        iso_ts(F.col("eventTime")).alias("time"),
        name.alias("event_name"),
        F.col("eventSource").alias("event_source"),
        F.coalesce(F.col("userIdentity.userName"), F.col("userIdentity.principalId")).alias("actor_name"),
        api_call_origin(F.col("userAgent")).alias("origin"),
        F.coalesce(
            name.startswith("Describe") | name.startswith("Get") | name.startswith("List"), F.lit(False)
        ).alias("read_only"),
        F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.startswith("i-")))).alias("instance_ids"),
    )


def _in_window(time: Column) -> Column:
    return (time >= F.col("window_start")) & (time <= F.col("window_end"))


def find_triggers(auth: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case with a suspect address: the earliest authentication from it in the
    window (on the case host when one is given), ties to the smallest event id."""
    c = cases.filter(F.col("suspect_ip").isNotNull()).select(
        "case_id", "suspect_ip", F.col("hostname").alias("case_host"), "window_start", "window_end"
    )
    j = auth.join(c, auth["source_ip"] == c["suspect_ip"], "inner").filter(
        _in_window(F.col("time")) & (F.col("case_host").isNull() | (F.col("hostname") == F.col("case_host")))
    )
    first = j.groupBy("case_id").agg(
        F.min_by(
            F.struct("time", "user", "hostname", "event_id", "case_host"), F.struct("time", "event_id")
        ).alias("_t")
    )
    return first.select(
        "case_id",
        F.col("_t.time").alias("trigger_time"),
        F.col("_t.user").alias("trigger_user"),
        F.coalesce(F.col("_t.case_host"), F.col("_t.hostname")).alias("trigger_host"),
        F.col("_t.event_id").alias("trigger_event_id"),
    )


def case_scope(cases: DataFrame, triggers: DataFrame) -> DataFrame:
    """Per case: host (the case's, else the trigger's), window and trigger columns."""
    return cases.join(triggers, "case_id", "left").select(
        "case_id", F.coalesce(F.col("hostname"), F.col("trigger_host")).alias("host"),
        "window_start", "window_end", "suspect_ip", "trigger_time", "trigger_user", "trigger_host",
    )


def chain_edges(auth: DataFrame, processes: DataFrame, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Escalation edges for identity chains, restricted to each case's trigger host and window.

    Returns ``(direct, textual)``: direct edges ``(case_id, src, dst)`` from a
    user's ``sudo`` (to root) and ``su`` (to its target) commands, and
    escalation rows ``(case_id, user, raw_lower)`` whose raw text names the source.
    """
    s = scope.filter(F.col("trigger_user").isNotNull()).select(
        "case_id", F.col("trigger_host").alias("_host"), "window_start", "window_end"
    )
    procs = processes.join(s, processes["hostname"] == s["_host"]).filter(_in_window(F.col("time")))
    cmd = F.col("command_line")
    last = F.regexp_replace(F.element_at(F.split(F.trim(cmd), r"\s+"), -1), "^-+", "")
    su_target = F.when(last == "", F.lit("root")).otherwise(last)
    direct = procs.filter(cmd.startswith("sudo ") | cmd.startswith("su ")).select(
        "case_id", F.col("user").alias("src"),
        F.when(cmd.startswith("sudo "), F.lit("root")).otherwise(su_target).alias("dst"),
    ).filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    esc = auth.filter(F.col("action") == "escalation").join(s, auth["hostname"] == s["_host"]).filter(
        _in_window(F.col("time"))
    ).select("case_id", "user", F.lower(F.col("raw_event")).alias("raw_lower")).filter(
        F.col("user").isNotNull()
    )
    return direct.distinct(), esc


def chain_step(frontier: DataFrame, direct: DataFrame, textual: DataFrame) -> DataFrame:
    """Accounts one hop from the frontier ``(case_id, member)``."""
    a = frontier.join(direct, (frontier["case_id"] == direct["case_id"]) & (frontier["member"] == direct["src"])).select(
        frontier["case_id"], F.col("dst").alias("member")
    )
    b = frontier.join(textual, "case_id").filter(
        F.col("raw_lower").contains(F.lower(F.col("member")))
    ).select("case_id", F.col("user").alias("member"))
    return a.unionByName(b).distinct()


def collapse_service_polls(timeline: DataFrame) -> DataFrame:
    """Runs of two or more consecutive read-only service calls become one row.

    Gaps and islands: a running count of run starts numbers the runs within
    each case; single polls and other rows pass with a count of one.
    """
    order = Window.partitionBy("case_id").orderBy(
        "time", "kind", "label", F.asc_nulls_first("detail"), F.asc_nulls_first("actor")
    )
    poll = F.coalesce((F.col("kind") == "api") & (F.col("origin") == "service") & F.col("read_only"), F.lit(False))
    t = timeline.withColumn("_poll", poll)
    t = t.withColumn("_start", ~(F.col("_poll") & F.coalesce(F.lag("_poll").over(order), F.lit(False))))
    t = t.withColumn("_run", F.sum(F.col("_start").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    g = t.groupBy("case_id", "_run").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.first("kind").alias("kind"),
        F.first("label").alias("_label"),
        F.max(F.col("_poll").cast("int")).alias("_is_poll"),
        F.count(F.lit(1)).alias("member_count"),
    )
    return g.select(
        "case_id", "start_time", "end_time", "kind",
        F.when((F.col("_is_poll") == 1) & (F.col("member_count") >= 2), F.lit("service_polls"))
        .otherwise(F.col("_label")).alias("label"),
        "member_count",
    )


# Flags of the ssh client that take a value.
SSH_VALUE_FLAGS = ["-i", "-o", "-p", "-l", "-F", "-J", "-W", "-b", "-c", "-D", "-E", "-L", "-R", "-S", "-e", "-m", "-w"]


def ssh_hops(processes: DataFrame) -> DataFrame:
    """Lateral-movement hops: user and target of every ``ssh`` command.

    Tokens after ``ssh`` are walked in order: value-taking flags skip the
    next token, other flags skip themselves, the first other token is the
    destination ``[user@]host``, split at its last ``@``.
    """
    rows = processes.filter(F.col("command_line").startswith("ssh "))
    tokens = F.expr("slice(split(trim(command_line), '\\\\s+'), 2, length(command_line))")
    init = F.struct(F.lit(False).alias("skip"), F.lit(None).cast("string").alias("dest"))
    flags = F.array(*[F.lit(f) for f in SSH_VALUE_FLAGS])

    def step(acc: Column, tok: Column) -> Column:
        done = acc["dest"].isNotNull()
        skipping = acc["skip"]
        is_value_flag = F.array_contains(flags, tok)
        is_flag = tok.startswith("-")
        return F.struct(
            F.when(done | skipping, F.lit(False)).otherwise(is_value_flag).alias("skip"),
            F.when(done, acc["dest"]).when(skipping | is_flag, F.lit(None)).otherwise(tok).alias("dest"),
        )

    dest = F.aggregate(tokens, init, step)["dest"]
    staged = rows.withColumn("_dest", dest).filter(F.col("_dest").isNotNull() & (F.col("_dest") != ""))
    at = F.col("_dest").contains("@")
    return staged.select(
        "event_id", "time", "hostname", "user",
        F.when(at, F.expr("substring(_dest, 1, length(_dest) - length(substring_index(_dest, '@', -1)) - 1)"))
        .alias("ssh_user"),
        F.substring_index(F.col("_dest"), "@", -1).alias("ssh_target"),
    )


def substrings(c: Column) -> Column:
    """Every non-empty substring of ``c`` (for containment matched as an equi-join)."""
    n = F.length(c)
    return F.when(
        n >= 1,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.transform(F.sequence(F.lit(1), n - i + 1), lambda k: F.substring(c, i, k)),
            )
        ),
    ).otherwise(F.array().cast("array<string>"))


PORT_LABELS = {22: "SSH", 3389: "RDP", 443: "HTTPS", 80: "HTTP"}


def port_label(port: Column) -> Column:
    out = port.cast("string")
    for p, name in reversed(list(PORT_LABELS.items())):
        out = F.when(port == p, F.lit(name)).otherwise(out)
    return out


def login_links(auths: DataFrame) -> DataFrame:
    """Edges ``(case_id, src, dst, edge_type)``: from the address of a login to its user, from an escalating user to root.

    ``auths`` are authentication rows with their ``case_id``; users are told apart by host.
    """
    user_node = lambda name: F.concat(F.lit("user:"), name, F.lit("@"), F.col("hostname"))
    login = (F.col("action") == "login") & (F.coalesce("source_ip", F.lit("")) != "")
    escalation = (F.col("action") == "escalation") & (F.col("user") != "root")
    return auths.filter(F.col("user").isNotNull() & (login | escalation)).select(
        "case_id",
        F.when(login, F.concat(F.lit("ip:"), "source_ip")).otherwise(user_node(F.col("user"))).alias("src"),
        F.when(login, user_node(F.col("user"))).otherwise(user_node(F.lit("root"))).alias("dst"),
        F.col("action").alias("edge_type"),
    ).distinct()
