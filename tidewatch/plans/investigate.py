"""Investigation jobs: every case of the ``cases`` table answered in one job per view.

Flows and host events are cut down to the cases' hosts and windows as they are
read; only these slices are written (``materialize``) for views that read them
several times.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import new_run_dir
from ..functions.ids import sha256_hex
from ..operators import host_events as E
from ..operators import investigate as I
from ..operators import inventory as C
from .common import landed, materialize
from .host import CLUSTERED_NAMES, clustered_host_tables, list_hosts, silver_tables
from .inventory import changes as config_changes
from .inventory import inventory
from .network import union_flows

TIMELINE_COLUMNS = [
    "case_id", "event_id", "time", "hostname", "user", "event_category", "action", "detail",
    "source_ip", "status", "program",
]
SCORED_COLUMNS = TIMELINE_COLUMNS + ["relevance_score", "identity_chain_id"]


#: So many hosts or addresses are looked up by name in stored tables; above, only the time narrows a scan.
LOOKED_UP = 500


class Investigation:
    """Shared inputs of the investigation views for one folder of tables.

    The host tables are derived from the raw logs, or taken from ``stored`` if they were written before.
    """

    def __init__(self, spark: SparkSession, tables: str, stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables = tables
        self._silver = stored
        self._is_stored = stored is not None
        self._cache: dict[str, DataFrame] = {}

    def silver(self, name: str) -> DataFrame:
        if self._silver is None:
            self._silver = silver_tables(self.spark, self.tables)
        return self._silver[name]

    def hosts(self) -> DataFrame:
        return self._memo("hosts", lambda: list_hosts(self.spark, self.tables))

    def cases(self) -> DataFrame:
        return landed(self.spark, self.tables, "cases")

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = materialize(self.spark, build(), key)
        return self._cache[key]

    def triggers(self) -> DataFrame:
        return self._memo("triggers", lambda: I.find_triggers(self._from_suspects(self.silver("authentications")), self.cases()))

    def _from_suspects(self, logins: DataFrame) -> DataFrame:
        """Stored logins narrowed to the suspects' addresses, by which files can be skipped."""
        if not self._is_stored:
            return logins
        suspects = self.cases().where("suspect_ip is not null").select("suspect_ip").distinct().limit(LOOKED_UP + 1).collect()
        return logins.where(F.col("source_ip").isin([r[0] for r in suspects])) if len(suspects) <= LOOKED_UP else logins

    def at_cases(self, rows: DataFrame) -> DataFrame:
        """Stored host rows narrowed to the hosts and times of the cases.

        The condition has only constants, so that Spark hands it to the scan, which then skips files and row
        groups by their statistics and Bloom filters.  The exact match per case is still up to the caller.
        """
        if not self._is_stored:
            return rows
        spans = self._memo("case_spans", lambda: self.scope().where("host is not null").groupBy("host").agg(
            F.min(F.unix_micros("window_start")).alias("first"), F.max(F.unix_micros("window_end")).alias("last")
        ))
        between = lambda first, last: F.col("time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        if spans.count() > LOOKED_UP:
            return rows.where(between(*spans.agg(F.min("first"), F.max("last")).first()))
        wanted = [(F.col("hostname") == r["host"]) & between(r["first"], r["last"]) for r in spans.collect()]
        return rows.where(reduce(or_, wanted, F.lit(False)))

    def scope(self) -> DataFrame:
        return I.case_scope(self.cases(), self.triggers())

    def chains(self, max_rounds: int = 10) -> DataFrame:
        return self._memo("chains", lambda: identity_chain_members(self, max_rounds))

    def timeline(self) -> DataFrame:
        return self._memo("timeline", lambda: activity_rows(self))

    def scored(self) -> DataFrame:
        return self._memo("scored", lambda: score_rows(self))

    def host_ips(self) -> DataFrame:
        return self._memo("host_ips", lambda: resolve_ips(self))

    def inventory(self) -> DataFrame:
        return self._memo("inventory", lambda: inventory(self.spark, self.tables))

    def flows(self) -> DataFrame:
        """The flows of each case host in the case's window."""
        return self._memo("flows", lambda: case_flows(self))


# ------------------------------------------------------------ chains


def identity_chain_members(inv: Investigation, max_rounds: int = 10) -> DataFrame:
    """Closure of escalation edges from each trigger user, one hop per round.

    The frontier holds only accounts added in the last round; each round's
    members are written so the next round starts from a table, not a growing
    plan.  Stops when a round adds nothing or after ``max_rounds`` rounds.
    """
    spark = inv.spark
    direct, textual = I.chain_edges(inv.silver("authentications"), inv.silver("processes"), inv.scope())
    direct = materialize(spark, direct, "chain_direct")
    textual = materialize(spark, textual, "chain_textual")
    members = inv.triggers().filter(F.col("trigger_user").isNotNull()).select(
        "case_id", F.col("trigger_user").alias("member"), F.lit(0).alias("round")
    )
    members = materialize(spark, members, "chain_round")
    frontier = members.select("case_id", "member")
    for r in range(1, max_rounds + 1):
        step = I.chain_step(frontier, direct, textual).join(members, ["case_id", "member"], "left_anti")
        added = materialize(spark, step.withColumn("round", F.lit(r)), "chain_round")
        if added.limit(1).count() == 0:
            break
        members = materialize(spark, members.unionByName(added), "chain_members")
        frontier = added.select("case_id", "member")
    return members


def identity_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Per case, accounts reachable from the trigger user through sudo, su and escalations."""
    return Investigation(spark, tables).chains()


def find_triggers(spark: SparkSession, tables: str) -> DataFrame:
    """Per case with a suspect address, the earliest login from it: time, user and host."""
    return Investigation(spark, tables).triggers()


# ----------------------------------------------------------- timeline


def _host_rows(inv: Investigation) -> list[DataFrame]:
    """The four host tables in the timeline's shape (without case columns)."""
    s = inv.silver
    blank = F.lit(None).cast("string")

    def txt(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))

    auth = s("authentications").select(
        "event_id", "time", "hostname", "user", F.lit("authentication").alias("event_category"), "action",
        F.concat(txt("auth_method"), F.lit(" from "), txt("source_ip")).alias("detail"),
        "source_ip", "status", blank.alias("program"),
    )
    proc = s("processes").select(
        "event_id", "time", "hostname", "user", F.lit("process_execution").alias("event_category"),
        F.lit("execute").alias("action"), F.col("command_line").alias("detail"),
        blank.alias("source_ip"), "status", blank.alias("program"),
    )
    acct = s("account_changes").select(
        "event_id", "time", "hostname", F.col("acting_user").alias("user"),
        F.lit("account_change").alias("event_category"), "action",
        F.concat(txt("acting_user"), F.lit(" -> "), txt("target_user")).alias("detail"),
        blank.alias("source_ip"), blank.alias("status"), blank.alias("program"),
    )
    system = s("system_events").select(
        "event_id", "time", "hostname", "user", F.lit("system_event").alias("event_category"),
        F.lit("system").alias("action"), F.col("message").alias("detail"),
        blank.alias("source_ip"), blank.alias("status"), "program",
    )
    return [auth, proc, acct, system]


def activity_rows(inv: Investigation) -> DataFrame:
    """Host and window slice of the four host tables per case, in one schema."""
    scope = inv.scope().filter(F.col("host").isNotNull()).select("case_id", "host", "window_start", "window_end")
    rows = None
    for part in _host_rows(inv):
        part = inv.at_cases(part)
        j = part.join(scope, part["hostname"] == scope["host"]).filter(
            (F.col("time") >= F.col("window_start")) & (F.col("time") <= F.col("window_end"))
        ).select(*TIMELINE_COLUMNS)
        rows = j if rows is None else rows.unionByName(j)
    return rows


def activity_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Per case, the host's authentications, processes, account changes and system events."""
    return Investigation(spark, tables).timeline()


def case_events(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """The rows of :func:`activity_timeline`, read from stored host tables instead of the raw logs.

    New host events are added to the tables under ``run_dir`` first.  These are clustered by hour and host, so
    that only the files that cover a case's host and time are read.
    """
    run = run_dir or new_run_dir(spark, "case_events")
    stored = clustered_host_tables(spark, tables, run, by_meaning_only=True)
    return Investigation(spark, tables, {table: stored[name] for table, name in CLUSTERED_NAMES.items()}).timeline()


def score_rows(inv: Investigation) -> DataFrame:
    """Relevance score and identity-chain id for every timeline row."""
    t = inv.timeline()
    trig = inv.scope().select("case_id", "suspect_ip", "trigger_user", "trigger_time")
    chains = inv.chains().groupBy("case_id").agg(F.array_sort(F.collect_set("member")).alias("_members"))
    j = t.join(trig, "case_id", "left").join(chains, "case_id", "left")
    members = F.coalesce(F.col("_members"), F.array().cast("array<string>"))
    is_member = F.coalesce(F.array_contains(members, F.col("user")), F.lit(False))
    cat = F.col("event_category")
    by_trigger_user = F.coalesce(F.col("user") == F.col("trigger_user"), F.lit(False))
    score = (
        F.when(F.col("trigger_time").isNull(), 50)
        .when((cat == "authentication") & F.coalesce(F.col("source_ip") == F.col("suspect_ip"), F.lit(False)), 100)
        .when((F.col("action") == "escalation") & is_member, 95)
        .when(cat.isin("process_execution", "account_change") & is_member, 90)
        .when((cat == "authentication") & by_trigger_user, 80)
        .when((cat == "system_event") & by_trigger_user, 70)
        .when((cat == "system_event") & is_member, 50)
        .when(F.lower(F.col("program")).isin(E.ROUTINE_PROGRAMS), 10)
        .when(F.col("user").isNotNull() & ~is_member, 20)
        .otherwise(15)
    )
    chain_id = F.when(is_member, F.sha2(F.array_join(members, ","), 256))
    return j.select(*TIMELINE_COLUMNS, score.cast("int").alias("relevance_score"), chain_id.alias("identity_chain_id"))


def score_relevance(spark: SparkSession, tables: str) -> DataFrame:
    """Each timeline row scored for relevance, chain rows tagged with the chain id."""
    return Investigation(spark, tables).scored()


def timeline_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per case: event totals by category, distinct users and chain members."""
    inv = Investigation(spark, tables)
    cat = F.col("event_category")
    stats = inv.scored().groupBy("case_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(cat == "authentication").alias("authentications"),
        F.count_if(cat == "process_execution").alias("processes"),
        F.count_if(cat == "account_change").alias("account_changes"),
        F.count_if(cat == "system_event").alias("system_events"),
        F.countDistinct("user").alias("distinct_users"),
    )
    members = inv.chains().groupBy("case_id").agg(F.count(F.lit(1)).alias("chain_members"))
    return stats.join(members, "case_id", "left").select(
        "case_id", "events", "authentications", "processes", "account_changes", "system_events",
        "distinct_users", F.coalesce(F.col("chain_members"), F.lit(0)).cast("long").alias("chain_members"),
    )


TIMELINE_TABLE_COLUMNS = [
    "investigation_id", "event_id", "case_id", "time", "hostname", "user", "event_category", "detail",
    "relevance_score", "identity_chain_id", "trigger_ip", "trigger_time", "trigger_user",
]


def timeline_rows(inv: Investigation) -> DataFrame:
    """Scored rows of cases with a trigger, keyed by investigation, one per event."""
    trig = inv.scope().filter(F.col("trigger_time").isNotNull()).select(
        "case_id", F.col("suspect_ip").alias("trigger_ip"), "trigger_host", "trigger_time", "trigger_user"
    )
    rows = inv.scored().join(trig, "case_id").withColumn(
        "investigation_id",
        sha256_hex(
            F.coalesce(F.col("trigger_ip"), F.lit("")), F.coalesce(F.col("trigger_host"), F.lit("")),
            F.date_format("trigger_time", "yyyy-MM-dd HH:mm:ss"), sep="|",
        ),
    )
    w = Window.partitionBy("investigation_id", "event_id").orderBy("case_id", "time", "detail")
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*TIMELINE_TABLE_COLUMNS)


def upsert_timeline(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert on (investigation_id, event_id): matches take the new trigger columns,
    score, chain id and detail; new keys are inserted."""
    keys = ["investigation_id", "event_id"]
    updated = ["trigger_ip", "trigger_time", "trigger_user", "relevance_score", "identity_chain_id", "detail"]
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in TIMELINE_TABLE_COLUMNS])
    r = rows.select(*[F.col(c).alias(f"r_{c}") for c in TIMELINE_TABLE_COLUMNS])
    cond = (s["s_investigation_id"] == r["r_investigation_id"]) & (s["s_event_id"] == r["r_event_id"])
    j = s.join(r, cond, "full_outer")
    has_new = F.col("r_event_id").isNotNull()
    cols = []
    for c in TIMELINE_TABLE_COLUMNS:
        if c in updated or c in keys:
            cols.append(F.when(has_new, F.col(f"r_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            cols.append(F.coalesce(F.col(f"s_{c}"), F.col(f"r_{c}")).alias(c))
    return j.select(*cols)


def materialize_timelines(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Upsert scored case timelines into the investigation timeline table and read it back."""
    from ..context import new_run_dir

    run = run_dir or new_run_dir(spark, "timelines")
    inv = Investigation(spark, tables)
    from ..streaming.versions import read_latest, write_version

    rows = timeline_rows(inv)
    state = read_latest(spark, f"{run}/timeline", rows.schema)
    path = write_version(upsert_timeline(state, rows), f"{run}/timeline")
    return spark.read.schema(rows.schema).parquet(path)


# ----------------------------------------------------------- graphs

GRAPH_COLUMNS = ["case_id", "element", "node_id", "node_type", "label", "weight", "in_chain", "src", "dst", "edge_type"]


def _nodes(df: DataFrame) -> DataFrame:
    return df.select(
        "case_id", F.lit("node").alias("element"), "node_id", "node_type", "label",
        F.col("weight").cast("int").alias("weight"), F.col("in_chain").cast("boolean").alias("in_chain"),
        F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("string").alias("edge_type"),
    )


def _edges(df: DataFrame) -> DataFrame:
    return df.select(
        "case_id", F.lit("edge").alias("element"), F.lit(None).cast("string").alias("node_id"),
        F.lit(None).cast("string").alias("node_type"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("int").alias("weight"), F.lit(None).cast("boolean").alias("in_chain"),
        "src", "dst", "edge_type",
    )


def investigation_graph(spark: SparkSession, tables: str, threshold: int = 30) -> DataFrame:
    """Per case, an incident graph of address, host, user and event nodes, pruned.

    Nodes: the trigger address and host, each user (weight ``min(40, 15 +
    events)``), and each event (weight its relevance score, processes
    ``score // 5`` clamped to 8-20).  Edges: address -> host -> user for the
    trigger login, user -> user for chain escalations, user -> each event.
    Pruning keeps structural and chain nodes and events scoring at least
    ``threshold``, edges whose ends are kept, and one summary node counting
    the rest.  Nodes and edges share one table (``element``).
    """
    inv = Investigation(spark, tables)
    scored = inv.scored()
    trig = inv.scope().filter(F.col("trigger_time").isNotNull())
    chains = inv.chains()
    ip_nodes = trig.select("case_id", F.concat(F.lit("ip:"), "suspect_ip").alias("node_id"),
                           F.lit("ip").alias("node_type"), F.col("suspect_ip").alias("label"),
                           F.lit(30).alias("weight"), F.lit(False).alias("in_chain"))
    host_nodes = trig.select("case_id", F.concat(F.lit("host:"), "trigger_host").alias("node_id"),
                             F.lit("host").alias("node_type"), F.col("trigger_host").alias("label"),
                             F.lit(30).alias("weight"), F.lit(False).alias("in_chain"))
    users = scored.filter(F.col("user").isNotNull()).groupBy("case_id", "user").agg(F.count(F.lit(1)).alias("_n"))
    users = users.join(chains.select("case_id", F.col("member").alias("user"), F.lit(True).alias("_chain")),
                       ["case_id", "user"], "left")
    user_nodes = users.select("case_id", F.concat(F.lit("user:"), "user").alias("node_id"),
                              F.lit("user").alias("node_type"), F.col("user").alias("label"),
                              F.least(F.lit(40), F.lit(15) + F.col("_n")).alias("weight"),
                              F.coalesce(F.col("_chain"), F.lit(False)).alias("in_chain"))
    ev_weight = F.when(
        F.col("event_category") == "process_execution",
        F.greatest(F.lit(8), F.least(F.lit(20), (F.col("relevance_score") / 5).cast("int"))),
    ).otherwise(F.col("relevance_score"))
    ev = scored.withColumn("_keep", (F.col("relevance_score") >= threshold) | F.col("identity_chain_id").isNotNull())
    event_nodes = ev.filter("_keep").select(
        "case_id", F.concat(F.lit("event:"), "event_id").alias("node_id"),
        F.col("event_category").alias("node_type"), F.col("detail").alias("label"),
        ev_weight.alias("weight"), F.col("identity_chain_id").isNotNull().alias("in_chain"),
    ).dropDuplicates(["case_id", "node_id"])
    summary = ev.filter(~F.col("_keep")).groupBy("case_id").agg(F.count(F.lit(1)).alias("_hidden")).select(
        "case_id", F.lit("summary:hidden").alias("node_id"), F.lit("summary").alias("node_type"),
        F.concat(F.col("_hidden").cast("string"), F.lit(" low-relevance events")).alias("label"),
        F.lit(10).alias("weight"), F.lit(False).alias("in_chain"),
    )
    nodes = ip_nodes.unionByName(host_nodes).unionByName(user_nodes).unionByName(event_nodes).unionByName(summary)
    e_login = trig.select("case_id", F.concat(F.lit("ip:"), "suspect_ip").alias("src"),
                          F.concat(F.lit("host:"), "trigger_host").alias("dst"), F.lit("login").alias("edge_type"))
    e_host_user = trig.filter(F.col("trigger_user").isNotNull()).select(
        "case_id", F.concat(F.lit("host:"), "trigger_host").alias("src"),
        F.concat(F.lit("user:"), "trigger_user").alias("dst"), F.lit("session").alias("edge_type"))
    direct, textual = I.chain_edges(inv.silver("authentications"), inv.silver("processes"), inv.scope())
    m = chains.select("case_id", F.col("member").alias("src"))
    named = textual.join(m, "case_id").filter(F.col("raw_lower").contains(F.lower(F.col("src")))).select(
        "case_id", "src", F.col("user").alias("dst")
    )
    e_chain = direct.unionByName(named).join(m, ["case_id", "src"]).join(
        chains.select("case_id", F.col("member").alias("dst")), ["case_id", "dst"]
    ).filter(F.col("src") != F.col("dst")).select(
        "case_id", F.concat(F.lit("user:"), "src").alias("src"), F.concat(F.lit("user:"), "dst").alias("dst"),
        F.lit("escalation").alias("edge_type"),
    ).distinct()
    e_events = ev.filter("_keep").filter(F.col("user").isNotNull()).select(
        "case_id", F.concat(F.lit("user:"), "user").alias("src"), F.concat(F.lit("event:"), "event_id").alias("dst"),
        F.lit("performed").alias("edge_type"),
    ).distinct()
    edges = e_login.unionByName(e_host_user).unionByName(e_chain).unionByName(e_events)
    kept = nodes.select("case_id", "node_id")
    edges = edges.join(kept.withColumnRenamed("node_id", "src"), ["case_id", "src"], "left_semi").join(
        kept.withColumnRenamed("node_id", "dst"), ["case_id", "dst"], "left_semi"
    )
    return _nodes(nodes).unionByName(_edges(edges)).select(*GRAPH_COLUMNS)


# ------------------------------------------------------------ host views


def resolve_ips(inv: Investigation) -> DataFrame:
    """Addresses per hostname: inventory instances whose Name tag and the host contain
    one another, or whose private DNS name contains the host (ignoring case); else for
    Azure and GCP hosts one internal flow source address.

    Containment is matched as an equi-join on substrings, so no host is
    compared with every instance.
    """
    spark = inv.spark
    hosts = inv.hosts()
    raw = landed(spark, inv.tables, "host_logs").filter(F.col("cloud").isNotNull())
    counts = raw.groupBy(F.col("host").alias("hostname"), "cloud").agg(F.count(F.lit(1)).alias("_n"))
    cloud = counts.groupBy("hostname").agg(F.max_by("cloud", F.struct("_n", F.col("cloud"))).alias("cloud"))
    hosts = hosts.join(cloud, "hostname", "left").withColumn("_h", F.lower("hostname"))
    inv_rows = inv.inventory().select(
        F.lower("name_tag").alias("_name"), F.lower("private_dns_name").alias("_dns"), "private_ip", "public_ip"
    )
    host_subs = hosts.select("hostname", "_h", F.explode(I.substrings(F.col("_h"))).alias("_sub")).distinct()
    name_subs = inv_rows.filter(F.col("_name") != "").select(
        "*", F.explode(I.substrings(F.col("_name"))).alias("_sub")
    ).distinct()
    dns_subs = inv_rows.filter(F.col("_dns").isNotNull()).select(
        "*", F.explode(I.substrings(F.col("_dns"))).alias("_sub")
    ).distinct()
    host_has_name = host_subs.join(inv_rows.filter(F.col("_name") != ""), host_subs["_sub"] == inv_rows["_name"])
    name_has_host = hosts.join(name_subs, hosts["_h"] == name_subs["_sub"])
    dns_has_host = hosts.join(dns_subs, hosts["_h"] == dns_subs["_sub"])
    matched = None
    for m in (host_has_name, name_has_host, dns_has_host):
        part = m.select("hostname", F.explode(F.array("private_ip", "public_ip")).alias("ip"))
        matched = part if matched is None else matched.unionByName(part)
    matched = matched.filter(F.col("ip").isNotNull() & (F.col("ip") != "")).distinct()
    by_inventory = matched.withColumn("method", F.lit("inventory"))
    pool = union_flows(spark, inv.tables).filter(
        F.col("cloud").isin("azure", "gcp") & F.col("src_ip").startswith("10.") & ~F.col("src_ip").endswith(".1")
    ).groupBy("cloud").agg(F.min("src_ip").alias("_low"), F.max("src_ip").alias("_high"))
    unmatched = hosts.join(matched.select("hostname").distinct(), "hostname", "left_anti").filter(
        F.col("cloud").isin("azure", "gcp")
    )
    by_flows = unmatched.join(pool, "cloud").select(
        "hostname",
        F.when(F.col("_h").contains("win"), F.col("_high")).otherwise(F.col("_low")).alias("ip"),
        F.lit("flows").alias("method"),
    )
    return by_inventory.unionByName(by_flows)


def resolve_host_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Each hostname's addresses, from inventory names or, for Azure and GCP hosts, flows."""
    return Investigation(spark, tables).host_ips()


def case_flows(inv: Investigation) -> DataFrame:
    """Flows touching each case host's addresses in the window, each flow once per case.

    The addresses are written first, so that Spark knows their size and broadcasts them if it can.  They meet the
    flows by address and day: if both are shuffled, a busy address is dealt over many tasks.
    """
    flows = union_flows(inv.spark, inv.tables).select(
        "cloud", "time", "src_ip", "dst_ip", "dst_port", "action", "bytes", "packets",
        F.monotonically_increasing_id().alias("_flow"), F.to_date("time").alias("_day"),
    )
    ends = flows.select("*", F.explode(F.array("src_ip", "dst_ip")).alias("ip"))
    j = ends.join(materialize(inv.spark, case_addresses(inv), "case_addresses"), ["ip", "_day"]).filter(
        (F.col("time") >= F.col("window_start")) & (F.col("time") <= F.col("window_end"))
    )
    return j.dropDuplicates(["case_id", "_flow"]).drop("ip", "_flow", "_day", "window_start", "window_end")


def case_addresses(inv: Investigation) -> DataFrame:
    """Each case host's addresses with the case's window, once for each day of it."""
    cases = inv.cases().filter(F.col("hostname").isNotNull())
    days = F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))).alias("_day")
    return cases.join(inv.host_ips(), "hostname").select("case_id", "ip", "window_start", "window_end", days).distinct()


def allowed_connections(spark: SparkSession, tables: str, limit: int = 200) -> DataFrame:
    """Per case host: allowed remote-access and web connections per source, destination and port."""
    return _allowed(Investigation(spark, tables), limit)


def connection_groups(inv: Investigation) -> DataFrame:
    """All allowed connections of each case host, one row per cloud, source, destination and port."""
    allowed = inv.flows().filter((F.col("action") == "Allowed") & F.col("dst_port").isin(22, 3389, 443, 80))
    return allowed.groupBy("case_id", "cloud", "src_ip", "dst_ip", "dst_port").agg(
        F.min("time").alias("first_time"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"),
        F.count(F.lit(1)).alias("flow_count"),
    )


def with_remote_side(connections: DataFrame, host_addresses: DataFrame) -> DataFrame:
    """``connections`` with ``inbound`` (they end at one of the case's ``host_addresses``) and ``remote_ip``."""
    ends = host_addresses.select("case_id", F.col("ip").alias("dst_ip"), F.lit(True).alias("_in")).distinct()
    inbound = F.coalesce(F.col("_in"), F.lit(False))
    return connections.join(ends, ["case_id", "dst_ip"], "left").withColumns(
        {"inbound": inbound, "remote_ip": F.when(inbound, F.col("src_ip")).otherwise(F.col("dst_ip"))}
    ).drop("_in")


def _host_addresses(inv: Investigation) -> DataFrame:
    return inv.cases().filter(F.col("hostname").isNotNull()).join(inv.host_ips(), "hostname").select("case_id", "ip")


def _allowed(inv: Investigation, limit: int = 200) -> DataFrame:
    g = connection_groups(inv)
    w = Window.partitionBy("case_id", "cloud").orderBy("first_time", "src_ip", "dst_ip", "dst_port")
    return g.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def denied_connections(spark: SparkSession, tables: str) -> DataFrame:
    """Per case host: flows not allowed, summarized by cloud and destination port."""
    return _denied(Investigation(spark, tables))


def _denied(inv: Investigation) -> DataFrame:
    denied = inv.flows().filter(~F.coalesce(F.col("action") == "Allowed", F.lit(False)))
    return denied.groupBy("case_id", "cloud", "dst_port").agg(
        F.min("time").alias("first_time"), F.count(F.lit(1)).alias("flow_count"),
        F.countDistinct("src_ip").alias("distinct_sources"), F.countDistinct("dst_ip").alias("distinct_destinations"),
        F.sum("bytes").alias("bytes"),
    )


def case_hosts(inv: Investigation) -> DataFrame:
    """(case, hostname, window): the case host by equality, or as a LIKE pattern when it has % or _.

    Patterns are matched against the distinct hostnames only, then events
    join on the hostname.
    """
    cases = inv.cases().filter(F.col("hostname").isNotNull()).select(
        "case_id", F.col("hostname").alias("_pattern"), "window_start", "window_end"
    )
    names = inv.hosts()
    is_pattern = F.col("_pattern").contains("%") | F.col("_pattern").contains("_")
    exact = cases.filter(~is_pattern).withColumn("hostname", F.col("_pattern"))
    patterned = cases.filter(is_pattern).join(names, F.expr("hostname like _pattern"))
    return exact.unionByName(patterned.select(*exact.columns)).drop("_pattern")


def host_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Per case host: host events plus allowed and denied connections, ordered by time."""
    inv = Investigation(spark, tables)
    ch = case_hosts(inv)
    rows = None
    for part in _host_rows(inv):
        if part.columns and "detail" in part.columns:
            drop_stamp = ~F.coalesce(
                (F.col("event_category") == "process_execution") & F.col("detail").rlike(r"^#\d+$"), F.lit(False)
            )
            part = part.filter(drop_stamp)
        j = part.join(ch, "hostname").filter(
            (F.col("time") >= F.col("window_start")) & (F.col("time") <= F.col("window_end"))
        ).select(
            "case_id", "time", "event_category", "user", F.lit(None).cast("string").alias("direction"),
            F.lit(None).cast("string").alias("remote_ip"), F.lit(None).cast("string").alias("port_label"),
        )
        rows = j if rows is None else rows.unionByName(j)
    allowed = with_remote_side(_allowed(inv), _host_addresses(inv))
    net = allowed.select(
        "case_id", F.col("first_time").alias("time"), F.lit("network").alias("event_category"),
        F.lit(None).cast("string").alias("user"),
        F.when(F.col("inbound"), "inbound").otherwise("outbound").alias("direction"),
        "remote_ip",
        I.port_label(F.col("dst_port")).alias("port_label"),
    )
    denied = _denied(inv).select(
        "case_id", F.col("first_time").alias("time"), F.lit("network_denied").alias("event_category"),
        F.lit(None).cast("string").alias("user"), F.lit(None).cast("string").alias("direction"),
        F.lit(None).cast("string").alias("remote_ip"), I.port_label(F.col("dst_port")).alias("port_label"),
    )
    return rows.unionByName(net).unionByName(denied).orderBy("case_id", "time")


def host_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Per case host: host, user, SSH target, remote IP, port and denied-summary nodes with typed edges.

    Users are those with commands, logins from an address or escalations; the weight counts their commands.
    """
    inv = Investigation(spark, tables)
    ch = case_hosts(inv)
    in_case = lambda df: df.join(ch, "hostname").filter(
        (F.col("time") >= F.col("window_start")) & (F.col("time") <= F.col("window_end"))
    )
    procs = in_case(inv.silver("processes"))
    logins = materialize(spark, I.login_links(in_case(inv.silver("authentications"))), "login_links")
    named = logins.select("case_id", F.explode(F.array("src", "dst")).alias("_id")).filter(F.col("_id").startswith("user:"))
    known = named.select("case_id", F.regexp_extract("_id", "@([^@]*)$", 1).alias("hostname"), F.regexp_extract("_id", "^user:(.*)@", 1).alias("user"))
    host_nodes = ch.select("case_id", F.concat(F.lit("host:"), "hostname").alias("node_id"),
                           F.lit("host").alias("node_type"), F.col("hostname").alias("label"),
                           F.lit(30).alias("weight"), F.lit(False).alias("in_chain")).distinct()
    commands = procs.filter(F.col("user").isNotNull()).select("case_id", "hostname", "user", F.lit(1).alias("_n"))
    users = commands.unionByName(known.withColumn("_n", F.lit(0))).groupBy("case_id", "hostname", "user").agg(F.sum("_n").alias("_n"))
    user_nodes = users.select("case_id", F.concat(F.lit("user:"), "user", F.lit("@"), "hostname").alias("node_id"),
                              F.lit("user").alias("node_type"), F.col("user").alias("label"),
                              F.least(F.lit(40), F.lit(15) + F.col("_n")).alias("weight"), F.lit(False).alias("in_chain"))
    hops = I.ssh_hops(procs.select("case_id", *E.PROCESS_COLUMNS)).join(
        procs.select("event_id", "case_id").distinct(), "event_id"
    )
    target_nodes = hops.select("case_id", F.concat(F.lit("ssh:"), "ssh_target").alias("node_id"),
                               F.lit("ssh_target").alias("node_type"), F.col("ssh_target").alias("label"),
                               F.lit(20).alias("weight"), F.lit(False).alias("in_chain")).distinct()
    allowed = with_remote_side(connection_groups(inv), _host_addresses(inv))
    sources = logins.filter("edge_type = 'login'").select("case_id", F.expr("substring(src, 4)").alias("remote_ip"))
    remote = allowed.select("case_id", "remote_ip").unionByName(sources).select("case_id", F.concat(F.lit("ip:"), "remote_ip").alias("node_id"),
                            F.lit("remote_ip").alias("node_type"), F.col("remote_ip").alias("label"),
                            F.lit(15).alias("weight"), F.lit(False).alias("in_chain")).distinct()
    ports = allowed.select("case_id", F.concat(F.lit("port:"), F.col("dst_port").cast("string")).alias("node_id"),
                           F.lit("port").alias("node_type"), I.port_label(F.col("dst_port")).alias("label"),
                           F.lit(12).alias("weight"), F.lit(False).alias("in_chain")).distinct()
    denied = _denied(inv).groupBy("case_id").agg(F.sum("flow_count").alias("_n")).select(
        "case_id", F.lit("denied:summary").alias("node_id"), F.lit("denied_summary").alias("node_type"),
        F.concat(F.col("_n").cast("string"), F.lit(" denied flows")).alias("label"),
        F.lit(10).alias("weight"), F.lit(False).alias("in_chain"),
    )
    nodes = host_nodes.unionByName(user_nodes).unionByName(target_nodes).unionByName(remote).unionByName(
        ports).unionByName(denied)
    e_user = users.select("case_id", F.concat(F.lit("host:"), "hostname").alias("src"),
                          F.concat(F.lit("user:"), "user", F.lit("@"), "hostname").alias("dst"),
                          F.lit("has_user").alias("edge_type"))
    e_ssh = hops.filter(F.col("user").isNotNull()).select(
        "case_id", F.concat(F.lit("user:"), "user", F.lit("@"), "hostname").alias("src"),
        F.concat(F.lit("ssh:"), "ssh_target").alias("dst"), F.lit("ssh").alias("edge_type")).distinct()
    # inbound connections lead from the address over the port to the host, outbound ones the other way
    hosts = ch.select("case_id", F.concat(F.lit("host:"), "hostname").alias("host")).distinct()
    ends = allowed.select("case_id", "inbound", F.concat(F.lit("ip:"), "remote_ip").alias("address"),
                          F.concat(F.lit("port:"), F.col("dst_port").cast("string")).alias("port")).distinct()
    towards = lambda a, b: [F.when(F.col("inbound"), F.col(x)).otherwise(F.col(y)).alias(n) for x, y, n in ((a, b, "src"), (b, a, "dst"))]
    e_ip_port = ends.select("case_id", *towards("address", "port"), F.lit("connects").alias("edge_type")).distinct()
    e_port_host = ends.join(hosts, "case_id").select(
        "case_id", *towards("port", "host"), F.when(F.col("inbound"), "inbound").otherwise("outbound").alias("edge_type")
    ).distinct()
    e_denied = denied.join(ch.select("case_id", "hostname").distinct(), "case_id").select(
        "case_id", F.col("node_id").alias("src"), F.concat(F.lit("host:"), "hostname").alias("dst"),
        F.lit("denied").alias("edge_type"))
    edges = e_user.unionByName(e_ssh).unionByName(e_ip_port).unionByName(e_port_host).unionByName(e_denied).unionByName(logins)
    return _nodes(nodes).unionByName(_edges(edges)).select(*GRAPH_COLUMNS)


def ssh_hops(spark: SparkSession, tables: str) -> DataFrame:
    """The user and target of every ssh command in the process table."""
    return I.ssh_hops(Investigation(spark, tables).silver("processes"))


def session_rows(inv: Investigation) -> DataFrame:
    spark = inv.spark
    cases = inv.cases().filter(F.col("hostname").isNotNull()).select(
        "case_id", F.col("hostname").alias("case_host"), "window_start", "window_end"
    )
    hops = I.ssh_hops(inv.silver("processes"))
    hops = hops.join(cases, hops["hostname"] == cases["case_host"]).filter(
        (F.col("time") >= F.col("window_start")) & (F.col("time") <= F.col("window_end"))
    )
    first = hops.groupBy("case_id", "ssh_target", "window_end").agg(F.min("time").alias("hop_time"))
    labels = C.ip_host_labels(inv.inventory()).select(F.col("ip").alias("ssh_target"), F.col("label").alias("target_host"))
    first = first.join(labels, "ssh_target", "left")
    addrs = cases.join(inv.host_ips(), cases["case_host"] == F.col("hostname")).select("case_id", "ip")
    auth = inv.silver("authentications")
    logins = auth.filter(F.col("action") == "login").select(
        F.col("hostname").alias("login_host"), F.col("source_ip").alias("ip"), F.col("time").alias("login_time"),
        F.col("user").alias("login_user"), F.col("event_id").alias("login_event"),
    )
    cand = first.join(addrs, "case_id").join(logins, "ip").filter(
        (F.col("login_time") <= F.col("hop_time"))
        & (F.col("target_host").isNull() | (F.col("login_host") == F.col("target_host")))
    )
    chosen = cand.groupBy("case_id", "ssh_target", "target_host", "window_end").agg(
        F.max_by(F.struct("login_time", "login_user", "login_host", "login_event"),
                 F.struct("login_time", "login_event")).alias("_l")
    ).select("case_id", "ssh_target", "target_host", "window_end", "_l.*")
    chosen = materialize(spark, chosen, "ssh_logins")
    logouts = auth.filter(F.col("action") == "logout").select(
        F.col("hostname").alias("login_host"), F.col("source_ip").alias("ip"), F.col("time").alias("logout_time")
    )
    ends = chosen.join(addrs, "case_id").join(logouts, ["login_host", "ip"]).filter(
        F.col("logout_time") > F.col("login_time")
    ).groupBy("case_id", "ssh_target").agg(F.min("logout_time").alias("_end"))
    sessions = chosen.join(ends, ["case_id", "ssh_target"], "left").withColumn(
        "session_end", F.coalesce(F.col("_end"), F.col("window_end"))
    )
    procs = inv.silver("processes").select(
        F.col("hostname").alias("login_host"), "time", F.col("user").alias("_puser"), "command_line"
    )
    j = sessions.join(procs, "login_host").filter(
        (F.col("time") >= F.col("login_time")) & (F.col("time") <= F.col("session_end"))
        & (F.col("_puser").isNull() | (F.col("_puser") == F.col("login_user")))
    )
    return j.select(
        "case_id", "ssh_target", F.coalesce(F.col("target_host"), F.col("login_host")).alias("target_host"),
        "login_time", "session_end", "login_user", "time", "command_line",
        F.coalesce(F.col("command_line").startswith("ssh "), F.lit(False)).alias("is_nested"),
    )


def ssh_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Per case: for each SSH target, the login found for the hop and the commands of that session."""
    return session_rows(Investigation(spark, tables))


def command_index(spark: SparkSession, tables: str) -> DataFrame:
    """Time-ordered commands per user-and-host and per SSH target for each case."""
    inv = Investigation(spark, tables)
    t = inv.timeline().filter(F.col("event_category") == "process_execution").select(
        "case_id", F.concat(F.lit("user:"), F.coalesce("user", F.lit("")), F.lit("@"), "hostname").alias("index_key"),
        "time", F.col("detail").alias("command_line"),
    )
    s = session_rows(inv).select(
        "case_id", F.concat(F.lit("ssh_target:"), "ssh_target").alias("index_key"), "time", "command_line"
    )
    rows = t.unionByName(s)
    w = Window.partitionBy("case_id", "index_key").orderBy("time", F.asc_nulls_first("command_line"))
    cmd = F.col("command_line")
    return rows.select(
        "case_id", "index_key", F.row_number().over(w).cast("int").alias("position"), "time", "command_line",
        F.coalesce(cmd.startswith("ssh ") | cmd.rlike(r"\bssh\s+-"), F.lit(False)).alias("is_ssh"),
    )


# -------------------------------------------------------- instance views

INSTANCE_TIMELINE_COLUMNS = ["case_id", "time", "kind", "label", "actor", "origin", "read_only", "detail"]


def _instance_timeline(spark: SparkSession, tables: str) -> DataFrame:
    cases = landed(spark, tables, "cases").filter(F.col("instance_id").isNotNull()).select(
        "case_id", "instance_id", "window_start", "window_end"
    )
    calls = I.attribute_api_calls(landed(spark, tables, "trail_records")).filter(
        F.col("event_source") == "ec2.amazonaws.com"
    )
    named = calls.select("*", F.explode("instance_ids").alias("instance_id")).join(cases, "instance_id")
    days = cases.select(
        "*", F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))).alias("_day")
    )
    unnamed = calls.filter(F.size("instance_ids") == 0).withColumn("_day", F.to_date("time")).join(days, "_day")
    api = named.unionByName(unnamed.drop("_day")).filter(
        (F.col("time") >= F.col("window_start")) & (F.col("time") <= F.col("window_end"))
    ).select(
        "case_id", "time", F.lit("api").alias("kind"), F.col("event_name").alias("label"),
        F.col("actor_name").alias("actor"), "origin", "read_only", F.lit(None).cast("string").alias("detail"),
    )
    changes = config_changes(spark, tables).filter(F.col("resource_type") == C.INSTANCE)
    cfg = changes.join(cases, changes["resource_id"] == cases["instance_id"]).filter(
        (F.col("capture_time") >= F.col("window_start")) & (F.col("capture_time") <= F.col("window_end"))
    ).select(
        "case_id", F.col("capture_time").alias("time"), F.lit("config").alias("kind"),
        F.col("change_type").alias("label"), F.lit(None).cast("string").alias("actor"),
        F.lit(None).cast("string").alias("origin"), F.lit(False).alias("read_only"),
        F.substring("configuration", 1, 500).alias("detail"),
    )
    return api.unionByName(cfg)


def instance_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Per instance case: EC2 API calls naming the instance (or none) and its config changes."""
    return _instance_timeline(spark, tables).select(*INSTANCE_TIMELINE_COLUMNS)


def collapse_service_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Instance timelines with runs of read-only service polls collapsed."""
    return I.collapse_service_polls(_instance_timeline(spark, tables))


def filter_timeline(
    spark: SparkSession, tables: str, hide_service: bool = True, hide_read_only: bool = True,
    categories: list[str] | None = None, users: list[str] | None = None, newest_first: bool = True,
) -> DataFrame:
    """The investigator's default view of instance timelines, ranked per case."""
    t = _instance_timeline(spark, tables)
    if hide_service:
        t = t.filter(~F.coalesce(F.col("origin") == "service", F.lit(False)))
    if hide_read_only:
        t = t.filter(~F.coalesce(F.col("read_only"), F.lit(False)))
    if categories is not None:
        t = t.filter(F.col("kind").isin(categories))
    if users is not None:
        t = t.filter(F.col("actor").isin(users))
    order = F.desc("time") if newest_first else F.asc("time")
    w = Window.partitionBy("case_id").orderBy(order, "kind", "label", F.asc_nulls_first("actor"))
    return t.select(
        "case_id", F.row_number().over(w).cast("int").alias("position"), "time", "kind", "label", "actor", "origin"
    )
