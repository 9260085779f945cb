from datetime import datetime

from pyspark.sql import functions as F

from tidewatch.operators import alerts as A
from tidewatch.plans import network
from tidewatch.plans.network import alerts_among, written_hits

NOW = datetime(2025, 7, 1)
FLOW_SCHEMA = (
    "cloud string, time timestamp, ingested_at timestamp, account_uid string, region string, "
    "instance_uid string, vpc_uid string, src_ip string, dst_ip string, dst_port int, action string, "
    "direction string, bytes bigint, packets bigint"
)
IOC_SCHEMA = (
    "ioc_id string, ioc_value string, feed_name string, is_network_range boolean, network_address string, "
    "prefix_length int, ip_version int, threat_category string, confidence_score int, dest_port int, "
    "malware_family string, first_seen_at timestamp, last_seen_at timestamp, ttl_days int, expires_at timestamp"
)
T = datetime(2025, 6, 20)
LATER = datetime(2025, 7, 20)


def flow(src, dst, port, instance="i-1", action="Allowed", t=T, b=100):
    return ("aws", t, t, "111", "us-east-1", instance, "vpc-1", src, dst, port, action, "egress", b, 1)


def ioc(iid, value, net, prefix, port=None, ver=4, conf=2, feed="emerging_threats", expires=LATER, malware=None):
    rng = prefix < (32 if ver == 4 else 128)
    return (iid, value, feed, rng, net, prefix, ver, "c", conf, port, malware, T, T, 7, expires)


def test_exact_port_rule(spark):
    flows = spark.createDataFrame([flow("10.0.0.1", "203.0.113.7", 443), flow("10.0.0.1", "203.0.113.7", 80)], FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.113.7", "203.0.113.7", 32, port=443)], IOC_SCHEMA)
    hits = A.match_exact_iocs(flows, iocs, NOW).collect()
    assert len(hits) == 1 and hits[0].dst_port == 443 and hits[0].matched_direction == "dst"


def test_nested_ranges_all_match_and_ipv6(spark):
    flows = spark.createDataFrame(
        [flow("10.0.0.1", "203.0.113.7", 22), flow("2001:DB8::5", "10.0.0.2", 22), flow("bad", None, 22)], FLOW_SCHEMA
    )
    iocs = spark.createDataFrame(
        [ioc("a", "203.0.0.0/16", "203.0.0.0", 16), ioc("b", "203.0.113.0/24", "203.0.113.0", 24),
         ioc("c", "2001:db8::/32", "2001:db8::", 32, ver=6), ioc("d", "198.51.100.0/24", "198.51.100.0", 24)],
        IOC_SCHEMA,
    )
    hits = {(r.ioc_id, r.matched_direction) for r in A.match_cidr_iocs(flows, iocs, NOW).collect()}
    assert hits == {("a", "dst"), ("b", "dst"), ("c", "src")}


def test_inactive_indicator_never_matches(spark):
    flows = spark.createDataFrame([flow("10.0.0.1", "203.0.113.7", 443)], FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.113.7", "203.0.113.7", 32, expires=NOW)], IOC_SCHEMA)
    assert A.match_exact_iocs(flows, iocs, NOW).count() == 0


def test_busiest_groups_with_ties(spark):
    rows = [flow("10.0.0.1", "203.0.113.7", 443)] * 3 + [flow("10.0.0.2", "203.0.113.7", 443)] * 3
    rows += [flow("10.0.0.3", "203.0.113.7", 443)]
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.113.7", "203.0.113.7", 32, conf=3, malware="Dridex")], IOC_SCHEMA)
    alerts = A.network_alerts(flows, iocs, NOW).collect()
    assert len(alerts) == 2 and {a.flow_count for a in alerts} == {3}
    assert alerts[0].severity == "Critical"
    assert alerts[0].title == "Threat Intel Network Hit: 203.0.113.7 (Dridex) [emerging_threats]"
    assert len({a.alert_id for a in alerts}) == 1


def test_alert_subject_without_instance(spark):
    flows = spark.createDataFrame([flow("10.0.0.1", "203.0.113.7", 443, instance=None)], FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.113.7", "203.0.113.7", 32)], IOC_SCHEMA)
    keyed = A.alert_key(A.match_iocs(flows, iocs, NOW)).collect()
    import hashlib

    want = hashlib.sha256(b"111:10.0.0.1|203.0.113.7|emerging_threats|ti_network").hexdigest()
    assert keyed[0].alert_id == want


def test_message_subject_is_cut(spark):
    alerts = spark.createDataFrame(
        [("x", "ti_network", None, "T" * 200, None)], "alert_id string, alert_type string, severity string, title string, extra string"
    )
    m = A.alert_messages(alerts).collect()[0]
    assert m.subject == ("Unknown: " + "T" * 90)[:100]
    assert m.attr_severity == "Unknown" and '"extra"' not in m.body


def test_dispositions_idempotent(spark):
    alerts = spark.createDataFrame([("a", "Active"), ("b", "Active")], "alert_id string, status string")
    decisions = spark.createDataFrame([("a", "Resolved")], "alert_id string, decision string")
    once = A.apply_dispositions(alerts, decisions)
    twice = A.apply_dispositions(once, decisions)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.alert_id: r.status for r in once.collect()} == {"a": "Resolved", "b": "Active"}


def test_alert_path_has_no_python_or_cartesian(spark):
    flows = spark.createDataFrame([flow("10.0.0.1", "203.0.113.7", 443)], FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.0.0/16", "203.0.0.0", 16)], IOC_SCHEMA)
    plan = A.network_alerts(flows, iocs, NOW)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_flows_are_not_shuffled_for_few_matching_addresses(spark):
    flows = spark.createDataFrame([flow("10.0.0.1", "203.0.113.7", 443), flow("10.0.0.1", "192.0.2.1", 443)], FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.0.0/16", "203.0.0.0", 16)], IOC_SCHEMA)
    hits = written_hits(spark, flows, iocs, NOW)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert [(h.dst_ip, h.ioc_id) for h in hits.collect()] == [("203.0.113.7", "a")]


def test_alerts_of_flows_in_many_ranges_are_not_shuffled(spark):
    rows = [flow("10.0.0.1", "203.0.113.7", 443)] * 2 + [flow("10.0.0.1", "203.0.113.8", 443), flow(None, "203.0.113.7", 80)]
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc(str(n), f"203.0.0.0/{n}", "203.0.0.0", n) for n in range(8, 17)], IOC_SCHEMA)
    alerts = alerts_among(spark, flows, iocs, NOW)
    assert "hashpartitioning" not in alerts._jdf.queryExecution().executedPlan().toString()
    assert sorted((a.observable_id, a.dst_ip, a.flow_count) for a in alerts.collect()) == sorted(
        (str(n), "203.0.113.7", 2) for n in range(8, 17)
    )


def test_totals_count_a_flow_once_when_both_sides_match(spark):
    rows = [flow("203.0.113.7", "203.0.113.8", 443)] * 2 + [flow("203.0.113.7", "203.0.113.8", 443, instance=None)]
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    iocs = spark.createDataFrame([ioc("a", "203.0.0.0/16", "203.0.0.0", 16), ioc("b", "203.0.113.8", "203.0.113.8", 32, port=80)], IOC_SCHEMA)
    matching = A.matching_addresses(flows, iocs, NOW)
    totals = A.alert_totals(A.contacts_at(flows, matching), matching)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(alert_id" not in plan and "_flow#" not in plan
    assert sorted((t.ioc_id, t.flow_count, t.total_bytes) for t in totals.collect()) == [("a", 1, 100), ("a", 1, 100), ("a", 2, 200)]


def test_alerts_expire_with_their_indicator(spark):
    alerts = spark.createDataFrame(
        [("x", "ti_network", "Active", "gone"), ("x", "ti_network", "Active", "gone"), ("y", "ti_network", "Active", "a"),
         ("z", "ti_network", "Resolved", "gone"), ("w", "other", "Active", "gone")],
        "alert_id string, alert_type string, status string, observable_id string",
    )
    iocs = spark.createDataFrame([ioc("a", "203.0.0.0/16", "203.0.0.0", 16)], IOC_SCHEMA)
    got = {(r.alert_id, r.status, r.would_expire) for r in A.expire_alerts(alerts, iocs).collect()}
    assert got == {("x", "Expired", 1), ("y", "Active", 1), ("z", "Resolved", 1), ("w", "Active", 1)}


def test_triage_counts_distinct_neighbours_without_shuffling_alerts(spark, scratch):
    schema = (
        "alert_id string, instance_uid string, observable_id string, severity string, action string, flow_direction string, "
        "flow_count long, total_bytes long, matched_direction string, title string, match_type string, confidence_score int"
    )
    rest = ("High", "Denied", "ingress", 2, 10, "src", "t", "exact", 2)
    pairs = [("a", "i-1", "x"), ("b", "i-1", "y"), ("c", "i-2", "z"), ("c", "i-2", "z"), ("d", "i-3", "w"), ("e", "i-4", "w"), ("f", None, "v"), ("g", None, "u")]
    alerts = spark.createDataFrame([(*pair, *rest) for pair in pairs], schema)
    for key, other in (("instance_uid", "observable_id"), ("observable_id", "instance_uid")):
        A.shared_between(alerts, key, other).write.parquet(f"{scratch}/{key}")
    triaged = A.triage_alerts(alerts, spark.read.parquet(f"{scratch}/instance_uid"), spark.read.parquet(f"{scratch}/observable_id"))
    assert "hashpartitioning" not in triaged._jdf.queryExecution().executedPlan().toString()
    assert sorted({(a.alert_id, a.escalate) for a in triaged.collect()}) == [
        ("a", True), ("b", True), ("c", False), ("d", True), ("e", True), ("f", False), ("g", False)
    ]


def test_pivots_join_instances_without_shuffling_alerts_by_them(spark, monkeypatch):
    iocs = [("aa", "203.0.113.7", "ipsum"), ("bb", "203.0.113.7", "feodo_tracker"), ("cc", "203.0.113.8", "ipsum")]
    table = spark.createDataFrame([ioc(i, value, value, 32, feed=feed) for i, value, feed in iocs], IOC_SCHEMA)
    rows = [("01", "i-1", "aa", "203.0.113.7"), ("01", "i-1", "aa", "203.0.113.7"), ("02", "i-1", "cc", "203.0.113.8"),
            ("03", "i-2", "aa", "203.0.113.7"), ("0f", None, "aa", "203.0.113.7"), ("05", "i-3", "dd", "203.0.113.9")]
    alerts = spark.createDataFrame(rows, "alert_id string, instance_uid string, observable_id string, observable_value string")
    monkeypatch.setattr(network, "network_alerts", lambda *_: alerts)
    monkeypatch.setattr(network, "indicator_table", lambda *_: table)
    pivots = network.alert_pivots(spark, "")
    assert "hashpartitioning(instance_uid" not in pivots._jdf.queryExecution().executedPlan().toString()
    both = ["feodo_tracker", "ipsum"]
    assert sorted((p.alert_id, p.feed_name, p.other_iocs, p.other_instances, p.listing_feeds) for p in pivots.collect() if p.feed_name) == [
        ("01", "ipsum", 1, 1, both), ("02", "ipsum", 1, 0, ["ipsum"]), ("03", "ipsum", 0, 1, both), ("0f", "ipsum", 0, 2, both)
    ]
    gone = pivots.where("feed_name is null").collect()
    assert [(p.alert_id, p.other_iocs, p.other_instances, p.listing_feeds) for p in gone] == [("05", 0, 0, [])]
