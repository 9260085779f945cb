from datetime import datetime

from tidewatch.operators import investigate as I
from tidewatch.operators import inventory as C
from tidewatch.plans.common import landed

T = datetime(2025, 6, 1, 12)


def test_chain_rounds_follow_rules(spark):
    procs = spark.createDataFrame(
        [("h", T, "ana", "su - bob"), ("h", T, "bob", "sudo id"), ("h", T, "root", "su ana")],
        "hostname string, time timestamp, user string, command_line string",
    )
    auth = spark.createDataFrame([], "hostname string, time timestamp, user string, action string, raw_event string")
    scope = spark.createDataFrame(
        [(1, "h", datetime(2025, 6, 1), datetime(2025, 6, 2), "ana")],
        "case_id long, trigger_host string, window_start timestamp, window_end timestamp, trigger_user string",
    )
    direct, textual = I.chain_edges(auth, procs, scope)
    members = {"ana": 0}
    frontier = spark.createDataFrame([(1, "ana")], "case_id long, member string")
    for r in range(1, 11):
        added = [x.member for x in I.chain_step(frontier, direct, textual).collect() if x.member not in members]
        if not added:
            break
        for m in added:
            members[m] = r
        frontier = spark.createDataFrame([(1, m) for m in added], "case_id long, member string")
    assert members == {"ana": 0, "bob": 1, "root": 2}


def test_ssh_hops(spark):
    df = spark.createDataFrame(
        [("e1", T, "h", "u", "ssh -i k.pem -v bob@10.0.2.5 ls"), ("e2", T, "h", "u", "ssh -p 22"),
         ("e3", T, "h", "u", "ssh a@b@host"), ("e4", T, "h", "u", "ssh  10.0.0.9")],
        "event_id string, time timestamp, hostname string, user string, command_line string",
    )
    got = {r.event_id: (r.ssh_user, r.ssh_target) for r in I.ssh_hops(df).collect()}
    assert got == {"e1": ("bob", "10.0.2.5"), "e3": ("a@b", "host"), "e4": (None, "10.0.0.9")}


def test_collapse_service_polls(spark):
    rows = [(1, datetime(2025, 6, 1, 0, m), "api", lbl, "service", ro, None, None)
            for m, lbl, ro in [(1, "Describe", True), (2, "Describe", True), (3, "Stop", False), (4, "Describe", True)]]
    df = spark.createDataFrame(rows, "case_id long, time timestamp, kind string, label string, origin string, read_only boolean, detail string, actor string")
    got = sorted((r.start_time.minute, r.label, r.member_count) for r in I.collapse_service_polls(df).collect())
    assert got == [(1, "service_polls", 2), (3, "Stop", 1), (4, "Describe", 1)]


def test_substring_containment(spark):
    df = spark.createDataFrame([("web",)], "s string")
    subs = set(df.select(I.substrings(df.s).alias("x")).collect()[0].x)
    assert subs == {"w", "e", "b", "we", "eb", "web"}


def test_inventory_upsert_existing_wins_ties(spark):
    schema = "aws_account_id string, instance_id string, state string, last_capture_time timestamp"
    state = spark.createDataFrame([("a", "i-1", "old", T), ("a", "i-2", "old", T)], schema)
    batch = spark.createDataFrame([("a", "i-1", "same-time", T), ("a", "i-2", "newer", datetime(2025, 6, 2)),
                                   ("a", "i-3", "new", T)], schema)
    got = {r.instance_id: r.state for r in C.upsert_inventory(state, batch).collect()}
    assert got == {"i-1": "old", "i-2": "newer", "i-3": "new"}


def test_instance_attributes_both_shapes(spark):
    obj = '{"state": {"name": "running"}, "iamInstanceProfile": {"arn": "p"}, "privateDnsName": ""}'
    esc = '{"state": "{\\"name\\": \\"running\\"}", "iamInstanceProfile": "{\\"arn\\": \\"p\\"}"}'
    df = spark.createDataFrame(
        [("a", C.INSTANCE, "i-1", obj), ("a", C.INSTANCE, "i-2", esc), ("a", C.INSTANCE, "i-3", None)],
        "aws_account_id string, resource_type string, resource_id string, configuration string",
    )
    got = {r.instance_id: (r.state, r.iam_instance_profile_arn, r.private_dns_name)
           for r in C.instance_attributes(df).collect()}
    assert got == {"i-1": ("running", "p", ""), "i-2": ("running", "p", None), "i-3": (None, None, None)}


def test_tasks_sort_small_partitions_of_landed_tables(spark, scratch):
    spark.createDataFrame([(1,)], "case_id long").write.parquet(f"{scratch}/cases.parquet")
    assert landed(spark, scratch, "cases").count() == 1
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
