import random
import statistics
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewatch.functions.order import with_previous
from tidewatch.operators import hunting as U
from tidewatch.operators import inventory as C
from tidewatch.plans import host
from tidewatch.plans.hunting import spread_rows
from tidewatch.plans.investigate import Investigation

FLOW = "instance_uid string, src_ip string, dst_ip string, dst_port int, direction_id int, action string, time timestamp"


def at(hour, minute=0):
    return datetime(2025, 6, 1, hour, minute)


def test_previous_row_matches_a_plain_sort(spark):
    rng = random.Random(5)
    rows = {(rng.choice(["a", "b", None]), at(0) + timedelta(hours=rng.randrange(200))) for _ in range(150)}
    df = spark.createDataFrame(sorted(rows, key=str), "k string, t timestamp")
    got = {(r.k, r.t): r.before for r in with_previous(
        df, ["k"], F.col("t"), F.date_trunc("day", F.col("t")), F.col("t"), "before"
    ).collect()}
    want = {}
    for k in ("a", "b", None):
        times = sorted(t for key, t in rows if key == k)
        want |= {(k, t): before for before, t in zip([None, *times], times)}
    assert got == want


def test_beacons_count_distinct_times_of_outside_endpoints(spark):
    clock = [("i-1", "10.0.0.1", "8.8.8.8", 53, 2, "Allowed", at(23, 58) + timedelta(minutes=m)) for m in (0, 1, 2, 3)]
    uneven = [("i-1", "10.0.0.1", "9.9.9.9", 443, 2, None, at(1, m)) for m in (0, 10, 40)]
    left_out = [
        ("i-1", "10.0.0.1", to, 80, direction, "Allowed", at(2, m))
        for to, direction in (("10.0.0.9", 2), ("no address", 2), (None, 2), ("7.7.7.7", 1)) for m in range(3)
    ] + [("i-1", "10.0.0.1", "6.6.6.6", 80, 2, "Allowed", at(3, m)) for m in (0, 1, 1)]
    got = {r.dst_ip: r for r in U.beacon_candidates(spark.createDataFrame(clock + clock + uneven + left_out, FLOW)).collect()}
    assert set(got) == {"8.8.8.8", "9.9.9.9"}
    assert (got["8.8.8.8"].contacts, got["8.8.8.8"].mean_gap, got["8.8.8.8"].variation) == (4, 60.0, 0.0)
    assert abs(got["9.9.9.9"].variation - statistics.pstdev([600, 1800]) / 1200) < 1e-12


def test_footprint_counts_both_sides_within_the_window(spark):
    flows = spark.createDataFrame(
        [(None, "1.1.1.1", "10.0.0.1", 22, 1, "Allowed", at(9)), (None, "10.0.0.1", "1.1.1.1", 22, 2, "Denied", at(10)),
         (None, "1.1.1.1", "1.1.1.1", 22, 2, None, at(10)), (None, "1.1.1.1", "10.0.0.1", 22, 1, "Allowed", at(13))],
        FLOW,
    )
    findings = spark.createDataFrame(
        [("Recon", "2025-06-01T10:00:00Z",
          '{"action":{"networkConnectionAction":{"remoteIpDetails":{"ipAddressV4":"1.1.1.1"}}}}'), ("Other", None, None)],
        "type string, updatedAt string, service string",
    )
    cases = spark.createDataFrame(
        [(1, "1.1.1.1", at(9), at(12)), (2, None, at(9), at(12)), (3, "1.1.1.1", at(12), at(13))],
        "case_id long, suspect_ip string, window_start timestamp, window_end timestamp",
    )
    got = U.suspect_footprint(U.flow_contacts(flows).unionByName(U.finding_contacts(findings)), cases)
    assert {tuple(r)[:5] for r in got.collect()} == {
        (1, "flow", "10.0.0.1", 2, 1), (1, "flow", "1.1.1.1", 1, 1), (1, "finding", "Recon", 1, 0),
        (3, "flow", "10.0.0.1", 1, 0),
    }


def test_spread_takes_the_earliest_chain_of_logins(spark):
    inv = Investigation(spark, "")
    inv._cache = {
        "triggers": spark.createDataFrame([(1, "a", at(10))], "case_id long, trigger_host string, trigger_time timestamp"),
        "host_ips": spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "hostname string, ip string"),
    }
    inv._silver = {"authentications": spark.createDataFrame(
        [("b", "1", at(10, 5), "login"), ("c", "2", at(10, 3), "login"), ("c", "2", at(10, 9), "login"),
         ("a", "3", at(10, 10), "login"), ("d", "3", at(10, 11), "failed"), ("d", "3", at(12), "login"),
         ("e", None, at(10, 30), "login")],
        "hostname string, source_ip string, time timestamp, action string",
    )}
    inv.cases = lambda: spark.createDataFrame([(1, at(11))], "case_id long, window_end timestamp")
    assert {tuple(r) for r in spread_rows(inv).collect()} == {
        (1, "a", at(10), None, 0), (1, "b", at(10, 5), "a", 1), (1, "c", at(10, 9), "b", 2)
    }


def test_field_changes_compare_values_as_json(spark):
    states = [
        (at(1), "9", '{"a": 1, "o": {"x": 1, "y": [1, 2]}, "n": null, "gone": "v"}'),
        (at(1), "10", '{"o": "{\\"y\\": [1,2], \\"x\\": 1}", "a": 1, "gone": "v"}'),
        (at(1), "10", '{"o": "{\\"y\\": [1,2], \\"x\\": 1}", "a": 1, "gone": "v"}'),
        (datetime(2025, 6, 3), "11", '{"a": "1", "o": {"x": 1, "y": [2, 1]}, "new": true}'),
        (datetime(2025, 6, 4), "12", None),
    ]
    changes = spark.createDataFrame(
        [(None, "t", "r", *s) for s in states],
        "aws_account_id string, resource_type string, resource_id string, capture_time timestamp, "
        "config_state_id string, configuration string",
    )
    got = {(r.config_state_id, r.field, r.change, r.old_value, r.new_value) for r in C.config_field_changes(changes).collect()}
    assert got == {
        ("11", "a", "changed", "1", '"1"'), ("11", "gone", "removed", '"v"', None), ("11", "new", "added", None, "true"),
        ("11", "o", "changed", '{"x":1,"y":[1,2]}', '{"x":1,"y":[2,1]}'),
        ("12", "a", "removed", '"1"', None), ("12", "o", "removed", '{"x":1,"y":[2,1]}', None),
        ("12", "new", "removed", "true", None),
    }


def test_compaction_keeps_every_row_and_can_run_again(spark, tables, scratch):
    first = host.clustered_host_tables(spark, tables, scratch)
    second = host.clustered_host_tables(spark, tables, scratch)
    batch = host.bronze_tables(spark, tables)
    for name, rows in batch.items():
        kept = rows.select(*first[name].columns)
        assert sorted(map(str, kept.collect())) == sorted(map(str, first[name].collect()))
    for name, rows in first.items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, second[name].collect()))
