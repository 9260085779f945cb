from datetime import datetime

import pytest
from tidewatch.operators.investigate import login_links
from tidewatch.plans import investigate as V


def at(hour, minute=0):
    return datetime(2025, 6, 1, hour, minute)


class GivenCase(V.Investigation):
    """An investigation whose inputs are small tables made up for the test."""

    def __init__(self, spark, **given):
        super().__init__(spark, "")
        self._cache = given

    def silver(self, name):
        return self._cache[name]

    def cases(self):
        return self._cache["cases"]

    def scope(self):
        return self._cache["scope"]


def test_ssh_session_has_the_commands_between_login_and_logout(spark):
    make = spark.createDataFrame
    case = GivenCase(
        spark,
        cases=make([(1, "web", at(0), at(23))], "case_id long, hostname string, window_start timestamp, window_end timestamp"),
        host_ips=make([("web", "10.0.0.1")], "hostname string, ip string"),
        inventory=make(
            [("i-2", at(1), "db.internal", "10.0.0.9", None)],
            "instance_id string, last_capture_time timestamp, private_dns_name string, private_ip string, public_ip string",
        ),
        authentications=make(
            [("l0", at(9), "db", "old", "10.0.0.1", "login"), ("l1", at(11, 59), "db", "bob", "10.0.0.1", "login"),
             ("l2", at(11, 59), "other", "bob", "10.0.0.1", "login"), ("l3", at(12, 30), "db", "bob", "10.0.0.1", "logout")],
            "event_id string, time timestamp, hostname string, user string, source_ip string, action string",
        ),
        processes=make(
            [("p1", at(12), "web", "ana", "ssh bob@10.0.0.9"), ("p2", at(12, 1), "db", "bob", "id"),
             ("p3", at(12, 2), "db", None, "ssh 10.0.0.10"), ("p4", at(12, 3), "db", "eve", "ls"), ("p5", at(13), "db", "bob", "late")],
            "event_id string, time timestamp, hostname string, user string, command_line string",
        ),
    )
    got = {(r.ssh_target, r.target_host, r.login_user, r.login_time, r.session_end, r.command_line, r.is_nested)
           for r in V.session_rows(case).collect()}
    session = ("10.0.0.9", "db", "bob", at(11, 59), at(12, 30))
    assert got == {(*session, "id", False), (*session, "ssh 10.0.0.10", True)}


def test_logins_and_escalations_link_addresses_and_users(spark):
    rows = [
        (1, "web", "ann", "203.0.113.5", "login"), (1, "web", "ann", "203.0.113.5", "login"), (1, "web", "ann", "", "escalation"),
        (1, "web", "root", "", "escalation"), (1, "web", "bob", "", "login"), (1, "web", None, "203.0.113.5", "login"),
        (1, "web", "eve", "203.0.113.6", "failed_login"),
    ]
    auths = spark.createDataFrame(rows, "case_id long, hostname string, user string, source_ip string, action string")
    assert sorted(map(tuple, login_links(auths).collect())) == [
        (1, "ip:203.0.113.5", "user:ann@web", "login"), (1, "user:ann@web", "user:root@web", "escalation"),
    ]


def test_a_busy_case_address_does_not_gather_its_flows(spark, monkeypatch):
    make = spark.createDataFrame
    case = GivenCase(
        spark,
        cases=make([(1, "web", at(2), at(23)), (2, "web", at(0), at(2)), (3, "gone", at(0), at(23))],
                   "case_id long, hostname string, window_start timestamp, window_end timestamp"),
        host_ips=make([("web", "10.0.0.1"), ("web", "10.0.0.2"), ("web", "10.0.0.1"), ("web", None)], "hostname string, ip string"),
    )
    flows = [("aws", at(2), "10.0.0.1", "10.0.0.2"), ("aws", at(3), "192.0.2.7", "10.0.0.1"), ("aws", at(3), "192.0.2.7", "10.0.0.1"),
             ("gcp", at(1), "10.0.0.2", "192.0.2.7"), ("aws", at(4), "192.0.2.7", "192.0.2.8"), ("aws", None, "10.0.0.1", None)]
    flows = make([(*f, 22, "Allowed", 1, 1) for f in flows],
                 "cloud string, time timestamp, src_ip string, dst_ip string, dst_port int, action string, bytes long, packets long")
    monkeypatch.setattr(V, "union_flows", lambda spark, tables: flows)
    found = V.case_flows(case)
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.case_id, r.time, r.src_ip) for r in found.collect()) == [
        (1, at(2), "10.0.0.1"), (1, at(3), "192.0.2.7"), (1, at(3), "192.0.2.7"), (2, at(1), "10.0.0.2"), (2, at(2), "10.0.0.1"),
    ]
