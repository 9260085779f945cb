"""Runs that continue earlier ones, and reports that only read."""

import os
from datetime import datetime

import pytest
from tidewatch.operators import investigate as I
from tidewatch.plans import host, inventory, network
from tidewatch.plans.investigate import with_remote_side

NOW = "2025-07-01 00:00:00"


@pytest.mark.parametrize("table", ["silver_processes", "silver_authentications"])
def test_second_delivery_is_added(spark, tables, scratch, table):
    logs = spark.read.parquet(f"{tables}/host_logs.parquet").orderBy("_time", "_raw").toPandas()
    landed, run = f"{scratch}/landed", f"{scratch}/run"
    half = len(logs) // 2
    for part in (logs[:half], logs[half:]):
        spark.createDataFrame(part, spark.read.parquet(f"{tables}/host_logs.parquet").schema).write.mode("append").parquet(f"{landed}/host_logs.parquet")
        got = getattr(host, table)(spark, landed, run_dir=run)
        want = host.silver_tables(spark, landed)[table.removeprefix("silver_")]
        ids = lambda df: sorted(r.event_id for r in df.select("event_id").collect())
        assert ids(got) == ids(want) and ids(want)


def test_inventory_follows_new_deliveries(spark, tables, scratch):
    rows = spark.read.parquet(f"{tables}/config_deliveries.parquet")
    middle = rows.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    newest = lambda df: sorted(tuple(r) for r in df.select("instance_id", "last_change_type", "last_capture_time").collect())
    for part in (rows.filter(rows.landed_at <= middle), rows.filter(rows.landed_at > middle)):
        part.write.mode("append").parquet(f"{scratch}/landed/config_deliveries.parquet")
        got = inventory.refresh_ec2_inventory(spark, f"{scratch}/landed", run_dir=f"{scratch}/run")
        assert newest(got) == newest(inventory.inventory(spark, f"{scratch}/landed"))


def test_feed_history_grows_by_fetch_and_refuses_an_empty_one(spark, scratch):
    def land(*lines):
        rows = [("emerging_threats", datetime(2025, 6, day), line) for day, line in lines]
        spark.createDataFrame(rows, "feed_name string, fetched_at timestamp, line string").write.mode("append").parquet(f"{scratch}/feed_lines.parquet")

    def values():
        rows = network.ingest_threat_feeds(spark, scratch, NOW, run_dir=f"{scratch}/run").collect()
        return sorted(r.ioc_raw_value for r in rows)

    land((1, "192.0.2.1"), (20, "192.0.2.2"), (20, "# a comment"))
    assert values() == ["192.0.2.2"]
    land((21, "192.0.2.3"))
    assert values() == ["192.0.2.2", "192.0.2.3"]
    land((22, "# a comment"))
    with pytest.raises(Exception, match="is empty"):
        values()


def test_delivery_reports_read_the_ledger(spark, tables):
    at = lambda h, m: datetime(2025, 6, 30, h, m)
    ledger = spark.createDataFrame([
        ("a", "ti_network", "m1", at(23, 30), 7), ("b", "ti_network", "m2", at(20, 0), 5), ("c", "ti_dns", "m3", at(22, 59), 6),
        ("d", "ti_dns", "m4", datetime(2025, 7, 1, 3), 9),
    ], "alert_id string, alert_type string, message_id string, forwarded_at timestamp, batch_id bigint")
    health = {r.alert_type: r for r in network.delivery_health(spark, tables, NOW, ledger).collect()}
    assert (health["ti_network"].latest_batch, health["ti_network"].delivered, health["ti_network"].age_minutes) == (7, 2, 30)
    assert not health["ti_network"].stalled and health["ti_dns"].stalled and health["ti_dns"].delivered == 1
    alerts = spark.createDataFrame([("a", "High", "t", "i-1", "203.0.113.9", 4)], "alert_id string, severity string, title string, instance_uid string, observable_value string, flow_count long")
    recent = network.recent_deliveries(spark, tables, NOW, ledger, alerts).collect()
    assert [(r.alert_id, r.title, r.flow_count) for r in recent] == [("a", "t", 4)]


def test_remote_side_follows_the_host_address(spark):
    flows = spark.createDataFrame([(1, "198.51.100.7", "10.0.0.5"), (1, "10.0.0.5", "198.51.100.8")], "case_id long, src_ip string, dst_ip string")
    hosts = spark.createDataFrame([(1, "10.0.0.5"), (1, "10.0.0.5")], "case_id long, ip string")
    assert sorted((r.inbound, r.remote_ip) for r in with_remote_side(flows, hosts).collect()) == [(False, "198.51.100.8"), (True, "198.51.100.7")]


def test_ssh_target_after_very_many_options(spark):
    line = "ssh " + "-v " * 12_000 + "root@db1"
    df = spark.createDataFrame([("e", None, "h", "u", line)], "event_id string, time timestamp, hostname string, user string, command_line string")
    assert [(r.ssh_user, r.ssh_target) for r in I.ssh_hops(df).collect()] == [("root", "db1")]
