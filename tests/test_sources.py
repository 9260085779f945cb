import os

from pyspark.sql import functions as F

from tidewatch.operators import cloud as N
from tidewatch.sources import files
from tidewatch.streaming.runner import append_available, foreach_available


def test_json_records_stream_once(spark, scratch):
    landing = os.path.join(scratch, "landing", "m=01", "m=02")
    # made-up CloudTrail-like records for the test
    spark.createDataFrame(
        [([("e1", "ConsoleLogin"), ("e2", "RunInstances")],)],
        "Records array<struct<eventID: string, eventName: string>>",
    ).write.option("compression", "gzip").json(landing)
    schema = "Records array<struct<eventID: string, eventName: string>>"
    stream = files.unwrap_records(files.ingest_json(spark, os.path.join(scratch, "landing"), schema, glob="*.json.gz"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    append_available(stream, out, ck)
    append_available(stream, out, ck)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.eventName for r in rows) == ["ConsoleLogin", "RunInstances"]
    assert all(r._source_file.endswith(".json.gz") for r in rows)


def test_flow_text_lines_drop_headers(spark, scratch):
    landing = os.path.join(scratch, "flows")
    header = "version account-id interface-id srcaddr dstaddr srcport dstport protocol packets bytes start end action log-status"
    data = "5 111 eni-1 10.0.1.5 203.0.113.7 40001 443 6 10 840 1704067200 1704067260 ACCEPT OK"
    spark.createDataFrame([(header,), (data,)], "value string").coalesce(1).write.text(landing)
    lines = files.ingest_flow_text(spark, landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    append_available(N.normalize_aws_flows(N.split_flow_lines(lines)), out, ck)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].action == "Allowed" and rows[0].dst_port == 443


def test_evolving_appends_merge(spark, scratch):
    target = os.path.join(scratch, "evolving")
    h = files.append_evolving(target)
    h(spark.createDataFrame([(1,)], "a int"), 0)
    h(spark.createDataFrame([(2, "x")], "a int, b string"), 1)
    rows = sorted(files.read_evolving(spark, target).select("a", "b").collect())
    assert [tuple(r) for r in rows] == [(1, None), (2, "x")]
