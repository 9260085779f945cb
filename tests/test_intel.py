from datetime import datetime

from pyspark.sql import functions as F

from tidewatch.operators import intel as T

T0 = datetime(2025, 6, 1, 2, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "feed_name string, fetched_at timestamp, line string")


def test_feed_formats(spark):
    rows = [
        ("feodo_tracker", T0, "# comment"),
        ("feodo_tracker", T0, "first_seen_utc,dst_ip,dst_port,c2_status,last_online,malware"),
        ("feodo_tracker", T0, " 2025-05-31,198.51.100.7,443,online,2025-06-01,Dridex\r"),
        ("feodo_tracker", T0, "2025-05-31,,443,online,2025-06-01,Dridex"),
        ("emerging_threats", T0, "\t198.51.100.0/24 "),
        ("emerging_threats", T0, ""),
        ("ipsum", T0, "198.51.100.9\t4"),
        ("ipsum", T0, "198.51.100.10"),
        ("other", T0, "1.2.3.4"),
    ]
    got = {(r.feed_name, r.ioc_raw_value): r for r in T.parse_feed_lines(_lines(spark, rows)).collect()}
    assert set(got) == {("feodo_tracker", "198.51.100.7"), ("emerging_threats", "198.51.100.0/24"), ("ipsum", "198.51.100.9")}
    assert got[("feodo_tracker", "198.51.100.7")].extra_fields == {"port": "443", "status": "online", "malware": "Dridex"}
    assert got[("emerging_threats", "198.51.100.0/24")].indicator_type_hint == "cidr4"
    assert got[("ipsum", "198.51.100.9")].extra_fields == {"score": "4"}


def _enriched(spark, rows):
    return T.enrich_iocs(T.drop_reserved_iocs(T.canonicalize_iocs(T.parse_feed_lines(_lines(spark, rows)))))


def test_batch_dedupe_prefers_confidence_then_port(spark):
    rows = [
        ("feodo_tracker", T0, "dst_ip,dst_port,malware"),
        ("feodo_tracker", T0, "198.51.100.7,8443,Dridex"),
        ("feodo_tracker", T0, "198.51.100.7,443,Dridex"),
    ]
    b = T.batch_rows(_enriched(spark, rows)).collect()
    assert len(b) == 1 and b[0].dest_port == 443 and b[0].confidence_score == 3


def _iterate(spark, enriched, now):
    times = sorted(r[0] for r in enriched.select("fetch_timestamp").distinct().collect())
    state = spark.createDataFrame([], T.batch_rows(enriched).schema)
    for t in times:
        batch = T.batch_rows(enriched.filter(F.col("fetch_timestamp") == F.lit(t)))
        state = T.expire_iocs(T.upsert_iocs(state, batch), t)
        # a handful of rows: rebuilding them keeps each step's plan small
        state = spark.createDataFrame(state.collect(), state.schema)
    return T.expire_iocs(state, now)


def test_replay_equals_successive_upserts(spark):
    days = [datetime(2025, 6, d, 2, 0, 0) for d in (1, 2, 3, 12, 20, 21, 28)]
    rows = []
    for i, t in enumerate(days):
        rows.append(("emerging_threats", t, "198.51.100.1"))
        if i in (0, 1, 5):
            rows.append(("emerging_threats", t, "198.51.100.2"))
        if i in (0, 6):
            rows.append(("ipsum", t, f"198.51.100.3\t{i + 1}"))
        rows.append(("feodo_tracker", t, "dst_ip,dst_port,malware"))
        if i in (0, 3):
            rows.append(("feodo_tracker", t, "198.51.100.4,443,Qakbot"))
    enriched = _enriched(spark, rows)
    now = datetime(2025, 7, 1)
    cols = T.IOC_COLUMNS
    fast = sorted(tuple(r) for r in T.replay_indicator_history(enriched, now).select(*cols).collect())
    slow = sorted(tuple(r) for r in _iterate(spark, enriched, now).select(*cols).collect())
    assert fast == slow
    by_value = {r[1]: r for r in fast}
    assert by_value["198.51.100.2"][cols.index("first_seen_at")] == days[5]


def test_expiry_boundary(spark):
    state = spark.createDataFrame([("a", datetime(2025, 7, 1))], "ioc_id string, expires_at timestamp")
    now = datetime(2025, 7, 1)
    assert T.expire_iocs(state, now).count() == 1
    assert T.active_iocs(state, now).count() == 0
