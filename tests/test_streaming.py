import os

from tidewatch.operators import alerts as A
from tidewatch.plans import network
from tidewatch.streaming import alert_stream


def test_stream_counters_equal_one_batch_and_survive_rerun(spark, tables, scratch):
    run = os.path.join(scratch, "counters")
    streamed = network.stream_flow_alerts(spark, tables, run_dir=run)
    rows = sorted(tuple(r) for r in streamed.collect())
    again = sorted(tuple(r) for r in network.stream_flow_alerts(spark, tables, run_dir=run).collect())
    assert rows == again
    flows = A.flatten_flows(network.union_flows(spark, tables))
    iocs = network.indicator_table(spark, tables)
    batch = alert_stream.alert_deltas(flows, iocs, network.REPORT_TIME)
    assert sorted(tuple(r) for r in batch.select(*alert_stream.COUNTER_COLUMNS).collect()) == rows


def test_replayed_batch_does_not_double_count(spark, scratch):
    from tidewatch.streaming.versions import write_batch_once

    root = os.path.join(scratch, "versions")
    schema = alert_stream.COUNTER_SCHEMA
    write_batch_once(spark.createDataFrame([("a", "v", "o", "f", 2, 10, 1, None, None)], schema), root, 0)
    delta = spark.createDataFrame([("a", "v", "o", "f", 1, 5, 1, None, None)], schema)
    for _ in range(2):
        state = spark.read.schema(schema).parquet(
            alert_stream.committed_batches(spark, root)[0]
        )
        write_batch_once(alert_stream.merge_counters(state, delta), root, 1)
    assert alert_stream.read_counters(spark, root).collect()[0].flow_count == 3


def _alerts(spark):
    rows = [(f"a{i}", "ti_network", "High", f"t{i}", 1) for i in range(3)]
    return spark.createDataFrame(rows, "alert_id string, alert_type string, severity string, title string, flow_count long")


def test_cycle_delivers_once(spark, tables, scratch):
    run = os.path.join(scratch, "cycle")
    first = network.flow_alert_cycle(spark, tables, run_dir=run)
    assert first.count() == first.select("alert_id").distinct().count()
    assert network.flow_alert_cycle(spark, tables, run_dir=run).count() == 0
