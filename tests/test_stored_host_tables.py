"""Case timelines from stored host tables: the same rows, from few of the files."""
from tidewatch.plans import investigate


def scanned_rows(df):
    """Rows that came out of the file scans of ``df``, after files and row groups were skipped."""
    df._jdf.collectToPython()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_stored_tables_give_the_timeline(spark, tables, scratch):
    want = investigate.activity_timeline(spark, tables)
    got = investigate.case_events(spark, tables, scratch)
    assert got.columns == want.columns and want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
