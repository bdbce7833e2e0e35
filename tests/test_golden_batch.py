from builders import BatchBuilder, golden_batch

from setweave.operators.classify import classify_feed
from setweave.plans.daily import daily_set_report, set_feed_counts


def golden(spark):
    b = BatchBuilder()
    ids = golden_batch(b)
    return b.tables(spark), ids


def test_classification(spark):
    t, ids = golden(spark)
    got = {r.file_id: r.feed for r in classify_feed(t).collect()}
    assert got == {v: k for k, v in ids.items()}


def test_report_rows(spark):
    t, ids = golden(spark)
    rows = daily_set_report(t).orderBy("row_index").collect()
    got = [
        (r.row_index, r.set_ord, r.pos, r.onduty_record_no, r.productivity_record_no, r.ur_record_no, r.accuracy_record_no)
        for r in rows
    ]
    assert got == [
        (0, 1, 0, 4, 2, 3, 2),
        (1, 1, 1, 5, 3, 4, None),
        (2, 1, 2, None, 4, None, None),
        (3, 2, 0, 5, 2, 4, None),
    ]
    assert {r.set_name for r in rows} == {"Team: North/East", "Nights"}


def test_set_counts_include_empty_sets(spark):
    t, _ = golden(spark)
    got = sorted(tuple(r) for r in set_feed_counts(t).drop("batch_id").collect())
    assert got == [(1, 2, 3, 2, 1, 3), (2, 1, 1, 1, 0, 1), (3, 0, 0, 0, 0, 0)]


def test_summary_rows_by_their_cleaned_spelling(spark):
    from setweave.operators.feeds import drop_summary_rows, load_feed_tables

    b = BatchBuilder()
    ids = golden_batch(b)
    t0 = b.tables(spark)
    ur = [r for r in b.records if r[0] == ids["ur"]]
    # a second summary row spelled with a trailing blank, and one in lower case
    b.records.append((ids["ur"], len(ur) + 1, ["Sum ", "", "1", "1", "1"]))
    b.records.append((ids["ur"], len(ur) + 2, ["sum", "", "1", "1", "1"]))
    t = b.tables(spark)
    loaded = sorted(r.record_no for r in load_feed_tables(t).where(f"file_id = {ids['ur']}").collect())
    assert loaded == [3, 4, 6]
    kept = sorted(r.record_no for r in drop_summary_rows(t).where(f"file_id = {ids['ur']}").collect())
    assert kept == [3, 4, 6]
    assert load_feed_tables(t0).where(f"file_id = {ids['ur']}").count() == 2
