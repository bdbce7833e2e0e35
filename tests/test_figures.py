"""Team and account figures, typed values, load warnings and late changes on the hand-checked batch."""

import logging
from decimal import Decimal

import pytest
from builders import GOLDEN_PRODUCTIVITY, BatchBuilder, golden_batch, ts
from pyspark.sql import functions as F
from setweave.operators.feeds import plain_digits
from setweave.plans.daily import set_feed_counts_by_day
from setweave.plans.figures import account_scorecard, set_totals, set_utilization
from setweave.plans.late import late_report_changes


@pytest.fixture(scope="module")
def golden(spark):
    b = BatchBuilder()
    golden_batch(b)
    return b.tables(spark)


def test_set_utilization_includes_sets_without_rows(golden):
    got = {r.set_ord: tuple(r)[2:] for r in set_utilization(golden).collect()}
    assert got[1] == ("Team: North/East", pytest.approx(6.4), 8.0, pytest.approx(0.8), True)
    assert got[2] == ("Nights", 6.0, 8.0, 0.75, True)
    assert got[3] == ("Fused", None, None, None, None)


def test_set_totals_take_numbers_only(golden):
    got = {(r.set_ord, r.feed, r.column): (r.numbers, r.total, r.average) for r in set_totals(golden).collect()}
    assert got[1, "productivity", "Prod(Case/h)"] == (2, 205.0, 102.5)
    assert got[1, "accuracy", "Sampled"] == (1, 40.0, 40.0)
    assert (1, "ur", "Occupancy") not in got


def test_scorecard_joins_the_feeds_by_account(golden):
    got = {r.account_key: r for r in account_scorecard(golden).collect()}
    assert set(got) == {"ann@example.com", "bob@example.com", "cy@example.com"}
    ann = got["ann@example.com"]
    assert (ann.effective_hours, ann.working_hours, ann.sampled) == (6.8, 8.0, 40.0)
    assert ann.utilization == pytest.approx(0.85) and ann.accuracy is None and ann.tasks is None


def test_counts_by_day_count_shared_rows_per_set_and_once(golden):
    got = {r.feed: (r.set_rows, r.matched_rows) for r in set_feed_counts_by_day(golden).collect()}
    assert got == {"onduty": (3, 2), "productivity": (4, 3), "ur": (3, 2), "accuracy": (1, 1)}


def test_plain_digits_are_exact(spark):
    texts = ["040", "1.50", "2.0", ".5", "-0", "5e-4", "+7", "-1.20E3", "12.345e1", "0", "000.0", "1.", "-.050", "9" * 60 + ".25", "3e0002", "-0.0e5", "1e20"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_digits(F.col("t")).alias("plain"))
    for t, plain in rows.collect():
        want = format(Decimal(t), "f")
        want = want.rstrip("0").rstrip(".") if "." in want else want
        assert plain == ("0" if want == "-0" else want), t


def test_late_exports_change_only_the_lines_they_differ_in(spark):
    b = BatchBuilder()
    golden_batch(b, 1)
    golden_batch(b, 2)
    late = ts(4, 9)
    b.file(1, "Total_Productivity_Table-2.csv", [["Moderator", "Prod(Case/h)"], ["ann@example.com", "1"]], modified=late)
    # the same records again, with the columns in another order
    b.file(2, "Total_Productivity_Table-2.csv", [row[::-1] for row in GOLDEN_PRODUCTIVITY], modified=late)
    got = sorted(map(tuple, late_report_changes(b.tables(spark)).collect()))
    assert got == [(1, 1, 3, 2, 3), (1, 2, 1, 1, 1)]
