"""Plan checks of the daily report: no per-row Python, no single-partition steps, scans independent of set count."""

from builders import GOLDEN_ROSTER, BatchBuilder, golden_batch

from setweave.operators.feeds import chosen_headers, data_records_of
from setweave.plans.daily import daily_set_report


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def report_plan(spark, capsys, extra_sets: int) -> str:
    b = BatchBuilder()
    golden_batch(b)
    body = GOLDEN_ROSTER + "".join(f"\nExtra {i}\nann@example.com\n" for i in range(extra_sets))
    b.rosters = [(r[0], r[1], r[2], r[3], body) for r in b.rosters]
    return plan_of(daily_set_report(b.tables(spark)), capsys)


def test_report_plan_shape(spark, capsys):
    small = report_plan(spark, capsys, 0)
    large = report_plan(spark, capsys, 6)
    for plan in (small, large):
        assert "BatchEvalPython" not in plan
        assert "SinglePartition" not in plan
    assert small.count("Scan ") == large.count("Scan ")


def test_records_of_other_files_are_left_out_before_the_shuffle(spark, capsys):
    b = BatchBuilder()
    golden_batch(b)
    t = b.tables(spark)
    plan = plan_of(data_records_of(chosen_headers(t), t.export_records), capsys)
    assert "Join type: LeftSemi" in plan and "BroadcastHashJoin" in plan
