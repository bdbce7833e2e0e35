"""Stored report outputs and exported workbooks of the hand-checked batch."""

import os
import tempfile

from builders import BatchBuilder, golden_batch

from setweave.functions.xlsx import read_first_sheet
from setweave.plans.staging import  stored_stage, write_stage_outputs
from setweave.plans.workbooks import export_workbooks


def test_stored_records_are_read_without_a_shuffle(spark):
    b = BatchBuilder()
    golden_batch(b)
    root = tempfile.mkdtemp(prefix="stage-read-test-")
    write_stage_outputs(b.tables(spark), root)
    plan = stored_stage(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_workbooks_hold_flat_headers_and_lines(spark):
    b = BatchBuilder()
    golden_batch(b)
    t = b.tables(spark)
    root = tempfile.mkdtemp(prefix="workbooks-test-")
    listing = {r.sheet: (r.file_name, r.data_rows, r.banner) for r in export_workbooks(t, root).collect()}
    assert listing == {
        "Main": ("Main.xlsx", 4, False),
        "Team- North-East": ("Team- North-East.xlsx", 3, False),
        "Nights": ("Nights.xlsx", 1, False),
        "Fused": ("Fused.xlsx", 0, False),
    }
    main = read_first_sheet(open(os.path.join(root, "batch_id=1", "Main.xlsx"), "rb").read())
    header = main[0]
    assert header.count("Moderator") == 2
    assert header[:3] == ["邮箱/Email", "Shift Type", "Moderation Task"]
    assert len(main) == 5
    # line 0: on-duty record 4 (ann), productivity record 2 (bob)
    assert main[1][0] == "ann@example.com" and main[1][3] == "bob@example.com"
    fused = read_first_sheet(open(os.path.join(root, "batch_id=1", "Fused.xlsx"), "rb").read())
    assert fused == [header]


def test_long_sheets_go_on_in_further_files(spark):
    b = BatchBuilder()
    golden_batch(b)
    t = b.tables(spark)
    whole, split = (tempfile.mkdtemp(prefix="workbooks-long-test-") for _ in range(2))
    listing = sorted(export_workbooks(t, whole).collect())
    assert sorted(export_workbooks(t, split, most=2).collect()) == listing
    read = lambda root, name: read_first_sheet(open(os.path.join(root, "batch_id=1", name), "rb").read())
    for sheet in ("Main", "Team- North-East"):
        header, *lines = read(whole, f"{sheet}.xlsx")
        assert read(split, f"{sheet}.xlsx") == [header, *lines[:2]]
        assert read(split, f"{sheet} [2].xlsx") == [header, *lines[2:]]
    assert len(os.listdir(os.path.join(split, "batch_id=1"))) == len(listing) + 2


def test_workbook_banner(spark):
    b = BatchBuilder()
    golden_batch(b)
    t = b.tables(spark)
    root = tempfile.mkdtemp(prefix="workbooks-banner-test-")
    export_workbooks(t, root, banner=True, note="Report of the day").collect()
    sheet = read_first_sheet(open(os.path.join(root, "batch_id=1", "Nights.xlsx"), "rb").read())
    assert sheet[0][0] == "Timezone: UTC+08:00"
    assert sheet[1][0] == "Report of the day"
    assert sheet[3][0] == "邮箱/Email"


def without_dirty_cells(b):
    """The one dirty cell of the hand-checked batch, cleaned by hand, so no cell changes."""
    b.records = [(f, n, [c.replace("\u00a0Bob", "bob") for c in cells]) for f, n, cells in b.records]


def test_release_removes_only_the_runs_derived_tables(spark):
    from setweave.operators.classify import classify_feed
    from setweave.tables import release_derived

    b = BatchBuilder()
    golden_batch(b)
    t = b.tables(spark)
    assert classify_feed(t).count() == 4
    folders = {p.rsplit("/", 1)[0] for p in t.stored_paths.values()}
    assert len(folders) == 1
    folder = folders.pop()
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    assert os.path.isdir(local)
    release_derived(t)
    assert not os.path.exists(local)
    assert os.path.isdir(os.path.dirname(local))
