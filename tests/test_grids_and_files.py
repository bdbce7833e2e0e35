"""Grid scans of CSV and XLSX files, the XLSX codec, and writing files from executors."""

import os
import tempfile
import tracemalloc

from pyspark.sql import functions as F

from setweave.functions.xlsx import column_index, column_letters, read_first_sheet, write_workbook
from setweave.sources.files import store_files
from setweave.sources.grids import csv_records, read_file_contents, scan_csv_grids, scan_xlsx_grids


def test_column_letters_round_trip():
    for i in (0, 25, 26, 27, 701, 702, 16383):
        assert column_index(column_letters(i)) == i
    assert column_letters(0) == "A" and column_letters(26) == "AA"


def test_workbook_keeps_any_text_and_reads_only_the_first_sheet():
    # cells made up for the test, with control, invisible and escape-like text
    rows = [["a\r\nb", "", "_x0041_", "\x0b\ufeffz"], ["x"], ["", ""], ["\u200bq", "1", "\u00a0", "é"]]
    content = write_workbook([("数据", rows), ("Notes", [["not read"]])])
    assert read_first_sheet(content) == [r + [""] * (4 - len(r)) for r in rows]


def test_reading_a_sheet_never_holds_its_whole_tree():
    rows = [[f"{r}:{c}" for c in range(10)] for r in range(3000)]
    content = write_workbook([("S", rows)])
    tracemalloc.start()
    try:
        got = read_first_sheet(content)
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert got == rows
    assert peak < 3 * kept


def test_csv_records_are_ragged_and_drop_one_bom():
    text = '\ufeff\ufeffa,"b,c"\r\n\r\n"x ""y""\r\nz",\r\n'
    assert csv_records(text.encode("utf-8")) == [["\ufeffa", "b,c"], [], ['x "y"\r\nz', ""]]


def test_files_written_from_executors_scan_back(spark):
    root = tempfile.mkdtemp(prefix="grids-test-")
    books = [(7, [["Name", "Queue"], ["ann", ""]]), (8, [["only"]])]
    rows = [(f"{root}/xlsx/file_id={i}/book {i}.xlsx", bytearray(write_workbook([("S", g)]))) for i, g in books]
    rows += [(f"{root}/csv/file_id=9/part.csv", bytearray("h1,h2\r\n1,\r\n".encode("utf-8")))]
    written = store_files(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert sorted(r.bytes > 0 for r in written) == [True, True, True]
    assert os.path.exists(f"{root}/xlsx/file_id=7/book 7.xlsx")

    xlsx = read_file_contents(spark, f"{root}/xlsx", "*.xlsx").select(F.col("file_id").cast("long"), "content")
    got = sorted((r.file_id, r.record_no, list(r.cells)) for r in scan_xlsx_grids(xlsx).collect())
    assert got == [(7, 1, ["Name", "Queue"]), (7, 2, ["ann", ""]), (8, 1, ["only"])]

    csv = read_file_contents(spark, f"{root}/csv", "*.csv").select(F.col("file_id").cast("long"), "content")
    got = sorted((r.file_id, r.record_no, list(r.cells)) for r in scan_csv_grids(csv).collect())
    assert got == [(9, 1, ["h1", "h2"]), (9, 2, ["1", ""])]
