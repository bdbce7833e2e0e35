"""Cells, numbers and file names beyond the usual sizes and spellings."""

from pyspark.sql import functions as F

from setweave.operators.feeds import typed_text
from setweave.sources.files import _file_system
from setweave.sources.grids import csv_records


def test_csv_cell_of_any_length():
    cell = "x" * 200_000
    assert csv_records(f'a,"{cell}"\n'.encode()) == [["a", cell]]


def test_typed_numbers_keep_their_decimal_text(spark):
    rows = [
        ("040", "long", "40"),
        ("+7", "long", "7"),
        ("-0", "long", "0"),
        ("12345678901234567890", "long", "12345678901234567890"),
        ("12345678.5", "double", "12345678.5"),
        ("0.0005", "double", "0.0005"),
        ("10000000", "double", "10000000.0"),
        ("1.50", "double", "1.5"),
        ("1.234567890123456E-10", "double", "0.0000000001234567890123456"),
        ("-1E-30", "double", "-0." + "0" * 29 + "1"),
        ("2e25", "double", "2" + "0" * 25 + ".0"),
        ("TRUE", "boolean", "true"),
        ("N/A", "string", None),
    ]
    df = spark.createDataFrame(rows, "value string, kind string, expected string")
    found = df.select("value", typed_text(F.col("value"), F.col("kind")).alias("text"), "expected").collect()
    assert [(r.value, r.text) for r in found] == [(r.value, r.expected) for r in found]


def test_file_names_keep_hash_and_percent():
    for root in ("/tmp/x", "file:/tmp/x", "file:///tmp/x"):
        assert _file_system(f"{root}/Team #1 50%?.xlsx")[1] == "/tmp/x/Team #1 50%?.xlsx"
