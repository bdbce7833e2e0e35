"""Raw grids: export files read back as numbered records of text cells.

Input is a DataFrame of (file_id, content binary), as Spark's binaryFile
source gives it (plus the file key). Each file is decoded in one Python task
step, in parallel across files: a CSV file holds quoted cells with line
breaks, so its records cannot be split at arbitrary byte offsets. Records
are emitted in bounded Arrow batches, so a large file never becomes one huge
batch.

- CSV: UTF-8; a leading byte-order mark is removed once; records keep their
  own length (ragged), and an empty line is an empty record.
- XLSX: the first sheet's used range, every cell as text, padded with ''
  to the range's width.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.functions.xlsx import read_first_sheet

GRID_SCHEMA = "file_id long, record_no long, cells array<string>"
BATCH_RECORDS = 10_000
BOM = "\ufeff"
# The csv module stops at cells of 131,072 characters unless told otherwise.
LONGEST_CELL = 2**31 - 1


def csv_records(content: bytes) -> list[list[str]]:
    """Records of one CSV file; one leading byte-order mark is dropped."""
    csv.field_size_limit(LONGEST_CELL)
    text = content.decode("utf-8")
    if text.startswith(BOM):
        text = text[1:]
    return [list(r) for r in csv.reader(io.StringIO(text, newline=""))]


def _grid_scanner(parse: Callable[[bytes], list[list[str]]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                records = parse(content.as_py())
                for start in range(0, len(records), BATCH_RECORDS):
                    chunk = records[start : start + BATCH_RECORDS]
                    columns = [
                        pa.array([file_id.as_py()] * len(chunk), pa.int64()),
                        pa.array(range(start + 1, start + 1 + len(chunk)), pa.int64()),
                        pa.array(chunk, pa.list_(pa.string())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["file_id", "record_no", "cells"])

    return scan


def scan_csv_grids(files: DataFrame) -> DataFrame:
    """(file_id, record_no, cells) for every CSV file of (file_id, content)."""
    return files.select("file_id", "content").mapInArrow(_grid_scanner(csv_records), GRID_SCHEMA)


def scan_xlsx_grids(files: DataFrame) -> DataFrame:
    """(file_id, record_no, cells) of the first sheet of every workbook of (file_id, content)."""
    return files.select("file_id", "content").mapInArrow(_grid_scanner(read_first_sheet), GRID_SCHEMA)


def read_file_contents(spark: SparkSession, location: str, glob: str = "*") -> DataFrame:
    """(path, content, ...partition columns) of the files below ``location``.

    Folders named ``key=value`` become columns, so files laid out as
    ``file_id=<id>/...`` carry their file key.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(location)
    return files.drop("modificationTime", "length")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files of (file_id, content) with no content at all (truncated uploads)."""
    return files.where(F.length("content") == 0).select("file_id")
