"""Column types of decoded exports, from counts that merge.

Each Arrow batch of records is reduced to one row of counts per file and
column, and Spark adds those up. No row per cell is ever made, memory is
bounded by one batch, and a file with a large share of all records is counted
by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell texts read as missing values, as spreadsheet readers do by default.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
KINDS = {"ints": r"^[+-]?[0-9]+$", "decimals": DECIMAL, "bools": r"^(?i)(true|false)$"}
COUNTS = ("records", "present", *KINDS)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per file and header column of each batch of (file_id, width, cells)."""
    tokens = pa.array(NA_TOKENS)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, first, file = np.unique(batch.column("file_id").to_numpy(), return_index=True, return_inverse=True)
        width = batch.column("width").to_numpy()[first]
        start = np.cumsum(width) - width  # where each file's columns begin among the counts
        lists = batch.column("cells")
        length = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        values = lists.flatten()
        owner = np.repeat(file, length)
        col = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
        missing = pc.or_(pc.is_null(values), pc.is_in(values, tokens)).to_numpy(zero_copy_only=False)
        held = ~missing & (col < width[owner])
        place, values = (start[owner] + col)[held], values.filter(pa.array(held))
        total = int(width.sum())
        counts = [np.repeat(np.bincount(file, minlength=len(ids)), width), np.bincount(place, minlength=total)]
        for pattern in KINDS.values():
            match = pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)
            counts.append(np.bincount(place[match], minlength=total))
        columns = [np.repeat(ids, width), np.arange(total) - np.repeat(start, width) + 1, *counts]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["file_id", "col", *COUNTS])


def inferred_types_of(data: DataFrame, columns: DataFrame) -> DataFrame:
    """(file_id, col, name, type, nulls) for every header column (file_id, col, name).

    ``data`` holds cleaned records (file_id, names, cells). A column without
    values is double; missing cells count as nulls; cells beyond the header
    belong to no column.
    """
    cells = data.select("file_id", F.size("names").alias("width"), "cells")
    schema = ", ".join(f"{c} long" for c in ("file_id", "col", *COUNTS))
    counts = cells.mapInArrow(_count_cells, schema).groupBy("file_id", "col").agg(*[F.sum(c).alias(c) for c in COUNTS])
    counts = columns.join(counts, ["file_id", "col"], "left").fillna(0, subset=list(COUNTS))
    present = F.col("present")
    kind = (
        F.when(present == 0, "double")
        .when(F.col("ints") == present, "long")
        .when(F.col("decimals") == present, "double")
        .when(F.col("bools") == present, "boolean")
        .otherwise("string")
    )
    return counts.select("file_id", "col", "name", kind.alias("type"), (F.col("records") - present).alias("nulls"))
