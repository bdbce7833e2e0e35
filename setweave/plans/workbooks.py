"""Spreadsheet export: one workbook per set and one for Main, per reported batch.

A sheet's header is the header of the batch's four chosen feed files side by
side (on-duty, productivity, UR, accuracy), so names such as Moderator
appear twice. Each report line fills the columns of every feed whose record
it references with that record's typed values and leaves the others empty.
Main holds all lines of the batch by row_index, a set's sheet its lines by
pos; sets without lines get a header-only workbook.

Lines are assembled in Spark (one row per sheet line, every cell as text),
then each sheet is serialised by one task and written straight to the
output folder by that task. Excel caps a sheet at 1,048,576 rows. Longer
sheets go on in further files with the header repeated ("Main [2].xlsx";
labels never hold brackets), so the cap also bounds what one task holds.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.functions.xlsx import write_workbook
from setweave.operators.classify import FEEDS
from setweave.operators.feeds import chosen_headers, typed_text
from setweave.plans.daily import reported_batches
from setweave.plans.sheets import MAIN, ReportParts, sheet_list
from setweave.session import scratch_dir
from setweave.sources.files import store_files
from setweave.tables import Tables, read_tables

BANNER_ROWS = 3
HEADER_ROW = -1
SHEET_LINES = 1_048_576 - BANNER_ROWS - 1


def feed_widths(parts: ReportParts) -> DataFrame:
    """(batch_id, header, <feed>_width) per reported batch: the flat header and each feed's width."""
    headers = chosen_headers(parts.tables).join(reported_batches(parts.tables).select("batch_id"), "batch_id", "left_semi")
    per_batch = headers.groupBy("batch_id").agg(
        *[F.first(F.when(F.col("feed") == f, F.col("names")), ignorenulls=True).alias(f) for f in FEEDS]
    )
    names = [F.coalesce(F.col(f), F.array().cast("array<string>")) for f in FEEDS]
    return per_batch.select(
        "batch_id",
        F.concat(*names).alias("header"),
        *[F.size(n).alias(f"{f}_width") for f, n in zip(FEEDS, names)],
    )


def sheet_lines(parts: ReportParts) -> DataFrame:
    """(batch_id, set_ord, pos, row_index, cells): every report line as flat text cells."""
    refs = parts.referenced_rows()
    width = F.size("names")
    values = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.coalesce(typed_text(F.get(F.col("cells"), i), F.get("types", i)), F.lit("")),
    )
    valued = refs.select("batch_id", "set_ord", "pos", "row_index", "feed", F.when(width > 0, values).alias("v"))
    per_line = valued.groupBy("batch_id", "set_ord", "pos", "row_index").agg(
        *[F.first(F.when(F.col("feed") == f, F.col("v")), ignorenulls=True).alias(f) for f in FEEDS]
    )
    widths = feed_widths(parts).drop("header")
    lines = parts.lines.select("batch_id", "set_ord", "pos", "row_index").join(
        per_line, ["batch_id", "set_ord", "pos", "row_index"], "left"
    )
    lines = lines.join(widths, "batch_id", "inner")
    blank = [F.array_repeat(F.lit(""), F.col(f"{f}_width")) for f in FEEDS]
    cells = F.concat(*[F.coalesce(F.col(f), b) for f, b in zip(FEEDS, blank)])
    return lines.select("batch_id", "set_ord", "pos", "row_index", cells.alias("cells"))


def _book(banner: bool, note: str):
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("sheet_row")
        first = rows.slice(0, 1).to_pylist()[0]
        data = rows.filter(pc.not_equal(rows["sheet_row"], HEADER_ROW))["cells"].to_pylist()
        grid = []
        if banner:
            grid += [[f"Timezone: {first['timezone']}"], [note], []]
        sheet, chunk = first["sheet"], first["chunk"]
        book = {
            "batch_id": first["batch_id"],
            "sheet": sheet,
            "chunk": chunk,
            "file_name": f"{sheet} [{chunk + 1}].xlsx" if chunk else f"{sheet}.xlsx",
            "content": write_workbook([(sheet, [*grid, first["cells"], *data])]),
            "data_rows": len(data),
            "banner": banner,
        }
        return pa.Table.from_pylist([book])

    return build


def workbook_contents(t: Tables, banner: bool = False, note: str = "", most: int = SHEET_LINES) -> DataFrame:
    """(batch_id, sheet, chunk, file_name, content, data_rows, banner) per exported workbook of at most ``most`` lines."""
    parts = ReportParts(t)
    labels = parts.labels()
    lines = sheet_lines(parts).join(labels, ["batch_id", "set_ord"], "inner")
    header_row, no_cells = F.lit(HEADER_ROW).cast("long"), F.lit(None).cast("array<string>")

    def place(sheet: Column, row: Column) -> list[Column]:
        """The line on its sheet, and before the first line of a further file a place for the header."""
        chunk = F.floor(row / most).cast("long").alias("chunk")
        line = F.struct(sheet.alias("sheet"), chunk, row.cast("long").alias("sheet_row"), F.col("cells"))
        header = F.struct(sheet.alias("sheet"), chunk, header_row.alias("sheet_row"), no_cells.alias("cells"))
        return [line, F.when((row >= most) & (row % most == 0), header)]

    places = F.array(*place(F.lit(MAIN), F.col("row_index")), *place(F.col("label"), F.col("pos")))
    placed = lines.select("batch_id", F.explode(F.array_compact(places)).alias("s")).select("batch_id", "s.*")
    first = sheet_list(parts).select(
        "batch_id", "sheet", F.lit(0).cast("long").alias("chunk"), header_row.alias("sheet_row"), no_cells.alias("cells")
    )
    heads = t.batches.select("batch_id", "timezone").join(feed_widths(parts).select("batch_id", "header"), "batch_id", "inner")
    rows = placed.unionByName(first).join(heads, "batch_id", "inner")
    cells = F.when(F.col("sheet_row") == HEADER_ROW, F.col("header")).otherwise(F.col("cells"))
    rows = rows.select("batch_id", "sheet", "chunk", "sheet_row", cells.alias("cells"), "timezone")
    schema = "batch_id long, sheet string, chunk long, file_name string, content binary, data_rows long, banner boolean"
    return rows.groupBy("batch_id", "sheet", "chunk").applyInArrow(_book(banner, note), schema)


def export_workbooks(t: Tables, root: str, banner: bool = False, note: str = "", most: int = SHEET_LINES) -> DataFrame:
    """Write every workbook below ``root``/batch_id=<id>/ and list the sheets, each by its first file and all its lines.

    Workbooks are built and written in one pass; the listing of written
    files is stored beside them and read back.
    """
    root = root.rstrip("/")
    books = workbook_contents(t, banner, note, most).withColumn(
        "path", F.concat(F.lit(root + "/batch_id="), F.col("batch_id").cast("string"), F.lit("/"), F.col("file_name"))
    )
    listing = f"{root}/_listing"
    written = books.select("batch_id", "sheet", "chunk", "file_name", "data_rows", "banner", "path", "content")
    store_files(written).drop("path", "bytes").write.mode("overwrite").parquet(listing)
    spark = t.batches.sparkSession
    return spark.read.parquet(listing).groupBy("batch_id", "sheet").agg(
        F.min_by("file_name", "chunk").alias("file_name"), F.sum("data_rows").alias("data_rows"), F.first("banner").alias("banner")
    )


def set_workbook_export_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return export_workbooks(t, f"{scratch_dir(spark, 'workbooks')}/{t.run_id}")
