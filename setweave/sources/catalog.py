"""The file catalog: which export files of a batch folder take part in a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setweave.tables import Tables, derive, read_tables

# File name endings the exports come in, compared without case.
SUPPORTED_EXTENSIONS = ("csv", "xlsx", "xlsm", "xls")
SPREADSHEET_EXTENSIONS = ("xlsx", "xlsm", "xls")
RECENT_FILES_SHOWN = 8

# Reference SQL (DuckDB) over the tables registered under their names, stating
# what the catalog jobs return; the tests compare the jobs with it.
SOURCE_CATALOG_SQL = """
SELECT f.file_id, f.batch_id, b.report_day, f.path, f.file_name,
       lower(regexp_extract(f.file_name, '\\.([^./]*)$', 1)) AS extension, f.modified_at
FROM export_files f LEFT JOIN batches b USING (batch_id)
WHERE lower(regexp_extract(f.file_name, '\\.([^./]*)$', 1)) IN ('csv', 'xlsx', 'xlsm', 'xls')
"""

RECENT_FILES_SQL = """
SELECT batch_id, rank, file_id, file_name,
       strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS modified
FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY modified_at DESC, file_name DESC) AS rank
    FROM export_files
    WHERE lower(regexp_extract(file_name, '\\.([^./]*)$', 1)) IN ('csv', 'xlsx', 'xlsm', 'xls')
)
WHERE rank <= 8
"""

UNREADABLE_SOURCES_SQL = """
SELECT f.file_id, f.batch_id, f.file_name,
       CASE WHEN f.ext = 'xls' THEN 'legacy' WHEN starts_with(f.file_name, '~$') THEN 'lock' ELSE 'empty' END AS reason
FROM (SELECT *, lower(regexp_extract(file_name, '\\.([^./]*)$', 1)) AS ext FROM export_files) f
WHERE f.ext IN ('xlsx', 'xlsm', 'xls')
  AND NOT EXISTS (SELECT 1 FROM export_records r WHERE r.file_id = f.file_id)
"""


def extension(file_name) -> F.Column:
    """Lower-cased extension without the dot ('' when the name has none)."""
    return F.lower(F.regexp_extract(file_name, r"\.([^./]*)$", 1))


def supported_files(files: DataFrame) -> DataFrame:
    """Files whose name ends, ignoring case, in a supported extension, with ``extension``."""
    return files.withColumn("extension", extension(F.col("file_name"))).where(
        F.col("extension").isin(*SUPPORTED_EXTENSIONS)
    )


def files_with_records(records: DataFrame) -> DataFrame:
    """(file_id, record_count); partial aggregation runs before the shuffle."""
    return records.groupBy("file_id").agg(F.count(F.lit(1)).alias("record_count"))


def catalog_with_counts(t: Tables) -> DataFrame:
    """Supported files with their record count (0 for files without records)."""
    def build() -> DataFrame:
        counts = files_with_records(t.export_records)
        return (
            supported_files(t.export_files)
            .join(counts, "file_id", "left")
            .withColumn("record_count", F.coalesce("record_count", F.lit(0)).cast("long"))
        )

    return derive(t, "catalog", build, materialize=True)


def source_catalog(t: Tables) -> DataFrame:
    """Every supported file of every batch folder with its batch's report day."""
    batches = t.batches.select("batch_id", "report_day")
    return supported_files(t.export_files).join(batches, "batch_id", "left").select(
        "file_id", "batch_id", "report_day", "path", "file_name", "extension", "modified_at"
    )


def recent_files(t: Tables, shown: int = RECENT_FILES_SHOWN) -> DataFrame:
    """The newest supported files of each batch, by time and then name, descending."""
    w = Window.partitionBy("batch_id").orderBy(F.col("modified_at").desc(), F.col("file_name").desc())
    return (
        supported_files(t.export_files)
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= shown)
        .select(
            "batch_id",
            "rank",
            "file_id",
            "file_name",
            F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss").alias("modified"),
        )
    )


def unreadable_sources(t: Tables) -> DataFrame:
    """Supported spreadsheets without records; each one stops its batch.

    A CSV without records is an empty file, not an error, and is left out.
    """
    files = catalog_with_counts(t).where(
        (F.col("record_count") == 0) & F.col("extension").isin(*SPREADSHEET_EXTENSIONS)
    )
    reason = (
        F.when(F.col("extension") == "xls", "legacy")
        .when(F.col("file_name").startswith("~$"), "lock")
        .otherwise("empty")
    )
    return files.select("file_id", "batch_id", "file_name", reason.alias("reason"))


def source_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return source_catalog(read_tables(spark, root))


def recent_files_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_files(read_tables(spark, root))


def unreadable_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return unreadable_sources(read_tables(spark, root))
