"""The cleaned stage: every supported source of every accepted batch, cleaned once.

A batch is rejected whole when it has fewer than four supported files or a
supported spreadsheet that cannot be read (it has no records). Records are
cleaned and stored once, partitioned by batch, each with the changes that
cleaning made; the summary and the trim audit are read from there. They cover
rejected batches too, whose records stay out of the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.functions.text import clean_cells
from setweave.operators.audit import capped_sample_of, changed_cells_of, clean_stats_of, source_files, with_changes
from setweave.session import scratch_dir
from setweave.sources.catalog import SPREADSHEET_EXTENSIONS, catalog_with_counts
from setweave.store import Run, spread, stored_rows
from setweave.tables import Tables, derive, few, read_tables

MIN_FILES = 4


def staging_status_of(batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """(batch_id, files, unreadable, accepted, reason) for every batch."""
    unreadable = (F.col("record_count") == 0) & F.col("extension").isin(*SPREADSHEET_EXTENSIONS)
    per_batch = catalog.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(unreadable).alias("unreadable")
    )
    status = batches.select("batch_id").join(per_batch, "batch_id", "left").fillna(0, ["files", "unreadable"])
    reason = (
        F.when(F.col("unreadable") > 0, "unreadable spreadsheet")
        .when(F.col("files") < MIN_FILES, "fewer than four supported files")
    )
    return status.select(
        "batch_id",
        F.col("files").cast("long"),
        F.col("unreadable").cast("long"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def staging_status(t: Tables) -> DataFrame:
    return derive(t, "staging_status", lambda: staging_status_of(t.batches, catalog_with_counts(t)))


def accepted_batches(t: Tables) -> DataFrame:
    return staging_status(t).where(F.col("accepted")).select("batch_id")


def rejected_batches(t: Tables) -> DataFrame:
    return staging_status(t).where(~F.col("accepted")).select("batch_id", "reason")


# Rows of one file that go to one task when the stage is written.
ROWS_PER_TASK = 1 << 16

STAGE_SCHEMA = "file_id long, record_no long, cells array<string>, accepted boolean, batch_id long"
SUMMARY_SCHEMA = "file_id long, batch_id long, source_file string, cells_total long, cells_changed long"
TRIM_SCHEMA = (
    "batch_id long, source_file string, row long, column long, original_preview string, cleaned_preview string"
)
REJECTED_SCHEMA = "batch_id long, reason string"


def stage_cleaned_sources(t: Tables) -> DataFrame:
    """(batch_id, file_id, record_no, cells) with every cell cleaned, for accepted batches."""
    files = source_files(t).join(accepted_batches(t), "batch_id", "left_semi").select("file_id", "batch_id")
    records = t.export_records.join(files, "file_id").withColumn("cells", clean_cells("cells"))
    return records.select("batch_id", "file_id", "record_no", "cells")


def known_batches(t: Tables) -> DataFrame:
    """Every batch that is listed or has files."""
    return t.batches.select("batch_id").union(t.export_files.select("batch_id")).distinct()


def write_stage_outputs(t: Tables, root: str) -> None:
    """Store the cleaned records, the summary per file, the trim audit and the rejected batches.

    All become visible together and replace what earlier runs stored for the
    same batches.
    """
    run = Run(t.batches.sparkSession, root)
    status = staging_status(t).select("batch_id", "accepted")
    files = source_files(t)
    facts = files.join(status, "batch_id", "left").select(
        "file_id", "batch_id", F.coalesce("accepted", F.lit(False)).alias("accepted")
    )
    records = spread(
        t.export_records.join(few(facts), "file_id"), "batch_id", F.floor(F.col("record_no") / ROWS_PER_TASK)
    )
    stage = run.write(
        "stage",
        with_changes(records).sortWithinPartitions("accepted", "batch_id", "file_id", "record_no"),
        ["accepted", "batch_id"],
    )
    run.save("summary", clean_stats_of(stage, files))
    run.save("trim_audit", capped_sample_of(changed_cells_of(stage, files)))
    run.save("rejected", rejected_batches(t))
    run.commit(known_batches(t))


def stored_stage(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records of the batches that their latest run accepted."""
    rows = stored_rows(spark, root, "stage", STAGE_SCHEMA).where("accepted")
    return rows.select("batch_id", "file_id", "record_no", "cells")


def stage_cleaned_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the stage and its audits to the shared scratch folder and reads the stage back."""
    t = read_tables(spark, root)
    path = f"{scratch_dir(spark, 'stage')}/{t.run_id}"
    write_stage_outputs(t, path)
    return stored_stage(spark, path)
