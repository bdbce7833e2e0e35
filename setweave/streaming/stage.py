"""The cleaned stage kept current as export records arrive as a stream.

Records are cleaned once, when they arrive, and stored per micro-batch
(``<state>/stage/epoch=<id>``), with a per-file
cleaning summary of the arrived records. After each micro-batch the staging
status of every touched batch is recomputed from the file listing and the
record counts so far, and stored as that batch's newest status. The current
stage is the stored rows of batches whose newest status accepts them, so a
batch that turns out to hold an unreadable spreadsheet, or too few files,
drops out whole and comes back when it becomes acceptable. Every write of a
micro-batch replaces its own epoch folder, so replays after a restart never
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setweave.functions.text import clean_cells
from setweave.plans.staging import staging_status_of
from setweave.sources.catalog import supported_files
from setweave.streaming.maintain import read_epochs, write_epoch
from setweave.tables import few

STAGE_SCHEMA = "batch_id long, file_id long, record_no long, cells array<string>"
SUMMARY_SCHEMA = "file_id long, batch_id long, source_file string, records long, cells_total long, cells_changed long"
STATUS_SCHEMA = "batch_id long, accepted boolean, reason string, epoch long"


def _changed(raw, cleaned):
    return F.size(F.filter(F.zip_with(raw, cleaned, lambda a, b: a != b), lambda x: x))


def maintain_stage(
    spark: SparkSession, batches: DataFrame, files: DataFrame, record_stream: DataFrame, state: str, checkpoint: str
) -> StreamingQuery:
    """Start cleaning arriving records into the stage under ``state``."""
    state = state.rstrip("/")
    catalog = supported_files(files).select("file_id", "batch_id", "file_name", "extension")

    names = few(catalog.select("file_id", "batch_id", "file_name"))

    def step(arrived: DataFrame, epoch: int) -> None:
        recs = arrived.join(names, "file_id", "inner")
        recs = recs.withColumn("cleaned", clean_cells("cells")).persist()
        write_epoch(
            recs.select("batch_id", "file_id", "record_no", F.col("cleaned").alias("cells")).sortWithinPartitions(
                "batch_id", "file_id", "record_no"
            ),
            f"{state}/stage",
            epoch,
        )
        summary = recs.groupBy("file_id", "batch_id", F.col("file_name").alias("source_file")).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.size("cells")).alias("cells_total"),
            F.sum(_changed(F.col("cells"), F.col("cleaned"))).alias("cells_changed"),
        )
        write_epoch(summary.select([F.col(c).cast(t) for c, t in _fields(SUMMARY_SCHEMA)]), f"{state}/summary", epoch)
        touched = recs.select("batch_id").distinct()
        counts = read_epochs(spark, f"{state}/summary", SUMMARY_SCHEMA).groupBy("file_id").agg(
            F.sum("records").alias("record_count")
        )
        touched_catalog = catalog.join(touched, "batch_id", "left_semi").join(counts, "file_id", "left")
        touched_catalog = touched_catalog.withColumn("record_count", F.coalesce("record_count", F.lit(0)))
        status = staging_status_of(batches.join(touched, "batch_id", "left_semi"), touched_catalog)
        write_epoch(
            status.select("batch_id", "accepted", "reason", F.lit(epoch).cast("long").alias("epoch")).coalesce(1),
            f"{state}/status",
            epoch,
        )
        recs.unpersist()

    return record_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step).start()


def _fields(schema: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ")) for part in schema.split(",")]


def current_status(spark: SparkSession, state: str) -> DataFrame:
    status = read_epochs(spark, f"{state.rstrip('/')}/status", STATUS_SCHEMA)
    latest = status.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return status.join(latest, ["batch_id", "epoch"], "left_semi")


def current_stage(spark: SparkSession, state: str) -> DataFrame:
    """Stage rows of the batches whose newest status accepts them."""
    accepted = current_status(spark, state).where(F.col("accepted")).select("batch_id")
    stage = read_epochs(spark, f"{state.rstrip('/')}/stage", STAGE_SCHEMA)
    return stage.join(few(accepted), "batch_id", "left_semi").select("batch_id", "file_id", "record_no", "cells")


def current_summary(spark: SparkSession, state: str) -> DataFrame:
    """Per-file cleaning summary of everything arrived so far."""
    summary = read_epochs(spark, f"{state.rstrip('/')}/summary", SUMMARY_SCHEMA)
    return summary.groupBy("file_id", "batch_id", "source_file").agg(
        F.sum("cells_total").cast("long").alias("cells_total"),
        F.sum("cells_changed").cast("long").alias("cells_changed"),
    )
