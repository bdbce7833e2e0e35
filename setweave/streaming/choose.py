"""The chosen feed files of every batch, kept current while file listings and records arrive as streams.

A file is recognised by its name and its first records, which may arrive in
any order and micro-batch. So every file has keyed streaming state of its own:
its listing and the lines of its preview. Whenever something new arrives for a
listed file, its facts so far go on. They are stored by micro-batch,
and the choice is made anew for the batches they touch. The state is part of the
stream's checkpoint: after a restart nothing is lost, and a replayed
micro-batch replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from setweave.operators.classify import PREVIEW_RECORDS, feeds_by_preview, preview_lines
from setweave.operators.selection import select_batch_feeds_of
from setweave.sources.catalog import supported_files
from setweave.streaming.maintain import BatchResults, read_buckets, write_buckets

SELECTION_SCHEMA = "batch_id long, feed string, file_id long, file_name string, complete boolean, missing array<string>"
STATE_COLUMNS = ("file_id", "batch_id", "file_name", "modified_us", "record_count", "preview")
FACTS_SCHEMA = "file_id long, batch_id long, file_name string, modified_at timestamp, record_count long, preview string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FilePreviews(StatefulProcessor):
    """Keeps the listing and the first lines of one file; forgets them when nothing has come for ``quiet`` time.

    All of it is one value, read once and written once however many lines
    arrive, since each access to the state is a call from Python to Spark.
    """

    def __init__(self, quiet: dt.timedelta):
        self.quiet_ms = int(quiet.total_seconds() * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.file = handle.getValueState("file", "listing string, lines string", self.quiet_ms)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.file.get()
        listing, lines = map(json.loads, known) if known else (None, {})
        for row in rows:
            if row.record_no is None:
                listing = [row.batch_id, row.file_name, row.modified_us]
            else:
                lines[str(row.record_no)] = row.line
        self.file.update((json.dumps(listing), json.dumps(lines)))
        if listing:
            preview = "\n".join(lines[number] for number in sorted(lines, key=int)).lower()
            yield Row(**dict(zip(STATE_COLUMNS, (key[0], *listing, len(lines), preview))))

    def close(self) -> None:
        pass


def maintain_selection(
    spark: SparkSession,
    batches: DataFrame,
    file_stream: DataFrame,
    record_stream: DataFrame,
    state: str,
    checkpoint: str,
    quiet: dt.timedelta = dt.timedelta(days=30),
) -> StreamingQuery:
    """Start keeping the chosen files of every batch current under ``state``.

    Only the first records of a file and its listing go through the shuffle.
    A file's state is dropped once nothing has come for it for ``quiet`` time;
    what it was recognised as stays.
    """
    # Old state is looked for when something arrives, not in empty micro-batches all the time.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    state = state.rstrip("/")
    results = BatchResults(state, SELECTION_SCHEMA)
    listed = supported_files(file_stream).select(
        "file_id", "batch_id", "file_name", F.unix_micros("modified_at").alias("modified_us")
    )
    rows = listed.unionByName(preview_lines(record_stream), allowMissingColumns=True)
    facts = rows.groupBy("file_id").transformWithState(
        FilePreviews(quiet),
        outputStructType=FACTS_SCHEMA.replace("modified_at timestamp", "modified_us long"),
        outputMode="Update",
        timeMode="ProcessingTime",
    )
    facts = facts.withColumn("modified_us", F.timestamp_micros("modified_us")).withColumnRenamed("modified_us", "modified_at")

    def step(updated: DataFrame, epoch: int) -> None:
        updated = updated.persist()
        write_buckets(updated, f"{state}/facts", epoch, "batch_id")
        touched = updated.select("batch_id").distinct()
        known = read_buckets(spark, f"{state}/facts", FACTS_SCHEMA, touched, "batch_id")
        newest = known.groupBy("file_id").agg(F.max_by(F.struct(*updated.columns), "epoch").alias("file")).select("file.*")
        classified = feeds_by_preview(supported_files(newest))
        results.publish(select_batch_feeds_of(classified, batches.join(touched, "batch_id", "left_semi")), touched, epoch)
        updated.unpersist()

    return facts.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(step).start()
