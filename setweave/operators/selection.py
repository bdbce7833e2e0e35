"""Choosing the files of a batch: the newest file of each feed, and batch completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setweave.operators.classify import FEEDS, classified_files
from setweave.tables import Tables, derive, read_tables

MIN_FILES = 4


def _newest(value: str | F.Column) -> F.Column:
    """The value of the file with the latest modified_at, ties to the greatest file_name."""
    return F.max_by(value, F.struct("modified_at", "file_name"))


def latest_per_feed_of(classified: DataFrame) -> DataFrame:
    """(batch_id, feed, file_id, file_name, modified_at, versions) per batch and feed."""
    return (
        classified.where(F.col("feed").isNotNull())
        .groupBy("batch_id", "feed")
        .agg(
            _newest(F.struct("file_id", "file_name", "modified_at")).alias("chosen"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(
            "batch_id",
            "feed",
            "chosen.file_id",
            "chosen.file_name",
            "chosen.modified_at",
            F.col("versions").cast("long"),
        )
    )


def latest_per_feed(t: Tables) -> DataFrame:
    return latest_per_feed_of(classified_files(t)).select(
        "batch_id", "feed", "file_id", "modified_at", "versions"
    )


def _missing(found: F.Column) -> F.Column:
    required = F.array(*[F.lit(f) for f in FEEDS])
    return F.filter(required, lambda f: ~F.array_contains(found, f))


def batch_status_of(batches: DataFrame, classified: DataFrame) -> DataFrame:
    """(batch_id, files, feeds_found, missing, complete) for every batch, with or without files."""
    per_batch = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_set("feed")).alias("feeds_found"),
    )
    status = batches.select("batch_id").join(per_batch, "batch_id", "left")
    found = F.coalesce(F.col("feeds_found"), F.array().cast("array<string>"))
    files = F.coalesce(F.col("files"), F.lit(0)).cast("long")
    return status.select(
        "batch_id",
        files.alias("files"),
        found.alias("feeds_found"),
        _missing(found).alias("missing"),
    ).withColumn("complete", (F.col("files") >= MIN_FILES) & (F.size("missing") == 0))


def batch_completeness(t: Tables) -> DataFrame:
    return derive(t, "batch_status", lambda: batch_status_of(t.batches, classified_files(t)), materialize=True)


def select_batch_feeds_of(classified: DataFrame, batches: DataFrame) -> DataFrame:
    """(batch_id, feed, file_id, file_name, complete, missing) per batch and chosen feed."""
    chosen = latest_per_feed_of(classified)
    status = batch_status_of(batches, classified).select("batch_id", "complete", "missing")
    return chosen.join(status, "batch_id", "inner").select(
        "batch_id", "feed", "file_id", "file_name", "complete", "missing"
    )


def select_batch_feeds(t: Tables) -> DataFrame:
    """Chosen files per batch and feed, derived once per run and stored."""
    return derive(t, "chosen", lambda: select_batch_feeds_of(classified_files(t), t.batches), materialize=True)


def incomplete_batches(t: Tables) -> DataFrame:
    """Batches that cannot be reported, with their missing feeds; includes batches without files."""
    return batch_completeness(t).where(~F.col("complete"))


def feed_version_conflicts(t: Tables) -> DataFrame:
    """Batch feeds with several files, and whether name order and time order disagree."""
    classified = classified_files(t).where(F.col("feed").isNotNull())
    w = Window.partitionBy("batch_id", "feed")
    marked = classified.withColumn("latest_time", F.max("modified_at").over(w))
    return (
        marked.groupBy("batch_id", "feed")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            _newest("file_id").alias("by_time"),
            F.max_by("file_id", "file_name").alias("by_name"),
            F.count_if(F.col("modified_at") == F.col("latest_time")).alias("at_latest"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "batch_id",
            "feed",
            F.col("versions").cast("long"),
            "by_time",
            "by_name",
            (F.col("by_time") != F.col("by_name")).alias("disagree"),
            (F.col("at_latest") >= 2).alias("tie"),
        )
    )


def late_file_arrivals(t: Tables) -> DataFrame:
    """Files modified after their batch was due, and whether they replace an earlier version."""
    batches = t.batches.select("batch_id", "received_at")
    late = t.export_files.join(batches, "batch_id", "inner").where(
        F.col("modified_at") > F.col("received_at")
    )
    classified = classified_files(t).where(F.col("feed").isNotNull())
    first_of_feed = classified.groupBy("batch_id", "feed").agg(F.min("modified_at").alias("first_time"))
    feeds = classified.select("file_id", "batch_id", "feed").join(
        first_of_feed, ["batch_id", "feed"], "inner"
    )
    late = late.join(feeds.select("file_id", "first_time"), "file_id", "left")
    seconds = F.expr("div(unix_micros(modified_at) - unix_micros(received_at), 1000000)")
    superseding = F.coalesce(F.col("first_time") < F.col("modified_at"), F.lit(False))
    return late.select(
        "file_id",
        "batch_id",
        seconds.cast("long").alias("late_seconds"),
        superseding.alias("superseding"),
    )


def latest_per_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_feed(read_tables(spark, root))


def batch_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_completeness(read_tables(spark, root))


def select_batch_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    return select_batch_feeds(read_tables(spark, root))


def feed_version_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_version_conflicts(read_tables(spark, root))


def late_file_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_file_arrivals(read_tables(spark, root))
