"""Data-quality profiles of the exports: repeats, late rows, sizes, frequent and distinct accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.operators.classify import FEEDS, classified_files
from setweave.operators.feeds import SUMMARY_DATE, cell, data_records_of, feed_rows
from setweave.operators.headers import file_headers, header_record_no, with_key_columns
from setweave.operators.membership import matched_rows_of, membership
from setweave.operators.selection import select_batch_feeds
from setweave.tables import Tables, read_tables

# Relative error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
FREQUENT_SHARE = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def duplicate_data_records(t: Tables) -> DataFrame:
    """Groups of two or more records of a file with equal raw cells, after the header.

    Grouping on (file_id, cells) pre-aggregates in each map task, so a large
    group of copies shuffles one partial row per task.
    """
    files = classified_files(t).where(F.col("feed").isNotNull()).select(
        "file_id", header_record_no(F.col("feed")).alias("header_no")
    )
    data = t.export_records.join(files, "file_id", "inner").where(F.col("record_no") > F.col("header_no"))
    return (
        data.groupBy("file_id", "cells")
        .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("file_id", "first_record_no", "copies")
    )


def chosen_files(t: Tables) -> DataFrame:
    return select_batch_feeds(t)


def ur_late_rows(t: Tables) -> DataFrame:
    """Per chosen UR file with a Date column: rows grouped by a Date other than the report day."""
    chosen = select_batch_feeds(t).where(F.col("feed") == "ur").select("file_id")
    headers = with_key_columns(file_headers(t)).join(chosen, "file_id", "left_semi")
    headers = headers.where(F.col("date_col").isNotNull())
    data = data_records_of(headers, t.export_records)
    date = cell(F.col("cells"), F.col("date_col"))
    kept = data.where(~date.eqNullSafe(SUMMARY_DATE)).select(
        "file_id", "batch_id", F.when(date != "", date).alias("date")
    )
    days = t.batches.select("batch_id", F.date_format("report_day", "yyyy-MM-dd").alias("day"))
    late = kept.join(days, "batch_id", "inner").where(~F.col("date").eqNullSafe(F.col("day")))
    return late.groupBy("file_id", "batch_id", "date").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def approx_distinct_accounts(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-empty account keys per site and report day over the four feeds."""
    rows = feed_rows(t).where(F.col("account_key") != "").select("batch_id", "account_key")
    days = t.batches.select("batch_id", "site", "report_day")
    return (
        rows.join(days, "batch_id", "inner")
        .groupBy("site", "report_day")
        .agg(F.approx_count_distinct("account_key", rsd).cast("double").alias("estimate"))
    )


def frequent_accounts(t: Tables, share: float = FREQUENT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of all feed rows with a key, with their counts.

    Counts per key are exact (partial aggregation before the shuffle); only
    the total N, one number, reaches the driver to set the threshold.
    """
    rows = feed_rows(t).where(F.col("account_key") != "")
    per_key = rows.groupBy("account_key").agg(F.count(F.lit(1)).alias("n"))
    total = per_key.agg(F.sum("n")).first()[0] or 0
    return per_key.where(F.col("n") >= F.lit(share * total)).select(
        "account_key",
        F.col("n").cast("double").alias("rows"),
        (F.col("n") / F.lit(float(total) if total else 1.0)).alias("share"),
    )


def data_row_counts(t: Tables) -> DataFrame:
    """(batch_id, feed, file_id, n) for every chosen file; n counts its data records."""
    chosen = select_batch_feeds(t).select("batch_id", "feed", "file_id")
    headers = file_headers(t).join(chosen.select("file_id"), "file_id", "left_semi")
    counts = data_records_of(headers, t.export_records).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return chosen.join(counts, "file_id", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def file_size_quantiles(t: Tables) -> DataFrame:
    """Approximate quantiles of data rows per chosen file, per feed."""
    qs = F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY)
    agg = data_row_counts(t).groupBy("feed").agg(F.count(F.lit(1)).cast("long").alias("files"), qs.alias("q"))
    return agg.select(
        "feed",
        "files",
        *[F.get(F.col("q"), i).cast("double").alias(f"p{round(q * 100)}") for i, q in enumerate(QUANTILES)],
    )


def batch_feed_row_counts(t: Tables) -> DataFrame:
    """Per batch and chosen feed: data rows, rows with an account, rows matching the roster."""
    rows = feed_rows(t)
    matched = matched_rows_of(rows, membership(t)).groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("matched")
    )
    totals = rows.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col("account_key") != "").alias("with_account")
    )
    chosen = chosen_files(t).select("batch_id", "feed")
    out = chosen.join(totals, ["batch_id", "feed"], "left").join(matched, ["batch_id", "feed"], "left")
    return out.select(
        "batch_id",
        "feed",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("data_rows", "with_account", "matched")],
    )


def account_feed_presence(t: Tables) -> DataFrame:
    """Per batch and account key, which feeds hold rows for it and how many rows in all."""
    rows = feed_rows(t).where(F.col("account_key") != "")
    flags = [F.bool_or(F.col("feed") == f).alias(f) for f in FEEDS]
    return rows.groupBy("batch_id", "account_key").agg(*flags, F.count(F.lit(1)).cast("long").alias("rows"))


def duplicate_data_records_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_data_records(read_tables(spark, root))


def ur_late_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return ur_late_rows(read_tables(spark, root))


def approx_distinct_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_accounts(read_tables(spark, root))


def frequent_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_accounts(read_tables(spark, root))


def file_size_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return file_size_quantiles(read_tables(spark, root))


def batch_feed_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_feed_row_counts(read_tables(spark, root))


def account_feed_presence_job(spark: SparkSession, root: str) -> DataFrame:
    return account_feed_presence(read_tables(spark, root))
