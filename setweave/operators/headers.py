"""Column names of each recognised export, read from its header record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.functions.text import clean_cells
from setweave.operators.classify import classified_files
from setweave.notices import issue_warnings
from setweave.tables import Tables, derive, read_tables

# Records that precede the header, per feed; on-duty exports start with a
# timezone line and a note.
PREAMBLE_RECORDS = {"onduty": 2, "productivity": 0, "ur": 0, "accuracy": 0}

# Account column aliases per feed, in priority order (two on-duty aliases are
# the mis-decoded forms some exports carry).
ACCOUNT_ALIASES = {
    "onduty": ("邮箱/Email", "é‚®ç®±/Email", "Email", "邮箱", "é‚®ç®±"),
    "productivity": ("Moderator",),
    "ur": ("Name",),
    "accuracy": ("Moderator",),
}

DATE_COLUMN = "Date"


def header_record_no(feed: Column) -> Column:
    """Record number of the header: after the feed's preamble."""
    out = None
    for name, skip in PREAMBLE_RECORDS.items():
        cond = feed == name
        out = F.when(cond, F.lit(skip + 1)) if out is None else out.when(cond, F.lit(skip + 1))
    return out.cast("long")


def unique_names(names: Column) -> Column:
    """Blank names become 'Unnamed: i' (i from 0); repeats get '.1', '.2', ...

    A repeat takes the first numbered suffix not already taken by an earlier
    name of the same header. Headers are short, so the quadratic scan over the
    names assigned so far stays small.
    """
    named = F.transform(
        names, lambda x, i: F.when(x == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x)
    )

    def step(acc: Column, x: Column) -> Column:
        free = F.filter(
            F.sequence(F.lit(1), F.size(acc) + 1),
            lambda k: ~F.array_contains(acc, F.concat(x, F.lit("."), k.cast("string"))),
        )
        renamed = F.concat(x, F.lit("."), F.get(free, 0).cast("string"))
        return F.array_append(acc, F.when(F.array_contains(acc, x), renamed).otherwise(x))

    return F.aggregate(named, F.array().cast("array<string>"), step)


def headers_of(classified: DataFrame, records: DataFrame) -> DataFrame:
    """(file_id, batch_id, feed, header_no, names) for classified files with a header record."""
    files = classified.where(F.col("feed").isNotNull()).select(
        "file_id", "batch_id", "feed", header_record_no(F.col("feed")).alias("header_no")
    )
    max_header = max(PREAMBLE_RECORDS.values()) + 1
    heads = records.where(F.col("record_no") <= max_header).select("file_id", "record_no", "cells")
    joined = files.join(
        heads, (files.file_id == heads.file_id) & (heads.record_no == files.header_no), "inner"
    ).select(files.file_id, "batch_id", "feed", "header_no", "cells")
    return joined.select(
        "file_id", "batch_id", "feed", "header_no", unique_names(clean_cells("cells")).alias("names")
    )


def file_headers(t: Tables) -> DataFrame:
    """Headers of every classified file, derived once per run and stored."""
    return derive(t, "headers", lambda: headers_of(classified_files(t), t.export_records), materialize=True)


def header_promote(t: Tables) -> DataFrame:
    """One row per header cell: (file_id, col, name)."""
    return file_headers(t).select("file_id", F.posexplode("names").alias("pos", "name")).select(
        "file_id", (F.col("pos") + 1).cast("long").alias("col"), "name"
    )


def account_column(feed: Column, names: Column) -> Column:
    """The first account alias of the feed that is a header name, else null."""
    out = None
    for name, aliases in ACCOUNT_ALIASES.items():
        found = F.coalesce(*[F.when(F.array_contains(names, a), F.lit(a)) for a in aliases])
        out = F.when(feed == name, found) if out is None else out.when(feed == name, found)
    return out


def with_key_columns(headers: DataFrame) -> DataFrame:
    """Adds account_column, account_col and date_col (1-based positions, null when absent)."""
    acct = account_column(F.col("feed"), F.col("names"))
    date_pos = F.array_position("names", DATE_COLUMN)
    return headers.withColumn("account_column", acct).select(
        "*",
        F.when(F.col("account_column").isNotNull(), F.array_position("names", F.col("account_column")))
        .cast("long")
        .alias("account_col"),
        F.when((F.col("feed") == "ur") & (date_pos > 0), date_pos).cast("long").alias("date_col"),
    )


def resolve_account_column(t: Tables) -> DataFrame:
    """Per classified file, the header column that holds the account."""
    return with_key_columns(file_headers(t)).select(
        "file_id", "feed", "account_column", F.col("account_col").alias("col")
    )


def account_column_warnings(t: Tables) -> DataFrame:
    """One warning per classified file without an account column; it adds no report rows."""
    return resolve_account_column(t).where(F.col("account_column").isNull()).select(
        "file_id",
        "feed",
        F.concat(F.lit("no account column in "), F.col("feed"), F.lit(" file")).alias("warning"),
    )


def header_drift(t: Tables) -> DataFrame:
    """Header variants per feed across all batches, with the days they were seen."""
    days = t.batches.select("batch_id", "report_day")
    return (
        file_headers(t)
        .join(days, "batch_id", "left")
        .groupBy("feed", F.col("names").alias("header"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("files"),
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
        )
    )


def header_promote_job(spark: SparkSession, root: str) -> DataFrame:
    return header_promote(read_tables(spark, root))


def resolve_account_column_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    issue_warnings(account_column_warnings(t))
    return resolve_account_column(t)


def header_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return header_drift(read_tables(spark, root))
