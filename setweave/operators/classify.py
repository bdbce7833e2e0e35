"""Feed recognition: which of the four exports a file is, read from its content.

A file's *preview* is the text of its first 20 records, cleaned, with empty
cells left out, cells joined by a space and records by a newline, lower-cased.
Ordered keyword rules over the lower-cased file name and the preview give the
feed; the first rule that holds wins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.functions.text import clean_cells
from setweave.sources.catalog import SPREADSHEET_EXTENSIONS, catalog_with_counts
from setweave.tables import Tables, derive, read_tables

FEEDS = ("onduty", "productivity", "ur", "accuracy")
PREVIEW_RECORDS = 20

Rule = tuple[str, Callable[[Column, Column], Column]]


def _has(c: Column, *words: str) -> Column:
    out = None
    for w in words:
        cond = c.contains(w)
        out = cond if out is None else out & cond
    return out


def _any(c: Column, *words: str) -> Column:
    out = None
    for w in words:
        cond = c.contains(w)
        out = cond if out is None else out | cond
    return out


# The default rules, in order. Each takes (name, text) lower-cased.
DEFAULT_RULES: Sequence[Rule] = (
    ("productivity", lambda name, text: _has(text, "prod(case/h)") | _has(name, "total productivity")),
    ("accuracy", lambda name, text: _has(text, "sampled") | _has(name, "accr")),
    (
        "ur",
        lambda name, text: _has(name, "on duty ur")
        | _has(text, "on duty", "ur")
        | _has(text, "occupancy", "eph hrs", "working hrs"),
    ),
    (
        "onduty",
        lambda name, text: _has(text, "moderation task")
        | (_has(text, "rest") & _any(text, "status detail", "shift type", "no. of task"))
        | (name.startswith("data-") & _any(text, "status detail", "shift type")),
    ),
)


def preview_lines(records: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """(file_id, record_no, line) for the first records of each file.

    The record_no filter reaches the Parquet scan, so only the head of each
    file is read.
    """
    head = records.where(F.col("record_no") <= limit)
    cleaned = clean_cells(F.col("cells"))
    line = F.array_join(F.filter(cleaned, lambda x: x != ""), " ")
    return head.select("file_id", "record_no", line.alias("line"))


def file_preview_of(records: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """(file_id, records, preview) for every file with records.

    At most ``limit`` lines per file are gathered, so each group is bounded.
    """
    lines = preview_lines(records, limit)
    grouped = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_list(F.struct("record_no", "line"))).alias("lines"),
    )
    text = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    return grouped.select("file_id", F.col("records").cast("long"), F.lower(text).alias("preview"))


def file_preview(t: Tables) -> DataFrame:
    """Preview of every supported file that has records."""
    files = catalog_with_counts(t).where(F.col("record_count") > 0).select("file_id")
    return file_preview_of(t.export_records).join(files, "file_id", "inner")


def feed_of(name: Column, text: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """The first feed whose rule holds, else null."""
    out = None
    for feed, rule in rules:
        cond = rule(name, text)
        out = F.when(cond, F.lit(feed)) if out is None else out.when(cond, F.lit(feed))
    return out


def classified_files(t: Tables, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Every supported file with ``feed`` (null when no rule holds or unreadable).

    Keeps the catalog columns (batch_id, file_name, extension, modified_at,
    byte_size, record_count) for the selection steps. With the default rules
    the result is derived once per run and stored.
    """
    if rules is DEFAULT_RULES:
        return derive(t, "classified", lambda: _classify(t, rules), materialize=True)
    return _classify(t, rules)


def _classify(t: Tables, rules: Sequence[Rule]) -> DataFrame:
    catalog = catalog_with_counts(t)
    previews = file_preview_of(t.export_records).select("file_id", "preview")
    return feeds_by_preview(catalog.join(previews, "file_id", "left"), rules)


def feeds_by_preview(files: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Catalog rows with ``feed`` in place of their ``preview``."""
    name = F.lower(F.col("file_name"))
    text = F.coalesce(F.col("preview"), F.lit(""))
    unreadable = (F.col("record_count") == 0) & F.col("extension").isin(*SPREADSHEET_EXTENSIONS)
    feed = F.when(unreadable, F.lit(None).cast("string")).otherwise(feed_of(name, text, rules))
    return files.withColumn("feed", feed).drop("preview")


def classify_feed(t: Tables, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    return classified_files(t, rules).select("file_id", "batch_id", "feed")


def file_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return file_preview(read_tables(spark, root))


def classify_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_feed(read_tables(spark, root))
