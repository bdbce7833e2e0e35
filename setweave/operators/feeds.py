"""Feed tables: the data rows of each chosen export, with named, typed columns.

Data records are the records after the header that hold at least one
non-empty cleaned cell. The account of a row is the cell under the feed's
account column; NA tokens and missing cells are null. UR exports carry
summary rows whose cleaned Date is exactly ``Sum``; they are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.functions.text import clean_cells, normalize_account
from setweave.operators.classify import classified_files
from setweave.operators.headers import file_headers, with_key_columns
from setweave.operators.selection import select_batch_feeds
from setweave.operators.types import NA_TOKENS, inferred_types_of
from setweave.notices import issue_warnings
from setweave.tables import Tables, derive, few, read_tables

SUMMARY_DATE = "Sum"


def na_to_null(c: Column) -> Column:
    """Null for NA tokens and missing cells; the value otherwise."""
    return F.when(~c.isin(*NA_TOKENS), c)


def cell(cells: Column, pos: Column) -> Column:
    """The cell at a 1-based position; null when the position is null or beyond the record."""
    return F.when(pos.isNotNull(), F.get(cells, pos - 1))


def data_records_of(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Cleaned data records of the files in ``headers``, with the header columns attached.

    ``raw`` holds the cells as they were, if cleaning changed any.

    Records are joined first and cleaned after, so only records of these files
    pass through cleaning. The join shuffles by file, which also spreads the
    cleaning; adaptive execution splits files that hold very many records.
    Records of other files are left out before that shuffle.
    """
    recs = records.select("file_id", "record_no", "cells").join(few(headers.select("file_id")), "file_id", "left_semi")
    joined = recs.join(headers, "file_id", "inner").where(F.col("record_no") > F.col("header_no"))
    cleaned = joined.withColumnRenamed("cells", "raw").withColumn("cells", clean_cells("raw"))
    cleaned = cleaned.withColumn("raw", F.when(F.col("raw") != F.col("cells"), F.col("raw")))
    return cleaned.where(F.exists("cells", lambda x: x != ""))


def chosen_headers(t: Tables, complete_only: bool = True) -> DataFrame:
    """Header facts of the files chosen per batch and feed."""
    chosen = select_batch_feeds(t)
    if complete_only:
        chosen = chosen.where(F.col("complete"))
    headers = with_key_columns(file_headers(t))
    return headers.join(chosen.select("file_id"), "file_id", "inner")


def chosen_data(t: Tables) -> DataFrame:
    """Cleaned data records of the chosen files of complete batches, stored once per run.

    Every report step reads these rows; storing them means the sources are
    scanned and cleaned once however many steps follow.
    """
    return derive(t, "chosen_data", lambda: data_records_of(chosen_headers(t), t.export_records), materialize=True)


def feed_rows_of(data: DataFrame) -> DataFrame:
    """Adds account, account_key and date, and drops UR summary rows.

    A summary row is one whose cleaned Date cell reads exactly ``Sum``; other
    spellings such as ``sum`` are kept.
    """
    account = na_to_null(cell(F.col("cells"), F.col("account_col")))
    date = cell(F.col("cells"), F.col("date_col"))
    rows = data.withColumn("account", account).withColumn("date", date)
    rows = rows.where(~((F.col("feed") == "ur") & date.eqNullSafe(SUMMARY_DATE)))
    return rows.withColumn("account_key", normalize_account(F.col("account")))


def feed_rows(t: Tables) -> DataFrame:
    """Rows of every chosen file of every complete batch, cleaned, with the account resolved.

    Files without an account column give no rows. Columns: batch_id, feed,
    file_id, record_no, cells, raw, names, account, account_key, date.
    """
    def build() -> DataFrame:
        rows = feed_rows_of(chosen_data(t)).where(F.col("account_col").isNotNull())
        return rows.select(
            "batch_id", "feed", "file_id", "record_no", "cells", "raw", "names", "account", "account_key", "date"
        )

    return derive(t, "feed_rows", build)


def load_feed_tables(t: Tables) -> DataFrame:
    return feed_rows(t).select("batch_id", "feed", "file_id", "record_no", "account", "account_key")


def feed_load_warnings(t: Tables) -> DataFrame:
    """Chosen files without an account column, and UR files without a Date column.

    The first add no rows to any report, the second keep their summary rows.
    ``records`` counts the data records concerned. A file that ends before its
    header has no columns. Stored, so that a warning issued from it is the one
    returned.
    """

    def build() -> DataFrame:
        chosen = select_batch_feeds(t).where(F.col("complete")).select("batch_id", "file_id", "feed")
        columns = with_key_columns(file_headers(t)).select("file_id", "account_col", "date_col")
        records = chosen_data(t).groupBy("file_id").agg(F.count("*").alias("records"))
        missing = F.array(
            F.when(F.col("account_col").isNull(), "no account column"),
            F.when((F.col("feed") == "ur") & F.col("date_col").isNull(), "no Date column"),
        )
        faulty = chosen.join(columns, "file_id", "left").withColumn("warning", F.explode(F.array_compact(missing)))
        return faulty.join(records, "file_id", "left").select(
            "batch_id", "file_id", "feed", "warning", F.coalesce("records", F.lit(0)).cast("long").alias("records")
        )

    return derive(t, "feed_load_warnings", build, materialize=True)


def drop_summary_rows(t: Tables) -> DataFrame:
    """Kept data records of every UR file, with its cleaned Date cell (null if empty or absent)."""
    headers = with_key_columns(file_headers(t).where(F.col("feed") == "ur"))
    data = data_records_of(headers, t.export_records)
    date = cell(F.col("cells"), F.col("date_col"))
    kept = data.where(~date.eqNullSafe(SUMMARY_DATE))
    return kept.select("file_id", "record_no", F.when(date != "", date).alias("date"))


def summary_filter_warnings(t: Tables) -> DataFrame:
    """UR files without a Date column, whose summary rows cannot be told apart."""
    headers = with_key_columns(file_headers(t).where(F.col("feed") == "ur"))
    return headers.where(F.col("date_col").isNull()).select(
        "file_id", F.lit("no Date column; summary rows kept").alias("warning")
    )


def column_values(data: DataFrame) -> DataFrame:
    """One row per data record and header column: (file_id, record_no, col, name, value).

    Missing cells give a null value; cells beyond the header are not columns.
    """
    width = F.size("names")
    values = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(F.col("cells"), i))
    pairs = F.arrays_zip(F.col("names").alias("name"), values.alias("value"))
    exploded = data.where(width > 0).select(
        "file_id", "feed", "record_no", F.posexplode(pairs).alias("pos", "pair")
    )
    return exploded.select(
        "file_id",
        "feed",
        "record_no",
        (F.col("pos") + 1).cast("long").alias("col"),
        F.col("pair.name").alias("name"),
        F.col("pair.value").alias("value"),
    )


def header_columns(headers: DataFrame) -> DataFrame:
    """(file_id, col, name) for every header cell."""
    return headers.select("file_id", F.posexplode("names").alias("pos", "name")).select(
        "file_id", (F.col("pos") + 1).cast("long").alias("col"), "name"
    )


def infer_types(t: Tables) -> DataFrame:
    """One type per column of every classified file, before any summary row is removed."""
    headers = file_headers(t)
    return inferred_types_of(data_records_of(headers, t.export_records), header_columns(headers))


def plain_double(value: Column) -> Column:
    """The text of a number read as a double, without an exponent."""
    short = value.cast("double").cast("string")
    long = plain_digits(value)
    long = F.when(long.rlike(r"^-?[0-9]+$"), F.concat(long, F.lit(".0"))).otherwise(long)
    return F.when(short.contains("E"), long).otherwise(short)


def plain_integer(value: Column) -> Column:
    """The text of a whole number of any length: no plus sign, no leading zeros."""
    digits = F.regexp_replace(F.trim(value), r"^(-?)\+?0+(?=\d)|^\+", "$1")
    return F.when(digits == "-0", "0").otherwise(digits)


def typed_text(value: Column, kind: Column) -> Column:
    """The text of a typed value: numbers and booleans as parsed, text unchanged."""
    v = na_to_null(value)
    return (
        F.when(kind == "long", plain_integer(v))
        .when(kind == "double", plain_double(v))
        .when(kind == "boolean", F.lower(v))
        .otherwise(v)
    )


NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?)0*([0-9]*))?$"
LONGEST_EXPONENT = 4  # digits; a number beyond it would fill a page, and keeps its own text


def plain_digits(value: Column) -> Column:
    """A decimal number of any length in plain digits: no exponent, plus sign or needless zeros."""
    sign, whole, part, way, power = (F.regexp_extract(value, NUMBER_PARTS, i) for i in range(1, 6))
    shift = F.coalesce(F.concat(way, power).try_cast("int"), F.lit(0))
    digits = F.concat(whole, part)
    point = F.length(whole) + shift
    before = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0"))).otherwise("0")
    after = F.when(point < 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.substring(digits, point + 1, F.length(digits))
    )
    before = F.regexp_replace(before, r"^0+(?=\d)", "")
    after = F.regexp_replace(after, r"0+$", "")
    text = F.when(after == "", before).otherwise(F.concat(before, F.lit("."), after))
    signed = F.when((sign == "-") & (text != "0"), F.concat(sign, text)).otherwise(text)
    return F.when(F.length(power) > LONGEST_EXPONENT, value).otherwise(signed)


def exact_text(value: Column, kind: Column) -> Column:
    """The text of a typed value, numbers exact."""
    v = na_to_null(value)
    return (
        F.when(kind.isin("long", "double"), plain_digits(v)).when(kind == "boolean", F.lower(v)).otherwise(v)
    )


def sanitize_table(t: Tables) -> DataFrame:
    """Every data cell of every loaded feed table, cleaned when text, typed values unchanged."""
    headers = chosen_headers(t)
    data = chosen_data(t)
    types = inferred_types_of(data, header_columns(headers)).select("file_id", "col", "type")
    rows = feed_rows_of(data).where(F.col("account_col").isNotNull())
    typed = column_values(rows).join(types, ["file_id", "col"], "inner")
    return typed.select(
        "file_id",
        "record_no",
        "col",
        F.col("name").alias("column"),
        typed_text(F.col("value"), F.col("type")).alias("value"),
    )


def na_token_profile(t: Tables) -> DataFrame:
    """How often each NA token stands in each column of the chosen files of each feed."""
    chosen = select_batch_feeds(t).select("file_id")
    headers = file_headers(t).join(chosen, "file_id", "inner")
    values = column_values(data_records_of(headers, t.export_records))
    return (
        values.where(F.col("value").isin(*NA_TOKENS))
        .groupBy("feed", F.col("name").alias("column"), F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).cast("long").alias("cells"))
    )


def load_feed_tables_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    issue_warnings(feed_load_warnings(t))
    return load_feed_tables(t)


def feed_load_warnings_job(spark: SparkSession, root: str) -> DataFrame:
    warnings = feed_load_warnings(read_tables(spark, root))
    issue_warnings(warnings)
    return warnings


def drop_summary_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    issue_warnings(summary_filter_warnings(t))
    return drop_summary_rows(t)


def infer_types_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_types(read_tables(spark, root))


def sanitize_table_job(spark: SparkSession, root: str) -> DataFrame:
    return sanitize_table(read_tables(spark, root))


def na_token_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return na_token_profile(read_tables(spark, root))
