"""Roster texts: a report date, then blocks of a set name and its accounts.

A roster body is one row, so splitting it into lines and blocks uses array
functions inside that row; only the kept blocks are numbered with a small
window per roster.

Rules: a leading BOM is dropped; lines end at CRLF, LF or CR and are stripped
of Unicode whitespace. The first non-blank line is the report date and must
be 10 characters with '-' third and sixth. The following lines split into
blocks at blank lines; one-line blocks are skipped. A block's first line,
cleaned, is the set name; its other lines are joined with a space and split
at commas, each piece cleaned, empty pieces dropped (so a line break without
a comma fuses two accounts). Blocks without accounts drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setweave.functions.text import EDGE, clean_cells, clean_text, normalize_account
from setweave.tables import Tables, derive, read_tables

LINE_BREAK = r"\r\n|\n|\r"
BOM = "\ufeff"


def _lines(body: Column) -> Column:
    no_bom = F.regexp_replace(body, "^" + BOM, "")
    return F.transform(F.split(no_bom, LINE_BREAK), lambda x: F.regexp_replace(x, EDGE, ""))


def date_shape_ok(date: Column) -> Column:
    """Only the shape is checked: 10 characters with '-' third and sixth."""
    return (F.length(date) == 10) & (F.substring(date, 3, 1) == "-") & (F.substring(date, 6, 1) == "-")


def parsed_date(date: Column) -> Column:
    """The date read as MM-DD-YYYY when it is a real calendar date, else null."""
    return F.when(date.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_timestamp(date, F.lit("MM-dd-yyyy")).cast("date"))


def roster_lines(rosters: DataFrame) -> DataFrame:
    """Adds lines, first (1-based position of the first non-blank line, 0 if none) and report_date."""
    with_lines = rosters.withColumn("lines", _lines(F.col("body")))
    first = F.array_position(F.transform("lines", lambda x: x != ""), True)
    return with_lines.withColumn("first", first).withColumn(
        "report_date", F.when(F.col("first") > 0, F.get(F.col("lines"), F.col("first") - 1))
    )


def report_date_check(rosters: DataFrame) -> DataFrame:
    """(roster_id, batch_id, report_date, shape_ok, parsed) for rosters with a non-blank line."""
    lines = roster_lines(rosters).where(F.col("first") > 0)
    return lines.select(
        "roster_id",
        "batch_id",
        "report_date",
        date_shape_ok(F.col("report_date")).alias("shape_ok"),
        parsed_date(F.col("report_date")).alias("parsed"),
    )


def _blocks(lines: Column, first: Column) -> Column:
    """Blocks of non-blank lines after the date line, split at blank lines."""
    rest = F.slice(lines, first + 1, F.greatest(F.size(lines) - first, F.lit(0)))
    text = F.regexp_replace(F.array_join(rest, "\n"), r"^\n+|\n+$", "")
    return F.split(text, r"\n{2,}")


def parse_rosters(rosters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts, rejected) for a rosters table.

    accounts: roster_id, batch_id, modified_at, report_date, set_ord, set_name,
    acct_ord, account, account_key; one row per kept account occurrence.
    rejected: roster_id, batch_id, reason in 'empty', 'bad date', 'no sets'.
    """
    lines = roster_lines(rosters)
    dated = lines.where((F.col("first") > 0) & date_shape_ok(F.col("report_date")))
    blocks = dated.select(
        "roster_id",
        "batch_id",
        "modified_at",
        "report_date",
        F.posexplode(_blocks(F.col("lines"), F.col("first"))).alias("block_no", "block"),
    )
    block_lines = F.split(F.col("block"), "\n")
    named = blocks.where(F.size(block_lines) >= 2).select(
        "roster_id",
        "batch_id",
        "modified_at",
        "report_date",
        "block_no",
        clean_text(F.get(block_lines, 0)).alias("set_name"),
        F.split(F.array_join(F.slice(block_lines, 2, F.size(block_lines)), " "), ",").alias("pieces"),
    )
    kept = named.withColumn("pieces", F.filter(clean_cells("pieces"), lambda x: x != "")).where(
        F.size("pieces") > 0
    )
    w = Window.partitionBy("roster_id").orderBy("block_no")
    numbered = kept.withColumn("set_ord", F.row_number().over(w).cast("long"))
    accounts = numbered.select(
        "roster_id",
        "batch_id",
        "modified_at",
        "report_date",
        "set_ord",
        "set_name",
        F.posexplode("pieces").alias("pos", "account"),
    ).select(
        "roster_id",
        "batch_id",
        "modified_at",
        "report_date",
        "set_ord",
        "set_name",
        (F.col("pos") + 1).cast("long").alias("acct_ord"),
        "account",
        normalize_account(F.col("account")).alias("account_key"),
    )
    with_sets = kept.select("roster_id").distinct().withColumn("has_sets", F.lit(True))
    reason = (
        F.when(F.col("first") == 0, "empty")
        .when(~date_shape_ok(F.col("report_date")), "bad date")
        .when(F.col("has_sets").isNull(), "no sets")
    )
    rejected = (
        lines.join(with_sets, "roster_id", "left")
        .select("roster_id", "batch_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return accounts, rejected


def roster_accounts(t: Tables) -> DataFrame:
    """Parsed roster accounts, derived once per run and stored."""
    return derive(t, "roster_accounts", lambda: parse_rosters(t.rosters)[0], materialize=True)


def ingest_rosters(t: Tables) -> DataFrame:
    return roster_accounts(t).select(
        "roster_id", "batch_id", "report_date", "set_ord", "set_name", "acct_ord", "account", "account_key"
    )


def rejected_rosters(t: Tables) -> DataFrame:
    return derive(t, "rejected_rosters", lambda: parse_rosters(t.rosters)[1])


def roster_sets(accounts: DataFrame) -> DataFrame:
    """One row per kept set: (roster_id, batch_id, set_ord, set_name)."""
    return accounts.groupBy("roster_id", "batch_id", "set_ord").agg(F.first("set_name").alias("set_name"))


def chosen_rosters(accounts: DataFrame) -> DataFrame:
    """(batch_id, roster_id): per batch the accepted roster modified last (ties: larger id)."""
    return accounts.groupBy("batch_id").agg(
        F.max_by("roster_id", F.struct("modified_at", "roster_id")).alias("roster_id")
    )


# Reference SQL (DuckDB) for report_date_check; WS spells out Unicode
# White_Space plus U+001C-U+001F.
REPORT_DATE_CHECK_SQL = """
WITH split AS (
    SELECT roster_id, batch_id,
           regexp_split_to_array(regexp_replace(body, '^\\x{feff}', ''), '\\r\\n|\\n|\\r') AS lines
    FROM rosters
),
lines AS (
    SELECT roster_id, batch_id, n, regexp_replace(lines[n], '^WS+|WS+$', '', 'g') AS line
    FROM (SELECT *, generate_subscripts(lines, 1) AS n FROM split)
),
first AS (
    SELECT roster_id, batch_id, arg_min(line, n) AS report_date
    FROM lines WHERE line <> '' GROUP BY roster_id, batch_id
)
SELECT roster_id, batch_id, report_date,
       length(report_date) = 10 AND substr(report_date, 3, 1) = '-' AND substr(report_date, 6, 1) = '-' AS shape_ok,
       CASE WHEN regexp_matches(report_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
            THEN try_strptime(report_date, '%m-%d-%Y')::DATE END AS parsed
FROM first
""".replace("WS", "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def ingest_rosters_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_rosters(read_tables(spark, root))


def report_date_check_job(spark: SparkSession, root: str) -> DataFrame:
    return report_date_check(read_tables(spark, root).rosters)
