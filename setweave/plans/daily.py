"""The daily set report: per batch and roster set, the four feeds side by side.

One lazy plan over all batches: feed rows of the chosen files, matched to the
sets of the batch's latest accepted roster, numbered per set and feed,
zipped by position and stacked in set order. A batch is reported when it is
complete, accepted by staging and has an accepted roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.operators.align import row_positions_of, set_offsets, stack_sets, zip_positions
from setweave.operators.classify import FEEDS
from setweave.operators.feeds import feed_rows
from setweave.operators.membership import fanout_of, membership_of, report_roster_accounts, without_unlisted
from setweave.operators.selection import batch_completeness
from setweave.plans.staging import staging_status
from setweave.sources.rosters import chosen_rosters, roster_accounts, roster_sets
from setweave.tables import Tables, derive, read_tables

REPORT_COLUMNS = (
    "batch_id",
    "set_ord",
    "set_name",
    "pos",
    "row_index",
    "onduty_record_no",
    "productivity_record_no",
    "ur_record_no",
    "accuracy_record_no",
)


def report_status(t: Tables) -> DataFrame:
    """(batch_id, reported, reason) for every batch; one small row per batch, stored once per run."""
    return derive(t, "report_status", lambda: _report_status(t), materialize=True)


def _report_status(t: Tables) -> DataFrame:
    complete = batch_completeness(t).select("batch_id", "complete", "missing")
    staged = staging_status(t).select("batch_id", "accepted", F.col("reason").alias("stage_reason"))
    rostered = chosen_rosters(roster_accounts(t)).select("batch_id", F.lit(True).alias("has_roster"))
    status = complete.join(staged, "batch_id", "left").join(rostered, "batch_id", "left")
    reason = (
        F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.concat(F.lit("rejected: "), F.col("stage_reason")))
        .when(~F.col("complete"), F.concat(F.lit("missing feeds: "), F.array_join("missing", ", ")))
        .when(F.col("has_roster").isNull(), F.lit("no accepted roster"))
    )
    return status.select("batch_id", reason.isNull().alias("reported"), reason.alias("reason"))


def reported_batches(t: Tables) -> DataFrame:
    return report_status(t).where(F.col("reported")).select("batch_id")


def unreported_batches(t: Tables) -> DataFrame:
    """Batches without a report, with the reason."""
    return report_status(t).where(~F.col("reported")).select("batch_id", "reason")


def report_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(feed rows, roster accounts) of reported batches; most rows that no set lists are left out."""
    batches = reported_batches(t)
    accounts = derive(
        t,
        "report_accounts",
        lambda: report_roster_accounts(t).join(batches, "batch_id", "left_semi"),
        materialize=True,
    )
    return derive(t, "report_rows", lambda: without_unlisted(feed_rows(t), membership_of(accounts))), accounts


def report_lines(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The report from feed rows and the roster accounts of their batches."""
    fanout = fanout_of(rows, membership_of(accounts))
    stacked = stack_sets(zip_positions(row_positions_of(fanout)))
    names = roster_sets(accounts).select("batch_id", "set_ord", "set_name")
    return stacked.join(names, ["batch_id", "set_ord"], "left").select(*REPORT_COLUMNS)


def daily_set_report(t: Tables) -> DataFrame:
    rows, accounts = report_inputs(t)
    return report_lines(rows, accounts)


def stored_report(t: Tables) -> DataFrame:
    """The report, built once per run for jobs that read its lines several times."""
    return derive(t, "report_lines", lambda: daily_set_report(t), materialize=True)


def main_union(t: Tables) -> DataFrame:
    """The main report: all sets of each reported batch stacked in roster order, numbered from 0."""
    return daily_set_report(t).select("batch_id", "row_index", "set_ord", "set_name", "pos")


def set_feed_counts_of(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Matched rows per set and feed for every set of the roster, zeros included."""
    fanout = fanout_of(rows, membership_of(accounts))
    counts = fanout.groupBy("batch_id", "set_ord").pivot("feed", list(FEEDS)).agg(F.count(F.lit(1)))
    sets = roster_sets(accounts).select("batch_id", "set_ord", "set_name")
    out = sets.join(counts, ["batch_id", "set_ord"], "left")
    for f in FEEDS:
        out = out.withColumn(f, F.coalesce(F.col(f), F.lit(0)).cast("long"))
    return out.withColumn("height", F.greatest(*[F.col(f) for f in FEEDS]))


def set_feed_counts(t: Tables) -> DataFrame:
    rows, accounts = report_inputs(t)
    return set_feed_counts_of(rows, accounts).select("batch_id", "set_ord", *FEEDS, "height")


def set_feed_counts_by_day(t: Tables) -> DataFrame:
    """Matched rows per site, report day and feed of the reported batches, zeros included.

    ``set_rows`` counts a row once per set that lists its account,
    ``matched_rows`` once in all. Rows are counted per account before they meet
    the roster, so an account with very many rows is one row in that join.
    """
    rows, accounts = report_inputs(t)
    per_account = rows.where(F.col("account_key") != "").groupBy("batch_id", "feed", "account_key").agg(F.count("*").alias("n"))
    sets = membership_of(accounts).groupBy("batch_id", "account_key").agg(F.count("*").alias("sets"))
    counts = (
        per_account.join(sets, ["batch_id", "account_key"])
        .groupBy("batch_id", "feed")
        .agg(F.sum(F.col("n") * F.col("sets")).alias("set_rows"), F.sum("n").alias("matched_rows"))
    )
    days = t.batches.select("batch_id", "site", "report_day").join(reported_batches(t), "batch_id", "left_semi")
    feeds = days.withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEEDS])))
    return (
        feeds.join(counts, ["batch_id", "feed"], "left")
        .groupBy("site", "report_day", "feed")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("set_rows", "matched_rows")])
    )


def set_first_rows(counts: DataFrame) -> DataFrame:
    """Adds first_row_index: the row_index of a set's first report row, null when it has none."""
    offsets = set_offsets(counts.select("batch_id", "set_ord", "height"))
    return counts.join(offsets, ["batch_id", "set_ord"], "inner").withColumn(
        "first_row_index", F.when(F.col("height") > 0, F.col("offset"))
    ).drop("offset")


def daily_set_report_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_set_report(read_tables(spark, root))


def main_union_job(spark: SparkSession, root: str) -> DataFrame:
    return main_union(read_tables(spark, root))


def set_feed_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return set_feed_counts(read_tables(spark, root))


def set_feed_counts_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return set_feed_counts_by_day(read_tables(spark, root))


def report_status_job(spark: SparkSession, root: str) -> DataFrame:
    return report_status(read_tables(spark, root))
