"""Figures of teams and accounts: totals, averages and rates of the numbers in the feeds.

A cell counts if it is a decimal number, whatever the rest of its column holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.operators.feeds import cell, feed_rows
from setweave.operators.types import DECIMAL
from setweave.operators.membership import membership_of
from setweave.plans.daily import report_inputs
from setweave.sources.rosters import roster_sets
from setweave.tables import Tables, read_tables

EFFECTIVE_HOURS = "EPH Hrs"
WORKING_HOURS = "Working Hrs"
TARGET_UTILIZATION = 0.75


def number(value: Column) -> Column:
    """The cell as a number; null for any other text."""
    return F.when(value.rlike(DECIMAL), value.try_cast("double"))


def named_number(name: str) -> Column:
    """The number a feed row holds under a column name; null without that column."""
    return number(cell(F.col("cells"), F.nullif(F.array_position("names", name), F.lit(0))))


def ratio(above: Column, below: Column) -> Column:
    return F.when(below != 0, above / below)


def set_sums(rows: DataFrame, accounts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(batch_id, set_ord, feed, column, numbers, total) over the rows of each set, for all or some columns.

    Summed per account first: what joins the roster is one row per account and
    column, however many rows an account has or sets list it.
    """
    entries = F.arrays_zip(F.col("names").alias("column"), F.col("cells").alias("cell"))
    names = F.slice(entries, F.lit(1), F.size("names"))
    if columns is not None:
        names = F.filter(names, lambda e: e["column"].isin(*columns))
    cells = rows.where(F.col("account_key") != "").select("batch_id", "feed", "account_key", F.explode(names).alias("e"))
    numbers = cells.select("batch_id", "feed", "account_key", "e.column", number(F.col("e.cell")).alias("n"))
    per_account = (
        numbers.where(F.col("n").isNotNull())
        .groupBy("batch_id", "feed", "account_key", "column")
        .agg(F.count("n").alias("numbers"), F.sum("n").alias("total"))
    )
    return (
        per_account.join(membership_of(accounts), ["batch_id", "account_key"])
        .groupBy("batch_id", "set_ord", "feed", "column")
        .agg(F.sum("numbers").alias("numbers"), F.sum("total").alias("total"))
    )


def set_totals(t: Tables) -> DataFrame:
    """Count, total and average of the numbers in each column, per set and feed."""
    return set_sums(*report_inputs(t)).withColumn("average", F.col("total") / F.col("numbers"))


def set_utilization(t: Tables) -> DataFrame:
    """Average effective by average working hours of every reported set, and whether it reaches the target."""
    rows, accounts = report_inputs(t)
    sums = set_sums(rows.where(F.col("feed") == "ur"), accounts, [EFFECTIVE_HOURS, WORKING_HOURS])
    average = lambda name: F.max(F.when(F.col("column") == name, F.col("total") / F.col("numbers")))
    hours = sums.groupBy("batch_id", "set_ord").agg(
        average(EFFECTIVE_HOURS).alias("avg_effective_hours"), average(WORKING_HOURS).alias("avg_working_hours")
    )
    sets = roster_sets(accounts).select("batch_id", "set_ord", "set_name")
    return (
        sets.join(hours, ["batch_id", "set_ord"], "left")
        .withColumn("utilization", ratio(F.col("avg_effective_hours"), F.col("avg_working_hours")))
        .withColumn("on_target", F.col("utilization") >= TARGET_UTILIZATION)
    )


def account_scorecard(t: Tables) -> DataFrame:
    """Each account's tasks, cases per hour, utilization and accuracy, from all feeds of its batch.

    A rate takes only rows that hold both of its numbers.
    """
    sources = {
        "tasks": ("onduty", "No. of Task"),
        "cases": ("productivity", "Cases"),
        "handle_hours": ("productivity", "Handle Time(h)"),
        "effective_hours": ("ur", EFFECTIVE_HOURS),
        "working_hours": ("ur", WORKING_HOURS),
        "sampled": ("accuracy", "Sampled"),
        "correct": ("accuracy", "Correct"),
    }
    rates = {
        "cases_per_hour": ("cases", "handle_hours"),
        "utilization": ("effective_hours", "working_hours"),
        "accuracy": ("correct", "sampled"),
    }
    numbers = [F.when(F.col("feed") == feed, named_number(name)).alias(out) for out, (feed, name) in sources.items()]
    rows = feed_rows(t).where(F.col("account_key") != "").select("batch_id", "account_key", *numbers)
    both = lambda value, other: F.sum(F.when(F.col(other).isNotNull(), F.col(value)))
    return (
        rows.groupBy("batch_id", "account_key")
        .agg(
            *[F.sum(c).alias(c) for c in sources],
            *[ratio(both(above, below), both(below, above)).alias(rate) for rate, (above, below) in rates.items()],
        )
        .select(
            "batch_id", "account_key", "tasks", "cases", "handle_hours", "cases_per_hour", "effective_hours",
            "working_hours", "utilization", "sampled", "correct", "accuracy",
        )
    )


def set_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return set_totals(read_tables(spark, root))


def set_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    return set_utilization(read_tables(spark, root))


def account_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return account_scorecard(read_tables(spark, root))
