"""Set membership: which roster sets list the account of each feed row.

Matching is exact on the account key (edge whitespace stripped, lower-cased).
Empty keys never match. An account listed twice in a set counts once; one
listed in two sets belongs to both.

The membership table is one row per listed account of the batch's roster, so
it is small next to the feed rows. Joins on (batch_id, account_key) let
adaptive execution broadcast it when its measured size allows; otherwise both
sides shuffle on the key and skew-join splitting divides hot keys (such as a
shared queue account) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setweave.functions.text import WS
from setweave.operators.feeds import feed_rows
from setweave.operators.selection import batch_completeness
from setweave.sources.rosters import chosen_rosters, roster_accounts
from setweave.tables import Tables, derive, read_tables

BROADCAST_KEYS = 5_000_000  # 8 bytes each, some 50 in a task's lookup table


def listed_keys(accounts: DataFrame) -> DataFrame:
    """(roster_id, batch_id, set_ord, account_key, listed) per distinct non-empty key of a set."""
    return (
        accounts.where(F.col("account_key") != "")
        .groupBy("roster_id", "batch_id", "set_ord", "account_key")
        .agg(F.count(F.lit(1)).cast("long").alias("listed"))
    )


def roster_distinct(t: Tables) -> DataFrame:
    return listed_keys(roster_accounts(t)).select("roster_id", "set_ord", "account_key", "listed")


def report_roster_accounts(t: Tables) -> DataFrame:
    """Account rows of the roster each batch reports with: its latest accepted roster."""

    def build() -> DataFrame:
        accounts = roster_accounts(t)
        return accounts.join(chosen_rosters(accounts), ["batch_id", "roster_id"], "left_semi")

    return derive(t, "chosen_roster_accounts", build, materialize=True)


def membership_of(accounts: DataFrame) -> DataFrame:
    """(batch_id, set_ord, account_key): distinct non-empty keys of each set."""
    return (
        accounts.where(F.col("account_key") != "")
        .select("batch_id", "set_ord", "account_key")
        .distinct()
    )


def membership(t: Tables) -> DataFrame:
    return membership_of(report_roster_accounts(t))


def matched_rows_of(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Feed rows whose key is listed in any set of their batch's roster, each row once."""
    keys = members.select("batch_id", "account_key").distinct()
    return rows.where(F.col("account_key") != "").join(keys, ["batch_id", "account_key"], "left_semi")


def without_unlisted(rows: DataFrame, members: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """Leaves out feed rows that no set lists before they are shuffled with all their cells.

    Rows are looked up in the hashes of all listed keys, which every task gets.
    A few unlisted rows can stay, so an exact join has to follow. With more than
    ``most`` keys all rows stay.
    """
    key = F.xxhash64("batch_id", "account_key").alias("_listed")
    keys = members.select(key).distinct()
    if keys.count() > most:
        return rows
    return rows.withColumn("_listed", key).join(F.broadcast(keys), "_listed", "left_semi").drop("_listed")


def account_semi_join(t: Tables) -> DataFrame:
    rows = matched_rows_of(feed_rows(t), membership(t))
    return rows.select("file_id", "record_no", "batch_id", "feed", "account")


def fanout_of(rows: DataFrame, members: DataFrame) -> DataFrame:
    """One row per feed row and set listing its key."""
    return rows.where(F.col("account_key") != "").join(members, ["batch_id", "account_key"], "inner")


def roster_fanout(t: Tables) -> DataFrame:
    return fanout_of(feed_rows(t), membership(t)).select("batch_id", "set_ord", "feed", "file_id", "record_no")


def accounts_in_many_sets(t: Tables) -> DataFrame:
    """Keys listed in two or more sets of a roster, with the sets in order."""
    keys = listed_keys(roster_accounts(t))
    return (
        keys.groupBy("roster_id", "account_key")
        .agg(F.array_sort(F.collect_set("set_ord")).alias("sets"))
        .where(F.size("sets") >= 2)
    )


def fused_roster_accounts(t: Tables) -> DataFrame:
    """Roster entries that are not one address: inner whitespace, or not exactly one '@'."""
    accounts = roster_accounts(t)
    at_signs = F.size(F.split(F.col("account"), "@")) - 1
    odd = F.col("account").rlike(WS) | (at_signs != 1)
    parts = F.size(F.split(F.col("account"), WS + "+"))
    return accounts.where(odd).select(
        "roster_id", "set_ord", "acct_ord", "account", parts.cast("long").alias("parts")
    )


def roster_changes(t: Tables) -> DataFrame:
    """Keys added to or removed from each set between a batch's two latest accepted rosters."""
    accounts = roster_accounts(t)
    rosters = accounts.select("batch_id", "roster_id", "modified_at").distinct()
    w = Window.partitionBy("batch_id").orderBy(F.col("modified_at").desc(), F.col("roster_id").desc())
    ranked = rosters.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    pairs = ranked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
    ranked = ranked.join(pairs.select("batch_id"), "batch_id", "left_semi")
    keys = listed_keys(accounts).select("roster_id", "set_ord", "account_key")
    sides = keys.join(ranked.select("roster_id", "batch_id", "rank"), "roster_id", "inner")
    later = sides.where(F.col("rank") == 1).select("batch_id", "set_ord", "account_key", F.lit(True).alias("in_later"))
    earlier = sides.where(F.col("rank") == 2).select(
        "batch_id", "set_ord", "account_key", F.lit(True).alias("in_earlier")
    )
    both = later.join(earlier, ["batch_id", "set_ord", "account_key"], "full_outer")
    change = F.when(F.col("in_earlier").isNull(), "added").when(F.col("in_later").isNull(), "removed")
    return both.select("batch_id", "set_ord", "account_key", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def unmatched_feed_accounts(t: Tables) -> DataFrame:
    """Per batch and feed, keys with rows that no set of the batch's roster lists."""
    rows = feed_rows(t).where(F.col("account_key") != "")
    keys = membership(t).select("batch_id", "account_key").distinct()
    return (
        rows.join(keys, ["batch_id", "account_key"], "left_anti")
        .groupBy("batch_id", "feed", "account_key")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def roster_accounts_without_rows(t: Tables) -> DataFrame:
    """Roster keys of complete batches that match no row in any of the batch's feeds."""
    complete = batch_completeness(t).where(F.col("complete")).select("batch_id")
    present = feed_rows(t).where(F.col("account_key") != "").select("batch_id", "account_key").distinct()
    return (
        membership(t)
        .join(complete, "batch_id", "left_semi")
        .join(present, ["batch_id", "account_key"], "left_anti")
        .select("batch_id", "set_ord", "account_key")
    )


def roster_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_distinct(read_tables(spark, root))


def account_semi_join_job(spark: SparkSession, root: str) -> DataFrame:
    return account_semi_join(read_tables(spark, root))


def roster_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_fanout(read_tables(spark, root))


def accounts_in_many_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return accounts_in_many_sets(read_tables(spark, root))


def fused_roster_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return fused_roster_accounts(read_tables(spark, root))


def roster_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_changes(read_tables(spark, root))


def unmatched_feed_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_feed_accounts(read_tables(spark, root))


def roster_accounts_without_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_accounts_without_rows(read_tables(spark, root))
