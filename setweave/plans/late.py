"""Reports to send again: sets whose lines changed because inputs came after their batch was due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.operators.align import row_positions_of
from setweave.operators.membership import fanout_of, membership_of
from setweave.plans.daily import report_inputs
from setweave.tables import Tables, read_tables


def line_contents(t: Tables) -> DataFrame:
    """(batch_id, set_ord, pos, feed, content): what each feed shows on each report line.

    ``content`` is a hash of the record's non-empty cells by column name, so the
    same record in another file, or with its columns in another order, is equal.
    """
    rows, accounts = report_inputs(t)
    cells = F.slice(F.arrays_zip(F.col("names").alias("name"), F.col("cells").alias("value")), F.lit(1), F.size("names"))
    filled = F.array_sort(F.filter(cells, lambda c: c["value"] != ""))
    content = F.unhex(F.sha2(F.to_json(filled), 256))
    rows = rows.select("batch_id", "feed", "record_no", "account_key", content.alias("content"))
    return row_positions_of(fanout_of(rows, membership_of(accounts))).select(
        "batch_id", "set_ord", "pos", "feed", "content"
    )


def late_report_changes(t: Tables) -> DataFrame:
    """Sets whose report from all inputs differs from the one from inputs that came in time.

    Only batches with a late file or roster can differ, so both reports are
    built for those alone. Heights are 0 where a set has no lines.
    """
    due = t.batches.select("batch_id", "received_at")
    late = lambda rows: rows.join(due, "batch_id").where(F.col("modified_at") > F.col("received_at")).select("batch_id")
    touched = late(t.export_files).union(late(t.rosters)).distinct()
    of_touched = lambda rows: rows.join(touched, "batch_id", "left_semi")
    in_time = lambda rows: rows.join(due, "batch_id").where(F.col("modified_at") <= F.col("received_at")).drop("received_at")
    batches, files, rosters = map(of_touched, (t.batches, t.export_files, t.rosters))
    final = line_contents(Tables(batches, files, t.export_records, rosters))
    first = line_contents(Tables(batches, in_time(files), t.export_records, in_time(rosters)))
    both = first.withColumn("side", F.lit("due")).unionByName(final.withColumn("side", F.lit("final")))
    on = lambda side: F.max(F.when(F.col("side") == side, F.col("content"))).alias(side)
    records = both.groupBy("batch_id", "set_ord", "pos", "feed").agg(on("due"), on("final"))
    lines = records.groupBy("batch_id", "set_ord", "pos").agg(
        (F.count("due") > 0).alias("was_due"),
        (F.count("final") > 0).alias("is_final"),
        F.bool_or(~F.col("due").eqNullSafe(F.col("final"))).alias("changed"),
    )
    return (
        lines.groupBy("batch_id", "set_ord")
        .agg(
            F.count_if("was_due").alias("due_rows"),
            F.count_if("is_final").alias("final_rows"),
            F.count_if("changed").alias("changed_rows"),
        )
        .where(F.col("changed_rows") > 0)
    )


def late_report_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return late_report_changes(read_tables(spark, root))
