"""Row numbers over a whole table, or within its groups, without a single-task sort."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setweave.session import scratch_dir

# Offsets have a row per sorted partition and group; up to this many are broadcast
# (some 10 MB), more are joined by a shuffle.
BROADCAST_OFFSETS = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    path = f"{scratch_dir(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: Sequence[str], within: str | None = None, name: str = "row_number") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (nulls last), within each value of ``within`` if given.

    The table is range-sorted over all partitions and written once; counts per
    partition then give each partition its offset. Rows that tie are told apart
    by an arbitrary last key, so a key that holds a third of all rows is still
    spread over many partitions. Equal rows are interchangeable, so the result
    does not depend on that key.
    """
    group = F.col(f"`{within}`") if within else F.lit(0)
    keys = [F.col("_group").asc_nulls_last(), *(F.col(f"`{c}`").asc_nulls_last() for c in order), F.col("_tie").asc()]
    laid = (
        df.withColumns({"_group": group, "_tie": F.monotonically_increasing_id()})
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33).cast("int"))
        .drop("_tie")
    )
    laid = stored(laid, "numbered")
    counts = laid.groupBy("_group", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_group").alias("_g"),
        F.col("_part").alias("_p"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    if counts.limit(BROADCAST_OFFSETS + 1).count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return (
        laid.join(offsets, (F.col("_part") == F.col("_p")) & F.col("_group").eqNullSafe(F.col("_g")))
        .withColumn(name, F.col("_at") + F.col("_shift"))
        .drop("_group", "_part", "_at", "_g", "_p", "_shift")
    )
