"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.ranks import number_rows, stored

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 32  # random offsets that each source tries


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """source, source_size and target of every source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` of all sizes by weight. A target stops at ``most`` times its
    source's size, and what it leaves is shared again by weight among the rest.
    That ends at one level: every target is its weight times the level, or its
    stop if that is lower. Each pass below sums the stopped and the open sources
    for the level so far; a level only rises, so the passes end.
    """
    sums = number_rows(sized.groupBy("source").agg(F.sum("size").alias("source_size")), ["source"], name="_n")
    sums = stored(
        sums.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_n") % len(weights) + 1).cast("int"))),
        "sources",
    )
    stop = F.col("source_size") * most
    total = sums.agg(F.sum("source_size")).first()[0] or 0
    level, stopped = 0.0, -1
    while True:
        full = F.lit(stopped >= 0) & (stop <= F.col("_weight") * F.lit(level))
        now, held, weight = sums.agg(
            F.count_if(full), F.sum(F.when(full, stop).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("_weight")))
        ).first()
        if now == stopped or not weight:
            break
        level, stopped = (total * share - held) / weight, now
    target = F.least(stop.cast("double"), F.col("_weight") * F.lit(level)) if weight else stop.cast("double")
    return sums.select("source", "source_size", target.alias("target"))


def mix_sources(
    df: DataFrame, order: Sequence[str], weights: Sequence[int] = (5, 2, 1), share: float = 1.0, most: int = 3, seed: int = 0
) -> DataFrame:
    """Add how many ``copies`` of each row the mix takes, with source_size and target.

    ``df`` has ``source`` and ``size``. Rows of a source, from small to large,
    each expect target / source_size copies. The running sum of expected copies
    starts at one random offset per source, and a row is taken once for each
    whole number that the sum passes while crossing it. So the copies taken up
    to any row are within one of those expected, and since neighbours are alike
    in size, the words taken come near the target. In a source of few rows that
    still depends on the offset, so of ``OFFSETS`` random ones each source keeps
    that which takes the words nearest to its target. A row is taken at most
    ``most`` times. Reruns agree; rows without words and sources without words
    are never taken, an empty table gives an empty result.
    """
    ranked = number_rows(df.drop("source_size", "target", "copies"), ["size", *order], within="source", name="_n")
    targets = source_targets(ranked.select("source", "size"), weights, share, most).withColumnRenamed("source", "_source")
    few = targets.limit(100_001).count() <= 100_000  # rows of a name and a few numbers
    of_source = lambda rows, facts: rows.join(F.broadcast(facts) if few else facts, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(offset: Column) -> Column:
        passed = lambda n: F.floor(n * rate + offset)
        taken = F.least(passed(F.col("_n") + 1) - passed(F.col("_n")), F.ceil(rate))
        return F.when(F.col("size") > 0, taken).otherwise(0).cast("int")

    # Offsets in 1024ths add to whole numbers without rounding.
    first = F.xxhash64(F.coalesce("_source", F.lit("")), F.lit(seed))
    offsets = [F.pmod(first + i * (1024 // OFFSETS), F.lit(1024)) / 1024 for i in range(OFFSETS)]
    miss = lambda offset: F.abs(F.sum(F.col("size") * copies(offset)) - F.first("target"))
    nearest = F.array_min(F.array(*(F.struct(miss(offset).alias("miss"), F.lit(i).alias("i")) for i, offset in enumerate(offsets))))
    chosen = of_source(ranked.select("source", "size", "_n"), targets).groupBy("_source").agg(nearest["i"].alias("_i"))
    targets = stored(
        targets.join(chosen.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
        .withColumn("_offset", F.element_at(F.array(*offsets), F.col("_i") + 1))
        .drop("_s", "_i"),
        "offsets",
    )
    return of_source(ranked, targets).withColumn("copies", copies(F.col("_offset"))).drop("_source", "_n", "_offset")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_sources(sized, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
