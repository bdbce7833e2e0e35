"""Reproducible shuffle of a table into shards by a keyed permutation of its row numbers."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.ranks import number_rows

ROUND_KEYS = (11, 23, 47, 89)
# With n rows the permuted square has at most 2 * sqrt(n) + 1 cells outside the
# table, so a walk of this length ends for every table of up to 256 rows, and
# fails with a chance below 1e-30 per row for larger ones; a walk that did not
# end stops the job instead of giving a wrong place.
LONGEST_WALK = 34


def _feistel(number: Column, side: int, seed: int) -> Column:
    """A keyed permutation of the numbers below side * side, in Feistel rounds of addition modulo ``side``."""
    halves = F.struct(F.floor(number / side).cast("long").alias("l"), (number % side).alias("r"))
    swap = lambda s, key: F.struct(
        s["r"].alias("l"), ((s["l"] + F.pmod(F.xxhash64(s["r"], key, F.lit(seed)), F.lit(side))) % side).alias("r")
    )
    return F.aggregate(
        F.array(*map(F.lit, ROUND_KEYS)), halves, swap, lambda s: s["l"] * F.lit(side).cast("long") + s["r"]
    )


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Where row ``number`` of a table of ``rows`` rows goes: a permutation of 0 to rows - 1.

    Numbers that leave the table are permuted again until they are inside it
    (cycle walking), which keeps the mapping one to one.
    """
    side = max(1, isqrt(max(rows, 1) - 1) + 1)
    walk = lambda x, _: F.when(x < rows, x).otherwise(_feistel(x, side, seed))
    first = _feistel(number.cast("long"), side, seed)
    place = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), first, walk)
    place = F.when(first < rows, first).otherwise(place)
    return F.when(place < rows, place).otherwise(F.raise_error("permutation walk did not end").cast("long"))


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0 without gaps).

    Row n in ``order`` (nulls last) goes to permuted place p: shard p mod
    shards, slot p div shards. Shards differ by at most one row; the same rows,
    order, shard count and seed always give the same places, whatever the
    number of files or partitions. Rows equal in ``order`` must be equal in all
    that matters to the caller. An empty table gives an empty result; columns
    of ``df`` named shard or slot are replaced.
    """
    numbered = number_rows(df.drop("shard", "slot"), order, name="_row")
    place = permuted(F.col("_row"), df.count(), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_row", "_place")
    )


def measured(documents: DataFrame) -> DataFrame:
    """doc_id with size (UTF-8 bytes of the text plus 1) and the text's CRC-32; a null text counts as empty."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; shards are equal in rows."""
    table = measured(spark.read.parquet(f"{root}/documents.parquet"))
    return shard_rows(table, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
