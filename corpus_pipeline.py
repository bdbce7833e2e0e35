"""From raw documents to shuffled shards of a training corpus, in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; the last adds each one's shard and slot. ``root`` holds the
tables that stages learn from: labels and benchmark. Rows with nulls, empty
texts or repeated rows pass as the stages say; columns beyond doc_id, text and
source pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.leaks import without_leaks
from setweave.llm.mixing import mix_sources, word_count
from setweave.llm.neardup import near_duplicates
from setweave.llm.quality import good_documents
from setweave.llm.ranks import stored
from setweave.llm.sharding import shard_rows

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose learned quality score is too low; texts without words are scored too."""
    return good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Repeated rows leave one; rows without an id count as repeated if their texts
    are equal. Documents without words are no duplicates of each other, and
    those without an id can't be named as a near duplicate: both stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"))
    extra = groups.where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once, or up to three times."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("document"))
    taken = mix_sources(sized, ["doc_id"]).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle the documents into shards, by a permutation of their order by doc_id and a hash of the text.

    The hash stands for the text because sorting sends samples of its keys to Spark's driver.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return shard_rows(keyed, ["doc_id", "_text_key"], SHARDS).drop("_text_key")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``, storing what each one keeps."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
