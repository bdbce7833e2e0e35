"""Near-duplicate documents: b-bit MinHash candidates, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setweave.llm.components import connected_components
from setweave.llm.minhash import BANDS, BITS, ROWS, distinct_shingles, fine_bands, signatures
from setweave.llm.ranks import stored
from setweave.llm.words import limit_batches

CROWDED = 128  # members of a bucket that are all compared with each other if need be
REFERENCES = 25  # members of a crowd whose common shingles the others are compared with
MIDDLE = 8  # members nearest to the reference that all others of the crowd are compared with
LOWEST = 0x1111111111111111  # the lowest bit of each minimum in a packed number


def agree(a: str, b: str, least: Column) -> Column:
    """Whether two sets may be ``least`` similar by their packed bits.

    Of the minima that differ, some have equal low bits by chance. Six standard
    errors are allowed, so a pair at ``least`` is lost with a chance of one in a
    billion. Built from plain functions, so that a join can sort out pairs
    before it writes them.
    """
    different = F.lit(0)
    for i in range(BANDS * ROWS * BITS // 64):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2))
        different += F.bit_count(x.bitwiseAND(F.lit(LOWEST)))
    share = least + (1 - least) * 2.0**-BITS
    return different <= BANDS * ROWS * (1 - share) + 6 * F.sqrt(BANDS * ROWS * share * (1 - share))


def plausible(a: str, b: str, percent: int) -> Column:
    """Whether two sketches (n_shingles, bits) may belong to sets that are ``percent`` / 100 alike, by size and bits."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & agree(f"{a}.bits", f"{b}.bits", F.lit(percent / 100))


def differences_agree(a: str, b: str, percent: int) -> Column:
    """Whether sets may be ``percent`` / 100 alike, by sketches (n_shingles, own, bits) of their differences from one reference.

    The sets may differ in so many shingles only; what their differences hold
    beyond that number (``own`` is the size of each) they must have in common.
    """
    allowed = (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * ((100 - percent) / (100 + percent))
    own = F.col(f"{a}.own") + F.col(f"{b}.own")
    return agree(f"{a}.bits", f"{b}.bits", F.greatest((own - allowed) / (own + allowed), F.lit(0.0)))


def shingle_sets(documents: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """doc_id and the whole shingle set, as an array of hashes, of the documents in ``ids``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = distinct_shingles(batch.column("text"), k)
            sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes[0].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    limit_batches(documents.sparkSession, megabytes=4)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(build, f"doc_id {kind}, shingles array<long>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have at least ``percent`` / 100 of their union in common."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    joined = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    return joined.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def across(placed: DataFrame, test: Callable[[str, str, int], Column], percent: int) -> DataFrame:
    """Pairs of members (band, key, crowd, doc_id, component, sketch) of one bucket that pass ``test`` and are in different components.

    The work lies in the comparisons, not the rows, so even small tables are dealt out by bucket instead of broadcast.
    """
    side = lambda n: placed.select("band", "key", F.col("doc_id").alias(n), *(F.col(c).alias(f"{n}_{c}") for c in ("component", "crowd", "sketch")))
    apart = F.expr("a < b and a_component <> b_component and coalesce(a_crowd <> b_crowd, true)")
    return side("a").join(side("b").hint("merge"), ["band", "key"]).where(apart & test("a_sketch", "b_sketch", percent)).select("a", "b").distinct()


def crowd_pairs(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be alike within each of ``crowds`` (crowd, doc_id, component).

    Documents that are all much alike, such as letters from one template, can't
    be told apart by what they share. So each is reduced to its difference
    from a common reference: the shingles that most of some members have. Two
    sets differ as much as their differences from any third set do. So a pair
    that is alike either stays so close to the reference that it is linked with
    the members nearest to it, or has much of its difference in common, which
    MinHash of the differences shows. Pairs that are no more alike than
    the whole crowd share next to nothing there.
    """
    members = stored(crowds.join(sets, "doc_id"), "crowds")
    order = Window.partitionBy("crowd").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = members.withColumn("at", F.row_number().over(order)).where(F.col("at") <= REFERENCES)
    counts = some.select("crowd", F.explode("shingles").alias("shingle")).groupBy("crowd", "shingle").count()
    common = some.groupBy("crowd").agg(F.count("*").alias("n")).join(counts, "crowd").groupBy("crowd").agg(
        F.collect_list(F.when(2 * F.col("count") > F.col("n"), F.col("shingle"))).alias("reference")
    )
    own = F.array_union(F.array_except("shingles", "reference"), F.array_except("reference", "shingles"))
    own = members.join(common, "crowd").select("crowd", "doc_id", "component", F.size("shingles").alias("n_shingles"), own.alias("shingles"))
    own = stored(own.withColumn("own", F.size("shingles")), "differences")
    nearest = own.withColumn("at", F.row_number().over(Window.partitionBy("crowd").orderBy("own", "doc_id"))).where(F.col("at") <= MIDDLE)
    starred = own.select("crowd", F.col("doc_id").alias("x")).join(nearest.select("crowd", F.col("doc_id").alias("y")), "crowd").where("x <> y")
    keyed = fine_bands(own.where("own > 0")).select(
        F.posexplode("keys").alias("band", "key"), F.lit(None).cast("long").alias("crowd"), "doc_id", "component", F.struct("n_shingles", "own", "bits").alias("sketch")
    )
    return across(keyed, differences_agree, percent).unionAll(
        starred.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )


def merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """node and component of ``found`` after further ``links`` between its components."""
    ends = links.join(found.toDF("a", "x"), "a", "left").join(found.toDF("b", "y"), "b", "left")
    joined = connected_components(ends.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b")))
    moved = found.join(joined.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return moved.unionAll(joined.join(found, "node", "left_anti"))


def near_duplicates(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of k-word shingles (A-Z read as a-z) have
    at least ``percent`` / 100 of their union in common; a component is all that
    links reach, named by its smallest doc_id, which is the document kept.

    Documents with equal sets form one class, of which only the first goes on.
    Classes that agree in a band of minima share a bucket.

    1. Every member is compared with the centre of its bucket, the first in one
       order of all documents. As all bands share that order, a member meets the
       same few centres again and again, so these comparisons grow with the
       size of a group, not its square.
    2. Members of a bucket that are still in different components are compared
       with each other.
    3. Documents that meet in buckets of more than ``CROWDED`` members form a
       crowd. Step 2 leaves out pairs of one crowd; these are found by what
       the documents have of their own, see ``crowd_pairs``.

    In steps 2 and 3 the packed low bits of the minima sort out most pairs
    within the join. All others are confirmed on whole sets.

    Shorter texts have one shingle of all their words. Texts that are null or
    without words have none and are linked with nothing. Ids must not be null;
    rows that repeat an id count as one document. An empty table gives an empty
    result.
    """
    signed = stored(signatures(documents, k), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("a"))
    firsts = classes.select("set_key", F.col("a").alias("doc_id"))
    members = signed.join(firsts, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    members = members.select("doc_id", "bands", F.struct("n_shingles", "bits").alias("sketch"))
    sketches = members.select("doc_id", "sketch")
    buckets = members.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first_of_all = F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"]
    centres = buckets.groupBy("band", "key").agg(F.count("*").alias("n"), first_of_all.alias("centre")).where("n > 1")
    shared = stored(buckets.join(centres, ["band", "key"]), "buckets")
    starred = shared.where("doc_id <> centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    starred = starred.join(sketches.toDF("a", "a_sketch"), "a").join(sketches.toDF("b", "b_sketch"), "b")
    sets = stored(shingle_sets(documents, shared.select("doc_id").distinct(), k), "shingles")
    links = stored(confirm(starred.where(plausible("a_sketch", "b_sketch", percent)).select("a", "b"), sets, percent), "links")
    found = connected_components(links)

    # Buckets that still hold several components.
    placed = shared.select("band", "key", "n", "centre", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(several.select("band", "key"), ["band", "key"], "left_semi").join(sketches, "doc_id")
    placed = stored(placed, "open-buckets")
    crowded = placed.where(F.col("n") > CROWDED)
    crowds = stored(connected_components(crowded.select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))).toDF("doc_id", "crowd"), "crowds")
    rest = across(placed.where(F.col("n") <= CROWDED).join(crowds, "doc_id", "left"), plausible, percent)
    if not crowds.isEmpty():
        inside = crowds.join(placed.select("doc_id", "component").distinct(), "doc_id")
        rest = rest.unionAll(crowd_pairs(inside, sets, percent)).distinct()
    more = stored(confirm(rest, sets, percent), "links")
    final = classes.join(merged(found, more), F.col("a") == F.col("node"), "left").select("set_key", F.coalesce("component", "a").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(final, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), k=4)
