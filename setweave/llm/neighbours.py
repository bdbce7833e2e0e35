"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy graph search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setweave.llm.ranks import number_rows, stored
from setweave.llm.words import limit_batches

DEGREE = 32  # neighbours kept while the graph is built
SEATINGS = 4  # random meetings that the build starts with
SAMPLE = 16  # of them, expected in a round of the build in each direction
OFFERS = 6  # better neighbours that one meeting offers each member
SETTLED = 0.2  # the build ends when a round renews no more than this share of neighbours
LINKS = 64  # links of a vector in the finished graph, which go both ways
BEAM = 300  # best vectors that a query keeps, and follows the links of
WIDTH = 64  # vectors that a query follows at a time
LAID = 4000  # vectors whose links share a partition, some 70 MB
ENTRIES = 1000  # vectors that a search may start from, and as many of the longest
LIST = "array<struct<sim:float,id:long>>"


def usable(vectors: DataFrame) -> DataFrame:
    """id and vec (doubles) of the vectors that can be compared: of the usual length, finite, not all zero."""
    rows = vectors.select(F.col("id").cast("long"), F.col("vec").cast("array<double>")).where("id is not null and size(vec) > 0")
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False))).where(F.exists("vec", lambda x: x != 0))
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (usual.n if usual else 0))


def encode(vectors: DataFrame) -> DataFrame:
    """id, code and square: each vector in single precision, with one more component that makes all lengths equal, and its squared length.

    Among vectors of one length the largest inner product is also the nearest
    vector, which is what a neighbour graph needs. The component is stored less
    the longest length: distances stay the same, and one very long vector
    doesn't cost the others their precision. Vectors are scaled by the longest.
    """
    largest = vectors.agg(F.max(F.array_max(F.transform("vec", F.abs)))).first()[0] or 1.0
    scaled = vectors.select("id", F.transform("vec", lambda x: x / largest).alias("vec"))
    square = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)
    longest = scaled.agg(F.max(square)).first()[0] or 1.0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            x = batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.zeros((0, 1))
            squares = (x * x).sum(axis=1)
            rest = -squares / (np.sqrt(longest) + np.sqrt(np.maximum(longest - squares, 0)))
            codes = np.c_[x, rest].astype(np.float32)
            columns = [batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(squares)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "code", "square"])

    return scaled.mapInArrow(pack, "id long, code binary, square double")


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def meet(members: DataFrame, offers: int) -> DataFrame:
    """Let the members of each place (place, id, code, floor, fresh) meet: id with near, better neighbours for it.

    Pairs of two old members have met before. A place of more than 128 members
    seats them at tables of that size, so a popular vector costs no more than
    its number of links.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch, last in with_last(batches):
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            place = table.column("place").to_numpy()
            # The last place may go on in the next batch.
            whole = len(place) if last else int(np.searchsorted(place, place[-1])) if len(place) else 0
            held, table = table.slice(whole), table.slice(0, whole).combine_chunks()
            if not whole:
                continue
            place, ids = place[:whole], table.column("id").to_numpy()
            codes = matrix(table.column("code"))
            floor, fresh = table.column("floor").to_numpy(), table.column("fresh").to_numpy()
            start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            out = []
            for low, high in zip(start, np.r_[start[1:], whole]):
                for at in range(low, high, 128):
                    part = slice(at, min(at + 128, high))
                    own, new = ids[part], fresh[part]
                    if len(own) < 2 or not new.any():
                        continue
                    # Squared distances below zero; double precision tells near copies apart.
                    x = codes[part].astype(np.float64)
                    sims = x @ x.T
                    squares = sims.diagonal().copy()
                    sims = (2 * sims - squares[:, None] - squares).astype(np.float32)
                    sims[~(new[:, None] | new) | (own[:, None] == own) | (sims <= floor[part][:, None])] = -np.inf
                    count = min(offers, len(own))
                    best = np.argpartition(-sims, count - 1, axis=1)[:, :count]
                    sims = np.take_along_axis(sims, best, axis=1)
                    i, j = np.nonzero(sims > -np.inf)
                    out.append((own[i], own[best[i, j]], sims[i, j]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, t) for t in (np.int64, np.int64, np.float32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "sim"])

    laid = members.repartition(F.col("place")).sortWithinPartitions("place", "id")
    return laid.mapInArrow(join, "id long, other long, sim float")


def with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Each batch, and whether it is the last one."""
    before = None
    for batch in batches:
        if before is not None:
            yield before, False
        before = batch
    if before is not None:
        yield before, True


def best(items: Column, count: int) -> Column:
    return F.slice(F.sort_array(items, asc=False), 1, count)


def neighbour_graph(codes: DataFrame, rows: int) -> DataFrame:
    """id, code and near (sim, id) of every vector: NN-descent.

    Vectors first meet in random places. Then, in every round, the neighbours
    of each vector meet at its place, in both directions of the links, and take
    up those of each other that are nearer than what they have.
    """
    # Several seatings, since those of one alone would never hear of the others.
    places = F.explode(F.transform(F.sequence(F.lit(1), F.lit(SEATINGS)), lambda i: F.xxhash64(i, F.pmod(F.xxhash64("id", i), F.lit(max(1, rows // 64))))))
    start = codes.select(places.alias("place"), "id", "code").withColumns({"floor": F.lit(float("-inf")).cast("float"), "fresh": F.lit(True)})
    offered = meet(start, DEGREE // SEATINGS)
    state = codes.select("id", "code", F.array().cast(LIST).alias("near"))
    turn = 0
    while True:
        offers = offered.groupBy("id").agg(best(F.collect_set(F.struct("sim", F.col("other").alias("id"))), DEGREE).alias("more"))
        joined = state.join(offers, "id", "left").withColumn("more", F.coalesce("more", F.array().cast(LIST)))
        merged = best(F.array_union("near", "more"), DEGREE)
        state = joined.select("id", "code", merged.alias("near"), F.array_except(merged, "near").alias("news"))
        state = stored(state, "neighbours")
        news, links = state.agg(F.sum(F.size("news")), F.sum(F.size("near"))).first()
        turn += 1
        if not news or news <= SETTLED * links:
            return state.select("id", "code", "near")
        links = state.select("id", F.explode("near").alias("n"), "news").select(
            F.col("id").alias("a"), F.col("n.id").alias("b"), F.array_contains("news", F.col("n")).alias("fresh")
        )
        links = links.where(F.pmod(F.xxhash64("a", "b", F.lit(turn)), F.lit(DEGREE)) < SAMPLE)
        guests = links.select(F.col("a").alias("place"), F.col("b").alias("id"), "fresh").unionAll(
            links.select(F.col("b").alias("place"), F.col("a").alias("id"), "fresh")
        )
        full = F.size("near") >= DEGREE
        cards = state.select("id", "code", F.when(full, F.element_at("near", -1)["sim"]).otherwise(float("-inf")).cast("float").alias("floor"))
        offered = meet(guests.join(cards, "id"), OFFERS)


def linked(graph: DataFrame) -> DataFrame:
    """id with others and their codes, packed, over links in both directions."""
    one = graph.select("id", F.explode("near").alias("n")).select("id", F.col("n.id").alias("other"), F.col("n.sim").alias("sim"))
    both = one.unionAll(one.select(F.col("other").alias("id"), F.col("id").alias("other"), "sim"))
    kept = both.groupBy("id").agg(best(F.collect_set(F.struct("sim", F.col("other").alias("id"))), LINKS).alias("near"))
    pairs = kept.select("id", F.explode("near").alias("n")).select("id", F.col("n.id").alias("other"))
    pairs = pairs.join(graph.select(F.col("id").alias("other"), "code"), "other")
    return pairs.groupBy("id").agg(F.collect_list(F.struct("other", "code")).alias("links"))


def follow(steps: DataFrame) -> DataFrame:
    """query with found: what each step (query, wanted, floor, links) leads to that beats the floor."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            count = np.diff(links.offsets.to_numpy())
            inner = links.flatten()
            row = np.repeat(np.arange(len(batch)), count)
            if not len(row):
                continue
            codes, wanted, sims = matrix(inner.field("code")), matrix(batch.column("wanted")), np.empty(len(row), np.float32)
            for at in range(0, len(row), 1 << 14):
                part = slice(at, at + (1 << 14))
                sims[part] = np.einsum("ij,ij->i", codes[part].astype(np.float64), wanted[row[part]].astype(np.float64))
            good = np.flatnonzero(sims > batch.column("floor").to_numpy()[row])
            offsets = np.searchsorted(row[good], np.arange(len(batch) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(sims[good]), inner.field("other").take(pa.array(good))], ["sim", "id"])
            yield pa.RecordBatch.from_arrays([batch.column("query"), pa.ListArray.from_arrays(pa.array(offsets), found)], ["query", "found"])

    return steps.select("query", "wanted", "floor", "links").mapInArrow(score, f"query long, found {LIST}")


@lru_cache
def merge_lists(count: int):
    """A function of two arrays of (sim, id) that gives the best ``count`` entries of both, each id once."""

    def merge(near: pa.Array, more: pa.Array) -> pa.Array:
        row, sim, ids = [], [], []
        for side in (near, more):
            inner = side.flatten()
            row.append(np.repeat(np.arange(len(side)), pc.list_value_length(side).fill_null(0).to_numpy()))
            sim.append(inner.field("sim").to_numpy())
            ids.append(inner.field("id").to_numpy())
        row, sim, ids = map(np.concatenate, (row, sim, ids))
        order = np.lexsort((-sim, ids, row))
        new = np.ones(len(order), bool)
        new[1:] = (ids[order[1:]] != ids[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
        order = order[new]
        order = order[np.lexsort((-ids[order], -sim[order], row[order]))]
        first = np.searchsorted(row[order], np.arange(len(near) + 1))
        order = order[np.arange(len(order)) - first[row[order]] < count]
        values = pa.StructArray.from_arrays([pa.array(sim[order]), pa.array(ids[order])], ["sim", "id"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(len(near) + 1)).astype(np.int32)), values)

    return F.arrow_udf(merge, LIST)


def search_graph(graph: DataFrame, codes: DataFrame, queries: DataFrame) -> DataFrame:
    """query and near: up to ``BEAM`` vectors of the graph near each query (query, wanted, square), by greedy search.

    A query starts from its own vector, since no links may lead into a group of
    near copies, and from the best of a fixed number of entry vectors. The
    longest are among these: they are near many queries, but few vectors link to
    them. In every round it follows the links of its best vectors not followed yet, until it
    has followed all that it keeps.
    """
    orders = [F.xxhash64("id")], [F.desc("square"), F.xxhash64("id")]
    entries = {r.id: bytes(r.code) for order in orders for r in codes.orderBy(*order).limit(ENTRIES).collect()}
    ids = np.array(list(entries), np.int64)
    starts = np.frombuffer(b"".join(entries.values()), np.float32).reshape(len(ids), -1).astype(np.float64)

    @F.arrow_udf(LIST)
    def enter(wanted: pa.Array) -> pa.Array:
        sims = (matrix(wanted).astype(np.float64) @ starts.T).astype(np.float32)
        count = min(WIDTH, len(ids))
        top = np.argpartition(-sims, count - 1, axis=1)[:, :count]
        values = pa.StructArray.from_arrays([pa.array(np.take_along_axis(sims, top, 1).ravel()), pa.array(ids[top].ravel())], ["sim", "id"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(wanted) + 1, dtype=np.int32) * count), values)

    # Laid out once by id, so that a round moves the queries' steps only. On disk, in
    # partitions of bounded size: the links take many times the memory of the vectors.
    links = stored(linked(graph), "links")
    parts = links.count() // LAID + 1
    few = parts <= int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (links.repartition("id") if few else links.repartition(parts, "id")).persist(StorageLevel.DISK_ONLY)
    own = F.array(F.struct(F.col("square").cast("float").alias("sim"), F.col("query").alias("id")))
    near = best(F.array_union(enter("wanted"), own), BEAM)
    state = queries.select("query", "wanted", near.alias("near"), F.array().cast("array<long>").alias("done"))
    while True:
        ahead = F.slice(F.array_except(F.transform("near", lambda n: n["id"]), "done"), 1, WIDTH)
        state = stored(state.withColumn("next", ahead), "search")
        if not state.where(F.size("next") > 0).limit(1).count():
            break
        floor = F.when(F.size("near") >= BEAM, F.element_at("near", -1)["sim"]).otherwise(float("-inf")).cast("float")
        steps = state.select("query", "wanted", floor.alias("floor"), F.explode("next").alias("id")).join(links, "id")
        found = follow(steps).groupBy("query").agg(F.flatten(F.collect_list("found")).alias("found"))
        near = merge_lists(BEAM)("near", "found")
        state = state.join(found, "query", "left").select("query", "wanted", near.alias("near"), F.concat("done", "next").alias("done"))
    links.unpersist()
    return state.select("query", "near")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the largest inner product found for each query.

    ``vectors`` has id and vec; ``is_query`` picks the rows searched for, which
    never find themselves. Scores are computed in double precision from the
    vectors as given; ties go to the smaller id. Equal vectors share a node of
    the graph, which stands for the k + 1 smallest ids, more than any result
    needs. Vectors that are null, empty, zero, of unusual length or with null
    or non-finite components take no part; if no others are left, the result is
    empty. Ids must be unique.
    """
    limit_batches(vectors.sparkSession, rows=4000)
    given = stored(usable(vectors), "vectors")
    # Negative zero equals zero, in one spelling.
    same = given.withColumn("key", F.sha2(F.concat_ws(",", F.transform("vec", lambda x: (x + F.lit(0.0)).cast("string"))), 256))
    members = number_rows(same.select("id", "key"), ["id"], within="key", name="place").where(F.col("place") <= k)
    members = stored(members, "members")
    nodes = members.where("place = 0").select("key", F.col("id").alias("node"))
    codes = stored(encode(given.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")), "codes")
    rows = codes.count()
    if not rows:
        return given.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    graph = neighbour_graph(codes, rows)
    asked = same.where(is_query).select("id", "key").join(nodes, "key")
    wanted = asked.select("node").distinct().join(codes, F.col("node") == F.col("id"))
    found = search_graph(graph, codes, wanted.select(F.col("node").alias("query"), plain("code").alias("wanted"), "square"))
    found = found.select(F.col("query").alias("node"), F.explode(F.array_distinct(F.transform("near", lambda n: n["id"]))).alias("near"))
    groups = members.join(nodes, "key").select(F.col("node").alias("near"), F.col("id").alias("vec_id"))
    pairs = asked.select(F.col("id").alias("query_id"), "node").join(found, "node").join(groups, "near").where("query_id <> vec_id")
    left, right = given.toDF("query_id", "x"), given.toDF("vec_id", "y")
    product = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.select("query_id", "vec_id").join(right, "vec_id").join(left, "query_id").select("query_id", "vec_id", product.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def plain(code: str) -> Column:
    """A code without the component that evens out lengths, as queries are compared."""
    return F.concat(F.substring(code, F.lit(1), F.octet_length(code) - 4), F.lit(bytes(4)))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    return nearest(vectors, F.col("id") % 20 == 0)
