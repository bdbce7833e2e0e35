"""Row numbers, sharding, mixing, archives, neighbours and the whole pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from setweave.llm import mixing, neighbours, ranks, sharding, warc


def test_row_numbers_within_groups(spark):
    rows = [(i % 7, g) for i, g in enumerate(["a"] * 50 + ["b"] * 3 + [None] * 9)] + [(None, "a")]
    df = spark.createDataFrame(rows, "x int, g string").repartition(6)
    found = ranks.number_rows(df, ["x"], within="g").collect()
    for group in ("a", "b", None):
        mine = sorted((r.row_number, r.x) for r in found if r.g == group)
        values = [x for _, x in mine]
        assert [n for n, _ in mine] == list(range(len(mine)))
        assert values == sorted(values, key=lambda x: (x is None, x or 0))


def test_shards_are_even_and_repeatable(spark):
    for n in (0, 1, 2, 17, 1000):
        df = spark.range(n).select("id", F.lit(5).alias("shard"))
        once = {r.id: (r.shard, r.slot) for r in sharding.shard_rows(df, ["id"], 4, seed=1).collect()}
        again = {r.id: (r.shard, r.slot) for r in sharding.shard_rows(df.repartition(3), ["id"], 4, seed=1).collect()}
        assert once == again and len(set(once.values())) == n
        for shard in range(4):
            slots = sorted(slot for s, slot in once.values() if s == shard)
            assert slots == list(range(n // 4 + (shard < n % 4)))


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "abc"[i % 3] if i % 10 else None, int(rng.integers(0, 50))) for i in range(3000)] + [(9000, "tiny", 4), (9001, "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(df, ["doc_id"]).toPandas()
    assert len(found) == len(rows) and found.copies.between(0, 3).all()
    sums = found.assign(taken=found["size"] * found.copies).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    )
    # Weights by code point: a 5, b 2, c 1, empty 5, tiny 2, null 1; tiny and empty stop at three times their size.
    total = sums["size"].sum()
    assert sums.target["tiny"] == 12 and sums.target["empty"] == 0
    assert abs(sums.target.sum() - total) < 1e-6 * total
    assert abs(sums.target["b"] - 2 * sums.target["c"]) < 1e-6 * total
    assert (abs(sums.taken - sums.target) <= 50).all()


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "u", "x"), (1, None, "x"), (2, "u\n2", None), (9, "é", "é\r\n\r\nx"), (7, "u", ""), (8, "u", "x"), (5, "u", "long " * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archives(pages, str(tmp_path / "a"), file_bytes=300)
    found = {r.page_id: r for r in warc.read_archives(manifest).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 5: None, 7: 2, 8: 1, 9: None}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert found[page].payload is None if found[page].refers_to else bytes(found[page].payload) == payload
    assert manifest.agg(F.sum("records")).first()[0] == len(rows) and manifest.count() > 1
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_archives_are_the_same_on_every_run(spark, tmp_path):
    rows = [(i * i, "u", f"page {i % 31} " * (i % 31)) for i in range(100)] + [(49, "u", "other text"), (49, "v", "page 3 " * 3), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    runs = []
    for i, parts in enumerate((1, 9)):
        folder = tmp_path / str(i)
        manifest = warc.write_archives(pages.repartition(parts), str(folder), file_bytes=1500, block_pages=20)
        assert {r.path for r in manifest.collect()} == {str(f) for f in folder.iterdir()}
        runs.append({f.name: f.read_bytes() for f in folder.iterdir()})
    assert runs[0] == runs[1] and len(runs[0]) > 6
    found = [(r.url, r.refers_to, r.payload) for r in warc.read_archives(manifest).where("page_id = 49").collect()]
    assert [(u, to, p and bytes(p).decode()) for u, to, p in sorted(found, key=repr)] == [
        ("u", None, "other text"), ("u", None, "page 7 " * 7), ("v", 9, None)
    ]


def test_nearest_neighbours_against_all(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, (600, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 12), (1003, [float("nan")] * 12), (1004, [None] + [1.0] * 11), (1005, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "id long, vec array<double>"), F.col("id") % 20 == 0, k=10).toPandas()
    scores = vectors @ vectors.T
    hits = []
    for query, group in found.groupby("query_id"):
        order = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:10]
        assert sorted(group["rank"]) == list(range(1, 11))
        assert np.allclose(group.score, scores[query, group.vec_id])
        hits.append(len(set(order) & set(group.vec_id)) / 10)
    assert len(hits) == 30 and np.mean(hits) >= 0.9


def test_links_of_vectors_stay_out_of_memory(spark, monkeypatch):
    """They take many times the room of the vectors; a partition holds those of few vectors, however many there are."""
    monkeypatch.setattr(neighbours, "LAID", 50)
    follow, kept = neighbours.follow, []

    def watched(steps):
        kept.extend((i.memSize(), i.diskSize(), i.numPartitions()) for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return follow(steps)

    monkeypatch.setattr(neighbours, "follow", watched)
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(np.random.default_rng(9).normal(size=(1500, 16)))]
    assert neighbours.nearest(spark.createDataFrame(rows, "id long, vec array<double>"), F.col("id") % 20 == 0).count() == 75 * 20
    assert kept and all(memory == 0 for memory, _, _ in kept) and any(disk > 0 and parts >= 30 for _, disk, parts in kept)


def test_no_neighbours_without_usable_vectors(spark):
    table = spark.createDataFrame([(0, None), (20, [0.0, 0.0]), (40, [float("nan"), 1.0]), (60, [])], "id long, vec array<double>")
    for rows in (table, table.limit(0)):
        found = neighbours.nearest(rows, F.col("id") % 20 == 0)
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0


@pytest.mark.parametrize("kind", ["near copies", "one long vector"])
def test_nearest_neighbours_of_uneven_vectors(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if kind == "near copies":
        vectors[:1000] = vectors[0] + rng.normal(size=(1000, 32)) * 0.003
    else:
        vectors[7] *= 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vec array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    recall = [len(found[q] & set(np.argsort(-scores[q])[:20])) / 20 for q in range(0, 3000, 20)]
    assert np.mean(recall) >= 0.95 and np.mean(recall[:50]) >= 0.95


def test_pipeline_stages_take_odd_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumns({"size": F.lit("x"), "copies": F.lit(None).cast("int")})
    odd = docs.limit(6).select(
        F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")).alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang",
        F.lit(None).cast("string").alias("source"), "n_chars", "size", "copies",
    )
    docs = docs.unionAll(docs.limit(5)).unionAll(odd)
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            out = ranks.stored(stage(spark, table, root), "stage")
            assert out.columns[: len(docs.columns)] == docs.columns, name
            assert (out.count() > 0) == (table is docs), name


def test_pipeline_gives_even_shards(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
