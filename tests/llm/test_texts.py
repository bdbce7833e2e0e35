"""Corpus operations on texts against brute force, with odd rows among them."""

import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from setweave.llm import leaks, licenses, neardup, quality, substrings, tokens

SCHEMA = "doc_id long, text string, score string"
WORD = re.compile(r"[^ \t-\r]+")


def made_up_texts(seed=3):
    """Invented texts: plain ones, copies with changed words, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(60)]
    for text in texts[:25]:
        for changes in (1, 3, 9):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper() if changes == 1 else "\t".join(words))
    odd = [None, "", " \n\t", "one", "One", "one two", texts[0], texts[0], "x " * 5000, " a b c d e", "a" * 100_000]
    return texts + odd


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts], SCHEMA).repartition(5)


def shingles(text, k):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def linked_groups(texts, k):
    """What near_duplicates should give, by comparing all pairs."""
    sets = {i: shingles(t, k) for i, t in texts}
    group = {i: i for i in sets}

    def root(i):
        return i if group[i] == i else root(group[i])

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (root(i), len(s), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicates_are_all_linked(documents, texts, k):
    found = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in neardup.near_duplicates(documents, k=k).collect()}
    assert found == linked_groups(texts, k)


def test_near_duplicates_in_a_crowd(spark):
    """Letters from one template, mostly 0.5 to 0.8 alike, with some pairs above."""
    rng = random.Random(11)
    template, texts = [f"w{i}" for i in range(150)], []
    while len(texts) < 400:
        words = list(template)
        for _ in range(rng.choice([3, 5, 7, 9, 12])):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
        if rng.random() < 0.15:  # a copy with a further change or two, linked with this one
            for _ in range(rng.randint(1, 2)):
                words[rng.randrange(150)] = "y"
            texts.append(" ".join(words))
    texts = list(enumerate(texts))
    expected = linked_groups(texts, 4)
    found = neardup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), k=4).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == expected
    assert 100 < len({c for c, _, _ in expected.values()}) < 390


def test_repeated_passages_go(documents, texts):
    k, first, expected = 13, {}, {}
    for i, text in texts:
        words = (text or "").encode().split()
        covered = set()
        for at in range(len(words) - k + 1):
            if first.setdefault(tuple(words[at : at + k]), i) < i:
                covered.update(range(at, at + k))
        kept = [w for at, w in enumerate(words) if at not in covered]
        expected[i] = len(words), len(covered), b" ".join(kept).decode()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeated(documents).collect()}
    assert found == expected
    assert any(removed for _, removed, _ in expected.values())


def test_sketch_never_counts_too_low():
    import numpy as np

    hashes = np.random.default_rng(1).integers(0, 1 << 62, 3000, dtype=np.uint64)
    sketch = substrings.Sketch(16)
    for part in np.array_split(np.r_[hashes, hashes[:500]], 7):
        sketch.add(part)
    marked = substrings.repeated(hashes, sketch.twice, 16)
    assert marked[:500].all() and marked[500:].mean() < 0.2


def test_token_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = {r.doc_id: r for r in tokens.count_tokens(documents, file, limit=100).collect()}
    for i, text in texts:
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes) == (expected, len((text or "").encode()))
        assert found[i].over_limit == (expected > 100)
    with open(file, encoding="utf-8") as source:
        counter = tokens.BytePairCounter(json.load(source))
    odd = ["<|endoftext|>x<|endoftext|>", "aaaaaaa", "it's  \n\n 12ab!?", "中文 \U0001f600", " " * 50]
    assert counter.count(odd) == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    for word in ["the", " the", "information", "x", "", "zqxj"]:  # one text a batch, each counted anew
        assert counter.count([word]) == [len(library.encode(word, add_special_tokens=False).ids)]


def test_token_counts_do_not_depend_on_partitions(spark, documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = documents.unionAll(documents.limit(3)).select("doc_id", "text")
    count = lambda n: sorted(tuple(r) for r in tokens.count_tokens(table.repartition(n), file).collect())
    assert count(1) == count(60) and len(count(7)) == table.count()
    assert tokens.count_tokens(table.limit(0), file).count() == 0


def test_benchmark_passages_are_found_with_few_edits(spark):
    rng = random.Random(5)
    make = lambda n: " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item, other, short = make(40), make(30), "too short to tell"
    edited = item.upper().replace(" ", ",  ", 9)
    edited = edited[:30] + "x" + edited[31:90] + edited[92:]  # three edits
    rows = [(1, make(50) + " " + item + make(5)), (2, edited), (3, make(300)), (4, None), (5, ""), (6, short), (7, other + " " + item), (8, item[60:230])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, short), (4, None), (None, make(30))], "item_id long, text string")
    found = leaks.leaked_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (6, 3), (7, 1), (7, 2), (8, 1)}
    text = dict(rows)
    for r in found:
        assert r.edits <= 8 and 0 <= r.start < r.end <= len(text[r.doc_id])
    assert {r.doc_id for r in leaks.without_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert leaks.leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_are_found_at_every_offset(spark):
    rng = random.Random(6)
    make = lambda n: " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item = make(60)
    rows = [(at, f"{make(20)} | {item[at : at + 75]} | {make(20)}") for at in range(len(item) - 75 + 1)]
    docs = spark.createDataFrame(rows + [(-1, make(3000))], "doc_id long, text string")
    found = leaks.leaked_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [at for at, _ in rows]


def test_short_benchmark_items_are_found_whole(spark):
    items = [(1, "中国的首都是哪里？"), (2, "Art of war"), (3, "日本で一番高い山は何という名前の山ですか。"), (4, "?!"), (5, "art of WAR!")]
    rows = [
        (1, "请问中国的首都是哪里"),
        (2, "The art of war, a book"),
        (3, "part of warsaw"),
        (4, "問題:日本で一番高い山は何という名前の山ですか?富士山"),
        (5, "art of"),
        (6, "war"),
        (7, "state-of-the-art of war"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = leaks.leaked_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (2, 5), (4, 3), (7, 2), (7, 5)}
    text = dict(rows)
    assert {text[r.doc_id][r.start : r.end] for r in found if r.item_id < 3} == {"中国的首都是哪里", "art of war"}


def test_licence_notices_by_dice(spark):
    notice = licenses.NOTICES["MIT"][2]
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", notice)
    rows = [(1, "Some text.\nReleased under the MIT license!\nMore."), (2, f"Intro words\n\n{wrapped}\n\nThe end"), (3, "under the sea"), (4, None), (5, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license_id, round(r.score, 6)) for r in found) == [(1, "MIT", 1.0), (2, "MIT", 1.0)]


def test_licence_notices_among_other_words(spark):
    header = re.sub(r"(.{60}\S*) ", r"\1\n * ", licenses.NOTICES["GPL-3.0"][1])
    rows = [
        (1, f"/*\n * frob.c - frobs things\n * Copyright (C) 2020 Jane Doe\n *\n * {header}\n *\n * It comes without any warranty.\n */\nint x;"),
        (2, "Copyright 2020 Jane Doe. Released under the MIT License."),
        (3, "The tool that we wrote last year for the team was released under the MIT license, and so were its plugins."),
        (4, "See below. This work is licensed under the GNU General Public License, version 3. Released under the MIT License. Thanks!"),
        (5, "They were released under the bridge with a fishing license."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license_id, r.score, r.passages) for r in found) == [
        (1, "GPL-3.0", 1.0, 1), (2, "MIT", 1.0, 1), (3, "MIT", 1.0, 1), (4, "GPL-3.0", 1.0, 1), (4, "MIT", 1.0, 1)
    ]


def test_related_licences_are_told_apart(spark):
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    rows = [(i, text) for i, (_, text) in enumerate(notices)]
    rows += [(100 + i, f"Read this before you copy anything. {text} Thanks to all.") for i, text in rows]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = [name for name, _ in notices]
    assert sorted((r.doc_id, r.license_id) for r in found) == [*enumerate(names), *enumerate(names, 100)]


def test_quality_ranking_holds_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right, total = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.count("*")).first()
    assert total > 30 and right > 0.95


def test_quality_sees_the_order_of_words(spark):
    """Made-up sentences of a small grammar are good, the same words in random order poor."""
    rng = np.random.default_rng(5)
    parts = [["the", "a", "every"], ["small", "old", "green", "tired"], ["dog", "clerk", "river", "child"], ["sees", "likes", "follows"]]

    def text(ordered):
        words = [str(rng.choice(part)) for _ in range(12) for part in parts]
        return " ".join(words if ordered else rng.permutation(words))

    rows = [(i, text(i % 2), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(table.select("doc_id", "text"), quality.fit_ranker(table.select("doc_id", "text"), table))
    scores = scored.where(quality.held_out(F.col("doc_id"))).toPandas()
    good = scores["doc_id"] % 2 == 1
    assert good.sum() > 30 and ((scores["score"] >= quality.ACCEPT) == good).mean() > 0.95
    assert scores["score"][good].median() > scores["score"][~good].median() + 0.3


def test_labels_find_their_texts_without_a_shuffle(spark):
    table = spark.range(100).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "CAST(id % 2 AS int) AS quality")
    chosen = quality.labelled_texts(table.select("doc_id", "text"), table)
    assert chosen.count() == table.where(~quality.held_out(F.col("doc_id"))).count()
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quality_compares_every_labelled_text():
    """Made-up features: the derivatives equal those over all pairs, and no text is left out of a large set."""
    rng = np.random.default_rng(4)
    x, good, weights = rng.normal(size=(300, 3)), rng.random(300) < 0.2, np.array([0.5, -1, 0.1])
    gap = (x[good][:, None] - x[~good]).reshape(-1, 3)
    p = 1 / (1 + np.exp(gap @ weights))
    slope, bend, pairs = quality.preferences(x, good, weights)
    assert pairs == len(gap) and np.allclose(slope, p @ gap) and np.allclose(bend, (gap.T * (p * (1 - p))) @ gap)
    many = rng.normal(size=(5000, 1))
    for odd in (0, 2500, 4999):
        moved = many.copy()
        moved[odd] += 1
        labels = np.arange(5000) % 3 == 0
        assert quality.preferences(many, labels, np.ones(1))[0] != quality.preferences(moved, labels, np.ones(1))[0]


def test_quality_scores_every_text(documents, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.fit_ranker(documents, labels))
    assert scored.columns == ["doc_id", "text", "score"]
    assert scored.where("score between 0 and 1").count() == documents.count()
    nothing = quality.fit_ranker(documents, labels.limit(0))
    assert quality.score_quality(documents, nothing).where("score is null").count() == 0


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert neardup.near_duplicates(none).count() == 0
    assert substrings.remove_repeated(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0


def test_kept_text_digest(spark, data_dir):
    row = substrings.deduplicated_documents(spark, f"{data_dir}/sf0.001").orderBy("doc_id").first()
    text = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.n_removed == 0 and row.kept_sha256 == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
