"""Fingerprints, periodic runs and prefix tries against brute force, with odd rows among them."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from setweave.llm import periods, prefixes, spots


def test_fingerprints_show_how_much_texts_share(spark):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(10**6)}" for _ in range(n))
    text, other = make(3000), make(3000)
    half = text[:9000] + other[9000:]
    rows = [(text, text.upper().replace(" THE ", " the, ")), (text, half), (text, other), ("", None), (None, None), ("", ""), ("one", "One!"), ("the", "of"), (text, "w1"), (text, text)]
    pairs = spark.createDataFrame([(i, a, b, "clash") for i, (a, b) in enumerate(rows)], "id int, a string, b string, text string")
    found = pairs.select("id", spots.fingerprint("a").alias("x"), spots.fingerprint("b").alias("y")).withColumn("near", spots.likeness("x", "y", least=0.1))
    near = {r.id: r.near for r in found.collect()}
    assert near[0] == near[3] == near[5] == near[6] == near[9] == 1 and 0.2 < near[1] < 0.6
    assert near[2] == near[8] == 0
    assert found.where("id = 5").first().x == "" and pairs.limit(0).select(spots.fingerprint("a")).count() == 0
    assert pairs.select(spots.likeness(F.lit(None).cast("string"), F.lit(""))).first()[0] == 0


def test_likeness_is_the_jaccard_similarity(spark):
    rng = random.Random(3)
    common = spots.ANCHORS.split()
    make = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice("bcdfg") * 2 for _ in range(rng.randint(0, 60)))

    def signatures(text):
        words, out = text.split(), set()
        for i, anchor in [(-1, "")] * bool(words) + [(i, w) for i, w in enumerate(words) if w in common]:
            out.add((anchor, *[w for w in words[i + 1 :] if w not in common][: spots.CHAIN]))
        return out

    rows = [(make(), make()) for _ in range(300)]
    prints = spark.createDataFrame(rows, "a string, b string").withColumns({"x": spots.fingerprint("a"), "y": spots.fingerprint("b")})
    for r in prints.select("a", "b", spots.likeness("x", "y", least=0.25).alias("near")).collect():
        a, b = signatures(r.a), signatures(r.b)
        expected = len(a & b) / len(a | b) if a | b else 1
        assert abs(r.near - (expected if expected >= 0.25 else 0)) < 1e-12


def all_runs(words, least=12):
    """(start, length, period) of every run, period by period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(least, 2 * q) and end > at:
                found.setdefault((at, end + q), q)
            at = end + 1 if end == at else end
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_against_all_periods(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a " * 11, "a " * 12, "b c " * 4000]
    for _ in range(400):
        letters, words = rng.choice([1, 2, 3, 5, 50]), []
        for _ in range(rng.randint(1, 6)):
            part = [f"é{rng.randrange(letters)}" for _ in range(rng.randint(1, 40))]
            words += (part * rng.randint(1, 6))[: rng.randint(1, 120)]
        texts.append("\t".join(words))
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x " * 20, 1)], "doc_id long, text string, n_words int").repartition(3)
    found = periods.periodic_runs(documents).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = ("x " * 20 if row.doc_id is None else texts[row.doc_id] or "").split()
        expected = [(0, 8000, 2)] if row.doc_id == 5 else all_runs(words)
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periods.periodic_runs(documents.limit(0)).count() == 0


def test_prefix_trie_against_all_prefixes(spark):
    """Invented chat turns: shared openings, a long chain, ties, nulls and a conversation without turns."""
    rng = random.Random(4)
    talks = {c: [(rng.choice(["user", "bot", None]), rng.choice(["hi", "so?", "", None])) for _ in range(rng.randint(1, 6))] for c in range(200)}
    talks[500] = [("user", f"line {i % 7}") for i in range(300)]
    talks[501] = talks[500][:250] + [("user", "end")]
    rows = [(c, None if i == 0 else i, role, text, 9) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 9))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    trie = prefixes.prefix_trie(table, spark.createDataFrame([(900,), (3,)], "conv_id long"))
    talks[900] = []
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = sum(saved[p] for p in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    expected = {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()
    }
    assert {tuple(r) for r in trie.nodes.collect()} == expected
    ends = {r.conv_id: tuple(r.node) for r in trie.ends.collect()}
    assert ends == {c: (min(members[p]), len(p)) for c, turns in talks.items() for p in [tuple((r or "", t or "") for r, t in turns)]}
    assert prefixes.prefix_trie(table.limit(0)).nodes.count() == 0
