"""Document quality learned from preference pairs (Bradley-Terry ranking)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.ranks import stored
from setweave.llm.words import BLOCK, Words, limit_batches, sequences, split_words, text_bytes
from setweave.tables import few

TOGETHER = 1000  # labelled texts, about, of which every good one is compared with every poor one
DECAY = 1e-3  # pull of the weights towards zero
ACCEPT = 0.3  # a score from here on means good quality
ASCII = np.arange(256)
LETTER = ((ASCII | 32) >= 97) & ((ASCII | 32) <= 122) | (ASCII >= 128)
UPPER = (ASCII >= 65) & (ASCII <= 90)
DIGIT = (ASCII >= 48) & (ASCII <= 57)
PLAIN = LETTER | DIGIT | np.isin(ASCII, [*b" \t\r\n\v\f.,;:'\"-()"])
SQUARED = 6  # of the surface features below, these first ones also count squared
# Words, pairs of neighbouring words and runs of three bytes are hashed into so many buckets each.
KINDS, BUCKETS = 3, 1 << 16
FOLDS = 2  # parts of the labelled texts; each is judged by what the others hold
DOUBT = 4.0  # texts that a bucket must be found in before its evidence counts half


def surface(column: pa.Array, words: Words) -> np.ndarray:
    """A row of features per text, from its bytes and words; null and empty texts give zeros.

    Shares of capitals, digits, symbols, words equal to the word before, words
    seen before in the text, and word ends without a letter, then the logarithm
    of the number of words and the mean word length.
    """
    data, offsets = text_bytes(column)
    n = len(column)
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(words.first)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.zeros(n, np.int64)
        there = np.flatnonzero(np.diff(offsets))
        if len(there):
            total[there] = np.add.reduceat(kind[data], offsets[:-1][there], dtype=np.int64)
        return total / size

    text = np.repeat(np.arange(n), count)
    per_text = lambda hit: np.bincount(text[hit], minlength=n) / np.maximum(count, 1)
    hashes = words.hashes[0]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    seen = np.zeros(len(hashes), bool)
    seen[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    odd_end = ~PLAIN[data[words.ends - 1]] if len(hashes) else again
    return np.column_stack(
        [share(UPPER), share(DIGIT), share(~PLAIN), per_text(again), per_text(seen), per_text(odd_end)]
        + [np.log1p(count), size / np.maximum(count, 1)]
    )


def traits(column: pa.Array, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(kind, text, bucket) of all words, word pairs and runs of three bytes, a block of bytes at a time."""
    top = lambda hashes: (hashes >> np.uint64(48)).astype(np.int64)
    yield 0, np.repeat(np.arange(len(column)), np.diff(words.first)), top(words.hashes[0])
    pairs, _, text = sequences(words, 2)
    yield 1, text, top(pairs[0]) + BUCKETS
    data, offsets = text_bytes(column)
    for at in range(0, len(data) - 2, BLOCK):
        block = data[at : at + BLOCK + 2].astype(np.uint32)
        code = (block[:-2] << np.uint32(16)) + (block[1:-1] << np.uint32(8)) + block[2:]
        place = np.arange(at, at + len(code))
        text = np.searchsorted(offsets, place, side="right") - 1
        inside = place + 2 < offsets[text + 1]
        yield 2, text[inside], ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)[inside] + 2 * BUCKETS


def bucket_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of the buckets that each text has, each once."""
    width = KINDS * BUCKETS
    found = [np.unique(text * width + bucket) for _, text, bucket in traits(column, split_words(column))]
    return np.divmod(np.unique(np.concatenate(found)), width)


def evidence(good: np.ndarray, poor: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """How much each bucket speaks for a good text: the logarithm of its odds against those of all texts.

    ``good`` and ``poor`` count the texts with the bucket, ``texts`` all of either kind. Buckets never seen say nothing.
    """
    if not min(texts):
        return np.zeros(len(good), np.float32)
    share = texts[0] / sum(texts)
    odds = np.log((good + DOUBT * share) / (poor + DOUBT * (1 - share))) - np.log(share / (1 - share))
    return odds.astype(np.float32)


def text_features(column: pa.Array, tables: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Surface features of each text, then the mean evidence of its words, word pairs and byte runs.

    ``tables`` has a row of evidence per fold; without ``fold`` the first row serves all texts.
    """
    words = split_words(column)
    fold = np.zeros(len(column), np.int64) if fold is None else fold
    total, count = np.zeros((2, KINDS, len(column)))
    for kind, text, bucket in traits(column, words):
        total[kind] += np.bincount(text, tables[fold[text], bucket], minlength=len(column))
        count[kind] += np.bincount(text, minlength=len(column))
    features = surface(column, words)
    features[:, -1] = np.log1p(features[:, -1])
    return np.column_stack([features, features[:, :SQUARED] ** 2, *(total / np.maximum(count, 1))])


@dataclass(frozen=True)
class Ranker:
    """Linear scores of text features, with the evidence table that these need."""

    table: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def score(self, column: pa.Array) -> np.ndarray:
        """0 to 1, ``ACCEPT`` at the cut."""
        raw = (text_features(column, self.table) - self.centre) / self.scale @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(ACCEPT / (1 - ACCEPT)), -500, 500)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, by the checksum of its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def preferences(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(slope, bend, pairs): first and second derivatives of the ranking loss, summed over pairs of a good and a poor text.

    Texts are dealt into groups that hold both kinds; all pairs within a group count, so every text takes part.
    """
    better, worse = x[good], x[~good]
    slope, bend, pairs = np.zeros(len(weights)), np.zeros((len(weights), len(weights))), 0
    groups = min(len(x) // TOGETHER + 1, len(better), len(worse))
    for i in range(groups):
        a, b = better[i::groups], worse[i::groups]
        p = 1 / (1 + np.exp(np.clip((a @ weights)[:, None] - b @ weights, -30, 30)))
        slope += p.sum(axis=1) @ a - p.sum(axis=0) @ b
        q = p * (1 - p)
        mixed = a.T @ q @ b
        bend += (a.T * q.sum(axis=1)) @ a + (b.T * q.sum(axis=0)) @ b - mixed - mixed.T
        pairs += p.size
    return slope, bend, pairs


def fit_weights(rows: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights with which good texts score higher than poor ones, by Newton steps over all ``rows`` (good, x).

    Each task adds up its pairs, so a step brings a few hundred numbers per task to the driver.
    """
    weights = np.zeros(len(centre))
    for _ in range(25):

        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            parts = [(b.column("good").to_numpy() == 1, b.column("x").flatten().to_numpy().reshape(len(b), -1)) for b in batches if len(b)]
            if parts:
                good, x = map(np.concatenate, zip(*parts))
                slope, bend, pairs = preferences((x - centre) / scale, good, weights)
                yield pa.RecordBatch.from_arrays([pa.array([np.r_[pairs, slope, bend.ravel()].tolist()])], ["sums"])

        sums = np.sum([r.sums for r in rows.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
        pairs, slope, bend = sums[0], sums[1 : len(weights) + 1], sums[len(weights) + 1 :].reshape(len(weights), -1)
        if not pairs:
            break  # nothing to prefer: every text scores the same
        step = np.linalg.solve(bend / pairs + DECAY * np.eye(len(weights)), slope / pairs - DECAY * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, good, fold) of labelled documents that are not held out; other texts are not shuffled for it."""
    rows = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    rows = rows.select("doc_id", (F.col("quality") == 1).cast("int").alias("good"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    return documents.select("doc_id", "text").join(few(rows), "doc_id").withColumn("fold", fold)


def fit_ranker(documents: DataFrame, labels: DataFrame) -> Ranker:
    """Fit on all labelled documents that are not held out.

    Their words, word pairs and byte runs are counted first, by label and fold.
    Texts of one fold are then judged by the counts of the others, so that the
    ranking learns how far such evidence holds for texts it was not taken from.
    """
    limit_batches(documents.sparkSession)
    chosen = stored(labelled_texts(documents, labels), "labelled-texts")
    width = KINDS * BUCKETS
    parts = [f"n{i}" for i in range(FOLDS * 2)]  # poor and good texts of each fold

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(parts), width), np.int32)
        for batch in batches:
            part = batch.column("fold").to_numpy() * 2 + batch.column("good").to_numpy()
            text, bucket = bucket_counts(batch.column("text"))
            np.add.at(counts, (part[text], bucket), 1)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(n[used]) for n in counts)], ["bucket", *parts])

    # A task sends a row for each bucket at most, so texts are counted in no more tasks than there are cores.
    texts_read = chosen.select("text", "good", "fold").coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    counted = texts_read.mapInArrow(count, ", ".join(f"{c} int" for c in ["bucket", *parts]))
    found = counted.groupBy("bucket").agg(*(F.sum(c).cast("int").alias(c) for c in parts)).toPandas()  # some 200,000 rows at most
    counts = np.zeros((len(parts), width), np.int32)
    counts[:, found["bucket"].to_numpy(np.int64)] = found[parts].to_numpy(np.int32).T
    counts = counts.reshape(FOLDS, 2, width)
    texts = np.zeros((FOLDS, 2), np.int64)
    for row in chosen.groupBy("fold", "good").count().collect():
        texts[row.fold, row.good] = row["count"]
    judge = lambda n, of: evidence(n[1], n[0], (int(of[1]), int(of[0])))
    whole = judge(counts.sum(axis=0), texts.sum(axis=0))
    others = np.stack([judge(counts.sum(axis=0) - counts[i], texts.sum(axis=0) - texts[i]) for i in range(FOLDS)])
    shared = documents.sparkSession.sparkContext.broadcast(others)  # 2 MB

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column("text"), shared.value, batch.column("fold").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(values.tolist(), pa.list_(pa.float64()))], ["good", "x"])

    # In an order of their own, so that texts of every source are compared.
    valued = chosen.select("text", "good", "fold").mapInArrow(features, "good int, x array<double>")
    valued = stored(valued.repartition(F.xxhash64("x")).sortWithinPartitions(F.xxhash64("x"), "x"), "labelled-features")
    width = len(text_features(pa.array([""]), others)[0])
    flat = Ranker(whole[None], np.zeros(width), np.ones(width), np.zeros(width))
    n, poor = int(texts.sum()), int(texts[:, 0].sum())
    if not 0 < poor < n:
        return flat  # one kind of labels or none: every text scores the same
    spread = valued.agg(*(of(F.get("x", F.lit(i))) for of in (F.avg, F.stddev_pop) for i in range(width))).first()
    centre, scale = np.array(spread[:width]), np.array(spread[width:]) + 1e-9
    weights = fit_weights(valued, centre, scale)

    @F.arrow_udf("double")
    def rank(x: pa.Array) -> pa.Array:
        return pa.array((x.flatten().to_numpy().reshape(len(x), -1) - centre) / scale @ weights)

    # Between the scores below and above which as many texts lie as are labelled poor and good.
    ends = F.percentile_approx("score", [poor / n, min(1.0, (poor + 1) / n)], 1_000_000)
    cut = float(np.mean(valued.select(rank("x").alias("score")).agg(ends).first()[0]))
    return Ranker(whole[None], centre, scale, weights, cut)


def score_quality(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """``documents`` with ``score``: 0 to 1, higher for better texts.

    Only the text is read. Null and empty texts are scored as texts without
    words; repeated rows get equal scores; other columns pass through, and a
    column named score is replaced.
    """
    limit_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ranker)  # 1 MB

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text))

    return documents.withColumn("score", score("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a ranking learned from the labels that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    ranker = fit_ranker(documents, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_quality(documents.select("doc_id", "text"), ranker)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches ``ACCEPT``, with their columns."""
    return score_quality(documents, fit_ranker(documents, labels)).where(F.col("score") >= ACCEPT).select(*documents.columns)
