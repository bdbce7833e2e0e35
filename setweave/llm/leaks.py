"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.words import limit_batches

Q = 8
PIECE, STEP = 60, 15  # characters of the pieces that items are cut into, and between their starts
ERRORS = 0.08  # edits allowed, as a share of a piece
WHOLE = 16  # shorter items have too few q-grams to allow an edit, and must stand in a text exactly
BLOCK = 4_000_000  # benchmark characters searched for in one pass
LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Letters and digits in lower case; every other character reads as a space.
FOLDED = np.array([ord(c.lower()) if c.isalnum() and len(c.lower()) == 1 else 32 for c in map(chr, range(0x10000))], np.uint32)

# Ranges of characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = np.array([0xE00, 0xF00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000])


def fold(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(characters, their places in ``text``, first) for joined texts of these lengths.

    Runs of spaces become one, none starts a text; text i has ``first[i]:first[i + 1]``.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = np.where(codes < 0x10000, FOLDED[np.minimum(codes, 0xFFFF)], codes)
    starts = np.r_[0, np.cumsum(lengths)]
    space = folded == 32
    after = np.r_[True, space[:-1]][: len(space)]
    after[starts[:-1][starts[:-1] < len(space)]] = True
    places = np.flatnonzero(~(space & after))
    return folded[places], places, np.searchsorted(places, starts)


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q = 8 characters from each place on."""
    out, span = codes.astype(np.uint64), 1
    while span < Q and len(out) > span:
        out = out[:-span] * (FACTOR + np.uint64(2 * span)) + out[span:]
        span *= 2
    return (out ^ (out >> np.uint64(29))) * FACTOR if span == Q else np.zeros(0, np.uint64)


class PassageIndex:
    """Pieces of benchmark items by their q-grams.

    By the q-gram lemma a place within e edits of a piece of m characters shares
    at least m - Q + 1 - Q * e of its q-grams, on at most 2 * e + 1 neighbouring
    diagonals. Bands of twice that width, overlapping by half, hold each such
    stretch whole.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.items, pieces = [], []
        self.whole: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_id, text in items:
            codes, _, _ = fold(text, np.array([len(text)]))
            codes = codes[:-1] if len(codes) and codes[-1] == 32 else codes
            if len(codes) < WHOLE:
                if len(codes):
                    self.whole.setdefault(len(codes), []).append((item_id, codes))
                continue
            starts = {*range(0, max(len(codes) - PIECE, 0), STEP), max(len(codes) - PIECE, 0)}
            for start in sorted(starts):
                self.items.append(item_id)
                pieces.append(codes[start : start + PIECE])
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.edits = (self.lengths * ERRORS).astype(np.int64)
        self.needed = self.lengths - Q + 1 - Q * self.edits
        self.patterns = np.zeros((len(pieces), PIECE), np.uint32)
        for row, piece in zip(self.patterns, pieces):
            row[: len(piece)] = piece
        found = [grams(p) for p in pieces]
        codes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        piece = np.repeat(np.arange(len(pieces)), [len(g) for g in found])
        place = np.concatenate([np.arange(len(g)) for g in found]) if found else np.zeros(0, int)
        order = np.argsort(codes, kind="stable")
        self.piece, self.place = piece[order], place[order]
        self.codes, self.start, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.bits = max(18, int(np.ceil(np.log2(len(self.codes) + 1))) + 4)
        self.present = np.zeros(1 << self.bits, bool)
        self.present[self.codes >> np.uint64(64 - self.bits)] = True

    def candidates(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, piece, band) of the bands that share enough q-grams with a piece."""
        none = (np.zeros(0, np.int64),) * 3
        hashes = grams(codes)
        if not len(hashes) or not len(self.items):
            return none
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - self.bits)])
        row = np.minimum(np.searchsorted(self.codes, hashes[at]), len(self.codes) - 1)
        text = np.searchsorted(first, at, side="right") - 1
        good = (self.codes[row] == hashes[at]) & (at + Q <= first[text + 1])
        at, row, text = at[good], row[good], text[good]
        # All hits of a match lie within the reach of its first one; without enough there, there is none.
        reach = PIECE + int(self.edits.max())
        ahead = np.searchsorted(at, at + reach) - np.arange(len(at))
        opened = np.maximum.accumulate(np.where(ahead >= self.needed.min(), at, -reach))
        good = at - opened < reach
        at, row, text = at[good], row[good], text[good]
        if not len(at):
            return none
        count = self.count[row]
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.start[row], count)
        piece = self.piece[entry]
        stripe = (np.repeat(at, count) - self.place[entry] + PIECE) // (2 * self.edits[piece] + 1)
        stripes = (len(codes) + 2 * PIECE) // 2  # more than any text has, so keys of two pieces never touch
        keys, hits = np.unique((np.repeat(text, count) * len(self.items) + piece) * stripes + stripe, return_counts=True)
        # A band is a stripe and the next one.
        hits[:-1] += np.where(keys[1:] == keys[:-1] + 1, hits[1:], 0)
        text, piece = np.divmod(keys // stripes, len(self.items))
        enough = hits >= self.needed[piece]
        # Hits of the later stripe alone can be enough with an empty one before it.
        return text[enough], piece[enough], (keys % stripes)[enough]

    def align(self, codes: np.ndarray, first: np.ndarray, text: np.ndarray, piece: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(fewest edits, end) of each piece within its band, which any start and end in the text may have."""
        stripe = 2 * self.edits[piece] + 1
        low = band * stripe - PIECE - self.edits[piece]  # leave room for alignments that drift out of the band
        width = int((2 * stripe + 2 * self.edits[piece]).max())
        best, end = np.full(len(text), PIECE), np.zeros(len(text), np.int64)
        step = np.arange(width, dtype=np.int16)
        cost = np.zeros((len(text), width), np.int16)
        for i in range(PIECE):
            there = low[:, None] + i + step
            inside = (there >= first[text][:, None]) & (there < first[text + 1][:, None])
            same = inside & (codes[np.clip(there, 0, len(codes) - 1)] == self.patterns[piece, i][:, None])
            skipped = np.c_[cost[:, 1:], np.full(len(text), PIECE)] + 1
            cost = np.minimum(cost + ~same, skipped)
            cost = np.minimum.accumulate(cost - step, axis=1) + step
            done = self.lengths[piece] == i + 1
            if done.any():
                best[done] = cost[done].min(axis=1)
                end[done] = low[done] + i + 1 + cost[done].argmin(axis=1)
        return best, np.clip(end, first[text], first[text + 1])

    def whole_items(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item_id, start, end) of the first place where a text holds an item shorter than ``WHOLE`` between word boundaries."""
        if not self.whole or not len(codes):
            return
        joined = (codes != 32) & (np.searchsorted(UNSPACED, codes, side="right") % 2 == 0)
        edge = np.r_[True, ~(joined[1:] & joined[:-1]), True]
        edge[first] = True
        at = np.flatnonzero(edge[:-1] & (codes != 32))
        text = np.searchsorted(first, at, side="right") - 1
        for size, items in self.whole.items():
            inside = at + size <= first[text + 1]
            inside[inside] = edge[at[inside] + size]
            starts, texts = at[inside], text[inside]
            places: dict[bytes, dict[int, int]] = {wanted.tobytes(): {} for _, wanted in items}
            # Sums rule out nearly all places, before their characters are compared.
            powers = FACTOR ** np.arange(1, size + 1, dtype=np.uint64)
            sums = sum((codes[starts + i] * power for i, power in enumerate(powers)), np.zeros(len(starts), np.uint64))
            likely = np.isin(sums, np.array([(wanted * powers).sum() for _, wanted in items], np.uint64))
            for start, t in zip(starts[likely].tolist(), texts[likely].tolist()):
                span = codes[start : start + size].tobytes()
                if span in places:
                    places[span].setdefault(t, start)
            for item_id, wanted in items:
                for t, start in places[wanted.tobytes()].items():
                    yield t, item_id, start, start + size

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """For each text (item_id, start, end, edits) of the items it holds a piece of."""
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(texts))]
        texts = texts.fill_null("")
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        codes, places, first = fold("".join(texts.to_pylist()), lengths)
        text, piece, band = self.candidates(codes, first)
        offsets = np.cumsum(lengths) - lengths
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for at in range(0, len(text), 2000):
            part = slice(at, at + 2000)
            edits, ends = self.align(codes, first, text[part], piece[part], band[part])
            for t, p, cost, end in zip(text[part], piece[part], edits, ends):
                if cost <= self.edits[p] and end > first[t]:
                    start = places[max(end - self.lengths[p], first[t])] - offsets[t]
                    match = int(cost), int(start), int(places[end - 1] - offsets[t] + 1)
                    key = int(t), self.items[p]
                    found[key] = min(found.get(key, match), match)
        for t, item, start, end in self.whole_items(codes, first):
            match = 0, int(places[start] - offsets[t]), int(places[end - 1] - offsets[t] + 1)
            found[t, item] = min(found.get((t, item), match), match)
        for (t, item), (cost, start, end) in sorted(found.items()):
            out[t].append((item, start, end, cost))
        return out


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size; items without text or id are left out."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").dropna().toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def searcher(index: Broadcast) -> Callable[[str], Column]:
    """A column function that searches texts for the pieces of a shared index."""

    @F.arrow_udf(LEAKS)
    def search(text: pa.Array) -> pa.Array:
        rows = [[dict(zip(("item_id", "start", "end", "edits"), x)) for x in row] for row in index.value.search(text)]
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return search


def leaks(benchmark: DataFrame) -> Column:
    """The passages of ``benchmark`` in column text: item_id, start and end (in characters, to within the edits) and edits.

    Case, punctuation and spacing don't count. An item is found if a text holds
    any of its pieces of 60 characters (a shorter item: all of it) with at most
    8 edits per 100. Pieces start 15 characters apart, so every run of 74
    characters of an item, some 13 words, holds a whole one. Items of fewer than
    16 characters must stand in the text exactly, between word boundaries; one of
    a single common word is found wherever that word stands. Texts are searched
    whole; null and empty ones hold nothing. The benchmark is the query
    set: it goes to the executors in blocks of bounded size, each a pass.
    """
    limit_batches(benchmark.sparkSession, rows=500, megabytes=2)
    found = F.array().cast(LEAKS)
    for block in benchmark_blocks(benchmark):
        index = benchmark.sparkSession.sparkContext.broadcast(PassageIndex(block))
        found = F.concat(found, searcher(index)("text"))
    return found


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start, end and edits of every benchmark item that a document holds a passage of."""
    return documents.select("doc_id", F.explode_outer(leaks(benchmark)).alias("leak")).where("leak is not null").select("doc_id", "leak.*")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    return documents.where(F.size(leaks(benchmark)) == 0)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
