"""Periodic runs of words: passages that repeat a stretch of words again and again, word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from setweave.llm.words import Words, limit_batches, mix, split_words

LEAST = 12  # words of the shortest run reported
SMALL = 6  # periods up to this one are compared directly, all words at once
RUNS = "array<struct<start:long,length:long,period:long>>"


class Catchers:
    """Finds the runs of many texts whose words stand one after another in ``hashes``.

    A completed block of 2 ** k words is a catcher: it waits for its own words to
    come again 2 * 2 ** k - 1 to 4 * 2 ** k - 2 words later. With every word that
    is appended, the last 2 ** k words are compared (by hash) with the two blocks
    of that size which are so far behind. Every square of two equal halves has a
    whole block of one size in its first half, so none is missed. A caught
    square is extended, word by word, to the run it belongs to; squares inside
    a run that is known already are left out. Since what an appended word
    is compared with doesn't depend on later ones, numpy makes the
    comparisons of one block size for all words of the batch in one go.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray, least: int = LEAST):
        self.hashes, self.least = hashes, least
        lengths = np.diff(first)
        self.low, self.high = np.repeat(first[:-1], lengths), np.repeat(first[1:], lengths)
        self.longest = int(lengths.max(initial=0))
        self.found: dict[tuple[int, int], int] = {}  # (start, end) to the smallest period
        # For each word, the end and period of the known run around it that goes on longest.
        self.reach, self.period = np.zeros(len(hashes), np.int64), np.ones(len(hashes), np.int64)

    def report(self, start: int, end: int, period: int) -> None:
        if end - start < max(self.least, 2 * period):
            return
        self.found[start, end] = min(period, self.found.get((start, end), period))
        inside = slice(start, end)
        further = self.reach[inside] < end
        self.reach[inside][further], self.period[inside][further] = end, period

    def small_periods(self) -> None:
        for q in range(1, min(SMALL, len(self.hashes) - 1) + 1):
            same = (self.hashes[q:] == self.hashes[:-q]) & (self.high[:-q] > np.arange(q, len(self.hashes)))
            edges = np.flatnonzero(np.diff(np.r_[False, same, False]))
            starts, ends = edges[::2], edges[1::2] + q
            for i in np.flatnonzero(ends - starts >= max(self.least, 2 * q)):
                self.report(int(starts[i]), int(ends[i]), q)

    def equal_words(self, at: int, limit: int, q: int, step: int) -> int:
        """How many words from ``at`` on, going by ``step`` and before ``limit``, equal those q later."""
        count, size, left = 0, 64, abs(limit - at)
        while count < left:
            size = min(size, left - count)
            if step > 0:
                differs = self.hashes[at + count : at + count + size] != self.hashes[at + count + q : at + count + size + q]
            else:
                low = at - count - size + 1
                differs = (self.hashes[low : low + size] != self.hashes[low + q : low + size + q])[::-1]
            if differs.any():
                return count + int(differs.argmax())
            count, size = count + size, size * 4
        return left

    def catch(self, block: int, suffixes: np.ndarray, at: np.ndarray) -> None:
        """Compare the ``block`` words from each place ``at`` on with the two blocks that wait for them."""
        nearest = (at - (2 * block - 1)) // block * block
        hits = []
        for start in (nearest, nearest - block):
            there = np.flatnonzero(start >= self.low[at])
            there = there[suffixes[start[there]] == suffixes[at[there]]]
            hits.append(np.stack([at[there] - start[there], start[there]]))
        q, start = np.concatenate(hits, axis=1)
        new = (self.reach[start] < start + q + block) | (q % self.period[start] != 0)
        q, start = q[new], start[new]
        order = np.lexsort((start, q))
        q, start = q[order], start[order]
        # Neighbouring blocks that came again at one distance belong together.
        opens = np.flatnonzero(np.r_[True, (q[1:] != q[:-1]) | (start[1:] != start[:-1] + block)]) if len(q) else []
        closes = np.r_[opens[1:], len(q)] if len(q) else []
        for i, j in zip(opens, closes):
            period, a, b = int(q[i]), int(start[i]), int(start[j - 1]) + block
            if b - a + 2 * block <= period or (self.reach[a] >= b + period and period % self.period[a] == 0):
                continue
            a -= self.equal_words(a - 1, int(self.low[a]) - 1, period, -1)
            b += self.equal_words(b, int(self.high[a]) - period, period, 1)
            self.report(a, b + period, period)

    def runs(self) -> np.ndarray:
        """Rows of start, end and smallest period, by start and period."""
        self.small_periods()
        block, suffixes, at = 1, self.hashes, np.arange(len(self.hashes))
        while 2 * (2 * block - 1) <= self.longest:
            if 4 * block - 2 > SMALL:
                at = at[self.high[at] - self.low[at] >= 2 * (2 * block - 1)]
                here = at[(at + block <= self.high[at]) & (at - (2 * block - 1) >= self.low[at])]
                self.catch(block, suffixes, here)
            longer = suffixes[: max(len(suffixes) - block, 0)] * np.uint64(0x9E3779B97F4A7C15) + suffixes[block:]
            block, suffixes = 2 * block, mix(longer)
        rows = np.array([(s, e, q) for (s, e), q in self.found.items()], np.int64).reshape(-1, 3)
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def without_repeats(words: Words, runs: np.ndarray) -> list[str]:
    """The words of each text joined by one space, with only the first period of every run."""
    step = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(step, runs[:, 0] + runs[:, 2], 1)
    np.add.at(step, runs[:, 1], -1)
    kept = np.cumsum(step)[:-1] == 0
    data, out = words.data.tobytes(), []
    for low, high in zip(words.first, words.first[1:]):
        if low == high:
            out.append("")
            continue
        begin = words.starts[low]
        own = data[begin : words.ends[high - 1]]
        if kept[low:high].all():
            out.append(b" ".join(own.split()).decode())
        else:
            out.append(b" ".join([w for w, k in zip(own.split(), kept[low:high].tolist()) if k]).decode())
    return out


def periodic_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and collapsed_text of every document (doc_id, text).

    A run is a stretch of at least ``least`` words, and of two periods or more,
    in which every word equals the one a period later; it can't be longer at
    either end, and its period is the smallest it has. Runs are sorted by start
    and period. ``collapsed_text`` keeps the first period of every run, with
    words joined by one space. Null, empty and wordless texts have no runs and an empty
    text. Every row counts by itself, so repeated rows and null ids do no harm.
    """
    limit_batches(documents.sparkSession, rows=1000, megabytes=4)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"))
            runs = Catchers(words.hashes[0], words.first, least).runs()
            text = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            columns = [runs[:, 0] - words.first[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(pa.array(offsets), items),
                    pa.array(without_repeats(words, runs), pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed_text"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed_text string")
