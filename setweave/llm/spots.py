"""Fingerprints of texts by spot signatures: short chains of content words that follow common words."""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from setweave.llm.words import STEP, mix, split_words, text_bytes

# Common words of English, German, French and Spanish, after which signatures start.
ANCHORS = (
    "a an and are as at be but by for from has have in is it not of on or that the this to was were will with "
    "auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu "
    "au aux ce dans de du elle est et il la le les ne pas pour que qui se sur un une "
    "con como del el en las lo los más no para por su y"
)
CHAIN = 2  # content words in a signature
# A-Z become a-z, ASCII punctuation becomes a space; all other bytes stay.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def _folded(column: pa.Array) -> pa.Array:
    data, offsets = text_bytes(column)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(FOLDED[data]))


_ANCHOR_HASHES = np.unique(split_words(pa.array([ANCHORS])).hashes[0])


def spot_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, first): the distinct signatures of each text, sorted; text i has ``first[i]:first[i + 1]``.

    Besides the common words, the start of a text is an anchor, so every text with a word has a signature.
    """
    words = split_words(_folded(column))
    hashes, first = words.hashes[0], words.first
    text = np.repeat(np.arange(len(column)), np.diff(first))
    common = _ANCHOR_HASHES[np.minimum(np.searchsorted(_ANCHOR_HASHES, hashes), len(_ANCHOR_HASHES) - 1)] == hashes
    content, anchors = np.flatnonzero(~common), np.flatnonzero(common)
    opening = np.flatnonzero(np.diff(first))
    owner = np.r_[text[anchors], opening]
    spots = np.r_[hashes[anchors], np.zeros(len(opening), np.uint64)]
    after = np.searchsorted(content, np.r_[anchors, first[opening]])
    for i in range(CHAIN):
        at = np.minimum(after + i, len(content) - 1)
        there = (after + i < len(content)) & (text[content[at]] == owner) if len(content) else np.zeros(len(owner), bool)
        spots[there] += hashes[content[at[there]]] * STEP[i]
    keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | mix(spots) >> np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype("<u4"), np.searchsorted(keys, np.arange(len(column) + 1).astype(np.uint64) << np.uint64(32))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: its set of spot signatures, in base64.

    Upper-case A-Z and ASCII punctuation make no difference. Texts that are null or without words have an empty one.
    """

    def build(texts: pa.Array) -> pa.Array:
        spots, first = spot_sets(texts)
        return pa.array([b64encode(spots[a:b].tobytes()).decode() for a, b in zip(first, first[1:])], pa.string())

    return F.arrow_udf(build, StringType())(text)


def likeness(a: Column | str, b: Column | str, least: float = 0.1) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1; what is below ``least`` counts as 0.

    Fingerprints are partitioned by size so that sets in partitions which aren't
    neighbours can't reach ``least``; these pairs, and others whose sizes rule
    it out, are not compared. Two empty fingerprints are alike (1), a null one is like none (0).
    """

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = ([np.frombuffer(b64decode(p or ""), "<u4") for p in side.to_pylist()] for side in (left, right))
        n, m = (np.array([len(s) for s in side], np.int64) for side in (x, y))
        partition = lambda size: np.floor(np.log(np.maximum(size, 1)) / -np.log(least))
        near = np.flatnonzero((np.abs(partition(n) - partition(m)) <= 1) & (np.minimum(n, m) >= least * np.maximum(n, m)) & (n > 0) & (m > 0))
        rows = lambda sets: np.concatenate([np.zeros(0, np.uint64), *(sets[i] | np.uint64(i << 32) for i in near.tolist())])
        both = np.intersect1d(rows(x), rows(y), assume_unique=True) >> np.uint64(32)
        common = np.bincount(both.astype(np.int64), minlength=len(n))
        score = common / np.maximum(n + m - common, 1)
        score[score < least] = 0
        score[(n == 0) & (m == 0) & left.is_valid().to_numpy(False) & right.is_valid().to_numpy(False)] = 1
        return pa.array(score, pa.float64())

    return F.arrow_udf(compare, DoubleType())(a, b)
