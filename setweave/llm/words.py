"""Words of whole texts as numpy arrays: hashes, spans and hashes of word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those bytes inside a character, so
texts are read as bytes, a whole Arrow column at a time. Work arrays cover a
block of the column at a time, so a very long text needs memory for its words
only, not several times its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK = 1 << 19
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RANDOM = np.random.default_rng(20240501)


def _odd(n: int) -> np.ndarray:
    return _RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# Two independent lanes of 64 bits each: a random value per byte, a base and its inverse.
BYTE_VALUES = np.stack([_odd(256), _odd(256)])
BASES = [int(x) for x in _odd(2)]
STEP = _odd(64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS = [_powers(b, BLOCK + 1) for b in BASES]
INVERSES = [_powers(pow(b, -1, 1 << 64), BLOCK + 1) for b in BASES]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of a column of texts, in order.

    ``hashes`` has a row per lane; ``starts`` and ``ends`` are byte positions
    in ``data``; words of text i are ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def limit_batches(spark: SparkSession, rows: int = 2000, megabytes: int = 8) -> None:
    """Hand texts to Python in batches bounded by rows and by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", megabytes << 20)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; nulls count as empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lanes: int = 1, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` reads A-Z as a-z."""
    data, offsets = text_bytes(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a text ends its last word
    starts, ends, sums = [], [], [[[], []] for _ in range(lanes)]
    carry = [np.uint64(0)] * lanes
    scale = [1] * lanes
    unscale = [1] * lanes
    inverse = [[] for _ in range(lanes)]
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        inside = ~IS_SPACE[block]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[0] = at > 0 and not IS_SPACE[data[at - 1]]
        cut = edge[at : at + len(block)]
        start = np.flatnonzero(inside & (~before | cut))
        # A word ends where a space or the next text follows its last byte.
        end = np.flatnonzero(before & (~inside | cut))
        starts.append(start + at)
        ends.append(end + at)
        for lane in range(lanes):
            total = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUES[lane][block] * POWERS[lane][: len(block)], out=total[1:])
            total *= np.uint64(scale[lane])
            total += carry[lane]
            sums[lane][0].append(total[start])
            sums[lane][1].append(total[end])
            inverse[lane].append(INVERSES[lane][start] * np.uint64(unscale[lane]))
            carry[lane] = total[-1]
            scale[lane] = scale[lane] * int(POWERS[lane][BLOCK]) % (1 << 64)
            unscale[lane] = unscale[lane] * int(INVERSES[lane][BLOCK]) % (1 << 64)
    if len(data) and not IS_SPACE[data[-1]]:
        ends.append(np.array([len(data)]))
        for lane in range(lanes):
            sums[lane][1].append(np.array([carry[lane]], dtype=np.uint64))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts, ends = join(starts, np.int64), join(ends, np.int64)
    hashes = np.stack(
        [
            mix((join(s[1], np.uint64) - join(s[0], np.uint64)) * join(inverse[lane], np.uint64))
            for lane, s in enumerate(sums)
        ]
    )
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def sequences(words: Words, k: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words of one text: (hashes per lane, first word, text).

    With ``whole_if_short`` a text of 1 to k - 1 words gives one sequence of all its words.
    """
    n = words.hashes.shape[1]
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    last = words.first[1:][text]
    at = np.flatnonzero(np.arange(n) + k <= last)
    padded = np.concatenate([words.hashes, np.zeros((len(words.hashes), k), np.uint64)], axis=1)
    out = np.zeros((len(words.hashes), len(at)), dtype=np.uint64)
    for j in range(k):
        out += padded[:, at + j] * STEP[j]
    if whole_if_short:
        short = np.flatnonzero((counts > 0) & (counts < k))
        extra = np.zeros((len(words.hashes), len(short)), dtype=np.uint64)
        for j in range(k - 1):
            there = counts[short] > j
            extra[:, there] += padded[:, words.first[short[there]] + j] * STEP[j]
        # The length is part of the hash: a short text never equals a sequence of k words.
        extra += counts[short].astype(np.uint64) * STEP[k]
        order = np.argsort(np.concatenate([text[at], short]), kind="stable")
        out = np.concatenate([out, extra], axis=1)[:, order]
        return mix(out), np.concatenate([at, words.first[short]])[order], np.concatenate([text[at], short])[order]
    return mix(out), at, text[at]
