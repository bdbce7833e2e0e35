"""MinHash signatures of word shingles: band keys for candidates and packed low bits for estimates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from setweave.llm.words import limit_batches, mix, sequences, split_words

# 32 bands of 5 minima: a pair with similarity 0.8 shares no band with a chance of 3 in a million.
BANDS, ROWS = 32, 5
BITS = 4  # low bits kept of each minimum
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
PART = 1 << 16  # shingles hashed at a time, so that work arrays stay in the processor's cache
# Bands for what members of a crowd have of their own. Pairs with similarity 0.27
# share none with a chance of one in 100,000; those at 0.02 share one in 6 cases of 100.
FINE_BANDS, FINE_ROWS = 160, 2
FINE_FACTORS = _RANDOM.integers(0, 1 << 63, FINE_BANDS * FINE_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FINE_SHIFTS = _RANDOM.integers(0, 1 << 63, FINE_BANDS * FINE_ROWS, dtype=np.uint64)


def distinct_shingles(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes in two lanes, first) of the distinct shingles of each text, sorted; text i has ``first[i]:first[i + 1]``."""
    hashes, _, text = sequences(split_words(column, lanes=2, lower=True), k, whole_if_short=True)
    order = np.lexsort((hashes[0], text))
    hashes, text = hashes[:, order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[0, 1:] != hashes[0, :-1]) | (text[1:] != text[:-1])
    return hashes[:, new], np.searchsorted(text[new], np.arange(len(column) + 1))


def minima(hashes: np.ndarray, first: np.ndarray, factors: np.ndarray = FACTORS, shifts: np.ndarray = SHIFTS) -> np.ndarray:
    """A column of minima per non-empty text, under one permutation per row."""
    out = np.full((len(factors), len(first) - 1), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), PART):
        part = hashes[at : at + PART]
        low, high = np.searchsorted(first, [at, at + len(part)], side="right")
        texts = np.arange(low - 1, high if first[high - 1] < at + len(part) else high - 1)
        texts = texts[first[texts + 1] > np.maximum(first[texts], at)]
        starts = np.maximum(first[texts], at) - at
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            found = np.minimum.reduceat(part * factor + shift, starts)
            out[i, texts] = np.minimum(out[i, texts], found)
    return out


def band_keys(low: np.ndarray, rows: int) -> np.ndarray:
    """A hash of every ``rows`` consecutive minima, a column per text."""
    keys = np.zeros((len(low) // rows, low.shape[1]), np.uint64)
    for row in range(rows):
        keys = mix(keys + low[row::rows])
    return keys


def pack_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of a column of minima per text, as a row of numbers per text that hold 16 of them each."""
    kept = (low >> np.uint64(20) & np.uint64(15)).astype(np.uint8)
    return np.ascontiguousarray((kept[0::2] << 4 | kept[1::2]).T).view(np.int64)


def fine_bands(sets: DataFrame) -> DataFrame:
    """``sets`` with keys, one for each of ``FINE_BANDS``, and packed bits in place of its column of shingles, none of them empty."""
    limit_batches(sets.sparkSession, rows=500, megabytes=2)
    kept = [f for f in sets.schema.fields if f.name != "shingles"]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            first = shingles.offsets.to_numpy()
            low = minima(shingles.flatten().to_numpy().view(np.uint64), first - first[0], FINE_FACTORS, FINE_SHIFTS)
            keys = np.ascontiguousarray(band_keys(low, FINE_ROWS).T).view(np.int64)
            columns = [*(batch.column(f.name) for f in kept), lists(keys), lists(pack_bits(low[: BANDS * ROWS]))]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "keys", "bits"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return sets.mapInArrow(sign, f"{schema}, keys array<long>, bits array<long>")


def signatures(documents: DataFrame, k: int) -> DataFrame:
    """doc_id, n_shingles, set_key, bands and bits of every document.

    ``set_key`` is a 128-bit hash of the shingle set; ``bits`` packs the low
    bits of the minima, 16 of them in a number. Texts without words have no shingles and null values.
    """
    limit_batches(documents.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = distinct_shingles(batch.column("text"), k)
            count = np.diff(first)
            there = np.flatnonzero(count)
            low = minima(hashes[0], first)[:, there]
            total = np.add.reduceat(hashes, first[there], axis=1) if len(there) else np.zeros((2, 0), np.uint64)
            bands = band_keys(low, ROWS)
            packed = pack_bits(low)
            place = np.full(len(count), -1)
            place[there] = np.arange(len(there))
            keys = np.ascontiguousarray(total.T)
            rows = [(None, None, None) if p < 0 else (keys[p].tobytes(), bands[:, p].view(np.int64), packed[p]) for p in place]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(count, pa.int64()),
                    pa.array([r[0] for r in rows], pa.binary()),
                    pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "bits"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>, bits array<long>"
    )
