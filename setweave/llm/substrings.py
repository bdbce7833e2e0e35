"""Removal of passages that an earlier document already holds, by exact word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.ranks import stored
from setweave.llm.words import limit_batches, sequences, split_words

WINDOW = 13
# Cells of a sketch row: two to four for each window, but at most 2 ** 28, so a
# whole sketch never takes more than 64 MB. Beyond some 500 million windows
# it sorts out fewer of them and more go to the exact pass; results stay the same.
MOST_CELLS = 28
ROWS = 2
BROADCAST_IDS = 2_000_000  # ids of copies up to this number are sent to all tasks (some 60 MB), more are joined by a shuffle
SEGMENT = 1 << 16  # bytes of a sketch that are merged together


def cell_bits(windows: float) -> int:
    return int(min(MOST_CELLS, max(16, np.ceil(np.log2(max(windows, 1))) + 1)))


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    factor = np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[row])
    return (hashes * factor) >> np.uint64(64 - bits)


class Sketch:
    """Count-min sketch whose cells count to two: all it must tell is whether a window may occur twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros((ROWS, 1 << bits - 3), np.uint8)
        self.twice = np.zeros((ROWS, 1 << bits - 3), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for row in range(ROWS if len(hashes) else 0):
            cell = np.sort(cells(hashes, row, self.bits))
            again = cell[1:][cell[1:] == cell[:-1]]
            byte, bit = self._bytes(cell)
            self.twice[row, byte] |= self.once[row, byte] & bit
            self.once[row, byte] |= bit
            if len(again):
                byte, bit = self._bytes(again)
                self.twice[row, byte] |= bit

    @staticmethod
    def _bytes(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that sorted cells lie in, each once, with the bits to set there."""
        byte, bit = (cell >> np.uint64(3)).astype(np.int64), np.uint8(1) << (cell & np.uint64(7)).astype(np.uint8)
        start = np.flatnonzero(np.r_[True, byte[1:] != byte[:-1]])
        return byte[start], np.bitwise_or.reduceat(bit, start)

    def segments(self) -> Iterator[tuple[int, bytes, bytes]]:
        once, twice = self.once.reshape(-1), self.twice.reshape(-1)
        for at in range(0, len(once), SEGMENT):
            part = slice(at, at + SEGMENT)
            if once[part].any():
                yield at // SEGMENT, pack(once[part]), pack(twice[part])


def pack(part: np.ndarray) -> bytes:
    return pa.compress(part.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, bits: int) -> np.ndarray:
    size = min(SEGMENT, ROWS << bits - 3)
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), np.uint8)


def repeated(hashes: np.ndarray, bitmap: np.ndarray, bits: int) -> np.ndarray:
    """Whether each window's estimate is two or more."""
    out = np.ones(len(hashes), bool)
    for row in range(ROWS):
        cell = cells(hashes, row, bits)
        out &= (bitmap[row, cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return out


def _segment_table(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = [pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["segment", "once", "twice"])


def _batched(rows: Iterator[tuple[int, bytes, bytes]], size: int = 64) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _segment_table(held)
            held = []
    yield _segment_table(held)


def merged_sketch(hashes: DataFrame, read, windows: int, bits: int, counted: bool = True) -> Broadcast:
    """Sketch the partitions of ``hashes``, merge the sketches by segment, and share the result.

    ``windows`` is about how many there are in all; ``read`` gives a batch's window hashes. With ``counted`` the result marks
    cells hit twice or more, else all that were hit.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Sketch(bits)
        for batch in batches:
            own.add(read(batch))
        yield from _batched(own.segments())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Segments come in any order; those of this task are held packed in a map.
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = unpack(once, bits), unpack(twice, bits)
                if at in held:
                    twice, once = held[at][1] | twice | (held[at][0] & once), held[at][0] | once
                held[at] = once, twice
        yield from _batched((at, pack(once), pack(twice)) for at, (once, twice) in held.items())

    schema = "segment int, once binary, twice binary"
    # Every task sends a sketch, so there are no more tasks than keep the cores busy or fill their sketches.
    partitions = hashes.rdd.getNumPartitions()
    tasks = max(hashes.sparkSession.sparkContext.defaultParallelism, windows >> bits)
    hashes = hashes.coalesce(tasks) if tasks < partitions else hashes
    parts = hashes.mapInArrow(sketch, schema).repartition(F.col("segment")).mapInArrow(merge, schema)
    bitmap = np.zeros(ROWS << bits - 3, np.uint8)
    for row in parts.select("segment", F.col("twice" if counted else "once").alias("cells")).toLocalIterator():
        part = unpack(row.cells, bits)
        bitmap[row.segment * SEGMENT : row.segment * SEGMENT + len(part)] = part
    return hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(ROWS, -1))


def find_windows(documents: DataFrame, sketch: Broadcast, bits: int, k: int, places: bool) -> DataFrame:
    """h, g (the two halves of a window's hash) and doc_id of the windows that ``sketch`` marks.

    With ``places`` every occurrence is listed with its first word, else each window once a document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, at, text = sequences(words := split_words(batch.column("text"), lanes=2), k)
            hit = np.flatnonzero(repeated(hashes[0], sketch.value, bits))
            if not places:
                order = hit[np.lexsort((hashes[0, hit], text[hit]))]
                new = np.ones(len(order), bool)
                new[1:] = (hashes[0, order[1:]] != hashes[0, order[:-1]]) | (text[order[1:]] != text[order[:-1]])
                hit = order[new]
            columns = [pa.array(hashes[0, hit].view(np.int64)), pa.array((hashes[1, hit] >> np.uint64(32)).astype(np.uint32).view(np.int32))]
            columns.append(batch.column("doc_id").take(pa.array(text[hit])))
            if places:
                columns.append(pa.array((at[hit] - words.first[text[hit]]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["h", "g", "doc_id", "place"][: len(columns)])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"h long, g int, doc_id {kind}" + ", place int" * places)


def repeated_places(documents: DataFrame, k: int) -> DataFrame:
    """doc_id and places (first words, in no order) of the windows that a document with a smaller id also holds."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows = size // 6  # words take six bytes or so
    bits = cell_bits(windows)
    all_windows = lambda batch: sequences(split_words(batch.column("text")), k)[0][0]
    sketch = merged_sketch(documents.select("text"), all_windows, windows, bits)
    first = find_windows(documents, sketch, bits, k, places=False).groupBy("h", "g").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    first = stored(first.where("first < last").drop("last"), "repeated-windows")
    # The windows that do repeat make a second, emptier sketch to find their places with.
    windows = first.count()
    bits = cell_bits(2 * windows)
    sketch = merged_sketch(first.select("h"), lambda batch: batch.column("h").to_numpy().view(np.uint64), windows, bits, counted=False)
    found = find_windows(documents, sketch, bits, k, places=True).join(first, ["h", "g"]).where("doc_id > first")
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated(documents: DataFrame, k: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text: each text without the words that earlier documents cover.

    A word goes if it lies in a window of ``k`` words that also starts in a
    document with a smaller doc_id, as the texts are before anything is removed.
    Kept words are joined by one space. Texts of fewer words, empty texts and
    null texts (no words) lose nothing; repeats inside one document stay. A row
    without an id neither loses words nor covers any. Rows that repeat an id
    and its text all lose the same words; an id with several texts is an error.

    Whole copies of an earlier text lose all their words, if they have ``k`` or
    more, so only the first of equal texts is searched. A merged count-min
    sketch of all its windows, which never counts too low, tells which may
    occur twice. Only those are grouped exactly.
    """
    limit_batches(documents.sparkSession, megabytes=4)
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    keys = texts.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("x"), F.hash("text").alias("y"))
    keys = stored(keys.distinct(), "text-keys")
    several = keys.groupBy("doc_id").count().where("count > 1").first()
    if several:
        raise ValueError(f"doc_id {several.doc_id} has several texts")
    firsts = keys.groupBy("x", "y").agg(F.min("doc_id").alias("first"))
    copies = stored(keys.join(firsts, ["x", "y"]).where("doc_id > first").select("doc_id"), "copies")
    searched = texts.where("doc_id is not null")
    if copies.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        searched = searched.join(F.broadcast(copies), "doc_id", "left_anti")
    else:  # stored, so that the texts are shuffled once, not for each of the passes over them
        searched = stored(searched.join(copies, "doc_id", "left_anti"), "first-texts")
    places = repeated_places(searched, k).withColumn("copy", F.lit(False))
    places = places.unionByName(copies.select("doc_id", F.array().cast("array<int>").alias("places"), F.lit(True).alias("copy")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places, copy in zip(batch.column("text").to_pylist(), batch.column("places"), batch.column("copy").to_pylist()):
                words = (text or "").encode().split()  # bytes split at the six ASCII spaces
                if copy and len(words) >= k:
                    rows.append((len(words), len(words), ""))
                    continue
                if not places.is_valid:
                    rows.append((len(words), 0, b" ".join(words).decode()))
                    continue
                starts = places.values.to_numpy()
                step = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + k, minlength=len(words) + 1)
                kept = np.flatnonzero(np.cumsum(step)[:-1] == 0)
                rows.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()))
            n, removed, text = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return texts.join(places, "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document keeps when passages of earlier documents are removed, as counts and a digest."""
    kept = remove_repeated(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
