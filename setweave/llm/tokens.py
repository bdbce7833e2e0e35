"""Exact token counts of a byte-level BPE vocabulary, merged for many pre-tokens at once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from setweave.llm.words import limit_batches

# How byte-level vocabularies cut a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pre-tokens whose counts a worker remembers; the memory is emptied when full.
REMEMBERED = 400_000
NO_RANK = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairCounter:
    """Counts tokens as the vocabulary file's own library does by default.

    Added tokens that occur in a text as plain strings count as one token each;
    no begin or end tokens are added.
    """

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids = model["vocab"]
        self.byte_ids = np.array([ids[c] for c in _byte_letters()], dtype=np.int64)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        added = sorted((t["content"] for t in vocabulary.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the merge of each symbol with the next one of its pre-token."""
        out = np.full(len(symbols), NO_RANK, dtype=np.int32)
        key = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (owner[:-1] == owner[1:])
        out[:-1][found] = self.ranks[at[found]]
        return out

    def merge(self, pre_tokens: list[str]) -> np.ndarray:
        """Symbols left of each (non-empty) pre-token when no merge applies any more.

        All pre-tokens lie in one ragged array. Each round applies to every
        pre-token its own lowest-ranked pair, at all places at once; finished
        pre-tokens leave the array.
        """
        encoded = [t.encode() for t in pre_tokens]
        counts = np.array([len(b) for b in encoded])
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(encoded)), counts)
        while len(symbols):
            rank = self._ranks(symbols, owner)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, len(owner)])
            lowest = np.minimum.reduceat(rank, first)
            counts[owner[first]] = lengths
            going = np.repeat(lowest != NO_RANK, lengths)
            lowest = np.repeat(lowest, lengths)[going]
            symbols, owner, rank = symbols[going], owner[going], rank[going]
            if not len(symbols):
                break
            hit = rank == lowest
            # Where a pair overlaps itself (aaa), every second place counts, from the left.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - run) % 2 == 1
            symbols[hit] = self.merged[rank[hit]]
            left = ~np.r_[False, hit[:-1]]
            symbols, owner = symbols[left], owner[left]
        return counts

    def _pieces(self, text: str) -> tuple[list[str], int]:
        """(pre-tokens, number of added tokens) of a text."""
        if self.added is None or not self.added.search(text):
            return self.pre_token.findall(text), 0
        parts = self.added.split(text)
        return [t for part in parts for t in self.pre_token.findall(part)], len(parts) - 1

    def count(self, texts: Iterable[str]) -> list[int]:
        cut = [self._pieces(text) for text in texts]
        new = set().union(*(tokens for tokens, _ in cut)) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*(tokens for tokens, _ in cut))
        if new:
            new = list(new)
            self.known.update(zip(new, self.merge(new).tolist()))
        return [sum(map(self.known.__getitem__, tokens)) + extra for tokens, extra in cut]


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> BytePairCounter:
    return BytePairCounter(json.loads(vocabulary))


def count_tokens(documents: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) of every text.

    The vocabulary is a byte-level BPE file of the tokenizers library, read on
    the Spark driver (a few MB) and sent once to each executor. Null and empty
    texts have 0 bytes and 0 tokens; texts of any length are counted whole.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    limit_batches(documents.sparkSession, rows=500, megabytes=2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
            size = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document under the vocabulary byte_bpe_50k.json in $TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), file)
