"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary file.

Every piece of a text starts as a doubly linked list of bytes.  A priority queue holds
the merges its neighbours allow, lowest rank first; an entry whose symbols have changed
since it was queued is skipped.  Decoding concatenates the vocabulary strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripcast.llm.common import free_name, list_array

# How byte-level BPE splits a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 200_000  # pieces whose ids a worker remembers; beyond it the memory starts anew
CACHED_LENGTH = 64  # longer pieces are encoded afresh each time
TEXTS_AT_ONCE = 256


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class BytePairs(dict):
    """Ids of pieces, computed when first asked for."""

    def __init__(self, spec: dict):
        model, self.special = spec["model"], {}
        splitter = spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec.get("normalizer") \
                or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE vocabulary")
        characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(characters)}
        vocabulary = model["vocab"]
        self.strings = {i: bytes(map(to_byte.__getitem__, s)) for s, i in vocabulary.items()
                        if all(c in to_byte for c in s)}
        for token in spec.get("added_tokens") or []:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError("added tokens that depend on their surroundings are not supported")
            self.special[token["content"]] = token["id"]
            self.strings[token["id"]] = token["content"].encode()
        self.of_byte = [vocabulary[c] for c in characters]
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocabulary[a], vocabulary[b]] = rank, vocabulary[a + b]
        self.pieces = regex.compile(PIECES)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def merged(self, piece: str) -> list[int]:
        symbols = [self.of_byte[b] for b in piece.encode()]
        n, merges = len(symbols), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for left in range(n - 1):
            if found := merges.get((symbols[left], symbols[left + 1])):
                queue.append((found[0], left, symbols[left], symbols[left + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, left, a, b, new = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right >= n or symbols[right] != b:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = new, -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if found := merges.get((new, symbols[following])):
                    heapq.heappush(queue, (found[0], left, new, symbols[following], found[1]))
            if (previous := before[left]) >= 0:
                if found := merges.get((symbols[previous], new)):
                    heapq.heappush(queue, (found[0], previous, symbols[previous], new, found[1]))
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> list[int]:
        ids = self.merged(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        parts = self.marks.split(text) if self.marks else [text]
        ids: list[list[int]] = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append([self.special[part]])
            else:
                ids.extend(map(self.__getitem__, self.pieces.findall(part)))
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode(errors="replace")


def read_vocabulary(path: str) -> dict:
    """The contents of a tokenizer file; it has a few megabytes and travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
        yield batch.slice(at, TEXTS_AT_ONCE)


def encode(docs: DataFrame, vocabulary: dict, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in place of the text.

    A null or empty text has no ids.  Strings of added tokens within a text become those
    tokens.  All other columns stay; if ``ids_col`` is one of them, the new one gets an
    underscore added.
    """
    others = [c for c in docs.columns if c != text_col]
    ids_col = free_name(others, ids_col)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in chain.from_iterable(map(_slices, batches)):
            ids = [pairs.encode(t or "") for t in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], list_array(ids, pa.int32())],
                                             names=[*others, ids_col])

    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text_col}`").cast("string"))
    schema = rows.select(*[F.col(f"`{c}`") for c in others]).withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return rows.mapInArrow(of_batches, schema)


def decode(encoded: DataFrame, vocabulary: dict, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with a column holding the text of its ids; null ids give an empty text.

    If ``text_col`` is taken, the new column gets an underscore added.
    """
    text_col = free_name(encoded.columns, text_col)
    shared, names = encoded.sparkSession.sparkContext.broadcast(vocabulary), encoded.columns
    at = names.index(ids_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in chain.from_iterable(map(_slices, batches)):
            texts = [pairs.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else ""
                     for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*names, text_col])

    schema = encoded.withColumn(text_col, F.lit(None).cast("string")).schema
    return encoded.mapInArrow(of_batches, schema)


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids as little-endian unsigned 32-bit integers, in lowercase hex."""
    return pa.array([hashlib.sha256(i.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest()
                     for i in ids])
