"""How many tokens a public byte-level BPE vocabulary makes of each text, without making them.

A piece of a text starts as a linked list of bytes.  A heap gives the adjacent pair of
lowest rank, which becomes one symbol, until no pair has a rank.  The count is the number
of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripcast.llm.bpe import PIECES, byte_characters
from tripcast.llm.common import free_name

REMEMBERED_PIECES = 400_000  # counts that a worker remembers; beyond it the memory starts anew
REMEMBERED_LENGTH = 64  # longer pieces are counted afresh each time
LONG_TEXT = 1 << 20  # characters from which pieces are taken one by one, not as a list
TEXTS_AT_ONCE = 256


class TokenCounts(dict):
    """Token counts of pieces, worked out when first asked for."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        model, splitter = vocabulary["model"], vocabulary.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or vocabulary.get("normalizer") \
                or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.symbol = [ids[c] for c in byte_characters()]
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.pieces = regex.compile(PIECES)
        added = sorted((t["content"] for t in vocabulary.get("added_tokens") or []), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __reduce__(self):
        return _restored, (self.__dict__,)

    def after_merging(self, piece: bytes) -> int:
        """The symbols left of ``piece`` when no two neighbours can merge any more."""
        size, rank, joined = len(piece), self.rank, self.joined
        symbols = [self.symbol[b] for b in piece]
        following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank.get(pair, -1) for pair in zip(symbols, symbols[1:])]  # of each symbol with the one after it
        ranks.append(-1)
        heap = [r * size + at for at, r in enumerate(ranks) if r >= 0]  # the leftmost of equal pairs comes first
        heapq.heapify(heap)
        merges = 0
        while heap:
            lowest, at = divmod(heapq.heappop(heap), size)
            if ranks[at] != lowest:
                continue  # one of the two has merged with another neighbour
            gone = following[at]
            symbols[at], ranks[gone] = joined[lowest], -1
            merges += 1
            after = following[at] = following[gone]
            if after < size:
                preceding[after] = at
            for left, right in ((preceding[at], at), (at, after)):
                if left >= 0:
                    ranks[left] = r = rank.get((symbols[left], symbols[right]), -1) if right < size else -1
                    if r >= 0:
                        heapq.heappush(heap, r * size + left)
        return size - merges

    def __missing__(self, piece: str) -> int:
        count = self.after_merging(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; each added token that stands in it is one."""
        parts = self.added.split(text) if self.added else [text]
        total = len(parts) - 1
        for part in parts:
            found = self.pieces.findall(part) if len(part) < LONG_TEXT else (m[0] for m in self.pieces.finditer(part))
            total += sum(map(self.__getitem__, found))
        return total


def _restored(state: dict) -> TokenCounts:
    counts = TokenCounts.__new__(TokenCounts)
    counts.__dict__.update(state)
    return counts


def count_tokens(docs: DataFrame, vocabulary: dict, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text; a null or empty text has none.

    ``vocabulary`` is the content of a tokenizer file (:func:`tripcast.llm.bpe.read_vocabulary`).
    All columns stay; if ``count_col`` is one of them, the new one gets an underscore added.
    """
    # A worker that is used again still has this object, and with it the counts of earlier tasks.
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounts(vocabulary))

    @F.arrow_udf(LongType())
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = shared.value
        for batch in texts:
            yield pa.array([counts.of_text(text or "") for at in range(0, len(batch), TEXTS_AT_ONCE)
                            for text in batch.slice(at, TEXTS_AT_ONCE).to_pylist()], pa.int64())

    return docs.withColumn(free_name(docs.columns, count_col), tokens(F.col(f"`{text_col}`").cast("string")))
