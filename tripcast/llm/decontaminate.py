"""Finding passages of a benchmark in training documents, also edited or paraphrased ones.

Each word n-gram of a benchmark item is a seed, so that an edited copy keeps some of them
whatever else the corpus holds.  Where a document has a seed, the passage around it is
aligned with the item by the Smith-Waterman algorithm, and the score decides.  Items with
the rarest seeds, as counted over the whole corpus, are aligned first: they are the most
likely ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.anchors import Sums, as_long, mixed
from tripcast.llm.common import stored, text_bytes

GRAM_WORDS = 5
MIN_SCORE = 0.5  # share of the item's words that must align, less one for each edit
BLOCK_ITEMS = 20_000  # items that travel with the tasks at a time
TEXTS_AT_ONCE = 512

_codes = np.arange(256, dtype=np.uint64)
_codes[ord("A"):ord("Z") + 1] += np.uint64(32)
_values = mixed(_codes + np.uint64(1))
_letter = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_hashes(text: np.ndarray) -> np.ndarray:
    """Words without ASCII case and punctuation."""
    cuts = np.flatnonzero(np.diff(_letter[text], prepend=False, append=False))
    return Sums(_values[text]).between(cuts[::2], cuts[1::2])


def grams(words: np.ndarray, n: int) -> np.ndarray:
    return as_long(Sums(words).grams(n)) if len(words) >= n else np.empty(0, np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score (1 a match, -1 an edit) and where it ends."""
    column = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = end = 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(step + column) - column  # gaps along the passage
        if (top := row.max()) > best:
            best, end = int(top), int(row.argmax())
    return best, end


class Seeds:
    """A block of benchmark items, with the n-grams that lead to them."""

    def __init__(self, rows: list, n: int):
        self.n, self.items = n, {r.item: np.array(r.words, np.int64).view(np.uint64) for r in rows}
        flat = sorted((gram, r.item, at, seen) for r in rows for gram, at, seen in r.seeds)
        self.gram, self.item, self.at, self.seen = np.array(flat, np.int64).reshape(-1, 4).T.copy()

    def leaks(self, words: np.ndarray, min_score: float) -> Iterator[tuple[int, float, int, int]]:
        """``(item, score, first word, last word)`` of the best passage for each item."""
        own = grams(words, self.n)
        begin, end = np.searchsorted(self.gram, own), np.searchsorted(self.gram, own, side="right")
        size = end - begin
        lead = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        rarest = lead[np.argsort(self.seen[lead], kind="stable")]
        starts: dict[int, set[int]] = {item: set() for item in self.item[rarest].tolist()}
        for item, start in zip(self.item[lead].tolist(), (np.repeat(np.arange(len(own)), size) - self.at[lead]).tolist()):
            starts[item].add(start)
        for item, found in starts.items():
            best = best_passage(self.items[item], words, sorted(found), min_score)
            if best:
                yield item, *best


def best_passage(item: np.ndarray, words: np.ndarray, starts: list[int], min_score: float) -> tuple[float, int, int] | None:
    """``(score, first word, last word)`` of the passage near ``starts`` that aligns best."""
    spare = math.ceil(len(item) * (1 - min_score))  # more edits than this leave too low a score
    longest, best = len(item) + spare, None
    areas: list[list[int]] = []
    for start in starts:
        low, high = max(0, start - spare), start + longest
        if areas and low <= areas[-1][1]:
            areas[-1][1] = high
        else:
            areas.append([low, high])
    for low, high in areas:
        passage = words[low:high]
        shared = np.concatenate([[0], np.cumsum(np.isin(passage, item))])
        most = (shared[longest:] - shared[:-longest]).max() if len(passage) > longest else shared[-1]
        if most / len(item) < min_score:
            continue  # too few words of the item stand together
        score, stop = align(item, passage)
        if score / len(item) >= min_score and (best is None or score / len(item) > best[0]):
            back = align(item[::-1], passage[max(0, stop - longest):stop][::-1])[1]
            best = score / len(item), low + stop - back, low + stop - 1
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", gram_words: int = GRAM_WORDS,
               min_score: float = MIN_SCORE) -> DataFrame:
    """``(id, item, score, first_word, last_word)`` for every document and benchmark item
    of which the document holds a passage; documents without one have no row.

    The score is the number of aligned words less the number of edits, as a share of the
    item's words.  A passage has at least ``gram_words`` consecutive words of the item
    unchanged.  Words are compared without ASCII case and punctuation.  Items with fewer than
    ``gram_words`` words, or none (null, empty), cannot be told from chance and match
    nothing.  Null or empty documents hold nothing; rows without an id are reported with a
    null id, repeated rows each.  Equal benchmark items are all reported.  An empty table on
    either side gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def leaks_of(seeds: Broadcast) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key, *leak) for key, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)))
                        for leak in seeds.value.leaks(word_hashes(text), min_score)]
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                                 names=["id", "item", "score", "first_word", "last_word"])

        return texts.mapInArrow(compare, "id long, item long, score double, first_word long, last_word long")

    return reduce(DataFrame.union, map(leaks_of, seed_blocks(texts, benchmark, item_col, item_text_col, gram_words)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", gram_words: int = GRAM_WORDS, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item, as :func:`find_leaks`
    would report it.

    Every row is judged by its own text, also if it has no id or shares one.  All columns
    are kept as they are.
    """
    at = docs.columns.index(text_col)

    def clean(rows: DataFrame, seeds: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [next(seeds.value.leaks(word_hashes(text), min_score), None) is None
                        for text in text_bytes(batch.column(at))]
                yield batch.filter(pa.array(kept, pa.bool_()))

        return rows.mapInArrow(keep, docs.schema)

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return reduce(clean, seed_blocks(texts, benchmark, item_col, item_text_col, gram_words), docs)


def seed_blocks(texts: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str, n: int) -> Iterator[Broadcast]:
    """The benchmark in blocks of about ``BLOCK_ITEMS`` items, each with its seeds."""
    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([as_long(w) for w in words], pa.list_(pa.int64())),
                 pa.array([grams(w, n) for w in words], pa.list_(pa.int64()))], names=["item", "words", "grams"])

    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .where("item is not null").dropDuplicates().mapInArrow(item_rows, "item long, words array<long>, grams array<long>")
             .where("size(grams) > 0"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        yield _seeds(texts, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), n)


def _seeds(texts: DataFrame, items: DataFrame, n: int) -> Broadcast:
    """A block's items with their n-grams, as counted in one scan over all texts."""
    context = texts.sparkSession.sparkContext
    places = items.select("item", F.posexplode("grams").alias("at", "gram"))
    known = context.broadcast(np.array(sorted(r.gram for r in places.select("gram").distinct().collect()), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                own = np.unique(grams(word_hashes(text), n))
                at = np.searchsorted(wanted, own)
                at[at == len(wanted)] = 0
                if len(wanted):
                    total[at[wanted[at] == own]] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen]), pa.array(total[seen])], names=["gram", "n"])

    # Stored, as the join would ask for the counts more than once; there are no more of them than grams in the block.
    counts = stored(texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    seeds = places.join(counts, "gram").groupBy("item").agg(F.collect_list(F.struct("gram", "at", "n")).alias("seeds"))
    return context.broadcast(Seeds(items.select("item", "words").join(seeds, "item").collect(), n))
