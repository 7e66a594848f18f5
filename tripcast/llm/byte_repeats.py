"""Removing byte strings that occur more than once, decided by suffix arrays.

Stretches of windows with a common anchor are compared between documents first.  Where
all documents agree on a stretch, or only one has it, the case is closed.  What is left
are the edges of repeated passages: short ranges of windows around a long common core.
There the core shrinks to one symbol, and a suffix array over the bytes around it finds
the windows that do repeat.  A core with more surroundings than one suffix array takes is
settled window by window in joins, which spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.anchors import Stretches, Sums, as_long, covered, flat, in_document, mixed, repeated, stretches
from tripcast.llm.common import Lot, dealt, stored, text_lots
from tripcast.llm.suffixes import suffix_array

WINDOW_BYTES = 400
NO_END = 2**62  # to the end of a range; also the place of documents without an id
SYMBOLS_AT_ONCE = 50_000  # about how much text one suffix array takes

_values = mixed(np.arange(1, 257, dtype=np.uint64))


class Cut(NamedTuple):
    """How windows are compared."""

    window: int

    @property
    def gram(self) -> int:  # an anchor: about two thirds of a window
        return max(1, self.window * 17 // 25)

    @property
    def starts(self) -> int:  # window starts that share a core
        return max(1, self.window // 25)


class Ranges(NamedTuple):
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray  # where the core starts, which all windows of the range cover
    key: np.ndarray  # its hash
    content: np.ndarray  # hash of all that the windows cover


class Strings:
    """The stretches of a lot of documents."""

    def __init__(self, lot: Lot, cut: Cut):
        self.ends = lot.ends
        self.sums = Sums(_values[lot.text])
        self.found = stretches(self.sums, cut.window, cut.gram, lot.ends)

    def owner(self, at: np.ndarray) -> np.ndarray:
        """Which document of the lot holds the byte at ``at``."""
        return np.searchsorted(self.ends, at, side="right")

    def repeating(self) -> np.ndarray:
        """Window starts whose anchor occurs again in the same document."""
        own = repeated(in_document(self.found.anchor, self.owner(self.found.first)))
        size = self.found.last[own] - self.found.first[own] + 1
        return np.repeat(self.found.first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _ranges(sums: Sums, found: Stretches, chosen: np.ndarray, cut: Cut) -> Ranges:
    """Split stretches into ranges by the distance between window start and anchor."""
    first, last, at = found.first[chosen], found.last[chosen], found.at[chosen]
    low, high = (at - last) // cut.starts, (at - first) // cut.starts
    times = high - low + 1
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    core = np.repeat(at, times) - (np.repeat(low, times) + step) * cut.starts
    first = np.maximum(np.repeat(first, times), core - cut.starts + 1)
    last = np.minimum(np.repeat(last, times), core)
    return Ranges(first, last, core, sums.between(core, core + cut.window - cut.starts + 1),
                  sums.between(first, last + cut.window))


def _repeated_starts(rows: list[tuple], cut: Cut) -> Iterator[tuple[int, int, int]]:
    """``(content, from, to)`` for windows that several rows of one core hold.

    ``rows`` are ``(core, content, n, before, after)``, those of a core next to each other.
    """
    symbols, begins, cores = [], [], 0
    for k, (core, _, _, before, after) in enumerate(rows):
        cores += not k or core != rows[k - 1][0]
        begins.append(len(symbols))
        symbols += [*(b + 2 for b in before), 257 + cores, *(b + 2 for b in after), 1]
    symbols.append(0)
    order, values = np.array(suffix_array(symbols)), np.array(symbols)
    window = np.zeros(len(symbols), bool)
    for (_, _, _, before, after), begin in zip(rows, begins):
        window[begin:begin + len(before) + len(after) - cut.starts + 2] = True
    a, b = order[:-1], order[1:]
    both = window[a] & window[b]
    a, b = a[both], b[both]
    same = np.ones(len(a), bool)
    for k in range(cut.starts):
        same &= values[a + k] == values[b + k]
    again = np.zeros(len(symbols) + 1, np.int8)
    again[a[same]] = again[b[same]] = 1
    for (_, content, n, before, after), begin in zip(rows, begins):
        if n == 1:
            own = again[begin:begin + len(before) + len(after) - cut.starts + 2]
            edges = np.flatnonzero(np.diff(own, prepend=0, append=0)).tolist()
            yield from ((content, start, end - 1) for start, end in zip(edges[::2], edges[1::2]))


def _common_windows(rows: DataFrame, cut: Cut) -> DataFrame:
    """What :func:`_repeated_starts` finds, for cores with any number of rows.

    Equal windows have their core at the same place and the same bytes around it.
    """
    each = F.expr(f"""transform(sequence(0, length(before) + length(after) - {cut.starts - 1}), k -> struct(
        cast(k as long) as at, substring(before, k + 1) as left,
        substring(after, 1, {cut.starts - 1} - length(before) + k) as right))""")
    windows = rows.select("core", "content", "n", F.explode(each).alias("w")).select("core", "content", "n", "w.*")
    shared = (windows.groupBy("core", "left", "right").agg(F.min("content").alias("low"), F.max("content").alias("high"))
              .where("low != high").select("core", "left", "right"))
    return (windows.where("n = 1").join(dealt(shared), ["core", "left", "right"])
            .select(F.col("content").alias("hash"), F.col("at").alias("from"), F.col("at").alias("to")))


def repeated_elsewhere(docs: DataFrame, cut: Cut) -> DataFrame:
    """``(id, whole, parts)``: what another document has too, by content hash: whole
    stretches, and window starts ``from`` .. ``to`` within ranges."""
    def emit_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                strings = Strings(lot, cut)
                found, owner = strings.found, strings.owner(strings.found.first)
                # Once per document: what repeats within it is left for later.
                where = np.unique(in_document(found.content, owner), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(found.anchor[where])), pa.array(as_long(found.content[where])),
                     pa.array(ids[lot.rows][owner[where]])], names=["anchor", "content", "id"])

    def emit_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                strings = Strings(lot, cut)
                anchors, row = flat(batch.column(2)[lot.rows])
                chosen = np.isin(in_document(strings.found.anchor, strings.owner(strings.found.first)),
                                 in_document(anchors.to_numpy(), row))
                ranges = _ranges(strings.sums, strings.found, chosen, cut)
                owner = strings.owner(ranges.first)
                where = np.unique(in_document(ranges.content, owner), return_index=True)[1]
                first, core, last = (x[where] for x in (ranges.first, ranges.core, ranges.last))
                text, after = lot.text.tobytes(), core + cut.window - cut.starts + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(ranges.key[where])), pa.array(as_long(ranges.content[where])),
                     pa.array(ids[lot.rows][owner[where]]),
                     pa.array([text[a:b] for a, b in zip(first.tolist(), core.tolist())], pa.binary()),
                     pa.array([text[a:b] for a, b in zip(after.tolist(), (last + cut.window).tolist())], pa.binary())],
                    names=["core", "content", "id", "before", "after"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def settled(held: list[tuple]) -> pa.RecordBatch:
            size = Counter(row[0] for row in held)
            several = [row for row in held if size[row[0]] > 1]
            whole = [(content, 0, NO_END) for _, content, n, _, _ in held if n > 1]
            found = list(zip(*whole, *_repeated_starts(several, cut))) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["hash", "from", "to"])

        held, symbols = [], 0
        for row in rows():
            if symbols > SYMBOLS_AT_ONCE and row[0] != held[-1][0]:
                yield settled(held)
                held, symbols = [], 0
            held.append(row)
            symbols += len(row[3]) + len(row[4]) + 2
        if held:
            yield settled(held)

    def compared(rows: DataFrame, key: str) -> DataFrame:
        """Rows whose key occurs again, and whether these rows differ in content."""
        shared = (rows.groupBy(key).agg(F.min("content").alias("low"), F.max("content").alias("high"), F.count("*").alias("n"))
                  .where("n > 1").select(key, (F.col("low") != F.col("high")).alias("differ")))
        return rows.select(key, "content", "id").join(dealt(shared), key)

    # One list for both kinds, so that the join below it is made once for both uses.
    # It holds hashes only, and is stored because two jobs read it.
    met = stored(compared(docs.mapInArrow(emit_stretches, "anchor long, content long, id long"), "anchor").groupBy("id")
                 .agg(F.collect_list(F.struct("differ", F.when(F.col("differ"), F.col("anchor")).otherwise(F.col("content")).alias("hash"))).alias("met")))

    def of_kind(differ: bool) -> Column:
        return F.transform(F.filter("met", lambda m: m["differ"] == differ), lambda m: m["hash"])

    ranges = docs.join(met, "id").select("id", "text", of_kind(True).alias("anchors")).mapInArrow(
        emit_ranges, "core long, content long, id long, before binary, after binary")
    distinct = stored(ranges.groupBy("core", "content")
                      .agg(F.count("*").alias("n"), F.first("before").alias("before"), F.first("after").alias("after")))
    crowded = dealt(distinct.groupBy("core").agg(F.sum(F.length("before") + F.length("after") + 2).alias("symbols"))
                    .where(F.col("symbols") > SYMBOLS_AT_ONCE).select("core"))
    common = distinct.join(crowded, "core", "left_semi")
    repeats = (distinct.join(crowded, "core", "left_anti").repartition("core").sortWithinPartitions("core")
               .mapInArrow(settle, "hash long, from long, to long")
               .union(_common_windows(common, cut))
               .union(common.where("n > 1").select("content", F.lit(0).cast("long"), F.lit(NO_END))))
    parts = (ranges.select("id", F.col("content").alias("hash")).join(dealt(repeats), "hash")
             .groupBy("id").agg(F.collect_set(F.struct("hash", "from", "to")).alias("parts")))
    return met.join(parts, "id", "left").select("id", of_kind(False).alias("whole"), "parts")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW_BYTES) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: each text without its repeated strings.

    A byte goes if it lies in a string of ``window`` bytes that starts anywhere else too,
    in the same or another document.  Strings are judged on the input, so no occurrence
    stays.  ``kept`` is binary, as a cut may fall within a character.

    Null and short texts lose nothing.  Repeated rows are documents of their own and lose
    all their strings.  Rows without an id take part and keep a null id.  An empty table
    gives an empty result; other columns are ignored.
    """
    cut = Cut(window)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_END)).alias("id"),
                       F.col(text_col).cast("string").alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in text_lots(batch.column(1)):
                strings = Strings(lot, cut)
                again = np.zeros(max(0, len(lot.text) - window + 1), bool)
                starts = strings.repeating()
                again[starts[repeated(in_document(strings.sums.between(starts, starts + window), strings.owner(starts)))]] = True
                hashes, row = flat(batch.column(2)[lot.rows])
                if len(hashes):
                    _mark(again, strings, strings.found, in_document(hashes.to_numpy(), row))
                parts, row = flat(batch.column(3)[lot.rows])
                if len(parts):
                    hashes, low, high = (parts.field(k).to_numpy() for k in range(3))
                    _mark(again, strings, _ranges(strings.sums, strings.found, slice(None), cut),
                          in_document(hashes, row), low, high)
                yield _kept(batch.column(0)[lot.rows], lot, covered(again, window, len(lot.text)))

    return (rows.join(repeated_elsewhere(rows, cut), "id", "left").select("id", "text", "whole", "parts")
            .mapInArrow(apply, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("id", F.nullif("id", F.lit(NO_END))))


def _mark(again: np.ndarray, strings: Strings, found: Stretches | Ranges, known: np.ndarray,
          low: np.ndarray | None = None, high: np.ndarray | None = None) -> None:
    """Mark window starts ``low`` .. ``high`` of what is ``known``, or all of them."""
    order = np.argsort(known)
    own = in_document(found.content, strings.owner(found.first))
    begin, end = np.searchsorted(known[order], own), np.searchsorted(known[order], own, side="right")
    hit = np.repeat(np.arange(len(own)), end - begin)
    first, last = found.first[hit], found.last[hit]
    if low is not None and len(hit):
        which = order[np.repeat(begin, end - begin) + np.arange(len(hit)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)]
        first, last = first + low[which], np.minimum(last, first + high[which])
    edge = np.zeros(len(again) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last + 1, -1)
    again |= np.cumsum(edge[:-1]) > 0


def _kept(ids: pa.Array, lot: Lot, gone: np.ndarray) -> pa.RecordBatch:
    """Each document's remaining bytes, and how many runs of bytes have gone."""
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    starts = np.concatenate([[0], lot.ends[:-1]])
    inner = starts[starts < len(gone)]
    opens[inner] = gone[inner]
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(flags)])[lot.ends], prepend=0) for flags in (gone, opens))
    left, at = lot.text[~gone].tobytes(), np.concatenate([[0], np.cumsum(np.diff(lot.ends, prepend=0) - removed)]).tolist()
    return pa.RecordBatch.from_arrays(
        [ids, *map(pa.array, (np.diff(lot.ends, prepend=0), removed, spans)),
         pa.array([left[a:b] for a, b in zip(at, at[1:])], pa.binary())],
        names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
