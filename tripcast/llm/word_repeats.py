"""Removing word passages that an earlier document, or the same one, already holds.

The passages are edges of a de Bruijn graph: every run of ``window`` words is an edge
between its first and its last ``window - 1`` words.  Consecutive edges that share an
anchor are kept as one compacted path.  Joining the paths over all documents shows which
of them do not branch: there the whole path repeats and moves as one row.  Only paths
that meet others at a branch are taken apart into their edges again.

All this compares hashes.  Every repeat therefore names the document it is taken from, and
is removed only if that document holds the same text there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.anchors import Sums, as_long, covered, flat, in_document, mixed, repeated, stretches, whole_windows
from tripcast.llm.common import NO_ID, Lot, dealt, id_or_last, stored, text_lots

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
LONG_WORD = 256  # bytes

_blank = np.zeros(256, bool)
_blank[[9, 10, 11, 12, 13, 32]] = True
_byte_values = mixed(np.arange(1, 257, dtype=np.uint64))


class Words:
    """The words of a text, or of several that end at ``ends``, with their hashes.

    White space is that of ASCII.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray | None = None):
        inside = np.zeros(len(text) + 1, bool)
        np.logical_not(_blank[text], out=inside[:-1])
        edge = np.diff(inside, prepend=False)
        if ends is None:
            cuts = np.flatnonzero(edge)
            self.start, self.end = cuts[::2], cuts[1::2]
        else:  # a word may end where a text ends and the next begins
            joint = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(text))]
            joint = np.unique(joint[inside[joint] & inside[joint - 1]])
            cuts = np.flatnonzero(edge)
            self.start, self.end = cuts[::2], cuts[1::2]
            if len(joint):
                self.start, self.end = (np.sort(np.concatenate([x, joint])) for x in (self.start, self.end))
        self.text = text

    def __len__(self) -> int:
        return len(self.start)

    def sums(self) -> Sums:
        hashes = Sums(_byte_values[self.text]).between(self.start, self.end)
        # Running sums confuse some long patterns of two letters, so long words are hashed as a whole.
        for k in np.flatnonzero(self.end - self.start >= LONG_WORD).tolist():
            hashes[k] = xxhash.xxh3_64_intdigest(self.text[self.start[k]:self.end[k]].tobytes())
        return Sums(hashes)

    def digests(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the text from word ``first`` up to word ``last``, with single spaces."""
        blank = _blank[self.text]
        keep = ~blank
        keep[self.start[self.start > 0] - 1] = True
        plain = np.where(blank, np.uint8(32), self.text)[keep].tobytes()
        place = np.cumsum(keep)
        begin, end = place[self.start[first]] - 1, place[self.end[last - 1] - 1]
        return np.fromiter((xxhash.xxh3_64_intdigest(plain[a:b]) for a, b in zip(begin.tolist(), end.tolist())),
                           np.uint64, len(first))


class Paths:
    """The compacted paths of a lot of documents."""

    def __init__(self, lot: Lot, window: int, gram: int):
        self.words = Words(lot.text, lot.ends)
        self.ends = np.searchsorted(self.words.start, lot.ends)  # in words
        self.sums = self.words.sums()
        self.found = stretches(self.sums, window, gram, self.ends)
        self.window = window

    def owner(self, at: np.ndarray) -> np.ndarray:
        """Which document of the lot holds the word at ``at``."""
        return np.searchsorted(self.ends, at, side="right")

    def edges(self, chosen: np.ndarray) -> np.ndarray:
        """Window starts of the chosen paths."""
        mark = np.zeros(len(self.words) + 1, np.int32)
        mark[self.found.first[chosen]] += 1
        mark[self.found.last[chosen] + 1] -= 1
        return np.flatnonzero(np.cumsum(mark))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every single edge."""
        starts = np.flatnonzero(whole_windows(self.ends, self.window))
        return starts, self.sums.between(starts, starts + self.window)

    def digests_of(self, hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(which, digest)``: the text behind those of ``hashes`` that are a path or an edge
        of their document."""
        starts, edges = self.windows()
        first = np.concatenate([self.found.first, starts])
        last = np.concatenate([self.found.last, starts]) + self.window
        own = in_document(np.concatenate([self.found.content, edges]), self.owner(first))
        own, at = np.unique(own, return_index=True)
        wanted = in_document(hashes, document)
        place = np.searchsorted(own, wanted)
        which = np.flatnonzero(np.append(own, 0)[place] == wanted) if len(own) else np.empty(0, np.int64)
        at = at[place[which]]
        return which, self.words.digests(first[at], last[at])


def fields(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Each field of all elements of a column of lists of structs of numbers, and the row of each."""
    structs, row = flat(lists)
    return *(x.to_numpy() for x in structs.flatten()), row


def repeated_passages(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """``(id, hits)``: the whole paths and single edges that an earlier document has too, as
    their ``hash`` and the earliest such document, their ``source``."""
    def emit_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                paths = Paths(lot, window, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(paths.found.anchor)), pa.array(as_long(paths.found.content)),
                     pa.array(ids[lot.rows][paths.owner(paths.found.first)])], names=["anchor", "path", "id"])

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                paths = Paths(lot, window, gram)
                anchors, row = flat(batch.column(2)[lot.rows])
                branching = np.isin(in_document(paths.found.anchor, paths.owner(paths.found.first)),
                                    in_document(anchors.to_numpy(), row))
                starts = paths.edges(branching)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(paths.sums.between(starts, starts + window))),
                     pa.array(ids[lot.rows][paths.owner(starts)])], names=["edge", "id"])

    paths = docs.mapInArrow(emit_paths, "anchor long, path long, id long")
    shared = (paths.groupBy("anchor")
              .agg(F.min("path").alias("low"), F.max("path").alias("high"),
                   F.min("id").alias("earliest"), F.max("id").alias("latest"))
              .where("latest > earliest").drop("latest"))
    branches = F.col("low") != F.col("high")
    met = stored(paths.join(dealt(shared), "anchor").where(branches | (F.col("id") > F.col("earliest"))).groupBy("id")
                 .agg(F.collect_set(F.when(branches, F.col("anchor"))).alias("anchors"),
                      F.collect_set(F.when(~branches, _hit("path"))).alias("hits")))
    edges = (docs.join(met.where("size(anchors) > 0"), "id").select("id", "text", "anchors")
             .mapInArrow(emit_edges, "edge long, id long"))
    source = (edges.groupBy("edge").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
              .where("latest > earliest").select("edge", "earliest"))
    single = edges.join(dealt(source), "edge").where("id > earliest").groupBy("id").agg(F.collect_set(_hit("edge")).alias("edges"))
    hits = F.when(F.col("edges").isNull(), F.col("hits")).otherwise(F.concat("hits", "edges"))
    return stored(met.join(single, "id", "left").select("id", hits.alias("hits")).where("size(hits) > 0"))


def _hit(column: str) -> Column:
    return F.struct(F.col(column).alias("hash"), F.col("earliest").alias("source"))


def mistaken_passages(docs: DataFrame, known: DataFrame, window: int, gram: int) -> DataFrame:
    """``(id, mistaken)``: digests of the passages of a document whose hash is in ``known``
    though their source has another text, and no other document has theirs earlier.

    Copies ask their source once for each different text, so a source that many documents
    copy is asked no more than it has passages.
    """
    claim = "source long, hash long, digest long"
    key = ["source", "hash", "digest"]

    def emit_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                hashes, source, row = fields(batch.column(2)[lot.rows])
                which, digest = Paths(lot, window, gram).digests_of(hashes, row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(source[which]), pa.array(hashes[which]), pa.array(as_long(digest)), pa.array(ids[lot.rows][row[which]])],
                    names=[*key, "id"])

    def emit_confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                hashes, claimed, row = fields(batch.column(2)[lot.rows])
                which, digest = Paths(lot, window, gram).digests_of(hashes, row)
                which = which[as_long(digest) == claimed[which]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[lot.rows][row[which]]), pa.array(hashes[which]), pa.array(claimed[which])], names=key)

    claims = stored(docs.join(known, "id").select("id", "text", "hits").mapInArrow(emit_claims, f"{claim}, id long")
                    .groupBy(*key).agg(F.min("id").alias("first")))
    asked = claims.groupBy(F.col("source").alias("id")).agg(F.collect_list(F.struct("hash", "digest")).alias("claims"))
    confirmed = docs.join(asked, "id").select("id", "text", "claims").mapInArrow(emit_confirmed, claim)
    mistaken = stored(claims.join(confirmed, key, "left_anti").select("hash", "digest", "first"))
    return (known.select("id", F.explode("hits.hash").alias("hash")).join(mistaken, "hash").where("id <= first")
            .groupBy("id").agg(F.collect_set("digest").alias("mistaken")))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """``(id, n_words, n_removed, kept)``: each document's text without repeated passages.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a
    document with a smaller id, or further ahead in the same document.  Runs are judged on
    the input, so a passage leaves only its first occurrence.

    Null, empty and short texts lose nothing.  Rows without an id count as later than all
    others.  Rows that share an id are not earlier than each other, so repeated rows have
    the same result.  An empty table gives an empty result; other columns are ignored.
    """
    if not 0 < gram <= window:
        raise ValueError("an anchor must fit into a window")
    rows = docs.select(id_or_last(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in text_lots(batch.column(1)):
                paths = Paths(lot, window, gram)
                later = np.zeros(len(paths.words), bool)
                starts, edges = paths.windows()
                owner = paths.owner(starts)
                edges = in_document(edges, owner)
                again = repeated(edges)
                if len(again):
                    same = in_document(paths.words.digests(starts[again], starts[again] + window), owner[again])
                    later[starts[again]] = True
                    later[starts[again[np.unique(same, return_index=True)[1]]]] = False
                hashes, _, row = fields(batch.column(2)[lot.rows])
                mistaken, of = flat(batch.column(3)[lot.rows])
                if len(mistaken):
                    which, digest = paths.digests_of(hashes, row)
                    which = which[~np.isin(in_document(digest, row[which]), in_document(mistaken.to_numpy(), of))]
                    hashes, row = hashes[which], row[which]
                if len(hashes):
                    known = in_document(hashes, row)
                    later[starts[np.isin(edges, known)]] = True
                    own = in_document(paths.found.content, paths.owner(paths.found.first))
                    later[paths.edges(np.isin(own, known))] = True
                gone = covered(later[:max(0, len(later) - window + 1)], window, len(later))
                yield _kept(batch.column(0)[lot.rows], lot, paths, gone)

    known = repeated_passages(rows, window, gram)
    known = known.join(mistaken_passages(rows, known, window, gram), "id", "left")
    return (rows.join(known, "id", "left").select("id", "text", "hits", "mistaken")
            .mapInArrow(apply, "id long, n_words long, n_removed long, kept string")
            .withColumn("id", F.nullif("id", F.lit(NO_ID))))


def _kept(ids: pa.Array, lot: Lot, paths: Paths, gone: np.ndarray) -> pa.RecordBatch:
    """Each document's remaining words, with single spaces between them."""
    text, begin, first = lot.text.tobytes(), 0, 0
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = np.diff(total[paths.ends], prepend=0)
    kept = []
    for end, last, less in zip(lot.ends.tolist(), paths.ends.tolist(), removed.tolist()):
        if less:
            stay = first + np.flatnonzero(~gone[first:last])
            words = [text[a:b] for a, b in zip(paths.words.start[stay].tolist(), paths.words.end[stay].tolist())]
        else:
            words = text[begin:end].split()
        kept.append(b" ".join(words))
        begin, first = end, last
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(paths.ends, prepend=0)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
        names=["id", "n_words", "n_removed", "kept"])
