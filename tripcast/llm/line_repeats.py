"""Removing lines that repeat an earlier line, exactly or but for one word.

Lines within one word edit of each other become equal when a word is deleted from either
or both.  Each line that may have such a neighbour puts out all these shortened variants
as hashed keys, with the place of the deletion; equal variants meet in a join.  Only lines
that share half of their words with another line can have a neighbour, so a join over
halves goes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tripcast.llm.anchors import as_long, flat, in_document, mixed, repeated
from tripcast.llm.common import Lot, dealt, free_name, id_or_last, stored, text_bytes, text_lots
from tripcast.llm.word_repeats import Words

EDIT_WORDS = 5  # from this length on, one word may differ; shorter lines are often names or titles of their own
NEWLINE = 10


class Lines:
    """The lines of a lot of texts, and the hashes of those that are not blank."""

    def __init__(self, lot: Lot):
        words = Words(lot.text, lot.ends)
        self.lot, self.sums = lot, words.sums()
        breaks = np.flatnonzero(lot.text == NEWLINE)
        order = np.argsort(np.concatenate([2 * lot.ends, 2 * breaks + 1]), kind="stable")
        self.end = np.concatenate([lot.ends, breaks])[order]
        is_break = order >= len(lot.ends)
        self.start = np.concatenate([[0], (self.end + is_break)[:-1]])
        self.document = np.concatenate([[0], np.cumsum(~is_break)[:-1]])
        last = np.searchsorted(words.start, self.end)
        first = np.concatenate([[0], last[:-1]])
        self.at = np.flatnonzero(last > first)
        self.first, self.last = first[self.at], last[self.at]
        self.hash = self.sums.between(self.first, self.last)
        self.owner = self.document[self.at]

    def halves(self, edit_words: int) -> tuple[np.ndarray, np.ndarray]:
        """``(which line, key)``: the first and last half of each line, for its own length
        and for one word less.  Lines one word edit apart share one of these keys if one of
        them has ``edit_words`` words."""
        which, keys = [], []
        for less in (0, 1):
            long = np.flatnonzero(self.last - self.first - less >= edit_words - 1)
            first, last = self.first[long], self.last[long]
            size = last - first - less
            for side, start in enumerate((first, last - size // 2)):
                which.append(long)
                keys.append(mixed(self.sums.between(start, start + size // 2) + (2 * size + side).astype(np.uint64)))
        return np.concatenate(which), np.concatenate(keys)

    def known(self, lists: pa.ListArray) -> np.ndarray:
        """Which lines are named in their document's list of hashes."""
        hashes, row = flat(lists)
        return np.isin(in_document(self.hash, self.owner), in_document(hashes.to_numpy(), row))

    def texts_without(self, gone: np.ndarray) -> list[bytes]:
        text, out, begin = self.lot.text.tobytes(), [], 0
        drop = np.zeros(len(self.end), bool)
        drop[self.at[gone]] = True
        last = np.searchsorted(self.document, np.arange(len(self.lot.ends)), side="right")
        touched = np.bincount(self.document[drop], minlength=len(last))
        for k, (end, less) in enumerate(zip(last.tolist(), touched.tolist())):
            if less:
                stay = begin + np.flatnonzero(~drop[begin:end])
                out.append(b"\n".join([text[a:b] for a, b in zip(self.start[stay].tolist(), self.end[stay].tolist())]))
            else:
                out.append(text[self.start[begin]:self.end[end - 1]])
            begin = end
        return out


def shortened(line: np.ndarray) -> np.ndarray:
    """Hashes of a line itself and of the line without each of its words."""
    sums = Words(line).sums()
    total, n = sums.total, len(sums.total) - 1
    whole = np.concatenate([total[-1:], total[:-1] + (total[-1] - total[1:]) * sums.down[1]])
    return as_long(mixed(whole + np.array([n] + [n - 1] * n, np.uint64)))


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether one inserted, deleted or replaced word turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def repeated_lines(docs: DataFrame, edit_words: int) -> DataFrame:
    """``(id, known)``: hashes of the lines of a document that an earlier one has, or that
    are one word apart from a line that stands earlier."""
    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each line under its own hash and under its halves."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                lines = Lines(lot)
                which, halves = lines.halves(edit_words)
                which = np.concatenate([np.arange(len(lines.hash)), which])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(np.concatenate([lines.hash, halves]))), pa.array(as_long(lines.hash[which])),
                     pa.array(ids[lot.rows][lines.owner[which]])], names=["key", "line", "id"])

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first occurrence of each line that may have a near neighbour."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lot in text_lots(batch.column(1)):
                lines = Lines(lot)
                wanted = np.flatnonzero(lines.known(batch.column(2)[lot.rows]) & ~lines.known(batch.column(3)[lot.rows]))
                first = np.unique(in_document(lines.hash, lines.owner)[wanted], return_index=True)[1]
                wanted = wanted[first]
                text, at = lot.text.tobytes(), lines.at[wanted]
                words = [b" ".join(text[a:b].split()) for a, b in zip(lines.start[at].tolist(), lines.end[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(lines.hash[wanted])), pa.array(ids[lot.rows][lines.owner[wanted]]),
                     pa.array(at - np.searchsorted(lines.document, lines.owner[wanted])),
                     pa.array(words, pa.binary()).cast(pa.string())], names=["line", "id", "at", "words"])

    keys = docs.mapInArrow(emit_keys, "key long, line long, id long")
    shared = (keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"),
                                      F.min("id").alias("earliest"), F.max("id").alias("latest"))
              .where("low != high or latest > earliest").select("key", "earliest", (F.col("low") != F.col("high")).alias("near")))
    met = (keys.join(dealt(shared), "key").where("near or key = line and id > earliest").groupBy("id")
           .agg(F.collect_set(F.when(F.col("near"), F.col("line"))).alias("near"),
                F.collect_set(F.when(~F.col("near"), F.col("line"))).alias("later")))
    met = stored(met)
    candidates = stored(docs.join(met.where("size(near) > 0"), "id").select("id", "text", "near", "later")
                        .mapInArrow(emit_candidates, "line long, id long, at long, words string"))
    near = near_earlier_lines(candidates, edit_words).groupBy("id").agg(F.collect_set("line").alias("edited"))
    return (met.select("id", "later").join(near, "id", "full")
            .select("id", F.concat(F.coalesce("later", F.array().cast("array<long>")),
                                   F.coalesce("edited", F.array().cast("array<long>"))).alias("known")))


def near_earlier_lines(lines: DataFrame, edit_words: int) -> DataFrame:
    """``(id, line)`` for lines of ``edit_words`` words or more that are one word apart from
    a line with an earlier place.

    Lines that give the same variant by deleting a word at the same gap, or none, are one
    edit apart.  So the earliest line of each gap is all that the others have to be compared
    with: no group is ever turned into pairs.
    """
    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                variants = [shortened(t) for t in text_bytes(part.column(1))]
                sizes = list(map(len, variants))
                none = [np.empty(0, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(none + variants)), pa.array(np.concatenate(none + [np.arange(n) for n in sizes])),
                     pa.array(np.repeat(part.column(0).to_numpy(), sizes))], names=["variant", "gap", "line"])

    @F.arrow_udf(BooleanType())
    def verified(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([one_word_apart(x.split(" "), y.split(" ")) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())

    variants = lines.select("line", "words").mapInArrow(emit_variants, "variant long, gap long, line long")
    shared = (variants.groupBy("variant").agg(F.min("line").alias("low"), F.max("line").alias("high"))
              .where("low != high").select("variant"))
    places = lines.groupBy("line").agg(F.min(F.struct("id", "at")).alias("place"), F.first("words").alias("words"))
    keys = stored(variants.join(dealt(shared), "variant").join(places.select("line", "place"), "line"))
    by_gap = keys.groupBy("variant", "gap").agg(F.min(F.struct("place", "line")).alias("source"))
    cut = by_gap.where("gap > 0")  # gap 0: no word deleted
    replaced = keys.where("gap > 0").join(dealt(cut), ["variant", "gap"])
    inserted = keys.where("gap > 0").join(dealt(by_gap.where("gap = 0").drop("gap")), "variant")
    deleted = keys.where("gap = 0").join(dealt(cut.groupBy("variant").agg(F.min("source").alias("source"))), "variant")
    pairs = [part.where("source.place < place").select("line", "place.id", F.col("source.line").alias("source"))
             for part in (replaced, inserted, deleted)]
    texts = places.select("line", "words")
    return (pairs[0].union(pairs[1]).union(pairs[2]).distinct()
            .join(texts.where(F.size(F.split("words", " ")) >= edit_words), "line")
            .join(dealt(texts.select(F.col("line").alias("source"), F.col("words").alias("earlier"))), "source")
            .where(verified("words", "earlier")).select("id", "line").distinct())


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          edit_words: int = EDIT_WORDS) -> DataFrame:
    """All rows of ``docs`` with repeated lines taken out of the text, and two new columns
    ``n_lines`` and ``n_removed``.

    A line goes if a line with the same words stands earlier, by document id and then by
    place; lines of ``edit_words`` words or more also go if one word edit leads to an
    earlier line.  Lines are judged on the input.  White space within a line does not
    count.  Blank lines stay.  Words are what stands between white space, so a line of
    Chinese or Japanese goes only if all of it stands earlier.

    A null text stays null and has no lines.  Rows without an id come after all others;
    rows that share an id keep the lines that they have in common.  An empty table gives an
    empty result.  All columns stay; a new column whose name is taken gets an underscore added.
    """
    rows = docs.select(id_or_last(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"))
    slim = rows.select("id", "text")
    known = repeated_lines(slim, edit_words)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in text_lots(batch.column(1)):
                lines = Lines(lot)
                gone, own = lines.known(batch.column(2)[lot.rows]), in_document(lines.hash, lines.owner)
                again = repeated(own)
                gone[np.setdiff1d(again, again[np.unique(own[again], return_index=True)[1]])] = True
                kept = pa.array(lines.texts_without(gone), pa.binary()).cast(pa.string())
                null = batch.column(1)[lot.rows].is_null().to_numpy(zero_copy_only=False)
                total = np.bincount(lines.document, minlength=len(lot.ends)) * ~null
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lot.rows], pa.array(kept.to_numpy(zero_copy_only=False), pa.string(), mask=null), pa.array(total),
                     pa.array(np.bincount(lines.owner[gone], minlength=len(lot.ends)))], names=["row", "text", "n_lines", "n_removed"])

    schema = rows.select("row", "text").withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    done = rows.join(known, "id", "left").select("row", "text", "known").mapInArrow(apply, schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    return done.select(*columns, *[F.col(c).alias(free_name(docs.columns, c)) for c in ("n_lines", "n_removed")])
