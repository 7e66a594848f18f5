"""Collocations: phrases of two to four words that stand together more often than apart.

Each word of a text opens one window: itself and up to three words that follow it in the
same piece, padded where the piece ends.  Only these longest windows are counted; a ROLLUP
sums them into the counts of all their shorter beginnings, so a text is never taken apart
once for each phrase length.

Most neighbouring words meet rarely, and no phrase that holds a rare pair or triple of words
can be frequent.  Words, pairs and triples are therefore counted first, by hash, and a window
is padded from where a rare one begins to be part of it.  The frequent ones are kept as bits
of a field of fixed size.  Two that share a hash or a bit count as frequent together, which
leaves a window longer than it need be and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.anchors import as_long, mixed
from tripcast.llm.common import stored
from tripcast.operators.ranking import top_n_spread

LONGEST = 4  # words in the longest phrase
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
UNKNOWN_LANGUAGE = "und"
PART_BYTES = 1 << 22  # text that a task works on at once
FIELD_BITS = 27  # the field of frequent grams has 2**27 bits, 16 MB
EVERY_GRAM = np.array([-1])  # a field in which all grams are marked

PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
IN_WORD, BLANK, ENDS_PIECE = 0, 1, 2
KIND = np.full(256, IN_WORD, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\v\f\r")] = ENDS_PIECE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of some texts, in order."""

    known: pa.Array  # each different word
    code: np.ndarray  # the place of each word in ``known``
    language: np.ndarray  # the place of its language in a list of languages
    followed: np.ndarray  # is it followed by another word of its piece?


def read_words(parts: list[bytes], languages: list[int]) -> Words:
    """Words of texts or parts of texts, each with its language."""
    text = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    kind = KIND[text]
    inside = kind == IN_WORD
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_string(), len(start),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[text[inside]])]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == ENDS_PIECE), start)
    followed = np.zeros(len(start), bool)
    followed[:-1] = piece[1:] == piece[:-1]
    part_start = np.cumsum([1, *(len(p) + 1 for p in parts[:-1])])
    part = np.searchsorted(part_start, start, side="right") - 1
    return Words(words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                 np.array(languages, np.int64)[part], followed)


def cut_at_pieces(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end where a piece ends; one without such places stays whole."""
    at = 0
    while len(text) - at > PART_BYTES and (found := PIECE_END.search(text, at + PART_BYTES)):
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """The words of the texts of a task, some megabytes at a time, with their languages' names."""
    names: dict[str, int] = {}
    parts, languages, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column(0), batch.column(1)):
            if text.is_valid:
                code = names.setdefault(language.as_py(), len(names))
                for part in cut_at_pieces(memoryview(text.as_buffer()).tobytes()):
                    parts.append(part)
                    languages.append(code)
                    size += len(part)
                    if size >= PART_BYTES:
                        yield list(names), read_words(parts, languages)
                        parts, languages, size = [], [], 0
    if parts:
        yield list(names), read_words(parts, languages)


def hashed(strings: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def grams(names: list[str], words: Words, field: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: where grams start that may be frequent, as both grams
    of one word less within them are, and their hashes, which depend on the language."""
    of_word, size = hashed(words.known.to_pylist()), len(words.code)
    at = np.arange(size)
    hashes = mixed(of_word[words.code] + hashed(names)[words.language])
    yield at, hashes
    for length in range(1, longest):
        frequent = np.zeros(size + 1, bool)
        frequent[at[marked(field, hashes)]] = True
        longer = (frequent[:-1] & frequent[1:] & words.followed)[at]
        at = at[longer]
        hashes = mixed(hashes[longer] + of_word[words.code[at + length]])
        yield at, hashes


def marked(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(64 * len(field) - 1)
    return field.view(np.uint64)[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def frequent_grams(texts: DataFrame, min_count: int, lengths: range, field: np.ndarray) -> np.ndarray:
    """A field of bits with those of all grams of ``lengths`` that occur ``min_count`` times or
    more; ``field`` has those of shorter ones.

    The driver gets at most 2**21 rows of 64 bits, however many grams there are.
    """
    shared = texts.sparkSession.sparkContext.broadcast(field)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in word_batches(batches):
            for length, (_, hashes) in enumerate(grams(names, words, shared.value, lengths[-1]), 1):
                if length in lengths:
                    gram, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(as_long(gram)), pa.array(n)], names=["gram", "n"])

    counts = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    bits = (counts.where(F.col("n") >= min_count)
            .groupBy(F.shiftright(F.col("gram").bitwiseAND(F.lit((1 << FIELD_BITS) - 1)), 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(gram & 63 as int))")).alias("bits")).toArrow())
    found = np.zeros(1 << (FIELD_BITS - 6), np.int64)
    found[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return found


def count_windows(names: list[str], words: Words, field: np.ndarray) -> pa.RecordBatch:
    """How often each window occurs; a window is padded from where it holds a rare gram."""
    size, pad = len(words.code), len(words.known)
    reach = np.zeros(size + 1, np.int8)  # words of each window
    for at, hashes in grams(names, words, field, LONGEST - 1):
        reach[at[marked(field, hashes)]] += 1
    whole = reach == LONGEST - 1
    reach[:-1][whole[:-1] & whole[1:]] += 1
    reach = reach[:-1]
    opening = words.language * (pad + 1) + np.where(reach > 0, words.code, pad)  # carries the language
    alone, n_alone = np.unique(opening[reach < 2], return_counts=True)

    long = np.flatnonzero(reach > 1)
    leads = [np.where(reach[long] > lead, words.code[np.minimum(long + lead, size - 1)], pad) for lead in range(1, LONGEST)]
    # Window keys grow by one word at a time; numbering them anew keeps them small.
    key = opening[long]
    for lead in leads:
        key = np.unique(key * (pad + 1) + lead, return_inverse=True)[1]
    _, first, n_long = np.unique(key, return_index=True, return_counts=True)

    opening = np.concatenate([alone, opening[long][first]])
    columns = [opening % (pad + 1), *(np.concatenate([np.full(len(alone), pad), lead[first]]) for lead in leads)]
    language = pa.array(names, pa.string()).take(pa.array(opening // (pad + 1)))
    taken = [words.known.take(pa.array(c, mask=c == pad)).cast(pa.string()) for c in columns]
    return pa.RecordBatch.from_arrays([language, *taken, pa.array(np.concatenate([n_alone, n_long]))],
                                      names=["lang", *WORDS, "n"])


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """All phrases of up to four words that occur ``min_count`` times or more in a language:
    ``lang``, ``words`` (an array) and ``f``.  The row without words has the language's word count."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    field = frequent_grams(texts, min_count, range(1, 3), EVERY_GRAM)
    field |= frequent_grams(texts, min_count, range(3, LONGEST), field)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in word_batches(batches):
            yield count_windows(names, words, shared.value)

    columns = ", ".join(WORDS)
    longest = (texts.mapInArrow(windows, f"lang string, {' string, '.join(WORDS)} string, n long")
               .groupBy("lang", *WORDS).agg(F.sum("n").alias("n")))
    summed = docs.sparkSession.sql(
        f"SELECT lang, {columns}, {LONGEST} - bit_count(grouping_id()) AS length, sum(n) AS f "
        f"FROM {{longest}} GROUP BY lang, ROLLUP ({columns})", longest=longest)
    words = F.array_compact(F.array(*WORDS))
    # Fewer words than the prefix is long: the prefix ends in padding.
    return summed.where((F.size(words) == F.col("length")) & ((F.col("f") >= min_count) | (F.col("length") == 0))) \
        .select("lang", words.alias("words"), "f")


def collocations(docs: DataFrame, min_count: int = 30, best: int = 2000, absorbed: int = 80,
                 scale: int = 2_000_000) -> DataFrame:
    """The ``best`` phrases of each language, with their counts, cut and score.

    A phrase that occurs ``a`` times and can be cut into parts that occur ``l`` and ``r``
    times scores ``scale * a / (l + r)``, rounded down, at its lowest-scoring cut (ties: the
    shortest first part).  A phrase is left out if a longer one holds it in at least
    ``absorbed`` percent of its occurrences.  ``n`` is the number of words of the language.

    Words are what lies between blanks and ``.,;:!?`` or line ends, with A-Z in lower case.
    A null text has no words; a null language is ``und``.  Other columns are not read.  An
    empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count))
    phrase = lambda words: F.array_join(words, " ")
    known = counts.select("lang", phrase("words").alias("part"), "f")
    found = counts.where(F.size("words") > 1).select("lang", phrase("words").alias("phrase"), "words",
                                                     F.col("f").alias("a"))
    cuts = (found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("first", phrase(F.slice("words", F.lit(1), F.col("cut"))))
            .withColumn("rest", phrase(F.slice("words", F.col("cut") + 1, F.size("words")))))
    scored = (cuts.join(known.withColumnsRenamed({"part": "first", "f": "l"}), ["lang", "first"])
              .join(known.withColumnsRenamed({"part": "rest", "f": "r"}), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast({scale} as decimal(38, 0)) * a div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
              .select("lang", "phrase", "a", "worst.*"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), length -> transform("
                   "sequence(1, size(words) - length + 1), at -> array_join(slice(words, at, length), ' '))))")
    longer = (found.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    share = lambda percent, count: F.lit(percent).cast("decimal(38, 0)") * F.col(count)
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (share(100, "within") < share(absorbed, "a"))))
    top = top_n_spread(kept, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], best, "phrase", "rank")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
