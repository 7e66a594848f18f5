"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint summarises the word shingles of a text; texts that differ little have
fingerprints that differ in few bits.  Fingerprints within three bits of each other are
found by an equality join: each one is stored under the codeword indices near a part of
it, and three differing bits cannot spoil all of these keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.common import dealt, free_name, id_or_last, stored, text_bytes
from tripcast.llm.components import connected_components
from tripcast.llm.golay import codeword_keys

SHINGLE_WORDS = 3
MAX_BITS = 3  # what the keys below guarantee
HASH_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit b is set if it is set in over half of the shingle hashes; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), ">u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint, digest)`` of every row; a null text has no words.  The digest is
    a hash of the text as it is, to find the row again."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.tobytes(), shingle_words) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), batch.column(2)],
                                             names=["id", "fingerprint", "digest"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("digest"))
    return rows.mapInArrow(of_batches, "id long, fingerprint long, digest long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the fingerprint by 0, 16, 32 and 48 bits; each time the first 16 bits, exact,
    and a codeword near the next 23 form a key.

    Of four 16-bit parts at least one is free of three differing bits.  Its key fails only
    if all three fall into the 23 bits after it, and then another turn's key holds.
    """
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for turn in range(4):
            shift = np.uint64(16 * turn)
            turned = prints << shift | prints >> (np.uint64(64) - shift) if turn else prints
            rows, index = codeword_keys(turned >> np.uint64(25) & np.uint64(0x7FFFFF))
            exact = (turned >> np.uint64(48)).astype(np.int64)[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(turn << 28 | exact << 12 | index), pa.array(prints.view(np.int64)[rows])],
                names=["key", "fingerprint"])


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    The distance is part of the join condition, so that only true links leave the join; a
    crowded key is split over several tasks by adaptive execution.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    keyed = distinct.select("fingerprint").mapInArrow(_keys, "key long, fingerprint long")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = ((F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
            & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    return a.join(b, near).select(F.col("a.fingerprint").alias("a"),
                                  F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, digest, component, root)``: one row per input row.

    The root is the smallest fingerprint of a group and names it.  The component is the
    smallest id reachable over links between fingerprints.  Equal texts share a fingerprint
    and join the work once, however many there are.  Texts without words (null, empty,
    blank) all have fingerprint 0 and are linked like any other.  Rows without an id take part; their component is null only if no row they
    reach has an id.  Repeated rows are returned as often as they occur.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_or_last("id")).alias("first")))
    roots = connected_components(close_fingerprints(distinct, max_bits), "a", "b")
    member = stored(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = member.groupBy("root").agg(F.nullif(F.min("first"), F.lit(2**63 - 1)).alias("component"))
    named = stored(member.join(dealt(least), "root").select("fingerprint", "component", "root"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "digest", "component", "root")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    Texts without words are one group.  Rows without an id come after all others, and of
    rows that share an id in a group one stays, whichever text it has.  All columns are
    kept as they are.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    key, digest = free_name(docs.columns, "key"), free_name(docs.columns, "digest")
    first = (groups.groupBy("root").agg(F.min(F.struct(id_or_last("id").alias(key), F.col("digest").alias(digest))).alias("first"))
             .select("first.*"))
    rows = docs.withColumns({key: id_or_last(id_col), digest: F.xxhash64(text_col)})
    return rows.join(first, [key, digest], "left_semi").dropDuplicates([key, digest]).drop(key, digest)
