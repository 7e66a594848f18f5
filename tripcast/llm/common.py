"""Helpers shared by the corpus operators: stored intermediate tables and text buffers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.session import shared_dir

LOT_BYTES = 1 << 17  # enough to outweigh the cost of a call, and little enough for a CPU cache
NO_ID = 2**63 - 1  # documents without an id are ordered after all others

_stored_by_step: ContextVar[list[str] | None] = ContextVar("stored_by_step", default=None)


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps start from the stored rows, also after an executor is lost, and
    adaptive execution can split a hot key when it joins them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    if (paths := _stored_by_step.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(step: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``step`` returns and remove the tables that it stored on its way there."""
    paths: list[str] = []
    outer = _stored_by_step.set(paths)
    try:
        found = step()
    finally:
        _stored_by_step.reset(outer)
    result, context = stored(found), found.sparkSession.sparkContext
    for path in map(context._jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def dealt(df: DataFrame) -> DataFrame:
    """Deal rows out evenly.  A join then shuffles them anew by its key, which lets
    adaptive execution split hot keys on the other side even if ``df`` was aggregated."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until none of ``columns`` has it; case does not count."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_or_last(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


class Lot(NamedTuple):
    """Neighbouring texts of a batch that are worked on together."""

    rows: slice
    text: np.ndarray  # their UTF-8 bytes, one after the other
    ends: np.ndarray  # where each text ends


def text_lots(column: pa.Array, size: int = LOT_BYTES) -> Iterator[Lot]:
    """Texts in lots of about ``size`` bytes; a longer text is a lot of its own.  Nulls are
    empty.  The bytes are views into the Arrow buffer."""
    binary = column.cast(pa.large_string()).cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    held = binary.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    at = 0
    while at < len(binary):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield Lot(slice(at, stop), data[ends[at]:ends[stop]], ends[at + 1:stop + 1] - ends[at])
        at = stop


def text_bytes(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text; nulls are empty."""
    return [lot.text[a:b] for lot in text_lots(column)
            for a, b in zip([0, *lot.ends[:-1].tolist()], lot.ends.tolist())]


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per element of ``parts``."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
