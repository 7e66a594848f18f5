"""Writing result tables: counted appends and replacements without an empty window.

A stored table is a folder.  It either holds parquet files directly, or it is
versioned: each replacement writes a complete new ``v-*`` folder and then
swaps a one-line ``_current`` pointer with an atomic rename, so readers see the
old version or the new one, never a partial or empty table.  Appends go into
the current version.  Every reader goes through :func:`resolve`.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

POINTER = "_current"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _hadoop_path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_hadoop_path(spark, path)))


def resolve(spark: SparkSession, table: str) -> str:
    """The folder holding the current data of ``table``."""
    version = _pointer_text(spark, table)
    return f"{table.rstrip('/')}/{version}" if version else table


def _pointer_text(spark: SparkSession, table: str) -> str | None:
    pointer = f"{table.rstrip('/')}/{POINTER}"
    if exists(spark, pointer):
        jvm = _jvm(spark)
        stream = _fs(spark, pointer).open(_hadoop_path(spark, pointer))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            version = reader.readLine().strip()
        finally:
            stream.close()
        return version
    return None


def _write_pointer(spark: SparkSession, table: str, version: str) -> None:
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tmp = _hadoop_path(spark, f"{table.rstrip('/')}/.{POINTER}-{uuid.uuid4().hex}")
    dst = _hadoop_path(spark, f"{table.rstrip('/')}/{POINTER}")
    fs = tmp.getFileSystem(conf)
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    ctx.rename(tmp, dst, opts)


def counted_write(df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return the number of rows written, counted during the write."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def append_rows(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Append to the current version of ``table``; returns the appended row count."""
    return counted_write(df, resolve(df.sparkSession, table), "append", partition_by)


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Replace ``table`` with ``df`` without a moment where it is empty or partial.

    ``df`` may be computed from ``table`` itself: the new version is a new
    folder, and only the pointer swap makes it current.  Returns the row count.
    """
    spark = df.sparkSession
    version = f"v-{datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows = counted_write(df, f"{table.rstrip('/')}/{version}", "overwrite", partition_by)
    _write_pointer(spark, table, version)
    return rows


# --- tables kept per partition ---------------------------------------------------------
#
# A partitioned table keeps one pointer per partition under ``<table>/_parts/<value>``.
# A write stores the partitions it touches as one new version folder and then swaps
# those partitions' pointers, so the work of an update follows what it touches, and
# every partition is always either its old or its new version.

PARTS = "_parts"


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs = _fs(spark, path)
    p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_hadoop_path(spark, path))


def partition_paths(spark: SparkSession, table: str, values: list[str] | None = None) -> list[str]:
    """Current data folders of the table's partitions (all, or only ``values``)."""
    root = table.rstrip("/")
    names = list_folders(spark, f"{root}/{PARTS}") if values is None else [str(v) for v in values]
    paths = []
    for name in names:
        target = _pointer_text(spark, f"{root}/{PARTS}/{name}")
        if target:
            paths.append(f"{root}/{target}")
    return paths


def publish_partitions(df: DataFrame, table: str, column: str) -> int:
    """Store ``df``'s partitions of ``column`` as a new version and point them at it.

    Partitions absent from ``df`` keep their current data.  Returns rows written.
    """
    spark = df.sparkSession
    root = table.rstrip("/")
    version = f"v-{datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows = counted_write(df, f"{root}/{version}", "overwrite", [column])
    for part in list_folders(spark, f"{root}/{version}"):
        if part.startswith(f"{column}="):
            value = part[len(column) + 1:]
            _write_pointer(spark, f"{root}/{PARTS}/{value}", f"{version}/{part}")
    return rows
