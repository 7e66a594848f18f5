"""Replacing a table never leaves it empty or partial, even when the write fails."""

import os

import pytest
from pyspark.sql import functions as F

from tripcast.sources import store


def test_failed_replacement_keeps_old_version(spark, scratch):
    table = os.path.join(scratch, "t")
    store.publish(spark.range(5), table)
    failing = spark.range(100).withColumn(
        "id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("write failed")).cast("long")))
    with pytest.raises(Exception, match="write failed"):
        store.publish(failing, table)
    assert sorted(r.id for r in spark.read.parquet(store.resolve(spark, table)).collect()) == [0, 1, 2, 3, 4]


def test_partition_publish_touches_only_its_partitions(spark, scratch):
    table = os.path.join(scratch, "p")
    df = spark.range(6).select("id", (F.col("id") % 3).cast("string").alias("part"))
    store.publish_partitions(df, table, "part")
    store.publish_partitions(spark.range(100, 102).select("id", F.lit("1").alias("part")), table, "part")
    got = sorted(r.id for r in spark.read.parquet(*store.partition_paths(spark, table)).collect())
    assert got == [0, 2, 3, 5, 100, 101]
    assert len(store.partition_paths(spark, table, ["1"])) == 1
