"""Parallel reads from the operational database over JDBC.

A table is split into ``num_partitions`` range queries on a numeric, date or
timestamp column, so executors read it in parallel instead of one connection
streaming the whole table.  Rows are then cast to the lake's fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources.tables import SCHEMAS

# Operational table name and the column its reads are split on, per lake table.
OPERATIONAL_TABLES = {
    "raw_exchange": ("rawExchange", "writeDate"),
    "raw_flight_quotes": ("RawFlightQuotes", "writeDate"),
    "raw_climate_summary": ("rawWeatherGlobalSummary", "measureDate"),
    "raw_seoul_weather": ("rawWeatherSeoulOnly", "writeDate"),
    "place_static": ("placeStatic", None),
}


def _reader(spark: SparkSession, url: str, options: dict[str, str] | None, fetch_size: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  options: dict[str, str] | None = None) -> tuple:
    """(min, max) of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = _reader(spark, url, options, 1).option("dbtable", q).load().first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int = 64,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``table``, split on ``partition_column`` into ``num_partitions`` range queries.

    Rows with a NULL split column go to the first range, so none is lost.
    """
    reader = _reader(spark, url, options, fetch_size).option("dbtable", table)
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, options)
        if lo is not None and hi is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lo)).option("upperBound", str(hi))
                      .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_operational(spark: SparkSession, url: str, name: str, options: dict[str, str] | None = None,
                     num_partitions: int = 64) -> DataFrame:
    """Lake table ``name`` read from its operational table, cast to the fixed schema."""
    table, split = OPERATIONAL_TABLES[name]
    df = read_jdbc(spark, url, table, options, split, num_partitions)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
