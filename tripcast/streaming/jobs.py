"""Streaming jobs over arriving files of the raw tables.

Sources are parquet files landing in a folder.  Results go to tables under a
work folder that also holds the checkpoints; pass the same work folder to
resume after a stop.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tripcast import DEFAULT_AS_OF
from tripcast.jobs import merge_climate, read_curated_climate
from tripcast.operators.guards import MissingInput, NotEnoughRows
from tripcast.operators.ranking import top_n_per_key
from tripcast.plans import climate, exchange, flights, quality
from tripcast.sources import store
from tripcast.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the parquet files of table ``name`` arriving in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(writer, name: str, trigger_interval: str | None = None):
    """Start ``writer`` and, unless ``trigger_interval`` is given, wait until all arrived input is done.

    With ``trigger_interval`` the query keeps running and is returned; the
    stream functions then return that handle instead of a result frame.
    """
    if trigger_interval:
        return writer.queryName(name).trigger(processingTime=trigger_interval).start()
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def _read(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    reader = spark.read
    if name:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(store.resolve(spark, path))


# --- raw exchange: typed rows and quarantine, exactly once -----------------------

VALID_EXCHANGE_COLUMNS = ["rawExchangeId", "unit", "currencyName", "rate", "rateDate", "writeDate", "result"]
VALID_EXCHANGE_SCHEMA = ("rawExchangeId string, unit string, currencyName string, rate double, "
                         "rateDate timestamp_ntz, writeDate timestamp_ntz, result int")


def stream_raw_exchange(spark: SparkSession, source: str, work: str, trigger_interval: str | None = None,
                        max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Type arriving exchange quotes into a table of valid rows and a quarantine table.

    Each micro-batch is read once and written to ``batch_id=<id>`` folders of
    both tables; a replayed batch overwrites its own folders, so a restart
    neither loses nor repeats a row.  Returns the valid table.
    """
    typed, quarantine = f"{work}/exchange_typed", f"{work}/exchange_quarantine"

    def update(batch: DataFrame, batch_id: int) -> None:
        conformed = quality.conform_raw_exchange(batch).persist()
        try:
            conformed.where(F.col("reason").isNull()).select(*VALID_EXCHANGE_COLUMNS) \
                .write.mode("overwrite").parquet(f"{typed}/batch_id={batch_id}")
            conformed.where(F.col("reason").isNotNull()) \
                .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            conformed.unpersist()

    query = run_until_caught_up(
        table_stream(spark, source, "raw_exchange", max_files).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/raw_exchange"), "raw_exchange", trigger_interval)
    if trigger_interval:
        return query
    if not store.exists(spark, typed):
        return spark.createDataFrame([], VALID_EXCHANGE_SCHEMA)
    return spark.read.schema(VALID_EXCHANGE_SCHEMA).parquet(f"{typed}/batch_id=*")


# --- flight quotes: per-call counts, and the fare summary of the newest call ---------


def stream_flight_calls(spark: SparkSession, source: str, work: str, trigger_interval: str | None = None,
                        max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Per-call quote counts kept current as quotes arrive.

    The stream's state holds the quote ids seen and each call's counts, so copies of a
    quote collapse even when they arrive far apart.  Every batch publishes all calls anew.
    """
    stats = f"{work}/flight_call_stats"

    def update(calls: DataFrame, batch_id: int) -> None:
        store.publish(calls, stats)

    query = run_until_caught_up(
        flights.flight_call_stats(table_stream(spark, source, "raw_flight_quotes", max_files)).writeStream
        .outputMode("complete").foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/flight_calls"), "flight_calls", trigger_interval)
    if trigger_interval:
        return query
    return _read(spark, stats)


def record_arrival(batch: DataFrame, batch_id: int, landing: str, arrivals: str) -> None:
    """Store a micro-batch in a folder of its own, and its calls' sizes in table ``arrivals``.

    A replayed batch replaces what it stored before.
    """
    spark, folder = batch.sparkSession, f"{landing}/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(folder)
    sizes = flights.call_sizes(_read(spark, folder, "raw_flight_quotes")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    if store.exists(spark, arrivals):
        sizes = _read(spark, arrivals).where(F.col("batch_id") != batch_id).unionByName(sizes)
    store.publish(sizes, arrivals)


def landed_calls(spark: SparkSession, landing: str, arrived: DataFrame, wanted: Column) -> DataFrame:
    """All landed quotes of the calls that have a ``wanted`` row in ``arrived``.

    Only the batches that brought quotes of these calls are read.  Their numbers are
    broadcast, one per batch; the calls are joined.
    """
    calls = arrived.where(wanted).select("apiCallId").distinct()
    batches = arrived.join(calls, "apiCallId", "left_semi").select("batch_id").distinct()
    schema = SCHEMAS["raw_flight_quotes"]
    landed = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(landing)
    return (landed.join(F.broadcast(batches), "batch_id", "left_semi").join(calls, "apiCallId", "left_semi")
            .select(*schema.fieldNames()))


def newest_arrived(arrived: DataFrame):
    """(apiCallId, rows) of the newest call from the sizes of each batch's calls."""
    sizes = arrived.groupBy("apiCallId").agg(F.sum("rows").alias("rows"), F.max("lastWrite").alias("lastWrite"))
    best = sizes.where(F.col("lastWrite").isNotNull()).agg(
        F.max(F.struct("lastWrite", "apiCallId", "rows")).alias("b")).first()["b"]
    return best


def stream_flight_fare_summary(spark: SparkSession, source: str, work: str, as_of: datetime = DEFAULT_AS_OF,
                               trigger_interval: str | None = None,
                               minimum: int = flights.MIN_BATCH_ROWS,
                               max_files: int | None = None) -> DataFrame | StreamingQuery:
    """The fare summary of the newest usable call, recomputed as calls arrive.

    A small table keeps the row count and newest write time of each batch's
    calls; the newest call comes from it.  When that call passes the size
    guard its summary, computed from its landed rows only, replaces the
    current summary.  Every usable call that a batch touches is summarised in
    a log of its own.  The returned frame is the current summary; it fails
    like the batch job when the newest call is too small.
    """
    landing, arrivals = f"{work}/fare_landing", f"{work}/fare_arrivals"
    current, log_table = f"{work}/fare_current", f"{work}/fare_by_call"

    def update(batch: DataFrame, batch_id: int) -> None:
        record_arrival(batch, batch_id, landing, arrivals)
        arrived = _read(spark, arrivals)
        # Stored by batch, so that a replay replaces it.
        touched = landed_calls(spark, landing, arrived, F.col("batch_id") == batch_id)
        store.publish(flights.fare_summary_per_call(touched, minimum), f"{log_table}/batch_id={batch_id}")
        newest = newest_arrived(arrived)
        if newest is None or newest["rows"] < minimum:
            log.warning("batch %d: newest call %s is too small", batch_id, newest)
            return
        newest_rows = landed_calls(spark, landing, arrived, F.col("apiCallId") == newest["apiCallId"])
        summary = flights.flight_fare_summary(newest_rows, as_of, minimum)
        store.publish(summary, current)

    query = run_until_caught_up(
        table_stream(spark, source, "raw_flight_quotes", max_files).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/fare_summary"), "fare_summary", trigger_interval)
    if trigger_interval:
        return query
    newest = newest_arrived(_read(spark, arrivals)) if store.exists(spark, arrivals) else None
    if newest is None or newest["rows"] < minimum:
        raise NotEnoughRows(f"newest API call {newest} has under {minimum} rows")
    return _read(spark, current)


# --- exchange summary: a bounded window of newest quotes per currency ---------------


def stream_exchange_summary(spark: SparkSession, source: str, work: str, as_of: datetime = DEFAULT_AS_OF,
                            trigger_interval: str | None = None,
                            max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Each currency's summary kept current as quotes arrive, late ones included.

    Only a currency's newest 500 quotes can affect its summary, so the state
    is a table of at most 500 rows per currency: each batch is merged into it
    (a replayed quote id counts once) and the summary is recomputed from it.
    """
    window, summary = f"{work}/exchange_window", f"{work}/exchange_summary"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("currencyUnit").isNotNull())
        if store.exists(spark, window):
            rows = _read(spark, window, "raw_exchange").unionByName(rows)
        # Copies share a place, so tasks can leave older quotes out before anything is shuffled.
        places = Window.partitionBy("currencyUnit").orderBy(*exchange.newest_first())
        newest = rows.withColumn("place", F.dense_rank().over(places)).where(F.col("place") <= exchange.WINDOW).drop("place")
        merged = top_n_per_key(newest.dropDuplicates(["rawExchangeId"]), ["currencyUnit"],
                               exchange.newest_first(), exchange.WINDOW).drop("rn")
        store.publish(merged, window)
        store.publish(exchange.exchange_summary(_read(spark, window, "raw_exchange"), as_of), summary)

    query = run_until_caught_up(
        table_stream(spark, source, "raw_exchange", max_files).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/exchange_summary"), "exchange_summary",
        trigger_interval)
    if trigger_interval:
        return query
    return _read(spark, summary)


# --- home-city reading --------------------------------------------------------------


def best_reading(seoul: DataFrame) -> DataFrame:
    """Streaming-friendly top-1: the minimum of (NULL time last, newest time, smallest id)."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', writeDate)")
    candidates = seoul.where(~F.col("temperatureMax").eqNullSafe(F.lit(climate.MISSING_MARKER)))
    best = candidates.agg(F.min(F.struct(
        F.col("writeDate").isNull().alias("noTime"), (-micros).alias("age"),
        F.col("rawWeatherSeoulId").alias("rawWeatherSeoulId"), F.col("writeDate").alias("writeDate"),
        F.col("temperature").alias("seoulToday"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.rawWeatherSeoulId", "b.writeDate", "b.seoulToday")


def stream_seoul_latest(spark: SparkSession, source: str, work: str, trigger_interval: str | None = None,
                        max_files: int | None = None) -> DataFrame | StreamingQuery:
    """The newest valid home reading, kept in the stream's state store across restarts."""
    current = f"{work}/seoul_current"

    def update(best: DataFrame, batch_id: int) -> None:
        store.publish(best, current)

    query = run_until_caught_up(
        best_reading(table_stream(spark, source, "raw_seoul_weather", max_files)).writeStream
        .outputMode("complete").foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/seoul_latest"), "seoul_latest", trigger_interval)
    if trigger_interval:
        return query
    return _read(spark, current)


def stream_weather_refresh(spark: SparkSession, source: str, weather_table: str, work: str,
                           as_of: datetime = DEFAULT_AS_OF, trigger_interval: str | None = None,
                           max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Refresh the stored weather table whenever the chosen home reading changes.

    The table is replaced through a new version and a pointer swap, so it is
    never empty; the applied reading is stored beside the checkpoint.
    """
    applied = f"{work}/weather_applied_reading"

    def update(best: DataFrame, batch_id: int) -> None:
        row = best.first()
        if row is None:
            return
        if store.exists(spark, applied):
            last = _read(spark, applied).first()
            if last is not None and tuple(last) == tuple(row):
                return
        snapshots = _read(spark, weather_table, "weather_snapshots")
        store.publish(climate.refresh_weather(snapshots, row["seoulToday"], as_of), weather_table)
        store.publish(best, applied)

    query = run_until_caught_up(
        best_reading(table_stream(spark, source, "raw_seoul_weather", max_files)).writeStream
        .outputMode("complete").foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/weather_refresh"), "weather_refresh",
        trigger_interval)
    if trigger_interval:
        return query
    if not store.exists(spark, applied):
        raise MissingInput("no valid home reading has arrived")
    return _read(spark, weather_table, "weather_snapshots")


# --- climate upsert -----------------------------------------------------------------


def stream_climate_upsert(spark: SparkSession, source: str, work: str, trigger_interval: str | None = None,
                          max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Merge each arriving batch of station-month rows into the curated climate table."""
    curated = f"{work}/climate_curated"

    def update(batch: DataFrame, batch_id: int) -> None:
        counts = merge_climate(batch, curated)
        log.info("batch %d: %s", batch_id, counts)

    query = run_until_caught_up(
        table_stream(spark, source, "raw_climate_summary", max_files).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/climate_upsert"),
        "climate_upsert", trigger_interval)
    if trigger_interval:
        return query
    return read_curated_climate(spark, curated)
