"""Streams fed in two arrivals with a restart in between must equal the batch jobs."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripcast import jobs
from tripcast.plans import climate, exchange, flights
from tripcast.sources import store
from tripcast.sources.tables import read_table, table_path
from tripcast.streaming import jobs as streams


def arrivals(spark, root, name, folder, parts=2, late_first=True):
    """Split a table into ``parts`` groups of files; the first group holds the newest rows so
    older rows arrive late."""
    df = read_table(spark, root, name)
    order = {"raw_exchange": "rateDate", "raw_flight_quotes": "writeDate",
             "raw_climate_summary": "measureDate", "raw_seoul_weather": "writeDate"}[name]
    first = F.col(order).desc_nulls_last() if late_first else F.col(order).asc_nulls_first()
    groups = df.withColumn("_g", F.ntile(parts).over(Window.orderBy(first, F.col(df.columns[0]))))
    for g in range(1, parts + 1):
        yield lambda g=g: groups.where(F.col("_g") == g).drop("_g").repartition(3) \
            .write.mode("append").parquet(folder)


def feed_and_run(spark, root, name, scratch, run):
    source = os.path.join(scratch, "source")
    work = os.path.join(scratch, "work")
    result = None
    for write in arrivals(spark, root, name, source):
        write()
        result = run(source, work)
    return result


def test_stream_exchange_summary(spark, sf001, scratch):
    # One file per micro-batch: the window table is merged many times.
    got = feed_and_run(spark, sf001, "raw_exchange", scratch,
                       lambda s, w: streams.stream_exchange_summary(spark, s, w, max_files=1))
    want = exchange.exchange_summary(read_table(spark, sf001, "raw_exchange"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_flight_calls(spark, sf001, scratch):
    got = feed_and_run(spark, sf001, "raw_flight_quotes", scratch,
                       lambda s, w: streams.stream_flight_calls(spark, s, w, max_files=2))
    want = flights.flight_call_stats(read_table(spark, sf001, "raw_flight_quotes"))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())


def test_stream_fare_summary(spark, sf001, scratch):
    got = feed_and_run(spark, sf001, "raw_flight_quotes", scratch,
                       lambda s, w: streams.stream_flight_fare_summary(spark, s, w))
    want = flights.flight_fare_summary(read_table(spark, sf001, "raw_flight_quotes"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_seoul_latest(spark, sf001, scratch):
    got = feed_and_run(spark, sf001, "raw_seoul_weather", scratch,
                       lambda s, w: streams.stream_seoul_latest(spark, s, w))
    want = climate.seoul_current_temperature(read_table(spark, sf001, "raw_seoul_weather"))
    assert got.collect() == want.collect()


def test_stream_weather_refresh(spark, sf001, scratch):
    table = table_path(scratch, "weather_snapshots")
    read_table(spark, sf001, "weather_snapshots").write.parquet(table)
    got = feed_and_run(spark, sf001, "raw_seoul_weather", scratch,
                       lambda s, w: streams.stream_weather_refresh(spark, s, table, w))
    want = climate.weather_refresh(read_table(spark, sf001, "weather_snapshots"),
                                   read_table(spark, sf001, "raw_seoul_weather"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_climate_upsert(spark, sf001, scratch):
    got = feed_and_run(spark, sf001, "raw_climate_summary", scratch,
                       lambda s, w: streams.stream_climate_upsert(spark, s, w))
    want = jobs.upsert_climate_summary(read_table(spark, sf001, "raw_climate_summary"))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())


def test_stream_fare_summary_fails_on_small_newest_call(spark, sf001, scratch):
    import pytest
    from tripcast.operators.guards import NotEnoughRows
    quotes = read_table(spark, sf001, "raw_flight_quotes")
    newest = flights.newest_call(quotes).first()["apiCallId"]
    # Keep only five rows of the newest call, so it arrives incomplete.
    cut = quotes.where(F.col("apiCallId") != newest).unionByName(
        quotes.where(F.col("apiCallId") == newest).orderBy("rawFlightQuotesId").limit(5))
    source = os.path.join(scratch, "source")
    cut.repartition(2).write.parquet(source)
    with pytest.raises(NotEnoughRows):
        streams.stream_flight_fare_summary(spark, source, os.path.join(scratch, "work"))
    with pytest.raises(NotEnoughRows):
        flights.flight_fare_summary(spark.read.parquet(source))


def test_continuous_mode_returns_running_query(spark, sf001, scratch):
    source = os.path.join(scratch, "source")
    read_table(spark, sf001, "raw_seoul_weather").repartition(2).write.parquet(source)
    query = streams.stream_seoul_latest(spark, source, os.path.join(scratch, "work"), trigger_interval="1 second")
    try:
        query.processAllAvailable()
        got = spark.read.parquet(store.resolve(spark, os.path.join(scratch, "work", "seoul_current")))
        want = climate.seoul_current_temperature(read_table(spark, sf001, "raw_seoul_weather"))
        assert got.collect() == want.collect()
    finally:
        query.stop()


def test_call_ids_with_path_characters(spark, sf001, scratch):
    # Made-up call ids containing characters that are escaped in folder names.
    quotes = read_table(spark, sf001, "raw_flight_quotes").withColumn(
        "apiCallId", F.concat(F.lit("call/a=b "), F.col("apiCallId")))
    source = os.path.join(scratch, "source")
    quotes.repartition(2).write.parquet(source)
    got = streams.stream_flight_calls(spark, source, os.path.join(scratch, "work"))
    want = flights.flight_call_stats(quotes)
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())


def test_raw_exchange_stream_on_empty_source(spark, sf001, scratch):
    source = os.path.join(scratch, "source")
    read_table(spark, sf001, "raw_exchange").limit(0).write.parquet(source)
    assert streams.stream_raw_exchange(spark, source, os.path.join(scratch, "work")).count() == 0


def test_only_batches_that_brought_a_call_are_read(spark, sf001, scratch):
    quotes = read_table(spark, sf001, "raw_flight_quotes")
    landing, arrivals = os.path.join(scratch, "landing"), os.path.join(scratch, "arrivals")
    parts = [quotes.where(F.crc32(F.col("apiCallId").cast("binary")) % 3 == k) for k in range(3)]
    for number, part in enumerate([*parts, parts[0], parts[0]]):
        streams.record_arrival(part, number, landing, arrivals)
    streams.record_arrival(parts[0], 4, landing, arrivals)  # a replay
    arrived = spark.read.parquet(store.resolve(spark, arrivals))
    got = streams.landed_calls(spark, landing, arrived, F.col("batch_id") == 3)
    assert got.count() == 3 * parts[0].count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
