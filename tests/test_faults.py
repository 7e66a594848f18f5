"""Tables stored as folders, runs stopped half-way, wide numbering and time zones."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF, jobs, queries
from tripcast.operators.guards import MissingInput
from tripcast.operators.ranking import number_rows_distributed
from tripcast.plans import exchange, flights
from tripcast.sources import store
from tripcast.sources.tables import SCHEMAS, Tables, read_table, table_path
from tripcast.streaming import jobs as streams

STREAMS = {"stream_raw_exchange": "raw_exchange", "stream_flight_calls": "raw_flight_quotes",
           "stream_exchange_summary": "raw_exchange", "stream_seoul_latest": "raw_seoul_weather",
           "stream_flight_fare_summary": "raw_flight_quotes", "stream_climate_upsert": "raw_climate_summary"}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, scratch, name):
    table = STREAMS[name]
    read_table(spark, sf0001, table).repartition(3).write.parquet(table_path(scratch, table))
    query = getattr(queries, name)
    got, want = query(spark, scratch), query(spark, sf0001)
    assert want.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_many_buckets_number_without_gaps(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k")).repartition(7)
    rows = number_rows_distributed(keys, "k", buckets=4000).orderBy("k").select("position").collect()
    assert [r[0] for r in rows] == list(range(1, 20_001))


@pytest.fixture()
def lake(spark, sf0001, scratch):
    for name in jobs.SNAPSHOT_TABLES:
        read_table(spark, sf0001, name).write.parquet(table_path(scratch, name))
    return scratch


def contents(spark, lake):
    names = [*jobs.SNAPSHOT_TABLES, jobs.DESTINATION_TABLE]
    return {n: sorted(map(str, spark.read.parquet(table_path(lake, n)).collect()))
            if store.exists(spark, table_path(lake, n)) else [] for n in names}


def test_daily_run_completes_a_stopped_run(spark, sf0001, lake, monkeypatch):
    tables = jobs.lake_tables(spark, sf0001, lake)
    append, calls = store.append_rows, []

    def stop_in_the_second(df, table, *rest):
        calls.append(table)
        if len(calls) == 2:
            append(df.limit(2), table)
            raise RuntimeError("stopped")
        return append(df, table, *rest)

    monkeypatch.setattr(store, "append_rows", stop_in_the_second)
    with pytest.raises(RuntimeError):
        jobs.daily_destination_refresh(tables, lake)
    monkeypatch.setattr(store, "append_rows", append)
    first = sorted(map(str, jobs.daily_destination_refresh(tables, lake).collect()))
    done = contents(spark, lake)
    again = sorted(map(str, jobs.daily_destination_refresh(tables, lake).collect()))
    assert first == again and contents(spark, lake) == done
    for name in jobs.SNAPSHOT_TABLES:
        ids = [r[0] for r in spark.read.schema(SCHEMAS[name]).parquet(table_path(lake, name))
               .where(F.col("created") == F.lit(str(DEFAULT_AS_OF)).cast("timestamp_ntz")).select(jobs.SNAPSHOT_IDS[name]).collect()]
        assert ids and len(ids) == len(set(ids))


def test_a_table_that_holds_the_run_stays_as_it_is(spark, sf0001, lake):
    table = table_path(lake, "exchange_snapshots")
    old = spark.read.schema(SCHEMAS["exchange_snapshots"]).parquet(table)
    old.limit(1).withColumn("created", F.lit(str(DEFAULT_AS_OF)).cast("timestamp_ntz")).withColumn(
        "exchangeId", F.lit("by hand")).write.mode("append").parquet(table)
    before = contents(spark, lake)
    tables = jobs.lake_tables(spark, sf0001, lake)
    report = {r.table: r.appended for r in jobs.append_run_snapshots(tables, lake).collect()}
    assert report["exchange_snapshots"] == 0 and report["fare_snapshots"] > 0 and report["weather_snapshots"] > 0
    assert contents(spark, lake)["exchange_snapshots"] == before["exchange_snapshots"]
    assert {r.appended for r in jobs.append_run_snapshots(tables, lake).collect()} == {0}


@pytest.mark.parametrize("written", [0, 3])
def test_an_append_that_was_stopped_is_completed(spark, sf0001, lake, monkeypatch, written):
    tables, append = jobs.lake_tables(spark, sf0001, lake), store.append_rows

    def stop(df, table, *rest):
        if written:
            append(df.limit(written), table)
        raise RuntimeError("stopped")

    whole = jobs.run_summaries(tables, DEFAULT_AS_OF)["exchange_snapshots"].count()
    monkeypatch.setattr(store, "append_rows", stop)
    with pytest.raises(RuntimeError):
        jobs.append_summary(tables, lake, "exchange_snapshots")
    monkeypatch.setattr(store, "append_rows", append)
    assert jobs.append_summary(tables, lake, "exchange_snapshots") == whole - written
    assert jobs.append_summary(tables, lake, "exchange_snapshots") == 0


def test_failed_destination_step_changes_no_table(spark, sf0001, lake, monkeypatch):
    before = contents(spark, lake)

    def fail(*_):
        raise RuntimeError("no scores")

    monkeypatch.setattr(jobs.destination, "destination_score", fail)
    with pytest.raises(RuntimeError):
        jobs.daily_destination_refresh(jobs.lake_tables(spark, sf0001, lake), lake)
    assert contents(spark, lake) == before


def test_typed_tables_hold_every_row(spark, odd, scratch):
    tables = Tables(spark, odd)
    counts = jobs.conform_all(tables, scratch)
    for name in jobs.KEEP_FLAGGED:
        typed = spark.read.parquet(store.resolve(spark, table_path(scratch, f"{name}_typed")))
        assert typed.count() == tables[name].count()
    quotes = tables["raw_flight_quotes"]
    assert counts["raw_flight_quotes"]["copies_removed"] == quotes.count() - quotes.select("rawFlightQuotesId").distinct().count()


def test_score_history_resumes_after_days_without_scores(spark, sf0001, scratch):
    out, tables = os.path.join(scratch, "history"), Tables(spark, sf0001)
    assert jobs.destination_history_job(tables, out, date(2001, 1, 1), date(2001, 1, 2))
    assert jobs.destination_history_job(tables, out, date(2001, 1, 1), date(2001, 1, 2)) == []
    assert jobs.destination_history_job(tables, out, date(2001, 1, 1), date(2001, 1, 3)) == [(date(2001, 1, 3),) * 2]


def test_weather_stream_needs_a_valid_reading(spark, sf0001, lake, scratch):
    source = os.path.join(scratch, "seoul")
    read_table(spark, sf0001, "raw_seoul_weather").withColumn("temperatureMax", F.lit(-999.0)).write.parquet(source)
    with pytest.raises(MissingInput):
        streams.stream_weather_refresh(spark, source, table_path(lake, "weather_snapshots"), os.path.join(scratch, "work"))


def quote(i, origin, destination, departure, price, written=datetime(2024, 1, 2, 9)):
    return (f"q{i}", "call", i, price, True, "[]", origin, destination, departure, written)


def test_times_are_taken_as_stored_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out, back = datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 17, 2, 30)  # 02:30 is skipped there on this day
        quotes = spark.createDataFrame([quote(1, "ICN", "NRT", out, 100.0), quote(2, "NRT", "ICN", back, 50.0),
                                        quote(3, "ICN", "CDG", out, 70.0)], SCHEMAS["raw_flight_quotes"])
        trips = flights.pair_round_trips(quotes.where("queryOriginPlace = 'ICN'"), quotes).orderBy("quoteId").collect()
        assert [(t.apiCallId, t.roundTripDate, t.roundTripPrice) for t in trips] == [
            ("call", "2024-03-10 02:30:00_2024-03-17 02:30:00", 150.0), ("call", "2024-03-10 02:30:00no", None)]
        rates = spark.createDataFrame([("USD", datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 3, 30))],
                                      "currencyUnit string, rateDate timestamp_ntz, writeDate timestamp_ntz")
        assert exchange.exchange_quote_lateness(rates).first().maxDelayHours == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_fare_trend_by_hand(spark):
    called, leaves = datetime(2024, 1, 2, 9), datetime(2024, 6, 25)
    rows = [quote(1, "ICN", "NRT", leaves, 100.7), quote(2, "NRT", "ICN", datetime(2024, 7, 2), 50.5),
            quote(3, "NRT", "ICN", datetime(2024, 7, 2), 80.0), quote(4, "ICN", "CDG", leaves, 70.0)]
    rows += [quote(i, "ICN", "HNL", None, None) for i in range(5, 31)]
    trend = flights.fare_trend_per_airport(spark.createDataFrame(rows, SCHEMAS["raw_flight_quotes"]))
    assert [tuple(r) for r in trend.collect()] == [("NRT", "call", called, 151, leaves)]


def test_summary_plans_stay_in_the_jvm_and_limit_groups_early(spark, sf0001):
    summary = exchange.exchange_summary(read_table(spark, sf0001, "raw_exchange"))
    for name, df in (("exchange_summary", summary), ("round_trip_fares", queries.round_trip_fares(spark, sf0001)),
                     ("place_lookup_scores", queries.place_lookup_scores(spark, sf0001))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "CartesianProduct" not in plan
        assert name != "exchange_summary" or "WindowGroupLimit" in plan
    optimized = queries.round_trip_fares(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Relation") <= 4
