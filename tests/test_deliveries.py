"""Closed deliveries of API calls: any order of arrival, stops and corrections.  Quotes are made up for the tests."""

import os
from datetime import datetime, timedelta

import pytest

from tripcast.sources import store
from tripcast.sources.tables import SCHEMAS
from tripcast.streaming.deliveries import call_deliveries, closed_flight_calls

from compare import assert_same_rows, duckdb_result

START = datetime(2024, 1, 5)
SQL = os.path.join(os.path.dirname(store.__file__), os.pardir, "streaming", "closed_flight_calls.sql")


def arrive(spark, folder, *quotes):
    """One file with quotes ``(id, call, minute of writing)``."""
    rows = [(i, call, 1, 5.0, True, "[]", "ICN", "NRT", START, None if at is None else START + timedelta(minutes=at))
            for i, call, at in quotes]
    spark.createDataFrame(rows, SCHEMAS["raw_flight_quotes"]).coalesce(1).write.mode("append").parquet(folder)


def minutes(rows):
    return sorted((r.apiCallId, (r.firstWrite - START).seconds // 60, (r.lastWrite - START).seconds // 60, r.quotes) for r in rows)


def test_late_quotes_correct_what_was_announced(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    run = lambda: minutes(closed_flight_calls(spark, source, work).collect())
    announced = lambda n: minutes(spark.read.parquet(f"{work}/announced_deliveries/batch_id={n}").collect())
    arrive(spark, source, ("a1", "a", 0), ("a2", "a", 29), ("a2", "a", 29), ("a3", "a", 80), ("a4", "a", None))
    assert run() == announced(0) == [("a", 0, 29, 2)]
    arrive(spark, source, ("b1", "b", 110), ("a1", "a", 0))  # another call's quote closes the second delivery
    assert run() == [("a", 0, 29, 2), ("a", 80, 80, 1)] and announced(1) == [("a", 80, 80, 1)]
    arrive(spark, source, ("a5", "a", 55))  # joins both
    assert run() == announced(2) == [("a", 0, 80, 4)]
    assert run() == [("a", 0, 80, 4)]


def test_a_batch_repeated_after_a_stop(spark, scratch, monkeypatch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(spark, source, ("a1", "a", 0), ("a2", "a", 90))
    publish, calls = store.publish, []

    def stop(df, table, *rest):
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return publish(df, table, *rest)

    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(Exception):
        closed_flight_calls(spark, source, work)
    monkeypatch.setattr(store, "publish", publish)
    assert minutes(closed_flight_calls(spark, source, work).collect()) == [("a", 0, 0, 1)]
    assert minutes(spark.read.parquet(f"{work}/announced_deliveries").collect()) == [("a", 0, 0, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, scratch, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    source = os.path.join(scratch, "in")
    spark.read.parquet(f"{root}/raw_flight_quotes.parquet").repartition(3).write.parquet(source)
    got = closed_flight_calls(spark, source, os.path.join(scratch, "work"), max_files=1)
    assert_same_rows(got, duckdb_result(open(SQL).read(), root), key=["apiCallId", "firstWrite"])


def test_many_calls_are_counted_without_python(spark):
    """A task holds a few quotes of every call, so work per call and task would outgrow the quotes."""
    quotes = spark.range(0, 12_000, numPartitions=8).selectExpr(
        "concat('q', id) AS rawFlightQuotesId", "concat('c', id % 3000) AS apiCallId",
        "TIMESTAMP_NTZ '2024-01-05 00:00:00' + make_dt_interval(0, 0, 20 * (id div 3000)) AS writeDate")
    found = call_deliveries(quotes.unionByName(quotes))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
    assert found.count() == 3000
    assert {(r["last"] - r["first"], r["quotes"]) for r in found.collect()} == {(3_600_000_000, 4)}


def test_a_pause_is_measured_between_quotes(spark):
    pause, tick = timedelta(minutes=30), timedelta(microseconds=1)
    for start in (datetime(1969, 12, 31, 23, 50), START, START + timedelta(minutes=29)):
        times = [start, start + pause - tick, start + 2 * pause - 2 * tick, start + 3 * pause - 2 * tick]
        rows = spark.createDataFrame([(str(i), "a", at) for i, at in enumerate(times)],
                                     "rawFlightQuotesId string, apiCallId string, writeDate timestamp_ntz")
        got = call_deliveries(rows, pause).orderBy("first").collect()
        assert [(r["last"] - r["first"], r["quotes"]) for r in got] == [(2 * (pause - tick) // tick, 3), (0, 1)]


def test_copies_in_later_batches_count_once(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    for n, quotes in enumerate([[("a1", "a", 0), ("b1", "b", 0)], [("a2", "a", 5), ("c1", "c", 90)], [("a1", "a", 0), ("a2", "a", 5)]]):
        arrive(spark, source, *quotes)
        got = minutes(closed_flight_calls(spark, source, work).collect())
        assert got == ([], *[[("a", 0, 5, 2), ("b", 0, 0, 1)]] * 2)[n]
