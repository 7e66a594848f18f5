import os
from datetime import date, datetime

from pyspark.sql import functions as F

from tripcast import jobs
from tripcast.plans import destination, exchange, flights
from tripcast.sources import store
from tripcast.sources.tables import Tables, read_table, table_path

AS_OF = datetime(2024, 1, 30, 12)


def seed_lake(spark, root, lake):
    """Copy the stored snapshot tables into a writable lake folder."""
    for name in jobs.SNAPSHOT_TABLES:
        read_table(spark, root, name).write.parquet(table_path(lake, name))


def test_publish_swaps_versions(spark, scratch):
    table = os.path.join(scratch, "t")
    store.publish(spark.range(3), table)
    df = spark.read.parquet(store.resolve(spark, table))
    # The new version is computed from the current one.
    assert store.publish(df.union(spark.range(10, 12)), table) == 5
    assert spark.read.parquet(store.resolve(spark, table)).count() == 5


def test_append_run_snapshots_once(spark, sf001, scratch):
    seed_lake(spark, sf001, scratch)
    tables = jobs.lake_tables(spark, sf001, scratch)
    first = {r.table: (r.appended, r.total) for r in jobs.append_run_snapshots(tables, scratch, AS_OF).collect()}
    second = {r.table: (r.appended, r.total) for r in jobs.append_run_snapshots(tables, scratch, AS_OF).collect()}
    for name in jobs.SNAPSHOT_TABLES:
        assert first[name][0] > 0
        assert second[name] == (0, first[name][1])
        assert first[name][1] == read_table(spark, sf001, name).count() + first[name][0]


def test_daily_refresh_equals_destination_score(spark, sf001, scratch):
    seed_lake(spark, sf001, scratch)
    tables = jobs.lake_tables(spark, sf001, scratch)
    got = jobs.daily_destination_refresh(tables, scratch, AS_OF)
    again = jobs.daily_destination_refresh(tables, scratch, AS_OF)
    assert sorted(got.collect()) == sorted(again.collect())
    # Same as scoring over snapshots enlarged by the run's summaries.
    raw = Tables(spark, sf001)
    summaries = jobs.run_summaries(raw, AS_OF)
    enlarged = {n: raw[n].unionByName(summaries[n].select(raw[n].columns)) for n in jobs.SNAPSHOT_TABLES}
    want = destination.destination_score(raw["place_static"], enlarged["weather_snapshots"],
                                         enlarged["exchange_snapshots"], enlarged["fare_snapshots"], AS_OF)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == raw["place_static"].count()


def test_weather_refresh_and_compaction(spark, sf001, scratch):
    seed_lake(spark, sf001, scratch)
    tables = jobs.lake_tables(spark, sf001, scratch)
    n = read_table(spark, sf001, "weather_snapshots").count()
    assert jobs.refresh_stored_weather(tables, scratch, AS_OF) == n
    assert jobs.refresh_stored_weather(tables, scratch, AS_OF) == n
    distinct = read_table(spark, sf001, "weather_snapshots").select("weatherId").distinct().count()
    assert jobs.compact_stored_table(spark, scratch, "weather_snapshots") == distinct
    assert jobs.compact_stored_table(spark, scratch, "weather_snapshots") == distinct


def test_climate_merge_is_order_free(spark, sf001, scratch):
    raw = read_table(spark, sf001, "raw_climate_summary")
    a, b = raw.randomSplit([0.5, 0.5], seed=7)
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    jobs.merge_climate(a, one)
    jobs.merge_climate(b, one)
    jobs.merge_climate(b, two)
    jobs.merge_climate(a, two)
    jobs.merge_climate(a, two)
    read = lambda p: sorted(jobs.read_curated_climate(spark, p).collect())
    assert read(one) == read(two) == sorted(jobs.upsert_climate_summary(raw).collect())


def test_backfill_resumes(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    out = os.path.join(scratch, "backfill")
    first = jobs.exchange_backfill_job(tables, out, date(2024, 1, 20), date(2024, 1, 24), chunk_days=2)
    assert first == [(date(2024, 1, 20), date(2024, 1, 21)), (date(2024, 1, 22), date(2024, 1, 23)),
                     (date(2024, 1, 24), date(2024, 1, 24))]
    assert jobs.exchange_backfill_job(tables, out, date(2024, 1, 20), date(2024, 1, 25)) == \
        [(date(2024, 1, 25), date(2024, 1, 25))]
    stored = spark.read.parquet(out).where("day = '2024-01-22'").drop("day")
    cut = tables["raw_exchange"].where(F.col("writeDate") <= F.lit(datetime(2024, 1, 22, 12)).cast("timestamp_ntz"))
    want = exchange.exchange_summary(cut, datetime(2024, 1, 22, 12))
    assert sorted(stored.select(want.columns).collect()) == sorted(want.collect())


def test_conform_all_counts(spark, odd, scratch):
    counts = jobs.conform_all(Tables(spark, odd), scratch)
    raw = read_table(spark, odd, "raw_exchange")
    assert sum(counts["raw_exchange"].values()) == raw.count()
    typed = spark.read.parquet(store.resolve(spark, table_path(scratch, "raw_exchange_typed")))
    assert typed.count() == counts["raw_exchange"]["valid"]
    assert set(counts["raw_flight_quotes"]) <= {"valid", "missing_write", "missing_airport",
                                                "missing_departure", "missing_price", "bad_price",
                                                "copies_removed"}


def test_climate_merge_counts(spark, sf001, scratch):
    raw = read_table(spark, sf001, "raw_climate_summary")
    curated = os.path.join(scratch, "curated")
    first = jobs.merge_climate(raw, curated)
    assert first == {"inserted": jobs.upsert_climate_summary(raw).count(), "replaced": 0}
    assert jobs.merge_climate(raw, curated) == {"inserted": 0, "replaced": 0}


def test_single_summary_appends(spark, sf001, scratch):
    seed_lake(spark, sf001, scratch)
    tables = jobs.lake_tables(spark, sf001, scratch)
    n = jobs.append_summary(tables, scratch, "fare_snapshots", AS_OF)
    assert n == flights.flight_fare_summary(read_table(spark, sf001, "raw_flight_quotes"), AS_OF).count()
    assert jobs.append_summary(tables, scratch, "fare_snapshots", AS_OF) == 0
    assert jobs.append_destination_scores(tables, scratch, AS_OF) == read_table(spark, sf001, "place_static").count()
    assert jobs.append_destination_scores(tables, scratch, AS_OF) == 0
