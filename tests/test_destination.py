from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripcast import jobs
from tripcast.plans import destination as dest
from tripcast.sources import store
from tripcast.sources.tables import Tables, read_table, table_path

from compare import assert_same_rows, duckdb_result

SQL = Path(dest.__file__).parent


@pytest.fixture(scope="module")
def snaps(spark, sf001):
    return [read_table(spark, sf001, t) for t in
            ("place_static", "weather_snapshots", "exchange_snapshots", "fare_snapshots")]


def test_destination_score_matches_sql(snaps, sf001):
    want = duckdb_result((SQL / "destination_score.sql").read_text(), sf001)
    assert_same_rows(dest.destination_score(*snaps), want, key=["placeId"])


def test_history_day_equals_single_run(snaps):
    places, weather, exchange, fare = snaps
    day = date(2024, 1, 27)
    noon = datetime(2024, 1, 27, 12)
    hist = dest.destination_score_history(places, weather, exchange, fare, day, day).drop("day")
    cut = [t.where(F.col("created") <= F.lit(noon).cast("timestamp_ntz")) for t in (weather, exchange, fare)]
    single = dest.destination_score(places, *cut, as_of=noon)
    assert hist.count() > 0
    assert sorted(hist.collect()) == sorted(single.collect())


def test_history_skips_days_without_weather(snaps):
    places, weather, exchange, fare = snaps
    hist = dest.destination_score_history(places, weather, exchange, fare, date(2024, 1, 10), date(2024, 1, 27))
    days = {r.day for r in hist.select("day").distinct().collect()}
    assert date(2024, 1, 10) not in days and date(2024, 1, 27) in days
    noon = F.lit(datetime(2024, 1, 10, 12)).cast("timestamp_ntz")
    cut = [t.where(F.col("created") <= noon) for t in (weather, exchange, fare)]
    with pytest.raises(Exception, match="no destination has a weather score"):
        dest.destination_score(places, *cut, as_of=datetime(2024, 1, 10, 12)).collect()


def test_blend_truncates_like_doubles(spark):
    # 31 * 0.2 + 31 * 0.6 + 31 * 0.2 is just below 31 in doubles and truncates to 30.
    df = spark.createDataFrame([(31.0, 31.0, 31.0), (50.0, 50.0, 50.0)], "exchange double, weather double, fare double")
    assert [r.score for r in dest.blend(df).orderBy("exchange").collect()] == [30, 50]


def test_place_ids_gap_free(spark):
    places = spark.range(0, 12345).select(F.format_string("p%06d", "id").alias("placeId"))
    ids = dest.place_sequence_ids(places, datetime(2024, 1, 30, 12))
    got = ids.select(F.split("id", "_")[1].cast("int").alias("n")).agg(
        F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(got) == (1, 12345, 12345)
    assert ids.where("placeId = 'p012344'").first().id == "placeMainDesc_12345_20240130120000"


def test_rank_daily_orders_each_day(snaps):
    places, weather, exchange, fare = snaps
    ranked = dest.destination_rank_daily(places, weather, exchange, fare, date(2024, 1, 27), date(2024, 1, 29))
    rows = ranked.collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r)
    for day, rs in by_day.items():
        expected = sorted(rs, key=lambda r: (-r.score, r.placeId))
        assert [r.rank for r in expected] == list(range(1, len(rs) + 1))
        for r in rs:
            prev = [p for p in by_day.get(date.fromordinal(day.toordinal() - 1), []) if p.placeId == r.placeId]
            assert r.previousRank == (prev[0].rank if prev else None)


def test_changes_between_two_overviews(spark):
    schema = "placeId string, titleEng string, score int, rainDays int, created timestamp_ntz, dateToShow timestamp_ntz"
    day = lambda d: (datetime(2024, 1, d), datetime(2024, 1, d))
    old = spark.createDataFrame([("same", "A", 5, None, *day(1)), ("gone", "B", 6, 1, *day(1)), ("new title", "C", 7, 2, *day(1))], schema)
    new = spark.createDataFrame([("same", "A", 5, None, *day(2)), ("new title", "c", 8, 2, *day(2)), ("added", None, 9, 3, *day(2))], schema)
    got = {r.placeId: tuple(r)[1:] for r in dest.overview_changes(old, new).collect()}
    assert got == {"gone": ("removed", None, 6, None), "added": ("added", None, None, 9),
                   "new title": ("changed", ["titleEng", "score"], 7, 8)}
    assert dest.overview_changes(old, old).count() == 0


def test_stored_overview_changes(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    none, some = datetime(1999, 1, 1), datetime(2024, 1, 30, 12)
    rows = jobs.publish_overview_changes(tables, scratch, none, some)
    changes = spark.read.parquet(store.resolve(spark, table_path(scratch, jobs.CHANGES_TABLE)))
    places = tables["place_static"].where(F.col("created") <= F.lit(str(some)).cast("timestamp_ntz")).count()
    assert rows == places == changes.where("change = 'added'").count() > 0  # nothing was stored before the first snapshot
    assert jobs.publish_overview_changes(tables, scratch, some, some) == 0
