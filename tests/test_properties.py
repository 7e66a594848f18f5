"""Queries without reference SQL, checked against brute force or exact round trips."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripcast import jobs, queries
from tripcast.plans import climate, exchange, flights
from tripcast.sources import store
from tripcast.sources.tables import Tables, read_table, table_path


def _rank_ok(values, p, q):
    """p is one of ``values`` and its ascending position is within 1% of n (at least 1) of q*n."""
    v = sorted(values)
    n = len(v)
    tol = max(1.0, 0.01 * n)
    positions = [i + 1 for i, x in enumerate(v) if x == p]
    return bool(positions) and any(abs(pos - q * n) <= tol or (pos - 1 <= q * n <= pos) for pos in positions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_rate_quantiles(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.currencyUnit: r for r in queries.approx_rate_quantiles(spark, root).collect()}
    rated = exchange.rated_quotes(read_table(spark, root, "raw_exchange")).where("rate IS NOT NULL") \
        .select("currencyUnit", "rate").toPandas()
    groups = rated.groupby("currencyUnit")["rate"].apply(list).to_dict()
    assert set(got) == set(groups)
    for unit, values in groups.items():
        r = got[unit]
        assert r.n == len(values)
        assert r.p10 <= r.p50 <= r.p90
        for p, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert _rank_ok(values, p, q), (unit, p, q)


def test_approx_fare_percentiles(spark, sf001):
    got = queries.approx_fare_percentiles(spark, sf001).collect()
    quotes = read_table(spark, sf001, "raw_flight_quotes").toPandas()
    quotes = quotes[quotes.queryOriginPlace.notna() & quotes.queryDestinationPlace.notna() & quotes.minPrice.notna()]
    groups = quotes.groupby(["queryOriginPlace", "queryDestinationPlace"])["minPrice"].apply(list).to_dict()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.queryOriginPlace, r.queryDestinationPlace)]
        assert r.quotes == len(values) and r.p50 <= r.p90
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_approx_distinct_routes(spark, odd):
    got = {r.apiCallId: r for r in queries.approx_distinct_routes(spark, odd).collect()}
    q = read_table(spark, odd, "raw_flight_quotes")
    exact = q.groupBy("apiCallId").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct(F.when(F.col("queryOriginPlace").isNotNull() & F.col("queryDestinationPlace").isNotNull(),
                                F.struct("queryOriginPlace", "queryDestinationPlace"))).alias("routes"),
        F.count_distinct(F.to_date("quoteFirstDepartureDate")).alias("days")).collect()
    for e in exact:
        g = got[e.apiCallId]
        assert g.quotes == e.quotes
        for est, true in ((g.routes, e.routes), (g.days, e.days)):
            assert est == 0 if true == 0 else abs(est - true) / true <= 0.05


def test_fare_summary_per_call_equals_each_call_alone(spark, sf001):
    quotes = read_table(spark, sf001, "raw_flight_quotes")
    per_call = queries.fare_summary_per_call(spark, sf001)
    calls = flights.usable_calls(quotes).where("usable").collect()
    assert calls
    for c in calls:
        alone = quotes.where(F.col("apiCallId") == c.apiCallId)
        want = flights.flight_fare_summary(alone, c.lastWrite)
        got = per_call.where(F.col("apiCallId") == c.apiCallId).drop("apiCallId")
        assert sorted(got.collect()) == sorted(want.collect())
    small = flights.calls_too_small(quotes).select("apiCallId").collect()
    assert per_call.join(spark.createDataFrame(small, "apiCallId string"), "apiCallId").count() == 0


def test_climate_parts_agree_with_score(spark, sf001):
    t = Tables(spark, sf001)
    clim, seoul = t["raw_climate_summary"], t["raw_seoul_weather"]
    score = climate.climate_score(clim, seoul).collect()
    by_key = {(r.country, r.state): r for r in score}
    for r in climate.bad_weather_reason(clim).collect():
        assert by_key[(r.country, r.state)].reasonBad == r.reasonBad
        assert by_key[(r.country, r.state)].score == int(r.score)
    for r in climate.compare_to_seoul(clim, seoul).collect():
        assert by_key[(r.country, r.state)].compareTempSeoul == r.compareTempSeoul
    for r in climate.weather_sentence(clim, seoul).collect():
        assert by_key[(r.country, r.state)].description == r.description
    cohorts = {(r.country, r.state): r.cohort for r in climate.climate_cohorts(clim).collect()}
    for r in climate.weather_penalties(clim).collect():
        assert cohorts[(r.country, r.state)] == r.cohort
        w = by_key[(r.country, r.state)]
        assert math.isclose(r.rainPenalty, w.rainPenalty) and math.isclose(r.snowPenalty, w.snowPenalty)


def test_all_months_equals_each_month(spark, sf001):
    t = Tables(spark, sf001)
    clim, seoul = t["raw_climate_summary"], t["raw_seoul_weather"]
    every = climate.climate_score_all_months(clim, seoul).drop("month")
    for m in (1, 7, 12):
        as_of = datetime(2024, 1, 30, 12)
        one = climate.scored_weather(clim, climate.home_temperature(seoul), as_of, [m]).drop("month")
        got = climate.climate_score_all_months(clim, seoul).where(F.col("month") == m).drop("month")
        assert sorted(got.collect()) == sorted(one.collect())


def test_momentum_is_difference_of_means(spark, odd):
    means = {r.currencyUnit: r for r in queries.recent_rate_means(spark, odd).collect()}
    for r in queries.rate_momentum(spark, odd).collect():
        m = means[r.currencyUnit]
        for got, a, b in ((r.recentNum, m.mv5, m.mv10), (r.monthNum, m.mv10, m.mv20), (r.quarterNum, m.mv20, m.mv60)):
            if a is None or b is None:
                assert got is None
            else:
                assert math.isclose(got, a - b, rel_tol=1e-9, abs_tol=1e-9)


def test_mirror_round_trip(spark, odd, scratch):
    report = {r.table: r.rows for r in jobs.mirror_source_tables(Tables(spark, odd), scratch).collect()}
    for name, rows in report.items():
        src = read_table(spark, odd, name)
        copy = spark.read.parquet(store.resolve(spark, table_path(scratch, name))).select(src.columns)
        assert rows == src.count()
        assert src.exceptAll(copy).count() == 0 and copy.exceptAll(src).count() == 0


def test_compaction_idempotent(spark, odd):
    once = jobs.compact_snapshots(read_table(spark, odd, "weather_snapshots"))
    twice = jobs.compact_snapshots(once)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert once.count() == once.select("weatherId").distinct().count()
