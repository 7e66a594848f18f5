from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tripcast.operators.guards import NotEnoughRows
from tripcast.plans import climate
from tripcast.plans.trips import trip_month_planner
from tripcast.sources.tables import SCHEMAS, read_table

WRITTEN = datetime(2024, 1, 30, 6)


def rows_of(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def quote(i, origin, to, leaves, price, written=WRITTEN):
    return {"rawFlightQuotesId": f"q{i}", "apiCallId": "call", "quoteId": i, "minPrice": price, "queryOriginPlace": origin,
            "queryDestinationPlace": to, "quoteFirstDepartureDate": leaves, "writeDate": written}


@pytest.fixture(scope="module")
def quotes(spark):
    trips = [
        quote(1, "ICN", "CDG", datetime(2024, 3, 28), 300000.9), quote(2, "CDG", "ICN", datetime(2024, 4, 4), 200000.0),
        quote(3, "ICN", "CDG", datetime(2024, 3, 5), 100.0),  # no return a week later
        quote(4, "ICN", "CDG", datetime(2024, 3, 28), 5.0, datetime(2024, 1, 29)),  # written the day before
        quote(5, "ICN", "CDG", datetime(2024, 1, 31), 7.0), quote(6, "CDG", "ICN", datetime(2024, 2, 7), 7.0),  # this month
        quote(7, "ICN", "CDG", datetime(2025, 1, 2), 400000.0), quote(8, "CDG", "ICN", datetime(2025, 1, 9), float("nan")),
    ]
    return rows_of(spark, "raw_flight_quotes", trips + [quote(i, "XXX", "ICN", datetime(2024, 5, 1), 1.0) for i in range(10, 40)])


def test_fares_and_months_of_each_place(spark, sf001, quotes):
    made = datetime(2024, 1, 1)
    places = rows_of(spark, "place_static", [
        {"placeId": "paris", "countryCode": "FR", "airport1": "CDG", "created": made},
        {"placeId": "nowhere", "created": made}])
    rows = read_table(spark, sf001, "raw_climate_summary").limit(0)
    got = trip_month_planner(places, rows, quotes).collect()
    months = [date(2024, m, 1) for m in range(2, 13)] + [date(2025, 1, 1)]
    for place in ("paris", "nowhere"):
        assert sorted(r.month for r in got if r.placeId == place) == months
    assert {(r.placeId, r.month, r.lowestFare) for r in got if r.lowestFare} == {("paris", date(2024, 3, 1), 500000)}
    assert {(r.comfortScore, r.comfortRank, r.rainDays) for r in got} == {(None, None, None)}


def test_comfort_is_that_of_the_monthly_scores(spark, sf001, quotes):
    places = read_table(spark, sf001, "place_static")
    rows, seoul = (read_table(spark, sf001, t) for t in ("raw_climate_summary", "raw_seoul_weather"))
    got = trip_month_planner(places, rows, quotes).collect()
    scores = {(r.country, r.state, r.month): (r.score, r.rainDays) for r in climate.climate_score_all_months(rows, seoul).collect()}
    keys = {r.placeId: (r.countryCode, r.stateCode or "no_state") for r in places.collect()}
    assert len(got) == 12 * len(keys)
    assert any(r.comfortScore is not None for r in got)
    by_place = {}
    for r in got:
        assert (r.comfortScore, r.rainDays) == scores.get((*keys[r.placeId], r.month.month), (None, None))
        by_place.setdefault(r.placeId, []).append(r.comfortScore)
    for r in got:
        if r.comfortScore is not None:
            assert r.comfortRank == 1 + sum(s is not None and s > r.comfortScore for s in by_place[r.placeId])


def test_small_newest_call_fails(spark, sf001, quotes):
    places, rows = (read_table(spark, sf001, t) for t in ("place_static", "raw_climate_summary"))
    with pytest.raises(NotEnoughRows):
        trip_month_planner(places, rows, quotes.where(F.col("quoteId") < 10))
