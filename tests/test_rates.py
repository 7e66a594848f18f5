"""Rate gaps, level shifts and fares in other currencies, on hand-written rows made up for the tests."""

from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from tripcast.plans import fares, rates
from tripcast.sources.tables import SCHEMAS


def rows_of(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def quote(i, unit, at, rate, result=1):
    return {"rawExchangeId": f"r{i:03}", "currencyUnit": unit, "rateDate": at, "basicRate": rate, "result": result}


def test_gaps(spark):
    raw = rows_of(spark, "raw_exchange", [
        quote(1, "USD", datetime(2024, 1, 24, 9), "1,300"), quote(2, "USD", datetime(2024, 1, 24, 9), "1,301"),
        quote(3, "USD ", datetime(2024, 1, 27, 23, 59), "1302"), quote(4, "USD", datetime(2024, 1, 27, 1), "1303"),
        quote(5, "USD", datetime(2024, 1, 25), "n/a"), quote(6, "USD", datetime(2024, 1, 26), "1", result=2),
        quote(7, "USD", datetime(2024, 2, 1), "9"), quote(8, "EUR", datetime(2024, 1, 30, 23), "5"), quote(9, "XXX", None, "5")])
    got = rates.currency_gap_days(raw, datetime(2024, 1, 30, 12)).orderBy("firstDay").collect()
    assert [tuple(r) for r in got] == [("USD", date(2024, 1, 25), date(2024, 1, 26), 2, 1301.0, 1303.0),
                                       ("USD", date(2024, 1, 28), date(2024, 1, 30), 3, 1302.0, None)]


def total(values, starts, penalty):
    return sum(((v := values[a:b]) - v.mean()).dot(v - v.mean()) + penalty for a, b in zip(starts, [*starts[1:], len(values)]))


@pytest.mark.parametrize("seed", range(20))
def test_cuts_cost_least_of_all(seed):
    random = np.random.default_rng(seed)
    values = 7 + np.repeat(random.normal(size=4), random.integers(1, 4, 4))
    values += random.normal(scale=0.1, size=len(values))
    penalty = random.choice([0.001, 0.02, 0.3])
    every = (total(values, [0, *cuts], penalty) for n in range(len(values)) for cuts in combinations(range(1, len(values)), n))
    assert total(values, rates.cheapest_cuts(values, penalty), penalty) == pytest.approx(min(every))


def test_level_shifts(spark):
    days = [quote(i, "JPY(100)", datetime(2023, 5, 1 + i), "900" if i < 5 else "1,100") for i in range(10)]
    got = rates.rate_level_shifts(rows_of(spark, "raw_exchange", [*days, quote(20, "EUR", datetime(2023, 5, 1), "0")])).orderBy("firstDay").collect()
    assert [tuple(r)[:4] for r in got] == [("JPY(100)", date(2023, 5, 1), date(2023, 5, 5), 5), ("JPY(100)", date(2023, 5, 6), date(2023, 5, 10), 5)]
    assert [got[0].level, got[1].level, got[1].change] == pytest.approx([900, 1100, 2 / 9]) and got[0].change is None


def test_local_prices(spark):
    def fare(i, to, price, at, origin="ICN"):
        return {"rawFlightQuotesId": f"q{i}", "apiCallId": "c", "minPrice": price, "queryOriginPlace": origin,
                "queryDestinationPlace": to, "writeDate": at}

    place = lambda i, unit: {"placeId": f"p{i}", "created": datetime(2023, 1, 1), "airport1": "NRT", "currencyUnit": unit}
    raw = rows_of(spark, "raw_exchange", [
        quote(1, "jpy(100)", datetime(2024, 1, 1, 9), "800"), quote(2, "JPY(100)", datetime(2024, 1, 3, 9), "900"),
        quote(3, "JPY(100)", datetime(2024, 1, 3, 9), "1000"), quote(4, "JPY(100)", datetime(2024, 1, 3, 10), "0")])
    quotes = rows_of(spark, "raw_flight_quotes", [
        fare(1, "NRT", 8000.0, datetime(2024, 1, 2)), fare(1, "NRT", 8000.0, datetime(2024, 1, 2)),
        fare(2, "ICN", 5000.0, datetime(2024, 1, 3, 9), "NRT"), fare(3, "NRT", 1.0, datetime(2023, 12, 31)),
        fare(4, "NRT", float("nan"), datetime(2024, 1, 5)), fare(5, "CDG", 1.0, datetime(2024, 1, 5)), fare(6, None, 1.0, None)])
    places = rows_of(spark, "place_static", [place(1, " jpy(100)"), place(2, "JPY(100)"), place(3, "AAA"), place(4, " "), place(5, None)])
    got = fares.fare_in_local_currency(quotes, raw, places).orderBy("rawFlightQuotesId").collect()
    unit = "JPY(100)"
    assert [tuple(r) for r in got] == [
        ("q1", "NRT", unit, 800.0, 1000.0), ("q2", "NRT", unit, 1000.0, 500.0), ("q3", "NRT", unit, None, None),
        ("q4", "NRT", unit, 1000.0, None), ("q5", "CDG", None, None, None), ("q6", None, None, None, None)]
