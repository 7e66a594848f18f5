from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripcast.operators.guards import NotEnoughRows
from tripcast.plans import flights
from tripcast.sources.tables import read_table

SQL = Path(flights.__file__).parent


@pytest.fixture(scope="module")
def quotes(spark, sf001):
    return read_table(spark, sf001, "raw_flight_quotes")


def test_guard_rejects_small_newest_call(spark, quotes):
    newest = flights.latest_flight_call(quotes)
    small = newest.limit(5).unionByName(quotes.where(F.lit(False)))
    with pytest.raises(NotEnoughRows):
        flights.flight_batch_guard(small)
    with pytest.raises(NotEnoughRows):
        flights.flight_fare_summary(small)


def test_latest_call_is_one_call(quotes):
    got = flights.latest_flight_call(quotes)
    assert got.select("apiCallId").distinct().count() == 1
