"""Results must not depend on row order or partitioning; scores stay at or below 100; ids are unique."""

from pyspark.sql import functions as F

from tripcast.plans import climate, destination, exchange, flights
from tripcast.sources.tables import Tables


def shuffled(df, n):
    return df.repartition(n, F.rand(seed=n)).sortWithinPartitions(F.rand(seed=n + 1))


def test_order_and_partitioning_do_not_matter(spark, odd):
    t = Tables(spark, odd)
    for n in (1, 7):
        s = Tables(spark, odd).with_frames(**{name: shuffled(t[name], n) for name in (
            "raw_exchange", "raw_flight_quotes", "raw_climate_summary", "raw_seoul_weather",
            "place_static", "weather_snapshots", "exchange_snapshots", "fare_snapshots")})
        pairs = [
            (exchange.exchange_summary(t["raw_exchange"]), exchange.exchange_summary(s["raw_exchange"])),
            (flights.flight_fare_summary(t["raw_flight_quotes"]), flights.flight_fare_summary(s["raw_flight_quotes"])),
            (climate.climate_score(t["raw_climate_summary"], t["raw_seoul_weather"]),
             climate.climate_score(s["raw_climate_summary"], s["raw_seoul_weather"])),
            (destination.destination_score(t["place_static"], t["weather_snapshots"], t["exchange_snapshots"],
                                           t["fare_snapshots"]),
             destination.destination_score(s["place_static"], s["weather_snapshots"], s["exchange_snapshots"],
                                           s["fare_snapshots"])),
        ]
        for a, b in pairs:
            assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_scores_bounded_and_ids_unique(spark, odd):
    t = Tables(spark, odd)
    ex = exchange.exchange_summary(t["raw_exchange"])
    we = climate.climate_score(t["raw_climate_summary"], t["raw_seoul_weather"])
    de = destination.destination_score(t["place_static"], t["weather_snapshots"], t["exchange_snapshots"],
                                       t["fare_snapshots"])
    for df, id_col in ((ex, "exchangeId"), (we, "weatherId"), (de, "placeMainDescId")):
        assert df.where(F.col("score") > 100).count() == 0
        assert df.select(id_col).distinct().count() == df.count()
