"""Distinct flight routes over any period, from one small sketch per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_TABLE = "route_sketches"
PERIODS = (1, 7, 30)  # days
SKETCH_BITS = 14  # of the sketches' size; distinct counts are off by about one percent


def daily_route_sketches(quotes: DataFrame) -> DataFrame:
    """``(day, routes)``: a sketch of the routes quoted on each day of writing.

    Sketches merge, so the routes of any period follow from its days without the quotes.
    """
    route = F.concat_ws(">", "queryOriginPlace", "queryDestinationPlace")
    return (quotes.where("writeDate is not null and queryOriginPlace is not null and queryDestinationPlace is not null")
            .groupBy(F.to_date("writeDate").alias("day")).agg(F.hll_sketch_agg(route, SKETCH_BITS).alias("routes")))


def route_counts(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """``(lastDay, days, routes)``: about how many different routes were quoted in the ``days``
    that end with ``lastDay``, for each day with quotes.

    Each day's sketch is repeated for the periods it belongs to, which are as many as their days.
    """
    def last_days(days: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                           lambda later: F.struct(F.lit(days).alias("days"), F.date_add("day", later).alias("lastDay")))

    ends = F.explode(F.flatten(F.array(*map(last_days, periods))))
    spread = sketches.select("routes", ends.alias("period")).select("routes", "period.*")
    return (spread.join(sketches.select(F.col("day").alias("lastDay")), "lastDay")
            .groupBy("lastDay", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes")))
