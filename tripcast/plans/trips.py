"""Choosing when to go: travel comfort and fares of each destination by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.calendar import ts_literal
from tripcast.plans.climate import region_scores
from tripcast.plans.destination import place_keys
from tripcast.plans.flights import monthly_lowest_fares

MONTHS_AHEAD = 12


def trip_month_planner(places: DataFrame, climate: DataFrame, quotes: DataFrame,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Comfort and the cheapest one-week round trip of each destination in each of the next
    twelve months.

    Months of a place are ranked by comfort, equal ones alike.  What is not known stays
    NULL.  Fails when the newest API call delivered too few quotes.
    """
    comfort = region_scores(climate).select(
        F.col("country").alias("countryCode"), F.col("state").alias("stateCode"), F.col("month").alias("ofYear"),
        F.col("score").cast("int").alias("comfortScore"),
        F.coalesce(F.col("daysPrecipitationOver00").cast("int"), F.lit(0)).alias("rainDays"))
    fares = monthly_lowest_fares(quotes, as_of).withColumnRenamed("airportId", "airport1")
    this_month = F.trunc(ts_literal(as_of), "month")
    ahead = F.transform(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)), lambda n: F.add_months(this_month, n))
    months = place_keys(places).withColumn("month", F.explode(ahead)).withColumn("ofYear", F.month("month"))
    best_first = Window.partitionBy("placeId").orderBy(F.desc_nulls_last("comfortScore"))
    return (months.join(comfort, ["countryCode", "stateCode", "ofYear"], "left")
            .join(fares, ["airport1", "month"], "left")
            .select("placeId", "month", "comfortScore",
                    F.when(F.col("comfortScore").isNotNull(), F.rank().over(best_first)).alias("comfortRank"),
                    "rainDays", "lowestFare"))
