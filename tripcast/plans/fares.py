"""Further views of flight fares: other currencies, flexible stays, totals and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.numbers import nan_to_null
from tripcast.operators.ranking import latest_per_key
from tripcast.plans import flights
from tripcast.plans.flights import HOME_AIRPORT
from tripcast.plans.rates import usable_quotes

CURRENCY_COLUMNS = ["rawFlightQuotesId", "airportId", "unit", "rate", "localPrice"]


def airport_currencies(places: DataFrame) -> DataFrame:
    """``(airportId, unit)``: the currency of most places that an airport serves, ties to the first by name."""
    unit = F.upper(F.trim("currencyUnit"))
    counts = (places.select(F.col("airport1").alias("airportId"), unit.alias("unit")).where("airportId is not null and unit != ''")
              .groupBy("airportId", "unit").agg(F.count("*").alias("places")))
    return latest_per_key(counts, ["airportId"], [F.desc("places"), "unit"]).select("airportId", "unit")


def rates_as_written(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """``fares`` (``rawFlightQuotesId``, ``unit``, ``at``) with each unit's newest rate at that time.

    Fares and rates are put in order within a unit's day, so a busy currency is worked on by
    as many tasks as it has days.  A fare before its day's first rate takes the last one of
    earlier days, found over one row per unit and day.
    """
    quotes = rates.select("unit", F.col("rateDate").alias("at"), F.lit(False).alias("fare"), F.col("rawExchangeId").alias("id"), "rate")
    asked = fares.select("unit", "at", F.lit(True).alias("fare"), F.col("rawFlightQuotesId").alias("id"),
                         F.lit(None).cast("double").alias("rate"))
    events = quotes.unionByName(asked).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("unit", "day").orderBy("at", "fare", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("unit").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max(F.when(~F.col("fare"), F.struct("at", "id", "rate")))
    carried = (events.groupBy("unit", "day").agg(newest["rate"].alias("closing"))
               .select("unit", "day", F.last("closing", ignorenulls=True).over(before).alias("carried")))
    return (events.withColumn("today", F.last("rate", ignorenulls=True).over(so_far)).where("fare")
            .join(carried, ["unit", "day"])
            .select(F.col("id").alias("rawFlightQuotesId"), F.coalesce("today", "carried").alias("rate")))


def fare_in_local_currency(quotes: DataFrame, raw_exchange: DataFrame, places: DataFrame) -> DataFrame:
    """Every fare in its destination's currency, at the rate known when the fare was written.

    A unit such as ``JPY(100)`` is quoted per 100, so its price counts 100 times.  What can't
    be found is NULL, and every fare keeps its row.
    """
    airport = F.when(F.col("queryDestinationPlace") == HOME_AIRPORT, F.col("queryOriginPlace")).otherwise(F.col("queryDestinationPlace"))
    fares = (quotes.dropDuplicates(["rawFlightQuotesId"])
             .select("rawFlightQuotesId", airport.alias("airportId"), F.col("writeDate").alias("at"), nan_to_null(F.col("minPrice")).alias("price"))
             .join(airport_currencies(places), "airportId", "left"))
    rates = usable_quotes(raw_exchange).where("rate > 0").withColumn("unit", F.upper("unit"))
    found = rates_as_written(fares.where("unit is not null and at is not null"), rates)
    per = F.coalesce(F.regexp_extract("unit", r"\((\d+)\)", 1).try_cast("double"), F.lit(1.0))
    return (fares.join(found, "rawFlightQuotesId", "left")
            .withColumn("localPrice", F.col("price") / F.col("rate") * per).select(*CURRENCY_COLUMNS))


def flexible_stay_fares(quotes: DataFrame, shortest: int = flights.STAY_DAYS, longest: int = flights.STAY_DAYS + 3,
                        minimum: int = flights.MIN_BATCH_ROWS) -> DataFrame:
    """The newest call's cheapest round trip per destination and departure day, for stays of
    ``shortest`` to ``longest`` days.

    Both legs become one row per airport and day, each outbound day is repeated for its few
    possible return days, and the range join is an equi-join on the day.
    """
    legs = (flights.checked_latest_call(quotes, DEFAULT_AS_OF, minimum)
            .select("queryOriginPlace", "queryDestinationPlace", F.to_date("quoteFirstDepartureDate").alias("day"),
                    nan_to_null(F.col("minPrice")).alias("price")).where("day is not null and price is not null"))
    out = (legs.where(F.col("queryDestinationPlace") != HOME_AIRPORT)
           .groupBy(F.col("queryDestinationPlace").alias("airportId"), F.col("day").alias("departureDay")).agg(F.min("price").alias("there")))
    back = (legs.where(F.col("queryOriginPlace").isNotNull())
            .groupBy(F.col("queryOriginPlace").alias("airportId"), "day").agg(F.min("price").alias("back")))
    trips = (out.withColumn("stayDays", F.explode(F.sequence(F.lit(shortest), F.lit(longest))))
             .withColumn("day", F.date_add("departureDay", F.col("stayDays"))).join(back, ["airportId", "day"])
             .withColumn("price", F.col("there") + F.col("back")))
    return (trips.groupBy("airportId", "departureDay")
            .agg(F.min(F.struct("price", "stayDays")).alias("best"),
                 F.min(F.when(F.col("stayDays") == shortest, F.col("price"))).alias("shortestStayPrice"))
            .select("airportId", "departureDay", "best.price", "best.stayDays", "shortestStayPrice"))


TOTALS = ["airportId", "month", "direct"]


def fare_totals(quotes: DataFrame) -> DataFrame:
    """Outbound fares by airport, month of departure and direct flight, with all subtotals.

    The finest groups are counted first; the cube adds them up, so its eight copies are made
    of a few rows per airport and not of every quote.
    """
    rows = (quotes.dropDuplicates(["rawFlightQuotesId"])
            .select(F.col("queryDestinationPlace").alias("airportId"), F.trunc("quoteFirstDepartureDate", "month").alias("month"),
                    "direct", nan_to_null(F.col("minPrice")).alias("price"))
            .where((F.col("airportId") != HOME_AIRPORT) & F.col("month").isNotNull() & F.col("price").isNotNull()))
    finest = rows.groupBy(*TOTALS).agg(F.count("*").alias("n"), F.min("price").alias("low"), F.sum("price").alias("sum"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in TOTALS])
    return (finest.cube(*TOTALS)
            .agg(chosen.alias("chosen"), F.sum("n").alias("quotes"), F.min("low").alias("lowestFare"),
                 (F.sum("sum") / F.sum("n")).alias("meanFare"))
            .where("quotes > 0")  # an empty table has no total either
            .select(F.when(F.col("chosen") == "", "all").otherwise(F.col("chosen")).alias("groupedBy"), *TOTALS, "quotes",
                    "lowestFare", "meanFare"))


MONTH_DAYS = 30


def fare_score(quotes: DataFrame, minimum: int = flights.MIN_BATCH_ROWS) -> DataFrame:
    """Each airport's fare in the newest call, scored against its own past fares.

    100 less the percentage by which the lowest fare exceeds the mean of its earlier lowest
    fares, in whole numbers: ``(200 * sum - 100 * fare * n) / sum``.  Raises when the newest
    call has under ``minimum`` rows.
    """
    call = flights.checked_batch(quotes, minimum)["apiCallId"]
    summary = flights.fare_summary_per_call(quotes, minimum)
    current = summary.where(F.col("apiCallId") == call).select(
        "airportId", "flightTodayMinimum", "flightTodayAverage", "created", "dateToShow")
    past = (summary.select("airportId", "apiCallId", F.col("flightTodayMinimum").alias("low"), F.col("flightTodayAverage").alias("mean"),
                           F.col("created").alias("then")))
    old = F.col("then") <= F.col("created") - F.expr(f"INTERVAL {MONTH_DAYS} DAYS")
    seen = (current.join(past, "airportId", "left")
            .groupBy(*current.columns)
            .agg(F.max(F.when(old, F.struct("then", "apiCallId", "low", "mean"))).alias("monthAgo"),
                 F.sum(F.when(F.col("then") < F.col("created"), F.col("low").cast("decimal(20, 0)"))).alias("total"),
                 F.count_if(F.col("then") < F.col("created")).alias("n")))
    dearer = (F.col("total") > 0) & (F.col("flightTodayMinimum") * F.col("n").cast("decimal(20, 0)") > F.col("total"))
    score = F.when(dearer, F.expr("(200 * total - 100 * flightTodayMinimum * cast(n as decimal(20, 0))) div total")).otherwise(100)
    return seen.select("airportId", "flightTodayMinimum", "flightTodayAverage", F.col("monthAgo.low").alias("flightMonthAgoMinimum"),
                       F.col("monthAgo.mean").alias("flightMonthAgoAverage"), score.cast("int").alias("score"), "created", "dateToShow")
