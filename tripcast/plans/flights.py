"""Flight fare jobs: the newest API call, one-week round trips and fare summaries.

Quotes arrive in API calls.  Fare results come from the newest call: the
greatest ``apiCallId`` among rows written at the newest write time.  An
outbound quote pairs with the cheapest quote leaving its destination exactly
seven days later.  Returns are reduced to one row per (origin, departure)
first, so the pairing is a plain equi-join on a shifted date instead of a
scan of the batch per outbound quote, and a hot airport costs one row per day.

All fare logic is keyed by ``apiCallId`` with a per-call run time, so the same
code builds the newest call's summary and the summary of every past call.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.calendar import day_start, naive_text, sequence_id, stamp_run, ts_literal
from tripcast.functions.numbers import nan_to_null
from tripcast.functions.sentences import FARE_TEMPLATE
from tripcast.operators.guards import NotEnoughRows
from tripcast.operators.ranking import number_rows

HOME_AIRPORT = "ICN"
STAY_DAYS = 7
# Departures strictly between run day + 173 and run day + 188 days.
WINDOW_START_DAYS = 173
WINDOW_END_DAYS = 188
MIN_BATCH_ROWS = 30
FLAT_FARE_SCORE = 100

QUOTE_COLUMNS = ["rawFlightQuotesId", "apiCallId", "quoteId", "minPrice", "direct", "carrierIds",
                 "queryOriginPlace", "queryDestinationPlace", "quoteFirstDepartureDate", "writeDate"]
SUMMARY_COLUMNS = ["flightPriceId", "airportId", "flightPriceTitle", "flightPriceDescription",
                   "flightTodayMinimum", "flightTodayAverage", "score", "created", "dateToShow"]


def call_sizes(quotes: DataFrame) -> DataFrame:
    """One row per call: stored rows (copies included) and newest non-NULL write time."""
    return quotes.groupBy("apiCallId").agg(F.count(F.lit(1)).alias("rows"),
                                           F.max("writeDate").alias("lastWrite"))


def newest_call(quotes: DataFrame) -> DataFrame:
    """One row: the newest write time ``W``, the greatest call id written at ``W`` and its row count.

    A call has a row written at ``W`` exactly when its own newest write is
    ``W``, so the choice is made over one row per call (a hash aggregate that
    combines map-side) instead of comparing structs on every quote.
    """
    best = (call_sizes(quotes).where(F.col("lastWrite").isNotNull())
            .agg(F.max(F.struct("lastWrite", "apiCallId", "rows")).alias("m")))
    return best.where(F.col("m").isNotNull()).select(
        F.col("m.apiCallId").alias("apiCallId"), F.col("m.lastWrite").alias("W"), F.col("m.rows").alias("rows"))


def latest_flight_call(quotes: DataFrame) -> DataFrame:
    """Every stored row of the newest call, copies and off-time rows included.

    The newest call is a one-row aggregate, so broadcasting it is always safe;
    when quotes are stored partitioned by ``apiCallId`` the join prunes files.
    """
    call = newest_call(quotes).select("apiCallId")
    return quotes.join(F.broadcast(call), "apiCallId", "left_semi").select(*QUOTE_COLUMNS)


def newest_batch_stats(quotes: DataFrame) -> DataFrame:
    """One row: the newest call's id, its stored row count and its newest write time."""
    return newest_call(quotes).select("apiCallId", "rows", F.col("W").alias("newestWrite"))


def checked_batch(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS):
    """The newest call's (apiCallId, rows, newestWrite); raises when it has under ``minimum`` rows."""
    row = newest_batch_stats(quotes).first()
    rows = 0 if row is None else row["rows"]
    if rows < minimum:
        raise NotEnoughRows(f"newest API call has {rows} rows, at least {minimum} needed")
    return row


def flight_batch_guard(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """The newest call's id, row count and newest write; raises when it has under ``minimum`` rows.

    The one row the check computes is returned as is, so the quotes are not read twice.
    """
    row = checked_batch(quotes, minimum)
    return quotes.sparkSession.createDataFrame(
        [(row["apiCallId"], row["rows"], row["newestWrite"])],
        "apiCallId string, rows bigint, newestWrite timestamp_ntz")


def timed_latest_call(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """The newest call's rows with its newest write ``_W`` and the run time ``_as_of``."""
    call = newest_call(quotes).select("apiCallId", F.col("W").alias("_W"))
    return quotes.join(F.broadcast(call), "apiCallId").withColumn("_as_of", ts_literal(as_of))  # one row


def timed_usable_calls(quotes: DataFrame, minimum: int) -> DataFrame:
    """All usable calls' rows; each call runs at its own newest write time."""
    calls = usable_calls(quotes, minimum).where("usable").select("apiCallId", F.col("lastWrite").alias("_W"))
    return quotes.join(calls, "apiCallId").withColumn("_as_of", F.col("_W"))


def _fresh_outbound() -> Column:
    return (~F.col("queryDestinationPlace").eqNullSafe(F.lit(HOME_AIRPORT))
            & (F.col("writeDate") > day_start(F.col("_W"))))


def _outbound_filter() -> Column:
    today = F.to_date(F.col("_as_of"))
    return (_fresh_outbound()
            & (F.col("quoteFirstDepartureDate") > F.date_add(today, WINDOW_START_DAYS).cast("timestamp_ntz"))
            & (F.col("quoteFirstDepartureDate") < F.date_add(today, WINDOW_END_DAYS).cast("timestamp_ntz")))


def outbound_quotes(timed: DataFrame) -> DataFrame:
    """Outbound quotes written on the call's last day, departing about six months ahead."""
    return timed.where(_outbound_filter())


def outbound_window_quotes(quotes: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    timed = timed_latest_call(quotes, as_of)
    return outbound_quotes(timed).select(
        "rawFlightQuotesId", "apiCallId", "minPrice", "queryOriginPlace", "queryDestinationPlace",
        "quoteFirstDepartureDate", "writeDate")


def cheapest_returns(batch: DataFrame) -> DataFrame:
    """One row per (call, origin, departure): the lowest real price, NULL when none."""
    return (batch.where(F.col("queryOriginPlace").isNotNull()
                        & F.col("quoteFirstDepartureDate").isNotNull())
            .groupBy(F.col("apiCallId").alias("_ret_call"), F.col("queryOriginPlace").alias("_ret_origin"),
                     F.col("quoteFirstDepartureDate").alias("_ret_departure"))
            .agg(F.min(nan_to_null(F.col("minPrice"))).alias("_ret_price")))


def pair_round_trips(outbound: DataFrame, batch: DataFrame, stay_days: int = STAY_DAYS) -> DataFrame:
    """Each outbound quote with the cheapest return of its call leaving its destination
    exactly ``stay_days`` later; unmatched quotes keep NULL return columns."""
    returns = cheapest_returns(batch)
    back = F.col("quoteFirstDepartureDate") + F.expr(f"INTERVAL {stay_days} DAYS")
    keyed = outbound.withColumn("_back", back)
    cond = [keyed["apiCallId"] == returns["_ret_call"],
            keyed["queryDestinationPlace"] == returns["_ret_origin"],
            keyed["_back"] == returns["_ret_departure"]]
    joined = keyed.join(returns, cond, "left").drop("_ret_call")
    return joined.select(
        "*",
        F.when(F.col("_ret_departure").isNull(),
               F.concat(naive_text(F.col("quoteFirstDepartureDate")), F.lit("no")))
        .otherwise(F.concat_ws("_", naive_text(F.col("quoteFirstDepartureDate")),
                               naive_text(F.col("_ret_departure")))).alias("roundTripDate"),
        (nan_to_null(F.col("minPrice")) + F.col("_ret_price")).alias("roundTripPrice"),
        F.col("queryDestinationPlace").alias("airportId"),
    )


def round_trip_fares(quotes: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One priced (or unpriced) round trip per outbound quote of the newest call."""
    batch = timed_latest_call(quotes, as_of)
    trips = pair_round_trips(outbound_quotes(batch), batch)
    return trips.select("rawFlightQuotesId", "airportId", "roundTripDate", "roundTripPrice")


def fare_stats(trips: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Lowest and mean priced round trip per airport (per extra ``keys``), truncated to won."""
    priced = trips.where(F.col("roundTripPrice").isNotNull() & F.col("airportId").isNotNull())
    stats = priced.groupBy(*keys, "airportId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("roundTripPrice").cast("int").alias("flightTodayMinimum"),
        F.avg("roundTripPrice").cast("int").alias("flightTodayAverage"))
    return stats.withColumn(
        "flightPriceDescription",
        F.format_string(FARE_TEMPLATE, F.col("flightTodayMinimum"), F.col("flightTodayAverage")))


def airport_fare_stats(quotes: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    stats = fare_stats(round_trip_fares(quotes, as_of))
    return stats.select("airportId", "trips", "flightTodayMinimum", "flightTodayAverage",
                        "flightPriceDescription")


def _fare_summary(trips: DataFrame, run: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    stats = fare_stats(trips, keys)
    numbered = number_rows(stats, ["airportId"], partition=list(keys))
    return numbered.select(
        *keys,
        sequence_id("flightPrice", F.col("position"), run).alias("flightPriceId"),
        "airportId", F.lit(None).cast("string").alias("flightPriceTitle"),
        "flightPriceDescription", "flightTodayMinimum", "flightTodayAverage",
        F.lit(FLAT_FARE_SCORE).alias("score"),
        *[v.alias(k) for k, v in stamp_run(run).items()])


def checked_latest_call(quotes: DataFrame, as_of: datetime, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """Like :func:`timed_latest_call`, but raises when the call has under ``minimum`` rows.

    The guard's one row (call id, newest write) enters the plan as literals, so reading
    the batch is a filter on ``apiCallId`` pushed to the scan (partition or row-group
    pruning) instead of a join.
    """
    row = checked_batch(quotes, minimum)
    return (quotes.where(F.col("apiCallId") == F.lit(row["apiCallId"]))
            .withColumn("_W", ts_literal(row["newestWrite"])).withColumn("_as_of", ts_literal(as_of)))


def monthly_lowest_fares(quotes: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """The newest call's lowest one-week round trip per airport and month of departure."""
    batch = checked_latest_call(quotes, as_of, minimum)
    trips = pair_round_trips(batch.where(_fresh_outbound()), batch)
    month = F.trunc("quoteFirstDepartureDate", "month").alias("month")
    return trips.groupBy("airportId", month).agg(F.min("roundTripPrice").cast("int").alias("lowestFare"))


def flight_fare_summary(quotes: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                        minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """Cheapest and mean one-week round trip per airport from the newest call.

    The size guard runs first and fails before anything is produced.
    """
    batch = checked_latest_call(quotes, as_of, minimum)
    trips = pair_round_trips(outbound_quotes(batch), batch)
    return _fare_summary(trips, ts_literal(as_of))


def usable_calls(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """Calls with at least ``minimum`` stored rows and a write time, with ``rows``."""
    return call_sizes(quotes).withColumn(
        "usable", (F.col("rows") >= minimum) & F.col("lastWrite").isNotNull())


def fare_summary_per_call(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """The fare summary of every usable call, each run at its own newest write time."""
    batch = timed_usable_calls(quotes, minimum)
    trips = pair_round_trips(outbound_quotes(batch), batch).withColumn("_run", F.col("_as_of"))
    summary = _fare_summary(trips, F.col("_run"), ("apiCallId", "_run"))
    return summary.select("apiCallId", *SUMMARY_COLUMNS)


def fare_trend_per_airport(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """The lowest priced one-week round trip per airport of every usable call, for fare charts."""
    batch = timed_usable_calls(quotes, minimum)
    outbound = outbound_quotes(batch).where(F.col("queryDestinationPlace").isNotNull())
    trips = pair_round_trips(outbound, batch).where(F.col("roundTripPrice").isNotNull())
    best = F.min(F.struct("roundTripPrice", "quoteFirstDepartureDate"))
    return (trips.groupBy("airportId", "apiCallId", F.col("_W").alias("calledAt")).agg(best.alias("best"))
            .select("airportId", "apiCallId", "calledAt", F.col("best.roundTripPrice").cast("int").alias("lowestFare"),
                    F.col("best.quoteFirstDepartureDate").alias("departure")))


def calls_too_small(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """Calls skipped by :func:`fare_summary_per_call`, with their row counts."""
    return usable_calls(quotes, minimum).where(~F.col("usable")).select("apiCallId", "rows")


def approx_fare_percentiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of one-way prices per route."""
    priced = quotes.select("queryOriginPlace", "queryDestinationPlace",
                           nan_to_null(F.col("minPrice")).alias("price")).where(
        F.col("queryOriginPlace").isNotNull() & F.col("queryDestinationPlace").isNotNull()
        & F.col("price").isNotNull())
    q = priced.groupBy("queryOriginPlace", "queryDestinationPlace").agg(
        F.count(F.lit(1)).alias("quotes"), F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"))
    return q.select("queryOriginPlace", "queryDestinationPlace", "quotes",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_routes(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct routes and departure days per call (HyperLogLog++ sketches)."""
    route = F.when(F.col("queryOriginPlace").isNotNull() & F.col("queryDestinationPlace").isNotNull(),
                   F.xxhash64("queryOriginPlace", "queryDestinationPlace"))
    return quotes.groupBy("apiCallId").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.approx_count_distinct(route, rsd).alias("routes"),
        F.approx_count_distinct(F.to_date("quoteFirstDepartureDate"), rsd).alias("days"))


def departure_day_min_fares(quotes: DataFrame) -> DataFrame:
    """Cheapest outbound quote per destination and departure day in the newest call."""
    batch = latest_flight_call(quotes).select(
        "queryOriginPlace", "queryDestinationPlace", "quoteFirstDepartureDate",
        nan_to_null(F.col("minPrice")).alias("price"))
    rows = batch.where((F.col("queryOriginPlace") == HOME_AIRPORT)
                       & F.col("queryDestinationPlace").isNotNull()
                       & F.col("quoteFirstDepartureDate").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("queryDestinationPlace", F.to_date("quoteFirstDepartureDate").alias("day")).agg(
        F.min("price").alias("minPrice"), F.count(F.lit(1)).alias("quotes"))


def call_stats_from_distinct(distinct_quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """Per-call counts over quotes that are already one row per quote id."""
    outbound = ~F.col("queryDestinationPlace").eqNullSafe(F.lit(HOME_AIRPORT))
    priced = nan_to_null(F.col("minPrice")).isNotNull()
    stats = distinct_quotes.groupBy("apiCallId").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(outbound).alias("outbound"),
        F.count_if(priced).alias("priced"),
        F.min("writeDate").alias("firstWrite"),
        F.max("writeDate").alias("lastWrite"))
    return stats.select("apiCallId", "quotes", "outbound",
                        (F.col("quotes") - F.col("outbound")).alias("inbound"), "priced",
                        "firstWrite", "lastWrite", (F.col("quotes") >= minimum).alias("usable"))


def flight_call_stats(quotes: DataFrame, minimum: int = MIN_BATCH_ROWS) -> DataFrame:
    """Per call: distinct quotes, directions, priced quotes and the write-time span.

    Redelivered copies share an id and are identical, so they collapse in a
    first aggregate on (call, id) before the per-call counts.
    """
    distinct = quotes.dropDuplicates(["apiCallId", "rawFlightQuotesId"])
    return call_stats_from_distinct(distinct, minimum)
