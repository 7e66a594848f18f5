"""Destination jobs: newest stored scores per key, lookups, imputation and the blend.

Each destination looks up the newest stored weather result for its region
and next month, the newest exchange result for its three-letter currency code
and the newest fare result for its main airport.  Missing exchange and fare
scores become 100; a missing weather score becomes the mean over matched
destinations.  The blend is 0.2 * exchange + 0.6 * weather + 0.2 * fare,
truncated.

The score tables are snapshots appended by daily runs; "newest" is the
greatest ``created``, then the greatest id.  Everything can also be keyed by a
display ``day`` so past days are recomputed in one job (see
:func:`destination_score_history`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.calendar import month_after, sequence_id, stamp_run, ts_literal
from tripcast.functions.numbers import strip_outer
from tripcast.operators.ranking import latest_per_key, number_rows_distributed

DEFAULT_SCORE = 100.0
WEIGHTS = (("exchange", 0.2), ("weather", 0.6), ("fare", 0.2))
NO_STATE = "no_state"
PLACE_PREFIX = "placeMainDesc"


def _newest(created: str, id_col: str) -> list[Column]:
    return [F.col(created).desc(), F.col(id_col).desc()]


def currency_code(unit: Column) -> Column:
    return F.substring(unit, 1, 3)


def next_month_of(as_of: Column) -> Column:
    return F.month(F.add_months(as_of, 1))


def latest_weather(weather: DataFrame, by: Sequence[str] = (), month: Column | int | None = None) -> DataFrame:
    rows = weather.where(F.col("month") == (F.lit(month) if isinstance(month, int) else month))
    return latest_per_key(rows, [*by, "country", "state"], _newest("created", "weatherId"))


def latest_weather_per_region(weather: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest stored next-month weather row per region."""
    return latest_weather(weather, month=month_after(as_of)).select(
        "country", "state", "weatherId", "score", "created")


def latest_exchange(exchange: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    coded = exchange.where(F.col("currencyUnit").isNotNull()) \
        .withColumn("code", currency_code(F.col("currencyUnit")))
    return latest_per_key(coded, [*by, "code"], _newest("created", "exchangeId"))


def latest_exchange_per_code(exchange: DataFrame) -> DataFrame:
    """Newest stored exchange row per three-letter code ('JPY' and 'JPY(100)' compete)."""
    return latest_exchange(exchange).select("code", "currencyUnit", "exchangeId", "score", "created")


def latest_fare(fare: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return latest_per_key(fare.where(F.col("airportId").isNotNull()), [*by, "airportId"],
                          _newest("created", "flightPriceId"))


def latest_fare_per_airport(fare: DataFrame) -> DataFrame:
    return latest_fare(fare).select("airportId", "flightPriceId", "score", "flightTodayMinimum",
                                    "flightTodayAverage", "created")


def place_keys(places: DataFrame) -> DataFrame:
    return places.select("placeId", "countryCode",
                         F.coalesce(F.col("stateCode"), F.lit(NO_STATE)).alias("stateCode"),
                         "currencyUnit", "airport1")


def lookup_scores(places: DataFrame, weather: DataFrame, exchange: DataFrame, fare: DataFrame,
                  by: Sequence[str] = ()) -> DataFrame:
    """Places with the three looked-up scores and whether each lookup found a row.

    ``weather``, ``exchange`` and ``fare`` are already one row per key (per
    ``by``); they are bounded by the number of regions, codes and airports, so
    adaptive execution broadcasts them when they are small.
    """
    w = weather.select(*by, F.col("country").alias("countryCode"), F.col("state").alias("stateCode"),
                       F.col("score").alias("weatherScore"), F.lit(True).alias("_w"))
    e = exchange.select(*by, F.col("code").alias("currencyUnit"),
                        F.col("score").alias("exchangeScore"), F.lit(True).alias("_e"))
    f = fare.select(*by, F.col("airportId").alias("airport1"),
                    F.col("score").alias("fareScore"), F.lit(True).alias("_f"))
    out = (places.join(w, [*by, "countryCode", "stateCode"], "left")
           .join(e, [*by, "currencyUnit"], "left")
           .join(f, [*by, "airport1"], "left"))
    return out.select(*by, "placeId", "weatherScore", "exchangeScore", "fareScore",
                      F.col("_w").isNull().alias("noWeather"), F.col("_e").isNull().alias("noExchange"),
                      F.col("_f").isNull().alias("noFare"))


def _lookups_at(places: DataFrame, weather: DataFrame, exchange: DataFrame, fare: DataFrame,
                as_of: datetime) -> DataFrame:
    return lookup_scores(place_keys(places), latest_weather(weather, month=month_after(as_of)),
                         latest_exchange(exchange), latest_fare(fare))


def place_lookup_scores(places, weather, exchange, fare, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _lookups_at(places, weather, exchange, fare, as_of).select(
        "placeId", "weatherScore", "exchangeScore", "fareScore")


def destination_key_coverage(places, weather, exchange, fare, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    looked = _lookups_at(places, weather, exchange, fare, as_of)
    flags = ["noWeather", "noExchange", "noFare"]
    return looked.select("placeId", *flags,
                         sum(F.col(c).cast("int") for c in flags).cast("int").alias("missing"))


def impute(looked: DataFrame, by: Sequence[str] = (), fail_without_weather: bool = True) -> DataFrame:
    """Fill exchange and fare with 100 and weather with the mean matched weather score.

    Without ``by`` the mean is a scalar subquery and the job fails when no
    place has a weather score; with ``by`` it is one row per key, and keys
    without any weather score yield no rows.
    """
    if by:
        means = looked.groupBy(*by).agg(F.avg("weatherScore").alias("_mean"))
        joined = looked.join(means, list(by)).where(F.col("_mean").isNotNull())
    else:
        mean = looked.select(F.avg("weatherScore")).scalar()
        if fail_without_weather:
            mean = F.coalesce(mean, F.raise_error(F.lit("no destination has a weather score")).cast("double"))
        joined = looked.withColumn("_mean", mean)
    return joined.select(
        *by, "placeId",
        F.coalesce(F.col("exchangeScore").cast("double"), F.lit(DEFAULT_SCORE)).alias("exchange"),
        F.coalesce(F.col("weatherScore").cast("double"), F.col("_mean")).alias("weather"),
        F.coalesce(F.col("fareScore").cast("double"), F.lit(DEFAULT_SCORE)).alias("fare"))


def blend(filled: DataFrame) -> DataFrame:
    """raw = exchange*0.2 + weather*0.6 + fare*0.2 in double, left to right; score truncates it."""
    raw = None
    for name, weight in WEIGHTS:
        term = F.col(name) * F.lit(weight)
        raw = term if raw is None else raw + term
    return filled.withColumn("raw", raw).withColumn("score", F.col("raw").cast("int"))


def impute_weather_score(places, weather, exchange, fare, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return impute(_lookups_at(places, weather, exchange, fare, as_of))


def weighted_destination_score(places, weather, exchange, fare, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return blend(impute_weather_score(places, weather, exchange, fare, as_of)).select("placeId", "raw", "score")


def place_positions(places: DataFrame) -> DataFrame:
    """1..n positions of places by ``placeId``, numbered without a single-task window."""
    return number_rows_distributed(places.select("placeId"), "placeId")


def place_sequence_ids(places: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       prefix: str = PLACE_PREFIX) -> DataFrame:
    return place_positions(places).select(
        "placeId", sequence_id(prefix, F.col("position"), as_of).alias("id"))


def destination_score(places, weather, exchange, fare, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One blended integer score per destination, stamped for the run at ``as_of``.

    Fails when no destination has a weather score.
    """
    scored = blend(impute_weather_score(places, weather, exchange, fare, as_of))
    ids = place_positions(places)
    return scored.join(ids, "placeId").select(
        sequence_id(PLACE_PREFIX, F.col("position"), as_of).alias("placeMainDescId"),
        "placeId", "score", *[v.alias(k) for k, v in stamp_run(as_of).items()])


def _visible_days(snap: DataFrame, first: date, last: date, keys: Sequence[str],
                  order: list[Column]) -> DataFrame:
    """Repeat snapshot rows for every day whose noon is at or after their ``created``.

    A row stored by the first day's noon that is not the newest of its key
    then is beaten by that newest row on every later day, so only the newest
    row per key as of the first day and the rows stored afterwards are
    repeated: the work follows keys and new rows, not the whole history.
    """
    noon_first = ts_literal(datetime.combine(first, time(12)))
    noon_last = ts_literal(datetime.combine(last, time(12)))
    stored = snap.where(F.col("created") <= noon_last)
    base = latest_per_key(stored.where(F.col("created") <= noon_first), keys, order)
    candidates = base.unionByName(stored.where(F.col("created") > noon_first))
    start = F.greatest(F.lit(first), F.to_date(
        F.col("created") + F.expr("INTERVAL 12 HOURS") - F.expr("INTERVAL 1 MICROSECOND")))
    return candidates.withColumn("day", F.explode(F.sequence(start, F.lit(last))))


def destination_score_history(places, weather, exchange, fare, first: date = date(2023, 12, 1),
                              last: date = date(2024, 1, 30)) -> DataFrame:
    """Destination scores as shown at noon of each day in [first, last], from snapshots stored by then.

    Snapshot rows are repeated for the days they were visible and every
    lookup is keyed by day, so all days are one job.  Days where no place has
    a weather score give no rows.
    """
    noon = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    coded = (exchange.where(F.col("currencyUnit").isNotNull())
             .withColumn("code", currency_code(F.col("currencyUnit"))))
    w = latest_weather(_visible_days(weather.where(F.col("month").isNotNull()), first, last,
                                     ["country", "state", "month"], _newest("created", "weatherId")),
                       ["day"], month=next_month_of(noon))
    e = latest_exchange(_visible_days(coded, first, last, ["code"], _newest("created", "exchangeId"))
                        .drop("code"), ["day"])
    f = latest_fare(_visible_days(fare.where(F.col("airportId").isNotNull()), first, last, ["airportId"],
                                  _newest("created", "flightPriceId")), ["day"])
    place_days = place_keys(places).withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    looked = lookup_scores(place_days, w, e, f, ["day"])
    scored = blend(impute(looked, ["day"]))
    ids = place_positions(places)
    as_of = noon
    return scored.join(ids, "placeId").select(
        "day", sequence_id(PLACE_PREFIX, F.col("position"), as_of).alias("placeMainDescId"),
        "placeId", "score", *[v.alias(k) for k, v in stamp_run(as_of).items()])


def daily_latest_exchange_scores(exchange: DataFrame) -> DataFrame:
    """Per currency and display day, the score users saw (newest row of that day)."""
    rows = exchange.where(F.col("currencyUnit").isNotNull())
    return latest_per_key(rows, ["currencyUnit", "dateToShow"], _newest("created", "exchangeId")).select(
        "currencyUnit", "dateToShow", "score", "todayRate", "created")


def stale_snapshot_keys(weather: DataFrame, exchange: DataFrame, fare: DataFrame,
                        as_of: datetime = DEFAULT_AS_OF, limit_days: int = 3) -> DataFrame:
    """Keys whose newest stored row is more than ``limit_days`` older than ``as_of``."""
    run = ts_literal(as_of)
    keyed = [
        weather.where(F.col("country").isNotNull() & F.col("state").isNotNull())
        .select(F.lit("weather").alias("source"), F.concat_ws("|", "country", "state").alias("key"), "created"),
        exchange.where(F.col("currencyUnit").isNotNull())
        .select(F.lit("exchange").alias("source"), F.col("currencyUnit").alias("key"), "created"),
        fare.where(F.col("airportId").isNotNull())
        .select(F.lit("fare").alias("source"), F.col("airportId").alias("key"), "created"),
    ]
    rows = keyed[0].unionByName(keyed[1]).unionByName(keyed[2]).where(F.col("created") <= run)
    newest = rows.groupBy("source", "key").agg(F.max("created").alias("newest"))
    return (newest.where(F.col("newest") < run - F.expr(f"INTERVAL {int(limit_days)} DAYS"))
            .select("source", "key", "newest",
                    F.expr(f"timestampdiff(DAY, newest, TIMESTAMP_NTZ '{as_of:%Y-%m-%d %H:%M:%S}')")
                    .cast("int").alias("ageDays")))


def destination_rank_daily(places, weather, exchange, fare, first: date = date(2023, 12, 1),
                           last: date = date(2024, 1, 30)) -> DataFrame:
    """Destinations ranked by blended score for each display day, best first (ties by
    placeId), with the previous day's rank and the movement since then."""
    history = destination_score_history(places, weather, exchange, fare, first, last)
    ranked = history.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("score").desc(), F.col("placeId"))).cast("int"))
    before = Window.partitionBy("placeId").orderBy("day")
    previous = F.when(F.lag("day").over(before) == F.date_sub("day", 1), F.lag("rank").over(before))
    return (ranked.withColumn("previousRank", previous)
            .select("day", "placeId", "score", "rank", "previousRank",
                    (F.col("previousRank") - F.col("rank")).alias("movement")))


def destination_overview(places, weather, exchange, fare, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each destination's titles, score and newest stored texts and figures.

    Texts come from the same snapshot rows as the scores.  A missing score has a default;
    a missing text stays NULL.  Fails when no destination has a weather score.
    """
    w = latest_weather(weather, month=month_after(as_of)).select(
        F.col("country").alias("countryCode"), F.col("state").alias("stateCode"),
        F.col("description").alias("weatherDescription"), "rainDays", "placeAverage")
    e = latest_exchange(exchange).select(
        "code", F.col("currencyUnit").alias("rateUnit"), "rateDescription", "todayRate", "weekAgoRate", "monthAgoRate")
    f = latest_fare(fare).select("airportId", "flightPriceDescription", "flightTodayMinimum", "flightTodayAverage")
    titles = places.select("placeId", "countryName", "titleKor", strip_outer(F.col("titleEng")).alias("titleEng"))
    keys = place_keys(places).withColumnsRenamed({"currencyUnit": "code", "airport1": "airportId"})
    texts = (keys.join(w, ["countryCode", "stateCode"], "left").join(e, "code", "left").join(f, "airportId", "left")
             .drop("countryCode", "stateCode", "code", "airportId"))
    scores = weighted_destination_score(places, weather, exchange, fare, as_of).select("placeId", "score")
    return (titles.join(scores, "placeId").join(texts, "placeId")
            .select("*", *[v.alias(k) for k, v in stamp_run(as_of).items()]))


def overview_as_of(places, weather, exchange, fare, as_of: datetime) -> DataFrame:
    """:func:`destination_overview` from only what was stored by ``as_of``; empty if no place had a weather score."""
    tables = [t.where(F.col("created") <= ts_literal(as_of)) for t in (places, weather, exchange, fare)]
    overview = destination_overview(*tables, as_of)
    scored = place_lookup_scores(*tables, as_of).where(F.col("weatherScore").isNotNull())
    return overview.limit(0) if scored.isEmpty() else overview


def overview_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per place that differs between two overviews: added, removed, or changed in which columns."""
    old, new = earlier.alias("old"), later.alias("new")
    values = [c for c in later.columns if c not in ("placeId", "created", "dateToShow")]
    added, removed = F.col("old.placeId").isNull(), F.col("new.placeId").isNull()
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values]))
    return (old.join(new, F.col("old.placeId") == F.col("new.placeId"), "full")
            .select(F.coalesce("new.placeId", "old.placeId").alias("placeId"),
                    F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
                    F.when(~added & ~removed, differ).alias("changedColumns"),
                    F.col("old.score").alias("oldScore"), F.col("new.score").alias("newScore"))
            .where((F.col("change") != "changed") | (F.size("changedColumns") > 0)))
