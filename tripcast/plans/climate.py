"""Climate jobs: monthly climatology, comfort penalties, scores and weather text.

A region is a (country, state) pair.  Its score for a target month comes from
the long-run means of its station-months in that calendar month since the
cutoff, judged against thresholds that depend on whether the region is
tropical.  The home city's current temperature adds a comparison sentence.

All twelve months come from one aggregate keyed by month; the next-month job
is the same plan filtered to one month, which Catalyst pushes below the
aggregate and the window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.calendar import month_after, sequence_id, stamp_run, ts_literal
from tripcast.functions.numbers import exact_mean, hinge_above, hinge_below, mean_of_available
from tripcast.functions.sentences import (
    COMFORT_BEST, COMFORT_BY_REASON, COMFORT_FINE, COMPARISON, WEATHER_LEAD, WEATHER_TITLE,
)
from tripcast.operators.guards import MissingInput
from tripcast.operators.ranking import number_rows
from tripcast.sources.tables import CLIMATE_MEASURES, SCORED_MEASURES

CUTOFF = datetime(2016, 12, 30)
MISSING_MARKER = -999.0
# Tropical regions: by country code, or by state code.
TROPICAL_COUNTRIES = ["ID", "TH", "VM", "MY", "LA", "SG"]
TROPICAL_STATES = ["HI", "GU"]

# Comfort penalties: (measure, rule, tropical threshold, normal threshold) per
# penalty, and the divisor (tropical, normal) applied to the penalty's sum.
PENALTIES = {
    "highTempPenalty": ([("averageMaxTemp", ">", 31, 24), ("averageMonthlyTemp", ">", 28, 18),
                         ("daysMaxTempOver32", ">", 10, 12), ("maxTempMonth", ">", 34, 31)],
                        (1, 2)),
    "lowTempPenalty": ([("averageMinTemp", "<", 16, 12), ("averageMonthlyTemp", "<", 20, 12),
                        ("daysMinTempUnder00", ">", 1, 25), ("minTempMonth", "<", 13, 0)],
                       (1, 1)),
    "rainPenalty": ([("daysPrecipitationOver25", ">", 10, 16),
                     ("highestDailyPrecipitation", ">", 34, 34),
                     ("totalMonthlyPrecipitation", ">", 120, 108)],
                    (50, 100)),
    "snowPenalty": ([("daysSnowDepthOver25", ">", 0, 17), ("daysSnowFallOver25", ">", 0, 3),
                     ("highestDailySnowDepth", ">", 0, 2), ("highestDailySnowFall", ">", 0, 14),
                     ("totalMonthlySnowfall", ">", 0, 21)],
                    (50, 100)),
}
GOOD_SCORE = 80
BEST_SCORE = 90
REASON_THRESHOLD = 10
# Bad-weather reasons in priority order: the first penalty of at least 10 names the reason.
REASON_PRIORITY = [("rainPenalty", "rain"), ("snowPenalty", "snow"),
                   ("highTempPenalty", "tempHigh"), ("lowTempPenalty", "tempLow")]
COMPARE_BAND = 3.0

WEATHER_COLUMNS = ["weatherId", "country", "state", "month", "score", "rainDays", "placeAverage",
                   "seoulToday", "lowTempPenalty", "highTempPenalty", "snowPenalty", "rainPenalty",
                   "reasonBad", "compareTempSeoul", "title", "description", "created", "dateToShow"]


def climate_rows_since_cutoff(climate: DataFrame) -> DataFrame:
    """Station-month rows strictly after the cutoff, with calendar month and year."""
    return (climate.where(F.col("measureDate") > ts_literal(CUTOFF))
            .select("rawWeatherGlobalSummaryId", "station", "country", "state", "measureDate",
                    F.month("measureDate").alias("month"), F.year("measureDate").alias("year")))


def _region_rows(climate: DataFrame) -> DataFrame:
    return (climate.where((F.col("measureDate") > ts_literal(CUTOFF))
                          & F.col("country").isNotNull() & F.col("state").isNotNull())
            .withColumn("month", F.month("measureDate")))


def climatology(climate: DataFrame, measures: list[str] = SCORED_MEASURES) -> DataFrame:
    """Mean of each measure per (country, state, month) since the cutoff.

    Means are exact (fixed-point sums), so scores do not depend on row order.
    Groups where every one of the 23 measures is NULL on every row are dropped.
    """
    any_measure = F.greatest(*[F.col(m).isNotNull() for m in CLIMATE_MEASURES])
    agg = _region_rows(climate).groupBy("country", "state", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(any_measure).alias("_any"),
        *[exact_mean(F.col(m)).alias(m) for m in measures])
    return agg.where("_any").drop("_any")


def monthly_climatology(climate: DataFrame) -> DataFrame:
    return climatology(climate).select("country", "state", "month", "rows", *SCORED_MEASURES)


def cohort_of(country: Column, state: Column) -> Column:
    return F.when(country.isin(TROPICAL_COUNTRIES) | state.isin(TROPICAL_STATES),
                  F.lit("tropical")).otherwise(F.lit("normal"))


def climate_cohorts(climate: DataFrame) -> DataFrame:
    """Each region labelled tropical or normal."""
    regions = (climate.where(F.col("country").isNotNull() & F.col("state").isNotNull())
               .select("country", "state").distinct())
    return regions.withColumn("cohort", cohort_of(F.col("country"), F.col("state")))


def penalty(name: str, tropical: Column) -> Column:
    rules, (div_tropical, div_normal) = PENALTIES[name]
    parts = {}
    for cohort, idx in (("tropical", 2), ("normal", 3)):
        total = None
        for rule in rules:
            measure, op, t = rule[0], rule[1], rule[idx]
            term = hinge_above(F.col(measure), t) if op == ">" else hinge_below(F.col(measure), t)
            total = term if total is None else total + term
        parts[cohort] = total
    return F.when(tropical, parts["tropical"] / F.lit(float(div_tropical))) \
        .otherwise(parts["normal"] / F.lit(float(div_normal)))


def with_penalties(means: DataFrame) -> DataFrame:
    """Add cohort, the four penalties and the unrounded comfort score."""
    df = means.withColumn("cohort", cohort_of(F.col("country"), F.col("state")))
    tropical = F.col("cohort") == "tropical"
    df = df.select("*", *[penalty(p, tropical).alias(p) for p in PENALTIES])
    score = (F.lit(100.0) - F.col("highTempPenalty") - F.col("lowTempPenalty")
             - F.col("rainPenalty") - F.col("snowPenalty"))
    return df.withColumn("score", score)


def reason_bad(score: Column) -> Column:
    """``good`` at 80 or more, else the first penalty of at least 10 by fixed priority."""
    expr = F.when(score >= GOOD_SCORE, F.lit("good"))
    for col, label in REASON_PRIORITY:
        expr = expr.when(F.col(col) >= REASON_THRESHOLD, F.lit(label))
    return expr.otherwise(F.lit("justNotGood"))


def place_average() -> Column:
    """Mean of [mean of averageMaxTemp and averageMinTemp] and averageMonthlyTemp, NULLs skipped."""
    return mean_of_available(mean_of_available(F.col("averageMaxTemp"), F.col("averageMinTemp")),
                             F.col("averageMonthlyTemp"))


def compare_temperature(home: Column, place: Column) -> Column:
    diff = home - place
    return (F.when(diff > COMPARE_BAND, F.lit("lowerHere"))
            .when(diff < -COMPARE_BAND, F.lit("higherHere"))
            .otherwise(F.lit("similar")))


def comfort_sentence(score: Column, reason: Column) -> Column:
    expr = F.when(score >= BEST_SCORE, F.lit(COMFORT_BEST)).when(score >= GOOD_SCORE, F.lit(COMFORT_FINE))
    for label, text in COMFORT_BY_REASON.items():
        expr = expr.when((score < GOOD_SCORE) & (reason == label), F.lit(text))
    return expr.otherwise(F.lit(COMFORT_BEST))


def comparison_sentence(label: Column) -> Column:
    expr = None
    for key, text in COMPARISON.items():
        expr = F.when(label == key, F.lit(text)) if expr is None else expr.when(label == key, F.lit(text))
    return expr


def weather_description(score: Column, reason: Column, comparison: Column) -> Column:
    return F.concat_ws(" ", F.lit(WEATHER_LEAD), comfort_sentence(score, reason),
                       comparison_sentence(comparison))


# --- home city reading -------------------------------------------------------


def seoul_current_temperature(seoul: DataFrame) -> DataFrame:
    """The newest reading not carrying the -999 marker, as at most one row.

    A global top-1 (``TakeOrderedAndProject``): each task keeps its own best
    row and only those are compared.
    """
    candidates = seoul.where(~F.col("temperatureMax").eqNullSafe(F.lit(MISSING_MARKER)))
    return (candidates.orderBy(F.col("writeDate").desc_nulls_last(), F.col("rawWeatherSeoulId").asc())
            .limit(1)
            .select("rawWeatherSeoulId", "writeDate", F.col("temperature").alias("seoulToday")))


def home_temperature(seoul: DataFrame) -> float | None:
    """The current home temperature; raises when no valid reading exists."""
    row = seoul_current_temperature(seoul).first()
    if row is None:
        raise MissingInput("no home-city reading without the missing marker")
    return row["seoulToday"]


def _home_lit(seoul_today: float | None) -> Column:
    return F.lit(seoul_today).cast("double")


# --- region scores ------------------------------------------------------------


def region_scores(climate: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Penalties, score, reason and placeAverage per region and target month."""
    means = climatology(climate)
    if months is not None:
        means = means.where(F.col("month").isin(months))
    scored = with_penalties(means)
    return scored.withColumn("reasonBad", reason_bad(F.col("score"))) \
                 .withColumn("placeAverage", place_average())


def weather_penalties(climate: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    s = region_scores(climate, [month_after(as_of)])
    return s.select("country", "state", "cohort", "highTempPenalty", "lowTempPenalty",
                    "rainPenalty", "snowPenalty", "score")


def bad_weather_reason(climate: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return region_scores(climate, [month_after(as_of)]).select("country", "state", "score", "reasonBad")


def compare_to_seoul(climate: DataFrame, seoul: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    home = _home_lit(home_temperature(seoul))
    s = region_scores(climate, [month_after(as_of)])
    return s.select("country", "state", "placeAverage", home.alias("seoulToday"),
                    compare_temperature(home, F.col("placeAverage")).alias("compareTempSeoul"))


def weather_sentence(climate: DataFrame, seoul: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    home = _home_lit(home_temperature(seoul))
    s = region_scores(climate, [month_after(as_of)])
    comparison = compare_temperature(home, F.col("placeAverage"))
    return s.select("country", "state", F.lit(WEATHER_TITLE).alias("title"),
                    weather_description(F.col("score"), F.col("reasonBad"), comparison).alias("description"))


def scored_weather(climate: DataFrame, seoul_today: float | None, as_of: datetime,
                   months: list[int] | None) -> DataFrame:
    """Weather rows ready to store, numbered per month: normal regions first, then tropical."""
    home = _home_lit(seoul_today)
    s = region_scores(climate, months)
    s = s.select(
        "*", home.alias("seoulToday"),
        compare_temperature(home, F.col("placeAverage")).alias("compareTempSeoul"))
    numbered = number_rows(s, [F.col("cohort") == "tropical", "country", "state"], partition=["month"])
    return numbered.select(
        sequence_id("weather", F.col("position"), as_of).alias("weatherId"),
        "country", "state", "month",
        F.col("score").cast("int").alias("score"),
        F.coalesce(F.col("daysPrecipitationOver00").cast("int"), F.lit(0)).alias("rainDays"),
        F.col("placeAverage").cast("int").alias("placeAverage"),
        "seoulToday", "lowTempPenalty", "highTempPenalty", "snowPenalty", "rainPenalty",
        "reasonBad", "compareTempSeoul", F.lit(WEATHER_TITLE).alias("title"),
        weather_description(F.col("score"), F.col("reasonBad"), F.col("compareTempSeoul")).alias("description"),
        *[v.alias(k) for k, v in stamp_run(as_of).items()])


def climate_score(climate: DataFrame, seoul: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next month's comfort score, drawback, comparison and text per region.

    Fails when the home city has no valid reading.
    """
    return scored_weather(climate, home_temperature(seoul), as_of, [month_after(as_of)])


def climate_score_all_months(climate: DataFrame, seoul: DataFrame,
                             as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The climate score for every target month at once; ids restart within each month."""
    return scored_weather(climate, home_temperature(seoul), as_of, None)


def region_month_coverage(climate: DataFrame) -> DataFrame:
    """Row, station and year counts behind each region and month."""
    rows = _region_rows(climate).withColumn("year", F.year("measureDate"))
    return rows.groupBy("country", "state", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct("year").alias("years"),
        F.count_if(F.col("averageMonthlyTemp").isNull()).alias("missingMonthlyTemp"))


def refresh_weather(snapshots: DataFrame, seoul_today: float | None, as_of: datetime) -> DataFrame:
    """Stored weather rows with a new home comparison, description and stamps."""
    home = _home_lit(seoul_today)
    comparison = compare_temperature(home, F.col("placeAverage"))
    out = snapshots.select(
        "weatherId", "country", "state", "month", "score",
        F.coalesce(F.col("rainDays"), F.lit(0)).alias("rainDays"), "placeAverage",
        home.alias("seoulToday"), "lowTempPenalty", "highTempPenalty", "snowPenalty", "rainPenalty",
        "reasonBad", comparison.alias("compareTempSeoul"), F.lit(WEATHER_TITLE).alias("title"),
        weather_description(F.col("score"), F.col("reasonBad"), comparison).alias("description"),
        *[v.alias(k) for k, v in stamp_run(as_of).items()])
    return out.select(*WEATHER_COLUMNS)


def weather_refresh(snapshots: DataFrame, seoul: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every stored weather row refreshed with today's home temperature."""
    return refresh_weather(snapshots, home_temperature(seoul), as_of)


def climate_station_outliers(rows: DataFrame, limit: float = 4) -> DataFrame:
    """Measures of a station's month that lie more than ``limit`` spreads from the mean of
    their region and calendar month.  The spread is that of all regions together, so that
    regions with few stations are judged as well."""
    key = ["country", "state", "calendarMonth"]
    usable = (rows.where((F.col("measureDate") > ts_literal(CUTOFF)) & F.col("country").isNotNull() & F.col("state").isNotNull())
              .withColumn("calendarMonth", F.month("measureDate"))
              .withColumns({m: F.when(~F.isnan(m) & (F.abs(m) < float("inf")), F.col(m)) for m in SCORED_MEASURES}))
    means = usable.groupBy(*key).agg(*[f(m).alias(f"{name}_{m}") for m in SCORED_MEASURES
                                       for name, f in (("mean", F.avg), ("variance", F.var_pop), ("n", F.count))])
    # The spread around the regions' means follows from their variances, so the rows are read for it only once.
    spread = means.agg(*[F.sqrt(F.try_divide(F.sum(F.col(f"variance_{m}") * F.col(f"n_{m}")), F.sum(f"n_{m}"))).alias(f"spread_{m}")
                         for m in SCORED_MEASURES])
    joined = usable.join(means.select(*key, *[f"mean_{m}" for m in SCORED_MEASURES]), key)
    measured = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"mean_{m}").alias("regionMean"),
                         F.try_divide(F.col(m) - F.col(f"mean_{m}"), F.col(f"spread_{m}")).alias("deviation"))
                for m in SCORED_MEASURES]
    columns = ["rawWeatherGlobalSummaryId", "station", "country", "state", "measureDate"]
    far = F.filter(F.array(*measured), lambda x: F.abs(x["deviation"]) > limit)
    return (joined.crossJoin(F.broadcast(spread))  # one row
            .select(*columns, F.explode(far).alias("m")).select(*columns, "m.*")
            .dropDuplicates(["rawWeatherGlobalSummaryId", "measure"]))
