"""Exchange-rate jobs: recent means, reference points, labels and the dated summary.

Every statistic comes from each currency's newest quotes, ordered by
``rateDate`` (newest first, NULL last) and then ``rawExchangeId``.  One ranked
frame feeds one aggregate, so a full summary costs one scan and one shuffle.

Means are exact.  Rates are parsed to a fixed-point decimal, sums stay
decimal, and two means are compared by cross-multiplying sums and counts, so
equal means always compare equal and a label never flips on a rounding bit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.calendar import sequence_id, stamp_run, ts_literal
from tripcast.functions.numbers import parse_number, parse_rate_decimal
from tripcast.functions.sentences import RATE_LEVEL, RATE_TREND
from tripcast.operators.ranking import number_rows, top_n_per_key, top_n_spread


def newest_first() -> list[Column]:
    """Newest first: rateDate descending with NULL last, then the quote id descending."""
    return [F.col("rateDate").desc_nulls_last(), F.col("rawExchangeId").desc()]


MEAN_SIZES = (5, 10, 20, 60, 500)
SUMMARY_SIZES = (5, 10, 60, 500)
# Quote positions of today's rate, the rate a week of quotes ago and a month of quotes ago.
POINTS = {"today": 1, "weekAgo": 5, "monthAgo": 20}
WINDOW = 500
SUM_DECIMAL = "decimal(28,8)"
COUNT_DECIMAL = "decimal(9,0)"


def rated_quotes(raw: DataFrame, *extra: str) -> DataFrame:
    """Quotes with a currency unit, the rate parsed both as double and as exact decimal."""
    return (raw.where(F.col("currencyUnit").isNotNull())
            .select(*extra, "currencyUnit", "rawExchangeId", "rateDate", "currencyName",
                    parse_number(F.col("basicRate")).alias("rate"),
                    parse_rate_decimal(F.col("basicRate")).alias("rate_exact")))


def ranked_quotes(raw: DataFrame, n: int = WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """The newest ``n`` quotes of each currency (per extra ``keys``), with position ``rn``."""
    return top_n_spread(rated_quotes(raw, *keys), [*keys, "currencyUnit"], newest_first(), n, "rawExchangeId")


def recent_rows_per_currency(raw: DataFrame, n: int = WINDOW) -> DataFrame:
    """The newest ``n`` quotes of each currency with their recency rank."""
    return ranked_quotes(raw, n).select(
        "currencyUnit", F.col("rn").cast("int").alias("rn"), "rawExchangeId", "rateDate", "rate")


def _window_aggregates(sizes: Sequence[int]) -> list[Column]:
    rn = F.col("rn")
    out = []
    for n in sizes:
        out.append(F.sum(F.when(rn <= n, F.col("rate_exact"))).cast(SUM_DECIMAL).alias(f"s{n}"))
        out.append(F.count(F.when(rn <= n, F.col("rate_exact"))).alias(f"c{n}"))
    for name, k in POINTS.items():
        # The row at position k, or the last row when the currency has fewer.
        pick = F.when(rn <= k, rn)
        out.append(F.max_by("rate", pick).alias(f"{name}Rate"))
        out.append(F.max_by("rate_exact", pick).alias(f"{name}Exact"))
        out.append(F.max_by("rateDate", pick).alias(f"{name}Date"))
    out.append(F.max_by("currencyName", F.when(rn == 1, rn)).alias("currencyName"))
    return out


def window_stats(ranked: DataFrame, keys: Sequence[str] = ("currencyUnit",),
                 sizes: Sequence[int] = MEAN_SIZES) -> DataFrame:
    """One row per key: exact sums and counts of the first N rates, and the point rates."""
    return ranked.groupBy(*keys).agg(*_window_aggregates(sizes))


def exact_mean(n: int) -> Column:
    """Mean of the first n rates as decimal(38,18); NULL when none is present."""
    return F.when(F.col(f"c{n}") > 0, F.col(f"s{n}") / F.col(f"c{n}").cast(COUNT_DECIMAL))


def _mean_double(n: int) -> Column:
    return exact_mean(n).cast("double")


def _greater(a: int, b: int) -> Column:
    """mv_a > mv_b, exactly (NULL when either is NULL)."""
    return (F.col(f"s{a}") * F.col(f"c{b}").cast(COUNT_DECIMAL)
            > F.col(f"s{b}") * F.col(f"c{a}").cast(COUNT_DECIMAL))


def _less(a: int, b: int) -> Column:
    return (F.col(f"s{a}") * F.col(f"c{b}").cast(COUNT_DECIMAL)
            < F.col(f"s{b}") * F.col(f"c{a}").cast(COUNT_DECIMAL))


def level_label(long: int = 500) -> Column:
    """``low`` / ``high`` / ``fair``: today's rate against the long mean."""
    today = F.col("todayExact") * F.col(f"c{long}").cast(COUNT_DECIMAL)
    total = F.col(f"s{long}")
    return (F.when(today < total, F.lit("low"))
            .when(today > total, F.lit("high"))
            .otherwise(F.lit("fair")))


def trend_label(short: int = 5, mid: int = 10, long: int = 60) -> Column:
    """Five trend classes from the short, middle and long means; NULL compares false."""
    return (F.when(_greater(short, mid) & _greater(mid, long), F.lit("rising"))
            .when(_greater(short, mid), F.lit("recent_rise"))
            .when(_less(short, mid) & _less(mid, long), F.lit("falling"))
            .when(_less(short, mid), F.lit("recent_fall"))
            .otherwise(F.lit("flat")))


def sentence_for(label: Column, texts: dict[str, str]) -> Column:
    expr = None
    for key, text in texts.items():
        expr = (F.when(label == key, F.lit(text)) if expr is None
                else expr.when(label == key, F.lit(text)))
    return expr


def rate_score(short: int = 5, long: int = 500) -> Column:
    """100 - max(mv_short - mv_long, 0) / 2; NULL when either mean is NULL, no lower bound."""
    diff = exact_mean(short) - exact_mean(long)
    return F.lit(100.0) - F.when(diff < 0, F.lit(0)).otherwise(diff).cast("double") / F.lit(2.0)


def _rows_per_unit(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("currencyUnit").isNotNull())
            .groupBy("currencyUnit").agg(F.count(F.lit(1)).alias("rows")))


def recent_rate_means(raw: DataFrame) -> DataFrame:
    """Mean rate over each currency's newest 5, 10, 20, 60 and 500 quotes."""
    stats = window_stats(ranked_quotes(raw), sizes=MEAN_SIZES)
    means = stats.select("currencyUnit", *[_mean_double(n).alias(f"mv{n}") for n in MEAN_SIZES])
    return (means.join(_rows_per_unit(raw), "currencyUnit")
            .select("currencyUnit", "rows", *[f"mv{n}" for n in MEAN_SIZES]))


def recent_rate_points(raw: DataFrame) -> DataFrame:
    """Today's rate and the rates a week and a month of quotes ago, with their dates."""
    stats = window_stats(ranked_quotes(raw, max(POINTS.values())), sizes=())
    return stats.select("currencyUnit", *[f"{p}Rate" for p in POINTS], *[f"{p}Date" for p in POINTS])


def rate_momentum(raw: DataFrame) -> DataFrame:
    """Differences between consecutive recent means."""
    stats = window_stats(ranked_quotes(raw, 60), sizes=(5, 10, 20, 60))
    return stats.select(
        "currencyUnit",
        (exact_mean(5) - exact_mean(10)).cast("double").alias("recentNum"),
        (exact_mean(10) - exact_mean(20)).cast("double").alias("monthNum"),
        (exact_mean(20) - exact_mean(60)).cast("double").alias("quarterNum"),
    )


def rate_labels(raw: DataFrame) -> DataFrame:
    """Level and trend of each currency's rate, the score and both sentences."""
    stats = window_stats(ranked_quotes(raw), sizes=SUMMARY_SIZES)
    labelled = stats.select("*", level_label().alias("level"), trend_label().alias("trend"))
    return labelled.select(
        "currencyUnit", "level", sentence_for(F.col("level"), RATE_LEVEL).alias("levelText"),
        "trend", sentence_for(F.col("trend"), RATE_TREND).alias("trendText"),
        rate_score().alias("score"))


def currency_latest_name(raw: DataFrame) -> DataFrame:
    """Name on each currency's newest quote, and how many names it ever carried."""
    newest = window_stats(ranked_quotes(raw, 1), sizes=()).select("currencyUnit", "currencyName")
    names = (raw.where(F.col("currencyUnit").isNotNull())
             .groupBy("currencyUnit").agg(F.count_distinct("currencyName").alias("names")))
    return newest.join(names, "currencyUnit").select("currencyUnit", "currencyName", "names")


def summary_columns(keys: Sequence[str] = ()) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        "currencyUnit", "currencyName", F.lit(None).cast("string").alias("rateTitle"),
        F.concat_ws(" ", sentence_for(level_label(), RATE_LEVEL),
                    sentence_for(trend_label(), RATE_TREND)).alias("rateDescription"),
        rate_score().alias("score"),
        F.col("todayRate"), F.col("weekAgoRate"), F.col("monthAgoRate"),
    ]


SUMMARY_COLUMNS = ["exchangeId", "currencyUnit", "currencyName", "rateTitle", "rateDescription",
                   "score", "todayRate", "weekAgoRate", "monthAgoRate", "created", "dateToShow"]


def exchange_summary(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One scored, described row per currency, stamped for the run at ``as_of``.

    The result has one row per currency unit, a set bounded by the currency
    dimension, so ids are numbered with one global window.
    """
    stats = window_stats(ranked_quotes(raw), sizes=SUMMARY_SIZES)
    summary = number_rows(stats.select(*summary_columns()), ["currencyUnit"])
    return summary.select(
        sequence_id("exchange", F.col("position"), as_of).alias("exchangeId"),
        *SUMMARY_COLUMNS[1:-2], *[v.alias(k) for k, v in stamp_run(as_of).items()])


def currency_code_collisions(raw: DataFrame) -> DataFrame:
    """Three-letter codes shared by two or more stored currency units."""
    coded = raw.where(F.col("currencyUnit").isNotNull()).select(
        F.substring("currencyUnit", 1, 3).alias("code"), "currencyUnit")
    per_unit = coded.groupBy("code", "currencyUnit").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_unit.groupBy("code").agg(
        F.array_sort(F.collect_list("currencyUnit")).alias("units"), F.sum("n").alias("quotes"))
    return grouped.where(F.size("units") >= 2).select("code", "units", "quotes")


def approx_rate_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each currency's rates.

    ``percentile_approx`` merges per-task sketches, so a hot currency is
    summarised in every map task instead of being sorted in one.
    """
    rated = rated_quotes(raw).where(F.col("rate").isNotNull())
    q = rated.groupBy("currencyUnit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("currencyUnit", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def exchange_quote_lateness(raw: DataFrame) -> DataFrame:
    """How late quotes are written after their rate time, per currency."""
    rows = raw.where(F.col("currencyUnit").isNotNull() & F.col("rateDate").isNotNull()
                     & F.col("writeDate").isNotNull())
    late = F.col("writeDate") - F.col("rateDate")  # naive times: no zone is involved
    delay_hours = F.extract(F.lit("DAY"), late) * 24 + F.extract(F.lit("HOUR"), late)
    return rows.groupBy("currencyUnit").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(F.col("writeDate") > F.col("rateDate") + F.expr("INTERVAL 1 DAY")).alias("late"),
        F.count_if(F.col("writeDate") < F.col("rateDate")).alias("early"),
        F.max(delay_hours).cast("long").alias("maxDelayHours"))


def day_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_candidates(rated: DataFrame, first: date, last: date, n: int = WINDOW) -> DataFrame:
    """Quotes that can rank among a currency's newest ``n`` on some day in [first, last].

    ``rated`` is :func:`rated_quotes` output carrying ``writeDate``.  Quotes that
    become visible on the same day (written by noon) appear together on every later
    day too, so only the newest ``n`` of them can ever rank.  These are repeated for
    every day on which they are visible.
    """
    noon_last = datetime.combine(last, time(12))
    rows = rated.where(F.col("writeDate").isNotNull() & (F.col("writeDate") <= ts_literal(noon_last)))
    # First day whose noon is at or after the write time.
    first_day = F.greatest(F.lit(first), F.to_date(
        F.col("writeDate") + F.expr("INTERVAL 12 HOURS") - F.expr("INTERVAL 1 MICROSECOND")))
    newest = top_n_spread(rows.withColumn("first_day", first_day), ["currencyUnit", "first_day"], newest_first(), n,
                          "rawExchangeId")
    return (newest.withColumn("day", F.explode(F.sequence("first_day", F.lit(last))))
            .drop("writeDate", "first_day", "rn"))


def exchange_backfill(raw: DataFrame, first: date = date(2023, 11, 1),
                      last: date = date(2024, 1, 30)) -> DataFrame:
    """The exchange summary as it would have been computed at noon of each day in [first, last].

    Rates are parsed once per quote, before candidates are repeated per day.
    """
    rated = rated_quotes(raw, "writeDate")
    candidates = backfill_candidates(rated, first, last)
    ranked = top_n_per_key(candidates, ["day", "currencyUnit"], newest_first(), WINDOW)
    stats = window_stats(ranked, ["day", "currencyUnit"], SUMMARY_SIZES)
    numbered = number_rows(stats.select(*summary_columns(["day"])), ["currencyUnit"],
                           partition=["day"])
    as_of = (F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS"))
    return numbered.select(
        "day", sequence_id("exchange", F.col("position"), as_of).alias("exchangeId"),
        *SUMMARY_COLUMNS[1:-2], *[v.alias(k) for k, v in stamp_run(as_of).items()])

RATE_TEXT_COLUMNS = ["basicRate", "transferBuying", "transferSelling", "bookRate", "korBasicRate"]


def parse_rate_text(raw: DataFrame) -> DataFrame:
    """Every rate text column as a double; unparseable text becomes NULL, never an error."""
    return raw.select("rawExchangeId", *[parse_number(F.col(c)).alias(c) for c in RATE_TEXT_COLUMNS])


def exchange_rate_daily(raw: DataFrame) -> DataFrame:
    """Per currency and rate day: the closing rate (newest readable quote of the day), the day's
    low and high parsed rate and the number of quotes, for rate charts.

    One aggregate keyed by (unit, day) that combines map-side, so a hot
    currency is spread over its days and over the map tasks.
    """
    rated = rated_quotes(raw).where(F.col("rateDate").isNotNull())
    return rated.groupBy("currencyUnit", F.to_date("rateDate").alias("day")).agg(
        F.max_by("rate", F.when(F.col("rate").isNotNull(), F.struct("rateDate", "rawExchangeId"))).alias("closeRate"),
        F.min("rate").alias("lowRate"), F.max("rate").alias("highRate"),
        F.count(F.lit(1)).alias("quotes"))
