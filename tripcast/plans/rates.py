"""How usable a currency's rate history is: days without a rate, and lasting changes of level."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.plans.quality import conform_raw_exchange


def usable_quotes(raw: DataFrame) -> DataFrame:
    """``(unit, rateDate, rawExchangeId, rate)`` of the quotes that pass all rules."""
    return conform_raw_exchange(raw).where(F.col("reason").isNull()).select("unit", "rateDate", "rawExchangeId", "rate")


def currency_gap_days(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unbroken runs of days without a usable quote per unit, up to ``as_of``'s day.

    Quotes become one row per unit and day first, so what follows grows with the calendar
    and not with the number of quotes.  A run lies between two such rows, or after the last.
    """
    quote = F.struct("rateDate", "rawExchangeId", "rate")
    days = (usable_quotes(raw).withColumn("day", F.to_date("rateDate")).where(F.col("day") <= F.lit(as_of.date()))
            .groupBy("unit", "day").agg(F.min(quote).alias("first"), F.max(quote).alias("last")))
    later = Window.partitionBy("unit").orderBy("day")
    gaps = (days.withColumn("next", F.lead("day").over(later)).withColumn("rateAfter", F.lead("first.rate").over(later))
            .withColumn("firstDay", F.date_add("day", 1))
            .withColumn("lastDay", F.coalesce(F.date_sub("next", 1), F.lit(as_of.date()))))
    return gaps.where("firstDay <= lastDay").select(
        "unit", "firstDay", "lastDay", (F.datediff("lastDay", "firstDay") + 1).alias("days"),
        F.col("last.rate").alias("rateBefore"), "rateAfter")


LEVEL_PENALTY = 0.02  # what a further stretch must save in squared distance from its mean


def cheapest_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of ``values`` start whose squared distances from their means, plus
    ``penalty`` for each stretch, add up to the least.

    ``best[j]`` is the least total of the first ``j`` values; a start that is already worse
    without its own penalty can never be part of a later optimum and is dropped.
    """
    values = values - values.mean()  # small numbers lose less in the sums of squares
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    best, cut = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0], starts = -penalty, np.zeros(1, int)
    for j in range(1, len(values) + 1):
        spread = squares[j] - squares[starts] - (total[j] - total[starts]) ** 2 / (j - starts)
        costs = best[starts] + np.maximum(spread, 0)
        k = int(costs.argmin())
        best[j], cut[j] = costs[k] + penalty, starts[k]
        starts = np.append(starts[costs <= best[j]], j)
    found, at = [], len(values)
    while at:
        at = int(cut[at])
        found.append(at)
    return found[::-1]


def rate_level_shifts(raw: DataFrame, penalty: float = LEVEL_PENALTY) -> DataFrame:
    """The stretches of days over which each unit's rate kept to one level.

    Spark reduces the quotes to one mean per unit and day.  The search for the best cuts needs
    a unit's days together, which are as many as the calendar has.
    """
    days = (usable_quotes(raw).where("rate > 0").groupBy("unit", F.to_date("rateDate").alias("day"))
            .agg(F.log(F.avg("rate")).alias("value")))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values, day = rows["value"].to_numpy(), rows["day"].to_list()
        starts = cheapest_cuts(values, penalty)
        ends = [*starts[1:], len(day)]
        level = np.exp([values[a:b].mean() for a, b in zip(starts, ends)])
        change = [None, *(level[1:] / level[:-1] - 1)]
        return pd.DataFrame({"unit": rows["unit"].iloc[0], "firstDay": [day[a] for a in starts],
                             "lastDay": [day[b - 1] for b in ends], "days": [b - a for a, b in zip(starts, ends)],
                             "level": level, "change": pd.Series(change, dtype=object)})

    return days.groupBy("unit").applyInPandas(
        stretches, "unit string, firstDay date, lastDay date, days int, level double, change double")
