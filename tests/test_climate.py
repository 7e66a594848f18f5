from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripcast.operators.guards import MissingInput
from tripcast.plans import climate
from tripcast.sources.tables import read_table

SQL = Path(climate.__file__).parent


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return (read_table(spark, sf001, "raw_climate_summary"), read_table(spark, sf001, "raw_seoul_weather"))


def test_all_months_contains_next_month(tables):
    clim, seoul = tables
    every = climate.climate_score_all_months(clim, seoul).where("month = 2").drop("month")
    one = climate.climate_score(clim, seoul).drop("month")
    assert sorted(every.collect()) == sorted(one.collect())


def test_no_home_reading_fails(tables):
    clim, seoul = tables
    only_markers = seoul.withColumn("temperatureMax", F.lit(-999.0))
    with pytest.raises(MissingInput):
        climate.climate_score(clim, only_markers)


def test_reason_priority(spark):
    # A region with a cold penalty larger than its rain penalty is still labelled rain.
    df = spark.createDataFrame([(50.0, 5.0, 30.0, 12.0, 0.0)],
                               "score double, highTempPenalty double, lowTempPenalty double, "
                               "rainPenalty double, snowPenalty double")
    assert df.select(climate.reason_bad(F.col("score"))).first()[0] == "rain"
