"""Fixed schemas of the input and snapshot tables, and a reader that applies them.

Every table is read with an explicit schema, so a job never depends on schema
inference and a drifted file fails loudly instead of changing types.  A table
lives at ``<root>/<name>.parquet`` (a file or a folder of parquet files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, B, T = StringType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType()


def make_schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The 23 monthly climate measures, in stored order.
CLIMATE_MEASURES = [
    "averageMaxTemp", "averageMinTemp", "averageMonthlyTemp", "maxTempMonth", "minTempMonth",
    "daysMaxTempOver32", "daysMinTempUnder00", "daysPrecipitationOver00", "daysPrecipitationOver25",
    "highestDailyPrecipitation", "totalMonthlyPrecipitation", "daysSnowDepthOver25",
    "daysSnowFallOver25", "highestDailySnowDepth", "highestDailySnowFall", "totalMonthlySnowfall",
    "coolingDegreeDays", "heatingDegreeDays", "daysMaxTempUnder00", "daysMaxTempOver21",
    "daysMaxTempUnderMinus17", "daysPrecipitationOver12", "averageWindSpeed",
]
# The 16 of them that feed comfort scores.
SCORED_MEASURES = CLIMATE_MEASURES[:16]

SCHEMAS: dict[str, StructType] = {
    "raw_exchange": make_schema(
        ("rawExchangeId", S), ("result", I), ("currencyUnit", S), ("currencyName", S),
        ("transferBuying", S), ("transferSelling", S), ("basicRate", S), ("bookRate", S),
        ("yearRate", S), ("tenDaysRate", S), ("korBasicRate", S), ("korBookRate", S),
        ("writeDate", T), ("rateDate", T),
    ),
    "raw_flight_quotes": make_schema(
        ("rawFlightQuotesId", S), ("apiCallId", S), ("quoteId", I), ("minPrice", D), ("direct", B),
        ("carrierIds", S), ("queryOriginPlace", S), ("queryDestinationPlace", S),
        ("quoteFirstDepartureDate", T), ("writeDate", T),
    ),
    "raw_climate_summary": make_schema(
        ("rawWeatherGlobalSummaryId", S), ("station", S), ("country", S), ("state", S),
        ("measureDate", T), *[(m, D) for m in CLIMATE_MEASURES],
    ),
    "raw_seoul_weather": make_schema(
        ("rawWeatherSeoulId", S), ("temperature", D), ("temperatureMax", D), ("skyCode", I),
        ("waterfallCode", I), ("waterfallKor", S), ("waterfallEng", S), ("waterfallProb", D),
        ("windSpeed", I), ("windDirection", I), ("windDirectionKor", S), ("windDirectionEng", S),
        ("humidity", D), ("writeDate", T), ("forcastDate", T),
    ),
    "place_static": make_schema(
        ("placeId", S), ("countryName", S), ("currencyName", S), ("subtitle", S), ("titleKor", S),
        ("titleEng", S), ("created", T), ("countryCode", S), ("stateCode", S), ("stateName", S),
        ("airport1", S), ("currencyUnit", S),
    ),
    "weather_snapshots": make_schema(
        ("weatherId", S), ("country", S), ("state", S), ("month", I), ("score", I), ("rainDays", I),
        ("placeAverage", I), ("seoulToday", D), ("lowTempPenalty", D), ("highTempPenalty", D),
        ("snowPenalty", D), ("rainPenalty", D), ("reasonBad", S), ("compareTempSeoul", S),
        ("title", S), ("description", S), ("created", T), ("dateToShow", T),
    ),
    "exchange_snapshots": make_schema(
        ("exchangeId", S), ("currencyUnit", S), ("currencyName", S), ("rateTitle", S),
        ("rateDescription", S), ("score", D), ("todayRate", D), ("weekAgoRate", D),
        ("monthAgoRate", D), ("created", T), ("dateToShow", T),
    ),
    "fare_snapshots": make_schema(
        ("flightPriceId", S), ("airportId", S), ("flightPriceTitle", S),
        ("flightPriceDescription", S), ("flightTodayMinimum", I), ("flightTodayAverage", I),
        ("score", I), ("created", T), ("dateToShow", T),
    ),
}

# Snapshot tables and the id column that names a stored row.
SNAPSHOT_IDS = {
    "weather_snapshots": "weatherId",
    "exchange_snapshots": "exchangeId",
    "fare_snapshots": "flightPriceId",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Where a job reads each table from.

    ``root`` holds the raw inputs; snapshot tables can be redirected to another
    folder (for example a working copy that a run appends to) with
    ``overrides``, or replaced by a ready DataFrame with ``frames``.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, str] | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self.frames = dict(frames or {})

    def path(self, name: str) -> str:
        if name in self.overrides:
            return self.overrides[name]
        return table_path(self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        path = self.path(name)
        if name in self.overrides:
            from tripcast.sources.store import resolve
            path = resolve(self.spark, path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, self.overrides, {**self.frames, **frames})
