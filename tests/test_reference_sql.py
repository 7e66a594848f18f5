"""Every query that has a reference SQL file beside its code returns the same rows as DuckDB."""

from pathlib import Path

import pytest

from tripcast import queries
from tripcast.plans import exchange

from compare import assert_same_rows, duckdb_result

SQL_DIR = Path(exchange.__file__).parent
# Columns that identify a row of each result.
KEYS = {
    "climate_station_outliers": ["rawWeatherGlobalSummaryId", "measure"],
    "fare_trend_per_airport": ["airportId", "apiCallId"],
    "exchange_summary": ["currencyUnit"], "recent_rate_means": ["currencyUnit"],
    "recent_rate_points": ["currencyUnit"], "rate_labels": ["currencyUnit"],
    "currency_latest_name": ["currencyUnit"], "currency_code_collisions": ["code"],
    "exchange_quote_lateness": ["currencyUnit"], "conform_raw_exchange": ["rawExchangeId"],
    "flight_fare_summary": ["airportId"], "round_trip_fares": ["rawFlightQuotesId", "roundTripDate"],
    "flight_call_stats": ["apiCallId"], "departure_day_min_fares": ["queryDestinationPlace", "day"],
    "latest_flight_call": ["rawFlightQuotesId", "writeDate"], "airport_fare_stats": ["airportId"],
    "conform_flight_quotes": ["rawFlightQuotesId"],
    "climate_score": ["country", "state"], "monthly_climatology": ["country", "state", "month"],
    "region_month_coverage": ["country", "state", "month"], "climate_cohorts": ["country", "state"],
    "seoul_current_temperature": None, "weather_refresh": ["weatherId", "created"],
    "conform_seoul_weather": ["rawWeatherSeoulId"],
    "upsert_climate_summary": ["station", "measureDate"],
    "destination_score": ["placeId"], "latest_weather_per_region": ["country", "state"],
    "latest_exchange_per_code": ["code"], "latest_fare_per_airport": ["airportId"],
    "destination_key_coverage": ["placeId"], "stale_snapshot_keys": ["source", "key"],
    "daily_latest_exchange_scores": ["currencyUnit", "dateToShow"], "conform_place_static": ["placeId"],
    "recent_rows_per_currency": ["currencyUnit", "rn"], "parse_rate_text": ["rawExchangeId"],
    "climate_rows_since_cutoff": ["rawWeatherGlobalSummaryId"], "outbound_window_quotes": ["rawFlightQuotesId"],
    "flight_batch_guard": None, "place_lookup_scores": ["placeId"], "weighted_destination_score": ["placeId"],
    "compact_snapshots": ["weatherId"],
    "exchange_rate_daily": ["currencyUnit", "day"],
    "weather_penalties": ["country", "state"], "bad_weather_reason": ["country", "state"],
    "compare_to_seoul": ["country", "state"], "weather_sentence": ["country", "state"],
    "climate_score_all_months": ["country", "state", "month"],
    "rate_momentum": ["currencyUnit"], "impute_weather_score": ["placeId"], "place_sequence_ids": ["placeId"],
    "fare_summary_per_call": ["apiCallId", "airportId"], "destination_score_history": ["day", "placeId"],
    "exchange_backfill_daily": ["day", "currencyUnit"], "destination_rank_daily": ["day", "placeId"],
    "mirror_source_tables": ["table"], "destination_overview": ["placeId"],
    "currency_gap_days": ["unit", "firstDay"], "fare_in_local_currency": ["rawFlightQuotesId"],
    "flexible_stay_fares": ["airportId", "departureDay"], "fare_totals": ["groupedBy", "airportId", "month", "direct"],
    "fare_score": ["airportId"],
}
FILES = {p.stem: p for p in [*SQL_DIR.glob("*.sql"), *SQL_DIR.parent.glob("*.sql")] if hasattr(queries, p.stem)}
NAMES = sorted(FILES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(queries, name)(spark, root)
    want = duckdb_result(FILES[name].read_text(), root)
    assert_same_rows(got, want, key=KEYS[name])
