"""Runnable queries: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs with their fixed schemas and returns a DataFrame; no table
rows reach the driver, only one-row guards (the newest fare batch size, the
home temperature) and a bounded key sample that places numbering buckets.  Jobs that write (snapshot appends, the daily run,
streams) live in :mod:`tripcast.jobs` and :mod:`tripcast.streaming`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripcast import DEFAULT_AS_OF, jobs
from tripcast.plans import climate, destination, exchange, fares, flights, rates, routes, trips
from tripcast.session import shared_dir
from tripcast.sources import store
from tripcast.sources.tables import SCHEMAS, Tables, table_path
from tripcast.streaming import deliveries
from tripcast.streaming import jobs as streams

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _new_lake(spark: SparkSession, purpose: str) -> str:
    """A new lake folder under the shared working folder, for a query that stores what it returns."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _appended(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Append a run's summary to snapshot table ``name`` in a new lake folder and read it."""
    lake = _new_lake(spark, name)
    jobs.append_summary(_t(spark, root), lake, name)
    return spark.read.schema(SCHEMAS[name]).parquet(store.resolve(spark, table_path(lake, name)))


def _published(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` in a new lake folder and read it."""
    spark = df.sparkSession
    table = table_path(_new_lake(spark, name), name)
    log.info("%s: stored %d rows", name, store.publish(df, table))
    return spark.read.schema(df.schema).parquet(store.resolve(spark, table))


def _backfilled(spark: SparkSession, root: str, job: Callable, like: DataFrame) -> DataFrame:
    """Store every day of a backfill in a new lake folder and read them, with the columns of ``like``."""
    folder = _new_lake(spark, job.__name__)
    job(_t(spark, root), folder, chunk_days=366)  # the whole range in one go
    return spark.read.schema(like.schema).parquet(folder).select(*like.columns)


def _conformed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Store usable and rejected rows of table ``name`` in a new lake folder and read both."""
    job, reason, parts = jobs.CONFORM_JOBS[name]
    lake, rows, keep = _new_lake(spark, name), job(_t(spark, root)[name]), name in jobs.KEEP_FLAGGED
    typed, quarantine = (table_path(lake, f"{name}_{kind}") for kind in ("typed", "quarantine"))
    log.info("%s: %s", name, jobs.store_conformed(rows, typed, quarantine, reason, parts, keep))
    stored = [spark.read.schema(rows.schema).parquet(store.resolve(spark, t)).select(*rows.columns) for t in (typed, quarantine)]
    return stored[0] if keep else stored[0].unionByName(stored[1])


def _snapshots(spark: SparkSession, root: str):
    t = _t(spark, root)
    return t["place_static"], t["weather_snapshots"], t["exchange_snapshots"], t["fare_snapshots"]


# --- exchange ------------------------------------------------------------------


def parse_rate_text(spark: SparkSession, root: str) -> DataFrame:
    return exchange.parse_rate_text(_t(spark, root)["raw_exchange"])


def recent_rows_per_currency(spark: SparkSession, root: str) -> DataFrame:
    return exchange.recent_rows_per_currency(_t(spark, root)["raw_exchange"])


def recent_rate_means(spark: SparkSession, root: str) -> DataFrame:
    return exchange.recent_rate_means(_t(spark, root)["raw_exchange"])


def recent_rate_points(spark: SparkSession, root: str) -> DataFrame:
    return exchange.recent_rate_points(_t(spark, root)["raw_exchange"])


def rate_momentum(spark: SparkSession, root: str) -> DataFrame:
    return exchange.rate_momentum(_t(spark, root)["raw_exchange"])


def rate_labels(spark: SparkSession, root: str) -> DataFrame:
    return exchange.rate_labels(_t(spark, root)["raw_exchange"])


def currency_latest_name(spark: SparkSession, root: str) -> DataFrame:
    return exchange.currency_latest_name(_t(spark, root)["raw_exchange"])


def currency_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return exchange.currency_code_collisions(_t(spark, root)["raw_exchange"])


def exchange_summary(spark: SparkSession, root: str) -> DataFrame:
    return _appended(spark, root, "exchange_snapshots")


def exchange_backfill_daily(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, jobs.exchange_backfill_job, exchange.exchange_backfill(_t(spark, root)["raw_exchange"]))


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return exchange.approx_rate_quantiles(_t(spark, root)["raw_exchange"])


def exchange_quote_lateness(spark: SparkSession, root: str) -> DataFrame:
    return exchange.exchange_quote_lateness(_t(spark, root)["raw_exchange"])


# --- flights -------------------------------------------------------------------


def latest_flight_call(spark: SparkSession, root: str) -> DataFrame:
    return flights.latest_flight_call(_t(spark, root)["raw_flight_quotes"])


def flight_batch_guard(spark: SparkSession, root: str) -> DataFrame:
    return flights.flight_batch_guard(_t(spark, root)["raw_flight_quotes"])


def outbound_window_quotes(spark: SparkSession, root: str) -> DataFrame:
    return flights.outbound_window_quotes(_t(spark, root)["raw_flight_quotes"])


def round_trip_fares(spark: SparkSession, root: str) -> DataFrame:
    return flights.round_trip_fares(_t(spark, root)["raw_flight_quotes"])


def airport_fare_stats(spark: SparkSession, root: str) -> DataFrame:
    return flights.airport_fare_stats(_t(spark, root)["raw_flight_quotes"])


def flight_fare_summary(spark: SparkSession, root: str) -> DataFrame:
    return _appended(spark, root, "fare_snapshots")


def fare_summary_per_call(spark: SparkSession, root: str) -> DataFrame:
    """Also stores the calls that are left out because they are too small, and logs their number."""
    quotes = _t(spark, root)["raw_flight_quotes"]
    jobs.report_skipped_calls(quotes, _new_lake(spark, "fare-summaries"))
    return flights.fare_summary_per_call(quotes)


def approx_fare_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return flights.approx_fare_percentiles(_t(spark, root)["raw_flight_quotes"])


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return flights.approx_distinct_routes(_t(spark, root)["raw_flight_quotes"])


def departure_day_min_fares(spark: SparkSession, root: str) -> DataFrame:
    return flights.departure_day_min_fares(_t(spark, root)["raw_flight_quotes"])


def flight_call_stats(spark: SparkSession, root: str) -> DataFrame:
    return flights.flight_call_stats(_t(spark, root)["raw_flight_quotes"])


# --- climate -------------------------------------------------------------------


def climate_rows_since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return climate.climate_rows_since_cutoff(_t(spark, root)["raw_climate_summary"])


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return climate.monthly_climatology(_t(spark, root)["raw_climate_summary"])


def climate_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return climate.climate_cohorts(_t(spark, root)["raw_climate_summary"])


def weather_penalties(spark: SparkSession, root: str) -> DataFrame:
    return climate.weather_penalties(_t(spark, root)["raw_climate_summary"])


def bad_weather_reason(spark: SparkSession, root: str) -> DataFrame:
    return climate.bad_weather_reason(_t(spark, root)["raw_climate_summary"])


def seoul_current_temperature(spark: SparkSession, root: str) -> DataFrame:
    return climate.seoul_current_temperature(_t(spark, root)["raw_seoul_weather"])


def compare_to_seoul(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return climate.compare_to_seoul(t["raw_climate_summary"], t["raw_seoul_weather"])


def weather_sentence(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return climate.weather_sentence(t["raw_climate_summary"], t["raw_seoul_weather"])


def climate_score(spark: SparkSession, root: str) -> DataFrame:
    return _appended(spark, root, "weather_snapshots")


def climate_score_all_months(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return climate.climate_score_all_months(t["raw_climate_summary"], t["raw_seoul_weather"])


def region_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return climate.region_month_coverage(_t(spark, root)["raw_climate_summary"])


def weather_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _published(climate.weather_refresh(t["weather_snapshots"], t["raw_seoul_weather"]), "weather_snapshots")


# --- destinations --------------------------------------------------------------


def latest_weather_per_region(spark: SparkSession, root: str) -> DataFrame:
    return destination.latest_weather_per_region(_t(spark, root)["weather_snapshots"])


def latest_exchange_per_code(spark: SparkSession, root: str) -> DataFrame:
    return destination.latest_exchange_per_code(_t(spark, root)["exchange_snapshots"])


def latest_fare_per_airport(spark: SparkSession, root: str) -> DataFrame:
    return destination.latest_fare_per_airport(_t(spark, root)["fare_snapshots"])


def place_lookup_scores(spark: SparkSession, root: str) -> DataFrame:
    return destination.place_lookup_scores(*_snapshots(spark, root))


def impute_weather_score(spark: SparkSession, root: str) -> DataFrame:
    return destination.impute_weather_score(*_snapshots(spark, root))


def weighted_destination_score(spark: SparkSession, root: str) -> DataFrame:
    return destination.weighted_destination_score(*_snapshots(spark, root))


def destination_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    return destination.destination_key_coverage(*_snapshots(spark, root))


def destination_score(spark: SparkSession, root: str) -> DataFrame:
    return _published(destination.destination_score(*_snapshots(spark, root)), jobs.DESTINATION_TABLE)


def destination_score_history(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, jobs.destination_history_job, destination.destination_score_history(*_snapshots(spark, root)))


def place_sequence_ids(spark: SparkSession, root: str) -> DataFrame:
    return destination.place_sequence_ids(_t(spark, root)["place_static"])


def daily_latest_exchange_scores(spark: SparkSession, root: str) -> DataFrame:
    return destination.daily_latest_exchange_scores(_t(spark, root)["exchange_snapshots"])


def stale_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return destination.stale_snapshot_keys(t["weather_snapshots"], t["exchange_snapshots"], t["fare_snapshots"])


def compact_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _published(jobs.compact_snapshots(_t(spark, root)["weather_snapshots"], "weather_snapshots"), "weather_snapshots")


# --- conform and quality -------------------------------------------------------


def conform_raw_exchange(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "raw_exchange")


def conform_flight_quotes(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "raw_flight_quotes")


def conform_seoul_weather(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "raw_seoul_weather")


def conform_place_static(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root, "place_static")


def upsert_climate_summary(spark: SparkSession, root: str) -> DataFrame:
    return _published(jobs.upsert_climate_summary(_t(spark, root)["raw_climate_summary"]), "climate_curated")


def mirror_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Mirror the source tables into a new lake folder under the shared working folder."""
    lake = _new_lake(spark, "mirror")
    return jobs.mirror_source_tables(_t(spark, root), lake)


# --- streams (run until caught up over the files in ``root``) ----------------------


def arriving(root: str, name: str) -> str:
    """A stream source for table ``name``, whether it is one file or a folder of part files.

    A file stream needs a pattern to accept a single file as its source.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def _stream_work(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def stream_raw_exchange(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_raw_exchange(spark, arriving(root, "raw_exchange"), _stream_work(spark, "raw_exchange"))


def stream_flight_calls(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_flight_calls(spark, arriving(root, "raw_flight_quotes"), _stream_work(spark, "flight_calls"))


def stream_exchange_summary(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_exchange_summary(spark, arriving(root, "raw_exchange"), _stream_work(spark, "exchange_summary"))


def stream_seoul_latest(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_seoul_latest(spark, arriving(root, "raw_seoul_weather"), _stream_work(spark, "seoul_latest"))


def stream_flight_fare_summary(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_flight_fare_summary(spark, arriving(root, "raw_flight_quotes"), _stream_work(spark, "fare_summary"))


def stream_climate_upsert(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_climate_upsert(spark, arriving(root, "raw_climate_summary"), _stream_work(spark, "climate_upsert"))


# --- further queries -----------------------------------------------------------------


def exchange_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return exchange.exchange_rate_daily(_t(spark, root)["raw_exchange"])


def destination_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    return destination.destination_rank_daily(*_snapshots(spark, root))


def fare_trend_per_airport(spark: SparkSession, root: str) -> DataFrame:
    """Also stores the calls that are left out because they are too small, and logs their number."""
    quotes = _t(spark, root)["raw_flight_quotes"]
    jobs.report_skipped_calls(quotes, _new_lake(spark, "fare-trend"))
    return flights.fare_trend_per_airport(quotes)


def climate_station_outliers(spark: SparkSession, root: str) -> DataFrame:
    return climate.climate_station_outliers(_t(spark, root)["raw_climate_summary"])


def destination_overview(spark: SparkSession, root: str) -> DataFrame:
    """Publish the overview in a new lake folder under the shared working folder and read it."""
    lake = _new_lake(spark, "overview")
    jobs.publish_destination_overview(_t(spark, root), lake)
    return spark.read.parquet(store.resolve(spark, table_path(lake, jobs.OVERVIEW_TABLE)))


def trip_month_planner(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return trips.trip_month_planner(t["place_static"], t["raw_climate_summary"], t["raw_flight_quotes"])


def currency_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return rates.currency_gap_days(_t(spark, root)["raw_exchange"])


def rate_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_level_shifts(_t(spark, root)["raw_exchange"])


def fare_in_local_currency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fares.fare_in_local_currency(t["raw_flight_quotes"], t["raw_exchange"], t["place_static"])


def flexible_stay_fares(spark: SparkSession, root: str) -> DataFrame:
    return fares.flexible_stay_fares(_t(spark, root)["raw_flight_quotes"])


def fare_totals(spark: SparkSession, root: str) -> DataFrame:
    return fares.fare_totals(_t(spark, root)["raw_flight_quotes"])


def fare_score(spark: SparkSession, root: str) -> DataFrame:
    """Append the newest call's scored fares to a table in a new lake folder and read it."""
    lake = _new_lake(spark, "fare-scores")
    jobs.append_fare_scores(_t(spark, root), lake)
    return spark.read.parquet(store.resolve(spark, table_path(lake, jobs.FARE_SCORE_TABLE)))


def overview_changes(spark: SparkSession, root: str, earlier: datetime = datetime(2023, 11, 30, 12),
                     later: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish what changed between two overviews in a new lake folder and read it."""
    lake = _new_lake(spark, "changes")
    jobs.publish_overview_changes(_t(spark, root), lake, earlier, later)
    return spark.read.parquet(store.resolve(spark, table_path(lake, jobs.CHANGES_TABLE)))


def closed_flight_calls(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.closed_flight_calls(spark, arriving(root, "raw_flight_quotes"), _stream_work(spark, "closed_calls"))


def route_counts_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store a sketch of each day's routes in a new lake folder and count routes over several periods from them."""
    table = table_path(_new_lake(spark, "routes"), routes.SKETCH_TABLE)
    store.publish(routes.daily_route_sketches(_t(spark, root)["raw_flight_quotes"]), table)
    return routes.route_counts(spark.read.parquet(store.resolve(spark, table)))
