"""Jobs that write: run snapshots, the daily run, refreshes, compaction, merges and backfills.

A *lake* is a folder of stored tables, one sub-folder per table
(``<lake>/<name>.parquet``).  Jobs are safe to rerun: a run's snapshot rows are
stamped with its ``as_of`` and appended only if that stamp is absent, and
replacements go through :func:`tripcast.sources.store.publish`.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import DEFAULT_AS_OF
from tripcast.functions.calendar import run_stamp, ts_literal
from tripcast.plans import climate, destination, exchange, fares, flights, quality
from tripcast.operators.ranking import latest_per_key
from tripcast.sources import store
from tripcast.sources.tables import SCHEMAS, SNAPSHOT_IDS, Tables, table_path
from tripcast.sources.tables import I, S, T, make_schema

log = logging.getLogger(__name__)

SNAPSHOT_TABLES = ["exchange_snapshots", "fare_snapshots", "weather_snapshots"]
DESTINATION_TABLE = "destination_scores"
OVERVIEW_TABLE = "destination_overview"
FARE_SCORE_TABLE = "fare_scores"
CHANGES_TABLE = "overview_changes"
DESTINATION_SCHEMA = make_schema(("placeMainDescId", S), ("placeId", S), ("score", I), ("created", T),
                             ("dateToShow", T))


def lake_tables(spark: SparkSession, raw_root: str, lake: str) -> Tables:
    """Raw inputs from ``raw_root``; snapshot tables from the lake."""
    return Tables(spark, raw_root, {t: table_path(lake, t) for t in SNAPSHOT_TABLES})


def run_summaries(tables: Tables, as_of: datetime) -> dict[str, DataFrame]:
    """The three summaries of one run.  Building them runs the fare-batch guard
    and reads the home temperature, so a run that must fail fails here,
    before anything is written."""
    return {
        "exchange_snapshots": exchange.exchange_summary(tables["raw_exchange"], as_of),
        "fare_snapshots": flights.flight_fare_summary(tables["raw_flight_quotes"], as_of),
        "weather_snapshots": climate.climate_score(tables["raw_climate_summary"],
                                                   tables["raw_seoul_weather"], as_of),
    }


def _append_mark(table: str, as_of: datetime, state: str) -> str:
    """A folder beside ``table`` which says that a run's append was ``started`` or ``finished``."""
    folder, _, name = table.rstrip("/").rpartition("/")
    return f"{folder}/_appends/{name}/{run_stamp(as_of)}-{as_of.microsecond:06d}/{state}"


def rows_to_append(df: DataFrame, table: str, name: str, as_of: datetime) -> DataFrame:
    """A run's rows that ``table`` still needs.

    These are all of them if the table holds no row of the run, and none if it does.  Only
    where an append of this run was started and never finished are they those that it left
    out; a run's ids depend only on its input and ``as_of``, so they tell which are there.
    """
    spark, schema = df.sparkSession, SCHEMAS.get(name, DESTINATION_SCHEMA)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if not store.exists(spark, table):
        return rows
    stored = spark.read.schema(schema).parquet(store.resolve(spark, table)).where(F.col("created") == ts_literal(as_of))
    stopped = (store.exists(spark, _append_mark(table, as_of, "started"))
               and not store.exists(spark, _append_mark(table, as_of, "finished")))
    if not stopped:
        return rows if stored.isEmpty() else rows.limit(0)
    key = SNAPSHOT_IDS.get(name, DESTINATION_SCHEMA.fieldNames()[0])
    return rows.join(stored.select(key), key, "left_anti").select(*rows.columns)


def append_marked(rows: DataFrame, table: str, as_of: datetime) -> int:
    """Append ``rows`` of a run and note its start and end, so that a stopped append is known."""
    spark = rows.sparkSession
    store.make_folder(spark, _append_mark(table, as_of, "started"))
    appended = store.append_rows(rows, table)
    store.make_folder(spark, _append_mark(table, as_of, "finished"))
    return appended


def append_once(df: DataFrame, table: str, name: str, as_of: datetime) -> int:
    """Append a run's rows unless ``table`` already holds the run; returns the appended rows."""
    return append_marked(rows_to_append(df, table, name, as_of), table, as_of)


def _total(spark: SparkSession, table: str, name: str) -> int:
    schema = SCHEMAS.get(name, DESTINATION_SCHEMA)
    return spark.read.schema(schema).parquet(store.resolve(spark, table)).count()


def append_summary(tables: Tables, lake: str, name: str, as_of: datetime = DEFAULT_AS_OF) -> int:
    """Append one run's summary to snapshot table ``name`` in the lake; returns the appended rows.

    ``name`` is ``exchange_snapshots``, ``fare_snapshots`` or ``weather_snapshots``.
    Guards (fare batch size, home reading) run before the write; a table that
    already holds this run is left unchanged and 0 is returned.
    """
    builders = {
        "exchange_snapshots": lambda: exchange.exchange_summary(tables["raw_exchange"], as_of),
        "fare_snapshots": lambda: flights.flight_fare_summary(tables["raw_flight_quotes"], as_of),
        "weather_snapshots": lambda: climate.climate_score(tables["raw_climate_summary"],
                                                           tables["raw_seoul_weather"], as_of),
    }
    appended = append_once(builders[name](), table_path(lake, name), name, as_of)
    log.info("%s: appended %d rows", name, appended)
    return appended


def append_destination_scores(tables: Tables, lake: str, as_of: datetime = DEFAULT_AS_OF) -> int:
    """Append destination scores computed from the lake's snapshots; returns the appended rows."""
    stored = lake_tables(tables.spark, tables.root, lake)
    scores = destination.destination_score(stored["place_static"], stored["weather_snapshots"],
                                           stored["exchange_snapshots"], stored["fare_snapshots"], as_of)
    appended = append_once(scores, table_path(lake, DESTINATION_TABLE), DESTINATION_TABLE, as_of)
    log.info("%s: appended %d rows", DESTINATION_TABLE, appended)
    return appended


def append_run_snapshots(tables: Tables, lake: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append one run's exchange, fare and climate summaries exactly once.

    Returns one row per snapshot table: rows appended by this call (0 when the
    table already holds this run) and the table's total afterwards.
    """
    spark = tables.spark
    summaries = run_summaries(tables, as_of)

    def append(name: str) -> tuple[str, int, int]:
        target = table_path(lake, name)
        appended = append_once(summaries[name], target, name, as_of)
        log.info("%s: appended %d rows", name, appended)
        return name, appended, _total(spark, target, name)

    # The three tables are independent: their jobs run concurrently on the cluster.
    with ThreadPoolExecutor(max_workers=len(SNAPSHOT_TABLES)) as pool:
        report = list(pool.map(append, SNAPSHOT_TABLES))
    return spark.createDataFrame(report, "table string, appended bigint, total bigint")


def daily_destination_refresh(tables: Tables, lake: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily run: three summaries appended to the lake's snapshots, then
    destination scores from the enlarged snapshots, appended to the score table.

    All four results are computed and stored aside first, so a run that fails leaves
    every table as it was.  Only then are their rows appended; a rerun with the same
    ``as_of`` adds what a stopped run left out, and nothing twice.  Returns the run's
    destination rows.
    """
    spark = tables.spark
    aside = f"{lake.rstrip('/')}/_runs/{run_stamp(as_of)}-{uuid.uuid4().hex[:8]}"

    def staged(name: str, df: DataFrame) -> DataFrame:
        schema = SCHEMAS.get(name, DESTINATION_SCHEMA)
        df.write.parquet(f"{aside}/{name}")
        return spark.read.schema(schema).parquet(f"{aside}/{name}")

    results, enlarged = {}, {}
    for name, summary in run_summaries(tables, as_of).items():
        results[name] = staged(name, rows_to_append(summary, table_path(lake, name), name, as_of))
        stored = Tables(spark, lake, {name: table_path(lake, name)})
        enlarged[name] = stored[name].unionByName(results[name]) if store.exists(spark, table_path(lake, name)) \
            else results[name]
    scores = destination.destination_score(tables["place_static"], enlarged["weather_snapshots"],
                                           enlarged["exchange_snapshots"], enlarged["fare_snapshots"], as_of)
    results[DESTINATION_TABLE] = staged(
        DESTINATION_TABLE, rows_to_append(scores, table_path(lake, DESTINATION_TABLE), DESTINATION_TABLE, as_of))
    for name, rows in results.items():
        log.info("%s: appended %d rows", name, append_marked(rows, table_path(lake, name), as_of))
    stored_scores = store.resolve(spark, table_path(lake, DESTINATION_TABLE))
    out = spark.read.schema(DESTINATION_SCHEMA).parquet(stored_scores)
    return out.where(F.col("created") == ts_literal(as_of))


def publish_destination_overview(tables: Tables, lake: str, as_of: datetime = DEFAULT_AS_OF) -> int:
    """Replace the published overview of all destinations; returns the row count."""
    overview = destination.destination_overview(tables["place_static"], tables["weather_snapshots"],
                                                tables["exchange_snapshots"], tables["fare_snapshots"], as_of)
    rows = store.publish(overview, table_path(lake, OVERVIEW_TABLE))
    log.info("%s: published %d rows", OVERVIEW_TABLE, rows)
    return rows


def publish_overview_changes(tables: Tables, lake: str, earlier: datetime, later: datetime) -> int:
    """Store the overviews of two times and publish what changed between them; returns the number of changes."""
    versions = []
    for as_of in (earlier, later):
        table = table_path(lake, f"{OVERVIEW_TABLE}_{run_stamp(as_of)}")
        store.publish(destination.overview_as_of(tables["place_static"], tables["weather_snapshots"],
                                                 tables["exchange_snapshots"], tables["fare_snapshots"], as_of), table)
        versions.append(tables.spark.read.parquet(store.resolve(tables.spark, table)))
    rows = store.publish(destination.overview_changes(*versions), table_path(lake, CHANGES_TABLE))
    log.info("%s: published %d rows", CHANGES_TABLE, rows)
    return rows


def report_skipped_calls(quotes: DataFrame, lake: str) -> int:
    """Store the calls that are too small for a fare summary, with their sizes; returns their number."""
    rows = store.publish(flights.calls_too_small(quotes), table_path(lake, "skipped_flight_calls"))
    log.warning("%d calls skipped as too small", rows)
    return rows


def append_fare_scores(tables: Tables, lake: str) -> int:
    """Append the newest call's scored fares to the lake once; returns the appended rows.

    Raises before anything is written if the call is too small.  A call is known by its
    newest write time, so one that was scored before adds nothing.
    """
    table, spark = table_path(lake, FARE_SCORE_TABLE), tables.spark
    scores = fares.fare_score(tables["raw_flight_quotes"])
    if store.exists(spark, table):
        scores = scores.join(spark.read.parquet(store.resolve(spark, table)).select("airportId", "created"),
                             ["airportId", "created"], "left_anti").select(*scores.columns)
    appended = store.append_rows(scores, table)
    log.info("%s: appended %d rows", FARE_SCORE_TABLE, appended)
    return appended


def refresh_stored_weather(tables: Tables, lake: str, as_of: datetime = DEFAULT_AS_OF) -> int:
    """Replace the lake's weather snapshots with their refreshed form; returns the row count."""
    name = "weather_snapshots"
    stored = lake_tables(tables.spark, tables.root, lake)
    refreshed = climate.weather_refresh(stored[name], tables["raw_seoul_weather"], as_of)
    return store.publish(refreshed, table_path(lake, name))


def compact_snapshots(df: DataFrame, name: str = "weather_snapshots") -> DataFrame:
    """One row per stored id; rows sharing an id are identical copies."""
    return df.dropDuplicates([SNAPSHOT_IDS[name]])


def compact_stored_table(spark: SparkSession, lake: str, name: str) -> int:
    table = table_path(lake, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(store.resolve(spark, table))
    return store.publish(compact_snapshots(df, name), table)


def store_conformed(conformed: DataFrame, valid: str, quarantine: str, reason: str = "reason",
                    partition_by: list[str] | None = None, keep_flagged: bool = False) -> dict[str, int]:
    """Write usable rows to ``valid`` and rejected rows to ``quarantine``; return counts per reason.

    With ``keep_flagged`` the typed table holds every row, with its reason.

    Two passes over the input instead of caching it: at scale a re-scan is
    cheaper than holding the whole conformed input.  Per-reason counts come
    from the quarantine table, which holds only rejected rows.
    """
    spark = conformed.sparkSession
    usable = conformed if keep_flagged else conformed.where(F.col(reason).isNull()).drop(reason)
    if partition_by:
        # Range partitioning on (partition value, row hash) writes each partition
        # value into few files while a large value still spreads over several tasks.
        usable = usable.repartitionByRange(*partition_by, F.xxhash64(*usable.columns))
    counts = {"valid": store.publish(usable, valid, partition_by)}
    store.publish(conformed.where(F.col(reason).isNotNull()), quarantine)
    rejected = spark.read.parquet(store.resolve(spark, quarantine)).groupBy(reason).count().collect()
    counts.update({r[0]: r[1] for r in rejected})
    return counts


CONFORM_JOBS = {
    "raw_exchange": (quality.conform_raw_exchange, "reason", None),
    "raw_flight_quotes": (quality.conform_flight_quotes, "reason", ["apiCallId"]),
    "raw_climate_summary": (quality.conform_climate_rows, "reason", ["month"]),
    "raw_seoul_weather": (quality.conform_seoul_weather, "reason", None),
    "place_static": (quality.conform_place_static, "issue", None),
}


# Tables whose flagged rows are still of use and stay in the typed table.
KEEP_FLAGGED = {"raw_seoul_weather", "place_static"}


def conform_all(tables: Tables, lake: str) -> dict[str, dict[str, int]]:
    """Run every conform job into ``<lake>/<table>_typed`` and ``<lake>/<table>_quarantine``."""
    out = {}
    for name, (job, reason, parts) in CONFORM_JOBS.items():
        out[name] = store_conformed(job(tables[name]), table_path(lake, f"{name}_typed"),
                                    table_path(lake, f"{name}_quarantine"), reason, parts, name in KEEP_FLAGGED)
        if name == "raw_flight_quotes":  # quotes delivered twice are stored once
            out[name]["copies_removed"] = tables[name].count() - sum(out[name].values())
    return out


CLIMATE_KEY = ["station", "measureDate"]
CURATED_CLIMATE_COLUMNS = ["station", "measureDate", "rawWeatherGlobalSummaryId", "country", "state",
                           *[f.name for f in SCHEMAS["raw_climate_summary"].fields[5:]]]


def upsert_climate_summary(rows: DataFrame) -> DataFrame:
    """One row per (station, measureDate): the row with the greatest id wins.

    The rule is a maximum, so merging in any order or batching gives the same
    table, and merging a batch twice changes nothing.
    """
    dated = rows.where(F.col("measureDate").isNotNull())
    winners = latest_per_key(dated, CLIMATE_KEY, [F.col("rawWeatherGlobalSummaryId").desc()])
    return winners.select(*CURATED_CLIMATE_COLUMNS)


def climate_year(df: DataFrame):
    """Partition value of a curated row: the year it describes.  A monthly load
    touches one or two years, so a merge rewrites a small slice of the table."""
    return F.date_format("measureDate", "yyyy")


def read_curated_climate(spark: SparkSession, curated: str, years: list[str] | None = None) -> DataFrame:
    """The curated climate table (or only some of its years)."""
    paths = store.partition_paths(spark, curated, years)
    if not paths:
        return spark.createDataFrame([], SCHEMAS["raw_climate_summary"]).select(*CURATED_CLIMATE_COLUMNS)
    return spark.read.parquet(*paths).select(*CURATED_CLIMATE_COLUMNS)


def merge_climate(batch: DataFrame, curated: str) -> dict[str, int]:
    """Merge a batch of raw rows into the curated table; returns inserted and replaced key counts.

    Only the years the batch touches are read and rewritten, as one new
    version whose year pointers are then swapped; other years keep their
    data.  The previous versions stay on storage, so the counts compare the
    new and old data of the touched years without caching anything.
    """
    spark = batch.sparkSession
    incoming = upsert_climate_summary(batch)
    years = [r[0] for r in incoming.select(climate_year(incoming)).distinct().collect()]
    if not years:
        return {"inserted": 0, "replaced": 0}
    old = read_curated_climate(spark, curated, years)
    merged = upsert_climate_summary(old.unionByName(incoming)).withColumn("_year", climate_year(incoming))
    store.publish_partitions(merged, curated, "_year")
    new = read_curated_climate(spark, curated, years)
    before = old.select(*CLIMATE_KEY, F.col("rawWeatherGlobalSummaryId").alias("_old"))
    diff = new.join(before, CLIMATE_KEY, "left").agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull()
                   & (F.col("_old") != F.col("rawWeatherGlobalSummaryId"))).alias("replaced")).first()
    return {"inserted": diff["inserted"], "replaced": diff["replaced"]}


EMPTY_DAYS = "_empty"  # below a backfill's folder: a folder for each finished day without rows


def _stored_days(spark: SparkSession, out_dir: str) -> set[date]:
    """Days with a folder of their own, and days that were found to have no rows."""
    return {date.fromisoformat(name[4:]) for folder in (out_dir, f"{out_dir}/{EMPTY_DAYS}")
            for name in store.list_folders(spark, folder) if name.startswith("day=")}


def _missing_chunks(done: set[date], first: date, last: date, chunk_days: int) -> list[tuple[date, date]]:
    missing = [d for d in exchange.day_range(first, last) if d not in done]
    chunks = []
    for d in missing:
        if chunks and (d - chunks[-1][1]).days == 1 and (d - chunks[-1][0]).days < chunk_days:
            chunks[-1] = (chunks[-1][0], d)
        else:
            chunks.append((d, d))
    return chunks


def backfill(compute, spark: SparkSession, out_dir: str, first: date, last: date,
             chunk_days: int = 7) -> list[tuple[date, date]]:
    """Write ``compute(first, last)`` partitioned by ``day``, a chunk of days per job.

    Days already stored are skipped, so a stopped backfill resumes at the first
    missing day; a chunk is written with dynamic partition overwrite, so a
    chunk that failed half-way is rewritten whole.  Returns the chunks written.
    """
    chunks = _missing_chunks(_stored_days(spark, out_dir), first, last, chunk_days)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for lo, hi in chunks:
        # Rows of a day come together first, or every task would write a file for each day.
        compute(lo, hi).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(out_dir)
        for day in set(exchange.day_range(lo, hi)) - _stored_days(spark, out_dir):
            store.make_folder(spark, f"{out_dir}/{EMPTY_DAYS}/day={day}")
        log.info("stored days %s..%s", lo, hi)
    return chunks


def exchange_backfill_job(tables: Tables, out_dir: str, first: date = date(2023, 11, 1),
                          last: date = date(2024, 1, 30), chunk_days: int = 7):
    raw = tables["raw_exchange"]
    return backfill(lambda lo, hi: exchange.exchange_backfill(raw, lo, hi), tables.spark, out_dir,
                    first, last, chunk_days)


def destination_history_job(tables: Tables, out_dir: str, first: date = date(2023, 12, 1),
                            last: date = date(2024, 1, 30), chunk_days: int = 7):
    t = [tables[n] for n in ("place_static", "weather_snapshots", "exchange_snapshots", "fare_snapshots")]
    return backfill(lambda lo, hi: destination.destination_score_history(*t, lo, hi), tables.spark,
                    out_dir, first, last, chunk_days)


# How each source table is laid out in the lake: partition columns and sort order.
MIRROR_LAYOUT = {
    "raw_exchange": ([], ["currencyUnit", "rateDate"]),
    "raw_flight_quotes": (["apiCallId"], ["queryDestinationPlace", "quoteFirstDepartureDate"]),
    "raw_climate_summary": ([], ["country", "state", "measureDate"]),
    "raw_seoul_weather": ([], ["writeDate"]),
    "place_static": ([], ["placeId"]),
}


def mirror_tables(read, lake: str, spark: SparkSession) -> DataFrame:
    """Copy each source table (``read(name)``) into the lake, partitioned and sorted
    for parallel, pruned reads; each copy replaces the previous one atomically.
    Returns rows copied per table."""
    report = []
    for name, (parts, order) in MIRROR_LAYOUT.items():
        df = read(name)
        # Range partitioning keeps each partition value in few files without
        # sending a hot value (one large call) to a single task.
        df = df.repartitionByRange(*parts, *order) if parts else df.sortWithinPartitions(*order)
        rows = store.publish(df, table_path(lake, name), parts or None)
        report.append((name, rows))
    return spark.createDataFrame(report, "table string, rows bigint")


def mirror_source_tables(tables: Tables, lake: str) -> DataFrame:
    """Mirror tables readable through ``tables`` (for example another lake folder)."""
    return mirror_tables(tables.__getitem__, lake, tables.spark)


def mirror_operational_db(spark: SparkSession, url: str, lake: str, options: dict[str, str] | None = None,
                          num_partitions: int = 64) -> DataFrame:
    """Mirror the operational database's source tables over parallel JDBC reads."""
    from tripcast.sources.jdbc import read_operational
    return mirror_tables(lambda name: read_operational(spark, url, name, options, num_partitions), lake, spark)
