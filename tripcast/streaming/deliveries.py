"""Announce each delivery of an API call once its quotes have stopped coming.

A delivery is a run of a call's quotes without a pause in their write times.  Quotes may
arrive in any order, however late and more than once.  What identifies and dates a quote is
therefore stored as it arrives, and the deliveries of a call are found anew from all its
quotes whenever some arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripcast.sources import store
from tripcast.streaming.jobs import landed_calls, run_until_caught_up, table_stream

PAUSE = timedelta(minutes=30)
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
RUN = "apiCallId string, first long, last long, quotes long"  # times in microseconds
DELIVERY = "apiCallId string, firstWrite timestamp_ntz, lastWrite timestamp_ntz, quotes bigint"


def call_deliveries(quotes: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """Every delivery of each call, in the form of :data:`RUN`.

    Time is cut into slots as long as ``pause``.  Quotes of one slot always belong together, so
    tasks count them before a call's slots are put in order, and a large call stays a few rows.
    """
    gap = pause // timedelta(microseconds=1)
    written = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, writeDate)")
    once = quotes.where("writeDate is not null").groupBy("apiCallId", "rawFlightQuotesId").agg(F.min(written).alias("at"))
    slots = once.groupBy("apiCallId", (F.col("at") - F.pmod("at", F.lit(gap))).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("quotes"))
    in_order = Window.partitionBy("apiCallId").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap, F.lit(True))
    return (slots.withColumn("opens", opens.cast("int")).withColumn("delivery", F.sum("opens").over(in_order))
            .groupBy("apiCallId", "delivery")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("quotes").alias("quotes")).drop("delivery"))


def closed_deliveries(deliveries: DataFrame, pause: timedelta) -> DataFrame:
    """Those after which any call has had a quote for ``pause`` or longer."""
    newest = deliveries.select(F.max("last")).scalar()
    moment: dict[str, Column] = {name: F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})")
                                 for name, c in (("firstWrite", "first"), ("lastWrite", "last"))}
    return (deliveries.where(newest - F.col("last") >= pause // timedelta(microseconds=1))
            .select("apiCallId", *[c.alias(name) for name, c in moment.items()], "quotes"))


def closed_flight_calls(spark: SparkSession, source: str, work: str, pause: timedelta = PAUSE,
                        trigger_interval: str | None = None, max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Closed deliveries of API calls, kept current as quotes arrive.

    Each micro-batch writes the deliveries that it closed or corrected to
    ``<work>/announced_deliveries/batch_id=<id>``.  Those are written before the table of
    closed deliveries changes, so a batch that is repeated after a stop announces the same.
    """
    table, closed, announced = (f"{work}/{name}" for name in ("call_deliveries", "closed_deliveries", "announced_deliveries"))
    quotes, calls = f"{work}/arrived_quotes", f"{work}/arrived_calls"

    def update(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch replaces what it stored before.
        fresh = f"{quotes}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(fresh)
        spark.read.schema(batch.schema).parquet(fresh).select("apiCallId").distinct() \
            .write.mode("overwrite").parquet(f"{calls}/batch_id={batch_id}")
        arrived = spark.read.schema("apiCallId string, batch_id long").parquet(calls)
        in_batch = F.col("batch_id") == batch_id
        changed = call_deliveries(landed_calls(spark, quotes, arrived, in_batch), pause)
        if store.exists(spark, table):
            others = spark.read.schema(RUN).parquet(store.resolve(spark, table)).join(arrived.where(in_batch), "apiCallId", "left_anti")
            changed = others.unionByName(changed)
        store.publish(changed, table)
        now = closed_deliveries(spark.read.schema(RUN).parquet(store.resolve(spark, table)), pause)
        news = now
        if store.exists(spark, closed):
            news = now.exceptAll(spark.read.schema(DELIVERY).parquet(store.resolve(spark, closed)))
        if not store.exists(spark, f"{announced}/batch_id={batch_id}/_SUCCESS"):
            news.write.mode("overwrite").parquet(f"{announced}/batch_id={batch_id}")
        store.publish(now, closed)

    query = run_until_caught_up(
        table_stream(spark, source, "raw_flight_quotes", max_files).where("writeDate is not null")
        .select("rawFlightQuotesId", "apiCallId", "writeDate").writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{work}/_checkpoints/closed_calls"), "closed_calls", trigger_interval)
    if trigger_interval:
        return query
    if not store.exists(spark, closed):
        return spark.createDataFrame([], DELIVERY)
    return spark.read.schema(DELIVERY).parquet(store.resolve(spark, closed))
