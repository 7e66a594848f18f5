"""Run time helpers: one ``as_of`` value drives every date a job derives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(as_of: datetime) -> datetime:
    return as_of.replace(hour=0, minute=0, second=0, microsecond=0)


def month_after(as_of: datetime) -> int:
    """Calendar month after ``as_of``; December wraps to January."""
    return as_of.month % 12 + 1


def run_stamp(as_of: datetime) -> str:
    """``yyyyMMddHHmmss`` of the run, the suffix of every generated id."""
    return as_of.strftime("%Y%m%d%H%M%S")


def ts_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def naive_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a naive timestamp as stored, whatever the session's time zone."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def day_start(ts: Column) -> Column:
    """Midnight of a naive timestamp, as a naive timestamp (no time zone involved)."""
    return F.to_date(ts).cast("timestamp_ntz")


def sequence_id(prefix: str, position: Column, as_of: datetime | Column) -> Column:
    """``<prefix>_<position padded to at least 4 digits>_<yyyyMMddHHmmss>``."""
    if isinstance(as_of, datetime):
        stamp = F.lit(run_stamp(as_of))
    else:
        stamp = F.regexp_replace(naive_text(as_of), "[^0-9]", "")
    return F.format_string("%s_%04d_%s", F.lit(prefix), position.cast("long"), stamp)


def stamp_run(as_of: datetime | Column) -> dict[str, Column]:
    """``created`` = as_of and ``dateToShow`` = its midnight."""
    if isinstance(as_of, datetime):
        return {"created": ts_literal(as_of), "dateToShow": ts_literal(midnight(as_of))}
    return {"created": as_of.cast("timestamp_ntz"),
            "dateToShow": day_start(as_of)}
