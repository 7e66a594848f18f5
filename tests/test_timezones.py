"""Naive timestamps: results do not depend on the session time zone."""

from tripcast import queries


def test_results_ignore_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([sorted(map(str, q(spark, sf001).collect())) for q in
                            (queries.flight_fare_summary, queries.exchange_summary, queries.stale_snapshot_keys)])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
