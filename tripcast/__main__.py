"""Command line: run a query and write its result, or run the daily job.

    python -m tripcast query destination_score --tables /data/tables --out /data/out/scores
    python -m tripcast daily --tables /data/tables --lake /data/lake --as-of "2024-01-30 12:00:00"

The session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime

from tripcast import DEFAULT_AS_OF, jobs, queries
from tripcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripcast")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write it as parquet (or show it)")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    q.add_argument("--out", help="output folder; shows the first rows when omitted")
    d = sub.add_parser("daily", help="append the run's summaries and destination scores to a lake")
    d.add_argument("--tables", required=True)
    d.add_argument("--lake", required=True, help="folder holding the snapshot tables")
    d.add_argument("--as-of", default=DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master or "local[*]")
    if args.command == "query":
        df = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        as_of = datetime.strptime(args.as_of, "%Y-%m-%d %H:%M:%S")
        jobs.daily_destination_refresh(jobs.lake_tables(spark, args.tables, args.lake), args.lake, as_of).show()


if __name__ == "__main__":
    main()
