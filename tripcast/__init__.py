"""tripcast: Spark jobs that score travel destinations.

Raw exchange quotes, flight quotes and climate summaries become per-currency,
per-airport and per-region scores with short Korean descriptions, and those
are blended into one score per destination.  Every job is a DataFrame plan, so
the same code runs on a laptop or a cluster.
"""

from datetime import datetime

DEFAULT_AS_OF = datetime(2024, 1, 30, 12, 0, 0)

__all__ = ["DEFAULT_AS_OF"]
