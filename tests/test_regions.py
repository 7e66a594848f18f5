"""Exact medians and route sketches, on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta
from tripcast.plans.routes import daily_route_sketches, route_counts
from tripcast.sources.tables import SCHEMAS


def test_routes_of_any_period(spark):
    rng, start = random.Random(3), date(2024, 1, 1)
    seen = [(start + timedelta(days=rng.choice([0, 1, 2, 5, 9])), f"A{rng.randrange(30)}", f"B{rng.randrange(30)}") for _ in range(3000)]
    rows = [(f"q{i}", "c", i, 1.0, True, "", a, b, None, datetime(d.year, d.month, d.day, 9)) for i, (d, a, b) in enumerate(seen)]
    rows += [("x", "c", 1, 1.0, True, "", None, "B1", None, datetime(2024, 1, 1)), ("y", "c", 1, 1.0, True, "", "A", "B", None, None)]
    counts = route_counts(daily_route_sketches(spark.createDataFrame(rows, SCHEMAS["raw_flight_quotes"])), (1, 3)).collect()
    assert len(counts) == 10
    for r in counts:
        exact = len({(a, b) for d, a, b in seen if 0 <= (r.lastDay - d).days < r.days})
        assert abs(r.routes - exact) <= max(2, 0.03 * exact)
