"""Trips are whole wherever weeks turn."""

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators.trips import with_trips

MONDAY = dt.datetime(2018, 1, 8)


def found(spark, hours, gap):
    rows = spark.createDataFrame([(card, MONDAY + dt.timedelta(hours=h)) for card, hs in hours.items() for h in hs], "card string, at timestamp")
    hour = [((F.unix_timestamp(c) - F.unix_timestamp(F.lit(MONDAY))) / 3600).alias(c) for c in ("at", "trip", "ended")]
    return sorted(tuple(r) for r in with_trips(rows, "card", "at", gap).select("card", *hour).collect())


def expected(hours, gap):
    out = []
    for card, hs in hours.items():
        trips = []
        for h in sorted(hs):
            if trips and h <= trips[-1][-1] + gap:
                trips[-1].append(h)
            else:
                trips.append([h])
        out += [(card, float(h), float(t[0]), float(t[-1])) for t in trips for h in t]
    return sorted(out)


def test_trips_across_weeks(spark):
    hours = {"a": [-3, -1, 1, 1, 3, 6, 100], "b": [-2, 0.5, 168, 170, 166], "c": [*range(-200, 400, 2)], "d": [-2, 0], "e": [-1, 2]}
    assert found(spark, hours, 2) == expected(hours, 2)
    # A gap of more than a week.
    far = {"a": [0, 190, 400, 595], "b": [0, 201, 202]}
    assert found(spark, far, 200) == expected(far, 200)
