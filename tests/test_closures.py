"""Closures that overlap, against brute force over every pair."""

import datetime as dt
import itertools
import random

import pytest
from cardlake.plans import closures
from tests.compare import assert_same_rows

T0 = dt.datetime(2017, 1, 1)
END = dt.datetime(9999, 1, 1)


def overlapping(found, cities):
    pairs = []
    for (m, a, b), (o, c, d) in itertools.permutations(found, 2):
        if m < o and max(a, c) < min(b or END, d or END):
            ends = [e for e in (b, d) if e]
            pairs += [(city, m, o, max(a, c), min(ends) if ends else None) for city in cities.get(m, set()) & cities.get(o, set())]
    return pairs


def test_every_overlap_is_found_once(spark):
    draw = random.Random(8)
    found, cities = [], {f"m{i:02}": {draw.choice("123"), draw.choice("123")} for i in range(30)}
    for m in [*cities, "nowhere"]:
        at = draw.randrange(300)
        for _ in range(draw.randrange(4)):
            end = at + draw.randrange(1, 200)
            found.append((m, T0 + dt.timedelta(days=at), T0 + dt.timedelta(days=end) if draw.random() < 0.8 else None))
            if found[-1][2] is None:
                break
            at = end + draw.randrange(1, 50)
    table = spark.createDataFrame(found, "merchant_id string, closed_from timestamp, closed_to timestamp")
    places = spark.createDataFrame([(m, c) for m, cs in cities.items() for c in cs], "merchant_id string, city_id string")
    for days in (7, 400):
        pairs = closures.closed_together_from(table, places, days)
        assert_same_rows(pairs.collect(), overlapping(found, cities))


def winners(found, purchases):
    """Replays every closure: (card, merchant, time, amount) rows against (merchant, from, to)."""
    visits = {}
    for card, merchant, at, amount in purchases:
        visits.setdefault(card, {}).setdefault(merchant, []).append((at, amount or 0.0))
    sums = {}
    for merchant, start, end in found:
        for shops in visits.values():
            if not any(at < start for at, _ in shops.get(merchant, [])):
                continue
            for other, rows in shops.items():
                meanwhile = [amount for at, amount in rows if start <= at < (end or END)]
                if other != merchant and meanwhile and not any(at < start for at, _ in rows):
                    cards, sales = sums.get((merchant, start, other), (0, 0.0))
                    sums[merchant, start, other] = cards + 1, sales + sum(meanwhile)
    return [(*key, *value) for key, value in sums.items()]


@pytest.mark.parametrize("parts", [1, 5])
def test_customers_won_with_a_busy_card_and_equal_instants(spark, parts):
    draw = random.Random(parts)
    day = lambda n: T0 + dt.timedelta(days=n)
    found = [("m0", day(10), day(20)), ("m0", day(30), None), ("m1", day(5), day(20)), ("m2", day(0), day(1)), ("gone", day(3), None)]
    rows = [
        ("busy" if draw.random() < 0.4 else f"c{draw.randrange(30)}", f"m{int(draw.paretovariate(0.6)) % 25}", day(draw.randrange(40)), draw.choice([None, 2.5, -1.0, 1e22, 7.25]))
        for _ in range(800)
    ]
    table = spark.createDataFrame(
        [(i, *r, r[2]) for i, r in enumerate(rows + [(None, "m0", day(1), 1.0), ("c1", None, day(12), 1.0)])],
        "purchase_id long, card_id string, merchant_id string, purchase_date timestamp, purchase_amount double, received_at timestamp",
    )
    closed = spark.createDataFrame(found, "merchant_id string, closed_from timestamp, closed_to timestamp")
    assert_same_rows(closures.customers_won_from(closed, table, parts).collect(), winners(found, rows))
    assert closures.customers_won_from(closed, table.limit(0), parts).isEmpty()


def test_only_spending_where_cards_were_won_is_added_up(spark, monkeypatch):
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [("c1", "closed", day(1)), ("c1", "winner", day(12)), ("c2", "other", day(3)), ("c2", "other", day(14))]
    table = spark.createDataFrame(
        [(i, *r, 2.5, r[2]) for i, r in enumerate(rows)],
        "purchase_id long, card_id string, merchant_id string, purchase_date timestamp, purchase_amount double, received_at timestamp",
    )
    closed = spark.createDataFrame([("closed", day(10), None)], "merchant_id string, closed_from timestamp, closed_to timestamp")
    summed, added = closures.running_sums, []
    monkeypatch.setattr(closures, "running_sums", lambda line, *args: added.extend(line.collect()) or summed(line, *args))
    assert [tuple(r)[2:] for r in closures.customers_won_from(closed, table).collect()] == [("winner", 1, 2.5)]
    assert {r.merchant_id for r in added} == {"winner"}
