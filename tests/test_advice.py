"""Advice operators against brute-force answers on small made-up inputs."""

import itertools
import math
import random

from cardlake.operators.hours import opening_window
from cardlake.plans import advice


def brute_window(counts, coverage):
    total = sum(counts)
    best = None
    for length in range(1, 25):
        for start in range(24):
            c = sum(counts[(start + i) % 24] for i in range(length))
            if c >= coverage * total - 1e-12:
                cand = (length, -c, start)
                best = cand if best is None or cand < best else best
        if best is not None:
            break
    length, neg, start = best
    return start, (start + length) % 24, -neg / total


def test_opening_window_matches_brute_force(spark):
    rng = random.Random(5)
    groups = []
    for g in range(30):
        counts = [0] * 24
        # skewed profiles, some wrapping midnight, some with empty hours
        peak = rng.randrange(24)
        for h in range(24):
            d = min((h - peak) % 24, (peak - h) % 24)
            counts[h] = max(0, int(rng.gauss(50 * math.exp(-d / 3), 3))) if rng.random() > 0.1 else 0
        if sum(counts) == 0:
            counts[peak] = 1
        groups.append(counts)
    rows = [(g, h, c) for g, counts in enumerate(groups) for h, c in enumerate(counts) if c > 0]
    df = spark.createDataFrame(rows, "g int, h int, n long")
    got = {r.g: (r.open_hour, r.close_hour, r.share) for r in opening_window(df, ["g"], "h", "n", 0.8).collect()}
    for g, counts in enumerate(groups):
        o, c, s = brute_window(counts, 0.8)
        assert got[g][:2] == (o, c), (g, counts)
        assert math.isclose(got[g][2], s)


def test_association_matches_direct_formula(spark):
    rows = [(c, k) for c, k, n in [(1, "A", 30), (1, "B", 10), (2, "A", 5), (2, "B", 25), (3, "C", 7), (None, "A", 4)] for _ in range(n)]
    df = spark.createDataFrame(rows, "city_id int, category string")
    got = advice.city_category_association_from(df).first()
    cells = {}
    for c, k in rows:
        if c is not None:
            cells[(c, k)] = cells.get((c, k), 0) + 1
    n = sum(cells.values())
    r = {c: sum(v for (cc, _), v in cells.items() if cc == c) for c, _ in cells}
    col = {k: sum(v for (_, kk), v in cells.items() if kk == k) for _, k in cells}
    chi2 = sum((cells.get((c, k), 0) - r[c] * col[k] / n) ** 2 / (r[c] * col[k] / n) for c, k in itertools.product(r, col))
    assert got.n == n
    assert math.isclose(got.chi2, chi2, rel_tol=1e-9)
    assert math.isclose(got.cramers_v, math.sqrt(chi2 / (n * (min(len(r), len(col)) - 1))), rel_tol=1e-9)


def test_association_single_category_has_no_v(spark):
    df = spark.createDataFrame([(1, "A"), (2, "A"), (2, "A")], "city_id int, category string")
    got = advice.city_category_association_from(df).first()
    assert got.n == 3 and got.cramers_v is None and math.isclose(got.chi2, 0.0, abs_tol=1e-12)


def test_category_advice_ties_by_name(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (2, "C"), (2, "C"), (2, "A")], "city_id int, category string")
    got = sorted((r.city_id, r.category, r.rank) for r in advice.category_advice_from(df).collect())
    assert got == [(1, "A", 1), (2, "C", 1)]


def test_popular_cities_ties_by_name(spark):
    shares = spark.createDataFrame(
        [(1, "A", "x", 5), (2, "A", "x", 1), (1, "A", "y", 6), (3, "B", "z", 6), (1, "B", None, 100)],
        "city_id int, category string, merchant_name string, tx_count long",
    )
    got = sorted((r.city_id, r.merchant_count, r.tx_count) for r in advice.popular_merchant_cities_from(shares, n=2).collect())
    # leaders: x (6) and y (6) tie with z (6); names ascending keep x and y; the NULL name never leads
    assert got == [(1, 2, 11), (2, 1, 1)]
