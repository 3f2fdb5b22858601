"""Merchant identity groups against a union-find over the same links."""

from cardlake.plans import identity
from cardlake.sources import tables


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for mid, name, group in rows:
        parent.setdefault(mid, mid)
        norm = " ".join(name.lower().split()) if name is not None else ""
        if name is not None and name.strip(" ") != "" and norm:
            by_key.setdefault(("n", " ".join(name.strip(" ").lower().split())), []).append(mid)
        if group is not None:
            by_key.setdefault(("g", group), []).append(mid)
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    groups = {m: find(m) for m in parent}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {m: (g, sizes[g]) for m, g in groups.items()}


def test_made_up_chain(spark):
    # made-up merchants: a chain a-b (name), b-c (group), c-d (name with odd spacing), e alone, f blank name
    rows = [
        ("a", "Shop One", None), ("b", " shop  one ", "7"), ("c", "Other", "7"), ("d", "OTHER", None),
        ("e", "Solo", None), ("f", " ", None), ("g", None, None), ("a", "Shop One", None),
    ]
    df = spark.createDataFrame(rows, "merchant_id string, merchant_name string, merchant_group_id string")
    got = {r.merchant_id: (r.group_id, r.group_size) for r in identity.identity_groups_from(df).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1), "f": ("f", 1), "g": ("g", 1)}


def test_matches_union_find_on_merchant_list(spark, data_root):
    path = tables.table_path(f"{data_root}/sf0.01", tables.MERCHANTS)
    merchants = tables.read_merchants(spark, path)
    rows = [(r.merchant_id, r.merchant_name, r.merchant_group_id) for r in merchants.collect()]
    expected = union_find_groups(rows)
    got = {r.merchant_id: (r.group_id, r.group_size) for r in identity.identity_groups_from(merchants).collect()}
    assert got == expected
