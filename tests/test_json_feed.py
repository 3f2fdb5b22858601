"""JSON purchases with odd fields; all objects are made up for the test."""

import datetime as dt
import json

from cardlake.session import run_dir, use_utc
from cardlake.sources import json_feed


def objects(spark, *rows):
    return spark.createDataFrame([(r if r is None or isinstance(r, str) else json.dumps(r),) for r in rows], "value string")


def test_text_and_numbers_are_read_alike(spark):
    use_utc(spark)
    at = 1_500_000_000_000_000
    rows = json_feed.purchases_from_json(objects(
        spark,
        {"purchase_id": 1, "purchase_date": "2017-07-14 02:40:00", "purchase_amount": " 12.50", "installments": "2.9", "city_id": 4},
        {"installments": 2, "purchase_amount": 12.5, "purchase_date": at, "purchase_id": 1, "city_id": 4, "b": {"x": 1}, "a": "t", "none": None},
        {"purchase_id": 2, "purchase_date": str(at), "purchase_amount": "12,50", "installments": 10**12, "category": ""},
        "no object", None,
    )).collect()
    when = dt.datetime(2017, 7, 14, 2, 40)
    assert [(r.purchase_id, r.purchase_date, r.purchase_amount, r.installments, r.category, r.city_id) for r in rows] == [
        (1, when, 12.5, 2, "Unknown category", 4), (1, when, 12.5, 2, "Unknown category", 4), (2, None, None, 0, "", None),
        (None, None, None, 0, "Unknown category", None), (None, None, None, 0, "Unknown category", None),
    ]
    assert [[tuple(e) for e in r.extra] for r in rows] == [[], [("a", "t"), ("b", '{"x":1}')], [], [], []]


def test_new_fields_start_versions(spark, caplog):
    root = f"{run_dir(spark, 'test')}/json"
    assert json_feed.take_in_json(spark, objects(spark, {"purchase_id": 1}), root) == 1
    assert json_feed.take_in_json(spark, objects(spark, {"purchase_id": 2}), root) == 1
    assert json_feed.take_in_json(spark, objects(spark, {"purchase_id": 3, "channel": "pos", "city_id": [1]}), root) == 2
    assert "city_id" in caplog.text
    assert sorted(r.purchase_id for r in json_feed.read_json_purchases(spark, root).collect()) == [1, 2, 3]
    assert sorted(r.purchase_id for r in json_feed.read_json_purchases(spark, root, 1).collect()) == [1, 2]


def test_shapes_stand_for_all_objects(spark):
    feed = objects(spark, *[{"purchase_id": i, "city_id": "x"} for i in range(50)], *[{"purchase_id": i, "city_id": [i]} for i in range(9)], "no object", None)
    shapes = json_feed.object_shapes(feed)
    assert sorted(r.objects for r in shapes.collect()) == [1, 1, 9, 50]
    assert json_feed.incompatible_fields(shapes) == {"city_id": 9}
