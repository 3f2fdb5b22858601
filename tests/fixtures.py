"""Small hand-made inputs with known answers (all values are made up for the tests)."""

from __future__ import annotations

PURCHASE_SCHEMA = (
    "merchant_id string, purchase_date string, purchase_amount string, installments string, "
    "category string, city_id int, state_id int"
)

# row, merchant_id, purchase_date, purchase_amount, installments, category, city_id, state_id
EDGE_PURCHASES = [
    ("m1", "2017-01-05 12:10:00", "100.00", "1", "A", 1, 10),
    ("m1", "2017-01-06 12:50:00", "50.00", "3", "A", 1, 10),
    ("m2", "2017-01-07 13:00:00", "30.00", None, "A", 1, 10),
    ("m3", "2017-01-08 00:05:00", "80.00", "2", None, 1, 10),
    ("m4", "2017-01-09 14:00:00", "80.00", "0", "B", 1, 10),
    ("m5", "2017-01-10 15:00:00", "40.00", "-1", "A", 1, 10),
    ("m6", "2017-01-11 16:00:00", "20.00", "2.7", "A", 1, 10),
    ("m7", "2017-01-12 17:00:00", "20.00", "x", "B", 1, 10),
    ("m5", "2017-01-31T23:30:00-02:00", "1.005", "1", "B", 2, 20),
    ("m6", "2017-02-02 01:15:00", "abc", "1", "B", 2, 20),
    (None, "nope", "5.00", "1", "A", None, None),
]

MERCHANT_SCHEMA = "merchant_id string, merchant_name string"

EDGE_MERCHANTS = [
    ("m1", "Acme"),
    ("m2", "Acme"),
    ("m3", None),
    ("m5", "Bolt"),
    ("m6", "Cove"),
    ("m7", "Dune"),
    ("m9", "Idle"),
]


def edge_frames(spark):
    purchases = spark.createDataFrame(EDGE_PURCHASES, PURCHASE_SCHEMA)
    merchants = spark.createDataFrame(EDGE_MERCHANTS, MERCHANT_SCHEMA)
    return purchases, merchants
