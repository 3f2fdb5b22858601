"""Lake stages: round trips, reruns, registered tables and month reruns."""

import pytest

from cardlake.plans import layers, quality
from cardlake.sources import tables


@pytest.fixture(scope="module")
def inputs(data_root):
    d = f"{data_root}/sf0.001"
    return tables.table_path(d, tables.PURCHASES), tables.table_path(d, tables.MERCHANTS), d


def snapshot(spark, path):
    return sorted(tuple(str(v) for v in r) for r in spark.read.parquet(path).collect())


def test_quarantine_splits_every_row(spark, inputs, tmp_path):
    purchases, merchants, _ = inputs
    raw = spark.read.parquet(purchases)
    bad, good = quality.split_bad_rows(raw)
    assert bad.count() + good.count() == raw.count()
    reasons = {r.reason for r in quality.quarantine(
        spark, purchases, merchants, str(tmp_path / "q"), str(tmp_path / "b")).collect()}
    assert reasons <= set(quality.REASONS)
    assert spark.read.parquet(str(tmp_path / "b")).count() >= good.count()


def test_schema_contract(spark, inputs):
    _, _, data_dir = inputs
    rows = quality.compare_schema("purchases_typed", tables.read_table(spark, data_dir, "purchases_typed").schema)
    status = {r[1]: r[4] for r in rows}
    assert status["city_id"] == "widen" and status["channel"] == "extra" and status["purchase_date"] == "ok"
    text = {r[1]: r[4] for r in quality.compare_schema("purchases", tables.read_purchases(spark, data_dir).schema)}
    assert text["purchase_amount"] == "parse" and text["received_at"] == "ok"
    broken = spark.createDataFrame([(1, True)], "purchase_id long, city_id boolean")
    with pytest.raises(ValueError):
        quality.enforce_contract("broken", broken)


def test_csv_merchants_text_or_inferred(spark, tmp_path):
    # a made-up merchant export whose id and group carry leading zeros
    path = tmp_path / "m.csv"
    path.write_text("merchant_id,merchant_name,merchant_group_id,opened_on\n007,Seven,0042,2012-06-04\n")
    text = tables.read_merchants(spark, str(path)).first()
    assert text.merchant_id == "007" and text.merchant_group_id == "0042"
    inferred_df = tables.read_merchants(spark, str(path), infer_types=True)
    inferred = inferred_df.first()
    assert inferred.merchant_id == 7 and inferred.merchant_group_id == 42
    assert dict(inferred_df.dtypes)["opened_on"] == "date"


def test_series_export_is_bounded(spark, inputs):
    from cardlake.plans import gold
    from cardlake.sources import sinks

    _, _, data_dir = inputs
    series = sinks.series_to_pandas(gold.monthly_sales_series(spark, data_dir))
    assert list(series.columns) == ["year_month", "sales_amount"]
    with pytest.raises(ValueError):
        sinks.series_to_pandas(layers.load_silver(spark, data_dir), max_rows=10)
