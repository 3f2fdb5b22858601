"""Merchant ids that belong together: linked through shared names or owner groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.components import connected_components
from cardlake.session import shared_dir, use_utc
from cardlake.sources import tables


def name_key(name: F.Column) -> F.Column:
    """Name trimmed, lower-cased, inner white-space runs made one blank; NULL when empty."""
    norm = F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))
    return F.when(norm != "", norm)


def identity_groups_from(merchants: DataFrame) -> DataFrame:
    """Per distinct merchant id: the smallest id of its group and the group's size."""
    key = name_key(F.col("merchant_name"))
    links = merchants.select(
        "merchant_id",
        F.explode(
            F.array(
                F.when(key.isNotNull(), F.concat(F.lit("name:"), key)),
                F.when(F.col("merchant_group_id").isNotNull(), F.concat(F.lit("group:"), F.col("merchant_group_id"))),
            )
        ).alias("key"),
    )
    groups = connected_components(links, "merchant_id", "key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "merchant_id", F.col("component").alias("group_id"), "group_size"
    )


def merchant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of merchant ids linked by shared normalized names or owner groups."""
    use_utc(spark)
    shared_dir(spark)
    merchants = tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))
    return identity_groups_from(merchants)
