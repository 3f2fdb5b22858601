"""Session settings shared by every job.

All time buckets (month, hour, day) are UTC, so every public job pins the
session time zone to UTC before it builds a plan.  Jobs that write tables or
cut lineage need a folder every executor can reach: they take it from the
``spark.checkpoint.dir`` setting the cluster provides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job relies on (UTC buckets, adaptive execution)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local folder would not be
    visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardlake/{job}/{uuid.uuid4().hex}"


# Bytes of whole texts that a Python task takes at once.
TEXT_BATCH_BYTES = 8 << 20


def text_batches(spark: SparkSession) -> None:
    """Let Python tasks take rows in batches of bounded size, however long their texts are.

    A session that already asks for smaller batches keeps them.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    bound = spark.conf.get(key).lower().removesuffix("b")
    if not bound.isdigit() or not 0 < int(bound) <= TEXT_BATCH_BYTES:
        spark.conf.set(key, str(TEXT_BATCH_BYTES))
