"""Writing lake layers as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the contents of ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], listed: Sequence[dict[str, str | None]] = ()) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for, and those ``listed``.

    Dynamic partition overwrite: partitions ``df`` does not touch keep their
    files, so a rerun of some months leaves all other months as they were.  A
    listed partition without rows is overwritten with an empty table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    present = {tuple(row) for row in df.select(*partition_by).distinct().collect()} if listed else set()
    empty = df.drop(*partition_by).limit(0)
    for part in listed:
        if tuple(part[c] for c in partition_by) not in present:
            names = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if part[c] is None else part[c]}" for c in partition_by)
            empty.write.mode("overwrite").parquet(f"{path}/{names}")


def series_to_pandas(df: DataFrame, max_rows: int = 10_000):
    """Hand a small aggregated series (a chart's data) to the driver as pandas.

    The row count is checked first, so an unexpectedly large result fails
    instead of filling the driver's memory.
    """
    bounded = df.limit(max_rows + 1).toPandas()
    if len(bounded) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; aggregate further before exporting")
    return bounded
