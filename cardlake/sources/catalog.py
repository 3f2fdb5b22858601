"""Named tables over lake folders, and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose the Parquet folder ``path`` as the external table ``name``.

    An existing external table of that name is pointed at ``path`` and
    refreshed; a managed table of that name is left alone and reported, since
    replacing it would delete its data.
    """
    quoted = _quote(name)
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() != "EXTERNAL":
            raise ValueError(f"table {name} exists and is not an external table over a lake folder")
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def refresh_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop cached file listings of registered tables after their folders were rewritten."""
    for name in names:
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run one SQL statement over the registered tables."""
    return spark.sql(statement)
