"""Warehouse tables in the session catalog, stored under a shared location."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.session import fresh_dir


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` only if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def create_table(spark: SparkSession, table: str, ddl_columns: str,
                 partitioned_by: str | None = None, clustered_by: str | None = None, buckets: int = 1) -> None:
    """Create a parquet table only if it does not exist.

    With ``clustered_by``, rows are stored in ``buckets`` by that column, so that
    grouping by it and joins of tables with as many buckets need no shuffle.
    """
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    clustered = f" CLUSTERED BY ({clustered_by}) INTO {buckets} BUCKETS" if clustered_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet{part}{clustered}")


def bucket_count(spark: SparkSession, table: str) -> int:
    """Number of buckets of a table that was created with them."""
    return int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first().data_type)


def append_by_name(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name rather than by position."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append rows, binding columns by position (the table's column order)."""
    df.write.insertInto(table, overwrite=False)


def overwrite_partitions(df: DataFrame, table: str, loaded: Iterable[str] = (), dealt: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    ``loaded`` names the values of the (only) partition column that the load
    covers.  Those that ``df`` has no rows for are left empty, so that nothing
    of an earlier load stays behind.  ``dealt`` says that rows are dealt among
    tasks as the table's files shall hold them, and need no shuffle before the write.
    """
    spark = df.sparkSession
    columns = spark.catalog.listColumns(table)
    parts = [c.name for c in columns if c.isPartition]
    present = Observation()
    mode = "spark.sql.sources.partitionOverwriteMode"  # inserts take it from the session alone
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        # Rebalancing cuts large partitions into files of a fair size and lets small ones share a task.
        observed = df.observe(present, F.collect_set(parts[0]).alias("values"))
        (observed if dealt else observed.hint("rebalance", *parts)).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    # An empty plan reports nothing.
    filled = present.get["values"] if loaded and not df.isEmpty() else []
    nothing = ", ".join(f"CAST(NULL AS {c.dataType})" for c in columns if not c.isPartition)
    for value in sorted(set(loaded) - set(filled)):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({parts[0]} = '{value}') SELECT {nothing} WHERE false")


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create a database under a name of its own, stored below the shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, name, fresh_dir(spark, name))
    return name
