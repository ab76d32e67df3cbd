"""Intermediate tables on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
