"""Shared table helpers: reading an input table, and cutting lineage with a written copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.store import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A Parquet table of a folder of inputs."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
