"""Readers of the corpus tables and the shared folder that holds intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.store import new_run_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` under the cluster's shared folder and read it back, which ends its lineage: tasks
    lost later re-read the files instead of repeating the work behind them."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
