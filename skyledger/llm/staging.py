"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_work_folder


def staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new shared folder and return the table read from there.

    Later steps then start from files that outlive any executor, and steps that
    use the table more than once don't compute it again.
    """
    folder = new_work_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
