"""Intermediate tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read finished files instead of repeating the work, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
