"""Approximate aggregates: distinct viewers, amount quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import sketches
from orderflow.sources.tables import load_events


def approx_distinct_viewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.approx_distinct_viewers(load_events(spark, sf_dir))


def approx_order_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.approx_order_amount_quantiles(load_events(spark, sf_dir))


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitters(load_events(spark, sf_dir))
