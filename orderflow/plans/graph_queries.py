"""Graph jobs: product rank on the co-view graph, customer identity components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import graph
from orderflow.sources.tables import load_events


def co_view_product_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.co_view_product_rank(load_events(spark, sf_dir))


def customer_identity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.customer_identity_components(load_events(spark, sf_dir))
