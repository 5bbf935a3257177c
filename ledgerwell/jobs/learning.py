"""Learned-model jobs over ``loan_accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwell.operators import learning
from ledgerwell.sources import read_loan_accounts


def next_product_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the missing category most likely to be taken next."""
    return learning.next_product_propensity(read_loan_accounts(spark, data_dir))


def customer_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, a k-means segment over holdings and credit profile."""
    return learning.customer_segment_clusters(read_loan_accounts(spark, data_dir))
