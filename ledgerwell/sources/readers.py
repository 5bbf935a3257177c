"""Readers for the raw tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwell.sources.schemas import (
    ACCOUNT_UPDATES_SCHEMA,
    DEMAND_READINGS_SCHEMA,
    LOAN_ACCOUNTS_SCHEMA,
    PROD_READINGS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    # Account ids are declared non-null in the schema; Parquet reads keep the
    # declared column order and types and fail on a type mismatch.
    return spark.read.schema(schema).parquet(path)


def read_loan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw account snapshot ``loan_accounts``."""
    return _read(spark, table_path(data_dir, "loan_accounts"), LOAN_ACCOUNTS_SCHEMA)


def read_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery of changed and new accounts ``account_updates``."""
    return _read(spark, table_path(data_dir, "account_updates"), ACCOUNT_UPDATES_SCHEMA)


def read_prod_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw production readings ``prod_readings``."""
    return _read(spark, table_path(data_dir, "prod_readings"), PROD_READINGS_SCHEMA)


def read_demand_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw demand records ``demand_readings``."""
    return _read(spark, table_path(data_dir, "demand_readings"), DEMAND_READINGS_SCHEMA)
