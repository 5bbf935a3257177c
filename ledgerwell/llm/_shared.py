"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerwell.session import work_dir


def new_folder(spark, label: str) -> str:
    """Path of a new folder below the shared working folder."""
    return f"{work_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: later stages, and stages rerun after an executor is
    lost, read the files instead of computing ``df`` again.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
