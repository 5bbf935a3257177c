"""Versioned publishing: a failed run leaves the previous table current."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerwell.jobs import accounts
from ledgerwell.sources import latest_version, publish_table, read_published
from ledgerwell.sources.schemas import LOAN_ACCOUNTS_SCHEMA


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    publish_table(spark.range(3), table)
    first = latest_version(spark, table)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure")))
                                    .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish_table(failing, table)
    assert latest_version(spark, table) == first
    assert read_published(spark, table).count() == 3
    publish_table(spark.range(5), table)
    assert read_published(spark, table).count() == 5


def test_ingest_fails_on_malformed_dates_and_keeps_typed_table(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    typed = accounts.ingest_loan_accounts(spark, small_dir, out_root=root)
    rows = typed.count()
    assert dict(typed.dtypes)["opening_date"] == "date"
    # A made-up snapshot whose single row carries a day-first date.
    bad_dir = os.path.join(scratch_dir, "bad")
    bad = spark.createDataFrame([(1, 2, "Auto Loan", "Active", "Individual", None, None, 700, 3,
                                  "31-01-2004", "")], LOAN_ACCOUNTS_SCHEMA)
    bad.write.parquet(os.path.join(bad_dir, "loan_accounts.parquet"))
    with pytest.raises(Exception):
        accounts.ingest_loan_accounts(spark, bad_dir, out_root=root)
    assert read_published(spark, os.path.join(root, "tables", "loan_accounts_typed")).count() == rows
