import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwell.functions import credit_band, floor_percent, half_up_mean2, half_up_percent, iso_date
from ledgerwell.operators.learning import product_name


def test_percent_rounds_half_up_on_exact_quotient(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_percent(F.col("n"), F.col("d"))).collect()]
    # 23/160 = 14.375 exactly; doubles would round it to 14.37.
    assert got == [14.38, 12.5, 66.67, 0.0, None]


def test_mean2_rounds_half_up_and_handles_signs(spark):
    df = spark.createDataFrame([(23, 2), (-23, 2), (1799, 3), (0, 0)], "s long, c long")
    got = [r[0] for r in df.select(half_up_mean2(F.col("s"), F.col("c"))).collect()]
    assert got == [11.5, -11.5, 599.67, None]


def test_floor_percent_is_integral(spark):
    df = spark.createDataFrame([(2, 3), (3, 3), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(floor_percent(F.col("n"), F.col("d"))).collect()] == [66, 100, None]


def test_credit_band_edges_and_null_band(spark):
    scores = [299, 300, 549, 550, 649, 650, 749, 750, 849, 850, 949, 950, None]
    df = spark.createDataFrame([(s,) for s in scores], "fico_score int")
    got = [r[0] for r in df.select(credit_band("fico_score")).collect()]
    assert got == [None, "Very Poor", "Very Poor", "Poor", "Poor", "Fair", "Fair", "Good", "Good",
                   "Excellent", "Excellent", None, None]


def test_iso_date_parses_blank_as_null(spark):
    df = spark.createDataFrame([("2004-01-31",), ("",), (None,)], "d string")
    assert [r[0] for r in df.select(iso_date("d")).collect()] == [dt.date(2004, 1, 31), None, None]


@pytest.mark.parametrize("text", ["01-01-2004", "2004-1-5", "2024-02-30", "2004-01-31 ", "junk"])
def test_iso_date_fails_on_malformed_text(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception):
        df.select(iso_date("d")).collect()


def test_percentages_of_large_counts_are_exact(spark):
    row = spark.range(1).select(half_up_percent(F.lit(945833954654), F.lit(972136219397)).alias("p")).first()
    assert row.p == 97.29


def test_impossible_date_fails_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed"):
            spark.range(1).select(iso_date(F.lit("2023-02-30"), "opening_date")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_spellings_of_a_product_have_one_name(spark):
    spellings = ["Two-Wheeler Loan", "Two Wheeler Loan", "two  wheeler loan "]
    rows = spark.createDataFrame([(s,) for s in spellings], "c string").select(product_name(F.col("c")))
    assert {r[0] for r in rows.collect()} == {"Two Wheeler Loan"}
