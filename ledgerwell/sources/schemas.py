"""Declared schemas of the raw and typed tables.

Reading with a declared schema means a file whose column types drift fails
the read instead of silently changing the results.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Raw account snapshot: one row per account; dates are ISO text, '' if unknown.
LOAN_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_category", T.StringType()),
    T.StructField("account_status", T.StringType()),
    T.StructField("ownership_type", T.StringType()),
    T.StructField("sanctioned_amount", MONEY),
    T.StructField("account_balance", MONEY),
    T.StructField("fico_score", T.IntegerType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("opening_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
])

# Typed account table: the same columns with real dates.
TYPED_ACCOUNTS_SCHEMA = T.StructType(
    [f for f in LOAN_ACCOUNTS_SCHEMA.fields if f.name not in ("opening_date", "closed_date")]
    + [T.StructField("opening_date", T.DateType()), T.StructField("closed_date", T.DateType())]
)

# Changed and new account records, in arrival order; dates are DD-MM-YYYY text.
ACCOUNT_UPDATES_SCHEMA = T.StructType(
    [T.StructField("update_no", T.LongType()), T.StructField("account_id", T.LongType())]
    + LOAN_ACCOUNTS_SCHEMA.fields[1:])

# Production meter readings, in arrival order; no key.
PROD_READINGS_SCHEMA = T.StructType([
    T.StructField("production_date", T.TimestampNTZType()),
    T.StructField("production_level", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("product_type", T.StringType()),
])

# Demand records, in arrival order; no key.
DEMAND_READINGS_SCHEMA = T.StructType([
    T.StructField("demand_date", T.TimestampNTZType()),
    T.StructField("demand_level", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("product_type", T.StringType()),
])
