"""Closure risk of open accounts, learned from past closures.

An actuarial life table holds, per product and full month of an account's age,
the share of accounts that closed in that month. Every account counts in each
month it has lived through, so accounts still open inform the table as well.
An account's risk follows from the months that lie ahead of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwell.operators._columns import date_column
from ledgerwell.operators.cleaning import join_on_keys

PRODUCT = "account_category"
#: Account-months at a product's mean closure rate that are added to each age,
#: so that ages few accounts have reached get no extreme rate.
PRIOR_MONTHS = 20


def life_table(ages: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Probability of closing within ``horizon`` months per key and age.

    ``ages`` has one row per account: the keys, ``age`` in full months when it
    closed or was last seen open, and whether it ``closed``. Ages run from 0 to
    the largest of each key, null keys forming a group of their own.
    """
    keys = list(keys)
    ended = ages.groupBy(*keys, "age").agg(F.count_if("closed").alias("closed"), F.count_if(~F.col("closed")).alias("open"))
    # Ages that no account ended at still belong to the months lived through.
    months = ended.groupBy(*keys).agg(F.max("age").alias("last")).select(
        *keys, "last", F.explode(F.sequence(F.lit(0), F.col("last") + horizon - 1)).alias("age"))
    table = join_on_keys(months, ended, [*keys, "age"]).fillna(0, ["closed", "open"])
    group = Window.partitionBy(*keys)
    older = group.orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ahead = group.orderBy("age").rowsBetween(Window.currentRow, horizon - 1)
    # Accounts last seen open during a month were there for half of it.
    table = table.withColumn("lived", F.sum(F.col("closed") + F.col("open")).over(older) - F.col("open") / 2)
    mean = F.sum("closed").over(group) / (F.sum("lived").over(group) + 1)
    rate = (F.col("closed") + mean * PRIOR_MONTHS) / (F.col("lived") + PRIOR_MONTHS)
    stays = table.withColumn("stays", F.log1p(-rate))
    return (stays.select(*keys, "age", "last", (1 - F.exp(F.sum("stays").over(ahead))).alias("closure_probability"))
            .where(F.col("age") <= F.col("last")).drop("last"))


def closure_risk(accounts: DataFrame, as_of: Sequence[dt.date], horizon: int = 12) -> DataFrame:
    """Chance that each account open on a date closes within ``horizon`` months.

    One row per date of ``as_of`` and account open then (opened by that date and
    not closed by it). A date's estimates rest on products, openings and
    closings up to that date alone, so past dates can be held against what
    happened since. Accounts without an opening date are left out; those
    without a product are compared with each other.

    ``accounts`` must be cleaned: its few product names times the months of the
    longest-lived account make a table small enough to broadcast.
    """
    dated = accounts.select(
        F.explode(F.array(*[F.lit(day) for day in as_of])).alias("as_of"), "account_id", "customer_id", PRODUCT,
        date_column(accounts, "opening_date").alias("opened"), date_column(accounts, "closed_date").alias("ended"))
    known = dated.where(F.col("opened") <= F.col("as_of")).withColumn(
        "closed", F.coalesce(F.col("ended") <= F.col("as_of"), F.lit(False)))
    last_seen = F.when(F.col("closed"), F.col("ended")).otherwise(F.col("as_of"))
    aged = known.withColumn("age", F.greatest(F.floor(F.months_between(last_seen, "opened")), F.lit(0)).cast("int"))
    keys = ["as_of", PRODUCT]
    scored = join_on_keys(aged.where(~F.col("closed")), life_table(aged, keys, horizon), [*keys, "age"], broadcast=True)
    return scored.select("as_of", "account_id", "customer_id", PRODUCT, "closure_probability")
