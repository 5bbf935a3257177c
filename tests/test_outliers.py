"""Exactness of the interval form of z-score outlier removal."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwell.operators import outliers
from ledgerwell.plans import production as plan
from ledgerwell.sources.schemas import PROD_READINGS_SCHEMA

finite = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
positive = st.floats(min_value=1e-9, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=300, deadline=None)
@given(finite, positive, st.sampled_from([1.0, 1.96, 2.5, 3.0]))
def test_thresholds_are_exact_to_one_ulp(mean, sd, t):
    lo, hi = outliers.exact_thresholds(np.array([mean]), np.array([sd]), t)
    lo, hi = lo[0], hi[0]

    def z(x):
        return (x - mean) / sd

    assert z(hi) > t and not z(np.nextafter(hi, -np.inf)) > t
    assert z(lo) < -t and not z(np.nextafter(lo, np.inf)) < -t


def test_degenerate_groups_flag_nothing():
    lo, hi = outliers.exact_thresholds(np.array([5.0, np.nan, 3.0]), np.array([0.0, 1.0, np.nan]), 1.96)
    assert list(lo) == [-np.inf] * 3 and list(hi) == [np.inf] * 3


def _brute_force_keep(pdf: pd.DataFrame, match_product_only: bool, t: float = 1.96) -> pd.DataFrame:
    """Scores every reading against every matching group, row by row."""
    stats = {}
    for key, grp in pdf.groupby(["product_type", "location"], dropna=False):
        vals = grp["production_level"].dropna()
        stats[key] = (vals.mean() if len(vals) else None, vals.std(ddof=1) if len(vals) > 1 else None)
    keep = []
    for row in pdf.itertuples(index=False):
        flagged = False
        if row.production_level is not None and not pd.isna(row.production_level) and row.location is not None:
            for (prod, loc), (m, s) in stats.items():
                same = prod == row.product_type and (match_product_only or loc == row.location)
                if same and s is not None and not pd.isna(s) and s != 0:
                    if abs((row.production_level - m) / s) > t:
                        flagged = True
        keep.append(not flagged)
    return pdf[keep]


def _random_readings(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        site = rng.choice(["S1", "S2", "S3", None])
        product = rng.choice(["Crude Oil", "Natural Gas"])
        base = {"S1": 100.0, "S2": 130.0, "S3": 90.0, None: 110.0}[site]
        level = None if rng.random() < 0.05 else round(rng.gauss(base, 10) * (8 if rng.random() < 0.03 else 1), 2)
        rows.append((dt.datetime(2020, 1, 1) + dt.timedelta(hours=i), level, site, product))
    return rows


def test_drop_outliers_equals_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _random_readings(seed)
        df = spark.createDataFrame(rows, PROD_READINGS_SCHEMA)
        pdf = pd.DataFrame(rows, columns=df.columns)
        pdf["production_level"] = pdf["production_level"].astype(object)
        for match_on, product_only in ((plan.PRODUCT_ONLY, True), (plan.OWN_GROUP, False)):
            got = outliers.drop_outliers(df, plan.VALUE, plan.GROUP_KEYS, match_on=match_on).collect()
            want = _brute_force_keep(pdf, product_only)
            assert sorted(r.production_date for r in got) == sorted(want["production_date"])


def _brute_force_trim(pdf: pd.DataFrame, t: float = 1.96) -> set:
    current = pdf.copy()
    while True:
        keep = _brute_force_keep(current, match_product_only=False, t=t)
        if len(keep) == len(current):
            return set(keep["production_date"])
        current = keep


def test_iterative_trim_equals_brute_force(spark):
    for seed in (7, 8, 9):
        rows = _random_readings(seed, n=300)
        df = spark.createDataFrame(rows, PROD_READINGS_SCHEMA)
        pdf = pd.DataFrame(rows, columns=df.columns)
        got = outliers.iterative_trim(df, plan.VALUE, plan.GROUP_KEYS).collect()
        assert len(got) == len({r.production_date for r in got})
        assert {r.production_date for r in got} == _brute_force_trim(pdf)


def test_first_trim_pass_equals_own_group_removal(spark):
    rows = _random_readings(11, n=200)
    df = spark.createDataFrame(rows, PROD_READINGS_SCHEMA)
    once = outliers.drop_outliers(df, plan.VALUE, plan.GROUP_KEYS, match_on=plan.OWN_GROUP)
    trimmed = outliers.iterative_trim(df, plan.VALUE, plan.GROUP_KEYS)
    assert trimmed.exceptAll(once).count() == 0


def test_trim_of_no_rows_or_equal_levels_keeps_all(spark):
    at = dt.datetime(2020, 1, 1)
    equal = [(at, 0.1, "S1", "Crude Oil")] * 7 + [(at, 5.0, "S2", "Crude Oil"), (at, None, "S1", None)]
    for rows in ([], equal):
        df = spark.createDataFrame(rows, PROD_READINGS_SCHEMA)
        assert outliers.iterative_trim(df, plan.VALUE, plan.GROUP_KEYS).count() == len(rows)
