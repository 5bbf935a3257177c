"""Learned customer models: next-product propensity and customer segments.

Both work on one feature row per customer (non-null customer id): the set of
held categories as a multi-hot vector, the mean credit score, the total
balance (signed log scale), the longest tenure and the number of accounts.
Training and scoring run in Spark ML, distributed over customers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.operators._columns import date_column
from ledgerwell.session import checkpointed

PROFILE_COLUMNS = ("avg_fico", "log_balance", "max_tenure", "accounts")



def product_name(category: Column) -> Column:
    """One spelling per product: words in title case with single blanks."""
    return F.initcap(F.trim(F.regexp_replace(category, r"[^\p{L}\p{N}]+", " ")))


def _signed_log(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def _profile(rows: DataFrame) -> list[Column]:
    return [
        F.avg("fico_score").cast("double").alias("avg_fico"),
        F.sum("account_balance").alias("total_balance"),
        F.max("tenure_months").cast("double").alias("max_tenure"),
        F.count(F.lit(1)).cast("double").alias("accounts"),
    ]


def _with_log_balance(df: DataFrame) -> DataFrame:
    return df.withColumn("log_balance", _signed_log(F.col("total_balance").cast("double")))


def customer_features(accounts: DataFrame) -> DataFrame:
    """One row per customer: ``categories`` (sorted distinct non-null) and
    the numeric profile columns."""
    return _with_log_balance(
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("account_category")).alias("categories"), *_profile(accounts)))


def _feature_stages(categories_col: str) -> list:
    return [
        CountVectorizer(inputCol=categories_col, outputCol="_held", binary=True, minDF=1.0),
        Imputer(inputCols=list(PROFILE_COLUMNS), outputCols=[f"_{c}" for c in PROFILE_COLUMNS],
                strategy="median"),
        VectorAssembler(inputCols=["_held", *[f"_{c}" for c in PROFILE_COLUMNS]], outputCol="_raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
    ]


def next_product_examples(accounts: DataFrame) -> DataFrame:
    """Training examples: for each customer with an earlier account, the
    category of the most recently opened account (``next_category``) and
    the categories and profile of the accounts opened before it."""
    rows = (accounts.where(F.col("customer_id").isNotNull() & F.col("account_category").isNotNull())
            .withColumn("_opened", date_column(accounts, "opening_date"))
            .where(F.col("_opened").isNotNull()))
    latest = (rows.groupBy("customer_id")
              .agg(F.max(F.struct("_opened", "account_category")).alias("_last")))
    earlier = (rows.join(latest, "customer_id")
               .where(F.col("_opened") < F.col("_last._opened")))
    examples = (earlier.groupBy("customer_id")
                .agg(F.first("_last.account_category").alias("next_category"),
                     F.array_sort(F.collect_set("account_category")).alias("categories"),
                     *_profile(earlier))
                .where(~F.array_contains("categories", F.col("next_category"))))
    return _with_log_balance(examples)


def fit_next_product(examples: DataFrame, reg_param: float = 0.01, max_iter: int = 100):
    """Fits the multinomial model on ``next_product_examples`` rows."""
    indexer = StringIndexer(inputCol="next_category", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter,
                               featuresCol="features", labelCol="label")
    return Pipeline(stages=[*_feature_stages("categories"), indexer, model]).fit(examples)


def score_next_product(model, customers: DataFrame) -> DataFrame:
    """Per customer, the missing category with the highest predicted
    probability of being taken next, and that probability. Customers who
    already hold every category the model knows get a null."""
    labels = model.stages[-2].labels
    scored = model.transform(customers.withColumn("next_category", F.lit(labels[0])))
    probs = F.arrays_zip(F.array(*[F.lit(label) for label in labels]).alias("category"),
                         vector_to_array("probability").alias("p"))
    candidates = F.filter(probs, lambda c: ~F.array_contains(F.col("categories"), c["category"]))
    best = F.aggregate(candidates, F.struct(F.lit(-1.0).alias("p"), F.lit(None).cast("string").alias("category")),
                       lambda acc, c: F.when(c["p"] > acc["p"],
                                             F.struct(c["p"].alias("p"), c["category"].alias("category")))
                       .otherwise(acc))
    return scored.select("customer_id", "categories",
                         F.when(best["p"] >= 0, best["category"]).alias("recommended_product"),
                         F.when(best["p"] >= 0, best["p"]).alias("propensity"))


def next_product_propensity(accounts: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Learns which category customers take next from the order their
    accounts were opened in, then recommends to every customer the missing
    category with the highest propensity. Spellings of one product count as
    that product."""
    accounts = accounts.withColumn("account_category", product_name(F.col("account_category")))
    model = fit_next_product(next_product_examples(accounts), reg_param)
    return score_next_product(model, customer_features(accounts))


def customer_segment_clusters(accounts: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means segments of customers over their holdings and credit,
    balance and tenure profile (features scaled to unit variance). Spellings
    of one product count as that product."""
    accounts = accounts.withColumn("account_category", product_name(F.col("account_category")))
    # Fitting reads the features once per stage and per k-means pass.
    features = checkpointed(customer_features(accounts))
    model = Pipeline(stages=[*_feature_stages("categories"),
                             KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")]
                     ).fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "categories",
        "avg_fico", "total_balance", "max_tenure", "accounts")
