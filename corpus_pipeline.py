"""Turns a raw document table into packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last one returns packed sequences. Between stages
the documents are written to the cluster's shared folder, so a stage that is
rerun starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwell.llm import contamination, languages, near_duplicates, packing, quality
from ledgerwell.llm._shared import saved
from ledgerwell.llm.queries import people_verdicts

#: Documents whose most likely language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Well-formed documents without abuse."""
    return quality.keep_accepted(docs, labels=people_verdicts(spark, sf_dir))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the table's own labels teach."""
    predicted = languages.fit_language_model(docs).predict(F.col("text"))
    return docs.filter((predicted["lang"] != languages.UNDETERMINED) & (predicted["score"] >= LEAST_LANGUAGE_SCORE))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids for training."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_clear_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
