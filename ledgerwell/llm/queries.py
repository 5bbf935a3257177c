"""Corpus jobs over the tables of a data folder, each ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwell.llm import (
    byte_pairs, contamination, language_model, languages, licenses, near_duplicates, packing, quality, search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A fixed pseudo-random fold number of an id."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.document_pieces(packing.tokenised(_table(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by four-word shingles."""
    return near_duplicates.find_near_duplicates(_table(spark, data_dir, "documents"), words=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much benchmark text it contains and from which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("contamination.matches.item_id"))
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("contamination.n_hit") > 0).alias("contaminated"),
        "contamination.matches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = languages.fit_language_model(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def people_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people said of some documents, 1 to accept and 0 to reject."""
    labels = _table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col("quality").alias("prose"), (1 - F.col("toxic")).alias("abuse"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document and whether it is accepted."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.classify_quality(docs, labels=people_verdicts(spark, data_dir)).select("doc_id", "quality.prose", "quality.abuse", "accepted")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a model of six sevenths of them."""
    held_out = _fold("doc_id", 7) == 2
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ids = byte_pairs.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ids.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids")), 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most rare terms with each benchmark item."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
