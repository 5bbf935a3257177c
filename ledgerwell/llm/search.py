"""Ranked lexical search: the best documents for each of a set of queries.

A first pass counts in how many documents each query term occurs. In the second
one every task turns shards of its documents into one list per term, sorted by
impact, and answers the queries by reading these lists from the top, all to the
same depth (NRA, "no random access"). What has been read gives a document's
score a lower bound, and what the next entries could still add an upper one.
Reading goes on until no other document can enter or tie with the best and all
their scores are final. A task carries each query's best scores from shard to
shard, so later shards can often stop early. The tasks' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwell.llm._words import PUNCTUATION, distinct, hashed_words

#: Queries answered in one pass over the documents.
QUERIES_PER_BLOCK = 2_000
#: A shard is searched when it has so many documents or term occurrences.
SHARD_DOCUMENTS, SHARD_POSTINGS = 1 << 15, 1 << 22
#: Entries of each list read in the first round; every round doubles the depth.
FIRST_DEPTH = 256
#: Percentage by which long documents count less.
LENGTH_SHARE = 90

_FOUND = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Statistics:
    """The corpus as the scores see it: documents with terms, all their terms,
    and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much a term adds, before its weight, that occurs ``counts``
        times in a document of ``lengths`` terms."""
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def _occurrences(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: the first row, each text's length in terms, and
    text, term number and count of every query term found."""
    for words in hashed_words(texts, PUNCTUATION):
        lengths = np.diff(words.offsets)
        places = np.searchsorted(terms, words.hashes)
        known = terms[np.minimum(places, len(terms) - 1)] == words.hashes if len(terms) else np.zeros(len(places), bool)
        owner = np.repeat(np.arange(len(lengths)), lengths)[known]
        pairs, counts = np.unique(owner * max(len(terms), 1) + places[known], return_counts=True)
        yield words.first_row, lengths, pairs // max(len(terms), 1), pairs % max(len(terms), 1), counts


def _counter(terms: np.ndarray):
    """Documents per term; at the two places behind: documents with terms, and all terms."""
    def count(batches):
        sums = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for _, lengths, _, found, _ in _occurrences(batch.column(0), terms):
                sums[: len(terms)] += np.bincount(found, minlength=len(terms))
                sums[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["place", "value"])

    return count


class Shard:
    """Lists of the documents that hold each term, by falling impact."""

    def __init__(self, size: int, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int) -> None:
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts = documents[order], impacts[order]
        self.edges = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.lower, self.covered = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and final scores, all that can be among the ``top`` best
        and score at least ``bar``."""
        lists = [(self.documents[a:b], self.impacts[a:b] * weight)
                 for a, b, weight in zip(self.edges[terms], self.edges[terms + 1], weights, strict=True) if a < b and weight > 0]
        lower, covered = self.lower, self.covered
        lower[:] = 0
        start, depth = 0, FIRST_DEPTH
        while True:
            covered[:] = 0
            beyond = 0
            for documents, scores in lists:
                lower[documents[start:depth]] += scores[start:depth]
                # What the next entry of a list adds at most to documents not yet seen there.
                following = int(scores[depth]) if depth < len(scores) else 0
                covered[documents[:depth]] += following
                beyond += following
            if len(lower) > top:
                bar = max(bar, int(np.partition(lower, -top)[-top]))
            bar = max(bar, 1)
            rivals = np.flatnonzero(lower + (beyond - covered) >= bar)
            if beyond < bar and (covered[rivals] == beyond).all():
                return rivals, lower[rivals]
            start, depth = depth, 2 * depth


def _best_rows(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _searcher(terms: np.ndarray, queries: list[np.ndarray], known: Statistics, top: int):
    def search(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        ids, documents, numbers, impacts, size, postings = [], [], [], [], 0, 0

        def answer():
            shard = Shard(size, *(np.concatenate(x) for x in (documents, numbers, impacts)), len(terms))
            own = np.concatenate(ids)
            for i, query in enumerate(queries):
                bar = int(best[i][1][-1]) if len(best[i][1]) == top else 1
                rows, scores = shard.best(query, known.weights[query], top, bar)
                if len(rows):
                    best[i] = _best_rows(np.concatenate([best[i][0], own[rows]]), np.concatenate([best[i][1], scores]), top)

        for batch in batches:
            for row, lengths, owner, found, counts in _occurrences(batch.column(1), terms):
                ids.append(batch.column(0).slice(row, len(lengths)).to_numpy())
                documents.append(owner + size)
                numbers.append(found)
                impacts.append(known.impacts(counts, lengths[owner]))
                size, postings = size + len(lengths), postings + len(owner)
                if size >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    answer()
                    ids, documents, numbers, impacts, size, postings = [], [], [], [], 0, 0
        if size:
            answer()
        for i, (found, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i)), pa.array(found), pa.array(scores)], names=["query", "doc_id", "score"])

    return search


def _query_terms(texts: list[str]) -> list[np.ndarray]:
    parts = hashed_words(pa.array(texts, pa.string()), PUNCTUATION)
    return [distinct(words.hashes[a:b]) for words in parts for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]


def _answered(source: DataFrame, texts: dict, top: int) -> DataFrame:
    """(query, doc_id, score): at least the best rows for each of the texts, by number."""
    queries = _query_terms(list(texts.values()))
    terms = distinct(np.concatenate([np.zeros(0, np.uint64), *queries]))
    sums = np.zeros(len(terms) + 2, dtype=np.int64)
    for row in source.select("text").mapInArrow(_counter(terms), "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[row.place] = row.value
    count, total = int(sums[-2]), int(sums[-1])
    weights = [floor(1000 * log((2 * count + 2) / (2 * holders + 1))) for holders in sums[:-2].tolist()]
    known = Statistics(count, max(total, 1), np.array(weights, dtype=np.int64))
    numbered = [np.searchsorted(terms, query) for query in queries]
    return source.mapInArrow(_searcher(terms, numbered, known, top), _FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` documents for each query: the query's id, ``rank`` from 1,
    the document's id and its ``score``, a whole number above 0. Equal scores
    rank by ascending document id.

    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. A query's terms count once each; rarer terms weigh more,
    further occurrences in a document add less and less, and terms of long
    documents count less. Queries and documents without terms, null texts
    among them, have no results. Rows without an id are left out; rows that
    repeat a document's id rank on their own, and rows of one query id form
    one query. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).filter("doc_id is not null")
    asked = queries.select(F.col(query_id).alias("id"), F.coalesce(query_text, F.lit("")).alias("text")).filter("id is not null")
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    results = []
    for block in range(blocks):
        texts: dict = {}
        for row in asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            texts[row.id] = f"{texts[row.id]} {row.text}" if row.id in texts else row.text
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, `{query_id}` {asked.schema['id'].dataType.simpleString()}")
        # One row per query of the block.
        results.append(_answered(source, texts, top).join(F.broadcast(names), "query").drop("query"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    place = F.row_number().over(Window.partitionBy(query_id).orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).filter(F.col("rank") <= top)
            .select(query_id, "rank", F.col("doc_id").alias(doc_id), "score"))
