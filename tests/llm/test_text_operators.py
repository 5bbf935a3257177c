"""Byte-pair encoding, repeated passages and ranked search against brute force. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwell.llm import byte_pairs, repeats, search

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def reference():
    ranks = byte_pairs.read_vocabulary(byte_pairs.default_vocabulary()).ranks
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _unpacked(ids):
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_ids_equal_those_of_a_reference_encoder(spark, reference):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "It's 12 o'clock,  isn't it?", "a" * 5000, "ab" * 900 + "c" * 300, " " * 3000, "=-" * 400,
             "".join(rng.choices("etaoinshr", k=9000)), "".join(rng.choices("aab", k=700)), "Größe 日本語 ½ \u0085 x y",
             "".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x33500)])) for _ in range(5000)), "a" * 5000]
    # A column that already has the name of the result is replaced.
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], SCHEMA + ", ids string")
    encoded = byte_pairs.encode_documents(docs)
    rows = encoded.select("doc_id", "text", "ids", byte_pairs.decode(F.col("ids")).alias("decoded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert _unpacked(row.ids) == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_pairs.encode_documents(docs.filter("false")).count() == 0


def test_pairs_merge_in_order_of_rank_whatever_the_vocabulary():
    # Joining "b" and "c" comes first, although "abc" has the lowest rank of all.
    strings = [b"abc", *(bytes([i]) for i in range(256)), b"aa", b"bc", b"ab", b"aaa", b"cab", b"ca"]
    ranks = {text: rank for rank, text in enumerate(strings)}
    vocabulary = byte_pairs.Vocabulary(ranks)

    def one_by_one(piece):
        parts = [piece] if piece in ranks else [piece[i : i + 1] for i in range(len(piece))]
        while joined := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            place = min(joined)[1]
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return [ranks[part] for part in parts]

    rng = random.Random(2)
    pieces = ["".join(rng.choices("abc", k=rng.choice([1, 2, 3, 9, 40, 300]))).encode() for _ in range(300)]
    ids, bounds = byte_pairs.encode_pieces(pieces, vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [one_by_one(piece) for piece in pieces]


def _runs(words):
    """All runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 6)), min_size=1, max_size=6))
def test_runs_equal_a_comparison_at_every_distance(parts):
    words = [word for part, times in parts for word in part * times]
    found = repeats.find_runs(np.array(words, dtype=np.int64)).tolist()
    assert sorted(map(tuple, found)) == _runs(words)


def test_runs_of_words_that_repeat_at_all_scales():
    fibonacci, following = [0], [0, 1]
    while len(following) < 1200:
        fibonacci, following = following, following + fibonacci
    thue_morse = [i.bit_count() & 1 for i in range(1024)]
    for words in (following, thue_morse, [0] * 300 + [1] + [0] * 300 + [1] + [0] * 300 + [1]):
        assert sorted(map(tuple, repeats.find_runs(np.array(words)).tolist())) == _runs(words)


def test_repeats_collapse_to_their_first_period(spark):
    line = " ".join(f"w{i}" for i in range(12))
    texts = [None, "", "  ", "one two", " ".join([line] * 5) + " w0 end", "no " * 23, "No no " * 30, "go " * 30_000, "go " * 30_000]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], SCHEMA + ", runs int")
    rows = {r.doc_id: r for r in repeats.collapse_repeats(docs).collect()}
    assert [rows[i].text for i in range(9)] == [None, "", "  ", "one two", f"{line} end", "no " * 23, "No no", "go", "go"]
    assert {r.runs for r in rows.values()} == {5}
    found = docs.select("doc_id", repeats.repeated_passages(F.col("text")).alias("found")).select("doc_id", "found.*")
    assert [tuple(r) for r in found.filter("doc_id = 4").first().runs] == [(0, 61, 12)]
    assert repeats.collapse_repeats(docs.filter("false")).count() == 0


def test_strongest_run_compares_exact_quotients(spark):
    runs = spark.createDataFrame([
        (1, [(0, 70, 23), (5, 67, 22), (9, 67, 22)]), (2, [(4, 60, 20), (4, 30, 10), (0, 24, 8)]), (3, []),
    ], "id int, runs " + repeats.RUNS)
    best = {r.id: r.best and tuple(r.best) for r in runs.select("id", repeats.strongest_run(F.col("runs")).alias("best")).collect()}
    assert best == {1: (5, 67, 22), 2: (0, 24, 8), 3: None}


def _ranking(docs, queries, top):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    size, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    rows = []
    for query, text in queries:
        scores = []
        for i, c in counted:
            norm = 10 + 90 * sum(c.values()) * size // total
            scores.append((-sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holders[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) if c[t]), i))
        rows += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top]) if score < 0]
    return rows


def _searched_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Ähre", "42"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(1000 - i, "w3 W5-ähre w7") for i in range(40)] + [(400, None), (401, ""), (402, "..."), (403, "w1 " * 20_000)]
    return docs, [("a", "w3 w5 w7"), ("b", "W0 w1 w2 w59 Ähre 42"), ("c", None), ("d", "unseen"), ("e", docs[7][1]), ("f", "w0")]


def test_search_equals_scoring_every_document(spark):
    docs, queries = _searched_texts()
    rows = search.rank_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id string, text string"))
    assert sorted(map(tuple, rows.collect())) == sorted(_ranking(docs, queries, 10))


def test_search_over_many_shards_and_rounds(monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 60)
    monkeypatch.setattr(search, "FIRST_DEPTH", 2)
    docs, queries = _searched_texts()
    parts = [docs[i : i + 37] for i in range(0, len(docs), 37)]
    texts = [pa.array([text for _, text in part], pa.string()) for part in parts]
    terms = search._query_terms([text or "" for _, text in queries])
    known = search.distinct(np.concatenate(terms))
    sums = np.zeros(len(known) + 2, dtype=np.int64)
    for batch in search._counter(known)(pa.RecordBatch.from_arrays([part], ["text"]) for part in texts):
        sums[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * sums[-2] + 2) / (2 * n + 1))) for n in sums[:-2]])
    statistics = search.Statistics(int(sums[-2]), int(sums[-1]), weights)
    batches = [pa.RecordBatch.from_arrays([pa.array([i for i, _ in part]), own], ["doc_id", "text"]) for part, own in zip(parts, texts)]
    answer = search._searcher(known, [np.searchsorted(known, own) for own in terms], statistics, 10)
    rows = [(queries[r["query"]][0], i + 1, r["doc_id"], r["score"]) for batch in answer(iter(batches)) for i, r in enumerate(batch.to_pylist())]
    assert sorted(rows) == sorted(_ranking(docs, queries, 10))


def test_search_with_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x y", 0), (None, "x", 0), (2, "z", 0), (3, "q", 0)], SCHEMA + ", score int")
    queries = spark.createDataFrame([(7, "x", 1), (7, "z", 1), (None, "x", 1)], "item_id int, text string, rank int")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search.rank_documents(docs, queries).orderBy("rank").collect()] == [(7, 1, 2), (7, 2, 1)]
    assert search.rank_documents(docs.filter("false"), queries).count() == 0
    assert search.rank_documents(docs, queries.filter("false")).count() == 0


def test_encoder_accepts_an_empty_batch():
    assert len(byte_pairs.encode_texts(pa.array([], pa.string()), byte_pairs.default_vocabulary())) == 0
