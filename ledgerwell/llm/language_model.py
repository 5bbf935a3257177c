"""Scores texts with a hierarchical Pitman-Yor language model of the corpus.

A word's probability depends on the word before it. Every preceding word, and
the start of a text, has a context restaurant of its own. All of them have the
restaurant of single words as parent, whose own parent is the uniform
distribution. Gibbs sampling seats the customers of each restaurant, and
predictive probabilities are averaged over several seatings.

Pairs of words are dealt to buckets by the hash of their second word, so that a
bucket holds all of its words' customers. Pairs with a very frequent second
word are dealt by both words; the few sums that then span buckets go through
the driver. A first pass seats every bucket's customers and adds up each
context's customers and tables over the buckets. They are joined back to the
buckets that need them, which in a second pass seat the same customers in the
same way and score the tokens. No task holds the vocabulary or a whole context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._shared import saved
from ledgerwell.llm._words import BLANKS, hashed_words, mix

#: Words with at least this share of all tokens, of which there are 200 at most,
#: are dealt by the word before them too.
FREQUENT = 1 / 200
CHUNK_BYTES = 3 << 20
TOKENS_PER_BUCKET = 1_000_000
_END = np.uint64(0x5851F42D4C957F2D)
_BEGIN = np.uint32(0)


@dataclass(frozen=True)
class PitmanYor:
    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 2
    samples: int = 3


def _tokens(texts: pa.Array):
    """Per chunk: first row, words with one end per text, and texts' offsets."""
    for words in hashed_words(texts, BLANKS, CHUNK_BYTES):
        ends = words.offsets[1:]
        yield words.first_row, np.insert(words.hashes, ends, _END), words.offsets + np.arange(len(words.offsets))


def _common(batches):
    for batch in batches:
        for _, words, _ in _tokens(batch.column(0)):
            found, counts = np.unique(words, return_counts=True)
            kept = counts >= len(words) * FREQUENT / 4
            found, counts = np.append(found[kept], np.uint64(0)), np.append(counts[kept], len(words))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "count"])


def _positions(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word among the sorted known ones, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    places = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[places] == words, places, -1)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest one needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(content: bytes, count: int) -> np.ndarray:
    return np.frombuffer(content, f"u{len(content) // count}") if count else np.zeros(0, np.uint8)


_DEALT = "bucket int, chunk long, ids binary, tokens binary, words binary, runs binary, contexts binary, texts binary, times binary, learnt binary"


def _deal(frequent: np.ndarray, buckets: int, by_text: bool):
    """The pairs of words of each chunk of texts, by bucket, with the times they
    occur and occur in texts to learn from. They are ordered by their second
    word, which is given once for a run of pairs. ``by_text`` counts each text
    apart and adds a row with the chunk's ids and numbers of tokens, in buckets
    below 0."""
    def deal(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, trained = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            for row, words, offsets in _tokens(batch.column(2)):
                own = slice(row, row + len(offsets) - 1)
                texts = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))
                contexts = np.empty(len(words), dtype=np.uint32)
                contexts[1:] = mix(words[:-1]) >> np.uint64(32)
                contexts[offsets[:-1]] = _BEGIN
                spread = np.where(_positions(frequent, words) >= 0, mix(words ^ contexts.astype(np.uint64)), words)
                bucket = ((spread >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
                keys = (texts, contexts, words, bucket) if by_text else (contexts, words, bucket)
                order = np.lexsort(keys)
                new = np.zeros(len(order), dtype=bool)
                new[:1] = True
                for key in keys:
                    key = key[order]
                    new[1:] |= key[1:] != key[:-1]
                heads = np.flatnonzero(new)
                times = np.diff(np.append(heads, len(order))).astype(np.uint32)
                learnt = np.add.reduceat(trained[own][texts[order]].astype(np.uint32), heads).astype(np.uint32)
                first = order[heads]
                edges = np.searchsorted(bucket[first], np.arange(buckets + 1))
                rows = [(-1 - number % buckets, number, ids[own].tobytes(), np.diff(offsets).tobytes(), *[None] * 6)] if by_text else []
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    if b > a:
                        part = first[a:b]
                        second = words[part]
                        starts = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1]]))
                        rows.append((k, number, None, None, second[starts].tobytes(), _packed(np.diff(np.append(starts, b - a))),
                                     contexts[part].tobytes(), _packed(texts[part]) if by_text else None,
                                     _packed(times[a:b]), _packed(learnt[a:b])))
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 8]
                names = [field.split()[0] for field in _DEALT.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                number += 1

    return deal


def _seat(counts: np.ndarray, weight: np.ndarray, discount: float, random) -> np.ndarray:
    """Seat ``counts`` customers of one dish each; ``weight`` is the pull of a
    new table. Later customers come in groups that see the same tables."""
    tables = np.minimum(counts, 1)
    seated = 1
    while len(rows := np.flatnonzero(counts > seated)):
        group = np.minimum(max(1, seated // 8), counts[rows] - seated)
        new = weight[rows] / (weight[rows] + seated - discount * tables[rows])
        tables[rows] += random.binomial(group, new)
        seated += max(1, seated // 8)
    return tables


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _numbers(table: pa.Table, name: str, counts: list[int]) -> np.ndarray:
    """A packed column of rows with so many numbers each."""
    return np.concatenate([_unpacked(x, n) for x, n in zip(table[name].to_pylist(), counts, strict=True)])


class Bucket:
    """The pairs of a bucket and several seatings of their customers.

    ``cell`` numbers each row's pair, and ``word`` and ``context`` each pair's
    parts among the bucket's sorted ``words`` and ``contexts``. A seating has
    the tables of each pair, the customers that each word has in the parent
    restaurant, and their tables there.
    """

    def __init__(self, number: int, table: pa.Table, frequent: np.ndarray, buckets: int, model: PitmanYor) -> None:
        sizes = [len(x) // 4 for x in table["contexts"].to_pylist()]
        self.words, word = np.unique(_column(table, "words", np.uint64), return_inverse=True)
        word = np.repeat(word, _numbers(table, "runs", [len(x) // 8 for x in table["words"].to_pylist()]))
        self.contexts, context = np.unique(_column(table, "contexts", np.uint32), return_inverse=True)
        word *= len(self.contexts)
        word += context
        del context
        keys, self.cell = np.unique(word, return_inverse=True)
        del word
        self.word, self.context = keys // len(self.contexts), keys % len(self.contexts)
        self.counts = np.bincount(self.cell, weights=_numbers(table, "learnt", sizes), minlength=len(keys)).astype(np.int64)
        self.frequent = _positions(frequent, self.words)
        self.customers = self._per_word(self.counts)
        random, d, s = np.random.default_rng(number), model.discount, model.strength
        # Until all buckets are counted, this one stands for the others: its
        # words are a fair draw, and so is its part of a frequent word.
        share = np.where(self.frequent >= 0, buckets, 1)
        types = max(np.count_nonzero(self.customers) * buckets, 1)
        tables, self.samples = np.minimum(self.counts, 1), []
        for sweep in range(model.burn_in + model.samples):
            served = self._per_word(tables)
            parents = _seat(served * share, np.full(len(served), (s + d * types) / types), d, random)
            total, opened = served.sum() * buckets, (parents / share).sum() * buckets
            likely = (served * share - d * parents + (s + d * opened) / types) / (s + total)
            if sweep >= model.burn_in:
                self.samples.append((tables, served, parents))
            open_tables = self._per_context(tables) * buckets
            tables = _seat(self.counts, (s + d * open_tables[self.context]) * likely[self.word], d, random)

    def _per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, weights=values, minlength=len(self.words)).astype(np.int64)

    def _per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, weights=values, minlength=len(self.contexts)).astype(np.int64)

    def context_totals(self) -> np.ndarray:
        """Customers, and tables per seating, of each context within the bucket."""
        return np.stack([self._per_context(self.counts), *[self._per_context(tables) for tables, *_ in self.samples]], axis=1)

    def sums(self, size: int) -> np.ndarray:
        """What the driver adds up: seen words; per seating customers and tables
        of the parent; and customers, in all and per seating in the parent, of
        each of ``size`` frequent words. Words are seen and have tables here
        unless they are frequent."""
        own = self.frequent < 0
        often = np.zeros((size, 1 + len(self.samples)))
        often[self.frequent[~own]] = np.stack([self.customers, *[served for _, served, _ in self.samples]], axis=1)[~own]
        return np.concatenate([
            [np.count_nonzero(self.customers[own])], [served.sum() for _, served, _ in self.samples],
            [parents[own].sum() for *_, parents in self.samples], often.ravel()])


@dataclass(frozen=True)
class Corpus:
    """Sums over all buckets: tokens, known words, customers and tables of the
    parent restaurant per seating, and the frequent words' shares of them."""

    tokens: int
    types: int
    served: np.ndarray
    parents: np.ndarray
    often: np.ndarray
    often_parents: np.ndarray

    @classmethod
    def of(cls, tokens: int, sums: np.ndarray, model: PitmanYor) -> Corpus:
        n, d = model.samples, model.discount
        often = sums[1 + 2 * n :].reshape(-1, 1 + n).astype(np.int64)
        types = int(sums[0]) + np.count_nonzero(often[:, 0])
        random, pull = np.random.default_rng(0), (model.strength + d * types) / max(types, 1)
        tables = [_seat(often[:, 1 + i], np.full(len(often), pull), d, random) for i in range(n)]
        own = np.stack(tables, axis=1)
        return cls(tokens, types, sums[1 : 1 + n], sums[1 + n : 1 + 2 * n] + own.sum(axis=0), often, own)


def _scores(bucket: Bucket, totals: np.ndarray, known: Corpus, model: PitmanYor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per pair of the bucket: base-10 log probabilities by single words with
    one added and by this model, and whether the word is known."""
    d, s, uniform = model.discount, model.strength, 1 / (known.types + 1)
    shared = bucket.frequent >= 0
    at = bucket.frequent[shared]
    customers = bucket.customers.copy()
    customers[shared] = known.often[at, 0]
    base = np.log10((customers + 1) / (known.tokens + known.types + 1))
    average = np.zeros(len(bucket.word))
    for i, (tables, served, parents) in enumerate(bucket.samples):
        served, parents = served.copy(), parents.copy()
        served[shared], parents[shared] = known.often[at, 1 + i], known.often_parents[at, i]
        parent = (served - d * parents + (s + d * known.parents[i]) * uniform) / (s + known.served[i])
        pull = (s + d * totals[:, 1 + i]) / (s + totals[:, 0])
        average += (bucket.counts - d * tables) / (s + totals[bucket.context, 0]) + pull[bucket.context] * parent[bucket.word]
    return base[bucket.word], np.log10(average / len(bucket.samples)), customers[bucket.word] > 0


_MEASURED = "part int, bucket int, contexts binary, totals binary, sums array<double>"
_SUMS = "chunk long, ids binary, tokens binary, texts binary, base binary, score binary, known binary"


def _parts(contexts: np.ndarray, count: int) -> np.ndarray:
    """Edges that cut sorted contexts into ``count`` ranges of their values."""
    return np.searchsorted(contexts, np.arange(count + 1) * (2**32 / count))


def _added(table: pa.Table) -> pa.Table:
    """The totals that buckets have of a range of contexts, added up over all
    buckets and returned to each of them."""
    contexts = [np.frombuffer(x, np.uint32) for x in table["contexts"].to_pylist()]
    _, place = np.unique(np.concatenate(contexts), return_inverse=True)
    values = _column(table, "totals", np.int64).reshape(len(place), -1)
    sums = np.stack([np.bincount(place, weights=column) for column in values.T], axis=1).astype(np.int64)[place]
    ends = np.cumsum([len(x) for x in contexts])
    return pa.table({"bucket": table["bucket"], "part": table["part"],
                     "totals": pa.array([part.tobytes() for part in np.split(sums, ends[:-1])], pa.binary())})


_SUMS_SCHEMA = pa.schema([(field.split()[0], pa.int64() if field.endswith("long") else pa.binary()) for field in _SUMS.split(", ")])


def _text_sums(table: pa.Table, bucket: Bucket, base: np.ndarray, score: np.ndarray, seen: np.ndarray) -> pa.Table:
    """Sums of a bucket's scores per text, one row per chunk."""
    rows, place = [], 0
    for row in table.select(["chunk", "contexts", "texts", "times"]).to_pylist():
        size = len(row["contexts"]) // 4
        own, text = np.unique(_unpacked(row["texts"], size), return_inverse=True)
        times, cell = _unpacked(row["times"], size), bucket.cell[place : place + size]
        add = lambda values: np.bincount(text, weights=times * values[cell])
        rows.append({"chunk": row["chunk"], "texts": _packed(own), "base": add(base).tobytes(),
                     "score": add(score).astype(np.float32).tobytes(), "known": _packed(add(seen))})
        place += size
    return pa.Table.from_pylist(rows, _SUMS_SCHEMA)


def _gather(table: pa.Table) -> pa.Table:
    """The sums of a chunk's texts over all buckets."""
    rows = table.to_pylist()
    head = next(row for row in rows if row["ids"] is not None)
    ids, tokens = (np.frombuffer(head[name], np.int64) for name in ("ids", "tokens"))
    base, score, known = (np.zeros(len(ids)) for _ in range(3))
    for row in rows:
        if row["base"]:
            size = len(row["base"]) // 8
            own = _unpacked(row["texts"], size)
            base[own] += np.frombuffer(row["base"], np.float64)
            score[own] += np.frombuffer(row["score"], np.float32)
            known[own] += _unpacked(row["known"], size)
    return pa.table({"id": ids, "n_tokens": tokens, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_texts(docs: DataFrame, trained: Column, doc_id: str = "doc_id", text: str = "text", model: PitmanYor = PitmanYor()) -> DataFrame:
    """One row per document: its id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigrams) and ``score`` (this model), both as base-10 logarithms
    of the text's probability.

    The model learns from the rows where ``trained`` holds. Words are runs of
    non-blanks with A-Z lower-cased. A null or empty text has its end only;
    repeated rows count and are scored as often as they occur; a null id comes
    back as 0. Without training rows all words are unknown. An empty table
    gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"), F.coalesce(trained, F.lit(False)).alias("trained"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    common = rows.filter("trained").select("text").mapInArrow(_common, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    total = common.filter("word = 0").agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    often = common.filter((F.col("word") != 0) & (F.col("count") >= max(total * FREQUENT, 1))).select("word").collect()
    frequent = np.sort(np.array([row.word for row in often], dtype=np.int64).view(np.uint64))
    buckets = max(8, total // TOKENS_PER_BUCKET)

    def measure(table: pa.Table) -> pa.Table:
        number = table["bucket"][0].as_py()
        bucket = Bucket(number, table, frequent, buckets, model)
        totals, edges = bucket.context_totals(), _parts(bucket.contexts, buckets)
        found = [{"part": i, "bucket": number, "contexts": bucket.contexts[a:b].tobytes(), "totals": totals[a:b].tobytes()}
                 for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        found.append({"part": -1, "bucket": number, "sums": bucket.sums(len(frequent)).tolist()})
        return pa.Table.from_pylist(found, pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("contexts", pa.binary()), ("totals", pa.binary()), ("sums", pa.list_(pa.float64()))]))

    pairs = rows.mapInArrow(_deal(frequent, buckets, by_text=False), _DEALT).select("bucket", "words", "runs", "contexts", "learnt")
    measured = saved(pairs.groupBy("bucket").applyInArrow(measure, _MEASURED), "contexts")
    sums = np.zeros(1 + 2 * model.samples + len(frequent) * (1 + model.samples))
    for row in measured.filter("part = -1").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("value")).collect():
        sums[row.pos] = row.value
    known = Corpus.of(total, sums, model)

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        number = table["bucket"][0].as_py()
        if number < 0:
            return pa.Table.from_pylist(table.select(["chunk", "ids", "tokens"]).to_pylist(), _SUMS_SCHEMA)
        bucket = Bucket(number, table, frequent, buckets, model)
        context = _column(totals.sort_by("part"), "totals", np.int64).reshape(len(bucket.contexts), -1)
        return _text_sums(table, bucket, *_scores(bucket, context, known, model))

    contexts = measured.filter("part >= 0").select("part", "bucket", "contexts", "totals").groupBy("part").applyInArrow(_added, "bucket int, part int, totals binary")
    dealt = rows.mapInArrow(_deal(frequent, buckets, by_text=True), _DEALT)
    scored = dealt.groupBy("bucket").cogroup(contexts.groupBy("bucket")).applyInArrow(score, _SUMS)
    result = scored.groupBy("chunk").applyInArrow(_gather, "id long, n_tokens long, n_known long, base_score double, score double")
    return result.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
