"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted character
n-grams. Document frequencies come from all labelled documents; the weights
are trained on a bounded sample of them, and a temperature fitted on held-back
rows of that sample calibrates the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._linear import FtrlSettings, fit_temperature, softmax, train_ftrl
from ledgerwell.llm._words import text_bytes

#: Predicted for a text without any letter.
UNDETERMINED = "und"
SIZES = (1, 2, 3)
BUCKETS = 1 << 16
#: Term frequencies are shares of a text's n-grams; this brings them near one.
_SCALE = 30.0


@dataclass(frozen=True)
class LanguageSettings:
    #: Most labelled documents the weights are trained on.
    sample_rows: int = 4000
    #: Share of the sample held back for the temperature.
    calibration_share: float = 0.2


def _ngrams(texts: pa.Array):
    """Per chunk of texts: the bucket of every n-gram, shape (sizes, characters),
    and the texts' offsets in characters. N-grams that would cross the end of a
    text get the bucket BUCKETS, which no weight belongs to."""
    for _, content, offsets in text_bytes(texts):
        lower = content + np.uint8(32) * ((content >= 65) & (content <= 90))
        begins = np.concatenate([[0], np.cumsum((lower & 0xC0) != 0x80)])
        characters = np.frombuffer(lower.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        ends = begins[offsets]
        last = np.repeat(ends[1:], np.diff(ends))
        places = np.arange(len(characters))
        buckets = np.full((len(SIZES), len(characters)), BUCKETS, dtype=np.int32)
        rolling = np.zeros(len(characters), dtype=np.uint64)
        for row, size in enumerate(SIZES):
            count = len(characters) - size + 1
            if count <= 0:
                break
            rolling = rolling[:count] * np.uint64(0x100000001B3) + characters[size - 1 :] + np.uint64(size)
            hashed = (rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            buckets[row, :count] = np.where(places[:count] + size <= last[:count], hashed, BUCKETS)
        yield buckets, ends


def _document_frequencies(batches):
    """One row per n-gram bucket seen in a partition."""
    seen = np.zeros(BUCKETS + 1, dtype=np.int64)
    for batch in batches:
        for buckets, ends in _ngrams(batch.column(0)):
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                seen += np.bincount(buckets[:, a:b].ravel(), minlength=BUCKETS + 1) > 0
    used = np.flatnonzero(seen[:BUCKETS])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(seen[used])], names=["bucket", "documents"])


def _frequencies(texts: pa.Array) -> pa.Array:
    """Each text's n-gram buckets and their share of its n-grams."""
    rows = []
    for buckets, ends in _ngrams(texts):
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            used, counts = np.unique(buckets[:, a:b], return_counts=True)
            inside = used < BUCKETS
            counts = counts[inside] / max(counts[inside].sum(), 1)
            rows.append({"buckets": used[inside].astype(np.int32).tobytes(), "shares": counts.astype(np.float32).tobytes()})
    return pa.array(rows, pa.struct([("buckets", pa.binary()), ("shares", pa.binary())]))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Shape (BUCKETS + 1, languages): inverse document frequency times weight.
    weights: np.ndarray
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Uncalibrated score per text and language."""
        results = []
        for buckets, ends in _ngrams(texts):
            totals = np.zeros((len(ends) - 1, len(self.languages)))
            counts = np.zeros(len(ends) - 1)
            full = np.flatnonzero(np.diff(ends))
            if len(full):
                for row in buckets:
                    totals[full] += np.add.reduceat(self.weights[row], ends[full], axis=0)
                    counts[full] += np.add.reduceat((row < BUCKETS).astype(np.int64), ends[full])
            results.append(totals / np.maximum(counts, 1)[:, None])
        return np.concatenate(results) if results else np.zeros((0, len(self.languages)))

    def predict(self, text: Column) -> Column:
        """Struct of the most likely language and its calibrated probability;
        ``und`` with score 0 for a null text or one without a letter."""
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return nothing

        def classify(texts: pa.Array) -> pa.Array:
            likely = softmax(self.scores(texts) / self.temperature)
            best = likely.argmax(axis=1)
            names = pa.array([self.languages[k] for k in best], pa.string())
            return pa.StructArray.from_arrays([names, pa.array(likely.max(axis=1))], names=["lang", "score"])

        guessed = F.arrow_udf(classify, "struct<lang: string, score: double>")(F.coalesce(text, F.lit("")))
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), guessed).otherwise(nothing)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Train on the rows of ``labelled`` whose text and language are known."""
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    languages = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    total = sum(languages.values())
    if not total:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), 1.0)
    names = sorted(languages)
    seen = np.zeros(BUCKETS + 1)
    counted = known.select("text").mapInArrow(_document_frequencies, "bucket int, documents long")
    for row in counted.groupBy("bucket").agg(F.sum("documents").alias("documents")).collect():
        seen[row.bucket] = row.documents
    inverse = np.log((1 + total) / (1 + seen)) + 1

    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    bound = int(min(1.0, 1.5 * settings.sample_rows / total) * (1 << 30))
    rows = (
        # Of several languages given to one text the first by name counts.
        known.withColumn("place", place).filter(F.col("place") < bound)
        .groupBy("place").agg(F.min(F.struct("lang", "text")).alias("first")).select("place", "first.*")
        .select("place", "lang", F.arrow_udf(_frequencies, "struct<buckets: binary, shares: binary>")("text").alias("terms"))
        .orderBy("place").limit(settings.sample_rows).collect()
    )
    labels = np.array([names.index(row.lang) for row in rows])
    examples = []
    for row in rows:
        used = np.frombuffer(row.terms.buckets, dtype=np.int32)
        examples.append((used, np.frombuffer(row.terms.shares, dtype=np.float32) * inverse[used] * _SCALE))
    held = int(len(rows) * settings.calibration_share)
    weights = train_ftrl(examples[held:], np.eye(len(names))[labels[held:]], BUCKETS + 1,
                         FtrlSettings(alpha=1.0, l1=0.05, l2=0.01, epochs=3))
    scores = np.array([values @ weights[used] for used, values in examples[:held]]).reshape(-1, len(names))
    temperature = fit_temperature(scores, labels[:held])
    return LanguageModel(names, (weights * (inverse * _SCALE)[:, None]).astype(np.float32), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the text alone.

    Equal texts get equal results; an empty table stays empty. Existing columns
    named like the new ones are replaced.
    """
    predicted = docs.withColumn("lang_pred", model.predict(F.col(text)))
    return predicted.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
