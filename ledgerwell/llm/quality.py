"""Quality classifier learnt without hand labels.

Several overlapping heuristic labellers vote on every document: accept,
reject or no opinion. Expectation-maximisation over the votes of the whole
corpus estimates how reliable each labeller is, which turns votes into
posterior labels. A linear scorer over hashed features then learns from the
posterior labels of a bounded sample and scores every document. Where people
have judged some documents, their verdicts stand in place of the estimates, so
the scorer also learns abuse in words that no list holds. A fixed share of the
sample is kept for documents that nobody has judged, however many are.

Two questions are judged this way, each with its own labellers: is the text
well-formed prose, and is it free of abuse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._linear import FtrlSettings, softmax, train_ftrl
from ledgerwell.llm._shared import saved
from ledgerwell.llm._words import BLANKS, PUNCTUATION, distinct, hashed_words, text_bytes

#: Common insults in English, German, French and Spanish.
ABUSIVE_NOUNS = [
    "idiot", "idiots", "moron", "morons", "scum", "loser", "losers", "trash", "clown", "imbecile", "vermin", "creep", "cretin", "bastard", "dimwit",
    "idioten", "vollidiot", "trottel", "dummkopf", "schwachkopf", "depp", "blödmann", "abschaum", "versager", "mistkerl", "drecksack", "arschloch", "ungeziefer",
    "idiote", "imbécile", "imbéciles", "crétin", "crétins", "abruti", "abrutis", "connard", "salaud", "ordure", "raclure", "vermine", "minable",
    "idiota", "idiotas", "imbécil", "imbéciles", "cretino", "escoria", "payaso", "tarado", "gilipollas", "cabrón", "sabandija", "perdedor",
]
ABUSIVE_ADJECTIVES = [
    "stupid", "pathetic", "worthless", "disgusting", "brainless", "repulsive",
    "dumm", "dumme", "dummer", "blöde", "blöder", "erbärmlich", "erbärmliche", "erbärmlicher", "widerlich", "widerliche", "widerlicher",
    "hirnlos", "hirnlose", "hirnloser", "ekelhaft", "ekelhafte", "ekelhafter", "wertlose", "wertloser",
    "stupide", "pathétique", "pitoyable", "répugnant", "répugnante", "dégoûtant", "dégoûtante", "méprisable",
    "estúpido", "estúpida", "patético", "patética", "asqueroso", "asquerosa", "repugnante", "despreciable", "inútil",
]

ACCEPT, REJECT, ABSTAIN = 1, 0, 2
#: Questions and the labellers (columns of the vote matrix) that answer them.
QUESTIONS = {"prose": range(7), "abuse": range(7, 10)}
FEATURES = 1 << 19
#: Beside whole words, the scorer sees their first bytes, which inflected and
#: compound forms have in common.
STEM_BYTES = (4, 6)
#: Share of the sample kept for documents without a verdict, if there are enough.
UNJUDGED_SHARE = 0.25
_FIRST_WORD_FEATURE = 1024


@dataclass(frozen=True)
class QualitySettings:
    #: Most documents the linear scorer is fitted on. Those that people have
    #: judged come first, up to the share kept for others; all are scored.
    sample_rows: int = 4000
    #: A document is accepted when each question's score reaches this.
    threshold: float = 0.5
    iterations: int = 50


def _lexicon(words: list[str]) -> np.ndarray:
    return np.sort(next(hashed_words(pa.array([" ".join(words)]), BLANKS)).hashes)


_NOUNS, _ADJECTIVES = _lexicon(ABUSIVE_NOUNS), _lexicon(ABUSIVE_ADJECTIVES)


def _byte_classes() -> np.ndarray:
    """0 blank, 1 lower case or non-ASCII, 2 upper case, 3 digit, 4 usual
    punctuation, 5 other symbols, 6 bars and other table rules."""
    classes = np.full(256, 5, dtype=np.uint8)
    classes[BLANKS] = 0
    classes[97:123] = classes[128:] = 1
    classes[65:91] = 2
    classes[48:58] = 3
    classes[[ord(c) for c in ".,;:!?'\"()-/"]] = 4
    classes[ord("|")] = 6
    return classes


_CLASSES = _byte_classes()


def _profiles(texts: pa.Array):
    """Per chunk of texts: a (texts, 10) array of shares and counts that both
    the labellers and the scorer use, and the hashed words."""
    chunks = zip(text_bytes(texts), hashed_words(texts, PUNCTUATION, stem_bytes=STEM_BYTES), strict=True)
    for (_, content, ends), words in chunks:
        kinds = _CLASSES[content]
        profile = np.zeros((len(ends) - 1, 10))
        for i, row in enumerate(profile):
            counts = np.bincount(kinds[ends[i] : ends[i + 1]], minlength=7)
            visible, letters = max(counts[1:].sum(), 1), counts[1] + counts[2]
            row[0], row[1], row[5] = counts[5] / visible, counts[6] / visible, letters / visible
            row[2] = counts[2] / max(letters, 1)
            own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
            row[4], row[9] = 1, len(own)
            row[6] = min(counts[0] / max(len(own), 1), 4) / 4
            if len(own) > 1:
                row[3] = np.count_nonzero(own[1:] == own[:-1]) / len(own)
                row[4] = len(distinct(own[:-1] * np.uint64(3) + own[1:])) / (len(own) - 1)
        for column, known in ((7, _NOUNS), (8, _ADJECTIVES)):
            found = np.flatnonzero(_contains(known, words.hashes))
            profile[:, column] = np.diff(np.searchsorted(found, words.offsets))
        yield profile, words


def _contains(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _votes(profile: np.ndarray) -> np.ndarray:
    symbols, bars, capitals, repeats, pairs, letters, blanks, nouns, adjectives, words = profile.T

    def vote(reject: np.ndarray, accept: np.ndarray) -> np.ndarray:
        return np.where(reject, REJECT, np.where(accept, ACCEPT, ABSTAIN))

    long = words >= 5
    return np.stack([
        vote(symbols > 0.05, symbols < 0.02),
        vote(bars > 0.03, bars < 0.01),
        vote((capitals > 0.6) & long, capitals < 0.3),
        vote((repeats > 0.2) & long, (repeats < 0.05) & long),
        vote((pairs < 0.3) & long, (pairs > 0.5) & (words > 20)),
        vote((letters < 0.75) & long, letters > 0.9),
        vote((blanks > 0.4) & long, blanks < 0.35),
        vote(nouns > 0, nouns == 0),
        vote(adjectives > 0, adjectives == 0),
        vote(nouns + adjectives > 1, nouns + adjectives == 0),
    ], axis=1)


def _labeller_votes(text: pa.Array) -> pa.Array:
    """One digit per labeller: 1 accept, 0 reject, 2 no opinion."""
    rows = [row for profile, _ in _profiles(text) for row in _votes(profile).astype(np.uint8) + 48]
    return pa.array([row.tobytes().decode() for row in rows], pa.string())


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, iterations: int,
                        verdicts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for one question.

    ``votes`` are the distinct vote patterns and ``counts`` how many documents
    cast each; ``verdicts``, where not ABSTAIN, are their known answers. Having
    no opinion says nothing about a document. Returns the
    posterior probability of "accept" per pattern, and P(vote | truth) per
    labeller, truth and vote (each reject, then accept).
    """
    # Starting from "one objection is enough" keeps kinds of defects that only
    # a single labeller knows from being explained away as its mistakes.
    known = np.full(len(votes), ABSTAIN) if verdicts is None else verdicts
    settle = lambda estimate: np.where(known == ABSTAIN, estimate, np.where(known == ACCEPT, 0.999, 0.001))
    posterior = settle(np.where((votes == REJECT).any(axis=1), 0.001, 0.999))
    table = np.zeros((votes.shape[1], 2, 2))
    for _ in range(iterations):
        likelihood = np.zeros((len(votes), 2))
        for truth, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            likelihood[:, truth] = np.log(weight.sum() + 1.0)
            for k in range(votes.shape[1]):
                cast = np.bincount(votes[:, k], weights=weight, minlength=3)[:2] + 0.5
                table[k, truth] = cast / cast.sum()
                likelihood[:, truth] += np.log(np.append(table[k, truth], 1.0))[votes[:, k]]
        posterior = settle(softmax(likelihood)[:, 1])
    return posterior, table


def _features(profile: np.ndarray, words) -> list[np.ndarray]:
    """Per text the sorted distinct feature numbers: one bucket for each
    share, and every distinct word and stem hashed."""
    buckets = np.minimum((np.sqrt(profile[:, :7]) * 16).astype(np.int64), 31) + np.arange(7) * 32
    hashes = np.stack([words.hashes, *(stems + np.uint64(size) for stems, size in zip(words.stems, STEM_BYTES, strict=True))], axis=1)
    numbers = _FIRST_WORD_FEATURE + (hashes % np.uint64(FEATURES - _FIRST_WORD_FEATURE)).astype(np.int32)
    return [
        np.concatenate([bucket, distinct(numbers[a:b].ravel())])
        for bucket, a, b in zip(buckets, words.offsets[:-1], words.offsets[1:], strict=True)
    ]


def _sample_features(text: pa.Array) -> pa.Array:
    rows = (row for profile, words in _profiles(text) for row in _features(profile, words))
    return pa.array([row.astype(np.int32).tobytes() for row in rows], pa.binary())


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature and question; positive speaks for accepting."""

    weights: np.ndarray
    threshold: float

    def scores(self, text: Column) -> Column:
        """Struct of one score from 0 to 1 per question."""
        weights = self.weights

        @F.arrow_udf("struct<prose: double, abuse: double>")
        def score(texts: pa.Array) -> pa.Array:
            rows = [weights[row].sum(axis=0) for profile, words in _profiles(texts) for row in _features(profile, words)]
            values = 1 / (1 + np.exp(-np.clip(np.array(rows).reshape(-1, 2), -60, 60)))
            return pa.StructArray.from_arrays([pa.array(values[:, 0]), pa.array(values[:, 1])], names=["prose", "abuse"])

        return score(text)

    def accepts(self, scores: Column) -> Column:
        """Whether every one of a text's ``scores`` reaches the threshold."""
        return F.least(*[scores[question] for question in QUESTIONS]) >= self.threshold


def _voted(docs: DataFrame, doc_id: str, text: str, labels: DataFrame | None) -> DataFrame:
    """(id, place, votes, judged) per document: a hash of its text, the
    labellers' votes followed by a person's verdict on each question, and
    whether there is one. No text is shuffled."""
    content = F.coalesce(text, F.lit(""))
    own = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.xxhash64(content, F.length(content)).alias("place"),
        F.arrow_udf(_labeller_votes, "string")(content).alias("votes"))
    if labels is None:
        verdicts = own.withColumn("verdict", F.lit(None).cast("string"))
    else:
        digit = lambda question: F.coalesce(F.min(F.col(question).cast("int")), F.lit(ABSTAIN)).cast("string")
        judged = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.concat(*map(digit, QUESTIONS)).alias("verdict"))
        verdicts = own.join(judged, "id", "left")
    none = str(ABSTAIN) * len(QUESTIONS)
    verdict = F.coalesce("verdict", F.lit(none))
    return saved(verdicts.select("id", "place", F.concat("votes", verdict).alias("votes"), (verdict != none).alias("judged")), "votes")


def _sampled(voted: DataFrame, judged: int, others: int, size: int) -> DataFrame:
    """At most ``size`` documents of different texts, chosen by the hash of
    their text: judged ones first, but UNJUDGED_SHARE of them are others."""
    kept = min(int(size * UNJUDGED_SHARE), others)
    wanted_judged, wanted_others = size - kept, max(size - judged, kept)

    def within(wanted: int, rows: int) -> Column:
        share = min(1.0, 1.5 * wanted / max(rows, 1))
        return F.col("place").between(-(2**63), int(share * (2**64 - 2**12)) - 2**63)

    chosen = voted.filter(F.when(F.col("judged"), within(wanted_judged, judged)).otherwise(within(wanted_others, others)))
    rows = chosen.groupBy("place").agg(F.min(F.struct((~F.col("judged")).alias("late"), "id", "votes")).alias("first"))
    first = lambda late, count: rows.filter(F.col("first.late") == late).orderBy("place").limit(count)
    return first(False, wanted_judged).unionByName(first(True, wanted_others)).select("place", "first.id", "first.votes")


def fit_quality_model(docs: DataFrame, text: str = "text", settings: QualitySettings = QualitySettings(),
                      labels: DataFrame | None = None, doc_id: str = "doc_id") -> QualityModel:
    """Learn labeller accuracies from all documents and the scorer from a
    sample of at most ``settings.sample_rows`` of them."""
    voted = _voted(docs, doc_id, text, labels)
    patterns = voted.groupBy("votes", "judged").count().collect()
    if not patterns:
        return QualityModel(np.zeros((FEATURES, 2), np.float32), settings.threshold)
    votes = np.array([[int(c) for c in row.votes] for row in patterns])
    counts = np.array([row["count"] for row in patterns], dtype=float)
    posteriors = np.stack([
        estimate_accuracies(votes[:, list(labellers)], counts, settings.iterations, votes[:, question - len(QUESTIONS)])[0]
        for question, labellers in enumerate(QUESTIONS.values())], axis=1)
    known = {row.votes: posteriors[i] for i, row in enumerate(patterns)}

    judged = sum(row["count"] for row in patterns if row.judged)
    chosen = _sampled(voted, judged, int(counts.sum()) - judged, settings.sample_rows)
    content = F.coalesce(text, F.lit(""))
    texts = docs.select(F.col(doc_id).cast("long").alias("own_id"), F.xxhash64(content, F.length(content)).alias("own_place"), content.alias("text"))
    # The sample has settings.sample_rows rows at most.
    found = texts.join(F.broadcast(chosen), (F.col("own_place") == F.col("place")) & F.col("own_id").eqNullSafe(F.col("id")))
    sample = (
        found.select("place", "votes", F.arrow_udf(_sample_features, "binary")("text").alias("features"))
        .dropDuplicates(["place"]).orderBy("place").collect()
    )
    examples = []
    for row in sample:
        features = np.frombuffer(row.features, dtype=np.int32)
        examples.append((features, np.broadcast_to(1.0, len(features))))
    columns = []
    for question in range(len(QUESTIONS)):
        accept = np.array([known[row.votes][question] for row in sample])
        both = train_ftrl(examples, np.stack([1 - accept, accept], axis=1).reshape(-1, 2), FEATURES,
                          FtrlSettings(alpha=1.0, l1=8.0, l2=0.1, epochs=3))
        columns.append(both[:, 1] - both[:, 0])
    return QualityModel(np.stack(columns, axis=1).astype(np.float32), settings.threshold)


def classify_quality(docs: DataFrame, text: str = "text", settings: QualitySettings = QualitySettings(),
                     labels: DataFrame | None = None, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``quality`` (scores from 0 to 1: ``prose``, and ``abuse``,
    where 1 means free of abuse) and ``accepted``.

    ``labels`` may hold people's verdicts on some documents: ``doc_id`` and,
    named like the scores, 1 to accept, 0 to reject or null. They only serve to
    learn; every document is scored by its text alone. Of several verdicts on
    one document the harshest counts.

    Null and empty texts are judged like any other: no labeller objects to
    them, so they are accepted. Repeated rows get equal results; an empty
    table stays empty. Existing columns named like the new ones are replaced.
    """
    model = fit_quality_model(docs, text, settings, labels, doc_id)
    scored = docs.withColumn("quality", model.scores(F.coalesce(F.col(text), F.lit(""))))
    return scored.withColumn("accepted", model.accepts(F.col("quality")))


def keep_accepted(docs: DataFrame, text: str = "text", settings: QualitySettings = QualitySettings(),
                  labels: DataFrame | None = None, doc_id: str = "doc_id") -> DataFrame:
    """The documents that ``classify_quality`` accepts, with all their columns
    as they were."""
    model = fit_quality_model(docs, text, settings, labels, doc_id)
    return docs.filter(model.accepts(model.scores(F.coalesce(F.col(text), F.lit("")))))
