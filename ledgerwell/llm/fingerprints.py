"""Document fingerprints: the smallest shingle hashes of a text.

A fingerprint keeps the ``SIZE`` smallest of a text's distinct shingle hashes
as base64 text. Fingerprints of parts merge into that of the whole, and two of
them estimate how much their texts share. A text with fewer shingles is kept in
full, so its estimates are exact. ``merged_fingerprints`` does this for groups
of any size, and column functions give the estimates for whole tables.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwell.llm._words import BLANKS, distinct, hashed_words, shingles

SIZE = 128
WORDS = 5


def encode(smallest: np.ndarray) -> str:
    return b64encode(smallest.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), dtype="<u8")


def merge(left: str, right: str) -> str:
    """The fingerprint of two texts' shingles together."""
    return encode(distinct(np.concatenate([decode(left), decode(right)]))[:SIZE])


def count(fingerprint: str) -> float:
    """Estimated number of distinct shingles."""
    smallest = decode(fingerprint)
    if len(smallest) < SIZE:
        return float(len(smallest))
    return (SIZE - 1) / (float(smallest[-1]) / 2.0**64)


def _shared(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """How many of the smallest hashes of the union both sides have, and how
    many those are."""
    both = np.sort(np.concatenate([left, right]))
    again = np.flatnonzero(both[1:] == both[:-1])
    total = min(len(both) - len(again), SIZE)
    return int(np.searchsorted(again - np.arange(len(again)), total)), total


def resemblance(left: str, right: str) -> float:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are equal."""
    common, total = _shared(decode(left), decode(right))
    return common / total if total else 1.0


def containment(part: str, whole: str) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not decode(part).size:
        return 1.0
    return min(1.0, resemblance(part, whole) * count(merge(part, whole)) / count(part))


def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([
        encode(shingles(words.hashes[a:b], WORDS)[:SIZE])
        for words in hashed_words(texts, BLANKS) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)
    ], pa.string())


def _compared(text: pa.Array, *others: pa.Array) -> pa.Array:
    own = _fingerprint(text)
    names, columns = ["fingerprint"], [own]
    for number, other in enumerate(others, 1):
        marks = _fingerprint(other)
        alike = [resemblance(a, b) for a, b in zip(own.to_pylist(), marks.to_pylist(), strict=True)]
        names += [f"other_{number}", f"resemblance_{number}"]
        columns += [marks, pa.array(alike, pa.float64())]
    return pa.StructArray.from_arrays(columns, names=names)


def fingerprint_of(text: Column) -> Column:
    """Fingerprint of a text column; empty for a null text or one without words."""
    return F.arrow_udf(_fingerprint, "string")(F.coalesce(text, F.lit("")))


def compared_texts(text: Column, *others: Column) -> Column:
    """Struct of a text's ``fingerprint`` and, for each other text in turn, its
    fingerprint ``other_1`` and their ``resemblance_1``, and so on."""
    fields = "".join(f", other_{n}: string, resemblance_{n}: double" for n in range(1, len(others) + 1))
    texts = [F.coalesce(column, F.lit("")) for column in (text, *others)]
    return F.arrow_udf(_compared, f"struct<fingerprint: string{fields}>")(*texts)


# Spark has no unsigned numbers; with the first bit flipped, hashes keep their order.
_FIRST_BIT = np.uint64(1 << 63)


def _to_longs(fingerprints: pa.Array) -> pa.Array:
    return pa.array([(decode(f or "") ^ _FIRST_BIT).view(np.int64) for f in fingerprints.to_pylist()], pa.list_(pa.int64()))


def _from_longs(hashes: pa.Array) -> pa.Array:
    return pa.array([encode(np.array(h, dtype=np.int64).view(np.uint64) ^ _FIRST_BIT) for h in hashes.to_pylist()], pa.string())


def merged_fingerprints(parts: DataFrame, keys: Sequence[str], fingerprint: str = "fingerprint") -> DataFrame:
    """The ``keys`` and one ``fingerprint`` per group: that of all shingles of
    the group's texts together.

    Null fingerprints count as empty, repeated ones change nothing, and null
    keys form a group of their own. Equal hashes are removed across tasks and
    each task passes on the smallest ones of a group only, so a group may hold
    any share of the rows.
    """
    keys = list(keys)
    hashes = parts.select(*keys, F.explode_outer(F.arrow_udf(_to_longs, "array<bigint>")(fingerprint)).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_hash")))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= SIZE)
    merged = smallest.groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias("_hashes"))
    return merged.select(*keys, F.arrow_udf(_from_longs, "string")("_hashes").alias("fingerprint"))


def _estimated(estimate: Callable[..., float], *fingerprints: Column) -> Column:
    def rows(*columns: pa.Array) -> pa.Array:
        marks = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([None if None in row else estimate(*row) for row in marks], pa.float64())

    return F.arrow_udf(rows, "double")(*fingerprints)


def shingle_count(fingerprint: Column) -> Column:
    """Estimated number of distinct shingles; null for a null fingerprint."""
    return _estimated(count, fingerprint)


def shared_share(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts; null if either is null."""
    return _estimated(resemblance, left, right)


def contained_share(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; null if either is null."""
    return _estimated(containment, part, whole)
