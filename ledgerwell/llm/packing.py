"""Packs tokenised documents into sequences of one length.

All documents are concatenated in stored order and cut every ``length``
tokens, so only the last sequence can be short. A first pass tokenises and
counts; prefix sums over the partitions' totals then give every document its
place in the whole, and a second pass cuts without moving any tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._shared import saved

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TOKENS = "doc_id long, partition int, before long, tokens long, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a ``tokenizers`` JSON file. It gives the
    ids that library gives, several times faster."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # In such files a byte that does not print stands as the next free character from 256 on.
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printing)]
    to_byte = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _tokenise(tokenizer: str):
    def tokenise(batches):
        encoding, before, partition = load_tokenizer(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                ids = [encoding.encode(text.as_py(), allowed_special="all") for text in part.column(1)]
                tokens = np.array([len(x) + 1 for x in ids])
                stored = [np.array([*x, END_OF_DOCUMENT], dtype=np.uint32).tobytes() for x in ids]
                ends = before + np.cumsum(tokens)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([partition] * len(part), pa.int32()), pa.array(ends - tokens), pa.array(tokens), pa.array(stored, pa.binary())],
                    names=["doc_id", "partition", "before", "tokens", "ids"])
                before = int(ends[-1])

    return tokenise


def tokenised(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """(doc_id, place, tokens, ids): every document's token ids as unsigned
    32-bit little-endian bytes, ending in END_OF_DOCUMENT, and their place in
    the concatenation of all documents. A null text has the end only."""
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tokens = saved(source.mapInArrow(_tokenise(tokenizer or default_tokenizer()), _TOKENS), "tokens")
    totals = sorted(tokens.groupBy("partition").agg(F.sum("tokens")).collect())
    starts = [0, *accumulate(total for _, total in totals)]
    bases = docs.sparkSession.createDataFrame(
        [(partition, base) for (partition, _), base in zip(totals, starts, strict=False)], "partition int, base long")
    # One row per partition of the first pass, so the broadcast stays small.
    placed = tokens.join(F.broadcast(bases), "partition")
    return placed.select("doc_id", (F.col("base") + F.col("before")).alias("place"), "tokens", "ids")


def _cuts(place: int, tokens: int, length: int) -> list[tuple[int, int, int]]:
    """(sequence, start, end) of the pieces of a document at ``place``."""
    edges = [place, *range(place - place % length + length, place + tokens, length), place + tokens]
    return [(a // length, a - place, b - place) for a, b in zip(edges, edges[1:], strict=False)]


def document_pieces(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies: its ``start`` in the document,
    ``length``, the checksum ``ids_crc32``, ``sequence_id`` and ``offset``."""
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "ids_crc32", "sequence_id", "offset")])

    def cut(place: pa.Array, ids: pa.Array) -> pa.Array:
        rows = []
        for at, data in zip(place.to_pylist(), ids, strict=True):
            own = memoryview(data.as_buffer())
            rows.append([
                {"start": a, "length": b - a, "ids_crc32": crc32(own[4 * a : 4 * b]), "sequence_id": sequence, "offset": (at + a) % length}
                for sequence, a, b in _cuts(at, len(own) // 4, length)
            ])
        return pa.array(rows, pa.list_(kind))

    pieces = F.arrow_udf(cut, "array<struct<start: long, length: long, ids_crc32: long, sequence_id: long, offset: long>>")
    return tokens.select("doc_id", F.col("tokens").alias("doc_tokens"), F.explode(pieces("place", "ids")).alias("piece")).select(
        "doc_id", "piece.*", "doc_tokens")


_PIECES = "array<struct<offset: long, doc_id: long, start: long, length: long>>"


def _windows(length: int):
    """Joins neighbouring pieces to sequences. What the rows of this task only
    hold a part of comes as a boundary record."""
    piece = pa.struct([("offset", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])

    def join(batches):
        current, filled, ids, pieces = None, 0, [], []
        rows: list[tuple] = []

        def close() -> None:
            if pieces:
                rows.append((current, pieces[0]["offset"], np.concatenate(ids), list(pieces)))
            ids.clear()
            pieces.clear()

        def batch_of(rows):
            values = pa.array(np.concatenate([r[2] for r in rows]).astype(np.int32))
            ends = np.concatenate([[0], np.cumsum([len(r[2]) for r in rows])]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), values), pa.array([r[3] for r in rows], pa.list_(piece))],
                names=["sequence_id", "offset", "ids", "pieces"])

        for batch in batches:
            for doc_id, place, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                own = np.frombuffer(data.as_buffer(), dtype=np.uint32)
                for sequence, a, b in _cuts(place, len(own), length):
                    offset = (place + a) % length
                    if (sequence, offset) != (current, filled):
                        close()
                    ids.append(own[a:b])
                    pieces.append({"offset": offset, "doc_id": doc_id, "start": a, "length": b - a})
                    current, filled = sequence, offset + b - a
                    if len(rows) >= 500:
                        yield batch_of(rows)
                        rows.clear()
        close()
        if rows:
            yield batch_of(rows)

    return join


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS,
                   tokenizer: str | None = None) -> DataFrame:
    """Sequences of ``length`` token ids: ``sequence_id``, ``ids``, ``doc_ids``
    and ``pieces`` (which part of which document lies at which offset).

    Each id of each document lies in exactly one sequence. Null and empty texts
    take one id, their end. Repeated rows are packed as often as they occur; an
    empty table gives no sequences; other columns play no part.
    """
    tokens = tokenised(docs, doc_id, text, tokenizer).select("doc_id", "place", "ids")
    parts = tokens.mapInArrow(_windows(length), f"sequence_id long, offset long, ids array<int>, pieces {_PIECES}")
    whole = parts.filter(F.size("ids") == length).drop("offset")
    boundary = parts.filter(F.size("ids") < length).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts"))
    joined = boundary.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.flatten("parts.pieces").alias("pieces"))
    return whole.unionByName(joined).withColumn("doc_ids", F.array_distinct("pieces.doc_id"))
