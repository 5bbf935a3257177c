"""Byte-level byte-pair encoding and decoding of whole texts with numpy.

A text is split into pieces by a pattern. The distinct pieces of many texts are
laid into padded matrices, one per range of lengths, with a row of token ids
per piece. In each round every row merges its leftmost pair of lowest rank and
closes the gap; finished rows leave the matrix. The ranks of pairs come from a
hash table of all pairs that join to a known token.

A vocabulary is a file of ranks: lines of a base64 byte string and its rank,
which is also its token id. Every single byte must have a rank.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that Unicode assigned after version 16, to which public encoders
#: keep: they count as neither letters nor numbers. Hexadecimal ranges.
LATER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_LATER = "".join("-".join(f"\\U{int(end, 16):08X}" for end in part.split("-")) for part in LATER_CHARACTERS.split())

#: English contractions, and runs of letters, numbers, other characters and
#: blanks, the first three with a blank before them.
PIECES = (
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{_LATER}]]+| ?[\p{{N}}--[{_LATER}]]+"
    rf"| ?[[^\s\p{{L}}\p{{N}}]||[{_LATER}]]+|\s+(?!\S)|\s+"
)

#: Characters of text whose pieces are encoded together; a longer text alone.
CHUNK_CHARACTERS = 4 << 20
#: Most cells of a matrix.
CELLS = 1 << 20
#: Pieces of more bytes are encoded one by one.
LONG = 256
NO_PAIR = np.int32(np.iinfo(np.int32).max)


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Vocabulary:
    """Token ids of byte strings, and ranks of pairs of tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)], dtype=np.int32)
        texts = [b""] * self.size
        for text, rank in ranks.items():
            texts[rank] = text
        self.lengths = np.array([len(text) for text in texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(texts), dtype=np.uint8)
        pairs = [
            (left * self.size + right, rank)
            for text, rank in ranks.items() for cut in range(1, len(text))
            if (left := ranks.get(text[:cut])) is not None and (right := ranks.get(text[cut:])) is not None
        ]
        self._fill(np.array(pairs, dtype=np.int64).reshape(-1, 2))

    def _fill(self, pairs: np.ndarray) -> None:
        """Put pairs into a table with open addressing, a quarter full at most."""
        bits = max(4, int(4 * len(pairs) - 1).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._ranks = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, NO_PAIR, dtype=np.int32)
        keys, ranks = pairs[:, 0], pairs[:, 1]
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair joins to, or NO_PAIR."""
        keys = left.astype(np.int64) * self.size + right
        slots = self._slots(keys.ravel()).reshape(keys.shape)
        found = self._keys[slots]
        ranks = np.where(found == keys, self._ranks[slots], NO_PAIR)
        missed = np.nonzero((found != keys) & (found != -1))
        slots, keys = slots[missed], keys[missed]
        while len(keys):
            slots = (slots + 1) & self._mask
            found = self._keys[slots]
            hit, on = found == keys, (found != keys) & (found != -1)
            ranks[tuple(axis[hit] for axis in missed)] = self._ranks[slots[hit]]
            missed, slots, keys = tuple(axis[on] for axis in missed), slots[on], keys[on]
        return ranks


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)})


def _merge_rows(tokens: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of a padded matrix to the end; the matrix and new lengths."""
    result, ends = tokens.copy(), lengths.copy()
    rows = np.arange(len(tokens))
    ranks = vocabulary.pair_ranks(tokens[:, :-1], tokens[:, 1:])
    ranks[np.arange(1, tokens.shape[1]) >= lengths[:, None]] = NO_PAIR
    while len(rows):
        place = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), place]
        done = merged == NO_PAIR
        if done.any():
            result[rows[done], : tokens.shape[1]] = tokens[done]
            ends[rows[done]] = lengths[done]
            on = ~done
            rows, tokens, lengths, ranks, place, merged = (x[on] for x in (rows, tokens, lengths, ranks, place, merged))
            if not len(rows):
                break
        own = np.arange(len(rows))
        width = tokens.shape[1] - 1
        # Close the gap behind each merged pair.
        columns = np.arange(width)
        tokens = np.take_along_axis(tokens, columns + (columns > place[:, None]), axis=1)
        tokens[own, place] = merged
        lengths = lengths - 1
        columns = columns[: width - 1]
        ranks = np.take_along_axis(ranks, columns + (columns > place[:, None]), axis=1)
        if not ranks.shape[1]:
            ranks = np.full((len(rows), 1), NO_PAIR)
            continue
        for at in (place - 1, place):
            inside = np.flatnonzero((at >= 0) & (at + 1 < lengths))
            ranks[inside, at[inside]] = vocabulary.pair_ranks(tokens[inside, at[inside]], tokens[inside, at[inside] + 1])
            outside = np.flatnonzero((at >= 0) & (at + 1 >= lengths) & (at < ranks.shape[1]))
            ranks[outside, at[outside]] = NO_PAIR
    return result, ends


def _merge_long(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge one long row. All pairs of the lowest rank merge in one round,
    unless a new pair would have its turn before the next of them."""
    ranks = vocabulary.pair_ranks(tokens[:-1], tokens[1:])
    while len(ranks) and (lowest := ranks.min()) != NO_PAIR:
        places = np.flatnonzero(ranks == lowest)
        # Of overlapping pairs every other one merges, from the left.
        first = np.concatenate([[True], np.diff(places) != 1])
        behind = np.arange(len(places)) - np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
        places = places[behind % 2 == 0]
        after = places[places + 2 < len(tokens)] + 2
        before = places[places > 0] - 1
        new = [vocabulary.pair_ranks(np.full(len(after), lowest), tokens[after]),
               vocabulary.pair_ranks(tokens[before], np.full(len(before), lowest)),
               vocabulary.pair_ranks(np.array([lowest]), np.array([lowest]))]
        if min(x.min(initial=NO_PAIR) for x in new) < lowest:
            places = places[:1]
        tokens[places] = lowest
        tokens, ranks = np.delete(tokens, places + 1), np.delete(ranks, np.minimum(places + 1, len(ranks) - 1))
        places = places - np.arange(len(places))
        changed = np.concatenate([places - 1, places])
        changed = changed[(changed >= 0) & (changed < len(tokens) - 1)]
        ranks = ranks[: len(tokens) - 1]
        ranks[changed] = vocabulary.pair_ranks(tokens[changed], tokens[changed + 1])
    return tokens


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after the other, and where each begins and ends."""
    whole = np.array([vocabulary.ranks.get(piece, -1) for piece in pieces], dtype=np.int32)
    sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
    counts = np.ones(len(pieces), dtype=np.int64)
    parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
    open_pieces = np.flatnonzero(whole < 0)
    open_pieces = open_pieces[np.argsort(sizes[open_pieces], kind="stable")]
    for piece in open_pieces[sizes[open_pieces] > LONG]:
        ids = _merge_long(vocabulary.bytes[np.frombuffer(pieces[piece], dtype=np.uint8)], vocabulary)
        counts[piece] = len(ids)
        parts.append((np.full(len(ids), piece), ids))
    short = open_pieces[sizes[open_pieces] <= LONG]
    width = 4
    while len(short):
        # Pieces of similar length share a matrix.
        bucket = short[: min(np.searchsorted(sizes[short], width, side="right"), CELLS // width)]
        short = short[len(bucket) :]
        if len(bucket):
            inside = np.arange(width) < sizes[bucket][:, None]
            tokens = np.zeros(inside.shape, dtype=np.int32)
            tokens[inside] = vocabulary.bytes[np.frombuffer(b"".join([pieces[i] for i in bucket]), dtype=np.uint8)]
            tokens, counts[bucket] = _merge_rows(tokens, sizes[bucket], vocabulary)
            parts.append((np.repeat(bucket, counts[bucket]), tokens[np.arange(width) < counts[bucket][:, None]]))
        if not len(short) or sizes[short[0]] > width:
            width *= 2
    ends = np.cumsum(counts)
    ids = np.zeros(ends[-1] if len(ends) else 0, dtype=np.int32)
    for owner, values in parts:
        first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)]
        heads = np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0))
        ids[ends[owner] - counts[owner] + np.arange(len(owner)) - heads] = values
    return ids, np.concatenate([[0], ends])


def _gather(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``content`` at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return content[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARACTERS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encode_texts(texts: pa.Array, path: str, pattern: str = PIECES) -> pa.Array:
    """The token ids of each text as little-endian unsigned 32-bit integers."""
    vocabulary, split = read_vocabulary(path), regex.compile(pattern).findall
    results = []
    for chunk in _chunks(texts):
        numbers = _Numbers()
        pieces = [np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)) for found in map(split, chunk)]
        ids, bounds = encode_pieces([piece.encode() for piece in numbers], vocabulary)
        lengths = np.diff(bounds)
        results.extend(_gather(ids, bounds[own], lengths[own]).astype("<u4").tobytes() for own in pieces)
    return pa.array(results, pa.binary())


def decode_ids(ids: pa.Array, path: str) -> pa.Array:
    """The bytes that packed token ids stand for."""
    vocabulary = read_vocabulary(path)
    results = []
    for packed in ids:
        own = np.frombuffer(packed.as_py() or b"", dtype="<u4").astype(np.int64)
        results.append(_gather(vocabulary.content, vocabulary.starts[own], vocabulary.lengths[own]).tobytes())
    return pa.array(results, pa.binary())


def encode(text: Column, vocabulary: str | None = None) -> Column:
    """A text's token ids, packed as little-endian unsigned 32-bit integers.
    A null text counts as empty and has none."""
    path = vocabulary or default_vocabulary()
    # Marked so that Spark encodes once where the ids are used several times.
    return F.arrow_udf(lambda texts: encode_texts(texts, path), "binary").asNondeterministic()(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """The UTF-8 bytes of packed token ids; empty for null."""
    path = vocabulary or default_vocabulary()
    return F.arrow_udf(lambda packed: decode_ids(packed, path), "binary")(ids)


def encode_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None, output: str = "ids") -> DataFrame:
    """``docs`` with the packed token ids of each whole ``text`` as ``output``,
    which replaces a column of that name. Rows stay as they are, repeated ones
    and those of an empty table included."""
    return docs.withColumn(output, encode(F.col(text), vocabulary))
