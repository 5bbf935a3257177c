"""Finds benchmark text inside a training corpus, word for word.

Each task builds suffix arrays over shards of its training texts and
binary-searches every suffix of every benchmark item in them. All places
where a window of consecutive item words occurs are found, so matches come
with their locations and full lengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._shared import new_folder
from ledgerwell.llm._words import PUNCTUATION, distinct, hashed_words

WINDOW = 10
#: Benchmark items a task holds in memory at once.
ITEMS_PER_BLOCK = 20_000
SHARD_BYTES = 4 << 20
_RESULT = "struct<n_words: long, n_hit: long, matches: array<struct<item_id: string, start: long, item_start: long, length: long>>>"


class SuffixArray:
    """Word-level suffixes of a shard of texts, in order of their words."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, depth: int) -> None:
        """``depth``: how many words the order must hold for."""
        self.known = distinct(hashes)
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        #: Dense word numbers; every text is followed by a 0.
        self.words = np.zeros(len(hashes) + len(offsets) + 64, dtype=np.int64)
        self.places = np.arange(len(hashes)) + texts
        self.words[self.places] = np.searchsorted(self.known, hashes) + 1
        self.bits = max(int(len(self.known) + 1).bit_length(), 1)
        self.packed = min(62 // self.bits, 32)
        key = np.zeros(len(hashes), dtype=np.int64)
        for step in range(self.packed):
            key = (key << self.bits) | self.words[self.places + step]
        first = np.argsort(key)
        self.order, self.keys = self.places[first], key[first]
        self._refine(depth)

    def _refine(self, depth: int) -> None:
        """Order suffixes that agree so far by what follows, doubling the
        compared length each time."""
        ranks = np.zeros(len(self.words), dtype=np.int64)
        new = np.concatenate([[True], self.keys[1:] != self.keys[:-1]]) if len(self.keys) else np.zeros(0, bool)
        group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) + 1
        ranks[self.order] = group
        known = self.packed
        while known < depth:
            tied = np.flatnonzero(~new | ~np.append(new[1:], True)) if len(new) else new
            if not len(tied):
                break
            follow = ranks[np.minimum(self.order[tied] + known, len(ranks) - 1)]
            sort = np.lexsort((follow, group[tied]))
            self.order[tied], follow = self.order[tied][sort], follow[sort]
            new[tied[1:]] |= follow[1:] != follow[:-1]
            group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) + 1
            ranks[self.order] = group
            known *= 2

    def _bisect(self, low, high, depth, word, right: bool):
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            found = self.words[self.order[middle] + depth]
            below = found <= word[active] if right else found < word[active]
            low[active] = np.where(below, middle + 1, low[active])
            high[active] = np.where(below, high[active], middle)
        return low

    def find(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window numbers, first, end) of the ranges of suffixes that start
        with the given hashed windows, for windows that occur at all."""
        slots = np.searchsorted(self.known, windows)
        numbers = np.where(self.known[np.minimum(slots, len(self.known) - 1)] == windows, slots + 1, -1)
        inside = np.arange(windows.shape[1])[None, :] < lengths[:, None]
        alive = np.flatnonzero(((numbers > 0) | ~inside).all(axis=1))
        numbers, inside = numbers[alive], inside[alive]
        least = np.zeros(len(alive), dtype=np.int64)
        most = least.copy()
        top = (1 << self.bits) - 1
        for step in range(self.packed):
            within = inside[:, step] if step < windows.shape[1] else np.zeros(len(alive), bool)
            word = numbers[:, step] if step < windows.shape[1] else 0
            least = (least << self.bits) | np.where(within, word, 0)
            most = (most << self.bits) | np.where(within, word, top)
        first, end = np.searchsorted(self.keys, least), np.searchsorted(self.keys, most, side="right")
        for depth in range(self.packed, windows.shape[1]):
            rows = np.flatnonzero(inside[:, depth] & (first < end))
            low, high, word = first[rows], end[rows], numbers[rows, depth]
            first[rows] = self._bisect(low, high, depth, word, right=False)
            end[rows] = self._bisect(low, high, depth, word, right=True)
        found = first < end
        return alive[found], first[found], end[found]


@dataclass(frozen=True)
class Windows:
    """Every window of consecutive words of a block of items."""

    ids: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hashes: np.ndarray


@lru_cache(maxsize=1)
def _windows(uri: str, size: int) -> Windows:
    """The windows of one file of benchmark items; a shorter item is one."""
    files, path = FileSystem.from_uri(uri)
    items = pq.read_table(path, filesystem=files)
    parts = []
    for chunk in items["text"].chunks and [items["text"].combine_chunks()]:
        for words in hashed_words(chunk, PUNCTUATION):
            for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
                count = max(b - a - size + 1, 1) if b > a else 0
                for start in range(count):
                    own = words.hashes[a + start : min(a + start + size, b)]
                    parts.append((words.first_row + i, start, len(own), np.pad(own, (0, size - len(own)))))
    return Windows(
        np.array(items["item_id"].to_pylist(), dtype=object),
        np.array([p[0] for p in parts], dtype=np.int64), np.array([p[1] for p in parts], dtype=np.int64),
        np.array([p[2] for p in parts], dtype=np.int64),
        np.array([p[3] for p in parts], dtype=np.uint64).reshape(-1, size),
    )


def _longest(text, item, start, item_start, length) -> np.ndarray:
    """Row numbers and lengths of each text and item's longest match. Windows
    that follow each other in both the text and the item form one match."""
    order = np.lexsort((start, start - item_start, item, text))
    text, item, start, item_start, length = (x[order] for x in (text, item, start, item_start, length))
    same = (text[1:] == text[:-1]) & (item[1:] == item[:-1])
    joined = same & (start[1:] == start[:-1] + 1) & (item_start[1:] == item_start[:-1] + 1)
    heads = np.flatnonzero(np.concatenate([[True], ~joined]))
    tails = np.append(heads[1:], len(text)) - 1
    total = start[tails] + length[tails] - start[heads]
    best = np.lexsort((start[heads], -total, item[heads], text[heads]))
    heads, total = heads[best], total[best]
    keep = np.concatenate([[True], (text[heads][1:] != text[heads][:-1]) | (item[heads][1:] != item[heads][:-1])])
    heads, total = heads[keep], total[keep]
    return np.stack([text[heads], item[heads], start[heads], item_start[heads], total], axis=1)


def _searcher(blocks: list[str], size: int):
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for shard in hashed_words(texts, PUNCTUATION, SHARD_BYTES):
            count = len(shard.offsets) - 1
            suffixes = SuffixArray(shard.hashes, shard.offsets, size)
            starts = shard.offsets[:-1] + np.arange(count)
            edges = np.zeros(len(suffixes.words) + 1, dtype=np.int64)
            matches: list[list[dict]] = [[] for _ in range(count)]
            for block in blocks:
                windows = _windows(block, size)
                if not len(windows.item) or not len(shard.hashes):
                    continue
                found, first, end = suffixes.find(windows.hashes, windows.length)
                if not len(found):
                    continue
                times = end - first
                ranks = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                place, window = suffixes.order[ranks], np.repeat(found, times)
                np.add.at(edges, place, 1)
                np.add.at(edges, place + windows.length[window], -1)
                text = np.searchsorted(starts, place, side="right") - 1
                for t, item, start, item_start, length in _longest(
                    text, windows.item[window], place - starts[text], windows.start[window], windows.length[window]
                ).tolist():
                    matches[t].append({"item_id": windows.ids[item], "start": start, "item_start": item_start, "length": length})
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edges)[suffixes.places] > 0)])
            for i, (a, b) in enumerate(zip(shard.offsets[:-1], shard.offsets[1:], strict=True)):
                rows.append({"n_words": int(b - a), "n_hit": int(hit[b] - hit[a]), "matches": matches[i]})
        match = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(match))]))

    return search


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, output: str = "contamination") -> DataFrame:
    """``docs`` with the struct ``output``: ``n_words``, ``n_hit`` (words inside an
    occurrence of ``window`` consecutive item words, or of a whole shorter
    item) and ``matches``, the longest verbatim match with each item found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A null text, or one without words, has no words and matches
    nothing, in documents and items alike. Repeated documents get equal
    results; items that share a text are all reported. A column already named
    like ``output`` is replaced.
    """
    folder = new_folder(docs.sparkSession, "benchmark")
    (items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), F.coalesce(item_text, F.lit("")).alias("text"))
        .write.option("maxRecordsPerFile", ITEMS_PER_BLOCK).parquet(folder))
    blocks = sorted(docs.sparkSession.read.schema("item_id string, text string").parquet(folder).inputFiles())
    search = F.arrow_udf(_searcher(blocks, window), _RESULT)
    return docs.withColumn(output, search(F.coalesce(F.col(text), F.lit(""))))


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that share no window of words with any item, with all
    their columns as they were."""
    output = "_".join(["found", *docs.columns])  # no column has this name
    found = find_contamination(docs, items, text, output=output, **options)
    return found.filter(F.col(f"`{output}`.n_hit") == 0).drop(output)
