"""Finds passages that repeat themselves three times or more, and collapses them.

A run is a stretch of consecutive words with smallest period q, at least three
periods long, that can't be extended by a word on either side. Runs are found
with string synchronising sets. At scales that double, hashes of word windows
select positions that depend on the nearby words alone, so every period of a
run selects the same places. Two selected positions with equal words behind
them propose their distance as a period. Windows with a much smaller period
select nothing: the runs of smaller scales tell where they are, and the
smallest periods come from comparing the text with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._words import mix

#: The first scale finds periods from one and a half times its size on.
FIRST_SCALE = 8
SMALL_PERIODS = range(1, 3 * FIRST_SCALE // 2)
#: Shorter runs, in words, are not reported.
SHORTEST = 24
#: Words of texts searched together; a longer text alone.
CHUNK_WORDS = 1 << 18

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NEVER = np.uint64(2**64 - 1)
RUNS = "array<struct<start: long, length: long, period: long>>"


def _small_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """(start, end, period) of the runs with periods below the first scale."""
    for period in SMALL_PERIODS:
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        found = edges[edges[:, 1] - edges[:, 0] >= 2 * period]
        yield np.column_stack([found[:, 0], found[:, 1] + period, np.full(len(found), period)])


def _synchronising(windows: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own or opposite window is the least of the ``scale + 1``
    windows from there on."""
    least, span = windows, 1
    while span < scale:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(windows) - scale], windows[scale:])
    ends = (least == windows[: len(least)]) | (least == windows[scale:])
    return np.flatnonzero(ends & (least != _NEVER))


def _proposals(positions: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """(period, position) for positions with equal contexts at a distance of
    one and a half to three times the scale."""
    order = np.lexsort((positions, contexts))
    positions, contexts = positions[order], contexts[order]
    found = [np.zeros((0, 2), dtype=np.int64)]
    for step in range(1, len(order)):
        apart = positions[step:] - positions[:-step]
        near = (contexts[step:] == contexts[:-step]) & (apart < 3 * scale)
        if not near.any():
            break
        wanted = near & (2 * apart >= 3 * scale)
        found.append(np.column_stack([apart[wanted], positions[:-step][wanted]]))
    pairs = np.concatenate(found)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def _same_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two equally long stretches have in common from their start."""
    place, step = 0, 64
    while place < len(left):
        same = left[place : place + step] == right[place : place + step]
        if not same.all():
            return place + int(same.argmin())
        place += len(same)
        step *= 2
    return place


def _confirmed(words: np.ndarray, proposals: np.ndarray) -> np.ndarray:
    """The runs at the proposed places, each extended as far as it goes."""
    runs, last, covered = [], 0, 0
    for period, position in proposals.tolist():
        if period == last and position < covered:
            continue
        count = len(words) - period
        end = position + _same_words(words[position:count], words[position + period :])
        start = position - _same_words(words[:position][::-1], words[period : position + period][::-1])
        last, covered = period, end
        if end - start >= 2 * period:
            runs.append((start, end + period, period))
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, end, period) of all runs of a sequence of word numbers, sorted.
    ``longest`` bounds the length of a run."""
    longest = min(longest or len(words), len(words))
    runs = np.concatenate(list(_small_runs(words)))
    scale, windows = 1, mix(words.astype(np.uint64) * _LEFT)
    while 9 * scale <= 2 * longest:
        double = mix(windows[: len(windows) - scale] * _LEFT + mix(windows[scale:] * _RIGHT))
        if scale >= FIRST_SCALE:
            # Windows with a period of up to a third of their length select nothing.
            periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
            change = np.zeros(len(windows) + 1, dtype=np.int64)
            np.add.at(change, periodic[:, 0], 1)
            np.add.at(change, periodic[:, 1] - scale + 1, -1)
            choice = np.where(np.cumsum(change[:-1]) > 0, _NEVER, windows)
            positions = _synchronising(choice, scale)
            runs = np.concatenate([runs, _confirmed(words, _proposals(positions, double[positions], scale))])
        scale, windows = 2 * scale, double
    # A stretch also has the multiples of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts. Bytes split at blanks of ASCII alone."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text.as_py() or "").encode().split())
        size += len(chunk[-1])
        if size >= CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _described(texts: pa.Array) -> pa.Array:
    counts, collapsed, found, bounds = [], [], [], [0]
    for chunk in _chunks(texts):
        numbers: dict[bytes, int] = {}
        lengths = np.array([len(words) for words in chunk])
        ends = np.cumsum(lengths + 1)
        every = np.empty(ends[-1], dtype=np.int64)
        for words, end in zip(chunk, ends, strict=True):
            every[end - 1 - len(words) : end - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
            every[end - 1] = -end  # between texts stand numbers that never come again
        runs = find_runs(every, int(lengths.max()))
        runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
        edges = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
        for words, begin, a, b in zip(chunk, ends - lengths - 1, edges[:-1], edges[1:], strict=True):
            own = runs[a:b] - [begin, begin, 0]
            if len(own):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, own[:, 0] + own[:, 2], 1)
                np.add.at(change, own[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            collapsed.append(b" ".join(words).decode())
            found.append(np.column_stack([own[:, 0], own[:, 1] - own[:, 0], own[:, 2]]))
            bounds.append(bounds[-1] + len(own))
        counts.extend(lengths.tolist())
    rows = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
    structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), pa.array(collapsed, pa.string())],
        names=["n_words", "runs", "collapsed"])


def repeated_passages(text: Column) -> Column:
    """A struct of a text's ``n_words``, its ``runs`` of at least SHORTEST words
    (start, length and period in words, ordered by start, then period), and the
    ``collapsed`` text: words that lie in a run behind its first period are
    gone, the others are joined by single blanks.

    Words are runs of anything but ASCII blanks and compare exactly. A null
    text counts as empty. A very long text is searched whole.
    """
    return F.arrow_udf(_described, f"struct<n_words: long, runs: {RUNS}, collapsed: string>")(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, the first one and then the one with the
    smaller period of equals; null without runs."""
    def compare(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.array(more, a["start"] - b["start"], a["period"] - b["period"])
        return F.signum(F.coalesce(F.get(F.filter(order, lambda x: x != 0), F.lit(0)), F.lit(0))).cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))


def collapse_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every run in ``text`` cut to its first period. Texts
    without runs, null ones and all other columns stay as they are."""
    found = repeated_passages(F.col(text))
    marked = docs.select(*[F.col(f"`{c}`") for c in docs.columns], found.alias("__repeats"))
    kept = F.when(F.size("__repeats.runs") > 0, F.col("__repeats.collapsed")).otherwise(F.col(f"`{text}`"))
    return marked.select(*[kept.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
