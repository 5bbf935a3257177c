"""Near-duplicate documents by MinHash signatures kept in an LSH forest.

Every distinct shingle set gets a signature of minimum hashes. The forest is
several orders of these signatures, each starting with other hashes. Signatures
with a common prefix form a region of an order, where those with the longest
common prefixes are neighbours. A region's signatures are compared with each
other; a crowded region is cut at its shortest common prefixes, so the depth of
the parts follows from how crowded it is.

Signatures that are similar enough to belong to linked documents only decide
who may be linked at all: they gather documents into crowds. The full shingle
sets of a crowd are then compared where they lie together. Nothing but links
that join two components leaves a task, so the rows produced grow with the
number of documents, however large a group of near-copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._components import connected_components
from ledgerwell.llm._shared import saved
from ledgerwell.llm._words import BLANKS, hashed_words, mix, shingles

TREES = 24
#: Signature hashes that neighbours in an order have in common at least. A
#: pair of similarity 0.8 misses every tree with probability 3e-6.
DEPTH = 4
HASHES = TREES * DEPTH
#: Most signatures of a region compared together. Larger regions come in parts.
BLOCK = 1024
#: Regions up to this size are compared many at a time.
SMALL = 4
#: Signatures of a part that are compared with the next part of the region too.
SHARED = 4
#: Shingles of a crowd compared together. Larger crowds come in parts, each
#: with about so many PILOTS that are the same in all parts.
CELL_SHINGLES = 4 << 20
PILOTS = 8

_FACTORS = np.random.default_rng(11).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ORDER_SALTS = np.random.default_rng(12).integers(1, 2**62, TREES, dtype=np.uint64)
_EDGES = "u long, v long"


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """16 bits of the minimum of each hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    values = shingle_set.astype(np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(least, (values[start : start + 512, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _sketches(size: int):
    def sketch(texts: pa.Array) -> pa.Array:
        counts, digests, signatures = [], [], []
        for words in hashed_words(texts, BLANKS):
            for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                own = shingles(words.hashes[a:b], size)
                counts.append(len(own))
                places = np.arange(1, len(own) + 1, dtype=np.uint64)
                digests.append(np.array([own.sum(), (mix(own + places)).sum()], dtype=np.uint64).tobytes())
                signatures.append(signature(own).tobytes() if len(own) else b"")
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            names=["n_shingles", "digest", "signature"])

    return sketch


def _forest(batches):
    """Each signature once per order: its place there, and two bits of every
    hash, by which neighbours are compared."""
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    for batch in batches:
        ids = batch.column(0)
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
        bits = (values & np.uint16(3)).astype(np.uint64).reshape(len(ids), -1, 32) << shifts
        packed = np.bitwise_or.reduce(bits, axis=2).tobytes()
        width = HASHES // 4
        sketches = pa.array([packed[i : i + width] for i in range(0, len(packed), width)], pa.binary())
        for tree in range(TREES):
            order = np.roll(values, -tree * DEPTH, axis=1)[:, : 2 * DEPTH].astype(np.uint64)
            prefix, rest = (
                (part << np.array([48, 32, 16, 0], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                for part in (order[:, :DEPTH], order[:, DEPTH:])
            )
            place = mix(prefix ^ _ORDER_SALTS[tree]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(rest.view(np.int64)), ids, sketches], names=["prefix", "rest", "id", "sketch"])


def _different(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many hashes differ, seen through two bits each."""
    odd = left ^ right
    return np.bitwise_count((odd | (odd >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=-1, dtype=np.int64)


def _most_differences(similarity: float) -> int:
    """The most differing hashes that practically ever occur in a pair of this similarity."""
    rate = 0.75 * (1 - similarity)
    return int(HASHES * rate + 4.5 * np.sqrt(HASHES * rate * (1 - rate)))


def _sketch_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), -1)


def _joining(components: np.ndarray, links: Callable[[int], np.ndarray], guests: np.ndarray | None = None,
             order: np.ndarray | None = None) -> pa.RecordBatch:
    """Edges that join the ``components`` of linked rows, one less than the
    components they join.

    ``links(row)`` marks the rows linked to a row. With ``guests``, only their
    links count. Without, all pairs do, but two rows that have both joined the
    component of the first row in ``order`` need no look.
    """
    names, own = np.unique(components, return_inverse=True)
    group = np.arange(len(names))
    rows = (np.arange(len(own)) if order is None else order) if guests is None else np.flatnonzero(guests)
    for place, row in enumerate(rows.tolist()):
        if guests is None and place and group[own[row]] == group[own[rows[0]]]:
            continue
        joined = np.unique(group[own[links(row)]])
        joined = np.union1d(joined, group[own[row]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    moved = np.flatnonzero(group != np.arange(len(group)))
    return pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[group[moved]])], names=["u", "v"])


def _part_end(rests: np.ndarray, start: int, end: int) -> int:
    """Where the part of a region from ``start`` on ends: at the neighbours with
    the shortest common prefix, once it is half full."""
    if end - start <= BLOCK:
        return end
    window = rests[start + BLOCK // 2 - 1 : start + BLOCK + 1].view(np.uint64)
    return start + BLOCK // 2 + int(np.argmax(window[1:] ^ window[:-1]))


def _neighbours(limit: int):
    """Edges that join similar signatures of the regions of a sorted partition."""
    def compare(batches):
        carried = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)] + [_sketch_array(batch.column(3))]
            if carried is not None:
                rows = [np.concatenate(x) for x in zip(carried, rows, strict=True)]
            prefixes, rests, ids, sketches = rows
            heads = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
            sizes = np.diff(np.append(heads, len(ids)))
            member = np.repeat(sizes, sizes) <= SMALL
            for step in range(1, SMALL):
                left = np.flatnonzero((prefixes[step:] == prefixes[:-step]) & member[:-step])
                left = left[_different(sketches[left], sketches[left + step]) <= limit]
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[left + step])], names=["u", "v"])
            for head, size in zip(heads[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True):
                start, shared = head, np.zeros(0, dtype=np.int64)
                while start < head + size:
                    end = _part_end(rests, start, head + size)
                    part = np.concatenate([shared, np.arange(start, end)])
                    own = sketches[part]
                    yield _joining(ids[part], lambda row, own=own: _different(own, own[row]) <= limit)
                    start, shared = end, part[:: max(1, len(part) // SHARED)][:SHARED]
            # The last region may go on in the next batch; its last signatures do.
            tail = slice(max(heads[-1], len(ids) - BLOCK), None)
            carried = [x[tail] for x in rows]

    return compare


def _cells(batches) -> Iterator[pa.Table]:
    """The rows of each cell of a partition sorted by its first column."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if carried is not None:
            table = pa.concat_tables([carried, table])
        cells = table.column(0).to_numpy()
        heads = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])).tolist()
        for a, b in zip(heads[:-1], heads[1:], strict=True):
            yield table.slice(a, b - a)
        carried = table.slice(heads[-1])
    if carried is not None:
        yield carried


def _columns(cell: pa.Table) -> tuple[np.ndarray, np.ndarray | None, pa.Array]:
    """Components, guest marks (None if all pairs count) and contents of a cell."""
    guests = cell.column("guest").to_numpy()
    return cell.column("component").to_numpy(), None if guests[0] is None else guests, cell.column("content").combine_chunks()


def _similar_sketches(limit: int):
    def compare(batches):
        for cell in _cells(batches):
            components, guests, content = _columns(cell)
            sketches = _sketch_array(content)
            yield _joining(components, lambda row, own=sketches: _different(own, own[row]) <= limit, guests)

    return compare


def _linked_sets(percent: int):
    """Edges between components with shingle sets of at least this similarity."""
    def compare(batches):
        for cell in _cells(batches):
            if len(cell) > 1:
                components, guests, content = _columns(cell)
                sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in content]
                yield _joining(components, *_set_links(sets, percent, guests))

    return compare


def _set_links(sets: list[np.ndarray], percent: int, guests: np.ndarray | None):
    """What ``_joining`` needs to link sets: the sets that hold each shingle
    are listed once, and a row's lists are counted together."""
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders, held = owner[np.argsort(shingle, kind="stable")], np.bincount(shingle)
    starts = np.cumsum(held) - held

    def links(row: int) -> np.ndarray:
        own = shingle[ends[row] - sizes[row] : ends[row]]
        counts = held[own]
        places = np.arange(counts.sum()) + np.repeat(starts[own] - np.cumsum(counts) + counts, counts)
        common = np.bincount(holders[places], minlength=len(sets))
        return (common > 0) & (100 * common >= percent * (sizes + sizes[row] - common))

    # The set whose shingles are most widespread is probably linked to most others.
    spread = np.bincount(owner, weights=held[shingle], minlength=len(sets)) / np.maximum(sizes, 1)
    return links, guests, np.argsort(-spread, kind="stable")


def _still_apart(members: DataFrame, capacity: int) -> DataFrame:
    """Cells to compare the components that groups still have.

    ``members`` has the columns group, id, component, weight and content. A
    group's guests are its members outside its largest component. Each pair
    that matters has a guest, so guests are compared with all members, and a
    group of one component costs nothing. Guests and members are both dealt
    into blocks of about ``capacity``, and each pair of blocks is a cell.
    """
    parts = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    mixed = (parts.groupBy("group").agg(F.count("*").alias("components"), F.sum("weight").alias("total"),
                                        F.max(F.struct("weight", "component")).alias("largest"))
             .filter("components > 1")
             .select("group", F.col("largest.component").alias("host"), F.ceil(F.col("total") / capacity).alias("blocks"),
                     F.ceil((F.col("total") - F.col("largest.weight")) / capacity).alias("guest_blocks")))
    placed = saved(members.join(mixed, "group"), "apart")
    block = lambda count: F.pmod(F.xxhash64("id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    row = [F.xxhash64("group", "guest_block", "block").alias("cell"), "component", "guest", "content"]
    hosts = placed.withColumn("guest", F.lit(False)).withColumn("block", block("blocks")).withColumn("guest_block", every("guest_blocks"))
    guests = (placed.filter("component != host").withColumn("guest", F.lit(True))
              .withColumn("guest_block", block("guest_blocks")).withColumn("block", every("blocks")))
    return _sorted_cells(hosts.select(*row).unionByName(guests.select(*row)))


def _sorted_cells(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def _tree(components: DataFrame) -> DataFrame:
    return components.filter("node != component").select(F.col("node").alias("u"), F.col("component").alias("v"))


def _joined(components: DataFrame, edges: DataFrame) -> DataFrame:
    """``components`` (node, component) after adding ``edges``."""
    edges = saved(edges, "edges")
    return components if edges.isEmpty() else saved(connected_components(edges.unionByName(_tree(components))), "components")


def _crowds(classes: DataFrame, limit: int) -> DataFrame:
    """(node, component): documents that similar signatures connect. Others
    have no link."""
    forest = saved(classes.select("id", "signature").mapInArrow(_forest, "prefix long, rest long, id long, sketch binary"), "forest")
    ordered = forest.repartitionByRange("prefix", "rest").sortWithinPartitions("prefix", "rest")
    crowds = saved(connected_components(ordered.mapInArrow(_neighbours(limit), _EDGES)), "crowds")
    # Regions of several parts may have similar signatures in different ones.
    large = forest.groupBy("prefix").count().filter(F.col("count") > BLOCK // 2).select("prefix")
    members = forest.join(large, "prefix").join(crowds.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("prefix").alias("group"), "id", F.coalesce("component", "id").alias("component"), F.lit(1).alias("weight"),
        F.col("sketch").alias("content"))
    return _joined(crowds, _still_apart(members, BLOCK).mapInArrow(_similar_sketches(limit), _EDGES))


def _shingle_sets(size: int):
    def collect(texts: pa.Array) -> pa.Array:
        return pa.array([
            shingles(words.hashes[a:b], size).tobytes()
            for words in hashed_words(texts, BLANKS) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)
        ], pa.binary())

    return collect


def _linked_components(crowds: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the documents that links of full shingle sets
    connect within each crowd."""
    sized = crowds.select(F.col("node").alias("id"), F.col("component").alias("group")).join(classes.select("id", "n_shingles"), "id")
    totals = sized.groupBy("group").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("blocks"), F.count("*").alias("size"))
    sets = F.arrow_udf(_shingle_sets(words), "binary")("text")
    members = saved(texts.join(sized.join(totals, "group"), "id").withColumn("content", sets).drop("text"), "shingles")
    own_block = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    pilot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("size") / PILOTS)) == 0)
    blocks = F.when(pilot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own_block)
    cells = members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("group", "block").alias("cell"), F.col("id").alias("component"), F.lit(None).cast("boolean").alias("guest"), "content")
    linked = saved(connected_components(_sorted_cells(cells).mapInArrow(_linked_sets(percent), _EDGES)), "components")
    parted = members.filter("blocks > 1").join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "group", "id", F.coalesce("component", "id").alias("component"), F.col("n_shingles").alias("weight"), "content")
    return _joined(linked, _still_apart(parted, CELL_SHINGLES).mapInArrow(_linked_sets(percent), _EDGES))


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that smallest).

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. Words are runs of
    non-blanks with A-Z lower-cased; a shorter text is one shingle. A null text
    or one without words has no shingles and no links. Rows that repeat an id
    count as one document; a null id is its own component, unlinked. Texts are
    compared whole, however long. An empty table gives no rows, and other
    columns of ``docs`` play no part, whatever their names.
    """
    sketch = F.arrow_udf(_sketches(words), "struct<n_shingles: long, digest: binary, signature: binary>")
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketched = saved(source.select("id", sketch("text").alias("s")).select("id", "s.*"), "signatures")
    full = sketched.filter("n_shingles > 0 and id is not null")
    first = full.groupBy("digest").agg(F.min(F.struct("id", "signature", "n_shingles")).alias("first"))
    classes = saved(first.select("digest", "first.*"), "classes")
    crowds = _crowds(classes, _most_differences(percent / 100))
    components = _linked_components(crowds, classes, source, words, percent)

    named = classes.select("digest", F.col("id").alias("node")).join(components, "node", "left")
    smallest = named.select("digest", F.coalesce("component", "node").alias("component"))
    result = sketched.drop("signature").join(smallest, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one
    with the smallest id. Rows with a null id all stay; rows that repeat a kept
    id stay too."""
    dropped = find_near_duplicates(docs, doc_id, text, **options).filter("not kept").select(doc_id).distinct()
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
