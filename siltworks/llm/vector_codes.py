"""Short codes for vectors: each is cut into parts, and each part replaced by the nearest entry of a codebook.

The codebooks are trained by Lloyd's rounds with two trees. Blocks of vectors are stored once
as trees over their parts, with the sum of every node; the entries form a tree in each round.
Pairs of nodes are compared from the roots down. The bounds of their distances rule out
entries for whole nodes of parts, and a node that is left with one entry is assigned by its
stored sum, without looking at its parts. Only for the leaves that stay open are distances
computed. Everything is in whole numbers, so the result does not depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.workspace import Workspace

#: Bytes of the vectors in one block, and parts in a leaf of its trees.
BLOCK_BYTES, LEAF = 2 << 20, 32


@dataclass(frozen=True)
class Tree:
    """A tree over the rows of `points`, which lie in its order.

    A level of `sizes[l]` nodes cuts the rows into even runs; its nodes follow those of the levels before in `low`,
    `high` (the corners of each node's box) and `sums`.
    """

    points: np.ndarray
    order: np.ndarray
    sizes: tuple[int, ...]
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    def bounds(self, level: int) -> np.ndarray:
        """Where the rows of each node of a level start, and the last one's end."""
        return np.arange(self.sizes[level] + 1) * len(self.points) // self.sizes[level]

    def nodes(self, level: int) -> slice:
        before = sum(self.sizes[:level])
        return slice(before, before + self.sizes[level])


def level_sizes(count: int, leaf: int) -> tuple[int, ...]:
    """Nodes of each level over `count` points: twice as many each time while they hold `leaf` points or more."""
    sizes = [1]
    while sizes[-1] * 2 * leaf <= count:
        sizes.append(sizes[-1] * 2)
    if leaf == 1 and sizes[-1] < count:
        sizes.append(count)
    return tuple(sizes)


def plant(points: np.ndarray, leaf: int) -> Tree:
    """Build a tree: each node is cut in the middle along the side where its box is longest."""
    sizes, order = level_sizes(len(points), leaf), np.arange(len(points))
    low, high, sums = [], [], []
    for level, size in enumerate(sizes):
        starts = np.arange(size) * len(points) // size
        low.append(np.minimum.reduceat(points[order], starts))
        high.append(np.maximum.reduceat(points[order], starts))
        sums.append(np.add.reduceat(points[order], starts))
        if level + 1 < len(sizes):
            node = np.repeat(np.arange(size), np.diff(np.append(starts, len(points))))
            longest = np.argmax(high[-1] - low[-1], axis=1)
            order = order[np.lexsort((points[order, longest[node]], node))]
    return Tree(points[order], order, sizes, *map(np.concatenate, (low, high, sums)))


def _children(parents: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a lower level below each of `parents`, and the position of its parent in that list."""
    first = np.searchsorted(lower, upper)
    counts = np.diff(first)[parents]
    of = np.repeat(np.arange(len(parents)), counts)
    return first[parents][of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts), of


@dataclass(frozen=True)
class Assignment:
    """The nearest entry of each point, in the tree's order, and the count and sum of each entry's points."""

    codes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def assign(parts: Tree, entries: Tree) -> Assignment:
    """Assign each point to the nearest entry, by squared distance; ties go to the entry that came first."""
    codes = np.zeros(len(parts.points), np.int64)
    counts, sums = np.zeros(len(entries.points), np.int64), np.zeros_like(entries.points)
    part, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    part_level = entry_level = 0
    last_part, last_entry = len(parts.sizes) - 1, len(entries.sizes) - 1
    while True:
        # Bounds of the distance between any point of the one box and any point of the other.
        a, b = parts.nodes(part_level), entries.nodes(entry_level)
        above, below = entries.low[b][entry] - parts.high[a][part], parts.low[a][part] - entries.high[b][entry]
        nearest = (np.maximum(np.maximum(above, below), 0) ** 2).sum(axis=1)
        farthest = (np.minimum(above, below) ** 2).sum(axis=1)
        reach = np.full(parts.sizes[part_level], np.iinfo(np.int64).max)
        np.minimum.at(reach, part, farthest)
        near = nearest <= reach[part]
        part, entry = part[near], entry[near]

        if entry_level == last_entry:
            single = np.bincount(part, minlength=parts.sizes[part_level])[part] == 1
            bounds, chosen = parts.bounds(part_level), entries.order[entry[single]]
            np.add.at(sums, chosen, parts.sums[a][part[single]])
            np.add.at(counts, chosen, np.diff(bounds)[part[single]])
            for node, code in zip(part[single].tolist(), chosen.tolist()):
                codes[bounds[node] : bounds[node + 1]] = code
            part, entry = part[~single], entry[~single]
            if part_level == last_part or not len(part):
                break
        # Entries are told apart first, two levels at a time, so that large nodes can be assigned whole.
        if entry_level < last_entry:
            lower = min(entry_level + 2, last_entry)
            entry, of = _children(entry, entries.bounds(entry_level), entries.bounds(lower))
            part, entry_level = part[of], lower
        if part_level < last_part:
            part, of = _children(part, parts.bounds(part_level), parts.bounds(part_level + 1))
            entry, part_level = entry[of], part_level + 1

    # Products of small whole numbers are as exact in doubles, and faster.
    largest = max(np.abs(parts.points).max(initial=0), np.abs(entries.points).max(initial=0))
    kind = np.float64 if 4 * int(largest) ** 2 * parts.points.shape[1] < 2**53 else np.int64
    order = np.lexsort((entries.order[entry], part))
    part, entry = part[order], entries.order[entry[order]]
    in_order = np.empty_like(entries.points)
    in_order[entries.order] = entries.points
    bounds, runs = parts.bounds(part_level), np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for first, end in zip(runs[:-1], runs[1:]):
        at, open_entries = slice(bounds[part[first]], bounds[part[first] + 1]), entry[first:end]
        points, among = parts.points[at], in_order[open_entries].astype(kind)
        # The points' own lengths are the same for all entries.
        chosen = open_entries[np.argmin((among**2).sum(axis=1) - 2 * (points.astype(kind) @ among.T), axis=1)]
        codes[at] = chosen
        np.add.at(sums, chosen, points)
        np.add.at(counts, chosen, 1)
    return Assignment(codes, counts, sums)


def _whole_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    if np.abs(matrix).max(initial=0) ** 2 * 4 * width >= 2**62 or np.abs(matrix).max(initial=0) >= 2**31:
        raise OverflowError("components too large for exact distances")
    return matrix.astype(np.int64)


def _store_trees(vectors: DataFrame, width: int, parts: int, path: str) -> DataFrame:
    """Write the vectors as blocks of trees, one tree for each part, with their ids and labels."""
    step = max(LEAF, BLOCK_BYTES // (8 * width))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), step):
                block = batch.slice(start, step)
                matrix = _whole_vectors(pa.concat_arrays([block["vector"]]), width)
                trees = [plant(part, LEAF) for part in np.split(matrix, parts, axis=1)]
                small = lambda values: [[value.astype("<i4").tobytes() for value in values]]
                yield pa.RecordBatch.from_pydict({
                    "keys": pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block["keys"]])),
                    "points": small(tree.points for tree in trees),
                    "orders": small(tree.order for tree in trees),
                    "lows": small(tree.low for tree in trees),
                    "highs": small(tree.high for tree in trees),
                    "sums": [[tree.sums.astype("<i8").tobytes() for tree in trees]],
                })

    keys = vectors.schema["keys"].dataType.simpleString()
    binaries = ", ".join(f"{name} array<binary>" for name in ("points", "orders", "lows", "highs", "sums"))
    vectors.mapInArrow(blocks, f"keys array<{keys}>, {binaries}").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _stored_trees(block: dict, width: int) -> Iterator[Tree]:
    """The trees of a stored block, one for each part."""
    read = lambda data, kind="<i4": np.frombuffer(data, kind).astype(np.int64)
    for points, order, low, high, sums in zip(*(block[name] for name in ("points", "orders", "lows", "highs", "sums"))):
        order = read(order)
        shape = (-1, width)
        yield Tree(read(points).reshape(shape), order, level_sizes(len(order), LEAF), read(low).reshape(shape),
                   read(high).reshape(shape), read(sums, "<i8").reshape(shape))


def _sums_of_round(blocks: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of each part, how many parts are nearest to it and the sum of these."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [plant(book, 1) for book in shared.value]
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for total, tree, book in zip(totals, _stored_trees(block, width), books):
                    found = assign(tree, book)
                    total[:, 0] += found.counts
                    total[:, 1:] += found.sums
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": place, "total": totals.ravel()[place]})

    # As many rows as the codebooks have components.
    rows = blocks.drop("keys").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    totals[rows["place"].to_numpy()] = rows["total"].to_numpy()
    totals = totals.reshape(parts, entries, width + 1)
    return totals[:, :, 0], totals[:, :, 1:]


@dataclass(frozen=True)
class Codes:
    """`rows` holds the columns kept, `code` and `error`; `codebooks` all entries as [part, entry, component]."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, workspace: Workspace, keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256,
             rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> Codes:
    """Train a codebook for each of `parts` equal parts of the vectors, and encode every vector.

    Vectors hold whole numbers; NULL vectors and ones with a NULL or non-finite component are
    left out. Shorter vectors end in zeros, up to the longest and a multiple of `parts`. Training
    starts from the vectors with the `entries` (up to 256) smallest ids (equal ids by vector,
    missing ids last) and takes `rounds` rounds. `code` has two hex digits for each part, `error`
    is the squared distance between a vector and its entries. `rows` also has `id_col` and the
    columns `keep`. Components too large for exact distances fail the job.
    """
    spark = vectors.sparkSession
    number = F.col(vector_col).cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = list(dict.fromkeys((id_col, *keep)))
    keyed = vectors.where(usable).select(F.struct(*kept).alias("keys"), number.alias("vector"))
    longest = keyed.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))

    first = keyed.orderBy(F.col(f"keys.`{id_col}`").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = _whole_vectors(pa.concat_arrays(first["vector"].chunks or [pa.array([], pa.list_(pa.float64()))]), width * parts)
    codebooks = start.reshape(-1, parts, width).transpose(1, 0, 2)
    blocks = _store_trees(keyed, width * parts, parts, workspace.path("trees"))
    for _ in range(rounds if len(start) else 0):
        counts, sums = _sums_of_round(blocks, codebooks)
        codebooks = np.where(counts[..., None] > 0, sums // np.maximum(1, counts)[..., None], codebooks)

    shared = spark.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [plant(book, 1) for book in shared.value if len(book)]
        for batch in batches:
            for at, block in enumerate(batch.select(["points", "orders", "lows", "highs", "sums"]).to_pylist()):
                keys = batch["keys"][at].values
                codes, error = np.zeros((len(keys), parts), np.uint8), np.zeros(len(keys), np.int64)
                for part, (tree, book) in enumerate(zip(_stored_trees(block, width), books)):
                    found = assign(tree, book).codes
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - shared.value[part][found]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                yield pa.RecordBatch.from_pydict({
                    "keys": keys,
                    "code": [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)],
                    "error": error,
                })

    encoded = blocks.mapInArrow(encode, f"keys {keyed.schema['keys'].dataType.simpleString()}, code string, error long")
    return Codes(encoded.select("keys.*", "code", "error"), codebooks)


def add_group_error(rows: DataFrame, group_col: str, name: str) -> DataFrame:
    """Add the sum of `error` over all rows with an equal `group_col`, NULLs being equal.

    The sums are joined back, so a group of any size is added up where its rows lie.
    """
    sums = rows.groupBy(F.col(group_col).alias("_group")).agg(F.sum("error").alias(name))
    return rows.join(sums, F.col(group_col).eqNullSafe(F.col("_group"))).drop("_group")
