"""Compression of vectors into short codes by k-means over metric trees.

Every vector is cut into parts, and each part is coded by the nearest entry of a
codebook for its position. The codebooks are refined by k-means rounds over trees
of nested balls that are built once. A tree is built from the middle out: about
the square root of its points become anchors that take the points nearest to them,
an anchor's points are divided again in the same way, and anchors are merged
pairwise into larger balls up to the root. Each ball keeps the count and the sums
of its points. Going down a tree, a ball inherits the entries that may be nearest
to some of its points and drops those that are too far from all of them; once a
single entry is left, the ball belongs to it as a whole and its points need no
distances of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.llm.texts import map_batches
from cardlake.session import join_path, run_dir

SCALE = 1024
# Larger components count as this, which keeps squared distances whole numbers below 2**53.
LARGEST = 2**22
# Points per tree, and points that a ball may hold without being divided.
BLOCK, LEAF = 4096, 100

_TREE = "struct<rows array<int>, points array<int>, child array<int>, start array<int>, size array<int>, radius array<double>, sums array<bigint>>"
_BLOCK = f"vec_id array<bigint>, label array<int>, trees array<{_TREE}>"


@dataclass
class Tree:
    """Nested balls over points; a ball holds the points from ``start`` on, ``size`` of them.

    ``child`` is the first of a ball's two children, which follow one another, or 0."""

    rows: np.ndarray
    points: np.ndarray
    child: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def _squares(rows: np.ndarray) -> np.ndarray:
    """The squared length of every row."""
    return np.einsum("ij,ij->i", rows, rows)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all others; exact for whole numbers."""
    return _squares(points)[:, None] - 2 * (points @ others.T) + _squares(others)


def _anchors(points: np.ndarray) -> np.ndarray:
    """The number of the anchor that owns each point, for about as many anchors as the root of their count."""
    owner = np.zeros(len(points), int)
    squares = _squares(points)
    distance = squares - 2 * (points @ points[0]) + squares[0]
    for number in range(1, math.isqrt(len(points) - 1) + 1):
        new = int(distance.argmax())  # the point farthest from its anchor becomes the next one
        if distance[new] == 0:
            break
        found = squares - 2 * (points @ points[new]) + squares[new]
        closer = found < distance
        owner[closer], distance[closer] = number, found[closer]
    return owner


def build_tree(points: np.ndarray) -> Tree:
    """The tree of at least one point, given as whole numbers."""
    points = points.astype(float)
    balls: list[tuple] = []  # rows, centre, radius, children

    def ball(rows: np.ndarray, children: tuple[int, ...] = ()) -> int:
        inside = points[rows]
        centre = inside.sum(axis=0) / len(rows)
        radius = math.sqrt(_squares(inside - centre).max())
        balls.append((rows, centre, radius, children))
        return len(balls) - 1

    def grow(rows: np.ndarray) -> int:
        owner = _anchors(points[rows]) if len(rows) > LEAF else np.zeros(len(rows), int)
        count = owner.max() + 1
        if count == 1:
            return ball(rows)
        numbers = [grow(rows[owner == k]) for k in range(count)]
        centres, radii = np.array([balls[i][1] for i in numbers]), np.array([balls[i][2] for i in numbers])

        def reach(k: int) -> np.ndarray:
            """The radius of the smallest ball around anchor ``k`` and each other one."""
            gap = np.sqrt(_squares(centres - centres[k]))
            return np.maximum(np.maximum((gap + radii + radii[k]) / 2, radii), radii[k])

        cost = np.array([reach(k) for k in range(count)])
        np.fill_diagonal(cost, np.inf)
        for _ in range(count - 1):
            a, b = divmod(int(cost.argmin()), count)
            numbers[a] = ball(np.concatenate([balls[numbers[a]][0], balls[numbers[b]][0]]), (numbers[a], numbers[b]))
            radii[b] = np.inf
            centres[a], radii[a] = balls[numbers[a]][1:3]
            cost[b] = cost[:, b] = np.inf
            cost[a] = cost[:, a] = reach(a)
            cost[a, a] = np.inf
        return numbers[a]

    root = grow(np.arange(len(points)))
    order, starts, child = [root], [0], []
    for at, start in zip(order, starts):  # both grow while they are read
        children = balls[at][3]
        child.append(len(order) if children else 0)
        if children:
            order += children
            starts += [start, start + len(balls[children[0]][0])]
    rows = balls[root][0]
    start, size = np.array(starts), np.array([len(balls[i][0]) for i in order])
    sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points[rows], axis=0)])
    radius = np.array([balls[i][2] for i in order])
    return Tree(rows, points[rows], np.array(child), start, size, radius, sums[start + size] - sums[start])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Finds the nearest entry of every point, the first of equally near ones.

    Returns the balls that belong to one entry as a whole and their entries, then
    the positions of all other points and theirs."""
    balls, open_ = np.zeros(1, int), np.zeros((1, len(entries)), bool)
    open_[0, np.unique(entries, axis=0, return_index=True)[1]] = True  # of equal entries only the first can win
    whole, of_whole = [balls[:0]], [balls[:0]]
    single, of_single = [balls[:0]], [balls[:0]]
    while len(balls):
        squared = _distances(tree.sums[balls] / tree.size[balls, None], entries)
        # Room for rounding, so that an entry is only dropped if it is certainly farther.
        error = 1e-12 * (np.abs(squared).max() + _squares(entries).max())
        far = np.sqrt(np.maximum(squared - error, 0))
        nearest = np.where(open_, squared, np.inf).min(axis=1)
        open_ &= far <= (np.sqrt(np.maximum(nearest, 0) + error) + 2 * tree.radius[balls] * (1 + 1e-12))[:, None]
        owned = open_.sum(axis=1) == 1
        whole.append(balls[owned])
        of_whole.append(open_[owned].argmax(axis=1))

        last = ~owned & (tree.child[balls] == 0)
        if last.any():
            size = tree.size[balls[last]]
            at = _ranges(tree.start[balls[last]], size)
            exact = _distances(tree.points[at], entries)
            exact[~np.repeat(open_[last], size, axis=0)] = np.inf
            single.append(at)
            of_single.append(exact.argmin(axis=1))

        divided = ~owned & ~last
        first = tree.child[balls[divided]]
        balls, open_ = np.concatenate([first, first + 1]), np.concatenate([open_[divided]] * 2)
    return np.concatenate(whole), np.concatenate(of_whole), np.concatenate(single), np.concatenate(of_single)


def totals(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Per entry the count of its points and their sums, from whole balls where possible."""
    balls, of_balls, points, of_points = owners(tree, entries)
    entry = np.concatenate([of_balls, of_points])
    values = np.concatenate(
        [np.column_stack([tree.size[balls], tree.sums[balls]]), np.column_stack([np.ones(len(points)), tree.points[points]])]
    )
    return np.column_stack([np.bincount(entry, column, len(entries)) for column in values.T]).astype(np.int64)


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of every point and its squared distance, in the order of the points that the tree was built from."""
    balls, of_balls, points, of_points = owners(tree, entries)
    entry = np.empty(len(tree.rows), int)
    entry[_ranges(tree.start[balls], tree.size[balls])] = np.repeat(of_balls, tree.size[balls])
    entry[points] = of_points
    error = _squares(tree.points - entries[entry]).astype(np.int64)
    back = np.argsort(tree.rows)
    return entry[back], error[back]


def _whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to ``length``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    found = np.zeros((len(vectors), length), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = _ranges(np.zeros(len(vectors), int), sizes)
    found[row, column] = np.clip(np.floor(flat.astype(float) * SCALE), -LARGEST, LARGEST)
    return found


def _read_trees(trees: pa.StructArray, width: int) -> Iterator[Tree]:
    for i in range(len(trees)):
        part = {name: trees.field(name)[i].values.to_numpy() for name in Tree.__dataclass_fields__}
        wide = {name: part.pop(name).astype(float).reshape(-1, width) for name in ("points", "sums")}
        yield Tree(**part, **wide)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors(vec_id, embedding, label)``, and the codebooks they refer to.

    Returns one row per kept vector with ``vec_id``, ``label``, ``code`` (two hex digits
    per part) and ``error`` (the squared distance to what the code stands for, components
    counted in 1/1024), and the codebooks as an array of part, entry and position.
    Vectors that are null or hold a null or non-finite component are left out; an empty
    table gives no rows and empty codebooks. Vectors shorter than the longest are filled
    up with zeros, as is a length that ``parts`` doesn't divide; components beyond 4096
    count as 4096. Other columns are ignored, repeated rows stay.

    The codebooks start with the vectors of the smallest ids (then by components; null
    ids come last), at most 256. Each round moves every entry to the mean of its parts,
    rounded down. Only codebooks and their sums reach the driver, whatever the input.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding").where(
        F.col("embedding").isNotNull() & finite
    )
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    arrow = to_arrow_schema(StructType.fromDDL(_BLOCK))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                numbers = _whole_numbers(block.column(2), parts * width)
                trees = [vars(build_tree(numbers[:, k * width : (k + 1) * width])) for k in range(parts)]
                trees = [{name: np.ravel(value) for name, value in tree.items()} for tree in trees]
                for tree in trees:
                    tree["points"], tree["sums"] = tree["points"].astype(np.int32), tree["sums"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], arrow.field(i).type) for i, x in enumerate([block.column(0), block.column(1), trees])], schema=arrow
                )

    path = join_path(run_dir(spark, "vector-codes"), "trees")
    map_batches(kept, build, _BLOCK).write.parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding")
    first = _whole_numbers(pa.array([r[0] for r in first.collect()], pa.list_(pa.float64())), parts * width)
    books = first.reshape(-1, parts, width).swapaxes(0, 1)
    for _ in range(rounds if len(first) else 0):
        books = _refined(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                found = [nearest(tree, book) for tree, book in zip(_read_trees(trees.values, width), books.astype(float))]
                codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
                error = np.sum([error for _, error in found], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    return map_batches(blocks, encode, "vec_id bigint, label int, code string, error bigint"), books


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round of k-means over all trees."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for k, tree in enumerate(_read_trees(trees.values, width)):
                    found[k] += totals(tree, books[k].astype(float))
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found.ravel()[place])], ["place", "total"])

    sums = map_batches(blocks.select("trees"), add, "place bigint, total bigint").groupBy("place").agg(F.sum("total"))
    found = np.zeros((parts, entries, 1 + width), np.int64)
    for place, total in sums.collect():
        found.ravel()[place] = total
    count = found[:, :, :1]
    return np.where(count > 0, found[:, :, 1:] // np.maximum(count, 1), books)
