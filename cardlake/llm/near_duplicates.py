"""Near-duplicate detection by a chosen-path set similarity join.

A document is the set of its word shingles. Each of several independent trees
starts with all distinct sets and branches them by a minwise shingle, so two sets
follow the same branch with a probability equal to their similarity. Small nodes
are compared exhaustively on minwise signatures; large ones branch again, and their
sets start in more trees, since each level can part a pair. Sets that
look similar in some node form a candidate group, and only within these are whole
sets compared: every link that decides a result is an exact one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.texts import WordHashes, groups, map_batches, map_column, window_hashes
from cardlake.operators.graph import connected_components
from cardlake.session import join_path, run_dir

TREES, LEVELS = 8, 8


def _factors(count: int, seed: int) -> np.ndarray:
    """One odd multiplier per minwise hash function."""
    return np.random.default_rng(seed).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


_FACTORS = _factors(TREES * LEVELS, 11)


def trees_needed(depth: int, share: float) -> int:
    """Trees in which all but one of 3,000 pairs with a similarity of ``share`` stay together for ``depth`` levels at least once."""
    apart = 1 - share**depth
    return max(TREES, math.ceil(math.log(1 / 3000) / math.log(apart))) if apart > 0 else TREES


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's ``width``-word shingles, A to Z in lower case.

    A text of fewer words is one shingle; one without words has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    return np.unique(window_hashes(hashes.of(words), width))


def signature(shingle_set: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """The least value of each minwise hash function over a set."""
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingle_set), 4096):
        block = (shingle_set[None, start : start + 4096] * factors[:, None]) >> np.uint64(32)
        np.minimum(least, block.min(axis=1).astype(np.uint32), out=least)
    return least


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, node_size: int = 1000, part_size: int = 4_000_000
) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs an integral ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, its own included) and ``kept``, true for that
    document. Null texts and texts without words have no shingles and no links, also
    not with each other. Repeated rows of one id stay side by side; an empty table
    gives no rows.

    Equal sets are one member of the join, so copies cost nothing there. A pair just
    at the threshold is missed with a probability below one in a thousand, unless
    other links connect it. Nodes above ``node_size`` sets branch on, up to eight
    levels, and their sets get as many more trees as their depth takes; sets still
    together after the last level go into one candidate group. Groups of more than
    ``part_size`` shingles are compared in parts, with the same result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")

    def describe():
        hashes = WordHashes()

        def one(text: str | None) -> tuple:
            found = shingles(text, width, hashes)
            if len(found) == 0:
                return 0, None, None, None
            least = signature(found)
            # One byte of each value is enough to compare signatures; whole values make the paths.
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), least.view(np.int32), least.astype(np.uint8).tobytes()

        return one

    profiles = join_path(folder, "profiles")
    map_column(docs, describe, "n_shingles long, set_key binary, minwise array<int>, signs binary").write.parquet(profiles)
    profiles = spark.read.parquet(profiles)

    members = join_path(folder, "members")
    least = F.min(F.struct("doc_id", "n_shingles", "minwise", "signs")).alias("first")
    profiles.where("set_key is not null").groupBy("set_key").agg(least).select("set_key", "first.*").write.parquet(members)
    members = spark.read.parquet(members)

    similar = connected_components(_candidates(docs, members.select("doc_id", "minwise", "signs"), width, percent, node_size, folder))
    placed = similar.join(members.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = placed.groupBy("component_id").agg(F.ceil(F.sum("n_shingles") / part_size).alias("parts"))
    placed = placed.join(sizes, "component_id").select(
        F.col("node").alias("doc_id"), F.col("component_id").alias("group"), "parts"
    )
    linked = _exact_links(docs, placed, width, percent, folder)

    found = members.join(linked, "doc_id").select("set_key", "component_id")
    # The hash beside the key makes Spark shuffle for the join itself, so that it can split a hot set.
    spread = F.xxhash64("set_key").alias("spread")
    first = members.select("set_key", "doc_id").join(found, "set_key", "left")
    first = first.select("set_key", spread, F.coalesce("component_id", "doc_id").alias("component_id"))
    return (
        profiles.select("doc_id", "n_shingles", "set_key", spread)
        .where("set_key is not null")
        .join(first, ["set_key", "spread"])
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(
            profiles.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _branch(rows: DataFrame, node_size: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Branches the sets in ``rows(doc_id, path, node)``, where ``node`` is the number of a tree.

    Returns the members of small nodes, and for each level those of its large nodes with the first of them."""
    spark = rows.sparkSession
    leaves, large = None, []
    for level in range(LEVELS):
        rows = rows.withColumn("node", F.xxhash64("node", F.element_at("path", 1)))
        nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first"))
        # The hash beside the key makes Spark shuffle for the join itself, so that it can split a large node.
        spread = F.xxhash64("node").alias("spread")
        rows.select("*", spread).join(nodes.where("size > 1").select("*", spread), ["node", "spread"]).drop("spread").write.parquet(
            path := join_path(folder, f"level-{level}")
        )
        rows = spark.read.parquet(path)
        small = rows.where(F.col("size") <= node_size).select("doc_id", "node")
        leaves = small if leaves is None else leaves.unionByName(small)
        rows = rows.where(F.col("size") > node_size)
        if rows.isEmpty():
            break
        large.append(rows.select("doc_id", "first"))
        rows = rows.select("doc_id", F.slice("path", 2, LEVELS).alias("path"), "node")
    return leaves, large


def _paths(signatures: DataFrame, first: int, trees: Column) -> DataFrame:
    """A row for each set in ``signatures(doc_id, minwise)`` and each tree from ``first`` to below ``trees``."""
    tree = F.explode(F.sequence(F.lit(first), trees - 1)).alias("tree")
    return signatures.select("doc_id", "minwise", tree).select(
        "doc_id",
        F.slice("minwise", (F.col("tree") - first) * LEVELS + 1, LEVELS).alias("path"),
        F.col("tree").cast("long").alias("node"),
    )


def _candidates(docs: DataFrame, members: DataFrame, width: int, percent: int, node_size: int, folder: str) -> DataFrame:
    """Edges ``(a, b)`` that connect sets which look similar in some node of some tree."""
    leaves, large = _branch(_paths(members, 0, F.lit(TREES)), node_size, join_path(folder, "trees"))
    last = large[LEVELS - 1 :]
    # Sets in a large node of one level reach the next one at least.
    needed = [trees_needed(min(level + 2, LEVELS), percent / 100) for level in range(len(large))]
    deep = [rows.select("doc_id", F.lit(n).alias("trees")) for rows, n in zip(large, needed) if n > TREES]
    if deep:
        found = deep[0]
        for other in deep[1:]:
            found = found.unionByName(other)
        factors = _factors((max(needed) - TREES) * LEVELS, 12)

        def describe():
            hashes = WordHashes()
            return lambda trees, text: (
                signature(shingles(text, width, hashes), factors[: (trees - TREES) * LEVELS]).view(np.int32), trees
            )

        deepest = found.groupBy("doc_id").agg(F.max("trees").alias("of"))
        texts = _likely(docs, deepest).join(deepest, "doc_id").select("doc_id", "of", "text")
        more = join_path(folder, "more-signatures")
        map_column(texts, describe, "minwise array<int>, trees int", inputs=2).write.parquet(more)
        rows = _paths(docs.sparkSession.read.parquet(more), TREES, F.col("trees"))
        others, large = _branch(rows, node_size, join_path(folder, "more-trees"))
        leaves = leaves.unionByName(others)
        last += large[LEVELS - 1 :]
    edges = [rows.select(F.col("doc_id").alias("a"), F.col("first").alias("b")) for rows in last]

    share = percent / 100
    enough = TREES * LEVELS * share - 4.3 * math.sqrt(TREES * LEVELS * share * (1 - share))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, signatures in groups(batches, 1):
            signs = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(ids), -1)
            pairs = _spanning(len(ids), lambda i, rest: (signs[rest] == signs[i]).sum(axis=1) >= enough)
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    nodes = leaves.join(members, "doc_id").select("node", "doc_id", "signs").repartition("node").sortWithinPartitions("node")
    similar = map_batches(nodes, compare, "a long, b long")
    for other in edges:
        similar = similar.unionByName(other)
    return similar


def _likely(docs: DataFrame, chosen: DataFrame, bits: int = 1 << 25) -> DataFrame:
    """Drops most documents that are not among ``chosen``, so that a join with these shuffles few other texts.

    Ids are marked in a bitmap of a fixed size, 4 MB by default, which every task gets."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    marked = chosen.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marked), "bucket")
    return found.where(F.getbit(byte, at % 8) == 1).select(*docs.columns)


def _exact_links(docs: DataFrame, placed: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """``doc_id`` and ``component_id`` of the sets in ``placed(doc_id, group, parts)``, by comparing whole sets."""
    spark = docs.sparkSession

    def describe():
        hashes = WordHashes()
        return lambda text: (shingles(text, width, hashes).tobytes(),)

    sets = join_path(folder, "sets")
    part = F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    texts = _likely(docs, placed).join(placed, "doc_id").select("group", "parts", part, "doc_id", "text")
    map_column(texts, describe, "shingles binary").write.parquet(sets)
    sets = spark.read.parquet(sets)
    links = _compare_parts(sets.withColumn("asks", F.lit(True)), percent).checkpoint()

    split = sets.where("parts > 1")
    if split.isEmpty():
        return links
    # Sets of one group in different parts: first one set of every cluster meets all parts, which joins the
    # clusters of a dense group; then all sets outside the group's largest cluster do. No link is left out,
    # because two sets of different clusters are never both in the largest.
    home = split.select("doc_id", "group")
    for first_only in (True, False):
        known = links.join(home, "doc_id")
        if first_only:
            asking = known.where("doc_id = component_id").select("doc_id")
        else:
            clusters = known.groupBy("group", "component_id").count()
            largest = clusters.groupBy("group").agg(F.max(F.struct("count", "component_id")).alias("largest"))
            asking = known.join(largest, "group").where("component_id != largest.component_id").select("doc_id")
        everywhere = split.join(asking.distinct(), "doc_id").withColumn("home", F.col("part"))
        everywhere = everywhere.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).where("part != home")
        met = _compare_parts(
            split.withColumn("asks", F.lit(False)).unionByName(everywhere.drop("home").withColumn("asks", F.lit(True))), percent
        )
        edges = met.unionByName(links).select(F.col("doc_id").alias("a"), F.col("component_id").alias("b"))
        joined = connected_components(edges).withColumnRenamed("node", "doc_id")
        links = links.select("doc_id").join(joined, "doc_id", "left").select(
            "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")
        ).distinct().checkpoint()
    return links


def _compare_parts(sets: DataFrame, percent: int) -> DataFrame:
    """Clusters the sets of each part, as ``doc_id`` and the smallest id of its cluster; only sets that ask are compared with others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, asks, ids, found in groups(batches, 2):
            ids, asks = ids.to_numpy(), asks.to_numpy(zero_copy_only=False)
            clusters = cluster([np.frombuffer(x, np.uint64) for x in found.to_pylist()], percent, asks)
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, clusters, ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least[clusters])], ["doc_id", "component_id"])

    ordered = sets.select("group", "part", "asks", "doc_id", "shingles").repartition("group", "part")
    return map_batches(ordered.sortWithinPartitions("group", "part"), run, "doc_id long, component_id long")


def cluster(sets: list[np.ndarray], percent: int, asks: np.ndarray | None = None) -> np.ndarray:
    """Numbers of the connected clusters of sorted sets, linked at a Jaccard similarity of ``percent``.

    With ``asks``, pairs of which neither set asks are not compared."""
    sizes = np.array([len(s) for s in sets])
    state = {"flat": np.concatenate(sets), "owner": np.repeat(np.arange(len(sets)), sizes), "left": len(sets)}

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < state["left"]:  # drop what is linked already
            open_ = np.zeros(len(sets), bool)
            open_[rest] = True
            inside = open_[state["owner"]]
            state.update(flat=state["flat"][inside], owner=state["owner"][inside], left=len(rest))
        at = np.minimum(np.searchsorted(sets[i], state["flat"]), len(sets[i]) - 1)
        common = np.bincount(state["owner"][sets[i][at] == state["flat"]], minlength=len(sets))[rest]
        close = 100 * common >= percent * (sizes[i] + sizes[rest] - common)
        return close if asks is None or asks[i] else close & asks[rest]

    number = np.arange(len(sets))
    for a, b in _spanning(len(sets), similar):
        number[b] = number[a]
    return number


def _spanning(count: int, similar) -> list[tuple[int, int]]:
    """Pairs that connect every cluster of ``count`` items, each found from an earlier item of its cluster.

    ``similar(i, rest)`` tells which of the items ``rest`` are linked with ``i``. Items leave
    ``rest`` once they are reached, so a dense cluster takes little more than one comparison each."""
    rest, pairs = np.arange(count), []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            linked = similar(i, rest)
            new = rest[linked].tolist()
            pairs += [(i, j) for j in new]
            reached += new
            rest = rest[~linked]
    return pairs
