"""Hard-negative mining: for anchors and their nearest rows of the same label, rows of other labels that score almost as high.

Scores are inner products of vectors of whole numbers, so they are exact and ties are real ties.

The vectors are dealt into cells of bounded size. Each cell is packed as an R-tree by sort-tile-
recursive: rows are halved along one coordinate after another, down to leaves of at most 128 rows.
A node's minimum bounding box gives an interval for every coordinate, and with an anchor an interval
of possible scores. The search takes the node with the highest possible score from each anchor's
queue, and passes over boxes that lie outside all its score windows or strictly below the k-th score
found. All anchors of a block move through a cell's tree side by side, so numpy does the work.
Every block of anchors meets every cell; the best rows of all cells are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.llm.components import staged

POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)  # percent of the positive's score between which a negative's must lie
SCALE = 256
LEAF_ROWS = 128
FANOUT_BITS = 3  # a node has up to 8 children
CELL_VALUES = 1 << 24  # vector components in one cell at most
BLOCK_ANCHORS = 4096
_NONE = -(1 << 62)  # below any score
_LARGEST = 1 << 26  # with components up to this size, scores of 1,024 of them fit a long


def whole_vectors(lists: pa.ListArray, scale: int) -> np.ndarray:
    """The vectors as rows of floor(scale * x); shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)), np.int32)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix[np.repeat(np.arange(len(sizes)), sizes), place] = np.floor(lists.flatten().to_numpy() * scale)
    return matrix


def tile_order(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Order of rows in which leaves follow one another, and the tree's height; leaves differ by one row at most."""
    n, height = len(vectors), 0
    while n > LEAF_ROWS << FANOUT_BITS * height:
        height += 1
    order = np.arange(n)
    axes = np.argsort(-vectors.var(axis=0), kind="stable") if n else np.zeros(0, np.int64)
    for level in range(FANOUT_BITS * height if len(axes) else 0):
        tile = np.searchsorted(bounds(n, level)[1:], np.arange(n), "right")
        order = order[np.lexsort((vectors[order, axes[level % len(axes)]], tile))]
    return order, height


def bounds(n: int, level: int) -> np.ndarray:
    """Where the ``2**level`` tiles of ``n`` rows begin, and the end."""
    return np.arange((1 << level) + 1) * n >> level


@dataclass
class Tree:
    """A cell's rows in tile order, and the boxes of all nodes: the root first, then level by level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    height: int

    def __post_init__(self):
        low, high = [], []
        for level in range(0, FANOUT_BITS * self.height + 1, FANOUT_BITS):
            begin = bounds(len(self.ids), level)[:-1]
            low.append(np.minimum.reduceat(self.vectors, begin))
            high.append(np.maximum.reduceat(self.vectors, begin))
        self.low, self.high = np.concatenate(low), np.concatenate(high)
        self.first = np.cumsum([0, *(len(x) for x in low)])  # first node of each level
        self.leaves = bounds(len(self.ids), FANOUT_BITS * self.height)


@dataclass
class Anchors:
    """Anchors with their score windows, one row each: from ``low`` to ``high``; none where low is above high."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def exact_type(width: int, *matrices: np.ndarray) -> type:
    """The fastest type in which all sums of an inner product are exact."""
    most = width
    for m in matrices:
        most *= int(np.abs(m.astype(np.int64)).max(initial=1)) or 1
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def search_tree(tree: Tree, anchors: Anchors, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (anchor, window, place) of the best ``k`` rows in each window; the score is ``_NONE`` where there are fewer.

    Rows are of the anchor's label or of other labels, and never the anchor itself.
    """
    n, windows = anchors.low.shape
    ids, scores = np.full((n, windows, k), np.iinfo(np.int64).max), np.full((n, windows, k), _NONE)
    width = max(tree.vectors.shape[1], anchors.vectors.shape[1])
    kind = exact_type(width, tree.vectors, anchors.vectors)
    own, rows, low, high = (np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(kind) for m in (anchors.vectors, tree.vectors, tree.low, tree.high))
    up, down = np.maximum(own, 0), np.minimum(own, 0)
    most = (up @ high.T + down @ low.T).astype(np.int64)  # the highest and the lowest score that each box allows
    least = (up @ low.T + down @ high.T).astype(np.int64)
    ceiling = anchors.high.max(axis=1)
    queue = np.full(most.shape, _NONE)
    queue[:, 0] = np.minimum(most[:, 0], ceiling)
    active = np.arange(n)
    last = tree.first[-2]
    while len(active):
        node = queue[active].argmax(axis=1)
        best = queue[active, node]
        queue[active, node] = _NONE
        reachable = np.minimum(best[:, None], anchors.high[active])
        # Later nodes of the queue reach no higher, so an anchor is done once its best node is too low for every window.
        open_ = (best > _NONE) & ((reachable >= anchors.low[active]) & (reachable >= scores[active, :, -1])).any(axis=1)
        active, node = active[open_], node[open_]
        within = ((most[active, node, None] >= anchors.low[active]) & (least[active, node, None] <= anchors.high[active])).any(axis=1)
        inner = within & (node < last)
        if inner.any():
            a, level = active[inner], np.searchsorted(tree.first, node[inner], "right") - 1
            children = (tree.first[level + 1] + (node[inner] - tree.first[level] << FANOUT_BITS))[:, None] + np.arange(1 << FANOUT_BITS)
            queue[a[:, None], children] = np.minimum(most[a[:, None], children], ceiling[a, None])
        leaf = np.flatnonzero(within & (node >= last))
        leaf = leaf[np.argsort(node[leaf], kind="stable")]
        for at in np.split(leaf, np.flatnonzero(np.diff(node[leaf])) + 1) if len(leaf) else ():
            a, number = active[at], node[at[0]] - last
            part = slice(tree.leaves[number], tree.leaves[number + 1])
            found = (own[a] @ rows[part].T).astype(np.int64)
            fits = ((tree.labels[part] == anchors.labels[a, None]) == same_label) & (tree.ids[part] != anchors.ids[a, None])
            for w in range(windows):
                good = fits & (found >= anchors.low[a, w, None]) & (found <= anchors.high[a, w, None]) & (found >= scores[a, w, -1:])
                better = np.flatnonzero(good.any(axis=1))
                if len(better):
                    b = a[better]
                    score = np.concatenate((scores[b, w], np.where(good[better], found[better], _NONE)), axis=1)
                    name = np.concatenate((ids[b, w], np.broadcast_to(tree.ids[part], found[better].shape)), axis=1)
                    first = np.lexsort((name, -score), axis=1)[:, :k]
                    scores[b, w], ids[b, w] = np.take_along_axis(score, first, 1), np.take_along_axis(name, first, 1)
    return ids, scores


def pack_cells(vectors: DataFrame, n_cells: int, scale: int) -> DataFrame:
    """One row for each cell: its rows in tile order, as bytes. Cells are numbered from 0 to ``n_cells`` - 1."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]  # CELL_VALUES bounds them
        if not held:
            return
        parts = [whole_vectors(batch.column(2), scale) for batch in held]
        width = max(m.shape[1] for m in parts)
        matrix = np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in parts])
        order, height = tile_order(matrix)
        ids, labels = (np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in (0, 1))
        packed = [pa.array([m[order].tobytes()], pa.binary()) for m in (ids, labels, matrix)]
        yield pa.RecordBatch.from_arrays([held[0].column(3).slice(0, 1), *packed, pa.array([height], pa.int32())],
                                         ["cell", "ids", "labels", "vectors", "height"])

    dealt = vectors.repartition(n_cells).withColumn("cell", F.spark_partition_id())
    return staged(dealt.mapInArrow(pack, "cell int, ids binary, labels binary, vectors binary, height int"))


def search_cells(cells: DataFrame, n_cells: int, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, id, score, rank): the best ``k`` rows for every window of every anchor.

    ``anchors`` has vec_id, label, vector (whole numbers), and the bounds of its windows in the
    arrays low and high, as many for each.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            packed = np.flatnonzero(batch.column("height").is_valid())
            for begin, end in pairwise([0, *packed, batch.num_rows]):
                if begin in packed:
                    names, labels, vectors = (np.frombuffer(batch.column(c)[begin].as_buffer(), t)
                                              for c, t in (("ids", np.int64), ("labels", np.int64), ("vectors", np.int32)))
                    tree = Tree(names, labels, vectors.reshape(len(names), -1), batch.column("height")[begin].as_py())
                    begin += 1
                for first in range(begin, end, BLOCK_ANCHORS):
                    block = batch.slice(first, min(BLOCK_ANCHORS, end - first))
                    low, high = (block.column(c).flatten().to_numpy().reshape(block.num_rows, -1) for c in ("low", "high"))
                    own = Anchors(block.column("vec_id").to_numpy(), block.column("label").to_numpy(), whole_vectors(block.column("vector"), 1), low, high)
                    ids, scores = search_tree(tree, own, same_label, k)
                    anchor, window, place = np.nonzero(scores > _NONE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(ids[anchor, window, place]),
                         pa.array(scores[anchor, window, place])], ["anchor_id", "window", "id", "score"])

    # Each task reads a cell, then all anchors as a stream, so neither is copied for the other nor sent to all machines.
    spread = anchors.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1))))
    found = (cells.unionByName(spread, allowMissingColumns=True).repartitionById(n_cells, "cell")
             .sortWithinPartitions("cell", F.col("height").isNull())
             .mapInArrow(search, "anchor_id long, window int, id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label (whole numbers) and embedding; other columns are ignored.
    Components become floor(scale * x). An anchor's positives are its ``positives`` best rows of
    the same label. For each, the ``negatives`` best rows of other labels are returned whose
    scores lie between the two percentages of the positive's score. Higher scores come first,
    equal ones by ascending vec_id.

    Rows without a vec_id, a label or a vector take no part, nor do those with a NULL, infinite,
    undefined or huge component (beyond 2**26 when scaled). Shorter vectors end in zeros. An
    anchor id that repeats is mined once, for its smallest row; other repeated rows count each.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) * scale <= _LARGEST, F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
                          is_anchor.alias("anchor")).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    n_values = rows.agg(F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()[0]
    # Enough cells for all cores, each worth a task of its own, and none above the limit.
    n_cells = 1 + max(n_values // CELL_VALUES, min(2 * rows.sparkSession.sparkContext.defaultParallelism, n_values >> 17))
    cells = pack_cells(rows.drop("anchor"), n_cells, scale)
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.label", F.transform("row.embedding", lambda x: F.floor(x * scale).cast("int")).alias("vector"))
    anywhere = anchors.withColumns({"low": F.array(F.lit(_NONE + 1)), "high": F.array(F.lit(-_NONE))})
    near = staged(search_cells(cells, n_cells, anywhere, True, positives))

    share = F.col("score").cast("decimal(30,0)") / 100
    bounds_ = near.select("anchor_id", "rank", F.ceil(share * window[0]).cast("long").alias("low"), F.floor(share * window[1]).cast("long").alias("high"))
    found = F.sort_array(F.collect_list(F.struct("rank", "low", "high")))
    missing = F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(-_NONE).alias("low"), F.lit(_NONE).alias("high")), positives - F.size("found"))
    windows = bounds_.groupBy(F.col("anchor_id").alias("vec_id")).agg(found.alias("found")).select("vec_id", F.concat("found", missing).alias("found"))
    limited = anchors.join(windows.hint("merge"), "vec_id").select("vec_id", "label", "vector", "found.low", "found.high")
    hard = search_cells(cells, n_cells, limited, False, negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive.hint("merge"), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
