"""Near-duplicate embeddings found with a forest of random-projection trees.

Each tree splits the space again and again at the median along a random
direction; vectors near a cut go to both sides. Vectors that meet in a leaf of
any tree are compared exactly. The trees are fitted to a bounded sample and
deep enough for the whole table, and every vector is put in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.components import components
from chronolake.llm.storage import stored

LEAST_TREES = 6
SPILL = 0.015           # half width of the band that goes to both sides of a cut
LEAF_ROWS = 400         # vectors of the whole table that a leaf should hold
SAMPLE_ROWS = 65_536    # most vectors that the trees are fitted to
PART_ROWS = 8_192       # larger leaves are compared in pairs of parts of this size
LEAST_COSINE = 0.9


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1, as doubles, shorter ones padded with zeros."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), pa.compute.list_value_length(vectors)
    sizes = sizes.to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)       # so that squares stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Tree:
    """Cuts in the order they were made; a child below 0 is leaf ``-child - 1``."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, spill: float, rng: np.random.Generator):
        self.spill, self.leaves = spill, 0
        self.ways, self.cuts, self.children = [], [], []
        self.root = self._split(sample, leaf_rows, rng)
        self.ways = np.array(self.ways, np.float32).reshape(-1, sample.shape[1])

    def _split(self, rows: np.ndarray, leaf_rows: float, rng: np.random.Generator) -> int:
        if len(rows) > max(leaf_rows, 8):
            way = rng.standard_normal(rows.shape[1])
            way /= np.linalg.norm(way)
            along = rows @ way
            cut = float(np.median(along))
            low, high = along <= cut + self.spill, along > cut - self.spill
            if max(low.sum(), high.sum()) < 0.9 * len(rows):    # else they lie too close to part
                node = len(self.cuts)
                self.ways.append(way)
                self.cuts.append(cut)
                self.children.append(())
                self.children[node] = tuple(self._split(rows[side], leaf_rows, rng) for side in (low, high))
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a row near a cut has several leaves."""
        found, leaves, todo = [], [], [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                found.append(at)
                leaves.append(np.full(len(at), -node - 1))
            elif len(at):
                along = rows[at] @ self.ways[node]
                low, high = self.children[node]
                todo += [(low, at[along <= self.cuts[node] + self.spill]),
                         (high, at[along > self.cuts[node] - self.spill])]
        return np.concatenate(found), np.concatenate(leaves)


def _placer(trees: list[Tree], width: int):
    first = np.cumsum([0, *(t.leaves for t in trees)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit_rows(batch["embedding"], width).astype(np.float32)
            pairs = [t.place(rows) for t in trees]
            row = np.concatenate([p[0] for p in pairs])
            leaf = np.concatenate([p[1] + start for p, start in zip(pairs, first)])
            order = np.lexsort((leaf, row))
            ends = np.cumsum(np.bincount(row, minlength=len(rows)))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), leaf[order])
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])
    return place


def link_leaf(unit: np.ndarray, sizes: np.ndarray, leaves: list[np.ndarray], leaf: int, part: np.ndarray,
              cross: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs (both ways) of a leaf that share no earlier leaf.

    With ``cross``, only pairs from different parts count.
    """
    owner = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    flat = np.concatenate(leaves)
    owner, flat = owner[flat < leaf], flat[flat < leaf]
    values, column = np.unique(flat, return_inverse=True)
    earlier = np.zeros((len(unit), len(values)), np.float32)
    earlier[owner, column] = 1
    one, two = [], []
    for low in range(0, len(unit), 1024):
        rows = slice(low, low + 1024)
        near = unit[rows] @ unit.T >= least
        near &= sizes[rows, None] == sizes
        if cross:
            near &= part[rows, None] != part
        if near.sum() > (0 if cross else near.shape[0]):     # more than each with itself
            near &= earlier[rows] @ earlier.T == 0
        a, b = np.nonzero(near)
        one.append(a + low)
        two.append(b)
    one, two = np.concatenate(one), np.concatenate(two)
    return one[one != two], two[one != two]


def _linker(width: int, least: float):
    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        leaf, pair = key[0].as_py(), key[1].as_py()
        ids, copies = table["group"].to_numpy(), table["copies"].to_numpy()
        vectors = table["embedding"].combine_chunks()
        a, b = link_leaf(unit_rows(vectors, width), pa.compute.list_value_length(vectors).to_numpy(),
                         table["leaves"].to_numpy().tolist(), leaf, table["part"].to_numpy(),
                         pair["a"] != pair["b"], least)
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        root = np.arange(len(ids))
        while True:     # smallest place within reach, halving the way each time
            after = root.copy()
            np.minimum.at(after, a, root[b])
            after = after[after]
            if (after == root).all():
                break
            root = after
        some = links > 0
        return pa.table({"group": ids[some], "links": links[some], "root": ids[root[some]]})
    return link


def tree_count(vectors: int, leaf_rows: int) -> int:
    """Trees that keep the share of missed pairs level: each further cut parts some more."""
    return max(LEAST_TREES, int(np.ceil(1.2 * np.log2(max(vectors / leaf_rows, 1)))))


def linked_vectors(vectors: DataFrame, least: float = LEAST_COSINE, trees: int | None = None,
                   spill: float = SPILL, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS,
                   part_rows: int = PART_ROWS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors (``embedding``) of one length are linked when their cosine, in
    double precision, is at least ``least``. ``n_links`` counts the linked
    others, ``component_id`` is the smallest ``vec_id`` reachable by links, and
    ``kept`` marks that vector. Null, empty and zero vectors and those with
    null or non-finite components have no links. Equal vectors are compared
    once. Links are never wrong; a few may be missing, as pairs are found only
    where some tree keeps them together. Without ``trees``, their number grows
    with the depth that the table needs.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.coalesce((F.size(values) > 0) & ~F.exists(
        values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, values).alias("embedding")).withColumn(
        "group", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    groups = stored(rows.filter("group is not null").groupBy("group").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "vectors")
    count, width = groups.agg(F.count("*"), F.max(F.size("embedding"))).first()
    nothing = F.lit(0).cast("long")
    if not count:
        return rows.select("vec_id", nothing.alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    # A draw by hash: the same vectors in every run.
    sample = groups.orderBy("group").limit(sample_rows).select("embedding").toArrow()["embedding"].combine_chunks()
    sample, rng = unit_rows(sample, width), np.random.default_rng(7)
    forest = [Tree(sample, leaf_rows * len(sample) / count, spill, rng)
              for _ in range(trees or tree_count(count, leaf_rows))]
    placed = stored(groups.mapInArrow(
        _placer(forest, width), "group long, embedding array<double>, copies long, leaves array<long>"), "leaves")

    held = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
    parts = held.select("leaf", F.ceil(F.col("count") / part_rows).alias("parts"))
    own = F.pmod("group", "parts")
    pairs = F.transform(F.sequence(nothing, F.col("parts") - 1),
                        lambda p: F.struct(F.least(p, own).alias("a"), F.greatest(p, own).alias("b")))
    found = stored(placed.withColumn("leaf", F.explode("leaves")).join(parts, "leaf")
                   .withColumn("part", own).withColumn("pair", F.explode(pairs)).drop("parts")
                   .groupBy("leaf", "pair").applyInArrow(_linker(width, least), "group long, links long, root long"),
                   "leaf_links")
    links = found.groupBy("group").agg(F.sum("links").alias("links"))
    joined = components(found, "group", "root").withColumnRenamed("node", "group")
    copies = groups.select("group", "copies")
    full = (rows.select("vec_id", "group").join(copies, "group", "left").join(links, "group", "left")
            .join(joined, "group", "left").withColumn("component", F.coalesce("component", "group")))
    smallest = full.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return full.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce("links", nothing) + F.coalesce(F.col("copies") - 1, nothing)).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
