"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

A single tree over the whole corpus would not fit in one task and would prune poorly in so many
dimensions. Shingle sets are therefore first partitioned into cells, with no false negatives
(:mod:`courtcast.llm.shingles`). Within each cell, R-trees of count vectors generate candidate
pairs (:mod:`courtcast.llm.rtree`), which are then verified against the actual sets. Skewed cells
are split into slices, and each task joins the trees of two slices.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import from_list_array
from courtcast.llm.components import connected_components
from courtcast.llm.frames import broadcast_if_small, settle, select_texts
from courtcast.llm.rtree import bulk_load, count_vectors, join_trees, meets_threshold
from courtcast.llm.shingles import route_to_cells, deduplicate_and_prefilter
from courtcast.operators.joins import join_lookup
from courtcast.sources.folders import scratch_scope

# Target number of sets per slice. Each set counts as one extra per SHINGLES_PER_SET shingles.
SLICE_SETS = 512
SHINGLES_PER_SET = 2_000

_PAIRS_SCHEMA = pa.schema(
    {"class_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``docs`` must have ``doc_id`` and ``text``. Documents with identical shingle sets form an
    equivalence class identified by its smallest id; ``classes`` has ``doc_id``, ``n_shingles`` and
    ``class_id``. Texts that are null or contain no words have an empty set and are never linked.
    Rows with a null id are dropped. For duplicate ids, one row with the most shingles is kept. The
    threshold is inclusive. Texts may be any length, other columns are ignored, and empty input
    produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        slice_sets: int = SLICE_SETS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                f"cannot join shingles of {width} words at similarity {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._slice_sets = slice_sets
        texts = select_texts(docs).dropna(subset="doc_id")
        self.classes, self._sets = deduplicate_and_prefilter(
            texts, width, self._threshold
        )
        self._members = route_to_cells(self._sets, self._threshold).withColumns(
            {"label": F.col("class_id"), "is_open": F.col("leads")}
        )

    def pairs(self) -> DataFrame:
        """Return all linked class pairs: ``class_id``, the larger ``other_id``, and ``jaccard``."""
        schema = "class_id bigint, other_id bigint, jaccard double"
        return self._join_cells(self._members, _find_all_links, schema).distinct()

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents linked to it."""
        class_sizes = self.classes.groupBy("class_id").count()
        symmetric_edges = (
            "stack(2, class_id, other_id, other_id, class_id) AS (own_id, class_id)"
        )
        neighbors = join_lookup(
            self.pairs().selectExpr(symmetric_edges), class_sizes, ["class_id"]
        )
        degrees = class_sizes.union(neighbors.select("own_id", "count")).groupBy(
            "class_id"
        )
        degrees = degrees.agg((F.sum("count") - 1).alias("n_links"))
        return join_lookup(self.classes, degrees, ["class_id"]).select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the smallest id in each connected component.

        Pairs that are already connected are skipped, so the cost of a near-duplicate cluster is
        linear rather than quadratic in its size.
        """
        with scratch_scope() as retain:
            cells = self._members.groupBy("cell").agg(
                self._slices(F.lit(True)).alias("n_slices")
            )
            members = settle(join_lookup(self._members, cells, ["cell"]))
            roots = connected_components(self._merges(_split_skewed_cells(members)))
            skewed = members.where("n_slices > 1").select(
                "cell", "class_id", "size", "leads"
            )
            if not skewed.isEmpty():
                remaining_merges = self._merges(
                    _select_unresolved_members(skewed, roots)
                )
                roots = connected_components(roots.union(remaining_merges))
            return _with_root(self.classes, retain(roots), "component_id")

    def _merges(self, members: DataFrame) -> DataFrame:
        return self._join_cells(members, _merge_labels, "node bigint, root bigint")

    def _slices(self, condition: Column) -> Column:
        weight = F.when(condition, SHINGLES_PER_SET + F.col("size")).otherwise(0)
        return F.ceil(F.sum(weight) / (SHINGLES_PER_SET * self._slice_sets))

    def _join_cells(
        self,
        members: DataFrame,
        join_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``join_fn`` to each tile, a group of one or two slices of the same cell.

        The tiles cover every pair in a cell with at least one ``is_open`` set. Open sets fill the
        first slices and are joined with every slice. Closed sets are joined only with open slices.
        """
        is_open = F.col("is_open")
        cells = members.groupBy("cell").agg(
            F.count("*").alias("n_sets"),
            self._slices(is_open).alias("n_open"),
            self._slices(~is_open).alias("n_closed"),
        )
        members = join_lookup(
            members, cells.where("n_sets > 1 AND n_open > 0"), ["cell"], "inner"
        )
        row_hash = F.xxhash64("cell", "class_id")
        n_open = F.col("n_open")
        n_closed = F.col("n_closed")
        slice_id = F.when(is_open, F.pmod(row_hash, n_open)).otherwise(
            n_open + F.pmod(row_hash, n_closed)
        )
        n_tiles = F.when(is_open, n_open + n_closed).otherwise(n_open)
        assignments = members.select(
            "cell", "class_id", "label", slice_id.alias("own"), n_tiles.alias("n_met")
        )
        replicas = self._sets.join(broadcast_if_small(settle(assignments)), "class_id")
        replicas = replicas.withColumn(
            "met", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1))
        )
        tile = F.struct("cell", F.least("own", "met"), F.greatest("own", "met")).alias(
            "tile"
        )
        tiles = replicas.select(tile, "own", "class_id", "label", "shingles").groupBy(
            "tile"
        )
        threshold = self._threshold

        def join_tile(rows: pa.Table) -> pa.Table:
            return join_fn(rows, threshold)

        return tiles.applyInArrow(join_tile, schema)


def _split_skewed_cells(members: DataFrame) -> DataFrame:
    """Salt skewed cells into sub-cells with two different hashes, connecting most of a cluster."""
    hash_seeds = F.when(F.col("n_slices") > 1, F.lit([1, 2])).otherwise(F.lit([0]))
    replicas = members.withColumn("deal", F.explode(hash_seeds))
    salt = F.pmod(F.xxhash64("deal", "class_id"), 2 * F.col("n_slices") - 1)
    return replicas.withColumn("cell", F.struct("cell", "deal", salt.alias("hand")))


def _select_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Label members with their component and set ``is_open`` on as few as necessary.

    Any undiscovered link has an endpoint with ``leads`` set and an endpoint outside the cell's
    largest component. Marking either group as open is sufficient, so the smaller one is used.
    """
    labelled = settle(_with_root(members, roots, "label"))
    counts = F.count("*").alias("n"), F.count_if("leads").alias("n_leading")
    cells = labelled.groupBy("cell", "label").agg(*counts).groupBy("cell")
    cells = cells.agg(
        F.expr("max_by(label, (n, label)) AS main"),
        F.expr("sum(n_leading) < sum(n) - max(n) AS has_few_leading"),
    )
    is_open = F.expr("if(has_few_leading, leads, label != main)")
    return settle(join_lookup(labelled, cells, ["cell"]).withColumn("is_open", is_open))


def _with_root(df: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    joined = df.join(roots.toDF("class_id", name), "class_id", "left")
    return joined.select(*df.columns, F.coalesce(name, "class_id").alias(name))


def _verify_pairs(
    tile: pa.Table, threshold: Fraction, labels: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(i, j, jaccard)`` for the similar row pairs in a tile whose ``labels`` differ.

    The caller may update ``labels`` in place during iteration.
    """

    def has_distinct_labels(left_rows: np.ndarray, right_rows: np.ndarray) -> bool:
        return any(
            (labels[side] != labels[left_rows[0]]).any()
            for side in (right_rows, left_rows)
        )

    sets = from_list_array(tile["shingles"])
    slice_ids = tile["own"].to_numpy()
    points = count_vectors(sets)
    trees = [
        bulk_load(points, np.flatnonzero(slice_ids == slice_id))
        for slice_id in set(slice_ids.tolist())
    ]
    for i, j in join_trees(points, trees[0], trees[-1], threshold, has_distinct_labels):
        if labels[i] != labels[j]:
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            summed_sizes = len(sets[i]) + len(sets[j])
            if meets_threshold(overlap, summed_sizes, threshold):
                yield i, j, overlap / (summed_sizes - overlap)


def _find_all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids = tile["class_id"].to_numpy()
    links = [
        (*sorted(ids[[i, j]]), jaccard)
        for i, j, jaccard in _verify_pairs(tile, threshold, ids)
    ]
    return (
        pa.table(list(zip(*links)), _PAIRS_SCHEMA)
        if links
        else _PAIRS_SCHEMA.empty_table()
    )


def _merge_labels(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Map each label to the smallest label connected to it, omitting unchanged labels."""
    original = tile["label"].to_numpy()
    labels = original.copy()
    for i, j, _ in _verify_pairs(tile, threshold, labels):
        labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return pa.table(
        {"node": original[labels != original], "root": labels[labels != original]}
    )
