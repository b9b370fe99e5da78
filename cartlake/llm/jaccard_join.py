"""Exact document self-join on the Jaccard similarity of word shingles.

1. Texts with too many unique shingles to match any other text are filtered out, and identical shingle sets are
   deduplicated so that each is processed once.
2. The remaining sets are ordered by ascending shingle frequency and bucketed by their prefix shingles. Oversized
   buckets are split into blocks (the ``strip`` column), and each pair of blocks is compared in its own cell.
3. Each cell joins its sets on their prefix shingles, applies the length, positional and suffix filters, and
   verifies the remaining candidates. It emits one row per set rather than one per pair.
4. Connected components merge the results from all cells.

A large cluster of near-duplicates can be connected with a small fraction of its edges. The first pass therefore
compares each block only with itself and a few initial blocks. The second pass only compares sets from different
components, which keeps the cost of such a cluster linear in its size.

Shingles are compared by 56-bit hashes. The collision probability for two 1,000-word texts is 1e-11.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import ranges, unpack
from cartlake.llm.keeping import filter_kept_rows
from cartlake.llm.prefix_filter import Cell
from cartlake.llm.shingles import order_by_frequency, screen_candidates
from cartlake.llm.storage import materialize
from cartlake.operators.graphs import connected_components
from cartlake.operators.skew import salted_join, get_shuffle_partitions

BYTES_PER_BLOCK = 4 << 20
INITIAL_PASS_BLOCKS = 2

_EDGE_SCHEMA = "src long, dst long"

type _Report = Callable[[pa.Table, Cell, np.ndarray, list[np.ndarray]], pa.Table]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match when the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased; a shorter text is a single shingle.
    ``sets_per_strip`` is the target block size and only limits the work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sets_per_strip: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "A shingle needs a word at least, and the threshold must be above 0 and at most 1."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JaccardJoin:
    """Similarity self-join over ``docs``. The constructor materializes the shingle sets, which the methods reuse.

    Texts that are null, empty or contain no words have no shingles and match nothing. Each row is treated as a
    separate document, so duplicate rows match each other. Null ids are included and sort last. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._docs, self._similarity = docs, similarity
        screened = screen_candidates(
            docs, similarity.shingle_words, similarity.fraction
        )
        self._rows = materialize(
            screened.withColumn("row", monotonically_increasing_id())
        )
        sort_key = struct(
            isnull("identity.doc_id"), "identity.doc_id", "identity.text_hash", "row"
        )
        self._sets = materialize(
            self._rows.filter(col("set_digest").isNotNull())
            .groupBy("set_digest", "n_shingles")
            .agg(
                F.min(sort_key).alias("first"),
                count("*").alias("copies"),
                first("shared").alias("shared"),
            )
            .withColumn("node", col("first.row"))
        )
        ordered = materialize(order_by_frequency(self._sets, similarity.fraction))
        members = ordered.withColumn(
            "bucket", explode(array_distinct("prefix_buckets"))
        )
        block_counts = members.groupBy("bucket").agg(
            self._strips_for(lit(True)).alias("strips")
        )
        self._crowded = materialize(block_counts.filter(col("strips") > 1))
        members = members.join(self._crowded, "bucket", "left").withColumn(
            "strips", coalesce("strips", lit(1))
        )
        self._members = members.withColumn("strip", _assign_block(col("strips")))

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, set_id`` for each input row.

        ``component_id`` is the smallest id in the connected component; ``set_id`` is the smallest with the same set.
        """
        return self._verdicts().select(
            "identity.doc_id", "n_shingles", "component_id", "set_id"
        )

    def without_near_copies(self) -> DataFrame:
        """Drop near-duplicates, keeping one row per component (the smallest id) with all of its columns."""
        return filter_kept_rows(self._docs, self._verdicts())

    def link_counts(self) -> DataFrame:
        """Return ``doc_id, n_links`` for each input row, where ``n_links`` is the number of other rows it matches.

        This verifies every match between distinct sets, so the cost is quadratic in cluster size.
        """
        counts = (
            self._join(self._all_cells(), _count_links, "node long, links long")
            .groupBy("node")
            .sum("links")
        )
        n_links = (col("copies") - 1 + coalesce("sum(links)", lit(0))).alias("n_links")
        rows = self._per_row(
            materialize(
                self._sets.join(counts, "node", "left").select("set_digest", n_links)
            )
        )
        return rows.select(
            "identity.doc_id", coalesce("n_links", lit(0)).alias("n_links")
        )

    def pairs(self) -> DataFrame:
        """Return ``set_id, other_set_id, jaccard`` once per match between distinct sets. As costly as `link_counts`."""
        links = materialize(
            self._join(
                self._all_cells(),
                _find_similar_pairs,
                "node long, other long, jaccard double",
            )
        )
        for node_col, id_col in (("node", "one"), ("other", "another")):
            ids = self._sets.select(
                col("node").alias(node_col), col("first.doc_id").alias(id_col)
            )
            links = links.join(ids, node_col)
        sorted_ids = array_sort(array("one", "another"))
        return links.select(
            sorted_ids[0].alias("set_id"),
            sorted_ids[1].alias("other_set_id"),
            "jaccard",
        )

    def _verdicts(self) -> DataFrame:
        sets = self._sets.join(self._connected(), "node", "left")
        sets = materialize(
            sets.select(
                "set_digest", "first", coalesce("component", "node").alias("component")
            )
        )
        representatives = sets.groupBy("component").agg(F.min("first").alias("leader"))
        return self._per_row(salted_join(sets, representatives, ["component"])).select(
            "identity",
            "n_shingles",
            coalesce("leader.doc_id", "identity.doc_id").alias("component_id"),
            coalesce("first.doc_id", "identity.doc_id").alias("set_id"),
            (coalesce("leader.row", "row") == col("row")).alias("kept"),
        )

    def _per_row(self, per_set: DataFrame) -> DataFrame:
        """Join the set-level columns onto every input row. They are null for rows that were screened out."""
        rows = self._rows.drop("shared")
        is_screened_out = col("set_digest").isNull()
        joined = salted_join(rows.filter(~is_screened_out), per_set, ["set_digest"])
        return joined.unionByName(
            rows.filter(is_screened_out), allowMissingColumns=True
        )

    def _connected(self) -> DataFrame:
        """Return ``node, component`` for each set that matches at least one other set."""
        block = col("strip")
        last_block = col("strips") - 1
        initial_and_own = array_append(
            sequence(lit(0), least(last_block, lit(INITIAL_PASS_BLOCKS - 1))), block
        )
        paired_blocks = when(
            block < INITIAL_PASS_BLOCKS, sequence(lit(0), last_block)
        ).otherwise(initial_and_own)
        first_pass = connected_components(
            self._join(
                _replicate_to_cells(self._members, block, paired_blocks),
                _build_spanning_forest,
                _EDGE_SCHEMA,
            )
        )
        needs_second_pass = col("strips") > INITIAL_PASS_BLOCKS + 1
        if self._crowded.filter(needs_second_pass).isEmpty():
            return first_pass
        first_pass = materialize(first_pass.select("node", "component"))
        remaining = self._members.filter(
            needs_second_pass & (block >= INITIAL_PASS_BLOCKS)
        ).join(first_pass, "node", "left")
        # Sets that only probe this bucket's index (e.g. pages sharing a template) cannot match each other here.
        is_indexed = array_position("prefix_buckets", col("bucket")) <= col(
            "indexed_length"
        )
        component = coalesce("component", when(is_indexed, col("node")).otherwise(-1))
        cells = self._across_components(
            materialize(remaining.withColumn("component", component))
        )
        cross_edges = materialize(
            self._join(
                cells,
                _build_spanning_forest,
                _EDGE_SCHEMA,
                differing=["strip", "component"],
            )
        )
        return (
            first_pass
            if cross_edges.isEmpty()
            else connected_components(cross_edges.union(first_pass))
        )

    def _all_cells(self) -> DataFrame:
        return _replicate_to_cells(
            self._members, col("strip"), sequence(lit(0), col("strips") - 1)
        )

    def _across_components(self, members: DataFrame) -> DataFrame:
        """Reassign blocks and build cells, skipping comparisons within each bucket's largest component."""
        sizes = members.groupBy("bucket", "component").count()
        largest = materialize(
            sizes.groupBy("bucket").agg(max_by("component", "count").alias("largest"))
        )
        members = members.join(largest, "bucket")
        in_largest = col("component") == col("largest")
        block_counts = self._strips_for(~in_largest).alias("outer"), self._strips_for(
            in_largest
        ).alias("inner")
        outer, inner = col("outer"), col("inner")
        members = members.join(
            materialize(members.groupBy("bucket").agg(*block_counts).filter(outer > 0)),
            "bucket",
        )
        block = when(in_largest, outer + _assign_block(inner)).otherwise(
            _assign_block(outer)
        )
        return _replicate_to_cells(
            members,
            block,
            sequence(lit(0), when(in_largest, outer).otherwise(outer + inner) - 1),
        )

    def _strips_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the sets matching ``condition``."""
        size_bytes = 8 * F.sum(when(condition, col("n_shingles")))
        return ceil(
            greatest(
                count_if(condition) / self._similarity.sets_per_strip,
                size_bytes / BYTES_PER_BLOCK,
            )
        )

    def _join(
        self,
        cells: DataFrame,
        result_fn: _Report,
        schema: str,
        differing: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``result_fn`` to each cell, pairing only sets that differ in the ``differing`` columns."""
        threshold = self._similarity.fraction

        def join_cell(sets: pa.Table) -> pa.Table:
            sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
            keys, offsets = unpack(sets["keys"], np.uint64)
            prefixes = ranges(
                offsets[:-1], pc.list_value_length(sets["prefix_buckets"]).to_numpy()
            )
            probes = prefixes[
                pc.list_flatten(sets["prefix_buckets"]).to_numpy()
                == sets["bucket"][0].as_py()
            ]
            side_cols = (
                differing if sets["low"][0] == sets["high"][0] else ["side", *differing]
            )
            cell = Cell(keys, offsets, sets["n_shingles"].to_numpy(), threshold)
            return result_fn(
                sets, cell, probes, [sets[name].to_numpy() for name in side_cols]
            )

        # Use a fixed partition count because a cell's cost is not proportional to its size in bytes.
        repartitioned = cells.repartition(
            get_shuffle_partitions(cells), "bucket", "low", "high"
        )
        return repartitioned.groupBy("bucket", "low", "high").applyInArrow(
            join_cell, schema
        )


def _assign_block(block_count: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), block_count)


def _replicate_to_cells(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each set to every cell that pairs its ``block`` with a block in the ``paired_blocks`` array."""
    replicated = members.withColumn("side", block).withColumn(
        "facing", explode(paired_blocks)
    )
    return replicated.withColumns(
        {"low": least("side", "facing"), "high": greatest("side", "facing")}
    )


def _build_spanning_forest(
    sets: pa.Table, cell: Cell, probes: np.ndarray, sides: list[np.ndarray]
) -> pa.Table:
    """Return an edge from each matched set to the smallest node reachable from it within the cell."""
    nodes = sets["node"].to_numpy()
    tree_ids = cell.trees(probes, sides)
    min_nodes = np.full(len(nodes), nodes.max())
    np.minimum.at(min_nodes, tree_ids, nodes)
    return pa.table({"src": nodes, "dst": min_nodes[tree_ids]}).filter(
        nodes != min_nodes[tree_ids]
    )


def _count_links(
    sets: pa.Table, cell: Cell, probes: np.ndarray, sides: list[np.ndarray]
) -> pa.Table:
    copies = sets["copies"].to_numpy()
    counts = np.zeros(len(sets), np.int64)
    for member, neighbors, _ in cell.links(probes, sides):
        counts[member] += copies[neighbors].sum()
        counts[neighbors] += copies[member]
    return pa.table({"node": sets["node"], "links": counts}).filter(counts > 0)


def _find_similar_pairs(
    sets: pa.Table, cell: Cell, probes: np.ndarray, sides: list[np.ndarray]
) -> pa.Table:
    nodes = sets["node"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    matches = [np.broadcast_arrays(*link) for link in cell.links(probes, sides)]
    members, neighbors, overlaps = np.hstack([np.zeros((3, 0), np.int64), *matches])
    jaccard = overlaps / (sizes[members] + sizes[neighbors] - overlaps)
    return pa.table(
        {"node": nodes[members], "other": nodes[neighbors], "jaccard": jaccard}
    )
