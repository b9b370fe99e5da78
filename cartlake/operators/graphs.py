"""PageRank and connected components over ``src, dst`` edge lists. No vector or graph is collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cartlake.operators.skew import HotKeys, repeated_join, salted_join
from cartlake.scratch import IterationState, materialize

ITERATIONS_PER_CHECK = 7
ID_ORDERED_PASSES = 3


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank as ``node, score``, following edges by ``weight`` and teleporting from dangling nodes.

    The scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``. If an estimate's
    ``visits - damping * inflow(visits)`` lies between a and b at every node, the estimate lies between a and b
    times the solution at every node. The loop uses this bound to run until every score is guaranteed to be within
    a relative ``tolerance`` of its limit. Both inputs should be cheap to read.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance above 0."
        )
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = salted_join(edges, out_weights, ["src"]).select(
        "src", "dst", (damping * col("weight") / col("outgoing")).alias("chance")
    )
    # A zero-probability self-loop keeps each node in the result and carries its previous value forward.
    self_loops = nodes.select(
        col("node").alias("src"), col("node").alias("dst"), lit(0.0).alias("chance")
    )
    visits = (1 + F.sum(col("chance") * col("visits"))).alias("visits")
    previous_visits = F.max(when(col("src") == col("dst"), col("visits"))).alias(
        "previous"
    )
    teleport_mass = col("previous") - (col("visits") - 1)

    ranks = nodes.select("node", lit(1 / (1 - damping)).alias("visits"))
    iteration_state = IterationState()
    with repeated_join(
        materialize(transitions.unionByName(self_loops)), "src"
    ) as join_transitions:
        while True:
            for _ in range(ITERATIONS_PER_CHECK):
                contributions = join_transitions(
                    ranks.select(col("node").alias("src"), "visits")
                )
                ranks = contributions.groupBy(col("dst").alias("node")).agg(
                    visits, previous_visits
                )
            ranks = iteration_state.advance(ranks)
            min_mass, max_mass, mean_mass, total_visits = ranks.agg(
                F.min(teleport_mass),
                F.max(teleport_mass),
                avg(teleport_mass),
                F.sum("visits"),
            ).first()
            if total_visits is None or max(max_mass, 1) <= min(min_mass, 1) * (
                1 + tolerance
            ):
                return ranks.select(
                    "node", (col("visits") / lit(total_visits)).alias("score")
                )
            # Rescale to correct for mass lost at dangling nodes, which plain iteration would do only slowly.
            ranks = ranks.withColumn("visits", col("visits") / mean_mass)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for each node with an edge to another. A component's id is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    smallest hash, until no edge is left. Each pass removes a roughly constant fraction of the nodes, so even a long
    chain needs only a logarithmic number of passes, and each pass has fewer edges than the one before. The first
    passes order by id instead of by hash, which contracts a star centred on its smallest node in one pass.
    """
    contractions: list[tuple[DataFrame, int]] = []
    while True:
        edges = materialize(_symmetrize_edges(edges))
        num_edges = edges.count()
        if contractions and num_edges == 0:
            break
        hot_nodes = HotKeys.find(edges, ["src"], at_most=num_edges)
        mapping = materialize(
            _compute_contraction_mapping(edges, hot_nodes, seed=len(contractions))
        )
        contractions.append((mapping, num_edges))
        edges = _relabel_nodes(
            _relabel_nodes(
                edges.filter(col("src") < col("dst")), "src", mapping, hot_nodes
            ),
            "dst",
            mapping,
            hot_nodes,
        )

    roots, _ = contractions.pop()
    for mapping, num_edges in reversed(contractions):
        roots = _relabel_nodes(
            mapping, "into", roots, HotKeys.find(mapping, ["into"], at_most=num_edges)
        )
    roots = materialize(roots)
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(roots, components, ["into"]).select("node", "component", "size")


def _compute_contraction_mapping(
    edges: DataFrame, hot_nodes: HotKeys, seed: int
) -> DataFrame:
    """Map each ``node`` to its merge target, ``into``, by taking two hops towards the smallest id or hash.

    Two hops need about half as many passes as one.
    """
    candidates = edges.select(
        col("src").alias("node"), explode(array("src", "dst")).alias("into")
    )
    representative = (
        F.min("into")
        if seed < ID_ORDERED_PASSES
        else min_by("into", xxhash64("into", lit(seed)))
    )
    one_hop = candidates.groupBy("node").agg(representative.alias("into"))
    return _relabel_nodes(one_hop, "into", one_hop, hot_nodes)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.select(
        inline(array(struct("src", "dst"), reversed_edge))
    ).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets, leaving unmapped nodes unchanged."""
    targets = mapping.select(col("node").alias(column), col("into").alias("target"))
    return (
        hot_nodes.join(df, targets, [column], "left")
        .withColumn(column, coalesce("target", column))
        .drop("target")
    )
