"""Iterative graph algorithms built on joins and aggregations. Each pass is staged to truncate its lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.relational import join_skewed, alias_columns
from sheetmill.scratch import stage, staging, make_iterative_stager

STEPS_PER_PASS = 5
MAX_SHORTCUTS_PER_NODE = 16
# Shortcuts along a cycle would double in length indefinitely; this cap prevents integer overflow in depths.
MAX_SHORTCUT_LENGTH = 1 << 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``src``, ``dst``) to its component's minimum node, the ``root``.

    Roots and isolated nodes have no output row. Implements the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never grows, and a chain converges in a logarithmic number of passes.
    """
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    )
    stage_iteration = make_iterative_stager()
    links = stage_iteration(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(links):
        links = stage_iteration(_small_star(_large_star(links)))
    return links


def hop_distances(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum hops over directed edges (``src``, ``dst``) from any seed ``node`` to each reachable node.

    Distances are relaxed until convergence. Each pass starts from the frontier of most recently improved nodes
    and writes only the nodes it improves. Breadth-first search would need one step per hop, so each pass also
    joins the longest shortcuts so far into shortcuts of twice the length, letting a chain converge in a
    logarithmic number of passes. Shortcuts are only an optimization: the edges alone give the exact result.
    """
    seed_distances = seeds.select(
        "node", *alias_columns(depth=F.lit(0), improved=F.lit(True))
    ).distinct()
    with staging() as stage_temp:
        shortcuts = longest_shortcuts = stage_temp(
            edges.filter(F.col("src") != F.col("dst"))
            .join(seeds.select(F.col("node").alias("dst")), "dst", "left_anti")
            .select("src", "dst", F.lit(1).alias("hops"))
            .distinct()
        )
        # Edges into the seeds were removed, so the seeds are only needed for the first hop.
        frontier, visited = _relax_distances(seed_distances, shortcuts).filter(
            "improved"
        ), seed_distances.limit(0)
        while True:
            for _ in range(STEPS_PER_PASS):
                frontier = _filter_improved_distances(
                    visited, _relax_distances(frontier, shortcuts)
                )
            frontier = stage_temp(frontier)
            frontier, visited = frontier.filter("improved"), visited.unionByName(
                frontier.filter(~F.col("improved"))
            )
            if frontier.isEmpty():
                return stage(
                    seed_distances.unionByName(visited)
                    .groupBy("node")
                    .agg(F.min("depth").alias("depth"))
                )
            if not longest_shortcuts.isEmpty():
                longest_shortcuts = stage_temp(_double_shortcuts(longest_shortcuts))
                shortcuts = shortcuts.unionByName(longest_shortcuts)


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the minimum neighbour of its root."""
    joined = join_skewed(
        links, _get_min_roots(links).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's minimum root."""
    node_to_link = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_skewed(links, _get_min_roots(links), ["node"])
        .select(*alias_columns(node=node_to_link, root=F.col("least")))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing link."""
    degrees = _compute_degrees(links, "node", "root")
    return degrees.filter(
        (F.col("leaving") > 0) & (F.col("leaving") + F.col("entering") > 1)
    ).isEmpty()


def _compute_degrees(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = edges.select(F.posexplode(F.array(src, dst)).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        *alias_columns(leaving=F.count_if(F.col("end") == 0), entering=F.sum("end"))
    )


def _filter_improved_distances(visited: DataFrame, frontier: DataFrame) -> DataFrame:
    known_distances = visited.select(
        *alias_columns(known_node=F.col("node"), known_depth=F.col("depth"))
    )
    not_improved = (F.col("node") == F.col("known_node")) & (
        F.col("depth") >= F.col("known_depth")
    )
    return frontier.join(known_distances, not_improved, "left_anti")


def _relax_distances(frontier: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Propagate depths from newly improved nodes along their shortcuts, keeping the minimum depth per node."""
    depth = F.col("depth")
    current = F.struct("node", depth, depth.alias("held"))
    candidate = F.struct(
        *alias_columns(
            node=F.col("dst"), depth=depth + F.col("hops"), held=F.lit(None).cast("int")
        )
    )
    return (
        frontier.join(
            shortcuts, (F.col("node") == F.col("src")) & F.col("improved"), "left"
        )
        .select(F.inline(F.array(current, candidate)))
        .filter(depth.isNotNull())
        .groupBy("node")
        .agg(
            *alias_columns(
                depth=F.min(depth), improved=~F.min(depth).eqNullSafe(F.min("held"))
            )
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Self-join shortcuts to double their length, skipping high-degree nodes to limit fan-out."""
    path_count = F.col("leaving") * F.col("entering")
    low_degree_nodes = _compute_degrees(shortcuts, "src", "dst").filter(
        path_count.between(1, MAX_SHORTCUTS_PER_NODE)
    )
    incoming = join_skewed(
        shortcuts.select("src", F.col("dst").alias("node")),
        low_degree_nodes,
        ["node"],
        "left_semi",
    )
    return (
        incoming.join(shortcuts.withColumnRenamed("src", "node"), "node")
        .filter((F.col("src") != F.col("dst")) & (F.col("hops") < MAX_SHORTCUT_LENGTH))
        .select("src", "dst", (F.col("hops") * 2).alias("hops"))
        .distinct()
    )
