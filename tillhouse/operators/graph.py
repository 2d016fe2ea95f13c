"""Connected components, ancestor aggregation and subtree sums, each in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.skew import salted_join
from tillhouse.workspace import pin, release_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the minimum node of its component.

    Returns ``node`` and ``component`` for every node except those minimum nodes. Edges are rewired by
    alternating large-star and small-star steps until each component is a star around its minimum
    node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Neither step adds
    edges, and neither collects a node's neighbours in a single task.
    """
    links = edges.toDF("one", "other").filter("one != other")
    links = pin(
        links.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(links):
        previous = links
        large_star_links = pin(_large_star(links))
        links = pin(_small_star(large_star_links))
        release_checkpoints(previous, large_star_links)
    return links.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high", how="left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()


def aggregate_ancestors(
    edges: DataFrame, merge_expr: str, at_least: int = 1
) -> DataFrame:
    """Aggregate each node's ``value`` with those of all its ancestors, keeping one row per node throughout.

    ``edges`` has ``node``, ``parent`` and ``value``; a parent is null or another row's node. ``merge_expr`` is
    an associative SQL expression over ``value`` and the ancestor's value, ``above``. Each pass points every
    node at its grandparent (pointer jumping). If a path leads into a cycle, ``parent`` stays non-null: it
    is then an ancestor ``at_least`` or more steps away, and the value covers the nodes before it.
    """
    edges = pin(edges.select("node", "parent", "value"))
    hops, previous_count = 1, None
    # If no path reaches a root during a pass, all remaining paths lead into cycles.
    while (count := edges.filter("parent IS NOT NULL").count()) and (
        count != previous_count or hops < at_least
    ):
        advanced = edges.join(
            edges.toDF("parent", "onward", "above"), "parent"
        ).selectExpr("node", "onward", merge_expr)
        previous = edges
        edges = pin(edges.filter("parent IS NULL").union(advanced))
        release_checkpoints(previous)
        hops, previous_count = 2 * hops, count
    return edges


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's minimum node as ``loop``."""
    unrooted = aggregate_ancestors(edges.withColumn("value", lit(0)), "value").filter(
        "parent IS NOT NULL"
    )
    unrooted_edges = edges.join(unrooted, "node", "left_semi").withColumn(
        "value", col("node")
    )
    # After as many steps as there are nodes, every path has entered its cycle, and those starting on it have covered it.
    ancestors = aggregate_ancestors(
        unrooted_edges, "least(value, above)", at_least=unrooted.count()
    )
    cycle_nodes = ancestors.selectExpr("parent AS node").distinct()
    return ancestors.join(cycle_nodes, "node", "left_semi").selectExpr(
        "node", "value AS loop"
    )


def sum_subtrees(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """For each ``node``, sum every other column of ``amounts`` over the node and its descendants.

    Each node counts once, even in a cycle. Nodes with no amounts in their subtree are omitted. Cycles are
    first contracted to their minimum node, then each pass doubles the number of levels the sums cover.
    """
    cycle_nodes = pin(find_cycle_nodes(edges))

    def contract_cycles(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(cycle_nodes.toDF(column, "loop"), column, "left")
        return joined.withColumn(column, coalesce("loop", column)).drop("loop")

    amount_cols = [column for column in amounts.columns if column != "node"]
    sum_exprs = [F.sum(column).alias(column) for column in amount_cols]
    jumps = pin(
        contract_cycles(
            edges.filter("parent IS NOT NULL").join(cycle_nodes, "node", "left_anti"),
            "parent",
        ).select("node", "parent")
    )
    sums = pin(contract_cycles(amounts, "node").groupBy("node").agg(*sum_exprs))
    while not jumps.isEmpty():
        previous = sums, jumps
        sums = pin(
            sums.union(sums.join(jumps, "node").select("parent", *amount_cols))
            .groupBy("node")
            .agg(*sum_exprs)
        )
        jumps = pin(
            jumps.join(jumps.toDF("parent", "onward"), "parent").selectExpr(
                "node", "onward AS parent"
            )
        )
        release_checkpoints(*previous)
    contracted_node_sums = cycle_nodes.filter("node != loop").join(
        sums.withColumnRenamed("node", "loop"), "loop"
    )
    return sums.unionByName(contracted_node_sums.drop("loop"))
