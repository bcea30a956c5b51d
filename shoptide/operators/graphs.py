"""Join-based graph algorithms. Steps are checkpointed to shared storage, so a lost executor costs only one step."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.workspace import staged

# A contracted graph with at most this many edges is finished in a single task. Disabled by default.
SMALL_GRAPH_EDGES = 0
# A Markov chain within these state and transition limits is solved directly as a linear system.
SMALL_CHAIN_STATES = 4_000
SMALL_CHAIN_TRANSITIONS = 1_000_000

_CHECKPOINT_INTERVAL = 5
_CONVERGENCE_TOLERANCE = 1e-12


def connected_components(
    edges: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with a ``root`` that identifies its component.

    The graph is contracted until no edges remain: every node merges into the lowest-hash node among itself and its
    neighbours. Each step removes a constant fraction of the nodes regardless of topology, so long paths take few
    steps, and a high-degree node costs one aggregation (randomised contraction: Bögeholz, Brand and Todor, 2020).
    To save steps, the graph is finished in a single task once at most ``small_graph_edges`` edges remain.
    """
    mappings = []
    for step in count():
        edges = staged(edges.where(F.col("a") != F.col("b")).distinct(), "edges")
        if (num_edges := edges.count()) <= small_graph_edges:
            break
        endpoints = F.explode(F.array("a", "b")).alias("node")
        min_endpoint = F.least(
            *[
                F.struct(F.xxhash64(F.lit(step), name), F.col(name).alias("end"))
                for name in "ab"
            ]
        )
        mapping = (
            edges.select(endpoints, "a", "b")
            .groupBy("node")
            .agg(F.min(min_endpoint)["end"].alias("root"))
        )
        mappings.append(staged(mapping, "merges"))
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    if num_edges:
        roots = _small_graph_components(edges)
    else:
        roots = (
            mappings.pop() if mappings else edges.select("a", "b").toDF("node", "root")
        )
    for mapping in reversed(mappings):
        roots = _replace_with_roots(mapping, "root", roots)
    return roots


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = join_dimension(
        df,
        roots.select(F.col("node").alias(column), F.col("root").alias("_root")),
        column,
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(df.columns)


def _small_graph_components(edges: DataFrame) -> DataFrame:
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(pd.concat([edges_pdf["a"], edges_pdf["b"]]))
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pd.DataFrame({"node": nodes, "root": nodes[parent]})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInPandas(
        union_find, f"node {node_type}, root {node_type}"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` (a string id).

    ``edges`` must hold distinct edges with ``source``, ``target`` and ``weight``. Dangling nodes distribute their
    scores evenly over all nodes. A virtual node holds their total: it receives a copy of every edge into a dangling
    node and has an edge to every node. Each iteration then needs only one join and one aggregation.
    """
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))
    # Prefix every node id to reserve the empty string for the virtual node.
    virtual_node, prefix = F.lit(""), F.lit(":")
    nodes = nodes.select(F.concat(prefix, "node").alias("target"))
    edges = edges.withColumns(
        {name: F.concat(prefix, name) for name in ("source", "target")}
    )

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    real_edges = join_dimension(edges, out_weights, "source").withColumn(
        "share", F.col("weight") / F.col("outflow")
    )
    virtual_edges = nodes.withColumns(
        {
            "source": virtual_node,
            "share": F.lit(1 / num_nodes),
            "even": F.lit(1 / num_nodes),
        }
    )
    non_dangling = out_weights.select(
        F.col("source").alias("target"), F.lit(True).alias("leads_on")
    )
    transitions = join_dimension(
        union_by_name([real_edges, virtual_edges]), non_dangling, "target"
    )
    targets = F.when(F.col("leads_on"), F.array("target")).otherwise(
        F.array("target", virtual_node)
    )
    transitions = transitions.select(
        "source",
        F.explode(targets).alias("target"),
        "share",
        F.zeroifnull("even").alias("even"),
    )
    transitions = staged(transitions, "flows")

    scores = transitions.groupBy(F.col("target").alias("source")).agg(
        F.sum("even").alias("score")
    )
    next_score = F.sum(
        damping * F.col("share") * F.zeroifnull("score") + (1 - damping) * F.col("even")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = staged(scores, "scores")
        scores = (
            join_dimension(transitions, scores, "source")
            .groupBy("target")
            .agg(next_score)
            .toDF("source", "score")
        )
    return scores.where(F.col("source") != virtual_node).select(
        F.substr("source", F.lit(2)).alias("node"), "score"
    )


def absorption_probabilities(
    transitions: DataFrame, goal: str, small_chain_states: int = SMALL_CHAIN_STATES
) -> DataFrame:
    """Compute the probability (``chance``) of reaching ``goal`` from each ``state`` of each Markov ``chain``.

    ``transitions`` holds the probability (``share``) of moving from a state to each ``target``. Any remaining
    probability exits the chain, and a state that always exits has a null target. Small chains are solved directly,
    and larger ones iteratively.
    """
    sizes = transitions.groupBy("chain").agg(
        F.count_distinct("state").alias("states"), F.count("*").alias("moves")
    )
    large_chains = sizes.where(
        (F.col("states") > small_chain_states)
        | (F.col("moves") > SMALL_CHAIN_TRANSITIONS)
    ).select("chain")
    if large_chains.isEmpty():
        return _solve_chains_directly(transitions, goal)
    solved = _solve_chains_directly(
        transitions.join(large_chains, "chain", "left_anti"), goal
    )
    return solved.unionByName(
        _solve_chains_iteratively(
            staged(
                transitions.join(large_chains, "chain", "left_semi"), "large-chains"
            ),
            goal,
        )
    )


def _solve_chains_directly(transitions: DataFrame, goal: str) -> DataFrame:
    def solve_chain(chain: pd.DataFrame) -> pd.DataFrame:
        states = pd.Index(sorted(chain["state"].unique()))
        edges = chain[chain["target"].notna() & (chain["state"] != goal)]
        transition_matrix = np.zeros((len(states), len(states)))
        transition_matrix[
            states.get_indexer(edges["state"]), states.get_indexer(edges["target"])
        ] = edges["share"]
        # Exclude states that can't reach the goal from the linear system, so that their probability is exactly 0.
        is_goal = can_reach = frontier = np.asarray(states == goal)
        while frontier.any():
            frontier = transition_matrix[:, frontier].any(axis=1) & ~can_reach
            can_reach = can_reach | frontier
        probs = np.zeros(len(states))
        probs[can_reach] = np.linalg.solve(
            np.eye(can_reach.sum()) - transition_matrix[can_reach][:, can_reach],
            is_goal[can_reach],
        )
        probs[is_goal] = 1.0
        return pd.DataFrame(
            {
                "chain": chain["chain"].iloc[0],
                "state": states,
                "chance": probs.clip(0, 1),
            }
        )

    return transitions.groupBy("chain").applyInPandas(
        solve_chain, "chain STRING, state STRING, chance DOUBLE"
    )


def _solve_chains_iteratively(transitions: DataFrame, goal: str) -> DataFrame:
    """Iterate until ``open``, the probability of having neither reached the goal nor exited, is within tolerance."""
    is_goal = F.col("state") == goal
    probs = transitions.select("chain", "state").distinct()
    probs = probs.withColumns(
        {"chance": is_goal.cast("double"), "open": (~is_goal).cast("double")}
    )

    def propagate(column: str, goal_value: float) -> Column:
        return (
            F.when(is_goal, goal_value)
            .otherwise(F.sum(F.col("share") * F.zeroifnull(column)))
            .alias(column)
        )

    while not probs.where(F.col("open") > _CONVERGENCE_TOLERANCE).isEmpty():
        for _ in range(_CHECKPOINT_INTERVAL):
            joined = join_dimension(
                transitions,
                probs.withColumnRenamed("state", "target"),
                ["target", "chain"],
            )
            probs = joined.groupBy("chain", "state").agg(
                propagate("chance", 1.0), propagate("open", 0.0)
            )
        probs = staged(probs, "walks")
    return probs.drop("open")
