"""Iterative graph algorithms over ids. Each iteration is materialized to the shared folder."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, min_by, nvl

from ringwright.functions.topology import find_components
from ringwright.operators.ordering import top_n_per_group
from ringwright.operators.skew import balanced_join, estimate_hot_keys
from ringwright.sources.scratch import materialize

# Number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100

# Centre search limits: nodes processed per task, and preceding neighbours collected per node.
SLICE_NODES = 250_000
LISTED_NEIGHBOURS = 32

# Ordered so that a node's state is _CENTRE minus the maximum state of its preceding neighbours.
_MEMBER, _UNDECIDED, _CENTRE = 0, 1, 2


def _find_chunk_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node of its local component, for each bounded chunk of edges."""
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        hashes = np.zeros(len(nodes), np.int64)
        hashes[node_indices] = np.concatenate(
            [batch[f"draw_{side}"] for side in "ab" for batch in chunk]
        )

        # Renumber nodes by ascending hash so that each component's smallest index is its leader.
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[node_indices].reshape(2, -1)
        leader = hash_order[find_components(len(nodes), a, b)[0]]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "leader": nodes.take(leader),
                "draw": hashes[leader],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the ``leader`` of its connected component.

    Uses randomised contraction: each iteration merges nodes into ones with a lower hash, leaving at most
    three quarters of the nodes on average (Boegeholz et al., "In-database connected component analysis",
    2020). Each task fully resolves its local components, which eliminates most iterations.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    leader_maps = []
    node_type = edges.schema["a"].dataType.simpleString()
    for seed in count():
        hashed = edges.selectExpr(
            "a", "b", *(f"xxhash64({seed}, {side}) AS draw_{side}" for side in "ab")
        )
        candidates = hashed.mapInArrow(
            _find_chunk_leaders, f"node {node_type}, leader {node_type}, draw bigint"
        )
        leaders = materialize(
            candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader")),
            "leaders",
        )
        leader_maps.append(leaders)

        hot_nodes = estimate_hot_keys(
            edges.selectExpr("explode(array(a, b)) AS node"), ["node"]
        )
        for side in "ab":
            edges = balanced_join(
                edges, leaders.toDF(side, f"new_{side}"), [side], hot=hot_nodes
            )
        contracted = edges.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.distinct(), "edges")
        if edges.isEmpty():
            break

    # Propagate labels back through the iterations: each node inherits the final leader of its merge target.
    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = balanced_join(
            leader_map, labels.toDF("leader", "later"), ["leader"], "left"
        )
        labels = materialize(
            joined.selectExpr("node", "nvl(later, leader) AS leader"), "leaders"
        )
    return labels


def named_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` (its smallest ``node``) and that component's ``size`` (total ``weight``)."""
    labelled = nodes.join(connected_components(edges), "node", "left").withColumn(
        "leader", nvl("leader", "node")
    )
    labelled = materialize(labelled, "components")
    totals = labelled.groupBy("leader").agg(
        F.min("node").alias("component"), F.sum("weight").alias("size")
    )
    return balanced_join(labelled, totals, ["leader"]).drop("leader")


def _resolve_partition_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's centres, resolving nodes in order. Nodes that depend on other partitions stay undecided."""
    if not (batches := list(batches)):
        return
    nodes = pa.concat_batches(batches)
    # Neighbours outside the partition map to a trailing sentinel index, which stays undecided.
    predecessors = (
        pc.index_in(nodes["earlier"].flatten(), nodes["node"])
        .fill_null(len(nodes))
        .to_numpy()
    )
    min_state = np.where(
        nodes["has_more"].to_numpy(zero_copy_only=False), _UNDECIDED, _MEMBER
    )
    state = np.append(_CENTRE - min_state, _UNDECIDED)
    offsets = nodes["earlier"].offsets.to_numpy()
    for node in np.flatnonzero(np.diff(offsets)):
        state[node] = _CENTRE - state[
            predecessors[offsets[node] : offsets[node + 1]]
        ].max(initial=min_state[node])
    yield nodes.select(["node"]).filter(state[:-1] == _CENTRE)


def find_confirmed_centres(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` confirmed as a centre because none of its preceding neighbours can be one.

    The materialized ``nodes`` are ordered by ``tag``, a struct whose last field is ``node``. Edges have
    ``tag_a`` and ``tag_b``, and only the first few per node are shuffled. Nodes are processed in as few
    bounded-size range partitions as possible, and the first node is always resolved.
    """
    directed = edges.selectExpr(
        "greatest(tag_a, tag_b) AS tag", "least(tag_a, tag_b) AS earlier"
    )
    grouped = top_n_per_group(
        directed, ["tag"], ["earlier"], LISTED_NEIGHBOURS
    ).groupBy("tag")
    adjacency = nodes.join(
        grouped.agg(collect_list("earlier.node").alias("earlier")), "tag", "left"
    ).selectExpr(
        "tag",
        "tag.node",
        "nvl(earlier, array()) AS earlier",
        f"size(earlier) <=> {LISTED_NEIGHBOURS} AS has_more",
    )
    partitioned = materialize(adjacency, "first-neighbours").repartitionByRange(
        nodes.count() // SLICE_NODES + 1, "tag"
    )
    return (
        partitioned.sortWithinPartitions("tag")
        .drop("tag")
        .mapInArrow(_resolve_partition_nodes, "node string")
    )


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to each ``node`` of a forest, given its ``parent`` (null for roots).

    Pointer jumping doubles the distance covered in each iteration, so deep trees need few iterations.
    """
    initial_cols = [
        "nvl(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS done",
    ]
    paths = materialize(nodes.selectExpr("*", *initial_cols), "ancestors")
    while not (pending := paths.filter("NOT done")).isEmpty():
        ancestors = paths.selectExpr(
            "node AS root", "root AS higher", "depth AS steps", "done AS arrived"
        )
        advanced = balanced_join(pending, ancestors, ["root"]).selectExpr(
            *nodes.columns,
            "higher AS root",
            "depth + steps AS depth",
            "arrived AS done",
        )
        paths = materialize(paths.filter("done").unionByName(advanced), "ancestors")
    return paths.drop("done")
