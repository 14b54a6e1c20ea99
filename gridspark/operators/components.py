"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never increases. An edge always points from a ``node`` to a ``root`` with a smaller id.
"""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least
from pyspark.sql.pandas.types import to_arrow_schema

from gridspark.operators.joins import join_lookup
from gridspark.storage.scratch import materialize_as_parquet

EDGES_PER_TASK = 250_000


def connected_components(
    df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum id in its component as ``root``.

    Root nodes have no row of their own.
    """
    id_columns = df.columns
    edges = df.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    while True:
        edges = materialize_as_parquet(edges.where("node != root").distinct())
        num_tasks = edges.count() // edges_per_task + 1
        edges = materialize_as_parquet(
            _merge_local_components(edges.coalesce(num_tasks), edges_per_task)
        )
        if num_tasks == 1 or _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    joined = join_lookup(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that root."""
    joined = join_lookup(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def _merge_local_components(edges: DataFrame, batch_size: int) -> DataFrame:
    """Run union-find on each partition in batches of ``batch_size`` edges. This map-side combine saves iterations."""
    schema = to_arrow_schema(edges.schema)

    def union_find(pairs) -> pa.RecordBatch:
        parent = {}

        def find(node):
            while (parent_node := parent.get(node, node)) != node:
                parent[node] = parent.get(parent_node, parent_node)
                node = parent[node]
            return node

        for pair in pairs:
            low, high = sorted(map(find, pair))
            if low != high:
                parent[high] = low
        nodes = list(parent)
        return pa.record_batch([nodes, list(map(find, nodes))], schema=schema)

    def process_partition(batches):
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        return map(union_find, batched(pairs, batch_size))

    return edges.mapInArrow(process_partition, edges.schema)
