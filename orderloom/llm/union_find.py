"""Connected components using union-find within tasks and pointer jumping across tasks."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize, materialize_and_count


def union_find(links: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two columns of non-null ids. In each pass, every task reduces its
    edges to a star forest, and each node is then pointed at its root's root. The first pass
    partitions edges evenly, so even a high-degree node ends up with at most one parent per task.
    Later passes partition by node, so that a node's candidate roots are merged in the same task.
    """
    forest, edge_count = materialize_and_count(links.toDF("node", "root"))
    num_tasks = max(math.ceil(edge_count / edges_per_task), 1)
    partition_cols = ["node", "root"]
    while True:
        grouped = forest.withColumn(
            "task", pmod(xxhash64(*partition_cols), num_tasks)
        ).groupBy("task")
        forest = materialize(grouped.applyInArrow(_local_union_find, forest.schema))
        if num_tasks == 1 or _is_flat(forest):
            return forest
        parents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("next_root")
        )
        new_root = coalesce("next_root", "root").alias("root")
        forest = lookup(forest, parents, "root").select("node", new_root)
        partition_cols = ["node"]


def _local_union_find(links: pa.Table) -> pa.Table:
    """Run vectorized union-find: attach roots to smaller roots, compress all paths, and repeat."""
    endpoint_ids = pa.chunked_array([*links["node"].chunks, *links["root"].chunks])
    nodes = endpoint_ids.unique().sort()
    edges = pc.index_in(endpoint_ids, nodes).to_numpy().reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(parents[non_roots])}
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    occurrences = forest.select("node").union(forest.select("root").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()
