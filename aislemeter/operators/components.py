"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)

from aislemeter.operators.skew import balanced_rows_per_task, salted_join
from aislemeter.sources.scratch import materialize

EDGES_PER_TASK = 100_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find within a task. `labels[i]` is the smallest node known to be connected to node i.

    Return the updated labels after adding the edges between `left` and `right`.
    """
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("node"))
        for name in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _resolve_final_leaders(edges: DataFrame) -> DataFrame:
    """Assign one leader per component of the remaining edges, in a single task."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = pa.Table.from_batches(list(batches))
        node_ids = (
            endpoints["name"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        first_indices = np.unique(node_ids, return_index=True)[1]
        labels = merge_labels(
            np.arange(len(first_indices)), node_ids[::2], node_ids[1::2]
        )
        nodes = endpoints["node"].take(first_indices)
        yield from pa.table({"node": nodes, "leader": nodes.take(labels)}).to_batches()

    nodes = edges.coalesce(1).select(explode(array("a", "b")).alias("node"))
    keyed_nodes = nodes.withColumn("name", to_json(array("node")))
    return keyed_nodes.mapInArrow(
        label_components, nodes.withColumn("leader", col("node")).schema
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, rows_per_split: int
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = salted_join(
        df,
        leaders.toDF(column, "_leader"),
        [column],
        df.columns,
        "left",
        rows_per_split,
    )
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the two-column `edges` to the representative node of its `component`.

    Each iteration contracts every node into its leader, removing a roughly constant fraction of the nodes for any
    topology. Even a long chain therefore needs only O(log n) progressively smaller iterations. Once at most
    `edges_per_task` edges remain, a single task resolves them. `edges` is read repeatedly and should be materialized.
    """
    edges = edges.toDF("a", "b")
    rows_per_split = balanced_rows_per_task(edges)
    leader_maps = []
    for seed in count():
        leader_maps.append(materialize(_select_leaders(edges, seed), "leaders"))
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leader_maps[-1], rows_per_split),
            "b",
            leader_maps[-1],
            rows_per_split,
        )
        undirected = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(undirected.filter(col("a") != col("b")).distinct(), "edges")
        if (edge_count := edges.count()) <= edges_per_task:
            break

    components = (
        materialize(_resolve_final_leaders(edges), "leaders")
        if edge_count
        else leader_maps.pop()
    )
    while leader_maps:
        components = _replace_with_leaders(
            leader_maps.pop(), "leader", components, rows_per_split
        )
    return components.toDF("node", "component")
