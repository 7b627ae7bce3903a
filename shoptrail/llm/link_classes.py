"""Connected components of a similarity graph, with edges contracted within each task before any distributed merge."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from shoptrail.operators.components import connected_components
from shoptrail.workspace import materialize

LINKS_PER_BATCH = 1_000_000


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _contract_edges(links):
    nodes, endpoints = np.unique(
        [links["one"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {"node": nodes, "component": nodes[label_components(len(nodes), *endpoints)]}
    )


def link_classes(links: DataFrame, n_links: int) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the lowest node in that component.

    ``links`` is a two-column edge list of about ``n_links`` rows. Self-loops are ignored. The remaining edges are
    hash-partitioned into bounded batches by their first node, which must not have a high degree. Each batch is
    contracted to one edge per node. If there are multiple batches, distributed connected components merges them.
    """
    n_batches = max(1, math.ceil(n_links / LINKS_PER_BATCH))
    batched = (
        links.toDF("one", "other")
        .filter("one != other")
        .withColumn("batch", pmod(xxhash64("one"), n_batches))
    )
    components = batched.groupBy("batch").applyInArrow(
        _contract_edges, "node bigint, component bigint"
    )
    if n_batches > 1:
        merged = connected_components(components)
        components = merged.union(merged.select("component", "component").distinct())
    return materialize(components, "components")
