"""Connected components of a graph whose edges point from a ``high`` node to a ``low`` node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.llm.steps import shuffle_join, materialize_to_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Two steps alternate until every component is a star. First, each task holds all outgoing edges
    of its nodes and reduces them to a spanning forest. Then pointer jumping redirects each edge to
    the parent of its ``low`` node. This halves every path, so a chain converges in logarithmically
    many iterations. The edge count never grows, and the join is salted to handle skew at roots.
    """
    while True:
        sorted_edges = edges.repartition("high").sortWithinPartitions("high")
        edges = materialize_to_scratch(
            sorted_edges.mapInArrow(_build_spanning_forests, "high long, low long")
        )
        unconverged_nodes = materialize_to_scratch(
            edges.selectExpr("stack(2, high, low, low, NULL) AS (low, parent)")
            .groupBy("low")
            .agg(F.min("parent").alias("parent"), F.count("*").alias("degree"))
            .filter("parent IS NOT NULL AND degree > 1")
        )
        if unconverged_nodes.isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        edges_with_parents = shuffle_join(
            edges, unconverged_nodes, ["low"], "left", matches="degree"
        )
        edges = edges_with_parents.selectExpr("high", "coalesce(parent, low) AS low")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`spanning_edges` to batches sorted by ``high``.

    The edges of each batch's last node are buffered, since the next batch may contain more of them.
    """
    pending_edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [pending_edges, [batch["high"].to_numpy(), batch["low"].to_numpy()]]
        )
        complete_edges, pending_edges = np.hsplit(
            edges, [np.searchsorted(edges[0], edges[0, -1])]
        )
        yield pa.record_batch(
            list(spanning_edges(*complete_edges)), names=["high", "low"]
        )
    yield pa.record_batch(list(spanning_edges(*pending_edges)), names=["high", "low"])
