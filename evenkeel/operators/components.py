"""Connected components of a graph whose nodes are 64-bit ids.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until each component is a star around its smallest
node, which takes a logarithmic number of iterations even for long chains. Before each iteration,
every task applies path compression to its local edges, much like a map-side combine.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from evenkeel.operators.joins import lookup_join
from evenkeel.sizing import hot_key_rows, input_rows
from evenkeel.workspace import materialize

_BATCHES_PER_CHUNK = 100
_EDGES_PER_HOT_KEY_ROW = 10


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return one ``(node, root)`` row for every node that is connected to a smaller one.

    ``root`` is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    links = edges.filter(f"`{source}` != `{target}`").selectExpr(
        f"bigint(greatest(`{source}`, `{target}`)) AS node",
        f"bigint(least(`{source}`, `{target}`)) AS root",
    )
    while True:
        deduplicated = materialize(links.distinct(), "component-links")
        links = materialize(_compress_paths(deduplicated), "component-links")
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links), "component-links"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node pointing to a root appears in no other edge."""
    endpoints = links.selectExpr(
        "inline(array((node AS id, 1 AS points), (root AS id, 0 AS points)))"
    )
    violates_star = expr("max(points) = 1 AND count(*) > 1 AS tangled")
    return endpoints.groupBy("id").agg(violates_star).filter("tangled").isEmpty()


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(expr("min(root) AS smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(links, _smallest_neighbours(links), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _compress_paths(links: DataFrame) -> DataFrame:
    """Run union-find on bounded chunks of edges, replacing each with stars over the same nodes.

    Fuller chunks mean fewer iterations, so the input is coalesced to about one chunk per task.
    """
    chunk_rows = hot_key_rows(links.sparkSession) * _EDGES_PER_HOT_KEY_ROW

    def build_star_forest(chunk: pa.Table) -> pa.RecordBatch:
        ids, endpoints = np.unique([chunk["node"], chunk["root"]], return_inverse=True)
        parent = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
        is_non_root = ids[parent] != ids
        return pa.record_batch(
            {"node": ids[is_non_root], "root": ids[parent][is_non_root]}
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(batch_group)
            for start in range(0, table.num_rows, chunk_rows):
                yield build_star_forest(table.slice(start, chunk_rows))

    n_partitions = 1 + input_rows(links) // chunk_rows
    return links.coalesce(n_partitions).mapInArrow(
        compress_partition, "node bigint, root bigint"
    )
