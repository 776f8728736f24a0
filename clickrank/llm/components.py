"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Between steps, each task contracts bounded blocks of its edges into stars. This preserves
connectivity, drops redundant edges and shortens paths, so the algorithm converges in fewer steps.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from clickrank.plans.batches import rebatch
from clickrank.plans.lineage import ScratchSpace
from clickrank.plans.lookup import salted_join

# Contracting a block uses about 100 bytes of memory per edge.
EDGES_PER_BLOCK = 2**20


def connected_components(
    links: DataFrame, *, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the smallest reachable ``root`` of each ``node``, given (``high``, ``low``) edges.

    The number of steps is logarithmic in component size, and no step increases the edge count.
    Minima are aggregated map-side and high-degree nodes are salted, so a component of any size is
    distributed across many tasks. Each step's edges are written to the shared directory.
    """
    scratch = ScratchSpace(links.sparkSession)
    links = scratch.write("0", _contract_edges(links, block_links))
    for step in count(1):
        if _is_star_forest(links):
            break
        star_op = _large_star if step % 2 else _small_star
        links = scratch.write(str(step), _contract_edges(star_op(links), block_links))
        scratch.release(str(step - 1))
    roots_df = links.select("low").distinct().select("low", "low")
    return links.union(roots_df).toDF("node", "root")


def _contract_edges(links: DataFrame, block_links: int) -> DataFrame:
    """Contract and deduplicate edges, preserving the connected components.

    Rebalancing splits the skewed partitions of high-degree nodes.
    """
    rebalanced_df = links.select("high", "low").hint("rebalance", "high")
    return rebalanced_df.mapInArrow(
        partial(_contract_blocks, size=block_links), rebalanced_df.schema
    ).distinct()


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Connect each node in a block to the smallest node reachable within that block."""
    for block in rebatch(batches, size):
        nodes, endpoints = np.unique(
            np.stack([block["high"], block["low"]]), return_inverse=True
        )
        parents = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        leaves = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch({"high": nodes[leaves], "low": nodes[parents[leaves]]})


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf whose only edge is to a root."""
    endpoints_df = links.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_high = 1 AND links > 1").count() == 0


def _min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _min_neighbors(links).withColumnRenamed("high", "low")
    joined_df = salted_join(links, min_neighbors_df, ["low"])
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined_df = salted_join(links, _min_neighbors(links), ["high"], "inner")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("least").alias("low"))
