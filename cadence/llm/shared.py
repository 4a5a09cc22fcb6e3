"""Helpers of several operators: results kept on shared storage, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.session import run_folder


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared work folder and read it back.

    The rows are then computed once, outlive any executor, and are cut from their lineage.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def lowest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of `size` nodes reaches over the links (a, b)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one from every node to the smallest it reaches there."""
    for batch in batches:
        nodes, place = np.unique(np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()]), return_inverse=True)
        root = lowest_reachable(len(nodes), place[: batch.num_rows], place[batch.num_rows :])
        own = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_pydict({"a": pa.array(nodes[own]), "b": pa.array(nodes[root[own]])})


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has long columns `a` and `b`, in any direction and repetition. Returns `node` and
    `component`, one row per node that has a link to another node; an empty input gives no rows.

    Each round first contracts the links that lie in one batch of a task, then hangs every node's
    neighbours on the smallest one (first those above the node, then those below it); both keep the
    components and shorten all paths. Links stay distributed;
    only a count and a checksum of each round reach the caller. A node with very many links is an
    ordinary skewed join key, which adaptive execution splits.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = links.mapInArrow(_contract, "a long, b long")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = saved(near.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
