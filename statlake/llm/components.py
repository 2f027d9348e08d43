"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.operators.grouping import stage

LINKS_AT_ONCE = 1 << 20


def _joined_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by one link from each node to the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    def stars() -> pa.RecordBatch:
        found = [(node, root(node)) for node in parent if root(node) != node]
        parent.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([r for _, r in found], pa.int64())], names=["a", "b"])

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        if len(parent) >= LINKS_AT_ONCE:
            yield stars()
    if parent:
        yield stars()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) for every node of the links ``a`` - ``b``.

    Each task first unites its own links by union-find.  What is left is
    settled in rounds: every node takes the smallest label among its
    neighbours and then that label's own label, so long chains shrink fast.
    Rounds end when no label changes.  A node without links is not returned.
    """
    stars = stage(links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(
        _joined_roots, "a long, b long"))
    both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        lowest = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("near")))
        joined = labels.join(lowest, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("top"))
        after = stage(joined.join(above, "label", "left").select(
            "node", "before", F.coalesce(F.least("label", "top"), F.col("label")).alias("component")))
        labels = after.select("node", "component")
        if after.filter("before != component").isEmpty():
            return labels
