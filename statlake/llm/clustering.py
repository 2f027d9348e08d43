"""Clustering vectors around centroids (Lloyd's algorithm), sharded by dimension.

Vectors are stored in blocks, and each block is cut into shards of some 32
dimensions.  A task that holds a shard needs only the same slice of the centroids.
In each round, tasks compute the part of every squared distance that their shard
contributes, ``reduceByKey`` adds the parts of each block, and the smallest sum
gives each vector its cluster.  Every shard then updates its own slice of the
centroids from the vectors of each cluster.

All numbers are integers, so the result is exact and does not depend on how the rows
are split up.  What reaches the driver is the centroids, whose size is the number
of clusters times the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.grouping import sized_for_join, stage
from statlake.sources.tables import read_input

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
SHARD_DIMENSIONS = 32
# Components are rounded down to multiples of one over this number.
STEPS = 256


def fixed_point(vectors: DataFrame, dimensions: int = DIMENSIONS, steps: int = STEPS) -> DataFrame:
    """vec_id and ``cells``, the components in whole steps, of each vector with the right number of finite components."""
    value = F.col("embedding")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter((F.size(value) == dimensions) & finite).select(
        "vec_id", F.transform(value, lambda v: F.floor(v.cast("double") * steps)).alias("cells"))


def chosen_by_hash(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The cells of ``count`` vectors, those whose id has the smallest hash, in the order of these."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.cells for row in vectors.filter("vec_id IS NOT NULL").orderBy(digest, "cells").limit(count).collect()]


def partial_distances(shard: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """What the dimensions of a shard add to the squared distance of each vector to each centroid."""
    largest = max(np.abs(shard).max(initial=0), np.abs(centroids).max(initial=0))
    # Floating-point products are faster, and exact while all sums stay below 2^53.
    kind = np.float64 if int(largest) ** 2 * shard.shape[1] < 1 << 51 else np.int64
    product = (shard.astype(kind) @ centroids.T.astype(kind)).astype(np.int64)
    return (shard ** 2).sum(1)[:, None] - 2 * product + (centroids ** 2).sum(1)


def cluster_sums(shard: np.ndarray, labels: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the vectors of each cluster."""
    sums = np.zeros((clusters, shard.shape[1]), np.int64)
    np.add.at(sums, labels, shard)
    return sums, np.bincount(labels, minlength=clusters)


def _sharded(vectors: DataFrame, edges: list[int]) -> DataFrame:
    """Blocks of vectors in shards: block, shard, ids (with the first shard only) and cells, as bytes."""
    schema = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("cells", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch["cells"].flatten().to_numpy().reshape(batch.num_rows, -1)
            block, ids = batch["row"][0].as_py(), batch["vec_id"].to_pylist()
            rows = [(block, i, None if i else ids, np.ascontiguousarray(part, "<i8").tobytes())
                    for i, part in enumerate(np.split(cells, edges, axis=1))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # The number of its first row tells a block from all others.
    return vectors.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        cut, "block long, shard int, ids array<long>, cells binary")


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Each vector's vec_id, cluster and squared distance after ``rounds`` rounds, and the final centroids.

    ``vectors`` has vec_id and ``cells``, integers of the same number for all
    (see ``fixed_point``), small enough for squared distances to fit in 64 bits.
    Equal distances go to the cluster of smaller number.  A centroid moves to the
    mean of its vectors, rounded down; one without vectors stays.  Repeated rows
    and rows without an id count like any other, and an empty table gives none.
    """
    spark, places = vectors.sparkSession, np.array(centroids, np.int64)
    if not len(places):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), places
    edges = list(range(SHARD_DIMENSIONS, places.shape[1], SHARD_DIMENSIONS))
    widths = np.diff([0, *edges, places.shape[1]]).tolist()
    blocks = stage(_sharded(vectors.select("vec_id", "cells"), edges))
    partitions = max(blocks.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    shards = (blocks.select("block", "shard", "cells").rdd
              .map(lambda r: ((r.block, r.shard), np.frombuffer(r.cells, "<i8").reshape(-1, widths[r.shard])))
              .partitionBy(partitions).persist())

    def nearest(slices: list[np.ndarray]):
        """(block, (clusters, distances)) for the vectors of every block."""
        return (shards.map(lambda kv: (kv[0][0], partial_distances(kv[1], slices[kv[0][1]])))
                .reduceByKey(np.add, partitions).mapValues(lambda d: (d.argmin(1), d.min(1))))

    for _ in range(rounds):
        slices = np.split(places, edges, axis=1)
        labels = nearest(slices).flatMap(lambda kv: [((kv[0], shard), kv[1][0]) for shard in range(len(widths))])
        moved = (shards.join(labels, partitions)
                 .map(lambda kv: (kv[0][1], cluster_sums(*kv[1], len(places))))
                 .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(widths))
                 .map(lambda kv: (kv[0], np.where(kv[1][1][:, None] > 0, kv[1][0] // np.maximum(kv[1][1], 1)[:, None],
                                                  slices[kv[0]]))))
        places = np.concatenate([part for _, part in sorted(moved.collect(), key=lambda kv: kv[0])] or slices, axis=1)

    found = spark.createDataFrame(nearest(np.split(places, edges, axis=1)).map(
        lambda kv: (kv[0], kv[1][0].tolist(), kv[1][1].tolist())), "block long, clusters array<int>, distances array<long>")
    assigned = stage(blocks.filter("shard = 0").select("block", "ids").join(found, "block").select(F.inline(F.arrays_zip(
        F.col("ids").alias("vec_id"), F.col("clusters").alias("cluster"), F.col("distances").alias("distance")))))
    shards.unpersist()
    return assigned, places


def cluster_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 dimensions in 40 clusters, with the inertia of each cluster and of all."""
    vectors = fixed_point(read_input(spark, data_dir, "embeddings"))
    assigned, centroids = cluster_vectors(vectors, chosen_by_hash(vectors, CLUSTERS, seed=2))
    known = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
                                  "cluster int, components string").select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).first()[0]
    figures = inertia.join(known, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return assigned.join(sized_for_join(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
