"""Nearest neighbours by cosine, as products of matrix tiles.

Queries and candidates are packed into blocks, and each task multiplies one
block of queries with one block of candidates.  The product is taken on vectors
rounded to 8 bits.  Rounding can move a cosine by no more than a known bound,
so only pairs that may still be among the nearest are computed again in double
precision.  Every tile passes on its few best pairs for each query, and these
are merged at the end.  The result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.operators.grouping import stage
from statlake.sources.tables import read_input

NEIGHBOURS = 5
# Each candidate is sent once for each block of queries, so these are large and compared in parts.
QUERY_BLOCK, QUERIES_AT_ONCE = 8_192, 1_024
CANDIDATE_BLOCK = 4_096
PAIRS_AT_ONCE = 1 << 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows that have an id and a direction: no NULL or non-finite component, not zero."""
    value = F.col("embedding")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda v: v != 0))
            .distinct())


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers with a scale each, and the length of the rounding error of each."""
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def distinct_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions to search: of equal vectors only the k+1 smallest ids can be among a query's nearest."""
    order = np.lexsort([ids, *vectors.T[::-1]])
    ordered = vectors[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    starts = np.flatnonzero(new)
    place = np.arange(len(order)) - starts[np.cumsum(new) - 1]
    return order[place <= k]


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, vector id, cosine) of each query's k nearest vectors in one tile."""
    kept = distinct_candidates(ids, vectors, k)
    ids, vectors = ids[kept], vectors[kept]
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    small, scale, error = quantise(vectors / lengths[:, None])
    query_small, query_scale, query_error = quantise(queries / query_lengths[:, None])
    # Products of 8-bit integers are exact in single precision up to about a thousand components.
    exact_type = np.float32 if vectors.shape[1] <= 1_000 else np.float64
    near = (query_small.astype(exact_type) @ small.astype(exact_type).T) * query_scale[:, None] * scale
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|, with |b| = 1 and |a'| <= 1 + |a - a'|
    bound = query_error[:, None] + (1 + query_error[:, None]) * error + 1e-5
    own = query_ids[:, None] == ids
    lowest = np.where(own, -np.inf, near - bound)
    needed = np.full((len(query_ids), 1), -np.inf)
    if len(ids) > k:
        needed = np.partition(lowest, len(ids) - k, axis=1)[:, len(ids) - k, None]
    rows, columns = np.nonzero((near + bound >= needed) & ~own)
    scores = np.empty(len(rows))
    for i in range(0, len(rows), PAIRS_AT_ONCE):
        q, c = rows[i:i + PAIRS_AT_ONCE], columns[i:i + PAIRS_AT_ONCE]
        scores[i:i + PAIRS_AT_ONCE] = (queries[q] * vectors[c]).sum(1) / (query_lengths[q] * lengths[c])
    starts = np.searchsorted(rows, np.arange(len(query_ids) + 1))
    for query, start, end in zip(query_ids.tolist(), starts, starts[1:]):
        found = zip((-scores[start:end]).tolist(), ids[columns[start:end]].tolist())
        yield from ((query, vec_id, -score) for score, vec_id in heapq.nsmallest(k, found))


def vector_blocks(vectors: DataFrame, size: int, blocks: int, prefix: str) -> DataFrame:
    """Rows of about ``size`` vectors each: block number, ids and components as bytes, and dimension.

    Vectors are dealt to ``blocks`` numbers by a hash of their id; a number
    that gets more than its share gives several rows.
    """
    names = [f"{prefix}_{c}" for c in ("block", "dim", "ids", "data")]
    schema = pa.schema(zip(names, (pa.int32(), pa.int32(), pa.binary(), pa.binary())))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[tuple[int, int], tuple[list, list]] = {}

        def packed(key: tuple[int, int]) -> pa.RecordBatch:
            ids, data = open_.pop(key)
            values = (key[0], key[1], np.array(ids, "<i8").tobytes(), np.array(data, "<f8").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for block, vec_id, vector in zip(*(c.to_pylist() for c in batch.columns)):
                ids, data = open_.setdefault((block, len(vector)), ([], []))
                ids.append(vec_id), data.append(vector)
                if len(ids) == size:
                    yield packed((block, len(vector)))
        for key in list(open_):
            yield packed(key)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    return (vectors.select(block, "vec_id", "embedding").repartition(blocks, "block")
            .mapInArrow(pack, ", ".join(f"{n} {t}" for n, t in zip(names, ("int", "int", "binary", "binary")))))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k vectors of largest cosine for each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding.  A vector is no neighbour of the
    query with its own id.  Vectors that are NULL, zero or hold a NULL or
    non-finite component take no part, nor do rows without an id; identical
    rows count once, and equal scores go to the smaller id.  Vectors are only
    compared with vectors of the same dimension.
    """
    asked, searched = stage(usable_vectors(queries)), stage(usable_vectors(vectors))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(searched.count() / CANDIDATE_BLOCK))
    left = (vector_blocks(searched, CANDIDATE_BLOCK, candidate_blocks, "c")
            .withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    right = vector_blocks(asked, QUERY_BLOCK, query_blocks, "q")
    copied = right.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))))
    # Spark can't foresee how much the copies add up to, and would send them all through the driver.
    tiles = left.join(copied.hint("merge"), (left.q_block == copied.q_block) & (left.c_block == copied.c_block)
                      & (left.c_dim == copied.q_dim)).select("q_ids", "q_data", "c_ids", "c_data")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q_ids, q_data, c_ids, c_data = (batch.column(j)[i].as_py() for j in range(4))
                query_ids, ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(c_ids, "<i8")
                asked_for = np.frombuffer(q_data, "<f8").reshape(len(query_ids), -1)
                searched_in = np.frombuffer(c_data, "<f8").reshape(len(ids), -1)
                for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    found = list(nearest_in_tile(query_ids[part], asked_for[part], ids, searched_in, k))
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    best = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, searched among all embeddings."""
    vectors = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors)
