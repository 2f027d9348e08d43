"""A text-quality classifier: gradient-boosted trees over document statistics.

Each document is described by a few dozen figures, such as the share of letters
and symbols, line and word lengths, or how often words repeat.  Trees are grown
on histograms of these figures and then flattened into arrays, so that a batch
of documents walks down all of them level by level in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.texts import RowBuffer, id_remainder, python_rows, sample_about
from statlake.sources.tables import read_input

TRAINING_DOCUMENTS = 8_000
TREES, DEPTH, BINS = 40, 4, 48
LEARNING_RATE, L2, LEAST_LEAF = 0.2, 2.0, 5.0
ACCEPTED_SCORE = 0.7
SCORED_AT_ONCE = 1_000

_BYTES = np.arange(256)
_CLASSES = [
    (_BYTES >= 0x61) & (_BYTES <= 0x7A),
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    _BYTES >= 0x80,
    _BYTES == 0x20,
    _BYTES == 0x0A,
    np.isin(_BYTES, list(b".,;:?")),
    np.isin(_BYTES, list(b"!")),
    np.isin(_BYTES, list(b"'\"()-")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
]
CLASS_OF_BYTE = np.array(_CLASSES, dtype=float).T


def text_statistics(text: str) -> list[float]:
    """Figures that describe a whole text; all zero for an empty one."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    shares = counts / len(data)
    used = shares[shares > 0]
    distinct = set(words)
    return [*(shares @ CLASS_OF_BYTE), float(-(used * np.log2(used)).sum()), float(np.log1p(len(data))),
            len(data) / len(words), len(words) / len(lines), len(set(lines)) / len(lines),
            len(distinct) / len(words), sum(map(len, distinct)) / len(distinct), float(shares.max())]


STATISTICS = len(_CLASSES) + 8


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth in flat arrays: node i has the children 2i+1 and 2i+2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Logistic boosting; every split is the best one over the histograms of all statistics."""
        prior = (y.sum() + 1) / (len(y) + 2)
        base, inner = float(np.log(prior / (1 - prior))), 2 ** DEPTH - 1
        model = cls(np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), base)
        if not len(y):
            return model
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
        margin = np.full(len(y), base)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), int)
            for level in range(DEPTH):
                first, width = 2 ** level - 1, 2 ** level
                best = np.zeros(width)
                for feature, own in enumerate(binned):
                    cell = (node - first) * BINS + own
                    g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                    h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g ** 2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g ** 2 / (all_h + L2)
                    gain[(h * 4 < LEAST_LEAF) | ((all_h - h) * 4 < LEAST_LEAF)] = 0
                    gain[:, len(edges[feature]):] = 0
                    at = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best + 1e-9)
                    best[better] = gain[better, at[better]]
                    model.features[tree, first + better] = feature
                    model.thresholds[tree, first + better] = edges[feature][at[better]]
                right = x[np.arange(len(y)), model.features[tree, node]] > model.thresholds[tree, node]
                node = 2 * node + 1 + right
            leaf = node - inner
            g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
            model.leaves[tree] = LEARNING_RATE * g / (h + L2)
            margin += model.leaves[tree, leaf]
        return model

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.zeros((len(self.features), len(x)), int)
        trees, rows = np.arange(len(self.features))[:, None], np.arange(len(x))[None, :]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.features[trees, node]] > self.thresholds[trees, node])
        margin = self.base + self.leaves[trees, node - self.features.shape[1]].sum(0)
        return 1 / (1 + np.exp(-margin))


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Trees fitted on about ``limit`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality, 0 or 1.  NULL labels, and documents
    labelled both ways, teach nothing.  Without labelled documents every text
    scores one half.  Only the statistics of the sampled documents reach the
    caller, never their texts.
    """
    agreed = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("__highest"))
              .filter("label = __highest").select("doc_id", "label"))
    sampled = sample_about(agreed, ["doc_id"], limit, agreed.count())
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int64()), ("x", pa.list_(pa.float64()))])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema)
        for doc_id, label, text in python_rows(batches):
            out.rows.append((doc_id, label, text_statistics(text or "")))
            yield from out.batches()
        yield from out.batches(last=True)

    rows = (docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
            .select("doc_id", F.col("label").cast("long"), "text")
            .mapInArrow(describe, "doc_id long, label long, x array<double>").collect())
    rows.sort()
    x = np.array([r.x for r in rows], dtype=float).reshape(len(rows), STATISTICS)
    return BoostedTrees.fit(x, np.array([r.label for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from a score of 0.7 on), one row per input row.

    NULL and empty texts are scored from statistics that are all zero.
    Repeated rows and rows with a NULL id are scored like any other; columns
    other than ``doc_id`` and ``text`` are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, statistics = [], []

        def scored() -> pa.RecordBatch:
            scores = shared.value.chances(np.array(statistics))
            columns = [pa.array(ids, pa.int64()), pa.array(scores),
                       pa.array((scores >= ACCEPTED_SCORE).astype(np.int32))]
            ids.clear(), statistics.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for doc_id, text in python_rows(batches):
            ids.append(doc_id)
            statistics.append(text_statistics(text or ""))
            if len(ids) == SCORED_AT_ONCE:
                yield scored()
        if ids:
            yield scored()

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels the trees never saw, among them any without an id.
    """
    docs, labels = read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(True))
    scored = score_quality(docs, learn_quality(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
