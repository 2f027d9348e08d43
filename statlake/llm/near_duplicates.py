"""Near-duplicate documents by SuperMinHash, banding and exact verification.

A document is the set of its word shingles.  SuperMinHash gives every element
one random permutation of the signature's places, so each place gets a value
with less variance than independent hashes would give, and an element stops as
soon as its further values are too large to matter.  Documents that agree on a
whole band of their signatures are compared on their full sets.

Within a band's bucket every document is first compared with the one of
smallest id only, so that a large group of copies costs one comparison each.
Documents in buckets that are not all connected after that are searched once more,
between the separate parts only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.components import connected_components
from statlake.llm.texts import RowBuffer, python_rows, sample_about
from statlake.operators.grouping import sized_for_join, stage
from statlake.sources.tables import read_input

BANDS, BAND_ROWS = 32, 4
PLACES = BANDS * BAND_ROWS
ELEMENTS_AT_ONCE = 1 << 16
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
SMALL_BUCKET, ORDERING_SAMPLE = 32, 1_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, A-Z in lower case; of the whole text if it is shorter."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    if not size:
        return hashes
    runs = hashes[:len(hashes) - size + 1]
    for i in range(1, size):
        runs = mix(runs) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mix(runs + np.uint64(size)))


def update_signatures(signatures: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> None:
    """Lower the SuperMinHash ``signatures`` (one row per owner) by ``elements``; new rows start as infinity."""
    owners, places = signatures.shape
    order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
    flat, rows = signatures.reshape(-1), np.arange(len(elements))
    for step in range(places):
        rows = rows[(signatures.max(1) > step)[owner[rows]]]
        if not len(rows):
            return
        drawn = mix(elements[rows] + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        swap = step + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places - step)) >> np.uint64(32)).astype(np.int64)
        place = order[rows, swap].astype(np.int64)
        order[rows, swap] = order[rows, step]
        np.minimum.at(flat, owner[rows] * places + place, step + (drawn >> np.uint64(32)) / 2.0 ** 32)


def signatures_of(sets: list[np.ndarray]) -> np.ndarray:
    """One signature per set, taking in long sets piece by piece."""
    signatures = np.full((len(sets), PLACES), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        part = slice(start, start + ELEMENTS_AT_ONCE)
        first = owner[start]
        update_signatures(signatures[first:owner[part][-1] + 1], elements[part], owner[part] - first)
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    values = signatures.view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    keys = mix(np.arange(1, BANDS + 1, dtype=np.uint64))[None, :]
    for i in range(BAND_ROWS):
        keys = mix(keys ^ values[:, :, i]) + np.uint64(i)
    return keys.view(np.int64)


def document_bands(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a key of the whole set (NULL if it is empty) and the band keys of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting, size = RowBuffer(schema), [], 0

        def signed() -> Iterator[tuple]:
            filled = [s for _, s in waiting if len(s)]
            keys = iter(band_keys(signatures_of(filled)).tolist())
            for doc_id, own in waiting:
                digest = xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None
                yield doc_id, len(own), digest, next(keys) if len(own) else None

        for doc_id, text in python_rows(batches):
            waiting.append((doc_id, shingle_set(text, words)))
            size += len(waiting[-1][1]) + 1
            if size >= ELEMENTS_AT_ONCE:
                out.rows.extend(signed())
                waiting, size = [], 0
                yield from out.batches()
        out.rows.extend(signed())
        yield from out.batches(last=True)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """id and shingles of the documents named in the column doc_id of ``ids``, written once."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 500)
        for doc_id, text in python_rows(batches):
            out.rows.append((doc_id, shingle_set(text, words).view(np.int64)))
            yield from out.batches()
        yield from out.batches(last=True)

    return stage(docs.select("doc_id", "text").join(sized_for_join(ids.select("doc_id").distinct()), "doc_id", "left_semi")
                 .mapInArrow(expand, "id long, shingles array<long>"))


def similar_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of ids whose full shingle sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(second, "b").join(first, "a")
            .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` % of their union in common; component_id is the smallest
    id a document is connected with, and kept marks that document.  Two
    documents exactly at the limit fail to meet in a band once in 20 million
    pairs.  A NULL or empty text has no shingles and no links.  Rows that
    repeat an id are one document, linked through each of its texts.  A row
    with a NULL id is kept, with a NULL component.
    """
    signed = stage(document_bands(docs, words))
    linked = signed.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = stage(linked.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = stage(members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last"))
                   .filter("a < last").drop("last"))
    met = stage(members.join(shared, "band").filter("node != a").select("a", F.col("node").alias("b")).distinct())
    sets = shingle_sets(docs, met.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    links = stage(similar_pairs(sets, met, percent))
    groups = connected_components(links)
    more = stage(_links_between_groups(sets, members.join(shared, "band", "left_semi"), groups, percent))
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    members_of_class = linked.select("doc_id", "set_key").join(classes.select("set_key", "node"), "set_key")
    component = (members_of_class.join(groups, "node", "left").groupBy("doc_id")
                 .agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"),
        F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept"))


def _links_between_groups(sets: DataFrame, members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Similar pairs among the documents whose buckets hold several groups so far.

    In a small bucket the documents of different groups are compared directly.
    A large one is often made by a passage that very many documents share, and
    comparing all of them would take time with the square of their number; see
    ``_pairs_by_leading_shingles``.
    """
    placed = stage(members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    divided = stage(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.count("*").alias("n")).filter("low < high").select("band", "n"))
    few = placed.join(divided.filter(F.col("n") <= SMALL_BUCKET), "band").select("band", "node", "component")
    pairs = (few.toDF("band", "a", "of_a").join(few.toDF("band", "b", "of_b"), "band").filter("of_a < of_b")
             .select("a", "b").distinct())
    many = stage(placed.join(divided.filter(F.col("n") > SMALL_BUCKET), "band", "left_semi")
                 .select(F.col("node").alias("id"), "component").distinct())
    if not many.isEmpty():
        pairs = pairs.union(_pairs_by_leading_shingles(sets.join(many, "id"), many.count(), percent)).distinct()
    return similar_pairs(sets, stage(pairs), percent)


def _pairs_by_leading_shingles(searched: DataFrame, total: int, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that may be similar enough, from id, component and shingles.

    Two similar sets share one of their first few shingles in any fixed order
    of all shingles, at places that leave enough behind them.  The order taken
    here has the common ones last, so that sets that agree only in what many
    have seldom meet.
    """
    # How common a shingle is only decides how much is compared, so a sample will do.
    counted = (sample_about(searched, ["id"], ORDERING_SAMPLE, total).select(F.explode("shingles").alias("shingle"))
               .groupBy("shingle").count().filter("count > 1").orderBy("shingle").collect())
    common, counts = np.array([r[0] for r in counted], np.int64), np.array([0] + [r[1] for r in counted])
    schema = pa.schema([("id", pa.int64()), ("component", pa.int64()), ("size", pa.int64()), ("first", pa.list_(pa.int64()))])

    def leading(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema)
        for doc_id, component, shingles in python_rows(batches):
            own = np.array(shingles, np.int64)
            place = np.searchsorted(common, own, "right")
            known = (place > 0) & (common[place - 1] == own) if len(common) else np.zeros(len(own), bool)
            own = own[np.lexsort([own, np.where(known, counts[place], 0)])]
            out.rows.append((doc_id, component, len(own), own[:len(own) * (100 - percent) // 100 + 1]))
            yield from out.batches()
        yield from out.batches(last=True)

    keys = stage(searched.select("id", "component", "shingles").mapInArrow(
        leading, "id long, component long, size long, first array<long>"))
    keys = keys.select("id", "component", "size", F.posexplode("first").alias("at", "shingle")).select(
        "shingle", "id", "component", "size", (F.col("size") - F.col("at")).alias("rest"))
    left, right = (keys.toDF("shingle", *[f"{name}_{side}" for name in ("id", "of", "size", "rest")]) for side in "ab")
    enough = ((100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("size_a") + F.col("size_b")))
    return (left.join(right, "shingle").filter((F.col("of_a") < F.col("of_b")) & enough)
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have at least 80 % of their two-word shingles in common."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"), words=2)
