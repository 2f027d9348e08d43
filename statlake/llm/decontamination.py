"""Finding passages of benchmark items in documents, with Spark SQL functions only.

A passage can only resemble an item if the two have a run of five words in
common.  Where a document has such a run, a window of the item's length is laid
over it.  Windows and items get a 64-bit SimHash of their words.  Two hashes that
differ in at most R bits agree on at least one of R + 1 blocks of bits, so a join
on these blocks finds all items within that radius.  What remains is compared
exactly, by the words in common, weighted by their length: a changed word then
costs its own weight only, and not that of the five runs it stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.grouping import sized_for_join, stage
from statlake.sources.tables import read_input

RUN_WORDS = 5
# With one word in ten changed, 9 bits differ on average, and more than 15 for one passage in fifty.
RADIUS = 15
SIMILARITY = 0.8


def words_of(text: str) -> Column:
    """Lower-case words of a text column, split at white space."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.col(text)), r"\s+", " ")), " ")


def runs_with_positions(rows: DataFrame, words: str) -> DataFrame:
    """One row per run of five words, with its position (from 0) and a hash of it, beside the other columns."""
    shifted = [F.slice(words, i + 1, F.greatest(F.size(words) - i, F.lit(0))).alias(f"w{i}") for i in range(RUN_WORDS)]
    others = [c for c in rows.columns if c != words]
    zipped = rows.select(*others, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    return (zipped.filter(F.col(f"run.w{RUN_WORDS - 1}").isNotNull())
            .select(*others, "at", F.xxhash64(*[F.col(f"run.w{i}") for i in range(RUN_WORDS)]).alias("run")))


def fingerprint(rows: DataFrame, words: str) -> DataFrame:
    """``rows`` with a SimHash of an array of words as ``simhash``."""
    hashed = rows.withColumn("__hashes", F.transform(words, lambda w: F.xxhash64(w)))
    bits = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda value, bit: F.when(
        2 * F.size(F.filter("__hashes", lambda h: F.getbit(h, bit) == 1)) > F.size("__hashes"),
        value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(value))
    return hashed.withColumn("simhash", bits).drop("__hashes")


def hash_blocks(simhash_column: str) -> Column:
    """Array of (block number, bits) for the RADIUS + 1 blocks of a 64-bit hash."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(simhash_column, low).bitwiseAND(
        F.lit((1 << (high - low)) - 1)).alias("bits")) for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: str, b: str) -> Column:
    """Characters of the words that two word arrays share, repeated words included, over the average of both."""
    def weight(words: Column) -> Column:
        return F.aggregate(words, F.lit(0), lambda total, word: total + F.length(word))

    def numbered(words: str) -> Column:
        """Each word with how many times it stood before, so that repeats are told apart."""
        return F.transform(words, lambda word, i: F.struct(word.alias("word"), F.size(F.filter(
            F.slice(words, F.lit(1), i), lambda other: other == word)).alias("n")))

    shared = F.transform(F.array_intersect(numbered(a), numbered(b)), lambda found: found["word"])
    return 2 * weight(shared) / (weight(F.col(a)) + weight(F.col(b)))


def benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, start (in words, from 0), n_words and similarity of each passage found.

    A passage is the window of an item's length that resembles it most; with
    equal similarity, the first one.  ``items`` has item_id and text.  Items of
    fewer than five words are too short to tell from ordinary text and are not
    searched for, and NULL texts, empty texts and NULL ids are passed over.
    Repeated rows give one result.
    """
    items = (items.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", words_of("text").alias("item"))
             .filter(F.size("item") >= RUN_WORDS).distinct())
    seeds = runs_with_positions(items.select("item", F.size("item").alias("n_words")), "item").withColumnRenamed(
        "at", "item_at").distinct()
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", words_of("text").alias("words"))
    starts = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
    windows = stage(runs_with_positions(texts, "words").join(sized_for_join(seeds), "run")
                    .select("doc_id", starts.alias("start"), "n_words").distinct())
    placed = texts.join(sized_for_join(windows, materialize=False), "doc_id").select(
        "doc_id", "start", "n_words", F.slice("words", F.col("start") + 1, F.col("n_words")).alias("window")).filter(
        F.size("window") >= RUN_WORDS)
    windows = fingerprint(stage(placed), "window").withColumn("key", F.explode(hash_blocks("simhash")))
    known = fingerprint(items, "item").select(
        "item_id", "item", F.size("item").alias("n_words"), F.col("simhash").alias("item_hash"),
        F.explode(hash_blocks("simhash")).alias("key"))
    near = (windows.join(sized_for_join(known), ["n_words", "key"])
            .filter(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
            .dropDuplicates(["doc_id", "start", "item_id"]))
    return (near.withColumn("similarity", weighted_similarity("window", "item")).filter(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words"))
                                              .alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity"))


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of the benchmark found in the documents."""
    return benchmark_passages(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
