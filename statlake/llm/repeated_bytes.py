"""Removing byte strings that also stand in an earlier document, by hashes made by prefix doubling.

Each position gets a hash of the string that starts there as its rank, and ranks of
length n at two positions n apart make the rank of length 2n.  This happens within
each text and needs no shuffle.  Spark then groups equal ranks to find those that
occur in several documents, in three steps that each leave fewer positions to the
next:

1.  At 25 bytes, and only at sampled positions: of the 26 strings of 25 bytes
    inside each 50-byte string, the one of smallest rank.  Equal 50-byte strings
    have equal samples, so where the sample is unique, so is the whole string.
2.  For groups of neighbouring positions with the same sample.  If an earlier
    document holds the same group, all its strings are repeated.
3.  At 50 bytes, for single positions, where different groups share a sample.
    That is at the edges of repeated passages.  Only the first document of each
    group takes part, as it is the one that any string of the group starts in first.

A text that repeats an earlier one as a whole is settled before that, so large
groups of exact copies never enter these steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.near_duplicates import mix
from statlake.llm.texts import RowBuffer, python_rows
from statlake.operators.grouping import discard_staged, sized_for_join, stage
from statlake.sources.tables import read_input

STRING_BYTES, SAMPLED_BYTES = 50, 25
# The strings at both ends of a group must cover it, so it has at most STRING_BYTES + 1 positions.
GROUP_POSITIONS = 32
BYTES_AT_ONCE = 1 << 17


def position_ranks(data: bytes, length: int) -> np.ndarray:
    """64-bit ranks of the strings of ``length`` bytes (8 or more) that start at each position, by prefix doubling."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    ranks, done = np.frombuffer(data, np.uint8).astype(np.uint64), 1
    while done < 8:
        ranks, done = (ranks[:-done] << np.uint64(8 * done)) | ranks[done:], 2 * done
    ranks = mix(ranks)
    while done < length:
        step = min(done, length - done)
        ranks, done = joined_ranks(ranks[:-step], ranks[step:]), done + step
    return ranks


def joined_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ranks of the strings that are covered by two others, from the ranks of these, which must be well mixed."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def lowest_ranks(ranks: np.ndarray) -> np.ndarray:
    """The sample of each 50-byte string, from the ranks at sample length.

    Samples only rule positions out, so 48 bits of them will do.
    """
    apart, done = STRING_BYTES - SAMPLED_BYTES, 1
    if len(ranks) <= apart:
        return np.empty(0, np.uint64)
    while done <= apart:
        step = min(done, apart + 1 - done)
        ranks, done = np.minimum(ranks[:-step], ranks[step:]), done + step
    return ranks & np.uint64((1 << 48) - 1)


def string_ranks(ranks: np.ndarray) -> np.ndarray:
    """Ranks of the 50-byte strings, from the ranks at sample length."""
    apart = STRING_BYTES - SAMPLED_BYTES
    return joined_ranks(ranks[:-apart], ranks[apart:])


def ranked_texts(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The rows (doc_id, text, ...) with two more values: the text's samples, and its ranks at sample length.

    Both depend on nothing outside their own string, so many short texts are ranked in one go.
    """
    def ranked(waiting: list[tuple[tuple, bytes]]) -> Iterator[tuple]:
        ranks, start = position_ranks(b"".join(data for _, data in waiting), SAMPLED_BYTES), 0
        samples = lowest_ranks(ranks)
        for row, data in waiting:
            yield (*row, samples[start:start + max(len(data) - STRING_BYTES + 1, 0)],
                   ranks[start:start + max(len(data) - SAMPLED_BYTES + 1, 0)])
            start += len(data)

    waiting, size = [], 0
    for row in rows:
        waiting.append((row, row[1].encode("utf-8", "replace")))
        size += len(waiting[-1][1])
        if size >= BYTES_AT_ONCE:
            yield from ranked(waiting)
            waiting, size = [], 0
    yield from ranked(waiting)


def position_groups(samples: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of positions with equal samples: the sample, a rank of all bytes the run covers, its start and length."""
    at = np.arange(len(samples))
    changed = np.append(True, samples[1:] != samples[:-1])[:len(samples)]
    starts = np.flatnonzero((at - np.maximum.accumulate(np.where(changed, at, 0))) % GROUP_POSITIONS == 0)
    ends = np.append(starts, len(samples))[1:]
    covered = joined_ranks(ranks[starts], mix(ranks[ends - 1] + (ends - starts).astype(np.uint64)))
    return samples[starts], covered, starts, ends - starts


def _in_several_documents(ranks: DataFrame) -> DataFrame:
    """The ranks that occur in more than one document, with the smallest id."""
    return (ranks.groupBy("rank").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .filter("first < last").drop("last"))


def _repeated_samples(texts: DataFrame) -> DataFrame:
    """doc_id and repeated: those samples of each document that another one has too."""
    schema = pa.schema([("doc_id", pa.int64()), ("ranks", pa.list_(pa.int64()))])

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 200)
        for doc_id, _, samples, _ in ranked_texts(python_rows(batches)):
            changes = samples[:-1][samples[1:] != samples[:-1]]
            out.rows.append((doc_id, np.unique(np.append(changes, samples[-1:])).view(np.int64)))
            yield from out.batches()
        yield from out.batches(last=True)

    samples = texts.mapInArrow(sample, "doc_id long, ranks array<long>").select("doc_id", F.explode("ranks").alias("rank"))
    # Each document has a sample once.  A repeated row only makes a sample look shared, which the next steps settle.
    return (samples.join(samples.groupBy("rank").count().filter("count > 1"), "rank", "left_semi")
            .groupBy("doc_id").agg(F.collect_set("rank").alias("repeated")))


def _groups_with_samples(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """doc_id, sample, covered, start and length of the position groups whose sample is repeated."""
    fields = ["samples", "covered", "starts", "lengths"]
    schema = pa.schema([("doc_id", pa.int64()), *[(f, pa.list_(pa.int64())) for f in fields[:2]],
                        *[(f, pa.list_(pa.int32())) for f in fields[2:]]])

    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 200)
        for doc_id, _, wanted, samples, halves in ranked_texts(python_rows(batches)):
            samples, covered, starts, lengths = position_groups(samples, string_ranks(halves))
            found = np.isin(samples, np.array(wanted, np.int64).view(np.uint64))
            out.rows.append((doc_id, samples[found].view(np.int64), covered[found].view(np.int64),
                             starts[found], lengths[found]))
            yield from out.batches()
        yield from out.batches(last=True)

    return (texts.join(repeated, "doc_id").select("doc_id", "text", "repeated")
            .mapInArrow(group, "doc_id long, samples array<long>, covered array<long>, starts array<int>, lengths array<int>")
            .select("doc_id", F.explode(F.arrays_zip(*fields)).alias("at"))
            .select("doc_id", F.col("at.samples").alias("sample"), F.col("at.covered").alias("covered"),
                    F.col("at.starts").alias("start"), F.col("at.lengths").alias("length")))


def _repeated_single_positions(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id, start and length (1) of the positions in ``groups`` whose 50-byte string a smaller id has there too."""
    schema = pa.schema([("doc_id", pa.int64()), ("ranks", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32()))])

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 200)
        for doc_id, _, starts, lengths, _, halves in ranked_texts(python_rows(batches)):
            ranks = string_ranks(halves)
            at = np.concatenate([np.arange(start, start + length) for start, length in zip(starts, lengths)])
            out.rows.append((doc_id, ranks[at].view(np.int64), at))
            yield from out.batches()
        yield from out.batches(last=True)

    wanted = groups.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("at"))
    ranked = (texts.join(wanted, "doc_id").select("doc_id", "text", "at.start", "at.length")
              .mapInArrow(rank, "doc_id long, ranks array<long>, starts array<int>")
              .select("doc_id", F.explode(F.arrays_zip("ranks", "starts")).alias("at"))
              .select("doc_id", F.col("at.ranks").alias("rank"), F.col("at.starts").alias("start")))
    return (ranked.join(_in_several_documents(ranked), "rank").filter("first < doc_id")
            .select("doc_id", "start", F.lit(1).alias("length")))


def repeated_positions(texts: DataFrame) -> DataFrame:
    """doc_id, starts and lengths: runs of positions where 50-byte strings start that a smaller id holds as well.

    Each step's table is deleted as soon as the next ones no longer read it, as most are as large as the texts.
    """
    samples = stage(_repeated_samples(texts))
    groups = stage(_groups_with_samples(texts, samples))
    discard_staged(samples)
    firsts = stage(groups.groupBy("covered").agg(F.min("doc_id").alias("first"), F.first("sample").alias("rank")))
    shared = _in_several_documents(firsts.select("rank", F.col("first").alias("doc_id"))).select("rank")
    open_groups = firsts.join(shared, "rank", "left_semi").select("covered", F.lit(True).alias("open"))
    judged = stage(groups.join(firsts.select("covered", "first"), "covered").join(open_groups, "covered", "left")
                   .filter("first < doc_id OR open").select("doc_id", "start", "length", (F.col("first") < F.col("doc_id")).alias("whole")))
    discard_staged(groups, firsts)
    single = stage(_repeated_single_positions(texts, judged.filter("NOT whole")))
    found = stage(judged.filter("whole").drop("whole").unionByName(single)
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("at"))
                  .select("doc_id", F.col("at.start").alias("starts"), F.col("at.length").alias("lengths")))
    discard_staged(judged, single)
    return found


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes left), one row per row of ``docs``.

    Removed is every byte of a 50-byte string that also starts in a document
    of smaller id, as the texts were before any removal.  A NULL text is
    empty.  Rows with a NULL id lose nothing and take nothing away.  Rows that
    repeat an id must repeat the text as well, and are cut alike.  Strings are
    told apart by 64-bit hashes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = rows.filter("doc_id IS NOT NULL").withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    firsts = stage(known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    copies = stage(known.select("doc_id", "digest").join(firsts.filter("first < last"), "digest")
                   .filter("doc_id > first").select("doc_id").distinct())
    discard_staged(firsts)
    distinct = rows.filter("doc_id IS NOT NULL").join(sized_for_join(copies, materialize=False), "doc_id", "left_anti")
    cuts = repeated_positions(distinct).unionByName(copies, allowMissingColumns=True)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 500)
        for doc_id, text, is_copy, starts, lengths in python_rows(batches):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if is_copy:
                starts, lengths = ([0], [len(data) - STRING_BYTES + 1]) if len(data) >= STRING_BYTES else ([], [])
            at = np.array(starts or [], np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + np.array(lengths or [], np.int64) + STRING_BYTES - 1, -1)
            gone = edges.cumsum()[:-1] > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
            out.rows.append((doc_id, len(data), np.count_nonzero(gone), spans, data[~gone].tobytes()))
            yield from out.batches()
        yield from out.batches(last=True)

    marked = cuts.withColumn("is_copy", F.col("starts").isNull())
    return (rows.join(marked, "doc_id", "left").select("doc_id", "text", F.coalesce("is_copy", F.lit(False)), "starts", "lengths")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, and the SHA-256 of the bytes left."""
    cut = remove_repeated_bytes(read_input(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
