"""Removing lines that a document shares with an earlier one, by aligning the two.

Lines are compared by hash.  For every line that several documents have, each
later document is paired with the first one that has it, so a line found in a
third of all documents costs one pair for each of them and no more.  The two
documents are then aligned by patience diff: lines that occur once in both are
matched in their longest common order, and matches grow into the lines around
them.  Shared lines that this leaves, because they stand in another order or more
than once, are then matched one by one, with the lines around them.  All
matched lines of 20 characters or more are cut from the later document, shorter
ones only within long blocks; whatever is cut still stands in an earlier one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.texts import RowBuffer, python_rows
from statlake.operators.grouping import stage
from statlake.sources.tables import read_input

LINKING_CHARS = 20
BLOCK_CHARS = 50


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of (i, j), given by rising i, in which j rises too."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int | None] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(piles[pile - 1] if pile else None)
        tops[pile:pile + 1] = [j]
        piles[pile:pile + 1] = [at]
    chain, at = [], piles[-1] if piles else None
    while at is not None:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def aligned_lines(later: list[int], earlier: list[int]) -> list[int]:
    """Positions in ``later`` that patience diff aligns with equal lines of ``earlier``."""
    matched: list[int] = []
    ranges = [(0, len(later), 0, len(earlier))]
    while ranges:
        i, i_end, j, j_end = ranges.pop()
        while i < i_end and j < j_end and later[i] == earlier[j]:
            matched.append(i)
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and later[i_end - 1] == earlier[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append(i_end)
        counts, others = Counter(later[i:i_end]), Counter(earlier[j:j_end])
        place = {line: k for k, line in enumerate(earlier[j:j_end], j) if others[line] == 1}
        unique = [(k, place[line]) for k, line in enumerate(later[i:i_end], i) if counts[line] == 1 and line in place]
        anchors = longest_rising(unique)
        for (a, b), (a_next, b_next) in zip(anchors, [*anchors[1:], (i_end, j_end)]):
            ranges.append((a, a_next, b, b_next))
        if anchors:
            # The part before the first anchor ends with the anchor's neighbours, matched as a common end.
            ranges.append((i, anchors[0][0], j, anchors[0][1]))
    return sorted(matched)


def matched_lines(later: list[int], chars: list[int], earlier: list[int]) -> list[int]:
    """Positions that ``aligned_lines`` finds, and all other linking lines of ``earlier`` with their equal neighbours."""
    matched = set(aligned_lines(later, earlier))
    # Of several places of a line, one where the next or the previous line is equal too comes first.
    places: dict[tuple[int | None, ...], int] = {}
    for j, line in enumerate(earlier):
        places.setdefault((line,), j)
        if j:
            places.setdefault((earlier[j - 1], line, None), j)
            places.setdefault((None, earlier[j - 1], line), j - 1)
    for i, line in enumerate(later):
        if i in matched or chars[i] < LINKING_CHARS or (line,) not in places:
            continue
        around = [(None, line, *later[i + 1:i + 2]), (*later[max(i - 1, 0):i], line, None), (line,)]
        j = next(places[key] for key in around if key in places)
        for step in (1, -1):
            k = 0
            while 0 <= i + k < len(later) and 0 <= j + k < len(earlier) and later[i + k] == earlier[j + k] and (
                    not k or i + k not in matched):
                matched.add(i + k)
                k += step
    return sorted(matched)


def common_blocks(later: list[int], chars: list[int], earlier: list[int], least: int = BLOCK_CHARS) -> list[int]:
    """Positions of the matched lines that are long enough to link, or in runs of at least ``least`` characters."""
    found: list[int] = []
    run: list[int] = []
    for position in [*matched_lines(later, chars, earlier), -1]:
        if run and position != run[-1] + 1:
            whole = sum(chars[k] for k in run) >= least
            found += [k for k in run if whole or chars[k] >= LINKING_CHARS]
            run = []
        run.append(position)
    return found


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id with the hash and length of each line, white space at either end left out."""
    schema = pa.schema([("doc_id", pa.int64()), ("hashes", pa.list_(pa.int64())), ("chars", pa.list_(pa.int32()))])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema)
        for doc_id, text in python_rows(batches):
            lines = [line.strip() for line in text.split("\n")]
            out.rows.append((doc_id, [xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)
                                      for line in lines], [len(line) for line in lines]))
            yield from out.batches()
        yield from out.batches(last=True)

    return (docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(split, "doc_id long, hashes array<long>, chars array<int>"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and positions (from 0) of the lines that earlier documents hold too."""
    lines = stage(document_lines(docs).dropDuplicates(["doc_id"]))
    own = (lines.select("doc_id", F.explode(F.arrays_zip("hashes", "chars")).alias("line"))
           .filter(F.col("line.chars") >= LINKING_CHARS).select("doc_id", F.col("line.hashes").alias("line")))
    shared = (own.groupBy("line").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"))
              .filter("earlier < last").drop("last"))
    pairs = stage(own.join(shared, "line").filter("doc_id != earlier").select("doc_id", "earlier").distinct())
    aligned = (pairs.join(lines, "doc_id")
               .join(lines.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("others")), "earlier")
               .select("doc_id", "hashes", "chars", "others"))
    schema = pa.schema([("doc_id", pa.int64()), ("position", pa.int32())])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema)
        for doc_id, hashes, chars, others in python_rows(batches):
            out.rows += [(doc_id, position) for position in common_blocks(hashes, chars, others)]
            yield from out.batches()
        yield from out.batches(last=True)

    return (aligned.mapInArrow(align, "doc_id long, position int")
            .groupBy("doc_id").agg(F.collect_set("position").alias("positions")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``, and their number as ``n_removed_lines``.

    Lines count as equal if they differ only in white space at either end.
    Lines of fewer than 20 characters are cut only within blocks of 50 or more.  Every column and row is
    returned, a document whose lines all repeat with an empty text.  NULL and
    empty texts and rows with a NULL id are left as they are.  Rows that repeat
    an id must repeat the text as well; all of them are cut alike.  A column
    of the input called ``n_removed_lines`` is replaced.
    """
    removed = repeated_lines(docs).select(F.col("doc_id").alias("__cut_id"), F.col("positions").alias("__cut"))
    joined = docs.drop("n_removed_lines").join(removed, F.col("doc_id") == F.col("__cut_id"), "left")
    # The text is split once, and the lines that stay are picked by position.
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__cut"), lambda i: F.get(lines, i)), "\n"))[0]
    return joined.withColumn("text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(kept)).withColumn(
        "n_removed_lines", F.coalesce(F.size("__cut"), F.lit(0))).drop("__cut_id", "__cut")


def remove_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of removed lines, the length of what is left and that text's SHA-256."""
    cut = remove_repeated_lines(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_removed_lines", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars_left"),
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("left_sha256"))
