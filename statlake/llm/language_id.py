"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts is learned: how often each byte
followed the 3, 2, 1 and 0 bytes before it.  A text is then scored by its exact
code length under each language's frozen statistics.  A byte that its longest
known context has not seen costs an escape and is looked up in the next shorter
context, down to an even choice among all bytes.  The language that needs the
fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.texts import id_remainder, python_rows, sampling_hash
from statlake.sources.tables import read_input

DOCUMENTS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"
LONGEST_CONTEXT = 3
SEGMENT_BYTES = 1 << 20
LARGEST_TABLE_SIDE = 4_000
# Code lengths are compared through exp(); beyond this many bits the loser's share is zero anyway.
FARTHEST_BITS = 1_000.0


def byte_grams(segments: list[bytes]) -> np.ndarray:
    """For each byte of each segment, the byte with the three before it as one 32-bit number.

    Each segment starts with three bytes of context that are not counted themselves.
    """
    data = np.frombuffer(b"".join(segments), dtype=np.uint8).astype(np.uint32)
    grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    counted = np.ones(len(grams), dtype=bool)
    for end in np.cumsum([len(s) for s in segments])[:-1]:
        counted[end - 3:end] = False
    return grams[counted]


def number_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams, and for each gram its position among them.

    Texts use few of all byte pairs, so pairs get small numbers and two of them
    index a table; only where pairs are too many are the grams sorted.
    """
    first, second = grams >> np.uint32(16), grams & np.uint32(0xFFFF)
    used = np.zeros(1 << 16, dtype=bool)
    used[first] = used[second] = True
    pairs = np.flatnonzero(used)
    if len(pairs) > LARGEST_TABLE_SIDE:
        return np.unique(grams, return_inverse=True)
    number = np.zeros(1 << 16, dtype=np.int32)
    number[pairs] = np.arange(len(pairs))
    cells = number[first] * np.int32(len(pairs)) + number[second]
    table = np.zeros(len(pairs) ** 2, dtype=np.int32)
    table[cells] = 1
    filled = np.flatnonzero(table)
    table[filled] = np.arange(len(filled))
    distinct = (pairs[filled // len(pairs)] << 16) | pairs[filled % len(pairs)]
    return distinct.astype(np.uint32), table[cells]


def text_segments(text: str) -> Iterator[bytes]:
    """A lower-cased text as UTF-8 segments of bounded length, each with three bytes of context before it."""
    data = b"\n\n\n" + text.lower().encode("utf-8", "replace")
    for start in range(3, len(data), SEGMENT_BYTES):
        yield data[start - 3:start + SEGMENT_BYTES]


@dataclass
class ContextTree:
    """One language's frozen statistics, by context length: known grams with bits, known contexts with escape bits."""

    grams: list[np.ndarray]
    gram_bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escape_bits: list[np.ndarray]

    @classmethod
    def learn(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """From distinct four-byte grams and their counts; shorter contexts are sums over longer ones."""
        tree = cls([], [], [], [])
        for length in range(LONGEST_CONTEXT + 1):
            known, where = np.unique(grams & np.uint32((1 << (8 * length + 8)) - 1), return_inverse=True)
            seen = np.bincount(where, weights=counts)
            contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = np.bincount(of, weights=seen), np.bincount(of)
            tree.grams.append(known)
            tree.gram_bits.append(np.log2((total + kinds)[of] / seen))
            tree.contexts.append(contexts)
            tree.escape_bits.append(np.log2((total + kinds) / kinds))
        return tree

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each gram."""
        bits, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for length in range(LONGEST_CONTEXT, -1, -1):
            wanted = grams[open_] & np.uint32((1 << (8 * length + 8)) - 1)
            at = np.minimum(np.searchsorted(self.grams[length], wanted), len(self.grams[length]) - 1)
            found = self.grams[length][at] == wanted
            bits[open_[found]] += self.gram_bits[length][at[found]]
            open_, context = open_[~found], wanted[~found] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[length], context), len(self.contexts[length]) - 1)
            known = self.contexts[length][at] == context
            bits[open_[known]] += self.escape_bits[length][at[known]]
        bits[open_] += 8.0
        return bits


def learn_languages(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, ContextTree]:
    """Context trees from about ``per_language`` documents of each language, chosen by a hash of their ids.

    ``labelled`` has doc_id, text and lang.  Rows without a text or a language
    are left out.  Only gram counts of the sampled documents reach the caller.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    totals = {lang: n for lang, n in rows.groupBy("lang").agg(F.count("*")).collect()}
    if not totals:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, per_language / n)])
    sampled = rows.filter(sampling_hash("doc_id") < share[F.col("lang")])
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for text, lang in python_rows([batch]):
                texts.setdefault(lang, []).extend(text_segments(text))
            for lang, segments in texts.items():
                if segments:
                    grams, where = number_grams(byte_grams(segments))
                    counts = np.bincount(where, minlength=len(grams))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                        schema=schema)

    counted = (sampled.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return {lang: ContextTree.learn(own["gram"].to_numpy(np.uint32), own["n"].to_numpy(float))
            for lang, own in sorted(counted.groupby("lang"), key=lambda x: x[0])}


def predict_texts(texts: Iterable[str | None], trees: dict[str, ContextTree]) -> Iterator[tuple]:
    """(language, probability, bits per byte) of each text, see ``identify_languages``."""
    languages = sorted(trees)

    def scored(waiting: list[list[bytes]]) -> Iterator[tuple]:
        segments = [segment for own in waiting for segment in own]
        if segments:
            grams, where = number_grams(byte_grams(segments))
            ends = np.cumsum([sum(len(s) - 3 for s in own) for own in waiting])
            per_gram = [trees[name].bits(grams) for name in languages]
        for k, own in enumerate(waiting):
            if not own:
                yield UNDETERMINED, 0.0, None
                continue
            start = ends[k - 1] if k else 0
            bits = np.array([of[where[start:ends[k]]].sum() for of in per_gram])
            best = int(bits.argmin())
            behind = np.exp2(-np.minimum(bits - bits[best], FARTHEST_BITS))
            yield languages[best], float(1 / behind.sum()), float(bits[best] / (ends[k] - start))

    waiting, size = [], 0
    for text in texts:
        known = languages and text and any(map(str.isalpha, text))
        waiting.append(list(text_segments(text)) if known else [])
        size += len(text) if known else 1
        if size >= 4 * SEGMENT_BYTES:
            yield from scored(waiting)
            waiting, size = [], 0
    yield from scored(waiting)


def identify_languages(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Each document's most likely language, with its posterior probability and its bits per byte.

    Returns one row per input row, repeated rows and rows with a NULL id
    included: doc_id, lang_pred, score and bits_per_byte.  A NULL text, a text
    without a letter, and any text when no language was learned give ``und``
    with score 0 and NULL bits.  Equal code lengths go to the language whose
    name sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("bits_per_byte", pa.float64())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*predict_texts((text for text, in python_rows([batch.select(["text"])])), shared.value))
                ids = batch.column("doc_id").cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(values, field.type) for values, field in zip(found, list(schema)[1:]))],
                    schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, bits_per_byte double")


def documents_in_known_languages(docs: DataFrame, trees: dict[str, ContextTree],
                                 languages: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has a language, or one of the chosen ``languages``.

    All columns are kept, and ``lang`` is set to the language found.  Rejected are
    texts that give ``und``, and texts that no learned language describes better
    than an even choice among all bytes would.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, bits is not None and bits < 8 and (languages is None or lang in languages)) for lang, _, bits in
                     predict_texts((text for text, in python_rows([batch.select(["text"])])), shared.value)]
            named = batch.set_column(batch.schema.get_field_index("lang"), "lang", pa.array([n for n, _ in found], pa.string()))
            yield named.filter(pa.array([kept for _, kept in found], pa.bool_()))

    labelled = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    return labelled.mapInArrow(keep, labelled.schema)


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents the trees never learned from, among them any without an id.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(True))
    predicted = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
