"""Scoring texts with an n-gram language model stored as a weighted backoff automaton.

The model is learned from the whole training corpus: every word, and every pair
and triple of words that occurs at least twice.  N-grams are the states of an
automaton.  From a state, a word that was seen next leads on along an arc with its
smoothed probability; any other word takes the failure arc to the state of the
next shorter history, at the cost of its backoff weight, and in the end falls
back on the word's own share of the corpus.

The automaton grows with the corpus, so it stays in a table with one row per
n-gram, found by a hash of its words: how often the n-gram occurs, which gives
the probability of the arc that leads to it, and its backoff weight as a state.
Texts are scored many at a time: they ask for the rows of all their n-grams, and
each group of rows answers the questions that fall to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.near_duplicates import mix
from statlake.llm.texts import RowBuffer, id_remainder, python_rows
from statlake.operators.grouping import discard_staged, stage
from statlake.sources.tables import read_input

LEAST_COUNT = 2
DISCOUNT = 0.5
SMOOTHING = 0.5
# Tokens of the texts that are handled together, and tokens for each group of n-grams.
CHUNK_TOKENS, GROUP_TOKENS = 500_000, 1_000_000
END = b"\n"


def text_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, split at ASCII white space, and the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def longer(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of the n-grams made of a history and a word, from the keys of both."""
    return mix(mix(history + np.uint64(1)) + word)


def token_chunks(docs: DataFrame) -> DataFrame:
    """The texts as word keys, many texts to a row.

    ``words`` holds the distinct keys of a row, ``places`` the number of each
    token's key among them, and ``sizes`` the number of tokens of each text.
    """
    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        *((name, pa.binary()) for name in ("sizes", "words", "places"))])

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chunk = RowBuffer(schema, 1), TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0

        def row() -> tuple:
            words, places = np.unique(np.concatenate(texts), return_inverse=True)
            sizes = np.fromiter(map(len, texts), np.int32, len(texts))
            return chunk, doc_ids, sizes.tobytes(), words.tobytes(), places.astype(np.int32).tobytes()

        for doc_id, text in python_rows(batches):
            found = text_words(text)
            doc_ids.append(doc_id)
            texts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))
            size += len(found)
            if size >= CHUNK_TOKENS:
                out.rows.append(row())
                yield from out.batches()
                doc_ids, texts, size, chunk = [], [], 0, chunk + 1
        if texts:
            out.rows.append(row())
            yield from out.batches()

    return docs.select("doc_id", "text").mapInArrow(
        tokenize, "chunk long, doc_ids array<long>, sizes binary, words binary, places binary")


@dataclass
class Tokens:
    """Keys of each token of a chunk, of the word before it, and of the pair and the triple that end with it."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    history: np.ndarray
    triple: np.ndarray
    first: np.ndarray

    @classmethod
    def read(cls, sizes: bytes, words: bytes, places: bytes) -> Tokens:
        """An end mark stands before each text; the first token of a text has no history of two words."""
        word = np.frombuffer(words, np.uint64)[np.frombuffer(places, np.int32)]
        starts = np.cumsum(np.frombuffer(sizes, np.int32)) - np.frombuffer(sizes, np.int32)
        before = np.roll(word, 1)
        before[starts] = xxhash.xxh3_64_intdigest(END)
        pair = longer(before, word)
        history = np.roll(pair, 1)
        first = np.zeros(len(word), bool)
        first[starts] = True
        return cls(word, before, pair, history, longer(history, word), first)


def group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """The group that each key belongs to, as ``pmod`` gives it for keys stored as signed numbers."""
    return np.mod(keys.view(np.int64), groups)


def by_group(keys: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the positions of its keys, in rising order."""
    own = group_of(keys, groups)
    order = np.argsort(own, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
        if len(part):
            yield int(own[part[0]]), part


def count_words(chunks: DataFrame) -> DataFrame:
    """How often each word occurs: key, n."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, places in python_rows(batches):
            n = np.bincount(np.frombuffer(places, np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, np.int64)), pa.array(n)], names=["key", "n"])

    return chunks.select("words", "places").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_ngrams(chunks: DataFrame, groups: int) -> DataFrame:
    """Pairs and triples that occur often enough: key, history, last (word), n.

    For triples, ``shorter_n`` counts the pair without the first word; for pairs it is NULL.
    """
    names = ["before", "word", "history", "n"]
    schema = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in names)])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 50)
        for row in python_rows(batches):
            tokens = Tokens.read(*row)
            history = np.where(tokens.first, np.uint64(0), tokens.history)
            # Sorted by pair, so that equal values lie together and are sent in little space.
            order = np.lexsort((history, tokens.pair))
            pair, history = tokens.pair[order], history[order]
            starts = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (history[1:] != history[:-1])))
            n = np.diff(np.append(starts, len(pair)))
            columns = [tokens.before[order][starts], tokens.word[order][starts], history[starts], n]
            for part, own in by_group(pair[starts], groups):
                out.rows.append((part, *(column[own].tobytes() for column in columns)))
                yield from out.batches()
        yield from out.batches(last=True)

    def count(group: pa.Table) -> pa.Table:
        before, word, history, n = (np.frombuffer(b"".join(group[name].to_pylist()), np.uint64) for name in names)
        pair = longer(before, word)
        order = np.lexsort((history, pair))
        pair, before, word, history, n = (column[order] for column in (pair, before, word, history, n.view(np.int64)))
        new_pair = np.append(True, pair[1:] != pair[:-1])
        pairs = np.flatnonzero(new_pair)
        triples = np.flatnonzero(new_pair | np.append(True, history[1:] != history[:-1]))
        pair_n, triple_n = np.add.reduceat(n, pairs), np.add.reduceat(n, triples)
        shorter_n = pair_n[np.cumsum(new_pair)[triples] - 1]
        keep = (triple_n >= LEAST_COUNT) & (history[triples] != 0)
        triples, triple_n, shorter_n = triples[keep], triple_n[keep], shorter_n[keep]
        pairs, pair_n = pairs[pair_n >= LEAST_COUNT], pair_n[pair_n >= LEAST_COUNT]
        keys = np.concatenate([pair[pairs], longer(history[triples], word[triples])])
        return pa.table({
            "key": keys.view(np.int64), "history": np.concatenate([before[pairs], history[triples]]).view(np.int64),
            "last": np.concatenate([word[pairs], word[triples]]).view(np.int64), "n": np.concatenate([pair_n, triple_n]),
            "shorter_n": pa.array(np.concatenate([pair_n, shorter_n]), mask=np.arange(len(keys)) < len(pairs))})

    return (chunks.select("sizes", "words", "places")
            .mapInArrow(deal, f"part long, {', '.join(f'{name} binary' for name in names)}")
            .groupBy("part").applyInArrow(count, "key long, history long, last long, n long, shorter_n long"))


@dataclass
class LanguageModel:
    """The automaton as a table (key, n, backoff) of words, pairs and triples, and the size of the training corpus."""

    ngrams: DataFrame
    tokens: int
    distinct: int

    @property
    def total(self) -> float:
        """What the smoothed counts of all words, and of one unseen word, add up to."""
        return self.tokens + SMOOTHING * (self.distinct + 1)


def learn_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words and repeated n-grams of the texts of ``docs`` (NULL: empty) and weigh the failure arcs.

    What the discount takes from every count, and what n-grams that occur once
    made up, goes to the failure arc, so that the probabilities after each
    history still add up to one.
    """
    chunks = stage(token_chunks(docs.select(F.lit(None).cast("long").alias("doc_id"), "text")))
    words = stage(count_words(chunks))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = LanguageModel(words, tokens, distinct)
    ngrams = stage(count_ngrams(chunks, tokens // GROUP_TOKENS + 1))
    pairs, triples = ngrams.filter("shorter_n IS NULL"), ngrams.filter("shorter_n IS NOT NULL")

    def word_counts(key: str, n: str) -> DataFrame:
        return words.select(F.col("key").alias(key), F.col("n").alias(n))

    own = F.sum(F.col("n") - DISCOUNT).alias("own")
    after_word = (pairs.join(word_counts("last", "last_n"), "last").groupBy("history")
                  .agg(own, (F.sum(F.col("last_n") + SMOOTHING) / model.total).alias("below"))
                  .join(word_counts("history", "seen"), "history").select("history", "own", "seen", "below"))
    after_pair = (triples.groupBy("history").agg(own, F.sum(F.col("shorter_n") - DISCOUNT).alias("shorter"))
                  .join(pairs.select(F.col("key").alias("history"), "last", F.col("n").alias("seen")), "history")
                  .join(word_counts("last", "last_n"), "last")
                  .select("history", "own", "seen", (F.col("shorter") / F.col("last_n")).alias("below")))
    least = F.lit(1e-9)
    backoff = after_word.union(after_pair).select(F.col("history").alias("key"), F.log10(
        F.greatest(1 - F.col("own") / F.col("seen"), least) / F.greatest(1 - F.col("below"), least)).alias("backoff"))
    model.ngrams = stage(words.select("key", "n").union(ngrams.select("key", "n")).join(backoff, "key", "left")
                         .select("key", "n", F.coalesce("backoff", F.lit(0.0)).alias("backoff")))
    discard_staged(chunks, words, ngrams)
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """log10 probabilities of whole texts, one row per input row, in no given order.

    Returns doc_id, n_tokens (words and one end mark), n_known (tokens seen in
    training), train_tokens, base_score (every token by its own share of the
    corpus) and score (by the n-gram automaton).  A NULL or empty text is its
    end mark alone.  Repeated rows and rows with a NULL id are scored like any
    other, and columns other than ``doc_id`` and ``text`` are not looked at.
    """
    chunks = stage(token_chunks(docs))
    groups = max(model.tokens, chunks.count() * CHUNK_TOKENS) // GROUP_TOKENS + 1
    total, train_tokens = model.total, model.tokens

    answer_schema = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("size", pa.int64()),
                               *((name, pa.binary()) for name in ("found", "n", "weighted", "weights"))])

    def asked(tokens: Tokens) -> np.ndarray:
        return np.unique(np.concatenate([tokens.word, tokens.before, tokens.pair, tokens.triple[~tokens.first]]))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary())]), 50)
        for chunk, *row in python_rows(batches):
            keys = asked(Tokens.read(*row))
            for part, own in by_group(keys, groups):
                out.rows.append((part, chunk, keys[own].tobytes()))
                yield from out.batches()
        yield from out.batches(last=True)

    def answer(questions: pa.Table, ngrams: pa.Table) -> pa.Table:
        known, n, backoff = (ngrams[name].to_numpy() for name in ("key", "n", "backoff"))
        order = np.argsort(known)
        known, n, backoff = known[order], n[order], backoff[order]
        rows = []
        for part, chunk, keys in zip(*(questions[name].to_pylist() for name in ("part", "chunk", "keys"))):
            keys = np.frombuffer(keys, np.int64)
            at = np.searchsorted(known, keys)
            found = np.append(known, 0)[at] == keys
            found[at == len(known)] = False
            # Most n-grams are unknown, and most others, such as all triples, have no weight: one bit tells each.
            weights = backoff[at[found]]
            rows.append((part, chunk, len(keys), np.packbits(found).tobytes(), n[at[found]].tobytes(),
                         np.packbits(weights != 0).tobytes(), weights[weights != 0].tobytes()))
        columns = zip(*rows) if rows else [[]] * len(answer_schema)
        return pa.table([pa.array(column, field.type) for column, field in zip(columns, answer_schema)], schema=answer_schema)

    def answered(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Count and backoff weight of each key of a question, 0 where there is none."""
        n, backoff = np.zeros(row["size"], np.int64), np.zeros(row["size"])
        found = np.flatnonzero(np.unpackbits(np.frombuffer(row["found"], np.uint8), count=row["size"]))
        n[found] = np.frombuffer(row["n"], np.int64)
        weighted = np.unpackbits(np.frombuffer(row["weighted"], np.uint8), count=len(found)).astype(bool)
        backoff[found[weighted]] = np.frombuffer(row["weights"], np.float64)
        return n, backoff

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = texts.to_pylist()
        tokens = Tokens.read(row["sizes"], row["words"], row["places"])
        keys = asked(tokens)
        order = np.concatenate([own for _, own in by_group(keys, groups)])
        n, backoff = np.empty(len(keys), np.int64), np.empty(len(keys))
        n[order], backoff[order] = map(np.concatenate, zip(*map(answered, answers.sort_by("part").to_pylist())))
        word, before, pair = (np.searchsorted(keys, k) for k in (tokens.word, tokens.before, tokens.pair))
        history = np.roll(pair, 1)
        triple_n = np.zeros(len(word), np.int64)
        triple_n[~tokens.first] = n[np.searchsorted(keys, tokens.triple[~tokens.first])]

        def arc(seen: np.ndarray, of: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
            return np.where(seen > 0, np.log10(np.maximum(seen - DISCOUNT, DISCOUNT) / np.maximum(of, 1)), otherwise)

        base = np.log10((n[word] + SMOOTHING) / total)
        after_word = arc(n[pair], n[before], backoff[before] + base)
        after_pair = arc(triple_n, n[history], np.where(tokens.first, 0.0, backoff[history]) + after_word)
        sizes = np.frombuffer(row["sizes"], np.int32)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": sizes.astype(np.int64),
            "n_known": np.add.reduceat((n[word] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), train_tokens, np.int64),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(after_pair, starts)})

    questions = chunks.select("chunk", "sizes", "words", "places").mapInArrow(ask, "part long, chunk long, keys binary")
    ngrams = model.ngrams.select(F.pmod("key", F.lit(groups)).cast("long").alias("part"), "key", "n", "backoff")
    answers = questions.groupBy("part").cogroup(ngrams.groupBy("part")).applyInArrow(
        answer, "part long, chunk long, size long, found binary, n binary, weighted binary, weights binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model of four fifths of them; the others, and any without an id, are held out."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(True))
    scored = score_texts(docs, learn_language_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
