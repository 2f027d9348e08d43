"""Language, quality and language-model scores: held-out accuracy and brute-force sums."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from made_up_texts import ODD_TEXTS, corpus, prose

from statlake.llm.language_id import byte_grams, identify_languages, learn_languages, number_grams
from statlake.llm.language_model import learn_language_model, score_texts, text_words
from statlake.llm.quality import learn_quality, score_quality

ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "éèàùabc"}


def test_languages_of_unseen_texts(spark, corpus):
    labelled = [(i, prose(i, 80, letters), lang) for i, (lang, letters) in enumerate(list(ALPHABETS.items()) * 10)]
    trees = learn_languages(spark.createDataFrame(labelled + [(99, "x", None), (98, None, "aa")],
                                                  "doc_id long, text string, lang string"))
    assert sorted(trees) == sorted(ALPHABETS)
    fresh = [(1000 + i, prose(1000 + i, 12, letters)) for i, letters in enumerate(ALPHABETS.values())]
    odd = [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = {r.doc_id: r for r in identify_languages(corpus(fresh + odd), trees).collect()}
    assert [got[1000 + i].lang_pred for i in range(3)] == list(ALPHABETS)
    assert [got[2000 + i].lang_pred == "und" for i in range(5)] == [True] * 4 + [False]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(corpus(fresh), {}).collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution(spark):
    trees = learn_languages(spark.createDataFrame([(1, prose(1, 200), "aa")], "doc_id long, text string, lang string"))
    for context in (b"abc", b"\n\n\n", b"a.\n", b"zzz"):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint32)
        # Escapes leave a little to bytes that a longer context has seen, so the sum may stay below one.
        assert 0.4 < np.exp2(-trees["aa"].bits(grams)).sum() <= 1 + 1e-9


def test_grams_are_numbered_alike_with_and_without_a_table(monkeypatch):
    grams = byte_grams([b"\n\n\n" + prose(3, 100).encode(), b"\n\n\nxyz"])
    distinct, where = number_grams(grams)
    monkeypatch.setattr("statlake.llm.language_id.LARGEST_TABLE_SIDE", 1)
    other, other_where = number_grams(grams)
    assert (distinct == other).all() and (where == other_where).all() and (distinct[where] == grams).all()


def test_quality_on_held_out_texts(spark, corpus):
    good = [(i, prose(i, 60)) for i in range(0, 400, 2)]
    bad = [(i, prose(i, 60).replace(" ", " $$ ").upper()) for i in range(1, 401, 2)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(300)] + [(5, 1, 0), (6, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    docs = corpus(good + bad + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)])
    got = {r.doc_id: r for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert len(got) == 405 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert all(got[i].predicted == 1 - i % 2 for i in range(300, 400))
    unlearned = score_quality(docs, learn_quality(docs, labels.limit(0))).collect()
    assert {r.score for r in unlearned} == {0.5}


def test_base_score_matches_brute_force_and_ngrams_help(corpus):
    phrase = "the cat sat on the mat and "
    rows = [(i, phrase * 20 + prose(i, 10)) for i in range(12)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    fresh = [(500, phrase * 3 + "unseen Word"), (501, "mat the on sat cat the " * 3), (None, "THE cat")]
    got = {r.doc_id: r for r in score_texts(corpus(rows + fresh), learn_language_model(corpus(rows))).collect()}
    counts = Counter(w for _, t in rows for w in text_words(t))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows + fresh:
        words, row = text_words(text), got[doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words), counts.total())
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / total) for w in words), abs_tol=1e-9)
    assert got[500].score > got[500].base_score + 5 and got[501].score < got[501].base_score + 1


def test_model_of_an_empty_corpus(corpus):
    model = learn_language_model(corpus([(1, "a")]).limit(0))
    assert [(r.n_known, r.base_score) for r in score_texts(corpus([(1, "a b")]), model).collect()] == [(0, 0.0)]


class BruteForceModel:
    """The same automaton in dictionaries, with every n-gram that occurs at least twice."""

    def __init__(self, texts):
        tokens = [[b"\n", *text_words(t)] for t in texts]
        self.words = Counter(w for t in tokens for w in t[1:])
        grams = Counter(tuple(t[i:i + n]) for t in tokens for n in (2, 3) for i in range(len(t) - n + 1))
        self.grams = {g: n for g, n in grams.items() if n >= 2}
        self.total = self.words.total() + 0.5 * (len(self.words) + 1)

    def chance(self, history, word):
        if not history:
            return (self.words[word] + 0.5) / self.total
        seen = self.words[history[0]] if len(history) == 1 else self.grams.get(history, 0)
        if (*history, word) in self.grams:
            return (self.grams[*history, word] - 0.5) / seen
        following = [g[-1] for g in self.grams if g[:-1] == history]
        left = 1 - sum((self.grams[*history, w] - 0.5) / seen for w in following)
        return left / (1 - sum(self.chance(history[1:], w) for w in following)) * self.chance(history[1:], word)

    def score(self, text):
        words = [b"\n", *text_words(text)]
        return sum(math.log10(self.chance(tuple(words[max(i - 2, 0):i]), words[i])) for i in range(1, len(words)))


def test_scores_match_a_brute_force_automaton(corpus, monkeypatch):
    monkeypatch.setattr("statlake.llm.language_model.CHUNK_TOKENS", 100)
    monkeypatch.setattr("statlake.llm.language_model.GROUP_TOKENS", 150)
    rows = [(i, prose(i, 40, "abc").replace("\n", " ")[:150]) for i in range(12)] + [(50 + i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + i, "a b c a b d") for i in range(3)]
    fresh = [(200, "a b c unseen a b d a"), (201, prose(77, 30, "abc")), (None, "b d a b c")]
    brute = BruteForceModel([t for _, t in rows])
    for history in [(b"a",), (b"a", b"b"), (b"\n",), (b"\n", b"a"), (b"c", b"unseen")]:
        assert math.isclose(sum(brute.chance(history, w) for w in [*brute.words, b"unseen"]), 1, rel_tol=1e-9)
    got = {r.doc_id: r.score for r in score_texts(corpus(rows + fresh), learn_language_model(corpus(rows))).collect()}
    assert len(got) == len(rows + fresh)
    assert all(math.isclose(got[i], brute.score(t), abs_tol=1e-8) for i, t in rows + fresh)


def test_rare_ngrams_are_kept_however_large_the_corpus(corpus):
    rows = [(i, prose(i, 2_000)) for i in range(60)] + [(100 + i, "seldom seen phrase") for i in range(2)]
    got = {r.doc_id: r for r in score_texts(corpus(rows), learn_language_model(corpus(rows))).collect()}
    assert got[100].score > got[100].base_score + 5
