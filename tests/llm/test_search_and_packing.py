"""Nearest neighbours, benchmark passages, packing and the pipeline on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from made_up_texts import ODD_TEXTS, corpus, prose

from statlake.llm.decontamination import benchmark_passages
from statlake.llm.neighbours import nearest_neighbours
from statlake.llm.packing import pack_documents, tokenizer_definition


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("statlake.llm.neighbours.CANDIDATE_BLOCK", 64)
    monkeypatch.setattr("statlake.llm.neighbours.QUERY_BLOCK", 8)
    drawn = np.random.default_rng(5).normal(size=(300, 12))
    drawn[100:200] = drawn[7]
    rows = [(i, v.tolist(), i) for i, v in enumerate(drawn)]
    odd = [(900, None, 0), (901, [0.0] * 12, 0), (902, [None] * 12, 0), (903, [float("nan")] * 12, 0), (904, [1.0], 0),
           (905, [float("inf")] * 12, 0), (None, [1.0] * 12, 0), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int").repartition(4)
    got = sorted(tuple(r) for r in nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors).collect())
    unit = drawn / np.linalg.norm(drawn, axis=1)[:, None]
    want = []
    for q in range(0, 300, 20):
        near = sorted((-round(float(unit[q] @ unit[i]), 12), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(near)]
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], atol=1e-11)


def test_neighbours_are_not_sent_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr("statlake.llm.neighbours.CANDIDATE_BLOCK", 16)
    drawn = np.random.default_rng(6).normal(size=(90, 4)).tolist()
    vectors = spark.createDataFrame(list(enumerate(drawn)), "vec_id long, embedding array<double>")
    whole = nearest_neighbours(vectors, vectors)
    assert "Broadcast" not in whole._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr("statlake.llm.neighbours.QUERIES_AT_ONCE", 7)
    in_parts = nearest_neighbours(vectors, vectors).collect()
    assert len(in_parts) == 450 and sorted(r[:3] for r in in_parts) == sorted(r[:3] for r in whole.collect())


def test_benchmark_passages(spark, corpus):
    items = [(1, prose(1, 30)), (2, prose(2, 45)), (3, "too short item"), (4, None), (None, prose(3, 20)), (1, prose(1, 30))]
    almost = prose(2, 45).split(" ")
    almost[1] = "other"
    rows = [(1, prose(10, 50) + prose(1, 30).upper() + prose(11, 10)), (2, prose(12, 33) + " ".join(almost)),
            (3, prose(13, 200)), (4, prose(14, 20) + " ".join(prose(2, 45).split(" ")[:15])), (5, "too short item")]
    rows += [(10 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, prose(1, 30))]
    got = benchmark_passages(corpus(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2)} and len(got) == 2
    assert benchmark_passages(corpus(rows).limit(0), spark.createDataFrame(items, "item_id long, text string")).isEmpty()


def test_changed_passages_are_found(spark, corpus):
    draw = random.Random(6)

    def changed(text: str) -> str:
        """``text`` with one word in ten replaced, at random places."""
        words = text.split()
        for i in draw.sample(range(len(words)), max(1, len(words) // 10)):
            words[i] = "".join(draw.choices("klmnopqrst", k=draw.randint(2, 6)))
        return " ".join(words)

    items = {i: prose(2_000 + i, 16 + i % 44) for i in range(220)}
    rows = [(i, prose(3_000 + i, 40) + changed(text) + " " + prose(4_000 + i, 40)) for i, text in items.items()]
    rows += [(1_000 + i, prose(5_000 + i, 150)) for i in range(200)]
    got = benchmark_passages(corpus(rows), spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in got) and len(got) >= 0.95 * len(items)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_definition()


def test_packing_places_every_token_once(corpus, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, prose(i, 7 * i + 1)) for i in range(40)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(200, " two  spaces\n\n and \t tabs's "), (201, "日本語 <|endoftext|>"), (202, "a" + " " * 2_000_000 + "b"), (203, "ab" * 20_000)]
    pieces = pack_documents(corpus(rows).coalesce(2), vocabulary, sequence_tokens=64, open_windows=4).toPandas()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert set(own.doc_tokens) == {len(ids)}
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)]
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 64 and (filled < 64).sum() <= 2
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]


def test_pipeline_drops_copies_and_leaks_and_keeps_clean_documents(spark, tmp_path, vocabulary):
    import corpus_pipeline

    clean = [(i, prose(i, 80)) for i in range(19)] + [(19, prose(19, 80).replace("\n", " "))]
    item = prose(500, 40)
    near = clean[5][1].split()
    near[20::25] = ["changed"] * len(near[20::25])
    rows = [*clean, (29, " ".join(near)), (30, clean[3][1]), (31, "other " + clean[19][1]), (32, prose(40, 50) + item), (33, None), (34, "12 !")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in rows], columns).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(20)) and {r.lang for r in docs.collect()} == {"aa"}
    labelled = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, labelled, str(tmp_path), ["bb"]).isEmpty()
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(20))
