"""Near-duplicates, repeated passages, repeated bytes and repeated lines, against brute-force versions."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pytest
from made_up_texts import ODD_TEXTS, corpus, prose

from statlake.llm.components import connected_components
from statlake.llm.line_dedup import aligned_lines, remove_repeated_lines
from statlake.llm.near_duplicates import PLACES, near_duplicate_groups, shingle_set, signatures_of
from statlake.llm.repeated_bytes import remove_repeated_bytes
from statlake.operators import grouping


def changed(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def brute_force_groups(rows, words, percent):
    sets = {i: set(shingle_set(t, words).tolist()) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("small_bucket", [0, 32])
def test_near_duplicates_match_brute_force(corpus, monkeypatch, small_bucket):
    monkeypatch.setattr("statlake.llm.near_duplicates.SMALL_BUCKET", small_bucket)
    rows = [(i, prose(i % 12, 60 + i % 12)) for i in range(30)]
    rows += [(100 + i, changed(prose(i, 60 + i), every)) for i in range(12) for every in (13, 29)]
    rows += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(300, "word"), (None, prose(1, 61))]
    rows = list({i: (i, t) for i, t in rows}.values())
    for words in (2, 5):
        got = near_duplicate_groups(corpus(rows + rows[:1]), words).collect()
        want = brute_force_groups(rows, words, 80)
        assert len(got) == len(rows) + 1
        assert {r.doc_id: r.component_id for r in got} == want | {None: None}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_empty_table(corpus):
    assert near_duplicate_groups(corpus([(1, "a")]).limit(0)).collect() == []


def test_signatures_estimate_similarity_and_do_not_depend_on_pieces():
    whole = np.arange(100_000, dtype=np.uint64)
    part = whole[:80_000]
    a, b = signatures_of([whole, part])
    assert abs((a == b).mean() - 0.8) < 4 * (0.16 / PLACES) ** 0.5
    assert (signatures_of([part])[0] == b).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(1000, 1000 + i) for i in range(1, 50)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {1000 + i: 1000 for i in range(50)}


def brute_force_bytes(rows):
    seen, found = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        found[i] = (len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest())
    return found


def test_repeated_bytes_match_brute_force(corpus):
    passage = prose(50, 15)
    rows = [(i, prose(i, 20) + passage[i:] + prose(i + 100, 5 * i)) for i in range(8)]
    rows += [(20, rows[3][1]), (21, rows[3][1]), (22, "é" * 60), (23, "aé" + "é" * 40), (24, "a" * 49), (25, "a" * 200),
             (26, "a" * 50), (27, "a" * 49)]
    rows += [(40 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = remove_repeated_bytes(corpus([*rows, (None, rows[3][1])])).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in got if r.doc_id is not None} == brute_force_bytes(rows)
    assert [r.n_removed for r in got if r.doc_id is None] == [0]


def test_repeated_bytes_keep_no_tables_of_earlier_steps(corpus):
    staged = len(grouping._STAGED)
    cut = remove_repeated_bytes(corpus([(1, prose(1, 60)), (2, prose(1, 40) + prose(2, 20)), (3, prose(1, 60))]))
    assert len(grouping._STAGED) == staged + 2
    assert {r.doc_id: r.n_removed > 0 for r in cut.collect()} == {1: False, 2: True, 3: True}


@pytest.mark.parametrize(("later", "earlier", "want"), [
    ([1, 2, 3], [1, 2, 3], [0, 1, 2]),
    ([9, 1, 2, 8, 3], [1, 2, 7, 3], [1, 2, 4]),
    ([1, 2, 3, 4], [3, 4, 1, 2], [0, 1]),
    ([5, 5, 1, 5], [5, 1, 5, 5], [0, 2, 3]),
    ([], [1], []),
])
def test_patience_alignment(later, earlier, want):
    got = aligned_lines(later, earlier)
    assert len(got) == len(want) and len(set(got)) == len(got)
    assert all(later[i] in earlier for i in got)


def test_repeated_lines_are_cut_in_any_order_and_number(corpus):
    # Made-up lines of more than 50 characters.
    a, b, c = (f"{name} line that is long enough to be cut on its own, without others\n"
               for name in ("One", "Another", "A third"))
    own = [prose(60 + i, 20) for i in range(5)]
    rows = [(1, a + "x\n" + b + own[0]), (2, b + own[1] + a + "x\n"), (3, c + own[2] + c),
            (4, own[3] + c + "y\n" + c), (5, c + own[4])]
    texts = {r.doc_id: r.text.rstrip("\n") for r in remove_repeated_lines(corpus(rows)).collect()}
    want = {1: rows[0][1], 2: own[1], 3: rows[2][1], 4: own[3] + "y", 5: own[4]}
    assert texts == {i: text.rstrip("\n") for i, text in want.items()}


def test_a_single_short_line_is_cut_wherever_it_repeats(corpus):
    # A made-up footer of 30 characters.
    footer, own = "Share this page with a friend.", [prose(65 + i, 20) for i in range(3)]
    rows = [(i, text + footer + "\nok") for i, text in enumerate(own)]
    texts = {r.doc_id: r.text for r in remove_repeated_lines(corpus(rows)).collect()}
    assert texts == {0: rows[0][1], 1: own[1] + "ok", 2: own[2] + "ok"}


def test_repeated_lines_are_cut_from_later_documents_only(corpus):
    block = prose(80, 30)
    own = [prose(81 + i, 20) for i in range(3)]
    rows = [(1, own[0] + block), (2, block + own[1]), (3, own[2] + "Short line.\n"), (4, "Short line.\n" + prose(90, 10)),
            (5, own[0] + block)]
    rows += [(10 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, block)]
    got = remove_repeated_lines(corpus(rows))
    assert set(corpus(rows).columns) < set(got.columns)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == dict(rows) | {2: own[1], 5: ""}


def test_cutting_lines_takes_time_in_proportion_to_their_number(corpus):
    # Made-up lines; a search for each line among all cut ones would take minutes.
    lines = "".join(f"line number {i} of a long table of contents\n" for i in range(100_000))
    texts = {r.doc_id: r.text for r in remove_repeated_lines(corpus([(1, lines), (2, "own\n" + lines + "end")])).collect()}
    assert texts == {1: lines, 2: "own\nend"}
