"""The Merkle manifest against trees built one node at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from statlake.llm.manifest import prove_rows, root_from, row_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute_force_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the joined siblings before and after it on every level."""
    paths, level, height = [[] for _ in leaves], leaves, 0
    while len(level) > 1:
        for i, path in enumerate(paths):
            at = i // 16 ** height
            run = at // 16 * 16
            path.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level, height = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)], height + 1
    return level[0], paths


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "c": 256, "d": 257, "é": 300, "z": 5000, **{f"s{i:02}": i for i in range(1, 15)}}
    return [(i * 7 % 10_007, group, f"text {i}" if i % 9 else None)
            for group, n in sizes.items() for i in range(len(group or "") * 5000, len(group or "") * 5000 + n)]


def test_proofs_match_brute_force(spark, rows):
    table = spark.createDataFrame(rows + rows[:2], "doc_id long, source string, text string").withColumn("root", F.lit("own"))
    got = prove_rows(table.withColumn("leaf", row_digest("doc_id", "source", "text")).repartition(7), "leaf", "source", "doc_id")
    assert got.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    found = {}
    for r in got.withColumn("folded", root_from("leaf")).collect():
        assert r.folded == r.root
        found.setdefault((r.source, r.doc_id, r.leaf), []).append((r.subroot, r.root, [tuple(p) for p in r.proof]))

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in rows + rows[:2]:
        trees.setdefault(row[1], []).append((row[0], leaf(row)))
    groups = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: brute_force_tree([d for _, d in sorted(trees[g])]) for g in groups}
    root, above = brute_force_tree([subtrees[g][0] for g in groups])
    for g, upper in zip(groups, above):
        want = {}
        for (doc_id, own), path in zip(sorted(trees[g]), subtrees[g][1]):
            want.setdefault((g, doc_id, own), []).append((subtrees[g][0], root, path + upper))
        for key, proofs in want.items():
            assert sorted(found.pop(key)) == sorted(proofs)
    assert not found


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = spark.range(40).select("id", F.lit(None).cast("string").alias("group"), row_digest("id").alias("leaf"))
    proved = prove_rows(rows, "leaf", "group", "id").withColumn("other", root_from(row_digest(F.col("id") + 1)))
    assert proved.filter("other = root").isEmpty() and proved.select("root").distinct().count() == 1


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(None, None, "x")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in prove_rows(one, "leaf", "source", "doc_id").collect()] == [(None, None, "x", "x", "x", [])]
    assert prove_rows(one.limit(0), "leaf", "source", "doc_id").collect() == []
