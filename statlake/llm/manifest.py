"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is among them.

The rows of a group, such as a source, are the leaves of a tree of their own, and
the roots of all groups are the leaves of one more tree.  Every 16 consecutive
nodes of a level are hashed to one node of the next.

Aligned blocks of 256 leaves hash their own subtree.  The upper levels are a
butterfly exchange: in each round, blocks at the same place below 16 neighbouring
subtrees swap the roots of these, and each hashes them to the common ancestor
itself.  After the last round every block knows the root of its tree and all
siblings on the way there, so nothing has to be handed down again.

Only digests are shuffled, never the rows' texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.operators.grouping import attach_groups, stage

FANOUT = 16
# Levels that each block of leaves hashes on its own.
BLOCK_LEVELS = 2
BLOCK_LEAVES = FANOUT ** BLOCK_LEVELS


def row_digest(*columns: Column | str) -> Column:
    """SHA-256, as hexadecimal text, of a row's values: each as its length in bytes, ':' and its text, or '-' for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parent(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _next_level(level: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(level), F.lit(FANOUT)), lambda start: _parent(F.slice(level, start, FANOUT)))


def _siblings(level: Column, at: Column) -> Column:
    """The digests before and after the node ``at`` (from 0) among the children of its parent, each joined to one text."""
    place = at % FANOUT
    return F.struct(F.array_join(F.slice(level, at - place + 1, place), "").alias("before"),
                    F.array_join(F.slice(level, at + 2, FANOUT - 1 - place), "").alias("after"))


def _leaf_blocks(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, key, leaf, row) in the order of their keys, 256 to a row: tree, size, block, digest and leaves.

    ``size`` counts the leaves of the whole tree and ``digest`` is the root of the block's own subtree.  Sorting
    spreads a large tree over many partitions, so a leaf's place in its tree is its place in the partition plus
    the leaves in the partitions before.
    """
    ordered = stage(leaves.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
                    .select("tree", "leaf", "row", F.spark_partition_id().alias("part"),
                            F.monotonically_increasing_id().alias("at")))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = attach_groups(ordered, parts, ["tree", "part"]).withColumn("at", F.col("at") + F.col("shift"))
    blocks = placed.groupBy("tree", "size", F.floor(F.col("at") / BLOCK_LEAVES).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct((F.col("at") % BLOCK_LEAVES).cast("int").alias("at"), "leaf", "row"))).alias("leaves"))
    blocks = blocks.withColumn("level0", F.transform("leaves", lambda leaf: leaf["leaf"]))
    for height in range(BLOCK_LEVELS):
        level = F.col(f"level{height}")
        blocks = blocks.withColumn(f"level{height + 1}", F.when(F.col("size") > FANOUT ** height, _next_level(level))
                                   .otherwise(level))
    return stage(blocks.withColumn("digest", F.col(f"level{BLOCK_LEVELS}")[0]))


def _exchanged(blocks: DataFrame) -> DataFrame:
    """The root of the tree and the siblings on the way there, for each block: tree, block, top and path."""
    largest = blocks.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    nodes = blocks.select("tree", "size", "block", "digest", F.array().cast(
        "array<struct<before:string,after:string>>").alias("path"))
    height = BLOCK_LEVELS
    while FANOUT ** height < largest:
        width = FANOUT ** (height - BLOCK_LEVELS)
        last_block = F.ceil(F.col("size") / BLOCK_LEAVES) - 1
        last, low = F.floor(last_block / width), F.col("block") % width
        # The last subtree may have fewer blocks than its neighbours; these also stand in where it has none.
        places = F.when((F.floor(F.col("block") / width) == last) & (last % FANOUT != 0), F.sequence(
            low, F.lit(width - 1).cast("long"), last_block - last * width + 1)).otherwise(F.array(low))
        groups = (
            nodes.withColumn("place", F.explode(places))
            .groupBy("tree", "size", F.floor(F.col("block") / (width * FANOUT)).alias("run"), "place")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.floor(F.col("block") / width).alias("subtree"), "block", "digest", (low == F.col("place")).alias("own"),
                "path"))).alias("members"))
            .withColumn("level", F.transform("members", lambda m: m["digest"])))
        # In a tree that is done, each block is alone and keeps what it has.
        grows = F.col("size") > FANOUT ** height
        nodes = (
            groups.select("tree", "size", "level", F.when(grows, _parent(F.col("level"))).otherwise(F.col("level")[0])
                          .alias("digest"), F.posexplode("members").alias("at", "member"))
            .filter("member.own")
            .select("tree", "size", "member.block", "digest", F.when(grows, F.concat(
                "member.path", F.array(_siblings(F.col("level"), F.col("at"))))).otherwise(F.col("member.path")).alias("path")))
        height += 1
    return nodes.select("tree", "block", F.col("digest").alias("top"), "path")


def _proved(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """Each leaf's row with the other columns of its block's ``tops``, where ``path`` starts from the leaf."""
    others = [c for c in tops.columns if c not in ("tree", "block", "path")]
    own = [F.when(F.col("size") > FANOUT ** height, _siblings(F.col(f"level{height}"), F.floor(
        F.col("leaf.at") / FANOUT ** height).cast("int"))) for height in range(BLOCK_LEVELS)]
    levels = [f"level{height}" for height in range(BLOCK_LEVELS)]
    return (attach_groups(blocks.select("tree", "block", "size", "leaves", *levels), tops, ["tree", "block"])
            .select("size", *levels, *others, "path", F.explode("leaves").alias("leaf"))
            .select("leaf.row", *others, F.concat(F.array_compact(F.array(*own)), "path").alias("path")))


def prove_rows(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Every row with the digests and the proof that bind it to the whole table.

    ``leaf`` names the column with each row's digest (see ``row_digest``).  The
    rows of one value of ``group`` form a tree in ascending ``order``; groups
    follow each other by their value.  NULLs come first in both, and rows with
    the same order follow each other by digest, repeated rows included.

    Adds ``subroot`` (the root of the row's group), ``root`` (of the whole table)
    and ``proof``: for each level up to the root, the siblings before and after
    the row's ancestor.  Columns of these names are replaced; an empty table
    gives an empty one.
    """
    kept = rows.drop("subroot", "root", "proof")
    # Sorting reads its input twice, so the digests are written before.
    blocks = _leaf_blocks(stage(kept.select(F.col(group).alias("tree"), F.struct(order, leaf).alias("key"),
                                            F.col(leaf).alias("leaf"), F.struct("*").alias("row"))))
    tops = stage(_exchanged(blocks))
    groups = _leaf_blocks(tops.filter("block = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"), F.struct("tree").alias("row")))
    roots = _proved(groups, _exchanged(groups)).select("row.tree", F.col("top").alias("root"), F.col("path").alias("above"))
    tops = (attach_groups(tops.withColumnRenamed("top", "subroot"), roots, ["tree"])
            .withColumn("path", F.concat("path", "above")).drop("above"))
    return _proved(blocks, tops).select("row.*", "subroot", "root", F.col("path").alias("proof"))


def root_from(leaf: Column | str, proof: str = "proof") -> Column:
    """The root that a row's digest and its proof lead to; it is the table's root only for the row that was proved."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))
