"""A Merkle tree over the rows of a dataset, from which any single row can be checked.

A node is the lowercase hex SHA-256 digest of up to three consecutive nodes.
Nodes are handled in aligned blocks: a block keeps each of its levels as one
string of digests, each 64 characters wide, so parents are the digests of
fixed-width substrings and a node's siblings are the substrings beside it.
The tops of the blocks are the nodes of the next round, until one is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import running_total
from orderlens.session import shared_root

FAN = 3
BLOCK_LEVELS = 6
BLOCK_NODES = FAN ** BLOCK_LEVELS
WIDTH = 64


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for a null, else the size in UTF-8 bytes, ``:`` and the text of each."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def with_levels(members: Column, more_blocks: Column) -> Column:
    """All levels of a block: its nodes' digests, their parents', and so on.

    A block that isn't alone goes up all ``BLOCK_LEVELS`` levels, even with a
    single node; a block that holds all nodes stops at one node.
    """
    first = F.array_join(F.transform(members, lambda m: m["node"]), "").cast("binary")

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN * WIDTH)).cast("int"))
        return F.array_join(F.transform(runs, lambda n: F.sha2(
            F.substr(level, n * (FAN * WIDTH) + 1, F.lit(FAN * WIDTH)), 256)), "").cast("binary")

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(first),
        lambda levels, _: F.when(more_blocks | (F.octet_length(F.element_at(levels, -1)) > WIDTH),
                                 F.concat(levels, F.array(parents(F.element_at(levels, -1))))).otherwise(levels))


def siblings(levels: Column, place: Column) -> Column:
    """For the node at ``place`` of a block, the digests before and after it in its run, level by level."""
    scales = F.slice(F.array(*[F.lit(FAN ** n) for n in range(BLOCK_LEVELS)]), F.lit(1), F.size(levels) - 1)

    def beside(scale: Column, n: Column) -> Column:
        level, at = F.element_at(levels, n + 1), F.floor(place / scale).cast("int")
        turn = at % FAN
        return F.struct(F.substr(level, (at - turn) * WIDTH + 1, turn * WIDTH).cast("string").alias("before"),
                        F.substr(level, (at + 1) * WIDTH + 1, (FAN - 1 - turn) * WIDTH).cast("string").alias("after"))

    return F.transform(scales, beside)


@dataclass
class Tree:
    """Blocks of all rounds from the bottom up, and the one node that each group ends in."""

    rounds: list[DataFrame]
    tops: DataFrame  # (group, node)


def build_trees(nodes: DataFrame) -> Tree:
    """Build a tree over the nodes (group, rank from 0, of, node, row) of each group of ``of`` nodes."""
    rounds = []
    while True:
        member = F.struct("rank", "node", "row") if not rounds else F.struct("rank", "node")
        blocks = (nodes.groupBy("group", F.floor(F.col("rank") / BLOCK_NODES).alias("block"))
                  .agg(F.max("of").alias("of"), F.array_sort(F.collect_list(member)).alias("members"))
                  .withColumn("levels", with_levels(F.col("members"), F.col("of") > BLOCK_NODES)).checkpoint())
        rounds.append(blocks)
        nodes = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("of") / BLOCK_NODES).alias("of"),
                              F.element_at("levels", -1).cast("string").alias("node"))
        if nodes.where("of > 1").isEmpty():
            return Tree(rounds, nodes.select("group", "node"))


def follow_down(tree: Tree, above: DataFrame) -> DataFrame:
    """Carry the path to the root from each group's top (group, path, roots) down to its nodes.

    Returns (row, node, path, roots), where a path lists the siblings before and after on each level.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(tree.rounds):
        found = F.transform("members", lambda m, n: F.struct(m.alias("member"), siblings(F.col("levels"), n).alias("own")))
        above = (blocks.join(above, ["group", "block"])
                 .select("group", "path", "roots", F.inline(found))
                 .select("group", F.col("member.rank").alias("block"), F.concat("own", "path").alias("path"), "roots",
                         "member"))
    return above.select("member.row", "member.node", "path", "roots")


def build_manifest(docs: DataFrame, columns: list[str], group_col: str = "source", id_col: str = "doc_id",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """A Merkle tree over all rows: one subtree for each group, and one tree over the subtrees' roots.

    A leaf is the digest of the row's ``columns``.  Leaves ascend by id within
    their group (null ids first, equal ids by leaf), and subtrees by group
    (null first, then bytewise).  Returns (id, leaf, subroot, root, path) and
    the ``carry`` columns for every row; ``path`` lists the siblings before
    and after a row's nodes on each level up to the root.  Repeated rows are
    leaves each, and no row gives no manifest.
    """
    shared_root(docs.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(group.alias("group"), row_digest(*[F.col(c) for c in columns]).alias("node"),
                         F.struct(F.col(id_col).alias("id"), *carry).alias("row"))
    subtrees = build_trees(placed(leaves, [F.col("row.id").asc_nulls_first(), F.col("node").asc()], ("group",)))
    tops = subtrees.tops.select(F.lit("").alias("group"), "node", F.struct(F.col("group").alias("of")).alias("row"))
    whole = build_trees(placed(tops, [F.col("row.of").asc()], ("group",)))
    start = whole.tops.select("group", F.array().cast("array<struct<before: string, after: string>>").alias("path"),
                              F.struct(F.col("node").alias("root")).alias("roots"))
    above = follow_down(whole, start).select(F.col("row.of").alias("group"), "path",
                                             F.struct(F.col("node").alias("subroot"), "roots.root").alias("roots"))
    return follow_down(subtrees, above).select(F.col("row.id").alias(id_col), *[f"row.{name}" for name in carry],
                                               F.col("node").alias("leaf"), "roots.subroot", "roots.root", "path")


def placed(nodes: DataFrame, order: list[Column], groups: tuple[str, ...]) -> DataFrame:
    """Number the nodes of each group from 0 and add their count; a large group is spread over many tasks."""
    ranked = running_total(nodes, order, F.lit(1).cast("long"), "rank", groups, whole="of")
    return ranked.withColumn("rank", F.col("rank") - 1)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
