"""Connected components of a distributed list of links, and splitting of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it reaches.

    Returns (node, component).  Each round takes the smallest label among a
    node, its neighbours and its label's label, so the rounds grow with the
    logarithm of the longest path.  The labels are written to the shared
    checkpoint folder after each round; joins read only such written tables,
    which lets adaptive execution split the many links of one node.
    Rows with a null end are ignored.
    """
    shared_root(links.sparkSession)
    ends = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    near = (ends.union(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a", "b").agg(F.lit(1).alias("one")).select("a", "b").checkpoint())
    labels = (near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
              .select("node", F.least("node", "other").alias("component")).checkpoint())
    while True:
        other = labels.select(F.col("node").alias("b"), F.col("component").alias("label"))
        unknown = F.lit(None).cast("long").alias("old")
        offers = (
            labels.select("node", F.col("component").alias("label"), F.col("component").alias("old"))
            .union(near.join(other, "b").select("a", "label", unknown))
            .union(labels.join(other, F.col("component") == F.col("b"))
                   .select("node", "label", unknown)))
        rounds = (offers.groupBy("node").agg(F.min("label").alias("component"),
                                             F.max("old").alias("old")).checkpoint())
        labels = rounds.select("node", "component")
        if rounds.where("component <> old").isEmpty():
            return labels


def deal_into_blocks(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Prepare comparing all members of each group without any task holding a large group.

    Groups of one row are dropped, as they have nothing to compare.  A group of
    at most ``block_rows`` rows stays whole (block 0).  A larger one is dealt
    into parts by a hash of ``member``, and each pair of parts becomes a block
    of its own.  Adds ``block``, which names a unit of work together with
    ``keys``, and ``part``.  Members of different parts meet in one block, and
    members of one part meet alone in one block too, beside others.
    """
    shared_root(rows.sparkSession)
    sizes = (rows.groupBy(*keys).agg(F.count("*").alias("members"))
             .where("members > 1").checkpoint())
    parts = F.ceil(F.col("members") / F.lit(block_rows / 2)).cast("int")
    split = F.when(F.col("members") > block_rows, parts).otherwise(1)
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (
        F.least("part", other) * F.col("parts") + F.greatest("part", other)))
    return (rows.join(sizes, keys).withColumn("parts", split)
            .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
            .withColumn("block", F.explode(pairs)).drop("members", "parts"))
