"""Exact duplicates from an extendible-hash index of all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_run_dir, shared_root

BUCKET_ENTRIES = 100_000

# The directory has at most 2 ** MOST_BITS slots, 16 bytes each; buckets then hold more entries.
MOST_BITS = 20


def leading_bits(key: Column, bits: int) -> Column:
    """The slot of a 64-bit key in a directory of 2 ** ``bits`` slots."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def split_buckets(slots: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int, int]]:
    """Split overfull buckets in two, doubling the directory when one needs another bit.

    ``slots`` counts the entries of each slot at the finest depth, ``bits``.
    Returns each bucket as (first slot, last slot, depth).
    """
    buckets, full = [], [(0, 0)]
    while full:
        prefix, depth = full.pop()
        low, high = prefix << (bits - depth), (prefix + 1) << (bits - depth)
        if depth < bits and sum(slots.get(slot, 0) for slot in range(low, high)) > capacity:
            full += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            buckets.append((low, high - 1, depth))
    return buckets


def make_directory(keys: DataFrame, capacity: int) -> DataFrame:
    """The directory of an index over distinct keys: (slot, bucket, bits), with a bucket named by its first slot.

    The number of distinct keys of each slot is estimated, so copies of a text
    split no bucket.  ``bits`` is the directory's depth, the same in all rows.
    """
    bits = min(max((keys.count() // capacity).bit_length() + 2, 4), MOST_BITS)
    sizes = keys.groupBy(leading_bits(F.col("key"), bits).alias("slot")).agg(F.approx_count_distinct("key").alias("n")).collect()
    buckets = split_buckets({row["slot"]: row["n"] for row in sizes}, bits, capacity)
    slots = [(slot, low) for low, high, _ in buckets for slot in range(low, high + 1)]
    return keys.sparkSession.createDataFrame(slots, "slot long, bucket long").withColumn("bits", F.lit(bits))


def build_index(docs: DataFrame, text_col: str, id_col: str, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write one entry for each distinct text to shared files and return them: (bucket, key, text_sha256, keep_id, group_size).

    Texts go to the bucket that the directory names for their 64-bit key.  Within
    a bucket, entries with equal keys form a chain, in which texts are told apart
    by their bytes.  Copies are taken together before they are sent, so a
    frequent text adds nothing to the work of a bucket.  Files hold whole ranges
    of buckets in key order, which the tasks of a later join share out.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    directory = make_directory(docs.select(F.xxhash64(text).alias("key")), capacity)
    bits = directory.first()["bits"]
    entries = (docs.select(F.xxhash64(text).alias("key"), text.alias("body"), F.col(id_col).alias("id"))
               .withColumn("slot", leading_bits(F.col("key"), bits)).join(F.broadcast(directory.drop("bits")), "slot")
               .groupBy("bucket", "key", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size").checkpoint())
    path = f"{new_run_dir(spark, 'text-index')}/entries"
    entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(path)
    return spark.read.parquet(path)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stays of all with an equal text: the one with the largest id.

    Returns (id, keep_id, group_size, kept, text_sha256).  A null text equals an
    empty one.  A row whose id is null stays only if all ids of its group are
    null; rows that share id and text stay or go together.  Other columns are
    ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    index = build_index(docs, text_col, id_col).drop("bucket")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"),
                       F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
