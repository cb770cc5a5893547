"""Records of CSV files that many tasks read together.

A line break ends a record only outside quotes, and a task that begins inside a
file doesn't know whether it begins inside quotes.  So each block of a file is
first summed up for either beginning, which settles all beginnings.  Lines then
go to the block where their record begins and are put together there.  Files
whose records take one line each are not shuffled.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# A line that ends inside quotes: whole fields, then one whose quotes stay open.
# Quotes count only at the beginning of a field; inside quotes they are doubled.
UNENDED = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'

BLOCK = ["file", "start"]
LAST_LINE = (1 << 63) - 1


def with_ends(lines: DataFrame, block: list[str], order: list[str]) -> DataFrame:
    """Add whether each line ends inside quotes if its block begins outside (``ends``) or inside them (``ends_in``).

    A line settles the state, turns it round or leaves it.  So the state comes
    from the last line that settled it and the number of turns since.
    """
    until_here = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    quoted = F.col("value").contains('"')
    outside = quoted & F.col("value").rlike(UNENDED)
    inside = ~quoted | F.concat(F.lit('"'), "value").rlike(UNENDED)
    settled = F.when(F.col("outside") == F.col("inside"), F.struct("outside", "turns"))

    def state(beginning: bool) -> Column:
        since = F.coalesce(F.col("settled.turns"), F.lit(0))
        return F.coalesce("settled.outside", F.lit(beginning)) != ((F.col("turns") - since) % 2 == 1)

    return (lines.withColumns({"outside": outside, "inside": inside})
            .withColumn("turns", F.sum((F.col("outside") & ~F.col("inside")).cast("long")).over(until_here))
            .withColumn("settled", F.last(settled, ignorenulls=True).over(until_here))
            .withColumns({"ends": state(False), "ends_in": state(True)})
            .drop("outside", "inside", "turns", "settled"))


class Block(NamedTuple):
    """Lines up to number ``until`` belong to a record that began in the block ``owner``."""
    file: int
    start: int
    owner: int
    until: int
    header: int | None
    returns: bool


def settle(found: list[Row]) -> list[Block]:
    """How each block begins, from the blocks before it."""
    blocks, file, owner, inside, returns = [], None, 0, False, False
    for block in sorted(found, key=lambda block: (block.file, block.start)):
        header = None
        if block.file != file:
            file, inside, header, returns = block.file, False, block.first, block.returns
        until = -1 if not inside else LAST_LINE if block.leaves is None else block.leaves
        blocks.append(Block(file, block.start, owner if inside else block.start, until, header, returns))
        if until < LAST_LINE:
            owner = block.start
        inside = bool(block.ends_in is None or block.ends_in) if inside else bool(block.ends)
    return blocks


def fixed_blocks(spark: SparkSession, path: str, size: int) -> DataFrame:
    """Numbered lines of the files with their (file, start) of block, cut into the same blocks whenever they are read.

    Spark's blocks depend on settings and on the number of cores at that moment,
    so the scan belongs to a session of its own in which both are fixed.
    """
    own = spark.newSession()
    for name, value in {"maxPartitionBytes": size, "minPartitionNum": 1}.items():
        own.conf.set(f"spark.sql.files.{name}", value)
    view = f"csv_lines_{uuid.uuid4().hex}"
    own.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value").createGlobalTempView(view)
    lines = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    spark.catalog.dropGlobalTempView(view)
    return lines


def read_records(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """The records of headered CSV files as text, one a row: (record).

    Headers and empty lines are left out.  Lines end in ``\\n`` or ``\\r\\n``.
    """
    lines = fixed_blocks(spark, path, block_bytes)
    firsts = lines.groupBy(*BLOCK).agg(F.min("line").alias("first"),
                                       F.min_by(F.col("value").endswith("\r"), "line").alias("returns"))
    ends = with_ends(lines.where(F.col("value").contains('"')), BLOCK, ["line"]).groupBy(*BLOCK).agg(
        F.max_by("ends", "line").alias("ends"), F.max_by("ends_in", "line").alias("ends_in"),
        F.min(F.when(~F.col("ends_in"), F.col("line"))).alias("leaves"), F.max("ends").alias("opens"))
    found = firsts.join(ends, BLOCK, "left").collect()  # one row a block
    blocks = spark.createDataFrame(settle(found), "file long, start long, owner long, until long, header long, returns boolean")
    cut = F.col("returns") & F.col("value").endswith("\r")  # as Spark does, inside quotes too
    placed = lines.join(F.broadcast(blocks), BLOCK).withColumn(
        "value", F.when(cut, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")))
    if not any(block.opens for block in found):
        return placed.where("header IS NULL OR line > header").select(F.col("value").alias("record")).where("record <> ''")

    home, order = ["file", "home"], ["start", "line"]
    placed = placed.withColumn("home", F.when(F.col("line") <= F.col("until"), F.col("owner")).otherwise(F.col("start")))
    in_order = Window.partitionBy(*home).orderBy(*order)
    begins = ~F.lag("ends", 1, False).over(in_order)
    records = (with_ends(placed.repartition(len(found), *home), home, order)
               .withColumn("begins", begins.cast("long")).withColumn("number", F.sum("begins").over(in_order))
               .groupBy(*home, "number").agg(F.sort_array(F.collect_list(F.struct(*order, "value"))).alias("lines"),
                                             F.max("header").alias("header")))
    # The header is the first record of the first block.
    is_header = F.col("header").isNotNull() & (F.col("number") == 1)
    return records.where(~is_header).select(F.array_join("lines.value", "\n").alias("record")).where("record <> ''")
