"""Removal of runs of lines that an earlier document or place already has."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import shared_root

# A passage is the shortest run of lines with this many words.
PASSAGE_WORDS = 50


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Signed hash of every line, white space at its ends aside, and its number of words."""
    from xxhash import xxh64_digest

    lines = text.split("\n")
    digests = b"".join([xxh64_digest(line.strip().encode()) for line in lines])
    return (np.frombuffer(digests, dtype=">i8").astype(np.int64),
            np.fromiter((len(line.split()) for line in lines), np.int64, len(lines)))


def windows(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and line after the last of every passage.

    A passage is the shortest run with ``least`` words from a line on, or up to
    a line.  Each line of a longer run is part of a passage within that run, so
    two texts that share the run share passages that cover all of it.
    """
    count = len(words)
    total = np.concatenate([[0], np.cumsum(words)])
    onward = np.searchsorted(total, total[:-1] + least)
    back = np.searchsorted(total, total[1:] - least, side="right") - 1
    at = np.arange(count)
    places = np.unique(np.concatenate([(at * (count + 1) + onward)[onward <= count],
                                       (back * (count + 1) + at + 1)[back >= 0]]))
    return np.divmod(places, count + 1)


def run_hashes(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """Hash of each run of lines: a sum of their hashes, each multiplied by a power for its place."""
    power = np.cumprod(np.full(len(lines), np.uint64(factor)))
    inverse = np.cumprod(np.full(len(lines), np.uint64(pow(factor, -1, 2**64))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(lines.astype(np.uint64) * power)])
    return ((sums[ends] - sums[starts]) * inverse[starts]).view(np.int64)


def window_minima(lines: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least hash of a line with words in each passage."""
    ranked = np.append(np.where(words > 0, lines, np.iinfo(np.int64).max), np.iinfo(np.int64).max)
    return np.minimum.reduceat(ranked, np.stack([starts, ends], axis=1).ravel())[::2] if len(starts) else starts


def sketch_text(text: str, least: int) -> tuple[np.ndarray, ...]:
    """Passages of a text (starts, ends, two hashes, minimum), and the distinct lines that are minima."""
    lines, words = line_hashes(text)
    if words.sum() < least:
        return (np.zeros(0, np.int64),) * 6
    starts, ends = windows(words, least)
    minima = window_minima(lines, words, starts, ends)
    chosen = np.array(list(filter(set(minima.tolist()).__contains__, lines.tolist())), dtype=np.int64)
    return (starts, ends, run_hashes(lines, starts, ends, 0x9E3779B97F4A7C15), run_hashes(lines, starts, ends, 0xD6E8FEB86659FD93),
            minima, chosen)


def find_repeats(docs: DataFrame, id_col: str, text_col: str, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Runs of lines to delete: (doc, runs), where doc holds a document's id and a hash of its text.

    The least line hash of each passage is a fingerprint: equal passages have
    equal ones, wherever they stand.  Only lines that are a fingerprint in more
    than one place can belong to a repeated run.  The passages around these are
    compared by two hashes, 128 bits together, and those that follow one another
    make up the whole run in both directions.
    """
    shared_root(docs.sparkSession)

    @F.arrow_udf("struct<starts: array<int>, ends: array<int>, prints: array<long>, checks: array<long>, "
                 "minima: array<long>, chosen: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        found = [sketch_text(text.as_py(), passage_words) for text in texts]
        kinds = (pa.int32(), pa.int32(), *[pa.int64()] * 4)
        return pa.StructArray.from_arrays(
            [pa.array([values.astype(kind.to_pandas_dtype()) for values in column], pa.list_(kind))
             for column, kind in zip(zip(*found) if found else [()] * 6, kinds)],
            names=["starts", "ends", "prints", "checks", "minima", "chosen"])

    sketches = docs.select(document(id_col, text_col), sketch(F.coalesce(F.col(text_col), F.lit(""))).alias("s"))
    sketches = sketches.select("doc", "s.*").checkpoint().where(F.size("starts") > 0)
    places = sketches.select("doc", F.explode("chosen").alias("mark"))
    shared = places.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    known = places.join(shared, "mark").groupBy("doc").agg(F.collect_set("mark").alias("marks"))

    @F.arrow_udf("array<boolean>")
    def among(minima: pa.Array, marks: pa.Array) -> pa.Array:
        found = [np.isin(row.values.to_numpy(), known.values.to_numpy()) for row, known in zip(minima, marks)]
        return pa.array(found, pa.list_(pa.bool_()))

    passages = F.arrays_zip("starts", "ends", "prints", "checks", among("minima", "marks"))
    prints = (sketches.join(known, "doc").select("doc", F.inline(passages).alias("start", "end", "print", "check", "shared"))
              .where("shared").drop("shared"))
    # The earliest place of each passage that occurs more than once.
    first = (prints.groupBy("print", "check").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("print", "check", "first").checkpoint())
    return (prints.join(first, ["print", "check"]).where(F.struct("doc", "start") != F.col("first"))
            .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("runs")))


def document(id_col: str, text_col: str) -> Column:
    """What tells documents apart and orders them: the id, then a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("mark")).alias("doc")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Delete runs of lines that repeat an earlier run, and keep the first.

    Documents are ordered by id, and a run by its place in its document.  Every
    repeated run of ``passage_words`` words or more is deleted whole; shorter
    ones stay.  Every deleted line is still in an earlier place.

    Returns (id, text, n_lines, n_removed) for every row.  A null text counts as
    empty.  Rows that share id and text are one document and are cut alike; a
    null id is the earliest.  Other columns are ignored.
    """
    rows = docs.select(document(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    repeats = find_repeats(docs, id_col, text_col, passage_words).checkpoint()

    @F.arrow_udf("struct<text: string, n_removed: int>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        left, removed = [], []
        for text, runs in zip(texts.to_pylist(), repeated):
            gone = 0
            if runs.is_valid:
                lines = text.split("\n")
                starts, ends = (runs.values.field(name).to_numpy() for name in ("start", "end"))
                size = len(lines) + 1
                stays = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] == 0
                text = "\n".join(compress(lines, stays))
                gone = len(lines) - int(stays.sum())
            left.append(text)
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int32())],
                                          names=["text", "n_removed"])

    return rows.join(repeats, "doc", "left").withColumn("cut", cut("text", "runs")).select(
        F.col("doc.id").alias(id_col), F.col("cut.text").alias("text"),
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).alias("n_lines"),
        F.col("cut.n_removed").alias("n_removed"))
