"""Token counts of whole texts, huge ones by overlapping chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
BATCH_CHARS = 1_000_000

# Ends of a chunk's pieces (places in the chunk) and the tokens up to each end.
Encoded = tuple[np.ndarray, np.ndarray]


def splice_counts(text: str, encode: Callable[[str], Encoded], chunk: int = CHUNK_CHARS,
                  overlap: int = OVERLAP_CHARS) -> int:
    """Count the tokens of a text from overlapping chunks.

    A chunk's first and last piece may be torn, but a piece end strictly inside
    two chunks is a boundary of the whole text: there the count goes over from
    one chunk to the next.  Without such an end in the overlap, the overlap
    is doubled; when it would exceed the chunk, the chunk itself is doubled.
    """
    start, end = 0, min(chunk, len(text))
    ends, tokens = encode(text[start:end])
    total, counted = 0, 0  # tokens before `counted`, a proven boundary in the current chunk
    width = overlap
    while end < len(text):
        if width >= end - start:
            end = min(start + 2 * (end - start), len(text))
            ends, tokens = encode(text[start:end])
            width = overlap
            continue
        next_start, next_end = end - width, min(end - width + chunk, len(text))
        if next_end <= end:
            next_end = min(end + chunk, len(text))
        next_ends, next_tokens = encode(text[next_start:next_end])
        here = ends[(ends + start > max(next_start, counted)) & (ends + start < end)] + start
        common = np.intersect1d(here, next_ends + next_start)
        common = common[common < next_end]
        if not len(common):
            width *= 2
            continue
        cut = int(common[0])
        total += _tokens_until(ends, tokens, cut - start) - _tokens_until(ends, tokens, counted - start)
        start, end, ends, tokens, counted, width = next_start, next_end, next_ends, next_tokens, cut, overlap
    return total + _tokens_until(ends, tokens, end - start) - _tokens_until(ends, tokens, counted - start)


def _tokens_until(ends: np.ndarray, tokens: np.ndarray, place: int) -> int:
    at = int(np.searchsorted(ends, place, side="right"))
    return int(tokens[at - 1]) if at else 0


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 512) -> DataFrame:
    """Count UTF-8 bytes and tokens of every text with a ``tokenizers`` file.

    Returns (id, n_bytes, n_tokens, over_limit): no begin or end tokens are
    added, and nothing is truncated or padded.  A null text counts as empty
    and has 0 tokens.  Rows stay where they are read: there is no shuffle,
    repeated rows are counted each, and other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from orderlens.llm.tokens import word_encoder

        encoder = word_encoder(tokenizer_path)

        def measure(pieces: list[str]) -> Encoded:
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            sizes = np.fromiter((len(encoder.memo[p]) for p in pieces), np.int64, len(pieces))
            return ends, np.cumsum(sizes) // 4

        for batch in batches:
            column = batch.column(1).fill_null("")
            texts = column.to_pylist()
            counts = []
            for group in grouped(texts, BATCH_CHARS):
                short = [text for text in group if len(text) <= CHUNK_CHARS]
                sizes = iter([len(encoder.ids(p)) // 4 for p in encoder.pieces(short)])
                counts += [next(sizes) if len(text) <= CHUNK_CHARS else
                           splice_counts(text, lambda part: measure(encoder.pieces([part])[0]))
                           for text in group]
            n_bytes = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def grouped(texts: list[str], size: int) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about ``size`` characters."""
    run, chars = [], 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= size:
            yield run
            run, chars = [], 0
    if run:
        yield run
