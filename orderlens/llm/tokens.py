"""Tokenizer calls that encode every distinct word once.

The tokenizers meant here split a text into words before they merge letters,
and no word of theirs runs from a visible character into white space.  So a
text can be cut before any white space that follows a visible character, and
the parts have the same tokens as the whole.
"""

from __future__ import annotations

import re
import string
import struct
from functools import lru_cache
from itertools import accumulate, islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.token_counts import BATCH_CHARS, grouped

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' patterns know it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WORD = re.compile(f"[^{WHITE}]+")

# Lower-case letters of Latin-1, and words of them with the marks that follow.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(n) for n in range(0xdf, 0x100) if n != 0xf7)
PLAIN = re.compile(f"([{LETTERS}]+)([{re.escape(string.punctuation)}]*)")

# Bytes that a memo takes at most, and those of an entry beside its letters and ids, about.
MEMO_BYTES = 100_000_000
ENTRY_BYTES = 150
MEMO_CHARS = 64
JOINED_PIECES = 2_000


def folds_text(tokenizer: Tokenizer) -> bool:
    """Whether only the words of a text reach the tokenizer's vocabulary, in lower case and without white space."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    words = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(" Ab  cD "))
    return [word for word, _ in words] == ["ab", "cd"]


def letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """How each of ``LETTERS`` is spelt in the vocabulary.

    Empty unless the tokenizer keeps words of these letters whole and cuts off
    the marks that follow them.
    """
    def words(text: str) -> list[str]:
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    forms = {ord(letter): "".join(words(letter)) for letter in LETTERS}
    whole = words(LETTERS) == [LETTERS.translate(forms)]
    return forms if whole and all(words(f"ab{mark}")[0] == "ab" for mark in string.punctuation) else {}


class WordEncoder:
    """Token ids of texts, from a memo of the ids of their pieces.

    A piece is a word with the white space before it.  If the tokenizer drops
    white space and ignores case, a piece is the bare word in lower case, which
    makes far fewer distinct pieces.  Plain words then go to the vocabulary
    without being normalised and split again.  A full memo forgets the older
    half of its pieces.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.folds = folds_text(self.tokenizer)
        self.forms = letter_forms(self.tokenizer) if self.folds else {}
        self.model = self.tokenizer.model
        self.marks = {"": b""}
        self.memo: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def _lower(text: str) -> str:
        # Special strings are matched with their case, and a capital sigma's
        # lower case depends on its place in a word: such texts stay as they are.
        plain = "<|" not in text and "\N{GREEK CAPITAL LETTER SIGMA}" not in text
        return text.lower() if plain else text

    def _cut(self, text: str) -> list[str]:
        if not self.folds:
            return PIECE.findall(text)
        text = self._lower(text)
        # str.split also cuts at four control characters that aren't white space here.
        return WORD.findall(text) if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()

    def pieces(self, texts: list[str]) -> list[list[str]]:
        """Cut each text into pieces and learn the ids of those not seen before."""
        cut = [self._cut(text) for text in texts]
        self._learn_all(set().union(*cut))
        return cut

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text.

        Where white space doesn't matter, Arrow finds the distinct words of all
        texts first, so that each is looked up once.  Marks behind a word are
        looked up on their own if the tokenizer cuts them off.
        """
        if not self.folds:
            return np.array([len(self.ids(pieces)) // 4 for run in grouped(texts, BATCH_CHARS)
                             for pieces in self.pieces(run)], dtype=np.int64)
        cut = pc.ascii_split_whitespace(pa.array(map(self._lower, texts), pa.large_string()))
        coded = cut.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        words = [self._without_marks(piece) for piece in pieces] if self.forms else pieces
        marks = [piece[len(word):] for piece, word in zip(pieces, words)]
        self._learn_all({*words, *marks})
        sizes = np.fromiter((len(self.memo[word]) + len(self.memo[mark]) for word, mark in zip(words, marks)),
                            np.int64, len(pieces)) // 4
        until = np.append(0, np.cumsum(sizes[coded.indices.to_numpy()]))
        return np.diff(until[cut.offsets.to_numpy()])

    @staticmethod
    def _without_marks(piece: str) -> str:
        word = piece.rstrip(string.punctuation)
        return word if word and word[-1] in LETTERS and "<|" not in piece else piece

    def _learn_all(self, pieces: set[str]) -> None:
        if self.held > MEMO_BYTES:
            self.memo = dict(islice(self.memo.items(), len(self.memo) // 2, None))
            self.held //= 2
        new = list(pieces.difference(self.memo))
        unknown = [p for p in new if not self._learn_plain(p)] if self.forms else new
        # Pieces that begin with white space can be encoded as one text.
        joined = [p for p in unknown if 0 < len(p) <= MEMO_CHARS and not p[-1].isspace()
                  and (self.folds or p[0].isspace())]
        for i in range(0, len(joined), JOINED_PIECES):
            self._learn(joined[i:i + JOINED_PIECES])
        alone = [p for p in unknown if p not in self.memo]
        for piece, found in zip(alone, self.tokenizer.encode_batch(alone, add_special_tokens=False)):
            self.memo[piece] = np.array(found.ids, dtype="<u4").tobytes()
        self.held += sum(ENTRY_BYTES + len(piece) + len(self.memo[piece]) for piece in new)

    def _learn_plain(self, piece: str) -> bool:
        """Learn a piece if it is a plain word, with or without marks behind it."""
        found = PLAIN.fullmatch(piece) if len(piece) <= MEMO_CHARS else None
        if not found:
            return False
        word, marks = found.groups()
        if marks not in self.marks:
            if len(self.marks) > JOINED_PIECES:
                self.marks = {"": b""}
            ids = self.tokenizer.encode(marks, add_special_tokens=False).ids
            self.marks[marks] = struct.pack(f"<{len(ids)}I", *ids)
        known = self.memo.get(word)
        if known is None:
            ids = [token.id for token in self.model.tokenize(word.translate(self.forms))]
            known = struct.pack(f"<{len(ids)}I", *ids)
        self.memo[piece] = known + self.marks[marks]
        return True

    def _learn(self, pieces: list[str]) -> None:
        gap = " " if self.folds else ""
        found = self.tokenizer.encode(gap.join(pieces), add_special_tokens=False)
        raw = np.array(found.ids, dtype="<u4").tobytes()
        ends = np.array([end for _, end in found.offsets], dtype=np.int64)
        until = np.fromiter(accumulate(len(p) + len(gap) for p in pieces), np.int64) - len(gap)
        start = 0
        for piece, limit in zip(pieces, np.searchsorted(ends, until, side="right").tolist()):
            self.memo[piece] = raw[4 * start:4 * limit]
            start = limit

    def ids(self, pieces: list[str]) -> bytes:
        """Ids of one text's pieces as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.memo.__getitem__, pieces))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; kept for all tasks of a Python worker."""
    return WordEncoder(path)
