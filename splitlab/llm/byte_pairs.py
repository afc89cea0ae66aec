"""Byte-pair encoding and decoding with a published vocabulary, exact and in time linear in a text.

The text is cut into pieces (words with their leading space, numbers, marks, white space). Within a piece, every
prefix has exactly one valid encoding, so its last token is all that has to be stored. An automaton of the
vocabulary's suffixes, read backwards from each byte, lists the tokens that end there; the one that may follow the last
token of the prefix before it is the answer.
Whether two tokens may stand side by side is told from how the merges build them, without encoding them again.
Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from .common import map_texts

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with all that touches it, or white space: no piece crosses these, and words repeat more often than texts.
CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
KEPT, KEPT_LENGTH = 1 << 19, 64  # bounds of a worker's memory of encoded words


def _byte_of_char() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files: most for themselves, the rest from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder of one vocabulary file (``tokenizers`` JSON of a byte-level model)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte = _byte_of_char()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(byte[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}  # of each merge
        self.parts: dict[int, tuple[int, int]] = {}  # of each merged token
        self.made: dict[int, int] = {}  # the rank at which a token is made; single bytes have none
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            self.parts.setdefault(token, pair)
            self.made.setdefault(token, rank)
        self.whole: dict[int, bool] = {}
        self.step: dict[int, int] = {}  # (state, byte before) -> state; a state stands for a suffix of tokens
        self.token_at = [-1]
        for i, b in self.bytes_of.items():
            if i not in self.special.values() and self.is_whole(i):
                state = 0
                for byte_before in reversed(b):
                    state = self.step.setdefault(state << 8 | byte_before, len(self.token_at))
                    if state == len(self.token_at):
                        self.token_at.append(-1)
                self.token_at[state] = i
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = _Chunks(self)
        self.neighbours = _Neighbours(self)

    def apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge of a rank below ``until`` joins bytes of two neighbouring tokens.

        Going back in time, the token made last is taken apart again, so that each pair that ever stood at the
        border is seen once. Of equal merges, the left one is made first.
        """
        left_until = right_until = until
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and (rank < right_until or rank == right_until < until):
                return False
            a, b = self.made.get(left, -1), self.made.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                left, left_until = self.parts[left][1], a
            else:
                right, right_until = self.parts[right][0], b

    def is_whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this one token."""
        if token not in self.whole:
            pair = self.parts.get(token)
            self.whole[token] = pair is None or (
                self.is_whole(pair[0]) and self.is_whole(pair[1]) and self.apart(*pair, until=self.made[token])
            )
        return self.whole[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, by the last token of each of its prefixes."""
        step, token_at, neighbours = self.step, self.token_at, self.neighbours
        last, begin = [0], [0]
        for end in range(1, len(piece) + 1):
            state, at = 0, end
            while True:
                at -= 1
                state = step[state << 8 | piece[at]]
                token = token_at[state]
                if token >= 0 and (not at or neighbours[last[at] << 32 | token]):
                    break
            last.append(token)
            begin.append(at)
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at = begin[at]
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of special tokens become those tokens."""
        found = []
        for k, part in enumerate(self.split.split(text) if self.split else [text]):
            if k % 2:
                found.append(np.int32(self.special[part]).tobytes())
            else:
                found.extend(map(self.known.__getitem__, CHUNKS.findall(part)))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


class _Neighbours(dict):
    """Whether a token may follow another one, told when first asked for."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, pair: int) -> bool:
        if len(self) >= KEPT:
            self.clear()
        self[pair] = answer = self.pairs.apart(pair >> 32, pair & 0xFFFFFFFF)
        return answer


class _Chunks(dict):
    """Encoded chunks as int32 bytes, computed when first asked for."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, chunk: str) -> bytes:
        word = chunk[1:] if chunk[0] == " " else chunk
        pieces = [chunk] if word.isascii() and word.isalpha() else PIECES.findall(chunk)
        found = array("i", [i for piece in pieces for i in self.pairs.encode_piece(piece.encode())]).tobytes()
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[chunk] = found
        return found


@lru_cache(maxsize=2)
def load(vocabulary: str) -> BytePairs:
    """One encoder for each vocabulary and worker."""
    return BytePairs(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``token_ids`` and ``decoded_text``, the text that these ids stand for.

    Every row gives one row, whatever its id. A null or empty text has no ids and decodes to an empty text. Columns
    named like the new ones are replaced. The vocabulary file is read once and sent to the executors.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def of_text(data: np.ndarray) -> tuple:
        pairs = load(vocabulary.value)
        ids = pairs.encode(data.tobytes().decode("utf-8", errors="replace"))
        return ids, pairs.decode(ids)

    free = docs.drop(*{"token_ids", "decoded_text"} - {text_col})
    return map_texts(free, text_col, "token_ids array<int>, decoded_text string", of_text)
