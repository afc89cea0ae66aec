"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would count other tokens than a model sees, since tokens can cross a border. Here a
document is encoded once, the character offsets of its tokens are derived from their lengths, and the tokens are
matched to the sections by position. A token that crosses a border belongs to the section of its first character that
is no white space; one of white space only belongs to the section of its first character.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_pairs import PIECES
from .common import map_texts
from .words import IS_SPACE


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoding of a rank file, with the bytes of each token and how many of them are leading white space."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("sections", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    size, blank = np.zeros(max(ranks.values()) + 1, np.int64), np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        size[rank], lead = len(token), len(token) - len(token.lstrip(b" \t\n\x0b\x0c\r"))
        blank[rank] = lead if lead < len(token) else 0
    return encoding, size, blank


def paragraph_starts(data: np.ndarray) -> np.ndarray:
    """First byte of each line that has a word; blank lines belong to the section before them."""
    line = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
    line = line[line < len(data)]
    if not len(line):
        return line
    has_word = np.add.reduceat(~IS_SPACE[data], line) > 0
    starts = line[has_word]
    return np.concatenate([[0], starts[1:]]) if len(starts) else line[:1]


def count_by_section(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus a row for each section: section, start, end (code points) and n_tokens.

    Sections are the lines of a text that have a word. The counts of a document's sections add up to its tokens. A
    null or empty text has one section (0) without tokens. Each row is counted by itself. Columns named like the new
    ones are replaced. The rank file is read once and sent to the executors.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def of_text(data: np.ndarray) -> tuple:
        if not len(data):
            return [0], [0], [0]
        encoding, size, blank = _encoding(ranks.value)
        ids = np.array(encoding.encode_ordinary(data.tobytes().decode("utf-8", errors="replace")), dtype=np.int64)
        starts = paragraph_starts(data)
        at = np.cumsum(size[ids]) - size[ids] + blank[ids]
        counts = np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(starts))
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return characters[starts], characters[np.append(starts[1:], len(data))], counts

    free = docs.drop(*{"section", "start", "end", "n_tokens"} - {text_col})
    counted = map_texts(free, text_col, "start array<long>, end array<long>, n_tokens array<long>", of_text)
    rest = [c for c in free.columns if c != text_col]
    return counted.select(*rest, F.posexplode(F.arrays_zip("start", "end", "n_tokens")).alias("section", "s")).select(
        *rest, "section", "s.*"
    )
