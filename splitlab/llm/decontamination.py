"""Benchmark items that leaked into documents, found although a few words differ.

An item is cut into one piece more than the edits that it may have, so at least one piece stands unchanged wherever the
item does. Pieces have up to five words. Those found in a document show where the item could stand, and the exact word
edit distance between the item and the text there decides. No leak within the allowed edits is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_batches, utf8_rows
from .words import FOLDED_VALUE, NOT_ALNUM, U, windows, word_hashes, word_spans

MOST_EDITS = 0.2  # of an item's words
ITEMS_PER_PASS = 2000  # items searched at once: what a task holds of them doesn't grow with their number


def words_of(data: np.ndarray) -> np.ndarray:
    """Lower-cased words without punctuation, as hashes."""
    return word_hashes(data, *word_spans(data, NOT_ALNUM), FOLDED_VALUE)


def allowed_edits(n_words: int) -> int:
    """How many words of an item may differ."""
    return int(MOST_EDITS * n_words)


def fewest_edits(item: list[int], text: list[int]) -> int:
    """The smallest word edit distance between ``item`` and any stretch of ``text`` (bit-parallel)."""
    m = len(item)
    where: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        where[word] |= 1 << k
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = m
    for word in text:
        match = where.get(word, 0)
        zero = ((((match & up) + up) ^ up) | match | down) & full
        plus, minus = (down | ~(zero | up)) & full, up & zero
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = (minus | ~(zero | plus)) & full, plus & zero
        best = min(best, distance)
    return best


class ItemIndex:
    """The pieces of a block of benchmark items."""

    def __init__(self, items: list[tuple]):
        found = {k: words_of(np.frombuffer((text or "").encode(), np.uint8)) for k, text in items}
        self.names = [k for k, words in found.items() if len(words)]
        self.items = [found[k] for k in self.names]
        self.lengths = np.array([len(words) for words in self.items], dtype=np.int64)
        self.allowed = np.array([allowed_edits(n) for n in self.lengths.tolist()], dtype=np.int64)
        pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for n, words in enumerate(self.items):
            parts = int(self.allowed[n]) + 1
            cuts = [k * len(words) // parts for k in range(parts + 1)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[end - start].append((int(windows(words[start:end], end - start)[0]), n, start))
        self.table: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for size, members in pieces.items():
            keys, owner, shift = zip(*sorted(members), strict=True)
            known = np.array(keys, dtype=np.uint64)
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[known >> U(44)] = True
            self.table[size] = (known, np.array(owner), np.array(shift), maybe)

    def _places(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, item, start, end) of the stretches in which an item could stand; those that overlap are joined."""
        found = [np.zeros((3, 0), dtype=np.int64)]
        for size, (known, owner, shift, maybe) in self.table.items():
            if size > len(words):
                continue
            keys = windows(words, size)
            at = np.flatnonzero(maybe[keys >> U(44)])
            doc = np.searchsorted(begins, at, "right") - 1
            inside = at + size <= begins[doc + 1]
            at, doc = at[inside], doc[inside]
            first = np.searchsorted(known, keys[at], "left")
            times = np.searchsorted(known, keys[at], "right") - first
            which = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append(np.stack([np.repeat(doc, times), owner[which], np.repeat(at, times) - shift[which]]))
        doc, item, begin = np.concatenate(found, axis=1)
        order = np.lexsort((begin, item, doc))
        doc, item, begin = doc[order], item[order], begin[order]
        low = np.maximum(begins[doc], begin - self.allowed[item])
        high = np.minimum(begins[doc + 1], begin + self.lengths[item] + self.allowed[item])
        apart = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
        is_first, is_last = np.ones(len(doc), dtype=bool), np.ones(len(doc), dtype=bool)
        is_first[1:], is_last[:-1] = apart, apart
        return doc[is_first], item[is_first], low[is_first], high[is_last]

    def search(self, docs: list[np.ndarray]) -> Iterator[tuple[int, object, int]]:
        """(document, item, edits) for each item found in the word lists of a batch."""
        begins = np.concatenate([[0], np.cumsum([len(d) for d in docs], dtype=np.int64)])
        if not begins[-1] or not self.items:
            return
        words = np.concatenate(docs)
        best: dict[tuple[int, int], int] = {}
        for doc, n, low, high in zip(*(x.tolist() for x in self._places(words, begins)), strict=True):
            if best.get((doc, n)) == 0:
                continue
            edits = fewest_edits(self.items[n].tolist(), words[low:high].tolist())
            if edits <= self.allowed[n]:
                best[doc, n] = min(edits, best.get((doc, n), edits))
        for (doc, n), edits in best.items():
            yield doc, self.names[n], edits


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, item, ``edits``) for every benchmark item that stands in a document with at most a fifth of its words edited.

    The items are the queries: they are taken in blocks of ``ITEMS_PER_PASS``, each searched in all documents. Null
    and wordless items and texts match nothing; an item of fewer than five words must stand there exactly. Rows that
    repeat an id are searched each. Without items or documents the result is empty. Extra columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    kinds = [source.schema["id"].dataType.simpleString(), queries.schema["item"].dataType.simpleString()]
    schema = f"id {kinds[0]}, item {kinds[1]}, edits int"

    def search(block: list[tuple]) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex(block))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.value.search([words_of(d) for d in utf8_rows(batch.column("text"))]))
                docs_found, names, edits = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(docs_found, pa.int64())),
                        pa.array(names, item_type),
                        pa.array(edits, pa.int32()),
                    ],
                    names=["id", "item", "edits"],
                )

        return source.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(queries.schema["item"].dataType)
    result, block = spark.createDataFrame([], schema), []
    for row in queries.toLocalIterator():
        block.append((row["item"], row["text"]))
        if len(block) == ITEMS_PER_PASS:
            result, block = result.union(search(block)), []
    if block:
        result = result.union(search(block))
    return result.withColumnsRenamed({"id": id_col, "item": item_col})
