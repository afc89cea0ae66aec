"""How filters interact: what each one removes, alone and after others, in every order they could be applied.

Each filter has posting lists: the sorted numbers of the rows that fail it, for each part of the table and each range of
rows. What a filter removes after others is its list without theirs. Such differences are merged range by range, looking
the shorter list up in the longer one, and only their sizes are added up. No text is read again for any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import small_batches

# Rows in a range: bounds the length of every posting list.
RANGE_BITS = 13


def posting_lists(judged: DataFrame, flags: list[str], part_col: str, row_col: str) -> DataFrame:
    """For each part and range of rows: the number of rows, and for each flag the sorted rows for which it is true."""
    in_range = F.col(row_col).bitwiseAND((1 << RANGE_BITS) - 1).cast("int")
    lists = [F.sort_array(F.collect_list(F.when(F.col(f), in_range))).alias(f) for f in flags]
    return judged.groupBy(F.col(part_col).alias("part"), F.shiftright(row_col, RANGE_BITS).alias("range")).agg(
        F.count("*").alias("n_rows"), *lists)


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that are not among the sorted ``others``: the shorter list is looked up in the longer one."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        return ids[others[at] != ids]
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    left = np.ones(len(ids), dtype=bool)
    left[at[ids[at] == others]] = False
    return ids[left]


def removals(failing: list[np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """What filter ``f`` removes after the filters in the bit set ``earlier``, by (f, earlier)."""
    found = {}
    for f, ids in enumerate(failing):
        found[f, 0] = ids
        for earlier in range(1, 1 << len(failing)):
            if not earlier >> f & 1:
                last = earlier.bit_length() - 1
                found[f, earlier] = without(found[f, earlier ^ (1 << last)], failing[last])
    return found


def set_counts(postings: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Per part, filter and set of earlier filters: rows kept and removed, redundant failures, and marked rows removed."""
    names = ["kept", "removed", "redundant", *marks]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            lists = {c: batch.column(c) for c in [*filters, *marks]}
            for k, (part, n_rows) in enumerate(zip(batch.column("part").to_pylist(), batch.column("n_rows").to_pylist(), strict=True)):
                failing = [np.asarray(lists[f][k].values) for f in filters]
                marked = [np.asarray(lists[m][k].values) for m in marks]
                removed = removals(failing)
                union = {0: 0}  # rows that fail any filter of a set
                for some in range(1, 1 << len(filters)):
                    last = some.bit_length() - 1
                    union[some] = union[some ^ (1 << last)] + len(removed[last, some ^ (1 << last)])
                for (f, earlier), ids in removed.items():
                    lost = [len(ids) - len(without(ids, m)) for m in marked]
                    rows.append((part, filters[f], earlier, n_rows - union[earlier | 1 << f], len(ids), len(failing[f]) - len(ids), *lost))
            columns = list(zip(*rows, strict=True)) or [()] * (3 + len(names))
            types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=["part", "filter", "earlier", *names])

    small_batches(postings.sparkSession)
    schema = "part string, filter string, earlier int, " + ", ".join(f"`{n}` long" for n in names)
    counted = postings.drop("range").mapInArrow(count, schema)
    return counted.groupBy("part", "filter", "earlier").agg(*(F.sum(n).alias(n) for n in names))


def audit_filters(judged: DataFrame, filters: list[str], marks: list[str], part_col: str, row_col: str) -> DataFrame:
    """Every order of ``filters``, step by step, for each part of the table.

    ``judged`` has a boolean column for each filter, true where a row fails it, one for each of ``marks``, which says what
    rows would be a loss (or a gain), and ``row_col``, a number of its own for each row that stays the same when rows are
    computed again; numbers close together keep the ranges full. A missing flag counts as false, a missing part as a part
    named by the empty string. An empty table has no parts and no rows. Columns of the result: part, filter_order (the
    names joined), step (from 1), filter, kept, removed, redundant (failing, but removed earlier), unique_fails (failing
    nothing else), one for each mark (marked rows removed), and shapley (rows removed by the filter, summed over all
    orders). The table has a row per part, order and step, so use it for up to seven filters.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    flags = [F.col(c) for c in [*filters, *marks]]
    counts = set_counts(posting_lists(judged.select(part, row_col, *flags), [*filters, *marks], "part", row_col), filters, marks)
    steps = [
        ("".join(order), k + 1, f, sum(1 << filters.index(e) for e in order[:k]))
        for order in permutations(filters) for k, f in enumerate(order)
    ]
    orders = judged.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier int")
    same_filter = Window.partitionBy("part", "filter")  # a row for each order
    after_all = F.when(F.col("step") == len(filters), F.col("removed"))
    return counts.join(F.broadcast(orders), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "filter", "kept", "removed", "redundant",
        F.max(after_all).over(same_filter).alias("unique_fails"), *marks,
        F.sum("removed").over(same_filter).alias("shapley"))


def has_earlier_copy(rows: DataFrame, key: str, id_col: str, into: str) -> DataFrame:
    """``rows`` with a boolean column ``into``: whether a row of a smaller id has the same ``key``.

    Keys that hold more than a thousandth of all rows are at most a thousand, so their smallest ids go to the rows; only
    the rows of the other keys are shuffled.
    """
    same = rows.groupBy(key).agg(F.min(id_col).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    often = F.col("_n") * 1000 > rows.count()
    common, others = F.broadcast(same.filter(often).drop("_n")), same.filter(~often).drop("_n")
    found = rows.join(common, key).unionByName(rows.join(common, key, "left_anti").join(others, key, "left"))
    return found.withColumn(into, F.coalesce(F.col(id_col) > F.col("_first"), F.lit(False))).drop("_first")


def text_failures(text: Column) -> dict[str, Column]:
    """Simple rules that a text can fail: too few words, repeated words, capitals, symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
