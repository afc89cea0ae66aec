"""Groups of near-duplicate documents: similarity sketches, banding, then an exact check of every candidate.

Sketch: every shingle is thrown into a random one of ``SKETCH`` bins, round after round, until no bin is empty; from
round ``SKETCH`` on, round i throws all shingles into bin i - SKETCH, so every bin fills. A bin keeps its smallest
(round, value). Equal bins estimate the Jaccard similarity with the concentration of independent samples, at the cost
of about one pass over the shingles (Dahlgaard, Knudsen and Thorup, 2017).

Banding: documents that agree in all bins of one band are candidates. At a similarity of 0.75, 40 bands of 5 bins
miss a pair with a probability of 2e-5. Candidates are confirmed on their full shingle sets.

Large groups: documents with equal shingle sets are one class from the start, and a bucket never gives all its pairs.
Each member is compared with the centre of its bucket only: the set that meets most others in all buckets, which among
edited copies is the text that they were made from. Where this leaves members apart, they are compared with each other
in blocks. Bits that tell how much two sets differ at least rule out most pairs, those of one component are skipped,
and only links that join components leave a block. So no table of pairs is built, and no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import cut_lineage, map_texts, small_batches, utf8_rows
from .components import connected_components
from .words import U, mix, shingles

BANDS, ROWS = 40, 5
SKETCH = BANDS * ROWS
PARITIES = 512, 16_384  # fewest and most bits that rule out pairs before their sets are compared
SPREAD = 24  # blocks into which a large group is cut, so that many tasks share the comparison
BLOCK_SETS, BLOCK_SHINGLES = 4096, 4_000_000  # what a block holds at most, as its memory allows
_BAND_SEED = np.arange(1, BANDS + 1, dtype=np.uint64) * U(0xD6E8FEB86659FD93)


def similarity_sketch(items: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """The smallest (round, value) of each of ``size`` bins for a non-empty set of 64-bit items."""
    empty = U(2**64 - 1)
    bins = np.full(size, empty)
    rounds = max(1, 2 * size // len(items))  # as many at once as give each bin about two throws
    for first in range(0, size, rounds):
        i = np.arange(first, min(first + rounds, size), dtype=np.uint64)[:, None]
        thrown = mix(items[None, :] ^ mix(i + U(1)))
        where = ((thrown >> U(32)) * U(size)) >> U(32)
        np.minimum.at(bins, where.ravel().astype(np.int64), ((i << U(32)) | (thrown & U(0xFFFFFFFF))).ravel())
        if not (bins == empty).any():
            return bins
    for b in np.flatnonzero(bins == empty).tolist():
        i = U(size + b)
        bins[b] = (i << U(32)) | (mix(items ^ mix(np.array([i + U(1)]))) & U(0xFFFFFFFF)).min()
    return bins


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch; equal keys mean that the whole band agrees."""
    keys = _BAND_SEED.copy()
    for column in sketch.reshape(BANDS, ROWS).T:
        keys = mix(keys * U(3) + column)
    return keys.view(np.int64)


def _describe(words: int):
    def of_text(data: np.ndarray) -> tuple:
        found = shingles(data, words)
        if not len(found):
            return 0, None, None
        return len(found), hashlib.md5(found.tobytes()).digest(), band_keys(similarity_sketch(found))

    return of_text


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("rep").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("rep").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")


def _linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None  # the set of ``a`` is kept while it repeats
        for batch in batches:
            keep = []
            rows = zip(batch.column("a").to_pylist(), utf8_rows(batch.column("text_a")), utf8_rows(batch.column("text_b")), strict=True)
            for a, left, right in rows:
                if known is None or a != last:
                    last, known = a, shingles(left, words)
                keep.append(_linked(known, shingles(right, words), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return _with_texts(pairs, texts).mapInArrow(run, pairs.select("a", "b").schema)


def _parities(items: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of items falls on each of ``bits`` bits. Two sets differ in at least as many items as their
    parities differ in bits."""
    odd = np.bincount((items % U(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def joining_links(sets: list[np.ndarray], component: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets at the positions ``left`` and ``right`` that join all components with a link between them."""
    sizes, component, links = np.array([len(x) for x in sets]), component.copy(), []
    bits = int(np.clip(2 ** np.ceil(np.log2(2 * sizes.max())), *PARITIES))
    parities = np.stack([_parities(x, bits) for x in sets])
    for i in left.tolist():
        others = right[component[right] != component[i]]
        most = (100 - percent) * (sizes[others] + sizes[i])  # linked sets differ in at most this / (100 + percent)
        others = others[(100 + percent) * np.abs(sizes[others] - sizes[i]) <= most]
        differ = np.bitwise_count(parities[others] ^ parities[i]).sum(axis=1, dtype=np.int64)
        others = others[(100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])]
        while len(others):
            j, others = int(others[0]), others[1:]
            if _linked(sets[i], sets[j], percent):
                links.append((i, j))
                component[component == component[j]] = component[i]
                others = others[component[others] != component[i]]
    return links


def _within_groups(stars: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components of members ``b`` of the same group ``a``.

    A group is cut into blocks, and every two blocks meet in a task of their own.
    """
    blocks = f"ceil(greatest(least(count(*) / 64, {SPREAD}), count(*) / {BLOCK_SETS}, sum(n_b) / {BLOCK_SHINGLES}))"
    cut = stars.groupBy("a").agg(F.expr(blocks).cast("int").alias("blocks"))
    wanted = texts.join(stars.select(F.col("b").alias("rep")).distinct(), "rep", "left_semi")
    sets = map_texts(wanted, "text", "items array<long>", lambda data: (shingles(data, words).view(np.int64),))
    dealt = stars.join(cut, "a").withColumn("own", F.expr("cast(pmod(xxhash64(b), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("a", "b", "component", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    dealt = dealt.join(sets.withColumnRenamed("rep", "b"), "b")

    def meet(cell: pa.Table) -> pa.Table:
        ids, own = cell["b"].to_numpy(), cell["own"].to_numpy()
        items = [np.asarray(x.values).view(np.uint64) for chunk in cell["items"].chunks for x in chunk]
        x, y = cell["x"][0].as_py(), cell["y"][0].as_py()
        links = joining_links(items, cell["component"].to_numpy(), np.flatnonzero(own == x), np.flatnonzero(own == y), percent)
        ends = ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return dealt.groupBy("a", "x", "y").applyInArrow(meet, "a long, b long")


def _shared(member: DataFrame) -> DataFrame:
    """The members of buckets that hold several documents, with the bucket's centre."""
    in_bucket = F.count("*").over(Window.partitionBy("bucket"))
    member = cut_lineage(member.withColumn("size", in_bucket).where("size > 1"))
    met = member.groupBy("rep").agg(F.sum("size").alias("met"))
    centre = member.join(met, "rep").groupBy("bucket").agg(F.max(F.struct("met", "rep", "n_shingles")).alias("centre"))
    return member.join(centre, "bucket").select("bucket", "rep", "n_shingles", "centre")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """For each row of ``docs``: id, n_shingles, component_id and kept (true for one document of each component).

    A text's set holds its distinct lower-cased runs of ``words`` words; a shorter text is one run. Two documents are
    linked if their sets share at least ``percent`` of their union; a component is named by its smallest id.
    Null and blank texts have no shingles and stay alone. Rows that repeat an id are linked each by its own text. A null
    id never names a component: its row is kept only if no document with an id is linked to it. An empty table gives
    an empty result; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    described = cut_lineage(map_texts(source, "text", "n_shingles long, same binary, bands array<long>", _describe(words)))
    # one row stands for all with the same set; sets are numbered, as ids may repeat or be missing
    classes = described.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.min(F.struct("id", "digest")).alias("row"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands"),
    )
    classes = cut_lineage(classes.withColumn("rep", F.monotonically_increasing_id()))
    member = cut_lineage(_shared(classes.select("rep", "n_shingles", F.explode("bands").alias("bucket"))))
    wanted = classes.join(member.select("rep").distinct(), "rep", "left_semi").select("rep", "row")
    texts = source.join(wanted, F.col("id").eqNullSafe(F.col("row.id")) & (F.col("digest") == F.col("row.digest")))
    texts = cut_lineage(texts.select("rep", "text").dropDuplicates(["rep"]))
    pairs = member.where("rep != centre.rep").select(
        "bucket", F.col("centre.rep").alias("a"), F.col("rep").alias("b"), F.col("centre.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b")
    )
    alike = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b").distinct()
    component = connected_components(cut_lineage(_confirm(alike, texts, words, percent)), "a", "b")
    # what is left: buckets whose members, the centre aside, are still in several components
    rest = pairs.join(component.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    split = rest.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    stars = cut_lineage(rest.join(split.select("bucket"), "bucket", "left_semi").select("a", "b", "n_b", "component").distinct())
    links = component.select(F.col("component").alias("a"), F.col("node").alias("b"))
    component = connected_components(links.union(_within_groups(stars, texts, words, percent)), "a", "b")
    joined = classes.join(component.withColumnRenamed("node", "rep"), "rep", "left").select(
        "same", "id", F.coalesce("component", "rep").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(smallest, "component").select("same", "component_id", F.lit(True).alias("has_words"))
    smallest_id = F.when(F.col("has_words"), F.col("component_id")).otherwise(F.col("id"))
    return described.join(named, "same", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        smallest_id.alias("component_id"),
        F.coalesce(F.col("id") == smallest_id, smallest_id.isNull()).alias("kept"),
    )
