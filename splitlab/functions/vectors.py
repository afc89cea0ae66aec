"""Vector helpers: exact cosine top-k and its approximation by random hyperplanes.

The exact search builds no table of pairs. The corpus is split into groups around sampled vectors (pivots), of which only
the angles they span are kept. By the triangle inequality these tell which groups can hold a query's best ``k``; the query
meets the vectors of no others. What is left is scored in cells of at most ``block_rows`` queries and vectors, and only each
query's best ``k`` leave a cell, so memory per task is bounded whatever the data. A vector is sent to every cell that it
belongs to. The larger the cells, the fewer these are; so a cell is kept as it arrives, and its matrix product made tile by tile.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK_ROWS = 8192
TILE = 512  # rows of a block that are compared at once
SLICE = 256  # vectors handled at once within a task, which bounds its matrices


def usable_embedding(col: str = "embedding"):
    """Non-null, non-empty embedding with at least one non-zero component."""
    c = F.col(col)
    return c.isNotNull() & (F.size(c) > 0) & F.exists(c, lambda x: x != 0)


def _unit_rows(vectors: list) -> np.ndarray:
    m = np.asarray([np.asarray(v, dtype=np.float64) for v in vectors], dtype=np.float64)
    if m.ndim != 2 or m.shape[0] == 0:
        return m.reshape(len(vectors), -1)
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return m / norms


def _unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    m = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    norms = np.sqrt(np.einsum("ij,ij->i", m, m, dtype=np.float64))[:, None]
    norms[norms == 0] = 1.0
    return m / norms


def _cell_top_k(k: int, min_sim: float | None, exclude_self: bool):
    def score(q: pa.Table, c: pa.Table) -> pa.Table:
        if not len(q) or not len(c):
            return pa.table({"query_id": pa.array([], "int64"), "neighbor_id": pa.array([], "int64"),
                             "similarity": pa.array([], "float64"), "payload": pa.array([], "string")})
        return pa.concat_tables([best(q.slice(at, TILE), c) for at in range(0, len(q), TILE)])

    def best(q: pa.Table, c: pa.Table) -> pa.Table:
        qids, cids = q["qid"].to_numpy(), c["cid"].to_numpy()
        unit = _unit_matrix(q["vec"].combine_chunks())
        near = [near_in_tile(unit, qids, c["vec"].slice(at, TILE), cids[at:at + TILE], at) for at in range(0, len(c), TILE)]
        qi, ci, sims = (np.concatenate(x) for x in zip(*near, strict=True))
        order = np.lexsort((cids[ci], -sims, qi))
        qi = qi[order]
        first = np.arange(len(qi)) - np.searchsorted(qi, qi) < k
        qi, ci, sims = qi[first], ci[order][first], sims[order][first]
        return pa.table({"query_id": qids[qi], "neighbor_id": cids[ci], "similarity": sims,
                         "payload": c["payload"].take(pa.array(ci)).cast("string")})

    def near_in_tile(unit: np.ndarray, qids: np.ndarray, vecs: pa.ChunkedArray, cids: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        """Each query's best k of a tile, and those equal to the k-th: positions of both and similarities."""
        sims = unit @ _unit_matrix(vecs.combine_chunks()).T
        if exclude_self:
            sims[qids[:, None] == cids[None, :]] = -np.inf
        sims[~(sims >= (-np.inf if min_sim is None else min_sim))] = -np.inf
        near = np.isfinite(sims)
        if sims.shape[1] > k:
            near &= sims >= np.partition(sims, -k, axis=1)[:, -k, None]
        qi, ci = np.nonzero(near)
        return qi, ci + at, sims[qi, ci]

    return score


MOST_PIVOTS = 256
SLACK = 1e-6  # rounding of angles


def _sampled_pivots(corpus: DataFrame, n: int) -> dict[int, np.ndarray]:
    """Up to ``n`` unit vectors of the corpus for each length of vectors."""
    by_lot = Window.partitionBy("dim").orderBy(F.xxhash64("cid"), "cid")
    rows = corpus.select("cid", "vec", "dim").withColumn("lot", F.row_number().over(by_lot)).filter(F.col("lot") <= n)
    vectors: dict[int, list] = {}
    for r in rows.select("dim", "vec").collect():
        vectors.setdefault(r.dim, []).append(r.vec)
    return {dim: _unit_rows(v) for dim, v in vectors.items()}


def _by_dim(vecs: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of vectors of one length: the length, their positions and their unit vectors."""
    dims = pc.list_value_length(vecs).fill_null(0).to_numpy(zero_copy_only=False)
    for dim in np.unique(dims[dims > 0]):
        at = np.flatnonzero(dims == dim)
        for part in np.split(at, range(SLICE, len(at), SLICE)):
            yield int(dim), part, _unit_matrix(vecs.take(pa.array(part)))


def _angles(vecs: pa.Array, pivots: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of vectors of one length: the length, their positions and their angles to the pivots of that length."""
    for dim, at, unit in _by_dim(vecs):
        if dim in pivots:
            yield dim, at, np.arccos(np.clip(unit @ pivots[dim].T, -1, 1))


def _nearest_pivot(pivots: dict[int, np.ndarray]):
    @F.arrow_udf("grp int, angle double")
    def nearest(vecs: pa.Array) -> pa.Array:
        grp, angle = np.zeros(len(vecs), dtype=np.int32), np.zeros(len(vecs))
        for _, at, angles in _angles(vecs, pivots):
            grp[at], angle[at] = angles.argmin(axis=1), angles.min(axis=1)
        return pa.StructArray.from_arrays([pa.array(grp), pa.array(angle)], names=["grp", "angle"])

    return nearest


def _reachable_groups(pivots: dict[int, np.ndarray], groups: dict[int, np.ndarray], k: int, min_sim: float | None):
    """A query's own group (home) and those that may hold one of its best ``k``. ``groups`` has the size, smallest and largest angle of each."""
    @F.arrow_udf("home int, near array<int>")
    def reach(vecs: pa.Array) -> pa.Array:
        home, out = np.zeros(len(vecs), dtype=np.int32), [[]] * len(vecs)
        for dim, at, angles in _angles(vecs, pivots):
            home[at] = angles.argmin(axis=1)
            size, low, high = groups[dim]
            # k vectors lie within this angle for sure, so the k-th best does
            within = np.sort(angles + high, axis=1)
            enough = np.cumsum(size[np.argsort(angles + high, axis=1)], axis=1) >= k
            limit = np.where(enough.any(axis=1), within[np.arange(len(at)), enough.argmax(axis=1)], np.pi)
            if min_sim is not None:
                limit = np.minimum(limit, np.arccos(np.clip(min_sim, -1, 1)))
            near = np.maximum(angles - high, low - angles) <= limit[:, None] + SLACK
            for row, hit in zip(at, near & (size > 0), strict=True):
                out[row] = np.flatnonzero(hit)
        return pa.StructArray.from_arrays([pa.array(home), pa.array(out, pa.list_(pa.int32()))], names=["home", "near"])

    return reach


def cosine_top_k(queries: DataFrame, corpus: DataFrame, k: int, min_sim: float | None = None, exclude_self: bool = False,
                 block_rows: int = DEFAULT_BLOCK_ROWS, observation: Observation | None = None) -> DataFrame:
    """Exact cosine top-k per query.

    ``queries``: (qid long, vec array<float>); ``corpus``: (cid long, vec array<float>, payload string).
    Returns (query_id, neighbor_id, similarity, payload, rank) ranked by similarity desc, neighbour id asc.
    Vectors of different length are never compared. ``observation`` counts the ``compared`` pairs of vectors.
    """
    q, c = queries.withColumn("dim", F.size("vec")), corpus.withColumn("dim", F.size("vec"))
    n_pivots = min(MOST_PIVOTS, math.ceil(corpus.count() / block_rows))
    if n_pivots > 1:
        pivots = _sampled_pivots(c, n_pivots)
        nearest = _nearest_pivot(pivots)
        c = c.withColumn("_n", nearest("vec")).select("*", "_n.grp", "_n.angle").drop("_n")
        sizes = c.groupBy("dim", "grp").agg(F.count("*").alias("rows"), F.min("angle"), F.max("angle")).collect()
        groups = {dim: np.zeros((3, len(p))) for dim, p in pivots.items()}
        for r in sizes:
            groups[r.dim][:, r.grp] = r[2:]
        reach = _reachable_groups(pivots, groups, k + exclude_self, min_sim)
        q = q.withColumn("_r", reach("vec")).select("*", "_r.home", F.explode("_r.near").alias("grp")).drop("_r")
    else:  # a single block of vectors
        c = c.withColumn("grp", F.lit(0))
        q = q.withColumns({"home": F.lit(0), "grp": F.lit(0)})

    cand = best_in_groups(q, c, k, min_sim, exclude_self, block_rows, observation)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("neighbor_id").asc())
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def best_in_groups(q: DataFrame, c: DataFrame, k: int, min_sim: float | None = None, exclude_self: bool = False,
                   block_rows: int = DEFAULT_BLOCK_ROWS, observation: Observation | None = None) -> DataFrame:
    """Each query's best ``k`` or more among the vectors of its groups, as (query_id, neighbor_id, similarity, payload).

    Besides the columns of ``cosine_top_k``, both sides have ``dim`` and ``grp``, and the queries ``home``. A query in
    several groups may find the same vector in each.
    """
    # Which groups of queries meet which groups of vectors, and into how many blocks each is cut
    homes = q.groupBy("dim", "home", "grp").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("q_blocks"))
    blocks = c.groupBy("dim", "grp").agg(F.count("*").alias("rows"), F.ceil(F.count("*") / block_rows).cast("int").alias("c_blocks"))
    cells = F.broadcast(homes.join(blocks, ["dim", "grp"]))
    q = q.join(cells, ["dim", "home", "grp"])
    if observation:
        q = q.observe(observation, F.sum("rows").alias("compared"))
    cell = ["dim", "home", "grp", "qb", "cb"]
    q = q.select("qid", "vec", *cell[:3], F.pmod(F.xxhash64("qid"), "q_blocks").cast("int").alias("qb"),
                 F.explode(F.sequence(F.lit(0), F.col("c_blocks") - 1)).alias("cb"))
    # both sides may come from the same table, so one of them gets columns of its own
    c = c.join(cells, ["dim", "grp"]).select(
        *(F.col(x).alias(x) for x in ("cid", "vec", "payload", *cell[:3])), F.pmod(F.xxhash64("cid"), "c_blocks").cast("int").alias("cb"),
        F.explode(F.sequence(F.lit(0), F.col("q_blocks") - 1)).alias("qb"))
    schema = T.StructType([
        T.StructField("query_id", T.LongType()), T.StructField("neighbor_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()), T.StructField("payload", T.StringType()),
    ])
    return q.groupBy(*cell).cogroup(c.groupBy(*cell)).applyInArrow(_cell_top_k(k, min_sim, exclude_self), schema)


# ------------------------------------------------------------------------------ approximate (SimHash LSH)
class HashTables:
    """Tables of random hyperplanes: a vector's bucket in a table is which side of its planes the vector lies on.

    A similar vector is on the other side of a few planes, mostly those that the query lies close to. A query therefore also
    looks into the buckets beyond its ``flips`` closest planes, which takes far fewer tables than one bucket each.
    """

    def __init__(self, corpus_rows: int, min_sim: float, recall: float = 0.95, seed: int = 17):
        self.bits, self.seed = max(6, math.ceil(math.log2(max(corpus_rows, 1) / 1024 + 1))), seed  # about 1024 vectors a bucket
        # How many of the closest planes cover all that separate a pair of the least similarity, in 20,000 random pairs
        x, noise = np.random.default_rng(seed).standard_normal((2, 20_000, self.bits))
        apart = x * (min_sim * x + math.sqrt(1 - min_sim**2) * noise) < 0
        closeness = np.abs(x).argsort(axis=1).argsort(axis=1) + 1
        needed = np.where(apart, closeness, 0).max(axis=1)
        found = [np.mean(needed <= flips) for flips in range(min(self.bits, 8) + 1)]
        tables = [math.ceil(math.log(1 - recall) / math.log(1 - p)) if 0 < p < 1 else (1 if p else math.inf) for p in found]
        self.flips = min(range(len(tables)), key=lambda m: tables[m] * (1 + 2**m))
        self.tables = tables[self.flips]

    def buckets(self, probe: bool):
        """The buckets of a vector, one per table; with ``probe``, also those next to its own. Numbers differ between tables."""
        bits, tables, flips, seed = self.bits, self.tables, self.flips if probe else 0, self.seed

        @F.arrow_udf("array<long>")
        def look(vecs: pa.Array) -> pa.Array:
            subsets = (np.arange(2**flips)[:, None] >> np.arange(flips)) & 1
            first = np.arange(tables)[None, :, None] << bits
            out = np.zeros((len(vecs), tables * 2**flips), dtype=np.int64)
            for dim, at, unit in _by_dim(vecs):
                planes = np.random.default_rng(seed).standard_normal((dim, tables * bits))
                side = (unit @ planes).reshape(len(at), tables, bits)
                own = ((side >= 0) << np.arange(bits)).sum(axis=2)
                close = 1 << np.abs(side).argsort(axis=2)[:, :, :flips]
                out[at] = (first + (own[:, :, None] ^ (close @ subsets.T))).reshape(len(at), -1)
            return pa.ListArray.from_arrays(np.arange(len(vecs) + 1, dtype=np.int32) * out.shape[1], out.ravel())

        return look


def format_one_decimal_udf():
    @F.pandas_udf(T.StringType())
    def fmt(x: pd.Series) -> pd.Series:
        return x.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else f"{v:.1f}")

    return fmt
