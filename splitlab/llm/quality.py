"""Quality rules: text statistics, fixed rules, and robust outliers among the documents of a language and source.

For each (language, source) the minimum covariance determinant estimate is approached by concentration steps: start at
medians and absolute deviations, keep the three quarters of the documents that lie nearest, take their mean and
covariance, and repeat. Outliers cannot draw such an estimate towards themselves. The same estimate over all documents
counts in every group like ``PRIOR`` more documents, so a small group is judged mostly by what is usual everywhere and a
large one by its own. Documents whose transformed
statistics lie too far from their group by Mahalanobis distance are rejected. Each step is a few sums and one
mergeable quantile for each group over all documents, so a very large source needs no task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import cut_lineage, map_texts
from .words import IS_SPACE, windows, word_hashes, word_spans

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
NEAREST, CORRECTION = 0.75, 1.41  # share kept in each step, and what makes its covariance fit a normal distribution
STEPS = 3
MOST_BROADCAST = 20_000  # groups whose estimates (about 300 bytes each) are sent to every task; more are joined by key
PRIOR = 300  # documents that the estimate over all groups counts for in each, so that a few alike set no standard
# Transformed statistics and the smallest spread that each is taken to have, so that rare symbols aren't outliers alone
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + 10 * n_symbols / n_words)": 0.25,
    "n_dup_lines / greatest(n_lines, 1)": 0.1,
    "n_repeat_words / n_words": 0.1,
}
FALSE_REJECTIONS = 1e-5  # share of a normally distributed group that lies beyond the cut-off


def chi_square_limit(freedom: int, beyond: float) -> float:
    """What a chi-square variable with ``freedom`` degrees exceeds with probability ``beyond``."""

    def within(x: float) -> float:
        a, x = freedom / 2, x / 2
        term = total = math.exp(a * math.log(x) - x - math.lgamma(a + 1))
        k = 1
        while term > 1e-17 or k < x:
            term *= x / (a + k)
            total += term
            k += 1
        return total

    low, high = 0.0, 10.0 * freedom - 10 * math.log(beyond)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if within(middle) < 1 - beyond else (low, middle)
    return high


CUTOFF = chi_square_limit(len(FEATURES), FALSE_REJECTIONS)  # squared distance


def text_statistics(data: np.ndarray) -> tuple[int, ...]:
    """The values of ``STATS`` for the UTF-8 bytes of one text."""
    starts, ends = word_spans(data)
    n = len(starts)
    characters = int(np.count_nonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80)))
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    repeated = 0
    if n > 3:
        _, which, found = np.unique(windows(word_hashes(data, starts, ends), 3), return_inverse=True, return_counts=True)
        again = found[which] > 1
        covered = np.zeros(n, dtype=bool)
        for k in range(3):
            covered[k : n - 2 + k] |= again
        repeated = int(covered.sum())
    return n, characters, int(SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated, len(lines)


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` by the rows of ``inverse``."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(p)]
    return sum(away[i] * away[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p))


def _estimates(sums: DataFrame, spreads: list[float], usual: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Centre and inverse covariance of each group from its means and mean products, mixed with the ``usual`` ones."""
    p, least = len(spreads), np.diag(np.square(spreads))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            mean = np.array(part["mean"].tolist(), dtype=float).reshape(-1, p)
            products = np.array(part["products"].tolist(), dtype=float).reshape(-1, p, p)
            covariance = CORRECTION * (products - mean[:, :, None] * mean[:, None, :]) + least
            if usual:
                own = part["n"].to_numpy(dtype=float)[:, None] / (part["n"].to_numpy(dtype=float)[:, None] + PRIOR)
                away, share = mean - usual[0], own[:, :, None]
                between = share * (1 - share) * away[:, :, None] * away[:, None, :]
                covariance = share * covariance + (1 - share) * usual[1] + between
                mean = own * mean + (1 - own) * usual[0]
            inverse = np.linalg.inv(covariance).reshape(-1, p * p)
            yield pd.DataFrame({"grp": part["grp"], "centre": list(mean), "inverse": list(inverse)})

    return sums.mapInPandas(run, "grp string, centre array<double>, inverse array<double>")


def _for_rows(groups: DataFrame) -> DataFrame:
    """A written table of groups to join to rows. While it is small it goes to every task, so that the rows of a large
    group stay where they are."""
    groups = cut_lineage(groups)
    return F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups


def group_estimates(
    rows: DataFrame, spreads: list[float], usual: tuple[np.ndarray, np.ndarray] | None = None
) -> DataFrame:
    """(grp, centre, inverse) for the vectors ``x`` of each ``grp``, hardly moved by its outliers.

    ``usual`` is a centre and covariance that each group is drawn towards, the more the smaller it is.
    """
    p = len(spreads)
    x = [F.col("x")[i] for i in range(p)]
    few = rows.select("grp").distinct().count() <= MOST_BROADCAST
    sent = F.broadcast if few else lambda table: table  # rows of a large group stay where they are
    middle = rows.groupBy("grp").agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("centre"))
    spread = rows.join(sent(middle), "grp").groupBy("grp", "centre").agg(
        F.array(*[F.percentile_approx(F.abs(v - F.col("centre")[i]), 0.5, 1000) for i, v in enumerate(x)]).alias("mad")
    )
    inverse = [
        1 / (F.pow(1.4826 * F.col("mad")[i], 2) + spreads[i] ** 2) if i == j else F.lit(0.0)
        for i in range(p) for j in range(p)
    ]
    now = cut_lineage(spread.select("grp", "centre", F.array(*inverse).alias("inverse")))
    for _ in range(STEPS):
        far = rows.join(sent(now), "grp").select("grp", "x", _distance(p).alias("d2"))
        limit = far.groupBy("grp").agg(F.percentile_approx("d2", NEAREST, 1000).alias("limit"))
        near = far.join(sent(limit), "grp").where("d2 <= limit")
        sums = near.groupBy("grp").agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(v) for v in x]).alias("mean"),
            F.array(*[F.avg(a * b) for a in x for b in x]).alias("products"),
        )
        now = cut_lineage(_estimates(sums, spreads, usual))
    return now


def judge_quality(docs: DataFrame, text_col: str = "text", by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``docs`` without its text, plus the statistics of ``STATS``, base_failed, distance and kept.

    A document fails the base rules with fewer than 50 words, or if more than half of its words lie in repeated
    three-word runs. Others are rejected if they lie beyond ``CUTOFF`` from their group. Null and empty texts have no
    words and fail. A null language or source counts as a value of its own. Rows with equal ids are judged each. Columns named like the new ones are replaced.
    """
    new = ["base_failed", "distance", "kept", "grp", "x", *(c.split()[0] for c in STATS.split(", "))]
    free = docs.drop(*{*new} - {text_col, *by})
    stats = cut_lineage(
        map_texts(free, text_col, STATS, text_statistics).withColumn(
            "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
        )
    )
    lang, source = (F.coalesce(F.xxhash64(c), F.lit(0)).cast("string") for c in by)
    rows = stats.withColumn("grp", F.concat_ws("/", lang, source))
    vector = F.when(~F.col("base_failed"), F.array(*[F.expr(f"double({f})") for f in FEATURES]))
    rows = cut_lineage(rows.withColumn("x", vector))
    judged = rows.where("x is not null").select("grp", "x")
    spreads = list(FEATURES.values())
    everywhere = group_estimates(judged.withColumn("grp", F.lit("")), spreads).first()
    usual = everywhere and (np.array(everywhere["centre"]), np.linalg.inv(np.reshape(everywhere["inverse"], (len(spreads), -1))))
    estimates = group_estimates(judged, spreads, usual)
    return rows.join(_for_rows(estimates), "grp", "left").select(
        *stats.columns,
        _distance(len(FEATURES)).alias("distance"),
        (~F.col("base_failed") & F.coalesce(_distance(len(FEATURES)) <= CUTOFF, F.lit(False))).alias("kept"),
    )
