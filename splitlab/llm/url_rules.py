"""URL rules: which addresses of a crawl may be used, by allow and block entries for hosts and paths.

A rule names a host and the beginning of a path. It holds for that host and all its subdomains. The rules lie in a trie:
first the labels of the host from the last to the first (``org``, ``example``, ``blog``), below each host the segments
of the path. An address walks down once and takes the longest rule that it meets: the most specific host, then the
longest path. The trie goes to every worker, so it holds a bounded number of rules; more are applied in several passes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import cut_lineage

# Rules in one trie, which takes some hundred bytes for each.
RULES_PER_PASS = 1_000_000

FOUND = "host string, path string, verdict string"


def url_host(url: str) -> Column:
    """The lower-cased part between ``://`` and the path; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules by host labels, last label first, then by path segments.

    The nodes are numbers, the root is 0. ``next`` leads from a node and a label or segment to the next node, and from a
    host by ``/`` to its paths. The last segment of a rule needs only be the beginning of the address's segment: ``ends``
    has these beginnings, ``longest`` the length of a node's longest one.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.next, self.ends, self.longest = {}, {}, {}
        for host, path, verdict in rules:
            *segments, last = path.split("/")
            node = 0
            for step in (*reversed(host.split(".")), "/", *segments):
                node = self.next.setdefault((node, step), len(self.next) + 1)
            self.ends[node, last] = host, path, verdict
            self.longest[node] = max(len(last), self.longest.get(node, 0))

    def find(self, host: str, path: str) -> tuple[str, str, str] | None:
        """The rule of the most specific host, then the longest path, that fits; None if none does."""
        node, hosts = 0, []
        for label in reversed(host.split(".")):
            node = self.next.get((node, label))
            if node is None:
                break
            if (node, "/") in self.next:
                hosts.append(self.next[node, "/"])
        return next((found for node in reversed(hosts) if (found := self._longest_path(node, path))), None)

    def _longest_path(self, node: int, path: str) -> tuple[str, str, str] | None:
        found = None
        for segment in path.split("/"):
            lengths = range(min(len(segment), self.longest.get(node, -1)), -1, -1)
            found = next((self.ends[node, segment[:n]] for n in lengths if (node, segment[:n]) in self.ends), found)
            node = self.next.get((node, segment))
            if node is None:
                break
        return found


def _matcher(df: DataFrame, rules: list[tuple]):
    """A function of host and path columns that finds the best of ``rules``."""
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf(FOUND)
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in parts:
            found = [find(h, p) or (None, None, None) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["host", "path", "verdict"])

    return match


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    into: str = "judged",
    otherwise: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule and verdict of each address.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``). Where the same host and path are both
    allowed and blocked, they are blocked; a rule without host or verdict says nothing, one without path holds for the
    whole host. Addresses that no rule fits, missing ones among them, get the verdict ``otherwise`` and no rule. All
    rows and columns of ``pages`` stay; a column that is already named ``into`` is replaced.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host")
    known = rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
    known = known.select(host, F.coalesce("path", F.lit("")).alias("path"), "verdict")
    known = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    passes = max(1, -(-known.count() // rules_per_pass))
    share = F.pmod(F.xxhash64("host", "path"), F.lit(passes))

    # The hosts of all rules that fit an address end it, so the longer one is the more specific.
    best = F.lit(None).cast("struct<host_length:int,path_length:int,rule:string,verdict:string>")
    judged = pages.withColumn(into, F.struct(url_host(url_col).alias("host"), url_path(url_col).alias("path"), best.alias("best")))
    for k in range(passes):
        match = _matcher(pages, [tuple(r) for r in known.filter(share == k).collect()])
        judged = judged.withColumn("_match", match(F.col(f"{into}.host"), F.col(f"{into}.path")))
        found = F.when(F.col("_match.host").isNotNull(), F.struct(
            F.length("_match.host").alias("host_length"), F.length("_match.path").alias("path_length"),
            F.concat("_match.host", "_match.path").alias("rule"), F.col("_match.verdict").alias("verdict")))
        judged = judged.withColumn(into, F.col(into).withField("best", F.greatest(F.col(f"{into}.best"), found)))
        judged = judged.drop("_match")
        if k < passes - 1:
            judged = cut_lineage(judged)  # so that no worker holds two tries
    return judged.withColumn(into, F.struct(
        f"{into}.host", f"{into}.path", F.col(f"{into}.best.rule").alias("rule"),
        F.coalesce(f"{into}.best.verdict", F.lit(otherwise)).alias("verdict")))
