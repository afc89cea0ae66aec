"""Secrets in texts: fixed patterns, plus strings that look random.

A candidate string is a long run of characters that keys are written in. Its Shannon entropy is taken in a sliding
window: each step adds one character and removes one, so only two counts change. How much entropy is suspicious
depends on the character class, since random strings of a small alphabet repeat more characters. An allow-list
suppresses strings that are known to be harmless. All of it runs as SQL expressions on the text column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import let

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans with the same start are listed. A minimum length within a pattern picks the same
# runs as one applied to its matches.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Entropy of a window from which a string is taken for a secret: what 99 of 100 random strings of the class reach. Words
# joined by separators reach the same, so other strings need more, unless a run of letters and digits in them is a key.
CLASS_BITS = {"^[0-9A-Fa-f]+$": 2.9, "^[0-9a-z]+$": 3.4, "^[0-9A-Z]+$": 3.3, "^(?=.*[a-z])(?=.*[A-Z]).*[0-9]": 3.6}
OTHER_BITS = 3.9
RUN = "[0-9A-Za-z]{20,}"  # a key within a string that has separators
# Harmless strings: plain or joined words, numbers with separators, UUIDs
ALLOWED = (
    r"^(?=.*[A-Za-z])[A-Za-z/_=+-]+$",
    r"^[0-9/_=+-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)
GROUP = 256
BLOCK = 10_000  # characters in which spans are blanked out together
PIECE = 500  # characters of a long string that are taken together
SPAN = "struct<start:int,rank:int,kind:string,end:int,found:string>"


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches with their positions, from the lengths of matches and of what lies between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
            piece["found"].alias("found"),
        )
        more = F.when(piece["found"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")

    def add_all(pieces: Column) -> Column:
        # A list is copied when it grows, so matches are listed in groups
        def add_group(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), none.alias("spans"))
            group = F.aggregate(F.slice(pieces, first, F.lit(GROUP)), start, add)
            return let(group, lambda g: F.struct(g["at"].alias("at"), F.concat(state["groups"], F.array(g["spans"])).alias("groups")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"))
        return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(GROUP)), start, add_group, lambda s: F.flatten(s["groups"]))

    return F.when(F.size(found) > 0, let(pieces, add_all)).otherwise(none)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all positions stay. Finding a position takes a walk through the
    text, so it is done block by block."""

    def blank(at: Column) -> Column:
        block = F.substring(text, at + 1, F.lit(BLOCK))

        def cut(state: Column, s: Column) -> Column:
            start, end = F.greatest(s["start"] - at, state["at"]), F.greatest(F.least(s["end"] - at, F.lit(BLOCK)), state["at"])
            gap = F.substring(state["block"], state["at"] + 1, start - state["at"])
            out = F.concat(state["out"], gap, F.repeat(F.lit(" "), end - start))
            return F.struct(state["block"].alias("block"), out.alias("out"), end.alias("at"))

        here = F.filter(spans, lambda s: (s["end"] > at) & (s["start"] < at + BLOCK))
        start = F.struct(block.alias("block"), F.lit("").alias("out"), F.lit(0).alias("at"))
        return F.aggregate(here, start, cut, lambda s: F.concat(s["out"], F.substring(s["block"], s["at"] + 1, F.lit(BLOCK))))

    blocks = F.transform(F.sequence(F.lit(0), F.length(text), F.lit(BLOCK)), blank)
    return F.when(F.size(spans) > 0, F.array_join(blocks, "")).otherwise(text)


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of ``width`` successive ASCII characters of a string."""
    codes = F.transform(F.split(string, ""), F.ascii)

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, i: Column) -> Column:
        counts = state["counts"]
        new, old = F.get(state["codes"], i), F.when(i >= width, F.get(state["codes"], i - width)).otherwise(-1)
        n_new, n_old = F.get(counts, new), F.when(old >= 0, F.get(counts, old)).otherwise(0)
        total = state["total"] + F.when(new == old, 0.0).otherwise(
            weight(n_new + 1) - weight(n_new) + F.when(old >= 0, weight(n_old - 1) - weight(n_old)).otherwise(0.0)
        )
        return F.struct(
            state["codes"].alias("codes"),
            F.transform(counts, lambda n, k: n + (k == new).cast("int") - (k == old).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(i >= width - 1, F.greatest(state["best"], F.log2(F.lit(width)) - total / width))
            .otherwise(state["best"]).alias("best"),
        )

    start = F.struct(
        codes.alias("codes"), F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), start, slide, lambda s: s["best"])


def any_window_reaches(string: Column, bits: Column) -> Column:
    """Whether ``WINDOW`` successive characters reach an entropy, looking at a long string piece by piece until one does."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(string) - WINDOW + 1, F.lit(1)), F.lit(PIECE))
    return F.exists(starts, lambda at: window_entropy(F.substring(string, at, F.lit(PIECE + WINDOW - 1))) >= bits)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` plus ``base_secrets`` and ``secrets``: arrays of (start, rank, kind, end, found) in order of position.

    Positions count code points, the end excluded. ``base_secrets`` has the matches of the fixed patterns; ``secrets``
    also has random-looking strings (kind ``entropy``) in the text around these that match no pattern of ``allowed``.
    Null and empty texts have none. Each row is scanned by itself, so repeated rows get equal results. Columns named
    like the new ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assign, access, hexes = (_spans(text, p, kind, k) for k, (kind, p) in enumerate(PATTERNS.items()))
    assign = F.filter(assign, lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    base = F.sort_array(F.concat(assign, access, hexes))

    def harmless(s: Column) -> Column:
        known = F.lit(False)
        for pattern in allowed:
            known = known | s.rlike(pattern)
        return known

    def scattered(s: Column) -> Column:
        bits = F.lit(OTHER_BITS)
        for pattern, least in reversed(CLASS_BITS.items()):
            bits = F.when(s.rlike(pattern), least).otherwise(bits)
        return any_window_reaches(s, bits)

    def random_looking(span: Column) -> Column:
        s = span["found"]
        runs = F.regexp_extract_all(s, F.lit(RUN), F.lit(0))
        return F.when(harmless(s), False).otherwise(
            scattered(s) | F.exists(runs, lambda run: F.when(harmless(run), False).otherwise(scattered(run)))
        )

    found = docs.drop(*{"base_secrets", "secrets"} - {text_col}).withColumn("base_secrets", base)
    around = F.array(_blanked(text, F.col("base_secrets")))  # an array, so that the text is blanked once for all uses
    apart = F.flatten(F.transform(around, lambda t: _spans(t, CANDIDATE, "entropy", len(PATTERNS))))
    return found.withColumn("secrets", F.sort_array(F.concat("base_secrets", F.filter(apart, random_looking))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by ``mark``; spans that overlap are replaced together."""

    def cut(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.concat(state["out"], F.coalesce(gap, F.lit(""))).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
