"""Main text of web pages by two passes over their blocks.

Tags cut a page into blocks. The first pass drops blocks that stand in menus, footers, adverts and the like, then
decides by length, share of linked text and share of stop words: running text has many stop words and few links.
Blocks that are too short to tell stay undecided; in the second pass they inherit the label of their nearest decided
neighbour, so a short paragraph within an article is kept and a stray link list is not. On a page in a language whose stop
words aren't known, length and links alone decide.
"""

from __future__ import annotations

import html
import re

import numpy as np
from pyspark.sql import DataFrame

from .common import map_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold main text
ASIDE = set("head nav footer aside form menu select button dialog".split())
# Words in a class, id or role that mark such elements
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer form login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related reply replies search share sharing sidebar social sponsor sponsored subscribe tags toolbar widget".split()
)
# With one of these in it, a class name tells what an element has or is about, not what it is: "has-sidebar", "tag-social"
ABOUT_WORDS = set("has with without no not tag category cat topic type format section layout page post article content entry main".split())
MAIN = {"article", "main"}

# The most frequent function words of English, German, French and Spanish
STOP_WORDS = set(
    "a an and are as at be but by for from had has have he her his in is it its not of on or that the their they this to "
    "was were which with you "
    "aber als auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind "
    "und von war werden wie wird zu zum "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne ou par pas plus pour qu que qui sa se son "
    "sur un une vous "
    "al como con del el ella es esta la las lo los más no para pero por se sin su sus un una y".split()
)
WORD = re.compile(r"\w+")
SURE_LENGTH, STOP_SHARE, LINK_SHARE = 80, 0.15, 0.5


class Block:
    """A run of text between block-level tags."""

    __slots__ = ("linked", "main", "parts")

    def __init__(self, main: bool):
        self.parts: list[str] = []
        self.linked, self.main = 0, main

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _is_aside(tag: str, attributes: str, within_main: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not within_main):
        return True
    if tag in ("html", "body") or not attributes:
        return False
    for marks in MARKS.finditer(attributes):
        for name in (marks[1] or marks[2] or marks[3] or "").lower().split():
            words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
            if any(w in ASIDE_WORDS for w in words) and (len(words) == 1 or tag not in MAIN and not ABOUT_WORDS & set(words[:-1])):
                return True
    return False


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page outside of menus, footers, adverts and the like, in page order."""
    blocks = [Block(False)]
    stack: list[tuple[str, bool, bool]] = []  # open elements: tag, aside, within main text
    aside = main = False
    for token in TOKEN.finditer(page):
        words, tag = token[5], (token[3] or "").lower()
        if words:
            if not aside:
                blocks[-1].parts.append(words)
                if any(t == "a" for t, _, _ in stack[-4:]):
                    blocks[-1].linked += len(words)
            continue
        if not tag:
            continue
        if tag == "br":
            blocks[-1].parts.append(" ")
        if tag in VOID:
            continue
        if token[2]:
            open_at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        else:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option", "a"):
                stack.pop()
            was_aside, was_main = stack[-1][1:] if stack else (False, False)
            stack.append((tag, was_aside or _is_aside(tag, token[4], was_main), was_main or tag in MAIN))
        aside, main = stack[-1][1:] if stack else (False, False)
        if tag not in INLINE:
            blocks.append(Block(main))
    return blocks


def main_text(page: str) -> str:
    """The article of a page: kept blocks in page order, joined by a space."""
    found = [(b, t) for b in page_blocks(page) if (t := b.text())]
    if any(b.main for b, _ in found):
        found = [(b, t) for b, t in found if b.main]
    stops = [sum(w in STOP_WORDS for w in words) / max(len(words), 1) for words in (WORD.findall(t.lower()) for _, t in found)]
    linked = [b.linked > LINK_SHARE * len(t) for b, t in found]
    known = any(s >= STOP_SHARE and len(t) >= SURE_LENGTH and not k for s, (_, t), k in zip(stops, found, linked, strict=True))
    labels: list[bool | None] = []
    for (block, text), share, mostly_links in zip(found, stops, linked, strict=True):
        if mostly_links:  # a sentence of the article around a long link isn't a list of links
            sentence = block.main and share >= STOP_SHARE and block.linked < len(text) - 1
            labels.append(None if sentence else False)
        else:
            labels.append(True if len(text) >= SURE_LENGTH and (share >= STOP_SHARE or not known) else None)
    decided = np.array([k for k, label in enumerate(labels) if label is not None])
    kept = []
    for k, (_, text) in enumerate(found):
        label = labels[k]
        if label is None:  # of two neighbours at the same distance, running text wins
            at = int(np.searchsorted(decided, k))
            near = [(abs(int(d) - k), not labels[d]) for d in decided[max(at - 1, 0) : at + 1]]
            label = not min(near)[1] if near else True
        if label:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its HTML, plus ``text``: the main text of each page, with character references decoded.

    Null and empty pages, and pages without main text, have an empty text. Each row is read by itself. A column named
    ``text`` is replaced.
    """
    free = pages.drop("text") if html_col != "text" else pages
    return map_texts(free, html_col, "text string", lambda d: (main_text(d.tobytes().decode("utf-8", errors="replace")),))
