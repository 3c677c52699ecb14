"""Main text of web pages: the best-scoring run of words and tags.

Every word scores something, every tag costs something.  Both are learned from
pages whose authors marked the content with an ``article`` or ``main`` element: a
word scores the share of words in the same kind of element that are content; tags
that a wrong run crosses get dearer, tags that the content needs get cheaper.  One linear scan finds the run with the highest sum, and the text
blocks inside it are the page's main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.sampling import bounded_sample

TRAINING_PAGES = 400
ROUNDS = 12
FIRST_COST = 0.2
LEAST_COST = 0.01

# Elements whose content is never running text.
UNSEEN = "script|style|noscript|template|textarea|svg|iframe|title"
# Elements that a reader does not count as part of an article.
ASIDE = {"nav", "aside", "form", "footer", "button", "select", "menu", "dialog"}
# Words in class, id and role attributes that mark such elements.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "sponsor", "sponsored", "subscribe"}
# Words that say in what state an element is, as in ``comments-open`` on a whole article.
STATES = {"open", "closed", "enabled", "disabled", "on", "off", "has", "with", "without", "no", "count"}
# Elements whose end tag may be left out: they end where one of these begins, or where the
# element around them ends.  A paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that do not start a new block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
MARKED = {"article", "main"}

# A tag or quoted value that is never closed goes on to the end of the page.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})\b[^>]*(?:>|\Z).*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^'\">])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text><|[^<]+)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Token:
    """A tag (``name`` is set) or a piece of text; its weight is kept by ``key``: the
    tag's own, or that of the element around the text."""

    text: str = ""
    name: str = ""
    end: bool = False
    key: str = ""
    aside: bool = False


@dataclass
class Weights:
    """What each word scores, by the element around it, and what each tag costs."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def of(self, token: Token) -> float:
        """A token's score; an unknown key counts as its plain element."""
        plain = token.key.partition(".")[0]
        if token.name:
            return -self.tags.get(token.key, self.tags.get(plain, FIRST_COST))
        return self.words.get(token.key, self.words.get(plain, 1.0)) * len(token.text.split())


def _aside_name(attributes: str) -> str:
    """The word in an element's names that marks it as no part of an article, if any."""
    given = " ".join(filter(None, sum(NAMES.findall(attributes), ()))) if attributes else ""
    named = [set(re.split(r"[^a-z]+", name)) for name in given.lower().split()]
    return min((word for words in named if not words & STATES for word in words & ASIDE_NAMES), default="")


def tokenize(page: str) -> list[Token]:
    """Text pieces and tags in page order, without comments and unseen elements.

    End tags that the page leaves out are put in where browsers see them."""
    tokens, around = [], [("", "")]

    def close() -> str:
        name, _ = around.pop()
        tokens.append(Token(name=name, end=True, key="/" + name))
        return name

    for match in TOKEN.finditer(page):
        if match["text"]:
            tokens.append(Token(text=match["text"], key=around[-1][1]))
        elif match["name"]:
            name, end = match["name"].lower(), bool(match["end"])
            marked = _aside_name(match["rest"])
            key = "/" * end + name + "." * bool(marked) + marked
            block = name not in VOID and name not in INLINE
            if end and any(name == other for other, _ in around):
                while around[-1][0] != name:
                    close()
                around.pop()
            elif not end and block:
                if around[-1][0] == "p" or name in ENDED_BY.get(around[-1][0], ()):
                    close()
                    if name in ENDED_BY.get(around[-1][0], ()):
                        close()
                around.append((name, key))
            tokens.append(Token(name=name, end=end, key=key, aside=name in ASIDE or bool(marked)))
    return tokens


def values(tokens: list[Token], weights: Weights) -> np.ndarray:
    return np.array([weights.of(t) for t in tokens])


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """First and past-the-end position of the run with the largest sum; empty if none is positive."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    gains = sums - np.minimum.accumulate(sums)
    end = int(gains.argmax())
    return int(sums[:end + 1].argmin()) if end else 0, end


def marked_run(tokens: list[Token]) -> tuple[int, int] | None:
    """The content of the page's only marked element."""
    starts = [i for i, t in enumerate(tokens) if t.name in MARKED and not t.end]
    ends = [i for i, t in enumerate(tokens) if t.name in MARKED and t.end]
    return (starts[0] + 1, ends[0]) if len(starts) == len(ends) == 1 and starts < ends else None


def learn_weights(pages: list[str]) -> Weights:
    """Weights under which the best run of each marked page is its marked content."""
    known = [(tokens, run) for tokens in map(tokenize, pages) if (run := marked_run(tokens))]
    inside, everywhere, weights = Counter(), Counter(), Weights()
    for tokens, (low, high) in known:
        for i, token in enumerate(tokens):
            if not token.name:
                everywhere[token.key] += (words := len(token.text.split()))
                inside[token.key] += words * (low <= i < high)
    weights.words = {k: (inside[k] + LEAST_COST) / (n + LEAST_COST) for k, n in everywhere.items() if n}
    for _ in range(ROUNDS):
        wrong = 0
        for tokens, (low, high) in known:
            scores = values(tokens, weights)
            first, last = best_run(scores)
            for begin, end, change in ((first, min(last, low), 1), (max(first, high), last, 1),
                                       (low, min(first, high), -1), (max(last, low), high, -1)):
                gained = np.maximum(scores[begin:max(begin, end)], 0).sum()
                keys = {t.key for t in tokens[begin:end] if t.name} if gained else ()
                wrong += len(keys)
                for key in keys:
                    cost = weights.tags.get(key, FIRST_COST)
                    weights.tags[key] = max(LEAST_COST, cost + gained if change > 0 else cost / 2)
        if not wrong:
            break
    return weights


def main_text(page: str, weights: Weights) -> str:
    """The text blocks of the best run, joined by an empty line."""
    tokens = tokenize(page)
    low, high = best_run(values(tokens, weights))
    blocks, skipped = [[]], []
    for token in tokens[low:high]:
        if skipped:
            if token.name == skipped[0]:
                skipped.append(token.name) if not token.end else skipped.pop()
        elif token.aside and not token.end and token.name not in VOID:
            skipped.append(token.name)
            blocks.append([])
        elif not token.name:
            blocks[-1].append(token.text)
        elif token.name == "br":
            blocks[-1].append(" ")
        elif token.name not in INLINE:
            blocks.append([])
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n\n".join(t for t in texts if t)


def train_extractor(pages: DataFrame, html_col: str = "html") -> Weights:
    """Weights from about ``TRAINING_PAGES`` pages at most that mark their content.

    Without such pages every word scores one and every tag costs ``FIRST_COST``.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    sample = bounded_sample(marked, TRAINING_PAGES, "html")
    return learn_weights(sorted(row.html for row in sample.toLocalIterator()))


def extract_main_text(page: Column, weights: Weights) -> Column:
    """The main text of each page; null, empty and wordless pages give an empty text."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in column], pa.string())

    return extract(page)
