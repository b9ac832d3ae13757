"""Main text of web pages: the best-scoring run of words and tags.

A page is read as a sequence of text blocks and tags. Words score positive,
tags negative: a little if they belong into articles, a lot if they mark what
surrounds them. The tags' weights are learned from labelled pages, those that
mark their article themselves. One linear scan then finds the contiguous run
with the greatest sum. Where a page marks its own article, that is the run.
Elements that are never article text, such as menus or reader comments, are
taken out first, unless they hold the article or most of the text around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag with its name and attributes, a comment or declaration, or an element whose content is not markup.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose text stays within the surrounding block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article's text, by tag name and by words in their class, id or role.
AROUND = frozenset("nav footer aside form button select dialog menu object svg canvas".split())
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer gdpr menu nav navbar navigation newsletter notice pagination popup promo related replies reply search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside these in a name, as in "site-footer"; any other word makes it a name of its own, as "share-price" is.
BESIDE = frozenset("area bar block bottom box container content form global inner item items left link links list main page primary right "
                   "secondary section site top wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
# Of these, elements that may also wrap a whole page.
WRAPPERS = frozenset(("form", "dialog"))
INSIDE_WEIGHT, OUTSIDE_WEIGHT = 0.01, 4.0
KNOWN_TAGS = 200


Part = tuple[str, str]


def parts_of(page: str | None) -> list[Part]:
    """The page in order as ``("text", block)`` and ``("tag", name)``, without elements around the article.

    End tags are named ``/name``. White space inside a block is one space.
    """
    return _without_surroundings(page)[0]


def _without_surroundings(page: str | None) -> tuple[list[Part], list[Part] | None]:
    """The parts of the page, and those of its own article or main element if it has one."""
    parts: list[Part] = []
    opened: list[tuple[str, int]] = []  # surrounding elements not closed yet, and where they began
    block: list[str] = []
    around_article: list[tuple[int, int]] = []
    articles: list[tuple[str, bool, int, int]] = []  # name, whether named like something else, begin and end
    unclosed: list[tuple[str, bool, int]] = []
    in_article = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            parts.append(("text", text))

    page, at = page or "", 0
    for tag in TAG.finditer(page):
        block.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                block.append(" ")
            if not (tag[4] and _is_around(name, tag[4])) and not any(o[0] == name for o in opened):
                continue
        close_block()
        if tag[2]:
            parts.append(("tag", "/" + name))
            in_article -= name in ARTICLE
            begun = next((i for i in reversed(range(len(unclosed))) if unclosed[i][0] == name), None)
            if begun is not None:
                articles.append((*unclosed.pop(begun), len(parts)))
            match = next((i for i in reversed(range(len(opened))) if opened[i][0] == name), None)
            if match is not None:
                kind, start = opened[match]
                del opened[match:]
                if start >= 0:
                    around_article.append((start, len(parts)))
        else:
            around = name not in VOID and (name in AROUND or name == "header" and in_article <= 0 or _is_around(name, tag[4]))
            if around or any(o[0] == name for o in opened):
                opened.append((name, len(parts) if around else -1))
            if name in ARTICLE:
                in_article += 1
                unclosed.append((name, _has_around_name(tag[4]), len(parts)))
            parts.append(("tag", name))
    block.append(page[at:])
    close_block()
    articles += [(*begun, len(parts)) for begun in unclosed]
    return _without(parts, around_article, articles)


def _without(parts: list[Part], around: list[tuple[int, int]],
             articles: list[tuple[str, bool, int, int]]) -> tuple[list[Part], list[Part] | None]:
    """``parts`` without the ranges ``around`` the article, and what of them is the page's own article, if it marks one.

    Of several articles, as where teasers or comments are articles too, the longest is the page's. Beside a
    main element it has to be most of that element's text. A range that holds the article is not around it
    and stays, and so does a form that holds most of the text in which it lies.
    """
    words = [0, *accumulate(value.count(" ") + 1 if kind == "text" else 0 for kind, value in parts)]
    length = lambda start, end: words[end] - words[start]
    main = max((a for a in articles if a[0] == "main"), key=lambda a: length(*a[2:]), default=None)
    article = max((a for a in articles if a[0] == "article"), key=lambda a: (not a[1], length(*a[2:])), default=None)
    if main and article and 2 * length(*article[2:]) <= length(*main[2:]):
        article = None
    own = [a[2:] for a in (article, main) if a]

    def kept(begin: int, finish: int) -> list[Part]:
        found, at = [], begin
        for start, end in sorted(around):
            wraps = parts[start][1] in WRAPPERS and 2 * length(start, end) > length(begin, finish)
            if begin <= start and end <= finish and not wraps and not any(start <= a and b <= end for a, b in own):
                found += parts[at:start]
                at = max(at, end)
        return found + parts[at:finish]

    return kept(0, len(parts)), kept(*own[0]) if own else None


def _is_around(name: str, attributes: str) -> bool:
    if name in ARTICLE or name in ("html", "body"):
        return False
    return _has_around_name(attributes)


def _has_around_name(attributes: str) -> bool:
    names = (set(re.findall("[a-z]+", n)) for found in NAMED.findall(attributes) for n in "".join(found).lower().split())
    return any(words & AROUND_NAMES and words <= AROUND_NAMES | BESIDE for words in names)


def tag_counts(page: str | None) -> Counter[tuple[str, bool]]:
    """How often each tag stands inside and outside the article, if the page marks one."""
    parts = parts_of(page)
    counts: Counter[tuple[str, bool]] = Counter()
    if not any(kind == "tag" and value in ARTICLE for kind, value in parts):
        return counts
    depth = 0
    for kind, value in parts:
        if kind == "tag":
            depth -= value[1:] in ARTICLE and value[0] == "/"
            counts[value, depth > 0] += 1
            depth += value in ARTICLE
    return counts


def learn_weights(pages: DataFrame, *, html_col: str = "html") -> dict[str, float]:
    """Penalty of each tag from all pages that mark their article; tags seen only inside cost next to nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                total.update(tag_counts(page))
        yield pd.DataFrame([(t, inside, n) for (t, inside), n in total.items()], columns=["tag", "inside", "n"])

    counts = pages.select(F.col(html_col).alias("html")).mapInPandas(count, "tag string, inside boolean, n long")
    rows = counts.groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"),
    ).orderBy((F.col("inside") + F.col("outside")).desc(), "tag").limit(KNOWN_TAGS).collect()
    return {r["tag"]: INSIDE_WEIGHT + OUTSIDE_WEIGHT * max(0.0, float(np.log((r["outside"] + 1) / (r["inside"] + 1)))) for r in rows}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text blocks of the page's own article, or else of the best-scoring run, joined by empty lines.

    Empty if the page has no text.
    """
    parts, article = _without_surroundings(page)
    found = parts[slice(*best_run(parts, weights))] if article is None else article
    return "\n\n".join(value for kind, value in found if kind == "text")


def best_run(parts: list[Part], weights: dict[str, float]) -> tuple[int, int]:
    """Begin and end of the contiguous run with the greatest sum of words less the tags' weights."""
    best, run, score, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, value) in enumerate(parts):
        if score <= 0:
            score, start = 0.0, i
        score += value.count(" ") + 1 if kind == "text" else -weights.get(value, INSIDE_WEIGHT)
        if score > best:
            best, run = score, (start, i + 1)
    return run


def extract_main_text(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page instead of its markup.

    A null or empty page has an empty text. Other columns and repeated rows
    stay as they are; a column that already has the text's name is replaced.
    """
    weights = learn_weights(pages, html_col=html_col)

    @F.pandas_udf("string")
    def text(page: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in page], dtype=object)

    found = pages.withColumn(text_col, text(F.col(html_col)))
    return found if html_col == text_col else found.drop(html_col)
