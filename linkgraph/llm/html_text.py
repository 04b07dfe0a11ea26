"""Main text of web pages by tag-path ratios.

Text is gathered per block element. For each root-to-leaf path of block tags,
the characters and the punctuation marks outside links are averaged over its
blocks. The two ratios are fused by their product, smoothed over the page's
order of blocks, and paths above the standard deviation of the scores hold the
content. The smallest element around them is the article: all its blocks count,
so short paragraphs and headings stay. Elements beside the article, such as menus,
forms, scripts and comment sections, are left out beforehand. Forms and elements
marked by class, id or role stay if they turn out to be around the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text to read.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas", "audio", "video", "select")
#: Elements beside the article.
ASIDE = {"head", "nav", "footer", "aside", "button", "menu", "dialog", "fieldset"}
#: Elements that are part of an article, never all of it.
PARTS = {
    "p", "li", "ul", "ol", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "th", "caption", "blockquote", "pre", "figure", "figcaption",
    "h1", "h2", "h3", "h4", "h5", "h6",
}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold an article by their meaning, and those never left out for their names.
ARTICLE = {"article", "main"}
WHOLE = {"html", "body"} | ARTICLE
#: Elements within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext",
}
#: Elements that an opening tag of the same group ends if left open.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|disclaimer|footer|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related(?=$|[\s]|[_-](?:articles?|content|items?|links?|news|pages?|posts?|reading|stories))|replies|respond|share|sharing|sidebar|site-?header|"
    r"social|sponsor\w*|subscribe|toolbar|widget|alert|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
#: Names that say what a layout has or lacks, such as ``has-sidebar``.
_LAYOUT = re.compile(r"(?<![^\s_-])(?:no|has|with|without)[_-][^\s]*", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*(?:\"|$)|=\s*'[^']*(?:'|$)|[^>])*+)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|$)", re.I) for tag in RAW}
_MARKED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VALUE = re.compile(r"=\s*(?:\"[^\"]*\"?|'[^']*'?|[^\s>]+)")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])", re.I)
_NOT_SHOWN = re.compile(r"(?:^|\s)style\s*=\s*(?:\"[^\"]*|'[^']*|\S*)display\s*:\s*none", re.I)
_PUNCTUATION = ".,;:!?…。、，！？；："


@dataclass
class Block:
    """Text of one block element between other blocks; ``inside`` lists the open elements' numbers, ``beside`` those that may lie beside the article."""

    path: tuple[str, ...]
    inside: tuple[int, ...]
    beside: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def blocks(page: str) -> list[Block]:
    """The readable blocks of a page in order, without elements beside the article."""
    found: list[Block] = []
    stack: list[tuple[str, int, bool, tuple[int, ...]]] = []  # tag, number, whether it is left out, elements around it that may be
    articles: list[tuple[int, ...]] = []  # for each article or main, the elements around it that may be left out
    current: Block | None = None
    links, number, at = 0, 0, 0

    def say(text: str) -> None:
        nonlocal current
        if text and not (stack and stack[-1][2]):
            if current is None:
                kept = [(tag, k) for tag, k, *_ in stack if tag not in INLINE]
                current = Block(tuple(t for t, _ in kept), tuple(k for _, k in kept), stack[-1][3] if stack else ())
                found.append(current)
            text = html.unescape(text) if "&" in text else text
            current.parts.append(text)
            current.linked += len(text) * (links > 0)

    def close(depth: int) -> None:
        nonlocal current, links
        for tag, *_ in stack[depth:]:
            if tag == "a":
                links -= 1
            elif tag not in INLINE:
                current = None
        del stack[depth:]

    def innermost_block() -> int:
        depth = len(stack) - 1
        while depth >= 0 and stack[depth][0] in INLINE:
            depth -= 1
        return depth

    while m := _TAG.search(page, at):
        say(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            depth = len(stack) - 1
            while depth >= 0 and stack[depth][0] != tag:
                depth -= 1
            if depth >= 0 and (tag not in INLINE or depth > innermost_block()):
                close(depth)
            continue
        if tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                say(" ")
            continue
        if tag not in INLINE:
            current = None
            if (depth := innermost_block()) >= 0 and stack[depth][0] == "p":
                close(depth)
            if tag in ENDS:
                same, limit = ENDS[tag]
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in limit:
                        break
                    if stack[i][0] in same:
                        close(i)
        number += 1
        out, around = stack[-1][2:] if stack else (False, ())
        if _beside(tag, m[3]):
            around = (*around, number)
            current = None
        out = out or tag in ASIDE or _hidden(m[3]) and tag not in WHOLE or tag == "header" and not any(t in ARTICLE for t, *_ in stack)
        if tag in ARTICLE and not out:
            articles.append(around)
        stack.append((tag, number, out, around))
        links += tag == "a"
    say(page[at:])
    return _without_beside([b for b in found if b.text], articles)


def _hidden(attributes: str) -> bool:
    """Whether an element is never shown, by its attributes' names or its style."""
    return bool(attributes) and bool(_HIDDEN.search(_VALUE.sub("= ", attributes)) or _NOT_SHOWN.search(attributes))


def _beside(tag: str, attributes: str) -> bool:
    """Whether an element seems to lie beside the article."""
    if tag in WHOLE or not attributes:
        return tag == "form"
    names = (_LAYOUT.sub("", " ".join(filter(None, m.groups()))) for m in _MARKED.finditer(attributes))
    return tag == "form" or any(map(BESIDE.search, names))


def _without_beside(found: list[Block], articles: list[tuple[int, ...]]) -> list[Block]:
    """Leave out elements that seem to lie beside the article, unless they hold every article or, without any, nearly all text."""
    held: dict[int, int] = {}
    for b in found:
        for k in b.beside:
            held[k] = held.get(k, 0) + len(b.text)
    total = sum(len(b.text) for b in found)
    around = {k for k, size in held.items() if (all(k in a for a in articles) if articles else size >= 0.75 * total)}
    return [b for b in found if around.issuperset(b.beside)]


def path_scores(found: list[Block]) -> np.ndarray:
    """Smoothed score of each block: its path's characters a block times its punctuation marks a block."""
    totals: dict[tuple[str, ...], list[int]] = {}  # blocks, characters and punctuation marks of each path
    for b in found:
        path = totals.setdefault(b.path, [0, 0, 0])
        path[0] += 1
        path[1] += max(0, len(b.text) - b.linked)
        if b.linked < len(b.text) / 2:
            path[2] += sum(map(b.text.count, _PUNCTUATION))
    fused = np.array([chars * (1 + marks) / n**2 for n, chars, marks in (totals[b.path] for b in found)])
    padded = np.concatenate([fused[:1], fused, fused[-1:]])
    return padded[:-2] / 4 + padded[1:-1] / 2 + padded[2:] / 4


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, joined by a space; empty if there is none."""
    found = blocks(page or "")
    if not found:
        return ""
    scores = path_scores(found)
    content = scores >= min(scores.std(), scores.max())
    core = [b for b, c in zip(found, content, strict=True) if c]
    core = [b for b in core if b.linked < len(b.text) / 2] or core
    tops = [next((k for k, tag in zip(b.inside, b.path, strict=True) if tag in ARTICLE), None) for b in core]
    most = 0.75 * sum(len(b.text) for b in core)
    if sum(len(b.text) for b, k in zip(core, tops, strict=True) if k is not None) >= most:  # articles may lie side by side
        return " ".join(b.text for b in found if not set(tops).isdisjoint(b.inside))
    depth = 0
    while all(len(b.inside) > depth and b.inside[depth] == core[0].inside[depth] for b in core if len(core[0].inside) > depth) and depth < len(core[0].inside):
        depth += 1
    while depth and (core[0].path[depth - 1] in PARTS or core[0].path[depth - 1 :] == ("td",)):
        depth -= 1
    around = core[0].inside[depth - 1] if depth else None
    return " ".join(b.text for b in found if around is None or around in b.inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page, and one without an article, gives an empty text. The
    whole page is read; a page that breaks off is read to its end.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    narrow = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return narrow.mapInArrow(of, "page_id long, url string, text string, n_chars long")
