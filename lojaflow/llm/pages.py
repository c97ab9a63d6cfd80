"""The main text of web pages: text blocks are labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lojaflow.llm.mincut import cut_sides

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never content, and those whose text is content unless something inside them says otherwise.
BOILERPLATE = frozenset("aside button dialog footer head menu nav object option select".split())
CONTENT = frozenset(["article", "main"])
#: Words in class, id or role that hint at the same for any element.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies"
    " disqus footer login menu modal nav navbar navigation newsletter notice notification pagination popup promo related"
    " replies search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
#: Those of the boilerplate names that never stand for a page's own text, whatever else the page has.
FOREIGN_NAMES = frozenset(
    "ad ads advert advertisement comment comments consent cookie cookies disqus newsletter replies sponsor sponsored".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Names such as has-sidebar say what is beside the text, not what the element is.
_BESIDE = re.compile(r"\b(?:has|with|no|without)[-_]+[a-z]+")
_HIDDEN = re.compile(r"\shidden(?=[\s=>/])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Element(NamedTuple):
    """An open element. role: 1 in content, -1 in boilerplate, 0 if nothing tells.

    named: the key of the innermost form, or element whose names hint at boilerplate, around it or itself; 0 for none.
    foreign: that element, or one around it, is named as comments, adverts or the like.
    """

    tag: str
    key: int
    role: int
    named: int = 0
    foreign: bool = False


class TextBlock(NamedTuple):
    """A block's text, the part of it inside links, the element around it and that element's parent."""

    text: str
    linked: float
    element: Element
    parent: int


def _open(tag: str, attributes: str, key: int, around: Element) -> Element:
    names = set()
    if "=" in attributes:
        for value in _NAMES.findall(attributes):
            names.update(re.split(r"[^a-z]+", _BESIDE.sub(" ", value.lower())))
    role, named, foreign = around.role, around.named, around.foreign
    if role < 0 or tag in BOILERPLATE or _HIDDEN.search(attributes) or (tag == "form" and role > 0):
        return Element(tag, key, -1)
    hinted = names & BOILERPLATE_NAMES and (tag in CONTENT or not names & CONTENT_NAMES)
    if tag == "form" or (hinted and tag not in ("html", "body")):
        return Element(tag, key, 0, key, foreign or bool(names & FOREIGN_NAMES))
    if tag in CONTENT:
        return Element(tag, key, 1, named, foreign)
    if role == 0 and (tag == "header" or "header" in names):  # within an article, it has the title
        return Element(tag, key, -1)
    return Element(tag, key, 1 if names & CONTENT_NAMES and not named else role, named, foreign)


def text_of_blocks(html: str) -> list[TextBlock]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[TextBlock] = []
    stack = [Element("", 0, 0)]
    opened: dict[str, int] = {}
    articles: list[Element] = []
    pieces: list[str] = []
    linked = at = key = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inner = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag in BLOCKS), 0)
            blocks.append(TextBlock(text, min(1, linked / len(text)), stack[-1], stack[max(0, inner - 1)].key))
        pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(html[at : token.start()])
            if opened.get("a"):
                linked += token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS or tag in BOILERPLATE:
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if token["end"]:
            if opened.get(tag):
                while True:
                    gone = stack.pop().tag
                    opened[gone] -= 1
                    if gone == tag:
                        break
        elif tag not in VOID:
            if tag in ("p", "li", "option") and stack[-1].tag == tag:
                opened[stack.pop().tag] -= 1
            key += 1
            stack.append(_open(tag, token["rest"], key, stack[-1]))
            opened[tag] = opened.get(tag, 0) + 1
            if tag in CONTENT and stack[-1].role > 0:
                articles.append(stack[-1])
    pieces.append(html[at:])
    close_block()
    if articles:  # names say nothing of an element that holds the page's article
        least = min((bool(a.named), a.foreign) for a in articles)
        holders = {a.named for a in articles if (bool(a.named), a.foreign) == least}
        blocks = [b._replace(element=b.element._replace(named=0)) if b.element.named in holders else b for b in blocks]
    return blocks


def leaning(block: TextBlock, lenient: bool = False) -> int:
    """How much a block looks like content (positive) or boilerplate, in hundredths of log odds.

    The element around it weighs most, by its kind or by names that hint at boilerplate. Where these tell nothing, long
    texts with sentence ends and few links are content. If lenient, such texts outweigh names too, but for those of comments,
    adverts and the like.
    """
    element = block.element
    hinted = lenient and element.named and not element.foreign
    role = element.role if hinted or not element.named else -1
    odds = 8.0 * role - (4.0 if hinted else 0.0) - 3.0 * block.linked
    if not role:
        odds += 0.9 * math.log2(block.text.count(" ") + 1) - 1.5 + (1.0 if block.text[-1] in ".!?…:;\"”»" else 0.0)
        odds += 2.0 if element.tag in ("h1", "p") else 0.0
    return round(100 * odds)


def main_text(html: str | None, smoothness: int = 60) -> str:
    """The blocks of a page that are content, joined by line breaks; empty for a page that is null or has none.

    Neighbours on the page, and the next blocks with the same grandparent, attract each other with the given weight in
    hundredths of log odds, so that a block of doubtful kind goes with those around it. Names that hint at boilerplate
    decide, unless the page has nothing but headings besides.
    """
    blocks = text_of_blocks(html or "")
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, smoothness if block.parent == blocks[i - 1].parent else smoothness // 3))
        near = last.get(block.parent, i)
        if near < i - 1:
            edges.append((near, i, smoothness))
        last[block.parent] = i
    kept = cut_sides([leaning(b) for b in blocks], edges)
    if not any(content and b.element.tag not in HEADINGS for b, content in zip(blocks, kept)):
        kept = cut_sides([leaning(b, lenient=True) for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, kept) if content)


@F.arrow_udf(StringType())
def _main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(html.as_py()) for html in pages], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages without html, with the main text as column text (empty if none) and n_chars, its characters.

    Columns of those names are replaced.
    """
    return pages.withColumn("text", _main_texts("html")).withColumn("n_chars", F.length("text").cast("long")).drop("html")
