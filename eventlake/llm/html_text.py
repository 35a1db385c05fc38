"""Main text of web pages by tag-path ratios.

Text is gathered per path of tags from the root (class and id included). Paths score by how much text
and punctuation they hold per block; the scores are smoothed over neighbouring blocks, fused with the
path's own and weighted by how much text the surrounding article or main element holds. Paths below a share
of the page's best are dropped. Page furniture (menus, adverts, comments and the like) does not take part;
an element that only its class, id or role marks as furniture does if nearly all text stands inside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is raw text up to their end tag, never shown as text.
RAW = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "title")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
FURNITURE = frozenset("head nav footer aside button select dialog menu object".split())
# Words in a class, id or role that mark furniture. An article inside the first kind is read all the same, as
# layout elements around a page are often named after a part; the second kind is often made of article elements.
PARTS = "banner|breadcrumbs?|footer|header|menu|modal|nav\\w*|notice|pagination|popup|search|sidebar|toolbar|widget"
EXTRAS = (
    "ads?|advert\\w*|comments?|consent|cookies?|disqus|newsletter|promo\\w*|related|replies|respond|share|sharing|social|"
    "sponsor\\w*|subscribe"
)
PART_NAMES, EXTRA_NAMES = (re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE) for words in (PARTS, EXTRAS))
# Names that say how a page is laid out, such as has-sidebar or content-sidebar-wrap.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|with|without|no|content|main)[_-]\S*", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
# A block's start closes an open paragraph; these close an open sibling of their own kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WHITE_SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?。，！？]")

LEAST_SHARE = 0.05  # of the page's best path score
LEAST_UNMARKED = 0.1  # of the text; if less stands outside elements named as furniture, the outermost of them are layout


class _Element(NamedTuple):
    tag: str = ""
    name: str = ""  # in the path
    furniture: bool = False
    parts: int = 0  # elements around it, itself included, that are named like a part of the page
    extras: int = 0  # the same for additions to an article
    region: int = 0  # number of the article or main element around it; 0 outside


class _Block(NamedTuple):
    path: tuple[str, ...]
    element: _Element
    text: str


class _Page:
    """Blocks of text in page order, each with its tag path."""

    def __init__(self, source: str):
        self.blocks: list[_Block] = []
        self.open: list[_Element] = []
        self.regions = 0
        self.pieces: list[str] = []
        at = 0
        # No tag ends behind the last ">", so tags left open there are not searched for an end.
        last = source.rfind(">") + 1
        end = len(source) if "<!--" in source[last:] else last
        for token in TOKEN.finditer(source, 0, end):
            self.pieces.append(source[at : token.start()])
            at = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
            elif token["raw"] and at == end and not re.search(rf"</{token['raw']}\s*>\Z", token[0], re.IGNORECASE):
                at = len(source)  # a script or the like without an end takes the rest of the page
        self.pieces.append(source[at:])
        self._end_block()

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            return
        self._end_block()
        if closes:
            self._close((tag,))
        elif tag not in VOID:
            # The end tags of p and head may be missing.
            if self.open and self.open[-1].tag in ("p", "head"):
                self.open.pop()
            if tag in SIBLINGS and self.open and self.open[-1].tag in SIBLINGS[tag]:
                self.open.pop()
            names = " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)) if attributes else ""
            _, _, furniture, parts, extras, region = self.open[-1] if self.open else _Element()
            # A header inside an article belongs to it; elsewhere it is the page's.
            furniture = furniture or tag in FURNITURE or (tag == "header" and not region)
            if tag in MAIN:
                self.regions += 1
                parts, region = 0, self.regions
            elif tag not in ("html", "body"):
                telling = LAYOUT_NAMES.sub("", names)
                # Some pages stand in a form as a whole.
                parts += tag == "form" or bool(PART_NAMES.search(telling))
                extras += bool(EXTRA_NAMES.search(telling))
            self.open.append(_Element(tag, f"{tag}.{names}" if names else tag, furniture, parts, extras, region))

    def _close(self, tags: tuple[str, ...]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return

    def _end_block(self) -> None:
        text = WHITE_SPACE.sub(" ", html.unescape("".join(self.pieces))).strip()
        self.pieces = []
        if text:
            if self.open and self.open[-1].tag == "head":
                self.open.pop()  # text ends the head
            element = self.open[-1] if self.open else _Element()
            self.blocks.append(_Block(tuple(around.name for around in self.open), element, text))


def _candidates(page: _Page) -> list[_Block]:
    """The blocks outside furniture. Names count as furniture from the depth that leaves a fair part of the text."""
    blocks = [block for block in page.blocks if not block.element.furniture]
    depths = [block.element.parts + block.element.extras for block in blocks]
    chars = np.bincount(depths, [len(block.text) for block in blocks]) if blocks else np.zeros(1)
    deepest = int(np.argmax(np.cumsum(chars) >= LEAST_UNMARKED * chars.sum()))
    return [block for block, depth in zip(blocks, depths, strict=True) if depth <= deepest]


def main_text(source: str) -> str:
    """The article of a page: its blocks in page order, joined by blank lines; empty if there is none."""
    blocks = _candidates(_Page(source))
    if not blocks:
        return ""
    lengths = np.array([len(block.text) for block in blocks], dtype=float)
    marks = np.array([len(PUNCTUATION.findall(block.text)) for block in blocks], dtype=float)
    region = np.array([block.element.region for block in blocks])
    keys = [(block.element.region, block.path) for block in blocks]
    paths = {key: number for number, key in enumerate(dict.fromkeys(keys))}
    of_block = np.array([paths[key] for key in keys])
    counts = np.bincount(of_block)
    ratio = lambda values: (np.bincount(of_block, values) / counts)[of_block]
    smooth = lambda values: np.convolve(np.pad(values, 1, mode="edge"), np.full(3, 1 / 3), mode="valid")
    density = ratio(lengths) * (ratio(marks) + 0.1)
    region_chars = np.bincount(region, lengths)
    score = ratio(np.sqrt(density * smooth(density))) * region_chars[region] / region_chars.max()
    keep = score >= LEAST_SHARE * score.max()
    # An article that mostly qualifies stays whole: its short lines and lists belong to it.
    keep |= (region > 0) & (2 * np.bincount(region, lengths * keep) >= region_chars)[region]
    for at in range(len(blocks) - 2, -1, -1):  # a heading goes with the text after it
        keep[at] |= keep[at + 1] and blocks[at].element.tag in HEADINGS
    return "\n\n".join(block.text for block, kept in zip(blocks, keep, strict=True) if kept)


def extracted_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text. Null html counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "") for source in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string")
