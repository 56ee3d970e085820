"""Main text of web pages, block by block.

A page is cut into flat text blocks.  Each block is described by its own and its
neighbours' word count and link density, by where it stands (inside the page's article,
outside it, or on a page without one), and by whether it lies in a part that markup
makes a menu, footer, advert, form and the like.  A decision tree, trained on the small
table ``LABELLED_BLOCKS``, keeps or drops it.

Defined results for odd input: a null or empty page has the empty text; unclosed
tags, broken comments and pages cut off anywhere are read up to their end; very long
pages are read whole; repeated rows give repeated results; an empty table gives an
empty table.  Input columns that share a name with a result column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|textarea|select|button|svg|iframe|object|title)\b(?:[^>"']|"[^"]*"|'[^']*')*+(?:/>|>.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.S | re.I | re.X)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
#: Tags that open a part of the page with an end of its own.
PART_TAGS = frozenset("article aside blockquote details dialog div dl fieldset figure footer form header li main menu nav ol section table td ul".split())
#: Tags of parts beside the main text.
SIDE_TAGS = frozenset("aside dialog footer menu nav".split())
#: Tags that a form holds only where it spans the whole page.
FRAME_TAGS = frozenset("article footer h1 header main nav".split())
#: Words in a class, id or role that name a part beside the main text, in the singular.
SIDE_WORDS = frozenset(
    "ad advert advertisement advertising banner breadcrumb comment complementary consent contentinfo cookie disclaimer disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related reply "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that turn such a name into a remark about the page, as in ``no-sidebar``.
REMARK_WORDS = frozenset("closed free has have is layout no non not open with without".split())
#: Words that may stand beside a side word in an id; other ids, such as ``related-work``, come from headings.
ID_WORDS = frozenset("area bar bottom box container left list main page right section site top wrapper".split())
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))|\s(hidden)(?![\w-])""", re.I)

#: What a part of the page is by its markup.
PLAIN, MAIN, ARTICLE, HEADER, NAMED, SIDE = range(6)
#: Where a block stands.
INSIDE, OPEN, OUTSIDE = range(3)

FEATURES = ("words before", "words", "words after", "link density before", "link density", "link density after", "place", "side part")
#: Blocks labelled by hand: the features above, then 1 for main text and 0 for anything else.
LABELLED_BLOCKS = np.array([
    # Inside the article: headings, paragraphs, lists, and paragraphs that are links.
    (0, 9, 40, 0.0, 0.0, 0.0, 0, 0, 1), (9, 40, 55, 0.0, 0.0, 0.1, 0, 0, 1), (40, 1, 60, 0.0, 0.0, 0.0, 0, 0, 1),
    (60, 2, 1, 0.0, 0.0, 0.0, 0, 0, 1), (1, 3, 120, 0.0, 0.0, 0.0, 0, 0, 1), (120, 25, 8, 0.0, 0.4, 1.0, 0, 0, 1),
    (8, 6, 0, 0.0, 1.0, 0.0, 0, 0, 1), (5, 1, 5, 1.0, 1.0, 0.0, 0, 0, 1), (1, 12, 80, 1.0, 0.0, 0.0, 0, 0, 1),
    (300, 500, 4, 0.0, 0.0, 1.0, 0, 0, 1), (6, 4, 4, 0.0, 0.0, 0.0, 0, 0, 1), (90, 15, 2, 0.0, 0.9, 1.0, 0, 0, 1),
    (2, 2, 2, 1.0, 1.0, 1.0, 0, 0, 1), (1, 1, 0, 1.0, 1.0, 0.0, 0, 0, 1), (40, 2, 2, 0.0, 1.0, 1.0, 0, 0, 1),
    (2, 3, 60, 1.0, 1.0, 0.0, 0, 0, 1), (3, 2, 4, 1.0, 0.0, 1.0, 0, 0, 1), (0, 1, 1, 0.0, 1.0, 1.0, 0, 0, 1),
    (3, 2, 2, 1.0, 0.0, 0.0, 0, 0, 1), (2, 4, 0, 1.0, 0.0, 0.0, 0, 0, 1), (4, 3, 1, 1.0, 0.0, 1.0, 0, 0, 1),
    (5, 6, 2, 1.0, 0.0, 1.0, 0, 0, 1), (8, 2, 0, 1.0, 0.0, 0.0, 0, 0, 1), (9, 5, 3, 1.0, 0.0, 1.0, 0, 0, 1),
    # Pages without an article: headings, also right after a menu, and paragraphs.
    (0, 8, 50, 0.0, 0.0, 0.0, 1, 0, 1), (8, 50, 70, 0.0, 0.0, 0.0, 1, 0, 1), (50, 70, 5, 0.0, 0.1, 0.0, 1, 0, 1),
    (70, 5, 45, 0.0, 0.0, 0.0, 1, 0, 1), (45, 30, 3, 0.0, 0.2, 1.0, 1, 0, 1), (2, 35, 60, 1.0, 0.0, 0.0, 1, 0, 1),
    (60, 3, 40, 0.0, 0.0, 0.0, 1, 0, 1), (25, 18, 22, 0.0, 0.0, 0.0, 1, 0, 1), (1, 3, 45, 1.0, 0.0, 0.0, 1, 0, 1),
    (2, 7, 30, 1.0, 0.0, 0.1, 1, 0, 1), (1, 1, 12, 1.0, 0.0, 0.0, 1, 0, 1), (1, 9, 6, 1.0, 0.0, 0.0, 1, 0, 1),
    (2, 25, 1, 1.0, 0.1, 1.0, 1, 0, 1), (1, 60, 0, 1.0, 0.0, 0.0, 1, 0, 1), (80, 6, 0, 0.0, 0.0, 0.0, 1, 0, 1),
    (50, 12, 2, 0.0, 0.0, 1.0, 1, 0, 1), (30, 4, 1, 0.0, 0.0, 1.0, 1, 0, 1), (0, 40, 0, 0.0, 0.0, 0.0, 1, 0, 1),
    (0, 3, 0, 0.0, 0.0, 0.0, 1, 0, 1), (40, 3, 50, 0.0, 1.0, 0.0, 1, 0, 1), (12, 2, 30, 0.0, 1.0, 0.1, 1, 0, 1),
    (35, 6, 9, 0.2, 1.0, 0.0, 1, 0, 1), (0, 30, 2, 0.0, 0.0, 1.0, 1, 0, 1),
    (3, 20, 2, 1.0, 0.0, 0.0, 1, 0, 1), (3, 15, 3, 1.0, 0.0, 0.0, 1, 0, 1), (1, 14, 9, 1.0, 0.0, 0.0, 1, 0, 1),
    (2, 22, 2, 1.0, 0.0, 1.0, 1, 0, 1), (4, 12, 1, 1.0, 0.0, 1.0, 1, 0, 1), (3, 18, 0, 1.0, 0.0, 0.0, 1, 0, 1),
    (20, 2, 2, 0.0, 0.0, 0.0, 1, 0, 1), (2, 2, 40, 0.0, 0.0, 0.0, 1, 0, 1), (6, 2, 0, 0.0, 0.0, 0.0, 1, 0, 1),
    (25, 1, 2, 0.0, 0.0, 1.0, 1, 0, 1), (2, 2, 2, 0.0, 0.0, 0.0, 1, 0, 1), (1, 2, 25, 1.0, 0.0, 0.0, 1, 0, 1),
    (5, 4, 40, 1.0, 0.0, 0.0, 1, 0, 1), (8, 3, 60, 1.0, 0.0, 0.0, 1, 0, 1), (6, 5, 25, 1.0, 0.0, 0.0, 1, 0, 1),
    # The same pages: entries of menus and link lists, labels between them, and what follows the last list.
    (0, 1, 1, 0.0, 1.0, 1.0, 1, 0, 0), (1, 1, 2, 1.0, 1.0, 1.0, 1, 0, 0), (2, 3, 60, 1.0, 1.0, 0.0, 1, 0, 0),
    (40, 2, 2, 0.0, 1.0, 1.0, 1, 0, 0), (2, 4, 3, 1.0, 0.8, 1.0, 1, 0, 0), (3, 20, 5, 1.0, 0.9, 1.0, 1, 0, 0),
    (1, 3, 1, 1.0, 0.0, 1.0, 1, 0, 0), (2, 4, 0, 1.0, 0.0, 0.0, 1, 0, 0), (1, 1, 5, 1.0, 1.0, 0.0, 1, 0, 0),
    (2, 2, 0, 1.0, 1.0, 0.0, 1, 0, 0), (60, 1, 1, 0.1, 1.0, 1.0, 1, 0, 0), (1, 6, 2, 1.0, 0.0, 1.0, 1, 0, 0),
    (3, 9, 30, 1.0, 1.0, 0.0, 1, 0, 0), (4, 2, 4, 1.0, 0.0, 1.0, 1, 0, 0), (1, 7, 0, 1.0, 0.0, 0.0, 1, 0, 0),
    (20, 2, 1, 0.0, 1.0, 1.0, 1, 0, 0), (3, 2, 20, 1.0, 1.0, 0.0, 1, 0, 0), (7, 5, 3, 1.0, 1.0, 1.0, 1, 0, 0),
    (1, 12, 1, 1.0, 1.0, 1.0, 1, 0, 0), (20, 5, 5, 0.1, 1.0, 1.0, 1, 0, 0), (2, 2, 2, 1.0, 0.0, 1.0, 1, 0, 0),
    (1, 1, 30, 1.0, 1.0, 0.0, 1, 0, 0), (0, 2, 3, 0.0, 1.0, 1.0, 1, 0, 0), (3, 3, 1, 1.0, 0.0, 0.0, 1, 0, 0),
    # Outside the article of a page that has one.
    (0, 1, 1, 0.0, 1.0, 1.0, 2, 0, 0), (1, 8, 9, 1.0, 0.0, 0.0, 2, 0, 0), (60, 9, 0, 0.0, 0.0, 0.0, 2, 0, 0),
    (9, 45, 80, 0.0, 0.0, 0.0, 2, 0, 0), (70, 30, 40, 0.0, 0.1, 0.0, 2, 0, 0), (2, 2, 50, 1.0, 1.0, 0.0, 2, 0, 0),
    (40, 120, 3, 0.0, 0.0, 1.0, 2, 0, 0), (5, 1, 0, 0.0, 0.0, 0.0, 2, 0, 0), (50, 3, 60, 0.0, 0.0, 0.0, 2, 0, 0),
    # Parts beside the text, wherever they stand: adverts, notices, forms, comments.
    (0, 1, 1, 0.0, 1.0, 1.0, 1, 1, 0), (1, 8, 9, 1.0, 0.0, 0.0, 1, 1, 0), (60, 9, 0, 0.0, 0.0, 0.0, 0, 1, 0),
    (9, 45, 80, 0.0, 0.0, 0.0, 1, 1, 0), (70, 30, 40, 0.0, 0.1, 0.0, 0, 1, 0), (2, 2, 50, 1.0, 1.0, 0.0, 0, 1, 0),
    (40, 120, 3, 0.0, 0.0, 1.0, 0, 1, 0), (5, 1, 0, 0.0, 0.0, 0.0, 1, 1, 0), (50, 6, 70, 0.0, 0.0, 0.0, 0, 1, 0),
    (50, 6, 70, 0.0, 0.0, 0.0, 1, 1, 0), (0, 12, 50, 0.0, 0.0, 0.0, 1, 1, 0), (80, 25, 30, 0.0, 0.0, 0.0, 1, 1, 0),
])


@dataclass(frozen=True)
class Node:
    """A question about one feature, or (without one) an answer."""

    keep: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def classify(self, block: tuple[float, ...]) -> bool:
        node = self
        while node.feature >= 0:
            node = node.low if block[node.feature] <= node.limit else node.high
        return node.keep


def grow(table: np.ndarray, depth: int = 8) -> Node:
    """Decision tree over the columns of ``table``, whose last one is the label."""
    labels = table[:, -1]
    keep = bool(labels.mean() >= 0.5)
    best = None
    if depth and 0 < labels.sum() < len(labels):
        for feature in range(table.shape[1] - 1):
            values = np.unique(table[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = table[:, feature] <= limit
                impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, feature, float(limit)
    if best is None:
        return Node(keep)
    low = table[:, best[1]] <= best[2]
    return Node(keep, best[1], best[2], grow(table[low], depth - 1), grow(table[~low], depth - 1))


def kind_of(tag: str, attributes: str) -> int:
    """What a part is by its tag and by whole names in its class, id and role."""
    kind = {"main": MAIN, "article": ARTICLE, "header": HEADER, "form": NAMED}.get(tag, SIDE if tag in SIDE_TAGS else PLAIN)
    for attribute, *values, hidden in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            if name == "main" and attribute.lower() == "role":
                return MAIN
            words = [w if w in SIDE_WORDS else w.removesuffix("s") for w in re.split("[-_]+", name)]
            others = [w for w in words if w not in SIDE_WORDS]
            if len(others) == len(words) or not REMARK_WORDS.isdisjoint(words):
                continue
            if others and (kind in (MAIN, ARTICLE) or attribute.lower() == "id" and not ID_WORDS.issuperset(others)):
                continue
            if kind != MAIN:
                kind = SIDE if "comment" in words or kind in (ARTICLE, SIDE) else NAMED
        if hidden:
            return SIDE
    return kind


def places(kinds: list[int], above: list[int]) -> list[tuple[int, int]]:
    """Place and side mark of every part, each of which comes after the part ``above`` it.

    The main part wins over all parts around it.  An article wins over named ones only
    where the page has no other: articles in such parts are mostly teasers.
    """
    for hidden_by in (NAMED, SIDE):
        found: list[tuple[int, int]] = []
        for kind, outer in zip(kinds, above):
            place, side = found[outer] if found else (OPEN, PLAIN)
            if kind == MAIN or kind == ARTICLE and side < hidden_by:
                place, side = INSIDE, PLAIN
            elif kind in (NAMED, SIDE) or kind == HEADER and place != INSIDE:
                side = max(side, NAMED if kind == HEADER else kind)
            found.append((place, side))
        if any(place == INSIDE for place, _ in found):
            return [(OUTSIDE if place == OPEN else place, int(side > PLAIN)) for place, side in found]
    return [(place, int(side > PLAIN)) for place, side in found]


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """The page's text blocks in order: text, words, share of words in links, place, side mark."""
    blocks, pieces = [], []
    kinds, above = [PLAIN], [0]
    parts = [("", 0)]  # the parts that are open, outermost first, by their place in ``kinds``
    linked = link_from = at = form = 0
    in_link = False

    def flush() -> None:
        nonlocal linked, link_from
        if pieces:
            words = unescape("".join(pieces)).split()
            if words:
                link_words = linked + (len(unescape("".join(pieces[link_from:])).split()) if in_link else 0)
                blocks.append((" ".join(words), len(words), min(1.0, link_words / len(words)), parts[-1][1]))
            pieces.clear()
        linked = link_from = 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append(page[at: tag.start()])
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            if in_link:
                linked += len(unescape("".join(pieces[link_from:])).split())
            in_link, link_from = not tag[2], len(pieces)
        elif name in BLOCK_TAGS:
            flush()
            if form and not tag[2] and name in FRAME_TAGS:
                kinds[form], form = PLAIN, 0
            if name not in PART_TAGS:
                continue
            if tag[2]:
                for k in range(len(parts) - 1, 0, -1):
                    if parts[k][0] == name:
                        form = form if form < parts[k][1] else 0
                        del parts[k:]
                        break
            elif not tag[4].endswith("/"):
                form = len(kinds) if name == "form" else form
                above.append(parts[-1][1])
                parts.append((name, len(kinds)))
                kinds.append(kind_of(name, tag[4]))
    if at < len(page):
        pieces.append(page[at:])
    flush()
    place = places(kinds, above)
    return [(*block[:3], *place[block[3]]) for block in blocks]


def main_text(page: str | None, tree: Node) -> str:
    """Text of the blocks that the tree keeps, joined by a blank line."""
    blocks = text_blocks(page or "")
    edge = ("", 0, 0.0, OPEN, 0)
    around = [edge, *blocks, edge]
    return "\n\n".join(
        block[0] for before, block, after in zip(around, blocks, around[2:])
        if tree.classify((before[1], block[1], after[1], before[2], block[2], after[2], *block[3:])))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column by ``text``, the page's main text, and ``n_chars``, its code points."""
    tree = grow(LABELLED_BLOCKS)
    kept = [f for f in pages.schema if f.name not in (html, "text", "n_chars")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*names, "text", "n_chars"])

    return pages.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))
