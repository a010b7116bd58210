"""Main text of web pages from flat text blocks and a small decision tree.

A page becomes a flat row of text blocks. Each is described by its number of words and the
share of them inside links, by the same two figures of the blocks before and after it, and
by whether the markup around it names an article or a part of the page's frame. A decision
tree trained on the labelled blocks below tells text from frame. Where the markup says nothing,
the neighbours decide: a short block is text among long ones and frame among links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.llm.batches import text_slices

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that are never text. An open one of the first four hides the rest of the page, as in browsers.
UNREAD_TAGS = frozenset("script style title textarea".split())
HIDDEN_TAGS = UNREAD_TAGS | frozenset("noscript template select svg iframe object canvas audio video datalist".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME_TAGS = frozenset("nav aside footer dialog menu button".split())
TEXT_TAGS = frozenset(("article", "main"))
#: Elements whose end tag may be missing: the start tags that end them, and the elements that these don't reach out of.
_SECTIONS = "article aside blockquote body button caption details dialog fieldset figure footer form header main nav section table td th"
OPTIONAL_ENDS = {
    "li": ("li", f"ul ol menu dir {_SECTIONS}"),
    "dt": ("dt dd", f"dl {_SECTIONS}"),
    "dd": ("dt dd", f"dl {_SECTIONS}"),
    "p": (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
        "nav ol p pre section table ul",
        "button caption table td th",
    ),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("tr tbody tfoot", "table"),
    "thead": ("tbody tfoot", "table"),
    "tbody": ("tbody tfoot", "table"),
    "tfoot": ("tbody", "table"),
    "option": ("option", "select"),
}
OPTIONAL_ENDS = {tag: (frozenset(enders.split()), tuple(fences.split())) for tag, (enders, fences) in OPTIONAL_ENDS.items()}
#: For each start tag the elements that it ends.
ENDED_BY = {ender: tuple(tag for tag, (enders, _) in OPTIONAL_ENDS.items() if ender in enders) for ender in frozenset().union(*(e for e, _ in OPTIONAL_ENDS.values()))}
#: Words in class, id and role attributes that name a part of the page's frame.
FRAME_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "form login masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promotion related replies "
    "reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget widgets".split()
)
LASTING_WORDS = frozenset("comment comments sidebar".split())
#: Words that name the article itself.
TEXT_WORDS = frozenset("article articlebody content entry main post posttext story text".split())
#: First words of names that speak of a part elsewhere on the page: has-sidebar, no-comments.
REMARKS = frozenset("has have hide hides is no not show shows with without".split())
_NAME = re.compile(r"[a-z]+")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")

#: What markup says of a block. A lasting frame holds no article either.
LASTING, FRAME, UNKNOWN, ARTICLE = -2, -1, 0, 1
#: Features of a block: words, link share, the same of the block before and after, markup.
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "markup")
#: Labelled example pages. A block is (words, words in links, markup, 1 for main text).
LABELLED_PAGES = (
    ((1, 1, -1, 0), (1, 1, -1, 0), (2, 2, -1, 0), (9, 0, -1, 0), (8, 0, 1, 1), (60, 0, 1, 1), (4, 0, 1, 1), (85, 3, 1, 1), (14, 0, -1, 0)),
    ((2, 2, 0, 0), (1, 1, 0, 0), (3, 3, 0, 0), (9, 0, 0, 1), (70, 2, 0, 1), (45, 0, 0, 1), (7, 0, 0, 1), (110, 0, 0, 1), (6, 5, 0, 0), (5, 4, 0, 0)),
    ((3, 3, -1, 0), (30, 0, -1, 0), (6, 0, 1, 1), (2, 0, 1, 1), (12, 12, -1, 0), (25, 0, -1, 0), (40, 0, -1, 0), (8, 3, -1, 0)),
    ((4, 4, 0, 0), (2, 2, 0, 0), (5, 0, 0, 0), (3, 3, 0, 0), (28, 1, 0, 1), (33, 0, 0, 1), (12, 0, 0, 1), (52, 4, 0, 1), (4, 0, 0, 0), (2, 2, 0, 0)),
    ((1, 1, -1, 0), (1, 0, 1, 1), (1, 0, 1, 1), (3, 1, 1, 1), (90, 0, -1, 0), (60, 4, -1, 0), (20, 0, -1, 0)),
    ((6, 6, 0, 0), (6, 5, 0, 0), (7, 7, 0, 0), (8, 8, 0, 0), (150, 5, 0, 1), (4, 4, 0, 0), (3, 3, 0, 0)),
    ((5, 5, 1, 1), (40, 30, 1, 1), (9, 0, 1, 1), (200, 0, 1, 1), (3, 2, -1, 0), (10, 0, -1, 0)),
    # Nothing in the markup tells: cookie notices, teasers and copyright lines among links, and short paragraphs among long ones.
    ((3, 3, 0, 0), (2, 2, 0, 0), (19, 2, 0, 0), (1, 1, 0, 0), (8, 0, 0, 1), (64, 1, 0, 1), (3, 0, 0, 1), (81, 0, 0, 1), (38, 2, 0, 1), (2, 0, 0, 0), (4, 4, 0, 0), (11, 2, 0, 0)),
    ((1, 1, 0, 0), (2, 2, 0, 0), (24, 0, 0, 0), (5, 5, 0, 0), (11, 0, 0, 1), (47, 0, 0, 1), (5, 0, 0, 1), (4, 0, 0, 1), (6, 0, 0, 1), (55, 3, 0, 1), (6, 6, 0, 0), (17, 0, 0, 0), (7, 7, 0, 0)),
    ((2, 2, 0, 0), (3, 3, 0, 0), (6, 0, 0, 1), (29, 0, 0, 1), (1, 0, 0, 1), (33, 1, 0, 1), (2, 0, 0, 1), (90, 0, 0, 1), (3, 3, 0, 0), (22, 1, 0, 0), (3, 3, 0, 0), (9, 0, 0, 0)),
    ((4, 4, 0, 0), (13, 0, 0, 0), (4, 4, 0, 0), (14, 1, 0, 0), (6, 6, 0, 0), (9, 0, 0, 1), (140, 6, 0, 1), (76, 2, 0, 1), (4, 0, 0, 1), (58, 0, 0, 1), (5, 5, 0, 0), (5, 0, 0, 0), (3, 3, 0, 0)),
    # Lists of links inside an article.
    ((2, 2, -1, 0), (7, 0, 1, 1), (66, 2, 1, 1), (6, 6, 1, 0), (5, 5, 1, 0), (7, 7, 1, 0), (43, 0, 1, 1), (3, 0, 1, 1), (12, 1, 1, 1), (8, 8, 1, 0), (31, 0, -1, 0)),
)


@dataclass(frozen=True)
class Node:
    """A leaf with ``text`` set, or a split: up to ``threshold`` goes ``low``."""

    text: bool | None = None
    feature: int = 0
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, table: np.ndarray) -> np.ndarray:
        if self.text is not None:
            return np.full(len(table), self.text)
        low = table[:, self.feature] <= self.threshold
        return np.where(low, self.low.predict(table), self.high.predict(table))


def train_tree(table: np.ndarray, label: np.ndarray, depth: int = 5) -> Node:
    """Split where the weighted Gini impurity falls most, the first feature on ties."""
    share = label.mean() if len(label) else 0.0
    best = None
    if depth and 0 < share < 1:
        for feature in range(table.shape[1]):
            values = np.unique(table[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = table[:, feature] <= threshold
                impurity = sum(part.sum() * (1 - part.mean()) for part in (label[low], label[~low]))
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, feature, float(threshold), low
    if best is None:
        return Node(text=bool(share > 0.5))
    _, feature, threshold, low = best
    return Node(None, feature, threshold, train_tree(table[low], label[low], depth - 1), train_tree(table[~low], label[~low], depth - 1))


def block_table(words: np.ndarray, linked: np.ndarray, markup: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each block of one page."""
    share = linked / np.maximum(words, 1)
    before = lambda values: np.concatenate([[0], values[:-1]])
    after = lambda values: np.concatenate([values[1:], [0]])
    return np.column_stack([words, share, before(words), before(share), after(words), after(share), markup])


def _variants(page: np.ndarray) -> Iterator[np.ndarray]:
    """A labelled page, also without the frame before or after its text, and with longer and
    shorter paragraphs, since few examples would otherwise teach exact lengths."""
    text = np.flatnonzero(page[:, 3])
    for first in (0, text[0]) if len(text) else (0,):
        for last in (len(page), text[-1] + 1) if len(text) else (len(page),):
            for scale in (1, 0.6, 2.5):
                own = page[first:last].copy()
                own[own[:, 0] > 15, :2] *= scale
                yield own


def default_tree() -> Node:
    pages = [own for page in LABELLED_PAGES for own in _variants(np.array(page, float))]
    return train_tree(np.concatenate([block_table(*page[:, :3].T) for page in pages]), np.concatenate([page[:, 3] for page in pages]))


def named_part(names: str) -> int:
    """What the names of an element say it is. Whole names count before words in longer ones."""
    whole = names.lower().split()
    words = [_NAME.findall(name) for name in whole]
    parts = {word for own in words if own and own[0] not in REMARKS for word in own}
    for found in (set(whole), parts):
        if found & FRAME_WORDS:
            return LASTING if found & LASTING_WORDS else FRAME
        if found & TEXT_WORDS:
            return ARTICLE
    return UNKNOWN


class BlockParser(HTMLParser):
    """Collects the text blocks of one page. Unclosed and stray tags are allowed."""

    def __init__(self, page: str = "") -> None:
        super().__init__(convert_charrefs=True)
        self.ends: dict[str, int] = {}  # end tags of hidden elements that are still to come
        self.depth = 0
        self.page = page
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, markup, lasting frame, inside a link
        self.places: dict[str, list[int]] = {}  # where each tag stands in the list above
        self.hidden = ""
        self.parts: list[str] = []
        self.linked = 0
        self.markup = UNKNOWN
        self.in_form = False
        self.blocks: list[tuple[str, int, int, int, bool]] = []

    def state(self) -> tuple[str, int, bool, bool]:
        return self.open[-1] if self.open else ("", UNKNOWN, False, False)

    def push(self, tag: str, markup: int, lasting: bool, link: bool) -> None:
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, markup, lasting, link))

    def close_element(self, tag: str) -> None:
        """End the innermost open ``tag`` and all inside it, if there is one within reach."""
        places = self.places.get(tag)
        if not places:
            return
        at = places[-1]
        if tag in OPTIONAL_ENDS and any(self.places.get(fence, [])[-1:] > [at] for fence in OPTIONAL_ENDS[tag][1]):
            return
        while len(self.open) > at:
            self.places[self.open.pop()[0]].pop()

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, text.count(" ") + 1, self.linked, self.markup, self.in_form))
        self.parts, self.linked = [], 0

    def hides(self, tag: str) -> bool:
        """Whether this element's content is skipped: one without an end has none."""
        if tag not in self.ends:
            self.ends[tag] = self.page.lower().count(f"</{tag}")
        return tag in UNREAD_TAGS or self.ends[tag] > self.depth

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden and self.hides(tag):
                self.depth += 1
            return
        if tag in BLOCK_TAGS:
            self.finish_block()
        for ended in ENDED_BY.get(tag, ()):
            if self.places.get(ended):
                link = self.state()[3]
                self.close_element(ended)
                _, markup, lasting, still = self.state()
                if link and not still:  # only its own end tag ends a link
                    self.push("a", markup, lasting, True)
        if tag in VOID_TAGS:
            return
        if tag in HIDDEN_TAGS:
            if self.hides(tag):
                self.hidden, self.depth = tag, 1
            return
        _, markup, lasting, link = self.state()
        named = UNKNOWN
        if tag not in ("body", "html"):
            named = named_part(" ".join(value for key, value in attrs if key in ("class", "id", "role") and value))
        if not lasting:
            if tag in TEXT_TAGS:
                markup = ARTICLE
            elif tag in FRAME_TAGS or named <= FRAME or (tag == "header" and markup != ARTICLE):
                lasting = tag in ("nav", "aside", "footer") or named == LASTING
                markup = FRAME
            elif named == ARTICLE and markup == UNKNOWN:
                markup = ARTICLE
        self.push(tag, markup, lasting, link or tag == "a")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.ends:
            self.ends[tag] -= 1
        if self.hidden:
            if tag == self.hidden:
                self.depth -= 1
                self.hidden = tag if self.depth else ""
            return
        if tag in BLOCK_TAGS:
            self.finish_block()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        _, markup, _, link = self.state()
        if not self.parts or not "".join(self.parts[-1:]).strip():
            self.markup, self.in_form = markup, bool(self.places.get("form"))
        self.parts.append(data)
        if link:
            self.linked += len(data.split())


def extract(html: str | None, tree: Node) -> str:
    """The blocks of a page that are text. A tag that the page's end cuts off is left out, and a
    form is frame unless it holds most of the page."""
    page = html or ""
    cut = _TAG_START.search(page, page.rfind(">") + 1)
    page = page[: cut.start()] if cut else page
    parser = BlockParser(page)
    parser.feed(page)
    parser.close()
    parser.finish_block()
    if not parser.blocks:
        return ""
    texts, words, linked, markup, in_form = zip(*parser.blocks)
    words, markup, in_form = np.array(words, float), np.array(markup), np.array(in_form)
    if 2 * words[in_form].sum() <= words.sum():
        markup = np.where(in_form, FRAME, markup)
    keep = tree.predict(block_table(words, np.array(linked, float), markup))
    return " ".join(text for text, kept in zip(texts, keep) if kept)


def main_text(html: Column | str) -> Column:
    """The main text of each whole page, blocks in page order with a space between.

    White space inside a block becomes one space and character references are decoded. A
    null, empty or textless page gives an empty text, and plain text is one block."""
    tree = default_tree()

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page, tree) for part in text_slices(pages) for page in part.to_pylist()], pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(html)
