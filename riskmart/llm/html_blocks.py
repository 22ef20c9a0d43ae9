"""Flatten an HTML page into text blocks annotated with context from their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements (no end tag), and elements whose content is never page text.
BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar
    widget""".split()
)

# Keywords that indicate the main content area (rank 1) or an article (rank 2).
CONTENT_RANKS = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}

# Class names that describe a layout or a topic, not the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Menu separators such as pipes and dashes do not count as words for link density.
_WORD = re.compile(r"\w\S*")
_CLOSED_BY_SIBLING = set("dd dt li td th tr".split())


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements."""

    block_tag: str = "body"
    content_rank: int = 0
    boilerplate: bool = False
    in_form: bool = False
    in_link: bool = False
    unseen: bool = False


class TextBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    context: ElementContext


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    """Derive an element's context from its tag, attributes and ``parent`` context."""
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    keywords = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }
    is_boilerplate = tag in BOILERPLATE_TAGS or not keywords.isdisjoint(
        BOILERPLATE_WORDS
    )
    is_hidden = (
        parent.unseen
        or tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
    if tag not in BLOCK_TAGS:
        return parent._replace(
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=is_hidden or (is_boilerplate and parent.block_tag != "pre"),
        )
    keywords.add(tag)
    rank = max(CONTENT_RANKS.get(word, 0) for word in keywords)
    is_main = tag == "main" or attributes.get("role") == "main"
    # An article's own header holds its headline, and some sites wrap the whole page in a form.
    is_site_header = "header" in keywords and not parent.content_rank and rank < 2
    return ElementContext(
        block_tag=tag,
        content_rank=max(rank, parent.content_rank),
        boilerplate=not is_main
        and (parent.boilerplate or is_boilerplate or is_site_header),
        in_form=tag == "form" or (parent.in_form and not rank),
        in_link=parent.in_link,
        unseen=is_hidden,
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [("", ElementContext())]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_words = 0
        self._after_break = False

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_words = self._link_words
            density = (
                link_words / max(len(_WORD.findall(text)), link_words)
                if link_words
                else 0.0
            )
            self.blocks.append(TextBlock(text, len(words), density, self._open[-1][1]))
        self._pieces, self._link_words = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self.handle_endtag("p")
            if tag in _CLOSED_BY_SIBLING and self._open[-1][1].block_tag == tag:
                self.handle_endtag(tag)
        if tag not in VOID_TAGS and tag not in ("html", "body"):
            self._open.append(
                (tag, _derive_child_context(self._open[-1][1], tag, dict(attrs)))
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, context = self._open[-1]
        if not context.unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_words += len(_WORD.findall(data)) if context.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard any truncated trailing tag or comment and flush the last block."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()


def flatten(html: str) -> list[TextBlock]:
    """Parse HTML into ordered text blocks, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks
