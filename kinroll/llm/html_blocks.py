"""Parse an HTML page into text blocks annotated with features from their markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

# Block-level elements, void elements, and elements whose content is never rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)

# Elements that contain prose, and the open elements that each start tag implicitly closes.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class name tokens that mark an element as boilerplate, regardless of its content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog aside breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing signup
    social sponsor sponsored subscribe""".split()
)

# Tags, roles and class name tokens for layout elements, which some sites also use to wrap the main content.
LAYOUT_WORDS = frozenset(
    "alert banner form header masthead menu search sidebar toolbar topbar widget".split()
)

# Class names such as "has-sidebar" and "tag-ads" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A run of text delimited by block-level elements.

    ``slot`` is a hash of its DOM path (ancestor tags and classes), ``depth`` is its element's depth, and ``shared``
    is the depth of its lowest common ancestor with the previous block. ``article`` is the index of the outermost
    enclosing ``<article>``, or 0 if there is none. ``furniture`` marks boilerplate. ``linked`` is set if the block
    is mostly link text, and ``title`` if it is an ``<h1>`` or makes up most of the page title.
    """

    text: str
    slot: int
    depth: int
    shared: int
    article: int
    furniture: bool
    layout: bool
    linked: bool
    prose: bool
    title: bool


BLOCK_TYPE = (
    "struct<text: string, slot: long, depth: int, shared: int, article: int,"
    " furniture: boolean, layout: boolean, linked: boolean, prose: boolean, title: boolean>"
)


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    slot: int = 0
    depth: int = 0
    article: int = 0
    in_content: bool = False
    unseen: bool = False
    furniture: bool = False
    layout: bool = False
    link: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    # HTMLParser rejects some marked sections that browsers treat as comments.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._holder, self._title = self._open[0], ""
        self._linked = self._shared = self._articles = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not self._open[-1].unseen:
            self.end_block()
        while is_block and self._open[-1].block_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._open[-1].tag in NON_TEXT_TAGS:
                break
            self.handle_endtag(self._open[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS and (
            is_block or attrs or tag in NON_TEXT_TAGS or self._open_tags[tag]
        ):
            self._open.append(
                self._entered(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def _entered(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        role = attrs.get("role")
        is_block = tag in BLOCK_TAGS
        is_article = "article" in (tag, role)
        is_content = is_article or "main" in (tag, role)
        class_tokens, keywords = [], {tag, role}
        if ("class" in attrs or "id" in attrs) and tag not in ("html", "body", "main"):
            class_tokens = _NAME_PART_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attrs.get("class", ""))
            )
            # Ignore ids on prose elements because heading ids are generated from the heading text.
            id_tokens = (
                []
                if tag in PROSE_TAGS
                else _NAME_PART_PATTERN.findall(attrs.get("id", ""))
            )
            keywords.update(
                token.lower()
                for token in class_tokens + id_tokens
                if parent.block_tag != "pre"
            )
        if parent.in_content:
            keywords.discard("header")
        self._articles += is_article
        return _Element(
            tag,
            block_tag=tag if is_block else parent.block_tag,
            slot=(
                crc32(" ".join([tag, *class_tokens[:1]]).encode(), parent.slot)
                if is_block
                else parent.slot
            ),
            depth=parent.depth + is_block,
            article=parent.article or self._articles * is_article,
            in_content=parent.in_content or is_content,
            unseen=parent.unseen
            or tag in NON_TEXT_TAGS
            or (tag not in ("html", "body") and _is_hidden(attrs)),
            furniture=parent.furniture or not BOILERPLATE_WORDS.isdisjoint(keywords),
            layout=not is_content
            and (parent.layout or not LAYOUT_WORDS.isdisjoint(keywords)),
            link=parent.link or (tag == "a" and "href" in attrs),
        )

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._shared = min(self._shared, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title" and not self._title:
            self._title = " ".join(data.split())
        if element.unseen:
            return
        if (
            self._pieces
            and element.furniture != self._holder.furniture
            and not data.isspace()
        ):
            # Skip boilerplate in the middle of a sentence. Content after a boilerplate block starts a new block.
            if element.furniture:
                return
            self.end_block()
        if not self._pieces:
            if data.isspace():
                return
            self._holder = element
        self._pieces.append(data)
        self._linked += element.link and len(data.strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._holder
            is_title = element.block_tag == "h1" or (
                2 * len(text) > len(self._title) and text in self._title
            )
            flags = (
                element.furniture,
                element.layout,
                self._linked > 0.6 * len(text),
                element.block_tag in PROSE_TAGS,
                is_title,
            )
            self.blocks.append(
                Block(
                    text,
                    element.slot,
                    element.depth,
                    self._shared,
                    element.article,
                    *flags,
                )
            )
            self._shared = element.depth
        self._pieces, self._linked = [], 0
