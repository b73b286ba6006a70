"""Parse a web page into a tree of layout regions, with their text blocks in document order.

Regions are structural HTML elements. Paragraphs, headings and list items only delimit blocks, and
inline markup is discarded. Regions whose markup identifies them as boilerplate are flagged here,
because ads, teasers and comments can vary from page to page just as articles do.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Deeper regions are merged into their ancestor, which preserves their text and bounds recursion.
MAX_DEPTH = 100

# HTML tags grouped by category, plus the ARIA roles and class keywords that indicate boilerplate.
REGIONS = frozenset(
    "article aside center dialog div fieldset figure footer form header main menu nav ol section "
    "table td ul".split()
)
BLOCKS = frozenset(
    "address blockquote caption dd details dl dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "p pre summary tbody tfoot th thead tr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_ENDED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_WHITE_SPACE = re.compile(r"[\t-\r ]{2,}|[\t-\r]")


class Block(NamedTuple):
    """A text block with its link character count and the tag of its enclosing element."""

    text: str
    link_chars: int
    tag: str


class Region:
    """A layout element with its blocks and child regions. Regions are aligned by ``label``."""

    def __init__(self, tag: str, names: tuple[str, ...] = (), hidden: bool = False):
        self.tag = tag
        self.names = names
        self.hidden = hidden
        self.label = (tag, *names)
        self.furniture = False
        self.parts: list[Block | Region] = []

    @property
    def children(self) -> list["Region"]:
        """The direct child regions."""
        return [part for part in self.parts if isinstance(part, Region)]

    @property
    def blocks(self) -> list[Block]:
        """The direct child blocks."""
        return [part for part in self.parts if isinstance(part, Block)]

    def walk(self) -> Iterator[tuple["Region", Block]]:
        """Yield ``(parent region, block)`` for every descendant block in document order."""
        for part in self.parts:
            if isinstance(part, Region):
                yield from part.walk()
            else:
                yield self, part

    def length(self) -> int:
        """Return the total character count of all descendant blocks."""
        return sum(len(block.text) for _, block in self.walk())

    def holds(self, tag: str) -> bool:
        """Return whether any descendant region or block has the given tag."""
        return any(part.tag == tag for part in self.parts) or any(
            child.holds(tag) for child in self.children
        )


def parse_page(html: str) -> Region:
    """Parse HTML into a tree of non-empty regions. Accepts any string, however malformed."""
    parser = _Parser()
    # Python rejects integers with thousands of digits, which are not valid code points anyway.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html))
    parser.close()
    _mark_boilerplate(parser.root, parser.root.length(), in_article=False)
    return parser.root


def drop_boilerplate_regions(region: Region) -> None:
    """Remove all descendant regions flagged as boilerplate, in place."""
    region.parts = [
        part for part in region.parts if isinstance(part, Block) or not part.furniture
    ]
    for child in region.children:
        drop_boilerplate_regions(child)


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that applies to the text inside it."""

    tag: str
    region: Region
    depth: int
    block_tag: str
    unseen: bool
    linked: bool


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Region("html")
        self._stack = [_OpenElement("", self.root, 0, "", unseen=False, linked=False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block_level = tag in REGIONS or tag in BLOCKS
        if is_block_level and not self._stack[-1].unseen:
            self._end_block()
            while self._stack[-1].block_tag in ("p", *_ENDED_BY_SIBLING.get(tag, ())):
                self.handle_endtag(self._stack[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID or tag in ("html", "head", "body"):
            return
        _, region, depth, block_tag, skip_text, in_link = self._stack[-1]
        attr_map = dict(attrs)
        hidden = "hidden" in attr_map or "display:none" in (
            attr_map.get("style") or ""
        ).replace(" ", "")
        if is_block_level:
            names = _extract_attribute_words(attr_map)
            has_boilerplate_hint = hidden or not BOILERPLATE_KEYWORDS.isdisjoint(names)
            if (tag in REGIONS or has_boilerplate_hint) and depth < MAX_DEPTH:
                region.parts.append(Region(tag, names, hidden))
                region, depth = region.parts[-1], depth + 1
            block_tag = tag
        skip_text = skip_text or tag in NON_TEXT_TAGS or (hidden and not is_block_level)
        in_link = in_link or (tag == "a" and "href" in attr_map)
        self._stack.append(
            _OpenElement(tag, region, depth, block_tag, skip_text, in_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if (closed_tag in REGIONS or closed_tag in BLOCKS) and not self._stack[
                -1
            ].unseen:
                self._end_block()
            self._stack.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := _WHITE_SPACE.sub(" ", "".join(self._pieces)).strip(" "):
            element = self._stack[-1]
            element.region.parts.append(
                Block(text, self._link_chars, element.block_tag)
            )
        self._pieces, self._link_chars = [], 0


def _extract_attribute_words(attributes: dict[str, str | None]) -> tuple[str, ...]:
    """Tokenize an element's role, id and class attributes into lowercase words.

    Numbers are dropped because they vary between pages. So are names like ``has-comments`` or
    ``tag-ads``, which also vary and describe an element's content rather than its role.
    """
    values = " ".join(attributes.get(name) or "" for name in ("role", "id", "class"))
    names = re.sub(r"(?<!\S)(has|with|no|tag|category)[-_]\S+", "", values)
    return tuple(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    )


def _mark_boilerplate(region: Region, page_length: int, in_article: bool) -> None:
    """Flag boilerplate, prune empty regions and copy article headlines out of their headers."""
    in_article = in_article or region.tag in ("article", "main")
    parts, region.parts = region.parts, []
    for part in parts:
        if isinstance(part, Block):
            region.parts.append(part)
            continue
        part.furniture = region.furniture or _is_boilerplate(part, page_length)
        is_header = part.furniture and "header" in part.label and not part.hidden
        if is_header and in_article and not region.furniture:
            region.parts += [block for _, block in part.walk() if block.tag == "h1"]
        _mark_boilerplate(part, page_length, in_article)
        region.parts += [part] if part.parts else []


def _is_boilerplate(region: Region, page_length: int) -> bool:
    """Return whether a region's markup identifies it as boilerplate.

    Wrappers around the article, such as a ``sidebar-left`` layout or a page-wide form, are exempt.
    """
    if region.hidden or region.tag in BOILERPLATE_TAGS - {"form"}:
        return True
    if region.tag == "main" or (
        region.tag != "form" and BOILERPLATE_KEYWORDS.isdisjoint(region.names)
    ):
        return False
    wraps_article = region.holds("h1") and 2 * region.length() > page_length
    return not (wraps_article or region.holds("main"))
