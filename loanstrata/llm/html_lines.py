"""Extract the visible text of a web page, one line per block, with article and boilerplate flags from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
CLOSED_BY["tr"] = ("td", "th", "tr")

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe".split()
)
# Names such as "has-sidebar" and "tag-cookies" describe the content and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())


class Line(NamedTuple):
    """A text block, classified by its markup as ``article`` content, boilerplate (``furniture``) or neither."""

    text: str
    article: bool
    furniture: bool


class _Element(NamedTuple):
    tag: str
    invisible: bool = False
    furniture: bool = False
    article: bool = False
    main: bool = False
    link: bool = False


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    for (
        name
    ) in (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    ):
        words = re.findall("[a-z]+", name)
        if not BOILERPLATE_KEYWORDS.isdisjoint(words) and _MODIFIER_WORDS.isdisjoint(
            words
        ):
            return True
    return attributes.get("role") in BOILERPLATE_ROLES


class _LineParser(HTMLParser):
    """Collects each block's text and source element. That element is a link only if all of the text is link text."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, _Element]] = []
        self._open = [_Element("")]
        self._depths = Counter()
        self._pieces: list[str] = []
        self._origin: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.handle_endtag("p")
            while self._open[-1].tag in CLOSED_BY.get(tag, ()):
                self.handle_endtag(self._open[-1].tag)
        if tag in VOID_TAGS:
            self._pieces += " " * (tag == "br")
            return
        parent, attributes = self._open[-1], dict(attrs)
        in_main = parent.main or tag == "main" or attributes.get("role") == "main"
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag == "header" and not (parent.article or in_main)
        )
        if attributes and tag not in ("html", "body", "main"):
            is_boilerplate = is_boilerplate or _has_boilerplate_attributes(attributes)
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_invisible = (
            parent.invisible
            or tag in INVISIBLE_TAGS
            or is_hidden
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        in_article = parent.article or tag == "article"
        in_link = parent.link or "href" in attributes
        is_boilerplate = is_boilerplate or (parent.furniture and tag != "main")
        self._open.append(
            _Element(tag, is_invisible, is_boilerplate, in_article, in_main, in_link)
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self._depths[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.invisible:
            self._pieces.append(data)
            if (
                (self._origin is None or self._origin.link)
                and data
                and not data.isspace()
            ):
                self._origin = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class rejects most such sections."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._origin:
            self.blocks.append((" ".join("".join(self._pieces).split()), self._origin))
        self._pieces, self._origin = [], None


def extract_text_lines(html: str | None) -> list[Line]:
    """Return a page's lines in order, with character references decoded and whitespace collapsed.

    A line is boilerplate if its tag or attributes indicate so, or if it contains only links and is outside an
    article. On pages that mark up their article or main content, everything outside it except ``<h1>`` is
    also boilerplate.
    """
    parser = _LineParser()
    parser.feed(html or "")
    # Any input still buffered is either plain text or a truncated tag, comment or script.
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    has_main_content = any(
        (element.article or element.main) and not element.furniture
        for _, element in parser.blocks
    )
    lines = []
    for text, element in parser.blocks:
        is_outside_content = has_main_content and not (
            element.article or element.main or element.tag == "h1"
        )
        is_boilerplate = (
            element.furniture
            or is_outside_content
            or (element.link and not element.article)
        )
        lines.append(Line(text, element.article and not is_boilerplate, is_boilerplate))
    return lines
