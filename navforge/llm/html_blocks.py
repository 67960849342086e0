"""Split a web page into text blocks, each linked to its containing element. Malformed HTML is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TRANSPARENT_TAGS = frozenset(
    "b big body em font head html i s small strong tbody tt u".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. In addition, every block-level tag closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo rail recommended related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar or tag-cookies describe the page or its topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element and the range of blocks it contains.

    ``path`` is an id for the sequence of tags and classes from the root to the element. ``is_furniture`` marks
    boilerplate, and ``is_unread`` marks elements whose text is skipped.
    """

    tag: str
    parent: "Element | None" = None
    path: int = 0
    start: int = 0
    end: int = 0
    is_furniture: bool = False
    is_main: bool = False
    is_link: bool = False
    is_unread: bool = False


@dataclass
class Block:
    """The text between block-level tags, with whitespace collapsed and character entities decoded."""

    text: str
    link_density: float
    element: Element


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements in document order. The first element is the root."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    while parser.open:
        parser.end_innermost()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self.current = Element("")
        self.blocks: list[Block] = []
        self.elements = [self.current]
        self.open = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.paths: dict[tuple[int, str, str], int] = {}
        self.parts: list[str] = []
        self.link_chars = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.parts.append(" ")
            self.after_break = True
        elif tag in BLOCK_TAGS:
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self.current.tag)
            self.end_block()
        if tag not in VOID_TAGS and tag not in TRANSPARENT_TAGS:
            self.begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag] and self.end_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        innermost = self.open[-1]
        if not innermost.is_unread:
            self.parts.append(data)
            self.after_break = self.after_break and data.isspace()
            if innermost.is_link:
                self.link_chars += sum(map(len, data.split()))

    def begin(self, tag: str, attributes: dict[str, str]) -> None:
        enclosing = self.open[-1]
        element = Element(tag, self.current, start=len(self.blocks))
        element.is_furniture = tag in BOILERPLATE_TAGS or _has_boilerplate_name(
            attributes
        )
        element.is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
        element.is_unread = (
            enclosing.is_unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            path_key = self.current.path, tag, attributes.get("class", "")
            element.path = self.paths.setdefault(path_key, len(self.paths) + 1)
            element.is_main = tag == "main" or attributes.get("role") == "main"
            self.elements.append(element)
            self.current = element
        elif element.is_furniture and not (
            element.is_link or self.open_tags["pre"] or self.open_tags["code"]
        ):
            element.is_unread = True
        self.open.append(element)
        self.open_tags[tag] += 1

    def end_innermost(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if element is self.current:
            self.end_block()
            element.end = len(self.blocks)
            self.current = element.parent
        return element.tag

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text, self.link_chars / (len(text) - len(words) + 1), self.current
                )
            )
        self.parts, self.link_chars = [], 0


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return bool(names) and any(
        word.lower() in BOILERPLATE_WORDS
        for word in NAME_TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
