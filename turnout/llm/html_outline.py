"""Parse an HTML page into an outline: text blocks, the elements spanning them, and their hashes."""

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from enum import IntEnum, auto
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh64_digest

# HTML tags grouped by their effect on text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset("script style title".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Common boilerplate markers: tags, ARIA roles, and words in class and id attributes.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg "
    "template textarea video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,}")


class Role(IntEnum):
    """The semantic role of an element, inferred from its markup."""

    PLAIN = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    ARTICLE = auto()
    MAIN = auto()
    LINKS = auto()
    CHROME = auto()


class Element(NamedTuple):
    """An element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``place`` is a hash of the element's DOM path (tags and classes), and ``digest`` is a hash of
    that path and the entire subtree.
    """

    first: int
    end: int
    place: int | None
    digest: int
    role: int


class Outline(NamedTuple):
    """A page's text blocks in document order, and its text-bearing elements in post-order."""

    blocks: list[str]
    elements: list[Element]

    @classmethod
    def of(cls, html: str) -> "Outline":
        """Parse HTML, tolerating malformed markup. A trailing partial tag or comment is dropped."""
        parser = _OutlineParser()
        parser.feed(
            _OVERLONG_CHAR_REFERENCE.sub("&#xFFFD", html.removeprefix("\ufeff")) + "\n"
        )
        parser.close_to(0)
        return cls(parser.blocks, parser.elements)

    def inside(self, elements: Iterable[Element]) -> list[bool]:
        """Return, for each block, whether any of the given elements contains it."""
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def with_role(self, roles: Container[Role]) -> list[Element]:
        """Return the elements whose role is in ``roles``."""
        return [element for element in self.elements if element.role in roles]


@dataclass(slots=True)
class _OpenElement:
    tag: str
    role: Role
    first: int
    place: bytes
    parts: list[bytes] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    has_content: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._stack = [_OpenElement("", Role.PLAIN, 0, b"")]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head"):
            self._text += [" "] if tag in ("br", "hr") else []
            return
        if tag in BLOCK_TAGS:
            while self._stack[-1].tag in ("p", "title", *IMPLIED_END_TAGS.get(tag, ())):
                self.close_to(len(self._stack) - 1)
        attributes = {name: value or "" for name, value in attrs}
        role = self._role(tag, attributes)
        self._in_link |= tag == "a" and "href" in attributes
        if (
            tag in BLOCK_TAGS
            or tag in NON_RENDERED_TAGS
            or role != Role.PLAIN
            or self._open_tags[tag]
        ):
            if tag not in NON_RENDERED_TAGS:
                self._end_block()
            # Ignore classes on <body>, which tend to be page-specific rather than site-wide.
            path_segment = tag if tag == "body" else f"{tag} {attributes.get('class')}"
            path_hash = xxh64_digest(self._stack[-1].place + path_segment.encode())
            self._stack.append(_OpenElement(tag, role, len(self.blocks), path_hash))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self.close_to(depth)
        elif tag in BLOCK_TAGS or tag == "br":
            self._text.append(" ")

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if parent.tag not in NON_RENDERED_TAGS:
            self._text.append(data)
            parent.link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse "<![" as a comment; the base class raises on unknown marked sections.
        return self.parse_bogus_comment(i, report)

    def close_to(self, depth: int) -> None:
        """Close open elements until ``depth`` remain on the stack."""
        while len(self._stack) > depth:
            if self._stack[-1].tag not in NON_RENDERED_TAGS:
                self._end_block()
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._in_link = False
            if element.chars:
                self._record(element)

    def _record(self, element: _OpenElement) -> None:
        role = element.role
        if role == Role.CHROME and element.has_content:
            # Not boilerplate if it wraps the main content, e.g. a page-wide form or unclosed menu.
            role = Role.PLAIN
        elif (
            role in (Role.PLAIN, Role.PARAGRAPH)
            and element.link_chars > 0.7 * element.chars
        ):
            role = (
                role
                if element.has_headline or element.tag in ("", "body")
                else Role.LINKS
            )
        digest = xxh64_digest(b"\0".join([element.place, *element.parts]))
        hashes = int.from_bytes(element.place, signed=True), int.from_bytes(
            digest, signed=True
        )
        self.elements.append(Element(element.first, len(self.blocks), *hashes, role))
        if self._stack:
            parent = self._stack[-1]
            parent.parts.append(digest)
            parent.chars += element.chars
            parent.link_chars += (
                0 if role in (Role.CHROME, Role.LINKS) else element.link_chars
            )
            parent.has_headline |= element.has_headline or role == Role.HEADLINE
            is_content = role == Role.MAIN or (
                role == Role.ARTICLE and element.has_headline
            )
            parent.has_content |= element.has_content or is_content

    def _end_block(self) -> None:
        if block := " ".join("".join(self._text).split()):
            self.blocks.append(block)
            self._stack[-1].parts.append(block.encode())
            self._stack[-1].chars += len(block)
        self._text.clear()

    def _role(self, tag: str, attributes: dict[str, str]) -> Role:
        aria_role = attributes.get("role")
        in_article = self._open_tags["article"] > 0
        if tag == "main" or aria_role == "main":
            return Role.MAIN
        words = set()
        if (
            attributes
            and tag != "body"
            and not (self._open_tags["pre"] or self._open_tags["code"])
        ):
            class_and_id = _QUALIFIER.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
        if (
            tag in BOILERPLATE_TAGS
            or aria_role in BOILERPLATE_ROLES
            or not words.isdisjoint(BOILERPLATE_WORDS)
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
            # Inside an article, a header contains the title and a nested article is a user comment.
            or (
                tag == "article" if in_article else tag == "header" or "header" in words
            )
        ):
            return Role.CHROME
        if tag == "article" or aria_role == "article":
            return Role.ARTICLE
        if tag == "h1":
            return Role.HEADLINE
        return Role.PARAGRAPH if tag == "p" else Role.PLAIN
