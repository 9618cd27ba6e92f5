"""Extract text blocks from a web page, each with its DOM path of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Page layout elements, as opposed to those that structure body text.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav search section td".split()
)

_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_TAG_OPENING = re.compile(r"<[A-Za-z/!?]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class PathNode(NamedTuple):
    """The last element of a DOM path: its parent path index, its tag, and its class, id and role `names`."""

    parent: int
    tag: str
    names: str


class TextBlock(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    path: int
    text: str
    link_chars: int


@dataclass(frozen=True)
class ParsedPage:
    """A page's distinct `paths` (parents first, root at index 0) and its `blocks` in document order."""

    paths: list[PathNode]
    blocks: list[TextBlock]


def outline(html: str) -> ParsedPage:
    """Parse possibly malformed HTML into text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_repair_html(html))
    parser.close()
    parser.end_block()
    return ParsedPage(list(parser.paths), parser.blocks)


def _repair_html(html: str) -> str:
    """Repair markup that makes `HTMLParser` fail or stall, following browser error recovery."""
    html = _OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<! ["))
    if html.rfind("<!--") > html.rfind("-->"):
        return f"{html}-->"
    truncated_tag = _TAG_OPENING.search(html, html.rfind(">") + 1)
    return html[: truncated_tag.start()] if truncated_tag else html


class _OpenElement(NamedTuple):
    tag: str
    path: int
    block_depth: int
    in_link: bool
    unseen: bool


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements and flushes a text block whenever a block element opens or closes."""

    def __init__(self) -> None:
        super().__init__()
        self.paths = {PathNode(0, "body", ""): 0}
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("body", 0, 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        path, depth = parent.path, parent.block_depth
        if tag in _BLOCK_TAGS:
            path = self.paths.setdefault(
                PathNode(path, tag, _normalize_attribute_names(attributes)),
                len(self.paths),
            )
            depth = len(self._stack)
        hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        self._stack.append(
            _OpenElement(
                tag,
                path,
                depth,
                parent.in_link or "href" in attributes,
                parent.unseen or hidden,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(TextBlock(self._stack[-1].path, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block_tag := self._stack[self._stack[-1].block_depth].tag
        ) == "p" or block_tag in tags_to_close:
            self.handle_endtag(block_tag)

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self.end_block()
        tag = self._stack.pop().tag
        self._n_open[tag] -= 1
        return tag


def _normalize_attribute_names(attributes: dict[str, str]) -> str:
    """Convert class, id and role values to kebab-case, dropping digits so that numbered siblings match."""
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    return " ".join("-".join(_NAME_PART.findall(name)) for name in names).lower()
