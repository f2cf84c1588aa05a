"""Parse a web page into a tree of layout elements and text blocks. Like a browser, the parser accepts any string."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p li dt dd pre blockquote caption figcaption summary tr tbody thead tfoot hr".split()
)
_LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
_CONTAINER_TAGS = frozenset(
    "address center details div dl fieldset figure hgroup ol section table td th ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LANDMARK_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}


@dataclass
class Element:
    """A layout element. Paragraphs and headings count as text of the enclosing element, not as separate elements."""

    parent: int
    tag: str
    names: str = ""
    in_article: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Outline(NamedTuple):
    """A page's elements (root first, parents before children) and ``(element index, text)`` blocks in page order."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


class _OpenTag(NamedTuple):
    tag: str
    block: str
    element: int
    hidden: bool
    linked: bool


def parse_outline(html: str | None) -> Outline:
    """Parse HTML into an outline, skipping text in scripts, styles, comments, controls and hidden elements.

    An element's ``names`` holds its class, id and role with digits removed. Its ``style`` lists the blocks it contains,
    with consecutive duplicates collapsed. Text has its character references decoded and its whitespace normalized.
    """
    outline = Outline([Element(-1, "")], [])
    stack = [_OpenTag("", "", 0, False, False)]
    open_tag_counts: Counter[str] = Counter()
    text_buffer: list[str] = []

    def flush_text() -> None:
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            outline.blocks.append((stack[-1].element, text))
            outline.elements[stack[-1].element].chars += len(text)
        text_buffer.clear()

    def close_tag(tag: str) -> None:
        target_count = open_tag_counts[tag] - 1
        while open_tag_counts[tag] > target_count >= 0:
            if stack[-1].tag in _BLOCK_TAGS and not stack[-1].hidden:
                flush_text()
            open_tag_counts[stack.pop().tag] -= 1

    parts = [*_MARKUP_RE.split(html or ""), None, None, None, None]
    for text, _, is_end_tag, tag, attributes in zip(*[iter(parts)] * 5):
        if text and not stack[-1].hidden:
            text_buffer.append(_decode_entities(text))
            outline.elements[stack[-1].element].link_chars += stack[-1].linked * len(
                text_buffer[-1].strip()
            )
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag in _BLOCK_TAGS and not stack[-1].hidden:
            flush_text()
        if tag == "br":
            text_buffer.append(" ")
        elif is_end_tag:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            while tag in _BLOCK_TAGS and (
                stack[-1].block == "p"
                or stack[-1].block in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                close_tag(stack[-1].block)
            stack.append(
                _handle_start_tag(outline.elements, stack[-1], tag, attributes)
            )
            open_tag_counts[tag] += 1
    flush_text()
    return outline


def _decode_entities(text: str) -> str:
    # Replace oversized numeric references first: they can exceed Python's digit limit for int conversion, and no
    # code point needs that many digits.
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text


def _handle_start_tag(
    elements: list[Element], parent_tag: _OpenTag, tag: str, attributes: str
) -> _OpenTag:
    """Return the stack entry for a start tag, appending to ``elements`` if it opens a layout element."""
    hidden, names, attrs = parent_tag.hidden or tag in _NON_TEXT_TAGS, "", {}
    if attributes:
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes.lower())
        }
        hidden = (
            hidden
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
        )
    if hidden or tag not in _BLOCK_TAGS:
        block = tag if tag in _BLOCK_TAGS else parent_tag.block
        return _OpenTag(
            tag, block, parent_tag.element, hidden, parent_tag.linked or "href" in attrs
        )
    if attrs:
        names = " ".join(
            re.sub(
                r"\d+",
                "",
                " ".join(attrs.get(key, "") for key in ("class", "id", "role")),
            ).split()
        )
    parent = elements[parent_tag.element]
    is_element = (
        tag in _LANDMARK_TAGS
        or (names and tag not in _HEADING_TAGS)
        or (tag in _CONTAINER_TAGS and not parent.in_article)
    )
    signature = f"{tag} {names}" if is_element else tag
    if parent.style[-1:] != [signature]:
        parent.style.append(signature)
    if not is_element:
        return _OpenTag(tag, tag, parent_tag.element, False, parent_tag.linked)
    elements.append(
        Element(parent_tag.element, tag, names, parent.in_article or tag == "article")
    )
    return _OpenTag(tag, tag, len(elements) - 1, False, parent_tag.linked)
