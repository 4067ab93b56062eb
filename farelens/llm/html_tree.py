"""Lenient HTML parser that builds an element tree, tolerating omitted and unclosed tags."""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Element categories, based on the parsing and rendering rules of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
BLOCKS = (HEADINGS | LISTS) | _tag_set(
    """address article aside blockquote center dd details dialog
    div dl dt fieldset figcaption figure footer form header hgroup hr legend li listing main nav p
    pre search section summary table xmp"""
)
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_FOREIGN = _tag_set("math svg")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("caption object")
_BLOCK_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to (tags, scope). It implicitly closes the innermost open element in tags,
# unless a scope boundary is reached first.
_IMPLIED_ENDS = {
    "a": ({"a"}, _BLOCK_SCOPE),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _BLOCK_SCOPE)),
}

# As in browsers, elements that would nest deeper become siblings, so no text is lost.
MAX_DEPTH = 160

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, list[str]]:
    """Return the root element and the page's stylesheets. Any string is accepted."""
    builder, stylesheets = _TreeBuilder(), []
    for token_type, tag, content in _tokenize(html):
        if token_type == "start":
            builder.start(tag, content)
        elif token_type == "end":
            builder.end(tag)
        elif tag == "style":
            stylesheets.append(content)
        else:
            builder.open[-1].children.append(
                content if tag == "xmp" else _decode_entities(content)
            )
    return builder.open[0], stylesheets


def _decode_entities(text: str) -> str:
    """Decode character references, truncating long decimal ones that exceed the Unicode range."""
    if "&" not in text:
        return text
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text, flags=re.ASCII))


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (token_type, tag, content) tuples.

    For tags, content is the attribute text. For text, tag is any enclosing raw text element.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield "text", "", html[pos : match.start()]
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            yield "end" if closing_slash else "start", tag, attributes
            if tag in _RAW_TEXT and not closing_slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"(?ai)</{tag}[\s/>]").search(html, pos)
                end = end_tag.start() if end_tag else len(html)
                yield "text", tag, html[pos:end]
                pos = end
    if pos < len(html):
        yield "text", "", html[pos:]


class _TreeBuilder:
    """Builds the tree using a stack of open elements.

    No ``head`` element is created, since all of its permitted content is invisible.
    """

    def __init__(self) -> None:
        self.open = [Element("html")]

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in ("html", "head") or (
            tag in _TABLE_PARTS and not self._enter_table(tag)
        ):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        attr_matches = reversed(_ATTRIBUTE.findall(attribute_text))
        self._push(
            Element(
                tag, {name.lower(): "".join(value) for name, *value in attr_matches}
            )
        )
        if tag in _VOID or (
            attribute_text.endswith("/") and self._may_close_itself(tag)
        ):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, "")
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        elif tag == "template":
            self._close({tag}, {tag})
        elif tag != "body" and not self._close({tag}, _SCOPE) and tag == "p":
            self.open[-1].children.append(Element("p"))

    def _may_close_itself(self, tag: str) -> bool:
        return tag in _RAW_TEXT or self._find(_FOREIGN, _SCOPE) > 0

    def _enter_table(self, tag: str) -> bool:
        """Apply the end and start tags implied by a table tag; return False outside a table."""
        parent_tags = {"table"}
        if tag == "tr" or tag in CELLS:
            parent_tags |= ROW_GROUPS if tag == "tr" else ROW_GROUPS | {"tr"}
        depth = self._find(parent_tags, _TABLE_SCOPE)
        if depth:
            del self.open[depth + 1 :]
            if tag in CELLS and self.open[-1].tag != "tr":
                self._push(Element("tr"))
        return depth > 0

    def _push(self, element: Element) -> None:
        del self.open[MAX_DEPTH:]
        self.open[-1].children.append(element)
        self.open.append(element)

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        if depth := self._find(tags, scope):
            # A misnested inline end tag leaves the block elements inside it open.
            is_inline = (
                self.open[depth].tag not in _BLOCK_SCOPE and not tags & _TABLE_PARTS
            )
            self.open[depth:] = [
                e for e in self.open[depth + 1 :] if is_inline and e.tag in BLOCKS
            ]
        return depth > 0

    def _find(self, tags: Set[str], scope: Set[str]) -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0
