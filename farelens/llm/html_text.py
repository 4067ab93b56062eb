"""Render HTML pages as plain text, preserving their layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.llm.arrow_columns import map_column
from farelens.llm.documents import sanitize_text
from farelens.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
)

# Elements that browsers hide, render with vertical margins, or render with whitespace preserved.
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}

# A wider cell overflows its column instead of widening it for all rows.
MAX_COLUMN_WIDTH = 60
_MAX_SPAN = 100

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)")

Style = dict[str, str]


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, the visible text of each page.

    Paragraphs and headings are separated by a blank line, and other blocks start a new line. List
    items get indented markers, and table cells are padded into columns. Scripts and other
    non-rendered elements are omitted, as are closed dialogs and details, and anything hidden by
    the ``hidden`` attribute, an inline style or a CSS rule for a single tag, class or id. Menus
    and footers are visible, so they are kept.

    Null or empty HTML yields empty text, and malformed markup is tolerated. All rows and other
    columns are preserved; an existing ``text`` column is replaced. Does not trigger a shuffle.
    """

    def render_batch(batch: pa.Array) -> Iterator[pa.Array]:
        yield pa.array([render_html(html.as_py()) for html in batch], pa.string())

    sanitized_df = pages.withColumn("html", sanitize_text("html"))
    return map_column(sanitized_df, "html", "text", "string", render_batch)


def render_html(html: str) -> str:
    """Return the visible text of one page."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    root, stylesheets = parse_html(html)
    layout = _TextLayout(_parse_style_rules(stylesheets))
    layout.add_children(root, visible=True)
    return "\n".join(layout.finish())


def _parse_style_rules(stylesheets: Iterable[str]) -> dict[str, Style]:
    """Map CSS selectors to their declarations, skipping nested rules such as ``@media print``."""
    rules: dict[str, Style] = {}
    for stylesheet in stylesheets:
        depth, selectors = 0, ""
        parts = re.split("([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", stylesheet))
        for text, brace in zip(parts[::2], parts[1::2], strict=False):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif (
                brace == "}"
                and depth == 1
                and (declarations := _parse_declarations(text))
            ):
                for selector in selectors.split(","):
                    rules.setdefault(selector.strip(), {}).update(declarations)
            depth = depth + 1 if brace == "{" else max(0, depth - 1)
    return rules


def _parse_declarations(text: str) -> Style:
    return dict(_DECLARATION.findall(text.lower()))


class _TextLayout:
    """Accumulates the rendered lines of a page, list item or table cell."""

    def __init__(self, rules: dict[str, Style], in_list: bool = False) -> None:
        self._rules, self._in_list = rules, in_list
        self._lines: list[str] = []
        self._line: list[str] = []
        self._wants_gap = self._verbatim = False
        self._numbers: Iterator[int] | None = None

    def finish(self) -> list[str]:
        """Return the rendered lines, without leading or trailing blank lines."""
        self._break()
        nonblank_indices = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[nonblank_indices[0] : nonblank_indices[-1] + 1]
            if nonblank_indices
            else []
        )

    def add_children(self, parent: Element, visible: bool) -> None:
        """Render an element's children."""
        for child, style, child_visible in self._displayed(parent, visible):
            self._add(child, style, child_visible)

    def _displayed(self, parent: Element, visible: bool) -> Iterator[tuple]:
        """Yield the children that take part in the layout, with their style and visibility."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if visible and not is_collapsed:
                    yield child, {}, True
            elif child.tag not in _INVISIBLE_TAGS and (
                child.tag == "summary" or not is_collapsed
            ):
                style = self._style(child)
                if style.get("display") != "none":
                    visibility = style.get("visibility", "inherit")
                    yield child, style, (
                        visible if visibility == "inherit" else visibility == "visible"
                    )

    def _style(self, element: Element) -> Style:
        attrs = element.attributes
        is_hidden = "hidden" in attrs or (
            element.tag == "dialog" and "open" not in attrs
        )
        style = {"display": "none"} if is_hidden else {}
        if self._rules:
            class_selectors = [f".{name}" for name in attrs.get("class", "").split()]
            for selector in (element.tag, *class_selectors, f"#{attrs.get('id', '')}"):
                style |= self._rules.get(selector, {})
        return (
            style | _parse_declarations(attrs["style"]) if "style" in attrs else style
        )

    def _add(self, node: Element | str, style: Style, visible: bool) -> None:
        if isinstance(node, str):
            self._write(node)
        elif node.tag == "br":
            self._end_line()
        else:
            display = style.get(
                "display", "block" if node.tag in _LINE_BREAK_TAGS else "inline"
            )
            is_block = not display.startswith(("inline", "contents"))
            has_margin = node.tag in _PARAGRAPH_BREAK_TAGS and not (
                self._in_list and node.tag in LISTS
            )
            if is_block:
                self._break(has_margin)
            if node.tag == "table":
                self._add_table(node, visible)
            elif node.tag == "li" and is_block:
                self._add_item(node, visible)
            else:
                self._add_container(node, visible)
            if is_block:
                self._break(has_margin)

    def _add_container(self, element: Element, visible: bool) -> None:
        saved_state = self._verbatim, self._numbers
        self._verbatim |= element.tag in _PREFORMATTED_TAGS
        if element.tag in LISTS:
            self._numbers = (
                count(_get_int_attribute(element, "start"))
                if element.tag == "ol"
                else None
            )
        self.add_children(element, visible)
        if element.tag in LISTS or element.tag in _PREFORMATTED_TAGS:
            self._verbatim, self._numbers = saved_state

    def _add_item(self, item: Element, visible: bool) -> None:
        if self._numbers and "value" in item.attributes:
            self._numbers = count(_get_int_attribute(item, "value"))
        marker = f"{next(self._numbers)}. " if self._numbers else "- "
        item_layout = _TextLayout(self._rules, in_list=True)
        item_layout.add_children(item, visible)
        for i, line in enumerate(item_layout.finish()):
            self._append((" " * len(marker) if i else marker) + line)

    def _add_table(self, table: Element, visible: bool) -> None:
        rows: list[list[tuple[Element, list[str]]]] = []
        self._gather_cells(table, visible, rows)
        self._break()
        for line in _render_table_grid(_build_table_grid(rows)):
            self._append(line)

    def _gather_cells(self, parent: Element, visible: bool, rows: list) -> None:
        """Collect cells by row. Captions and content outside cells render before the table."""
        for child, style, child_visible in self._displayed(parent, visible):
            tag = child.tag if isinstance(child, Element) else ""
            if tag == "tr":
                rows.append([])
            if tag == "tr" or tag in ROW_GROUPS:
                self._gather_cells(child, child_visible, rows)
            elif tag in CELLS and rows:
                cell_layout = _TextLayout(self._rules)
                cell_layout.add_children(child, child_visible)
                rows[-1].append((child, cell_layout.finish()))
            else:
                self._add(child, style, child_visible)

    def _write(self, text: str) -> None:
        if self._verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._end_line()
        else:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def _break(self, has_margin: bool = False) -> None:
        if self._line:
            self._end_line()
        self._wants_gap |= has_margin

    def _end_line(self) -> None:
        self._append("".join(self._line))
        self._line = []

    def _append(self, line: str) -> None:
        if self._wants_gap and line and self._lines and self._lines[-1]:
            self._lines.append("")
        self._lines.append(line.rstrip(" "))
        self._wants_gap = False


def _get_int_attribute(element: Element, attribute: str) -> int:
    match = re.match(r"\s*(-?\d{1,9})", element.attributes.get(attribute, ""), re.ASCII)
    return int(match[1]) if match else 1


def _build_table_grid(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[dict[int, list[str]]]:
    """Assign each cell to the first free column, accounting for ``rowspan`` and ``colspan``."""
    grid, next_free_row = [], {}
    for row_index, cells in enumerate(rows):
        grid_row, column = {}, 0
        for cell, lines in cells:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            grid_row[column] = lines
            colspan, rowspan = (
                min(_get_int_attribute(cell, attr), _MAX_SPAN)
                for attr in ("colspan", "rowspan")
            )
            for spanned_column in range(column, column + max(1, colspan)):
                next_free_row[spanned_column] = row_index + max(1, rowspan)
        grid.append(grid_row)
    return grid


def _render_table_grid(grid: list[dict[int, list[str]]]) -> Iterator[str]:
    widths: dict[int, int] = {}
    for row in grid:
        for column, lines in row.items():
            eligible_widths = [
                width for width in map(_width, lines) if width <= MAX_COLUMN_WIDTH
            ]
            widths[column] = max([widths.get(column, 0), *eligible_widths])
    column_offsets, offset = {}, 0
    for column, width in sorted(widths.items()):
        column_offsets[column], offset = offset, offset + width + 2 * (width > 0)

    for row in grid:
        height = max(map(len, row.values()), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, lines in row.items():
            for i, line in enumerate(lines):
                padding = max(
                    column_offsets[column] - line_widths[i], 2 * (line_widths[i] > 0)
                )
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + _width(line)
        yield from map("".join, line_parts)


def _width(text: str) -> int:
    """Return the display width of text in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = [
        character for character in text if not unicodedata.combining(character)
    ]
    return len(base_chars) + sum(
        unicodedata.east_asian_width(c) in "WF" for c in base_chars
    )
