"""Extract the visible text from HTML pages, preserving its layout."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.arrays import iter_chunks
from formcast.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
    tag_set,
)
from formcast.llm.style_sheets import StyleRules
from formcast.llm.tables import text_or_empty

# Tags grouped by default browser rendering: hidden, on their own lines, surrounded by blank lines, or preformatted.
_INVISIBLE_TAGS = tag_set(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("optgroup option textarea")
_BLANK_LINE_TAGS = HEADING_TAGS | tag_set(
    "blockquote dl figure hr listing p pre table xmp"
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd")

COLUMN_GAP = 2

_MAY_AFFECT_LAYOUT = re.compile("style|hidden", re.IGNORECASE)
_SPACES = re.compile("  +")
# Roman numeral pattern for each decimal digit. 0, 1 and 2 index the symbols for one, five and ten at that place value.
_ROMAN_DIGITS = ("", "0", "00", "000", "01", "1", "10", "100", "1000", "02")


@dataclass(frozen=True)
class LayoutLimits:
    """Limits on padding and indentation that prevent quadratic growth in output size.

    Text is never truncated. Cells wider than `column_width` shift the rest of the row right, columns beyond
    `aligned_columns` are not aligned, and tables nested beyond `aligned_nesting` render each cell on its own line.
    """

    column_width: int = 80
    aligned_columns: int = 64
    aligned_nesting: int = 4
    indent: int = 40


def extract_text(
    pages: DataFrame,
    keep_columns: tuple[str, ...] = ("page_id", "url"),
    limits: LayoutLimits = LayoutLimits(),
) -> DataFrame:
    """Return `keep_columns` and a `text` column produced by applying `render_html` to the `html` column.

    Emits one row per input row, including duplicates, without a shuffle. HTML that is null, empty or has
    no visible content produces an empty string. Pages are rendered in full regardless of length or depth.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    html_df = pages.select(
        F.struct(*keep_columns).alias("kept"),
        F.make_valid_utf8(text_or_empty("html")).alias("text"),
    )

    def render_batches(batches):
        for chunk in iter_chunks(batches):
            texts = pa.array(
                [render_html(html, limits) for html in chunk["text"].to_pylist()],
                chunk["text"].type,
            )
            yield pa.record_batch({"kept": chunk["kept"], "text": texts})

    return html_df.mapInArrow(render_batches, html_df.schema).select("kept.*", "text")


def render_html(html: str, limits: LayoutLimits = LayoutLimits()) -> str:
    """Render the visible content of an HTML page as plain text.

    Block elements start new lines, and blank lines surround paragraphs, headings, lists and tables. List
    items get a bullet or number and a hanging indent, and table cells are aligned in columns. Whitespace is
    collapsed except in preformatted text. Visibility depends on the tag, the `hidden` and `open` attributes,
    and the CSS `display` and `visibility` properties from inline styles or the page's `StyleRules`.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    buffer, (root, style_sheets) = _TextBuffer(limits.indent), parse_html(html)
    # Each generator yields its children's generators. An explicit stack avoids Python's recursion limit on deep pages.
    stack = [
        _render_element(root, _RenderContext(buffer, StyleRules(style_sheets), limits))
    ]
    while stack:
        child_renderer = next(stack[-1], None)
        stack.append(child_renderer) if child_renderer else stack.pop()
    return "\n".join(buffer.finish())


class _TextBuffer:
    """Buffer for the rendered lines of a page or table cell."""

    def __init__(self, max_indent: int):
        self.max_indent = max_indent
        self.lines: list[str] = []
        self.indent = 0
        self.marker = ""
        self._line: list[str] = []
        self._blank_due = self._space_due = False

    def write(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        normalized = (_SPACES.sub(" ", text) if "  " in text else text).strip(" ")
        self._space_due |= text.startswith(" ")
        if normalized:
            self._put(normalized)
            self._space_due = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self.break_line()
            if line:
                self._put(line)

    def break_line(self) -> None:
        self.lines.append("".join(self._line).replace("\xa0", " ").rstrip())
        self._line = []

    def end_block(self, blank_line: bool) -> None:
        if self._line:
            self.break_line()
        self._blank_due |= blank_line

    def finish(self) -> list[str]:
        """Flush the current line and return all lines, with leading and trailing blank lines removed."""
        self.end_block(False)
        non_empty_indices = [index for index, line in enumerate(self.lines) if line]
        return (
            self.lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _put(self, text: str) -> None:
        if not self._line:
            if self._blank_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self._line.append(self.marker.rjust(min(self.indent, self.max_indent)))
            self.marker, self._blank_due = "", False
        elif self._space_due:
            self._line.append(" ")
        self._line.append(text)
        self._space_due = False


class _ListNumbering:
    """Generates the bullet or number marker for each item in a list."""

    def __init__(self, element: Element):
        attributes = element.attributes()
        self.is_ordered = element.tag == "ol"
        self.step = -1 if "reversed" in attributes else 1
        self.style = attributes.get("type", "1")
        self.number = _parse_int(
            attributes.get("start"),
            len(_find_children_by_tag(element, ("li",))) if self.step < 0 else 1,
        )

    def marker(self, item: Element) -> str:
        if not self.is_ordered:
            return "* "
        number = _parse_int(item.attributes().get("value"), self.number)
        self.number = number + self.step
        return f"{_format_list_number(number, self.style)}. "


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    flow: _TextBuffer
    rules: StyleRules
    limits: LayoutLimits
    is_visible: bool = True
    is_verbatim: bool = False
    numbering: _ListNumbering | None = None
    n_tables: int = 0


class _Cell(NamedTuple):
    column: int
    n_columns: int
    lines: list[str]


def _render_children(element: Element, context: _RenderContext) -> Iterator:
    for child in element.children:
        if not isinstance(child, str):
            yield _render_element(child, context)
        elif context.is_visible:
            (
                context.flow.write_verbatim
                if context.is_verbatim
                else context.flow.write
            )(child)


def _resolve_style(
    element: Element, context: _RenderContext
) -> tuple[str, _RenderContext]:
    """Return the element's display type ('none', 'block' or 'inline') and the context for its children."""
    tag = element.tag
    display = (
        "none"
        if tag in _INVISIBLE_TAGS
        else "block" if tag in _LINE_BREAK_TAGS else "inline"
    )
    if tag in _PREFORMATTED_TAGS:
        context = context._replace(is_verbatim=True)
    if display == "none" or not (
        context.rules
        or tag == "dialog"
        or _MAY_AFFECT_LAYOUT.search(element.attribute_text)
    ):
        return display, context
    attributes = element.attributes()
    style = context.rules.style_of(tag, attributes)
    if css_display := style.get("display"):
        display = (
            "none"
            if css_display == "none"
            else "inline" if css_display.startswith(("inline", "contents")) else "block"
        )
    elif "hidden" in attributes or tag == "dialog" and "open" not in attributes:
        display = "none"
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(
            is_verbatim=style["white-space"].startswith(("pre", "break-spaces"))
        )
    return display, context


def _render_element(element: Element, context: _RenderContext) -> Iterator:
    display, context = _resolve_style(element, context)
    tag, buffer = element.tag, context.flow
    if display == "none":
        return
    if tag == "details" and "open" not in element.attributes():
        element.children = _find_children_by_tag(element, ("summary",))[:1]
    if tag == "br":
        buffer.break_line()
    elif tag == "input":
        attributes = element.attributes()
        shows_value = attributes.get("type", "").lower() not in (
            "checkbox",
            "hidden",
            "password",
            "radio",
        )
        buffer.write(
            f" {attributes.get('value', '')} "
            if shows_value and context.is_visible
            else ""
        )
    elif display == "inline":
        yield from _render_children(element, context)
    else:
        needs_blank_line = (
            tag in _BLANK_LINE_TAGS or tag in LIST_TAGS and context.numbering is None
        )
        buffer.end_block(needs_blank_line)
        parent_indent = buffer.indent
        parent_marker = buffer.marker
        if tag in LIST_TAGS:
            context = context._replace(numbering=_ListNumbering(element))
        elif tag == "li":
            item_marker = (
                context.numbering.marker(element) if context.numbering else "* "
            )
            buffer.indent, buffer.marker = (
                parent_indent + len(item_marker),
                parent_marker[-buffer.max_indent :] + item_marker,
            )
        elif tag in _INDENTED_TAGS:
            buffer.indent += 2
        is_grid = tag == "table" and context.n_tables < context.limits.aligned_nesting
        yield from (_render_table if is_grid else _render_children)(element, context)
        buffer.end_block(needs_blank_line)
        buffer.indent, buffer.marker = parent_indent, buffer.marker and parent_marker


def _render_table(table: Element, context: _RenderContext) -> Iterator:
    """Render captions and other content outside cells first, then the header, body and footer as one grid."""
    row_groups = _find_children_by_tag(table, ROW_GROUP_TAGS)
    limits = context.limits
    non_row_content = Element("div")
    non_row_content.children = [
        child
        for child in table.children
        if isinstance(child, str) or child.tag not in ROW_GROUP_TAGS
    ]
    yield _render_element(non_row_content, context)

    grid: list[list[_Cell]] = []
    row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
    for group, group_context in _iter_displayed_elements(
        row_groups, context._replace(numbering=None, n_tables=context.n_tables + 1)
    ):
        rowspan_ends: dict[int, int] = {}
        for row_index, (row, row_context) in enumerate(
            _iter_displayed_elements(group.children, group_context)
        ):
            cells, column = [], 0
            for cell, cell_context in _iter_displayed_elements(
                row.children, row_context
            ):
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                attributes = cell.attributes()
                buffer = _TextBuffer(limits.indent)
                colspan = max(
                    1,
                    min(
                        _parse_int(attributes.get("colspan"), 1),
                        limits.aligned_columns - column,
                    ),
                )
                rowspan = _parse_int(attributes.get("rowspan"), 1) or len(
                    group.children
                )
                if column < limits.aligned_columns:
                    rowspan_ends.update(
                        dict.fromkeys(
                            range(column, column + colspan), row_index + rowspan
                        )
                    )
                yield _render_children(cell, cell_context._replace(flow=buffer))
                cells.append(_Cell(column, colspan, buffer.finish()))
                column += colspan
            grid.append([cell for cell in cells if cell.lines])
    context.flow.write_verbatim("\n".join(_align_grid(grid, limits)))


def _align_grid(grid: list[list[_Cell]], limits: LayoutLimits) -> Iterator[str]:
    cells = sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.n_columns
    )
    widths = [0] * limits.aligned_columns
    for column, colspan, lines in cells:
        if column < limits.aligned_columns:
            required_width = (
                min(max(map(_display_width, lines)), limits.column_width) + COLUMN_GAP
            )
            widths[column + colspan - 1] += max(
                0, required_width - sum(widths[column : column + colspan])
            )
    column_offsets = [0, *accumulate(widths)]
    for row in grid:
        line_index = 0
        while row := [cell for cell in row if len(cell.lines) > line_index]:
            parts, line_width = [], 0
            for column, _, lines in row:
                padding = max(
                    column_offsets[min(column, limits.aligned_columns)] - line_width,
                    COLUMN_GAP if parts else 0,
                )
                parts += [" " * padding, lines[line_index]]
                line_width += padding + _display_width(lines[line_index])
            yield "".join(parts)
            line_index += 1


def _iter_displayed_elements(
    elements: list[Element], context: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    for element in elements:
        display, child_context = _resolve_style(element, context)
        if display != "none":
            yield element, child_context


def _find_children_by_tag(parent: Element, tags) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _format_list_number(number: int, style: str) -> str:
    """Format a number as letters or Roman numerals according to the list type, falling back to decimal."""
    numeral = ""
    if style in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(string.ascii_lowercase))
            numeral = string.ascii_lowercase[letter_index] + numeral
    elif style in ("i", "I") and 0 < number < 4000:
        for place, digit in enumerate(reversed(str(number))):
            numeral = (
                "".join(
                    "ivxlcdm"[2 * place + int(offset)]
                    for offset in _ROMAN_DIGITS[int(digit)]
                )
                + numeral
            )
    return (numeral.upper() if style.isupper() else numeral) or str(number)


def _parse_int(text: str | None, default: int) -> int:
    match = re.match(r"\s*([+-]?[0-9]{1,9})", text) if text else None
    return int(match[1]) if match else default
