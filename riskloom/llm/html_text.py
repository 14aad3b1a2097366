"""Layout-aware text extraction: all visible text of a page, laid out roughly as a browser renders it."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from riskloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# Elements that browsers render with a margin, and elements whose whitespace they preserve.
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]+")
# Cells beyond these limits are rendered in full but not padded, which bounds the padding per cell.
MAX_ALIGNED_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64


def extract_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Extract the visible text of the ``html`` column into ``output``, replacing any column of that name.

    Blocks start on a new line and paragraphs are separated by a blank line. List items get markers and
    indentation, and table cells are padded into columns. The head, scripts, comments and elements hidden by an
    attribute or inline style are omitted. Null input returns null, and a page with no visible text returns an
    empty string. Malformed, truncated and deeply nested markup is parsed on a best-effort basis. Rows are
    processed independently, so ids, duplicate rows and empty input need no special handling.
    """

    @arrow_udf("string")
    def render_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            [render(page.as_py()) if page.is_valid else None for page in markup],
            pa.string(),
        )

    return pages.withColumn(output, render_udf(make_valid_utf8(html)))


def render(html: str) -> str:
    """Return the visible text of a single page."""
    return "\n".join(_render_lines(parse(html).children))


class _TextLayout:
    """Builds lines of text from left to right. Adjacent block margins collapse into the largest."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank_line_due = self.space_due = False

    def words(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self.space_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self.space_due = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self.new_line()
            if line:
                self._put(line)

    def new_line(self) -> None:
        line, self.line = "".join(self.line).replace("\xa0", " ").rstrip(), []
        if self.blank_line_due and self.lines and self.lines[-1] and line:
            self.lines.append("")
        if line or self.lines:
            self.lines.append(line)
        self.blank_line_due = False

    def edge(self, has_margin: bool) -> None:
        if self.line:
            self.new_line()
        self.blank_line_due |= has_margin

    def box(self, lines: list[str], marker: str = "") -> None:
        """Append pre-rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        for index, line in enumerate(lines):
            self.line = [" " * len(marker) if index else marker, line]
            self.new_line()

    def _put(self, text: str) -> None:
        self.line.append(f" {text}" if self.space_due and self.line else text)
        self.space_due = False


def _render_lines(
    nodes: list[Element | str], preformatted: bool = False, in_list_item: bool = False
) -> list[str]:
    layout = _TextLayout()
    _lay_out(nodes, layout, preformatted, in_list_item, None)
    layout.edge(False)
    while layout.lines and not layout.lines[-1]:
        layout.lines.pop()
    return layout.lines


class _ListNumbering:
    """Generates the item markers of an ordered list."""

    def __init__(self, ordered_list: Element):
        self.step = -1 if "reversed" in ordered_list.attributes else 1
        item_count = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in ordered_list.children
        )
        self.next = _parse_int_attribute(
            ordered_list, "start", item_count if self.step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.next)
        self.next = number + self.step
        return f"{number}. "


def _lay_out(
    nodes: list[Element | str],
    layout: _TextLayout,
    preformatted: bool,
    in_list_item: bool,
    numbering: _ListNumbering | None,
) -> None:
    for node in nodes:
        if isinstance(node, str):
            (layout.verbatim if preformatted else layout.words)(node)
            continue
        tag, children, preserve_whitespace = (
            node.tag,
            node.children,
            preformatted or node.tag in _PREFORMATTED_TAGS,
        )
        is_block = tag in BLOCK_TAGS or tag in ("caption", "option", "textarea")
        has_margin = tag in _PARAGRAPH_TAGS and not (in_list_item and tag in LIST_TAGS)
        if tag == "details" and "open" not in node.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        if is_block:
            layout.edge(has_margin)
        if tag == "br":
            layout.new_line()
        elif tag == "table":
            layout.box(_table(node, preformatted))
        elif tag == "li":
            layout.box(
                _render_lines(children, preformatted, True),
                numbering.marker(node) if numbering else "* ",
            )
        elif tag in _INDENTS:
            layout.box(_render_lines(children, preformatted), _INDENTS[tag])
        else:
            child_numbering = (
                _ListNumbering(node)
                if tag == "ol"
                else None if tag in LIST_TAGS else numbering
            )
            _lay_out(
                children, layout, preserve_whitespace, in_list_item, child_numbering
            )
        if is_block:
            layout.edge(has_margin)


def _table(table: Element, preformatted: bool) -> list[str]:
    """Render a table as lines. As in browsers, the caption and any content outside cells precede the rows."""
    non_cell_nodes: list[Element | str] = []
    grid, rowspan_ends = [], [0] * MAX_ALIGNED_COLUMNS
    for row_index, row in enumerate(_parts(table, {"tr"}, non_cell_nodes)):
        cells: list[list[str]] = []
        for cell in _parts(row, CELL_TAGS, non_cell_nodes):
            while (
                len(cells) < MAX_ALIGNED_COLUMNS
                and rowspan_ends[len(cells)] > row_index
            ):
                cells.append([])
            for column in range(
                len(cells),
                min(
                    len(cells) + max(_parse_int_attribute(cell, "colspan", 1), 1),
                    MAX_ALIGNED_COLUMNS,
                ),
            ):
                rowspan_ends[column] = row_index + max(
                    _parse_int_attribute(cell, "rowspan", 1), 1
                )
            cells.append(_render_lines(cell.children, preformatted))
        grid.append(cells)

    widths = [0] * MAX_ALIGNED_COLUMNS
    for cells in grid:
        for column, lines in enumerate(cells[:MAX_ALIGNED_COLUMNS]):
            widths[column] = min(
                max([widths[column], *map(_display_width, lines)]), MAX_ALIGNED_WIDTH
            )
    output_lines = _render_lines(non_cell_nodes, preformatted)
    for cells in grid:
        overflow = "  ".join(
            line for lines in cells[MAX_ALIGNED_COLUMNS:] for line in lines
        )
        for segments in zip_longest(
            *cells[:MAX_ALIGNED_COLUMNS], [overflow], fillvalue=""
        ):
            padded = (
                line + " " * (width - _display_width(line))
                for line, width in zip(segments, [*widths, 0])
            )
            output_lines.append("  ".join(padded).rstrip())
    return output_lines


def _parts(
    parent: Element, tags: set[str] | frozenset[str], unmatched: list[Element | str]
) -> Iterator[Element]:
    for child in parent.children:
        if isinstance(child, Element) and child.tag in tags:
            yield child
        elif isinstance(child, Element) and child.tag in ROW_GROUP_TAGS:
            yield from _parts(child, tags, unmatched)
        else:
            unmatched.append(child)


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
