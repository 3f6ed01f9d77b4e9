"""Extract visible text from HTML with a text-browser layout: separated blocks, list markers and aligned table cells.

Spark tokenizes each page into tags and text. A UDF then builds the element tree, inferring the tags that HTML allows
authors to omit, and renders it. Neither step is recursive, so any nesting depth is safe.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the parsing rules and default style sheet of the HTML standard.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio canvas datalist head object rp select svg template video"
)
_HIDDEN_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|title"
_HEAD_TAGS = _name_set("base link meta template")
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_LISTS = _name_set("menu ol ul")
_PREFORMATTED = _name_set("pre textarea")
_CELLS = _name_set("td th")
_ROW_GROUPS = _name_set("tbody tfoot thead")
_TABLE_PARTS = _CELLS | _ROW_GROUPS | {"caption", "colgroup", "tr"}
_PARAGRAPHS = _HEADINGS | _LISTS | _name_set("blockquote dl figure hr p pre table")
_BLOCKS = _PARAGRAPHS | _name_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header legend li "
    "main nav section summary"
)
_TABLE_SCOPE = _name_set("table template")
_SCOPE = _TABLE_SCOPE | _CELLS | _name_set("button caption object")
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | _LISTS),
    "a": ({"a"}, _SCOPE | _BLOCKS),
    "tr": (_TABLE_PARTS - _ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(_HEADINGS, (_HEADINGS, _SCOPE | _BLOCKS - _HEADINGS)),
    **dict.fromkeys(_CELLS, (_TABLE_PARTS - _ROW_GROUPS - {"tr"}, _TABLE_SCOPE)),
    **dict.fromkeys(_ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}
# How values of the CSS display, visibility and white-space properties affect the rendered text.
_BLOCK_DISPLAYS = _name_set("block flex flow-root grid list-item table table-row")
_IS_VISIBLE = {"visible": True, "hidden": False, "collapse": False}
_PRESERVES_WHITESPACE = {
    "normal": False,
    "nowrap": False,
    "pre": True,
    "pre-wrap": True,
    "break-spaces": True,
}
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>?"""
# Comments, declarations and hidden raw text match outside the extracted capture group, so they produce empty tokens.
_TOKEN = (
    rf"(?is)<!--(?:-?>|.*?(?:--!?>|\z))|<[!?][^>]*+>?"
    rf"|<(?=({_HIDDEN_RAW_TEXT_TAGS})[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\z)"
    rf"|(<textarea(?=[\s/>]){_TAG_REST}.*?(?=</textarea|\z)|</?[a-z]{_TAG_REST}|<?[^<]++|<)"
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*)({_TAG_REST})")
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?"""
)
_DECLARATION = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([a-z-]++)")
# Truncate to eight digits, which already exceeds the maximum code point. Python rejects integers with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
# Cap padding and indentation to keep the output size proportional to the input. Text is never truncated.
_MAX_PADDING = 80


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of the ``html`` column.

    The head, scripts, styles, comments, and content hidden by attributes or inline styles are excluded; style sheets
    are ignored. Whitespace is collapsed unless ``pre`` or an inline style preserves it. Block elements, by tag or by
    inline style, start a new line, and paragraphs, headings, lists and tables are surrounded by blank lines. List items
    get a dash, number, letter or Roman numeral, depending on the list type. Cells are padded to their column's width.

    Null HTML returns null, and a page with no visible text returns an empty string. Malformed markup is repaired,
    never rejected. Each row is rendered in full, independently of other rows.
    Empty input returns an empty DataFrame. An existing column with the output name is replaced.
    """

    @arrow_udf("string")
    def render(token_lists: pa.Array) -> pa.Array:
        texts = (
            (
                _render(_TreeBuilder(tokens.values.to_pylist()).root)
                if tokens.is_valid
                else None
            )
            for tokens in token_lists
        )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", render(regexp_extract_all("html", lit(_TOKEN), 2)))


class _Element:
    def __init__(
        self, name: str, attributes: dict[str, str], parent: "_Element | None" = None
    ):
        self.name = name
        self.attributes = attributes
        self.children = []
        style = (
            dict(_DECLARATION.findall(attributes["style"].lower()))
            if "style" in attributes
            else {}
        )
        in_closed_details = parent and parent.is_folded and name != "summary"
        hidden = "hidden" in attributes or name == "dialog" and "open" not in attributes
        self.displayed = not (
            name in _HIDDEN_TAGS
            or hidden
            or in_closed_details
            or style.get("display") == "none"
        )
        self.is_block = name in _BLOCKS or style.get("display") in _BLOCK_DISPLAYS
        self.is_folded = name == "details" and "open" not in attributes
        self.visible = _IS_VISIBLE.get(
            style.get("visibility"), not parent or parent.visible
        )
        preformatted = name in _PREFORMATTED or bool(parent and parent.preformatted)
        self.preformatted = _PRESERVES_WHITESPACE.get(
            style.get("white-space"), preformatted
        )

    def number(self, attribute: str, default: int) -> int:
        digits = re.match(r"\s*-?[0-9]{1,18}", self.attributes.get(attribute, ""))
        return int(digits[0]) if digits else default


class _TreeBuilder:
    """Builds a page's element tree. Non-displayed elements are parsed normally but not attached to the tree."""

    def __init__(self, tokens: Iterable[str]):
        self.root = _Element("", {})
        self._open = [self.root]
        self._depths = defaultdict(list)
        for token in filter(None, tokens):
            tag = _TAG.match(token)
            if tag and tag[1]:
                self._end_tag(tag[2].lower())
            elif tag:
                self._start_tag(tag[2].lower(), tag[3])
            if text := token[tag.end() :] if tag else token:
                self._text(text)

    def _text(self, text: str) -> None:
        if self._open[-1].name == "head" and not text.isspace():
            self._pop()
        parent = self._open[-1]
        if parent.preformatted:
            text = re.sub(r"\r\n?", "\n", text)
        if parent.name in _PREFORMATTED and not parent.children:
            text = text.removeprefix("\n")
        if parent.visible and not parent.is_folded:
            parent.children.append(
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def _start_tag(self, name: str, raw_attributes: str) -> None:
        if self._open[-1].name == "head" and name not in _HEAD_TAGS:
            self._pop()
        if (
            name in _TABLE_PARTS
            and "table" not in self._depths
            or name in ("html", "body")
            and name in self._depths
        ):
            return
        if name in _BLOCKS:
            self._close({"p", "svg"}, _SCOPE)
        while name in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[name]):
            pass
        if name in _CELLS and self._innermost({"tr"}) < self._innermost({"table"}):
            self._push("tr", {})
        self._push(
            name,
            {
                key.lower(): "".join(values)
                for key, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
            },
        )
        if (
            name in _VOID_TAGS
            or raw_attributes.endswith("/>")
            and self._innermost({"math", "svg"})
        ):
            self._pop()

    def _end_tag(self, name: str) -> None:
        if name in ("body", "html"):
            return
        if name == self._open[-1].name:
            self._pop()
        elif name in _TABLE_PARTS or name in _TABLE_SCOPE:
            self._close({name}, _TABLE_SCOPE)
        elif name in _BLOCKS or name in _HIDDEN_TAGS or name in _SCOPE:
            if (
                not self._close(_HEADINGS if name in _HEADINGS else {name}, _SCOPE)
                and name == "p"
            ):
                self._start_tag("hr", "")
        elif name == "br":
            self._start_tag(name, "")
        else:
            self._close({name}, _SCOPE | _BLOCKS)

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            (self._depths[name][-1] for name in self._depths.keys() & names), default=0
        )

    def _close(self, names: Iterable[str], scope_boundaries: Iterable[str]) -> bool:
        """Close the innermost open element in ``names``, along with its open descendants.

        Return False without closing anything if there is none, or if one of ``scope_boundaries`` is open inside it.
        """
        depth = self._innermost(names)
        if not depth or depth < self._innermost(scope_boundaries):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _push(self, name: str, attributes: dict[str, str]) -> None:
        element = _Element(name, attributes, self._open[-1])
        if element.displayed:
            self._open[-1].children.append(element)
        self._depths[name].append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        name = self._open.pop().name
        self._depths[name].pop()
        if not self._depths[name]:
            del self._depths[name]


class _TextWriter:
    """Text buffer that defers line breaks and spaces until more text follows, to merge them and avoid trailing ones."""

    def __init__(self):
        self.parts, self.indent, self.marker = [], 0, ""
        self.n_breaks, self.spaced = 0, False

    def separate(self, n_breaks: int) -> None:
        if not self.marker:
            self.n_breaks = max(self.n_breaks, n_breaks)

    def write_collapsed(self, text: str) -> None:
        text = _WHITESPACE.sub(" ", text)
        self.spaced |= text.startswith(" ")
        self.write(text.strip(" "))
        self.spaced |= text.endswith(" ")

    def write(self, text: str) -> None:
        for line_idx, line in enumerate(text.split("\n")):
            self.n_breaks += line_idx > 0
            if not line:
                continue
            if self.n_breaks or not self.parts:
                margin = self.marker.rjust(min(self.indent, _MAX_PADDING))
                self.parts.append("\n" * self.n_breaks * bool(self.parts) + margin)
            elif self.spaced:
                self.parts.append(" ")
            self.parts.append(line)
            self.n_breaks, self.spaced, self.marker = 0, False, ""


class _ListMarkers:
    """Generates the bullet or number for each successive list item."""

    def __init__(self, element: _Element):
        self._style = (
            element.attributes.get("type", "1") if element.name == "ol" else None
        )
        self._step, default_start = 1, 1
        if "reversed" in element.attributes:
            self._step = -1
            default_start = sum(
                isinstance(child, _Element) and child.name == "li"
                for child in element.children
            )
        self._number = element.number("start", default_start) - self._step

    def of(self, item: _Element) -> str:
        if self._style is None:
            return "- "
        self._number = item.number("value", self._number + self._step)
        return f"{_format_numeral(self._number, self._style)}. "


def _format_numeral(number: int, style: str) -> str:
    """Format a number as letters (``a``, ``A``) or Roman numerals (``i``, ``I``), falling back to decimal digits."""
    text, remaining = "", number
    if style in ("a", "A"):
        while remaining > 0:
            remaining, letter_idx = divmod(remaining - 1, len(ascii_lowercase))
            text = ascii_lowercase[letter_idx] + text
    elif style in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            text = text + symbol * (remaining // value)
            remaining = remaining % value
    return (text.upper() if style.isupper() else text) or str(number)


def _render(root: _Element) -> str:
    writer = _TextWriter()
    stack = [_render_element(root, writer, _ListMarkers(root), [])]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(_render_element(*child_args))
        else:
            stack.pop()
    return "".join(writer.parts).replace("\xa0", " ")


def _render_element(
    element: _Element, writer: _TextWriter, markers: _ListMarkers, rows: list
) -> Iterable[tuple]:
    """Render one element, yielding the arguments for each child element in document order instead of recursing.

    ``markers`` belongs to the enclosing list, and ``rows`` collects the cells of the enclosing table. Text inside a
    table but outside any cell is rendered before the table, as in a browser.
    """
    name = element.name
    indent = 2 * (element.name in ("blockquote", "dd"))
    n_breaks = element.is_block + (
        name in _PARAGRAPHS and not (name in _LISTS and writer.indent)
    )
    writer.separate(n_breaks)
    if name == "br":
        writer.n_breaks += 1
    elif name in _LISTS:
        markers = _ListMarkers(element)
    elif name == "li":
        writer.marker = markers.of(element)
        indent = len(writer.marker)
    elif name == "table":
        rows = []
    elif name == "tr":
        rows.append([])
    elif name in _CELLS:
        writer = _TextWriter()
        rows[-1].append(
            (
                writer.parts,
                max(element.number("colspan", 1), 1),
                max(element.number("rowspan", 1), 1),
            )
        )
    writer.indent += indent
    for child in element.children:
        if isinstance(child, _Element):
            yield child, writer, markers, rows
        elif element.preformatted:
            writer.write(child)
        else:
            writer.write_collapsed(child)
    writer.indent -= indent
    if name == "li":
        writer.marker = ""
    elif name == "table":
        writer.separate(1)
        writer.write("\n".join(_align_columns(rows)))
    writer.separate(n_breaks)


def _align_columns(rows: list[list[tuple[list[str], int, int]]]) -> Iterable[str]:
    """Yield the lines of a table, with cells left-aligned and columns separated by two spaces."""
    positioned_rows, active_spans, widths_by_end_column = [], [], defaultdict(list)
    for row_idx, row in enumerate(rows):
        active_spans = sorted(
            (span for span in active_spans if span[2] > row_idx), reverse=True
        )
        pending_spans, column, cells = list(active_spans), 0, []
        for parts, colspan, rowspan in row:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            lines = [line for line in "".join(parts).split("\n") if line]
            cells.append((column, lines))
            widths_by_end_column[column + colspan].append(
                (column, min(max(map(len, lines), default=-2), _MAX_PADDING) + 2)
            )
            active_spans.append((column, column + colspan, row_idx + rowspan))
            column += colspan
        positioned_rows.append(cells)
    column_offsets, offset = {0: 0}, 0
    for end_column in sorted(widths_by_end_column):
        column_offsets[end_column] = offset = max(
            offset,
            *[
                column_offsets[column] + width
                for column, width in widths_by_end_column[end_column]
            ],
        )
    for cells in positioned_rows:
        row_lines = defaultdict(str)
        for column, lines in cells:
            for line_idx, line in enumerate(lines):
                row_lines[line_idx] = (
                    row_lines[line_idx] and row_lines[line_idx] + "  "
                ).ljust(column_offsets[column]) + line
        yield from row_lines.values()
