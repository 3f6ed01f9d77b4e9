"""HTML tables as rectangular grids of text, computed with native expressions.

A document passes through three steps: :func:`table_bodies` cuts it into tables, :func:`table_rows` cuts a table
into rows, and :func:`table_grid` lays the rows' cells out. Jobs that only count rows stop after the second.
End tags may be omitted throughout, because every piece simply runs up to the next tag that would end it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    instr,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from civicframe.functions.arrays import let, scan, skip
from civicframe.functions.markup import (
    ANY_MARKUP,
    ATTRIBUTE,
    ATTRIBUTES,
    NAME_END,
    decode_text_entities,
)

_POSITIONS_PER_BLOCK = 256
# A cell covers the columns from start up to end, and this many rows from the current one down.
_CELLS = "array<struct<start: bigint, end: bigint, height: double, text: string>>"

# Patterns over raw markup. In a table tag, the four groups spell the tag with no attributes but its spans; in any
# other markup they are empty. The commonest tags need no reducing and are passed over.
_SPAN_VALUE = r"""\s*+=\s*+(?:\d++(?![^\s>])|"\s*+\d++\s*+"|'\s*+\d++\s*+')"""
_TABLE_TAG_NAME = rf"/?t(?:[dr]|able|body|head|foot|h){NAME_END}(?={ATTRIBUTES}>)(?<=(<[/a-z]{{2,6}}))"
_TABLE_TAG_REST = rf"(?:\s*+(colspan{_SPAN_VALUE})|\s*+(rowspan{_SPAN_VALUE})|{ATTRIBUTE})*+[\s/]*+(>)"
_MARKUP_TO_NORMALIZE = (
    rf"<(?!/?t[dr]>)(?is)(?:{_TABLE_TAG_NAME}{_TABLE_TAG_REST}|{ANY_MARKUP})"
)
_PLAIN_CELL_BOUNDARY = r"""<(?i)/td>\s*+<td(?:\s++(?!colspan|rowspan)[\w-]++=(?:"[^"<>]*+"|'[^'<>]*+'|\w++))*+>"""

# Patterns over reduced markup, where every tag is a table tag and one control character can stand for ``<td>``.
_CELL_DELIMITER = "\N{INFORMATION SEPARATOR ONE}"
_BEFORE_TABLE_TAG = r"<(?i)(?=/?table)"
_ROW_BOUNDARY = r"<(?i)/?t(?:r|body|head|foot)[^>]*+>"
_ROW_OR_CELL_TAG = rf"{_CELL_DELIMITER}|<(?i)/?t[^>]*+>"
_CELL_START = rf"(?:{_CELL_DELIMITER}|<(?i)t[dh][^>]*+>)"

# A cell's text without the blanks around it. A "<" that starts no tag is text.
_WHITESPACE_CHARS = " \t\n\v\f\r\xa0"
_CELL_CHAR = rf"[^<{_CELL_DELIMITER}]"
_CELL_TEXT = rf"{_CELL_START}[\s\xa0]*+((?:{_CELL_CHAR}*+<(?!/?[tT]))*+(?:{_CELL_CHAR}*[^<{_CELL_DELIMITER}\s\xa0])?)"

# Most rows only need splitting at the marks: they hold figures and words, but no tag, entity or blank to trim.
_PLAIN_TEXT = rf"[0-9{_CELL_DELIMITER}]++|[^<&\s\xa0]++|(?<![>{_CELL_DELIMITER}]) (?![<{_CELL_DELIMITER}])"
_PLAIN_ROW = rf"\A\s*+<(?i)td>((?:{_PLAIN_TEXT})++)</td>\s*+\z"


def extract_table_bodies(html: Column) -> Column:
    """The markup of each table, in the order of the start tags, reduced to row and cell tags and text.

    A nested table is an element of its own, and its text also stays in the tables around it.
    """
    reduced = regexp_replace(
        let(_compact_cell_boundaries(html), _escape_stray_brackets),
        _MARKUP_TO_NORMALIZE,
        "$1$2$3$4",
    )
    return let(skip(split(reduced, _BEFORE_TABLE_TAG), 1), _segments_to_bodies)


def _compact_cell_boundaries(html: Column) -> Column:
    """Shorten the document by replacing its usual boundary between two cells with the cell mark.

    Generated tables repeat one such boundary, which makes up most of their bytes. Replacing it literally is far
    cheaper than letting each of the later patterns step through it.
    """
    escaped = replace(html, lit(_CELL_DELIMITER), lit(f"&#{ord(_CELL_DELIMITER)};"))
    unmarked = when(html.contains(_CELL_DELIMITER), escaped).otherwise(html)
    return replace(
        unmarked, regexp_extract(html, _PLAIN_CELL_BOUNDARY, 0), lit(_CELL_DELIMITER)
    )


def _escape_stray_brackets(html: Column) -> Column:
    """Escape each ``<`` that is text, but would start a tag once the markup after it is gone."""
    has_any = html.contains("<<") | html.contains("</<")
    return when(has_any, regexp_replace(html, "<(?=/?<)", "&lt;")).otherwise(html)


def _segments_to_bodies(segments: Column) -> Column:
    """A segment runs from one table tag to the next. Unless tables nest, one that opens a table is its whole body."""
    opens_inside = zip_with(
        segments,
        skip(segments, 1),
        lambda one, following: _is_table_start(one) & _is_table_start(following),
    )
    depths = scan(
        segments,
        lit(0),
        lambda depth, one: greatest(
            depth + 2 * _is_table_start(one).cast("int") - 1, lit(0)
        ),
    )
    untangled = let(depths, lambda known: _extract_nested_bodies(segments, known))
    return when(array_contains(opens_inside, True), untangled).otherwise(
        F.filter(segments, _is_table_start)
    )


def _is_table_start(segment: Column) -> Column:
    return ~segment.startswith("/")


def _extract_nested_bodies(segments: Column, depths: Column) -> Column:
    """The bodies, given how many tables are open in each segment. Sorted by depth, an end tag follows its start tag."""

    def tag(segment: Column, index: Column) -> Column:
        depth = when(_is_table_start(segment), get(depths, index)).otherwise(
            get(depths, index - 1)
        )
        return struct(
            depth.alias("depth"),
            index.alias("index"),
            _is_table_start(segment).alias("opens"),
        )

    def table(start: Column, following: Column) -> Column:
        def content(index: Column) -> Column:
            rest = substr(get(segments, index), instr(get(segments, index), ">") + 1)
            is_own = get(depths, index) == start["depth"]
            return when(is_own, rest).otherwise(
                regexp_replace(rest, _ROW_OR_CELL_TAG, "")
            )

        end = when(following["depth"] == start["depth"], following["index"]).otherwise(
            array_size(segments)
        )
        body = array_join(transform(sequence(start["index"], end - 1), content), "")
        return when(start["opens"], struct(start["index"], body.alias("body")))

    tables = let(
        sort_array(transform(segments, tag)),
        lambda tags: zip_with(tags, skip(tags, 1), table),
    )
    return sort_array(F.filter(tables, isnotnull))["body"]


def table_rows(body: Column) -> Column:
    """The markup of each row of one of :func:`table_bodies`, without rows that have no cells."""
    return F.filter(split(body, _ROW_BOUNDARY), lambda row: row.rlike(_CELL_START))


def first_row_number(rows: Column) -> Column:
    """0 if the first of :func:`table_rows` is a heading made only of ``th`` cells, otherwise 1."""
    return get(rows, 0).rlike(f"{_CELL_DELIMITER}|<(?i)td").cast("int")


def table_grid(rows: Column) -> Column:
    """:func:`table_rows` as equally long arrays of trimmed, decoded cell texts.

    A cell with ``colspan`` or ``rowspan`` fills every position that it covers. Unfilled positions are null.
    """

    def filled(layout: Column, width: Column) -> Column:
        def whole(row: Column) -> Column:
            in_blocks = flatten(
                transform(
                    block_starts(width),
                    lambda first: expand_row_block(row, first, width),
                )
            )
            return when(array_size(row["texts"]) == width, row["texts"]).otherwise(
                in_blocks
            )

        return transform(layout, whole)

    return let(
        table_layout(rows),
        lambda layout: let(table_width(layout), lambda width: filled(layout, width)),
    )


def table_layout(rows: Column) -> Column:
    """Where the cells of :func:`table_rows` lie, in a form whose size does not depend on how wide they are.

    A row that no span touches has just its ``texts``. Any other has ``cells``, those from the rows above first.
    """

    def with_rowspans(own: Column) -> Column:
        has_rowspan = exists(own, lambda row: array_max(row["cells"]["height"]) > 1)
        return when(has_rowspan, scan(own, _row(), _apply_rowspans)).otherwise(own)

    return let(transform(rows, _parse_row_cells), with_rowspans)


def table_width(layout: Column) -> Column:
    """The number of columns of a :func:`table_layout`."""
    widths = transform(
        layout,
        lambda row: coalesce(array_size(row["texts"]), array_max(row["cells"]["end"])),
    )
    return array_max(widths)


def block_starts(width: Column) -> Column:
    """The first column, from 0, of each of the blocks in which a row is filled in."""
    return sequence(lit(0), width - 1, lit(_POSITIONS_PER_BLOCK))


def expand_row_block(row: Column, first: Column, width: Column) -> Column:
    """The texts at one block of positions in a row of a layout. Where cells overlap, the upper one shows."""
    end = least(first + _POSITIONS_PER_BLOCK, width)

    def texts(near: Column) -> Column:
        def text_at(position: Column) -> Column:
            covering = F.filter(
                near,
                lambda cell: (cell["start"] <= position) & (position < cell["end"]),
            )
            return coalesce(
                get(row["texts"], position.try_cast("int")), get(covering, 0)["text"]
            )

        return transform(sequence(first, end - 1), text_at)

    return let(
        F.filter(
            row["cells"], lambda cell: (cell["start"] < end) & (first < cell["end"])
        ),
        texts,
    )


def _row(texts: Column | None = None, cells: Column | None = None) -> Column:
    return struct(
        lit(texts).cast("array<string>").alias("texts"),
        lit(cells).cast(_CELLS).alias("cells"),
    )


def _parse_row_cells(row: Column) -> Column:
    def spans(attribute: str) -> Column:
        digits = regexp_extract_all(
            row, lit(rf"{_CELL_DELIMITER}|<(?i)t[dh](?:[^>]*{attribute}\D++(\d++))?"), 1
        )
        return transform(
            digits, lambda text: greatest(concat(lit("0"), text).cast("double"), lit(1))
        )

    def after(left: Column, cell: Column) -> Column:
        return _cell_struct(
            left["end"],
            left["end"] + cell["width"].cast("bigint"),
            cell["height"],
            cell["text"],
        )

    def laid_out(texts: Column) -> Column:
        sized = arrays_zip(
            texts.alias("text"),
            spans("colspan").alias("width"),
            spans("rowspan").alias("height"),
        )
        cells = scan(sized, _cell_struct(lit(0), lit(0), lit(1.0), lit("")), after)
        return when(row.rlike("(?i)span"), _row(cells=cells)).otherwise(_row(texts))

    def decoded(text: Column) -> Column:
        return btrim(decode_text_entities(text), lit(_WHITESPACE_CHARS))

    general = let(
        transform(regexp_extract_all(row, lit(_CELL_TEXT), 1), decoded), laid_out
    )
    return let(
        regexp_extract(row, _PLAIN_ROW, 1),
        lambda plain: when(plain == "", general).otherwise(
            _row(split(plain, _CELL_DELIMITER))
        ),
    )


def _cell_struct(start: Column, end: Column, height: Column, text: Column) -> Column:
    ends = start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    return struct(*ends, height.alias("height"), text.alias("text"))


def _apply_rowspans(above: Column, row: Column) -> Column:
    """A row with the cells that reach down into it, each of which pushes aside the own cells that would start in it."""

    def make_room(own: Column, upper: Column) -> Column:
        def pushed(shift: Column) -> Column:
            def moved(cell: Column) -> Column:
                aside = _cell_struct(
                    cell["start"] + shift,
                    cell["end"] + shift,
                    cell["height"],
                    cell["text"],
                )
                return when(
                    (cell["start"] >= upper["start"]) & (shift > 0), aside
                ).otherwise(cell)

            return transform(own, moved)

        return let(
            upper["end"]
            - array_min(F.filter(own["start"], lambda start: start >= upper["start"])),
            pushed,
        )

    def joined(uppers: Column) -> Column:
        single = transform(
            row["texts"],
            lambda text, index: _cell_struct(index, index + 1, lit(1.0), text),
        )
        own = aggregate(sort_array(uppers), coalesce(row["cells"], single), make_room)
        return when(array_size(uppers) > 0, _row(cells=concat(uppers, own))).otherwise(
            row
        )

    tall = F.filter(above["cells"], lambda cell: cell["height"] > 1)
    return let(
        transform(tall, lambda cell: cell.withField("height", cell["height"] - 1)),
        joined,
    )
