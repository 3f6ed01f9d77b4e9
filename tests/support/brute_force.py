"""Reference implementations of the parsing rules, using only the standard library and sharing no code with the jobs."""

import csv
import io
import math
import re
import unicodedata
from datetime import date
from html.parser import HTMLParser
from itertools import product

MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
SUBTOTALS = ("Delitos de mayor connotación social", "Incivilidades")
WHITE_SPACE = " \t\n\v\f\r"


def plain(text):
    if text is None or not set(text.strip(WHITE_SPACE)) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def whole(text):
    number = plain(text)
    return (
        int(number)
        if number is not None and number.is_integer() and abs(number) < 2**53
        else None
    )


def year(text):
    number = whole(text)
    return number if number is not None and -(2**31) <= number < 2**31 else None


def comma(text):
    match = re.search(
        r"-?(?:\d[\d.]*(?:,\d*)?|,\d+)(?:[eE][+-]?\d+)?", text or "", re.ASCII
    )
    return plain(match[0].replace(".", "").replace(",", ".")) if match else None


def month(label):
    month_numbers = {
        text: number
        for number, name in enumerate(MONTHS, 1)
        for text in (name, f"{number}", f"{number:02}")
    }
    return month_numbers.get((label or "").lower())


def classify_treatment(label):
    is_recovery_label = label in (
        "Compostaje",
        "Preparación para reutilización",
        "Reciclaje",
        "Valorización",
    )
    return (
        "Valorización"
        if is_recovery_label or "Recicl" in (label or "") or "recicl" in (label or "")
        else "Eliminación"
    )


def fold(text):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return re.sub(f"[{WHITE_SPACE}]+", " ", unaccented.lower()).strip(" ")


def edit_distance(left, right, limit=2):
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return limit + 1
    first_mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right))
    if limit == 0:
        return 1
    return 1 + min(
        edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], limit - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


class _DocumentParser(HTMLParser):
    """Collects anchor hrefs and tables. A table is a list of rows; each cell is a dict of attributes, tag and text."""

    def __init__(self, html):
        super().__init__()
        self.hrefs, self.tables, self._open = [], [], []
        self.feed(html or "")
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(
                next((value or "" for name, value in attrs if name == "href"), None)
            )
        elif tag == "table":
            self.tables.append([[]])
            self._open.append({"rows": self.tables[-1], "cell": None})
        elif self._open and tag in ("td", "th"):
            self._open[-1]["cell"] = dict(attrs) | {"tag": tag, "text": ""}
            self._open[-1]["rows"][-1].append(self._open[-1]["cell"])
        else:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            self._open[-1]["cell"] = None
            if tag not in ("td", "th"):
                self._open[-1]["rows"].append([])

    def handle_data(self, data):
        for table in self._open:
            if table["cell"] and self.cdata_elem != "script":
                table["cell"]["text"] += data


def hrefs(html):
    return _DocumentParser(html).hrefs


def parse_table_grids(html):
    """Parse each HTML table into a dict mapping row numbers to cell values."""
    return [
        _build_grid([row for row in table if row])
        for table in _DocumentParser(html).tables
    ]


def _build_grid(rows):
    grid = {}
    for row_idx, row in enumerate(rows):
        col_idx = 0
        for cell in row:
            while (row_idx, col_idx) in grid:
                col_idx += 1
            height, width = (
                _parse_span(cell.get(name)) for name in ("rowspan", "colspan")
            )
            for position in product(
                range(row_idx, min(row_idx + height, len(rows))),
                range(col_idx, col_idx + width),
            ):
                grid.setdefault(position, cell["text"].strip(WHITE_SPACE + "\xa0"))
            col_idx += width
    width = max((column + 1 for _, column in grid), default=0)
    first_row_no = 0 if rows and all(cell["tag"] == "th" for cell in rows[0]) else 1
    return {
        first_row_no
        + row_idx: [grid.get((row_idx, col_idx)) for col_idx in range(width)]
        for row_idx in range(len(rows))
    }


def _parse_span(text):
    return max(int(text), 1) if re.fullmatch(r"\s*[0-9]+\s*", text or "") else 1


def crosstab(html):
    """Return a report's header cells and body rows, or None if it has no usable table."""
    grid = (parse_table_grids(html) or [{}])[0]
    body = [cells for row_no, cells in grid.items() if row_no > 2]
    return (grid[2][1:], body) if body else None


def facts(report_year, table):
    """Unpivot a crosstab into (fecha, delito, delito_n) tuples in report order."""
    header, body = table
    dates = [
        (
            date(report_year, month(label), 1)
            if month(label) and 1 <= report_year <= 9999
            else None
        )
        for label in header
    ]
    offences = [
        cells for cells in body if cells[0] is not None and cells[0] not in SUBTOTALS
    ]
    return [
        (month_start, cells[0], plain(value))
        for cells in offences
        for month_start, value in zip(dates, cells[1:])
    ]


def decode(content):
    """Decode bytes as UTF-8, falling back to Latin-1, and return (encoding, text)."""
    try:
        return "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "ISO-8859-1", content.decode("latin-1")


def parse_csv_records(text):
    """Parse CSV text into lists of trimmed fields, starting with the header."""
    # Mask lone carriage returns, which the csv module would treat as record terminators.
    masked_text = re.sub("\r(?!\n)", "\U0010fffd", text)
    records = csv.reader(io.StringIO(masked_text, newline="\n"), delimiter=";")
    return [
        [field.replace("\U0010fffd", "\r").strip(" \t") for field in record]
        for record in records
        if record
    ]


def parse_csv_columns(content, columns):
    """Return the values of the requested columns for each data record."""
    header, *records = parse_csv_records(decode(content)[1]) or [[]]
    rows = [
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in records
    ]
    return [
        tuple(
            None if row.get(name) in ("", "NA") else row.get(name) for name in columns
        )
        for row in rows
    ]
