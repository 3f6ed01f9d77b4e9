"""Small sample inputs for the job tests. Names, codes and values are synthetic."""

from datetime import datetime, timedelta

COMMUNES = [
    (5602, "Algarrobo", 5, "Región de Valparaíso"),
    (13502, "Alhué", 13, "Región Metropolitana"),
    (13901, "Estación Central", 13, "Región Metropolitana"),
    (13902, "Buin", 13, "Región Metropolitana"),
]
WASTE_HEADER = "año;id_comuna;cantidad_toneladas;tratamiento_nivel_3"


def timestamp_at_minute(minute):
    """Return the timestamp ``minute`` minutes after a fixed ingestion start time."""
    return datetime(2024, 4, 1, 8) + timedelta(minutes=minute)


def report(*rows, header=("Enero", "Febrero")):
    """Build an HTML report with a title row, a header row and the given data rows."""
    lines = [
        "".join(f"<td>{cell}</td>" for cell in cells)
        for cells in [("", *header), *rows]
    ]
    return (
        '<table><tr><td colspan="2">Frecuencia</td></tr>'
        + "".join(f"<tr>{line}</tr>\n" for line in lines)
        + "</table>"
    )


def make_crime_report_row(fetch_id, html, code=13901, year=2022, at=None):
    """Build a ``crime_reports`` row. By default, the fetch timestamp increases with ``fetch_id``."""
    return (
        fetch_id,
        code,
        year,
        timestamp_at_minute(fetch_id if at is None else at),
        html,
    )


def make_waste_file_row(
    file_name, *records, header=WASTE_HEADER, encoding="utf-8", at=0
):
    """Build a ``waste_files`` row."""
    return (
        file_name,
        timestamp_at_minute(at),
        "".join(f"{line}\n" for line in (header, *records)).encode(encoding),
    )


def make_waste_record_row(
    record_id,
    at,
    tonnes="1",
    code="13902",
    year="2022",
    treatment="Reciclaje",
    site=1,
    declared=None,
):
    """Build a ``waste_records`` row."""
    return (
        record_id,
        timestamp_at_minute(at),
        year,
        code,
        "Buin",
        site,
        "Papel",
        tonnes,
        declared,
        treatment,
        None,
    )
