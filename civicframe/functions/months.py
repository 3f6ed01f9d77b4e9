"""Spanish month labels and calendar-month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    floor,
    lit,
    lower,
    make_date,
    pmod,
    when,
)

# Month names as spelled in reports and report requests.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
MONTH_NUMBERS = range(1, 13)


def month_number(label: Column) -> Column:
    """Parse a case-insensitive month name or a number (``3``, ``03``) as 1 to 12; return null for anything else."""
    position = array_position(lit([name.lower() for name in MONTH_NAMES]), lower(label))
    return when(label.rlike(r"\A(?:0?[1-9]|1[0-2])\z"), label.try_cast("int")).when(
        position > 0, position.cast("int")
    )


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the month is null or the year is outside 1 to 9999."""
    return when(year.between(1, 9999), make_date(year, month, lit(1)))


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def month_from_index(index: Column) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))
