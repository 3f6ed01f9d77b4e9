"""Text trimming, missing-value handling and normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

MISSING = "NA"


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def field_value(text: Column) -> Column:
    """Trim a manually entered field, returning null if the result is empty or ``NA``."""
    trimmed = trim_blanks(text)
    return when(~trimmed.isin("", MISSING), trimmed)


def fold(text: Column) -> Column:
    """Strip accents, lowercase and normalize whitespace so that variants of a name compare equal.

    Spark has no Unicode decomposition, so that step runs in an Arrow UDF. Apply this to distinct values.
    """

    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = regexp_replace(arrow_udf(decompose, "string")(text), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))
