"""Build request bodies in ``application/x-www-form-urlencoded`` format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    concat_ws,
    lit,
    transform,
    url_encode,
)


def encode_form_pairs(name: str, values: Column | Sequence) -> Column:
    """Return an array with one URL-encoded ``name=value`` pair per non-null value, preserving order."""
    prefix = concat(url_encode(lit(name)), lit("="))

    def encode_pair(value: Column) -> Column:
        return concat(prefix, url_encode(value.cast("string")))

    if isinstance(values, Column):
        return transform(array_compact(values), encode_pair)
    return array(*[encode_pair(lit(value)) for value in values if value is not None])


def build_form_body(*pairs: Column) -> Column:
    """Concatenate arrays of encoded pairs into a request body."""
    return concat_ws("&", *pairs)
