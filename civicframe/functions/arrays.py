"""Small helpers for array-valued expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    concat,
    element_at,
    greatest,
    lit,
    sequence,
)

_MAX_SLICE_LENGTH = 2**30
_SCAN_FAN_OUT = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside array lambdas, so an expensive expression referenced there
    would be recomputed for every element. Aggregating over an empty array binds it without duplicating it.
    """
    return aggregate(F.array(), value, lambda acc, _: acc, body)


def skip(array: Column, count: Column | int) -> Column:
    """Drop the first ``count`` elements of the array."""
    return F.slice(array, count + 1, _MAX_SLICE_LENGTH)


def scan(
    array: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, returning the accumulator after each element.

    Spark copies the whole accumulator at every step, so appending all results to it would take quadratic time.
    Results are instead collected in small blocks, which are recursively combined into larger ones.
    """

    def scan_blocks(values: Column, seed: Column, block_size: int) -> Column:
        def append_element(acc: Column, element: Column) -> Column:
            return concat(acc, F.array(merge(element_at(acc, -1), element)))

        def append_block(acc: Column, start: Column) -> Column:
            state = element_at(acc, -1)
            child_size = block_size // _SCAN_FAN_OUT
            return concat(
                acc,
                let(
                    F.slice(values, start, block_size),
                    lambda xs: scan_blocks(xs, state, child_size),
                ),
            )

        if block_size == 1:
            return skip(aggregate(values, F.array(seed), append_element), 1)
        starts = sequence(lit(1), greatest(array_size(values), lit(1)), lit(block_size))
        return skip(aggregate(starts, F.array(seed), append_block), 1)

    return let(array, lambda values: scan_blocks(values, initial, _SCAN_FAN_OUT**2))


def int_array(values: Iterable[int]) -> Column:
    """Build an array literal of the distinct ``values``, which can be exploded to pair every row with each value."""
    return F.array(*map(lit, dict.fromkeys(values))).cast("array<int>")
