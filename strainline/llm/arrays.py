"""Array column expressions that Spark does not provide natively."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def prefix_sums(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        num_blocks = F.ceil(F.size(values) / _BLOCK_SIZE).cast("int")
        return F.transform(
            indices(num_blocks),
            lambda i: F.slice(values, i * _BLOCK_SIZE + 1, _BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(block_sums, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks, offsets, lambda b, o: F.slice(prefix_sums(b, o), 2, _BLOCK_SIZE)
            )
        )

    return bind_once(bind_once(numbers, split_into_blocks), scan_blocks)
