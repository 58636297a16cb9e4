"""Column expressions shared by the operators that avoid Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def total(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array, using a Hillis-Steele scan that doubles the stride each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate two string arrays by alternating their elements, starting with the first segment."""
    return array_join(
        zip_with(
            segments,
            insertions,
            lambda segment, insertion: concat_ws("", segment, insertion),
        ),
        "",
    )
