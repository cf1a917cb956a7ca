"""Column expressions shared by the document operators."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

# In Java regular expressions, whitespace is the space and the five characters from tab to carriage return.
WORD_PATTERN = r"\S++"


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def text_hash() -> Column:
    """Return a hash of `text_or_empty`, used to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("text_hash")


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space. Most texts take a fast path that avoids the regex."""
    has_rare_whitespace = reduce(operator.or_, map(text.contains, "\t\v\f\r"))
    newlines_replaced = replace(text, lit("\n"), lit(" "))
    return when(has_rare_whitespace, regexp_replace(text, r"\s", " ")).otherwise(
        newlines_replaced
    )


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return replace(normalize_whitespace(text), lit(" "))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark inlines an expression at every reference, so inside an array function it is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. Zero must be the identity element of `combine`.

    The stride doubles on each pass, because appending to an array one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind_once(numbers, scan)


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
