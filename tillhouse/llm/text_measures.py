"""Per-text statistics implemented with built-in column expressions.

Array functions and regular expressions are interpreted, with overhead for every word or character. These helpers
therefore make few passes over each text, and run expensive passes only after a cheap one has reduced the input.
"""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.expressions import WORD_PATTERN, bind_once, total

# Character classes other than whitespace and plain (lowercase or caseless) letters: uppercase, numbers, punctuation,
# and everything else. A run of digits counts once, so that a long number does not skew the counts for a short text.
MARKED_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}+",
    r"[\p{P}&&[^#*%&]]",
    r"[#*%&[^\p{L}\p{N}\p{P}]]",
)
NUM_CLASSES = 2 + len(MARKED_CLASSES)

_LOW_32_BITS_MASK = (1 << 32) - 1


def extract_marked_characters(text: Column) -> Column:
    """Remove plain letters and whitespace from a text, which usually leaves a short string."""
    return regexp_replace(
        regexp_replace(text, f"[ {ascii_lowercase}]+", ""),
        r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
        "",
    )


def class_histogram(
    marked_text: Column, num_chars: Column, num_word_chars: Column
) -> Column:
    """Return character counts for whitespace, plain letters, and each of the `MARKED_CLASSES`."""
    marked_counts = (count_matches(marked_text, pattern) for pattern in MARKED_CLASSES)
    return array(
        num_chars - num_word_chars, num_word_chars - length(marked_text), *marked_counts
    )


def count_matches(text: Column, pattern: str) -> Column:
    """Count regex matches. Single characters are counted by deletion to avoid allocating a string per match."""
    if pattern.endswith("+"):
        return regexp_count(text, lit(pattern))
    return length(text) - length(regexp_replace(text, f"{pattern}+", ""))


def word_histogram(
    candidates: Column, common_words: Column, num_words: Column
) -> Column:
    """Return the count of each common word in `candidates`, followed by the count of all other words.

    Words are removed as they are counted. The most frequent come first, so later passes scan a much smaller array.
    """

    def count_and_remove(acc: Column, word: Column) -> Column:
        def update_accumulator(remaining: Column) -> Column:
            counts = array_append(acc.uses, size(acc.left) - size(remaining))
            return struct(remaining.alias("left"), counts.alias("uses"))

        return bind_once(array_remove(acc.left, word), update_accumulator)

    def append_other_count(acc: Column) -> Column:
        return concat(acc.uses, array(num_words - total(acc.uses)))

    initial_acc = struct(
        candidates.alias("left"), array().cast("array<int>").alias("uses")
    )
    return aggregate(common_words, initial_acc, count_and_remove, append_other_count)


def count_duplicate_lines(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines without words."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines))
    )


def count_repeated_words(words: Column, width: int) -> Column:
    """Count words covered by repeated n-grams of `width` >= 3 words. Only n-grams whose hash repeats are compared."""

    def lookup_ngram(packed_key: Column) -> Column:
        end = packed_key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        ngram = array(*(get(words, end - offset) for offset in range(width)))
        return struct(ngram.alias("window"), end.alias("end"))

    def count_covered_words(hashes: Column) -> Column:
        # Integers sort much faster than structs, so pack each n-gram's hash and end position into one 64-bit key.
        packed_keys = transform(
            hashes, lambda ngram_hash, end: shiftleft(ngram_hash, 32).bitwiseOR(end)
        )
        candidates = array_distinct(
            _find_duplicate_entries(
                packed_keys, lambda a, b: shiftright(a, 32) == shiftright(b, 32)
            )
        )
        duplicates = _find_duplicate_entries(
            transform(candidates, lookup_ngram), lambda a, b: a.window == b.window
        )
        covered_counts = _zip_with_next(
            sort_array(duplicates.end),
            lambda end, next_end: least(next_end - end, lit(width)),
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), total(covered_counts)
        ).otherwise(0)

    def hash_with_lag(entries: Column, padding: list) -> Column:
        return zip_with(
            entries,
            concat(lit(padding), entries),
            lambda current, lagged: xxhash64(current, lagged),
        )

    # Hash each n-gram by its first two and last two words. N-grams extending past either end of the text all differ.
    hashes = bind_once(
        hash_with_lag(words, [""]),
        lambda bigram_hashes: hash_with_lag(bigram_hashes, [0] * (width - 2)),
    )
    return when(size(words) > width, bind_once(hashes, count_covered_words)).otherwise(
        0
    )


def _find_duplicate_entries(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort `entries` and return both elements of every adjacent pair that satisfies `is_match`."""
    pairs = _zip_with_next(
        sort_array(entries), lambda a, b: when(is_match(a, b), array(a, b))
    )
    return flatten(F.filter(pairs, lambda pair: pair.isNotNull()))


def _zip_with_next(
    entries: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return bind_once(
        entries,
        lambda values: zip_with(values, F.slice(values, 2, size(values)), combine),
    )
