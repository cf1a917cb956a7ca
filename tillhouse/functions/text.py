"""Strict parsers for text fields. Spark's casts are too lenient: they accept tabs around a number, or '2019' as a time."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, isnotnull, length, lit, trim, when
from pyspark.sql.types import DataType

from tillhouse.schemas import MAX_NAME_LENGTH, TIMESTAMP_NTZ

GENDERS = ("Male", "Female")
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
# Year-month-day hour:minute:second. Only the year must be zero-padded, and year zero is rejected.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as `data_type`; return null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a complete, valid date and time as TIMESTAMP_NTZ; return null for anything else."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def exceeds_max_length(name: Column | str) -> Column:
    """Check whether a name exceeds `MAX_NAME_LENGTH` code points; return null for a null name."""
    return length(name) > MAX_NAME_LENGTH


def usable_name(name: Column | str) -> Column:
    """Check whether a name is non-null and within the length limit. An empty string is valid."""
    return isnotnull(name) & ~exceeds_max_length(name)


def standard_gender(text: Column | str) -> Column:
    """Normalize to 'Male' or 'Female', ignoring case and surrounding spaces; anything else becomes 'Unknown'."""
    trimmed = trim(text)
    return coalesce(
        *(when(trimmed.rlike(rf"(?i)\A{gender}\z"), gender) for gender in GENDERS),
        lit("Unknown"),
    )


def collate_ci_ai(name: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation. Spaces and punctuation remain significant."""
    return collate(name, "UNICODE_CI_AI")
