"""Read the three CSV feeds and parse each line into a staging row or a rejection reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    substring,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, StructType

from tillhouse import schemas
from tillhouse.functions.text import parse_integer, parse_timestamp
from tillhouse.sources.scratch import materialize

NULL_MARKERS = ("", r"\N")
# Matches a quoted field with inner quotes doubled, or an unquoted field with no commas and no leading quote.
OPTIONALLY_QUOTED_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# A very large file may arrive as part files, each with a header, at any depth under `parts_of=<file name>`.
PARTS_OF = "parts_of"


@dataclass(frozen=True, eq=False)
class Feed:
    """Format of a CSV feed. Fields map to `schema` by position; header names are ignored."""

    name: str
    staging_table: str
    schema: StructType
    quoted: bool
    trimmed: bool
    ignored_fields: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        """All field names in file order, including ignored fields."""
        return [*self.schema.names, *self.ignored_fields]


CUSTOMER_FEED = Feed(
    "customers_csv",
    "staging_customers",
    schemas.STAGING_CUSTOMERS,
    quoted=False,
    trimmed=False,
)
PRODUCT_FEED = Feed(
    "products_csv",
    "staging_products",
    schemas.STAGING_PRODUCTS,
    quoted=True,
    trimmed=True,
)
TRANSACTION_FEED = Feed(
    "transactions_csv",
    "staging_transactions",
    schemas.STAGING_TRANSACTIONS,
    quoted=True,
    trimmed=True,
    ignored_fields=("note",),
)
FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, TRANSACTION_FEED)


def read_feed(reader: DataFrameReader, paths: str | list[str], feed: Feed) -> DataFrame:
    """Read the CSV files under `paths`, skip headers, and return both valid and invalid rows from `parse_lines`.

    Files are read as text because Spark's CSV reader silently repairs malformed quoting and skips lines of control
    characters. The text reader has no line numbers, so one occurrence of each file's first line is dropped.
    """
    raw_df = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    line_columns = [
        col("_metadata.file_path").alias("path"),
        col("value").alias("line_text"),
    ]
    row_id = monotonically_increasing_id().alias("place")
    first_blocks_df = raw_df.filter(col("_metadata.file_block_start") == 0).select(
        *line_columns, row_id
    )
    headers_df = materialize(
        first_blocks_df.groupBy("path").agg(
            min_by("line_text", "place").alias("line_text")
        )
    )

    lines_df = raw_df.select(*line_columns)
    header_counts_df = (
        lines_df.join(headers_df, lines_df.columns, "left_semi")
        .groupBy(lines_df.columns)
        .count()
        .filter(col("count") > 1)
    )
    duplicate_headers_df = header_counts_df.select(
        *lines_df.columns, explode(sequence(lit(2), "count"))
    ).select(lines_df.columns)
    data_df = lines_df.join(headers_df, lines_df.columns, "left_anti").union(
        duplicate_headers_df
    )
    return parse_lines(data_df.withColumn("file_name", file_name_of(col("path"))), feed)


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse data lines into file_name, line_text, the feed's columns and `reason`. Blank lines are skipped.

    `reason` is null for a valid line, 'malformed' for invalid quoting or a wrong field count, and otherwise the
    name of the first field that fails to parse as its data type.
    """
    line = col("line_text")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    cleaned_fields = (
        _clean_field(get("fields", i), feed).alias(name)
        for i, name in enumerate(feed.schema.names)
    )
    typed_df = (
        lines_df.select("file_name", line_without_cr.alias("line_text"))
        .filter(trim(line) != "")
        .withColumn("fields", _split_fields(line, feed))
        .withColumn("texts", struct(*cleaned_fields))
        .withColumns(
            {
                field.name: _parse_field(col("texts")[field.name], field.dataType)
                for field in feed.schema
            }
        )
    )
    reason = when(~array_size("fields").eqNullSafe(len(feed.field_names)), "malformed")
    for field in feed.schema:
        if field.dataType != schemas.TEXT:
            reason = reason.when(
                col("texts")[field.name].isNotNull() & isnull(field.name), field.name
            )

    # Use a generator to block predicate pushdown, which would inline the whole parse at each use in a later filter.
    parsed_columns = inline(array(struct(*feed.schema.names, reason.alias("reason"))))
    return typed_df.select("file_name", "line_text", parsed_columns)


def file_name_of(url: Column) -> Column:
    """Extract the decoded file name from `url`. For a part file, return the original file's name."""
    marker = f"/{PARTS_OF}="
    original_name = substring_index(substring_index(url, marker, -1), "/", 1)
    name = when(url.contains(marker), original_name).otherwise(
        substring_index(url, "/", -1)
    )
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _split_fields(line: Column, feed: Feed) -> Column:
    """Split a line into an array of raw fields, or return null if its quoting is malformed."""
    if not feed.quoted:
        return split(line, ",")
    field_pattern = OPTIONALLY_QUOTED_FIELD
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({field_pattern}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _clean_field(field: Column, feed: Feed) -> Column:
    """Unquote and trim a field as configured for the feed, and convert null markers to null."""
    if feed.quoted:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        field = when(field.startswith('"'), unquoted).otherwise(field)
    if feed.trimmed:
        field = trim(field)
    return when(~field.isin(*NULL_MARKERS), field)


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type == schemas.TEXT:
        return text
    return (
        parse_timestamp(text)
        if data_type == schemas.TIMESTAMP_NTZ
        else parse_integer(text, data_type)
    )
