"""Skew-tolerant deduplication by key, including data dominated by one hot key or one duplicated row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    isnotnull,
    row_number,
    spark_partition_id,
    when,
)

from tillhouse.operators.sizing import fits_in_memory
from tillhouse.operators.skew import count_occurrences, find_hot_keys
from tillhouse.sources.scratch import materialize

Preference = Sequence[str | Column]
# Up to this row count, shuffling all rows is faster than finding the duplicate keys first.
FEW_ROWS = 500_000


def find_duplicate_keys(
    rows: DataFrame, key: str, taken: DataFrame | None = None
) -> DataFrame | None:
    """Return the values of `key` that occur more than once across `rows` and `taken`, with a broadcast hint.

    Only the key column is shuffled here, and only rows with duplicate keys need shuffling afterwards. Return None if
    this would not be worthwhile because the input is small or there are too many duplicate keys to broadcast.
    """
    keys = rows.select(key)
    if keys.count() <= FEW_ROWS:
        return None
    all_keys = (keys if taken is None else keys.union(taken.select(key))).filter(
        isnotnull(key)
    )
    duplicate_keys = materialize(
        count_occurrences(all_keys, key).filter(F.col("count") > 1).select(key)
    )
    return broadcast(duplicate_keys) if fits_in_memory(duplicate_keys) else None


def first_per_key(
    rows: DataFrame, keys: Sequence[str], preference: Preference
) -> DataFrame:
    """Return the first row per key, ordered by `preference`. Plain column names sort ascending with nulls last.

    Spark applies the window group limit before and after the shuffle, so each partition sends at most one row per key.
    """
    row_num = row_number().over(
        Window.partitionBy(*keys).orderBy(*_sort_order(preference))
    )
    return (
        rows.withColumn("_place", row_num).filter(F.col("_place") == 1).drop("_place")
    )


def flag_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    preference: Preference,
    flag: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Keep all rows, but leave the boolean column `flag` true only for each key's first flagged row by `preference`.

    A single window per key would send all rows of a hot key to one task. Hot keys are therefore ranked in two stages:
    within each input partition, then globally among the top row of each. Unflagged rows stay salted by partition ID.
    `keys_from` optionally provides a cheaper DataFrame for hot key detection.
    """
    row_num = row_number().over(
        Window.partitionBy(*keys, "_heat").orderBy(desc(flag), *_sort_order(preference))
    )
    is_first = F.col(flag) & (row_num == 1)

    salted = rows.withColumn("_heat", spark_partition_id())
    if hot_keys := find_hot_keys(
        rows.filter(flag) if keys_from is None else keys_from, keys
    ):
        regular_rows, hot_rows = hot_keys.split(salted)
        salted = regular_rows.union(hot_rows.withColumn(flag, is_first))
    return (
        salted.withColumn("_heat", when(~F.col(flag), F.col("_heat")))
        .withColumn(flag, is_first)
        .drop("_heat")
    )


def _sort_order(preference: Preference) -> list[Column]:
    return [asc_nulls_last(col) if isinstance(col, str) else col for col in preference]
