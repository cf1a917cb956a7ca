"""Skew-aware joins against dimensions that grow with the data.

Joins on evenly distributed keys do not need these helpers: Spark automatically broadcasts a side that turns out small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, lit

from tillhouse.operators.sizing import (
    SLOT_BYTES,
    broadcast_limit,
    fits_in_memory,
    is_broadcastable,
)
from tillhouse.operators.skew import SALT_COLUMN, find_hot_keys
from tillhouse.sources.scratch import materialize


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `dimension` without sending all rows with a hot or null join key to a single task.

    Uses the first strategy that applies:

    - If the dimension's measured size is small, broadcast it.
    - If `df` is small, such as a micro-batch, filter the dimension to its keys in one scan to avoid a full shuffle.
    - If the dimension fits in memory, broadcast it anyway, since shuffling a large `df` would cost far more.
    - Otherwise, shuffle both sides and salt the hot keys of `df`.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. All but the first strategy scan the join keys up front.
    `keys_from` can supply a cheaper DataFrame for that scan, and must contain every key in `df`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    keys_df = (df if keys_from is None else keys_from).select(join_keys)
    if is_broadcastable(dimension):
        return df.join(broadcast(dimension), join_keys, how)
    if is_broadcastable(keys_df):
        return df.join(
            dimension.join(broadcast(keys_df.distinct()), join_keys, "left_semi"),
            join_keys,
            how,
        )
    if fits_in_memory(dimension):
        return df.join(broadcast(dimension), join_keys, how)
    if hot_keys := find_hot_keys(keys_df, join_keys):
        df = hot_keys.spread(df)
        dimension = hot_keys.copy(dimension)
        join_keys = [*join_keys, SALT_COLUMN]
    # Force a sort-merge join: Spark estimates a stored dimension's size from compressed files and might broadcast it.
    return df.join(dimension.hint("merge"), join_keys, how).drop(SALT_COLUMN)


def materialized_lookup(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup` on a DataFrame that is expensive to compute, materializing it first if its keys must be scanned."""
    if fits_in_memory(dimension):
        return df.join(
            broadcast(dimension), on if isinstance(on, str) else list(on), how
        )
    return lookup(materialize(df), dimension, on, how)


def flag_known_keys(
    df: DataFrame, dimension: DataFrame, key: str, flag_col: str, keys_from: DataFrame
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `dimension`.

    `key` must be unique in `dimension`. If the known keys are too large to broadcast, joins against the unknown keys
    instead, which are usually few. See `lookup` for `keys_from`.
    """
    marker = lit(True).alias(flag_col)
    known_keys = dimension.select(key)
    if fits_in_memory(known_keys.select(key, marker)):
        return lookup(
            df, known_keys.select(key, marker), key, "left", keys_from
        ).withColumn(flag_col, isnotnull(flag_col))
    unknown_keys = materialize(
        lookup(
            keys_from.select(key).distinct(), known_keys, key, "left_anti", keys_from
        )
    )
    flagged = lookup(df, unknown_keys.select(key, marker), key, "left", keys_from)
    return flagged.withColumn(flag_col, isnotnull(key) & isnull(flag_col))


def prune_stored_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Prune the numeric keys of a large stored table, retaining at least those that also occur in `incoming`.

    The incoming key range is pushed down to the scan, which skips older files when keys increase monotonically.
    For small batches, the incoming keys are also broadcast as a semi-join filter, so unmatched keys are never shuffled.
    """
    incoming_keys = incoming.select(key)
    min_key, max_key, key_count = incoming_keys.agg(
        F.min(key), F.max(key), count(key)
    ).first()
    in_range = stored.select(key).filter(col(key).between(min_key, max_key))
    if key_count * 2 * SLOT_BYTES <= broadcast_limit(stored.sparkSession):
        return in_range.join(broadcast(incoming_keys.distinct()), key, "left_semi")
    return in_range
