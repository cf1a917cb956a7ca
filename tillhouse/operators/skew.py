"""Data skew handling: detect hot keys with too many rows for one task, and salt or isolate only those keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

SALT_COLUMN = "_slice"
# Target row count per salt bucket. A key with more rows than this is considered hot.
ROWS_PER_SLICE = 50_000
SAMPLED_ROWS_PER_SLICE = 50
MAX_SLICES = 20_000
# Only this many of the most frequent keys are salted. Any other key accounts for under 0.001% of the rows.
MAX_HOT_KEYS = 100_000
# A task can aggregate this many narrow rows in a few hundred megabytes, even if all are distinct.
ROWS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the `keys` columns. `slices` maps each `_key_hash` to its salt bucket count, `_slices`.

    `slices` has at most `MAX_HOT_KEYS` rows, so it is always safe to broadcast.
    """

    keys: Sequence[str]
    slices: DataFrame

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with non-skewed keys and those with hot keys."""
        with_counts = self._with_slice_count(rows)
        is_hot = col("_slices") > 1
        return with_counts.filter(~is_hot).select(rows.columns), with_counts.filter(
            is_hot
        ).select(rows.columns)

    def spread(self, rows: DataFrame, salt_by: Column | None = None) -> DataFrame:
        """Salt the skewed side of a join: assign each row one of its key's salt buckets in `SALT_COLUMN`.

        The salt is derived from the partition ID. Unlike a row hash, this also distributes exact duplicates; unlike
        a random number, it is stable across task retries. If `salt_by` is given, its hash is used instead, so rows
        with the same value share a bucket.
        """
        salt = pmod(
            spark_partition_id() if salt_by is None else xxhash64(salt_by), "_slices"
        )
        return self._with_slice_count(rows).select(
            *rows.columns, salt.alias(SALT_COLUMN)
        )

    def copy(self, dimension: DataFrame) -> DataFrame:
        """Salt the dimension side of a join: replicate each row across all salt buckets of its key."""
        salt = explode(sequence(lit(0), col("_slices") - 1))
        return self._with_slice_count(dimension).select(
            *dimension.columns, salt.alias(SALT_COLUMN)
        )

    def _with_slice_count(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_key_hash", xxhash64(*self.keys))
        return hashed.join(broadcast(self.slices), "_key_hash", "left").fillna(
            1, "_slices"
        )


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for data that expands to `rows` rows after a shuffle.

    Spark cannot infer this expansion from the shuffle size in bytes.
    """
    return max(ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def count_occurrences(rows: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with its `count`. Intended for narrow, mostly unique rows; scans `rows` several times.

    Map-side aggregation of such rows would build a hash table as large as each partition without reducing the shuffle.
    They are instead repartitioned by `key`, sized by row count. Only rows with hot keys are aggregated map-side.
    """
    hot_keys = find_hot_keys(rows, [key])
    non_skewed, *skewed = hot_keys.split(rows) if hot_keys else [rows]
    partitioned = non_skewed.repartition(
        estimate_partitions(rows.sparkSession, rows.count()), key
    )
    return reduce(
        DataFrame.union,
        (df.groupBy(rows.columns).count() for df in (partitioned, *skewed)),
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys in `rows`, or None if there are none.

    Frequencies are estimated from a 0.1% sample. They only control how work is distributed across tasks, so sampling
    error affects performance but never correctness. The estimates are materialized to stay consistent across uses.
    """
    num_buckets = least(F.ceil(col("count") / SAMPLED_ROWS_PER_SLICE), lit(MAX_SLICES))
    sample = rows.select(*keys).sample(SAMPLED_ROWS_PER_SLICE / ROWS_PER_SLICE, seed=0)
    hot_key_counts = (
        sample.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(num_buckets > 1)
    )
    if hot_key_counts.isEmpty():
        return None
    top_keys = hot_key_counts.orderBy(desc("count"), "_key_hash").limit(MAX_HOT_KEYS)
    return HotKeys(
        keys, materialize(top_keys.select("_key_hash", num_buckets.alias("_slices")))
    )
