"""DataFrame size estimation, used by operators to decide whether to broadcast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

# Fixed size per row and per field in Spark's memory, excluding variable-length data.
SLOT_BYTES = 8
# A broadcast that avoids shuffling an entire fact table may be up to this multiple of the broadcast threshold.
LOOKUP_FACTOR = 32
# Building a hash table takes about five times the size of its rows, and one plan may build several at once.
HEAP_PER_BROADCAST = 20
_UNIT_SHIFTS = {"b": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the in-memory size of `rows` is within the broadcast threshold."""
    return _fits_within(rows, broadcast_limit(rows.sparkSession))


def fits_in_memory(rows: DataFrame) -> bool:
    """Return whether `rows` fits within `lookup_limit`, making a broadcast cheaper than shuffling a fact table."""
    return _fits_within(rows, lookup_limit(rows.sparkSession))


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def lookup_limit(spark: SparkSession) -> int:
    """Return `broadcast_limit` scaled by up to `LOOKUP_FACTOR`, subject to driver and executor memory limits."""
    threshold = broadcast_limit(spark)
    caps = [spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // HEAP_PER_BROADCAST]
    if spark.sparkContext.master.partition("[")[0] != "local":
        caps.append(
            _parse_bytes(spark.conf.get("spark.executor.memory", "1g"), "m")
            // HEAP_PER_BROADCAST
        )
    if max_result_size := _parse_bytes(
        spark.conf.get("spark.driver.maxResultSize", "1g")
    ):
        caps.append(max_result_size // 2)
    return max(threshold, min(threshold * LOOKUP_FACTOR, *caps))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _fits_within(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the in-memory size of `rows` is at most `max_bytes`.

    File sizes and plan statistics are unreliable: text may compress 100x, and one row may explode into a billion.
    This runs a job over the actual rows instead, with a row limit so that each task can stop early.
    """
    if max_bytes < 0:
        return False
    fixed_bytes = SLOT_BYTES * (len(rows.columns) + 1)
    row_sizes = rows.select(
        sum(map(_content_bytes, rows.schema), lit(fixed_bytes)).alias("bytes")
    )
    return (
        row_sizes.limit(min(max_bytes // fixed_bytes + 1, 2**31 - 1))
        .agg(F.sum("bytes"))
        .collect()[0][0]
        or 0
    ) <= max_bytes


def _parse_bytes(setting: str, default_unit: str = "b") -> int:
    setting = setting.strip().lower()
    unit = setting.lstrip("-0123456789")
    return int(setting.removesuffix(unit)) << _UNIT_SHIFTS[unit[:1] or default_unit]


def _content_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    # Estimate nested types from their JSON encoding, which uses at least two characters per slot.
    return coalesce(octet_length(to_json(field.name)), lit(0)) * (SLOT_BYTES // 2)
