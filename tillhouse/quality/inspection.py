"""Pre- and post-load data inspection: profiling, feed latency, previews and reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse import schemas
from tillhouse.functions.calendar import SECONDS_PER_DAY, seconds_between
from tillhouse.model.star import Star
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.estimates import SKETCH_BITS
from tillhouse.sources.warehouse import Snapshot

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column, scanning each table once."""
    profiles = (
        _profile_table(df).select(lit(table).alias("table_name"), "*")
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def feed_delays(transactions: DataFrame) -> DataFrame:
    """Summarize transaction ingestion latency per arrival date, in whole seconds.

    Rows are late if their delay exceeds one day, and early if they arrived before their order_date. The median and
    95th percentile are exact. They use cumulative counts, so a day with a large backlog is never sorted in one task.
    """
    delay, row_count = col("delay"), col("count")
    histogram = transactions.groupBy(
        to_date("received_at").alias("received_date"),
        floor(seconds_between(col("order_date"), col("received_at")))
        .cast("long")
        .alias("delay"),
    ).count()

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("running_timed") * 100 >= col("total_timed") * percent, delay)
        )

    return (
        running_totals(
            histogram,
            ["received_date"],
            ["delay"],
            {"timed": row_count_if(delay.isNotNull())},
        )
        .groupBy("received_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count_if(delay > SECONDS_PER_DAY)).alias("late_rows"),
            F.sum(row_count_if(delay < 0)).alias("early_rows"),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def preview(star: Star, n: int = 10) -> DataFrame:
    """Return the key, name and amount of the first `n` rows, in key order, from each of the five tables."""
    columns_by_table = {
        "stores": ("store_id", "store_name", None),
        "suppliers": ("supplier_id", "supplier_name", None),
        "products": ("product_id", "product_name", "product_price"),
        "customers": ("customer_id", "customer_name", None),
        "sales": ("order_id", None, "total_sale"),
    }
    previews = (
        getattr(star, table)
        .select(
            lit(table).alias("table_name"),
            col(key).alias("row_id"),
            (col(name) if name else lit(None).cast(schemas.TEXT)).alias("name"),
            (col(amount) if amount else lit(None).cast(schemas.MONEY)).alias("amount"),
        )
        .orderBy("row_id")
        .limit(n)
        for table, (key, name, amount) in columns_by_table.items()
    )
    return reduce(DataFrame.union, previews)


def rejection_counts(snapshot: Snapshot) -> DataFrame:
    """Count the quarantined rows in a loaded warehouse by table or feed and rejection reason."""
    prefix = schemas.quarantine_of("")
    rejections = (
        snapshot.read(name).select(
            lit(name.removeprefix(prefix)).alias("table_name"), "reason"
        )
        for name in snapshot.tables
        if name.startswith(prefix)
    )
    counts = (
        reduce(DataFrame.union, rejections)
        .groupBy("table_name", "reason")
        .agg(count(lit(1)).alias("row_count"))
    )
    return counts.orderBy("table_name", "reason")


def fact_differences(narrow_fact: DataFrame, wide_fact: DataFrame) -> DataFrame:
    """Reconcile two fact tables, returning the mismatched orders with the amount from each side.

    The status is 'only_narrow', 'only_wide' or 'differs'.
    """

    def pack_non_key_columns(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("order_id", struct(*schemas.SALES.names[1:]).alias(name))

    status = (
        when(isnull("wide"), "only_narrow")
        .when(isnull("narrow"), "only_wide")
        .otherwise("differs")
    )
    return (
        pack_non_key_columns(narrow_fact, "narrow")
        .join(pack_non_key_columns(wide_fact, "wide"), "order_id", "full")
        .filter(~col("narrow").eqNullSafe(col("wide")))
        .select(
            "order_id",
            status.alias("status"),
            col("narrow.total_sale").alias("narrow_total"),
            col("wide.total_sale").alias("wide_total"),
        )
    )


def _profile_table(df: DataFrame) -> DataFrame:
    def compute_partial_stats(name: str) -> Column:
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)
        return struct(
            count(lit(1)).alias("rows"),
            count(name).alias("values"),
            sketch.alias("sketch"),
        )

    def merge_stats(name: str) -> Column:
        stats = col(name)
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(stats["rows"])).alias("row_count"),
            zeroifnull(F.sum(stats["rows"] - stats["values"])).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(stats["sketch"])).alias(
                "distinct_estimate"
            ),
        )

    groups = df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    partial_stats = groups.agg(
        *(compute_partial_stats(name).alias(name) for name in df.columns)
    )
    return partial_stats.agg(
        array(*map(merge_stats, df.columns)).alias("columns")
    ).select(inline("columns"))
