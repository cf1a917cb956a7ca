"""Rankings and running totals over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `position`.

    Spark applies the limit before and after the shuffle, so each partition shuffles at most `k` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` (inclusive cumulative sum) and `total_<name>` (group total) for each measure.

    `order_by` must uniquely order the rows of a group, and `group_cols` may be empty for a global running total.
    Rows are range-partitioned. Each range is summed independently and offset by the totals of the preceding ranges,
    so no task processes more than one range. The partitioned data is materialized because range boundaries are
    sampled and differ between evaluations.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Use a struct as the join key so that null group values match.
    partitioned = partitioned.withColumn("_stretch", struct(*group_cols, "_range"))

    # This window only processes one aggregated row per range.
    group_window = Window.partitionBy(
        *(f"_stretch.{name}" for name in group_cols)
    ).orderBy("_stretch._range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_stretch")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_stretch",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )

    local_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = [
        (col(f"_before_{name}") + F.sum(measure).over(local_window)).alias(
            f"running_{name}"
        )
        for name, measure in measures.items()
    ]
    return partitioned.join(offsets, "_stretch").select(
        *df.columns, *running_cols, *(f"total_{name}" for name in measures)
    )
