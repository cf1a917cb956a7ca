"""Replay archived inputs in their original format, as a sequence of file deliveries.

Used to backfill historical data through the file loaders and streaming jobs. Rows are repartitioned, never modified.
An empty archive produces one empty file so that the job still runs and creates its tables.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    left,
    lit,
    percentile_approx,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import seconds_since_year_one
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_feeds import PARTS_OF, Feed
from tillhouse.sources.files import Folder
from tillhouse.sources.landing import read_landing_table
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.warehouse import CODEC

NUM_DELIVERIES = 3
LINES_PER_PART = 250_000
# Small row groups let multiple tasks read a delivery in parallel even when it has few files.
ROW_GROUP_BYTES = 2 * 1024 * 1024


class Deliveries:
    """Numbered batches of files, staged in `outbox` under `delivery=<n>` until they are moved to `inbox`."""

    def __init__(self, spark: SparkSession, count: int):
        self.count = count
        self._folder = Folder(spark, scratch_folder(spark, "deliveries"))
        self.inbox = self._folder.make_folder("inbox")
        self.outbox = self._folder / "outbox"

    def is_empty(self) -> bool:
        """Return True if the outbox has no pending deliveries."""
        return not self._folder.subfolders("outbox")

    def let_in(self, number: int) -> None:
        """Move a delivery into the inbox. Empty deliveries have no folder and are skipped."""
        if self._folder.exists(f"outbox/delivery={number}"):
            self._folder.move(
                f"outbox/delivery={number}", f"inbox/delivery-{number:06d}"
            )


def replay(start_job: Callable[[], StreamingQuery], *feeds: Deliveries) -> None:
    """Simulate a scheduler by running the streaming job to completion after each delivery.

    Each run after the first resumes from the progress saved by the previous run.
    """
    for number in range(max(feed.count for feed in feeds)):
        for feed in feeds:
            feed.let_in(number)
        start_job().awaitTermination()


def compute_arrival_cutoffs(
    rows: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[int]:
    """Return received_at cutoffs, as `seconds_since_year_one`, that split `rows` into similarly sized deliveries."""
    if num_deliveries == 1:
        return []
    percentiles = [i / num_deliveries for i in range(1, num_deliveries)]
    return (
        rows.agg(
            percentile_approx(
                seconds_since_year_one(col("received_at")), percentiles, 100
            )
        ).first()[0]
        or []
    )


def table_deliveries(rows: DataFrame, cuts: Sequence[int] | None = None) -> Deliveries:
    """Partition a table into Parquet deliveries in received_at order, keeping equal timestamps together."""
    cuts = compute_arrival_cutoffs(rows) if cuts is None else cuts
    deliveries = Deliveries(rows.sparkSession, len(cuts) + 1)
    arrival_seconds = seconds_since_year_one(col("received_at"))
    delivery_number = sum(
        ((arrival_seconds > cutoff).cast("int") for cutoff in cuts), lit(0)
    )
    writer = rows.withColumn("delivery", delivery_number).write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.parquet(deliveries.outbox, partitionBy="delivery", compression=CODEC)
    if deliveries.is_empty():
        rows.write.parquet(f"{deliveries.outbox}/delivery=0")
    return deliveries


def restore_files(archive: DataFrame, feed: Feed) -> str:
    """Write archived lines back as CSV files, and return the output folder."""
    folder = f"{scratch_folder(archive.sparkSession, feed.name)}/files"
    _write_files(archive.withColumn(PARTS_OF, _safe_file_name()), feed, folder)
    return folder


def restore_feeds(spark: SparkSession, landing: str, *feeds: Feed) -> list[str]:
    """Restore CSV files from the feed archives in a landing folder, and return one output folder per feed."""
    return run_concurrently(
        spark,
        *(
            partial(restore_files, read_landing_table(spark, landing, feed.name), feed)
            for feed in feeds
        ),
    )


def assign_files_to_deliveries(
    archive: DataFrame, count: int = NUM_DELIVERIES
) -> DataFrame:
    """Map each archived `file_name` to a `delivery` number and an output name in the `PARTS_OF` column.

    Output names are prefixed with the file's rank to preserve sort order when path-unsafe characters are replaced.
    """
    return running_totals(
        archive.select("file_name").distinct(), [], ["file_name"], {"files": lit(1)}
    ).select(
        "file_name",
        floor((col("running_files") - 1) * count / col("total_files")).alias(
            "delivery"
        ),
        format_string("%09d-%s", "running_files", _safe_file_name()).alias(PARTS_OF),
    )


def build_file_deliveries(
    archive: DataFrame, feed: Feed, count: int = NUM_DELIVERIES
) -> Deliveries:
    """Group archived CSV files into deliveries in file_name order, keeping each file within one delivery."""
    deliveries = Deliveries(archive.sparkSession, count)
    _write_files(
        lookup(archive, assign_files_to_deliveries(archive, count), "file_name"),
        feed,
        deliveries.outbox,
        "delivery",
    )
    if deliveries.is_empty():
        Folder(archive.sparkSession, deliveries.outbox).create_text(
            "delivery=0/empty.csv", _header(feed)
        )
    return deliveries


def _header(feed: Feed) -> str:
    return ",".join(feed.field_names) + "\n"


def _safe_file_name() -> Column:
    return regexp_replace(left("file_name", lit(200)), r"[^A-Za-z0-9._-]", "_")


def _write_files(
    lines_df: DataFrame, feed: Feed, folder: str, *outer_partition_columns: str
) -> None:
    """Write each file in parts of bounded size to avoid task skew. Add a header to each part after the first."""
    partition_columns = [*outer_partition_columns, PARTS_OF, "part"]
    is_data = col("line_no") != 1
    sort_keys = [is_data, "line_no"]
    is_first_in_part = (
        row_number().over(Window.partitionBy(*partition_columns).orderBy(*sort_keys))
        == 1
    )
    header = when(is_first_in_part & is_data, _header(feed)).otherwise("")
    (
        lines_df.withColumn(
            "part", xxhash64("file_name", floor(col("line_no") / LINES_PER_PART))
        )
        .withColumn("line_text", concat(header, "line_text"))
        .sortWithinPartitions(*partition_columns, *sort_keys)
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", 0)
        .text(folder, compression="none", lineSep="\n")
    )
